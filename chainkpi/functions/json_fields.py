"""Strictly typed JSON parsing: declared fields become columns, and a type mismatch marks the document malformed.

Plain ``from_json`` is too permissive for validation. It coerces the number 5 to the string "5", ignores
trailing content, and cannot distinguish a missing field from a null one. Parsing such fields as
variants preserves their JSON type so it can be validated. For duplicate keys, the last value is used.
"""

import secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FieldType:
    """A JSON field type, defined by SQL expression templates in which ``{0}`` is the field."""

    parsed_as: str  # Spark type that the JSON parser reads and validates natively.
    valid: str = (
        "true"  # Additional predicate that a present, non-null field must satisfy.
    )
    value: str = (
        "{0}"  # Expression for the column value. A null result also marks the field invalid.
    )
    encoded: str = (
        "{0}"  # Inverse expression that converts the column back to its JSON value.
    )

    def read(self, parsed_expr: str) -> str:
        return f"IF({self.valid}, {self.value}, NULL)".format(parsed_expr)


def _regex_field_type(pattern: str, spark_type: str) -> FieldType:
    match_expr = rf"regexp_extract(CAST({{0}} AS string), r'\A(?!0000){pattern}\z', 0)"
    return FieldType("variant", value=f"try_cast({match_expr} AS {spark_type})")


_YEAR_10000 = 253_402_300_800
# Decimal type names include their precision, so compare only the prefix.
_IS_NUMBER = "left(schema_of_variant({0}), 6) IN ('BIGINT', 'DECIMA', 'DOUBLE')"
# Avoid scientific notation, so that 2e7 renders as 20000000 just as 2e3 renders as 2000.
_PLAIN_TEXT = "IF(schema_of_variant({0}) = 'DOUBLE', format_string('%.20f', CAST({0} AS double)), CAST({0} AS string))"
# The parser allows duplicate map keys. Only maps that contain duplicates incur the deduplication cost.
_LAST_MEMBERS = """IF(size(array_distinct(map_keys({0}))) = size({0}), {0}, map_from_entries(filter(map_entries({0}),
    (member, place) -> NOT array_contains(slice(map_keys({0}), place + 2, size({0})), member.key))))"""

NUMBER = FieldType("double")
INTEGER = FieldType("bigint")
TEXT = FieldType("variant", "schema_of_variant({0}) = 'STRING'", "CAST({0} AS string)")
NUMBER_OR_TEXT = FieldType("variant", f"({_IS_NUMBER} OR {TEXT.valid})", TEXT.value)
PLAIN_NUMBER_OR_TEXT = FieldType("variant", NUMBER_OR_TEXT.valid, _PLAIN_TEXT)
DATE = _regex_field_type(r"\d\d\d\d-\d\d-\d\d", "date")
ISO_TIME = _regex_field_type(r"\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ", "timestamp")
EPOCH_SECONDS = FieldType(
    "double",
    valid=f"{{0}} >= 0 AND {{0}} < {_YEAR_10000}",
    # Round to the nearest microsecond without carrying into the next second.
    value="timestamp_micros(floor({0}) * 1000000 + least(floor(({0} - floor({0})) * 1e6 + 0.5D), 999999))",
    encoded="unix_micros({0}) * 0.000001BD",
)
ANYTHING = FieldType("variant")
OBJECT = FieldType("variant", "try_cast({0} AS struct<>) IS NOT NULL")
# Collection types: a malformed entry does not invalidate the enclosing document.
ENTRY_LIST = FieldType("array<variant>")
ENTRY_MAP = FieldType("map<string,variant>", value=_LAST_MEMBERS)
TEXT_LIST = FieldType(
    "array<variant>",
    f"forall({{0}}, e -> is_variant_null(e) OR {TEXT.valid.format('e')})",
)
NUMBER_OR_TEXT_MAP = FieldType(
    "map<string,variant>",
    valid=f"forall(map_values({{0}}), e -> is_variant_null(e) OR {NUMBER_OR_TEXT.valid.format('e')})",
    value=f"transform_values({_LAST_MEMBERS}, (name, e) -> {_PLAIN_TEXT.format('e')})",
)

# Casts from a variant to the type the JSON parser would have produced. A JSON type mismatch yields null.
_FROM_VARIANT = {
    "variant": "{0}",
    "double": f"IF({_IS_NUMBER}, CAST({{0}} AS double), NULL)",
    "bigint": "IF(schema_of_variant({0}) = 'BIGINT', CAST({0} AS bigint), NULL)",
}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# The sentinel key is random, so the input cannot forge it to close the wrapper object early.
_END_MARK = f"end_{secrets.token_hex(8)}"


@dataclass(frozen=True)
class Field:
    """A mapping from the JSON field `name` to the output `column`."""

    name: str
    column: str
    kind: FieldType


def parse_object(df: DataFrame, text: str, fields: Sequence[Field]) -> DataFrame:
    """Parse the JSON object in `text`, adding a column for each of `fields` and a ``well_formed`` flag.

    The input is well-formed if it is a single JSON object whose declared fields are missing, null or of the
    declared type. Undeclared fields are ignored. Column values are undefined for malformed input.
    """
    fields_ddl = ", ".join(
        f"`{field.name}`: {field.kind.parsed_as}" for field in fields
    )
    parsed_df = _with_parsed_json(df, text, f"struct<{fields_ddl}>")
    field_sources = {
        field: (f"_document.`{field.name}`", field.kind.parsed_as) for field in fields
    }
    return _extract_fields(
        parsed_df, field_sources, is_object="_document IS NOT NULL"
    ).drop("_document")


def parse_list(df: DataFrame, text: str, output_col: str) -> DataFrame:
    """Parse the JSON array in `text` into `output_col` and add a ``well_formed`` flag."""
    parsed_df = _with_parsed_json(df, text, ENTRY_LIST.parsed_as)
    columns = {output_col: "_document", "well_formed": "_document IS NOT NULL"}
    return _with_columns_no_inline(parsed_df, columns).drop("_document")


def parse_variant(
    df: DataFrame, variant_col: str, fields: Sequence[Field]
) -> DataFrame:
    """Extract `fields` from `variant_col`, like `parse_object`. Field names may be dotted paths.

    Also adds ``complete``, which is true when every declared field is present, even if null.
    """
    raw_cols = {field: f"_raw_{field.column}" for field in fields}
    raw_df = df.selectExpr(
        "*",
        *(
            f"try_variant_get({variant_col}, '$.{field.name}') AS {raw_cols[field]}"
            for field in fields
        ),
    )
    complete_expr = " AND ".join(f"{name} IS NOT NULL" for name in raw_cols.values())
    field_sources = {field: (name, "variant") for field, name in raw_cols.items()}
    return _extract_fields(
        raw_df, field_sources, OBJECT.valid.format(variant_col), complete=complete_expr
    ).drop(*raw_cols.values())


def variant_to_double(variant_col: str) -> Column:
    """Cast `variant_col` to a double, returning null if it is not a JSON number."""
    return F.expr(_FROM_VARIANT["double"].format(variant_col))


def _with_parsed_json(df: DataFrame, text: str, spark_type: str) -> DataFrame:
    """Add ``_document``: `text` parsed as `spark_type`, or null unless the input is exactly one such value.

    The parser stops after the first value, so the input is wrapped to force it to read to the end.
    """
    # Otherwise a duplicate key in any entry, even an unused one, would make the whole document malformed.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_json = F.expr(
        f"""concat('{{"values":[', {text}, '],"{_END_MARK}":true}}')"""
    )
    wrapper = F.from_json(
        wrapped_json,
        f"values array<{spark_type}>, {_END_MARK} boolean, corrupt string",
        _STRICT_JSON,
    )
    is_single_value = f"_wrapper.{_END_MARK} AND _wrapper.corrupt IS NULL AND size(_wrapper.values) = 1"
    return (
        df.withColumn("_wrapper", wrapper)
        .withColumn(
            "_document", F.expr(f"IF({is_single_value}, get(_wrapper.values, 0), NULL)")
        )
        .drop("_wrapper")
    )


def _extract_fields(
    df: DataFrame,
    field_sources: dict[Field, tuple[str, str]],
    is_object: str,
    **extra_cols: str,
) -> DataFrame:
    """Add a column per field from its (expression, type) source, plus ``well_formed`` and `extra_cols`."""
    value_exprs, checks = {}, [is_object]
    for field, (raw, raw_type) in field_sources.items():
        parsed, is_null = raw, f"{raw} IS NULL"
        if raw_type == "variant":
            parsed = _FROM_VARIANT[field.kind.parsed_as].format(raw)
            is_null = f"{is_null} OR is_variant_null({raw})"
        value_exprs[f"_{field.column}"] = field.kind.read(parsed)
        checks.append(f"(_{field.column} IS NOT NULL OR {is_null})")
    typed_df = df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in value_exprs.items())
    )
    columns = {field.column: f"_{field.column}" for field in field_sources}
    return _with_columns_no_inline(
        typed_df, {**columns, "well_formed": " AND ".join(checks), **extra_cols}
    ).drop(*value_exprs)


def _with_columns_no_inline(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add or replace `columns`, ensuring that they are evaluated once per row.

    Predicate pushdown inlines a column's expression into every downstream filter on it, which would parse
    the JSON again. Filters on a generator's output are not pushed down, so a generator acts as a barrier.
    """
    select_list = ", ".join(f"{expr} AS `{name}`" for name, expr in columns.items())
    struct_df = df.withColumn("_added", F.expr(f"struct({select_list})")).drop(*columns)
    return struct_df.selectExpr("*", "inline(array(_added))").drop("_added")
