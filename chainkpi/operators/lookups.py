"""Parse and validate CSV lines into typed dimension and settings tables.

Input rows have the columns ``file_name, line_no, csv_line``. Table ``x`` is loaded from ``x.csv``,
whose first line is a header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainkpi.functions.text import to_double, to_integer
from chainkpi.operators.keyed import first_per_key, key_violation_reason
from chainkpi.sources.tables import Table

_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "corrupt"}
_NUMERIC_PARSERS = {"double": to_double, "bigint": to_integer}


def load_lookup(lines: DataFrame, table: Table) -> DataFrame:
    """Parse the valid CSV lines for `table` into typed rows, keeping the first line for each key."""
    return _deduplicate_valid_lines(_validate_lines(lines, table), table).select(
        *table.columns
    )


def get_rejected_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Return the lines that `load_lookup` rejects, each with its ``reason``."""
    validated_df = _validate_lines(lines, table)
    return validated_df.join(
        _deduplicate_valid_lines(validated_df, table), "line_no", "left_anti"
    ).selectExpr(
        "file_name",
        "line_no",
        "csv_line",
        "coalesce(reason, 'duplicate_key') AS reason",
    )


def get_integer_setting(settings: DataFrame, name: str) -> Column:
    """Return the setting `name` as a scalar subquery, which is null if the setting is missing or not an integer."""
    return (
        settings.filter(F.col("setting") == name)
        .agg(F.max(to_integer("setting_value")))
        .scalar()
    )


def _deduplicate_valid_lines(validated_df: DataFrame, table: Table) -> DataFrame:
    valid_df = validated_df.filter("reason IS NULL").select("line_no", *table.columns)
    return first_per_key(valid_df, table.key, ["line_no"])


def _validate_lines(lines: DataFrame, table: Table) -> DataFrame:
    # Parse all fields as strings first, because the CSV reader accepts "NaN" and "1d" as numbers.
    schema = ", ".join(f"{name} string" for name in [*table.columns, "corrupt"])
    parsed_df = lines.filter(
        (F.col("file_name") == f"{table.name}.csv") & (F.col("line_no") > 1)
    ).withColumn("fields", F.from_csv("csv_line", schema, _CSV_OPTIONS))
    columns = {}
    is_malformed = F.expr("fields.corrupt IS NOT NULL")
    for name, spark_type in table.types.items():
        columns[name] = raw_value = F.col(f"fields.{name}")
        if spark_type in _NUMERIC_PARSERS:
            columns[name] = _NUMERIC_PARSERS[spark_type](raw_value)
            is_malformed |= raw_value.isNotNull() & columns[name].isNull()
    reason = F.when(is_malformed, "malformed").otherwise(key_violation_reason(table))
    return parsed_df.withColumns(columns).withColumn("reason", reason).drop("fields")
