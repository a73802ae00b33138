"""Shared DuckDB SQL fragments for typed JSON parsing, message decoding and lookups.

All SQL in this package expects the input tables to be registered as views and the time zone to be UTC.
The queries are straightforward reference implementations, and hard-code names and types instead of
importing them from the jobs they validate.
"""

AS_OF = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"
ARRIVAL_ORDER = "ingest_ts NULLS FIRST, shard, log_offset, topic"

_IS_NUMBER_EXPR = "{type} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
_DATE_PATTERN = r"\d\d\d\d-\d\d-\d\d"
# Maps each JSON field type to its (validation predicate, value expression) templates.
_JSON_TYPE_EXPRS = {
    "number": (_IS_NUMBER_EXPR, "TRY_CAST({text} AS DOUBLE)"),
    "integer": ("{type} IN ('BIGINT', 'UBIGINT')", "TRY_CAST({text} AS BIGINT)"),
    "text": ("{type} = 'VARCHAR'", "{text}"),
    "either": (f"({_IS_NUMBER_EXPR} OR {{type}} = 'VARCHAR')", "{text}"),
    "seconds": (
        f"{_IS_NUMBER_EXPR} AND floor(TRY_CAST({{text}} AS DOUBLE)) BETWEEN 0 AND 253402300799",
        "TRY_CAST({text} AS DOUBLE)",
    ),
    "date": (
        f"regexp_full_match({{text}}, '{_DATE_PATTERN}')",
        "TRY_CAST({text} AS DATE)",
    ),
    "time": (
        rf"regexp_full_match({{text}}, '{_DATE_PATTERN}T([01]\d|2[0-3]):\d\d:\d\dZ')",
        "TRY_CAST({text} AS TIMESTAMPTZ)",
    ),
    "object": ("{type} = 'OBJECT'", "{json}"),
    "list": ("{type} = 'ARRAY'", "{json}"),
}


def parse_json_sql(query: str, text: str, fields: str) -> str:
    """Build SQL that parses the JSON in `text`, adding typed columns and an ``ok`` validity flag to `query`.

    `fields` is a comma-separated list of ``path type [alias]`` specs, one per column.
    """
    columns = []
    checks = ["json_type(doc) = 'OBJECT'"]
    for path, field_type, *alias in (field.split() for field in fields.split(",")):
        json_exprs = {
            "type": f"json_type(doc, '$.{path}')",
            "text": f"json_extract_string(doc, '$.{path}')",
            "json": f"json_extract(doc, '$.{path}')",
        }
        value_expr = "CASE WHEN {} THEN {} END".format(
            *(
                template.format(**json_exprs)
                for template in _JSON_TYPE_EXPRS[field_type]
            )
        )
        columns.append(f'{value_expr} AS "{alias[0] if alias else path}"')
        checks.append(
            f"(coalesce({json_exprs['type']}, 'NULL') = 'NULL' OR {value_expr} IS NOT NULL)"
        )
    return f"""
        SELECT * EXCLUDE (doc), {", ".join(columns)}, coalesce({" AND ".join(checks)}, false) AS ok
        FROM (SELECT *, CASE WHEN json_valid({text}) THEN {text} END AS doc FROM ({query}))"""


def messages(topic: str, fields: str) -> str:
    """Build SQL that deduplicates the messages of `topic` and parses `fields`, adding ``ts`` if timestamped."""
    parsed_sql = parse_json_sql(
        f"SELECT DISTINCT * FROM topic_messages WHERE topic = '{topic}'",
        "payload",
        fields,
    )
    if not fields.startswith("timestamp"):
        return parsed_sql
    return f"""SELECT *, to_timestamp(floor(coalesce(nullif("timestamp", 0), epoch(ingest_ts)))) AS ts FROM ({parsed_sql})"""


def first_per_key_sql(
    query: str, key: str, columns: str, order_by: str = ARRIVAL_ORDER
) -> str:
    return f"SELECT {columns} FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def decimal_number(text: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS DOUBLE) END"


def whole_number(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN TRY_CAST({text} AS BIGINT) END"


def _lookup_sql(file_name: str, schema: str, max_key_length: int | None = None) -> str:
    parsers = {"text": str, "double": decimal_number, "bigint": whole_number}
    columns = [column.split() for column in schema.split(", ")]
    column_exprs = {
        name: parsers[data_type](f"cells[{position}]")
        for position, (name, data_type) in enumerate(columns, 1)
    }
    checks = [
        f"(cells[{position}] IS NULL OR {name} IS NOT NULL)"
        for position, name in enumerate(column_exprs, 1)
    ]
    key = columns[0][0]
    checks.append(
        f"length({key}) <= {max_key_length}" if max_key_length else f"{key} IS NOT NULL"
    )
    valid_rows_sql = f"""
        SELECT line_no, {", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())}
        FROM (
            SELECT line_no, list_transform(
                regexp_extract_all(',' || csv_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')) AS cells
            FROM lookup_lines WHERE file_name = '{file_name}' AND line_no > 1)
        WHERE len(cells) = {len(columns)} AND {" AND ".join(checks)}"""
    return first_per_key_sql(valid_rows_sql, key, ", ".join(column_exprs), "line_no")


COINS = _lookup_sql("coins.csv", "short_name text, long_name text, description text", 3)
EXCHANGES = _lookup_sql("exchanges.csv", "short_name text, long_name text, url text", 3)
EVENTS = _lookup_sql("events.csv", "event_name text, description text")
COUNTRIES = _lookup_sql(
    "countries.csv",
    "iso_code text, latitude double, longitude double, country_name text",
    2,
)
TOPIC_CONFIG = _lookup_sql(
    "topics.csv",
    "topic text, aggregation_interval bigint, fetch_interval bigint, alert_type text, "
    "alert_lower double, alert_upper double",
)
SETTINGS = _lookup_sql("settings.csv", "setting text, setting_value text")
LEXICON = _lookup_sql("lexicon.csv", "token text, kind text, weight double")


def setting(name: str, settings: str = SETTINGS) -> str:
    return f"(SELECT {whole_number('setting_value')} FROM ({settings}) WHERE setting = '{name}')"
