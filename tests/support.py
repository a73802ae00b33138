"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainkpi.sources.inputs import SCHEMAS

AS_OF = datetime(2024, 1, 31, tzinfo=UTC)
START = datetime(2024, 1, 20, 10, tzinfo=UTC)
# Prevents AQE from coalescing small test inputs into a single range partition.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def at(seconds: float = 0, days: int = 0) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(days=days, seconds=seconds)


def epoch_seconds(seconds: float = 0, days: int = 0) -> float:
    return at(seconds, days).timestamp()


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `rows`. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def to_json_payload(content) -> str | None:
    """Serialize `content` to JSON. Strings and None pass through so tests can supply malformed payloads."""
    return (
        content if content is None or isinstance(content, str) else json.dumps(content)
    )


def make_response_rows(feed: str, bodies: Iterable, first_seq: int = 0) -> list[tuple]:
    """Build one API response row per body, with timestamps one second apart."""
    return [
        (seq, feed, at(seq), to_json_payload(body))
        for seq, body in enumerate(bodies, first_seq)
    ]


def make_message_rows(
    topic: str, payloads: Iterable, first_offset: int = 0
) -> list[tuple]:
    """Build one message row per payload, with timestamps one second apart."""
    return [
        (topic, 0, offset, at(offset), to_json_payload(payload))
        for offset, payload in enumerate(payloads, first_offset)
    ]


def write_input_file(data_dir: Path, table: str, rows: Iterable[Sequence]) -> Path:
    """Append `rows` to an input table as a new Parquet file and return its path."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), table_dir / "_landing")
    return (table_dir / "_landing").rename(path)


def list_data_files(warehouse, table) -> dict[str, set[str]]:
    """Return the Parquet file names in each partition of `table`."""
    partition_dirs = Path(warehouse.path(table)).glob("part=*")
    return {
        path.name.removeprefix("part="): {file.name for file in path.glob("*.parquet")}
        for path in partition_dirs
    }


@contextmanager
def stopping_at(owner: type, method: str, table=None):
    """Simulate a crash when `method` is called (only for `table`, if given) and assert that the block raises."""
    original = getattr(owner, method)

    def inject_failure(self, first_arg, *args):
        if table is None or first_arg.name == table.name:
            raise ConnectionAbortedError("stopped by the test")
        return original(self, first_arg, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order. Doubles use a tolerance because summation order can vary."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    expected = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def query_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB `sql` over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that `result` matches the DuckDB output of `sql` and return the number of rows compared."""
    expected = query_sql(data_dir, sql)
    assert result.columns == expected.column_names
    assert_rows_equal(result, collect_rows(expected))
    return expected.num_rows


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final adaptive plan, including subqueries."""
    df.toArrow()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float columns first so that floating-point error does not affect the order."""
    rows = list(rows)
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        column_order = sorted(range(len(row)), key=float_indices.__contains__)
        return [(row[i] is not None, row[i]) for i in column_order]

    return sorted(rows, key=sort_key)
