import pytest
from pyspark.sql import functions as F

from chainkpi.operators import joins
from chainkpi.operators.joins import lookup_join
from chainkpi.plans import ingest, ingest_sql, research, research_sql
from chainkpi.session import materialize
from tests.support import (
    NO_COALESCE_CONF,
    assert_matches_sql,
    get_executed_plan,
    collect_rows,
    spark_settings,
)


@pytest.fixture(autouse=True)
def no_help_from_spark(spark):
    with spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **NO_COALESCE_CONF}
    ):
        yield


@pytest.fixture
def everything_is_large(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    monkeypatch.setattr(joins, "SAMPLED_PER_SALT", 1)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows have join key 7 and some keys are null."""
    return spark.range(6_000).selectExpr(
        "id", "IF(id % 3 = 0, 7, nullif(id % 500, 1)) AS key"
    )


@pytest.fixture
def lookup(spark):
    return materialize(spark.range(3, 400).selectExpr("id AS key", "-id AS found"))


def test_small_lookup_is_broadcast(rows, lookup):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        lookup_join(rows, lookup, ["key"])
    )


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark, rows):
    compressible_lookup = materialize(
        spark.range(600).selectExpr("id AS key", "repeat('x', 100000) AS found")
    )
    assert "BroadcastHashJoin" not in get_executed_plan(
        lookup_join(rows, compressible_lookup, ["key"]).agg(F.max("found"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(everything_is_large, rows, lookup, how):
    assert collect_rows(lookup_join(rows, lookup, ["key"], how)) == collect_rows(
        rows.join(lookup, "key", how)
    )


def test_hot_key_is_spread_across_all_partitions(everything_is_large, rows, lookup):
    partition_sizes = collect_rows(
        lookup_join(rows, lookup, ["key"], "left")
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert len(partition_sizes) == 8 and max(partition_sizes) < (1_000,)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (research.btc_address_clusters, research_sql.BTC_ADDRESS_CLUSTERS),
        (ingest.ingest_rejected_messages, ingest_sql.INGEST_REJECTED_MESSAGES),
    ],
    ids=["clusters", "rejections"],
)
def test_jobs_match_reference_sql_with_salted_joins(
    spark, small_data_dir, everything_is_large, job, sql
):
    assert_matches_sql(job(spark, small_data_dir), small_data_dir, sql)
