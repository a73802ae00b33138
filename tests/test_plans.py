"""Physical plan checks for properties that affect scalability."""

import re

import pytest

from chainkpi.cli import discover_jobs
from chainkpi.operators import retention
from chainkpi.plans.compaction import FIVE_MINUTES
from chainkpi.sources.inputs import read_input
from tests.support import get_executed_plan


def count_parquet_scans(plan: str, column: str) -> int:
    return len(re.findall(rf"FileScan parquet \[[^\]]*\b{column}#", plan))


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("btc_holder_sample", "outputs"),
        ("btc_gini_all_holders", "outputs"),
        ("approx_eth_gini_all_holders", "value_wei"),
        ("approx_active_addresses", "to_address"),
        ("post_lexicon_score", "body"),
        ("kpi_correlations", "payload"),
        ("gas_price_in_usd", "payload"),
    ],
)
def test_large_input_is_scanned_once_without_python_udfs_or_cross_joins(
    spark, small_data_dir, name, column
):
    plan = get_executed_plan(discover_jobs()[name](spark, small_data_dir))
    assert count_parquet_scans(plan, column) == 1
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)


def test_payload_is_parsed_once(spark, small_data_dir):
    assert (
        get_executed_plan(
            discover_jobs()["eth_blocks_with_gas"](spark, small_data_dir)
        ).count("from_json(")
        == 1
    )


def test_lexicon_scoring_adds_no_extra_shuffle(spark, small_data_dir):
    plan = get_executed_plan(
        discover_jobs()["post_lexicon_score"](spark, small_data_dir)
    )
    assert plan.count("Exchange hashpartitioning(coin") == 1


def test_timestamp_filters_are_pushed_down(spark, small_data_dir):
    downsampled = retention.downsample(
        read_input(spark, small_data_dir, "kpi_prices"), retention.PRICES, FIVE_MINUTES
    )
    assert "LessThan(ts," in get_executed_plan(downsampled)
    latest = discover_jobs()["latest_price_spread"](spark, small_data_dir)
    assert re.search(
        r"PushedFilters: \[[^\]]*(In|EqualTo)\(ts", get_executed_plan(latest)
    )
