"""Check that every job with an exact result matches its reference SQL query."""

from importlib import import_module

import pytest

from chainkpi.cli import discover_jobs
from tests.support import assert_matches_sql

SQL_STATEMENTS = {
    name: statement
    for name, job in discover_jobs().items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, name):
    result = discover_jobs()[name](spark, data_dir)
    assert assert_matches_sql(result, data_dir, SQL_STATEMENTS[name]) > 0


def test_only_approximate_and_ml_jobs_lack_reference_sql():
    assert discover_jobs().keys() - SQL_STATEMENTS.keys() == {
        "approx_active_addresses",
        "approx_balance_quantiles",
        "approx_eth_gini_all_holders",
        "approx_gas_price_quantiles",
        "btc_special_event_detection",
        "eth_holder_segments",
        "gas_price_regression",
        "post_sentiment_classifier",
        "token_recommendation_scores",
    }
