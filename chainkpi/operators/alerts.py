"""Threshold alerts driven by the topic configuration. A missing threshold never triggers an alert."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from chainkpi.operators.ordered import slice_by_time, with_lookback
from chainkpi.sources import topics
from chainkpi.sources.topics import Topic

BASELINE_WINDOW_SIZE = 20


def detect_price_outliers(
    exchange_prices: DataFrame,
    config: DataFrame,
    window_size: int = BASELINE_WINDOW_SIZE,
) -> DataFrame:
    """Return the prices whose z-score against the previous `window_size` prices crosses a threshold.

    A price is scored only if its baseline window is full and has non-zero variance.
    """

    def build_baseline_stats(window: WindowSpec) -> dict[str, Column]:
        baseline_window = window.rowsBetween(-window_size, -1)
        return {
            "baseline_mean": F.avg("price").over(baseline_window),
            "deviation": F.stddev_samp("price").over(baseline_window),
            "oldest": F.lag("price", window_size).over(window),
        }

    # Rows at slice boundaries are processed twice, so longer slices reduce duplicate work.
    prices = slice_by_time(exchange_prices.filter("price IS NOT NULL"), days=4)
    scored = with_lookback(
        prices, ["coin", "stock_market"], ["ts"], window_size, build_baseline_stats
    ).selectExpr(
        *exchange_prices.columns,
        "baseline_mean",
        "IF(oldest IS NOT NULL AND deviation > 0, (price - baseline_mean) / deviation, NULL) AS z_score",
    )
    return scored.filter(_crosses_threshold("z_score", config, topics.EXCHANGE_PRICES))


def detect_node_count_changes(nodes: DataFrame, config: DataFrame) -> DataFrame:
    """Return the node counts whose change from the country's previous count crosses a threshold."""
    counts = slice_by_time(
        nodes.filter("nodes IS NOT NULL").select("ts", "coin", "country", "nodes")
    )
    with_previous = with_lookback(
        counts,
        ["coin", "country"],
        ["ts"],
        1,
        lambda window: {"previous_nodes": F.lag("nodes").over(window)},
    )
    changes = with_previous.selectExpr("*", "nodes - previous_nodes AS node_change")
    return changes.filter(
        _crosses_threshold("node_change", config, topics.NODE_SNAPSHOTS)
    )


def _crosses_threshold(metric_col: str, config: DataFrame, topic: Topic) -> Column:
    thresholds = (
        config.filter(F.col("topic") == topic.name)
        .select(F.struct("alert_lower", "alert_upper"))
        .scalar()
    )
    return (F.col(metric_col) < thresholds["alert_lower"]) | (
        F.col(metric_col) > thresholds["alert_upper"]
    )
