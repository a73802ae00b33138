"""Stream processor that routes messages to their tables, enforces key constraints and logs rejected records.

There is no watermark, because late messages are always accepted. The target tables hold the state, and
conflicts are resolved by arrival order, so the result does not depend on micro-batch boundaries.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from chainkpi.operators.inserts import ROUTES, Route, routes_for_layers
from chainkpi.operators.loading import load_messages
from chainkpi.sources.warehouse import Warehouse
from chainkpi.streaming.jobs import DEFAULT_INTERVAL_SECONDS, StreamJob

LAYERS = ("speed", "batch", "health", "error")


def build_processor(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    routes: Sequence[Route] = ROUTES,
    interval_seconds: float = 0,
) -> StreamJob:
    """Build the job that loads the `messages` stream according to `routes`. Topics without a route are ignored."""
    return StreamJob(
        messages,
        lambda df, _: load_messages(warehouse, df, routes),
        checkpoint,
        interval_seconds,
    )


def build_layer_processors(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    batch_interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
    layers: Collection[str] = LAYERS,
) -> list[StreamJob]:
    """Build one job per layer, to run concurrently. The batch layer triggers on an interval, the others on arrival."""
    intervals = {
        layer: batch_interval_seconds if layer == "batch" else 0 for layer in layers
    }
    return [
        build_processor(
            messages,
            warehouse,
            f"{checkpoint}/{layer}",
            routes_for_layers([layer]),
            interval,
        )
        for layer, interval in intervals.items()
    ]
