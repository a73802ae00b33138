"""Run micro-batch streaming jobs, either until the available input is processed or concurrently until stopped."""

import json
import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chainkpi.sources.files import HadoopDirectory

DEFAULT_INTERVAL_SECONDS = 5
_POLL_SECONDS = 0.1


class Batch(NamedTuple):
    """Identifies a micro-batch. If the query stops before committing it, Spark replays it under the same `name`.

    The name includes the streaming query ID, so names are not reused when a checkpoint is recreated.
    """

    number: int
    name: str


@dataclass(frozen=True)
class StreamJob:
    """Passes each micro-batch of `source` to `load`, which must be idempotent because the last batch can be replayed.

    `interval_seconds` is the processing-time trigger interval; 0 starts a batch as soon as data arrives.
    """

    source: DataFrame
    load: Callable[[DataFrame, Batch], None]
    checkpoint: str
    interval_seconds: float = 0

    def start(self) -> StreamingQuery:
        return (
            self._writer()
            .trigger(processingTime=f"{self.interval_seconds} seconds")
            .start()
        )

    def drain(self) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            HadoopDirectory(self.source.sparkSession, self.checkpoint).read_text(
                "metadata"
            )
        )["id"]
        self.load(batch_df, Batch(batch_id, f"{query_id}-{batch_id}"))

    def _writer(self) -> DataStreamWriter:
        return self.source.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", self.checkpoint
        )


def run_jobs(jobs: Sequence[StreamJob], until: Callable[[], bool]) -> None:
    """Run `jobs` concurrently, for at least one batch each, until `until()` returns true or a job fails.

    If none failed, each job then resumes from its checkpoint, in the given order, to drain pending data.
    """
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start())
            stack.callback(queries[-1].stop)
        while all(query.isActive for query in queries):
            if all(query.lastProgress for query in queries) and until():
                break
            time.sleep(_POLL_SECONDS)
        if error := next(filter(None, (query.exception() for query in queries)), None):
            raise error
    for job in jobs:
        job.drain()
