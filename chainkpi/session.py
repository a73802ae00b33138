"""Spark session setup, shared scratch storage, and helpers for running independent writes concurrently."""

import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chainkpi.sources.files import HadoopDirectory

# These settings only affect performance. Results do not depend on them or on the session time zone.
TUNING = {
    # Split skewed join partitions even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing a few years of daily partitions is faster on the driver than in a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # File open overhead dominates when few rows span many daily partitions, so keep those writes parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # The default INT96 encoding has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression dominates the runtime of a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch of the processor generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Without its native library, Hadoop spawns a process to set each local file's permissions. VFORK makes that cheaper.
LOCAL_LINUX_TUNING = {
    "spark.driver.defaultJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK"
}
# Write options that skip the ``_SUCCESS`` marker, for output whose readers do not wait for it.
UNMARKED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

MAX_CONCURRENT_WRITES = 16
# By default, AQE also coalesces this much data into one partition, but only after paying for the shuffle.
MAX_GATHERED_BYTES = 1 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Writes a DataFrame to storage and reads it back: `materialize`, or the function yielded by `staging`.
StageFn = Callable[[DataFrame], DataFrame]


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with this library's tuning; `master` is left to spark-submit unless given."""
    builder = SparkSession.builder.appName("chainkpi")
    if master:
        builder = builder.master(master)
    defaults = {
        **TUNING,
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if master and _is_local(master) and sys.platform == "linux":
        defaults |= LOCAL_LINUX_TUNING
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def _is_local(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def create_scratch_dir(
    spark: SparkSession, label: str, until: ExitStack | None = None
) -> str:
    """A new folder under ``spark.checkpoint.dir``. It lasts `until` that stack closes, or the application ends."""
    root = HadoopDirectory(spark, _get_checkpoint_root(spark))
    return (
        until.enter_context(root.temporary_subfolder(label))
        if until
        else root.new_subfolder(label)
    )


def _get_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not _is_local(context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="chainkpi-"))
    return context.getCheckpointDir()


def read_materialized(
    spark: SparkSession, path: str, schema: StructType | str, gather: bool = False
) -> DataFrame:
    """Read the Parquet data at `path`. With `gather`, coalesce small data to one partition to avoid later shuffles."""
    df = spark.read.schema(schema).parquet(path)
    return (
        df.coalesce(1)
        if gather and HadoopDirectory(spark, path).usage()[1] <= MAX_GATHERED_BYTES
        else df
    )


def materialize(
    rows: DataFrame,
    split_by: str | None = None,
    until: ExitStack | None = None,
    gather: bool = False,
) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size
    statistics for joins. `split_by` partitions the output, so filters on that column get partition pruning.
    For `gather`, see `read_materialized`.
    """
    path = f"{create_scratch_dir(rows.sparkSession, 'rows', until)}/data"
    rows.write.options(**UNMARKED).parquet(path, partitionBy=split_by)
    return read_materialized(rows.sparkSession, path, rows.schema, gather)


@contextmanager
def staging(spark: SparkSession | None = None) -> Iterator[StageFn]:
    """Yield a `materialize` function for intermediate results, whose files are deleted when the context exits.

    If `spark` is given, shuffle files are removed right after each write instead of at a later garbage collection.
    """
    with ExitStack() as stack:
        if spark:
            stack.callback(
                spark.conf.set, _SHUFFLE_CLEANUP, spark.conf.get(_SHUFFLE_CLEANUP)
            )
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
        yield partial(materialize, until=stack)


def materialize_union(
    dfs: Mapping[str, DataFrame],
    label: str,
    until: ExitStack | None = None,
    gather: bool = False,
) -> DataFrame:
    """Materialize the union of DataFrames with different schemas, with each row's key in `dfs` in the `label` column.

    The DataFrames are written concurrently, each with only its own columns. That is several times cheaper
    than writing the wide rows of their union.
    """
    dfs = {name: df.drop(label) for name, df in dfs.items()}
    spark = next(iter(dfs.values())).sparkSession
    path = create_scratch_dir(spark, "parts", until)
    run_concurrently(
        spark,
        lambda name: dfs[name].write.save(
            f"{path}/{label}={name}", "parquet", **UNMARKED
        ),
        dfs,
    )
    fields = {field.name: field for df in dfs.values() for field in df.schema}
    return read_materialized(
        spark, path, StructType(list(fields.values())).add(label, "string"), gather
    )


def run_concurrently[T, R](
    spark: SparkSession, work: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply `work` to all `items` concurrently, so that small Spark jobs do not leave the cluster idle."""
    with side_by_side(spark) as submit:
        futures = [submit(partial(work, item)) for item in items]
    return [future.result() for future in futures]


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[[Callable], Future]]:
    """Yield a function that submits tasks to a thread pool. On exit, wait for all tasks and raise if any failed."""
    futures = []

    def submit(task: Callable) -> Future:
        futures.append(future := pool.submit(inheritable_thread_target(spark)(task)))
        return future

    with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
        yield submit
    for future in futures:
        future.result()
