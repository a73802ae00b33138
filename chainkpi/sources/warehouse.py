"""Warehouse storage: one partitioned Parquet directory per table, readable by any Parquet reader.

Rows are added with Spark's append mode and replaced with partition overwrite. Neither is atomic, so readers
may see partial writes. An interrupted job does not lose data, however: replacements are staged first, and
the table's next writer completes any interrupted overwrite.
"""

import random
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from chainkpi.session import UNMARKED, read_materialized, run_concurrently
from chainkpi.sources.files import HadoopDirectory, make_temp_name
from chainkpi.sources.inputs import create_empty_df
from chainkpi.sources.locks import exclusive
from chainkpi.sources.tables import PARTITION_COL, Table

# A partition is rewritten once it has more than MAX_SMALL_FILES files averaging under SMALL_FILE_BYTES.
MAX_SMALL_FILES = 48
SMALL_FILE_BYTES = 1 << 20
# Appends to at most this many partitions skip the shuffle; each task writes its own file per partition.
MAX_UNSHUFFLED_PARTITIONS = 8

_NOTE = "_note-"
# Temp views registered by this process, keyed by table path.
_registered_views: dict[str, tuple[SparkSession, str]] = {}


class Warehouse:
    """Reads and writes the tables under `root`, which must be on a file system with atomic renames."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = HadoopDirectory(spark, root)

    @property
    def root(self) -> str:
        return self._root.path

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def has(self, table: Table) -> bool:
        return self._root.exists(table.name)

    def partitions(
        self, table: Table, candidates: Iterable[str] | None = None
    ) -> list[str]:
        """Return the existing partitions, sorted. Pass `candidates` to check only those and avoid a full listing."""
        if candidates is not None:
            return sorted(
                partition
                for partition in candidates
                if self._root.exists(_partition_dir(table, partition))
            )
        return [
            name.removeprefix(f"{PARTITION_COL}=")
            for name in self._root.names(table.name)
            if name.startswith(f"{PARTITION_COL}=")
        ]

    def size(self, table: Table, partition: str) -> int:
        return self._root.usage(_partition_dir(table, partition))[1]

    def read(self, table: Table) -> DataFrame:
        return self.stored_rows(table).select(*table.columns)

    def stored_rows(
        self, table: Table, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read `table`, or only the given `partitions`, including any arrival and payload columns."""
        if not self.has(table):
            return create_empty_df(self.spark, table.stored_types)
        if partitions is None:
            return self._reader(table).parquet(self.path(table))
        paths = [
            f"{self.root}/{_partition_dir(table, partition)}"
            for partition in self.partitions(table, partitions)
        ]
        return (
            self._reader(table).parquet(*paths)
            if paths
            else create_empty_df(self.spark, table.stored_types)
        )

    def serve(self, table: Table, view_name: str) -> DataFrame:
        """Register `table` as the temp view `view_name`, and return its DataFrame for building derived views.

        All these views reflect writes from this process. After another process writes, run ``REFRESH TABLE``.
        """
        if not self.has(table):
            with self.writing(table):
                self.create(table)
        df = self.read(table)
        df.createOrReplaceTempView(view_name)
        _registered_views[self.path(table)] = self.spark, view_name
        return df

    @contextmanager
    def writing(self, *tables: Table) -> Iterator[None]:
        """Lock `tables` for writing and recover interrupted overwrites. The write methods below require this lock."""
        with exclusive(
            HadoopDirectory(self.spark, f"{self.root}/_writers"),
            [table.name for table in tables],
        ):
            tables_by_name = {table.name: table for table in tables}
            for stage_name in self._root.names("_staged"):
                table = tables_by_name.get(stage_name.rpartition("-")[0])
                if table and not self._root.exists(f"_staged/{stage_name}/applied"):
                    self._apply(table, f"_staged/{stage_name}")
                    self._root.create_text(f"_staged/{stage_name}/applied", "")
            yield

    def create(self, table: Table) -> None:
        """Create `table` with its schema and no rows, if it does not exist."""
        if not self.has(table):
            self.fill(
                table,
                table.first_partition,
                create_empty_df(self.spark, table.stored_types),
            )

    def append(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Append `df` to `table`. Passing the target `partitions` avoids a shuffle when there are few of them."""
        shuffle = partitions is None or len(partitions) > MAX_UNSHUFFLED_PARTITIONS
        # Use a new attempt ID so the commit cannot pick up task output left behind by an interrupted job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": random.getrandbits(31)
        }
        _partitioned_writer(table, _with_partition_column(table, df), shuffle).options(
            **attempt_options
        ).parquet(self.path(table), "append")
        self._refresh(table)

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite `partitions` (all by default) with `df`, which may be derived from `table` itself."""
        partitioned_df = _with_partition_column(table, df)
        if not self.has(table):
            return self._write_new(table, partitioned_df)
        if partitions is None:
            partitions = self.partitions(table)
        else:
            partition_error = F.raise_error(
                f"a row lies outside the replaced partitions of {table.name}"
            )
            partitioned_df = partitioned_df.withColumn(
                PARTITION_COL,
                F.when(
                    F.col(PARTITION_COL).isin(*partitions), F.col(PARTITION_COL)
                ).otherwise(partition_error),
            )
        stage = f"_staged/{table.name}-{uuid.uuid4().hex}"
        with self._root.kept_on_failure(stage):
            partitioned_df.write.options(**UNMARKED).parquet(
                f"{self.root}/{stage}/rows"
            )
            self._root.create_text(
                f"{stage}/partitions", "\n".join(self.partitions(table, partitions))
            )
            self._apply(table, stage)

    def fill(self, table: Table, partition: str, df: DataFrame) -> None:
        """Overwrite one `partition` without staging. Use only if its existing rows need not survive a failure."""
        _cast_to_storage_schema(table, df).write.parquet(
            f"{self.root}/{_partition_dir(table, partition)}", "overwrite"
        )
        self._refresh(table)

    def merge_small_files(self, table: Table, partitions: Iterable[str]) -> None:
        """Rewrite any of `partitions` that have accumulated too many small files. All of them must exist."""

        def is_fragmented(partition: str) -> bool:
            file_count, total_bytes = self._root.usage(_partition_dir(table, partition))
            return file_count > max(MAX_SMALL_FILES, total_bytes / SMALL_FILE_BYTES)

        if fragmented_partitions := list(filter(is_fragmented, partitions)):
            self.replace(
                table,
                self.stored_rows(table, fragmented_partitions),
                fragmented_partitions,
            )

    def note(self, table: Table, partition: str, text: str) -> None:
        """Tag a partition with a short `text` marker, which persists until the partition is overwritten."""
        self._root.create(f"{_partition_dir(table, partition)}/{_NOTE}{text}")

    def notes(self, table: Table) -> set[tuple[str, str]]:
        """Return a (partition, text) pair for each marker in `table`."""
        path_parts = (
            path.split("/")[-2:]
            for path in self._root.matching(f"{_partition_dir(table, '*')}/{_NOTE}*")
        )
        return {
            (dir_name.removeprefix(f"{PARTITION_COL}="), marker.removeprefix(_NOTE))
            for dir_name, marker in path_parts
        }

    def _write_new(self, table: Table, partitioned_df: DataFrame) -> None:
        temp_name = make_temp_name()
        _partitioned_writer(table, partitioned_df).parquet(f"{self.root}/{temp_name}")
        self._root.reveal(temp_name, table.name)
        if not self.partitions(table):
            self.fill(
                table,
                table.first_partition,
                create_empty_df(self.spark, table.stored_types),
            )

    def _apply(self, table: Table, stage: str) -> None:
        """Commit the overwrite staged in the directory `stage`.

        If its partition manifest is missing, staging never completed and the table is left unchanged.
        """
        manifest = self._root.read_text(f"{stage}/partitions")
        if manifest is None:
            return
        schema = f"{table.stored_schema}, {PARTITION_COL} string"
        staged_df = read_materialized(
            self.spark, f"{self.root}/{stage}/rows", schema, gather=True
        )
        partitions_to_clear = set(manifest.split()).difference(
            staged_df.agg(F.collect_set(PARTITION_COL)).first()[0]
        )
        _partitioned_writer(table, staged_df).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path(table), "overwrite")
        empty_df = create_empty_df(self.spark, table.stored_types)
        run_concurrently(
            self.spark,
            lambda partition: self.fill(table, partition, empty_df),
            partitions_to_clear,
        )
        self._refresh(table)

    def _reader(self, table: Table) -> DataFrameReader:
        return self.spark.read.schema(table.stored_schema).option(
            "recursiveFileLookup", "true"
        )

    def _refresh(self, table: Table) -> None:
        session, view_name = _registered_views.get(self.path(table), (None, None))
        if session and session.catalog.tableExists(view_name):
            session.catalog.refreshTable(view_name)


def _partition_dir(table: Table, partition: str) -> str:
    return f"{table.name}/{PARTITION_COL}={partition}"


def _cast_to_storage_schema(table: Table, df: DataFrame) -> DataFrame:
    missing_metadata_cols = (
        table.stored_types.keys() - table.types.keys() - set(df.columns)
    )
    source_exprs = {
        name: "NULL" if name in missing_metadata_cols else name
        for name in table.stored_types
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {spark_type}) AS {name}"
            for name, spark_type in table.stored_types.items()
        )
    )


def _with_partition_column(table: Table, df: DataFrame) -> DataFrame:
    return _cast_to_storage_schema(table, df).selectExpr(
        "*", f"{table.partition} AS {PARTITION_COL}"
    )


def _partitioned_writer(
    table: Table, partitioned_df: DataFrame, shuffle: bool = True
) -> DataFrameWriter:
    # Unlike repartition, the rebalance hint splits a skewed partition across several tasks.
    output_df = (
        partitioned_df.hint("rebalance", PARTITION_COL) if shuffle else partitioned_df
    )
    return (
        output_df.sortWithinPartitions(PARTITION_COL, table.key[0])
        .write.partitionBy(PARTITION_COL)
        .options(**UNMARKED)
    )
