"""Incremental running totals whose update cost scales with batch size rather than table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainkpi.sources.tables import Table
from chainkpi.sources.warehouse import Warehouse

_COMPACTED_PARTITION = "-1"


@dataclass(frozen=True)
class RunningTotals:
    """A table that stores each batch's subtotals in a separate partition and merges them on read.

    `combine` must give the same result whether or not parts of its input are pre-aggregated. Batches are written
    to a ring buffer of `slots` partitions. When it is full, older batches are merged into one compacted partition.
    """

    name: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    slots: int = 64

    @property
    def table(self) -> Table:
        return Table(
            self.name, f"slot int, {self.schema}", key=("slot",), tracks_arrival=False
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.combine(warehouse.read(self.table)).select(*self.table.values)

    def recent_batches(self, warehouse: Warehouse) -> list[str]:
        """Return the names of the batches not yet compacted, which always include the latest batch."""
        return [batch_name for _, batch_name in warehouse.notes(self.table)]

    def add(
        self, warehouse: Warehouse, df: DataFrame, batch_number: int, batch_name: str
    ) -> None:
        """Add `df` to the totals, unless `batch_name` is already in `recent_batches`. Batch numbers must be sequential."""
        table = self.table
        slot = str(batch_number % self.slots)
        with warehouse.writing(table):
            batch_by_slot = dict(warehouse.notes(table))
            if batch_by_slot.get(slot) == batch_name:
                return
            if slot in batch_by_slot:
                slots_to_compact = batch_by_slot.keys() - {
                    str((batch_number - 1) % self.slots)
                } | {_COMPACTED_PARTITION, slot}
                warehouse.replace(
                    table,
                    self._subtotals(
                        warehouse.stored_rows(table, slots_to_compact),
                        _COMPACTED_PARTITION,
                    ),
                    slots_to_compact,
                )
            warehouse.fill(table, slot, self._subtotals(df, slot))
            warehouse.note(table, slot, batch_name)

    def _subtotals(self, df: DataFrame, slot: str) -> DataFrame:
        return self.combine(df).withColumn("slot", F.lit(int(slot)))


def make_key_aggregator(
    *key_cols: str, **agg_functions: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that groups by `key_cols` and applies each column's aggregate, such as sum, min or max."""
    agg_exprs = [
        f"{function}({column}) AS {column}"
        for column, function in agg_functions.items()
    ]
    return lambda df: df.groupBy(*key_cols).agg(*map(F.expr, agg_exprs))
