"""Load a batch of messages or rows into the warehouse, applying each table's write strategy and logging errors.

Every step is idempotent, so a partially loaded batch can be retried safely.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import datetime
from functools import partial
from operator import call
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainkpi.operators import inserts
from chainkpi.operators.block_merges import BLOCK_TABLES, plan_block_merge
from chainkpi.operators.inserts import REMOVED_CREDITS, ROUTES, Route
from chainkpi.operators.keyed import TARGET, union_all
from chainkpi.operators.merges import (
    append_new_rows,
    prepare_candidates,
    merge_into,
    plan_insert,
)
from chainkpi.operators.messages import filter_by_topics
from chainkpi.session import (
    StageFn,
    materialize,
    materialize_union,
    run_concurrently,
    side_by_side,
)
from chainkpi.sources.tables import (
    ERROR_LOG,
    ETH_BLOCKS,
    GAS,
    HEALTH_LOG,
    TOKEN_SYMBOLS,
    Table,
)
from chainkpi.sources.warehouse import Warehouse

# Duplicate symbols and gas quotes are expected, so they are not logged as errors.
_SKIP_DUPLICATE_LOG_TABLES = (TOKEN_SYMBOLS, GAS)
# Invalid tokens are already logged for the token fact table, and invalid rows for the log tables are not logged.
_SKIP_INVALID_LOG_TABLES = (TOKEN_SYMBOLS, HEALTH_LOG, ERROR_LOG)


class _WritePlan(NamedTuple):
    """The error log rows to insert and delete, and the table writes to run.

    Writes that overwrite data the log rows are derived from must go in `after_log`.
    """

    logged: Sequence[DataFrame] = ()
    withdrawn: Sequence[DataFrame] = ()
    beside_log: Sequence[Callable[[], None]] = ()
    after_log: Sequence[Callable[[], None]] = ()


# Builds a write plan from the valid rows for a group of tables.
_WriteStrategy = Callable[[Warehouse, Sequence[Table], DataFrame, StageFn], _WritePlan]


def load_messages(
    warehouse: Warehouse, messages: DataFrame, routes: Sequence[Route] = ROUTES
) -> None:
    """Load `messages` into the target tables of `routes`. Nothing is written if no message matches a route."""
    with _split_by_topic(messages, routes) as (messages, routes):
        if routes:
            _load_tables(
                warehouse,
                inserts.get_target_tables(routes),
                lambda table: inserts.candidates_from_messages(messages, table, routes),
            )


def load_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, sent_at: datetime
) -> None:
    """Bulk load `df`, which has the columns of the KPI `table`, using the same rules as for messages."""
    _load_tables(
        warehouse, [table], lambda _: inserts.candidates_from_rows(df, table, sent_at)
    )


@contextmanager
def _split_by_topic(
    messages: DataFrame, routes: Sequence[Route]
) -> Iterator[tuple[DataFrame, list[Route]]]:
    """Yield the messages, arranged so that filtering on one topic skips the rest, and the routes that have messages."""
    messages = filter_by_topics(messages, (route.topic for route in routes))
    if len(routes) == 1:
        yield messages, [] if messages.isEmpty() else list(routes)
        return
    messages = messages.sortWithinPartitions("topic").persist()
    try:
        (present_topics,) = messages.agg(F.collect_set("topic")).first()
        yield messages, [
            route for route in routes if route.topic.name in present_topics
        ]
    finally:
        messages.unpersist()


def _load_tables(
    warehouse: Warehouse,
    target_tables: Sequence[Table],
    get_candidates: Callable[[Table], DataFrame],
) -> None:
    """Stage and validate the candidates for each write strategy, starting each write as soon as it is safe."""
    run_parallel = partial(run_concurrently, warehouse.spark)

    def plan_and_start_writes(strategy: _WriteStrategy) -> _WritePlan:
        tables = [
            table for table in target_tables if _get_write_strategy(table) is strategy
        ]
        candidate_dfs = run_parallel(
            (
                (lambda table: prepare_candidates(table, get_candidates(table)))
                if strategy is _plan_insert_if_absent
                else get_candidates
            ),
            tables,
        )
        candidates = materialize_union(
            {table.name: df for table, df in zip(tables, candidate_dfs)},
            TARGET,
            exit_stack,
            gather=True,
        )
        invalid_log_df = inserts.to_rejection_log_rows(
            candidates.filter(_target_filter(tables, _SKIP_INVALID_LOG_TABLES)).filter(
                "reason IS NOT NULL"
            )
        )
        plan = strategy(warehouse, tables, candidates.filter("reason IS NULL"), stage)
        for write in plan.beside_log:
            submit(write)
        return plan._replace(logged=[invalid_log_df, *plan.logged])

    output_tables = [table for table in target_tables if table is not ERROR_LOG]
    with ExitStack() as exit_stack, warehouse.writing(
        *output_tables, *BLOCK_TABLES * (ETH_BLOCKS in target_tables)
    ):
        stage = partial(materialize, until=exit_stack, gather=True)
        with side_by_side(warehouse.spark) as submit:
            plans = run_parallel(
                plan_and_start_writes,
                dict.fromkeys(map(_get_write_strategy, target_tables)),
            )
            combined_plan = _WritePlan(
                *([item for items in field for item in items] for field in zip(*plans))
            )
            _write_error_log(warehouse, combined_plan, stage)
        run_parallel(call, combined_plan.after_log)


def _get_write_strategy(table: Table) -> _WriteStrategy:
    if table in (ERROR_LOG, REMOVED_CREDITS):
        return _plan_log_only
    return {ETH_BLOCKS: _plan_block_upsert, HEALTH_LOG: _plan_heartbeat_upsert}.get(
        table, _plan_insert_if_absent
    )


def _plan_insert_if_absent(
    warehouse: Warehouse, tables: Sequence[Table], valid: DataFrame, stage: StageFn
) -> _WritePlan:
    _, rejected_df, replaced_by_table, write = plan_insert(
        warehouse, tables, valid, stage
    )
    replaced_dfs = [
        df
        for table, df in replaced_by_table.items()
        if table not in _SKIP_DUPLICATE_LOG_TABLES
    ]
    log_dfs = [
        _to_duplicate_log_rows(df)
        for df in (
            rejected_df.filter(_target_filter(tables, _SKIP_DUPLICATE_LOG_TABLES)),
            *replaced_dfs,
        )
    ]
    return (
        _WritePlan(log_dfs, after_log=[write])
        if replaced_dfs
        else _WritePlan(log_dfs, beside_log=[write])
    )


def _plan_block_upsert(
    warehouse: Warehouse, tables: Sequence[Table], valid: DataFrame, stage: StageFn
) -> _WritePlan:
    def to_log_rows(df: DataFrame | None) -> list[DataFrame]:
        return (
            []
            if df is None
            else [_to_duplicate_log_rows(df.withColumn(TARGET, F.lit(ETH_BLOCKS.name)))]
        )

    merge_plan = plan_block_merge(warehouse, valid, stage)
    return _WritePlan(
        to_log_rows(merge_plan.refused),
        to_log_rows(merge_plan.pardoned),
        [merge_plan.write],
        [merge_plan.remember],
    )


def _plan_heartbeat_upsert(
    warehouse: Warehouse, tables: Sequence[Table], valid: DataFrame, stage: StageFn
) -> _WritePlan:
    def merge_latest_pings(existing_df: DataFrame, pings: DataFrame) -> DataFrame:
        return existing_df.unionByName(pings).groupBy("api").agg(inserts.last_ping())

    return _WritePlan(
        beside_log=[
            partial(
                merge_into,
                warehouse,
                HEALTH_LOG,
                valid.select(*HEALTH_LOG.columns),
                merge_latest_pings,
            )
        ]
    )


def _plan_log_only(
    warehouse: Warehouse, tables: Sequence[Table], valid: DataFrame, stage: StageFn
) -> _WritePlan:
    return _WritePlan([valid.select(*ERROR_LOG.columns)] if ERROR_LOG in tables else [])


def _write_error_log(warehouse: Warehouse, plan: _WritePlan, stage: StageFn) -> None:
    """Apply the plan's error log deletes and inserts, deduplicating so that each row is logged only once."""

    def delete_matching(existing_df: DataFrame, deletes_df: DataFrame) -> DataFrame:
        return existing_df.join(deletes_df, list(ERROR_LOG.key), "left_anti")

    with warehouse.writing(ERROR_LOG):
        for df in plan.withdrawn:
            merge_into(warehouse, ERROR_LOG, df, delete_matching)
        append_new_rows(warehouse, ERROR_LOG, union_all(plan.logged), stage)


def _to_duplicate_log_rows(rejected_df: DataFrame) -> DataFrame:
    return inserts.to_rejection_log_rows(
        rejected_df.withColumn("reason", F.lit("duplicate_key"))
    )


def _target_filter(tables: Sequence[Table], exclude: Sequence[Table] = ()) -> Column:
    return F.col(TARGET).isin([table.name for table in tables if table not in exclude])
