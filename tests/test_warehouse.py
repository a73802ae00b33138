import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path
from shutil import copytree
from types import SimpleNamespace

import pytest

from chainkpi import session
from chainkpi.operators.totals import RunningTotals, make_key_aggregator
from chainkpi.session import materialize, create_scratch_dir, side_by_side
from chainkpi.sources import warehouse as warehouse_module
from chainkpi.sources.broker import publish, read_messages
from chainkpi.sources.tables import GAS, SPECIAL_EVENTS
from chainkpi.sources.warehouse import Warehouse
from tests.support import (
    at,
    list_data_files,
    make_df,
    make_message_rows,
    collect_rows,
    stopping_at,
)

DAYS = ["2024-01-20", "2024-01-21", "2024-01-22"]


def events(spark, *days):
    return make_df(
        spark, SPECIAL_EVENTS.schema, [(at(days=day), f"day {day}") for day in days]
    )


def read_raw_parquet(warehouse, table):
    return warehouse.spark.read.parquet(warehouse.path(table)).select(*table.columns)


def test_empty_table_has_declared_schema(warehouse):
    before_create_df = warehouse.read(GAS)
    warehouse.create(GAS)
    for df in (before_create_df, warehouse.read(GAS), read_raw_parquet(warehouse, GAS)):
        assert df.dtypes == list(GAS.types.items()) and df.isEmpty()


def test_replace_overwrites_only_target_partitions(spark, warehouse):
    warehouse.append(SPECIAL_EVENTS, events(spark, 0, 1, 1, 2))
    untouched_files = list_data_files(warehouse, SPECIAL_EVENTS)[DAYS[2]]
    warehouse.replace(SPECIAL_EVENTS, events(spark, 1), DAYS[:2])
    assert collect_rows(read_raw_parquet(warehouse, SPECIAL_EVENTS)) == collect_rows(
        events(spark, 1, 2)
    )
    assert list_data_files(warehouse, SPECIAL_EVENTS)[DAYS[2]] == untouched_files
    assert not os.listdir(f"{warehouse.root}/_staged")


def test_replace_rejects_rows_outside_target_partitions(spark, warehouse):
    warehouse.append(SPECIAL_EVENTS, events(spark, 0, 1))
    with pytest.raises(Exception, match="outside the replaced partitions"):
        warehouse.replace(SPECIAL_EVENTS, events(spark, 1), DAYS[:1])
    with warehouse.writing(SPECIAL_EVENTS):
        assert collect_rows(warehouse.read(SPECIAL_EVENTS)) == collect_rows(
            events(spark, 0, 1)
        )


def test_next_writer_recovers_interrupted_replace_exactly_once(spark, warehouse):
    warehouse.append(SPECIAL_EVENTS, events(spark, 0, 1, 1))
    with stopping_at(Warehouse, "fill"):
        warehouse.replace(SPECIAL_EVENTS, events(spark, 1), DAYS[:2])
    for _ in range(2):
        with warehouse.writing(SPECIAL_EVENTS):
            warehouse.append(SPECIAL_EVENTS, events(spark, 0))
    assert collect_rows(warehouse.read(SPECIAL_EVENTS)) == collect_rows(
        events(spark, 0, 0, 1)
    )


def test_append_ignores_task_output_from_interrupted_append(spark, warehouse):
    warehouse.append(SPECIAL_EVENTS, events(spark, 0))
    table_path = Path(warehouse.path(SPECIAL_EVENTS))
    copytree(
        table_path / f"part={DAYS[0]}",
        table_path / "_temporary/0/task_1_0001_m_000000" / f"part={DAYS[1]}",
    )
    warehouse.append(SPECIAL_EVENTS, events(spark, 2))
    assert collect_rows(warehouse.read(SPECIAL_EVENTS)) == collect_rows(
        events(spark, 0, 2)
    )


def test_write_lock_is_exclusive_per_table_and_ignores_stale_locks(spark, warehouse):
    writer_log = []

    def hold_write_lock(writer_id):
        with Warehouse(spark, warehouse.root).writing(SPECIAL_EVENTS):
            writer_log.append(writer_id)
            time.sleep(0.05)
            writer_log.append(writer_id)

    with warehouse.writing(GAS), ThreadPoolExecutor() as pool:
        stale_lock = Path(warehouse.root, "_writers", "of-a-job-that-died")
        stale_lock.write_text(SPECIAL_EVENTS.name)
        os.utime(stale_lock, (0, 0))
        list(pool.map(hold_write_lock, range(4)))
    assert writer_log[::2] == writer_log[1::2] and len(writer_log) == 8


def test_merge_small_files_compacts_fragmented_partitions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_SMALL_FILES", 2)
    for days in ([0, 1], [0, 1], [0]):
        warehouse.append(SPECIAL_EVENTS, events(spark, *days))
    warehouse.merge_small_files(SPECIAL_EVENTS, DAYS[:2])
    assert [
        len(list_data_files(warehouse, SPECIAL_EVENTS)[day]) for day in DAYS[:2]
    ] == [1, 2]
    assert warehouse.read(SPECIAL_EVENTS).count() == 5


def test_running_totals_are_idempotent_across_compaction_and_failures(spark, warehouse):
    totals = RunningTotals(
        "sums",
        "name string, amount bigint",
        make_key_aggregator("name", amount="sum"),
        slots=3,
    )

    def add_batch(batch_id):
        totals.add(
            warehouse,
            make_df(spark, totals.schema, [("a", 10**batch_id)]),
            batch_id,
            f"batch-{batch_id}",
        )

    add_batch(0)
    first_batch_files = list_data_files(warehouse, totals.table)["0"]
    for batch_id in (1, 1, 2):
        add_batch(batch_id)
    assert list_data_files(warehouse, totals.table)["0"] == first_batch_files
    for method in ("fill", "note"):
        with stopping_at(Warehouse, method):
            add_batch(3)
    for batch_id in (2, 3, 3, 4):
        add_batch(batch_id)
    assert collect_rows(totals.read(warehouse)) == [("a", 11_111)]
    assert sorted(totals.recent_batches(warehouse)) == ["batch-2", "batch-3", "batch-4"]


def test_publish_is_idempotent_per_delivery_name(spark, tmp_path):
    for payload in ("first", "second"):
        publish(
            make_df(spark, "topic_messages", make_message_rows("T", [payload])),
            str(tmp_path),
            "run-1",
        )
    assert collect_rows(read_messages(spark, str(tmp_path)), "payload") == [("first",)]


def test_materialized_files_are_deleted_on_context_exit(spark):
    with ExitStack() as stack:
        df = materialize(spark.range(3), until=stack)
        files = [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]
        assert df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_materialize_gather_avoids_shuffle_only_for_small_data(spark, monkeypatch):
    def materialize_and_group():
        return materialize(
            spark.range(100, numPartitions=4).selectExpr("id % 2 AS odd"), gather=True
        ).groupBy("odd")

    under_limit_df = materialize_and_group().count()
    monkeypatch.setattr(session, "MAX_GATHERED_BYTES", 100)
    over_limit_df = materialize_and_group().count()
    assert [
        "Exchange" in df._jdf.queryExecution().simpleString()
        for df in (under_limit_df, over_limit_df)
    ] == [False, True]
    assert (
        collect_rows(under_limit_df)
        == collect_rows(over_limit_df)
        == [(0, 50), (1, 50)]
    )


def test_concurrent_step_failure_is_raised_after_other_steps_finish(spark):
    with pytest.raises(ZeroDivisionError), side_by_side(spark) as submit:
        submit(lambda: 1 / 0)
        slow_future = submit(lambda: time.sleep(0.2))
    assert slow_future.done()


def test_append_skips_shuffle_only_for_few_known_partitions(spark, warehouse):
    for day, known_partitions in ((0, DAYS[:1]), (1, None)):
        warehouse.append(
            SPECIAL_EVENTS,
            events(spark, day).union(events(spark, day)),
            known_partitions,
        )
    assert [
        len(list_data_files(warehouse, SPECIAL_EVENTS)[day]) for day in DAYS[:2]
    ] == [2, 1]
    assert collect_rows(warehouse.read(SPECIAL_EVENTS)) == collect_rows(
        events(spark, 0, 0, 1, 1)
    )


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}), "rows")
