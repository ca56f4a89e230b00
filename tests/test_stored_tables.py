"""Test that stored tables accept out-of-order batches and apply updates atomically."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyforge.jobs import get_reference_sql
from tallyforge.jobs.quote_storage import LatestQuotesTable
from tallyforge.sources import stored
from tallyforge.sources.local import create_dataframe
from tallyforge.sources.stored import (
    MIN_FOLDERS_TO_COMPACT,
    StreamProgress,
    StoredTables,
    keep_all,
    sum_by,
)
from tallyforge.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows, plan_of


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: StoredTables(
        spark, str(tmp_path), {"totals": sum_by("key"), "log": keep_all}
    )


def add(store, rows):
    batch_df = create_dataframe(store.spark, rows, "key bigint, n int")
    with store.update() as merge:
        merge("totals", batch_df)


def folders_read(store):
    return {Path(path).parent for path in store.read("totals").inputFiles()}


def test_interrupted_update_leaves_tables_unchanged(spark, reopen):
    add(reopen(), [(1, 1)])

    with pytest.raises(InterruptedError), reopen().update(
        StreamProgress("stream", 7)
    ) as merge:
        merge("totals", create_dataframe(spark, [(1, 100)], "key bigint, n int"))
        merge("log", spark.range(1))
        raise InterruptedError

    store = reopen()
    assert_same_rows(store.read("totals"), [(1, 1)])
    assert store.progress == StreamProgress() and len(store.unused_folders()) == 2
    with pytest.raises(LookupError):
        store.read("log")


def test_small_batches_do_not_rewrite_large_table(reopen, monkeypatch):
    monkeypatch.setattr(stored, "MAX_WAITING_FOLDERS", MIN_FOLDERS_TO_COMPACT + 2)
    store = reopen()
    add(store, [(key, 1) for key in range(20_000)])
    (base_dir,) = folders_read(store)

    for _ in range(MIN_FOLDERS_TO_COMPACT + 1):
        add(store, [(0, 1)])

    assert base_dir in folders_read(store) and not store.unused_folders()
    assert_same_rows(
        store.read("totals").filter("n > 1"), [(0, MIN_FOLDERS_TO_COMPACT + 2)]
    )

    add(store, [(0, 1)])

    assert base_dir in folders_read(store) and len(folders_read(store)) == 2
    assert_same_rows(
        store.read("totals").filter("n > 1"), [(0, MIN_FOLDERS_TO_COMPACT + 3)]
    )


def test_read_after_small_merge_shuffles_only_changed_keys(reopen, monkeypatch):
    store = reopen()
    add(store, [(key, 1) for key in [None, *range(20_000)]])
    add(store, [(None, 1), (5, 2), (-1, 3)])
    expected = {key: 1 for key in range(20_000)} | {None: 2, 5: 3, -1: 3}

    unchanged_rows_plan, _ = plan_of(store.read("totals")).split("FileScan", 1)

    assert "LeftAnti" in unchanged_rows_plan and " Exchange " not in unchanged_rows_plan
    assert_same_rows(store.read("totals"), expected.items())
    monkeypatch.setattr(stored, "MAX_BROADCAST_CHANGES", 2)
    assert "Broadcast" not in plan_of(store.read("totals"))
    assert_same_rows(store.read("totals"), expected.items())


def test_batches_exceeding_base_table_size_trigger_full_compaction(reopen):
    for _ in range(MIN_FOLDERS_TO_COMPACT + 1):
        add(reopen(), [(1, 1), (None, 2)])

    assert len(folders_read(reopen())) == 1
    assert_same_rows(
        reopen().read("totals"),
        [(1, MIN_FOLDERS_TO_COMPACT + 1), (None, 2 * MIN_FOLDERS_TO_COMPACT + 2)],
    )


def test_compaction_removes_read_shuffle_and_preserves_snapshots(reopen):
    store = reopen()
    add(store, [(1, 1)])
    snapshot_df = store.read("totals")
    add(store, [(1, 2)])

    store.compact()

    assert "Exchange" not in plan_of(store.read("totals"))
    assert_same_rows(store.read("totals"), [(1, 3)])
    assert_same_rows(snapshot_df, [(1, 1)])


def test_concurrent_writer_cannot_overwrite_committed_update(reopen):
    first_writer, second_writer = reopen(), reopen()
    add(first_writer, [(1, 1)])

    with pytest.raises(FileExistsError):
        add(second_writer, [(2, 2)])
    assert_same_rows(reopen().read("totals"), [(1, 1)])


def test_batch_with_mismatched_schema_is_rejected(spark, reopen):
    add(reopen(), [(1, 1)])

    with pytest.raises(
        ValueError, match="stored table has"
    ), reopen().update() as merge:
        merge("totals", create_dataframe(spark, [("1", 1)], "key string, n int"))


def test_quote_upsert_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    quotes_df = read_table(spark, odd_dir, "prices")

    for batch_id in (2, 0, 2, 1, 0, 1):
        LatestQuotesTable(spark, str(tmp_path)).merge(
            quotes_df.filter(F.pmod("quote_id", F.lit(3)) == batch_id)
        )

    assert_matches_sql(
        LatestQuotesTable(spark, str(tmp_path)).read(),
        get_reference_sql("price_corrections_upsert"),
        odd_dir,
    )
