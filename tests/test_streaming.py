"""Test that streaming and polling match batch results regardless of delivery order or interruptions."""

from collections import defaultdict
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tallyhawk.operational.lake import lake_table, denormalize_entries
from tallyhawk.operational.reports import ROLLUP_KEY
from tallyhawk.operators.merge import PreparedMerge
from tallyhawk.sources.catalog import FileCatalog
from tallyhawk.sources.frames import create_small_df
from tallyhawk.streaming import changes
from tallyhawk.streaming.decisions import sync_audit_status
from tallyhawk.streaming.feed import read_feed
from tallyhawk.streaming.polling import (
    Cursor,
    poll_inserts,
    make_range_reader,
    refetch_keys,
)
from tallyhawk.streaming.queries import table_fingerprint
from tests.helpers import (
    assert_same_rows,
    get_data_file_mtimes,
    get_final_plan,
    read_table,
    run_named_sql,
    values,
    write_table,
)
from tests.rows import (
    NOW,
    CATEGORY_RULES,
    make_change,
    make_entry,
    make_payee,
    make_spender,
)

LOOKUP_TABLES = {
    "spenders": [make_spender()],
    "payees": [make_payee()],
    "category_rules": CATEGORY_RULES,
}


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that writes each list of rows to a file and streams all files so far, one per micro-batch."""
    file_ids = count()

    def write_and_stream(table, *batches):
        for rows in batches:
            staging_path = tmp_path / "feed" / ".landing"
            write_table(staging_path, table, rows)
            staging_path.rename(staging_path.with_name(f"{next(file_ids)}.parquet"))
        return read_feed(spark, str(tmp_path / "feed"), table, files_per_batch=1)

    return write_and_stream


def fail_on_first_merge(when: str):
    original_apply = PreparedMerge.apply

    def apply_with_failure(merge):
        if when == "after":
            original_apply(merge)
        raise OSError("stopped")

    return mock.patch.object(PreparedMerge, "apply", apply_with_failure)


def test_lake_sync_handles_late_duplicate_and_out_of_order_changes(
    store, inputs, settings, land
):
    source = inputs(
        expense_entries=[make_entry(1, year=2023), make_entry(2)], **LOOKUP_TABLES
    )
    latest_update = make_change(5, 1, "50", 2024, party=None)
    insert = make_change(2, 3, "30", 2019)
    changes.sync_lake(
        land("entry_changes", [latest_update, insert]), source, store, settings
    )
    late_stream = land(
        "entry_changes",
        [make_change(4, 1, "40", 2023), insert, make_change(9, 2, "90", spender_id=8)],
    )
    lake = changes.sync_lake(late_stream, source, store, settings)
    assert values(lake, "entry_id", "net_amount", "period_year", "party") == [
        (1, 50, 2024, None),
        (2, 100, 2024, "RED"),
        (3, 30, 2019, "RED"),
    ]
    assert "PartitionFilters: [isnotnull(period_year" in get_final_plan(
        lake.filter("period_year = 2019")
    )


def test_running_stream_picks_up_new_files_and_lookup_updates(
    spark, store, inputs, settings, land
):
    source = inputs(expense_entries=[make_entry(1)], **LOOKUP_TABLES)
    stream = land("entry_changes", [make_change(1, 2)])

    def deliver_while_running(query):
        query.processAllAvailable()
        write_table(
            Path(source.folder, "spenders.parquet"),
            "spenders",
            [make_spender(1), make_spender(2)],
        )
        land("entry_changes", [make_change(2, 3, spender_id=2)])
        # Call twice: the active trigger may have listed the directory before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()

    with mock.patch.object(StreamingQuery, "awaitTermination", deliver_while_running):
        lake = changes.sync_lake(
            stream, source, store, settings, every="200 milliseconds"
        )
    assert values(lake, "entry_id", "spender_name") == [
        (1, "Member 1"),
        (2, "Member 1"),
        (3, "Member 2"),
    ]


def test_late_entries_are_written_to_their_year_partition(spark, store, inputs, land):
    batches = [make_change(1, 1, "10", 2024)], [
        make_change(2, 3, "30", 2021),
        make_change(3, 4, "40", 2026),
    ]
    source = inputs(
        expense_entries=[make_entry(1, year=2019), make_entry(2)],
        entry_changes=sum(batches, []),
    )
    replica = changes.sync_replica(land("entry_changes", *batches), source, store)
    assert values(
        changes.summarise_changes_by_year(
            source.read("expense_entries"), replica, source.read("entry_changes")
        )
    ) == [
        (2019, 0, 0, 0, 0, 0, 1),
        (2021, 1, 30, 1, 1, 0, 0),
        (2024, 2, 110, 0, 0, 1, 0),
        (2026, 1, 40, 1, 0, 0, 0),
    ]
    assert spark.read.parquet(f"{store.root}/ledger_replica/period_year=2019").isEmpty()


@pytest.mark.parametrize("when", ["before", "after"])
def test_rollup_does_not_double_count_changes_after_restart(
    spark, store, awkward, land, when
):
    source = FileCatalog(spark, awkward)
    change_rows = read_table(awkward, "entry_changes")
    stream = land("entry_changes", change_rows[::2], change_rows[1::2])
    with fail_on_first_merge(when), pytest.raises(StreamingQueryException):
        changes.sync_rollup(stream, source, store)
    amounts_by_key = defaultdict(list)
    for row in run_named_sql(awkward, "change_merge"):
        amounts_by_key[tuple(row[name] for name in ROLLUP_KEY)].append(
            row["net_amount"]
        )
    expected = [
        (*key, len(amounts), sum(amounts)) for key, amounts in amounts_by_key.items()
    ]
    assert_same_rows(changes.sync_rollup(stream, source, store).collect(), expected)


def test_rollup_drops_year_with_no_remaining_entries(store, inputs, land):
    source = inputs(expense_entries=[make_entry(1, year=2019)])
    rollup = changes.sync_rollup(
        land("entry_changes", [make_change(1, 1, "7", 2024)]), source, store
    )
    assert values(rollup, "period_year", "entry_count", "spend") == [(2024, 1, 7)]


def test_rollup_batch_aggregates_only_changed_entries(store, inputs, land):
    source = inputs(expense_entries=[make_entry(entry_id) for entry_id in range(50)])
    changes.sync_rollup(land("entry_changes", []), source, store)
    input_counts = []
    original_rollup = changes.monthly_rollup

    def rollup_spy(entries):
        input_counts.append(entries.count())
        return original_rollup(entries)

    with mock.patch.object(changes, "monthly_rollup", rollup_spy):
        rollup = changes.sync_rollup(
            land("entry_changes", [make_change(1, 7, "1"), make_change(2, 99, "2")]),
            source,
            store,
        )
    assert (values(rollup, "entry_count", "spend"), sorted(input_counts)) == (
        [(51, 4903)],
        [1, 2],
    )


def test_audit_status_does_not_double_count_decisions_after_restart(
    spark, store, awkward, land
):
    decisions = sorted(
        read_table(awkward, "audit_decisions"),
        key=lambda row: row["recorded_at"],
        reverse=True,
    )
    stream = land("audit_decisions", decisions[:40], decisions[40:])
    snapshots = FileCatalog(spark, awkward).read("alert_snapshots")
    with fail_on_first_merge("after"), pytest.raises(StreamingQueryException):
        sync_audit_status(stream, snapshots, store)
    status = sync_audit_status(stream, snapshots, store)
    expected = [
        tuple(row[name] for name in status.columns)
        for row in run_named_sql(awkward, "latest_decisions")
    ]
    assert_same_rows(status.collect(), expected)


def test_polling_resumes_from_cursor_and_refetch_does_not_advance_it(
    spark, store, inputs
):
    def make_source_ledger(*entries):
        source = inputs(expense_entries=entries, **LOOKUP_TABLES)
        return denormalize_entries(source.read("expense_entries"), source)

    lake = lake_table(store)
    cursor = Cursor(store, "lake")
    ledger = make_source_ledger(
        make_entry(1),
        make_entry(5),
        make_entry(6, spender_id=8),
        make_entry(7),
        make_entry(9),
    )
    with mock.patch.object(Cursor, "save", side_effect=OSError), pytest.raises(OSError):
        poll_inserts(make_range_reader(ledger), lake, cursor, 2, NOW, start=1)
    assert (cursor.position(), values(lake.read(), "entry_id")) == (None, [5, 7])
    assert poll_inserts(make_range_reader(ledger), lake, cursor, 2, NOW, start=1) == 9
    assert Cursor(store, "another").position() is None

    mtimes_before = get_data_file_mtimes(store.root)
    updated_ledger = make_source_ledger(
        make_entry(1, "11"),
        make_entry(5, "55", 2023),
        make_entry(7, "77"),
        make_entry(9),
    )
    assert (
        poll_inserts(
            make_range_reader(updated_ledger), lake, cursor, 2, datetime(2027, 1, 1)
        )
        == 9
    )
    assert get_data_file_mtimes(store.root) == mtimes_before

    refetched_df = refetch_keys(
        updated_ledger,
        lake,
        create_small_df(spark, [(1,), (5,), (5,)], "entry_id bigint"),
    )
    assert values(refetched_df, "entry_id", "old_net_amount", "net_amount") == [
        (5, 100, 55)
    ]
    assert (cursor.position(), values(lake.read(), "entry_id", "net_amount")) == (
        9,
        [(5, 55), (7, 100), (9, 100)],
    )


def test_fingerprint_detects_swapped_values_and_is_stable_on_replay(spark, inputs):
    swap_changes = [make_change(1, 1, "2"), make_change(2, 2, "1")]
    catalog = inputs(
        expense_entries=[make_entry(1, "1"), make_entry(2, "2")],
        entry_changes=swap_changes,
    )
    states = {
        row.table_state: row
        for row in table_fingerprint(spark, catalog.folder).collect()
    }
    assert {row[1:3] for row in states.values()} == {(2, 3)}
    fingerprints = {name: row.fingerprint for name, row in states.items()}
    assert (
        fingerprints["source"]
        == fingerprints["reloaded"]
        != fingerprints["merged"]
        == fingerprints["replayed"]
    )
