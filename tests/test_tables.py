"""Tests for output table idempotency and failure recovery."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyhawk.errors import (
    ConfigurationError,
    IncompleteWrite,
    MissingInputError,
    SchemaMismatchError,
)
from tallyhawk.operators.merge import ROWS_PER_BLOCK, KeyedTable
from tallyhawk.sources import files, tables
from tallyhawk.sources.catalog import FileCatalog
from tallyhawk.sources.files import write_text_file
from tallyhawk.sources.frames import create_small_df
from tallyhawk.sources.tables import Table
from tallyhawk.sources.workspace import new_scratch_path, get_checkpoint_dir
from tallyhawk.warehouse.export import export_views
from tests.helpers import get_data_file_mtimes, values

SCHEMA = "id bigint, year int"
CHANGE_SCHEMA = "id bigint, year int, note string, change_seq bigint"


def inject_task_failure(df):
    return df.repartition(2).withColumn(
        "id", F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error("down"))
    )


@pytest.mark.parametrize("partition_by", [[], ["year"]])
def test_replace_drops_stale_rows_and_preserves_data_on_failure(
    spark, store, partition_by
):
    table = store.table("t", SCHEMA, partition_by)
    assert table.read().isEmpty()
    assert table.replace(create_small_df(spark, [(1, 2023), (2, 2024)], SCHEMA)) == 2
    with pytest.raises(SparkRuntimeException):
        table.replace(
            inject_task_failure(create_small_df(spark, [(3, 2023), (9, 2024)], SCHEMA))
        )
    assert values(table.read()) == [(1, 2023), (2, 2024)]
    table.replace(create_small_df(spark, [(4, 2024)], SCHEMA))
    assert values(spark.read.parquet(table.path)) == [(4, 2024)]
    assert table.replace(create_small_df(spark, [], SCHEMA)) == 0
    assert table.read().isEmpty()


@pytest.mark.parametrize(
    ("schema", "fault"),
    [
        ("id bigint", "year is missing"),
        ("id bigint, yr int", "yr is not declared"),
        ("id int, year int", "id is int, not bigint"),
    ],
)
def test_replace_rejects_schema_mismatch(spark, store, schema, fault):
    with pytest.raises(SchemaMismatchError, match=fault):
        store.table("t", SCHEMA).replace(create_small_df(spark, [], schema))
    with pytest.raises(MissingInputError):
        store.table("t", SCHEMA).read_existing()


def test_save_rejects_directory_with_unrelated_files(spark, store):
    unrelated_file = Path(store.root, "t", "letter.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("not a table")
    with pytest.raises(ConfigurationError, match="not part of a table"):
        store.save("t", spark.range(1))
    assert unrelated_file.exists()


def test_partial_initial_load_does_not_mark_table_as_created(spark, store):
    table = store.table("t", SCHEMA, ["year"])
    df = create_small_df(spark, [(1, 2023), (2, 2024)], SCHEMA)
    original_write = tables._write

    def fail_after_first_partition(df, *args):
        original_write(df.filter("year = 2023"), *args)
        raise OSError("stopped")

    with mock.patch.object(tables, "_write", fail_after_first_partition), pytest.raises(
        OSError
    ):
        table.replace(df)
    assert table.exists() and not table.was_created()
    table.replace(df)
    assert table.was_created()


def test_log_append_is_atomic_and_preserves_existing_files(spark, store):
    log = store.log("log", SCHEMA)
    log.append(create_small_df(spark, [(1, 2023)], SCHEMA))
    initial_mtimes = get_data_file_mtimes(log.path)
    with pytest.raises(SparkRuntimeException):
        log.append(
            inject_task_failure(create_small_df(spark, [(3, 2023), (9, 2024)], SCHEMA))
        )
    assert log.append(create_small_df(spark, [(2, 2023)], SCHEMA)) == 1
    assert values(log.read()) == [(1, 2023), (2, 2023)]
    assert initial_mtimes.items() <= get_data_file_mtimes(log.path).items()


@pytest.fixture
def keyed(spark, store) -> KeyedTable:
    table = KeyedTable(
        store,
        "keyed",
        "id bigint, year int, note string",
        "id",
        ("year",),
        keys_per_block=10,
    )
    assert (
        table.merge(
            create_small_df(
                spark,
                [(1, 2019, "a", 1), (2, 2024, "b", 2), (25, 2024, "c", 3)],
                CHANGE_SCHEMA,
            )
        )
        == 3
    )
    return table


def test_merge_moves_rows_across_partitions_and_rewrites_only_affected_blocks(
    spark, keyed
):
    unaffected_mtimes = get_data_file_mtimes(f"{keyed.table.path}/year=2024/id_block=2")
    keyed.merge(
        create_small_df(
            spark,
            [(1, 2023, "stale", 4), (1, 2024, None, 5), (3, 2024, "new", 6)],
            CHANGE_SCHEMA,
        )
    )
    assert values(keyed.read()) == [
        (1, 2024, None),
        (2, 2024, "b"),
        (3, 2024, "new"),
        (25, 2024, "c"),
    ]
    assert spark.read.parquet(f"{keyed.table.path}/year=2019").isEmpty()
    assert (
        unaffected_mtimes
        and get_data_file_mtimes(f"{keyed.table.path}/year=2024/id_block=2")
        == unaffected_mtimes
    )


def test_merge_is_noop_for_stale_duplicate_or_empty_changes(spark, keyed):
    initial_mtimes = get_data_file_mtimes(keyed.table.path)
    assert (
        keyed.merge(
            create_small_df(
                spark, [(2, 2020, "late", 1), (25, 2024, "c", 3)], CHANGE_SCHEMA
            )
        )
        == 0
    )
    assert keyed.merge(create_small_df(spark, [], CHANGE_SCHEMA)) == 0
    assert get_data_file_mtimes(keyed.table.path) == initial_mtimes


def test_merge_applies_unsequenced_row_and_still_ignores_stale_changes(spark, keyed):
    keyed.merge(
        create_small_df(spark, [(25, 2024, "polled", None)], CHANGE_SCHEMA).drop(
            "change_seq"
        )
    )
    keyed.merge(create_small_df(spark, [(25, 2024, "late", 2)], CHANGE_SCHEMA))
    assert values(keyed.read().filter("id = 25"), "note") == ["polled"]


@contextmanager
def stopping(owner, name: str, after: int) -> Iterator[None]:
    """Patch a function to fail once `after` calls have been made, and assert that the block raises that OSError."""
    original = getattr(owner, name)
    call_counter = count()

    def call_or_fail(*args, **kwargs):
        if next(call_counter) >= after:
            raise OSError("stopped")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, call_or_fail), pytest.raises(
        OSError, match="stopped"
    ):
        yield


def interrupt_merge_during_file_swap(keyed: KeyedTable, batch_df) -> None:
    with stopping(files, "move", 0):
        keyed.merge(batch_df)


# Fail after staging, after truncating one or all partitions, and after moving one or all files.
FAILURE_POINTS = [
    (tables, "_write", 1),
    (tables, "_write", 2),
    (files, "move", 0),
    (files, "move", 1),
    (Table, "_set_mark", 0),
]


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_merge_interrupted_during_file_swap_loses_no_data(spark, keyed, stop):
    batch_df = create_small_df(
        spark, [(1, 2024, "moved", 9), (25, 2024, "changed", 10)], CHANGE_SCHEMA
    )
    expected_rows = [(1, 2024, "moved"), (2, 2024, "b"), (25, 2024, "changed")]
    with stopping(*stop):
        keyed.merge(batch_df)
    assert values(keyed.read()) == expected_rows
    assert keyed.merge(batch_df) == 0
    assert (
        values(spark.read.parquet(keyed.table.path), "id", "year", "note")
        == expected_rows
    )


@pytest.mark.parametrize("stop", [FAILURE_POINTS[0], *FAILURE_POINTS[2:]])
def test_interrupted_replace_never_reads_as_empty(spark, store, stop):
    store.save("t", spark.range(3))
    with stopping(*stop):
        store.table("t").replace(spark.range(0, 5, numPartitions=2), "second")
    assert (values(store.table("t").read()), store.table("t").mark()) == (
        [0, 1, 2, 3, 4],
        "second",
    )


def test_merge_write_volume_scales_with_batch_not_table(spark, store):
    table = KeyedTable(store, "large", SCHEMA, "id", ("year",))
    table.replace(
        spark.range(0, 100 * 6 * ROWS_PER_BLOCK, 100).selectExpr("id", "2024 AS year")
    )
    initial_mtimes = get_data_file_mtimes(table.table.path)
    original_write = tables._write
    write_results = []

    def record_write(*args):
        write_results.append(original_write(*args))
        return write_results[-1]

    with mock.patch.object(tables, "_write", record_write):
        reopened = KeyedTable(store, "large", SCHEMA, "id", ("year",))
        reopened.merge(create_small_df(spark, [(1, 2024), (10**12, 2024)], SCHEMA))
        assert (
            len(initial_mtimes) >= 6
            and initial_mtimes.items() <= get_data_file_mtimes(table.table.path).items()
        )
        assert sum(write.rows for write in write_results) == 2
        reopened.merge(create_small_df(spark, [(200, 2024)], SCHEMA))
    assert (
        len(initial_mtimes.keys() - get_data_file_mtimes(table.table.path).keys()) == 1
    )
    assert sum(write.rows for write in write_results) < 1.1 * ROWS_PER_BLOCK
    assert reopened.read().count() == 6 * ROWS_PER_BLOCK + 2


def test_failed_export_preserves_previous_csv(spark, store):
    export_views({"numbers": spark.range(3)}, store)
    with stopping(DataFrameWriter, "csv", 0):
        export_views({"numbers": spark.range(5)}, store)
    assert spark.read.csv(f"{store.root}/csv/numbers", header=True).count() == 3
    assert values(
        export_views({"numbers": spark.range(2)}, store)["numbers", "csv"]
    ) == [0, 1]


def test_interrupted_merge_requires_reload_when_staged_data_is_missing(
    spark, store, keyed
):
    batch_df = create_small_df(spark, [(1, 2024, "moved", 9)], CHANGE_SCHEMA)
    interrupt_merge_during_file_swap(keyed, batch_df)
    pending_marker = Path(store.root, "_keyed.pending")
    write_text_file(
        spark,
        str(pending_marker),
        pending_marker.read_text().replace("stage-", "lost-"),
    )
    with pytest.raises(IncompleteWrite):
        keyed.merge(batch_df)
    keyed.replace(create_small_df(spark, [(7, 2024, "reloaded", 1)], CHANGE_SCHEMA))
    keyed.merge(batch_df)
    assert values(keyed.read()) == [(1, 2024, "moved"), (7, 2024, "reloaded")]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark, "run")).parent == Path(
        get_checkpoint_dir(spark)
    )
    assert new_scratch_path(spark, "run") != new_scratch_path(spark, "run")


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_catalog_reads_category_rules_from_csv(spark, tmp_path):
    header = "category_code,category_name,expense_group,allows_negative,negative_reason"
    (tmp_path / "category_rules.csv").write_text(
        f'{header}\n7,"Air, ""any""",Air,true,\n'
    )
    catalog = FileCatalog(spark, str(tmp_path))
    assert values(catalog.read("category_rules")) == [
        (7, 'Air, "any"', "Air", True, None)
    ]
    with pytest.raises(MissingInputError):
        catalog.read("payees")
