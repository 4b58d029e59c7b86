"""Tests for the library's JDBC calls. Spark's reader and writer are mocked, so no database is contacted."""

from collections import defaultdict
from datetime import date
from functools import partial
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tallyhawk.alerts.publication import (
    ALERTS_SCHEMA,
    PUBLICATIONS_SCHEMA,
    import_snapshots,
    publish_alerts,
)
from tallyhawk.alerts.queue import read_audit_queue, claim_next_case
from tallyhawk.sources.database import JdbcCatalog
from tallyhawk.sources.frames import parse_schema, create_small_df
from tallyhawk.sources.schemas import INPUT_SCHEMAS
from tallyhawk.streaming.changes import replica_table
from tallyhawk.streaming.polling import Cursor, poll_inserts
from tests.helpers import values
from tests.rows import LOADED_AT, NOW, make_alert, make_entry


@pytest.fixture
def database(spark) -> JdbcCatalog:
    # The URL and password are dummy values.
    return JdbcCatalog(
        spark, "jdbc:example://db.invalid", {"password": "made-up"}, connections=4
    )


def test_read_partitions_by_key_range_and_casts_to_schema(spark, database):
    db_schema = "payee_id int, vendor_doc string, vendor_name string, created_at date"
    source_df = create_small_df(spark, [(5, "1", "x", None)], db_schema)
    jdbc_results = [
        create_small_df(spark, [(5, 90)], "lowest int, highest int"),
        source_df,
    ]
    with mock.patch.object(
        DataFrameReader, "jdbc", side_effect=jdbc_results
    ) as mock_jdbc:
        payees_df = database.read("payees")
    partition_options = {
        "column": "payee_id",
        "lowerBound": 5,
        "upperBound": 90,
        "numPartitions": 4,
    }
    assert partition_options.items() <= mock_jdbc.call_args.kwargs.items()
    assert [dtype for _, dtype in payees_df.dtypes] == [
        "bigint",
        "string",
        "string",
        "timestamp_ntz",
    ]
    assert "made-up" not in repr(database)


def test_poll_partitions_polled_id_range_across_connections(
    spark, store, database, inputs
):
    catalog = inputs(
        expense_entries=[make_entry(entry_id) for entry_id in (1, 950, 960, 990)]
    )
    bounds = []

    def fake_jdbc_read(reader, url, table, properties, **options):
        if "extremes" in table:
            return create_small_df(spark, [(1, 990)], "lowest int, highest int")
        bounds.append(
            (options["lowerBound"], options["upperBound"], options["numPartitions"])
        )
        return catalog.read(table)

    with mock.patch.object(DataFrameReader, "jdbc", fake_jdbc_read):
        read_entries = partial(database.read, "expense_entries", None)
        assert (
            poll_inserts(
                read_entries,
                replica_table(store),
                Cursor(store, "replica"),
                2,
                NOW,
                start=900,
            )
            == 990
        )
    assert bounds == [(900, 990, 4), (900, 960, 4), (960, 990, 4)]
    assert values(replica_table(store).read(), "entry_id") == [950, 960, 990]


@pytest.fixture
def logs(spark):
    """Mock the audit tables and yield the (table, mode, partition count, row count) of every insert."""
    schemas = {
        "alert_log": ALERTS_SCHEMA,
        "publication_log": PUBLICATIONS_SCHEMA,
        "decision_log": INPUT_SCHEMAS["audit_decisions"],
    }
    rows_by_table, inserts = defaultdict(list), []

    def fake_jdbc_read(reader, url, table, properties):
        schema = parse_schema(schemas[table])
        return create_small_df(
            spark,
            ([row[name] for name in schema.names] for row in rows_by_table[table]),
            schema,
        )

    def fake_jdbc_write(writer, url, table, mode, properties):
        rows = writer._df.collect()
        rows_by_table[table] += rows
        inserts.append((table, mode, writer._df.rdd.getNumPartitions(), len(rows)))

    with mock.patch.object(DataFrameReader, "jdbc", fake_jdbc_read), mock.patch.object(
        DataFrameWriter, "jdbc", fake_jdbc_write
    ):
        yield inserts


def test_insert_uses_single_transaction_regardless_of_size(spark, database, logs):
    database.insert("numbers", spark.range(0, 2 * database.batch_rows, numPartitions=4))
    assert logs == [("numbers", "append", 1, 2 * database.batch_rows)]


def test_publications_decisions_and_audit_queue_share_one_database(
    spark, database, inputs, logs
):
    alerts_df = (
        inputs(alert_snapshots=[make_alert(1), make_alert(2), make_alert(3)])
        .read("alert_snapshots")
        .repartition(3)
    )
    window_rows = [(LOADED_AT, date(2023, 2, 1), date(2023, 8, 1))]
    window_df = create_small_df(
        spark,
        window_rows,
        "data_as_of timestamp_ntz, window_start date, window_end date",
    )
    import_snapshots(database, alerts_df.filter("spender_id = 1"))
    assert publish_alerts(database, alerts_df, window_df, "test", NOW).rows_new == 2
    assert logs[1:] == [
        ("alert_log", "append", 1, 2),
        ("publication_log", "append", 1, 1),
    ]
    claim_next_case(database, "desk", None, NOW)
    assert values(read_audit_queue(database), "spender_id", "recorded_by") == [
        (1, "desk"),
        (2, None),
        (3, None),
    ]
