"""Change data capture (CDC) jobs over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.functions.money import total
from tallyhawk.operational.lake import (
    cast_to_database_types,
    lake_table,
    reload_lake,
    denormalize_entries,
)
from tallyhawk.operators.fingerprint import fingerprint
from tallyhawk.operators.merge import SEQUENCE_COLUMN
from tallyhawk.settings import Settings
from tallyhawk.sources.catalog import Catalog, FileCatalog
from tallyhawk.sources.frames import union_all
from tallyhawk.sources.tables import Store
from tallyhawk.sources.workspace import checkpoint
from tallyhawk.streaming.changes import compute_current_entries, initialise_replica
from tallyhawk.streaming.polling import (
    Cursor,
    poll_inserts,
    make_range_reader,
    refetch_keys,
)


def change_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all changes into the ledger replica and label each resulting entry with its ``change_kind``."""
    catalog = FileCatalog(spark, data_dir)
    replica = initialise_replica(catalog, Store.at(spark, out_dir))
    replica.merge(catalog.read("entry_changes").drop("changed_at"))
    snapshot_keys = catalog.read("expense_entries").selectExpr(
        "entry_id", "true AS existed"
    )
    kind = (
        F.when(F.isnull("existed"), "inserted")
        .when(F.isnotnull(SEQUENCE_COLUMN), "updated")
        .otherwise("kept")
    )
    joined = replica.read(with_sequence=True).join(snapshot_keys, "entry_id", "left")
    return joined.withColumn("change_kind", kind).drop("existed")


def cursor_poll_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    consumer: str = "lake",
) -> DataFrame:
    """Incrementally load entries inserted after the ledger snapshot, and return them as stored in the lake."""
    catalog = FileCatalog(spark, data_dir)
    store = Store.at(spark, out_dir)
    settings = Settings.from_env()
    start_id = catalog.read("expense_entries").agg(F.max("entry_id")).first()[0]
    lake = lake_table(store)
    range_reader = make_range_reader(_read_live_ledger(catalog))
    end_id = poll_inserts(
        range_reader,
        lake,
        Cursor(store, consumer),
        settings.poll_size,
        settings.now,
        start_id,
    )
    new_entries = (
        lake.read()
        if start_id is None
        else lake.read().filter(F.col("entry_id") > start_id)
    )
    return cast_to_database_types(new_entries).withColumn(
        "final_cursor", F.lit(end_id).cast("bigint")
    )


def key_refetch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refetch the lake's changed entries from the live ledger and return their old and new values."""
    catalog = FileCatalog(spark, data_dir)
    store = Store.at(spark, out_dir)
    lake = lake_table(store)
    if not lake.exists():
        reload_lake(catalog, store, Settings.from_env().expected_years)
    return refetch_keys(
        _read_live_ledger(catalog), lake, catalog.read("entry_changes")
    ).select(
        "entry_id",
        "old_net_amount",
        "old_period_year",
        "net_amount",
        "period_year",
        "period_month",
        "spender_name",
        "category_name",
        "vendor_name",
    )


def table_fingerprint(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fingerprint the source ledger, then its replica after a full reload, a merge and a replay of that merge."""
    catalog = FileCatalog(spark, data_dir)
    entries = catalog.read("expense_entries")
    changes = catalog.read("entry_changes").drop("changed_at")

    def compute_fingerprint(state: str, df: DataFrame) -> DataFrame:
        digest = fingerprint(
            df, ["entry_id"], ["net_amount"], total("net_amount").alias("net_total")
        )
        return checkpoint(digest.select(F.lit(state).alias("table_state"), "*"))

    replica = initialise_replica(
        catalog, Store.at(spark, out_dir).folder("fingerprint")
    )
    replica.replace(entries)
    fingerprints = [
        compute_fingerprint("source", entries),
        compute_fingerprint("reloaded", replica.read()),
    ]
    for state in ("merged", "replayed"):
        replica.merge(changes)
        fingerprints.append(compute_fingerprint(state, replica.read()))
    return union_all(fingerprints)


def _read_live_ledger(catalog: Catalog) -> DataFrame:
    return denormalize_entries(
        compute_current_entries(
            catalog.read("expense_entries"), catalog.read("entry_changes")
        ),
        catalog,
    )
