"""Apply the ledger's CDC inserts and updates, which may arrive late, duplicated or out of order.

Each change holds the entry's full new row, and the highest ``change_seq`` wins. There are no deletes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions.money import coalesce_zero, rollup_count_and_spend
from tallyhawk.operational.lake import lake_table, reload_lake, denormalize_entries
from tallyhawk.operational.reports import ROLLUP, ROLLUP_KEY, monthly_rollup
from tallyhawk.operators.keyed import latest_per_key
from tallyhawk.operators.merge import (
    SEQUENCE_COLUMN,
    KeyedTable,
    PreparedMerge,
    compute_block_id,
)
from tallyhawk.settings import Settings
from tallyhawk.sources.catalog import Catalog
from tallyhawk.sources.schemas import EXPENSE_ENTRY_SCHEMA
from tallyhawk.sources.tables import Store, Table, partition_path
from tallyhawk.sources.workspace import checkpoint_with_metrics
from tallyhawk.streaming.feed import run_stream

# Per-entry state needed to retract the entry's contribution from the rollup later.
_CONTRIBUTION_SCHEMA = """
    entry_id bigint, spender_id bigint, state_code string, period_year int, period_month int, term int,
    net_amount decimal(12,2)"""
_SPENDER_BLOCK_COLUMN = "spender_block"
_SPENDER_IDS_PER_BLOCK = 2_000_000


def compute_current_entries(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ledger with the latest change per entry applied, without persisting it."""
    latest_df = latest_per_key(changes, ["entry_id"], [SEQUENCE_COLUMN]).select(
        *entries.columns
    )
    return entries.join(
        changes.select("entry_id").distinct(), "entry_id", "left_anti"
    ).unionByName(latest_df)


def replica_table(store: Store) -> KeyedTable:
    """Return the replica table of the operational ledger, partitioned by accounting year."""
    return KeyedTable(
        store, "ledger_replica", EXPENSE_ENTRY_SCHEMA, "entry_id", ("period_year",)
    )


def initialise_replica(source: Catalog, store: Store) -> KeyedTable:
    replica = replica_table(store)
    if not replica.exists():
        replica.replace(source.read("expense_entries"))
    return replica


def sync_replica(
    changes: DataFrame, source: Catalog, store: Store, every: str | None = None
) -> DataFrame:
    """Upsert a change stream into the replica and return it. The first run bootstraps it from the source ledger."""
    replica = initialise_replica(source, store)
    run_stream(
        changes.drop("changed_at"), replica.merge, store, "ledger_replica", every
    )
    return replica.read()


def sync_lake(
    changes: DataFrame,
    source: Catalog,
    store: Store,
    settings: Settings,
    every: str | None = None,
) -> DataFrame:
    """Upsert a change stream into the lake and return it. The first run bootstraps it with a full reload.

    Lookup tables are re-read for every micro-batch, so a long-running stream sees new spenders and payees.
    """
    lake = lake_table(store)
    if not lake.exists():
        reload_lake(source, store, settings.expected_years)
    run_stream(
        changes,
        lambda batch_df: lake.merge(denormalize_entries(batch_df, source)),
        store,
        "lake",
        every,
    )
    return lake.read()


def sync_rollup(
    changes: DataFrame, source: Catalog, store: Store, every: str | None = None
) -> DataFrame:
    """Incrementally update the monthly rollup from a change stream and return it.

    Each entry's current contribution is stored in a narrow table. A micro-batch retracts its entries' old
    contributions and adds the new ones, so unchanged entries are not re-aggregated. The rollup is written
    first, with the merge checksum as its commit marker, so replaying an interrupted batch never double-counts.
    """
    columns = ["entry_id", *ROLLUP_KEY, "net_amount"]
    contributions = KeyedTable(
        store,
        "rollup_contributions",
        _CONTRIBUTION_SCHEMA,
        "entry_id",
        ("period_year",),
    )
    rollup = store.table(
        "live_rollup",
        f"{ROLLUP}, {_SPENDER_BLOCK_COLUMN} int",
        ("period_year", _SPENDER_BLOCK_COLUMN),
    )
    if not contributions.exists():
        entries = source.read("expense_entries").select(*columns)
        rollup.replace(
            _with_spender_block(monthly_rollup(entries)).hint(
                "rebalance", *rollup.partition_by
            )
        )
        contributions.replace(entries)

    def process_batch(batch_df: DataFrame) -> None:
        merge = contributions.prepare(batch_df)
        if merge.size and rollup.mark() != merge.checksum:
            _update_rollup(rollup, merge)
        merge.apply()

    run_stream(
        changes.select(*columns, SEQUENCE_COLUMN),
        process_batch,
        store,
        "monthly_rollup",
        every,
    )
    return rollup.read_for_update().drop(_SPENDER_BLOCK_COLUMN)


def _with_spender_block(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn(
        _SPENDER_BLOCK_COLUMN, compute_block_id("spender_id", _SPENDER_IDS_PER_BLOCK)
    )


def _update_rollup(rollup: Table, merge: PreparedMerge) -> None:
    negated_columns = {name: -F.col(name) for name in ("entry_count", "spend")}
    retractions_df = monthly_rollup(merge.old_images()).withColumns(negated_columns)
    partition = partition_path(rollup.partition_by)
    deltas_df, affected = checkpoint_with_metrics(
        _with_spender_block(monthly_rollup(merge.images).unionByName(retractions_df)),
        blocks=F.collect_set(_SPENDER_BLOCK_COLUMN),
        partitions=F.collect_set(partition),
    )
    existing_df = rollup.read_for_update(
        **{_SPENDER_BLOCK_COLUMN: affected["blocks"]}
    ).filter(partition.isin(affected["partitions"]))
    totals_df = (
        existing_df.unionByName(deltas_df)
        .groupBy(*ROLLUP_KEY, _SPENDER_BLOCK_COLUMN)
        .agg(*rollup_count_and_spend())
    )
    updated_df = totals_df.filter("entry_count > 0").hint(
        "rebalance", *rollup.partition_by
    )
    rollup.rewrite(updated_df, affected["partitions"], merge.checksum)


def summarise_changes_by_year(
    before_df: DataFrame, after_df: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return final totals per accounting year, with counts of inserts, late inserts and entries moved in or out."""
    first_seen_df = changes.groupBy("entry_id").agg(
        F.year(F.min("changed_at")).alias("seen_year")
    )
    transitions_df = (
        after_df.selectExpr("entry_id", "period_year AS end_year", "net_amount")
        .join(
            before_df.selectExpr("entry_id", "period_year AS start_year"),
            "entry_id",
            "left",
        )
        .join(first_seen_df, "entry_id", "left")
        .groupBy("start_year", "end_year", F.expr("seen_year > end_year AS is_late"))
        .agg(F.count("*").alias("entries"), F.sum("net_amount").alias("amount"))
    )
    unpivoted_df = transitions_df.selectExpr(
        "*", "stack(2, end_year, true, start_year, false) AS (period_year, is_end)"
    )

    def count_entries_where(condition: str, alias: str) -> Column:
        return F.expr(
            f"coalesce(sum(entries) FILTER (WHERE {condition}), 0) AS {alias}"
        )

    return (
        unpivoted_df.filter("period_year IS NOT NULL")
        .groupBy("period_year")
        .agg(
            count_entries_where("is_end", "entry_count"),
            coalesce_zero(F.expr("sum(amount) FILTER (WHERE is_end)")).alias("spend"),
            count_entries_where("is_end AND start_year IS NULL", "inserted"),
            count_entries_where(
                "is_end AND start_year IS NULL AND is_late", "late_inserted"
            ),
            count_entries_where("is_end AND start_year <> end_year", "moved_in"),
            count_entries_where("NOT is_end AND start_year <> end_year", "moved_out"),
        )
    )
