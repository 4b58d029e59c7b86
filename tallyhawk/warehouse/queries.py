"""Entry points that build warehouse tables and reports from a directory of input tables.

Functions that accept ``out_dir`` write their result there, then read it back and return it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.warehouse import baselines, coverage, deviation, evidence, staging
from tallyhawk.warehouse.export import export_views, register_views, summarise_export
from tallyhawk.warehouse.models import (
    MART_COLUMNS,
    RANKING_COLUMNS,
    STAR_MODELS,
    Warehouse,
)


def ledger_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid ledger lines as typed entries, with blanks and placeholders converted to null."""
    return Warehouse.over(spark, data_dir).whole_entries.drop("source_file")


def ledger_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rejected ledger lines and return one row per invalid field."""
    return staging.get_reject_reasons(
        Warehouse.over(spark, data_dir, out_dir).save("rejects")
    )


def history_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed party events from each member's latest valid history."""
    return Warehouse.over(spark, data_dir).events


def spender_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 spender dimension, with one row per interval of unchanged party and state.

    Validity bounds are stored as timestamps but returned as strings, since pandas cannot represent the year 9999.
    """
    dimension = Warehouse.over(spark, data_dir, out_dir).save("spender_dimension")
    return dimension.withColumns(
        {name: F.col(name).cast("string") for name in ("valid_from", "valid_to")}
    )


def vendor_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the vendor dimension, resolving spelling variants to one key and display name per vendor."""
    return Warehouse.over(spark, data_dir, out_dir).save("vendor_dimension")


def category_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the category dimension from the ledger's expense categories and their manually maintained rules."""
    return Warehouse.over(spark, data_dir, out_dir).save("category_dimension")


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension, flagging whether each day's month is closed and comparable."""
    return Warehouse.over(spark, data_dir).calendar_dimension


def star_schema_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dimension, fact and reject tables, and return the fact table's keys, amount and flags."""
    warehouse = Warehouse.over(spark, data_dir, out_dir).parse_once()
    warehouse.save_all(*STAR_MODELS)
    fact = warehouse.fact
    return fact.selectExpr(
        "entry_hash",
        "version_key",
        "vendor_hash",
        "spender_id",
        "category_code",
        "period",
        "reference_date",
        "party_at_spend",
        "published_party",
        "net_amount",
        *(name for name in fact.columns if name.startswith("is_")),
    )


def peer_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and spread of monthly spend across the members of each state."""
    return deviation.peer_baseline(Warehouse.over(spark, data_dir).compared_months)


def approx_peer_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the peer baseline with sketches, using half as many passes over the data."""
    return deviation.approx_peer_baseline(
        Warehouse.over(spark, data_dir).keep("version_months")
    )


def approx_vendor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the distinct vendor and spender counts per category, by month and overall."""
    return coverage.approx_vendor_counts(Warehouse.over(spark, data_dir).entries)


def monthly_deviation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each member's monthly deviation from the state median, allocated across their parties that month."""
    return Warehouse.over(spark, data_dir, out_dir).save("monthly_deviation")


def spender_deviation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank members by spend above the state median across all comparable months."""
    return Warehouse.over(spark, data_dir, out_dir).save("spender_deviation")


def party_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's current party and their party history for the term."""
    return Warehouse.over(spark, data_dir).party_trajectory


def vendor_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's vendor concentration as a Herfindahl-Hirschman index (HHI)."""
    return Warehouse.over(spark, data_dir).vendor_hhi


def spender_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deviation, vendor concentration, party trajectory and alert flag for each ranked member."""
    return (
        Warehouse.over(spark, data_dir)
        .parse_once([*RANKING_COLUMNS, "vendor_key"])
        .spender_metrics
    )


def party_deviation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank parties by deviation per member-month, attributing each expense to the party at the time of spending."""
    return Warehouse.over(spark, data_dir, out_dir).save("party_deviation")


def party_misattribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each party's spend would change if past expenses were attributed to members' current parties."""
    return (
        Warehouse.over(spark, data_dir).parse_once(RANKING_COLUMNS).party_misattribution
    )


def spend_concentration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate each member's spend by category and vendor, with spend shares and excess over the state median."""
    return (
        Warehouse.over(spark, data_dir, out_dir)
        .parse_once(MART_COLUMNS)
        .save("spend_concentration")
    )


def category_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each member's categories by excess spend over the state median."""
    return Warehouse.over(spark, data_dir).category_excess


def vendor_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each member's vendors by spend, with the cumulative share of the member's total."""
    return Warehouse.over(spark, data_dir).parse_once(MART_COLUMNS).vendor_pareto


def metric_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics' reporting window, data age, misattributed spend and first publication break."""
    return Warehouse.over(spark, data_dir).parse_once(RANKING_COLUMNS).metric_context


def metric_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register the metric views, export them as Parquet and CSV, and return totals for the exported files."""
    warehouse = Warehouse.over(spark, data_dir, out_dir).parse_once(MART_COLUMNS)
    return summarise_export(
        export_views(register_views(warehouse), warehouse.store.folder("export"))
    )


def alert_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories and top ten vendors contributing to each alert."""
    warehouse = Warehouse.over(spark, data_dir).parse_once(MART_COLUMNS)
    return evidence.alert_drilldown(
        *warehouse.gather("top_of_ranking", "vendor_shares")
    )


def metric_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each alerted member's metric back to its five largest source ledger lines."""
    warehouse = Warehouse.over(spark, data_dir)
    entries = staging.stage_ledger(evidence.with_raw_fields(warehouse.bronze))
    return evidence.metric_trace(warehouse.top_of_ranking, warehouse.ranked(entries))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank members against both the peer mean and the peer median, and report the rank changes."""
    return Warehouse.over(spark, data_dir).baseline_comparison


def baseline_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of how the ranking differs between the mean and median baselines."""
    warehouse = Warehouse.over(spark, data_dir)
    return baselines.baseline_agreement(
        warehouse.cell_baselines, warehouse.baseline_comparison, warehouse.settings
    )


def party_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank parties by deviation per member-month under both the mean and median baselines."""
    warehouse = Warehouse.over(spark, data_dir)
    return baselines.party_baseline_comparison(
        warehouse.twice_compared_months, warehouse.settings
    )


def baseline_gap_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states where the mean is furthest above and below the median."""
    return baselines.baseline_gap_extremes(
        Warehouse.over(spark, data_dir).cell_baselines
    )
