"""Operational loads and reports over a directory of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.operational import reports
from tallyhawk.operational.integrity import build_constraint_report
from tallyhawk.operational.lake import cast_to_database_types, lake_table, reload_lake
from tallyhawk.operational.load import (
    OperationalModel,
    summarise_load_changes,
    load_lines,
)
from tallyhawk.operational.lookups import (
    PAYEE_KEY,
    SPENDER_IDENTIFIERS,
    insert_new_payees,
    upsert_spenders,
)
from tallyhawk.settings import Settings
from tallyhawk.sources.catalog import FileCatalog
from tallyhawk.sources.tables import Store
from tallyhawk.sources.workspace import as_parquet

logger = logging.getLogger(__name__)


def operational_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the raw files into the six operational tables and return the ledger joined to its lookups."""
    model = OperationalModel(Store.at(spark, out_dir))
    logger.info(
        "%s",
        load_lines(
            model,
            FileCatalog(spark, data_dir).read("ledger_raw"),
            Settings.from_env().now,
        ),
    )
    return model.resolved_ledger().select(
        "spender_id",
        "category_code",
        "spec_code",
        "spec_name",
        *PAYEE_KEY,
        "party",
        "state_code",
        "term",
        "document_id",
        "issued_at",
        "gross_amount",
        "disallowed_amount",
        "net_amount",
        "period_year",
        "period_month",
        "instalment",
    )


def operational_reissue_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the years covered by reissued files and report the lines kept, withdrawn and added."""
    catalog = FileCatalog(spark, data_dir)
    now = Settings.from_env().now
    model = OperationalModel(Store.at(spark, out_dir))
    if not model.ledger.exists():
        load_lines(model, catalog.read("ledger_raw"), now)
    before = as_parquet(
        model.ledger.read().select("entry_id", "file_year", "spender_id", "net_amount")
    )
    logger.info("%s", load_lines(model, catalog.read("ledger_reissued"), now))
    return summarise_load_changes(before, model.ledger.read())


def mandate_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the operational load and return the mandates: each spender's recorded party, state and term combinations."""
    model = OperationalModel(Store.at(spark, out_dir))
    load_lines(
        model, FileCatalog(spark, data_dir).read("ledger_raw"), Settings.from_env().now
    )
    return model.mandates.read().drop("created_at")


def spender_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the yearly files into a stored copy of the spender lookup and return each row with its change type."""
    catalog = FileCatalog(spark, data_dir)
    target = OperationalModel(Store.at(spark, out_dir)).spenders
    original = catalog.read("spenders")
    if not target.was_created():
        target.replace(original)
    upsert_spenders(target, catalog.read("ledger_raw"), Settings.from_env().now)
    value_columns = ["spender_name", *SPENDER_IDENTIFIERS]
    before = original.select("spender_id", F.struct(*value_columns).alias("before"))
    is_unchanged = F.col("before") == F.struct(*value_columns)
    change_type = (
        F.when(F.isnull("before"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return (
        target.read()
        .join(before, "spender_id", "left")
        .select("spender_id", *value_columns, change_type.alias("change_kind"))
    )


def payee_insert_new(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new vendor spellings from the files into a stored copy of the payee lookup, preserving existing ids."""
    catalog = FileCatalog(spark, data_dir)
    target = OperationalModel(Store.at(spark, out_dir)).payees
    original = catalog.read("payees")
    if not target.exists():
        target.append(original)
    insert_new_payees(target, catalog.read("ledger_raw"), Settings.from_env().now)
    joined = target.read().join(
        original.selectExpr("payee_id", "payee_id AS stored_id"), "payee_id", "left"
    )
    return joined.select(
        "payee_id", "stored_id", *PAYEE_KEY, F.isnull("stored_id").alias("is_new")
    )


def lake_full_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the lake with the denormalised operational ledger and return its contents."""
    store = Store.at(spark, out_dir)
    counts_by_year = reload_lake(
        FileCatalog(spark, data_dir), store, Settings.from_env().expected_years
    )
    logger.info("rows in the lake per year: %s", counts_by_year)
    return cast_to_database_types(lake_table(store).read())


def monthly_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialise monthly totals per spender, so reports can avoid a full ledger scan."""
    table = reports.rollup_table(Store.at(spark, out_dir))
    table.replace(reports.monthly_rollup(_read_entries(spark, data_dir)))
    return table.read()


def mean_deviation_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spenders furthest above the monthly mean for the state recorded on their entries."""
    settings = Settings.from_env()
    rollup = reports.monthly_rollup(_read_entries(spark, data_dir))
    return reports.mean_deviation_top(rollup, settings.target_term, settings.alert_rank)


def avg_monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average spend per spender per month."""
    return reports.avg_monthly_cost(_read_entries(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five spenders with their expense count and mean expense amount."""
    return reports.top_spenders(
        _read_entries(spark, data_dir), FileCatalog(spark, data_dir).read("spenders")
    )


def top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three vendor names by total spend."""
    return reports.top_vendors(
        _read_entries(spark, data_dir), FileCatalog(spark, data_dir).read("payees")
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three expense categories by total spend."""
    return reports.top_categories(
        _read_entries(spark, data_dir),
        FileCatalog(spark, data_dir).read("category_rules"),
    )


def top_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three parties by total spend, using the party recorded in the ledger."""
    return reports.top_parties(_read_entries(spark, data_dir))


def weekend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare invoices issued on weekends with those issued on weekdays."""
    return reports.weekend_share(_read_entries(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with each operational table's row count and the ledger's total spend."""
    return reports.load_summary(FileCatalog(spark, data_dir))


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, spend and ingestion time range per accounting year."""
    return reports.partition_profile(_read_entries(spark, data_dir))


def operational_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each unique, foreign key and check constraint on the operational tables."""
    return build_constraint_report(FileCatalog(spark, data_dir))


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileCatalog(spark, data_dir).read("expense_entries")
