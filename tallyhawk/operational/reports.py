"""Management reports over the operational ledger. Entries are aggregated by id before names are joined."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.functions.money import (
    count_and_spend,
    precise_mean,
    rounded_quotient,
    settled,
    rollup_count_and_spend,
)
from tallyhawk.operators.ordering import top_rows
from tallyhawk.sources.catalog import Catalog
from tallyhawk.sources.frames import combine_aggregates
from tallyhawk.sources.tables import Store, Table

ROLLUP = """
    spender_id bigint, state_code string, period_year int, period_month int, term int, entry_count bigint,
    spend decimal(38,2)"""
ROLLUP_KEY = ("spender_id", "state_code", "period_year", "period_month", "term")

_POSITION = "top_position"


def rollup_table(store: Store) -> Table:
    return store.table("monthly_rollup", ROLLUP, ["period_year"])


def monthly_rollup(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*ROLLUP_KEY).agg(*count_and_spend())


def mean_deviation_top(rollup: DataFrame, term: int, k: int) -> DataFrame:
    """Return the ``k`` spenders in the rollup who are furthest above the monthly mean for their recorded state."""
    group_keys = ["state_code", "period_year", "period_month"]
    totals = rollup.filter(f"term = {term} AND state_code IS NOT NULL")
    means = totals.groupBy(*group_keys).agg(precise_mean("spend").alias("mean"))
    deviation = F.expr("cast(spend AS decimal(20,2)) - mean")
    spender_deviations = (
        totals.join(means, group_keys)
        .groupBy("spender_id")
        .agg(
            settled(F.sum(deviation)).alias("deviation_sum"),
            F.count_if(deviation > 0).alias("months_above"),
        )
    )
    top = top_rows(
        spender_deviations, [F.desc("deviation_sum"), "spender_id"], k, _POSITION
    )
    return top.select("spender_id", _POSITION, "deviation_sum", "months_above")


def avg_monthly_cost(entries: DataFrame) -> DataFrame:
    monthly_totals = entries.groupBy("spender_id", "period_year", "period_month").agg(
        F.sum("net_amount").alias("spend")
    )
    average = rounded_quotient(F.sum("spend"), F.count("*"), 2).cast("decimal(18,2)")
    return monthly_totals.agg(
        F.count("*").alias("spender_months"), average.alias("avg_cost")
    )


def top_spenders(
    entries: DataFrame,
    spenders: DataFrame,
    k: int = 5,
    extra_keys: Sequence[str] = ("party", "state_code"),
) -> DataFrame:
    """Return the top ``k`` spenders by total spend, grouped by name and the ``extra_keys`` columns of their entries."""
    totals = _totals_by_name(
        entries, spenders, "spender_id", "spender_name", extra_keys
    )
    mean_amount = rounded_quotient("spend", "entry_count", 2).cast("decimal(18,2)")
    top = _top_by_spend(totals, ["spender_name", *extra_keys], k)
    return top.select(
        _POSITION,
        "spender_name",
        *extra_keys,
        "entry_count",
        mean_amount.alias("mean_ticket"),
        "spend",
    )


def top_vendors(entries: DataFrame, payees: DataFrame, k: int = 3) -> DataFrame:
    return _top_by_spend(
        _totals_by_name(entries, payees, "payee_id", "vendor_name"), ["vendor_name"], k
    )


def top_categories(entries: DataFrame, categories: DataFrame, k: int = 3) -> DataFrame:
    return _top_by_spend(
        _totals_by_name(entries, categories, "category_code", "category_name"),
        ["category_name"],
        k,
    )


def top_parties(entries: DataFrame, k: int = 3) -> DataFrame:
    return _top_by_spend(
        entries.filter("party <> ''").groupBy("party").agg(*count_and_spend()),
        ["party"],
        k,
    )


def weekend_share(entries: DataFrame) -> DataFrame:
    dated_entries = entries.filter("issued_at IS NOT NULL")
    day_type_totals = dated_entries.groupBy(
        F.expr("weekday(issued_at) >= 5 AS is_weekend")
    ).agg(*count_and_spend())
    percent = rounded_quotient(
        F.col("entry_count") * 100, F.sum("entry_count").over(Window.partitionBy()), 2
    )
    return day_type_totals.withColumn("entry_pct", percent.cast("decimal(5,2)"))


def partition_profile(
    entries: DataFrame, partition_column: str = "period_year"
) -> DataFrame:
    """Return the row count, spend and ingestion time range for each value of a partition column."""
    ingestion_range = F.min("ingested_at").alias("first_ingested_at"), F.max(
        "ingested_at"
    ).alias("last_ingested_at")
    return entries.groupBy(partition_column).agg(*count_and_spend(), *ingestion_range)


def load_summary(catalog: Catalog) -> DataFrame:
    """Return a single row with each operational table's row count and the ledger's total spend."""
    count_aliases = {
        "spenders": "spender_count",
        "payees": "payee_count",
        "category_rules": "category_count",
    }
    return combine_aggregates(
        *(
            catalog.read(table).agg(F.count("*").alias(name))
            for table, name in count_aliases.items()
        ),
        catalog.read("expense_entries").agg(*count_and_spend()),
    )


def _totals_by_name(
    entries: DataFrame,
    lookup: DataFrame,
    join_key: str,
    name_column: str,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    totals_by_id = entries.groupBy(join_key, *extra_keys).agg(*count_and_spend())
    return (
        totals_by_id.join(lookup.select(join_key, name_column), join_key)
        .groupBy(name_column, *extra_keys)
        .agg(*rollup_count_and_spend())
    )


def _top_by_spend(totals: DataFrame, name_columns: Sequence[str], k: int) -> DataFrame:
    top = top_rows(
        totals, [F.desc("spend"), *map(F.asc_nulls_last, name_columns)], k, _POSITION
    )
    return top.select(_POSITION, *name_columns, "entry_count", "spend")
