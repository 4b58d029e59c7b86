"""Concentration of each member's spend by category and vendor."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.functions.money import (
    MONEY_TYPE,
    floor_to_money,
    rounded_quotient,
    share,
    total,
)
from tallyhawk.operators.lookups import prepare_lookup
from tallyhawk.operators.medians import with_median
from tallyhawk.operators.ordering import with_row_numbers
from tallyhawk.sources.workspace import checkpoint
from tallyhawk.warehouse.schemas import column_names

_CATEGORY_KEY = ["spender_id", "state_code", "category_code"]
_PEER_CATEGORY_KEY = ["state_code", "category_code"]


def vendor_hhi(ranked_entries: DataFrame) -> DataFrame:
    """Compute each spender's Herfindahl-Hirschman index over vendors. Credits can push it above 1."""
    vendor_totals = ranked_entries.groupBy("spender_id", "vendor_key").agg(
        F.sum("net_amount").alias("paid")
    )
    return vendor_totals.groupBy("spender_id").agg(
        F.count("*").alias("vendor_count"),
        total("paid").alias("spend"),
        rounded_quotient(F.expr("sum(paid * paid)"), F.expr("sum(paid) * sum(paid)"), 6)
        .cast("double")
        .alias("hhi"),
    )


def vendor_shares(ranked_entries: DataFrame) -> DataFrame:
    """Aggregate spend by spender, state, category and vendor, adding spend shares and the category excess.

    Entries with a null state or vendor count toward totals but produce no output row. Totals are aggregated
    and joined back rather than computed over a window, since one spender may have very many vendors.
    """
    vendor_totals = checkpoint(
        ranked_entries.filter("version_key IS NOT NULL")
        .withColumnRenamed("state_at_spend", "state_code")
        .groupBy(*_CATEGORY_KEY, "vendor_key")
        .agg(
            F.count("*").alias("entry_count"), total("net_amount").alias("vendor_spend")
        )
    )
    category_totals = _with_excess(checkpoint(_aggregate_by_category(vendor_totals)))
    return (
        vendor_totals.filter("vendor_key IS NOT NULL")
        .join(prepare_lookup(category_totals), _CATEGORY_KEY)
        .withColumns(
            {
                "vendor_in_category": share("vendor_spend", "category_spend"),
                "vendor_in_spender": share("vendor_spend", "spender_spend"),
                "category_share": share("category_spend", "spender_spend"),
            }
        )
    )


def spend_concentration(shares: DataFrame, vendor_names: DataFrame) -> DataFrame:
    return shares.join(vendor_names, "vendor_key", "left").selectExpr(
        *column_names("spend_concentration")
    )


def category_excess(shares: DataFrame) -> DataFrame:
    """Rank each spender's categories by spend in excess of the state median."""
    categories = shares.groupBy(*_CATEGORY_KEY, "excess", "category_share").agg(
        total("vendor_spend").alias("spend")
    )
    rank = (
        F.rank()
        .over(Window.partitionBy("spender_id").orderBy(F.desc("excess")))
        .cast("bigint")
    )
    return categories.withColumn("excess_rank", rank).selectExpr(
        *column_names("category_excess")
    )


def aggregate_by_vendor(shares: DataFrame, *extra_columns: str) -> DataFrame:
    """Aggregate spend by spender and vendor across all states and categories."""
    # Group by a struct: the plain key would reuse an upstream join's partitioning and prevent splitting skewed vendors.
    vendor_struct = F.struct("vendor_key", *extra_columns).alias("vendor")
    totals = shares.groupBy("spender_id", "spender_spend", vendor_struct).agg(
        total("vendor_spend").alias("spend"), F.sum("entry_count").alias("entry_count")
    )
    return totals.selectExpr(
        "*", "vendor.*", "md5(vendor.vendor_key) AS vendor_hash"
    ).drop("vendor")


def vendor_order() -> list[Column]:
    return [F.desc("spend"), F.asc("vendor_hash")]


def vendor_pareto(concentration: DataFrame) -> DataFrame:
    """Rank each spender's vendors by descending spend, with the cumulative share of the spender's total."""
    ranked_vendors = with_row_numbers(
        aggregate_by_vendor(concentration, "vendor_name"),
        vendor_order(),
        "vendor_position",
        by=["spender_id"],
        running_sums={"running_spend": "spend"},
    )
    shares = {
        "spend_share": share("spend", "spender_spend"),
        "running_share": share("running_spend", "spender_spend"),
    }
    return ranked_vendors.withColumns(shares).selectExpr(*column_names("vendor_pareto"))


def _aggregate_by_category(vendor_totals: DataFrame) -> DataFrame:
    category_totals = vendor_totals.groupBy(*_CATEGORY_KEY).agg(
        total("vendor_spend").alias("category_spend")
    )
    spender_window = Window.partitionBy("spender_id").orderBy(*_PEER_CATEGORY_KEY)
    unbounded_window = spender_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return category_totals.withColumns(
        {
            "spender_spend": F.sum("category_spend").over(unbounded_window),
            "is_peer": ~F.lag("state_code")
            .over(spender_window)
            .eqNullSafe(F.col("state_code")),
        }
    ).filter("state_code IS NOT NULL")


def _with_excess(categories: DataFrame) -> DataFrame:
    """Add ``excess``: category spend minus the state median, counting peers with no entries in the category as 0.

    Those peers are represented by one weighted zero row, which avoids a cross join of peers and categories.
    """
    usage = categories.groupBy(*_PEER_CATEGORY_KEY).agg(
        F.expr("count(*) AS users"), F.expr("count_if(is_peer) AS peers")
    )
    zero_spend_rows = usage.selectExpr(
        *_PEER_CATEGORY_KEY,
        "0 AS category_spend",
        "sum(peers) OVER (PARTITION BY state_code) - users AS weight"
    )
    all_peers = categories.withColumn("weight", F.lit(1)).unionByName(
        zero_spend_rows, allowMissingColumns=True
    )
    with_medians = with_median(
        all_peers, _PEER_CATEGORY_KEY, "cast(category_spend * 100 AS bigint)", "weight"
    )
    excess = (F.col("category_spend") - floor_to_money("median")).cast(MONEY_TYPE)
    spender_rows = with_medians.filter("spender_id IS NOT NULL")
    return spender_rows.select(
        *_CATEGORY_KEY, "category_spend", "spender_spend", excess.alias("excess")
    )
