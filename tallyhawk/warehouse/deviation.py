"""Deviation of each member's spend from their peer group, the members of the same state.

Allowances differ by state, so members are only compared within a state. The baseline is the median,
because the few high-spend outliers that an audit looks for would skew the mean.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.functions.money import (
    MONEY_TYPE,
    floor_to_money,
    rounded_quotient,
    share,
    total,
)
from tallyhawk.operators.medians import with_median
from tallyhawk.operators.ordering import with_rank
from tallyhawk.warehouse.schemas import column_names
from tallyhawk.warehouse.scope import Periods

PEER_GROUP_KEY = ["state_code", "period"]
MONTH_CENTS_EXPR = "cast(month_spend * 100 AS bigint)"

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = Decimal("1.4826")

_BASELINE_TYPE = "decimal(18,2)"


def version_months(member_entries: DataFrame) -> DataFrame:
    """Aggregate spend by spender, version and period, and add the spender's total for the period.

    A version with a null state counts toward the total, but has no peer group and produces no output row.
    ``is_peer`` flags one row per spender, state and period.
    """
    version_totals = (
        member_entries.filter("version_key IS NOT NULL")
        .withColumnsRenamed({"party_at_spend": "party", "state_at_spend": "state_code"})
        .groupBy("spender_id", "version_key", "period", "party", "state_code")
        .agg(
            F.count("*").alias("entry_count"),
            total("net_amount").alias("version_spend"),
        )
    )
    month_window = Window.partitionBy("spender_id", "period").orderBy(
        "state_code", "version_key"
    )
    unbounded_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return version_totals.withColumns(
        {
            "month_spend": F.sum("version_spend").over(unbounded_window),
            "month_versions": F.count("*").over(unbounded_window),
            "is_peer": ~F.lag("state_code")
            .over(month_window)
            .eqNullSafe(F.col("state_code")),
        }
    ).filter("state_code IS NOT NULL")


def with_peer_baseline(monthly_spend: DataFrame) -> DataFrame:
    """Add the peer count and the exact median and median absolute deviation of the peers' monthly totals.

    A member who changes state within a period counts in both peer groups with their full monthly total.
    """
    with_medians = with_median(
        monthly_spend, PEER_GROUP_KEY, MONTH_CENTS_EXPR, weight="is_peer", with_mad=True
    )
    return with_medians.select(
        *monthly_spend.columns,
        F.col("size").alias("peer_count"),
        floor_to_money("median", _BASELINE_TYPE).alias("peer_median"),
        floor_to_money("mad", _BASELINE_TYPE).alias("peer_mad"),
    )


def peer_baseline(months_with_baseline: DataFrame) -> DataFrame:
    return months_with_baseline.select(
        *PEER_GROUP_KEY, "peer_count", "peer_median", "peer_mad"
    ).distinct()


def approx_peer_baseline(monthly_spend: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate the baseline with mergeable sketches: two passes instead of four, rank error at most 1/accuracy."""
    totals = monthly_spend.filter("is_peer").select(
        *PEER_GROUP_KEY, F.col("month_spend").cast("double").alias("total")
    )
    medians = totals.groupBy(*PEER_GROUP_KEY).agg(
        F.percentile_approx("total", 0.5, accuracy).alias("approx_median")
    )
    peer_stats = (
        totals.join(medians, PEER_GROUP_KEY)
        .groupBy(*PEER_GROUP_KEY, "approx_median")
        .agg(
            F.count("*").alias("peer_count"),
            F.percentile_approx(
                F.expr("abs(total - approx_median)"), 0.5, accuracy
            ).alias("approx_mad"),
        )
    )
    return peer_stats.select(
        *PEER_GROUP_KEY, "peer_count", "approx_median", "approx_mad"
    )


def monthly_deviation(
    months_with_baseline: DataFrame, closed: Periods, comparable: Periods
) -> DataFrame:
    """Compute the deviation from the peer baseline for each version and month.

    ``month_spend``, ``deviation`` and ``z_score`` are at spender-month grain and repeat on each
    version, so they must not be summed. ``allocated_deviation`` is additive: it splits the deviation
    across versions in proportion to spend, or equally if the month's spend nets to zero.
    """
    prorated = rounded_quotient(F.expr("deviation * version_spend"), "month_spend", 4)
    allocated = F.when(
        F.col("month_versions") == 1, F.col("deviation").cast("decimal(18,4)")
    ).otherwise(
        F.coalesce(prorated, rounded_quotient("deviation", "month_versions", 4)).cast(
            "decimal(18,4)"
        )
    )
    return (
        months_with_baseline.withColumn(
            "deviation", F.expr("month_spend - peer_median").cast(MONEY_TYPE)
        )
        .withColumns(
            {
                "is_closed": closed.contains(),
                "is_comparable": comparable.contains(),
                "z_score": rounded_quotient(
                    "deviation", F.col("peer_mad") * MAD_TO_SIGMA, 6
                ).cast("double"),
                "allocated_deviation": allocated,
            }
        )
        .selectExpr(*column_names("monthly_deviation"))
    )


def spender_deviation(monthly_deviations: DataFrame) -> DataFrame:
    """Rank spenders by their total deviation over the comparable months."""
    spender_months = (
        monthly_deviations.filter("is_comparable")
        .select(
            "spender_id", "period", "month_spend", "peer_median", "deviation", "z_score"
        )
        .distinct()
    )
    month_count = F.count("*")
    z_sum = F.sum(F.col("z_score").cast("decimal(28,6)"))
    totals = spender_months.groupBy("spender_id").agg(
        month_count.alias("months_spent"),
        F.count_if(F.col("deviation") > 0).alias("months_above"),
        total("month_spend").alias("spend"),
        rounded_quotient(F.sum("month_spend"), month_count, 2)
        .cast(_BASELINE_TYPE)
        .alias("mean_spend"),
        rounded_quotient(F.sum("peer_median"), month_count, 2)
        .cast(_BASELINE_TYPE)
        .alias("mean_median"),
        total("deviation").alias("deviation_sum"),
        share(F.sum("deviation"), F.sum("peer_median")).alias("relative_deviation"),
        rounded_quotient(z_sum, F.count("z_score"), 6).cast("double").alias("mean_z"),
    )
    return with_rank(totals, "deviation_sum", "deviation_rank", key="spender_id")
