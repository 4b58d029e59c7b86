"""Sensitivity of the ranking to using the median rather than the mean as the baseline.

A *cell* is a peer group: one state in one period. Medians here are exact midpoints, not floored to cents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions.money import precise_mean, rounded_quotient, settled
from tallyhawk.operators.medians import with_median
from tallyhawk.operators.ordering import top_rows, with_rank
from tallyhawk.settings import Settings
from tallyhawk.sources.frames import combine_aggregates, union_all
from tallyhawk.warehouse.deviation import PEER_GROUP_KEY, MONTH_CENTS_EXPR
from tallyhawk.warehouse.parties import aggregate_by_party

BASELINES = ("mean", "median")


def with_both_baselines(monthly_spend: DataFrame) -> DataFrame:
    """Add the ``size``, ``cell_spend``, ``mean`` and ``median`` of each row's peer group."""
    with_medians = with_median(
        monthly_spend, PEER_GROUP_KEY, MONTH_CENTS_EXPR, weight="is_peer"
    )
    means = (
        monthly_spend.filter("is_peer")
        .groupBy(*PEER_GROUP_KEY)
        .agg(
            F.sum("month_spend").alias("cell_spend"),
            precise_mean("month_spend").alias("mean"),
        )
    )
    rescaled = with_medians.withColumn(
        "median", F.expr("cast(median AS decimal(19,1)) * 0.01")
    )
    return rescaled.join(means, PEER_GROUP_KEY)


def cell_baselines(months_with_baselines: DataFrame) -> DataFrame:
    """Return one row per peer group with its baselines and its minimum and maximum spend."""
    return months_with_baselines.groupBy(
        *PEER_GROUP_KEY, "size", "cell_spend", *BASELINES
    ).agg(
        F.min("month_spend").alias("min_spend"), F.max("month_spend").alias("max_spend")
    )


def baseline_comparison(
    months_with_baselines: DataFrame, settings: Settings
) -> DataFrame:
    """Return each spender's deviation and rank under both baselines, flagging those alerted only under the mean."""
    deviations = (
        months_with_baselines.filter("is_peer")
        .groupBy("spender_id")
        .agg(
            *(
                settled(F.sum(_deviation(name))).alias(f"{name}_deviation")
                for name in BASELINES
            )
        )
    )
    top_n = settings.alert_rank
    return _with_both_ranks(deviations, "spender_id").selectExpr(
        "*",
        "mean_rank - median_rank AS rank_gain",
        f"mean_rank <= {top_n} AND median_rank > {top_n} AS leaves_top",
    )


def baseline_agreement(
    peer_groups: DataFrame, comparison: DataFrame, settings: Settings
) -> DataFrame:
    """Return a single row of agreement statistics for the two baselines and their rankings."""
    both_in_top = F.greatest("mean_rank", "median_rank") <= settings.alert_rank
    correlation = F.try_divide(
        F.covar_pop("mean_rank", "median_rank"),
        F.sqrt(F.var_pop("mean_rank") * F.var_pop("median_rank")),
    )
    ranking_stats = comparison.agg(
        F.count("*").alias("spender_count"),
        F.count_if(both_in_top).alias("top_overlap"),
        correlation.alias("rank_correlation"),
    )
    baseline_stats = peer_groups.agg(
        F.count("*").alias("cell_count"),
        F.count_if(F.expr("cell_spend > median * size")).alias("cells_mean_above"),
        F.expr("try_divide(cast(sum(cell_spend) AS double), sum(size))").alias(
            "weighted_mean"
        ),
        F.expr("try_divide(cast(sum(median * size) AS double), sum(size))").alias(
            "weighted_median"
        ),
    )
    return combine_aggregates(baseline_stats, ranking_stats)


def party_baseline_comparison(
    months_with_baselines: DataFrame, settings: Settings
) -> DataFrame:
    """Rank parties of at least ``min_party_size`` by deviation per member-month under both baselines."""

    def allocate_deviation(baseline: str) -> Column:
        weight = F.expr(
            "try_divide(cast(version_spend AS double), cast(month_spend AS double))"
        )
        weighted = (
            _deviation(baseline).cast("double") * F.coalesce(weight, F.lit(0))
        ).cast("decimal(36,15)")
        return F.when(weight == 1, _deviation(baseline)).otherwise(weighted)

    totals = aggregate_by_party(
        months_with_baselines,
        **{f"{name}_deviation": allocate_deviation(name) for name in BASELINES},
    )
    per_month = {
        f"{name}_deviation": settled(F.col(f"{name}_deviation"))
        / F.col("spender_months")
        for name in BASELINES
    }
    eligible_parties = totals.filter(F.col("spender_count") >= settings.min_party_size)
    return _with_both_ranks(eligible_parties.withColumns(per_month), "party")


def baseline_gap_extremes(peer_groups: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` and bottom ``k`` states by average relative gap between mean and median."""
    state_stats = (
        peer_groups.groupBy("state_code")
        .agg(
            F.expr(
                "avg(try_divide(cast(mean AS double), cast(median AS double)) - 1)"
            ).alias("gap"),
            rounded_quotient(F.sum("size"), F.count("*"), 0)
            .cast("bigint")
            .alias("avg_peers"),
            *(
                F.avg(F.col(name).cast("double")).alias(f"avg_{name}")
                for name in BASELINES
            ),
            F.min("min_spend").alias("min_spend"),
            F.max("max_spend").alias("max_spend"),
        )
        .filter("gap IS NOT NULL")
    )
    return union_all(
        top_rows(state_stats, [gap_order, "state_code"], k, "side_position").select(
            F.lit(side).alias("side"), "side_position", *state_stats.columns
        )
        for side, gap_order in {"high": F.desc("gap"), "low": F.asc("gap")}.items()
    )


def _deviation(baseline: str) -> Column:
    return F.expr(f"cast(month_spend AS decimal(20,2)) - {baseline}")


def _with_both_ranks(df: DataFrame, key: str) -> DataFrame:
    for name in BASELINES:
        df = with_rank(df, f"{name}_deviation", f"{name}_rank", key)
    return df
