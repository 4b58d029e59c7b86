"""Party membership history, party rankings, and the misattribution that overwriting history would cause."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions.dates import timestamp_literal
from tallyhawk.functions.money import (
    PRECISE_MONEY_TYPE,
    MONEY_TYPE,
    coalesce_zero,
    total,
)
from tallyhawk.operators.ordering import with_row_numbers, with_rank
from tallyhawk.settings import Settings


def party_trajectory(spender_dimension: DataFrame, settings: Settings) -> DataFrame:
    """Return each member's current name, state and party, plus their party history since the term began."""
    versions = spender_dimension.filter(
        ~F.col("is_office")
        & (F.col("valid_to") > timestamp_literal(settings.term_start))
    )
    version_struct = F.struct(
        "registry_id", "version_no", "spender_name", "state_code", "party"
    )
    return (
        versions.groupBy("spender_id")
        .agg(F.sort_array(F.collect_list(version_struct)).alias("versions"))
        .withColumn("latest", F.element_at("versions", -1))
        .selectExpr(
            "spender_id",
            "latest.spender_name",
            "latest.state_code",
            "latest.party AS current_party",
            "array_join(versions.party, ' → ') AS trajectory",
            "size(versions) > 1 AS has_changed",
        )
    )


def aggregate_by_party(monthly_spend: DataFrame, **measures: Column) -> DataFrame:
    """Count distinct spenders and spender-months, and sum each measure, per party."""
    member_totals = monthly_spend.groupBy("party", "spender_id").agg(
        F.size(F.collect_set("period")).alias("spender_months"),
        *(F.sum(measure).alias(name) for name, measure in measures.items()),
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("spender_months", *measures))
    return member_totals.groupBy("party").agg(
        F.count("*").alias("spender_count"), *sum_exprs
    )


def party_deviation(monthly: DataFrame, settings: Settings) -> DataFrame:
    """Rank parties by deviation per member-month, which normalizes for party size."""
    totals = aggregate_by_party(
        monthly.filter("is_comparable"),
        spend=F.col("version_spend"),
        deviation_sum=F.col("allocated_deviation"),
    )
    # Scale to integers, which doubles represent exactly, so equal means compare equal and share a rank.
    mean_deviation = F.expr(
        "cast(deviation_sum * 10000 AS double) / (spender_months * 10000)"
    )
    is_ranked = F.col("spender_count") >= settings.min_party_size
    party_metrics = totals.withColumns(
        {
            "deviation_sum": F.col("deviation_sum").cast(PRECISE_MONEY_TYPE),
            "mean_deviation": mean_deviation,
            "is_ranked": is_ranked,
            "_ranked_mean": F.when(is_ranked, mean_deviation),
        }
    )
    ranked = with_rank(party_metrics, "_ranked_mean", "party_rank", key="party").drop(
        "_ranked_mean"
    )
    return ranked.withColumn(
        "party_rank", F.when(F.col("is_ranked"), F.col("party_rank"))
    )


def party_misattribution(monthly: DataFrame, trajectory: DataFrame) -> DataFrame:
    """Compare party totals under point-in-time attribution (SCD Type 2) and current-party attribution (Type 1)."""
    member_totals = (
        monthly.filter("is_comparable")
        .groupBy("spender_id", "party")
        .agg(
            total("version_spend").alias("spend"),
            F.sum("allocated_deviation").alias("deviation"),
        )
    )
    attributions = (
        member_totals.join(
            trajectory.select("spender_id", "current_party"), "spender_id", "left"
        )
        .selectExpr(
            "spend",
            "deviation",
            "stack(2, party, false, current_party, true) AS (party, is_overwritten)",
        )
        .filter("party IS NOT NULL")
    )

    def sum_attributed(amount_col: str, is_overwritten: bool, data_type: str) -> Column:
        return coalesce_zero(
            F.sum(F.when(F.col("is_overwritten") == is_overwritten, F.col(amount_col))),
            data_type,
        )

    party_totals = attributions.groupBy("party").agg(
        sum_attributed("spend", False, MONEY_TYPE).alias("spend"),
        sum_attributed("deviation", False, PRECISE_MONEY_TYPE).alias("deviation_sum"),
        sum_attributed("spend", True, MONEY_TYPE).alias("overwritten_spend"),
        sum_attributed("deviation", True, PRECISE_MONEY_TYPE).alias(
            "overwritten_deviation"
        ),
    )
    spend_errors = party_totals.withColumn(
        "spend_error", F.expr("overwritten_spend - spend").cast(MONEY_TYPE)
    )
    return with_row_numbers(
        spend_errors, [F.abs("spend_error").desc(), "party"], "error_position"
    )
