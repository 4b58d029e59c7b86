"""Checks that reconcile totals across warehouse layers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions.money import PRECISE_MONEY_TYPE, MONEY_TYPE, total
from tallyhawk.quality.rules import find_duplicate_long_keys
from tallyhawk.settings import Settings
from tallyhawk.sources.frames import combine_aggregates
from tallyhawk.warehouse.scope import filter_member_entries

SPEND_VIEWS = ("spender_metrics", "party_deviation", "category_excess", "vendor_pareto")

_CENT_TOLERANCE = "0.01"
# Party deviations sum allocations that were each rounded to 4 decimal places.
_ALLOCATION_TOLERANCE = "1"
# The precision is low enough for Spark to preserve a scale of 4 when subtracting.
_EXACT_DECIMAL_TYPE = "decimal(36,4)"


def fact_reconciliation(
    bronze_totals: DataFrame, fact: DataFrame, duplicates: DataFrame | None = None
) -> DataFrame:
    """Check that the fact table has unique keys and matches the raw ledger's row count and net total.

    ``duplicates`` optionally supplies the fact table's precomputed duplicate hashes and their ``copies`` counts.
    """
    if duplicates is None:
        duplicates = find_duplicate_long_keys(fact, ["entry_hash"])
    metrics = combine_aggregates(
        bronze_totals.agg(
            F.sum("raw_rows").alias("raw_rows"), total("raw_net").alias("raw_net")
        ),
        fact.agg(
            F.count("*").alias("fact_rows"),
            F.count("entry_hash").alias("hashed_rows"),
            total("net_amount").alias("fact_net"),
        ),
        duplicates.filter("entry_hash IS NOT NULL").agg(
            F.expr("coalesce(sum(copies - 1), 0) AS surplus_rows")
        ),
    )
    comparisons = {
        "row_count": ("raw_rows", "fact_rows", "0"),
        "distinct_keys": ("fact_rows", "hashed_rows - surplus_rows", "0"),
        "net_total": ("raw_net", "fact_net", "0"),
    }
    return _compare_metrics(metrics, comparisons, MONEY_TYPE).drop("allowed_gap")


def monthly_reconciliation(
    entries: DataFrame, monthly: DataFrame, settings: Settings
) -> DataFrame:
    """Check that the monthly table's total exactly matches member spend for the target term."""
    metrics = combine_aggregates(
        filter_member_entries(entries, settings).agg(
            total("net_amount").alias("entry_spend")
        ),
        monthly.agg(total("version_spend").alias("version_spend")),
    )
    return _compare_metrics(
        metrics, {"monthly_spend": ("entry_spend", "version_spend", "0")}, MONEY_TYPE
    ).drop("allowed_gap")


def reconcile_allocations(monthly: DataFrame) -> DataFrame:
    """Return spender-months that span multiple versions or whose allocations do not sum to their deviation."""
    spender_months = monthly.groupBy("spender_id", "period").agg(
        F.count("*").alias("versions"),
        total("allocated_deviation", PRECISE_MONEY_TYPE).alias("allocated_sum"),
        F.min("deviation").alias("min_deviation"),
        F.max("deviation").alias("max_deviation"),
    )
    passed_sql = " AND ".join(
        f"abs(cast(allocated_sum AS {_EXACT_DECIMAL_TYPE}) - cast({deviation} AS {_EXACT_DECIMAL_TYPE})) <= {_CENT_TOLERANCE}"
        for deviation in ("min_deviation", "max_deviation")
    )
    return (
        spender_months.withColumn("passed", F.expr(passed_sql))
        .filter("versions > 1 OR NOT passed")
        .drop("versions")
    )


def metric_consistency(
    views: Mapping[str, DataFrame], ranked_entries: DataFrame, misattribution: DataFrame
) -> DataFrame:
    """Reconcile spend, deviation and misattribution totals across the metric views and against the entries."""
    metrics = combine_aggregates(
        ranked_entries.agg(F.sum("net_amount").alias("entry_spend")),
        *(views[name].agg(F.sum("spend").alias(name)) for name in SPEND_VIEWS),
        views["spender_metrics"].agg(F.sum("deviation_sum").alias("by_spender")),
        views["party_deviation"].agg(F.sum("deviation_sum").alias("by_party")),
        misattribution.agg(F.expr("sum(abs(spend_error)) / 2 AS half_error")),
        views["metric_context"].agg(
            F.sum("misattributed_spend").alias("misattributed"),
            F.count("*").alias("rows"),
        ),
    )
    comparisons = {
        name: ("entry_spend", name, _CENT_TOLERANCE) for name in SPEND_VIEWS
    } | {
        "deviation": ("by_spender", "by_party", _ALLOCATION_TOLERANCE),
        "misattribution": ("half_error", "misattributed", _CENT_TOLERANCE),
        "context_rows": ("1", "rows", "0"),
    }
    return _compare_metrics(metrics, comparisons, PRECISE_MONEY_TYPE)


def _compare_metrics(
    metrics: DataFrame, comparisons: Mapping[str, tuple[str, str, str]], data_type: str
) -> DataFrame:
    """Return one row per named (expected, actual, tolerance) check. Nulls count as 0 so they cannot mask a failure."""
    stack_args = ", ".join(
        f"'{name}', "
        + ", ".join(
            f"cast(coalesce({expr}, 0) AS {_EXACT_DECIMAL_TYPE})" for expr in comparison
        )
        for name, comparison in comparisons.items()
    )
    stacked = metrics.selectExpr(
        f"stack({len(comparisons)}, {stack_args}) AS (check_name, expected, actual, allowed_gap)"
    )
    return stacked.selectExpr(
        "check_name",
        f"cast(expected AS {data_type}) AS expected",
        f"cast(actual AS {data_type}) AS actual",
        "cast(allowed_gap AS decimal(5,2)) AS allowed_gap",
        "abs(actual - expected) <= allowed_gap AS passed",
    )
