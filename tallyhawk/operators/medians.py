"""Exact medians, including for groups too large for a single task.

Spark's built-in exact median holds every distinct value of a group in one task, so it is only used
when the row count is small enough. For larger inputs, a histogram first finds a narrow range containing
each group's median. Clamping all values to that range preserves the median and leaves only a few
distinct values to aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.operators.lookups import prepare_lookup
from tallyhawk.sources.workspace import checkpoint_with_count

MAX_DIRECT_ROWS = 250_000

# Log-scale buckets are 0.4% wide, so fewer than 23,000 cover the full 64-bit range.
_LOG_BUCKET_EXPR = "cast(signum(_value) * floor(log1p(abs(_value)) * 256) AS int)"


def with_median(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    weight: str = "1",
    with_mad: bool = False,
) -> DataFrame:
    """Add each group's ``size`` and ``median``. Even-sized groups use the mean of the two middle values.

    ``value`` is an integer SQL expression, such as an amount in cents. ``weight`` is a SQL expression for
    the row's frequency and must be positive for at least one row per group. Neither they nor the ``by``
    columns may be null. ``with_mad`` also adds ``mad``, the median absolute deviation from the floored median.
    """
    checkpointed, row_count = checkpoint_with_count(rows)
    add_median = (
        _with_direct_median if row_count <= MAX_DIRECT_ROWS else _with_bucketed_median
    )
    result = add_median(checkpointed, by, value, f"cast({weight} AS bigint)", "median")
    if not with_mad:
        return result
    return add_median(
        result.drop("size"),
        by,
        f"abs({value} - floor(median))",
        f"cast({weight} AS bigint)",
        "mad",
    )


def _with_direct_median(
    rows: DataFrame, by: Sequence[str], value: str, weight: str, name: str
) -> DataFrame:
    over_clause = f"OVER (PARTITION BY {', '.join(by)})"
    size_expr = f"sum({weight}) {over_clause}"
    median_expr = f"percentile({value}, 0.5, {weight}) {over_clause}"
    return rows.selectExpr("*", f"{size_expr} AS size", f"{median_expr} AS {name}")


def _with_bucketed_median(
    rows: DataFrame, by: Sequence[str], value: str, weight: str, name: str
) -> DataFrame:
    values = rows.selectExpr(*by, f"{value} AS _value", f"{weight} AS _weight").filter(
        "_weight > 0"
    )
    medians = (
        values.join(prepare_lookup(_find_median_bounds(values, by)), list(by))
        .groupBy(*by)
        .agg(
            F.sum("_weight").alias("size"),
            F.expr(
                "percentile(least(greatest(_value, _low), _high), 0.5, _weight)"
            ).alias(name),
        )
    )
    return rows.join(prepare_lookup(medians), list(by))


def _find_median_bounds(values: DataFrame, by: Sequence[str]) -> DataFrame:
    buckets = values.groupBy(*by, F.expr(_LOG_BUCKET_EXPR).alias("_band")).agg(
        F.sum("_weight").alias("_weight"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    window = Window.partitionBy(*by).orderBy("_band")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = buckets.withColumns(
        {
            "_upto": F.sum("_weight").over(window),
            "_size": F.sum("_weight").over(full_window),
        }
    )
    median_buckets = cumulative.filter(
        "2 * _upto >= _size AND 2 * (_upto - _weight) <= _size"
    )
    return median_buckets.groupBy(*by).agg(
        F.min("_low").alias("_low"), F.max("_high").alias("_high")
    )
