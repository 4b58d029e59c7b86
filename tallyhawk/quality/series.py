"""Time series checks on the ledger. They detect missing or truncated batches that row-level checks cannot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.functions import is_true
from tallyhawk.functions.money import (
    floor_to_money,
    coalesce_zero,
    share,
    to_cents,
    total,
)
from tallyhawk.operators.series import trailing_window, trailing_median, zero_fill
from tallyhawk.sources.workspace import checkpoint

LOOKBACK_MONTHS = 6
MIN_PRIOR_MONTHS = 3


def flag_series_gaps(entries: DataFrame) -> DataFrame:
    """Count entries for every month from the first period to the last, setting ``is_gap`` on empty months."""
    counts = checkpoint(
        entries.groupBy("period").agg(F.count("*").alias("entry_count"))
    )
    month_spine = F.expr("sequence(min(period), max(period), INTERVAL 1 MONTH)")
    return zero_fill(counts, [], "period", month_spine, "entry_count").withColumn(
        "is_gap", F.expr("entry_count = 0")
    )


def flag_series_jumps(
    entries: DataFrame,
    breaks: DataFrame,
    min_ratio: float = 0.60,
    max_ratio: float = 1.70,
) -> DataFrame:
    """Set ``is_jump`` on months where the ratio of spend or spender count to its trailing median is out of bounds.

    Categories with a known publication break are excluded from spend in every month to avoid false positives.
    """
    included_amount = F.when(F.isnull("has_break"), F.col("net_amount"))
    months = (
        entries.join(_first_break_per_category(breaks), "category_code", "left")
        .groupBy("period")
        .agg(
            coalesce_zero(F.sum(included_amount)).alias("spend"),
            F.count_distinct("spender_id").alias("spender_count"),
        )
    )
    lookback_window = trailing_window("period", LOOKBACK_MONTHS)
    compared = months.withColumns(
        {
            "prior_rows": F.count("*").over(lookback_window),
            "spend_median": floor_to_money(
                trailing_median(to_cents("spend"), lookback_window)
            ),
            "spender_median": trailing_median("spender_count", lookback_window),
        }
    ).withColumns(
        {
            "spend_ratio": share("spend", "spend_median"),
            "spender_ratio": F.try_divide("spender_count", "spender_median"),
        }
    )
    is_outlier = ~F.col("spend_ratio").between(min_ratio, max_ratio) | ~F.col(
        "spender_ratio"
    ).between(min_ratio, max_ratio)
    return compared.withColumn(
        "is_jump", is_true((F.col("prior_rows") >= MIN_PRIOR_MONTHS) & is_outlier)
    )


def flag_category_drops(
    entries: DataFrame,
    breaks: DataFrame,
    min_median_spend: int = 300_000,
    drop_factor: int = 4,
) -> DataFrame:
    """Set ``is_drop`` on months where a large category's spend falls by ``drop_factor`` with no known break."""
    observed = checkpoint(
        entries.groupBy("category_code", "period").agg(
            total("net_amount").alias("spend")
        )
    )
    category_median = floor_to_money(
        F.median(to_cents("observed_spend")).over(Window.partitionBy("category_code"))
    )
    lookback_window = trailing_window("period", LOOKBACK_MONTHS, ["category_code"])
    months = zero_fill(
        observed.selectExpr("*", "spend AS observed_spend"),
        ["category_code"],
        "period",
        F.collect_set("period"),
        "spend",
    )
    compared = months.join(
        _first_break_per_category(breaks), "category_code", "left"
    ).select(
        "category_code",
        "period",
        "spend",
        (category_median >= min_median_spend).alias("is_large"),
        F.count("*").over(lookback_window).alias("prior_rows"),
        floor_to_money(trailing_median(to_cents("spend"), lookback_window)).alias(
            "spend_median"
        ),
        is_true(F.expr("break_start <= period")).alias("is_exempt"),
    )
    is_eligible = F.expr(
        f"is_large AND NOT is_exempt AND prior_rows >= {MIN_PRIOR_MONTHS} AND spend_median > 0"
    )
    return compared.withColumn(
        "is_drop",
        is_true(is_eligible & F.expr(f"spend * {drop_factor} < spend_median")),
    )


def flag_vanished_categories(
    entries: DataFrame, breaks: DataFrame, min_entries: int = 100
) -> DataFrame:
    """Compare category counts year over year, setting ``has_vanished`` if a high-volume one is empty the next year."""
    counts = checkpoint(
        entries.groupBy("category_code", F.year("period").alias("period_year")).agg(
            F.count("*").alias("entry_count")
        )
    )
    next_year_counts = counts.selectExpr(
        "category_code", "period_year - 1 AS period_year", "entry_count AS next_count"
    )
    compared = (
        counts.join(
            next_year_counts.select("period_year").distinct(),
            "period_year",
            "left_semi",
        )
        .join(next_year_counts, ["category_code", "period_year"], "left")
        .join(_first_break_per_category(breaks), "category_code", "left")
        .selectExpr(
            "category_code",
            "period_year",
            "entry_count",
            "coalesce(next_count, 0) AS next_count",
            "coalesce(year(break_start) <= period_year + 1, false) AS is_exempt",
        )
    )
    has_vanished = F.expr(
        f"entry_count >= {min_entries} AND next_count = 0 AND NOT is_exempt"
    )
    return compared.withColumn("has_vanished", has_vanished)


def find_activity_gaps(entries: DataFrame, min_empty_months: int = 3) -> DataFrame:
    """Find periods in which a spender resumes activity after at least ``min_empty_months`` with no entries."""
    active_periods = entries.groupBy("spender_id").agg(
        F.explode(F.collect_set("period")).alias("period")
    )
    previous_period = F.lag("period").over(
        Window.partitionBy("spender_id").orderBy("period")
    )
    gaps = active_periods.withColumn("previous_period", previous_period).selectExpr(
        "*", "cast(months_between(period, previous_period) AS int) - 1 AS empty_months"
    )
    return gaps.filter(F.col("empty_months") >= min_empty_months)


def _first_break_per_category(breaks: DataFrame) -> DataFrame:
    return breaks.groupBy("category_code").agg(
        F.expr("min(break_start) AS break_start"), F.expr("true AS has_break")
    )
