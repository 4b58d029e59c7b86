"""Operators on monthly time series. A series has one row per month, so it always fits in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def zero_fill(
    observed: DataFrame,
    by: Sequence[str],
    period_column: str,
    periods: Column,
    measure: str,
) -> DataFrame:
    """Return one row per group and period, filling missing values of ``measure`` with 0.

    ``periods`` is an aggregate expression over all observed rows that returns the array of periods.
    """
    all_periods = observed.agg(periods.alias("_slots"))
    groups = (
        observed.select(*by).distinct().withColumn("_slots", all_periods.scalar())
        if by
        else all_periods
    )
    spine = groups.select(*by, F.explode("_slots").alias(period_column))
    zero = F.lit(0).cast(observed.schema[measure].dataType)
    return spine.join(observed, [*by, period_column], "left").withColumn(
        measure, F.coalesce(measure, zero)
    )


def trailing_window(order_by: str, num_rows: int, by: Sequence[str] = ()) -> WindowSpec:
    """Return a window over the preceding ``num_rows`` rows of a series, excluding the current row."""
    return Window.partitionBy(*by).orderBy(order_by).rowsBetween(-num_rows, -1)


def trailing_median(value: Column | str, window: WindowSpec) -> Column:
    return F.percentile(value, 0.5).over(window)
