"""Mergeable quantile sketches of non-negative values, stored as DataFrame rows.

A sketch is a histogram with geometrically growing bucket widths, based on DDSketch (Masson, Rim and Lee,
2019). Estimates are within 0.5% relative error, or 0.00001 absolute error near zero. Merging sums the
bucket counts, so it is lossless, and results are independent of partitioning and row order.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOG_GROWTH = math.log(1.01)
_UNIT = 0.001


def build_sketches(
    df: DataFrame, by: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Build a sketch per group and metric as rows of ``by``, ``metric``, ``bucket`` and ``weight``, skipping nulls."""
    buckets = (
        F.struct(
            F.lit(name).alias("metric"),
            F.rint(F.log1p(value / _UNIT) / _LOG_GROWTH).cast("int").alias("bucket"),
        )
        for name, value in metrics.items()
    )
    bucketed = df.select(*by, F.inline(F.array(*buckets))).filter("bucket IS NOT NULL")
    return bucketed.groupBy(*by, "metric", "bucket").agg(F.count("*").alias("weight"))


def merge(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge sketches per ``by`` group and metric, e.g. to roll up finer groups or combine several crawls."""
    return sketches.groupBy(*by, "metric", "bucket").agg(
        F.sum("weight").alias("weight")
    )


def estimate_quantiles(
    sketches: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the value count (``size``) and one column per named quantile for each group and metric.

    Each window partition holds a single sketch: under 3,000 buckets for values up to a billion.
    """
    window = Window.partitionBy(*by, "metric")
    cumulative = merge(sketches, by).withColumns(
        {
            "size": F.sum("weight").over(window),
            "so_far": F.sum("weight").over(window.orderBy("bucket")),
        }
    )
    value = _UNIT * F.expm1(F.col("bucket") * _LOG_GROWTH)
    aggs = (
        F.min(F.when(F.col("so_far") >= q * F.col("size"), value)).alias(name)
        for name, q in quantiles.items()
    )
    return cumulative.groupBy(*by, "metric").agg(F.max("size").alias("size"), *aggs)
