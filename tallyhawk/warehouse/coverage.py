"""Low-cost monitoring of the ledger's vendor and spender coverage using approximate distinct counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_APPROX_DISTINCT_COLUMNS = {
    "approx_vendors": "vendor_key",
    "approx_spenders": "spender_id",
}


def approx_vendor_counts(entries: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Estimate distinct vendors and spenders by category and period. Category rollup rows have a null period.

    The entries are scanned once: monthly HyperLogLog sketches are merged to produce the rollups.
    A precision of 13 bits gives an error of about 1%.
    """
    monthly_sketches = entries.groupBy("category_code", "period").agg(
        F.count("*").alias("entry_count"),
        *(
            F.hll_sketch_agg(column, precision_bits).alias(name)
            for name, column in _APPROX_DISTINCT_COLUMNS.items()
        ),
    )
    grouping_sets = [["category_code", "period"], ["category_code"]]
    return monthly_sketches.groupingSets(grouping_sets, "category_code", "period").agg(
        F.sum("entry_count").alias("entry_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _APPROX_DISTINCT_COLUMNS
        ),
    )
