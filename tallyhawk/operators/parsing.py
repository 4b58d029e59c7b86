"""Prepare scanned rows for parsing that is much more expensive than the scan itself."""

from pyspark.sql import DataFrame


def add_codegen_barrier(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary between scanning and parsing, leaving the rows unchanged.

    Otherwise Spark compiles the scan and the parsing of dozens of fields into one method that is too
    large for the JVM to JIT-compile. The boundary splits it in two without a shuffle. The input is
    repartitioned only if it has so few partitions that most cores would be idle.
    """
    num_partitions = rows.rdd.getNumPartitions()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if 0 < num_partitions < cores / 2
        else rows.coalesce(max(num_partitions, 1))
    )
