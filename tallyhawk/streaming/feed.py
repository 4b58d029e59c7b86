"""Read landed files as a stream and write streams to idempotent sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhawk.sources.schemas import INPUT_SCHEMAS
from tallyhawk.sources.tables import Store


def read_feed(
    spark: SparkSession, landing_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a landing directory using the input table's declared schema."""
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    store: Store,
    consumer: str,
    trigger_interval: str | None = None,
) -> None:
    """Process all available micro-batches and return, or keep running with e.g. ``trigger_interval="1 minute"``.

    A batch is committed to the consumer's checkpoint only after ``process_batch`` returns. An interrupted
    batch is therefore replayed, so ``process_batch`` must be idempotent. There is no watermark, because
    late data is always accepted.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", store.folder("progress").folder(consumer).root)
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
