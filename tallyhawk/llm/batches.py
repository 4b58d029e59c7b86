"""Apply vectorized functions to a text column in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhawk.sources.frames import parse_schema

# Intermediate arrays use roughly 20 times as much memory as the input text.
SLICE_BYTES = 2 << 20

# Result column holding the index of the input row that produced each output row.
ROW_COLUMN = "_row"

_CELLS_PER_CHUNK = 8192
_FAN_IN = 256


def map_texts(
    rows: DataFrame,
    carry: Iterable[Column | str],
    compute: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """Apply ``compute`` to the text column and return the ``carry`` columns followed by those in ``schema``.

    ``compute`` receives complete texts, with nulls replaced by empty strings and invalid UTF-8 by U+FFFD.
    It returns one value per text for each column, or any number of values if it includes ``ROW_COLUMN``.
    """
    input_df = rows.select(*carry, readable(text).alias("_text"))
    result_schema = parse_schema(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "_text"):
            results = compute(batch["_text"])
            passthrough = batch.drop_columns("_text")
            passthrough_cols = [
                column.take(results[ROW_COLUMN]) if ROW_COLUMN in results else column
                for column in passthrough.columns
            ]
            result_cols = [
                pa.array(results[field.name], field.type) for field in arrow_schema
            ]
            yield pa.record_batch(
                passthrough_cols + result_cols,
                names=passthrough.schema.names + arrow_schema.names,
            )

    return input_df.mapInArrow(
        process_partition,
        StructType(input_df.schema.toNullable().fields[:-1] + result_schema.fields),
    )


def readable(text: str) -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(text).cast("string"), F.lit("")))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of data in ``column``."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        start_rows = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES, prepend=-1))
        for start, end in pairwise([*start_rows, batch.num_rows]):
            yield batch.slice(start, end - start)


def sum_arrays(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return the element-wise sum of the same-shaped arrays that ``compute`` yields across all partitions.

    Each partition's partial sum is split into chunks, which are merged by a tree reduction over shuffles.
    Each task reads a bounded number of chunks per key, and only the final array is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for array in compute(batches):
            partial_sum += array
        for start in range(0, partial_sum.size, _CELLS_PER_CHUNK):
            if (values := partial_sum.ravel()[start : start + _CELLS_PER_CHUNK]).any():
                yield pa.record_batch({"start": [start], "cells": [values.tobytes()]})

    def sum_chunks(chunks: pa.Table) -> pa.Table:
        values = sum(np.frombuffer(chunk.as_buffer()) for chunk in chunks["cells"])
        return chunks.slice(0, 1).set_column(1, "cells", pa.array([values.tobytes()]))

    chunks_df = rows.mapInArrow(sum_partition, "start bigint, cells binary").withColumn(
        "part", F.spark_partition_id()
    )
    num_partitions = rows.rdd.getNumPartitions()
    while num_partitions > 1:
        grouped = chunks_df.withColumn("part", F.expr(f"part div {_FAN_IN}")).groupBy(
            "start", "part"
        )
        chunks_df = grouped.applyInArrow(
            sum_chunks, "start bigint, cells binary, part bigint"
        )
        num_partitions = -(-num_partitions // _FAN_IN)
    total = np.zeros(shape)
    for start, chunk_bytes, _ in chunks_df.collect():
        total.ravel()[start : start + _CELLS_PER_CHUNK] += np.frombuffer(chunk_bytes)
    return total
