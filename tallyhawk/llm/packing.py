"""Pack document pieces into as few training sequences as possible, without splitting them further.

Only the length histogram is collected to the driver for planning. The plan assigns each length a range
of slots, and each piece is mapped to a slot by its rank among the pieces of that length.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.llm.cutting_stock import Configuration, plan_sequences
from tallyhawk.llm.tokens import tokenize_pieces, resolve_tokenizer_path
from tallyhawk.operators.ordering import with_row_numbers
from tallyhawk.sources.frames import create_small_df
from tallyhawk.sources.workspace import as_parquet

_SLOT_SCHEMA = """
    length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, copies bigint, first_offset bigint"""


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each (``doc_id``, ``piece``, ``length``) row a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0 and filled contiguously. Existing ``sequence_id`` and ``offset`` columns are
    overwritten and all others pass through. Pieces of equal length are assigned slots in order of id and piece,
    nulls first, and duplicate rows get separate slots. Empty input produces empty output. Rows whose length
    is null or not between 1 and ``capacity`` cannot be packed and get nulls.
    """
    passthrough_columns = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    staged = as_parquet(
        pieces.select(
            "doc_id", "piece", "length", F.struct(*passthrough_columns).alias("row")
        )
    )
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in (
        staged.filter(F.col("length").between(1, capacity))
        .groupBy("length")
        .count()
        .collect()
    ):
        length_counts[length] = count
    # Safe to broadcast: the plan has only a few configurations per length, regardless of the number of pieces.
    slots = F.broadcast(
        create_small_df(
            pieces.sparkSession, _slots(plan_sequences(length_counts)), _SLOT_SCHEMA
        )
    )

    ranked = with_row_numbers(staged, ["doc_id", "piece"], "rank", by=["length"])
    join_condition = (ranked["length"] == slots["length"]) & F.expr(
        "first_rank <= rank AND rank < end_rank"
    )
    return ranked.join(slots, join_condition, "left").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * row.length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each piece's position in sequences of 2048 word-level BPE tokens, with a checksum replacing its ids."""
    pieces = tokenize_pieces(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), by_stem=True
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _slots(plan: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    """Yield a range of one-based ranks for each run of equal lengths in each configuration."""
    assigned_counts, first_sequence = Counter(), 0
    for configuration, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, run in groupby(configuration):
            copies = len(list(run))
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += copies * n_sequences
            yield length, first_rank, assigned_counts[
                length
            ] + 1, first_sequence, copies, offset
            offset += copies * length
        first_sequence += n_sequences
