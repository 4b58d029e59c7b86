"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last return the ``documents`` schema. Every stage processes long texts without
truncation, drops extra columns regardless of name, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.llm.corpus import read_table
from tallyhawk.llm.decontamination import drop_contaminated
from tallyhawk.llm.jaccard import SimilarityConfig, drop_near_duplicates
from tallyhawk.llm.line_dedup import drop_common_lines
from tallyhawk.llm.packing import build_packing_manifest
from tallyhawk.llm.quality import drop_low_quality
from tallyhawk.llm.words import WORD_CHARACTER
from tallyhawk.session import build_session
from tallyhawk.sources.workspace import as_parquet

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rule or the thresholds for their language and source.

    Null and empty texts are dropped, a null language or source forms its own group, and thresholds are
    inclusive. Rows with the same id, including null, are kept or dropped together.
    """
    return drop_low_quality(docs.select(COLUMNS))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by at least ten documents, dropping a document only if this removes all its words.

    Null texts are kept as empty strings, and ``n_chars`` is recomputed. Duplicate rows count as one
    document and get the same result.
    """
    stripped_df = drop_common_lines(docs.select(COLUMNS))
    filtered_df = stripped_df.filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(WORD_CHARACTER)
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by Jaccard similarity of five-word shingles, keeping the smallest id in each cluster.

    The 80% threshold is inclusive. Texts with no words, rows with a null id and all rows of a retained id are kept.
    """
    return drop_near_duplicates(
        docs.select(COLUMNS), SimilarityConfig(width=5, percent=80)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept, and an empty benchmark drops nothing. Rows with the same id, including
    null, are kept or dropped together.
    """
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 2048-token sequences.

    A null or empty text yields a single end token. Equal-length chunks are packed in id order, nulls first,
    and duplicate rows are packed separately.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_common_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the placed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
