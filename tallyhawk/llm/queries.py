"""Queries that run each corpus operator with its production settings on a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.llm.corpus import read_table
from tallyhawk.llm.decontamination import flag_contaminated
from tallyhawk.llm.jaccard import SimilarityConfig, find_near_duplicate_clusters
from tallyhawk.llm.line_dedup import drop_common_lines
from tallyhawk.llm.main_text import extract_main_text
from tallyhawk.llm.packing import build_packing_manifest
from tallyhawk.llm.personal_data import BASE_ENTITY_TYPES, find_personal_data
from tallyhawk.llm.quality import evaluate_quality
from tallyhawk.llm.threads import build_chats
from tallyhawk.llm.toxicity import fit_toxicity, score_toxicity
from tallyhawk.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_url_rules,
    url_path,
)

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)
TOXIC_SCORE = 0.7


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id",
        *metrics,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("reasons"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to rules mined from the labels.

    Pages are joined to labels on the document id at the end of the URL path. A page is unwanted if that
    document is low quality or toxic.
    """
    pages = read_table(spark, data_dir, "pages")
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/([0-9]+)(\.\w+|/)?$", 1
    ).try_cast("bigint")
    labelled = pages.select("url", doc_id.alias("doc_id")).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    mined_rules = mine_url_rules(
        labelled.selectExpr("url", "quality = 0 OR toxic = 1 AS unwanted")
    )
    return classify_urls(pages, SITE_RULES, mined_rules)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the matching item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest for the base entity types."""

    def filter_spans(*entity_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*entity_types))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    base_types = [entity_type.name for entity_type in BASE_ENTITY_TYPES]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in base_types
        ),
        F.sha2(serialize_spans(filter_spans(*base_types)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a third of the ids for model evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_toxicity(
        docs,
        fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out)),
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents and return line counts and a digest of each remaining text."""
    cleaned = drop_common_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at 90% Jaccard similarity over three-word shingles."""
    return find_near_duplicate_clusters(
        read_table(spark, data_dir, "documents"), SimilarityConfig(width=3, percent=90)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within packed training sequences of 2048 tokens."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def reply_ordered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as a chat in reply order, with quoted text removed."""
    return build_chats(read_table(spark, data_dir, "conversations"))
