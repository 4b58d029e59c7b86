"""Convert threads with quoted replies into chats with the quotes removed.

Quotes identify the parent of a reply. Each quoted passage is joined by hash to the message in the same
conversation where it first appeared, which produces a reply tree. In depth-first order every reply
follows its parent, so the quoted text can be dropped.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.llm.batches import map_texts
from tallyhawk.llm.quotes import parse_message
from tallyhawk.llm.tree_order import depth_first_positions
from tallyhawk.operators.lookups import prepare_lookup
from tallyhawk.operators.ordering import with_row_numbers
from tallyhawk.sources.workspace import as_parquet

_PARSED_SCHEMA = (
    "text string, passages array<struct<depth: int, passage_hash: bigint, size: int>>"
)


def link_replies(messages: DataFrame) -> DataFrame:
    """Find the parent of each message, given rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns those columns with quotes removed from the text, plus ``message`` (sequence number within the
    conversation, by turn), ``reply_to`` (the parent's number), ``quote_depth`` (depth of the linking quote)
    and ``position`` (rank in reply order). The parent is the earlier message quoted most at the shallowest
    depth, with ties going to the later one. A message that quotes no other replies to the previous message.

    Quotes are stripped map-side, links and ordering are computed on ids and hashes, and no conversation is
    collected into a single task. Null text is treated as empty, a null ``conv_id`` forms its own conversation,
    and long texts are not truncated. Null turns sort last, and ties are broken by role and text hash.
    Rows are deduplicated, extra columns are ignored, and empty input gives empty output.
    """
    passthrough_cols = [
        "conv_id",
        "turn",
        "role",
        F.xxhash64("text").alias("text_hash"),
    ]
    parsed = map_texts(messages, passthrough_cols, _parse_messages, _PARSED_SCHEMA)
    parsed = as_parquet(parsed.withColumn("row", F.monotonically_increasing_id()))
    nodes = _number_messages(parsed)
    passages = parsed.select("row", _conversation_key(), "passages").join(
        prepare_lookup(nodes.drop("tree")), "row"
    )
    replies = _compute_reply_order(nodes, as_parquet(_find_quote_links(passages)))
    return parsed.join(prepare_lookup(replies), "row").select(
        "conv_id",
        "turn",
        "role",
        "text",
        "message",
        "reply_to",
        "quote_depth",
        "position",
    )


def format_chats(
    replies: DataFrame, template: str = "<|%s|>\n%s<|end|>\n", segment_size: int = 256
) -> DataFrame:
    """Render ``link_replies`` output as chats, applying ``template`` to each role and text in reply order.

    Returns one row per ``conv_id`` and 0-based ``segment`` of up to ``segment_size`` messages, which bounds row
    size for long conversations. ``turns`` is a comma-separated list. A null role is rendered as ``unknown``.
    """
    rendered = F.format_string(
        template, F.coalesce("role", F.lit("unknown")), "text"
    ).alias("rendered")
    segments = replies.groupBy(
        "conv_id", F.expr(f"(position - 1) div {segment_size}").alias("segment")
    ).agg(
        F.count("*").alias("n_messages"),
        F.count("quote_depth").alias("n_quote_links"),
        F.sort_array(F.collect_list(F.struct("position", "turn", rendered))).alias(
            "messages"
        ),
    )
    turns = F.array_join(F.col("messages.turn").cast("array<string>"), ",", "null")
    return segments.withColumns(
        {"turns": turns, "text": F.array_join("messages.rendered", "")}
    ).drop("messages")


def build_chats(messages: DataFrame) -> DataFrame:
    """Link and format messages with the default settings."""
    return format_chats(link_replies(messages))


def _parse_messages(texts: pa.Array) -> dict[str, tuple]:
    unquoted_texts, passages = zip(*map(parse_message, texts.to_pylist()))
    return {"text": unquoted_texts, "passages": passages}


def _conversation_key() -> Column:
    """Return a null-safe join key for the conversation. Structs compare equal even when their field is null."""
    return F.struct("conv_id").alias("tree")


def _number_messages(parsed: DataFrame) -> DataFrame:
    """Deduplicate messages and number them by turn, returning ``row``, ``tree`` and the number as ``node``."""
    deduped = as_parquet(
        parsed.groupBy("conv_id", "turn", "role", "text_hash").agg(
            F.min("row").alias("row")
        )
    )
    numbered = with_row_numbers(
        deduped, [F.asc_nulls_last("turn"), "role", "text_hash"], "node", by=["conv_id"]
    )
    return as_parquet(numbered.select("row", _conversation_key(), "node"))


def _compute_reply_order(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each row's parent and position. Only branching conversations need a tree traversal."""
    parent = F.coalesce("original", F.nullif(F.col("node") - 1, F.lit(0)))
    replies = as_parquet(
        nodes.join(links, ["tree", "node"], "left").withColumn("parent", parent)
    )
    branching = as_parquet(
        links.filter("original <> node - 1").select("tree").distinct()
    )
    positions = depth_first_positions(
        replies.select("tree", "node", "parent").join(branching, "tree", "left_semi")
    )
    return replies.join(positions, ["tree", "node"], "left").selectExpr(
        "row",
        "node AS message",
        "parent AS reply_to",
        "depth AS quote_depth",
        "coalesce(position, node) AS position",
    )


def _find_quote_links(parsed: DataFrame) -> DataFrame:
    """Link each message to its best quoted source. Each passage has one source, so the join cannot fan out."""
    passages = parsed.select("tree", "node", F.inline("passages"))
    sources = (
        passages.filter("depth = 0")
        .groupBy("tree", "passage_hash")
        .agg(F.min("node").alias("original"))
    )
    quoted = (
        passages.filter("depth > 0")
        .join(as_parquet(sources), ["tree", "passage_hash"])
        .filter("original < node")
    )
    quoted_sizes = quoted.groupBy("tree", "node", "depth", "original").agg(
        F.sum("size").alias("size")
    )
    best_match = F.max_by(
        F.struct("depth", "original"), F.struct(-F.col("depth"), "size", "original")
    )
    return (
        quoted_sizes.groupBy("tree", "node")
        .agg(best_match.alias("best"))
        .select("tree", "node", "best.*")
    )
