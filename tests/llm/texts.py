"""Helpers for building small test corpora. All words and texts are synthetic."""

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.llm.corpus import SCHEMAS
from tallyhawk.sources.frames import create_small_df

FUNCTION_WORDS = "the of and to in is it that was for".split()
SYLLABLES = "ba ce di fo gu ha ké li mo nu pa re si to vü wa".split()

# Column names used internally by the operators, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = """
    _text _row row line batch document dropped line_hash n_lines n_dropped n_words kept base_failed text_hash metric
    digest probes shingles n_shingles component_id listed_id set_id block item_id overlap spans score terms toxic
    piece start length ids rank offset sequence_id host path tokens token verdict rule mined_rule tree node position
""".split()

# Null, empty, whitespace-only, single word, non-ASCII whitespace, non-BMP characters, and a long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c\n",
    "one",
    "a\u00a0b\u2003c\x1fd \x85",
    "𝒳 😀 İ ẞ\0 x",
    "ha " * 60_000,
]


def words(rng: Random, count: int, syllables: int = 3) -> list[str]:
    """Generate random words, about 30% of which are function words."""
    return [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=syllables))
        )
        for _ in range(count)
    ]


def generate_text(rng: Random, count: int, syllables: int = 3) -> str:
    return " ".join(words(rng, count, syllables))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, SCHEMAS[name]).coalesce(3)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with one language and source, plus conflicting columns. IDs default to 0, 1, ..."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return add_conflicting_columns(
        table(spark, "documents", [(*row, "en", "web", None) for row in rows])
    )


def terms(text: str | None) -> str:
    """Return the lowercased words joined and padded with spaces, so substring checks match whole words."""
    return " ".join(["", *re.findall(r"[^\W_]+", (text or "").lower()), ""])
