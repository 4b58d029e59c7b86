"""Quality rules whose thresholds are learned per language and source.

Typical values vary: German words are long, and a code forum is full of symbols. Each rule's ratio is
therefore summarised in a quantile sketch per language and source, and a document is rejected if it falls
far outside its group's interquartile range (IQR).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.llm import quantiles
from tallyhawk.llm.batches import map_texts
from tallyhawk.llm.corpus import exclude_ids
from tallyhawk.llm.words import (
    WORD_CHARACTER,
    Words,
    distinct_per_text,
    find_sorted,
    mix_hashes,
    split_words,
)
from tallyhawk.operators.lookups import prepare_lookup
from tallyhawk.sources.workspace import as_parquet

GROUP_COLUMNS = ("lang", "source")

# Parameters of the base rule, which applies to every group.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\pL\pM]",
}
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    *_CHARACTER_CLASSES,
)


@dataclass(frozen=True)
class QualityRule:
    """A ratio of counts that must not be an outlier in its group.

    ``min_spread`` is a lower bound on the IQR. For example, most documents contain no symbols, so
    without this bound a single symbol would make a document an outlier.
    """

    name: str
    ratio: str
    min_spread: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "try_divide(word_chars, n_words)", 0.5, two_sided=True),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.04),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.08),
    QualityRule("non_letters", "try_divide(n_non_letters, word_chars)", 0.12),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.15),
    QualityRule("repeated_passages", "try_divide(n_repeat_words, n_words)", 0.09),
    QualityRule("stutters", "try_divide(n_stutters, n_words)", 0.08),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 100,
) -> DataFrame:
    """Return the ``compute_text_metrics`` columns plus ``failed_rules`` and ``kept`` for each input row.

    Null or empty text has no words and fails the base rule. A null language or source forms its own group,
    and null ids pass through. Long texts are not truncated. Duplicate rows get the same result, and
    thresholds are inclusive. Other columns are ignored, and empty input produces empty output.
    """
    metrics = as_parquet(compute_text_metrics(docs))
    thresholds = learn_thresholds(
        as_parquet(sketch_ratios(metrics, rules)), rules, iqr_multiplier, min_group_size
    )
    return apply_thresholds(metrics, thresholds, rules)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged. If a row fails, all rows with its id are dropped."""
    return exclude_ids(docs, evaluate_quality(docs).filter("NOT kept"))


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the group columns, a text hash, the counts used by the rules, and ``base_failed``.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a repeated 8-gram. ``n_stutters`` counts words identical to the previous word.
    """
    passthrough = ["doc_id", *GROUP_COLUMNS, F.xxhash64("text").alias("text_hash")]
    counts = map_texts(
        docs,
        passthrough,
        _compute_word_counts,
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
    )
    base_rule = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return counts.withColumn("base_failed", F.expr(base_rule))


def sketch_ratios(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build quantile sketches over texts that pass the base rule, deduplicated so copies cannot skew thresholds."""
    texts = (
        metrics.filter("NOT base_failed")
        .select(*GROUP_COLUMNS, "text_hash", *_COUNT_COLUMNS)
        .distinct()
    )
    return quantiles.build_sketches(
        texts, GROUP_COLUMNS, {rule.name: F.expr(rule.ratio) for rule in rules}
    )


def learn_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 100,
) -> DataFrame:
    """Return ``min_<rule>`` and ``max_<rule>`` for each group, set ``iqr_multiplier`` IQRs beyond the quartiles.

    A group with fewer than ``min_group_size`` texts falls back to the merged sketches for its language, or
    for the whole corpus if the language also has too few. ``sketches`` may be a union from several crawls.
    """

    def estimate_quartiles(keys: Sequence[str], alias: str, min_size: int) -> DataFrame:
        stats = quantiles.estimate_quantiles(
            sketches, keys, {"lower": 0.25, "upper": 0.75}
        )
        return stats.select(
            *keys,
            "metric",
            F.when(F.col("size") >= min_size, F.struct("lower", "upper")).alias(alias),
        )

    by_group = estimate_quartiles(GROUP_COLUMNS, "own", min_group_size).withColumn(
        "language", F.struct("lang")
    )
    by_lang = (
        estimate_quartiles(["lang"], "wider", min_group_size)
        .withColumn("language", F.struct("lang"))
        .drop("lang")
    )
    overall = F.broadcast(estimate_quartiles([], "widest", 0))
    joined = by_group.join(by_lang, ["language", "metric"]).join(overall, "metric")
    quartiles = joined.select(
        *GROUP_COLUMNS,
        "metric",
        F.inline(F.array(F.coalesce("own", "wider", "widest"))),
    )
    agg_exprs = []
    for rule in rules:
        margin = iqr_multiplier * F.greatest(
            F.col("upper") - F.col("lower"), F.lit(rule.min_spread)
        )
        bounds = {
            "min": F.col("lower") - margin if rule.two_sided else F.lit(0.0),
            "max": F.col("upper") + margin,
        }
        is_rule = F.col("metric") == rule.name
        agg_exprs += [
            F.max(F.when(is_rule, bound)).alias(f"{side}_{rule.name}")
            for side, bound in bounds.items()
        ]
    return quartiles.groupBy(*GROUP_COLUMNS).agg(*agg_exprs)


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Check each document against its group's thresholds. Groups without thresholds use only the base rule."""
    lookup = prepare_lookup(
        thresholds.withColumnsRenamed({name: f"of_{name}" for name in GROUP_COLUMNS})
    )
    join_condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in GROUP_COLUMNS)
    )
    failures = (
        F.when(
            ~F.expr(rule.ratio).between(
                F.col(f"min_{rule.name}"), F.col(f"max_{rule.name}")
            ),
            rule.name,
        )
        for rule in rules
    )
    evaluated = metrics.join(lookup, join_condition, "left").select(
        *metrics.columns, F.array_compact(F.array(*failures)).alias("failed_rules")
    )
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
    )


def _compute_word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    per_word = {
        name: pc.count_substring_regex(words.vocabulary, regex)
        for name, regex in _CHARACTER_CLASSES.items()
    }
    per_word["word_chars"] = pc.utf8_length(words.vocabulary)
    text_indices = words.owners()
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    return {
        "n_words": words.counts(),
        "n_stutters": words.total(repeats_previous),
        "n_repeat_words": words.total(_in_repeated_window(words, text_indices)),
        **{
            name: words.total(counts.to_numpy()[words.codes])
            for name, counts in per_word.items()
        },
        **_count_lines(texts),
    }


def _in_repeated_window(words: Words, text_indices: np.ndarray) -> np.ndarray:
    starts, shingle_hashes = words.shingles(REPEAT_WINDOW)
    salted_hashes = mix_hashes(shingle_hashes) + text_indices[starts].astype(np.uint64)
    sorted_hashes = np.sort(salted_hashes)
    is_repeated, _ = find_sorted(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], salted_hashes
    )
    mask = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts[is_repeated] + offset] = True
    return mask


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.match_substring_regex(lines.vocabulary, WORD_CHARACTER).to_numpy(
        zero_copy_only=False
    )[lines.codes]
    text_indices, _ = distinct_per_text(lines.owners()[has_word], lines.codes[has_word])
    n_lines = lines.total(has_word)
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(text_indices, minlength=len(texts)),
    }
