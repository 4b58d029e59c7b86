import re
from collections import Counter
from random import Random

from tallyhawk.llm.quality import drop_low_quality, evaluate_quality
from tallyhawk.llm.queries import quality_verdicts
from tests.helpers import assert_same_rows, read_table, values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split,
    table,
    words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_counts(doc_id: int | None, text: str | None) -> tuple:
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_sample_counts_are_exact_and_verdicts_agree_with_labels(spark, samples):
    results = quality_verdicts(spark, str(samples / "sf0.01")).collect()
    docs, labels = (
        read_table(samples / "sf0.01", name) for name in ("documents", "labels")
    )
    assert_same_rows(
        [row[:7] for row in results],
        [base_counts(doc["doc_id"], doc["text"]) for doc in docs],
    )
    assert not any(row.kept for row in results if row.base_failed)
    predictions = {row.doc_id: row.kept for row in results if not row.base_failed}
    confusion_matrix = Counter(
        (label["quality"], predictions[label["doc_id"]])
        for label in labels
        if label["doc_id"] in predictions
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_edge_case_rows_have_exact_counts(spark):
    rng = Random(2)
    passage = generate_text(rng, 9)
    at_limit, over_limit = (
        f"{passage} {generate_text(rng, n_filler_words)} {passage}"
        for n_filler_words in (42, 41)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n a\na\n\n\n \n \na\r",
        passage,
        passage,
        at_limit,
        over_limit,
        at_limit,
        "<a> & #1",
    ]
    ids = [*range(len(texts) - 2), 10, None]
    quality_df = evaluate_quality(documents(spark, texts, ids))
    assert_same_rows(
        quality_df.select(BASE_COLUMNS).collect(), map(base_counts, ids, texts)
    )
    assert values(quality_df.filter("kept"), "doc_id") == [10, 10]


def test_thresholds_are_per_group_and_unaffected_by_duplicates(spark, strategy):
    rng = Random(3)

    def generate_code() -> str:
        return " ".join(f"${word}" for word in words(rng, 80))

    groups = [
        ("en", "news", [generate_text(rng, 80) for _ in range(30)], True),
        ("en", "code", [generate_code() for _ in range(20)], True),
        (None, None, [generate_text(rng, 200, syllables=6) for _ in range(20)], True),
        ("en", "news", [generate_code()] * 60, False),
        ("en", "news", [generate_text(rng, 200, syllables=6)], False),
        # Sources below min_group_size fall back to language-level thresholds.
        (None, "rare", [generate_text(rng, 200, syllables=6)], True),
        (None, "rare", [generate_text(rng, 200)], False),
    ]
    rows = [
        (text, lang, source, should_keep)
        for lang, source, texts, should_keep in groups
        for text in texts
    ]
    docs_df = table(
        spark,
        "documents",
        [(doc_id, *row[:3], None) for doc_id, row in enumerate(rows)],
    )
    assert values(
        evaluate_quality(docs_df, min_group_size=20), "doc_id", "kept"
    ) == list(enumerate(row[3] for row in rows))


def test_filter_preserves_passing_rows_and_handles_empty_input(spark):
    rng = Random(4)
    docs_df = documents(
        spark, [generate_text(rng, 50), "too short", None], [1, 2, None]
    )
    assert drop_low_quality(docs_df).collect() == docs_df.filter("doc_id = 1").collect()
    assert drop_low_quality(documents(spark, [])).isEmpty()
