from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhawk.llm import batches, corpus, quantiles
from tallyhawk.llm.words import split_terms, split_words
from tallyhawk.sources.frames import create_small_df
from tests.helpers import get_final_plan, values
from tests.llm.texts import documents, split


def to_word_lists(words) -> list[list[str]]:
    flat_words = np.array(words.vocabulary.to_pylist(), object)[words.codes]
    return [tokens.tolist() for tokens in np.split(flat_words, words.bounds[1:-1])]


@settings(deadline=None)
@given(st.lists(st.text("ab é\n\t\x0b\x1f\u00a0😀"), min_size=2))
def test_words_and_shingles_match_reference_tokenizer(texts):
    words = split_words(pa.array(texts).slice(1))
    expected = [split(text) for text in texts[1:]]
    assert to_word_lists(words) == expected
    shingles = [
        tuple(tokens[i : i + 3])
        for tokens in expected
        if tokens
        for i in range(max(1, len(tokens) - 2))
    ]
    hashes = words.shingles(3)[1].tolist()
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_terms_ignore_case_and_punctuation():
    texts = pa.array(["skipped", "“Élan”—it's 42%!", "", "..."]).slice(1)
    assert to_word_lists(split_terms(texts)) == [["élan", "it", "s", "42"], [], []]


def test_slice_batches_bounds_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["abcd", "", "abcd", "abcd", "x" * 50, "abcdefghi"]
    empty_batch = pa.record_batch({"text": pa.array([], pa.string())})
    slices = [
        batch["text"].to_pylist()
        for batch in batches.slice_batches(
            [pa.record_batch({"text": texts}), empty_batch], "text"
        )
    ]
    assert slices == [texts[:3], texts[3:4], texts[4:5], texts[5:]]


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # The byte sequence is intentionally invalid UTF-8.
    invalid_df = spark.range(1).selectExpr("id", "cast(X'61FF62' AS string) AS text")
    assert values(
        batches.map_texts(invalid_df, [], lambda texts: {"seen": texts}, "seen string")
    ) == ["a\ufffdb"]


def test_sum_arrays_with_multi_level_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(batches, "_FAN_IN", 2)

    def compute_partial_sums(record_batches):
        return (
            np.arange(20_000).reshape(2, -1) * batch["id"].to_numpy().sum()
            for batch in record_batches
        )

    total = batches.sum_arrays(
        spark.range(0, 10, numPartitions=5), compute_partial_sums, (2, 10_000)
    )
    assert (total.ravel() == 45 * np.arange(20_000)).all()


@pytest.mark.parametrize(
    ("limit", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_ids_are_broadcast_only_within_threshold(spark, monkeypatch, limit, join):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", limit)
    docs_df = documents(spark, "abc", [1, 2, None])
    ids_df = create_small_df(spark, [(1,), (1,), (None,)], "doc_id bigint")
    assert values(corpus.filter_by_ids(docs_df, ids_df), "text") == ["a", "c"]
    assert values(corpus.exclude_ids(docs_df, ids_df), "text") == ["b"]
    assert join in get_final_plan(corpus.exclude_ids(docs_df, ids_df))


def test_merged_sketches_match_global_sketch_and_are_accurate(spark):
    rng = Random(1)
    numbers = [rng.lognormvariate(0, 2) for _ in range(2001)]
    df = create_small_df(
        spark,
        [(i % 7, number) for i, number in enumerate([*numbers, None])],
        "part int, x double",
    )
    partial_sketches, global_sketch = (
        quantiles.build_sketches(df, group_cols, {"x": F.col("x")})
        for group_cols in (["part"], [])
    )
    assert values(quantiles.merge(partial_sketches, [])) == values(global_sketch)
    actual = quantiles.estimate_quantiles(
        partial_sketches, [], {"low": 0.1, "middle": 0.5, "high": 0.99}
    ).first()
    assert actual[1:] == pytest.approx(
        [2001, *np.quantile(numbers, [0.1, 0.5, 0.99])], rel=0.006
    )
