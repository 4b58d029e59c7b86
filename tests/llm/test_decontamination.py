from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhawk.llm import decontamination
from tallyhawk.llm.decontamination import (
    LeakSearchConfig,
    common_subsequence_length,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tallyhawk.llm.latent import (
    BUCKETS,
    STRIDE,
    Passages,
    compute_term_statistics,
    randomised_svd,
    term_buckets,
)
from tallyhawk.llm.queries import benchmark_leaks
from tallyhawk.llm.words import split_terms
from tallyhawk.sources.frames import create_small_df
from tests.helpers import read_table, values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    terms,
    add_conflicting_columns,
    words,
)


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 4), max_size=80)] * 2)
def test_bit_parallel_lcs_matches_dynamic_programming(item, text):
    row = [0] * (len(text) + 1)
    for item_token in item:
        prev_row, row = row, [0]
        for i, text_token in enumerate(text):
            row.append(
                prev_row[i] + 1
                if item_token == text_token
                else max(prev_row[i + 1], row[i])
            )
    assert common_subsequence_length(item, text) == row[-1]


@settings(deadline=None)
@given(st.lists(st.lists(st.text("abé", max_size=20)).map(" ".join)))
def test_fingerprints_match_only_for_equal_terms(texts):
    without_repeats, with_repeats = (
        split_terms(pa.array(texts, pa.string()), repeats).fingerprints
        for repeats in (False, True)
    )
    tokens = " ".join(texts).split()
    assert without_repeats.tolist() == with_repeats.tolist()
    assert (
        len(set(zip(tokens, without_repeats, strict=True)))
        == len(set(tokens))
        == len(set(without_repeats))
    )


def test_passage_operations_match_dense_matrix():
    rng = np.random.default_rng(1)
    tokenized = split_terms(
        pa.array(
            [
                generate_text(Random(size), size, syllables=1)
                for size in (0, 3, 32, 33, 100)
            ]
        )
    )
    passages = Passages.of(tokenized)
    buckets = term_buckets(tokenized)
    row_by_bucket = np.arange(BUCKETS) % 50
    idf = rng.random(BUCKETS) * (np.arange(BUCKETS) > 0)
    windows = [
        buckets[tokenized.bounds[text_idx] : tokenized.bounds[text_idx + 1]][
            start : start + 2 * STRIDE
        ]
        for text_idx, start in zip(passages.text, passages.start)
    ]
    assert [len(window) for window in windows] == [
        3,
        32,
        32,
        17,
        32,
        32,
        32,
        32,
        32,
        20,
    ]
    norms = [
        np.linalg.norm(np.bincount(window, minlength=BUCKETS) * idf)
        for window in windows
    ]
    assert passages.norms(idf) == pytest.approx(norms)
    dense = np.array(
        [np.bincount(row_by_bucket[window], minlength=50)[1:] for window in windows]
    )
    right = np.vstack([np.zeros(4), rng.random((49, 4))])
    left = rng.random((len(windows), 4))
    assert passages.times(right, row_by_bucket) == pytest.approx(dense @ right[1:])
    assert passages.transposed_times(left, row_by_bucket, 50)[1:] == pytest.approx(
        dense.T @ left
    )


def test_randomised_svd_finds_leading_singular_vectors():
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(200, 5)) * [9, 7, 5, 4, 3] @ rng.normal(size=(5, 80))
    matrix += rng.normal(size=(200, 80))
    actual = randomised_svd(lambda basis: matrix.T @ (matrix @ basis), 80, 5)
    assert np.abs(np.linalg.svd(matrix).Vh[:5] @ actual) == pytest.approx(
        np.eye(5), abs=0.01
    )


def test_document_frequencies_cover_all_documents(spark):
    idf, _ = compute_term_statistics(
        documents(spark, ["Rare common", "common, common", None, *["common"] * 6])
    )
    assert idf[term_buckets(split_terms(pa.array(["rare common"])))] == pytest.approx(
        1 + np.log([10 / 2, 10 / 9])
    )


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(block_bytes=30_000, fit_passages=200)],
)
def test_finds_verbatim_and_paraphrased_items_without_false_positives(spark, search):
    rng = Random(3)
    items = [words(rng, rng.randrange(10, 90), syllables=4) for _ in range(300)]

    def paraphrase(item: list[str]) -> list[str]:
        edited = [
            words(rng, 1)[0] if i % 5 == 2 else word for i, word in enumerate(item)
        ]
        return [
            f"{word.upper()}, really" if i % 9 == 4 else word
            for i, word in enumerate(edited)
        ]

    positives = [*items[:100], *map(paraphrase, items[100:200])]
    negatives = [item[::-1] for item in items[200:250]] + [
        item[: len(item) // 3][:10] for item in items[250:]
    ]
    negatives += [[]] * 100
    texts = [
        " ".join(words(rng, rng.randrange(300)) + snippet + words(rng, 40))
        for snippet in positives + negatives
    ]
    benchmark_df = table(spark, "benchmark", enumerate(map(" ".join, items)))
    actual = values(
        find_leaks(documents(spark, texts), benchmark_df, search), "doc_id", "item_id"
    )
    assert all(doc_id == item_id < 200 for doc_id, item_id in actual)
    assert actual[:100] == [(i, i) for i in range(100)] and len(actual) >= 197


def test_latent_space_is_fitted_on_all_documents(spark):
    rng = Random(7)
    texts = [generate_text(rng, 64) for _ in range(50)]
    with mock.patch.object(
        decontamination, "fit_latent_space", wraps=decontamination.fit_latent_space
    ) as fit_spy:
        find_leaks(
            documents(spark, texts),
            table(spark, "benchmark", [(1, texts[0])]),
            LeakSearchConfig(fit_passages=10),
        )
    background_df, n_passages, *_ = fit_spy.call_args.args
    assert (values(background_df, "text"), n_passages) == (sorted(texts), 150)


def test_word_overlap_prefilter_has_no_false_negatives(spark):
    rng = Random(8)
    items = [words(rng, rng.randrange(8, 120)) for _ in range(40)]
    partial_items = [
        [word for word in item if rng.random() < keep_rate]
        for item in items
        for keep_rate in (0.4, 0.5, 0.7)
    ]
    texts = [
        " ".join(words(rng, 30) + snippet)
        for snippet in partial_items + [item[3:16] for item in items]
    ]
    docs_df = documents(spark, texts)
    benchmark_df = table(spark, "benchmark", enumerate(map(" ".join, items)))
    with mock.patch.object(
        decontamination, "map_texts", wraps=decontamination.map_texts
    ) as map_texts_spy:
        find_leaks(docs_df, benchmark_df)
    find_batch_leaks = map_texts_spy.call_args.args[2]
    actual = find_batch_leaks(pa.array(texts))
    with mock.patch.object(
        find_batch_leaks.__self__, "_has_enough_words", return_value=True
    ):
        np.testing.assert_equal(actual, find_batch_leaks(pa.array(texts)))
    assert len(actual["item_id"]) > len(items)


def test_loose_paraphrase_is_flagged_only_with_answer(spark):
    question = "Which chemist first isolated the element fluorine by electrolysis in a platinum vessel"
    paraphrase = "One chemist once isolated pure fluorine using electrolysis inside his platinum vessel"
    benchmark_df = create_small_df(
        spark,
        [(1, question, "Henri Moissan")],
        "item_id bigint, text string, answer string",
    )
    background = [
        "Which one was first in the race, by a mile, they say, once his car was pure speed?"
    ] * 20
    leaks_df = find_leaks(
        documents(
            spark,
            [f"{paraphrase}: Henri Moissan.", f"{paraphrase}, they say.", *background],
        ),
        benchmark_df,
    )
    assert values(leaks_df, "doc_id", "has_answer") == [(0, True)]


def test_long_excerpt_of_long_item_is_flagged(spark):
    rng = Random(6)
    item = words(rng, 400, syllables=4)
    texts = [
        " ".join(words(rng, 90) + item[100 : 100 + size] + words(rng, 90))
        for size in (30, 8, *[0] * 30)
    ]
    benchmark_df = table(spark, "benchmark", [(1, " ".join(item))])
    assert values(find_leaks(documents(spark, texts), benchmark_df), "doc_id") == [0]


def test_sample_leaks_match_brute_force(spark, samples):
    docs, items = (
        read_table(samples / "sf0.01", name) for name in ("documents", "benchmark")
    )
    item_terms = [terms(item["text"]) for item in items]
    expected = sorted(
        (doc["doc_id"], sum(map(terms(doc["text"]).__contains__, item_terms)))
        for doc in docs
    )
    assert any(count for _, count in expected)
    assert (
        values(benchmark_leaks(spark, str(samples / "sf0.01")), "doc_id", "n_items")
        == expected
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    rng = Random(4)
    item = generate_text(rng, 30)
    items = [
        (2, item),
        (2, item),
        (1, item),
        (3, None),
        (4, ""),
        (5, "one"),
        (None, generate_text(rng, 3000)),
    ]
    benchmark_df = add_conflicting_columns(table(spark, "benchmark", items))
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 50_000)} {item}",
        item,
        item,
        items[-1][1],
    ]
    docs_df = documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), None, 20, 20, 21])
    flagged = values(flag_contaminated(docs_df, benchmark_df))
    assert flagged[:-4] == [
        (doc_id, False, 0, None, 0) for doc_id in range(len(EDGE_CASE_TEXTS))
    ]
    assert flagged[-4:] == [
        (20, True, 2, 1, 1),
        (20, True, 2, 1, 1),
        (21, True, 1, None, 1),
        (None, True, 2, 1, 1),
    ]


def test_empty_inputs_produce_no_leaks(spark):
    text = generate_text(Random(5), 30)
    assert (
        drop_contaminated(
            documents(spark, [text]), table(spark, "benchmark", [])
        ).count()
        == 1
    )
    assert flag_contaminated(
        documents(spark, []), table(spark, "benchmark", [(1, text)])
    ).isEmpty()
