from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhawk.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_clusters,
)
from tallyhawk.llm.queries import near_duplicate_components
from tallyhawk.llm.shingle_sets import bitmap_signatures
from tests.helpers import (
    assert_same_rows,
    find_connected_components,
    large_data_strategies,
    read_table,
    values,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    split,
    words,
)


def shingles(text: str | None, width: int) -> frozenset:
    tokens = split(ascii_lower(text or ""))
    return frozenset(
        " ".join(tokens[i : i + width])
        for i in range(max(1, len(tokens) - width + 1))
        if tokens
    )


def find_similar_pairs_brute_force(
    shingle_sets: list[frozenset], threshold_pct: int
) -> list[tuple[int, int, int]]:
    return [
        (left_id, right_id, overlap)
        for (left_id, left_set), (right_id, right_set) in combinations(
            enumerate(shingle_sets), 2
        )
        if 100 * min(len(left_set), len(right_set))
        >= threshold_pct * max(len(left_set), len(right_set))
        > 0
        and 100 * (overlap := len(left_set & right_set))
        >= threshold_pct * (len(left_set) + len(right_set) - overlap)
    ]


def cluster_brute_force(texts: list, similarity: SimilarityConfig) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    components = find_connected_components(
        pair[:2]
        for pair in find_similar_pairs_brute_force(shingle_sets, similarity.percent)
    )
    cluster_by_doc = {
        doc_id: min(component) for component in components for doc_id in component
    }
    return [
        (doc_id, len(shingle_set), cluster_by_doc.get(doc_id, doc_id))
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]


def generate_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate near-duplicate clusters by inserting, deleting or replacing a few words in earlier texts."""
    rng = Random(seed)
    boilerplate = words(rng, 25)
    texts = [
        words(rng, size) + boilerplate * (size % 2)
        for size in (1, 2, 4, 9, 12, 30, 61, 80, 150, 1500)
    ]
    for _ in range(240):
        edited = rng.choice(texts).copy()
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(edited) + 1)
            edited[pos : pos + rng.randrange(3)] = words(rng, rng.randrange(3))
        texts.append(edited[: len(edited) * 9 // 10] if rng.random() < 0.2 else edited)
    rng.shuffle(texts)
    return (
        [" ".join(text) for text in texts] + EDGE_CASE_TEXTS * 2 + ["ONE\n", "É", "é"]
    )


@settings(deadline=None)
@given(
    *[st.sets(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300), min_size=1)] * 2
)
def test_signature_hamming_distance_is_bounded_by_symmetric_difference(
    left_set, right_set
):
    left_signature, right_signature = bitmap_signatures(
        [np.array(sorted(hashes), np.int64) for hashes in (left_set, right_set)]
    )
    assert np.bitwise_count(left_signature ^ right_signature).sum() <= len(
        left_set ^ right_set
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 90, strip_size=4),
        SimilarityConfig(),
        SimilarityConfig(1, 100),
    ],
)
def test_clusters_match_brute_force(spark, similarity):
    texts = generate_near_duplicate_texts(similarity.percent)
    with large_data_strategies(spark):
        actual = find_near_duplicate_clusters(
            documents(spark, texts), similarity
        ).collect()
    assert_same_rows(actual, cluster_brute_force(texts, similarity))


def test_jaccard_join_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = generate_near_duplicate_texts(1)
    shingle_sets = [shingles(text, 2) for text in texts]
    representatives = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    members_df, edges_df = jaccard_join(
        documents(spark, texts), SimilarityConfig(2, 45, strip_size=8)
    )
    assert values(members_df, "doc_id", "representative") == list(
        enumerate(representatives)
    )
    assert values(edges_df) == [
        pair
        for pair in find_similar_pairs_brute_force(shingle_sets, 45)
        if {*pair[:2]} <= {*representatives}
    ]


def test_sample_clusters_match_brute_force(spark, samples):
    docs = sorted(
        read_table(samples / "sf0.01", "documents"), key=lambda doc: doc["doc_id"]
    )
    expected = cluster_brute_force(
        [doc["text"] for doc in docs], SimilarityConfig(3, 90)
    )
    assert_same_rows(
        near_duplicate_components(spark, str(samples / "sf0.01")).collect(), expected
    )


def test_spanning_join_emits_one_edge_per_near_duplicate(spark):
    original = generate_text(Random(2), 200)
    docs_df = documents(
        spark, [f"{original} {i}" for i in range(600)] + [original] * 600
    )
    assert (
        jaccard_join(
            docs_df, SimilarityConfig(strip_size=16), spanning=True
        ).links.count()
        == 600
    )


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    texts = ["a b c d e", "a b c d", "a b c d", "a b c d e", "a b c x y", None]
    docs_df = documents(spark, texts, [-5, 7, 7, None, 9, 10])
    assert values(
        drop_near_duplicates(docs_df, SimilarityConfig(width=1)), "doc_id"
    ) == [-5, 9, 10, None]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_clusters(documents(spark, [])).isEmpty()
