"""Tests for toxicity scoring. All posts are synthetic and the groups they mention are fictional."""

import zlib
from random import Random
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhawk.llm.factorization import Examples, FactorizationMachine
from tallyhawk.llm.queries import toxicity_scores
from tallyhawk.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from tests.helpers import read_table, values
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, table


def labels(spark, label_pairs):
    return table(
        spark, "labels", [(doc_id, None, toxic) for doc_id, toxic in label_pairs]
    )


def test_scores_and_gradients_match_explicit_pairwise_sum():
    rows = [[0, 2, 3], [], [1], [1, 3]]
    targets = np.array([1, 0, 0, 1])
    examples = Examples(np.array(sum(rows, [])), np.array([len(row) for row in rows]))
    params = np.random.default_rng(1).normal(size=1 + 4 + 4 * 3)
    fm = FactorizationMachine.untrained(4, 3, 0).with_vector(params)

    def compute_loss(model: FactorizationMachine) -> float:
        interactions = [
            sum(model.factors[a] @ model.factors[b] for a in row for b in row if a < b)
            for row in rows
        ]
        log_odds = (
            model.bias + [model.weights[row].sum() for row in rows] + interactions
        )
        assert model.probabilities(examples) == pytest.approx(
            1 / (1 + np.exp(-log_odds))
        )
        return np.sum(np.log1p(np.exp(log_odds)) - targets * log_odds)

    numerical_gradient = [
        (compute_loss(fm.with_vector(params + step)) - compute_loss(fm)) / 1e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert fm.gradient(examples, targets).as_vector() == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_learns_word_interactions_that_linear_model_cannot(spark):
    # Each word is toxic when paired with one group and non-toxic with the other.
    slurs = {"rusty": "robots", "slimy": "goblins"}
    rng = Random(2)
    posts = []
    for _ in range(1600):
        word = rng.choice([*slurs, *slurs, ""])
        group = rng.choice([*slurs.values(), *slurs.values(), ""])
        posts.append(
            (
                f"{generate_text(rng, 8)} {word} {generate_text(rng, 8)} {group}",
                int(slurs.get(word) == group),
            )
        )
    docs_df = documents(spark, [text for text, _ in posts])
    train_labels_df = labels(spark, enumerate(y for _, y in posts[:1200]))

    def compute_holdout_accuracy(n_factors: int) -> float:
        scores = values(
            score_toxicity(
                docs_df,
                fit_toxicity(
                    docs_df,
                    train_labels_df,
                    TrainingConfig(n_factors=n_factors, shard_size=500),
                ),
            )
        )
        return fmean(
            (score >= 0.7) == posts[doc_id][1] for doc_id, score in scores[1200:]
        )

    assert compute_holdout_accuracy(8) >= 0.99 and compute_holdout_accuracy(0) <= 0.87


def test_sample_predictions_are_accurate_without_label_leakage(
    spark, samples, tmp_path
):
    def is_holdout(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    true_labels = read_table(samples / "sf0.1", "labels")
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ is_holdout(row["doc_id"])} for row in true_labels
    ]
    schema = pq.read_schema(samples / "sf0.1" / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, schema), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(samples / "sf0.1" / "documents.parquet")

    scored = {
        row.doc_id: row for row in toxicity_scores(spark, str(tmp_path)).collect()
    }
    assert len(scored) == pq.read_metadata(tmp_path / "documents.parquet").num_rows
    assert all(row.held_out == is_holdout(row.doc_id) for row in scored.values())
    assert all(row.predicted == (row.score >= 0.7) for row in scored.values())
    holdout = [
        (row["toxic"], scored[row["doc_id"]].predicted)
        for row in true_labels
        if is_holdout(row["doc_id"])
    ]
    assert fmean(predicted for toxic, predicted in holdout if toxic) >= 0.9
    assert fmean(predicted for toxic, predicted in holdout if not toxic) <= 0.01


def test_scores_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark):
    rng = Random(3)
    texts = [
        generate_text(rng, 20) + " blockhead" * (doc_id % 4 == 0)
        for doc_id in range(200)
    ]
    label_pairs = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)),
        (0, 1),
        (None, 1),
        (200, None),
        (201, 0),
    ]
    model = fit_toxicity(
        documents(spark, texts + EDGE_CASE_TEXTS),
        labels(spark, label_pairs),
        TrainingConfig(max_examples=150),
    )
    long_text = f"{generate_text(rng, 50_000)} BLOCKHEAD!"
    scored = values(
        score_toxicity(
            documents(
                spark,
                [long_text, long_text, *EDGE_CASE_TEXTS],
                [1, 1, *[None] * len(EDGE_CASE_TEXTS)],
            ),
            model,
        )
    )
    assert scored[0] == scored[1] and 0.7 <= scored[0][1] <= 1
    assert len(scored) == 2 + len(EDGE_CASE_TEXTS) and all(
        0 <= score < 0.1 for _, score in scored[2:]
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, ["some words", None])
    model = fit_toxicity(docs_df, labels(spark, []))
    assert values(score_toxicity(docs_df, model), "score") == [0.5, 0.5]
    assert score_toxicity(documents(spark, []), model).isEmpty()
