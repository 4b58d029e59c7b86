"""Toxicity scoring with a factorization machine over hashed terms.

Unlike a linear model, a factorization machine also learns pairwise interactions, such as an insult
combined with the mention of a group, where either word alone is harmless. Each text is represented as the
set of its words and their stems, so a few toxic words carry the same weight regardless of text length.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.llm.batches import map_texts
from tallyhawk.llm.corpus import scratch
from tallyhawk.llm.factorization import Examples, FactorizationMachine, Regularization
from tallyhawk.llm.words import (
    distinct_per_text,
    find_sorted,
    hash_strings,
    offsets,
    mix_hashes,
    split_terms,
)

_STEM_LENGTH = 5
_HASH_BITS = 31


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    Attributes:
        max_examples: Maximum number of labelled documents; larger inputs are sampled by a hash of the id.
        max_terms: Maximum number of hashed terms to keep, ranked by association with the label.
        min_association: Minimum G statistic for a term to be kept. The default corresponds to p = 0.001.
        n_factors: Number of latent factors per term. With 0 the model is linear.
        shard_size: Target number of training examples per task.
        batch_size: Maximum number of examples per gradient step.
        averagings: Number of rounds of parameter averaging across shards.
        steps: Number of gradient steps per shard in each round.
    """

    max_examples: int = 500_000
    max_terms: int = 20_000
    min_association: float = 10.83
    n_factors: int = 8
    shard_size: int = 10_000
    batch_size: int = 2500
    averagings: int = 3
    steps: int = 80
    penalty: Regularization = Regularization()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``terms`` holds the term hashes in ascending order; ``terms[i]`` is row ``i`` of ``machine``."""

    terms: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.machine.probabilities(
            _to_examples(_lookup_term_indices(_hash_terms(texts), self.terms))
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` label is 0 or 1, using only text features.

    Shards are trained in parallel and their parameters averaged (McDonald, Hall and Mann, 2010). Other label
    values and null ids are skipped. Texts are deduplicated and labelled toxic if any duplicate is. With no
    training examples, every text scores 0.5.
    """
    valid_labels = labels.filter("toxic IN (0, 1)").select("doc_id", "toxic")
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))
    candidates = valid_labels.filter(sample_key < config.max_examples).orderBy(
        sample_key, "doc_id", "toxic"
    )
    sample = F.broadcast(candidates.limit(config.max_examples))
    with scratch(docs.sparkSession) as materialize:
        labelled = docs.select("doc_id", "text").join(sample, "doc_id")
        passthrough_cols = [F.xxhash64("text").alias("text_hash"), "toxic"]
        hashed = map_texts(
            labelled,
            passthrough_cols,
            lambda texts: {"terms": _hash_terms(texts)},
            "terms array<int>",
        )
        deduped = hashed.groupBy("text_hash").agg(
            F.max("toxic").alias("toxic"), F.first("terms").alias("terms")
        )
        examples = materialize(deduped)
        n_toxic, n_clean = examples.agg(
            F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
        ).first()
        terms = _select_terms(examples, n_toxic, n_clean, config)
        log_odds = math.log((n_toxic + 1) / (n_clean + 1))
        fm = FactorizationMachine.untrained(len(terms), config.n_factors, log_odds)
        if len(terms):
            shard = F.pmod(
                "text_hash", F.lit(math.ceil((n_toxic + n_clean) / config.shard_size))
            ).alias("shard")
            index_udf = F.arrow_udf(
                lambda term_hashes: _lookup_term_indices(term_hashes, terms),
                "array<int>",
            )
            shards = materialize(
                examples.select(
                    shard, "text_hash", "toxic", index_udf("terms").alias("terms")
                )
            )
            for _ in range(config.averagings):
                fm = _train_and_average(shards, fm, config)
    return ToxicityModel(terms, fm)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each row of ``docs``, without a shuffle.

    Null or empty text is scored by the bias term alone, and long texts are not truncated. Identical texts get
    identical scores. Null ids and duplicate rows are passed through, extra columns are ignored, and empty
    input gives empty output.
    """
    return map_texts(
        docs, ["doc_id"], lambda texts: {"score": model.scores(texts)}, "score double"
    )


def _hash_terms(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hashes of each text's words and of the stems of its longer words."""
    words = split_terms(texts)
    stems = pc.utf8_slice_codeunits(
        words.vocabulary, 0, _STEM_LENGTH
    ).dictionary_encode()
    stem_hashes = mix_hashes(hash_strings(stems.dictionary))[stems.indices.to_numpy()]
    is_long = (pc.utf8_length(words.vocabulary).to_numpy() > _STEM_LENGTH)[words.codes]
    hashes = np.concatenate(
        [words.hashes(), stem_hashes[words.codes[is_long]]]
    ) >> np.uint64(64 - _HASH_BITS)
    text_idx, terms = distinct_per_text(
        np.concatenate([words.owners(), words.owners()[is_long]]), hashes
    )
    return pa.ListArray.from_arrays(
        offsets(np.bincount(text_idx, minlength=len(texts))), terms.astype(np.int32)
    )


def _lookup_term_indices(term_hashes: pa.ListArray, terms: np.ndarray) -> pa.ListArray:
    in_vocabulary, indices = find_sorted(terms, term_hashes.flatten().to_numpy())
    bounds = offsets(in_vocabulary)[offsets(term_hashes.value_lengths().to_numpy())]
    return pa.ListArray.from_arrays(bounds, indices[in_vocabulary].astype(np.int32))


def _to_examples(term_indices: pa.ListArray) -> Examples:
    return Examples(
        term_indices.flatten().to_numpy().astype(np.int64),
        term_indices.value_lengths().to_numpy(),
    )


def _select_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, config: TrainingConfig
) -> np.ndarray:
    def x_log_x(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return x_log_x(toxic) + x_log_x(clean) - x_log_x(toxic + clean)

    toxic = F.count_if(F.col("toxic") == 1)
    clean = F.count_if(F.col("toxic") == 0)
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    g_statistic = 2 * (
        split_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    scored = (
        examples.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(g_statistic.alias("g"))
    )
    top_terms = (
        scored.filter(F.col("g") >= config.min_association)
        .orderBy(F.desc("g"), "term")
        .limit(config.max_terms)
    )
    return np.sort(top_terms.select("term").toArrow()["term"].to_numpy())


def _train_and_average(
    shards: DataFrame, fm: FactorizationMachine, config: TrainingConfig
) -> FactorizationMachine:
    def train(shard: pa.Table) -> pa.Table:
        batch_size = math.ceil(
            shard.num_rows / math.ceil(shard.num_rows / config.batch_size)
        )
        record_batches = (
            shard.sort_by("text_hash").combine_chunks().to_batches(batch_size)
        )
        batches = [
            (_to_examples(batch["terms"]), batch["toxic"].to_numpy())
            for batch in record_batches
        ]
        vector = fm.trained(batches, config.steps, config.penalty).as_vector()
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "size": [shard.num_rows],
                "vector": [vector.tobytes()],
            }
        )

    # Safe to collect: there are at most max_examples / shard_size models, each bounded in size by max_terms.
    models = sorted(
        shards.groupBy("shard")
        .applyInArrow(train, "shard bigint, size bigint, vector binary")
        .collect()
    )
    vectors = [np.frombuffer(model["vector"]) for model in models]
    return fm.with_vector(
        np.average(vectors, axis=0, weights=[model["size"] for model in models])
    )
