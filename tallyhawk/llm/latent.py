"""Latent semantic analysis of passages using hashed TF-IDF vectors and randomised SVD."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhawk.llm.batches import readable, slice_batches, sum_arrays
from tallyhawk.llm.words import (
    Words,
    distinct_per_text,
    offsets,
    concat_ranges,
    split_terms,
)

# A passage spans two strides, so any 17 consecutive terms fall within a single passage.
STRIDE = 16

# Bucket 0 is reserved for padding and has zero weight.
BUCKETS = 1 << 18

_OVERSAMPLING = 8
_ROUNDING_NOISE = 1e-6
_STRIDES_IN_CACHE = 64


def term_buckets(terms: Words) -> np.ndarray:
    return (terms.fingerprints % np.uint64(BUCKETS - 1) + np.uint64(1)).astype(np.int32)


@dataclass(frozen=True)
class Passages:
    """Overlapping passages of a batch of texts. Passage ``i`` spans strides ``first[i]`` and ``first[i] + 1``."""

    strides: np.ndarray
    first: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, terms: Words) -> Passages:
        counts = terms.counts()
        n_passages = np.where(counts > 0, np.maximum(1, (counts - 1) // STRIDE), 0)
        stride_offsets = offsets(n_passages + (counts > 0))
        padded = np.zeros(stride_offsets[-1] * STRIDE, np.int32)
        padded[
            np.repeat(stride_offsets[:-1] * STRIDE, counts) + concat_ranges(counts)
        ] = term_buckets(terms)
        text_idx = np.repeat(np.arange(len(counts)), n_passages)
        passage_idx = concat_ranges(n_passages)
        return cls(
            padded.reshape(-1, STRIDE),
            stride_offsets[text_idx] + passage_idx,
            text_idx,
            passage_idx * STRIDE,
        )

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return each TF-IDF vector's L2 norm. The n-th occurrence of a term adds 2n - 1 to its squared count."""
        terms = np.sort(
            np.hstack([self.strides[self.first], self.strides[self.first + 1]]), axis=1
        )
        indices = np.arange(2 * STRIDE, dtype=np.int8)
        n_prior = indices - np.maximum.accumulate(
            (np.diff(terms, axis=1, prepend=np.int32(-1)) != 0) * indices, axis=1
        )
        weights = idf[terms]
        return np.sqrt(np.einsum("ij,ij->i", weights * (2 * n_prior + 1), weights))

    def times(self, matrix: np.ndarray, bucket_to_row: np.ndarray) -> np.ndarray:
        """Multiply the term-count matrix by ``matrix``, whose rows are indexed by ``bucket_to_row[bucket]``."""
        sums = _sum_rows(matrix, bucket_to_row[self.strides])
        return sums[self.first] + sums[self.first + 1]

    def transposed_times(
        self, matrix: np.ndarray, bucket_to_row: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Multiply the transposed term-count matrix by ``matrix`` (one row per passage). Output row 0 is zero."""
        per_stride = np.zeros((len(self.strides) + 1, matrix.shape[1]), matrix.dtype)
        per_stride[self.first] = matrix
        per_stride[self.first + 1] += matrix
        rows = bucket_to_row[self.strides].ravel()
        positions = np.flatnonzero(rows)
        rows = rows[positions].astype(np.min_scalar_type(n_rows))
        # Split each term's strides into fixed-size groups, padded with the trailing all-zero stride.
        counts = np.bincount(rows, minlength=n_rows)
        group_offsets = offsets(-(-counts // STRIDE))
        groups = np.full(group_offsets[-1] * STRIDE, len(self.strides))
        slots = np.repeat(group_offsets[:-1] * STRIDE, counts) + concat_ranges(counts)
        groups[slots] = positions[np.argsort(rows, kind="stable")] // STRIDE
        sums = _sum_rows(per_stride, groups.reshape(-1, STRIDE))
        product = np.zeros((n_rows, matrix.shape[1]), matrix.dtype)
        product[counts > 0] = sums[group_offsets[:-1][counts > 0]]
        for row in np.flatnonzero(counts > STRIDE):
            product[row] = sums[group_offsets[row] : group_offsets[row + 1]].sum(axis=0)
        return product


def _sum_rows(matrix: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` for each group of row indices."""
    sums = np.empty((len(groups), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(groups), _STRIDES_IN_CACHE):
        chunk = slice(start, start + _STRIDES_IN_CACHE)
        matrix.take(groups[chunk].T, axis=0).sum(axis=0, out=sums[chunk])
    return sums


class TermStatistics(NamedTuple):
    idf: np.ndarray
    n_passages: int


def compute_term_statistics(docs: DataFrame) -> TermStatistics:
    """Compute each bucket's smoothed inverse document frequency and the passage count over all documents."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches, "text"):
            terms = split_terms(batch["text"], repeats=True)
            _, buckets = distinct_per_text(terms.owners(), term_buckets(terms))
            n_passages = np.maximum(1, (terms.counts() - 1) // STRIDE).sum()
            yield np.concatenate(
                [[batch.num_rows, n_passages], np.bincount(buckets, minlength=BUCKETS)]
            )

    totals = sum_arrays(
        docs.select(readable("text").alias("text")), count_terms, (2 + BUCKETS,)
    )
    idf = (1 + np.log((1 + totals[0]) / (1 + totals[2:]))).astype(np.float32)
    idf[0] = 0
    return TermStatistics(idf, int(totals[1]))


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA projection. ``loadings[row_of[bucket]]`` is the latent vector of one occurrence of a term."""

    row_of: np.ndarray
    loadings: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        return passages.times(self.loadings, self.row_of)


def fit_latent_space(
    background: DataFrame,
    n_background: int,
    focus: Passages,
    idf: np.ndarray,
    rank: int,
    common_terms: int = 4096,
) -> LatentSpace:
    """Fit a latent space from the top right singular vectors of an L2-normalised TF-IDF passage matrix.

    The rows are the ``n_background`` passages of the ``background`` texts, which stay on the executors, and
    the ``focus`` passages used as search queries. Both sets get the same total weight; otherwise the space
    would capture only the corpus's common topics and could not distinguish between focus texts. The
    columns are the terms of the focus passages plus the most frequent terms in the corpus.

    The background is scanned once, to multiply it by the SVD's initial random vectors, which determines the
    subspace. The products that rank its components are derived from that one by Nyström approximation.
    """
    buckets = np.union1d(
        focus.strides, np.argsort(idf, kind="stable")[: common_terms + 1]
    )
    bucket_to_row = np.zeros(BUCKETS, np.int32)
    bucket_to_row[buckets] = np.arange(len(buckets))
    term_weights = idf[buckets, None]
    # Overlapping passages share terms, so downweight them to keep long texts from dominating short ones.
    focus_weights = 1 / np.minimum(2, np.sqrt(np.bincount(focus.text)))[focus.text]
    background_weight = focus_weights.sum() / max(n_background, len(focus_weights))

    def gram_matmul(
        passages: Passages, weights: np.ndarray | float, matrix: np.ndarray
    ) -> np.ndarray:
        projections = passages.times(term_weights * matrix, bucket_to_row)
        projections *= (weights / passages.norms(idf) ** 2).astype(projections.dtype)[
            :, None
        ]
        return term_weights * passages.transposed_times(
            projections, bucket_to_row, len(buckets)
        )

    random_basis = _random_vectors(len(buckets), rank)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches, "text"):
            yield gram_matmul(
                Passages.of(split_terms(batch["text"], repeats=True)),
                background_weight,
                random_basis,
            )

    sketch = sum_arrays(background, sketch_batches, random_basis.shape)
    core = np.linalg.pinv(random_basis.T @ sketch, _ROUNDING_NOISE, hermitian=True)

    def approx_matmul(matrix: np.ndarray) -> np.ndarray:
        return sketch @ (core @ (sketch.T @ matrix)) + gram_matmul(
            focus, focus_weights, matrix
        )

    return LatentSpace(
        bucket_to_row,
        (term_weights * randomised_svd(approx_matmul, len(buckets), rank)).astype(
            np.float32
        ),
    )


def randomised_svd(
    gram_matmul: Callable[[np.ndarray], np.ndarray],
    n_columns: int,
    rank: int,
    power_iterations: int = 1,
) -> np.ndarray:
    """Return the top right singular vectors of a matrix A as columns (Halko, Martinsson and Tropp, 2011).

    A is accessed only through ``gram_matmul``, which multiplies by AᵀA in one pass over the rows of A.
    """
    basis = _random_vectors(n_columns, rank)
    for _ in range(power_iterations):
        basis = np.linalg.qr(gram_matmul(basis)).Q.astype(np.float32)
    _, eigenvectors = np.linalg.eigh(basis.T @ gram_matmul(basis))
    return basis @ eigenvectors[:, ::-1][:, :rank]


def _random_vectors(n_columns: int, rank: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal(
        (n_columns, min(rank + _OVERSAMPLING, n_columns)), np.float32
    )
