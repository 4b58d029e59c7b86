"""Hashed word shingle sets stored as sorted arrays, and pairwise Jaccard comparison within a tile."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhawk.llm.words import distinct, find_sorted, split_words

_BITS_PER_SHINGLE = 4


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order, ignoring ASCII case."""
    words = split_words(pc.ascii_lower(texts))
    starts, hashes = words.shingles(width)
    signed_hashes = hashes.view(np.int64)
    return [
        distinct(signed_hashes[start:end])
        for start, end in pairwise(np.searchsorted(starts, words.bounds))
    ]


def bitmap_signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set as a row of 64-bit words, where each member toggles the bit it hashes to.

    Shared members cancel out under XOR, so the Hamming distance between two signatures is a lower bound
    on the size of the sets' symmetric difference.
    """
    sizes = [len(members) for members in sets]
    n_words = max(sizes) * _BITS_PER_SHINGLE // 64 + 1
    word_idx, bit_idx = np.divmod(
        np.concatenate(sets).view(np.uint64) % np.uint64(64 * n_words), np.uint64(64)
    )
    signatures = np.zeros((len(sets), n_words), np.uint64)
    np.bitwise_xor.at(
        signatures,
        (np.repeat(np.arange(len(sets)), sizes), word_idx),
        np.uint64(1) << bit_idx,
    )
    return signatures


def find_similar_pairs_in_tile(
    sets: Sequence[np.ndarray],
    split: int | None,
    threshold_percent: int,
    spanning_forest: bool,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(left, right, overlap)`` for pairs with a Jaccard similarity of at least ``threshold_percent``.

    Compares ``sets[:split]`` with ``sets[split:]``, or all pairs if ``split`` is None. With
    ``spanning_forest``, pairs already in the same connected component are skipped, so the edges form a forest.
    """

    def is_similar(overlap, size_sum):
        return 100 * overlap >= threshold_percent * (size_sum - overlap)

    sizes = np.array([len(members) for members in sets])
    signatures = bitmap_signatures(sets)
    components = np.arange(len(sets))
    for left in range(len(sets) - 1 if split is None else split):
        candidates = np.arange(left + 1 if split is None else split, len(sets))
        candidates = candidates[components[candidates] != components[left]]
        size_sums = sizes[left] + sizes[candidates]
        hamming_distances = np.bitwise_count(
            signatures[candidates] ^ signatures[left]
        ).sum(axis=1, dtype=np.int64)
        max_overlap = np.minimum(
            (size_sums - hamming_distances) // 2,
            np.minimum(sizes[candidates], sizes[left]),
        )
        for right in candidates[is_similar(max_overlap, size_sums)]:
            if components[right] != components[left]:
                overlap = np.count_nonzero(find_sorted(sets[left], sets[right])[0])
                if is_similar(overlap, sizes[left] + sizes[right]):
                    yield left, right, overlap
                    if spanning_forest:
                        components[components == components[right]] = components[left]
