"""Tokenized text batches stored as flat arrays, so per-token work runs once per distinct token."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"

_WIDE_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens. The tokens of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, token_lists: pa.ListArray, repeats: bool = False) -> Words:
        """Build from one token list per text, dropping empty strings.

        If ``repeats`` is true, the vocabulary is not deduplicated.
        """
        tokens = token_lists.flatten()
        is_non_empty = pc.binary_length(tokens).to_numpy() > 0
        bounds = offsets(is_non_empty)[offsets(token_lists.value_lengths().to_numpy())]
        if repeats:
            return cls(tokens, np.flatnonzero(is_non_empty), bounds)
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_non_empty], bounds)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def total(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token integer values for each text."""
        return np.diff(offsets(token_values)[self.bounds])

    @cached_property
    def fingerprints(self) -> np.ndarray:
        """64-bit token hashes that stay cheap when the vocabulary has duplicates. Values differ from ``hashes``."""
        return _fingerprint_strings(self.vocabulary)[self.codes]

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and 64-bit hash of every ``width``-token shingle within each text.

        A non-empty text with fewer than ``width`` tokens produces a single shingle.
        """
        hashes, counts = self.hashes(), self.counts()
        remaining = np.repeat(self.bounds[1:], counts) - np.arange(len(hashes))
        shingle_hashes = hashes.copy()
        for step in range(1, width):
            extended = mix_hashes(shingle_hashes[:-step]) + hashes[step:]
            np.copyto(shingle_hashes[:-step], extended, where=remaining[:-step] > step)
        is_start = remaining >= width
        is_start[self.bounds[:-1][counts > 0]] = True
        return np.flatnonzero(is_start), shingle_hashes[is_start]


def split_words(texts: pa.Array, repeats: bool = False) -> Words:
    """Tokenize texts on ASCII whitespace."""
    return Words.of_lists(pc.ascii_split_whitespace(texts), repeats)


def split_terms(texts: pa.Array, repeats: bool = False) -> Words:
    """Tokenize texts into lowercase alphanumeric terms."""
    lowercased = pc.utf8_lower(
        pc.replace_substring_regex(texts, _WIDE_PUNCTUATION, " ")
    )
    validity, bounds, data = lowercased.buffers()
    cleaned_data = pa.py_buffer(
        data.to_pybytes().translate(_ASCII_PUNCTUATION_TO_SPACE)
    )
    cleaned = pa.Array.from_buffers(
        lowercased.type,
        len(lowercased),
        [validity, bounds, cleaned_data],
        offset=lowercased.offset,
    )
    return split_words(cleaned, repeats)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def _fingerprint_strings(strings: pa.Array) -> np.ndarray:
    """Hash strings of up to 16 bytes in bulk as one or two uint64 values, and only longer strings individually."""
    lengths = pc.binary_length(strings).to_numpy()
    data = pa.concat_arrays([strings]).buffers()[2]
    padded = (data.to_pybytes() if data else b"") + bytes(8)
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts = offsets(lengths)[:-1]
    hashes = mix_hashes(
        mix_hashes(uint64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.astype(np.uint64)
    )
    over_8_idx = np.flatnonzero(lengths > 8)
    second_block = uint64_view[starts[over_8_idx] + 8] & _BYTE_MASKS.take(
        lengths[over_8_idx] - 8, mode="clip"
    )
    hashes[over_8_idx] = mix_hashes(mix_hashes(hashes[over_8_idx] + second_block))
    over_16_idx = over_8_idx[lengths[over_8_idx] > 16]
    hashes[over_16_idx] = hash_strings(strings.take(over_16_idx))
    return hashes


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix, which makes hashes combined by addition order-sensitive."""
    product = hashes * _GOLDEN_RATIO
    return product ^ (product >> np.uint64(29))


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``counts`` with a leading zero."""
    totals = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=totals[1:])
    return totals


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. count - 1`` for each count."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def distinct_per_text(
    text_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, value) pairs in ascending order. Values must be below 2**32."""
    pairs = distinct(text_indices << 32 | values.astype(np.int64))
    return pairs >> 32, pairs & 0xFFFFFFFF


def find_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search an ascending array, returning a match mask and indices that are valid only for matches."""
    if not len(sorted_array):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return sorted_array[indices] == values, indices
