"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhawk.errors import ConfigurationError
from tallyhawk.llm.batches import ROW_COLUMN, map_texts
from tallyhawk.llm.words import offsets, concat_ranges, split_words

# Token ids are serialized to binary with this dtype, the format that trainers read.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 2048
_MARKER = "~"
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_TRAILING_PUNCTUATION = ".,;:!?"


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a file in the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            "set TOKENIZER_DIR to the folder of the tokenizer files"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 2048,
    eos_id: int = 0,
    by_word: bool = False,
    by_stem: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into chunks.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``. Only documents longer than
    ``max_length`` tokens are split. The tokenizer file is read on the driver. ``by_word`` encodes each distinct
    word once per worker, which is several times faster. It produces the same ids if and only if the tokenizer
    discards whitespace. ``by_stem`` is faster still, but also requires a byte-level tokenizer that lowercases,
    splits letters from punctuation and uses an end-of-word suffix.

    Null or empty text produces one chunk containing only ``eos_id``. Null ids and duplicate rows are passed
    through, extra columns are ignored, and empty input gives empty output.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Broadcast the tokenizer so it is loaded once per worker. Each extra copy would leak its caches.
    broadcast = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})
    encoder_cls = _StemEncoder if by_stem else _WordEncoder if by_word else _TextEncoder

    def tokenize_batch(texts: pa.Array) -> dict:
        encoder = broadcast.value.setdefault(
            "encoder", encoder_cls(lambda tok=broadcast.value["tokenizer"]: tok)
        )
        ids, bounds = encoder.encode(texts)
        ids_with_eos = np.insert(ids, bounds[1:], eos_id)
        sizes = np.diff(bounds) + 1
        n_chunks = -(-sizes // max_length)
        row = np.repeat(np.arange(len(texts)), n_chunks)
        chunk_idx = concat_ranges(n_chunks)
        lengths = np.minimum(max_length, sizes[row] - chunk_idx * max_length)
        chunks = [
            chunk.tobytes() for chunk in np.split(ids_with_eos, offsets(lengths)[1:-1])
        ]
        return {
            ROW_COLUMN: row,
            "piece": chunk_idx,
            "start": chunk_idx * max_length,
            "length": lengths,
            "ids": chunks,
        }

    return map_texts(
        docs,
        ["doc_id"],
        tokenize_batch,
        "piece int, start bigint, length bigint, ids binary",
    )


class _TextEncoder:
    def __init__(self, load_tokenizer: Callable[[], Tokenizer]):
        self._load = load_tokenizer

    @property
    def tokenizer(self) -> Tokenizer:
        # Disable parallelism: a task has one core, and each tokenizer thread would retain its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._load()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate(ids), offsets(
            np.array([len(text_ids) for text_ids in ids])
        )


class _WordEncoder(_TextEncoder):
    """Encoder that caches token ids per word and clears the cache when it exceeds its size limit."""

    def __init__(self, load_tokenizer: Callable[[], Tokenizer]):
        super().__init__(load_tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        entries = self._look_up(words.vocabulary.cast(pa.large_string()))[words.codes]
        ids, word_offsets = _take_entries(self._ids, self._sizes, entries)
        return ids, word_offsets[words.bounds]

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.large_string())
        self._ids, self._sizes = np.zeros(0, ID_TYPE), np.zeros(0, np.int64)

    def _look_up(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        codes = pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        entries = np.full(len(vocabulary), -1)
        entries[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        misses = vocabulary.filter(entries < 0)
        entries[entries < 0] = len(self._words) + np.arange(len(misses))
        parts = [(self._ids, self._sizes)]
        parts += [
            self._encode_words(misses.slice(i, _WORDS_PER_CALL))
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self._words = pa.chunked_array([*self._words.chunks, misses])
        self._ids, self._sizes = map(np.concatenate, zip(*parts))
        return entries

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words, and the token count of each word.

        Encoding one marker-delimited string is faster than encoding each word separately. Falls back to
        per-word encoding when the marker is ambiguous, e.g. if a word itself produces the marker's id.
        """
        delimited = f" {_MARKER} ".join([*words.to_numpy(zero_copy_only=False), ""])
        encoding, marker = self.tokenizer.encode_batch_fast(
            [delimited, _MARKER], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        marker_positions = np.flatnonzero(np.isin(ids, marker.ids))
        if len(marker.ids) == 1 and len(marker_positions) == len(words):
            return (
                np.delete(ids, marker_positions),
                np.diff(marker_positions, prepend=-1) - 1,
            )
        ids, bounds = super().encode(words)
        return ids, np.diff(bounds)


class _StemEncoder(_WordEncoder):
    """Encoder that caches each Latin-letter word once, regardless of case and trailing punctuation."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        lowercased = pc.ascii_lower(words.vocabulary.cast(pa.string()))
        stems = pc.ascii_rtrim(lowercased, _TRAILING_PUNCTUATION)
        stem_and_punct = pc.binary_join_element_wise(
            stems, pc.utf8_slice_codeunits(lowercased, -1), " "
        )
        is_latin_word = pc.match_substring_regex(
            lowercased, f"^{_LETTERS}[{_TRAILING_PUNCTUATION}]?$"
        )
        normalised = pc.if_else(pc.equal(stems, lowercased), lowercased, stem_and_punct)
        ids, bounds = super().encode(
            pc.if_else(is_latin_word, normalised, words.vocabulary)
        )
        ids, word_offsets = _take_entries(ids, np.diff(bounds), words.codes)
        return ids, word_offsets[words.bounds]

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        end_of_word_ids = [
            token_id for token, token_id in vocabulary.items() if token.endswith(suffix)
        ]
        return np.isin(np.arange(max(vocabulary.values()) + 1), end_of_word_ids)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, omitting the marker for alphabetic ones because their end-of-word token delimits them."""
        is_alpha = pc.match_substring_regex(words, f"^{_LETTERS}$").to_numpy(
            zero_copy_only=False
        )
        joined = " ".join(words.filter(is_alpha).to_numpy(zero_copy_only=False))
        ids = np.array(
            self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )
        alpha_encoded = ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        ids, sizes = map(
            np.concatenate,
            zip(alpha_encoded, super()._encode_words(words.filter(~is_alpha))),
        )
        ids, word_offsets = _take_entries(
            ids, sizes, np.argsort(np.argsort(~is_alpha, kind="stable"))
        )
        return ids, np.diff(word_offsets)


def _take_entries(
    ids: np.ndarray, sizes: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather ``entries`` from the ragged array given by ``ids`` and ``sizes``, returning their ids and offsets."""
    out_sizes = sizes[entries]
    bounds = offsets(out_sizes)
    return (
        ids[
            np.repeat(offsets(sizes)[entries] - bounds[:-1], out_sizes)
            + np.arange(bounds[-1])
        ],
        bounds,
    )
