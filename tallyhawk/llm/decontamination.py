"""Benchmark decontamination: detect documents that contain a verbatim or paraphrased benchmark item.

Every document passage is embedded in a latent space and compared with the item passages by cosine
similarity to generate candidates. Each candidate is then verified using the longest common
subsequence (LCS) of the item and the words around the passage, and the presence of the item's answer.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.llm.batches import ROW_COLUMN, map_texts, readable
from tallyhawk.llm.corpus import exclude_ids
from tallyhawk.llm.latent import (
    STRIDE,
    LatentSpace,
    Passages,
    compute_term_statistics,
    fit_latent_space,
)
from tallyhawk.llm.words import Words, distinct_per_text, offsets, split_terms
from tallyhawk.sources.frames import create_small_df, union_all
from tallyhawk.sources.workspace import as_parquet

_LEAK_SCHEMA = "item_id bigint, overlap double, has_answer boolean, cosine double, near_word bigint"

_SCORES_PER_BATCH = 1 << 19
_WORDS_PER_BATCH = 1 << 16
_SLOTS_PER_WORD = 96
_FIT_PASSAGES_PER_TASK = 500_000


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings. Words are case-insensitive sequences of letters and digits.

    Attributes:
        rank: Number of dimensions of the latent space.
        fit_passages: Number of passages that justifies another fitting task. The fit always uses all passages.
        min_cosine: Minimum similarity for a candidate passage. An 8-word item scores about 0.5 against its passage.
        min_overlap: Fraction of an item's words that must appear in order and close together to count as a leak.
        min_overlap_with_answer: Overlap threshold used when the item's answer also appears verbatim.
        min_run: Number of consecutive matching words that counts as a leak regardless of item length.
        closing_words: Number of trailing words used as the answer when an item has no ``answer``.
        min_item_words: Minimum item length. Shorter items are skipped because they match by chance.
        block_bytes: Approximate size of each benchmark block. Every block takes two passes over the corpus.
    """

    rank: int = 128
    fit_passages: int = 20_000
    min_cosine: float = 0.3
    min_overlap: float = 0.65
    min_overlap_with_answer: float = 0.45
    min_run: int = 13
    closing_words: int = 4
    min_item_words: int = 8
    block_bytes: int = 1 << 20


class MatchEvidence(NamedTuple):
    overlap: float
    has_answer: bool
    cosine: float
    near_word: int


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row for each benchmark item found in each row of ``docs``, without shuffling document text.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. The result has ``doc_id``, ``item_id``
    and the best match's ``overlap``, ``has_answer``, ``cosine`` and ``near_word`` (the word offset of the
    passage). Ties go to the later passage.

    Null and empty texts on either side never match. Long documents and items are not truncated. Null
    ids are passed through. Items are deduplicated, while duplicate documents each produce their own rows.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    answer = readable("answer") if "answer" in benchmark.columns else F.lit("")
    items = as_parquet(
        benchmark.select(
            "item_id", readable("text").alias("text"), answer.alias("answer")
        ).distinct()
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + F.octet_length("answer") + 8)).first()[
            0
        ]
        or 0
    )
    n_blocks = math.ceil(total_bytes / config.block_bytes)

    idf, n_passages = compute_term_statistics(docs)
    # Coalesce small partitions: each task emits a matrix of a few megabytes regardless of its input size.
    min_tasks = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        n_passages // config.fit_passages + 1,
    )
    n_tasks = max(min_tasks, n_passages // _FIT_PASSAGES_PER_TASK)
    background = docs.select(readable("text").alias("text")).coalesce(n_tasks)

    leak_dfs = [
        create_small_df(docs.sparkSession, [], f"doc_id bigint, {_LEAK_SCHEMA}")
    ]
    for block_idx in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks)) == block_idx
        ).toArrow()
        block = block.sort_by([(name, "ascending") for name in items.columns])
        block = block.filter(
            _extract_terms(block["text"]).counts() >= config.min_item_words
        )
        if block.num_rows:
            space = fit_latent_space(
                background,
                n_passages,
                Passages.of(_extract_terms(block["text"])),
                idf,
                config.rank,
            )
            index = _ItemIndex(block, space, idf, config)
            leak_dfs.append(
                as_parquet(map_texts(docs, ["doc_id"], index.leaks, _LEAK_SCHEMA))
            )
    return union_all(leak_dfs)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for each row of ``docs``.

    The best match is the ``item_id`` with the highest ``overlap``; ties go to the smallest id. Rows with
    the same ``doc_id``, including null, are evaluated together.
    """
    doc_key = F.struct("doc_id").alias("document")
    leaks = find_leaks(docs, benchmark, config).select(doc_key, "item_id", "overlap")
    per_item = leaks.groupBy("document", "item_id").agg(
        F.max("overlap").alias("overlap")
    )
    summary = per_item.groupBy("document").agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("overlap"), "item_id")).alias("item_id"),
        F.max("overlap").alias("overlap"),
    )
    joined = (
        docs.select("doc_id", doc_key)
        .join(summary, "document", "left")
        .fillna(0, ["n_items", "overlap"])
    )
    return joined.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "item_id", "overlap"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item, along with any rows that share their id. Other rows are unchanged."""
    return exclude_ids(docs, find_leaks(docs, benchmark, config))


def common_subsequence_length(
    item_words: Sequence[int], doc_words: Sequence[int]
) -> int:
    """Return the length of the longest common subsequence, using the bit-parallel algorithm of Hyyrö (2004)."""
    is_shared = set(item_words).intersection(doc_words).__contains__
    item_words = list(filter(is_shared, item_words))
    position_masks: dict[int, int] = {}
    for position, word in enumerate(item_words):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(item_words)) - 1
    for word in filter(is_shared, doc_words):
        if matches := unmatched & position_masks[word]:
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(item_words) - unmatched.bit_count()


class _ItemIndex:
    """Search index over one block of benchmark items, queried with batches of texts."""

    def __init__(
        self,
        items: pa.Table,
        space: LatentSpace,
        idf: np.ndarray,
        config: LeakSearchConfig,
    ):
        self.space = space
        self.idf = idf
        self.search = config
        terms = _extract_terms(items["text"])
        self.ids = items["item_id"].to_pylist()
        self.words = _hashes_per_text(terms)
        answers = _hashes_per_text(_extract_terms(items["answer"]))
        self.answers = [
            answer or words[-config.closing_words :]
            for answer, words in zip(answers, self.words)
        ]
        self.sizes, self.answer_sizes = terms.counts(), np.array(
            [len(answer) for answer in self.answers]
        )
        self.passages = Passages.of(terms)
        # The projection preserves only part of each item. Rescale so that every item has a cosine
        # similarity of 1 with itself and a single threshold works for all items.
        embeddings = space.embed(self.passages)
        squared_norms = np.maximum(
            np.square(embeddings).sum(axis=1), np.finfo(np.float32).tiny
        )
        self.directions = np.ascontiguousarray(
            (embeddings * (self.passages.norms(idf) / squared_norms)[:, None]).T
        )

    def leaks(self, texts: pa.Array) -> dict[str, Sequence]:
        terms = split_terms(texts, repeats=True)
        hashes = terms.fingerprints

        @cache
        def verify_candidate(
            item: int, start: int, end: int
        ) -> tuple[float, bool] | None:
            return self._confirm(hashes[start:end].tolist(), item)

        best_matches: dict[tuple[int, int], MatchEvidence] = {}
        for rows, items, item_starts, cosines, passage_starts in self._candidates(
            Passages.of(terms)
        ):
            starts, ends = self._surroundings(
                items, item_starts, terms.bounds[rows], terms.bounds[rows + 1]
            )
            may_leak = self._may_leak(hashes, items, starts, ends)
            columns = (
                column[may_leak].tolist()
                for column in (rows, items, starts, ends, cosines, passage_starts)
            )
            for row, item, start, end, cosine, passage_start in zip(*columns):
                if result := verify_candidate(item, start, end):
                    evidence = MatchEvidence(
                        *result, round(min(cosine, 1.0), 3), passage_start
                    )
                    best_matches[row, item] = max(
                        evidence, best_matches.get((row, item), evidence)
                    )
        return {
            ROW_COLUMN: np.array([row for row, _ in best_matches], np.int64),
            "item_id": [self.ids[item] for _, item in best_matches],
            **{
                name: [getattr(evidence, name) for evidence in best_matches.values()]
                for name in MatchEvidence._fields
            },
        }

    def _candidates(self, passages: Passages) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidates as arrays of text index, item index, estimated item offset, cosine and passage offset."""
        embeddings = self.space.embed(passages)
        embeddings /= passages.norms(self.idf)[:, None]
        batch_size = _SCORES_PER_BATCH // self.directions.shape[1] + 1
        for batch_start in range(0, len(embeddings), batch_size):
            cosines = (
                embeddings[batch_start : batch_start + batch_size] @ self.directions
            )
            hits = np.flatnonzero(cosines >= self.search.min_cosine)
            doc_passage_idx, item_passage_idx = np.divmod(hits, cosines.shape[1])
            passage_starts = passages.start[batch_start + doc_passage_idx]
            yield (
                passages.text[batch_start + doc_passage_idx],
                self.passages.text[item_passage_idx],
                passage_starts - self.passages.start[item_passage_idx],
                cosines.ravel()[hits],
                passage_starts,
            )

    def _surroundings(
        self,
        items: np.ndarray,
        item_starts: np.ndarray,
        text_starts: np.ndarray,
        text_ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end word offsets of each candidate's search window."""
        sizes = self.sizes[items]
        # The passages of a long item give nearly the same offset, so round down to check the window only once.
        aligned_starts = text_starts + item_starts - item_starts % (sizes // 4 + 1)
        padding = 2 * STRIDE + sizes // 4
        ends = aligned_starts + sizes + padding + self.answer_sizes[items]
        return np.clip(aligned_starts - padding, text_starts, text_ends), np.clip(
            ends, text_starts, text_ends
        )

    @cached_property
    def _word_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per-item word counts in concatenated hash tables, as table offsets, masks and counts."""
        masks = np.array(
            [
                (1 << (len(words) * _SLOTS_PER_WORD).bit_length()) - 1
                for words in self.words
            ]
        )
        table_offsets = offsets(masks + 1)
        hashes = np.array(
            [word for words in self.words for word in words], np.uint64
        ).view(np.int64)
        slots = np.repeat(table_offsets[:-1], self.sizes) + (
            hashes & np.repeat(masks, self.sizes)
        )
        counts = np.zeros(table_offsets[-1], np.min_scalar_type(self.sizes.max()))
        np.add.at(counts, slots, 1)
        return table_offsets, masks, counts

    def _may_leak(
        self,
        hashes: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Flag windows with enough of their item's words, in any order. This prefilter has no false negatives."""
        order = np.lexsort((items, starts, ends))
        windows = np.stack([items, starts, ends - starts])[:, order]
        is_first = np.diff(windows, prepend=-1).any(axis=0)
        windows = windows[:, is_first]
        may_leak = np.zeros(windows.shape[1], bool)
        batch_starts = np.flatnonzero(
            np.diff(np.cumsum(windows[2]) // _WORDS_PER_BATCH, prepend=-1)
        )
        for batch_start, batch_end in pairwise([*batch_starts, len(may_leak)]):
            may_leak[batch_start:batch_end] = self._has_enough_words(
                hashes, *windows[:, batch_start:batch_end]
            )
        return may_leak[np.cumsum(is_first) - 1][np.argsort(order)]

    def _has_enough_words(
        self,
        hashes: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        table_offsets, masks, counts = self._word_counts
        bounds, config = offsets(lengths), self.search
        words = hashes.view(np.int64)[
            np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])
        ]
        slots = np.repeat(table_offsets[items], lengths) + (
            words & np.repeat(masks[items], lengths)
        )
        hits = np.flatnonzero(counts[slots] > 0)
        hit_windows = np.repeat(np.arange(len(items)), lengths)[hits]
        window_idx, distinct_slots = distinct_per_text(hit_windows, slots[hits])
        max_overlap = (
            np.bincount(window_idx, counts[distinct_slots], len(items))
            / self.sizes[items]
        )
        has_enough = max_overlap >= min(
            config.min_overlap, config.min_overlap_with_answer
        )
        run_ends = hits[config.min_run - 1 :]
        has_enough[
            hit_windows[
                np.flatnonzero(run_ends - hits[: len(run_ends)] < config.min_run)
            ]
        ] = True
        return has_enough

    def _confirm(self, window: list[int], item: int) -> tuple[float, bool] | None:
        """Return ``(overlap, has_answer)`` if the window contains a leak of the item, otherwise None."""
        words = self.words[item]
        answer = self.answers[item]
        config = self.search
        min_matches = min(config.min_overlap, config.min_overlap_with_answer) * len(
            words
        )
        if common_subsequence_length(words, window) < min(min_matches, config.min_run):
            return None
        # Common words match by chance over a long span, so the overlap must lie within 1.5 item lengths.
        spans = (
            window[i : i + len(words) * 3 // 2]
            for i in range(0, len(window), len(words) // 4 + 1)
        )
        overlap = max(common_subsequence_length(words, span) for span in spans) / len(
            words
        )
        has_answer = any(
            window[i : i + len(answer)] == answer for i in range(len(window))
        )
        threshold = config.min_overlap_with_answer if has_answer else config.min_overlap
        is_leak = overlap >= threshold or _ngrams(words, config.min_run) & _ngrams(
            window, config.min_run
        )
        return (overlap, has_answer) if is_leak else None


def _ngrams(words: list[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[i:] for i in range(length))))


def _extract_terms(texts: pa.ChunkedArray) -> Words:
    return split_terms(pa.array(texts.to_pylist(), pa.string()))


def _hashes_per_text(terms: Words) -> list[list[int]]:
    return [
        hashes.tolist() for hashes in np.split(terms.fingerprints, terms.bounds[1:-1])
    ]
