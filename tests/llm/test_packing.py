import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhawk.llm import tokens
from tallyhawk.llm.cutting_stock import (
    pack_best_fit,
    find_max_price_configuration,
    plan_sequences,
)
from tallyhawk.llm.packing import (
    assemble_sequences,
    pack_pieces,
    build_packing_manifest,
)
from tallyhawk.llm.queries import packed_pieces
from tallyhawk.llm.tokens import ID_TYPE, tokenize_pieces, resolve_tokenizer_path
from tallyhawk.sources.frames import create_small_df
from tests.helpers import assert_same_rows, read_table, values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def ids_of(text: str | None, name: str = WORD_LEVEL) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


def count_gapless_sequences(pieces: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 10**11), min_size=1, max_size=30))
def test_plan_assigns_each_piece_once_within_capacity(counts):
    assigned_counts = Counter()
    for configuration, n_sequences in plan_sequences(np.array([0, *counts])).items():
        assert n_sequences > 0 and 0 < sum(configuration) <= len(counts)
        for length in configuration:
            assigned_counts[length] += n_sequences
    assert [assigned_counts[length + 1] for length in range(len(counts))] == counts


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=40).filter(any))
def test_pricing_with_full_core_solves_knapsack(rates):
    prices = [length * rate for length, rate in enumerate([0, *rates])]
    best_prices = [0]
    for capacity in range(1, len(prices)):
        best_prices.append(
            max(
                prices[length] + best_prices[capacity - length]
                for length in range(1, capacity + 1)
            )
        )
    _, lead_length = max(zip(rates, range(1, len(prices))))
    configuration = find_max_price_configuration(
        np.array([0, *rates], float), core=len(rates)
    )
    assert lead_length in configuration and sum(configuration) <= len(rates)
    assert (
        sum(prices[length] for length in configuration)
        == prices[lead_length] + best_prices[len(rates) - lead_length]
    )


def test_plan_is_optimal_on_best_fit_worst_case():
    counts = np.zeros(2049, np.int64)
    counts[[1030, 524, 518, 500]] = [6 * 10**9, 6 * 10**9, 6 * 10**9, 12 * 10**9]
    assert (
        plan_sequences(counts).total(),
        pack_best_fit(Counter(), counts).total(),
    ) == (9 * 10**9, 11 * 10**9)


def test_word_encoder_matches_tokenizer_across_cache_evictions(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    rng = Random(1)
    encoder = tokens._WordEncoder(lambda: tokenizer(WORD_LEVEL))
    fragments = [
        *"aB1~ \n\t\x0b\x1c\x85\u00a0\u0301\u2003.'éΣİ😀",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(40)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [[*token_ids, 0] for token_ids in np.split(ids, offsets[1:-1])] == list(
            map(ids_of, texts)
        )


def test_stem_encoder_caches_each_word_once_and_matches_tokenizer():
    rng = Random(3)
    encoder = tokens._StemEncoder(lambda: tokenizer(WORD_LEVEL))
    encoder.encode(pa.array(["Ledger ledger. LEDGER, ledger"]))
    assert encoder._words.to_pylist() == ["ledger", ".", ","]
    fragments = [
        *"aB1~   \n\x85\u0301.,!'éÉßÿ×Σİ😀",
        "'S",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    for fragment_limit in range(1, 30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
            for _ in range(60)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [[*token_ids, 0] for token_ids in np.split(ids, offsets[1:-1])] == list(
            map(ids_of, texts)
        )


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_documents_round_trip_through_packed_sequences(spark, name):
    rng = Random(2)
    texts = [*EDGE_CASE_TEXTS, *(" ".join("a" * count) for count in (62, 63, 64, 127))]
    texts += [generate_text(rng, rng.randrange(40)) for _ in range(100)]
    pieces_df = tokenize_pieces(
        documents(spark, texts),
        resolve_tokenizer_path(name),
        64,
        by_word=name == WORD_LEVEL,
    )
    packed_df = pack_pieces(pieces_df, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = sorted(packed_df.collect())
    restored = [[] for _ in texts]
    assert count_gapless_sequences(packed_rows, 64) == len(sequences)
    for piece in packed_rows:
        assert piece.start == len(restored[piece.doc_id]) == 64 * piece.piece
        restored[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    assert restored == [ids_of(text, name) for text in texts]


def test_sample_sequence_count_is_near_lower_bound(spark, samples):
    expected = []
    for doc in read_table(samples / "sf0.01", "documents"):
        ids = np.array(ids_of(doc["text"]), "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            expected.append(
                (
                    doc["doc_id"],
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    packed_rows = packed_pieces(spark, str(samples / "sf0.01")).collect()
    assert_same_rows([piece[:5] for piece in packed_rows], expected)
    assert (
        count_gapless_sequences(packed_rows, 2048)
        <= sum(piece.length for piece in packed_rows) / 2048 + 2
    )


def test_packing_handles_skew_duplicates_and_invalid_lengths(spark, strategy):
    rows = (
        [(None, 0, 3)] * 500
        + [(doc_id, 0, 7) for doc_id in range(500)]
        + [(1, 1, None), (1, 2, 0), (1, 3, 11)]
    )
    pieces_df = add_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, piece int, length bigint")
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert sorted(packed_df.columns) == sorted(
        pieces_df.columns
    ) and packed_df.count() == len(rows)
    assert values(packed_df.filter("sequence_id IS NULL"), "piece") == [1, 2, 3]
    assert count_gapless_sequences(packed_df.filter("piece = 0").collect(), 10) == 500


def test_empty_input_returns_empty_manifest(spark):
    assert build_packing_manifest(documents(spark, [])).isEmpty()
