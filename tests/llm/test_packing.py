"""Tests for sequence packing: the heuristic against brute force, and lossless token round trips."""

from collections import defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import make_documents_df
from tests.support.compare import collect_rows, collect_sorted_tuples
from tieout.llm.batches import CachedWordEncoder
from tieout.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    find_best_fill_level,
    pack_documents,
)
from tieout.llm.queries import (
    BYTE_TOKENIZER,
    build_packed_sequences,
    get_tokenizer_path,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def pack_lengths(lengths: list[int], **options: int) -> list[list[Piece]]:
    pieces = (
        Piece(n, length, 0, np.arange(length)) for n, length in enumerate(lengths)
    )
    return list(SumOfSquaresPacker(**options).pack(pieces))


@given(st.lists(st.integers(0, 3), min_size=9, max_size=9), st.integers(1, 10))
def test_best_fill_level_minimizes_sum_of_squares(open_windows, size):
    counts = np.array([0, *open_windows, 0])

    def placement_cost(level: int) -> tuple[int, int]:
        new_counts = counts.copy()
        new_counts[level] -= 1
        new_counts[level + size] += 1
        return (new_counts[1:-1] ** 2).sum(), -level

    candidate_levels = [
        level for level in range(11 - size) if level == 0 or counts[level]
    ]
    assert find_best_fill_level(counts, size) == min(
        candidate_levels, key=placement_cost
    )


@given(st.lists(st.integers(1, 40), max_size=60), st.integers(0, 16), st.integers(1, 9))
def test_packs_each_token_once_within_window_capacity(lengths, max_gap, max_open):
    windows = pack_lengths(lengths, capacity=16, max_gap=max_gap, max_open=max_open)
    assert all(0 < sum(len(piece.ids) for piece in window) <= 16 for window in windows)
    pieces = [piece for window in windows for piece in window]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    actual = sorted((piece.doc_id, n) for piece in pieces for n in piece.ids)
    assert actual == [
        (doc_id, n) for doc_id, length in enumerate(lengths) for n in range(length)
    ]


def test_heuristic_keeps_padding_low_without_splitting_short_documents():
    lengths = Random(0).choices(range(1, 1_025), k=20_000)
    windows = pack_lengths(lengths, capacity=1_024, max_gap=1_024)
    assert sum(map(len, windows)) == len(lengths)
    assert sum(lengths) / (1_024 * len(windows)) > 0.95
    assert (
        sum(lengths) / (1_024 * len(pack_lengths(lengths, capacity=1_024, max_gap=8)))
        > 0.999
    )


def test_splits_documents_too_long_to_share_a_window():
    assert len(pack_lengths([600] * 512, capacity=1_024, max_gap=0)) == 300


@settings(max_examples=1_000)
@given(
    st.lists(
        st.text(" \n\t\u00a0\u2028\u3000\x1c\x85as'éàí漢1.,😀", max_size=14), max_size=4
    )
)
def test_cached_word_encoder_matches_full_text_tokenization(encode, texts):
    encoder = CachedWordEncoder(lambda words: map(encode, words), max_cache_bytes=300)
    for _ in range(2):
        [ids] = encoder.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == [*map(encode, texts)]


def test_packed_sequences_preserve_all_corpus_tokens(
    spark, encode, odd_corpus, odd_corpus_dir
):
    ids_by_doc = {
        row["doc_id"]: [*encode(row["text"] or ""), 0] for row in odd_corpus.to_pylist()
    }
    pieces = collect_rows(build_packed_sequences(spark, odd_corpus_dir))
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_offsets[piece["doc_id"]],
            len(token_ids),
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
        expected_ids = np.array(
            token_ids[piece["start"] : doc_offsets[piece["doc_id"]]], "<u4"
        )
        assert piece["ids_crc32"] == crc32(expected_ids)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) == 1_024
        and sorted(sequence_lengths.values())[1] >= 1_024 - 8
    )


def test_handles_duplicates_nulls_and_empty_input(spark):
    def pack(rows: list[tuple]) -> list[tuple]:
        pieces_df = pack_documents(
            make_documents_df(spark, rows), get_tokenizer_path(BYTE_TOKENIZER)
        )
        return collect_sorted_tuples(
            pieces_df.coalesce(1), "doc_id", "length", "sequence_id", "offset"
        )

    pieces = pack([(1, "a b"), (1, "a b"), (2, ""), (None, None)])
    assert [piece[:2] for piece in pieces] == [(1, 3), (1, 3), (2, 1), (None, 1)]
    assert len({piece[2:] for piece in pieces}) == 4
    assert pack([]) == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            make_documents_df(spark, []), get_tokenizer_path("word_bpe_49k.json")
        )
