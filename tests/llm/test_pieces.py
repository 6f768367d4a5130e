"""Tests for the prefix-table SentencePiece encoder against the library and naive BPE merging."""

from hashlib import sha256
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import assert_extra_columns_preserved, make_documents_df
from tests.support.compare import assert_same_rows, collect_rows
from tieout.llm.pieces import (
    SentencePieceModel,
    PrefixTableEncoder,
    decode_pieces,
    encode_pieces,
    load_sentencepiece_model,
)
from tieout.llm.queries import PIECE_MODEL, round_trip_sentencepiece, get_tokenizer_path


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return load_sentencepiece_model(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def encoder(model):
    return PrefixTableEncoder(model)


@settings(max_examples=1_000)
@given(st.text(min_size=1) | st.text("  \n-=aeinrst.é0", min_size=1, max_size=80))
def test_encoding_matches_sentencepiece_library(encoder, library, text):
    assert encoder.encode(" " + text.replace("▁", " ")) == library.encode(text)


@settings(max_examples=500)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-4, 0), max_size=12
    ),
    st.text("ab", max_size=25),
)
def test_prefix_table_matches_naive_bpe_for_any_ranks_and_ties(merges, text):
    def find_merge_candidates() -> list[tuple[int, int]]:
        pairs = enumerate(map("".join, pairwise(symbols)))
        return [(-merges[pair], index) for index, pair in pairs if pair in merges]

    symbols = list(text)
    while candidates := find_merge_candidates():
        _, index = min(candidates)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    vocab = {piece: piece_id for piece_id, piece in enumerate(["a", "b", *merges])}
    encoder = PrefixTableEncoder(SentencePieceModel(vocab, merges, (), 0, (), ""))
    assert encoder.encode(text) == [vocab[symbol] for symbol in symbols]


def test_corpus_round_trip_matches_library(spark, library, odd_corpus, odd_corpus_dir):
    def build_expected_row(row: dict) -> dict:
        ids = library.encode(row["text"] or "")
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(library.decode(ids).encode()).hexdigest(),
        }

    expected = [build_expected_row(row) for row in odd_corpus.to_pylist()]
    assert_same_rows(round_trip_sentencepiece(spark, odd_corpus_dir), expected)


def test_handles_duplicates_nulls_and_empty_input(spark, model):
    def round_trip(texts: list[tuple]) -> list[dict]:
        docs_df = make_documents_df(spark, texts, "ids", "decoded")
        return collect_rows(decode_pieces(encode_pieces(docs_df, model), model))

    rows = round_trip([(None, " a"), (1, "twice"), (1, "twice"), (2, None)])
    assert_extra_columns_preserved(rows)
    assert sorted(row["decoded"] for row in rows) == ["", " a", "twice", "twice"]
    assert round_trip([]) == []


def test_decoding_special_and_invalid_ids_matches_library(spark, model, library):
    word, space, lead, trail = map(
        library.piece_to_id, ["▁the", "<0x20>", "<0xE2>", "<0x82>"]
    )
    valid_cases = [
        [],
        [1, word, word, 2],
        [0, word],
        [space, word],
        [lead, trail, word],
        [trail],
    ]
    invalid_cases = {None: "", (word, None, -1, 10**6): library.decode([word, 0, 0, 0])}
    encoded_df = spark.createDataFrame(
        [(ids,) for ids in [*valid_cases, *invalid_cases]], "ids array<int>"
    )
    decoded = [
        row["decoded"]
        for row in collect_rows(decode_pieces(encoded_df.coalesce(1), model))
    ]
    assert decoded == [*map(library.decode, valid_cases), *invalid_cases.values()]
