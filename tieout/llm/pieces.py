"""SentencePiece encoding and decoding for BPE models, using dynamic programming over prefixes.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is *compatible*:
applying BPE to their concatenation returns the same two pieces. Each prefix of a text therefore has
a unique last piece: the only piece ending there that is compatible with the last piece before it.
A single Aho-Corasick pass fills the table of last pieces, and backtracking recovers the token ids
in linear time. See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).

The sentencepiece library is only used to load the model file, not to encode or decode.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tieout.llm.batches import (
    CachedWordEncoder,
    cache_per_worker,
    to_raw_bytes,
    configure_arrow_batch_size,
)

_SPACE_MARKER = "▁"
_UNKNOWN_TEXT = " ⁇ "
# Map each invalid byte, as escaped by surrogateescape, to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")
_CROSS_WORD_PATTERN = re.compile(r"[^ ][ \n]|\n.|[A-Za-z][.,]")
_NO_MERGE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 2**18
_DECODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class SentencePieceModel:
    """A SentencePiece vocabulary, with space markers replaced by plain spaces.

    Attributes:
        ids: Token id of each normal piece (not a control, unknown or byte piece).
        scores: Merge priority of each normal piece. Higher scores are merged first.
        byte_ids: The 256 byte fallback ids, used for out-of-vocabulary characters.
        unknown_id: Id of the unknown token.
        surfaces: Decoded bytes for each token id.
        prefix: Dummy prefix prepended to non-empty text, either a space or an empty string.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]
    unknown_id: int
    surfaces: tuple[bytes, ...]
    prefix: str


def load_sentencepiece_model(path: str) -> SentencePieceModel:
    """Load and validate a ``.model`` file. Only the calling machine needs access to it.

    Raises:
        ValueError: If the model is not a BPE model with byte fallback, normalises text, lacks a
            piece for one of its characters, or has pieces that span word boundaries.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    ids, byte_ids, surfaces = {}, {}, []
    for piece_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
        if processor.is_control(piece_id):
            surfaces.append(b"")
        elif processor.is_unknown(piece_id):
            surfaces.append(_UNKNOWN_TEXT.encode())
        elif processor.is_byte(piece_id):
            surfaces.append(bytes.fromhex(piece[3:5]))
            byte_ids[surfaces[-1]] = piece_id
        else:
            surfaces.append(piece.encode())
            ids[piece] = piece_id
    scores = {piece: processor.get_score(piece_id) for piece, piece_id in ids.items()}

    probe = "AＡ  \t "
    normalised = processor.normalize(probe).replace(_SPACE_MARKER, " ")
    requirements = {
        "ranked merges": all(score.is_integer() for score in scores.values()),
        "byte fallback": len(byte_ids) == 256,
        "no normalisation": normalised in (probe, f" {probe}"),
        "a piece for each of its characters": set("".join(ids)) <= ids.keys(),
        "pieces within words": not any(map(_CROSS_WORD_PATTERN.search, ids)),
    }
    if unmet := [name for name, is_met in requirements.items() if not is_met]:
        raise ValueError(
            f"{path} is not supported; a model must have {', '.join(unmet)}"
        )
    ids_by_byte = tuple(piece_id for _, piece_id in sorted(byte_ids.items()))
    prefix = normalised.removesuffix(probe)
    return SentencePieceModel(
        ids, scores, ids_by_byte, processor.unk_id(), tuple(surfaces), prefix
    )


class PrefixTableEncoder:
    """BPE encoder for text that already has the dummy prefix and uses spaces, not space markers."""

    def __init__(self, model: SentencePieceModel) -> None:
        self._model = model
        self._automaton = ahocorasick.Automaton()
        for piece in model.ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._history = lru_cache(maxsize=None)(self._merge_history)
        self._compatible = lru_cache(maxsize=_PAIR_CACHE_SIZE)(self._are_compatible)

    def encode(self, text: str) -> list[int]:
        """Return the same ids as repeatedly merging the top-scoring pair, leftmost on ties."""
        # last_piece[n] is the last piece of text[:n], or empty after an out-of-vocabulary character.
        last_piece = [""] * (len(text) + 1)
        are_compatible = self._compatible
        for index, piece in self._automaton.iter(text):
            end = index + 1
            if not last_piece[end] and are_compatible(
                last_piece[end - len(piece)], piece
            ):
                last_piece[end] = piece

        reversed_ids, end = [], len(text)
        while end:
            if piece := last_piece[end]:
                reversed_ids.append(self._model.ids[piece])
                end -= len(piece)
            else:
                end -= 1
                reversed_ids.extend(
                    self._model.byte_ids[byte] for byte in text[end].encode()[::-1]
                )
        return reversed_ids[::-1]

    def _are_compatible(self, left: str, right: str) -> bool:
        """Replay both pieces' merges and check that no merge across their boundary takes priority."""
        right_steps = self._history(right)
        if not left or not right_steps:
            return bool(right_steps)
        left_steps = self._history(left)
        scores = self._model.scores
        left_index = right_index = 0
        while True:
            _, left_symbol, left_score = left_steps[left_index]
            right_symbol, _, right_score = right_steps[right_index]
            boundary_score = scores.get(left_symbol + right_symbol, _NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                left_index += 1
            else:
                right_index += 1

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step in building a piece.

        Returns an empty list if the piece cannot be reached by merging its own characters.
        """
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            pair_scores = [
                self._model.scores.get(a + b, _NO_MERGE_SCORE)
                for a, b in pairwise(symbols)
            ]
            if (best_score := max(pair_scores)) == _NO_MERGE_SCORE:
                return []
            steps.append((symbols[0], symbols[-1], best_score))
            index = pair_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*steps, (piece, piece, _NO_MERGE_SCORE)]


def encode_pieces(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text, without BOS or EOS tokens.

    Null or empty text produces no ids. Rows are encoded independently, including duplicates, and no
    shuffle is required.
    """
    encode_batches = _make_batch_encoder(docs.sparkSession, model)
    return docs.withColumn("ids", arrow_udf(encode_batches, "array<int>")("text"))


def decode_pieces(encoded_df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Add a ``decoded`` column with the text for ``ids``, which is empty for a null or empty array.

    BOS and EOS tokens are skipped, null or out-of-range ids decode as the unknown token, and each
    invalid UTF-8 byte is replaced with U+FFFD.
    """
    configure_arrow_batch_size(encoded_df.sparkSession)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        surfaces = pa.array(model.surfaces, pa.large_binary())
        for rows in _split_batches(batches):
            yield pa.array(_decode_rows(rows, surfaces, model), pa.string())

    return encoded_df.withColumn("decoded", decode("ids"))


def encode_and_decode(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Apply :func:`encode_pieces` then :func:`decode_pieces` in one Python worker instead of two."""
    encode_batches = _make_batch_encoder(docs.sparkSession, model)

    @arrow_udf("ids array<int>, decoded string")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        surfaces = pa.array(model.surfaces, pa.large_binary())
        for rows in _split_batches(encode_batches(batches)):
            decoded = pa.array(_decode_rows(rows, surfaces, model), pa.string())
            yield pa.StructArray.from_arrays([rows, decoded], ["ids", "decoded"])

    result = col("ids")
    round_trip_df = docs.withColumn("ids", round_trip("text"))
    return round_trip_df.withColumns({"ids": result.ids, "decoded": result.decoded})


def _make_batch_encoder(
    spark: SparkSession, model: SentencePieceModel
) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def build_encoder() -> CachedWordEncoder:
        encoder = PrefixTableEncoder(model)
        return CachedWordEncoder(lambda words: map(encoder.encode, words))

    configure_arrow_batch_size(spark)
    get_encoder = cache_per_worker(spark, build_encoder)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from get_encoder().encode(_add_prefix(texts, model.prefix))

    return encode_batches


def _split_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for start in range(0, len(batch), _DECODE_BATCH_SIZE):
            yield batch.slice(start, _DECODE_BATCH_SIZE)


def _add_prefix(texts: pa.Array, prefix: str) -> pa.Array:
    texts = pc.replace_substring(texts, _SPACE_MARKER, " ")
    return pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, prefix)
    )


def _decode_rows(
    rows: pa.ListArray, surfaces: pa.Array, model: SentencePieceModel
) -> Iterator[str]:
    ids = rows.flatten().fill_null(model.unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, model.unknown_id)
    data, offsets = to_raw_bytes(surfaces.take(ids))
    row_offsets = offsets[np.cumsum([0, *rows.value_lengths().fill_null(0).to_numpy()])]
    for start, end in pairwise(row_offsets):
        row_bytes = data[start:end].tobytes()
        try:
            text = row_bytes.decode()
        except UnicodeDecodeError:
            text = row_bytes.decode(errors="surrogateescape").translate(
                _INVALID_BYTE_REPLACEMENTS
            )
        # A leading space only counts as the dummy prefix if it comes from a normal piece.
        first_id = (
            ids[np.searchsorted(offsets, start, "right") - 1]
            if text
            else model.unknown_id
        )
        is_normal_piece = first_id not in (model.unknown_id, model.byte_ids[ord(" ")])
        yield text.removeprefix(model.prefix) if is_normal_piece else text
