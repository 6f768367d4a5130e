"""Pack documents into training sequences with sum-of-squares bin packing.

A histogram tracks the number of open sequences at each fill level. Each document is assigned to
the level that minimises the sum of the squared counts, which keeps gaps of every size available for
later documents. See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).

The algorithm is online, so each partition is tokenised and packed as it is read, without a shuffle.
"""

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer

from tieout.llm.batches import (
    CACHE_BYTES,
    CachedWordEncoder,
    cache_per_worker,
    configure_arrow_batch_size,
)

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SEQUENCES_PER_PARTITION = 2**32
_SEQUENCES_PER_BATCH = 1_000
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at position ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split this piece into its first ``length`` tokens and the remainder."""
        head = Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length])
        return head, Piece(
            self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]
        )


PackedSequence = list[Piece]


class SumOfSquaresPacker:
    """Packs a stream of documents into sequences (context windows) of ``capacity`` tokens.

    A document longer than ``capacity`` fills whole sequences first, and its remainder is placed as
    one piece. Open sequences are flushed at the end of the input and whenever there are more than
    ``max_open``. During a flush, the emptiest sequences are split up to fill any gaps larger than
    ``max_gap`` in the others.
    """

    def __init__(self, capacity: int, max_gap: int, max_open: int = 8_192) -> None:
        self._capacity = capacity
        self._max_gap = max_gap
        self._max_open = max_open
        self._counts = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[PackedSequence]] = [[] for _ in range(capacity)]
        self._open = 0

    def pack(self, documents: Iterable[Piece]) -> Iterator[PackedSequence]:
        """Pack the documents, yielding each sequence once it is full or flushed."""
        for piece in documents:
            while len(piece.ids) > self._capacity:
                full_piece, piece = piece.cut(self._capacity)
                yield [full_piece]
            level = find_best_fill_level(self._counts, len(piece.ids))
            sequence = self._take(level) if level else []
            # Copy the ids so that an open sequence does not keep a whole batch in memory.
            sequence.append(piece._replace(ids=piece.ids.copy()))
            if level + len(piece.ids) == self._capacity:
                yield sequence
            else:
                self._put(sequence, level + len(piece.ids))
            if self._open > self._max_open:
                yield from self._close_all()
        yield from self._close_all()

    def _take(self, level: int) -> PackedSequence:
        self._counts[level] -= 1
        self._open -= 1
        return self._windows[level].pop()

    def _put(self, sequence: PackedSequence, level: int) -> None:
        self._counts[level] += 1
        self._open += 1
        self._windows[level].append(sequence)

    def _close_all(self) -> Iterator[PackedSequence]:
        levels = np.repeat(np.arange(self._capacity + 1), self._counts)
        sequences_by_fill = [self._take(level) for level in levels]
        while sequences_by_fill:
            sequence = sequences_by_fill.pop()
            gap = self._capacity - sum(len(piece.ids) for piece in sequence)
            while gap > self._max_gap and sequences_by_fill:
                fragment, remainder = sequences_by_fill[0].pop().cut(gap)
                sequence.append(fragment)
                gap -= len(fragment.ids)
                if len(remainder.ids):
                    sequences_by_fill[0].append(remainder)
                elif not sequences_by_fill[0]:
                    del sequences_by_fill[0]
            yield sequence


def find_best_fill_level(counts: np.ndarray, size: int) -> int:
    """Return the fill level where adding ``size`` tokens minimises the sum of squared ``counts``.

    Level 0 opens a new sequence. Both level 0 and the last level (full sequences) are excluded from
    the sum. Ties are broken in favour of the fullest sequence.
    """
    source_counts = counts[: len(counts) - size]
    target_counts = counts[size:]
    source_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
    target_delta = 2 * target_counts + 1
    source_delta[0] = target_delta[-1] = 0
    return len(source_counts) - 1 - int((source_delta + target_delta)[::-1].argmin())


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    end_id: int = 0,
    max_gap: int = 8,
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Tokenise and pack documents into sequences, returning one row per document piece.

    The output columns are ``doc_id``, the piece's ``start`` in the document and its ``length``, the
    document's total ``doc_tokens``, the ``sequence_id`` and the ``offset`` within that sequence,
    and the token ``ids`` as little-endian uint32 values. All other input columns are dropped.
    Sequence ids are unique but not consecutive.

    Every input row is treated as a document, including duplicates and rows with a null id. Each is
    terminated with ``end_id``, so null or empty text produces only that token. Partitions are
    packed in ``doc_id`` order, so task retries produce the same sequences. Empty input returns an
    empty DataFrame.

    Args:
        tokenizer_path: Path to a byte-level BPE file in the ``tokenizers`` library's format. Only
            the driver needs access to it.
        max_gap: Maximum padding allowed in a sequence before it is filled with a document fragment.
            If set to ``sequence_length``, only documents longer than a sequence are split.
        cache_bytes: Size of each worker's cache of tokenised words. A smaller cache saves memory
            at the cost of speed.
    """
    configure_arrow_batch_size(docs.sparkSession)
    tokenizer_json = _read_byte_level_tokenizer(tokenizer_path)
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: _build_word_encoder(tokenizer_json, cache_bytes)
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, base_sequence_id = get_encoder(), 0

        def encode_documents() -> Iterator[Piece]:
            nonlocal base_sequence_id
            for batch in batches:
                base_sequence_id = (
                    batch["partition"][0].as_py() * _SEQUENCES_PER_PARTITION
                )
                encoded = chain.from_iterable(encoder.encode(batch["text"]))
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(), encoded, strict=True
                ):
                    ids_with_eos = np.append(ids.values.to_numpy(), end_id).astype(
                        "<u4"
                    )
                    yield Piece(doc_id, len(ids_with_eos), 0, ids_with_eos)

        sequences = SumOfSquaresPacker(sequence_length, max_gap).pack(
            encode_documents()
        )
        for indexed_sequences in batched(enumerate(sequences), _SEQUENCES_PER_BATCH):
            yield _build_piece_batch(indexed_sequences, base_sequence_id)

    texts_df = docs.select(col("doc_id").cast("long"), "text")
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text")
    schema = "".join(f"`{name}` long, " for name in _NUMERIC_COLUMNS) + "ids binary"
    return sorted_df.withColumn("partition", spark_partition_id()).mapInArrow(
        pack_partition, schema
    )


def _read_byte_level_tokenizer(path: str) -> str:
    """Return the tokenizer's JSON after validating that it can encode words independently."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    modifies_text = pre_tokenizer.get("add_prefix_space") or config.get("normalizer")
    added_token_matches = (
        re.fullmatch(r"<[^\s.,]+>", token["content"])
        for token in config["added_tokens"]
    )
    if modifies_text or not splits_words or not all(added_token_matches):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return tokenizer_json


def _build_word_encoder(tokenizer_json: str, cache_bytes: int) -> CachedWordEncoder:
    # Each task has one core, but by default the library starts a thread per core on the machine.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    apply_bpe = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        if not word.removeprefix(" ").isalpha():
            return tokenizer.encode(word, add_special_tokens=False).ids
        # The pre-tokenizer does not split alphabetic words, so apply the BPE merges directly.
        byte_level_word = word.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
        return [token.id for token in apply_bpe(byte_level_word)]

    return CachedWordEncoder(lambda words: map(encode_word, words), cache_bytes)


def _build_piece_batch(
    indexed_sequences: Iterable[tuple[int, PackedSequence]], base_sequence_id: int
) -> pa.RecordBatch:
    numeric_rows, serialized_ids = [], []
    for index, sequence in indexed_sequences:
        offset = 0
        for doc_id, doc_tokens, start, ids in sequence:
            numeric_rows.append(
                (doc_id, start, len(ids), doc_tokens, base_sequence_id + index, offset)
            )
            serialized_ids.append(ids.tobytes())
            offset += len(ids)
    columns = [pa.array(column, pa.int64()) for column in zip(*numeric_rows)]
    return pa.record_batch(
        [*columns, pa.array(serialized_ids, pa.binary())], [*_NUMERIC_COLUMNS, "ids"]
    )
