"""Helpers for processing Arrow batches of text inside tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 2 * 2**20
CACHE_BYTES = 32 * 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_WARMUP_SLICE_BYTES = 2**14
_EMPTY_BINARY_ARRAY = pa.array([], pa.large_binary())
_SPACE = ord(" ")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless a size is already configured.

    With Spark's default, the JVM and Python copies of one batch take hundreds of megabytes.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``max_bytes`` each, keeping texts whole and replacing nulls with ''."""
    texts = pc.fill_null(texts, "")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    total_bytes = end_offsets.max(initial=0) + 1
    split_indices = (
        np.flatnonzero(
            np.diff(end_offsets * round(total_bytes / max_bytes) // total_bytes)
        )
        + 1
    )
    for start, end in zip([0, *split_indices], [*split_indices, len(texts)]):
        yield texts[start:end]


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets, ending with the total length."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_raw_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the zero-copy inverse of :func:`to_raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for tasks that calls ``factory`` once per Python worker and job."""
    # A worker keeps a broadcast value cached for as long as its tasks keep using it.
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


class CachedWordEncoder:
    """Tokenizes texts, caching token IDs so that each distinct word is encoded once.

    A word starts at a space or newline that is not preceded by a space and is followed by
    non-whitespace. A word also starts after such a newline, and at a period or comma that follows
    an ASCII letter. The tokenizer must never merge or use context across these boundaries.

    Args:
        encode_words: returns the token IDs for each word in a list.
        max_cache_bytes: memory limit for the word cache. When it is exceeded, the most recently
            added half, which holds the rarer words, is evicted.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        max_cache_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._max_cache_bytes = max_cache_bytes
        self._words = self._ids = _EMPTY_BINARY_ARRAY

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token IDs of each text, one array per slice. Null texts give empty lists."""
        # Every slice re-hashes all cached words, so the slice size scales with the cache size.
        slice_bytes = max(SLICE_BYTES, self._max_cache_bytes // 4)
        yield from map(self._encode_slice, iter_slices(texts, slice_bytes))
        pa.default_memory_pool().release_unused()

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._max_cache_bytes:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        data, text_offsets = to_raw_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        num_cached = len(self._words)
        # Dictionary indices are assigned in order of first appearance, so cached words keep theirs.
        words = pa.chunked_array([self._words, from_raw_bytes(data, word_offsets)])
        words = words.combine_chunks().dictionary_encode()
        new_ids = map(
            self._packed_ids,
            iter_slices(words.dictionary[num_cached:], _WARMUP_SLICE_BYTES),
        )
        self._words, self._ids = words.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )

        id_bytes, id_offsets = to_raw_bytes(self._ids.take(words.indices[num_cached:]))
        offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), id_bytes.view(np.int32)
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        word_strings = (
            words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        ids = pa.array(
            list(self._encode_words(word_strings)), pa.large_list(pa.int32())
        )
        return from_raw_bytes(ids.values.to_numpy(), 4 * ids.offsets.to_numpy())


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    prev_byte = data[:-2]
    curr_byte = data[1:-1]
    next_byte = data[2:]
    # In UTF-8, every non-ASCII whitespace character starts with byte C2, E1, E2 or E3.
    precedes_word = (
        (next_byte > _SPACE)
        & (next_byte != 0xC2)
        & ((next_byte < 0xE1) | (next_byte > 0xE3))
    )
    is_separator = (
        ((curr_byte == _SPACE) | (curr_byte == ord("\n")))
        & (prev_byte != _SPACE)
        & precedes_word
    )
    follows_letter = (prev_byte | 0x20) - ord("a") < 26
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-2] = is_separator | (
        follows_letter & ((curr_byte == ord(".")) | (curr_byte == ord(",")))
    )
    is_word_start[2:-1] |= is_separator & (curr_byte != _SPACE)
    # Ignore a boundary at a text's last byte, because its lookahead byte belongs to the next text.
    is_word_start[text_offsets - 1] = False
    is_word_start[text_offsets] = True
    return np.flatnonzero(is_word_start)
