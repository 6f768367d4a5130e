"""Quality heuristics: per-document text statistics and boilerplate removal by per-host line frequency.

Only built-in Spark expressions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tieout.llm.corpus import join_lookup, let, text_or_empty
from tieout.llm.lines import (
    DOCUMENT_KEY_COLUMNS,
    split_lines,
    normalize_line,
    explode_lines,
    removed_lines,
    remove_lines,
)
from tieout.scratch import materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NGRAM_SIZE = 3


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and flagging documents as ``depleted``.

    A line is boilerplate if it exceeds both maximums. A document that had lines removed is flagged
    if it falls below either minimum.

    Attributes:
        max_documents: Maximum number of a host's documents that may contain a line.
        max_share: Maximum fraction of a host's documents that may contain a line.
        min_chars_left: Minimum number of characters that must remain after removal.
        min_share_left: Minimum fraction of the original characters that must remain after removal.
    """

    max_documents: int = 4
    max_share: float = 0.002
    min_chars_left: int = 100
    min_share_left: float = 0.4


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns without a shuffle. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace. ``word_chars`` counts the code points in words,
    ``n_symbols`` the characters in ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` the words covered by a trigram that occurs more than
    once in the text.
    """
    text = text_or_empty()
    non_blank_lines = F.filter(
        split_lines(text), lambda line: line.rlike(_WORD_PATTERN)
    )

    def compute_stats(words: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            when(size(words) > _NGRAM_SIZE, _count_repeated_words(words)).otherwise(0),
        )
        return struct(
            *(value.cast("long").alias(name) for name, value in zip(STATISTICS, values))
        )

    stats_df = docs.withColumn(
        "n_words", let(regexp_extract_all(text, lit(_WORD_PATTERN), 0), compute_stats)
    )
    return stats_df.withColumns({name: col("n_words")[name] for name in STATISTICS})


def drop_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Remove lines that occur in too many of a host's documents, and flag ``depleted`` documents.

    Lines are compared by a hash of their normalised text, with all numbers treated as equal. Lines
    without a letter or digit are never removed. ``removed_lines`` lists the removed lines by
    zero-based line number, and ``chars_left`` is the new text length. A document with no lines
    removed is never flagged.

    Null values in ``host_col`` form their own group, and null text stays null. Rows with the same
    id and text count as one document, and each row receives the result. Empty input returns an
    empty DataFrame. Only hashes are counted, with map-side partial aggregation, so very large hosts
    and very common lines do not cause skew.
    """
    normalized_line = regexp_replace(normalize_line(col("line")), "[0-9]+", "0")
    lines_df = explode_lines(docs, xxhash64(host_col).alias("host"))
    lines_df = materialize(
        lines_df.where(col("line").rlike(r"[\p{L}\p{N}]")).select(
            *DOCUMENT_KEY_COLUMNS,
            "host",
            "line_no",
            xxhash64(normalized_line).alias("line_hash"),
            length("line").alias("chars"),
        )
    )

    host_counts_df = (
        lines_df.select("host", *DOCUMENT_KEY_COLUMNS)
        .distinct()
        .groupBy("host")
        .count()
    )
    frequent_lines_df = (
        lines_df.select("host", "line_hash", *DOCUMENT_KEY_COLUMNS)
        .distinct()
        .groupBy("host", "line_hash")
        .agg(count("*").alias("documents"))
        .where(col("documents") > limits.max_documents)
    )
    boilerplate_df = (
        join_lookup(
            materialize(frequent_lines_df), host_counts_df, ["host"], "line_hash"
        )
        .where(col("documents") > limits.max_share * col("count"))
        .select("host", "line_hash")
    )
    removals_df = (
        join_lookup(
            lines_df, boilerplate_df, ["host", "line_hash"], "doc_id", "left_semi"
        )
        .distinct()
        .groupBy(*DOCUMENT_KEY_COLUMNS, "host")
        .agg(removed_lines(), F.sum(col("chars") + 1).alias("chars_removed"))
    )

    with_length_df = docs.withColumn("chars_left", length(text_or_empty()).cast("long"))
    original_chars = col("chars_left")
    removed_chars = least(coalesce("chars_removed", lit(0)), original_chars)
    min_chars = greatest(
        lit(limits.min_chars_left), limits.min_share_left * original_chars
    )
    return remove_lines(
        with_length_df, removals_df, host=xxhash64(host_col)
    ).withColumns(
        {
            "chars_removed": removed_chars,
            "chars_left": original_chars - removed_chars,
            "depleted": (removed_chars > 0)
            & (original_chars - removed_chars < min_chars),
        }
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes duplicate n-grams adjacent. A fast first pass sorts longs that pack each n-gram's
    32-bit hash and start index. A second pass sorts the few remaining candidates by their text to
    rule out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + i] for i in range(_NGRAM_SIZE)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1)
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def get_word_positions(ngram: Column) -> Column:
        return sequence(ngram.start, ngram.start + _NGRAM_SIZE - 1)

    packed_hashes = transform(
        sequence(lit(0), size(words) - _NGRAM_SIZE), pack_hash_and_start
    )
    candidates = _filter_duplicates_by_key(
        packed_hashes, lambda packed: shiftright(packed, 32)
    )
    repeated_ngrams = _filter_duplicates_by_key(
        transform(candidates, unpack_ngram), lambda ngram: ngram.words
    )
    return size(array_distinct(flatten(transform(repeated_ngrams, get_word_positions))))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Items must sort primarily by that key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_duplicates)
