"""Helpers for splitting documents into lines and removing selected lines."""

from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tieout.llm.corpus import let, enrich_with_lookup

# Identifies a line's document. The text hash distinguishes rows with duplicate or null ids.
DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")

_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
# Explicitly listed characters use a lookup table, which is faster than a Unicode category check.
_PHRASE_PATTERN = f"{_WORD_CHARACTER}[[ {ascii_lowercase}]{_WORD_CHARACTER}]*(?<! )"


def document_key_exprs() -> dict[str, Column]:
    """Return the expressions that derive ``DOCUMENT_KEY_COLUMNS`` from a document row."""
    return {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}


def split_lines(text: Column | str) -> Column:
    """Split a text on line feeds, keeping empty lines."""
    return split(text, "\n")


def explode_lines(docs: DataFrame, *columns: Column) -> DataFrame:
    """Return one row per ``line``, with its document key, 0-based ``line_no`` and ``columns``."""
    texts = docs.select("doc_id", "text", *columns)
    # Wrap the hash in its own generator so it is computed once per document, not once per line.
    hashed = texts.select("*", explode(array(xxhash64("text"))).alias("text_hash"))
    return hashed.select(
        "*", posexplode(split_lines("text")).alias("line_no", "line")
    ).drop("text")


def normalize_line(line: Column) -> Column:
    """Lower-case a line and join its words (runs of letters, marks and digits) with single spaces.

    Each regex match costs as much as scanning dozens of characters, so the pattern matches whole
    phrases rather than individual words.
    """
    collapsed = when(line.contains("  "), regexp_replace(line, " +", " ")).otherwise(
        line
    )
    return array_join(
        regexp_extract_all(lower(collapsed), lit(_PHRASE_PATTERN), 0), " "
    )


def remove_lines(
    docs: DataFrame, removals: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Join ``removals`` to the documents and remove the lines numbered in ``removed_lines``.

    Documents with no match keep their text, even if null, and get an empty ``removed_lines``.
    """

    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    joined = enrich_with_lookup(docs, removals, **document_key_exprs(), **extra_keys)
    is_unmatched = col("removed_lines").isNull()
    return joined.withColumns(
        {
            "text": when(is_unmatched, col("text")).otherwise(
                let(split_lines("text"), join_remaining_lines)
            ),
            "removed_lines": coalesce("removed_lines", array()),
        }
    )


def removed_lines() -> Column:
    """Aggregate a document's distinct ``line_no`` values, sorted, for :func:`remove_lines`."""
    return sort_array(collect_set("line_no")).alias("removed_lines")
