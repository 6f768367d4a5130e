"""Exact deduplication using a 128-bit content hash, verified by comparing the full text.

The first pass shuffles only hashes. Texts are compared only where a hash repeats, and duplicates
are aggregated map-side, so a text with a billion duplicates shuffles one row per task.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    md5,
    min_by,
    struct,
    to_json,
    unhex,
    when,
)

from tieout.llm.corpus import text_or_empty, enrich_with_lookup
from tieout.scratch import materialize

ContentHash = Callable[[Column], Column]

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def hash_128(text: Column) -> Column:
    """Return the 16-byte MD5 digest of ``text``. Collisions can be crafted deliberately."""
    return unhex(md5(text))


def mark_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    content_hash: ContentHash = hash_128,
) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` for each group of identical texts, and a ``kept`` flag.

    Null text is treated as empty. Fully duplicated rows each count towards the group size and get
    the same values. A null id is kept only if its group has no non-null id. Empty input returns an
    empty result.
    """
    text = text_or_empty()
    digest = content_hash(text)
    texts = docs.select("doc_id", text.alias("text"))
    groups = materialize(
        enrich_with_lookup(
            texts, _find_duplicate_digests(texts, digest), "left_semi", digest=digest
        )
        .groupBy(digest.alias("digest"), "text")
        .agg(
            _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"),
            count("*").alias("group_size"),
        )
    )
    collisions = _find_duplicate_digests(groups, col("digest"))
    if collisions.isEmpty():
        marked_docs = enrich_with_lookup(docs, groups.drop("text"), digest=digest)
    else:
        marked_docs = _mark_with_collision_fallback(docs, groups, collisions, digest)

    is_unique = col("group_size").isNull()
    keep_id = when(is_unique, col("doc_id")).otherwise(col("keep_id"))
    return marked_docs.withColumns(
        {
            "keep_id": keep_id,
            "group_size": coalesce("group_size", lit(1)),
            "kept": keep_id.eqNullSafe(col("doc_id")),
        }
    )


def drop_exact_duplicates(
    docs: DataFrame, content_hash: ContentHash = hash_128
) -> DataFrame:
    """Deduplicate by text, keeping the full row with the smallest ``doc_id`` (nulls last).

    Null text is treated as empty. If several rows also share the id, only one is kept.
    """
    text = text_or_empty()
    digest = content_hash(text)
    duplicate_digests = materialize(_find_duplicate_digests(docs, digest))
    row = struct("*")
    sort_key = struct(col("doc_id").isNull(), "doc_id", to_json(row.dropFields("text")))
    deduplicated = (
        enrich_with_lookup(docs, duplicate_digests, "left_semi", digest=digest)
        .select(
            digest.alias("digest"),
            text.alias("text"),
            row.alias("row"),
            sort_key.alias("order"),
        )
        .groupBy("digest", "text")
        .agg(min_by("row", "order").alias("row"))
    )
    return enrich_with_lookup(
        docs, duplicate_digests, "left_anti", digest=digest
    ).union(deduplicated.select("row.*"))


def _find_duplicate_digests(df: DataFrame, digest: Column) -> DataFrame:
    return (
        df.groupBy(digest.alias("digest")).count().where("count > 1").select("digest")
    )


def _mark_with_collision_fallback(
    docs: DataFrame, groups: DataFrame, collisions: DataFrame, digest: Column
) -> DataFrame:
    """Join documents to their groups on the digest, or on the full text where digests collide."""
    non_colliding_docs = enrich_with_lookup(
        docs, collisions, "left_anti", digest=digest
    )
    colliding_docs = enrich_with_lookup(docs, collisions, "left_semi", digest=digest)
    colliding_groups = groups.join(collisions, "digest").drop("digest")
    return enrich_with_lookup(
        non_colliding_docs, groups.drop("text"), digest=digest
    ).union(enrich_with_lookup(colliding_docs, colliding_groups, text=text_or_empty()))
