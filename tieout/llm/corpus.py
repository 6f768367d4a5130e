"""Shared column expressions, joins and sampling helpers for the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tieout.operators import joins
from tieout.operators.groups import salted_lookup
from tieout.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 2**20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on ``keys``, tolerating key skew in ``rows``.

    The lookup table is materialized eagerly and measured. If it is within the row and byte limits,
    it is broadcast to avoid a shuffle. Otherwise both sides are shuffled, and hot keys are salted
    by ``row_id``.
    """
    lookup_df = materialize(lookup_df)
    row_count, size_bytes = lookup_df.agg(
        count("*"), F.sum(_estimate_size_bytes(struct("*"), lookup_df.schema))
    ).first()
    if (
        row_count <= joins.MAX_BROADCAST_ROWS
        and (size_bytes or 0) <= MAX_BROADCAST_BYTES
    ):
        return joins.lookup(rows, broadcast(lookup_df), keys, how)
    return salted_lookup(rows, lookup_df, keys, row_id, how)


def enrich_with_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    how: str = "left",
    row_id: str = "doc_id",
    **keys: Column,
) -> DataFrame:
    """Apply :func:`join_lookup` to a user-supplied DataFrame with arbitrary column names.

    ``keys`` maps each join key of ``lookup_df`` to the expression that derives it from ``df``. The
    non-key columns of ``lookup_df`` are appended to the result.
    """
    value_columns = [name for name in lookup_df.columns if name not in keys]
    alias_to_name = {
        f"_own_{i}": name for i, name in enumerate(df.drop(*value_columns).columns)
    }
    aliased_df = df.select(
        *(
            col(f"`{name.replace('`', '``')}`").alias(alias)
            for alias, name in alias_to_name.items()
        ),
        *(key_expr.alias(key) for key, key_expr in keys.items()),
        col(row_id).alias("_row_id"),
    )
    joined_df = join_lookup(aliased_df, lookup_df, list(keys), "_row_id", how)
    return joined_df.select(
        *(col(alias).alias(name) for alias, name in alias_to_name.items()),
        *value_columns,
    )


def stratified_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows (``draw``, ``text``, ``label``), roughly balanced by label.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null in either are ignored.
    Sampling is based on a hash of the id, so it does not depend on partitioning, and any prefix
    ordered by ``draw`` is also a balanced sample. Only the sampled texts are shuffled.
    """
    labels = labels.select("doc_id", "label").dropna()
    labels_with_counts = join_lookup(
        labels, labels.groupBy("label").count(), ["label"], "doc_id"
    )
    # Approximate each row's rank within its label to avoid a per-label sort.
    approx_rank = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53 * col("count")
    sort_key = struct(approx_rank.alias("rank"), "doc_id", "label")
    sampled_labels = (
        labels_with_counts.select("doc_id", "label", sort_key.alias("draw"))
        .where(col("draw.rank") <= 2 * max_rows)
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return materialize(
        examples.groupBy("draw", "label").agg(F.max("text").alias("text"))
    )


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size in bytes of a value of data type ``kind``."""
    base_size = lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            base_size,
        )
    if isinstance(kind, ArrayType):
        total = aggregate(
            value,
            base_size,
            lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
        )
        return coalesce(total, base_size)
    if isinstance(kind, StringType | BinaryType):
        return coalesce(base_size + octet_length(value), base_size)
    return base_size
