"""Null-safe equi-joins and explicit repartitioning for compute-heavy rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, broadcast, col, explode, expr

from tieout.scratch import materialize

MAX_BROADCAST_ROWS = 200_000


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``rows`` to ``lookup_df`` on ``keys``, keeping one copy of the key columns.

    ``lookup_df`` should have one row, or a small bounded number, per key. No join strategy is
    forced. Null-safe keys give each side its own exchange, a plan shape that lets adaptive query
    execution broadcast a side it measures as small, or otherwise split a skewed partition.
    """
    aliases = {key: f"_fact_{key}" for key in keys}
    join_condition = " and ".join(
        f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
    )
    return rows.join(
        lookup_df.withColumnsRenamed(aliases), expr(join_condition), how
    ).drop(*aliases.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of narrow rows and add a broadcast hint if it is small enough."""
    df = materialize(df)
    return broadcast(df) if is_broadcastable(df) else df


def is_broadcastable(df: DataFrame) -> bool:
    """Check if a materialized table of narrow rows, or a subset, is small enough to broadcast."""
    return df.count() <= MAX_BROADCAST_ROWS


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``rows`` that match a row of ``keys`` on all its columns, with null-safe equality.

    Intended for selecting a day's changes from years of history. If ``keys`` is small, ``rows`` are
    filtered without a shuffle. Months outside the keys' range are pruned from the scan.
    """
    keys = broadcast_if_small(keys.distinct())
    if "tax_period" in keys.columns:
        min_period, max_period = keys.agg(
            F.min("tax_period"), F.max("tax_period")
        ).first()
        rows = rows.where(col("tax_period").between(min_period, max_period))
    return lookup(rows, keys, keys.columns, "left_semi")


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_col: str,
    right_col: str,
    tolerance: int,
) -> DataFrame:
    """Join rows with the same ``keys`` whose integer values differ by at most ``tolerance``.

    Values are bucketed into bands, which makes this an equi-join. If values in ``right`` are unique
    per key, a left row matches at most ``2 * tolerance + 1`` rows, however large its group.
    """
    band_width = 2 * tolerance + 1

    def band_start(value_expr: str) -> str:
        return f"{value_expr} - pmod({value_expr}, {band_width})"

    candidate_bands = f"array({band_start(f'{left_col} - {tolerance}')}, {band_start(f'{left_col} + {tolerance}')})"
    return (
        lookup(
            left.withColumn("_band", explode(array_distinct(expr(candidate_bands)))),
            right.withColumn("_band", expr(band_start(right_col))),
            [*keys, "_band"],
        )
        .where(f"abs({left_col} - {right_col}) <= {tolerance}")
        .drop("_band")
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use the whole cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_across_cluster(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` across the whole cluster, regardless of data size.

    Use this for rows that are small but expensive to process, which Spark would otherwise coalesce.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)
