"""Per-group aggregates, row numbers and joins that tolerate skew, e.g. a third of rows on one key.

A window is the cheapest way to add a group's aggregate to each of its rows, but it sends the whole
group to one task. Groups are therefore split into two kinds. Ordinary groups are shuffled once and
reuse that shuffle for all their windows. Hot groups are never moved to a single task: their totals
are pre-aggregated and joined back, and they are numbered by range partition. Both paths give the
same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    grouping_id,
    monotonically_increasing_id,
    spark_partition_id,
)

from tieout.operators.joins import (
    broadcast_if_small,
    lookup,
    repartition_across_cluster,
)
from tieout.scratch import materialize

HOT_GROUP_SETTING = "spark.tieout.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000

# Group sizes are estimated from a sample in which a group at the threshold has about this many
# rows. A group twice that size is then ten standard deviations from being classified as ordinary.
_SAMPLE_ROWS_AT_THRESHOLD = 200
# A hot group gets this many salt values per task's worth of rows, to balance the load.
_SALTS_PER_TASK = 4
# Up to this many hot keys are inlined in the query plan; more are written to a table.
_MAX_LISTED_KEYS = 1_000
# Approximate maximum number of ordinary-group rows that one task sorts and aggregates.
_ROWS_PER_TASK = 200_000

Transform = Callable[[DataFrame], DataFrame]


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task should hold."""
    return int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys of groups above :func:`get_hot_group_threshold`, or None if there are none.

    Each key comes with ``_shares``, the number of salt values needed for its size.

    This scans the key columns eagerly, so materialize ``df`` first if it is expensive to compute.
    Sampling only decides how each group is processed; no rows are dropped either way.
    """
    return _estimate_sizes(df, keys)[1]


def _estimate_sizes(
    df: DataFrame, keys: Sequence[str]
) -> tuple[float, DataFrame | None]:
    """Estimate the row count (0 if too small for a hot group) and the hot keys from one sample."""
    spark = df.sparkSession
    threshold = get_hot_group_threshold(spark)
    fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold)
    sample_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupingSets([keys, []], *keys)
        .agg(count("*").alias("count"), (grouping_id() > 0).alias("_is_total"))
        .where(f"count > {threshold * fraction}")
        .withColumn(
            "_shares",
            expr(f"int(ceil({_SALTS_PER_TASK} * count / {threshold * fraction}))"),
        )
    )
    collected = (
        sample_counts.orderBy(desc("_is_total")).limit(_MAX_LISTED_KEYS + 2).toArrow()
    )
    estimated_rows = sum(collected["count"][:1].to_pylist()) / fraction
    hot_keys = sample_counts.where("not _is_total").select(*keys, "_shares")
    inline_keys = collected[1:].select(hot_keys.columns)
    if len(inline_keys) > _MAX_LISTED_KEYS:
        return estimated_rows, broadcast_if_small(hot_keys)
    return estimated_rows, (
        broadcast(spark.createDataFrame(inline_keys, hot_keys.schema))
        if len(inline_keys)
        else None
    )


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], sized_like: DataFrame | None = None
) -> SkewSplitGroups:
    """Split ``df`` into ordinary and hot groups, as classified by :func:`find_hot_keys`.

    ``sized_like`` is a table with similar group sizes that is cheaper to scan. Without ``keys`` the
    whole table is one hot group. A larger table gets more tasks rather than larger ones.
    """
    if not keys:
        return SkewSplitGroups((), df.where("false"), df)
    estimated_rows, hot_keys = _estimate_sizes(
        df if sized_like is None else sized_like, keys
    )
    if hot_keys is None:
        return SkewSplitGroups(
            tuple(keys), _repartition_by_size(df, keys, estimated_rows), None
        )
    ordinary_df = _repartition_by_size(
        lookup(df, hot_keys, keys, "left_anti"), keys, estimated_rows
    )
    return SkewSplitGroups(
        tuple(keys), ordinary_df, lookup(df, hot_keys, keys, "left_semi")
    )


def _repartition_by_size(
    df: DataFrame, keys: Sequence[str], estimated_rows: float
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to keep each small, given ``estimated_rows``.

    By default Spark creates at most the configured number of shuffle partitions and coalesces them
    by compressed size, which is a small fraction of the memory that windows and aggregations use.
    """
    spark = df.sparkSession
    num_partitions = ceil(estimated_rows / _ROWS_PER_TASK)
    cores = spark.sparkContext.defaultParallelism
    if num_partitions <= min(
        cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
    ):
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)


@dataclass(frozen=True)
class SkewSplitGroups:
    """A DataFrame split into the rows of its ordinary groups and those of its hot groups, if any.

    The ``keys`` passed to any method must include the keys that the DataFrame was split by.
    """

    keys: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None

    def transform(self, func: Transform) -> SkewSplitGroups:
        """Apply a transformation that is safe for groups of any size."""
        return self._route(func, func)

    def where(self, condition: Column | str) -> SkewSplitGroups:
        """Filter rows by a condition."""
        return self.transform(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> SkewSplitGroups:
        """Add or replace columns."""
        return self.transform(lambda df: df.withColumns(columns))

    def with_hot_written(self) -> SkewSplitGroups:
        """Materialize the hot groups so that multiple passes over them share one source scan."""
        return self._route(lambda df: df, materialize)

    def spread_hot(self, keys: Sequence[str]) -> SkewSplitGroups:
        """Repartition the hot groups across the cluster by high-cardinality ``keys``."""
        return self._route(
            lambda df: df, lambda df: repartition_across_cluster(df, *keys)
        )

    def with_summary(self, aggregate_func: Transform) -> SkewSplitGroups:
        """Join each row to the single summary row that ``aggregate_func`` returns for its group."""
        return self._route(
            lambda df: lookup(df, aggregate_func(df), self.keys),
            lambda df: lookup(df, broadcast_if_small(aggregate_func(df)), self.keys),
        )

    def with_totals(self, keys: Sequence[str], **aggregates: Column) -> SkewSplitGroups:
        """Add columns holding aggregates over all rows with the same ``keys``.

        If the keys are finer than the split keys, hot groups are split again; most of the resulting
        subgroups are ordinary.
        """

        def aggregate_ordinary(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(*keys)
            return df.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )

        def aggregate_hot(df: DataFrame) -> DataFrame:
            if set(keys) != set(self.keys):
                return split_hot_groups(df, keys).with_totals(keys, **aggregates).rows()
            agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
            totals = broadcast_if_small(df.groupBy(*keys).agg(*agg_exprs))
            return lookup(df.drop(*aggregates), totals, keys)

        return self._route(aggregate_ordinary, aggregate_hot)

    def numbered(
        self, keys: Sequence[str], order_by: Sequence[Column | str], output_col: str
    ) -> SkewSplitGroups:
        """Add a 1-based row number within each group. ``order_by`` must not have ties."""
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return self._route(
            lambda df: df.withColumn(output_col, row_number.cast("long")),
            lambda df: with_distributed_row_number(df, keys, order_by, output_col),
        )

    def rows(self) -> DataFrame:
        """Union the ordinary and hot groups back into one DataFrame."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def _route(self, ordinary_func: Transform, hot_func: Transform) -> SkewSplitGroups:
        hot_df = None if self.hot is None else hot_func(self.hot)
        return SkewSplitGroups(self.keys, ordinary_func(self.ordinary), hot_df)


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run :func:`lookup` as a salted join, for a ``df`` with skewed join keys.

    Rows with a hot key are salted by a hash of ``row_id_col``, and the matching rows of
    ``lookup_df`` are replicated for each salt value.
    """
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return lookup(df, lookup_df, keys, how)

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            lookup(input_df, hot_keys, keys, "left")
            .withColumn("_salt", expr(salt_expr))
            .drop("_shares")
        )

    df = add_salt(df, f"nvl(pmod(hash({row_id_col}), _shares), 0)")
    lookup_df = add_salt(lookup_df, "explode(sequence(0, nvl(_shares, 1) - 1))")
    return lookup(df, lookup_df, [*keys, "_salt"], how).drop("_salt")


def with_distributed_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number the rows of a few groups of any size, or of the whole table if ``keys`` is empty.

    Rows are sorted into evenly sized range partitions and given consecutive IDs within each. Each
    ID is then offset by its group's row count in earlier partitions. The offsets table has one row
    per partition and group.
    """
    # Range boundaries are resampled on every execution; materializing keeps them stable.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    offset_keys = ["_slice", *keys]
    running_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = (
        partitioned.groupBy(*offset_keys)
        .agg(count("*").alias("_size"), F.max("_place").alias("_last_place"))
        .select(*offset_keys, (running_count - col("_last_place")).alias("_shift"))
    )
    return lookup(partitioned, broadcast_if_small(offsets), offset_keys).select(
        *df.columns, expr("_place + _shift").alias(output_col)
    )
