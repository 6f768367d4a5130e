"""Generate matched row pairs for the audit views that report individual matches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tieout.operators.joins import repartition_across_cluster

TILE_SIZE = 256


def build_matched_pairs(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Pair each local row with each gov row that has the same ``keys``.

    ``df`` needs ``is_local``, ``line_id`` and the group sizes ``local_rows`` and ``gov_rows``.
    The result has the keys and the structs ``local`` and ``gov``, each holding ``fields``.

    Each group's cross product is split into tiles of about ``tile_side`` by ``tile_side`` rows and
    distributed across the cluster, so a large group of duplicates never lands on a single task.
    """
    is_local = col("is_local")

    def explode_tile_indices(size_col: str, is_own_side: Column) -> Column:
        num_buckets = ceil(col(size_col) / tile_side)
        own_bucket = array(pmod(xxhash64("line_id"), num_buckets))
        return explode(
            when(is_own_side, own_bucket).otherwise(sequence(lit(0), num_buckets - 1))
        )

    tile_keys = [*keys, "local_strip", "gov_strip"]
    record = struct(*fields)
    tiled_df = (
        df.where("local_rows > 0 and gov_rows > 0")
        .withColumn("local_strip", explode_tile_indices("local_rows", is_local))
        .withColumn("gov_strip", explode_tile_indices("gov_rows", ~is_local))
    )
    return (
        repartition_across_cluster(tiled_df, *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            collect_list(when(is_local, record)).alias("local"),
            collect_list(when(~is_local, record)).alias("gov"),
        )
        .withColumn("local", explode("local"))
        .select(*keys, "local", explode("gov").alias("gov"))
    )
