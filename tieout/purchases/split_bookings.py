"""Find unmatched amounts recorded as one row on one side and split in two or three on the other.

Each match combines a target (``whole``) with its ``pieces``. The selected combinations are disjoint
and maximal: no further one can be formed from the remaining rows. Rows are aggregated per
supplier-month and sign into amount buckets, one per side and exact amount, with a row count
(``stock``). Combinations of buckets are selected as in :mod:`tieout.operators.subset_sums`.

A task searches blocks of at most ``SEARCH_BLOCK_SIZE`` amounts, with time and memory quadratic in
the block size. If each side fits in one block, a single task runs all rounds. Otherwise each round
is a Spark job over the block combinations whose sum ranges overlap the targets. Both paths produce
the same result.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pandas_udf,
    struct,
    when,
)

from tieout.functions.money import to_paise
from tieout.operators.groups import split_hot_groups
from tieout.operators.joins import lookup, repartition_across_cluster, union_all
from tieout.operators.subset_sums import (
    AmountBlock,
    propose_best_subsets,
    find_combinations,
    build_search_stages,
)
from tieout.purchases.check import find_unmatched_groups
from tieout.purchases.ledger import ROW_ID
from tieout.rules import PurchaseRules
from tieout.scratch import materialize
from tieout.sides import side_counts

SEARCH_BLOCK_SIZE = 1_000

# A repeated combination is exploded in runs of this length, which are distributed across tasks.
_RUN_LENGTH = 10_000
# Key of a combination: the side and amount of its target, and the amounts of its pieces.
_GROUP_COLUMNS = ("whole_is_local", "whole", "pieces")
_GROUP_SCHEMA = "whole_is_local boolean, whole long, pieces array<long>"


def find_split_bookings(
    ledger: DataFrame,
    rules: PurchaseRules = PurchaseRules(),
    search_size: int = SEARCH_BLOCK_SIZE,
) -> DataFrame:
    """Return one row per piece with its target's ID. Pieces sum to the target within tolerance."""
    key = [*rules.supplier_key, "is_return"]
    tolerance = rules.tolerance_paise
    rows = materialize(
        find_unmatched_groups(ledger, rules)
        .where("taxable_value != 0")
        .with_columns(
            is_return=expr("taxable_value < 0"), paise=F.abs(to_paise("taxable_value"))
        )
        .with_totals(key, **side_counts())
        .rows()
        .where("local_rows > 0 and gov_rows > 0 and local_rows + gov_rows >= 3")
        .select(*_amount_bucket_key(key), *ROW_ID)
    )
    buckets = rows.groupBy(*_amount_bucket_key(key)).agg(count("*").alias("stock"))
    buckets = materialize(
        split_hot_groups(buckets, key, rows).with_totals(key, **side_counts()).rows()
    )
    is_multi_block = greatest("local_rows", "gov_rows") > search_size

    combinations = [_search_in_one_task(buckets.where(~is_multi_block), key, tolerance)]
    if not buckets.where(is_multi_block).isEmpty():
        combinations += _search_in_rounds(
            buckets.where(is_multi_block), key, tolerance, search_size
        )
    matches = _assign_rows(materialize(union_all(combinations)), rows, key)
    return matches.withColumn("piece", explode("pieces")).selectExpr(
        *(
            f"{role}.{name} as {role}_{name}"
            for role in ("piece", "whole")
            for name in ROW_ID
        ),
        *rules.supplier_key,
    )


def _amount_bucket_key(key: list[str]) -> list[str]:
    return [*key, "is_local", "paise"]


def _search_in_one_task(
    buckets: DataFrame, key: list[str], tolerance: int
) -> DataFrame:
    """Return the selected combinations for each key, and how many ``times`` each is used."""

    def search(
        sides: np.ndarray, amounts: np.ndarray, counts: np.ndarray
    ) -> list[tuple]:
        bucket_counts = dict(
            zip(zip(sides.tolist(), amounts.tolist()), counts.tolist())
        )
        return list(map(tuple, find_combinations(bucket_counts, tolerance)))

    @pandas_udf(f"array<struct<{_GROUP_SCHEMA}, times long>>")
    def search_udf(*columns: pd.Series) -> pd.Series:
        return pd.Series(list(map(search, *columns)))

    return (
        repartition_across_cluster(buckets, *key)
        .groupBy(*key)
        .agg(collect_list(struct("is_local", "paise", "stock")).alias("piles"))
        .select(
            *key, inline(search_udf("piles.is_local", "piles.paise", "piles.stock"))
        )
    )


def _search_in_rounds(
    buckets: DataFrame, key: list[str], tolerance: int, block_size: int
) -> list[DataFrame]:
    """Select combinations for keys that span several blocks, returning one DataFrame per round."""
    side_key = [*key, "is_local"]
    bucket_key = _amount_bucket_key(key)
    ranked = (
        split_hot_groups(buckets, side_key).numbered(side_key, ["paise"], "rank").rows()
    )
    buckets = materialize(
        ranked.selectExpr(*bucket_key, "stock", f"(rank - 1) div {block_size} as block")
    )
    selected = []
    for gap, num_pieces in build_search_stages(tolerance):
        # A target with no combination in one round has none later in the stage, so ``hopeful``
        # flags the targets that are still worth searching.
        buckets = buckets.withColumn("hopeful", lit(True))
        while not (
            proposals := materialize(_generate_proposals(buckets, key, gap, num_pieces))
        ).isEmpty():
            selected.append(
                materialize(_select_winning_proposals(proposals, buckets, key))
            )
            members = union_all(
                [
                    _explode_group_members(selected[-1]),
                    _explode_group_members(proposals).where("slot = 0"),
                ]
            )
            usage = members.groupBy(*bucket_key).agg(
                expr("sum(times) used"), expr("min(slot) slot")
            )
            buckets = lookup(buckets, usage, bucket_key, "left").selectExpr(
                *bucket_key,
                "stock - nvl(used, 0) as stock",
                "block",
                "slot <=> 0 as hopeful",
            )
            buckets = materialize(buckets.where("stock > 0"))
            if buckets.where("hopeful").isEmpty():
                break
    return selected


def _generate_proposals(
    buckets: DataFrame, key: list[str], gap: int, num_pieces: int
) -> DataFrame:
    """Return each active target's best combination of ``num_pieces`` pieces, with its ``rank``."""
    side_key = [*key, "whole_is_local"]
    piece_columns = [f"piece_{n}" for n in range(num_pieces)]
    targets = buckets.where("hopeful").withColumn("whole_is_local", col("is_local"))
    pieces = buckets.withColumn("whole_is_local", ~col("is_local"))

    def aggregate_blocks(members: DataFrame, name: str, **aggregates: str) -> DataFrame:
        agg_exprs = (
            expr(sql).alias(f"{name}_{suffix}") for suffix, sql in aggregates.items()
        )
        return members.groupBy(*side_key, col("block").alias(name)).agg(*agg_exprs)

    # Join blocks using only their min/max bounds, largest piece first, and prune the block
    # combinations whose sums cannot reach a target.
    bounds = {"low": "min(paise)", "high": "max(paise)"}
    candidates = aggregate_blocks(targets, "wholes", **bounds)
    for num_joined, piece in enumerate(piece_columns, start=1):
        low, high = (
            " + ".join(f"{name}_{bound}" for name in piece_columns[:num_joined])
            for bound in bounds
        )
        candidates = lookup(
            candidates, aggregate_blocks(pieces, piece, **bounds), side_key
        ).where(
            f"{piece} <= {piece_columns[max(num_joined - 2, 0)]} and {low} - {gap} <= wholes_high"
            f" and {high} + {num_pieces - num_joined} * {piece}_high + {gap} >= wholes_low"
        )
    for name, members in {
        "wholes": targets,
        **dict.fromkeys(piece_columns, pieces),
    }.items():
        block_contents = aggregate_blocks(
            members, name, piles="sort_array(collect_list(struct(paise, stock)))"
        )
        candidates = lookup(candidates, block_contents, [*side_key, name])

    def search(target_amounts: np.ndarray, *arrays: np.ndarray) -> list[tuple]:
        piece_blocks = list(map(AmountBlock, arrays[::2], arrays[1::2]))
        return list(map(tuple, propose_best_subsets(target_amounts, piece_blocks, gap)))

    @pandas_udf("array<struct<rank array<long>, whole long, pieces array<long>>>")
    def search_udf(*columns: pd.Series) -> pd.Series:
        return pd.Series(list(map(search, *columns)))

    array_columns = (
        f"{piece}_piles.{field}"
        for piece in piece_columns
        for field in ("paise", "stock")
    )
    return (
        repartition_across_cluster(candidates, *side_key, "wholes", *piece_columns)
        .select(*side_key, inline(search_udf("wholes_piles.paise", *array_columns)))
        .groupBy(*side_key, "whole")
        .agg(F.min(struct("rank", "pieces")).alias("best"))
        .select(*side_key, "whole", "best.*")
    )


def _select_winning_proposals(
    proposals: DataFrame, buckets: DataFrame, key: list[str]
) -> DataFrame:
    """Return the proposals that rank first in every bucket they use, and how many ``times`` fit."""
    bucket_key = _amount_bucket_key(key)
    claim = struct("rank", "whole", "pieces", "whole_is_local").alias("claim")
    claims = (
        _explode_group_members(proposals)
        .groupBy(*bucket_key, claim)
        .agg(count("*").alias("uses"))
    )
    best_claims = claims.groupBy(*bucket_key).agg(F.min("claim").alias("claim"))
    return (
        lookup(lookup(claims, best_claims, [*bucket_key, "claim"]), buckets, bucket_key)
        .groupBy(*key, *(f"claim.{name}" for name in _GROUP_COLUMNS))
        .agg(F.sum("uses").alias("won"), expr("min(stock div uses) as times"))
        .where("won = size(pieces) + 1")
        .drop("won")
    )


def _explode_group_members(combinations: DataFrame) -> DataFrame:
    """Explode combinations to one row per member, with its bucket key. ``slot`` 0 is the target."""
    members = combinations.selectExpr(
        "*", "posexplode(array_prepend(pieces, whole)) as (slot, paise)"
    )
    return members.withColumn("is_local", expr("whole_is_local = (slot = 0)"))


def _assign_rows(combinations: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """Resolve combinations to ledger rows: the k-th use of a bucket is assigned its k-th row."""
    bucket_key = _amount_bucket_key(key)
    runs = _explode_group_members(combinations).selectExpr(
        "*", f"explode(sequence(1, times, {_RUN_LENGTH})) as run"
    )
    uses = repartition_across_cluster(runs, *bucket_key, "run").selectExpr(
        "*", f"explode(sequence(run, least(times, run + {_RUN_LENGTH - 1}))) as repeat"
    )
    uses = split_hot_groups(uses, bucket_key, rows).numbered(
        bucket_key, [*_GROUP_COLUMNS, "repeat", "slot"], "depth"
    )
    rows = split_hot_groups(rows, bucket_key).numbered(bucket_key, ROW_ID, "depth")
    row_id = struct(*ROW_ID)
    return (
        lookup(uses.rows(), rows.rows(), [*bucket_key, "depth"])
        .groupBy(*key, *_GROUP_COLUMNS, "repeat")
        .agg(
            F.max(when(expr("slot = 0"), row_id)).alias("whole_row"),
            collect_list(when(expr("slot > 0"), row_id)).alias("piece_rows"),
        )
        .selectExpr(*key, "whole_row as whole", "piece_rows as pieces")
    )
