"""Exact edit-distance similarity join, implemented with equi-joins only.

Each right string is split into ``max_edits + 1`` segments, so at least one segment must appear
unchanged in a matching left string, near its original position. Only pairs that share such a
segment are compared (Li et al., "Pass-Join", 2011). When many strings share a segment, their
remainders are still within the same edit distance, so they are split recursively until the groups
are small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein

from tieout.operators.joins import lookup, union_all
from tieout.scratch import materialize

MAX_DIRECT_GROUP_SIZE = 64


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_col: str,
    right_col: str,
    max_edits: int,
    max_group_size: int = MAX_DIRECT_GROUP_SIZE,
) -> DataFrame:
    """Return the distinct pairs with equal ``keys`` whose strings are at most ``max_edits`` apart.

    Adds their Levenshtein ``distance``. Groups with more than ``max_group_size`` right strings are
    split further.
    """
    columns = list(dict.fromkeys([*left.columns, *right.columns]))
    join_keys = [*keys, "_shared"]
    left, right = (
        df.where(f"{text_col} is not null").selectExpr(
            "*", f"{text_col} as _rest", "0L as _shared"
        )
        for df, text_col in ((left, left_col), (right, right_col))
    )
    candidates = []
    while True:
        left = _explode_segments(
            left, max_edits, _enumerate_segment_alignments(max_edits)
        )
        right = _explode_segments(
            right, max_edits, [(segment, 0, 0) for segment in range(max_edits + 1)]
        )
        splittable_counts = (
            right.where(f"length(_rest) > {max_edits}").groupBy(*join_keys).count()
        )
        hot_keys = splittable_counts.where(f"count > {max_group_size}").select(
            *join_keys
        )
        if hot_keys.isEmpty():
            candidates.append(lookup(left, right, join_keys).select(*columns))
            break
        hot_keys = materialize(hot_keys)
        small_groups = lookup(right, hot_keys, join_keys, "left_anti")
        candidates.append(lookup(left, small_groups, join_keys).select(*columns))
        left = materialize(lookup(left, hot_keys, join_keys).distinct())
        right = materialize(lookup(right, hot_keys, join_keys))

    distance = levenshtein(left_col, right_col, max_edits)
    return (
        union_all(candidates)
        .withColumn("distance", distance)
        .where("distance >= 0")
        .distinct()
    )


def _enumerate_segment_alignments(max_edits: int) -> list[tuple[int, int, int]]:
    """List each (segment index, length difference, shift) to probe for in a left string.

    In any match, some unchanged segment ``i`` has at most ``i`` edits before it and at most
    ``max_edits - i`` edits after it.
    """
    return [
        (segment, length_diff, shift)
        for segment in range(max_edits + 1)
        for length_diff in range(-max_edits, max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _explode_segments(
    df: DataFrame, max_edits: int, alignments: list[tuple[int, int, int]]
) -> DataFrame:
    """Emit one row per alignment, moving its segment from ``_rest`` into the ``_shared`` hash."""
    alignment_structs = ", ".join(f"struct{alignment}" for alignment in alignments)
    start, end = (
        f"(_length * ({segment}) div {max_edits + 1} + _shift)"
        for segment in ("_segment", "_segment + 1")
    )
    segment = f"substr(_rest, {start} + 1, {end} - {start})"
    updated_columns = {
        "_shared": expr(f"xxhash64(_shared, _length, _segment, {segment})"),
        "_rest": expr(f"substr(_rest, 1, {start}) || substr(_rest, {end} + 1)"),
    }
    return (
        df.selectExpr(
            "*", f"inline(array({alignment_structs})) as (_segment, _growth, _shift)"
        )
        .withColumn("_length", expr("length(_rest) - _growth"))
        .where(f"{start} >= 0")
        .withColumns(updated_columns)
        .select(*df.columns)
    )
