"""Exact Hamming-distance similarity search over 128-bit hashes, using covering masks.

The hash is split into blocks, each with a radius, such that two hashes that exceed every radius
also exceed the maximum distance. Each block has a set of masks, and any set of differing bits
within the radius is excluded by at least one of them (Pagh, "Locality-sensitive Hashing without
False Negatives", 2016). Comparing only hashes that are equal under some mask therefore produces no
false negatives.

There are hundreds of masks, so hashes are shuffled once and then sorted as an array for each mask.
This suits densely clustered hashes, since build-side rows with the same ``family`` id are never
compared.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    expr,
    inline,
    least,
    lit,
    log2,
    rank,
    row_number,
    size,
)

_HALF_BITS = 64
_MAX_BLOCKS = 32
_MAX_RADIUS = 9
# A block layout is precomputed for each power-of-two hash count up to this exponent.
_MAX_SCALE = 21
# Fixed cost per mask and sort cost per hash and mask, both measured in hash comparisons.
_MASK_COST = 10_000
_SORT_COST = 5
# Maximum number of pairs compared per batch, sized to fit in the CPU cache.
_PAIRS_AT_ONCE = 2**15
# An index entry stores a hash's position in this many low bits, and its bucket in the bits above.
POSITION_BITS = 24
POSITION_MASK = 2**POSITION_BITS - 1
# Per-hash fields, stored contiguously in one flat array so a lookup takes a single memory read.
_ITEM_FIELDS = ("high", "low", "earlier", "family")


class HashBlock(NamedTuple):
    """A range of ``width`` bits at ``offset`` in one hash half, of which ``radius`` may differ."""

    in_high: bool
    offset: int
    width: int
    radius: int


def find_hamming_pairs(
    rows: DataFrame, max_distance: int, family: str | None = None
) -> DataFrame:
    """Find the ``host``/``guest`` item pairs in each group with ``distance <= max_distance``.

    Each row has a comparison group id (``meeting``), a build-side flag (``is_host``), an ``item``,
    and the ``high`` and ``low`` halves of its hash. A group must fit in one task, but its pairs
    need not. A group with no probe-side rows is self-joined, including self-pairs. If ``family``
    is given, rows with the same numeric id in that column are never paired.
    """
    members = _explode_bucket_members(
        _build_indexes(_collect_comparison_groups(rows, family), max_distance),
        bool(family),
    )
    position_limit_sql = f"if(has_guests, if(place < hosts, 0, hosts), {_item_field_sql('earlier', 'entry')})"
    distance_sql = " + ".join(
        f"bit_count({half} ^ {_item_field_sql(half, 'other')})"
        for half in ("high", "low")
    )
    pair_filter_sql = (
        f"{_item_field_sql('family', 'entry')} != {_item_field_sql('family', 'other')}"
        if family
        else "true"
    )
    batch_sql = (
        f"slice(entries, start + done + 1, least(partners - done, {_PAIRS_AT_ONCE}))"
    )
    return (
        members.selectExpr(
            "*", f"entry & {~POSITION_MASK} | {position_limit_sql} as bound"
        )
        .where("entries[start] < bound")
        .selectExpr("*", f"{_run_length_bound_sql('bound')} as partners")
        .selectExpr(
            "*", f"explode(sequence(0, partners - 1, {_PAIRS_AT_ONCE})) as done"
        )
        .selectExpr("*", f"explode({batch_sql}) as other")
        .where(
            f"if(other < bound and {distance_sql} <= {max_distance}, {pair_filter_sql}, false)"
        )
        .selectExpr(
            f"items[other & {POSITION_MASK}] as host",
            "items[place] as guest",
            f"{distance_sql} as distance",
        )
        .distinct()
    )


def find_hamming_pairs_by_join(
    rows: DataFrame, max_distance: int, family: str
) -> DataFrame:
    """Run a brute-force version of :func:`find_hamming_pairs` for small comparison groups.

    Rows must also have a ``has_guests`` flag. All pairs are compared directly, because densely
    clustered hashes are equal under many masks and would otherwise be compared repeatedly.
    """
    labelled_rows = rows.withColumn("family", col(family))
    build_side = labelled_rows.where("is_host")
    probe_side = labelled_rows.where("is_host != has_guests")
    distance_sql = "bit_count(a.high ^ b.high) + bit_count(a.low ^ b.low)"
    pair_filter_sql = "if(a.has_guests, a.family != b.family, a.family < b.family)"
    return (
        build_side.alias("a")
        .join(probe_side.alias("b").hint("merge"), "meeting")
        .where(f"if({distance_sql} <= {max_distance}, {pair_filter_sql}, false)")
        .selectExpr("a.item as host", "b.item as guest", f"{distance_sql} as distance")
    )


def cheapest_blocks(num_hashes: int, max_distance: int) -> list[HashBlock]:
    """Return the block layout with the lowest estimated cost. Small inputs use a single bucket."""

    def estimate_cost(block: HashBlock) -> float:
        num_masks = 2 ** (block.radius + 1) - 1
        num_buckets = 2 ** (block.width * 2**block.radius / num_masks)
        return num_masks * (
            _MASK_COST / num_hashes + _SORT_COST + num_hashes / num_buckets / 2
        )

    min_rejected_distance = max_distance + 1
    layouts = [[HashBlock(False, 0, 0, 0)]]
    for num_blocks in range(1, min(min_rejected_distance, _MAX_BLOCKS) + 1):
        radii = [
            (min_rejected_distance + n) // num_blocks - 1 for n in range(num_blocks)
        ]
        if radii[-1] <= _MAX_RADIUS:
            low_radii = radii[: (num_blocks + 1) // 2]
            high_radii = radii[(num_blocks + 1) // 2 :]
            layouts.append(
                _split_into_blocks(False, low_radii)
                + _split_into_blocks(True, high_radii)
            )
    return min(layouts, key=lambda blocks: sum(map(estimate_cost, blocks)))


def build_covering_masks(block: HashBlock) -> np.ndarray:
    """Build masks of about half a block's bits, such that some mask excludes any ``radius`` bits.

    Each bit and each mask is assigned a binary vector of length ``radius + 1``, and a mask excludes
    the bits whose vectors are orthogonal to its own. Any ``radius`` vectors have a common nonzero
    orthogonal vector. Each bit greedily takes the vector that most reduces the probability of
    unrelated hashes colliding under a mask.
    """
    vectors = np.arange(1, 2 ** (block.radius + 1))
    is_included = (np.bitwise_count(vectors[:, None] & vectors) & 1).astype(np.uint64)
    masks = np.zeros(len(vectors), np.uint64)
    for bit in range(block.offset, block.offset + block.width):
        gains = (is_included * np.exp2(-np.bitwise_count(masks).astype(float))).sum(
            axis=1
        )
        masks |= is_included[gains.argmax()] << np.uint64(bit)
    return masks


def _split_into_blocks(in_high: bool, radii: list[int]) -> list[HashBlock]:
    """Split one hash half into non-overlapping blocks, giving larger radii wider blocks."""
    blocks, offset = [], 0
    for n, radius in enumerate(radii):
        fraction = (radius + 2) / sum(r + 2 for r in radii[n:])
        width = round((_HALF_BITS - offset) * fraction)
        blocks.append(HashBlock(in_high, offset, width, radius))
        offset += width
    return blocks


def _collect_comparison_groups(rows: DataFrame, family: str | None) -> DataFrame:
    """Collect each group into one row of ``items`` and their flattened fields (``facts``).

    Items are ordered build side first, then by ``family``. In a group with no probe-side rows, each
    hash is compared with those in the first ``earlier`` positions.
    """
    labelled_rows = rows.withColumn("family", col(family) if family else lit(0))
    group_window = Window.partitionBy("meeting").orderBy(desc("is_host"), "family")
    position_limit = (
        rank().over(group_window) - 1 if family else row_number().over(group_window)
    )
    fields_sql = ", ".join(f"nvl(bigint(member.{name}), 0)" for name in _ITEM_FIELDS)
    return (
        labelled_rows.withColumn("earlier", position_limit)
        .groupBy("meeting")
        .agg(
            count_if("is_host").alias("hosts"),
            expr(
                "sort_array(collect_list(struct(earlier, family, high, low, item))) as members"
            ),
        )
        .selectExpr(
            "hosts",
            "hosts < size(members) as has_guests",
            "members.item as items",
            f"flatten(transform(members, member -> array({fields_sql}))) as facts",
        )
    )


def _build_indexes(comparison_groups: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per comparison group and mask, with its sorted index ``entries``."""
    half_sql = f"if(in_high, {_item_field_sql('high', 'place')}, {_item_field_sql('low', 'place')})"
    key_sql = f"nvl(shiftleft(shiftrightunsigned({half_sql}, first_bit), {POSITION_BITS}) | place, 0)"
    blocks = inline(_select_blocks(size("items"), max_distance))
    return (
        comparison_groups.select("*", blocks.alias("in_high", "first_bit", "masks"))
        .selectExpr(
            "*", f"transform(sequence(0, size(items) - 1), place -> {key_sql}) as keys"
        )
        .selectExpr("*", "explode(masks) as mask")
        .selectExpr(
            *comparison_groups.columns,
            "sort_array(transform(keys, key -> key & mask)) as entries",
        )
    )


def _select_blocks(num_hashes: Column, max_distance: int) -> Column:
    """Select the cheapest layout for ``num_hashes``, as (half, offset, entry masks) structs."""

    def block_to_struct(block: HashBlock) -> Column:
        # Very wide blocks lose their high bits here, which only makes their buckets larger.
        masks = (
            build_covering_masks(block) >> block.offset << POSITION_BITS | POSITION_MASK
        )
        masks_sql = ", ".join(f"{mask}L" for mask in masks.view(np.int64))
        return expr(f"struct({block.in_high}, {block.offset}, array({masks_sql}))")

    layouts = [
        tuple(cheapest_blocks(2**scale, max_distance))
        for scale in range(_MAX_SCALE + 1)
    ]
    distinct_layouts = list(dict.fromkeys(layouts))
    scale = least(F.round(log2(num_hashes)).cast("int"), lit(_MAX_SCALE))
    layout_index = lit([distinct_layouts.index(layout) for layout in layouts])[scale]
    return array(
        *(array(*map(block_to_struct, layout)) for layout in distinct_layouts)
    )[layout_index]


def _explode_bucket_members(indexes: DataFrame, skip_singletons: bool) -> DataFrame:
    """Return one row per ``entry``, with its position (``place``), hash and bucket ``start``.

    The ``bucket`` id is greater than all entries in the bucket and less than those in the next.
    """
    bucket_starts = (
        indexes.selectExpr("*", "posexplode_outer(entries) as (start, opener)")
        .selectExpr("*", f"opener | {POSITION_MASK} as bucket")
        .where(f"start = 0 or get(entries, start - 1) < (opener & {~POSITION_MASK})")
    )
    if skip_singletons:
        bucket_starts = bucket_starts.where("get(entries, start + 1) < bucket")
    return (
        bucket_starts.selectExpr(
            "*",
            f"explode(slice(entries, start + 1, {_run_length_bound_sql('bucket')})) as entry",
        )
        .where("entry < bucket")
        .selectExpr(
            "*",
            f"entry & {POSITION_MASK} as place",
            *(
                f"{_item_field_sql(half, 'entry')} as {half}"
                for half in ("high", "low")
            ),
        )
    )


def _run_length_bound_sql(bound: str) -> str:
    """Build SQL counting the entries from ``start`` that are below ``bound``, rounded up to 4x."""
    lengths = [1, 2, 3, 4, 8, *(2**n for n in range(4, POSITION_BITS, 2))]
    cases = " ".join(
        f"when (get(entries, start + {length}) < {bound}) is not true then {length}"
        for length in lengths
    )
    return f"case {cases} else size(entries) end"


def _item_field_sql(name: str, entry: str) -> str:
    return f"facts[({entry} & {POSITION_MASK}) * {len(_ITEM_FIELDS)} + {_ITEM_FIELDS.index(name)}]"
