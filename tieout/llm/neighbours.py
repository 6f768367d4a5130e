"""Find 128-bit hashes with a neighbour within a Hamming distance, without enumerating all pairs.

Each hash is split into narrow blocks, each with a search radius, such that two hashes exceeding
every radius must exceed the maximum distance (Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing", 2012). Hashes are sorted into buckets once per block, and each bucket probes
the buckets within the radius. This needs few sorts, so it suits a full corpus in which most hashes
have no neighbour.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tieout.llm.hamming import POSITION_BITS, POSITION_MASK

_HALF_BITS = 64
_MAX_RADIUS = 2
_MAX_BLOCK_WIDTH = 20
# Small ``meeting`` groups use only a block's first bits, to average about this bucket size or more.
_BUCKET_HASHES = 4
# A bucket is hot if its size exceeds three times the average by more than this many hashes.
_CROWD = 16
# A hot bucket also needs this many hashes close to their predecessor, because biased bits can fill
# a bucket with unrelated hashes.
_NUM_NEIGHBOURS = 4
# A hash is assigned to a hot bucket if it is within this multiple of the max distance of the pivot.
_HOT_BUCKET_RADIUS_FACTOR = 1.5

_BUCKET_INDICES_SQL = "sequence(0, size(fences) - 2)"


def find_neighbour_subset(rows: DataFrame, max_distance: int, family: str) -> DataFrame:
    """Return ``host`` and ``guest`` item pairs with their ``distance``, possibly with duplicates.

    Takes the same input as :func:`~tieout.llm.hamming.find_hamming_pairs` and returns every pair
    that function finds, in either order, unless both items have a self-pair. Self-pairs mark hashes
    in or near a hot bucket. Within that bucket they are compared only with its pivot, a central
    hash that is returned as ``host`` regardless of its input side. A hot bucket of any size
    therefore costs one comparison per marked hash.
    """

    def lookup_sql(column: str, position: str) -> str:
        return f"{column}[entries[{position}] & {POSITION_MASK}]"

    own_pos = "own_start + own_step"
    other_pos = "other_start + other_step"
    is_near_pivot = f"{_hamming_distance_sql('pivot', other_pos)} <= {int(max_distance * _HOT_BUCKET_RADIUS_FACTOR)}"
    candidate_folds = "if(is_crowded, array(other_fold, folds[pivot]), own_folds)"
    candidate_pos = f"case when not is_crowded then {own_pos} when own_step = 0 then {other_pos} else pivot end"
    # Cheap prefilter: the distance between 64-bit XOR folds is a lower bound on the full distance.
    passes_prefilter = f"bit_count(own_fold ^ other_fold) <= {max_distance}"
    is_close = f"{_hamming_distance_sql(own_pos, other_pos)} <= {max_distance}"
    should_emit = f"if(a = b, is_crowded, {lookup_sql('families', 'a')} != {lookup_sql('families', 'b')})"
    return (
        _generate_probes(
            _select_query_buckets(_build_indexes(rows, max_distance, family))
        )
        .selectExpr(
            "*",
            "posexplode(slice(folds, other_start + 1, other_size)) as (other_step, other_fold)",
        )
        .selectExpr(
            "*",
            f"if(pivot < 0, false, other = bucket or {is_near_pivot}) as is_crowded",
        )
        .selectExpr("*", f"posexplode({candidate_folds}) as (own_step, own_fold)")
        .where(f"if({passes_prefilter}, is_crowded or {is_close}, false)")
        .selectExpr(
            "*", f"inline(array(struct({candidate_pos}, {other_pos}))) as (a, b)"
        )
        .where(
            f"if({_hamming_distance_sql('a', 'b')} <= {max_distance}, {should_emit}, false)"
        )
        .selectExpr(
            f"{lookup_sql('items', 'a')} as host",
            f"{lookup_sql('items', 'b')} as guest",
            f"{_hamming_distance_sql('a', 'b')} as distance",
        )
    )


def plan_narrow_blocks(max_distance: int) -> list[tuple[int, int, int]]:
    """Return the first bit, width and radius of each block. Larger radii get wider blocks."""
    exclusive_bound = min(max_distance, 2 * _HALF_BITS) + 1
    num_blocks = max(1, -(-exclusive_bound // (_MAX_RADIUS + 1)))
    radii = [(exclusive_bound + i) // num_blocks - 1 for i in range(num_blocks)]
    blocks, first_bit = [], 0
    for i, radius in enumerate(radii):
        fraction = (radius + 2) / sum(r + 2 for r in radii[i:])
        width = round((2 * _HALF_BITS - first_bit) * fraction)
        blocks.append((first_bit, min(width, _MAX_BLOCK_WIDTH), max(radius, 0)))
        first_bit += width
    return blocks


def _build_indexes(rows: DataFrame, max_distance: int, family: str) -> DataFrame:
    """Build one index row per ``meeting`` group and block.

    ``entries``, ``highs`` and ``folds`` are sorted by bucket id, which is twice the block value,
    plus one for guests. Each bucket is delimited by two consecutive ``fences`` and has one element
    in ``pivots``. ``flips`` holds the XOR masks that map a bucket to the buckets it probes.
    """
    member_fields = f"item, {family} as family, is_host, high, low, high ^ low as fold"
    middle = "shiftleft(high, 32) | shiftrightunsigned(low, 32)"
    tag = f"place + if(is_host, 0L, {POSITION_MASK + 1}L)"
    grouped = (
        rows.withColumns({half: col(half).cast("long") for half in ("high", "low")})
        .groupBy("meeting")
        .agg(
            expr(
                f"collect_list(struct({member_fields}, {middle} as middle)) as members"
            )
        )
        .selectExpr(
            "members.item as items",
            "members.family as families",
            *(
                f"members.{field} as {field}s"
                for field in ("low", "middle", "high", "fold")
            ),
            f"transform(members.is_host, (is_host, place) -> {tag}) as tags",
            "if(array_contains(members.is_host, false), 1, 0) as across",
        )
    )

    blocks = ", ".join(
        _block_descriptor_sql(*block) for block in plan_narrow_blocks(max_distance)
    )
    num_values = (
        f"shiftleft(1L, least(width, int(log2(size(items) / {_BUCKET_HASHES} + 1))))"
    )
    words = "case first_bit div 32 when 0 then lows when 1 then middles else highs end"
    bucket = (
        f"shiftleft(shiftrightunsigned(word, shift), {POSITION_BITS + 1}) & last_fence"
    )
    entries = f"zip_with({words}, tags, (word, tag) -> nvl({bucket} | tag, 0))"
    # A fence is a sentinel entry with the maximum position, so it sorts last in its bucket.
    fences = f"sequence(-1L, last_fence, {POSITION_MASK + 1}L)"
    position = f"entry & {POSITION_MASK}"
    fence_positions = (
        f"transform(entries, (entry, at) -> if({position} = {POSITION_MASK}, at, -1))"
    )
    return (
        grouped.selectExpr(
            "*", f"inline(array({blocks})) as (first_bit, shift, width, flips)"
        )
        .selectExpr("*", f"shiftleft(2 * {num_values}, {POSITION_BITS}) - 1 as fence")
        .selectExpr(
            "*", f"int({_CROWD} + 3 * size(items) div {num_values}) as too_many"
        )
        # Wrap these in a generator so they are computed once per row, not once per entry.
        .selectExpr(
            "*", "inline(array(struct(fence, too_many))) as (last_fence, crowd)"
        )
        .selectExpr("*", f"sort_array(concat({entries}, {fences})) as entries")
        .selectExpr(
            "items",
            "families",
            "entries",
            *(
                f"transform(entries, entry -> nvl(get({column}, int({position})), 0)) as {column}"
                for column in ("highs", "folds")
            ),
            f"array_remove({fence_positions}, -1) as fences",
            f"transform(filter(flips, one -> one < 2 * {num_values}), one -> one | across) as flips",
            "across",
            "crowd",
        )
        .selectExpr(
            "*",
            f"transform({_BUCKET_INDICES_SQL}, bucket -> {_pivot_position_sql(max_distance)}) as pivots",
        )
    )


def _pivot_position_sql(max_distance: int) -> str:
    """Return SQL for the position of the hash closest to its predecessor, or -1 if not hot."""
    gap = _hamming_distance_sql("at", "at - 1")
    is_close = f"bit_count(folds[at] ^ folds[at - 1]) <= {max_distance} and {gap} <= {max_distance}"
    close_positions = f"filter(sequence(fences[bucket] + 2, fences[bucket + 1] - 1), at -> {is_close})"
    closest_pos = (
        f"array_min(transform(close, at -> struct({gap} as gap, at as at))).at"
    )
    pivot = f"transform(array({close_positions}), close -> if(size(close) < {_NUM_NEIGHBOURS}, -1, {closest_pos}))[0]"
    return f"if({_size('bucket')} > crowd, {pivot}, -1)"


def _block_descriptor_sql(first_bit: int, width: int, radius: int) -> str:
    """Return a SQL struct of a block's first bit, shift, width and XOR masks within its radius.

    The shift is relative to the low, middle or high 64 bits of the hash.
    """
    shift = first_bit - min(first_bit // 32 * 32, _HALF_BITS)
    bit_combinations = (
        bits for size in range(radius + 1) for bits in combinations(range(width), size)
    )
    flip_masks = ", ".join(
        str(sum(2 << bit for bit in bits)) for bits in bit_combinations
    )
    return f"struct({first_bit}, {shift}, {width}, array({flip_masks}))"


def _select_query_buckets(indexes: DataFrame) -> DataFrame:
    """Return each query bucket with its ``own_folds`` and ``pivot``. Guests probe hosts."""
    own_folds = f"slice(folds, fences[bucket] + 2, {_size('bucket')})"
    return (
        indexes.selectExpr("*", f"explode({_BUCKET_INDICES_SQL}) as bucket")
        .where(
            f"if({_size('bucket')} > 0, bucket & 1 = across or pivots[bucket] >= 0, false)"
        )
        .selectExpr(
            "*",
            f"inline(array(struct({own_folds}, fences[bucket] + 1, pivots[bucket])))"
            " as (own_folds, own_start, pivot)",
        )
    )


def _generate_probes(query_buckets: DataFrame) -> DataFrame:
    """Return the hash ranges (``other_start``, ``other_size``) that each query bucket probes.

    Between two host buckets, the one with the higher id probes. A hot bucket probes itself and all
    neighbouring non-hot buckets, and is never probed by another bucket.
    """
    should_probe = "other <= bucket or across = 1 or pivot >= 0"
    is_valid_target = f"{_size('other')} > 0 and (other = bucket or pivots[other] < 0)"
    return (
        query_buckets.selectExpr(
            "*", "explode(if(pivot < 0, flips, array_union(flips, array(0)))) flip"
        )
        .selectExpr("*", "bucket ^ flip as other")
        .where(f"if({should_probe}, {is_valid_target}, false)")
        .selectExpr(
            "*", "fences[other] + 1 as other_start", f"{_size('other')} as other_size"
        )
    )


def _size(bucket: str) -> str:
    return f"fences[{bucket} + 1] - fences[{bucket}] - 1"


def _hamming_distance_sql(a: str, b: str) -> str:
    high_xor = f"highs[{a}] ^ highs[{b}]"
    return f"bit_count({high_xor}) + bit_count({high_xor} ^ folds[{a}] ^ folds[{b}])"
