"""Cluster similar texts that share a bucket, without enumerating all pairs in each bucket.

The first pass compares each bucket member with the bucket's most central member, which connects a
near-duplicate cluster of any size at one comparison per member. To avoid missing links, a second
pass splits hot buckets and then compares, in tiles, the members that are still in different
components. Every link that an all-pairs comparison of each bucket would find therefore lies within
a single component.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
)

from tieout.llm.corpus import join_lookup
from tieout.operators.graphs import connected_components
from tieout.operators.groups import salted_lookup
from tieout.scratch import materialize

# Buckets are split into tiles of about this many members to spread the work across tasks.
_TILE_SIZE = 128
# Buckets with more members than this are hot and go through the BucketSplitter, if one is set.
_CROWD = 32


@dataclass(frozen=True)
class BucketSplitter:
    """A lossless strategy for splitting hot buckets, too expensive to apply to all texts.

    Attributes:
        entries: maps rows of ``node`` and ``text`` to rows of ``node``, a new ``bucket`` and a
            ``bound``.
        admits: a predicate on two bounds. Linked nodes must satisfy it in at least one shared
            bucket.
    """

    entries: Callable[[DataFrame], DataFrame]
    admits: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class SimilarityMatcher:
    """Rules for deciding whether two nodes in the same bucket match.

    Attributes:
        plausible: a cheap prefilter on their sketches.
        confirmed: the final verification predicate on their texts.
        texts_of: adds the ``text`` column to a DataFrame of ``node`` ids.
    """

    plausible: Callable[[Column, Column], Column]
    confirmed: Callable[[Column, Column], Column]
    texts_of: Callable[[DataFrame], DataFrame]
    sieve: BucketSplitter | None = None


def find_linked_components(
    signatures: DataFrame, matcher: SimilarityMatcher
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no row.

    ``signatures`` has one or more rows per ``node``, each with a ``buckets`` array and a
    ``sketch``, and should be cheap to rescan. Connected components are computed by alternating
    large-star and small-star steps.
    """
    members = _get_shared_bucket_members(signatures)
    texts = materialize(matcher.texts_of(members.select("node").distinct()))

    leader = max_by(struct("node", "sketch"), struct("reach", "node")).alias("leader")
    followers = join_lookup(
        members, members.groupBy("bucket").agg(leader), ["bucket"], "node"
    )
    followers = followers.where("node != leader.node")
    leader_pairs = followers.where(
        matcher.plausible(col("sketch"), col("leader.sketch"))
    )
    leader_pairs = materialize(
        leader_pairs.selectExpr("node as a", "leader.node as b").distinct()
    )
    components = connected_components(_confirm(leader_pairs, texts, matcher))

    labelled = join_lookup(
        followers.drop("leader", "reach"), components, ["node"], "bucket", "left"
    )
    labelled = labelled.withColumn("root", coalesce("root", "node"))
    bridge_candidates = materialize(
        _find_bridge_candidates(labelled, texts, matcher).distinct()
    )
    return _merge_confirmed_pairs(components, bridge_candidates, texts, matcher)


def merge_linked_components(
    components: DataFrame,
    candidates: DataFrame,
    find_cross_pairs: Callable[[DataFrame, DataFrame], DataFrame],
    matcher: SimilarityMatcher,
) -> DataFrame:
    """Merge ``components`` linked by verified pairs, without enumerating all pairs in a cluster.

    Each pair has nodes ``a`` and ``b``, their ``root_a`` and ``root_b``, and a ``distance``. Each
    component first verifies two ``candidates``: its nearest neighbour and the neighbour with the
    smallest root. This connects a cluster at two comparisons per member. Any pairs that still span
    components are then verified as well.

    Args:
        candidates: candidate pairs, possibly with duplicates. A self-pair marks a hot node, and a
            pair may be omitted only if both nodes are hot. Pairs are grouped by ``b``, so
            high-degree nodes must be in ``a``.
        find_cross_pairs: given a DataFrame with each hot ``node`` and the current components,
            returns all cross-component pairs of those nodes.
    """
    directed_edges = candidates.selectExpr(
        "stack(2, a, root_a, b, root_b, b, root_b, a, root_a) as (node, root, other, other_root)",
        "if(root_a != root_b, distance, null) as distance",
        "nullif(a, node) as other_a",
    )
    node_summary = directed_edges.groupBy("node", "root").agg(
        expr("min(distance) as distance"),
        expr("min_by(other, distance) as nearest"),
        expr("min(nullif(other_root, root)) as other_root"),
        expr("min_by(other, nullif(other_root, root)) as least"),
        expr("bool_or(node = other) as is_crowded"),
        expr("collect_set(other_a) as others"),
    )
    node_summary = materialize(node_summary)
    if node_summary.isEmpty():
        return components
    texts = materialize(matcher.texts_of(node_summary.select("node")))

    best_edge_exprs = (
        min_by(struct("node", col(neighbour_col).alias("other")), order_col)
        for neighbour_col, order_col in (
            ("nearest", "distance"),
            ("least", "other_root"),
        )
    )
    best_edges = (
        node_summary.where("distance is not null")
        .groupBy("root")
        .agg(array(*best_edge_exprs).alias("both"))
    )
    best_edges = materialize(best_edges.select("root", inline("both")))
    roots = node_summary.selectExpr("node as other", "root as other_root")
    initial_pairs = salted_lookup(best_edges, roots, ["other"], "node").selectExpr(
        "node as a", "other as b", "root as root_a", "other_root as root_b"
    )
    initial_pairs = materialize(_deduplicate_pairs(initial_pairs))
    components = materialize(
        _merge_confirmed_pairs(components, initial_pairs, texts, matcher)
    )

    remaining_pairs = _filter_cross_component_pairs(
        node_summary.selectExpr("explode(others) as a", "node as b"), components
    )
    hot_nodes = node_summary.where("is_crowded").select("node")
    if not hot_nodes.isEmpty():
        remaining_pairs = remaining_pairs.union(
            find_cross_pairs(hot_nodes, components).select(remaining_pairs.columns)
        )
    remaining_pairs = _deduplicate_pairs(remaining_pairs).join(
        initial_pairs, ["a", "b"], "left_anti"
    )
    return _merge_confirmed_pairs(
        components, materialize(remaining_pairs), texts, matcher
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "least(a, b) as a",
        "greatest(a, b) as b",
        "if(a < b, root_a, root_b) as root_a",
        "if(a < b, root_b, root_a) as root_b",
    ).distinct()


def _filter_cross_component_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``root_a`` and ``root_b``, and keep the pairs that span different components."""
    for side in ("a", "b"):
        pairs = salted_lookup(
            pairs, components.toDF(side, "root"), [side], "a, b", "left"
        )
        pairs = pairs.withColumn(f"root_{side}", coalesce("root", side)).drop("root")
    return pairs.where("root_a != root_b")


def _merge_confirmed_pairs(
    components: DataFrame,
    pairs: DataFrame,
    texts: DataFrame,
    matcher: SimilarityMatcher,
) -> DataFrame:
    """Merge the components ``root_a`` and ``root_b`` of each pair that passes text verification."""
    if pairs.isEmpty():
        return components
    root_edges = _confirm(pairs, texts, matcher).selectExpr(
        "root_a as a", "root_b as b"
    )
    root_mapping = connected_components(root_edges)
    remapped = salted_lookup(
        components, root_mapping.toDF("root", "merged"), ["root"], "node", "left"
    )
    return remapped.selectExpr("node", "coalesce(merged, root) as root").union(
        root_mapping
    )


def _get_shared_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return each node's non-singleton buckets, with ``reach`` as the sum of their sizes."""
    entries = signatures.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").count().where("count > 1")
    shared_buckets = (
        join_lookup(entries, bucket_sizes, ["bucket"], "node")
        .groupBy("node")
        .agg(collect_set("bucket").alias("shared"), F.sum("count").alias("reach"))
    )
    nodes = join_lookup(signatures, shared_buckets, ["node"], "sketch").select(
        "node", "reach", "sketch", array_intersect("shared", "buckets").alias("buckets")
    )
    return materialize(nodes).withColumn("bucket", explode("buckets")).drop("buckets")


def _find_bridge_candidates(
    members: DataFrame, texts: DataFrame, matcher: SimilarityMatcher
) -> DataFrame:
    """Return the candidate pairs that could still connect two components."""
    members = materialize(_filter_mixed_buckets(members))
    splitter = matcher.sieve
    if splitter is None:
        return _generate_cross_component_pairs(members, matcher.plausible)
    is_hot = col("members") > _CROWD
    pairs = _generate_cross_component_pairs(members.where(~is_hot), matcher.plausible)
    hot_nodes = materialize(
        members.where(is_hot).select("node", "root", "sketch").distinct()
    )
    if hot_nodes.isEmpty():
        return pairs

    def passes_prefilters(a: Column, b: Column) -> Column:
        return splitter.admits(a.bound, b.bound) & matcher.plausible(a.sketch, b.sketch)

    rebucketed = splitter.entries(texts.join(hot_nodes, "node", "left_semi")).join(
        hot_nodes, "node"
    )
    rebucketed = materialize(rebucketed.withColumn("sketch", struct("sketch", "bound")))
    return pairs.union(
        _generate_cross_component_pairs(
            _filter_mixed_buckets(rebucketed), passes_prefilters
        )
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, adding counts and the ``largest`` component."""
    mixed_buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("root", "count").alias("largest"),
            F.sum("count").alias("members"),
            count("*").alias("groups"),
        )
        .where("groups > 1")
    )
    return join_lookup(members, mixed_buckets, ["bucket"], "node")


def _generate_cross_component_pairs(
    members: DataFrame, predicate: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return same-bucket pairs that have different roots and sketches satisfying ``predicate``.

    Members of a bucket's largest component appear only on the right side of the join, so they are
    never compared with each other.
    """
    members = members.withColumn("tiles", ceil(col("members") / _TILE_SIZE))
    right = members.selectExpr(
        "bucket",
        "pmod(xxhash64(node), tiles) as tile",
        "struct(node, root, sketch) as other",
    )
    left = members.where("root != largest").withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )
    return (
        left.join(right.hint("merge"), ["bucket", "tile"])
        .where("other.root = largest or other.root < root")
        .where(predicate(col("sketch"), col("other.sketch")))
        .selectExpr(
            "node as a", "other.node as b", "root as root_a", "other.root as root_b"
        )
    )


def _confirm(
    pairs: DataFrame, texts: DataFrame, matcher: SimilarityMatcher
) -> DataFrame:
    for side in ("a", "b"):
        side_texts = texts.selectExpr(f"node as {side}", f"text as text_{side}")
        pairs = salted_lookup(pairs, side_texts, [side], "a, b")
    return pairs.where(matcher.confirmed(col("text_a"), col("text_b")))
