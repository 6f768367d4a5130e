"""Test the generic operators against plain Python reference implementations."""

from collections import Counter
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import brute_force
from tests.support.compare import collect_rows, collect_sorted_tuples
from tieout.operators import bloom
from tieout.operators.edit_distance import edit_distance_join
from tieout.operators.graphs import connected_components, find_nearest_sources
from tieout.operators.groups import split_hot_groups
from tieout.operators.joins import band_join
from tieout.operators.pairs import build_matched_pairs
from tieout.operators.similarity import find_most_similar


@pytest.fixture
def frame(spark):
    def make_df(rows, *columns):
        return spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
        )

    return make_df


def test_totals_and_row_numbers_are_correct_across_hot_group_slices(
    spark, frame, hot_groups, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = Random(2)
    keys = ["hot"] * 90 + [None] * 60 + [f"small {n % 25}" for n in range(100)]
    rows = [(key, row_id, rng.randint(1, 4)) for row_id, key in enumerate(keys)]
    groups = split_hot_groups(frame(rows, "key", "id", "weight"), ["key"])
    assert set(collect_sorted_tuples(groups.hot, "key")) == {("hot",), (None,)}

    expected = []
    for key in set(keys):
        members = sorted(
            (-weight, row_id) for row_key, row_id, weight in rows if row_key == key
        )
        total = -sum(weight for weight, _ in members)
        expected += [
            (row_id, total, rank) for rank, (_, row_id) in enumerate(members, start=1)
        ]
    result = groups.with_totals(["key"], total=F.sum("weight"))
    result = result.numbered(["key"], [desc("weight"), "id"], "place")
    assert collect_sorted_tuples(result.rows(), "id", "total", "place") == sorted(
        expected
    )


def test_supports_many_hot_groups(spark, hot_groups):
    groups = split_hot_groups(
        spark.range(20_000).selectExpr("id % 1250 as key"), ["key"]
    )
    assert groups.ordinary.isEmpty()
    with_size_df = groups.with_totals(["key"], size=F.count("*")).rows()
    assert with_size_df.where("size = 16").count() == 20_000


@pytest.mark.parametrize(
    ("size", "key"), [(1_000_000, "id div 3"), (3_000_000, "id % 3 * id")]
)
def test_partition_size_stays_bounded_as_input_grows(spark, configure, size, key):
    configure({"spark.sql.shuffle.partitions": 2})
    groups = split_hot_groups(spark.range(size).selectExpr(f"{key} as key"), ["key"])
    partition_sizes_df = groups.ordinary.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 250_000
    assert groups.rows().count() == size


def test_tiling_emits_each_pair_once_and_balances_partitions(frame):
    rows = [
        ("k", side, n, 40, 25)
        for side, size in ((True, 40), (False, 25))
        for n in range(size)
    ]
    rows.append(("one-sided", True, 0, 1, 0))
    rows = frame(rows, "key", "is_local", "line_id", "local_rows", "gov_rows")
    pairs_df = build_matched_pairs(rows, ["key"], ["line_id"], tile_side=4)
    actual = collect_sorted_tuples(
        pairs_df.selectExpr("local.line_id a", "gov.line_id b", "spark_partition_id()")
    )
    assert [pair[:2] for pair in actual] == list(product(range(40), range(25)))
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 3
    )


@pytest.mark.parametrize("reach", [0, 3])
def test_band_join(frame, reach):
    values = [(value,) for value in (*range(-9, 9), 10**18, 10**18 - 3, 10**18 - 4)]
    joined_df = band_join(frame(values, "a"), frame(values, "b"), [], "a", "b", reach)
    expected = sorted(
        (a, b) for (a,), (b,) in product(values, values) if abs(a - b) <= reach
    )
    assert collect_sorted_tuples(joined_df) == expected


def test_connected_components_on_chain_star_and_random_graphs(frame):
    rng = Random(4)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1_500, leaf) for leaf in range(1_000, 1_200))]
    edges += [
        (rng.randrange(2_000, 2_150), rng.randrange(2_000, 2_150)) for _ in range(90)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_sorted_tuples(connected_components(frame(edges, "a", "b"))) == expected
    )


@pytest.mark.parametrize(("chain_length", "clique_size"), [(0, 0), (600, 2), (14, 30)])
def test_nearest_sources(frame, chain_length, clique_size):
    """Cover a random graph, a long chain with shortcuts, and a clique.

    The chain is traversed in multi-hop steps; the clique prevents that optimization.
    """
    rng = Random(6)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(70)] + [(3, 3)]
    chain = range(100, 100 + chain_length)
    edges += [(100, 77), (101, 5), *((node + 1, node) for node in chain)]
    edges += [(node + rng.randint(-3, 3), node) for node in chain[::7]]
    edges += product(range(1_000, 1_000 + clique_size), repeat=2)
    sources = (3, 5, 11, 77)
    visited = frontier = {source: (0, source) for source in sources}
    while frontier:
        candidates = [
            (frontier[head], tail) for tail, head in edges if head in frontier
        ]
        candidates = sorted(
            (entry for entry in candidates if entry[1] not in visited), reverse=True
        )
        frontier = {tail: (hops + 1, origin) for (hops, origin), tail in candidates}
        visited = visited | frontier
    sources_df = frame(zip(sources, sources), "node", "origin")
    result_df = find_nearest_sources(sources_df, frame(edges, "tail", "head"))
    assert collect_sorted_tuples(result_df) == sorted(
        (node, *nearest) for node, nearest in visited.items()
    )


@pytest.mark.parametrize(("max_edits", "crowd"), [(1, 1_000), (2, 1_000), (2, 2)])
def test_edit_distance_join(frame, max_edits, crowd):
    rng = Random(8)
    left, right = (
        {"".join(rng.choices("AB𝒜", k=rng.randint(1, 9))) for _ in range(130)}
        for _ in "lr"
    )
    distances = (
        (a, b, brute_force.edit_distance(a, b)) for a, b in product(left, right)
    )
    input_dfs = frame([*zip(left), (None,)], "a"), frame([*zip(right), (None,)], "b")
    joined_df = edit_distance_join(*input_dfs, [], "a", "b", max_edits, crowd)
    assert collect_sorted_tuples(joined_df) == sorted(
        pair for pair in distances if pair[2] <= max_edits
    )


def test_most_similar_finds_every_best_match(frame):
    """Most names have a common suffix, so the best match often shares only frequent trigrams."""
    rng = Random(9)
    suffixes = ["", "MILLS", *["ENTERPRISESPRIVATELIMITED"] * 2, "PRIVATELIMITED"]
    long_text = "".join(rng.choices("ABCDEFGHIJ", k=3_000))
    queries, candidates = (
        {
            "".join(rng.choices("ABCDख𝒜", k=rng.randint(3, 9))) + suffix
            for suffix in suffixes * 40
        }
        for _ in "wk"
    )
    queries |= {long_text[:2_500] + "XYZ", "ABCDE"}
    candidates |= {long_text, "ABCDEFG"}
    best_scores = {
        text: max(brute_force.trigram_similarity(text, c) for c in candidates)
        for text in queries
    }

    input_dfs = frame(zip([*queries, "AB"]), "text"), frame(zip(candidates), "text")
    matches = collect_rows(find_most_similar(*input_dfs, 0.6))
    assert {row["text"]: row["similarity"] for row in matches} == {
        text: similarity
        for text, similarity in best_scores.items()
        if similarity >= 0.6
    }
    for row in matches:
        assert row["match"] in candidates
        assert (
            brute_force.trigram_similarity(row["text"], row["match"])
            == row["similarity"]
        )


def test_most_similar_finds_best_match_among_many_near_duplicates(frame):
    def build_name_trigrams(units) -> dict[str, set[str]]:
        # This company name is fictitious.
        company = (
            "SHREE VENKATESHWARA AGRO FOOD PROCESSING AND COLD STORAGE PRIVATE LIMITED"
        )
        names = (f"{company} UNIT {unit}" for unit in units)
        return {name: {name[i : i + 3] for i in range(len(name) - 2)} for name in names}

    candidates = build_name_trigrams(range(5_000))
    queries = build_name_trigrams(Random(4).sample(range(10_000, 1_000_000), 80))
    best_scores = {
        name: max(
            len(trigrams & other) / len(trigrams | other)
            for other in candidates.values()
        )
        for name, trigrams in queries.items()
    }
    matches = collect_rows(
        find_most_similar(
            frame(zip(queries), "text"), frame(zip(candidates), "text"), 0.6
        )
    )
    assert {row["text"]: row["similarity"] for row in matches} == best_scores
    for row in matches:
        assert (
            brute_force.trigram_similarity(row["text"], row["match"])
            == row["similarity"]
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000)
    num_blocks = bloom.required_block_count(20_000)
    filter_df = bloom.build_filter(keys_df.where("id < 20000"), ["id"], num_blocks)
    absent_df = bloom.filter_definitely_absent(keys_df, ["id"], filter_df, num_blocks)
    min_id, count = absent_df.agg(F.min("id"), F.count("*")).first()
    assert min_id >= 20_000 and count > 0.995 * 20_000
    assert filter_df.count() <= 20_000 / 32
