"""Tests for finding hashes that have a near neighbor, checked against brute-force comparison."""

from itertools import combinations
from random import Random

import pytest

from tests.support.compare import collect_sorted_tuples
from tieout.llm import neighbours
from tieout.llm.neighbours import plan_narrow_blocks, find_neighbour_subset


def run_neighbour_search(spark, hashes, build_size, max_distance, families=None):
    rows = [
        (
            0,
            n < build_size,
            n,
            n % (families or len(hashes)),
            (bits >> 64) - 2**63,
            bits % 2**64 - 2**63,
        )
        for n, bits in enumerate(hashes)
    ]
    schema = "meeting int, is_host boolean, item int, kin int, high long, low long"
    return find_neighbour_subset(
        spark.createDataFrame(rows, schema), max_distance, "kin"
    )


def random_bitmask(rng, num_set_bits):
    return sum(1 << i for i in rng.sample(range(128), num_set_bits))


def test_blocks_are_disjoint_and_cover_max_distance():
    for max_distance in range(129):
        blocks = plan_narrow_blocks(max_distance)
        bits = [offset + i for offset, width, _ in blocks for i in range(width)]
        assert len(set(bits)) == len(bits)
        assert all(0 <= pos < 128 for pos in bits)
        assert sum(radius + 1 for _, _, radius in blocks) > max_distance


@pytest.mark.parametrize(
    ("max_distance", "has_guests"), [(3, False), (24, False), (24, True)]
)
def test_finds_pairs_that_match_in_only_one_block(
    spark, monkeypatch, max_distance, has_guests
):
    monkeypatch.setattr(neighbours, "_BUCKET_HASHES", 0.001)
    blocks = plan_narrow_blocks(max_distance)
    rng = Random(3)
    build_hashes = []
    probe_hashes = []
    for matching_block in [*blocks * 5, None]:
        build_hashes.append(bits := rng.getrandbits(128))
        for block in blocks:
            offset, width, radius = block
            for i in rng.sample(range(width), radius + (block != matching_block)):
                bits ^= 1 << (offset + i)
        probe_hashes.append(bits)
    pairs_df = run_neighbour_search(
        spark,
        build_hashes + probe_hashes,
        len(build_hashes) * (1 if has_guests else 2),
        max_distance,
    )
    pairs = {
        tuple(sorted(pair)) for pair in collect_sorted_tuples(pairs_df, "host", "guest")
    }
    assert pairs == {(n, n + len(build_hashes)) for n in range(len(build_hashes) - 1)}


@pytest.mark.parametrize("hosts", [10, 890, 900])
def test_finds_every_hash_with_a_neighbour_around_dense_cluster(spark, hosts):
    rng = Random(4)
    center = rng.getrandbits(128)
    hashes = [
        center ^ random_bitmask(rng, rng.choice([1, 2, 3, 25, 28, 30]))
        for _ in range(900)
    ]
    expected = {
        item
        for a, b in combinations(range(900), 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 24 and a % 7 != b % 7
        if hosts == 900 or a < hosts <= b
        for item in (a, b)
    }
    results = (
        run_neighbour_search(spark, hashes, hosts, 24, families=7).distinct().collect()
    )
    assert all(
        (hashes[a] ^ hashes[b]).bit_count() == distance <= 24
        for a, b, distance in results
    )
    assert expected <= {item for a, b, _ in results for item in (a, b)}


def test_pair_count_grows_linearly_with_dense_cluster_size(spark):
    small_count, large_count = (
        run_neighbour_search(spark, [5] * size, size, 24).count()
        for size in (500, 5_000)
    )
    assert 0 < large_count < 11 * small_count


def test_outliers_are_not_paired_with_entire_dense_cluster(spark):
    rng = Random(5)
    center = rng.getrandbits(128)
    hashes = [
        center ^ random_bitmask(rng, 10 if n % 20 == 0 else 2) for n in range(8_000)
    ]
    small_count, large_count = (
        run_neighbour_search(spark, hashes[:size], size, 24).count()
        for size in (2_000, 8_000)
    )
    assert 0 < large_count < 5 * small_count
    assert large_count < 100 * len(hashes)


@pytest.mark.parametrize("hosts", [10, 600, 1_190, 1_200])
def test_omits_pairs_only_when_both_hashes_are_in_dense_clusters(spark, hosts):
    rng = Random(6)
    center = rng.getrandbits(128)
    # Two dense clusters that share buckets in the high 64 bits but are far apart in the low 64.
    centers = [center, center ^ rng.getrandbits(64)]
    flip_counts = [1, 2, 3, 4, 12, 22, 30]
    hashes = [
        rng.choice(centers) ^ random_bitmask(rng, rng.choice(flip_counts))
        for _ in range(900)
    ]
    hashes += [bits ^ random_bitmask(rng, 24) for bits in hashes[:300]]
    close_pairs = {
        (a, b)
        for a, b in combinations(range(1_200), 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 24 and a % 7 != b % 7
    }
    expected_pairs = {
        (a, b) for a, b in close_pairs if hosts == 1_200 or a < hosts <= b
    }
    results = (
        run_neighbour_search(spark, hashes, hosts, 24, families=7).distinct().collect()
    )
    dense_items = {a for a, b, _ in results if a == b}
    actual_pairs = {(min(a, b), max(a, b)) for a, b, _ in results if a != b}
    assert actual_pairs < close_pairs
    assert {
        item for pair in expected_pairs - actual_pairs for item in pair
    } <= dense_items
    assert any(not dense_items.issuperset(pair) for pair in expected_pairs)


def test_large_bucket_of_unrelated_hashes_is_not_a_dense_cluster(spark):
    rng = Random(7)
    hashes = [rng.getrandbits(108) << 20 for _ in range(500)]
    pairs_df = run_neighbour_search(spark, [*hashes, hashes[0]], 501, 24)
    assert {
        tuple(sorted(pair)) for pair in collect_sorted_tuples(pairs_df, "host", "guest")
    } == {(0, 500)}
