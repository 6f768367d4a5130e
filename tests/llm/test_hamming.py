"""Tests for the Hamming distance pair search, checked against brute-force comparison."""

from itertools import combinations
from math import comb
from random import Random

import pytest

from tests.support.compare import collect_sorted_tuples
from tieout.llm import hamming
from tieout.llm.hamming import (
    HashBlock,
    cheapest_blocks,
    find_hamming_pairs,
    build_covering_masks,
)


@pytest.mark.parametrize("hashes", [1, 2**10, 2**13, 2**17, 2**20])
def test_blocks_are_disjoint_and_cover_max_distance(hashes):
    for max_distance in range(129):
        blocks = cheapest_blocks(hashes, max_distance)
        bits = [
            (block.in_high, block.offset + i)
            for block in blocks
            for i in range(block.width)
        ]
        assert len(set(bits)) == len(bits)
        assert all(0 <= pos < 64 for _, pos in bits)
        assert not bits or sum(block.radius + 1 for block in blocks) > max_distance


def test_candidate_rate_is_low_for_large_inputs():
    def match_probability(block):
        return (
            sum(comb(block.width, flips) for flips in range(block.radius + 1))
            / 2**block.width
        )

    assert sum(map(match_probability, cheapest_blocks(200_000, 24))) < 0.05


@pytest.mark.parametrize(
    ("hashes", "max_distance"), [(2**14, 3), (2**14, 24), (2**18, 24)]
)
def test_finds_pairs_that_match_in_only_one_block(
    spark, monkeypatch, hashes, max_distance
):
    blocks = cheapest_blocks(hashes, max_distance)
    monkeypatch.setattr(hamming, "cheapest_blocks", lambda *_: blocks)
    rng = Random(3)
    build_hashes = []
    probe_hashes = []
    for matching_block in [*blocks, None]:
        for bits in (0, 2**128 - 1, *(rng.getrandbits(128) for _ in range(4))):
            build_hashes.append(bits)
            for block in blocks:
                for i in rng.sample(
                    range(block.width), block.radius + (block != matching_block)
                ):
                    bits ^= 1 << (64 * block.in_high + block.offset + i)
            probe_hashes.append(bits)

    def to_int64(value):
        return (value + 2**63) % 2**64 - 2**63

    # Comparison group 0 joins the build side (is_host) to the probe side. Group 1 is a self-join.
    entries = [(0, True, bits) for bits in build_hashes] + [
        (0, False, bits) for bits in probe_hashes
    ]
    entries += [(1, True, bits) for bits in build_hashes + probe_hashes]
    expected = {
        (a, b, (x ^ y).bit_count())
        for a, (group_a, is_build_a, x) in enumerate(entries)
        for b, (group_b, is_build_b, y) in enumerate(entries[a:], a)
        if group_a == group_b and (group_a or is_build_a != is_build_b)
        if (x ^ y).bit_count() <= max_distance
    }
    rows = [
        (group, is_build, item, to_int64(bits >> 64), to_int64(bits))
        for item, (group, is_build, bits) in enumerate(entries)
    ]
    schema = "meeting int, is_host boolean, item int, high long, low long"
    pairs_df = find_hamming_pairs(spark.createDataFrame(rows, schema), max_distance)
    actual = collect_sorted_tuples(pairs_df, "host", "guest", "distance")
    assert {(min(a, b), max(a, b), distance) for a, b, distance in actual} == expected


@pytest.mark.parametrize("radius", range(7))
def test_masks_cover_all_bit_flips_within_radius(radius):
    masks = build_covering_masks(HashBlock(True, 48, 16, radius))
    for bits in combinations(range(48, 64), radius):
        assert not (masks & sum(1 << bit for bit in bits)).all()


def test_under_one_percent_of_unrelated_hashes_are_compared():
    masks = [
        mask
        for block in cheapest_blocks(200_000, 24)
        for mask in build_covering_masks(block)
    ]
    assert sum(0.5 ** mask.bit_count() for mask in masks) < 0.01


@pytest.mark.parametrize("hosts", [200, 300])
def test_dense_cluster_yields_each_cross_family_pair_once(spark, monkeypatch, hosts):
    blocks = cheapest_blocks(2**18, 24)
    monkeypatch.setattr(hamming, "cheapest_blocks", lambda *_: blocks)
    monkeypatch.setattr(hamming, "_PAIRS_AT_ONCE", 500)
    rng = Random(4)
    hashes = [sum(1 << i for i in rng.sample(range(128), n % 25)) for n in range(300)]
    expected = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 24 and a % 7 != b % 7
        if hosts == 300 or a < hosts <= b
    ]
    rows = [
        (0, n < hosts, n, n % 7, (bits >> 64) - 2**63, bits % 2**64 - 2**63)
        for n, bits in enumerate(hashes)
    ]
    schema = "meeting int, is_host boolean, item int, kin int, high long, low long"
    pairs_df = find_hamming_pairs(spark.createDataFrame(rows, schema), 24, family="kin")
    assert (
        sorted(
            tuple(sorted(pair))
            for pair in collect_sorted_tuples(pairs_df, "host", "guest")
        )
        == expected
    )
