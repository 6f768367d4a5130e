"""Test closest-first matching, carry-forward and split bookings against brute-force results."""

from collections import Counter
from datetime import date
from itertools import combinations, combinations_with_replacement, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import brute_force
from tests.support.compare import (
    assert_same_rows,
    run_reference_sql,
    collect_rows,
    collect_sorted_tuples,
)
from tests.support.tables import read_rows, write_tables
from tieout import PurchaseRules
from tieout.operators.closest import NO_PARTNER, UNSEEN_PARTNER, match_closest_greedy
from tieout.operators.subset_sums import (
    AmountBlock,
    propose_best_subsets,
    find_combinations,
)
from tieout.plans.inputs import read_purchases
from tieout.plans.purchase_analysis import (
    closest_first_pairing,
    split_and_merged_bookings,
)
from tieout.plans.purchases import carry_forward_open_items
from tieout.purchases import closest_pairs
from tieout.purchases.split_bookings import find_split_bookings
from tieout.sinks.stored_table import StoredTable
from tieout.sources.tables import PURCHASE_TABLES

amounts = st.lists(st.integers(0, 12), max_size=9)


def write_single_supplier_tables(directory, local_values, gov_values) -> str:
    def build_rows(values):
        return [{"gstin": "A", "taxable_value": value} for value in values]

    return write_tables(
        directory,
        purchase_register=build_rows(local_values),
        portal_invoices=build_rows(gov_values[::2]),
        portal_notes=build_rows(gov_values[1::2]),
    )


@settings(max_examples=500)
@given(amounts, amounts, st.integers(0, 5), st.sets(st.integers(0, 12), max_size=2))
def test_greedy_matching_equals_sorting_all_pairs(left, right, max_distance, truncated):
    unseen = sorted(truncated & set(right))
    candidates = [(index, amount, index) for index, amount in enumerate(right)]
    for amount in unseen:
        last_index = max(index for index, value in enumerate(right) if value == amount)
        candidates += [
            (last_index + copy / 100, amount, UNSEEN_PARTNER) for copy in range(1, 10)
        ]
    pairs = sorted(
        (abs(target - amount), left_index, order, match_id)
        for (left_index, target), (order, amount, match_id) in product(
            enumerate(left), candidates
        )
    )
    expected = [NO_PARTNER] * len(left)
    matched = set()
    for distance, left_index, order, match_id in pairs:
        if (
            distance <= max_distance
            and expected[left_index] == NO_PARTNER
            and order not in matched
        ):
            expected[left_index] = match_id
            matched.add(order)
    assert match_closest_greedy(left, right, unseen, max_distance) == expected


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_closest_first_pairing(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = brute_force.match_closest_first(
        run_reference_sql("judged_purchases", data_dir)
    )
    assert_same_rows(closest_first_pairing(spark, data_dir), expected)


def test_closest_first_pairing_with_skewed_supplier(spark, tmp_path, hot_groups):
    """Cover heavily duplicated amounts with tied distances and dense amounts at range boundaries."""
    rng = Random(3)
    local = (
        [500] * 70
        + [502] * 3
        + [-900] * 40
        + [rng.randrange(180, 230) for _ in range(50)]
    )
    gov = (
        [501] * 60
        + [499] * 2
        + [507] * 30
        + [rng.randrange(180, 230) for _ in range(40)]
    )
    rng.shuffle(local)
    rng.shuffle(gov)
    data_dir = write_single_supplier_tables(tmp_path, local, gov)
    expected = brute_force.match_closest_first(
        run_reference_sql("judged_purchases", data_dir)
    )
    assert_same_rows(closest_first_pairing(spark, data_dir), expected)


def test_tied_duplicate_amounts_are_matched_in_one_pass(
    spark, tmp_path, hot_groups, monkeypatch
):
    """Each amount has dozens of times as many duplicates as a single pass exposes."""
    original_run = closest_pairs._MatchingPass.run
    passes = []

    def spy_run(self, df):
        passes.append(self.number)
        return original_run(self, df)

    monkeypatch.setattr(closest_pairs._MatchingPass, "run", spy_run)
    rng = Random(4)
    local = [500] * 600 + rng.choices([898, 902], k=600)
    gov = rng.choices([499, 501], k=603) + [900] * 600
    data_dir = write_single_supplier_tables(tmp_path, local, gov)
    expected = brute_force.match_closest_first(
        run_reference_sql("judged_purchases", data_dir)
    )
    assert_same_rows(closest_first_pairing(spark, data_dir), expected)
    assert passes == [0]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_carry_forward(spark, request, tables, hot_groups):
    data_dir = request.getfixturevalue(tables)
    expected = brute_force.carry_forward(run_reference_sql("purchase_rows", data_dir))
    assert {row["status"] for row in expected} == {"cleared", "expired", "open"}
    assert_same_rows(carry_forward_open_items(spark, data_dir), expected)


def test_carry_forward_resumes_from_stored_open_items(
    spark, awkward_dir, tmp_path, out_dir
):
    """Each run receives only its own months, so earlier months must come from stored state."""
    expected = brute_force.carry_forward(
        run_reference_sql("purchase_rows", awkward_dir)
    )
    full_tables = {name: read_rows(awkward_dir, name) for name in PURCHASE_TABLES}
    october = date(2022, 10, 1)
    december = date(2022, 12, 1)
    for after, through in [
        (date.min, october),
        (october, december),
        (december, date.max),
    ]:
        tables = {
            name: [row for row in rows if after < row["tax_period"] <= through]
            for name, rows in full_tables.items()
        }
        data_dir = write_tables(tmp_path / str(through), **tables)
        result_df = carry_forward_open_items(spark, data_dir, out_dir)
        if through == october:
            open_in_october = collect_sorted_tuples(
                result_df.where("status = 'open'"), "source", "line_id"
            )
    assert_same_rows(result_df, expected)

    stored_df = StoredTable(spark, f"{out_dir}/open_items").read()
    october_open_df = stored_df.where(f"as_of = '{october}' and status = 'open'")
    assert (
        collect_sorted_tuples(october_open_df, "source", "line_id") == open_in_october
    )
    assert_same_rows(
        carry_forward_open_items(spark, awkward_dir, out_dir, after=october), expected
    )


def test_carry_forward_detects_late_arriving_rows(
    spark, awkward_dir, tmp_path, out_dir
):
    def is_late(row: dict) -> bool:
        is_recent = row["tax_period"] > date(2022, 10, 1)
        return is_recent and (row["line_id"] % 7 == 0 or row["business_id"] == 2)

    on_time = {
        name: [row for row in read_rows(awkward_dir, name) if not is_late(row)]
        for name in PURCHASE_TABLES
    }
    initial_df = carry_forward_open_items(
        spark, write_tables(tmp_path / "early", **on_time), out_dir
    )
    expected = brute_force.carry_forward(
        run_reference_sql("purchase_rows", awkward_dir)
    )
    assert initial_df.count() < len(expected)
    for _ in range(2):
        assert_same_rows(
            carry_forward_open_items(spark, awkward_dir, out_dir), expected
        )


def count_unmatched_rows(local, gov) -> Counter:
    return Counter(
        [*((True, amount) for amount in local), *((False, amount) for amount in gov)]
    )


@settings(max_examples=500)
@given(
    st.dictionaries(
        st.tuples(st.booleans(), st.integers(1, 30)), st.integers(1, 7), max_size=7
    )
)
def test_find_combinations_is_valid_and_maximal(amount_counts):
    remaining = Counter(amount_counts)
    for is_local, target, parts, repeats in find_combinations(amount_counts, 1):
        assert repeats > 0 and len(parts) in (2, 3) and abs(target - sum(parts)) <= 1
        remaining.subtract(
            [(is_local, target), *((not is_local, part) for part in parts)] * repeats
        )
    assert min(remaining.values(), default=0) >= 0
    unmatched = [key for key, count in remaining.items() for _ in range(min(count, 3))]
    for (is_local, target), subset_size in product(unmatched, (2, 3)):
        candidates = [amount for side, amount in unmatched if side != is_local]
        assert all(
            abs(target - sum(parts)) > 1
            for parts in combinations(candidates, subset_size)
        )


@settings(max_examples=300)
@given(
    st.dictionaries(st.integers(1, 25), st.integers(1, 3), min_size=1, max_size=9),
    st.integers(1, 4),
    st.integers(2, 3),
    st.integers(0, 2),
)
def test_best_subsets_are_independent_of_block_size(
    part_counts, block_size, subset_size, tolerance
):
    targets = np.arange(1, 70)
    entries = np.array(sorted(part_counts.items()))
    best = {}
    blocks = [
        AmountBlock(*entries[start : start + block_size].T)
        for start in range(0, len(entries), block_size)
    ]
    for block_group in combinations_with_replacement(blocks[::-1], subset_size):
        for proposal in propose_best_subsets(targets, list(block_group), tolerance):
            best[proposal.whole] = min(proposal, best.get(proposal.whole, proposal))
    assert sorted(best.values()) == sorted(
        propose_best_subsets(
            targets, [AmountBlock(*entries.T)] * subset_size, tolerance
        )
    )


def test_finds_only_matching_pair_among_thousands_of_candidates():
    hundreds = range(100, 300_000, 100)
    for target in (107, 150_007, 299_907):
        matches = find_combinations(count_unmatched_rows([target], [7, *hundreds]), 1)
        assert list(matches) == [(True, target, [target - 7, 7], 1)]
    matches = find_combinations(
        count_unmatched_rows([300_050], [*hundreds, 150_020, 150_030]), 1
    )
    assert list(matches) == [(True, 300_050, [150_030, 150_020], 1)]


@pytest.mark.parametrize("padding", [0, 96, 900])
def test_prefers_exact_split_over_approximate_split(padding):
    amount_counts = count_unmatched_rows(
        [30, 40, 60, 75, *range(5_000, 5_000 + padding)], [100]
    )
    assert list(find_combinations(amount_counts, 10)) == [(False, 100, [60, 40], 1)]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_split_bookings(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    split_rows = collect_rows(split_and_merged_bookings(spark, data_dir))
    assert split_rows
    unmatched = run_reference_sql("unmatched_purchases", data_dir)
    brute_force.assert_valid_and_maximal_splits(split_rows, unmatched)


def test_split_bookings_with_high_volume_supplier(spark, tmp_path):
    """Cover duplicate amounts that combine repeatedly and rare combinations that span blocks."""
    rng = Random(5)
    local = [100] * 41 + [rng.randrange(1_000, 90_000) for _ in range(30)]
    gov = [200] * 9 + [300] * 6 + [sum(rng.sample(local[41:], 3)) for _ in range(6)]
    gov += [sum(local[-2:]) + 10, 7_000, 9_000]
    data_dir = write_single_supplier_tables(tmp_path, [*local, 16_004], gov)
    ledger = read_purchases(spark, data_dir, PurchaseRules())
    split_rows = collect_rows(find_split_bookings(ledger, search_size=12))
    assert_same_rows(split_rows, find_split_bookings(ledger))
    assert len(split_rows) > 40
    unmatched = run_reference_sql("unmatched_purchases", data_dir)
    brute_force.assert_valid_and_maximal_splits(split_rows, unmatched)
