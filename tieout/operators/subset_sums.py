"""Subset-sum matching: find amounts that are the sum of two or three others in a bounded set.

A single rule selects the subsets. Exact sums take precedence over approximate ones, and pairs over
triples. Each such stage runs in rounds: every target amount proposes its best subset, and a
proposal that outranks all others on each of its amounts is accepted as many times as the remaining
counts allow. Preferences and ranks come from a hash of the amounts, so targets rarely compete for
the same addend and few rounds are needed.

A target's best subset overall is the best of its per-block results for any blocks that cover the
amounts, so the search can be split into blocks of any size without changing the result.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NO_LIMIT = np.iinfo(np.int64).max

# Identifies the rows with the same side and amount: (is_local, amount).
BucketKey = tuple[bool, int]


class AmountBlock(NamedTuple):
    """Distinct, positive, ascending ``amounts`` and the available count (``stock``) of each."""

    amounts: np.ndarray
    stock: np.ndarray


class Proposal(NamedTuple):
    """A target (``whole``) and its addends (``pieces``), largest first. Lowest ``rank`` is best."""

    rank: list[int]
    whole: int
    pieces: list[int]


class SubsetMatch(NamedTuple):
    """An accepted subset and its multiplicity (``times``); ``is_local`` is the target's side."""

    is_local: bool
    whole: int
    pieces: list[int]
    times: int


def build_search_stages(tolerance: int) -> list[tuple[int, int]]:
    """Return the allowed difference and subset size of each stage, highest confidence first."""
    return [
        (stage_tolerance, subset_size)
        for stage_tolerance in sorted({0, tolerance})
        for subset_size in (2, 3)
    ]


def find_combinations(
    bucket_counts: Mapping[BucketKey, int], tolerance: int
) -> Iterator[SubsetMatch]:
    """Yield matches from ``bucket_counts`` until no remaining subset sums within ``tolerance``."""
    remaining = Counter(bucket_counts)
    for stage_tolerance, subset_size in build_search_stages(tolerance):
        active_targets = set(remaining)
        while proposals := sorted(
            _generate_proposals(remaining, active_targets, stage_tolerance, subset_size)
        ):
            claimed_keys = set()
            for (_, target, addends), is_local in proposals:
                required = Counter(
                    [
                        (is_local, target),
                        *((not is_local, addend) for addend in addends),
                    ]
                )
                if claimed_keys.isdisjoint(required):
                    match_count = min(
                        remaining[key] // required[key] for key in required
                    )
                    remaining.subtract(
                        {key: match_count * required[key] for key in required}
                    )
                    yield SubsetMatch(is_local, target, addends, match_count)
                claimed_keys.update(required)
            active_targets = {
                (is_local, proposal.whole) for proposal, is_local in proposals
            }


def propose_best_subsets(
    targets: np.ndarray, blocks: list[AmountBlock], tolerance: int
) -> list[Proposal]:
    """Return each target's best subset, one addend from each of 2 or 3 descending ``blocks``."""
    min_sum, max_sum = (
        sum(block.amounts[index] for block in blocks) for index in (0, -1)
    )
    targets = targets[
        (targets >= min_sum - tolerance) & (targets <= max_sum + tolerance)
    ]
    if not len(targets):
        return []
    if len(blocks) == 2:
        addends = _find_best_pairs(
            targets, targets, np.full(len(targets), _NO_LIMIT), *blocks, tolerance
        )
    else:
        addends = _find_best_triples(targets, *blocks, tolerance)
    targets = targets[addends[:, -1] > 0]
    addends = addends[addends[:, -1] > 0]
    ranks = np.column_stack(
        [_hash_priorities(targets, addends[:, :-1]), -addends[:, -1]]
    )
    return list(map(Proposal, ranks.tolist(), targets.tolist(), addends.tolist()))


def _generate_proposals(
    remaining: Mapping[BucketKey, int],
    active_targets: set[BucketKey],
    tolerance: int,
    subset_size: int,
) -> Iterator[tuple[Proposal, bool]]:
    available_keys = sorted(key for key, count in remaining.items() if count)
    for is_local in (False, True):
        targets = [
            key[1]
            for key in available_keys
            if key[0] == is_local and key in active_targets
        ]
        addend_counts = [
            (key[1], remaining[key]) for key in available_keys if key[0] != is_local
        ]
        if targets and sum(count for _, count in addend_counts) >= subset_size:
            for proposal in propose_best_subsets(
                np.array(targets),
                [AmountBlock(*np.array(addend_counts).T)] * subset_size,
                tolerance,
            ):
                yield proposal, is_local


def _hash_priorities(targets: np.ndarray, addends: np.ndarray) -> np.ndarray:
    """Hash each addend to a priority per target (row). Lower is better; distinct addends never tie."""
    hashes = (
        targets.astype(np.uint64)[:, None] * _HASH_MULTIPLIER
        + addends.astype(np.uint64)
    ) * _HASH_MULTIPLIER
    return ((hashes ^ hashes >> 32) * _HASH_MULTIPLIER).astype(np.int64)


def _find_best_pairs(
    targets: np.ndarray,
    remainders: np.ndarray,
    used_amounts: np.ndarray,
    upper: AmountBlock,
    lower: AmountBlock,
    tolerance: int,
) -> np.ndarray:
    """Return the best two addends that sum to each row's remainder, or zeros if there are none.

    Each row has already used one addend, given in ``used_amounts``, and no other may be larger.
    """
    available = upper.stock - (upper.amounts == used_amounts[:, None])
    complements = remainders[:, None] - upper.amounts
    max_lower = np.minimum(complements + tolerance, upper.amounts - (available < 2))
    lower_addends = np.append(0, lower.amounts)[
        lower.amounts.searchsorted(max_lower, "right")
    ]
    is_valid = (lower_addends > 0) & (lower_addends >= complements - tolerance)
    is_valid &= (available > 0) & (upper.amounts <= used_amounts[:, None])
    best_idx = np.arange(len(targets)), np.where(
        is_valid, _hash_priorities(targets, upper.amounts), _NO_LIMIT
    ).argmin(1)
    return (
        np.column_stack([upper.amounts[best_idx[1]], lower_addends[best_idx]])
        * is_valid[best_idx][:, None]
    )


def _find_best_triples(
    targets: np.ndarray,
    top: AmountBlock,
    upper: AmountBlock,
    lower: AmountBlock,
    tolerance: int,
) -> np.ndarray:
    """Return the best three addends for each target; the last is zero if there is no match.

    Pair sums are computed once for all targets and used to prune candidates for the largest addend.
    """
    pair_sums = np.append(
        np.sort(upper.amounts[:, None] + lower.amounts, axis=None), _NO_LIMIT
    )
    remainders = targets[:, None] - top.amounts
    is_candidate = pair_sums[
        pair_sums.searchsorted(remainders - tolerance)
    ] <= np.minimum(remainders + tolerance, 2 * top.amounts)
    priorities = _hash_priorities(targets, top.amounts)
    addends = np.zeros((len(targets), 3), np.int64)
    while len(
        pending := np.flatnonzero(is_candidate.any(axis=1) & (addends[:, -1] == 0))
    ):
        best_idx = np.where(
            is_candidate[pending], priorities[pending], _NO_LIMIT
        ).argmin(axis=1)
        is_candidate[pending, best_idx] = False
        largest = addends[pending, 0] = top.amounts[best_idx]
        addends[pending, 1:] = _find_best_pairs(
            targets[pending],
            remainders[pending, best_idx],
            largest,
            upper,
            lower,
            tolerance,
        )
    return addends
