"""Greedy closest-first matching of integer amounts within groups of bounded size."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from heapq import heappop, heappush
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Sentinel indices for a left row that is unmatched, or matched to a truncated right row.
NO_PARTNER = -1
UNSEEN_PARTNER = -2


def closest_partner_indices(
    left_col: str, right_col: str, truncated_col: str, tolerance: int
) -> Column:
    """Apply :func:`match_closest_greedy` to three array columns."""

    @pandas_udf("array<int>")
    def match_groups(*columns: pd.Series) -> pd.Series:
        groups = ([amounts.tolist() for amounts in group] for group in zip(*columns))
        return pd.Series([match_closest_greedy(*group, tolerance) for group in groups])

    return match_groups(left_col, right_col, truncated_col)


def match_closest_greedy(
    left: Sequence[int], right: Sequence[int], truncated: Iterable[int], tolerance: int
) -> list[int]:
    """Return each left row's matching index in ``right``, pairing the closest unmatched rows first.

    Matched amounts differ by at most ``tolerance``. Both lists are in priority order, which breaks
    ties. Amounts in ``truncated`` are assumed to have unlimited right rows after the listed ones.

    Rows are grouped into a sorted linked list with one node per amount and side. The closest pair
    always comes from adjacent nodes, so only those are pushed onto the heap. When a node is
    exhausted, its neighbours are linked to each other.
    """
    matches = [NO_PARTNER] * len(left)
    heap = []

    def link_nodes(low: _AmountNode | None, high: _AmountNode | None) -> None:
        if low:
            low.above = high
        if high:
            high.below = low
        if (
            low
            and high
            and low.offered != high.offered
            and high.amount - low.amount <= tolerance
        ):
            heappush(heap, (_next_pair_priority(low, high), low, high))

    for neighbours in pairwise(_piles(left, right, truncated)):
        link_nodes(*neighbours)
    while heap:
        priority, low, high = heappop(heap)
        if not (low.rows and high.rows):
            continue
        if priority == _next_pair_priority(low, high):
            left_node, right_node = (high, low) if low.offered else (low, high)
            matches[left_node.take()] = right_node.take()
        link_nodes(low if low.rows else low.below, high if high.rows else high.above)
    return matches


@dataclass(order=True, slots=True)
class _AmountNode:
    """Linked-list node holding the unmatched rows for one amount and side, in priority order.

    ``offered`` is true for right-side nodes, and ``endless`` marks a truncated amount.
    """

    amount: int
    offered: bool
    rows: deque = field(default_factory=deque, compare=False)
    endless: bool = field(default=False, compare=False)
    below: _AmountNode | None = field(default=None, compare=False)
    above: _AmountNode | None = field(default=None, compare=False)

    def take(self) -> int:
        return (
            UNSEEN_PARTNER
            if self.endless and len(self.rows) == 1
            else self.rows.popleft()
        )


def _piles(
    left: Sequence[int], right: Sequence[int], truncated: Iterable[int]
) -> list[_AmountNode]:
    nodes = {}
    for is_right, amounts in ((False, left), (True, right)):
        for index, amount in enumerate(amounts):
            if (amount, is_right) not in nodes:
                nodes[amount, is_right] = _AmountNode(amount, is_right)
            nodes[amount, is_right].rows.append(index)
    for amount in set(truncated):
        # A sentinel ranked just after the last listed row represents all the truncated rows.
        node = nodes[amount, True]
        node.rows.append(node.rows[-1] + 0.5)
        node.endless = True
    return [nodes[key] for key in sorted(nodes)]


def _next_pair_priority(low: _AmountNode, high: _AmountNode) -> tuple:
    """Return the heap key for the next pair from two nodes: (distance, left index, right index)."""
    left_node, right_node = (high, low) if low.offered else (low, high)
    return high.amount - low.amount, left_node.rows[0], right_node.rows[0]
