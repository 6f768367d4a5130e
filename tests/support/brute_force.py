"""Brute-force reference implementations of the matching rules, operating on ledger rows as dicts."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from itertools import combinations, product


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def split_local_and_gov(rows: list[dict]) -> tuple[list[dict], list[dict]]:
    return [row for row in rows if row["is_local"]], [
        row for row in rows if not row["is_local"]
    ]


def row_id(row: dict) -> tuple:
    return row["source"], row["line_id"]


def months_between(earlier: date, later: date) -> int:
    return (later.year - earlier.year) * 12 + later.month - earlier.month


def match_closest_first(flagged_rows: list[dict]) -> list[dict]:
    """Greedily match candidate pairs by smallest absolute difference, using each row at most once."""
    eligible_rows = (
        row for row in flagged_rows if row["fails"] and row["taxable_value"] is not None
    )
    matches, matched_ids = [], set()
    for rows in group_rows(
        eligible_rows, "business_id", "tax_period", "gstin"
    ).values():
        pairs = [
            (a["taxable_value"] - b["taxable_value"], a, b)
            for a, b in product(*split_local_and_gov(rows))
        ]
        pairs.sort(key=lambda pair: (abs(pair[0]), row_id(pair[1]), row_id(pair[2])))
        for difference, local, gov in pairs:
            if abs(difference) <= 10 and not matched_ids & {row_id(local), row_id(gov)}:
                matched_ids |= {row_id(local), row_id(gov)}
                matches.append(
                    {"local_line_id": local["line_id"]}
                    | {"gov_source": gov["source"], "gov_line_id": gov["line_id"]}
                    | {
                        name: local[name]
                        for name in ("business_id", "tax_period", "gstin")
                    }
                    | {"difference": difference}
                )
    return matches


def carry_forward(ledger: list[dict]) -> list[dict]:
    """Match local and gov rows month by month in FIFO order, per business, supplier and bucket."""
    latest_period = max(row["tax_period"] for row in ledger)
    eligible_rows = [row for row in ledger if row["gstin"] is not None]
    eligible_rows.sort(key=lambda row: (row["tax_period"], row_id(row)))
    cleared = {}
    for rows in group_rows(eligible_rows, "business_id", "gstin", "bucket").values():
        for month in sorted({row["tax_period"] for row in rows}):
            recent = [
                row
                for row in rows
                if 0 <= months_between(row["tax_period"], month) <= 3
            ]
            for local, gov in zip(
                *split_local_and_gov(
                    [row for row in recent if row_id(row) not in cleared]
                )
            ):
                cleared[row_id(local)] = ("cleared", month, *row_id(gov))
                cleared[row_id(gov)] = ("cleared", month, *row_id(local))

    def build_status_row(row: dict) -> dict:
        uncleared_status = (
            "expired"
            if months_between(row["tax_period"], latest_period) > 3
            else "open"
        )
        values = cleared.get(row_id(row), (uncleared_status, None, None, None))
        key_columns = ("source", "line_id", "business_id", "tax_period", "gstin")
        status_columns = (
            "status",
            "cleared_period",
            "partner_source",
            "partner_line_id",
        )
        return {name: row[name] for name in key_columns} | dict(
            zip(status_columns, values)
        )

    return [build_status_row(row) for row in eligible_rows]


def assert_valid_and_maximal_splits(
    split_rows: list[dict], unmatched_rows: list[dict]
) -> None:
    """Assert that each split sums within tolerance, no row is reused, and no valid split remains."""
    available_rows = {
        row_id(row): row | {"is_return": row["taxable_value"] < 0}
        for row in unmatched_rows
        if row["taxable_value"]
    }
    group_keys = ("business_id", "tax_period", "gstin", "is_return")

    def is_within_tolerance(whole: dict, parts: Iterable[dict]) -> bool:
        return (
            abs(whole["taxable_value"] - sum(part["taxable_value"] for part in parts))
            <= 10
        )

    for whole_id, split_group in group_rows(
        split_rows, "whole_source", "whole_line_id"
    ).items():
        whole = available_rows.pop(whole_id)
        parts = [
            available_rows.pop((row["piece_source"], row["piece_line_id"]))
            for row in split_group
        ]
        assert len(parts) in (2, 3) and is_within_tolerance(whole, parts)
        assert all(part["is_local"] != whole["is_local"] for part in parts)
        assert len(group_rows([whole, *parts], *group_keys)) == 1
        assert len(group_rows([whole, *split_group], *group_keys[:3])) == 1

    for rows in group_rows(available_rows.values(), *group_keys).values():
        for wholes, candidate_parts in (
            split_local_and_gov(rows),
            reversed(split_local_and_gov(rows)),
        ):
            for whole, count in product(wholes, (2, 3)):
                assert not any(
                    is_within_tolerance(whole, parts)
                    for parts in combinations(candidate_parts, count)
                )


def trigram_similarity(left: str, right: str) -> float:
    left_trigrams, right_trigrams = (
        {text[i : i + 3] for i in range(len(text) - 2)} for text in (left, right)
    )
    return len(left_trigrams & right_trigrams) / len(left_trigrams | right_trigrams)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]
