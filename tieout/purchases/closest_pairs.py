"""Greedy one-to-one matching of a failing supplier's rows by unrounded amount, closest pairs first.

Pairs are chosen in order of distance, then local row, then gov row. This is the unique stable
matching in which every row prefers nearer, then earlier, rows. Candidate pairs are never
enumerated: a non-skewed supplier-month is matched in one task by scanning its sorted amounts once.

A hot (skewed) supplier-month is range-partitioned by amount and matched iteratively. Each pass
computes every row's best-case match: its partner when it competes only with rows in its own range.
Mutual best-case matches are final, and a row without one can never be matched. Rows with the same
side and amount form an amount group (``pile``), of which only the first rows are visible to a
range. Joins match the oversized groups that prefer each other, as well as any oversized group with
two equidistant groups that both prefer it.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    last,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from tieout.functions.money import from_paise, to_paise
from tieout.operators.closest import NO_PARTNER, closest_partner_indices
from tieout.operators.groups import (
    get_hot_group_threshold,
    salted_lookup,
    split_hot_groups,
)
from tieout.operators.joins import lookup, repartition_across_cluster, union_all
from tieout.purchases.check import with_tolerance_check
from tieout.purchases.ledger import ROW_ID
from tieout.rules import PurchaseRules
from tieout.scratch import materialize

# Width of a hot supplier-month's amount ranges, as a multiple of the maximum match distance.
_RANGE_WIDTH_MULTIPLIER = 20
# Lower bound on the per-pass row limit of an amount group, however many rows its range has.
_MIN_VISIBLE_CANDIDATES = 8


def match_closest_pairs(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Return the matched pairs, each within the tolerance. ``difference`` is local minus gov."""
    key = rules.supplier_key
    max_distance = rules.tolerance_paise
    columns = [*key, *ROW_ID, "is_local", to_paise("taxable_value").alias("paise")]
    groups = with_tolerance_check(ledger, rules).where(
        "fails and taxable_value is not null"
    )
    groups = groups.transform(lambda rows: rows.select(*columns))

    pair_dfs = []
    for pass_number in count():
        candidates = groups.ordinary.selectExpr(
            "*", "is_local as chooses", "false as has_more"
        )
        matches = _match_within_partitions(
            candidates, key, max_distance, least_offers=1
        ).where("partner is not null")
        pair_dfs.append(matches.selectExpr(*key, "chooser as local", "partner as gov"))
        if groups.hot is None:
            break
        pairs, unresolved = _MatchingPass(key, max_distance, pass_number).run(
            groups.hot
        )
        pair_dfs.append(pairs)
        groups = split_hot_groups(unresolved, key)

    return union_all(pair_dfs).select(
        col("local.line_id").alias("local_line_id"),
        col("gov.source").alias("gov_source"),
        col("gov.line_id").alias("gov_line_id"),
        *key,
        from_paise("local.paise - gov.paise").alias("difference"),
    )


@dataclass(frozen=True)
class _MatchingPass:
    """One matching iteration over the rows of hot supplier-months."""

    key: list[str]
    reach: int
    number: int

    @property
    def pile(self) -> list[str]:
        return [*self.key, "is_local", "paise"]

    @property
    def market(self) -> list[str]:
        """Partition key that groups one side's rows in a range with their candidate matches."""
        return [*self.key, "is_local", "range"]

    def run(self, hot_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the pairs finalized in this pass and the rows that remain unresolved."""
        amount_groups = split_hot_groups(materialize(hot_rows), self.pile)
        rows = materialize(amount_groups.numbered(self.pile, ROW_ID, "depth").rows())
        group_stats = materialize(self._piles(rows))
        best_matches = materialize(self._best_cases(rows, group_stats))
        preferences = materialize(self._leanings(group_stats))
        pairs = self._mutual(best_matches).union(self._pile_pairs(rows, preferences))
        if not (tied_groups := self._arms(preferences)).isEmpty():
            pairs = pairs.union(self._tied_pairs(rows, materialize(tied_groups)))
        pairs = materialize(pairs.distinct())

        # If a row has no best-case match, neither does any later row in its amount group.
        cutoffs = (
            best_matches.where(f"index = {NO_PARTNER}")
            .select(*self.key, "is_local", "chooser.*")
            .groupBy(*self.pile)
            .agg(F.min(struct(*ROW_ID)).alias("cutoff"))
        )
        rows_with_cutoff = salted_lookup(rows, cutoffs, self.pile, "line_id", "left")
        matched_rows = pairs.selectExpr("inline(array(local, gov))")
        unresolved = rows_with_cutoff.where(_is_before_cutoff()).join(
            matched_rows, list(ROW_ID), "left_anti"
        )
        return pairs, materialize(unresolved.select(*hot_rows.columns))

    def _range_of(self, paise_sql: str) -> Column:
        width = _RANGE_WIDTH_MULTIPLIER * (self.reach + 1)
        # Shift the boundaries on alternate passes so that rows split by one end up in the same range.
        shift = self.number % 2 * (width // 2)
        return expr(f"{paise_sql} - pmod({paise_sql} + {shift}, {width})")

    def _piles(self, rows: DataFrame) -> DataFrame:
        """Return each amount group's ``size``, first row (``head``) and row limit (``shown``).

        The large groups in a range share one task's row budget. The window holds only one row per
        amount and side.
        """
        range_window = Window.partitionBy(*self.key, self._range_of("paise"))
        large_group_count = count_if(col("size") > _MIN_VISIBLE_CANDIDATES).over(
            range_window
        )
        rows_per_group = floor(
            try_divide(
                lit(get_hot_group_threshold(rows.sparkSession)), large_group_count
            )
        )
        return (
            rows.groupBy(*self.pile)
            .agg(F.count("*").alias("size"), F.min(struct(*ROW_ID)).alias("head"))
            .withColumn("shown", greatest(rows_per_group, lit(_MIN_VISIBLE_CANDIDATES)))
        )

    def _in_markets(self, rows: DataFrame) -> DataFrame:
        """Emit each row as a chooser in its range and a candidate in each range within tolerance."""
        candidate_ranges = array(
            *(self._range_of(f"paise {sign} {self.reach}") for sign in "-+")
        )
        chooser_cols = {"chooses": lit(True), "range": self._range_of("paise")}
        candidate_cols = {
            "chooses": lit(False),
            "range": explode(array_distinct(candidate_ranges)),
            "is_local": ~col("is_local"),
        }
        return rows.withColumns(chooser_cols).union(rows.withColumns(candidate_cols))

    def _best_cases(self, rows: DataFrame, group_stats: DataFrame) -> DataFrame:
        visible_rows = salted_lookup(rows, group_stats, self.pile, "line_id").where(
            "depth <= shown"
        )
        candidates = self._in_markets(
            visible_rows.withColumn("has_more", expr("size > shown"))
        )
        return _match_within_partitions(
            repartition_across_cluster(candidates, *self.market),
            self.market,
            self.reach,
        )

    def _mutual(self, best_matches: DataFrame) -> DataFrame:
        local = expr("if(is_local, chooser, partner) as local")
        gov = expr("if(is_local, partner, chooser) as gov")
        pair_counts = (
            best_matches.where("partner is not null")
            .groupBy(*self.key, local, gov)
            .count()
        )
        return pair_counts.where("count = 2").drop("count")

    def _leanings(self, group_stats: DataFrame) -> DataFrame:
        """Return each amount group's nearest group on the other side, within the tolerance.

        ``favourite`` is the nearest group, and ``rival`` is an equidistant runner-up or null.
        """
        partition_window = Window.partitionBy(*self.market)
        windows = (
            partition_window.orderBy(order("paise"), order("chooses"))
            for order in (asc, desc)
        )
        candidate = expr("if(chooses, null, struct(paise, head))")
        neighbours = (
            last(candidate, ignorenulls=True).over(window) for window in windows
        )
        sort_key_sql = (
            "near -> struct(abs(near.paise - paise) as distance, near.head, near.paise)"
        )
        return (
            self._in_markets(group_stats)
            .withColumn("nearest", array_compact(array(*neighbours)))
            .withColumn(
                "nearest", expr(f"sort_array(transform(nearest, {sort_key_sql}))")
            )
            .selectExpr("*", "get(nearest, 0) as favourite", "get(nearest, 1) as rival")
            .where(f"chooses and favourite.distance <= {self.reach}")
            .withColumn(
                "rival", expr("if(rival.distance = favourite.distance, rival, null)")
            )
            .selectExpr(*self.pile, "size > shown as is_deep", "favourite", "rival")
        )

    def _arms(self, preferences: DataFrame) -> DataFrame:
        """Return the two groups tied for an oversized ``centre`` group, if both strictly prefer it."""
        tied_candidates = preferences.where("is_deep and rival is not null").selectExpr(
            *self.key,
            "not is_local as is_local",
            "explode(array(favourite.paise, rival.paise)) as paise",
            "paise as centre",
        )
        strict_preferences = preferences.where("rival is null").selectExpr(
            *self.pile, "favourite.paise centre"
        )
        tie_count = F.count("*").over(
            Window.partitionBy(*self.key, "is_local", "centre")
        )
        return (
            tied_candidates.intersect(strict_preferences)
            .withColumn("arms", tie_count)
            .where("arms = 2")
        )

    def _tied_pairs(self, rows: DataFrame, tied_groups: DataFrame) -> DataFrame:
        """Match the k-th row of a centre group to the k-th row of its two tied groups combined."""
        centre_key = [*self.key, "is_local", "centre"]
        tied_rows = materialize(
            salted_lookup(rows.drop("depth"), tied_groups, self.pile, "line_id")
        )
        ranked = (
            split_hot_groups(tied_rows, centre_key)
            .numbered(centre_key, ROW_ID, "depth")
            .rows()
        )
        candidates = ranked.select(
            *self.key,
            expr("not is_local as is_local"),
            expr("centre as paise"),
            "depth",
            _row_if("true").alias("suitor"),
        )
        return lookup(rows, candidates, [*self.pile, "depth"]).select(
            *self.key,
            coalesce(_row_if("is_local"), "suitor").alias("local"),
            coalesce(_row_if("not is_local"), "suitor").alias("gov"),
        )

    def _pile_pairs(self, rows: DataFrame, preferences: DataFrame) -> DataFrame:
        """Match mutually preferred amount groups by row number, including rows beyond the row limit.

        A group accepts only those rows of its preferred group that precede the first row of an
        equidistant runner-up.
        """
        proposals = preferences.selectExpr(
            *self.key,
            "not is_local as is_local",
            "favourite.paise",
            "if(is_local, paise, favourite.paise) as local_paise",
            "if(is_local, favourite.paise, paise) as gov_paise",
            "rival.head as cutoff",
        )
        return (
            salted_lookup(rows, proposals, self.pile, "line_id")
            .where(_is_before_cutoff())
            .groupBy(*self.key, "local_paise", "gov_paise", "depth")
            .agg(
                F.max(_row_if("is_local")).alias("local"),
                F.max(_row_if("not is_local")).alias("gov"),
            )
            .where("local is not null and gov is not null")
            .select(*self.key, "local", "gov")
        )


def _match_within_partitions(
    rows: DataFrame, partition_key: list[str], max_distance: int, least_offers: int = 0
) -> DataFrame:
    """Match within each partition, returning each ``chooser`` with its ``partner`` and ``index``."""
    return (
        rows.groupBy(*partition_key)
        .agg(
            sort_array(collect_list(_row_if("chooses"))).alias("choosers"),
            sort_array(collect_list(_row_if("not chooses"))).alias("offers"),
            expr("collect_set(if(has_more and not chooses, paise, null)) as unseen"),
        )
        .where(f"size(choosers) > 0 and size(offers) >= {least_offers}")
        .withColumn(
            "indexes",
            closest_partner_indices(
                "choosers.paise", "offers.paise", "unseen", max_distance
            ),
        )
        .selectExpr(
            *partition_key,
            "inline(zip_with(choosers, indexes, (chooser, index) ->"
            " struct(chooser, index, get(offers, index) as partner)))",
        )
    )


def _row_if(condition: str) -> Column:
    return when(expr(condition), struct(*ROW_ID, "paise"))


def _is_before_cutoff() -> Column:
    return isnull("cutoff") | (struct(*ROW_ID) < col("cutoff"))
