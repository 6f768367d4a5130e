"""Classify unmatched booked sales as missing from the portal or filed with different values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr, max_by

from tieout.functions.text import normalize_identifier
from tieout.operators.groups import salted_lookup, split_hot_groups
from tieout.operators.joins import lookup, repartition_across_cluster
from tieout.rules import SalesRules
from tieout.sales.check import match_key
from tieout.sales.ledger import MATCH_FIELDS
from tieout.scratch import materialize

# Above this many candidates, joining on match field subsets is cheaper than pairwise comparison.
_NUM_FIELD_SUBSETS = 2 ** len(MATCH_FIELDS)


def find_mismatch_reasons(
    exceptions: DataFrame,
    rules: SalesRules = SalesRules(),
    compare_up_to: int = _NUM_FIELD_SUBSETS,
) -> DataFrame:
    """Return the fields in which each unmatched booked sale differs from its closest portal row.

    Candidates are the unmatched portal rows with the same scope and normalized invoice number. The
    best candidate has the fewest differing fields, with ties broken by smallest ``line_id``. If
    there is no candidate, ``reason`` is 'not_found'. Up to ``compare_up_to`` candidates are
    compared pairwise; larger groups use a join on field subsets to keep the cost linear in rows.
    """
    key = match_key(rules)
    document_key = [*rules.scope, "doc_no"]
    exceptions = materialize(
        exceptions.withColumn("doc_no", normalize_identifier("invoice_no"))
    )
    # Deduplicate to the smallest line_id: duplicates get the same reason and tie as candidates.
    deduped_df = (
        exceptions.where("doc_no is not null")
        .groupBy(expr("side = 'local_only' as is_local"), "doc_no", *key)
        .agg(F.min("line_id").alias("line_id"))
    )
    deduped_df = materialize(
        split_hot_groups(deduped_df, document_key, sized_like=exceptions)
        .with_totals(document_key, candidates=expr("count(if(is_local, null, 1))"))
        .rows()
    )

    small_groups_df = deduped_df.where(col("candidates") <= compare_up_to)
    pairs_df = lookup(
        small_groups_df.where("is_local"),
        _select_portal_candidates(small_groups_df, *document_key),
        document_key,
    )
    large_groups_df = deduped_df.where(col("candidates") > compare_up_to)
    if not large_groups_df.isEmpty():
        best_pairs_df = large_groups_df.where("is_local").join(
            _find_best_candidates_by_subset(large_groups_df, document_key), "line_id"
        )
        best_pairs_df = lookup(
            best_pairs_df,
            _select_portal_candidates(large_groups_df, "line_id as winner"),
            ["winner"],
        )
        pairs_df = pairs_df.unionByName(best_pairs_df.drop("winner"))

    diff_sql = ", ".join(
        f"if({name} <=> gov.{name}, null, '{name}')" for name in MATCH_FIELDS
    )
    best_match_df = (
        pairs_df.withColumn("differing", expr(f"array_compact(array({diff_sql}))"))
        .groupBy(*key)
        .agg(expr("min(struct(size(differing), gov.line_id, differing)) as best"))
    )
    local_only_df = exceptions.where("side = 'local_only'")
    return salted_lookup(
        local_only_df, best_match_df, key, "line_id", "left"
    ).selectExpr(
        "line_id as local_line_id",
        *rules.scope,
        "invoice_no",
        "best.line_id as gov_line_id",
        "coalesce(array_join(best.differing, ','), 'not_found') as reason",
    )


def _select_portal_candidates(df: DataFrame, *key_exprs: str) -> DataFrame:
    fields = ", ".join(["line_id", *MATCH_FIELDS])
    return df.where("not is_local").selectExpr(*key_exprs, f"struct({fields}) as gov")


def _find_best_candidates_by_subset(
    df: DataFrame, document_key: list[str]
) -> DataFrame:
    """Map each local ``line_id`` to the ``line_id`` of its best candidate, returned as ``winner``.

    For every subset of the match fields, each sale is joined to the lowest ``line_id`` that matches
    on that subset. The best candidate is the lowest ``line_id`` among the largest matching subsets.
    """
    masked_fields = {
        name: expr(f"if(getbit(subset, {bit}) = 1, {name}, null)")
        for bit, name in enumerate(MATCH_FIELDS)
    }
    subsets_df = (
        repartition_across_cluster(df, "line_id")
        .withColumn("subset", expr(f"explode(sequence(0, {_NUM_FIELD_SUBSETS - 1}))"))
        .withColumns(masked_fields)
    )
    join_key = [*document_key, "subset", *MATCH_FIELDS]
    first_candidates_df = (
        subsets_df.where("not is_local")
        .groupBy(*join_key)
        .agg(F.min("line_id").alias("first"))
    )
    return (
        lookup(subsets_df.where("is_local"), first_candidates_df, join_key)
        .groupBy("line_id", bit_count("subset").alias("agreeing"))
        .agg(F.min("first").alias("first"))
        .groupBy("line_id")
        .agg(max_by("first", "agreeing").alias("winner"))
    )
