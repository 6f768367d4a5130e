"""Tests for exact deduplication, including with a weak hash that forces collisions."""

from pyspark.sql.functions import length

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    run_reference_sql,
    make_documents_df,
)
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tieout.llm.exact_copies import drop_exact_duplicates, mark_exact_duplicates
from tieout.llm.queries import exact_copy_groups

ROWS = [
    *[(1, "aa"), (2, "bb"), (3, "aa"), (3, "aa"), (4, "Aa"), (5, None), (6, "")],
    *[(None, "bb"), (None, "alone"), (7, "twice!"), (7, "twice!")],
    *((doc_id, "hot") for doc_id in range(100, 160)),
]


def test_groups_match_reference_sql(spark, odd_corpus, odd_corpus_dir):
    expected = run_reference_sql("exact_copy_groups", odd_corpus)
    assert_same_rows(exact_copy_groups(spark, odd_corpus_dir), expected)


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, shuffled_joins):
    marked_df = mark_exact_duplicates(
        make_documents_df(spark, ROWS, "kept", "keep_id"), content_hash=length
    ).cache()
    assert_extra_columns_preserved(collect_rows(marked_df))
    assert collect_sorted_tuples(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        *[
            (1, 1, 3, True),
            (2, 2, 2, True),
            (3, 1, 3, False),
            (3, 1, 3, False),
            (4, 4, 1, True),
        ],
        *[(5, 5, 2, True), (6, 5, 2, False), (7, 7, 2, True), (7, 7, 2, True)],
        *((doc_id, 100, 60, doc_id == 100) for doc_id in range(100, 160)),
        *[(None, 2, 2, False), (None, None, 1, True)],
    ]


def test_keeps_one_full_row_per_distinct_text(spark):
    deduped_df = drop_exact_duplicates(
        make_documents_df(spark, ROWS), content_hash=length
    ).cache()
    assert_extra_columns_preserved(collect_rows(deduped_df))
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        *[(1, "aa"), (2, "bb"), (4, "Aa"), (5, None), (7, "twice!"), (100, "hot")],
        (None, "alone"),
    ]


def test_empty_input_returns_empty_output(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
