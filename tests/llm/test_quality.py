"""Tests for text statistics and boilerplate removal, using reference SQL and hand-computed values."""

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    run_reference_sql,
    make_documents_df,
)
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tieout.llm.quality import (
    STATISTICS,
    BoilerplateThresholds,
    drop_boilerplate,
    with_text_statistics,
)
from tieout.llm.queries import document_quality


def test_document_quality_matches_reference_sql(spark, odd_corpus, odd_corpus_dir):
    expected = run_reference_sql("document_quality", odd_corpus)
    assert_same_rows(document_quality(spark, odd_corpus_dir), expected)


def test_text_statistics_match_hand_computed_values(spark):
    rows = [
        (1, "a b c d\na b c\n \na b c\n \n<é😀>"),
        (2, "x x x x"),
        (3, "x x x"),
        (None, None),
    ]
    stats_df = with_text_statistics(make_documents_df(spark, rows, "n_words"))
    assert_extra_columns_preserved(collect_rows(stats_df))
    assert collect_sorted_tuples(stats_df, "doc_id", *STATISTICS) == [
        (1, 11, 14, 2, 1, 9),
        (2, 4, 4, 0, 0, 4),
        (3, 3, 3, 0, 0, 0),
        (None, 0, 0, 0, 0, 0),
    ]


def test_drops_frequent_lines_per_host(spark, shuffled_joins):
    unique_line = "a line of its own"
    small_host = [
        (1, f"Page 1 of 9\n{unique_line}\n--"),
        (2, "PAGE 22 of 90.\nhi\n--"),
        (3, "page 3 of 9"),
    ]
    null_host = [(4, "Page 1 of 9\nPage 1 of 9\nPage 1 of 9")] * 3 + [(None, None)]
    # A line that appears in 3 of a host's 40 documents stays below max_share.
    large_host = [
        (n, "menu\n" + ("Page 1 of 9" if n < 103 else "x" * n)) for n in range(100, 140)
    ]
    rows = [
        (*row, None, host)
        for host, host_rows in [
            ("small", small_host),
            (None, null_host),
            ("large", large_host),
        ]
        for row in host_rows
    ]
    thresholds = BoilerplateThresholds(
        max_documents=2, max_share=0.1, min_chars_left=5, min_share_left=0.5
    )
    cleaned_df = drop_boilerplate(
        make_documents_df(spark, rows, "depleted", "host"), limits=thresholds
    ).cache()
    assert_extra_columns_preserved(collect_rows(cleaned_df))
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "text", "chars_left", "depleted"
    ) == [
        *[
            (1, f"{unique_line}\n--", 20, False),
            (2, "hi\n--", 5, True),
            (3, "", 0, True),
        ],
        *[(*null_host[0], 35, False)] * 3,
        *((n, text[5:], len(text) - 5, False) for n, text in large_host),
        (None, None, 0, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(
        with_text_statistics(make_documents_df(spark, []))
    ).isEmpty()
