"""Tests for near-duplicate detection: results against brute force, and cost on large clusters."""

from itertools import combinations
from random import Random

from pyspark.sql.functions import col, equal_null

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    run_reference_sql,
    make_documents_df,
    generate_text,
    make_arrow_table,
)
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tieout.llm import linking, near_copies
from tieout.llm.near_copies import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tieout.llm.queries import near_copy_components


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text(rng, 1, "south")
    return " ".join(words)


def test_components_match_reference_sql(spark, odd_corpus, odd_corpus_dir):
    expected = run_reference_sql("near_copy_components", odd_corpus)
    assert_same_rows(near_copy_components(spark, odd_corpus_dir), expected)


def test_handles_chains_clusters_and_borderline_pairs(
    spark, shuffled_joins, monkeypatch
):
    monkeypatch.setattr(linking, "_CROWD", 3)
    rng = Random(3)
    texts = [generate_text(rng, 90)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    base_text = generate_text(rng, 130)
    texts += [
        apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(60)
    ] + [texts[3]] * 20
    # These texts match only the outlying cluster members they were derived from.
    texts += [f"{text} and a few more words" for text in texts[26:46]]
    # Sharing 85 of 100 shingles meets the threshold; sharing 84 does not.
    for shared_shingles in (85, 84):
        words = generate_text(rng, 104).split()
        texts += [" ".join(words), " ".join(words[: shared_shingles + 4])]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))

    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), MinHashConfig(threshold=0.85)
    )
    assert_same_rows(
        groups_df, run_reference_sql("near_copy_components", make_arrow_table(rows))
    )


def test_cluster_needs_one_comparison_per_member(spark, monkeypatch):
    comparison_counts = []

    def confirm_all(pairs, texts, matcher):
        comparison_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(linking, "_confirm", confirm_all)
    cluster_df = spark.range(3_000).selectExpr(
        "id as node", "array(1L, 2L) as buckets", "0 as sketch"
    )
    matcher = linking.SimilarityMatcher(equal_null, equal_null, lambda nodes: nodes)
    assert collect_sorted_tuples(
        linking.find_linked_components(cluster_df, matcher)
    ) == [(n, 0) for n in range(1, 3_000)]
    assert comparison_counts == [2_999]


def test_keeps_one_document_per_group(spark):
    rng = Random(4)
    text = generate_text(rng, 200)
    rows = [
        (5, text),
        (3, apply_random_edits(rng, text, 2)),
        (5, text),
        (None, text),
        (7, None),
        (8, ""),
    ]
    deduped_rows = collect_rows(
        drop_near_duplicates(make_documents_df(spark, rows)).orderBy("doc_id")
    )
    assert_extra_columns_preserved(deduped_rows)
    assert [row["doc_id"] for row in deduped_rows] == [None, 3, 7, 8]


def test_empty_input_returns_empty_output(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_prefix_filter_has_no_false_negatives_and_few_false_positives(spark):
    rng = Random(8)
    prefix_filter = near_copies._build_prefix_filter(MinHashConfig())
    base_text = generate_text(rng, 150)
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 8)) for _ in range(80)]
    texts_df = spark.createDataFrame(
        enumerate(map(str.encode, texts)), "node long, text binary"
    )
    entries_df = prefix_filter.entries(texts_df)
    joined_df = entries_df.join(
        entries_df.toDF("other", "bucket", "other_bound"), "bucket"
    )
    candidates_df = joined_df.where("node < other").where(
        prefix_filter.admits(col("bound"), col("other_bound"))
    )

    shingle_sets = [set(zip(*(text.split()[n:] for n in range(5)))) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    true_matches = {
        (m, n) for (m, a), (n, b) in pairs if 5 * len(a & b) >= 4 * len(a | b)
    }
    candidates = set(collect_sorted_tuples(candidates_df, "node", "other"))
    assert (
        true_matches
        and true_matches <= candidates
        and len(candidates) < 80 * 79 / 2 / 4
    )
