"""Tests for fuzzy line deduplication, checked against brute-force edit similarity."""

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, raise_error, split, when

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support.brute_force import edit_distance
from tests.support.compare import collect_rows, collect_sorted_tuples
from tieout.llm import fuzzy_lines, linking
from tieout.llm.fuzzy_lines import _meets_edit_similarity, drop_similar_lines
from tieout.llm.lines import explode_lines
from tieout.llm.queries import remove_near_duplicate_lines
from tieout.scratch import materialize


def test_groups_match_brute_force(spark, shuffled_joins):
    rng = Random(5)
    lines = []
    for _ in range(6):
        words = generate_text(rng, 25).split()
        # Reordering the words gives the same SimHash, but not a near duplicate.
        lines += [" ".join(words), " ".join(sorted(words))]
        for _ in range(5):
            words.insert(rng.randrange(len(words)), rng.choice("abcdefgh"))
            lines.append(" ".join(words))
    lines += lines[:1] * 30
    rng.shuffle(lines)

    groups = {line: {line} for line in lines}
    for a, b in combinations(groups, 2):
        if 100 * edit_distance(a, b) <= 15 * max(len(a), len(b)):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    is_kept = [groups[line].isdisjoint(lines[:i]) for i, line in enumerate(lines)]
    assert sum(is_kept) == 12

    starts = range(0, len(lines), 3)
    docs = make_documents_df(spark, [(n, "\n".join(lines[n : n + 3])) for n in starts])
    expected = [
        (n, "\n".join(lines[i] for i in range(n, n + 3) if is_kept[i])) for n in starts
    ]
    assert collect_sorted_tuples(drop_similar_lines(docs), "doc_id", "text") == expected


def test_removes_duplicates_with_typos(spark):
    # The lines are synthetic; each duplicate has a deliberate typo in every 20th word.
    rng = Random(8)
    lines = [
        generate_text(rng, num_words)
        for num_words in (8, 12, 20, 40, 100)
        for _ in range(20)
    ]
    lines += [generate_text(rng, 15).replace(" ", "") for _ in range(20)]
    duplicates = [
        " ".join(
            word if i % 20 else f"x{word[1:]}" for i, word in enumerate(line.split())
        )
        for line in lines
    ]
    deduped_df = drop_similar_lines(
        make_documents_df(spark, enumerate(lines + duplicates))
    )
    assert dict(collect_sorted_tuples(deduped_df, "doc_id", "text")) == dict(
        enumerate(lines + [""] * len(duplicates))
    )


@pytest.mark.parametrize("max_distance", [3, 24, 50])
def test_all_pairs_within_max_distance_are_candidates(spark, monkeypatch, max_distance):
    monkeypatch.setattr(fuzzy_lines, "_TILE_HASHES", 30)
    rng, hashes = Random(9), []
    for _ in range(200):
        bits = rng.getrandbits(128)
        flip_mask = sum(
            1 << i for i in rng.sample(range(128), max_distance + rng.randrange(2))
        )
        hashes += [
            (bits, rng.randint(80, 100)),
            (bits ^ flip_mask, rng.randint(80, 100)),
        ]
    expected = [
        (a, b)
        for (a, (x, m)), (b, (y, n)) in combinations(enumerate(hashes), 2)
        if (x ^ y).bit_count() <= max_distance and 100 * abs(m - n) <= 15 * max(m, n)
    ]
    rows = [
        (node, length, False, (bits >> 64) - 2**63, bits % 2**64 - 2**63)
        for node, (bits, length) in enumerate(hashes)
    ]
    schema = "node long, length int, by_trigrams boolean, high long, low long"
    empty_groups_df = spark.range(0).selectExpr("id as node", "id as root")
    hashes_df = spark.createDataFrame(rows, schema)
    pairs_df = fuzzy_lines._close_pairs(hashes_df, empty_groups_df, 0.85, max_distance)
    assert expected
    assert (
        sorted(
            tuple(sorted(pair)) for pair in collect_sorted_tuples(pairs_df, "a", "b")
        )
        == expected
    )


def test_large_group_is_only_compared_with_lines_outside_it(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "_TILE_HASHES", 8)
    monkeypatch.setattr(fuzzy_lines, "_LARGE_FAMILY", 10)
    hashes_df = spark.range(43).selectExpr(
        "id node", "int(100 + id % 9) length", "false by_trigrams", "id high", "0L low"
    )
    groups_df = (
        spark.range(43)
        .selectExpr("id as node", "id - id % 20 as root")
        .where("node != root")
    )
    pairs = collect_sorted_tuples(
        fuzzy_lines._close_pairs(hashes_df, groups_df, 0.85, 24), "a", "b"
    )
    expected = [(a, b) for a, b in combinations(range(43), 2) if a // 20 != b // 20]
    assert sorted(tuple(sorted(pair)) for pair in pairs) == expected
    assert fuzzy_lines._assign_tiles_to_groups(
        fuzzy_lines._assign_tiles(hashes_df.where("node < 20"), groups_df), 0.85
    ).isEmpty()


def test_cluster_is_merged_in_jvm_without_materializing_all_pairs(spark, monkeypatch):
    plans, row_counts = [], []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(linking, "materialize", materialize_spy)
    # The line is synthetic; each duplicate has deliberate typos in two words.
    rng = Random(11)
    words, lines = generate_text(rng, 60).split(), []
    for n in range(600):
        typo_indices = rng.sample(range(len(words)), 2)
        lines.append(
            " ".join(
                f"{word}{n}" if i in typo_indices else word
                for i, word in enumerate(words)
            )
        )
    deduped_df = drop_similar_lines(make_documents_df(spark, enumerate(lines)))
    assert collect_sorted_tuples(deduped_df.where("text != ''"), "doc_id", "text") == [
        (0, lines[0])
    ]
    assert max(row_counts) <= 3 * len(lines)
    assert not any(
        marker in plan for plan in plans for marker in ("InArrow", "InPandas", "Python")
    )


def test_lines_outside_dense_clusters_are_searched_only_once(spark, monkeypatch):
    monkeypatch.setattr(
        fuzzy_lines, "_close_pairs", lambda *_: pytest.fail("searched again")
    )
    # The lines are synthetic; their duplicates have deliberate typos.
    rng = Random(12)
    lines = [generate_text(rng, 40) for _ in range(30)]
    duplicates = [f"x{line}x" for line in lines]
    deduped_df = drop_similar_lines(
        make_documents_df(spark, enumerate(lines + duplicates))
    )
    assert dict(collect_sorted_tuples(deduped_df, "doc_id", "text")) == dict(
        enumerate(lines + [""] * len(duplicates))
    )


def test_false_positives_do_not_hide_matches_in_or_near_dense_cluster(spark):
    def make_pairs_df(rows):
        df = spark.createDataFrame(rows, "a long, b long, distance int")
        return df.selectExpr("a", "b", "a as root_a", "b as root_b", "distance")

    def find_cross_group_pairs(nodes, groups):
        assert collect_sorted_tuples(nodes, "node") == [(3,), (4,)]
        return make_pairs_df([(3, 4, 9)])

    matcher = linking.SimilarityMatcher(
        plausible=lambda a, b: lit(True),
        confirmed=lambda a, b: a == b,
        texts_of=lambda nodes: nodes.withColumn("text", col("node") > 0),
    )
    # Node 0 is every other node's nearest and lowest-id neighbor, but matches none of them.
    false_positives = [(0, node, 1) for node in range(1, 5)]
    candidates_df = make_pairs_df(
        [*false_positives, (1, 2, 9), (3, 2, 9), (3, 3, 0), (4, 4, 0)]
    )
    empty_groups_df = spark.range(0).selectExpr("id as node", "id as root")
    groups_df = linking.merge_linked_components(
        empty_groups_df, candidates_df, find_cross_group_pairs, matcher
    )
    assert collect_sorted_tuples(groups_df, "node", "root") == [(2, 1), (3, 1), (4, 1)]


def test_small_and_large_comparison_groups_cover_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "_SMALL_MEETING", 35)
    hashes_df = spark.range(60, 200).selectExpr(
        "id node", "int(id) length", "false by_trigrams", "id high", "0L low"
    )
    empty_groups_df = spark.range(0).selectExpr("id as node", "id as root")
    assignments = fuzzy_lines._assign_tiles_to_groups(
        fuzzy_lines._assign_tiles(hashes_df, empty_groups_df), 0.85
    ).collect()
    assert {row.seated > 35 for row in assignments} == {True, False}
    assert max(Counter(row.tile for row in assignments).values()) == 2
    pairs = collect_sorted_tuples(
        fuzzy_lines._close_pairs(hashes_df, empty_groups_df, 0.85, 3), "a", "b"
    )
    assert sorted(tuple(sorted(pair)) for pair in pairs) == [
        (a, b)
        for a, b in combinations(range(60, 200), 2)
        if (a ^ b).bit_count() <= 3 and 100 * (b - a) <= 15 * b
    ]


def test_stripping_common_affixes_preserves_edit_distance(spark):
    lines = [
        " ".join(words)
        for n in (1, 2, 3)
        for words in product(["a", "ab", "жa"], repeat=n)
    ]
    pairs = [*product(lines, lines), ("one two three four", "one two and three four")]
    df = spark.createDataFrame(pairs, "a string, b string")
    stripped_col = fuzzy_lines._strip_common_affixes(split("a", " "), split("b", " "))
    actual = {
        (a, b): stripped for a, b, stripped in df.select("*", stripped_col).collect()
    }
    assert all(edit_distance(*actual[pair]) == edit_distance(*pair) for pair in pairs)
    assert actual[pairs[-1]] == ["", "and "]


def test_edit_similarity_check_matches_brute_force(spark):
    rng = Random(7)
    pairs = []
    for _ in range(400):
        words = generate_text(rng, rng.randint(1, 14)).split()
        edited = list(words)
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(edited))
            edited[pos : pos + rng.randrange(2)] = rng.choices(
                words, k=rng.randrange(3)
            )
        pairs.append((" ".join(words), " ".join(edited) or "x"))
    df = spark.createDataFrame(pairs, "a string, b string")
    results = df.select("*", _meets_edit_similarity(col("a"), col("b"), 0.85)).collect()
    assert {is_similar for _, _, is_similar in results} == {True, False}
    for a, b, is_similar in results:
        assert is_similar == (100 * edit_distance(a, b) <= 15 * max(len(a), len(b)))


def test_affix_prefilter_has_no_false_negatives(spark):
    rng, pairs = Random(13), []
    for _ in range(300):
        text = edited = "".join(rng.choices("abж😀 ", k=rng.randrange(60)))
        for _ in range(rng.randrange(4)):
            pos = rng.choice([0, rng.randint(0, len(edited)), len(edited)])
            edited = (
                edited[:pos] + "x" * rng.randrange(6) + edited[pos + rng.randrange(6) :]
            )
        pairs.append((text, edited, edit_distance(text, edited)))
    df = spark.createDataFrame(pairs, "a string, b string, edits int")
    passes_prefilter = fuzzy_lines._affixes_within_edit_distance(
        col("a"), col("b"), col("edits")
    )
    assert df.where(passes_prefilter).count() == len(pairs)


def test_shifted_substrings_are_rejected_without_full_comparison(spark, monkeypatch):
    original_call_function = call_function

    def fail_on_long_input(name, first_arg, *args):
        error = raise_error("compared whole")
        return original_call_function(
            name, when(F.length(first_arg) < 500, first_arg).otherwise(error), *args
        )

    monkeypatch.setattr(F, "call_function", fail_on_long_input)
    text = generate_text(Random(14), 400)
    df = spark.createDataFrame([(text[:1_000], text[120:1_120])], "a string, b string")
    assert (
        df.select(_meets_edit_similarity(col("a"), col("b"), 0.85)).first()[0] is False
    )


def test_simhash_is_weighted_bit_majority_per_chunk(spark):
    chunk_size = fuzzy_lines._MAX_WORDS_PER_HASH
    sizes = (*range(1, 10), 24, 25, chunk_size, chunk_size + 1, 2 * chunk_size + 3)
    lines = [
        " ".join(f"{'ж' * (n % 6)}{n}" for n in [*range(size), 0]) for size in sizes
    ]
    line_features = [
        (n, False, list(dict.fromkeys(line.split()))) for n, line in enumerate(lines)
    ]
    line_features += [
        (n, True, list({f" {line} "[i : i + 3] for i in range(len(line))}))
        for n, line in enumerate(lines)
        if sizes[n] <= 24
    ]
    features_df = spark.createDataFrame(
        [(feature,) for _, _, features in line_features for feature in features],
        "w string",
    )
    hashes = dict(
        features_df.selectExpr("w", "array(xxhash64(w), xxhash64(1, w))").collect()
    )

    def compute_simhash(features, half):
        votes = [
            (hashes[feature][half], min(len(feature.encode()), 8))
            for feature in features
        ]
        bit_sums = (
            sum(weight if bits >> i & 1 else -weight for bits, weight in votes)
            for i in range(64)
        )
        return (
            sum(1 << i for i, bit_sum in enumerate(bit_sums) if bit_sum > 0) + 2**63
        ) % 2**64 - 2**63

    expected = [
        (
            n,
            by_trigrams,
            *(
                compute_simhash(features[start : start + chunk_size], half)
                for half in (0, 1)
            ),
        )
        for n, by_trigrams, features in line_features
        for start in range(0, len(features), chunk_size)
    ]
    simhashes_df = fuzzy_lines.simhash_lines(
        explode_lines(make_documents_df(spark, enumerate(lines)))
    )
    assert sorted(
        collect_sorted_tuples(simhashes_df, "doc_id", "by_trigrams", "high", "low")
    ) == sorted(expected)


def test_votes_are_preaggregated_into_fewer_rows_than_words(spark):
    features_df = spark.createDataFrame(
        [(["abcdefghij"] * 101,)], "voters array<string>"
    )
    assert (
        sorted(
            collect_sorted_tuples(
                fuzzy_lines._compute_partial_votes(features_df), "weight"
            )
        )
        == [(8,)] + [(32,)] * 25
    )


def test_handles_edge_case_rows(spark):
    long_line = generate_text(Random(6), 30_000)
    duplicate_row = (2, "Hello,  World!\n\n---\nown line\nown line\n---")
    rows = [
        (1, "hello world"),
        duplicate_row,
        duplicate_row,
        (3, None),
        (4, ""),
        (5, "HELLO WORLD"),
    ]
    rows += [(None, long_line), (6, f"{long_line} x\nend")]
    deduped_df = drop_similar_lines(
        make_documents_df(spark, rows, "removed_lines")
    ).cache()
    assert_extra_columns_preserved(collect_rows(deduped_df))
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "removed_lines") == [
        (1, "hello world", []),
        *[(2, "\n---\nown line\n---", [0, 4])] * 2,
        *[
            (3, None, []),
            (4, "", []),
            (5, "", [0]),
            (6, "end", [0]),
            (None, long_line, []),
        ],
    ]


def test_empty_input_returns_empty_output(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert remove_near_duplicate_lines(spark, str(tmp_path)).isEmpty()
