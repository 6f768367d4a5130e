"""Tests for the toxicity classifier: subword features against brute force, and held-out accuracy."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support.compare import collect_rows
from tests.support.tables import read_rows
from tieout.llm.queries import predict_document_toxicity
from tieout.llm.toxicity import (
    SubwordBags,
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
)


def test_subword_bags_count_all_character_ngrams():
    bags = SubwordBags(pa.array(['"Banana," banana étés!', "", "a"]))
    text_indices, subwords, counts = bags.counts()
    words = ["<banana>", "<banana>", "<étés>"]
    expected_counts = Counter(
        word[i : i + n]
        for word in words
        for n in range(3, 9)
        for i in range(len(word) - n + 1)
    )
    assert sorted(counts[text_indices == 0]) == sorted(expected_counts.values())
    assert counts[text_indices > 0].tolist() == [1]

    values = np.random.default_rng(0).random(2**22)
    first_text_mean = np.average(
        values[subwords[text_indices == 0]], weights=counts[text_indices == 0]
    )
    assert bags.averages(values) == pytest.approx(
        [first_text_mean, 0, values[subwords[-1]]]
    )


def test_held_out_toxic_documents_rank_above_clean_ones(spark, medium_dir):
    rows = collect_rows(predict_document_toxicity(spark, medium_dir))
    assert len(rows) == len(read_rows(medium_dir, "documents"))
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in rows)
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(medium_dir, "labels")}
    held_out = [
        (labels.get(row["doc_id"]), row["score"]) for row in rows if row["held_out"]
    ]
    clean_scores, toxic_scores = (
        np.array([score for label, score in held_out if label == n]) for n in (0, 1)
    )
    assert np.mean(toxic_scores[:, None] > clean_scores) > 0.95
    assert np.mean(toxic_scores >= 0.5) > 0.6 and np.mean(clean_scores < 0.5) > 0.95


def test_handles_unseen_misspellings_and_edge_case_rows(spark):
    # "blorpfizzle" and its misspellings are synthetic insults used only in this test.
    rng = Random(2)
    examples = [
        (n, generate_text(rng, 30) + " blorpfizzle" * (n % 3 == 0)) for n in range(90)
    ]
    label_rows = [(n, int(n % 3 == 0)) for n in range(90)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (777, 1),
    ]
    labels_df = spark.createDataFrame([*label_rows, (90, 0)], "doc_id long, toxic int")
    docs_df = make_documents_df(
        spark, [*examples, examples[0], (90, None), (None, "lost")]
    )
    model = fit_toxicity(docs_df, labels_df, TrainingConfig(max_examples=70))

    toxic_texts = [
        generate_text(rng, 20) + " BLORPFIZZZLE!",
        "bl0rpfizzle",
        "x " * 9 + "blorpfizle " * 30_000,
    ]
    clean_texts = [None, "", "?!", generate_text(rng, 20), generate_text(rng, 60_000)]
    input_rows = [(1, text) for text in toxic_texts * 2] + [
        (None, text) for text in clean_texts
    ]
    rows = collect_rows(
        score_toxicity(make_documents_df(spark, input_rows, "score"), model)
    )
    assert_extra_columns_preserved(rows)
    assert len(rows) == len(input_rows) and all(0 <= row["score"] <= 1 for row in rows)
    assert all((row["score"] >= 0.5) == (row["doc_id"] == 1) for row in rows)


def test_empty_training_set_scores_all_text_as_clean(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_toxicity(empty_df, empty_df.selectExpr("doc_id", "1 as toxic"))
    assert score_toxicity(empty_df, model).isEmpty()
    assert model.score(pa.array(["anything", None])).max() < 0.5
