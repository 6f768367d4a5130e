"""Tests for language identification: kernel correctness and accuracy on held-out documents."""

from random import Random
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support.compare import collect_rows, collect_sorted_tuples
from tieout.llm.language import (
    fit_language_model,
    identify_language,
    ngram_presence,
    project,
)
from tieout.llm.queries import predict_document_languages


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def ngrams(text: str) -> set[str]:
        padded = f" {text.lower()} "
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    landmark = "The other thing"
    texts = ["the the the", "ANOTHER", "ñ", ""]
    columns = np.flatnonzero(ngram_presence(landmark))
    actual = project(texts, columns, np.ones((len(columns), 1)))[:, 0]
    expected = [
        len(ngrams(text) & ngrams(landmark)) / len(ngrams(text)) ** 0.5
        for text in texts
    ]
    assert actual == pytest.approx(expected)


def test_accuracy_on_held_out_documents(spark, odd_corpus, odd_corpus_dir):
    rows = collect_rows(predict_document_languages(spark, odd_corpus_dir))
    labels = {row["doc_id"]: row["lang"] for row in odd_corpus.to_pylist()}
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    held_out_rows = [row for row in rows if row["held_out"] and labels[row["doc_id"]]]
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out_rows])
        >= 0.97
    )


def test_fit_and_predict_handle_edge_case_rows(spark):
    rng = Random(1)
    examples = [
        (n, generate_text(rng, 40, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 8)
    ]
    edge_cases = [
        (None, "lost", "ghost"),
        (90, None, "ghost"),
        (91, "123", "ghost"),
        (92, "x"),
    ]
    model = fit_language_model(
        make_documents_df(spark, [*examples, examples[0], *edge_cases])
    )
    assert model.languages == ("east", "north", "south")

    mostly_south = generate_text(rng, 3) + " " + generate_text(rng, 50_000, "south")
    duplicate_row = (4, generate_text(rng, 9, "east"), "north")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ² ?!"),
        duplicate_row,
        duplicate_row,
        (None, mostly_south),
        (5, "漢字かな"),
    ]
    predictions_df = identify_language(
        make_documents_df(spark, rows, "score", "lang_pred"), model
    )
    assert_extra_columns_preserved(collect_rows(predictions_df))
    *preds, (_, _, unknown_script_score), long_text_pred = collect_sorted_tuples(
        predictions_df, "doc_id", "lang_pred", "score"
    )
    assert preds[:3] == [(1, "und", 0), (2, "und", 0), (3, "und", 0)]
    assert preds[3] == preds[4] and preds[3][1] == "east" and preds[3][2] > 0.9
    assert long_text_pred[1] == "south" and unknown_script_score < 0.5


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert identify_language(make_documents_df(spark, []), model).isEmpty()
    assert model.predict(["words"]).values.tolist() == [["und", 0]]
