"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from random import Random

import numpy as np
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    SYLLABLES,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support.compare import collect_rows
from tieout.llm.queries import BYTE_TOKENIZER, get_tokenizer_path
from tieout.scratch import materialize


def test_each_stage_produces_expected_output(spark):
    rng = Random(7)
    clean_docs = [
        (n, generate_text(rng, 300, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 5)
    ]
    # The email address is synthetic.
    pii_doc = (15, generate_text(rng, 50) + " kim@example.org", "north")
    no_language_docs = [(20, None), (21, ""), (22, "12 34 !!", "north")]
    duplicates = [(30, clean_docs[0][1]), clean_docs[1]]
    near_duplicate = (40, clean_docs[2][1] + " щи")
    docs_df = make_documents_df(
        spark,
        [*clean_docs, pii_doc, *no_language_docs, *duplicates, near_duplicate],
        "score",
    )
    docs_df = docs_df.withColumn("n_chars", length("text"))

    expected_doc_ids = [
        [*range(16), 1, 30, 40],
        [*range(16), 40],
        [*range(16)],
        [*range(16)],
    ]
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), ids in zip(filter_stages, expected_doc_ids, strict=True):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, ""))
        rows = collect_rows(docs_df.orderBy("doc_id"))
        assert docs_df.dtypes == input_df.dtypes
        assert [row["doc_id"] for row in rows] == sorted(ids)
        assert_extra_columns_preserved(rows)
    texts = [row["text"] for row in rows]
    assert (
        texts[:15] == [text for _, text, _ in clean_docs]
        and "kim@example" not in texts[15]
    )
    assert [row["n_chars"] for row in rows] == [*map(len, texts)]

    pieces = collect_rows(pack_stage(spark, docs_df, "").orderBy("doc_id", "start"))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    ids = [n for text in texts for n in [*tokenizer.encode(text).ids, 0]]
    assert (
        np.frombuffer(b"".join(piece["ids"] for piece in pieces), "<u4").tolist() == ids
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
