"""Tests for line normalization, checked against a pure-Python reference implementation."""

import unicodedata
from random import Random

from pyspark.sql.functions import col

from tieout.llm.lines import normalize_line


def test_normalize_line_returns_lowercase_words_joined_by_single_spaces(spark):
    rng = Random(1)
    alphabet = "abZ9    .,-_\t\r\u00a0Éß\u0301½字😀𝐀"
    lines = ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(2_000)]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    for line, actual in df.select("line", normalize_line(col("line"))).collect():
        cleaned_chars = (
            char if unicodedata.category(char)[0] in "LMN" else " "
            for char in line.lower()
        )
        assert actual == " ".join("".join(cleaned_chars).split())
