from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import SCHEMA, generate_text, make_arrow_table
from tieout.operators import joins


@pytest.fixture
def shuffled_joins(monkeypatch, configure, hot_groups):
    """Force the large-corpus code paths: disable broadcast joins and treat keys as skewed."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture(scope="session")
def odd_corpus(small_dir) -> pa.Table:
    """Return the sample documents plus synthetic edge-case texts."""
    texts = [
        None,
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "two words",
        "TWO \n words",
        "ÉCOLE école\u00a0école\u2028a #*$%&|<> 😀\r\nb\r\nb\r\nb",
        "a a a a a a a a",
        "x y z x y z x y\n\n \nx y z\nx y z",
        "a  b   c \n d\n\ne\u00a0 f \u3000g it's <|endoftext|> <s> ▁h ▁ \x00 ᚠ "
        + " " * 41,
        "z" * 20_000,
        generate_text(Random(0), 40_000),
    ]
    sample = pq.read_table(f"{small_dir}/documents.parquet", columns=SCHEMA.names).cast(
        SCHEMA
    )
    return pa.concat_tables([sample, make_arrow_table(enumerate(texts, start=10_000))])


@pytest.fixture(scope="session")
def odd_corpus_dir(odd_corpus, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(odd_corpus, corpus_dir / "documents.parquet")
    return str(corpus_dir)
