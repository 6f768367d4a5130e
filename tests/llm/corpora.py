"""Helpers for building small synthetic text corpora."""

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tieout.definitions import build_definition_sql

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "north": "th er an ing st wh ly ea ou nd".split(),
    "south": "ción ll ñ ado que os ra mi ez ja".split(),
    "east": "ка ло ни ст ов ра же ты бу щи".split(),
}

# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMNS = (
    "node root bucket count digest line line_no label draw partition row words text_hash"
    " _salt _shares _row_id _own_0 _fact_doc_id dotted.name"
).split()


def generate_text(rng: Random, num_words: int, language: str = "north") -> str:
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_arrow_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text, lang, source) tuples; omitted fields are null."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a three-partition DataFrame with extra name-conflicting columns, all set to 'own'."""
    df = spark.createDataFrame(make_arrow_table(rows)).repartition(3)
    return df.withColumns(
        {name: lit("own") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"own"}


def run_reference_sql(name: str, docs: pa.Table) -> list[dict]:
    """Run the named reference SQL query on ``docs`` in DuckDB and return its rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.register("documents", docs)
        return connection.sql(build_definition_sql(name)).to_arrow_table().to_pylist()
