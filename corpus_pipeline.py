"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. All but the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tieout.llm.exact_copies import drop_exact_duplicates
from tieout.llm.language import UNDETERMINED, fit_language_model, identify_language
from tieout.llm.near_copies import drop_near_duplicates
from tieout.llm.packing import pack_documents
from tieout.llm.pseudonyms import pseudonymise
from tieout.llm.queries import BYTE_TOKENIZER, get_pseudonym_key, get_tokenizer_path
from tieout.scratch import materialize
from tieout.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5
# Executor heaps are fully grown by the last stage, which leaves less memory for Python workers.
PACKING_CACHE_BYTES = 8 * 2**20


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a low language score.

    The model is trained on the ``lang`` column. If no document is labeled, all rows are dropped.
    """
    nested_df = docs.select(struct("*").alias("row"), "text")
    predictions_df = identify_language(nested_df, fit_language_model(docs))
    is_confident = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions_df.where(is_confident).select("row.*")


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, including fully duplicated rows, keeping one row with the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingles, similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def pseudonymize_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars`` for the texts that changed."""
    pseudonymized_df = pseudonymise(
        docs.select(struct("*").alias("row"), "text"), get_pseudonym_key(spark)
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(size("pseudonyms") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return pseudonymized_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with token ids and position in a 1,024-token sequence."""
    return pack_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER), cache_bytes=PACKING_CACHE_BYTES
    )


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("pii", pseudonymize_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Outputs are written under ``spark.checkpoint.dir``. Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
