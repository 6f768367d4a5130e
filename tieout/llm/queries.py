"""Jobs that run each corpus operator on a data directory's ``documents``, ``labels`` or ``pages``."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from tieout.llm.corpus import text_or_empty
from tieout.llm.exact_copies import mark_exact_duplicates
from tieout.llm.fuzzy_lines import drop_similar_lines
from tieout.llm.language import fit_language_model, identify_language
from tieout.llm.near_copies import MinHashConfig, find_near_duplicate_groups
from tieout.llm.packing import pack_documents
from tieout.llm.pieces import encode_and_decode, load_sentencepiece_model
from tieout.llm.pseudonyms import pseudonymise
from tieout.llm.quality import STATISTICS, drop_boilerplate, with_text_statistics
from tieout.llm.toxicity import fit_toxicity, score_toxicity
from tieout.llm.url_filter import ALLOW, BLOCK, filter_urls, build_rule_table
from tieout.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tieout.pseudonyms.secret"
DEFAULT_PSEUDONYM_KEY = "a public key, for trial runs only"

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

_NUM_FOLDS = 5
_MIN_WORDS, _MAX_REPEAT_PERCENT = 50, 50


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key, or an insecure, publicly known default if unset."""
    return spark.conf.get(PSEUDONYM_KEY_SETTING, DEFAULT_PSEUDONYM_KEY)


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% ``held_out`` split is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_language(
        docs, fit_language_model(docs.where(~_is_held_out()))
    )
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise PII and secrets in each document and count the replacements."""
    docs = pseudonymise(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return docs.select(
        "doc_id", "text", size("pseudonyms").cast("long").alias("n_pseudonyms")
    )


def build_packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces_df = pack_documents(docs, get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    crc = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def remove_near_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines and return each document's text and number of lines removed."""
    docs = drop_similar_lines(read_table(spark, data_dir, "documents"))
    n_lines_removed = size("removed_lines").cast("long").alias("n_lines_removed")
    return docs.select("doc_id", "text", n_lines_removed)


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHashConfig(threshold=0.85)
    )


def round_trip_sentencepiece(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    model = load_sentencepiece_model(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return encode_and_decode(docs, model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics and flag documents that are short, repetitive or mostly boilerplate."""
    docs = drop_boilerplate(
        with_text_statistics(read_table(spark, data_dir, "documents"))
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < _MIN_WORDS) | (
        100 * n_repeat_words > _MAX_REPEAT_PERCENT * n_words
    )
    return docs.select(
        "doc_id",
        *STATISTICS,
        base_failed.alias("base_failed"),
        (~base_failed & ~col("depleted")).alias("kept"),
        size("removed_lines").cast("long").alias("n_lines_removed"),
        "chars_left",
        "depleted",
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by applying ``URL_RULES`` to its URL, falling back to its aliases."""
    pages_df = filter_urls(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )
    return pages_df.select("page_id", "host", "path", "rule", "verdict", "alias_rule")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as ``kept``."""
    docs = read_table(spark, data_dir, "documents")
    marked_df = mark_exact_duplicates(
        docs.withColumn("text_sha256", sha2(text_or_empty(), 256)), "largest"
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def predict_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity. The 20% ``held_out`` split is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~_is_held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS == 0
