"""Tests for the join and sampling helpers shared by the corpus operators."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tests.support.compare import collect_sorted_tuples
from tieout.llm import corpus
from tieout.llm.batches import configure_arrow_batch_size


def test_lookup_over_byte_limit_is_not_broadcast(spark, configure, monkeypatch):
    def is_broadcast(width: int) -> bool:
        lookup_df = spark.range(3).selectExpr(
            "id", f"array(struct(space({width}))) as fact"
        )
        joined_df = corpus.join_lookup(spark.range(9), lookup_df, ["id"], "id")
        return "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 1_000)
    assert is_broadcast(10) and not is_broadcast(400)


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    label_expr = "case when id < 5 then 'rare' when id < 900 then 'usual' else 'hot' end as label"
    docs = spark.range(30_000).selectExpr(
        "id as doc_id", "string(id) as text", label_expr
    )
    first, second = (
        collect_sorted_tuples(corpus.stratified_sample(df, df, 205), "text", "label")
        for df in (docs, docs.repartition(3))
    )
    label_counts = Counter(label for _, label in first)
    assert first == second and len(first) == 205
    assert label_counts["rare"] == 5 and 75 < label_counts["usual"] < 125


def test_arrow_batch_size_is_bounded(spark):
    @arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    configure_arrow_batch_size(spark)
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "id || space(100000) as text"
    )
    assert texts_df.agg(F.max(batch_bytes("text"))).first()[0] < 5 * 2**20
