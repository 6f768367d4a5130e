"""Exact nearest-neighbour text matching by trigram similarity, using only equi-joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    least,
    lit,
    posexplode,
    row_number,
    split,
    struct,
)

from tieout.operators.groups import salted_lookup
from tieout.operators.joins import lookup, repartition_across_cluster, union_all
from tieout.scratch import materialize

_NUM_BANDS = 24
# How many of a band's smallest hashes two texts must share, from the coarsest bucket to the finest.
_BAND_DEPTHS = (2, 3, 5, 8)
# Candidates taken from each bucket for the initial match. Affects performance, not the result.
_TEXTS_PER_BUCKET = 8


def find_most_similar(
    query_df: DataFrame, reference_df: DataFrame, threshold: float
) -> DataFrame:
    """Find the most similar ``match`` in ``reference_df`` for each distinct query ``text``.

    ``similarity`` is the exact Jaccard index of the two trigram sets. Texts without a match of at
    least ``threshold`` are dropped. MinHash buckets give an initial match, and a prefix filter then
    finds any better one, so no best match is missed.
    """
    texts = build_trigram_sets(query_df, reference_df)
    candidates = generate_candidate_pairs(texts).where(col("ceiling") >= threshold)
    initial_matches = materialize(_select_best_matches(_score_pairs(candidates, texts)))
    prefix_matches = _score_pairs(
        _generate_prefix_filter_pairs(texts, initial_matches, threshold), texts
    )
    best_matches = _select_best_matches(initial_matches.union(prefix_matches))
    return best_matches.where(col("similarity") >= threshold).select(
        "text", "match", "similarity"
    )


def build_trigram_sets(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return each text with an ``id``, its ``grams`` and a ``signature`` XORing a bit per gram."""
    tagged_dfs = [
        query_df.withColumn("is_known", lit(False)),
        reference_df.withColumn("is_known", lit(True)),
    ]
    texts = (
        union_all(tagged_dfs)
        .where("length(text) >= 3")
        .select("is_known", "text")
        .distinct()
    )
    trigram_expr = "letters[at] || letters[at + 1] || letters[at + 2]"
    trigram_set_expr = f"array_distinct(transform(sequence(0, size(letters) - 3), at -> {trigram_expr}))"
    signature_expr = "aggregate(grams, 0L, (bits, gram) -> bits ^ shiftleft(1L, pmod(hash(gram), 64)))"
    return materialize(
        repartition_across_cluster(texts, "text")
        .withColumn("letters", split("text", ""))
        .selectExpr(
            "is_known", "unhex(md5(text)) as id", "text", f"{trigram_set_expr} as grams"
        )
        .withColumn("signature", expr(signature_expr))
    )


def generate_candidate_pairs(texts: DataFrame) -> DataFrame:
    """Return ``id``, ``other_id`` and a similarity ``ceiling`` for texts that share an LSH bucket.

    Each band orders the trigrams by its own hash, and a bucket holds the texts whose first few
    hashes agree (Bawa et al., "LSH Forest", 2005). At every depth, a large bucket, such as all
    names ending in "Private Limited", contributes only its shortest texts. The cost is therefore
    linear in the number of texts, and the pairs include a good match but not necessarily the best.
    """
    min_hashes_expr = f"slice(sort_array(transform(grams, gram -> xxhash64(band, gram))), 1, {max(_BAND_DEPTHS)})"
    bucket_exprs = ", ".join(
        f"xxhash64(slice(least, 1, {depth}))" for depth in _BAND_DEPTHS
    )
    bucket_entries = texts.selectExpr(
        "is_known",
        "struct(size(grams) as size, id, signature) as own",
        f"explode(transform(sequence(1, {_NUM_BANDS}), band -> {min_hashes_expr})) as least",
    ).selectExpr(
        "is_known", "own", f"explode(array_distinct(array({bucket_exprs}))) as bucket"
    )
    # Spark also applies this limit before the shuffle, so no bucket is ever shuffled in full.
    bucket_index = (
        bucket_entries.where("is_known")
        .withColumn(
            "place", row_number().over(Window.partitionBy("bucket").orderBy("own"))
        )
        .where(f"place <= {_TEXTS_PER_BUCKET}")
        .selectExpr("bucket", "own as other")
    )
    return salted_lookup(
        bucket_entries.where("not is_known"), bucket_index, ["bucket"], "own.id"
    ).select(
        "own.id",
        col("other.id").alias("other_id"),
        _similarity_upper_bound().alias("ceiling"),
    )


def _generate_prefix_filter_pairs(
    texts: DataFrame, initial_matches: DataFrame, threshold: float
) -> DataFrame:
    """Generate pairs that include a best match for each text whose initial match can be improved.

    With trigrams ranked from rare to common, two similar texts must share one in their prefixes
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). The better the
    initial match, the fewer trigrams are probed. Reference texts with the same trigram suffix from
    a given rank are represented at that rank by the shortest one, which is at least as similar to
    any text that first overlaps with them there.
    """
    postings = materialize(_sort_trigrams_by_frequency(texts)).select(
        "*", posexplode("grams").alias("rank", "gram")
    )
    postings = postings.withColumn("remaining", expr("size(grams) - rank"))
    postings = postings.where(expr("remaining / own.size") >= threshold)
    inverted_index = (
        postings.where("is_known")
        .groupBy(
            "gram", "remaining", expr("xxhash64(slice(grams, rank + 1, remaining))")
        )
        .agg(F.min("own").alias("other"))
        .selectExpr("gram", "remaining as other_remaining", "other")
    )
    probes = materialize(
        postings.where("not is_known")
        .selectExpr("own.id", "own", "gram", "remaining")
        .join(initial_matches.selectExpr("id", "similarity as to_beat"), "id", "left")
        .fillna({"to_beat": 0.0})
        .where("remaining / own.size > to_beat")
    )
    max_overlap = "least(remaining, other_remaining)"
    positional_bound = expr(f"{max_overlap} / (own.size + other.size - {max_overlap})")
    upper_bound = least(positional_bound, _similarity_upper_bound())
    return (
        salted_lookup(probes, inverted_index, ["gram"], "id")
        .where((upper_bound >= threshold) & (upper_bound > col("to_beat")))
        .selectExpr("id", "other.id as other_id")
    )


def _sort_trigrams_by_frequency(texts: DataFrame) -> DataFrame:
    """Return each text as ``own``, with its ``grams`` found in any reference text, rarest first."""
    trigrams = texts.selectExpr(
        "is_known",
        "struct(size(grams) as size, id, signature) as own",
        "explode(grams) as gram",
    )
    frequencies = (
        trigrams.where("is_known").groupBy("gram").agg(count("*").alias("uses"))
    )
    return (
        salted_lookup(trigrams, frequencies, ["gram"], "own.id")
        .groupBy("is_known", "own")
        .agg(expr("sort_array(collect_list(struct(uses, gram))).gram as grams"))
    )


def _similarity_upper_bound() -> Column:
    """Bound the similarity of ``own`` and ``other`` from above using their sizes and signatures."""
    total_size = "own.size + other.size"
    min_difference = "greatest(bit_count(own.signature ^ other.signature), abs(own.size - other.size))"
    return expr(
        f"({total_size} - {min_difference}) / ({total_size} + {min_difference})"
    )


def _score_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    pairs = materialize(pairs.select("id", "other_id").distinct())
    query_df = texts.where("not is_known").select("id", "text", "grams")
    reference_df = texts.where("is_known").selectExpr(
        "id as other_id", "struct(text, grams) as other"
    )
    return (
        lookup(salted_lookup(pairs, reference_df, ["other_id"], "id"), query_df, ["id"])
        .withColumn("shared", expr("size(array_intersect(grams, other.grams))"))
        .withColumn(
            "similarity", expr("shared / (size(grams) + size(other.grams) - shared)")
        )
        .select("id", "similarity", col("other.text").alias("match"), "text")
    )


def _select_best_matches(scored_pairs: DataFrame) -> DataFrame:
    best_match = F.max(struct("similarity", "match", "text")).alias("best")
    return scored_pairs.groupBy("id").agg(best_match).select("id", "best.*")
