"""Near-duplicate document detection with MinHash LSH.

Each document is represented as a set of word shingles, and its signature holds the set's minimum
under each of many universal hash functions. Documents that match on an entire signature band are
candidates. Candidates are filtered by signature and then verified on the full sets, so there are no
false positives. See Broder (1997), and Li and König, "b-Bit Minwise Hashing" (2010).
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    expr,
    least,
    posexplode,
    shiftrightunsigned,
    when,
)

from tieout.llm.batches import configure_arrow_batch_size
from tieout.llm.corpus import join_lookup, text_or_empty, enrich_with_lookup
from tieout.llm.linking import SimilarityMatcher, BucketSplitter, find_linked_components
from tieout.scratch import materialize

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BLOCK = 128
# A sketch packs 4 bits per MinHash value, 16 per long. The mask selects each nibble's lowest bit.
_MINHASHES_PER_LONG = 16
_NIBBLE_LSB_MASK = 0x1111111111111111
# Allowed signature mismatches, in standard deviations above the mean for a pair at the threshold.
_SIGNATURE_SLACK = 5


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Text is tokenised on ASCII whitespace, and only A-Z are lower-cased.

    Attributes:
        threshold: the minimum Jaccard similarity between the shingle sets of two linked documents.
        hashes: the signature length, a multiple of 16.
        max_miss: the maximum probability that a pair exactly at the threshold shares no band. This
            false negative rate drops steeply above the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 256
    max_miss: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.hashes % _MINHASHES_PER_LONG:
            raise ValueError("threshold must be in (0, 1], and hashes a multiple of 16")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so pairs exactly at it are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def band_rows(self) -> int:
        """The largest band size that satisfies ``max_miss``, which minimises false candidates."""
        valid_sizes = (
            rows
            for rows in range(1, self.hashes + 1)
            if (1 - self.threshold**rows) ** (self.hashes // rows) <= self.max_miss
        )
        return max(valid_sizes, default=1)


def find_near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    The component id is the smallest id in the connected component, and that document is kept. A
    text shorter than one shingle counts as a single shingle. Null texts and texts with no words are
    never linked. Rows with a null id are never linked and are always kept. Rows with the same id
    form one node, but all are returned. Documents with identical word sequences are deduplicated
    before the search. Empty input produces empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    signatures = materialize(_compute_signatures(texts, config))
    linkable = signatures.where("n_shingles > 0 and doc_id is not null")
    exact_duplicates = (
        linkable.groupBy("wording")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .where("copies > 1")
    )
    node = when(col("doc_id").isNotNull(), coalesce("first_id", "doc_id"))
    signatures = join_lookup(
        signatures, exact_duplicates, ["wording"], "doc_id", "left"
    ).withColumn("node", node)

    matcher = SimilarityMatcher(
        plausible=lambda a, b: _signatures_match(a, b, config),
        confirmed=lambda a, b: _meets_jaccard_threshold(a, b, config),
        texts_of=lambda nodes: join_lookup(
            texts.toDF("node", "text"), nodes, ["node"], "node"
        ),
        sieve=_build_prefix_filter(config),
    )
    components = find_linked_components(
        signatures.where("n_shingles > 0 and node = doc_id"), matcher
    )
    component_id = coalesce("root", "node")
    doc_nodes = signatures.select("doc_id", "n_shingles", "node")
    return join_lookup(doc_nodes, components, ["node"], "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the full rows of the documents kept by :func:`find_near_duplicate_groups`."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, config).where("not kept").select("doc_id")
    )
    return enrich_with_lookup(docs, duplicate_ids, "left_anti", doc_id=col("doc_id"))


def _compute_signatures(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each text's distinct shingle count, word digest, band hashes and sketch."""
    rng = np.random.default_rng(config.seed)
    multipliers, offsets, band_multipliers = rng.integers(
        0, 2**64, (3, config.hashes), np.uint64
    )
    band_rows = config.band_rows
    num_banded = config.hashes - config.hashes % band_rows

    def compute_signature(text: bytes) -> tuple[int, bytes, np.ndarray, np.ndarray]:
        words = text.lower().split()
        shingles = _hash_shingles(words, config.shingle_words)
        # Multiply-add-shift on 32-bit keys is strongly universal (Dietzfelbinger, 1996).
        keys = shingles >> 32
        running_min = np.full(config.hashes, 2**64 - 1, np.uint64)
        for start in range(0, len(keys), _SHINGLES_PER_BLOCK):
            values = keys[start : start + _SHINGLES_PER_BLOCK, None] * multipliers
            values += offsets
            np.minimum(running_min, values.min(axis=0), out=running_min)
        minhashes = running_min >> 32
        bands = (
            (minhashes * band_multipliers)[:num_banded]
            .reshape(-1, band_rows)
            .sum(axis=1)
        )
        nibbles = (minhashes & 15).astype(np.uint8)
        sketch = nibbles[::2] << 4 | nibbles[1::2]
        digest = hashlib.sha256(b" ".join(words)).digest()
        return len(shingles), digest, bands.view(np.int64), sketch.view(np.int64)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*(compute_signature(text.as_py()) for text in batch["text"]))
            names = ["doc_id", "n_shingles", "wording", "buckets", "sketch"]
            yield pa.record_batch([batch["doc_id"], *map(pa.array, columns)], names)

    schema = "doc_id long, n_shingles long, wording binary, buckets array<long>, sketch array<long>"
    return texts.mapInArrow(process_batches, schema)


def _hash_shingles(words: list[bytes], size: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of all shingles of ``size`` words."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    shingles = word_hashes
    for offset in range(1, min(size, len(words))):
        mixed = shingles[:-1] * _HASH_MULTIPLIER
        shingles = (mixed ^ mixed >> 32) + word_hashes[offset:]
    shingles = np.sort(shingles)
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


def _build_prefix_filter(config: MinHashConfig) -> BucketSplitter:
    """Build a prefix filter for hot buckets whose texts are similar but mostly below the threshold.

    With shingles ordered from rarest to most common, the overlap of two texts is bounded by the
    shorter of their suffixes starting at the first shared shingle. See Xiao et al., "Efficient
    Similarity Joins for Near Duplicate Detection" (2008).
    """
    numerator, denominator = config.ratio

    @arrow_udf("array<long>")
    def shingle_hashes(texts: pa.Array) -> pa.Array:
        word_lists = (text.as_py().lower().split() for text in texts)
        hashes = [
            _hash_shingles(words, config.shingle_words).view(np.int64)
            for words in word_lists
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    def build_prefix_entries(texts: DataFrame) -> DataFrame:
        # Mark the UDF nondeterministic so the size filter does not rerun it in a second worker.
        shingle_sets = texts.select(
            "node", shingle_hashes.asNondeterministic()("text").alias("all")
        )
        shingles = shingle_sets.selectExpr(
            "node", "size(all) as size", "explode_outer(all) as bucket"
        )
        # Shingles unique to one text rank first and cannot produce a pair, so they are dropped.
        shared_shingles = shingles.groupBy("bucket").count().where("count > 1")
        return (
            join_lookup(shingles, shared_shingles, ["bucket"], "node")
            .groupBy("node", "size")
            .agg(
                expr("sort_array(collect_list(struct(count, bucket)), false) as ranked")
            )
            .select(
                "node", "size", posexplode("ranked.bucket").alias("later", "bucket")
            )
            .selectExpr(
                "node",
                "bucket",
                "struct(bigint(size) size, later + 1L as left) as bound",
            )
            .where(f"{denominator} * bound.left >= {numerator} * bound.size")
        )

    def can_meet_threshold(a: Column, b: Column) -> Column:
        max_overlap = least(a.left, b.left)
        return denominator * max_overlap >= numerator * (a.size + b.size - max_overlap)

    return BucketSplitter(build_prefix_entries, can_meet_threshold)


def _signatures_match(a: Column, b: Column, config: MinHashConfig) -> Column:
    """Check whether two sketches have few enough mismatches to plausibly meet the threshold."""

    def count_mismatches(index: int) -> Column:
        bits = a[index].bitwiseXOR(b[index])
        bits = bits.bitwiseOR(shiftrightunsigned(bits, 2))
        return bit_count(
            bits.bitwiseOR(shiftrightunsigned(bits, 1)).bitwiseAND(_NIBBLE_LSB_MASK)
        )

    # Different MinHash values collide on their four stored bits with probability 1/16.
    mismatch_prob = (1 - config.threshold) * 15 / 16
    stddev = math.sqrt(config.hashes * mismatch_prob * (1 - mismatch_prob))
    max_mismatches = config.hashes * mismatch_prob + _SIGNATURE_SLACK * stddev
    return sum(
        map(count_mismatches, range(config.hashes // _MINHASHES_PER_LONG))
    ) <= math.ceil(max_mismatches)


def _meets_jaccard_threshold(a: Column, b: Column, config: MinHashConfig) -> Column:
    """Check the Jaccard threshold exactly, using unhashed shingles and integer arithmetic."""
    numerator, denominator = config.ratio

    @arrow_udf("boolean")
    def verify_pairs(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        # Consecutive pairs tend to share a text, so cache its shingles.
        @lru_cache(maxsize=2)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(
                zip(*(words[n:] for n in range(min(config.shingle_words, len(words)))))
            )

        def meets_threshold(left: set, right: set) -> bool:
            overlap = len(left & right)
            return denominator * overlap >= numerator * (
                len(left) + len(right) - overlap
            )

        pairs = (
            (get_shingles(x.as_py()), get_shingles(y.as_py()))
            for x, y in zip(left_texts, right_texts)
        )
        return pa.array([meets_threshold(*pair) for pair in pairs], pa.bool_())

    return verify_pairs(a, b)
