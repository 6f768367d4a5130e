"""Toxicity classifier based on averaged subword embeddings and a linear softmax layer.

Each text is represented as a bag of the character n-grams of its words, so an out-of-vocabulary
misspelling still shares most of its vectors with the original word. The embeddings and the softmax
are trained jointly. See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).

A few words can make a long text toxic, and a plain average dilutes their signal with noise from the
rest. Only subwords associated with the label therefore get an embedding; all others are zero.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count_if, desc, lit, log

from tieout.llm.batches import iter_slices, configure_arrow_batch_size
from tieout.llm.corpus import stratified_sample

SHORTEST_SUBWORD, LONGEST_SUBWORD = 3, 8

_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_OUTER_PUNCTUATION = r"^[^\pL\pN]+|[^\pL\pN]+$"
# Enumerating every subword of a text takes far more memory than scoring it.
_TRAINING_SLICE_BYTES = 2**18
# Relative subword frequencies are tiny, so embeddings are rescaled during training to compensate.
_EMBEDDING_SCALE = 300.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        max_examples: maximum number of labelled documents to train on. Texts are not truncated.
        max_subwords: maximum vocabulary size. Together with ``max_examples``, this bounds training
            memory regardless of text length.
        min_evidence: minimum likelihood-ratio statistic for a subword to enter the vocabulary.
    """

    max_examples: int = 16_000
    max_subwords: int = 2_000
    min_evidence: float = 6.0
    dimensions: int = 8
    steps: int = 200
    learning_rate: float = 0.1
    weight_decay: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A two-class softmax model with one row of ``embeddings`` per hash in ``subwords``."""

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        # Averaging and the output layer are both linear, so each subword reduces to one logit.
        subword_logits = np.zeros(2**_HASH_BITS, np.float32)
        subword_logits[self.subwords] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        margins = np.concatenate(
            [
                SubwordBags(chunk).averages(subword_logits)
                for chunk in iter_slices(texts)
            ]
        )
        return _toxic_probability(margins + self.bias[1] - self.bias[0])


class SubwordBags:
    """Bags of hashed subwords for a batch of texts. Each distinct word is processed only once."""

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.utf8_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        words = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), _OUTER_PUNCTUATION, ""
        )
        self._text_count = len(texts)
        self._word_count = len(words)
        self._text_of_token = pc.list_parent_indices(tokens).to_numpy()
        self._word_of_token = encoded.indices.to_numpy()
        delimited = "".join(
            f"<{word}>" for word in words.to_numpy(zero_copy_only=False)
        )
        self._points = np.frombuffer(delimited.encode("utf-32-le"), "<u4")
        self._word_of_point = np.repeat(
            np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2
        )

    def averages(self, values: np.ndarray) -> np.ndarray:
        """Return each text's mean of ``values`` (indexed by hash), or 0 if it has no subwords."""
        totals = np.zeros(self._word_count)
        counts = np.zeros(self._word_count)
        for word_ids, subwords in self._by_length():
            totals += np.bincount(word_ids, values[subwords], self._word_count)
            counts += np.bincount(word_ids, minlength=self._word_count)
        return self._sum_by_text(totals) / np.maximum(self._sum_by_text(counts), 1)

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return subword counts as arrays of text index, subword and count, sorted by text."""
        word_ids, subwords = map(np.concatenate, zip(*self._by_length()))
        order = np.argsort(word_ids, kind="stable")
        offsets = np.searchsorted(word_ids[order], np.arange(self._word_count + 1))
        by_token = pa.LargeListArray.from_arrays(offsets, subwords[order]).take(
            self._word_of_token
        )
        text_ids = self._text_of_token[pc.list_parent_indices(by_token).to_numpy()]
        pairs = text_ids << _HASH_BITS | by_token.flatten().to_numpy()
        pairs, counts = np.unique(pairs, return_counts=True)
        return pairs >> _HASH_BITS, pairs & (2**_HASH_BITS - 1), counts

    def _by_length(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hashes = np.ones(len(self._points) + 1, np.uint64)
        for offset in range(LONGEST_SUBWORD):
            hashes = (hashes[:-1] + self._points[offset:]) * _HASH_MULTIPLIER
            if offset + 1 >= SHORTEST_SUBWORD:
                word_ids = self._word_of_point[offset:]
                within_word = word_ids == self._word_of_point[: len(word_ids)]
                yield word_ids[within_word], (
                    hashes[within_word] >> (64 - _HASH_BITS)
                ).view(np.int64)

    def _sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._text_of_token, word_values[self._word_of_token], self._text_count
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Other labels, null ids and ids without a matching document are ignored, and duplicate rows count
    once. If all examples belong to one class, every text gets that class's score. If there are no
    examples, every text is scored as clean.
    """
    configure_arrow_batch_size(docs.sparkSession)
    doc_labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    sample = stratified_sample(
        docs, doc_labels.where("label in (0, 1)"), config.max_examples
    )
    subwords, log_ratios = _select_discriminative_subwords(sample, config)

    @arrow_udf("array<struct<column int, share float>>")
    def vectorize(texts: pa.Array) -> pa.Array:
        chunks = iter_slices(texts, _TRAINING_SLICE_BYTES)
        return pa.concat_arrays(
            [_compute_subword_frequencies(chunk, subwords) for chunk in chunks]
        )

    examples = sample.select("draw.*", vectorize("text").alias("bag")).toArrow()
    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    bags = examples["bag"].combine_chunks()
    targets = examples["label"].to_numpy()
    return ToxicityModel(subwords, *_train_with_adam(bags, targets, log_ratios, config))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, without a shuffle.

    Null and empty texts average to zero, so they score the same as text with no vocabulary subwords.
    """
    configure_arrow_batch_size(docs.sparkSession)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts).round(6))

    # Mark the UDF nondeterministic so that a filter on the score does not evaluate it again.
    return docs.withColumn("score", score.asNondeterministic()("text"))


def _select_discriminative_subwords(
    sample: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative subwords, sorted by hash, and their absolute log rate ratios."""

    def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros((2, 2**_HASH_BITS), np.int32)
        for batch in batches:
            for label in (0, 1):
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                for chunk in iter_slices(texts, _TRAINING_SLICE_BYTES):
                    np.add.at(
                        doc_counts[label], SubwordBags(chunk).counts()[1], np.int32(1)
                    )
        seen = np.flatnonzero(doc_counts.any(axis=0))
        yield pa.record_batch(
            [seen, doc_counts[0, seen], doc_counts[1, seen]],
            ["subword", "clean", "toxic"],
        )

    class_sizes = sample.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    if not all(class_sizes):
        return np.empty(0, np.int64), np.empty(0)
    clean, toxic = F.sum("clean"), F.sum("toxic")
    alt_log_likelihood = _log_likelihood(clean, class_sizes[0]) + _log_likelihood(
        toxic, class_sizes[1]
    )
    g_statistic = 2 * (
        alt_log_likelihood - _log_likelihood(clean + toxic, sum(class_sizes))
    )
    smoothing = 1 / sum(class_sizes)
    log_ratio = F.abs(
        log((toxic / class_sizes[1] + smoothing) / (clean / class_sizes[0] + smoothing))
    )
    vocabulary = (
        sample.select("text", "label")
        .mapInArrow(count_documents, "subword long, clean int, toxic int")
        .groupBy("subword")
        .agg(g_statistic.alias("evidence"), log_ratio.alias("ratio"))
        .where(col("evidence") >= config.min_evidence)
        .orderBy(desc("evidence"), "subword")
        .limit(config.max_subwords)
        .toArrow()
        .sort_by("subword")
    )
    return vocabulary["subword"].to_numpy(), vocabulary["ratio"].to_numpy()


def _log_likelihood(successes: Column, trials: int) -> Column:
    return sum(
        coalesce(n * log(n / trials), lit(0.0)) for n in (successes, trials - successes)
    )


def _compute_subword_frequencies(texts: pa.Array, subwords: np.ndarray) -> pa.ListArray:
    """Return a sparse vector per text with the relative frequency of each of ``subwords``."""
    rows, hashes, counts = SubwordBags(texts).counts()
    frequencies = counts / np.bincount(rows, counts)[rows]
    in_vocab = np.isin(hashes, subwords, kind="table")
    columns = np.searchsorted(subwords, hashes[in_vocab]).astype(np.int32)
    fields = [columns, frequencies[in_vocab].astype(np.float32)]
    entries = pa.StructArray.from_arrays(fields, ["column", "share"])
    offsets = np.searchsorted(rows[in_vocab], np.arange(len(texts) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, entries)


def _train_with_adam(
    bags: pa.ListArray,
    targets: np.ndarray,
    log_ratios: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit embeddings, output weights and bias with full-batch Adam on the cross-entropy loss.

    Subwords with larger ``log_ratios`` get larger effective updates and weaker regularisation.
    """
    rows = pc.list_parent_indices(bags).to_numpy()
    columns, frequencies = (field.to_numpy() for field in bags.flatten().flatten())
    scales = _EMBEDDING_SCALE * log_ratios
    columns, frequencies = columns.astype(np.intp), frequencies * scales[columns]

    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((len(log_ratios), config.dimensions))
    weights = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2))
    bias = np.array([1.0, -1.0])
    adam_state = [
        (p, np.zeros_like(p), np.zeros_like(p)) for p in (embeddings, weights, bias)
    ]
    # With two classes, the softmax and its gradient depend only on the difference of the logits.
    contrast = np.array([-1.0, 1.0])
    for step in range(1, config.steps + 1):
        subword_logits = embeddings @ weights @ contrast
        margins = (
            np.bincount(rows, frequencies * subword_logits[columns], len(targets))
            + bias @ contrast
        )
        errors = _toxic_probability(margins) - targets
        subword_gradients = np.bincount(
            columns, frequencies * errors[rows], len(log_ratios)
        )
        gradients = (
            np.outer(subword_gradients, weights @ contrast)
            + config.weight_decay * embeddings,
            np.outer(subword_gradients @ embeddings, contrast)
            + config.weight_decay * weights,
            errors.sum() * contrast,
        )
        for (parameter, first_moment, second_moment), gradient in zip(
            adam_state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6
            parameter -= config.learning_rate * first_moment / (1 - 0.9**step) / rms
    return embeddings * scales[:, None], weights, bias


def _toxic_probability(margins: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax from logit differences, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)
