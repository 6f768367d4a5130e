"""Language identification with string kernels.

Text similarity is measured by shared character n-grams of length 1 to 4, using the blended-spectrum
presence kernel normalised for text length. Each text is represented by its kernel values against a
small set of landmark texts (the Nyström method) and classified with one-vs-rest ridge
regression. See Ionescu, Popescu and Cahill, "String Kernels for Native Language Identification"
(2016), and Williams and Seeger (2001).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pandas_udf

from tieout.llm.batches import configure_arrow_batch_size
from tieout.llm.corpus import stratified_sample

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

_HASH_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PROJECTION_BATCH_SIZE = 64
# Softmax scale for converting regression outputs (trained on targets of 1 and -1) to scores.
_INVERSE_TEMPERATURE = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over ``languages``, with one row of ``weights`` per landmark n-gram.

    The kernel is an inner product, so the landmarks and their dual coefficients are premultiplied
    and a batch of texts is scored with a single matrix product.
    """

    languages: tuple[str, ...]
    ngrams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> pd.DataFrame:
        """Return ``lang_pred`` and ``score`` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = [
            row
            for row, text in enumerate(texts)
            if text and any(map(str.isalpha, text))
        ]
        if valid_rows and self.languages:
            logits = project(
                [texts[row] for row in valid_rows], self.ngrams, self.weights
            )
            labels[valid_rows] = np.array(self.languages, object)[logits.argmax(axis=1)]
            shifted_logits = logits - logits.max(axis=1, keepdims=True)
            scores[valid_rows] = 1 / np.exp(_INVERSE_TEMPERATURE * shifted_logits).sum(
                axis=1
            )
        return pd.DataFrame({"lang_pred": labels, "score": scores.round(6)})


def ngram_presence(text: str) -> np.ndarray:
    """Return a boolean vector marking the hashed n-grams present in the lower-cased text."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    presence = np.zeros(2**_HASH_BITS, bool)
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        presence[hashes >> (32 - _HASH_BITS)] = True
    return presence


def project(texts: Sequence[str], ngrams: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply the texts' L2-normalised presence vectors by ``matrix`` (one row per n-gram)."""
    projections = np.empty((len(texts), matrix.shape[1]))
    for start in range(0, len(texts), _PROJECTION_BATCH_SIZE):
        batch = texts[start : start + _PROJECTION_BATCH_SIZE]
        features = np.empty((len(batch), len(ngrams)), matrix.dtype)
        counts = np.empty((len(batch), 1))
        for row, presence in enumerate(map(ngram_presence, batch)):
            features[row], counts[row] = presence.take(ngrams), np.count_nonzero(
                presence
            )
        projections[start : start + len(batch)] = features @ matrix / np.sqrt(counts)
    return projections


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 8_000,
    num_landmarks: int = 256,
    reg_param: float = 0.01,
) -> LanguageModel:
    """Train a classifier for ``lang`` on the full text of at most ``max_examples`` documents.

    Rows with no id, no language or no letters are ignored, and duplicate rows count once. If no
    rows remain, the model has no languages. The kernel is computed on the executors; the driver
    collects only one bitmap per landmark and ``num_landmarks`` values per example, regardless of
    text length.
    """
    configure_arrow_batch_size(docs.sparkSession)
    labels = docs.select("doc_id", col("lang").alias("label"))
    sample = stratified_sample(docs, labels, max_examples).where(
        col("text").rlike(r"\p{L}")
    )
    ngrams, landmarks = _select_landmarks(sample, num_landmarks)
    if not len(ngrams):
        return LanguageModel((), ngrams, landmarks)

    norms = np.sqrt(landmarks.sum(axis=0, dtype=float))
    landmark_mask = landmarks.astype(bool)

    @pandas_udf("array<double>")
    def compute_kernel(texts: pd.Series) -> pd.Series:
        return pd.Series(
            list(project(list(texts), ngrams, landmark_mask.astype(np.float32)) / norms)
        )

    examples = sample.select("draw.*", compute_kernel("text").alias("kernel")).toArrow()
    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    kernel = (
        examples["kernel"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
    )
    languages, class_indices = np.unique(
        examples["label"].to_numpy(), return_inverse=True
    )
    targets = 2 * np.eye(len(languages))[class_indices] - 1

    dual_coef = _fit_nystrom_ridge(
        kernel, landmarks.T @ landmarks / np.outer(norms, norms), targets, reg_param
    )
    weights = landmarks @ (dual_coef / norms[:, None]).astype(np.float32)
    return LanguageModel(tuple(languages), ngrams, weights.astype(float))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` between 0 and 1, based only on each document's full text.

    Null texts and texts with no letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. No shuffle is required.
    """
    configure_arrow_batch_size(docs.sparkSession)

    @pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(list(texts))

    # Mark the UDF nondeterministic so that a filter on the prediction does not evaluate it again.
    predicted = docs.withColumn("lang_pred", predict.asNondeterministic()("text"))
    prediction = col("lang_pred")
    return predicted.withColumns(
        {"lang_pred": prediction.lang_pred, "score": prediction.score}
    )


def _select_landmarks(
    sample: DataFrame, num_landmarks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first examples' n-grams and their binary n-gram-by-example presence matrix."""

    @pandas_udf("binary")
    def to_bitmap(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.packbits(ngram_presence(text)).tobytes())

    landmark_keys = broadcast(
        sample.select("draw").orderBy("draw").limit(num_landmarks)
    )
    rows = sorted(
        sample.join(landmark_keys, "draw").select("draw", to_bitmap("text")).collect()
    )
    packed = np.frombuffer(b"".join(bits for _, bits in rows), np.uint8)
    packed = packed.reshape(len(rows), 2**_HASH_BITS // 8)
    ngrams = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(packed, axis=0)))
    landmarks = np.empty((len(ngrams), len(rows)), np.float32)
    for column, bits in enumerate(packed):
        landmarks[:, column] = np.unpackbits(bits)[ngrams]
    return ngrams, landmarks


def _fit_nystrom_ridge(
    kernel: np.ndarray,
    landmark_kernel: np.ndarray,
    targets: np.ndarray,
    reg_param: float,
) -> np.ndarray:
    """Solve for the dual coefficients, dropping null directions caused by duplicate landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    is_nonzero = eigenvalues > 1e-8 * eigenvalues[-1]
    whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    features = kernel @ whitening
    gram = features.T @ features + reg_param * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(gram, features.T @ targets)
