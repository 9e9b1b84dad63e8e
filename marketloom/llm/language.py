"""Language identification with a string kernel and kernel ridge regression (Ionescu, Popescu and Cahill, 2016).

The blended-spectrum presence kernel counts the character n-grams, of every length up to a limit, that two texts share,
normalised so that self-similarity is 1. The Nystroem approximation compares each text with only a small set of
*landmark* texts. Those similarities are the features of a one-vs-rest ridge regression for each language.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, size

from marketloom.llm.characters import MARK, UPPER, class_table, to_code_points
from marketloom.llm.columns import (
    uniform_hash,
    sanitized_text_column,
    with_row_udf_columns,
    with_batch_udf_columns,
)
from marketloom.operators.joins import skew_aware_join
from marketloom.runtime import materialize

UNDETERMINED_LANGUAGE = "und"

_TEXT_BATCH_SIZE = 64
_NUM_FIT_TASKS = 8
_MIN_HASH_BITS = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Include code points that are unassigned in the JVM, since they may be letters in a newer Unicode version.
_CANDIDATE_LETTER_PATTERN = r"[\p{L}\p{Cn}]"


@dataclass(frozen=True)
class NgramHasher:
    """Feature hasher that maps n-grams of up to ``max_length`` characters to ``bits``-bit hashes.

    Text is lowercased, and each run of non-letter characters is collapsed to a single space.
    """

    max_length: int = 4
    bits: int = 16
    classes: np.ndarray = field(default_factory=class_table, repr=False, compare=False)

    def presence(self, texts: Sequence[str]) -> np.ndarray:
        """Return a binary n-gram presence matrix with one row per text. Texts without letters get all-zero rows."""
        features = np.zeros((len(texts), 2**self.bits), np.float32)
        for row, text in zip(features, texts):
            code_points = to_code_points(f" {text.lower()} ")
            char_classes = self.classes.take(code_points)
            if char_classes.min() > UPPER:
                continue
            in_word = char_classes <= MARK
            chars = np.where(in_word, code_points, np.uint32(0x20))[
                in_word | np.append(True, in_word[:-1])
            ]
            hashes = np.zeros(len(chars) + 1, np.uint32)
            for offset in range(self.max_length):
                hashes = (
                    hashes[:-1] ^ (hashes[:-1] >> 15) ^ chars[offset:]
                ) * _HASH_MULTIPLIER
                row[(hashes >> (32 - self.bits)).astype(np.intp)] = 1
        return features


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier, with one column of n-gram ``weights`` for each entry in ``languages``.

    The kernel is an inner product, so the landmark vectors and regression coefficients collapse into a single matrix.
    """

    spectrum: NgramHasher
    languages: list[str]
    weights: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    max_rows: int = 6000,
    landmarks: int = 256,
    ridge: float = 0.01,
    spectrum: NgramHasher | None = None,
    min_rows_each: int = 20,
    min_landmarks_each: int = 4,
    max_bytes: int = 128 * 2**20,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``, ignoring rows with a null label or no letters in the text.

    Training uses ``max_rows`` untruncated texts, sampled by text hash, of which ``landmarks`` become landmarks. Both
    budgets are split equally across languages, and any quota a rare language cannot fill goes to the others. Each
    language gets at least ``min_rows_each`` texts and ``min_landmarks_each`` landmarks (or all it has), even if that
    exceeds the budgets. Texts are deduplicated. If there are no usable rows, the model has no languages.

    The weights and the normal equations are each limited to ``max_bytes``; the default fits 511 languages. Beyond
    that, all languages are still fitted, using fewer hash bits and landmarks from the most frequent languages.
    """
    if min(min_rows_each, min_landmarks_each) < 1:
        raise ValueError("min_rows_each and min_landmarks_each must be at least 1")
    valid_df = labelled_df.select(
        col("lang").cast("string"), sanitized_text_column().alias("text")
    ).filter("lang IS NOT NULL")
    valid_df = valid_df.withColumn("draw", uniform_hash("text"))
    ranked_df = _rank_draws_per_language(
        valid_df.filter(col("text").rlike(_CANDIDATE_LETTER_PATTERN)),
        max(max_rows, min_rows_each),
    )
    spectrum, max_landmarks = _size_model_to_budget(
        spectrum or NgramHasher(), ranked_df.filter(col("turn") == 1).count(), max_bytes
    )
    sampled_texts_df = skew_aware_join(
        valid_df,
        _take_balanced_sample(ranked_df, max_rows, min_rows_each),
        ["lang", "draw"],
    )
    sampled_texts_df = sampled_texts_df.dropDuplicates(["lang", "turn"]).repartition(
        _NUM_FIT_TASKS
    )

    def extract_ngrams(text: str) -> tuple[np.ndarray]:
        return (np.flatnonzero(spectrum.presence([text])[0] > 0).astype(np.int32),)

    train_df = with_row_udf_columns(
        sampled_texts_df, "ngrams array<int>", extract_ngrams, col("text")
    ).select("lang", "turn", "ngrams")
    train_df = materialize(train_df.filter(size("ngrams") > 0))
    languages = sorted(row.lang for row in train_df.select("lang").distinct().collect())
    weights = np.zeros((2**spectrum.bits, len(languages)), np.float32)
    if languages:
        counted_df = train_df.withColumn(
            "texts", F.count("*").over(Window.partitionBy("lang"))
        )
        selected_landmarks = _take_balanced_sample(
            counted_df, landmarks, min_landmarks_each
        ).orderBy("turn", desc("texts"), "lang")
        selected_landmarks = (
            selected_landmarks.limit(max_landmarks).toArrow()["ngrams"].combine_chunks()
        )
        for ngram_ids, coefficients in zip(
            selected_landmarks,
            _solve_kernel_ridge(
                train_df, languages, selected_landmarks, spectrum.bits, ridge
            ),
        ):
            weights[ngram_ids.values.to_numpy()] += (
                coefficients * len(ngram_ids) ** -0.5
            ).astype(np.float32)
    return LanguageModel(spectrum, languages, weights)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, predicted from the full text only, and ``score``, its regression output clipped to [0, 1].

    Null texts and texts without letters get ``und`` and a score of 0, as do all texts if the model has no languages.
    Ties are broken by language name. A low score indicates a text that is unlike the training data. Does not
    shuffle.
    """
    # Append a column of ones to count each text's n-grams for kernel normalisation.
    weights = np.column_stack([model.weights, np.ones(len(model.weights), np.float32)])
    spectrum = model.spectrum
    languages = model.languages
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def predict(texts: pa.Array) -> pa.Array:
        return _predict(spectrum, languages, broadcast_weights.value, texts)

    return with_batch_udf_columns(
        docs, "lang_pred string, score double", predict, sanitized_text_column()
    )


def _size_model_to_budget(
    spectrum: NgramHasher, languages: int, max_bytes: int
) -> tuple[NgramHasher, int]:
    """Return a hasher and a landmark limit such that the weights and normal equations each fit in ``max_bytes``."""
    bits = min(spectrum.bits, (max_bytes // (4 * (languages + 1))).bit_length() - 1)
    if bits < min(spectrum.bits, _MIN_HASH_BITS):
        raise ValueError(
            f"{languages} languages need over {max_bytes} bytes; clean the labels or allow more"
        )
    return (
        replace(spectrum, bits=bits),
        (math.isqrt(languages**2 + max_bytes // 2) - languages) // 2,
    )


def _rank_draws_per_language(texts_df: DataFrame, max_rank: int) -> DataFrame:
    """Return each language's lowest distinct ``draw`` values, ranked from 1 to ``max_rank`` in the ``turn`` column."""
    draws_df = materialize(texts_df.select("lang", "draw").distinct())
    counted_df = skew_aware_join(draws_df, draws_df.groupBy("lang").count(), ["lang"])
    # draw * count approximates the rank, so prefilter with a wide margin to avoid sorting all of a large language.
    candidates_df = counted_df.filter(
        col("draw") * col("count") <= max_rank + 10 * max_rank**0.5 + 50
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return materialize(
        candidates_df.select("lang", "draw", rank.alias("turn")).filter(
            col("turn") <= max_rank
        )
    )


def _take_balanced_sample(
    ranked_df: DataFrame, max_total: int, min_rank_cutoff: int
) -> DataFrame:
    """Keep as many complete ranks (``turn``) as fit in ``max_total`` rows, and at least ``min_rank_cutoff`` ranks."""
    rows_per_rank = [
        count for _, count in sorted(ranked_df.groupBy("turn").count().collect())
    ]
    return ranked_df.filter(
        col("turn")
        <= max(int((np.cumsum(rows_per_rank) <= max_total).sum()), min_rank_cutoff)
    )


def _to_bit_vectors(ngrams: pa.Array, bits: int) -> np.ndarray:
    """Build presence vectors with one bit per n-gram, so that thousands of landmarks fit in a task's memory."""
    vectors = np.zeros((len(ngrams), max(2**bits // 64, 1)), np.uint64)
    for vector, ngram_ids in zip(vectors, ngrams):
        present = np.zeros(64 * len(vector), bool)
        present[ngram_ids.values.to_numpy()] = True
        vector[:] = np.packbits(present).view(np.uint64)
    return vectors


def _compute_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the normalised kernel matrix between two sets of vectors from ``_to_bit_vectors``."""
    overlap_counts = np.array(
        [np.bitwise_count(vector & right).sum(axis=1) for vector in left]
    )
    return overlap_counts / np.sqrt(
        np.outer(*(np.bitwise_count(vectors).sum(axis=1) for vectors in (left, right)))
    )


def _solve_kernel_ridge(
    train_df: DataFrame,
    languages: list[str],
    landmarks: pa.Array,
    bits: int,
    ridge: float,
) -> np.ndarray:
    """Solve (K'K + ridge L) A = K'Y for the landmark coefficients A.

    K is the kernel between training rows and landmarks, L is the kernel among landmarks, and Y is the one-hot labels.
    """
    basis = _to_bit_vectors(landmarks, bits)
    partial_sums_df = materialize(
        train_df.mapInArrow(
            partial(_accumulate_normal_equations, basis, bits, languages), "sums binary"
        )
    )
    sums = sum(
        np.frombuffer(row.sums) for row in partial_sums_df.toLocalIterator()
    ).reshape(len(basis), -1)
    system_matrix = (
        sums[:, : len(basis)]
        + ridge * _compute_kernel(basis, basis)
        + 1e-6 * np.eye(len(basis))
    )
    return np.linalg.solve(system_matrix, sums[:, len(basis) :])


def _accumulate_normal_equations(
    basis: np.ndarray,
    bits: int,
    languages: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((len(basis), len(basis) + len(languages)))
    for batch in batches:
        for start in range(0, len(batch), _TEXT_BATCH_SIZE):
            chunk = batch.slice(start, _TEXT_BATCH_SIZE)
            kernel = _compute_kernel(_to_bit_vectors(chunk["ngrams"], bits), basis)
            one_hot_labels = [
                [lang == label for lang in languages]
                for label in chunk["lang"].to_pylist()
            ]
            sums += kernel.T @ np.hstack([kernel, one_hot_labels])
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _predict(
    spectrum: NgramHasher, languages: list[str], weights: np.ndarray, texts: pa.Array
) -> pa.Array:
    dot_products = np.zeros((len(texts), weights.shape[1]))
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        chunk = texts.slice(start, _TEXT_BATCH_SIZE).to_pylist()
        dot_products[start : start + len(chunk)] = spectrum.presence(chunk) @ weights

    predictions = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
    scores = np.zeros(len(texts))
    if languages:
        has_ngrams = dot_products[:, -1] > 0
        language_scores = dot_products[has_ngrams, :-1] / np.sqrt(
            dot_products[has_ngrams, -1:]
        )
        predictions[has_ngrams] = np.array(languages, object)[
            language_scores.argmax(axis=1)
        ]
        scores[has_ngrams] = language_scores.max(axis=1).clip(0, 1)
    return pa.StructArray.from_arrays(
        [pa.array(predictions, pa.string()), pa.array(scores)], ["lang_pred", "score"]
    )
