"""Grade documents by an ordinal cumulative-link regression (McCullagh, 1980) on hashed text features.

One weight vector gives each text a score, and ordered thresholds turn the score into
P(grade >= g) = sigmoid(score - threshold of g) for every grade. These give the expected grade and the
probability of reaching a target grade, which is used to filter documents. The features are words, prefix stems
(which generalise across inflected forms of a word) and character shapes.

The model is fitted on a bounded, seeded sample of the rated documents. Words weakly associated with the grades
are regularised more strongly, so a few discriminative words outweigh thousands of noisy ones (after Wang and
Manning, 2012). Scoring processes each full text row by row, without a shuffle.
"""

import string
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, size, tanh

from earshot.functions.draws import SEED, uniform
from earshot.llm.batches import GOLDEN_RATIO, iter_values, to_list_array, word_hashes
from earshot.llm.corpus import unwrap_rows, to_utf8, wrap_rows
from earshot.runtime import materialize, release

FEATURES = 1 << 18
# Training sample limits: number of documents, and total non-zero feature values (8 bytes each).
MAX_EXAMPLES = 20_000
MAX_CELLS = 4_000_000

PENALTY = 0.001
PRIOR_TEXTS = 2
TOLERANCE = 1e-4
LBFGS_HISTORY_SIZE = 8
# Every example contributes to the threshold gradients. Scale them down so their curvature is similar to the weights'.
THRESHOLD_UNIT = 0.1

UPPER = string.ascii_uppercase.encode()
LOWER = string.ascii_lowercase.encode()
MARKS = string.punctuation.encode()
NORMALIZATION_TABLE = bytes.maketrans(UPPER + MARKS, LOWER + b" " * len(MARKS))
# Map each byte to its shape: 'A' for uppercase, '0' for digits, 'a' for lowercase and all non-ASCII bytes.
WORD_SHAPE_TABLE = bytes.maketrans(
    UPPER + b"0123456789" + LOWER + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * 154,
)
# Feature index layout: shape bigrams, then the repetition feature, then hash buckets for words and stems.
REPETITION = 128 * 128
# Prefix lengths, in bytes, used as word stems.
STEM_BYTES = (4, 6, 8)
STEM_MASKS = np.array([[256**length - 1] for length in STEM_BYTES], np.uint64)


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sparse feature indices and values. Values are square roots of length-normalised counts."""
    words = text.translate(NORMALIZATION_TABLE).split()
    hashes = word_hashes(words)
    buckets = np.concatenate([hashes, _stem_hashes(words)]) % (
        FEATURES - REPETITION - 1
    )
    term_indices, term_counts = np.unique(buckets.astype(np.int32), return_counts=True)
    shapes = np.frombuffer(text.translate(WORD_SHAPE_TABLE), np.uint8).astype(np.int32)
    shape_bigrams, shape_counts = np.unique(
        shapes[:-1] * 128 + shapes[1:], return_counts=True
    )
    word_bigrams = np.sort(hashes[:-1] * 3 + hashes[1:])
    repeats = np.count_nonzero(word_bigrams[1:] == word_bigrams[:-1])
    freqs = np.concatenate(
        [
            shape_counts / max(len(shapes), 1),
            np.append(repeats, term_counts) / max(len(hashes), 1),
        ]
    )
    return np.concatenate(
        [shape_bigrams, [REPETITION], term_indices + REPETITION + 1]
    ), np.sqrt(freqs)


def _stem_hashes(words: list[bytes]) -> np.ndarray:
    """Hash each word's prefixes at the ``STEM_BYTES`` lengths, skipping lengths that exceed the word."""
    stems = np.array(words, "S8").view("<u8") & STEM_MASKS
    return stems[stems > STEM_MASKS >> 8] * GOLDEN_RATIO >> 32


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending training ``grades``, a threshold for each but the lowest, and shared ``weights``."""

    grades: list[int]
    thresholds: list[float]
    weights: np.ndarray

    def grade(
        self, docs: DataFrame, wanted: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Add ``score``, ``expected_grade``, ``tail_probability`` (P(grade >= ``wanted``)) and ``kept`` columns.

        Null text is scored as empty text, and identical texts get identical results. A model fitted on no
        ratings returns null grades and probabilities and keeps every row; one fitted on a single grade predicts
        that grade for every row.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            features = map(text_features, iter_values(texts))
            return pa.array(
                [
                    (broadcast_weights.value[idx] * values).sum()
                    for idx, values in features
                ],
                pa.float64(),
            )

        min_grade = lit(self.grades[0] if self.grades else None).cast("double")
        increments = (
            (higher - lower) * self._at_least(higher)
            for lower, higher in pairwise(self.grades)
        )
        return unwrap_rows(
            wrap_rows(docs, score=score_texts(to_utf8("text"))),
            score=col("score"),
            expected_grade=sum(increments, min_grade),
            tail_probability=self._at_least(wanted),
            kept=coalesce(self._at_least(wanted) >= min_probability, lit(True)),
        )

    def _at_least(self, grade: int) -> Column:
        n_below = sum(known_grade < grade for known_grade in self.grades)
        if 0 < n_below < len(self.grades):
            return (1 + tanh((col("score") - self.thresholds[n_below - 1]) / 2)) / 2
        return lit(n_below == 0 if self.grades else None).cast("double")


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_cells: int = MAX_CELLS,
    penalty: float = PENALTY,
    seed: int = SEED,
) -> OrdinalModel:
    """Fit a model to documents (``doc_id, text``) and their ratings (``doc_id, grade``), with a ridge ``penalty``.

    Rated documents are sampled in a seeded order, up to ``max_examples`` documents or ``max_cells`` non-zero
    feature values. Ratings with a null or with no matching document are ignored. A document with several ratings
    uses the lowest, and duplicate rows count once.
    """
    sample = _sample_training_data(docs, ratings, max_examples, max_cells, seed)
    grades, ranks = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades.tolist(), [], np.zeros(FEATURES))
    objective = NegativeLogLikelihood(sample, ranks, penalty)
    weights, thresholds = objective.model(
        minimize(objective, np.zeros(FEATURES + len(grades) - 1))
    )
    return OrdinalModel(grades.tolist(), thresholds.tolist(), weights)


def _sample_training_data(
    docs: DataFrame, ratings: DataFrame, max_examples: int, max_cells: int, seed: int
) -> pa.Table:
    @arrow_udf("struct<indices: array<int>, values: array<float>>")
    def hash_features(texts: pa.Array) -> pa.Array:
        indices, values = zip(*map(text_features, iter_values(texts)))
        columns = [to_list_array(indices, np.int32), to_list_array(values, np.float32)]
        return pa.StructArray.from_arrays(columns, ["indices", "values"])

    labels = (
        ratings.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    matched_labels = labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = materialize(
        matched_labels.orderBy(uniform("doc_id", seed=seed), "doc_id").limit(
            max_examples
        )
    )
    examples = materialize(
        docs.select("doc_id", to_utf8("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            uniform("doc_id", "text", seed=seed).alias("draw"),
            "grade",
            hash_features("text").alias("features"),
        )
        .dropDuplicates(["draw"])
        .select("draw", "grade", "features.*", size("features.indices").alias("cells"))
    )
    sizes = (
        examples.select("draw", "cells").orderBy("draw").limit(max_examples).toArrow()
    )
    draws_in_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["cells"].to_numpy()) <= max_cells
    ]
    sample = (
        examples.filter(col("draw") <= float(draws_in_budget.max(initial=0)))
        .toArrow()
        .sort_by("draw")
    )
    release(sampled_labels, examples)
    return sample


class NegativeLogLikelihood:
    """The penalised negative log-likelihood of a sample, and its gradient.

    Thresholds are parameterised relative to the mean score, and the weights of high-variance features are scaled
    down. This preconditioning speeds up convergence without changing the optimum.
    """

    def __init__(self, sample: pa.Table, ranks: np.ndarray, penalty: float):
        self.ranks, self.penalty = ranks, penalty
        self.slabs = [
            (
                batch["cells"].to_numpy(),
                batch["indices"].flatten().to_numpy(),
                batch["values"].flatten().to_numpy(),
            )
            for batch in sample.to_batches(max_chunksize=1024)
        ]
        self.relevance = self._relevance()
        ones = np.ones(len(ranks))
        self.means = self._feature_sums(ones) / len(ranks)
        squared_deviations = (
            self._feature_sums(ones, power=2) - len(ranks) * self.means**2
        )
        self.units = (1 + squared_deviations.clip(0) * self.relevance**2) ** -0.5

    def model(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack the weights and thresholds. The first threshold is unconstrained; softplus keeps the gaps positive."""
        first_threshold, *raw_gaps = parameters[FEATURES:] * THRESHOLD_UNIT
        weights = parameters[:FEATURES] * self.units * self.relevance
        return weights, np.cumsum(
            [first_threshold + _dot(self.means, weights), *np.logaddexp(0, raw_gaps)]
        )

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = self.model(parameters)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = self._scores(weights)
        lower = cutpoints[self.ranks] - scores
        upper = cutpoints[self.ranks + 1] - scores
        # sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * (1 - exp(lower - upper))
        lower_loss = np.logaddexp(0, lower)
        upper_loss = np.logaddexp(0, -upper)
        gap_factor = np.maximum(-np.expm1(lower - upper), 1e-100)
        raw_weights = parameters[:FEATURES] * self.units
        raw_gaps = parameters[FEATURES + 1 :] * THRESHOLD_UNIT
        loss = (
            lower_loss + upper_loss - np.log(gap_factor)
        ).sum() + self.penalty / 2 * _dot(raw_weights, raw_weights)

        grad_lower = 1 / gap_factor - np.exp(-lower_loss)
        grad_upper = np.exp(-upper_loss) - 1 / gap_factor
        residuals = grad_lower + grad_upper
        grad_weights = self.penalty * raw_weights - self.relevance * self._feature_sums(
            residuals - residuals.mean()
        )
        grad_thresholds = (
            np.bincount(self.ranks, grad_lower)[1:]
            + np.bincount(self.ranks, grad_upper)[:-1]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.exp(-np.logaddexp(0, -raw_gaps))
        )
        return loss, np.concatenate(
            [grad_weights * self.units, grad_gaps * THRESHOLD_UNIT]
        )

    def _scores(self, weights: np.ndarray) -> np.ndarray:
        sums = [
            np.add.reduceat(weights[idx] * values, np.cumsum(nnz) - nnz)
            for nnz, idx, values in self.slabs
        ]
        return np.concatenate(sums)

    def _feature_sums(self, example_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return each feature's weighted sum over the examples, with its values raised to ``power``."""
        sums = np.zeros(FEATURES)
        for nnz, idx, values in self.slabs:
            sums += np.bincount(
                idx,
                np.repeat(example_weights[: len(nnz)], nnz) * values**power,
                FEATURES,
            )
            example_weights = example_weights[len(nnz) :]
        return sums

    def _relevance(self) -> np.ndarray:
        """Return each term's squared log ratio of observed to expected document frequency, maximised over grades."""
        grade_counts = np.bincount(self.ranks)
        observed = np.array(
            [
                self._feature_sums(self.ranks == rank, power=0)
                for rank in range(len(grade_counts))
            ]
        )
        expected = np.outer(grade_counts / grade_counts.sum(), observed.sum(axis=0))
        relevance = (
            np.log((observed + PRIOR_TEXTS) / (expected + PRIOR_TEXTS)) ** 2
        ).max(axis=0)
        relevance[: REPETITION + 1] = 1
        return relevance


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], parameters: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS (Nocedal, 1980) until the relative improvement is within ``TOLERANCE``."""
    loss, gradient = objective(parameters)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    while True:
        step = -_newton_step(gradient, history)
        while not (trial := objective(parameters + step))[0] <= loss + 1e-4 * _dot(
            step, gradient
        ):
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        parameters, (loss, gradient) = parameters + step, trial
        if improvement <= TOLERANCE * max(loss, 1):
            return parameters
        if (curvature := _dot(step, grad_delta)) > 0:
            history.append((step, grad_delta, curvature))


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(_dot(gradient, gradient) ** 0.5, 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / _dot(grad_delta, grad_delta)
    for step, grad_delta, curvature in history:
        direction += (alphas.pop() - _dot(grad_delta, direction) / curvature) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product. BLAS would start a thread per core and contend with Spark tasks."""
    return float(np.einsum("i,i", left, right))
