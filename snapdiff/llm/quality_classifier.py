"""A quality classifier that needs no examples of bad text: it learns from trusted documents and unlabelled ones.

1. A logistic regression tells trusted from unlabelled texts. Bad texts sink to the bottom of its ranking.
2. Above some rank nearly all unlabelled texts are good, which reveals their share, the class prior (Garg and others,
   "Mixture Proportion Estimation and PU Learning", 2021).
3. With that prior the loss on bad texts can be estimated without any. Minimising it, but never below zero, gives the
   classifier (Kiryo and others, "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

Both losses are means over every unlabelled text, so each step of a fit is a pass over the stored features. A pass also
sums the loss's curvature, because Newton's method needs tens of steps where gradient descent needs hundreds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.arrays import sigmoid
from snapdiff.llm.batches import with_batch_columns
from snapdiff.llm.learning import bounded_sample, load_parameters, save_parameters
from snapdiff.llm.measures import TextMetrics
from snapdiff.sources.scratch import ScratchSpace

# Each feature is a (numerator, denominator) ratio of two metrics, making it independent of text length and language.
FEATURES = (
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_stops", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_lettered_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)
MAX_EXAMPLES = 30_000

_FEATURE_COLUMNS = [numerator for numerator, _ in FEATURES]
_N_RANKS = 1000
_STEPS, _TOLERANCE, _DECAY = 300, 1e-9, 1e-4
_N_WEIGHTS = len(FEATURES) + 1

# Returns the loss and its first and second derivatives for each logit.
_LossFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
# Returns the second-order *expansion* of a mean loss at the given weights: value, gradient and Hessian in a flat array.
_MeanLossFn = Callable[[_LossFn, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    # One coefficient per entry in ``FEATURES``, followed by the intercept.
    weights: np.ndarray
    # Class prior: the estimated fraction of unlabelled texts that are good.
    prior: float

    def save(self, spark: SparkSession, path: str) -> None:
        save_parameters(spark, path, weights=self.weights, prior=[self.prior])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        params = load_parameters(spark, path)
        return cls(params["weights"], params["prior"].item())

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column ranging from 0 (bad) to 1 (good). Nulls and texts with no words score 0."""

        def score_batch(texts: pa.Array) -> dict:
            metrics = TextMetrics(texts)
            return {
                "score": sigmoid(
                    _add_intercept(_compute_features(metrics)) @ self.weights
                )
                * (metrics.n_words > 0)
            }

        return with_batch_columns(docs, score_batch, "score DOUBLE")


def train_quality_model(
    trusted: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Train a model on trusted (positive) and unlabelled documents. Both inputs need ``doc_id`` and ``text`` columns.

    At most ``max_examples`` trusted documents are used, sampled by hash. All unlabelled documents are used to fit the
    weights and to estimate ``prior`` if it is not given. If either input has no text containing a word, the model
    scores every text that has words as 0.5.
    """
    with ScratchSpace() as scratch:
        positives = _collect_feature_matrix(
            _extract_features(bounded_sample(trusted, max_examples, "doc_id", "text"))
        )
        corpus, n_unlabelled = scratch.store_with_count(_extract_features(unlabelled))
        if not len(positives) or not n_unlabelled:
            return QualityModel(np.zeros(_N_WEIGHTS), 0.5 if prior is None else prior)

        # Fit on standardised features. ``scaler`` standardises them and maps the fitted weights back to the raw scale.
        means, stddevs = np.reshape(
            corpus.agg(
                *map(F.avg, _FEATURE_COLUMNS), *map(F.stddev_pop, _FEATURE_COLUMNS)
            ).first(),
            (2, -1),
        )
        scales = np.maximum(stddevs, 0.02)
        scaler = np.diag(np.append(1 / scales, 1.0))
        scaler[-1, :-1] = -means / scales
        positives = positives @ scaler
        positive_loss = partial(_mean_loss, positives)
        unlabelled_loss = partial(_distributed_mean_loss, corpus, n_unlabelled, scaler)

        ranker_weights = _fit_ranker(positive_loss, unlabelled_loss)
        if prior is None:
            trusted_histogram = np.bincount(
                (_N_RANKS * sigmoid(positives @ ranker_weights)).astype(int),
                minlength=_N_RANKS + 1,
            )
            prior = estimate_prior(
                trusted_histogram, _rank_histogram(corpus, scaler @ ranker_weights)
            )
        return QualityModel(
            scaler
            @ minimise_non_negative_risk(
                positive_loss, unlabelled_loss, prior, ranker_weights
            ),
            prior,
        )


def estimate_prior(
    trusted_histogram: np.ndarray, unlabelled_histogram: np.ndarray
) -> float:
    """Estimate the fraction of unlabelled texts that are good from the trusted and unlabelled rank histograms.

    At any threshold, the fraction of unlabelled texts above it divided by the fraction of trusted texts above it is an
    upper bound on the prior. The chosen threshold minimises this ratio after adding a margin for sampling error.
    """
    n_trusted = trusted_histogram.sum()
    n_unlabelled = unlabelled_histogram.sum()
    trusted_tail = np.cumsum(trusted_histogram[::-1]) / n_trusted
    unlabelled_tail = np.cumsum(unlabelled_histogram[::-1]) / n_unlabelled
    trusted_tail, unlabelled_tail = (
        trusted_tail[trusted_tail > 0],
        unlabelled_tail[trusted_tail > 0],
    )
    # The Dvoretzky-Kiefer-Wolfowitz bound at 90% confidence.
    error_margin = sum(np.sqrt(np.log(40) / (2 * n)) for n in (n_trusted, n_unlabelled))
    best_index = np.argmin((unlabelled_tail + error_margin) / trusted_tail)
    return float(min(unlabelled_tail[best_index] / trusted_tail[best_index], 1.0))


def minimise_non_negative_risk(
    positive_loss: _MeanLossFn,
    unlabelled_loss: _MeanLossFn,
    prior: float,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Return the weights that minimise ``prior * R_p + max(0, R_u - prior * (1 - R_p))`` under the sigmoid loss.

    ``R_p`` is the mean loss on positives labelled as good, and ``R_u`` the mean loss on unlabelled texts labelled as
    bad. The second term estimates the loss on negatives. Only overfitting makes it negative, so it is clipped at zero.
    """

    def risk(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positive_term = prior * positive_loss(_sigmoid_loss, weights)
        return (
            _l2_penalty(weights, _DECAY) - positive_term,
            unlabelled_loss(_sigmoid_loss, weights) - positive_term,
        )

    return _minimise_with_newton(risk, initial_weights)


def _fit_ranker(positive_loss: _MeanLossFn, unlabelled_loss: _MeanLossFn) -> np.ndarray:
    def risk(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positive_risk = positive_loss(partial(_logistic_loss, sign=-1), weights)
        return _l2_penalty(weights, 100 * _DECAY) + positive_risk + unlabelled_loss(
            _logistic_loss, weights
        ), np.zeros_like(positive_risk)

    return _minimise_with_newton(risk, np.zeros(_N_WEIGHTS))


def _minimise_with_newton(
    risk: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], weights: np.ndarray
) -> np.ndarray:
    """Minimise ``smooth + max(0, hinge)`` with damped Newton steps. ``risk`` returns the expansions of both terms."""
    (smooth, hinge), damping, multiplier = risk(weights), 0.01, 1.0
    for _ in range(_STEPS):
        (_, gradient, hessian), (hinge_value, hinge_gradient, hinge_hessian) = (
            _unpack_expansion(smooth),
            _unpack_expansion(hinge),
        )
        eigenvalues, eigenvectors = np.linalg.eigh(hessian + multiplier * hinge_hessian)
        inverse_hessian = (
            eigenvectors / (np.abs(eigenvalues) + damping) @ eigenvectors.T
        )
        smooth_step = -inverse_hessian @ gradient
        hinge_step = -inverse_hessian @ hinge_gradient
        step = np.zeros(_N_WEIGHTS)
        # Apply the full hinge step, or only the fraction of it needed to bring the hinge term down to zero.
        for _ in range(3):
            residual = (
                hinge_value
                + hinge_gradient @ smooth_step
                + step @ hinge_hessian @ step / 2
            )
            multiplier = np.clip(
                residual / max(-hinge_gradient @ hinge_step, 1e-30), 0, 1
            )
            step = smooth_step + multiplier * hinge_step
        if (gradient + multiplier * hinge_gradient) @ -step + max(
            hinge_value, 0
        ) - multiplier * hinge_value < _TOLERANCE:
            break
        new_smooth, new_hinge = risk(weights + step)
        if new_smooth[0] + max(new_hinge[0], 0) < smooth[0] + max(hinge_value, 0):
            weights = weights + step
            smooth = new_smooth
            hinge = new_hinge
            damping = damping / 3
        else:
            damping *= 10
    return weights


def _sigmoid_loss(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores = sigmoid(logits)
    return scores, scores * (1 - scores), scores * (1 - scores) * (1 - 2 * scores)


def _logistic_loss(
    logits: np.ndarray, sign: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores = sigmoid(sign * logits)
    return np.logaddexp(0.0, sign * logits), sign * scores, scores * (1 - scores)


def _pack_expansion(
    value: float, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    return np.concatenate([[value], gradient, hessian.ravel()])


def _unpack_expansion(expansion: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    return (
        expansion[0],
        expansion[1 : 1 + _N_WEIGHTS],
        expansion[1 + _N_WEIGHTS :].reshape(_N_WEIGHTS, _N_WEIGHTS),
    )


def _l2_penalty(weights: np.ndarray, decay: float) -> np.ndarray:
    return decay * _pack_expansion(weights @ weights / 2, weights, np.eye(_N_WEIGHTS))


def _mean_loss(features: np.ndarray, loss: _LossFn, weights: np.ndarray) -> np.ndarray:
    values, first_derivatives, second_derivatives = loss(features @ weights)
    return _pack_expansion(
        values.sum(),
        first_derivatives @ features,
        features.T * second_derivatives @ features,
    ) / len(features)


def _distributed_mean_loss(
    corpus: DataFrame,
    n_rows: int,
    standard: np.ndarray,
    loss: _LossFn,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute ``_mean_loss`` over all ``n_rows`` of ``corpus``, standardising features with the ``standard`` matrix."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = (
                _add_intercept(
                    np.stack([column.to_numpy() for column in batch.columns], axis=1)
                )
                @ standard
            )
            batch_sums = len(batch) * _mean_loss(features, loss, weights)
            yield pa.record_batch(
                {"place": np.arange(len(batch_sums)), "term": batch_sums}
            )

    partial_sums = corpus.select(*_FEATURE_COLUMNS).mapInArrow(
        compute_partial_sums, "place BIGINT, term DOUBLE"
    )
    return (
        partial_sums.groupBy("place")
        .sum("term")
        .toArrow()
        .sort_by("place")[1]
        .to_numpy()
        / n_rows
    )


def _compute_features(metrics: TextMetrics) -> np.ndarray:
    ratios = [
        getattr(metrics, numerator) / np.maximum(getattr(metrics, denominator), 1)
        for numerator, denominator in FEATURES
    ]
    return np.log1p(np.stack(ratios, axis=1))


def _extract_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and one column per feature, dropping texts with no words."""
    schema = ", ".join(f"{name} DOUBLE" for name in _FEATURE_COLUMNS)
    features_df = with_batch_columns(
        docs.select("doc_id", "text"),
        lambda texts: dict(
            zip(_FEATURE_COLUMNS, _compute_features(TextMetrics(texts)).T)
        ),
        schema,
    )
    return features_df.filter("word_chars > 0").drop("text")


def _collect_feature_matrix(sample: DataFrame) -> np.ndarray:
    """Collect a bounded sample's features to the driver, sorted so that row order is independent of partitioning."""
    table = (
        sample.select(*_FEATURE_COLUMNS)
        .toArrow()
        .sort_by([(name, "ascending") for name in _FEATURE_COLUMNS])
    )
    return _add_intercept(
        np.stack([column.to_numpy() for column in table.columns], axis=1)
    )


def _add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def _rank_histogram(corpus: DataFrame, weights: np.ndarray) -> np.ndarray:
    logit = sum(
        (
            F.col(name) * float(weight)
            for name, weight in zip(_FEATURE_COLUMNS, weights)
        ),
        float(weights[-1]),
    )
    counts = corpus.groupBy(F.floor(_N_RANKS / (1 + F.exp(-logit)))).count().toArrow()
    return np.bincount(counts[0].to_numpy(), counts[1].to_numpy(), _N_RANKS + 1)
