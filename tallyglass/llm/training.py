"""Shared classifier training utilities: bounded sampling of labelled texts and score calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numeric import ZERO_TOLERANCE
from tallyglass.llm.words import sanitized_text
from tallyglass.operators.joins import broadcast_if_small
from tallyglass.operators.ranking import exclusive_running_sum

_NEWTON_STEPS = 100
# Prior scale of the slope, in log odds per standard deviation of the score. Keeps slopes finite for separable classes.
_SLOPE_PRIOR_SCALE = 10.0


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of rows and bytes of text to sample per class for training."""

    rows: int = 4000
    text_bytes: int = 12 << 20


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated texts from both classes, and the smoothed fraction of all labelled rows with label 1."""

    negative: list[str]
    positive: list[str]
    prior: float

    @classmethod
    def draw(
        cls, docs: DataFrame, labels: DataFrame, limits: SampleLimits
    ) -> LabelledSample:
        """Sample rows in ``doc_id`` hash order until a limit is reached. Only candidate rows' text is shuffled.

        ``labels`` must have ``doc_id`` and ``label`` columns. Null ids and labels other than 0 and 1 are ignored.
        """
        labels = labels.select("doc_id", F.col("label").cast("int")).filter(
            F.col("doc_id").isNotNull()
        )
        class_filters = [F.col("label") == label for label in (0, 1)]
        n_negative, n_positive = labels.agg(*map(F.count_if, class_filters)).first()
        hashed = labels.withColumn("turn", F.xxhash64("doc_id"))
        negative, positive = (
            hashed.filter(condition).orderBy("turn").limit(limits.rows)
            for condition in class_filters
        )
        text_bytes = F.octet_length("text")
        rows = (
            docs.join(
                broadcast_if_small(negative.union(positive), 2 * limits.rows).alias(
                    "chosen"
                ),
                "doc_id",
            )
            .select("chosen.label", "chosen.turn", sanitized_text())
            .filter(text_bytes <= limits.text_bytes)
            .distinct()
            .withColumn(
                "filled",
                text_bytes
                + exclusive_running_sum(text_bytes, ["label"], ["turn", "text"]),
            )
            .filter(F.col("filled") <= limits.text_bytes)
            .select("filled", "label", "text")
            .collect()
        )
        texts = [
            [text for _, row_label, text in sorted(rows) if row_label == label]
            for label in (0, 1)
        ]
        return cls(*texts, prior=(n_positive + 1) / (n_negative + n_positive + 2))


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration that maps one or more raw scores per row to the probability of label 1."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, negative: np.ndarray, positive: np.ndarray, prior: float
    ) -> Calibration:
        """Fit with classes weighted by ``prior`` instead of sample size. If either is empty, predict the prior."""
        scores = np.column_stack([np.concatenate([negative, positive])])
        sizes = [len(negative), len(positive)]
        prior_log_odds = float(np.log(prior / (1 - prior)))
        if not all(sizes):
            return cls(np.zeros(scores.shape[1]), prior_log_odds)
        mean = scores.mean(axis=0)
        std = scores.std(axis=0).clip(min=ZERO_TOLERANCE)
        design = np.column_stack([(scores - mean) / std, np.ones(len(scores))])
        targets = np.repeat([0, 1], sizes)
        weights = np.repeat(np.array([1 - prior, prior]) / sizes, sizes)
        coefficients = np.zeros(design.shape[1])
        penalty = 1 / (len(scores) * _SLOPE_PRIOR_SCALE**2)
        for _ in range(_NEWTON_STEPS):
            fitted = logistic(design @ coefficients + prior_log_odds)
            hessian = design.T * (
                weights * fitted * (1 - fitted)
            ) @ design + penalty * np.eye(len(coefficients))
            step = np.linalg.solve(
                hessian,
                design.T @ (weights * (targets - fitted)) - penalty * coefficients,
            )
            coefficients += step / max(1.0, np.abs(step).max())
        slopes = coefficients[:-1] / std
        return cls(slopes, float(prior_log_odds + coefficients[-1] - slopes @ mean))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return logistic(np.column_stack([scores]) @ self.slopes + self.intercept)

    def log_loss(
        self, negative: np.ndarray, positive: np.ndarray, prior: float
    ) -> float:
        """Return the mean log loss, with classes weighted as in ``fit``. An empty class contributes zero."""
        loss = 0.0
        for scores, sign, class_weight in (
            (negative, 1, 1 - prior),
            (positive, -1, prior),
        ):
            log_odds = np.column_stack([scores]) @ self.slopes + self.intercept
            loss += (
                class_weight
                * np.logaddexp(0, sign * log_odds).sum()
                / max(1, len(scores))
            )
        return float(loss)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
