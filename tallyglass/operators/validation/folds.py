"""Deterministic splitting of examples into equal-sized folds."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numeric import is_finite
from tallyglass.operators.ranking import with_shuffled_position
from tallyglass.operators.validation.features import (
    feature_parts,
    has_vectors,
    linear_prediction,
)
from tallyglass.operators.validation.moments import (
    Moments,
    Stratum,
    compute_narrow_moments,
    compute_wide_moments,
)
from tallyglass.session import materialize

logger = logging.getLogger(__name__)

N_FOLDS = 5

# Arrays of up to this many features are processed in SQL, with one expression per feature.
_MAX_NARROW_FEATURES = 24
# Limit on the combined size of all strata's Gram matrices when collected to the driver.
_MAX_GRAM_BYTES = 256 << 20


class Subset(StrEnum):
    """Which rows a model is fitted or scored on."""

    ALL = "all"
    MASKED = "masked"

    def condition(self) -> Column:
        return F.lit(True) if self is Subset.ALL else F.col("masked")

    def includes(self, masked: bool) -> bool:
        return self is Subset.ALL or masked


def assign_folds(
    df: DataFrame,
    identifier: str = "id",
    mask: Column | str | None = None,
    n_folds: int = N_FOLDS,
    seed: int = 0,
) -> DataFrame:
    """Add ``masked`` and a random ``fold``. The identifier must be unique, and a null mask is treated as false.

    Fold sizes differ by at most 1, and so do their masked and unmasked counts: masked rows are
    assigned round-robin from the first fold, and unmasked rows in reverse from the last fold.
    """
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {n_folds}")
    masked = F.lit(False) if mask is None else F.coalesce(mask, F.lit(False))
    stratify_by = [] if mask is None else ["masked"]
    shuffled = with_shuffled_position(
        df.withColumn("masked", masked), stratify_by, identifier, seed
    )
    fold_offset = (F.col("position") % n_folds).cast("int")
    fold = F.when(F.col("masked"), fold_offset).otherwise(n_folds - 1 - fold_offset)
    return shuffled.withColumn("fold", fold).drop("position")


@dataclass(frozen=True)
class Folds:
    """Checkpointed examples with ``features``, ``label``, ``masked`` and ``fold``, plus per-stratum statistics."""

    rows: DataFrame
    identifier: str
    n_folds: int
    n_features: int
    strata: Sequence[Stratum]
    n_unusable: int

    @classmethod
    def split(
        cls,
        examples: DataFrame,
        n_features: int,
        identifier: str = "id",
        mask: Column | str | None = None,
        n_folds: int = N_FOLDS,
        seed: int = 0,
    ) -> Folds:
        """Split examples into folds, keeping only those with a finite label and ``n_features`` finite features.

        Features can be arrays, or dense or sparse Spark ML vectors.
        """
        if _is_narrow(examples, n_features):
            variables = [*(f"get(features, {i})" for i in range(n_features)), "label"]
            # NaN sorts above infinity and null compares as unknown, so this rejects them too.
            all_finite = " AND ".join(
                f"abs({variable}) < double('inf')" for variable in variables
            )
            valid_examples = examples.filter(
                f"size(features) = {n_features} AND {all_finite}"
            )
        else:
            variables, (width, _, values) = ["label"], feature_parts(examples)
            valid_examples = examples.filter(
                (width == n_features) & F.forall(values, is_finite) & is_finite("label")
            )
        rows = materialize(
            assign_folds(valid_examples, identifier, mask, n_folds, seed)
        )

        means = F.array(*[F.expr(f"avg({variable})") for variable in variables])
        stratum_stats = rows.groupBy("fold", "masked").agg(F.count("*"), means)
        strata = sorted(Stratum(*row) for row in stratum_stats.collect())
        n_examples = examples.count()
        n_unusable = n_examples - sum(stratum.size for stratum in strata)
        level = logging.WARNING if n_unusable else logging.INFO
        logger.log(
            level, "%d of %d examples are unusable and left out", n_unusable, n_examples
        )
        return cls(rows, identifier, n_folds, n_features, strata, n_unusable)

    @property
    def has_room_for_moments(self) -> bool:
        return 8 * len(self.strata) * (self.n_features + 1) ** 2 <= _MAX_GRAM_BYTES

    @cached_property
    def moments(self) -> list[Moments]:
        """Per-stratum moments, sufficient to fit a linear model for any held-out fold, subset and penalty."""
        if not self.has_room_for_moments:
            raise ValueError(
                f"{self.n_features} features are too many for Gram matrices; Ridge needs none"
            )
        if _is_narrow(self.rows, self.n_features):
            return compute_narrow_moments(self.rows, self.n_features, self.strata)
        return compute_wide_moments(
            self.rows, self.identifier, self.n_features, self.strata
        )

    def prediction(self, models: np.ndarray) -> Column:
        """Predict each example with its fold's row of ``models`` (weights, then intercept). NaN becomes null."""
        if _is_narrow(self.rows, self.n_features):
            factors = [*(f"features[{i}]" for i in range(self.n_features)), "1"]
            fold_weights = (
                ", ".join(f"double('{weight}')" for weight in weights)
                for weights in models.T
            )
            terms = (
                f"array({weights})[fold] * {factor}"
                for weights, factor in zip(fold_weights, factors, strict=True)
            )
            return F.nanvl(F.expr(" + ".join(terms)), F.lit(None))
        return F.nanvl(linear_prediction(self.rows, models, F.col("fold")), F.lit(None))

    def count(self, subset: Subset = Subset.ALL, fold: int | None = None) -> int:
        """Count the subset's rows in ``fold``, or across all folds if it is None."""
        return sum(
            stratum.size
            for stratum in self.strata
            if subset.includes(stratum.masked) and fold in (None, stratum.fold)
        )

    def count_outside(self, subset: Subset, fold: int) -> int:
        return self.count(subset) - self.count(subset, fold)


def _is_narrow(examples: DataFrame, n_features: int) -> bool:
    return n_features <= _MAX_NARROW_FEATURES and not has_vectors(examples)
