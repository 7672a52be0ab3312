"""Stateful streaming version of the IQR detector, for any number of series.

Each level's state holds only the recent metric values needed for the lookback. A level with no rows in a
step is triggered by a state timeout and evaluated with empty-bucket defaults. Once its state holds only defaults
it is evicted, since an unseen level starts from the same values. State size thus scales with recently active levels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyglass.functions.numeric import ZERO_TOLERANCE
from tallyglass.operators.metrics.slices import LEVEL
from tallyglass.operators.monitoring.iqr import IqrDetector
from tallyglass.periods import BUCKET, Period, merge_periods, seconds, to_epoch
from tallyglass.tasks import ship_library

_ALERT_SCHEMA = (
    "slice string, group_level string, metric string, start long, value double, lower_bound double, "
    "upper_bound double, previous double"
)


@dataclass(frozen=True)
class IqrStep:
    """Evaluates all series for the buckets that follow the previous step's buckets on the time grid.

    ``silence`` maps each metric to its default for an empty bucket, or NaN if undefined. ``starts`` holds the
    start times, in epoch seconds, of the due buckets and of those in their lookback.
    """

    detector: IqrDetector
    silence: Mapping[str, float]
    starts: np.ndarray
    is_on_grid: np.ndarray
    is_due: np.ndarray

    @classmethod
    def of(
        cls,
        detector: IqrDetector,
        defaults: Mapping[str, float],
        due: Sequence[Period],
        processed: Sequence[Period],
    ) -> IqrStep:
        """Build a step. Buckets that are neither ``due`` nor already ``processed`` are off the grid and have no values."""
        read_periods = merge_periods(
            period.reaching_back(detector.memory) for period in due
        )
        starts = _bucket_starts(read_periods)
        processed_starts = _bucket_starts(
            a.overlap(b) for a in processed for b in read_periods
        )
        is_due = np.isin(starts, _bucket_starts(due))
        return cls(
            detector,
            defaults,
            starts,
            is_due | np.isin(starts, processed_starts),
            is_due,
        )

    def alerts(self, buckets: DataFrame, watermark_ms: int) -> DataFrame:
        """Return alerts from a stream with one row per level and ``bucket_time``, and one column per metric.

        The stream's watermark must reach ``watermark_ms`` in this step, and not before.
        """
        ship_library(buckets.sparkSession)

        def evaluate_group(
            level: tuple, batches: Iterable[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            if None not in level:
                values = self._series(batches, state)
                self._remember(values, state, watermark_ms)
                yield from self._outside_bounds(level, values)

        return (
            buckets.withColumn("start", F.unix_seconds("bucket_time"))
            .drop("bucket_time")
            .groupBy(*LEVEL)
            .applyInPandasWithState(
                evaluate_group,
                _ALERT_SCHEMA,
                "last_start long, ring binary",
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
            .withColumn("bucket_time", F.timestamp_seconds("start"))
            .withColumn("drop_vs_previous", 1 - F.try_divide("value", "previous"))
            .drop("start", "previous")
        )

    def _series(self, batches: Iterable[pd.DataFrame], state: GroupState) -> np.ndarray:
        values = self._silent_series()
        if state.exists:
            last_start, history_bytes = state.get
            history = np.frombuffer(history_bytes).reshape(-1, len(self.silence))
            lags = (last_start - self.starts) // seconds(BUCKET)
            in_history = (lags >= 0) & (lags < len(history))
            values[in_history] = history[-1 - lags[in_history]]
        for batch in filter(len, batches):
            values[np.searchsorted(self.starts, batch["start"])] = batch[
                list(self.silence)
            ].to_numpy(float)
        return values

    def _remember(
        self, values: np.ndarray, state: GroupState, watermark_ms: int
    ) -> None:
        history = values[-(self.detector.memory // BUCKET) :]
        if np.array_equal(
            history, self._silent_series()[-len(history) :], equal_nan=True
        ):
            state.remove()
        else:
            state.update((int(self.starts[-1]), history.tobytes()))
            state.setTimeoutTimestamp(watermark_ms)

    def _outside_bounds(
        self, level: tuple, values: np.ndarray
    ) -> Iterator[pd.DataFrame]:
        window = self.detector.window
        q25, q75 = np.quantile(
            _trailing_windows(values, window + 1)[..., :-1], [0.25, 0.75], axis=-1
        )
        margin = self.detector.distance * (q75 - q25)
        lower, upper = (
            _nanmean(_trailing_windows(fence, window // 2 + 1))
            for fence in (q25 - margin, q75 + margin)
        )
        bucket_idx, metric_idx = np.nonzero(
            self.is_due[:, None]
            & (np.maximum(values - upper, lower - values) > ZERO_TOLERANCE)
        )
        if len(bucket_idx):
            column_arrays = {
                "value": values,
                "lower_bound": lower,
                "upper_bound": upper,
            }
            yield pd.DataFrame(
                {
                    **dict(zip(LEVEL, level, strict=True)),
                    "metric": np.array(list(self.silence), object)[metric_idx],
                    "start": self.starts[bucket_idx],
                    **{
                        name: array[bucket_idx, metric_idx]
                        for name, array in column_arrays.items()
                    },
                    "previous": values[bucket_idx - 1, metric_idx],
                }
            )

    def _silent_series(self) -> np.ndarray:
        return np.where(self.is_on_grid[:, None], list(self.silence.values()), np.nan)


def _bucket_starts(periods: Iterable[Period]) -> np.ndarray:
    starts = (
        start
        for period in periods
        for start in range(*map(to_epoch, (period.start, period.end)), seconds(BUCKET))
    )
    return np.fromiter(starts, np.int64)


def _trailing_windows(values: np.ndarray, length: int) -> np.ndarray:
    """Return the NaN-padded sliding window ending at each row, along a new last axis."""
    return sliding_window_view(
        np.pad(values, [(length - 1, 0), (0, 0)], constant_values=np.nan),
        length,
        axis=0,
    )


def _nanmean(windows: np.ndarray) -> np.ndarray:
    n_valid = (~np.isnan(windows)).sum(axis=-1)
    return np.nansum(windows, axis=-1) / np.where(n_valid, n_valid, np.nan)
