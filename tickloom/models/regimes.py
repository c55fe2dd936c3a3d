"""Label minutes as calm, busy or turbulent with one hidden Markov model shared by all symbols.

Each observation is a minute's absolute return and volume, relative to the symbol's averages. The
model is fitted by Baum-Welch: tasks run forward-backward on each symbol's daily sequences and Spark
sums the sufficient statistics, so each iteration shuffles only a few dozen numbers per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, slot_index
from tickloom.operators.joins import join_lookup
from tickloom.operators.trades import minute_moves
from tickloom.runtime import materialize

# A longer gap starts a new sequence, independent of the symbol's previous state.
_MAX_GAP_MINUTES = 5
_MIN_VARIANCE = 0.02
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class RegimeModel:
    """Three-state HMM with independent Gaussian (move, volume) emissions; move may be missing."""

    initial: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def first_guess(cls) -> RegimeModel:
        means = np.array([[0.4, -1.0], [0.4, 0.7], [1.1, 0.7]])
        return cls(
            np.full(3, 1 / 3), 0.7 * np.eye(3) + 0.1, means, np.tile([0.1, 1.0], (3, 1))
        )

    @property
    def names(self) -> np.ndarray:
        """State labels: turbulent has the largest mean move, and busy has more volume than calm."""
        is_turbulent = np.arange(3) == self.means[:, 0].argmax()
        rank = np.where(is_turbulent, np.inf, self.means[:, 1]).argsort().argsort()
        return np.array(["calm", "busy", "turbulent"])[rank]

    def smooth(
        self, observations: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Run forward-backward over a batch of sequences.

        Returns the state posteriors, expected transition counts and log likelihood.
        """
        log_density = -0.5 * np.nansum(
            (observations[:, None] - self.means) ** 2 / self.variances
            + np.log(self.variances),
            axis=2,
        )
        log_max = log_density.max(axis=1, keepdims=True)
        emission = np.exp(log_density - log_max)
        lengths = np.diff(starts, append=len(observations))
        step_indices = [starts[lengths > step] + step for step in range(lengths.max())]
        forward = np.empty_like(emission)
        backward = np.ones_like(emission)
        scale = np.empty_like(log_max)
        for step, idx in enumerate(step_indices):
            joint = emission[idx] * (
                forward[idx - 1] @ self.transitions if step else self.initial
            )
            scale[idx] = joint.sum(axis=1, keepdims=True)
            forward[idx] = joint / scale[idx]
        transition_weights = np.zeros((3, 3))
        for idx in step_indices[:0:-1]:
            evidence = emission[idx] * backward[idx] / scale[idx]
            backward[idx - 1] = evidence @ self.transitions.T
            transition_weights += forward[idx - 1].T @ evidence
        return (
            forward * backward,
            transition_weights * self.transitions,
            float((np.log(scale) + log_max).sum()),
        )

    def statistics(self, observations: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the sufficient statistics for ``refit`` as a vector, additive across sequences."""
        posteriors, transition_counts, log_likelihood = self.smooth(
            observations, starts
        )
        values = np.nan_to_num(observations)
        moments = [
            posteriors.T @ power
            for power in (~np.isnan(observations), values, values**2)
        ]
        parts = (
            [len(observations), log_likelihood],
            posteriors[starts].sum(axis=0),
            transition_counts,
            moments,
        )
        return np.concatenate([np.ravel(part) for part in parts])

    def refit(self, statistics: np.ndarray) -> tuple[RegimeModel, float]:
        """Return the updated model and the current model's log likelihood per minute.

        The estimates are regularized with one pseudo-observation.
        """
        (num_minutes, log_likelihood), initial_counts, transition_counts, moments = (
            np.split(statistics, [2, 5, 14])
        )
        initial_counts = initial_counts + 1
        transition_counts = transition_counts.reshape(3, 3) + 1
        weight, total, sum_squares = moments.reshape(3, 3, 2)
        means = (total + self.means) / (weight + 1)
        variances = (sum_squares + self.variances + self.means**2) / (
            weight + 1
        ) - means**2
        model = RegimeModel(
            initial_counts / initial_counts.sum(),
            transition_counts / transition_counts.sum(axis=1, keepdims=True),
            means,
            np.maximum(variances, _MIN_VARIANCE),
        )
        return model, log_likelihood / num_minutes


def market_regimes(trades: DataFrame, max_iterations: int = 15) -> DataFrame:
    """Return the most likely ``regime`` and its probability for each symbol and traded minute."""
    sequences = _build_daily_sequences(trades)
    model = fit_regimes(sequences, max_iterations)

    def predict_regimes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors = model.smooth(*_unpack(batch))[0]
            minutes = batch["minutes"].flatten()
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"].take(
                        pc.list_parent_indices(batch["minutes"])
                    ),
                    **{
                        name: minutes.field(name)
                        for name in ("minute", "log_return", "volume")
                    },
                    "regime": pa.array(model.names).take(posteriors.argmax(axis=1)),
                    "probability": posteriors.max(axis=1).clip(max=1),
                }
            )

    schema = (
        "symbol string, minute bigint, log_return double, volume double, "
        "regime string, probability double"
    )
    minute_start = F.timestamp_micros(F.col("minute") * MINUTE).alias("minute_start")
    return sequences.mapInArrow(predict_regimes, schema).select(
        "symbol", minute_start, "log_return", "volume", "regime", "probability"
    )


def fit_regimes(sequences: DataFrame, max_iterations: int) -> RegimeModel:
    model = RegimeModel.first_guess()
    best_log_likelihood = -np.inf
    for _ in range(max_iterations):
        statistics = _aggregate_statistics(sequences, model)
        if not statistics.size:
            break
        model, log_likelihood = model.refit(statistics)
        if log_likelihood - best_log_likelihood < _CONVERGENCE_TOLERANCE:
            break
        best_log_likelihood = log_likelihood
    return model


def _aggregate_statistics(sequences: DataFrame, model: RegimeModel) -> np.ndarray:
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statistics = model.statistics(*_unpack(batch))
            yield pa.record_batch(
                {"index": np.arange(len(statistics)), "value": statistics}
            )

    totals = (
        sequences.mapInArrow(summarize, "index bigint, value double")
        .groupBy("index")
        .sum("value")
    )
    return np.array([value for _, value in sorted(totals.collect())])


def _build_daily_sequences(trades: DataFrame) -> DataFrame:
    """Build one row per symbol and day with a sorted array of up to 1440 minute observations."""
    minutes = materialize(minute_moves(trades))
    baselines = minutes.groupBy("symbol").agg(
        F.avg(F.abs("log_return")).alias("usual_move"),
        F.avg(F.log("volume")).alias("usual_volume"),
    )
    observation = F.struct(
        slot_index("minute_start", MINUTE).alias("minute"),
        "log_return",
        "volume",
        F.log1p(F.try_divide(F.abs("log_return"), "usual_move")).alias("move"),
        (F.log("volume") - F.col("usual_volume")).alias("flow"),
    )
    return materialize(
        join_lookup(minutes, baselines, ["symbol"])
        .groupBy("symbol", "day")
        .agg(F.sort_array(F.collect_list(observation)).alias("minutes"))
    )


def _unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a batch of daily rows into an observation matrix and sequence start indices."""
    minutes = batch["minutes"].flatten()
    features = [
        minutes.field(name).to_numpy(zero_copy_only=False) for name in ("move", "flow")
    ]
    is_new_day = np.diff(pc.list_parent_indices(batch["minutes"]), prepend=-1) != 0
    is_after_gap = np.diff(minutes.field("minute"), prepend=0) > _MAX_GAP_MINUTES
    return np.column_stack(features), np.flatnonzero(is_new_day | is_after_gap)
