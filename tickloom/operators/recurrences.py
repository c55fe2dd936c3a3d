"""Recurrences for ``Series.fold``: stateful computations that window functions cannot express."""

import math
from bisect import insort
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa


@dataclass(frozen=True)
class ExponentialSmoothing:
    """Appends exponential moving averages, each initialized with the first value.

    ``averages`` maps each output column to its (input column, smoothing factor). The initial
    value's contribution decays by a known factor, so a slice is summarized by that factor and its
    result from an initial value of zero.
    """

    averages: Mapping[str, tuple[str, float]]

    def run(self, table: pa.Table, state: np.ndarray | None) -> pa.Table:
        for i, (name, (source, alpha)) in enumerate(self.averages.items()):
            values = table[source].to_numpy()
            initial = values[0] if state is None else state[i]
            table = table.append_column(
                name, pa.array(self._smooth(initial, values, alpha))
            )
        return table

    def summarize(self, table: pa.Table) -> np.ndarray:
        summary = []
        for source, alpha in self.averages.values():
            values = table[source].to_numpy()
            summary += (
                values[0],
                (1 - alpha) ** len(values),
                self._smooth(0, values, alpha)[-1],
            )
        return np.array(summary)

    def advance(self, state: np.ndarray | None, summary: np.ndarray) -> np.ndarray:
        first_value, decay, ema_from_zero = summary.reshape(-1, 3).T
        return (first_value if state is None else state) * decay + ema_from_zero

    @staticmethod
    def _smooth(initial: float, values: np.ndarray, alpha: float) -> np.ndarray:
        series = pd.Series(np.concatenate(([initial], values)))
        return series.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]


@dataclass(frozen=True)
class AnchoredMoves:
    """Keeps the rows whose ``price`` is at least ``up`` or at most ``down`` times the anchor price.

    Each such row is an event and becomes the new anchor. The state is (anchor, event count). For
    any initial anchor, a slice's first event is a new high or low within the slice, and later
    events depend only on that one. The summary therefore lists those candidate first events, each
    with its resulting final anchor and event count.
    """

    up: float
    down: float

    def run(self, table: pa.Table, state: np.ndarray | None) -> pa.Table:
        prices = table["price"].to_numpy().tolist()
        anchor, prior_count = (
            (prices[0], 0) if state is None else (float(state[0]), int(state[1]))
        )
        up = self.up
        down = self.down
        event_indices = []
        anchors = []
        for i, price in enumerate(prices):
            if not down < price / anchor < up:
                event_indices.append(i)
                anchors.append(anchor)
                anchor = price
        return (
            table.take(pa.array(event_indices, pa.int64()))
            .append_column(
                "event_no", pa.array(prior_count + 1 + np.arange(len(event_indices)))
            )
            .append_column("anchor_price", pa.array(anchors, pa.float64()))
        )

    def summarize(self, table: pa.Table) -> np.ndarray:
        prices = table["price"].to_numpy()
        candidates = self._first_event_candidates(prices)
        outcomes = {}
        for event, successor in sorted(
            self._successors(prices, candidates).items(), reverse=True
        ):
            anchor, subsequent_count = (
                (prices[event], 0) if successor is None else outcomes[successor]
            )
            outcomes[event] = anchor, subsequent_count + 1
        return np.array([(prices[i], *outcomes[i]) for i in candidates]).ravel()

    def advance(self, state: np.ndarray | None, summary: np.ndarray) -> np.ndarray:
        prices, last_anchors, event_counts = summary.reshape(-1, 3).T
        anchor, total_events = (prices[0], 0) if state is None else state
        crossings = np.flatnonzero(
            (prices / anchor >= self.up) | (prices / anchor <= self.down)
        )
        if crossings.size:
            anchor = last_anchors[crossings[0]]
            total_events = total_events + event_counts[crossings[0]]
        return np.array([anchor, total_events])

    def _first_event_candidates(self, prices: np.ndarray) -> list[int]:
        """Return indices of new highs and lows until the price range exceeds any anchor's band."""
        highs = np.maximum.accumulate(prices)
        lows = np.minimum.accumulate(prices)
        is_new_extreme = (highs[1:] > highs[:-1]) | (lows[1:] < lows[:-1])
        is_within_band = highs[:-1] / lows[:-1] <= math.nextafter(
            self.up / self.down, 2, steps=8
        )
        return [0, *(np.flatnonzero(is_new_extreme & is_within_band) + 1).tolist()]

    def _successors(
        self, prices: np.ndarray, start_indices: list[int]
    ) -> dict[int, int | None]:
        """Map each event reachable from ``start_indices`` to the next event, or None.

        All event chains are followed in a single pass, and chains that share an event are merged.
        """
        start_indices = set(start_indices)
        successors = {}
        anchors = []
        for i, price in enumerate(prices.tolist()):
            num_chains = len(anchors)
            while anchors and price / anchors[0][0] >= self.up:
                successors[anchors.pop(0)[1]] = i
            while anchors and price / anchors[-1][0] <= self.down:
                successors[anchors.pop()[1]] = i
            if len(anchors) < num_chains or i in start_indices:
                insort(anchors, (price, i))
        return successors | {i: None for _, i in anchors}
