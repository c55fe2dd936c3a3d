"""Skew-resistant ordered computations per key.

A window partitioned by symbol processes the busiest symbol's entire history in one task. A
``Series`` first estimates its key sizes. If every key is within the per-task row limit, it uses
plain windows. Otherwise it range-partitions hot keys into consecutive *slices* at sampled
boundaries, evaluates the windows per slice, and passes context between slices:

* ``scan``: running sums, extremes, row numbers and lag/lead, using one summary row per slice;
* ``rolling``: small window frames, using copies of the rows just before the slice;
* ``fold``: recurrences, using each slice's initial state.

Sampling affects only load balancing; results are exact for any boundaries. The boundaries are
materialized before use, so slice assignment is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.operators.skew import KeySizes
from tickloom.runtime import materialize_and_measure

# Bounds everything broadcast or sorted per key here: boundaries, summaries and overlap rows.
_MAX_SLICES = 1 << 18
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 16

_SLICE = "_slice"
_IS_BOUNDARY = "_is_cut"
_CLOSING_SLICE = 2**31 - 1
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class Measure:
    """A window computation split into a slice summary, a cross-slice carry and a per-row value."""

    summary: Callable[[Column], Column]
    """Aggregates one slice, given the rows' sort key."""
    carried: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a slice, given the summary and a window over the key's slices."""
    value: Callable[[Column, WindowSpec], Column]
    """Computes a row's value, given the carried value (null if none) and a window over its slice."""


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def row_number() -> Measure:
    """Compute the 1-based row number within the series."""
    return Measure(
        lambda sort_key: F.count("*"),
        lambda count, window: F.sum(count).over(window.rowsBetween(_START, -1)),
        lambda carried, window: F.row_number().over(window).cast("bigint")
        + F.zeroifnull(carried),
    )


def running_sum(value: Column | str) -> Measure:
    """Compute the cumulative sum of a non-null value, including the current row."""
    return Measure(
        lambda sort_key: F.sum(value),
        lambda slice_sum, window: F.sum(slice_sum).over(window.rowsBetween(_START, -1)),
        lambda carried, window: (
            F.sum(value).over(window.rowsBetween(_START, 0))
            + F.coalesce(carried, F.lit(0))
        ),
    )


def total(value: Column | str) -> Measure:
    """Compute the sum over the row's entire series."""
    return Measure(
        lambda sort_key: F.sum(value),
        lambda slice_sum, window: F.sum(slice_sum).over(
            window.rowsBetween(_START, _END)
        ),
        lambda carried, window: F.coalesce(
            carried, F.sum(value).over(window.rowsBetween(_START, _END))
        ),
    )


def running_max(value: Column | str, *, inclusive: bool = True) -> Measure:
    """Compute the cumulative maximum, including the current row if ``inclusive``."""
    frame_end = 0 if inclusive else -1
    return Measure(
        lambda sort_key: F.max(value),
        lambda slice_max, window: F.max(slice_max).over(window.rowsBetween(_START, -1)),
        lambda carried, window: F.greatest(
            F.max(value).over(window.rowsBetween(_START, frame_end)), carried
        ),
    )


def last_non_null(value: Column | str) -> Measure:
    """Forward-fill with the last non-null value up to and including the current row."""
    return Measure(
        lambda sort_key: F.max_by(
            value, F.when(_to_column(value).isNotNull(), sort_key)
        ),
        lambda last, window: F.last(last, True).over(window.rowsBetween(_START, -1)),
        lambda carried, window: F.coalesce(
            F.last(value, True).over(window.rowsBetween(_START, 0)), carried
        ),
    )


def previous(value: Column | str) -> Measure:
    """Get the previous row's value, or null for the first row."""
    return Measure(
        lambda sort_key: F.max_by(value, sort_key),
        lambda last, window: F.lag(last).over(window),
        lambda carried, window: F.call_function(
            "lag", _to_column(value), F.lit(1), carried
        ).over(window),
    )


def lead(value: Column | str) -> Measure:
    """Get the next row's value, or null for the last row."""
    return Measure(
        lambda sort_key: F.min_by(value, sort_key),
        lambda first, window: F.lead(first).over(window),
        lambda carried, window: F.call_function(
            "lead", _to_column(value), F.lit(1), carried
        ).over(window),
    )


class Recurrence(Protocol):
    """A sequential computation over a series. Its state is a few doubles, or None at the start."""

    def run(self, table: pa.Table, state: np.ndarray | None) -> pa.Table:
        """Compute the output for one sorted slice, starting from ``state``."""

    def summarize(self, table: pa.Table) -> np.ndarray:
        """Summarize one sorted slice so its final state can be derived from any initial state."""

    def advance(self, state: np.ndarray | None, summary: np.ndarray) -> np.ndarray:
        """Return a slice's final state, given its initial state and summary."""


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``keys`` and ordered by ``order``. Build one with ``Series.of``."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_cuts: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        spread_like: DataFrame | None = None,
    ) -> Series:
        """Build a series from ``df``, whose ``order`` must be non-null and unique within each key.

        This scans the input once, or twice if there is a hot key. If ``df`` is expensive to
        compute, pass a cheaper DataFrame to sample as ``spread_like``, such as its source log.
        It must have the key columns, the leading order columns, and at least as many rows.
        """
        keys, order = tuple(keys), tuple(order)
        sample_source = df if spread_like is None else spread_like
        sizes = KeySizes.of(sample_source, keys)
        if sizes.all_fit:
            return cls(df, keys, order, has_cuts=False)
        rows_per_slice = max(
            1, sizes.limit // _SLICES_PER_TASK, sizes.rows // _MAX_SLICES
        )
        boundary_columns = [name for name in order if name in sample_source.columns]
        is_hot_key = F.size("_cuts") >= sizes.limit // (2 * rows_per_slice)
        boundaries, max_boundaries = materialize_and_measure(
            _sample_slice_boundaries(
                sample_source, keys, boundary_columns, rows_per_slice
            ).where(is_hot_key),
            F.max(F.size("_cuts")),
        )
        return cls(
            _assign_slice_ids(df, boundaries, keys, boundary_columns, max_boundaries),
            keys,
            order,
            has_cuts=True,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE, _IS_BOUNDARY)

    def where(self, condition: Column) -> Series:
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **columns: Column) -> Series:
        return replace(self, sliced=self.sliced.withColumns(columns))

    def scan(self, **measures: Measure) -> Series:
        """Add one column per measure."""
        df, carried = self.sliced, dict.fromkeys(measures, F.lit(None))
        if self.has_cuts:
            df = self._with_inherited(measures)
            carried = {name: F.col(f"_from_{name}") for name in measures}
        values = {
            name: m.value(carried[name], self._window()) for name, m in measures.items()
        }
        temp_columns = [f"_from_{name}" for name in measures]
        return replace(self, sliced=df.withColumns(values).drop(*temp_columns))

    def rolling(
        self,
        preceding: int,
        following: int,
        columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> Series:
        """Add window columns that look at most ``preceding`` rows back and ``following`` ahead.

        Each row is computed in the slice where its frame ends, so slices overlap on one side only.
        """
        window = self._window()
        if not self.has_cuts:
            return self.with_columns(**columns(window))
        padded = self.sliced.withColumn("_is_own", F.lit(True)).unionByName(
            self._lead_ins(preceding + following).withColumn("_is_own", F.lit(False))
        )
        is_last_slice = ~F.col(_IS_BOUNDARY) | (F.col(_SLICE) == _CLOSING_SLICE)
        frame_ends_in_slice = F.coalesce(
            F.lead("_is_own", following).over(window), is_last_slice
        )
        df = padded.withColumns({**columns(window), "_ends_here": frame_ends_in_slice})
        return replace(
            self, sliced=df.where("_ends_here").drop("_is_own", "_ends_here")
        )

    def fold(
        self, recurrence: Recurrence, inputs: Sequence[str], schema: str
    ) -> DataFrame:
        """Run a recurrence over the key, order and ``inputs`` columns, one slice at a time."""
        sort_keys = [(name, "ascending") for name in self.order]
        columns = [*self.keys, *self.order, *inputs]
        output_schema = to_arrow_schema(StructType.fromDDL(schema))

        def run_unsliced(table: pa.Table) -> pa.Table:
            return recurrence.run(table.sort_by(sort_keys), None).cast(output_schema)

        def run_slice(table: pa.Table, state_table: pa.Table) -> pa.Table:
            state = (
                state_table["_state"][0].values.to_numpy() if len(state_table) else None
            )
            return recurrence.run(table.select(columns).sort_by(sort_keys), state).cast(
                output_schema
            )

        unsliced = (
            self.sliced.where(~F.col(_IS_BOUNDARY)) if self.has_cuts else self.sliced
        )
        results = (
            unsliced.select(*columns)
            .groupBy(*self.keys)
            .applyInArrow(run_unsliced, schema)
        )
        if not self.has_cuts:
            return results
        slices = (
            self.sliced.where(_IS_BOUNDARY)
            .select(*columns, _SLICE)
            .groupBy(*self.keys, _SLICE)
        )
        initial_states = self._entry_states(recurrence, slices).groupBy(
            *self.keys, _SLICE
        )
        return results.union(
            slices.cogroup(initial_states).applyInArrow(run_slice, schema)
        )

    def _window(self) -> WindowSpec:
        partition_columns = [*self.keys, _SLICE] if self.has_cuts else self.keys
        return Window.partitionBy(*partition_columns).orderBy(*self.order)

    def _with_inherited(self, measures: Mapping[str, Measure]) -> DataFrame:
        sort_key = F.struct(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        group_keys = [*self.keys, _SLICE]
        carried = (
            self.sliced.where(_IS_BOUNDARY)
            .groupBy(*group_keys)
            .agg(
                *[
                    m.summary(sort_key).alias(f"_from_{name}")
                    for name, m in measures.items()
                ]
            )
            .withColumns(
                {
                    f"_from_{n}": m.carried(F.col(f"_from_{n}"), summary_window)
                    for n, m in measures.items()
                }
            )
        )
        return _join_slice_lookup(self.sliced, carried, group_keys, F.col(_IS_BOUNDARY))

    def _lead_ins(self, num_rows: int) -> DataFrame:
        """Return the ``num_rows`` rows preceding each slice, including each key's empty closing slice."""
        descending_window = Window.partitionBy(*self.keys, _SLICE).orderBy(
            *map(F.desc, self.order)
        )
        trailing_rows = (
            self.sliced.where(_IS_BOUNDARY)
            .withColumn("_depth", F.row_number().over(descending_window))
            .where(F.col("_depth") <= num_rows)
        )
        key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        target_slices = F.collect_set("_next").over(
            key_window.rowsBetween(0, num_rows - 1)
        )
        return (
            trailing_rows.withColumn(
                "_next", F.lead(_SLICE, 1, _CLOSING_SLICE).over(key_window)
            )
            .withColumn("_borrowers", F.array_remove(target_slices, F.col(_SLICE)))
            .withColumn(_SLICE, F.explode("_borrowers"))
            .select(*self.sliced.columns)
        )

    def _entry_states(self, recurrence: Recurrence, slices: GroupedData) -> DataFrame:
        """Compute the initial state of every slice except the first of each key."""
        keys = list(self.keys)
        sort_keys = [(name, "ascending") for name in self.order]
        schema = (
            self.sliced.select(*keys, _SLICE).schema.toDDL() + ", _state array<double>"
        )

        def summarize(table: pa.Table) -> pa.Table:
            summary = recurrence.summarize(table.sort_by(sort_keys))
            return table.select([*keys, _SLICE])[:1].append_column(
                "_state", pa.array([summary])
            )

        def propagate_states(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_key = state = None
            for batch in batches:
                initial_states = []
                for key, summary in zip(
                    batch.select(keys).to_pylist(), batch["_state"]
                ):
                    if key != current_key:
                        current_key, state = key, None
                    initial_states.append(state)
                    state = recurrence.advance(state, summary.values.to_numpy())
                state_array = pa.array(initial_states, batch["_state"].type)
                yield batch.drop_columns("_state").append_column("_state", state_array)

        return (
            slices.applyInArrow(summarize, schema)
            .repartition(*keys)
            .sortWithinPartitions(*keys, _SLICE)
            .mapInArrow(propagate_states, schema)
            .where(F.col("_state").isNotNull())
        )


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Sample a sorted array of slice start positions for each large key."""
    step = min(rows_per_slice, _SAMPLES_PER_SLICE)
    sample = df.select(*keys, *order).sample(step / rows_per_slice, seed=0).distinct()
    return (
        sample.withColumn(
            "_no", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .where(F.col("_no") % step == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts"))
    )


def _assign_slice_ids(
    df: DataFrame,
    boundaries: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_boundaries: int,
) -> DataFrame:
    """Assign each row a slice id: the number of boundaries at or before it.

    The binary search is unrolled into SQL expressions so that it stays in generated code.
    """
    df = (
        _join_slice_lookup(df, boundaries, keys)
        if keys
        else df.withColumn("_cuts", boundaries.scalar())
    )
    df = df.withColumns(
        {
            _SLICE: F.lit(0),
            _IS_BOUNDARY: F.col("_cuts").isNotNull(),
            "_position": F.struct(*order),
        }
    )
    for stride in (
        1 << level for level in reversed(range(max_boundaries.bit_length()))
    ):
        reached_boundary = f"get(_cuts, {_SLICE} + {stride - 1}) <= _position"
        df = df.withColumn(
            _SLICE, F.expr(f"{_SLICE} + if({reached_boundary}, {stride}, 0)")
        )
    # The explode is an optimization barrier. Without it, the optimizer would inline each step into
    # the next while tracing a join key to its source, doubling the work with every step.
    return df.drop("_cuts", "_position").withColumn(_SLICE, F.explode(F.array(_SLICE)))


def _join_slice_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], *conditions: Column
) -> DataFrame:
    """Broadcast left join to a lookup with at most one row per slice, using null-safe equality."""
    key_aliases = {name: f"_of_{name}" for name in on}
    key_conditions = [
        F.col(left).eqNullSafe(F.col(right)) for left, right in key_aliases.items()
    ]
    broadcast_lookup = F.broadcast(lookup.withColumnsRenamed(key_aliases))
    return df.join(broadcast_lookup, [*key_conditions, *conditions], "left").drop(
        *key_aliases.values()
    )
