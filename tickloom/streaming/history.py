"""Read a job's state tables, pruned to the time ranges that a batch affects.

Results that arbitrarily late data can update would grow Spark's state store without bound. They are
stored in tables partitioned by day instead, and each batch reads only the partitions it needs.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, timestamp_lit, slot_index
from tickloom.runtime import cached
from tickloom.sources.table import Table, TableSpec, TimeSpans

SEEN_MESSAGES = TableSpec(
    "message_id bigint, arrival_ts timestamp", time="arrival_ts", sort=("arrival_ts",)
)

_MAX_HOURS = 10_000
_MAX_SPANS = 16


def time_spans(df: DataFrame, time_col: str) -> list[tuple[int, int]]:
    """Return a few inclusive ranges, in microseconds, that cover every value of ``time_col``."""
    bounds = F.min(F.unix_micros(time_col)), F.max(F.unix_micros(time_col))
    hourly_bounds = (
        df.groupBy(slot_index(time_col, HOUR).alias("hour")).agg(*bounds).drop("hour")
    )
    spans = sorted(hourly_bounds.take(_MAX_HOURS + 1))
    if len(spans) > _MAX_HOURS:
        return [tuple(df.agg(*bounds).first())]
    widest_gaps = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    starts = sorted([0, *widest_gaps[: _MAX_SPANS - 1]]) if spans else []
    return [
        (spans[i][0], spans[j - 1][1])
        for i, j in zip(starts, [*starts[1:], len(spans)])
    ]


def read_time_spans(
    table: Table, spans: TimeSpans, since: str | None = None
) -> DataFrame:
    """Read the rows of ``table`` whose timestamp falls within any of the spans.

    If the table holds intervals that end at its time column, ``since`` names the start column. Each
    interval must start and end on the same day.
    """
    start = F.col(since or table.spec.time)
    end = F.col(table.spec.time)
    predicates = (
        (end >= timestamp_lit(lower)) & (start <= timestamp_lit(upper))
        for lower, upper in spans
    )
    return table.read(reduce(operator.or_, predicates, F.lit(False)), spans).drop(
        table.spec.date
    )


def read_around_batch(
    table: Table,
    batch: DataFrame,
    time_col: str,
    margin: int = 0,
    since: str | None = None,
) -> DataFrame:
    """Read at least the rows within ``margin`` of any batch timestamp, for the table's writer."""
    spans = [] if table.is_empty() else time_spans(batch, time_col)
    return read_time_spans(
        table, [(lower - margin, upper + margin) for lower, upper in spans], since
    )


def upsert_aggregates(
    table: Table, partial_aggs: DataFrame, merge_exprs: Sequence[Column], token: str
) -> None:
    """Merge partial aggregates with the existing rows for their keys and upsert the result."""
    if table.is_empty():
        table.add(partial_aggs, token)
        return
    keys = list(table.spec.keys)
    with cached(partial_aggs):
        existing = read_around_batch(table, partial_aggs, table.spec.time).join(
            partial_aggs, keys, "left_semi"
        )
        table.add(
            existing.unionByName(partial_aggs).groupBy(*keys).agg(*merge_exprs), token
        )


def filter_unseen_messages(messages: DataFrame, seen: Table) -> DataFrame:
    """Deduplicate messages by id and drop those in ``seen``, a table partitioned by arrival day.

    A redelivery keeps its original ``arrival_ts``, so only that timestamp has to be searched,
    however late it arrives. Duplicates within the batch are dropped before the shuffle.
    """
    seen_ids = read_around_batch(seen, messages, "arrival_ts").select("message_id")
    return messages.dropDuplicates(["message_id"]).join(
        seen_ids, "message_id", "left_anti"
    )
