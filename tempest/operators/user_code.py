"""User code with per-task resources, and general per-record callbacks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tempest.session import ship_library


def map_with_resource(df: DataFrame, open_resource: Callable[[], object],
                      fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                      schema: T.StructType | str) -> DataFrame:
    """Map, flat-map or filter batches with a resource opened once per task.

    ``open_resource()`` runs once on the executor for each partition; the
    resource is closed (``close()``, if it has one) when the partition ends,
    also on failure. ``fn(resource, batch)`` returns the output rows for an
    Arrow batch: fewer rows filter, more rows flat-map.
    """

    ship_library(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                out = fn(resource, batch)
                if out is not None and len(out):
                    yield out
        finally:
            close = getattr(resource, "close", None)
            if close:
                close()

    return df.mapInPandas(run, schema)


@dataclass
class Context:
    """What a per-record callback can do: emit to named outputs and set timers."""

    key: tuple
    now: object = None
    state: dict = field(default_factory=dict)
    rows: list = field(default_factory=list)
    timers: set = field(default_factory=set)
    #: The times of ``timers`` as a heap, with deleted ones still in it.
    queue: list = field(default_factory=list)

    def output(self, tag: str, row: tuple) -> None:
        self.rows.append((tag, *row))

    def register_timer(self, at) -> None:
        if at not in self.timers:
            self.timers.add(at)
            heappush(self.queue, at)

    def delete_timer(self, at) -> None:
        self.timers.discard(at)

    def next_timer(self, limit) -> object | None:
        """Take out the first timer at or before ``limit``; None if there is none."""
        while self.queue and self.queue[0] <= limit:
            first = heappop(self.queue)
            if first in self.timers:
                self.timers.discard(first)
                return first
        return None


def process_records(df: DataFrame, keys: list[str], order: list[str], time_col: str,
                    on_record: Callable[[Context, object], None],
                    on_timer: Callable[[Context, object], None],
                    schema: T.StructType | str) -> DataFrame:
    """Run a per-record callback per key in ``order``, with timers on ``time_col``.

    Rows are hash-partitioned by key and sorted; each row is passed to
    ``on_record(ctx, row)``, where ``ctx.now`` is the row's time. Timers at or
    before a row's time fire (``on_timer(ctx, at)``) before that row. Those
    pending when the key's rows end fire then; timers that these set lie after
    the end and never fire. State lives in ``ctx.state`` for the
    current key only, so memory does not grow with the number of keys.
    Outputs are ``(tag, *row)`` tuples matching ``schema``.
    """
    keys = list(keys)
    ship_library(df.sparkSession)
    arranged = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    names = schema.names if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema).names

    def fire_until(ctx: Context, limit) -> None:
        while (first := ctx.next_timer(limit)) is not None:
            on_timer(ctx, first)

    def fire_pending(ctx: Context) -> None:
        pending, ctx.timers = sorted(ctx.timers), set()
        for at in pending:
            on_timer(ctx, at)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                key = tuple(getattr(row, k) for k in keys)
                if ctx is None or key != ctx.key:
                    if ctx is not None:
                        fire_pending(ctx)
                    pending = ctx.rows if ctx is not None else []
                    ctx = Context(key=key, rows=pending)
                ctx.now = getattr(row, time_col)
                fire_until(ctx, ctx.now)
                on_record(ctx, row)
            if ctx is not None and ctx.rows:
                yield pd.DataFrame.from_records(ctx.rows, columns=names)
                ctx.rows = []
        if ctx is not None:
            fire_pending(ctx)
            if ctx.rows:
                yield pd.DataFrame.from_records(ctx.rows, columns=names)

    return arranged.mapInPandas(run, schema)
