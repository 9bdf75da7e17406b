"""Running values and aggregates from a fold that the user supplies.

A ``Fold`` says how one row becomes an accumulator and how two accumulators of
neighbouring rows become one. That is enough to work in parallel:
``running_fold`` cuts each key's rows into time chunks, adds up the chunks and
hands each chunk what came before it; ``fold_groups`` adds up rows where they
lie before anything is shuffled. A fold that can only take one row after the
other is a plain function for ``step_through``, which streams each key's rows
through one task.

Accumulators are pandas frames with one row per accumulator, so user code works
on many keys at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempest.operators.grouped import group_bounds, map_whole_groups
from tempest.operators.scan import DEFAULT_CHUNK_SECONDS, ChunkBy, chunk_column, sized_chunks
from tempest.session import ship_library

#: Rows that a task gathers before it adds up those of each key.
GATHERED_ROWS = 100_000
_CHUNK = "__chunk"


class Fold:
    """What a user supplies: the columns of accumulators and results, and three functions on frames.

    ``combine`` must be associative. ``fold_groups`` also needs it not to
    depend on the order of rows.
    """

    #: Columns of an accumulator and of a result, each as DDL.
    accumulator: str
    result: str

    def lift(self, rows: pd.DataFrame) -> pd.DataFrame:
        """One accumulator for each row."""
        raise NotImplementedError

    def combine(self, earlier: pd.DataFrame, later: pd.DataFrame) -> pd.DataFrame:
        """The accumulators of what ``earlier`` and ``later`` cover, row by row."""
        raise NotImplementedError

    def finish(self, accumulators: pd.DataFrame) -> pd.DataFrame:
        """The results of accumulators; by default they are their own results."""
        return accumulators


def _names(ddl: str) -> list[str]:
    return T.StructType.fromDDL(ddl).names


def _plain(frame: pd.DataFrame) -> pd.DataFrame:
    return frame.reset_index(drop=True)


def _scan(fold: Fold, acc: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
    """Running accumulators within each group of rows.

    Neighbours are joined in pairs and the pairs are scanned in the same way,
    so about two joins are made for each row, however long its group is.
    """
    acc, sizes = _plain(acc), np.diff(bounds)
    if sizes.max(initial=0) < 2:
        return acc
    place = np.arange(len(acc)) - np.repeat(bounds[:-1], sizes)
    second = np.flatnonzero(place % 2)
    pairs = fold.combine(_plain(acc.iloc[second - 1]), _plain(acc.iloc[second]))
    acc = _replace(acc, second, _scan(fold, pairs, np.append(0, np.cumsum(sizes // 2))))
    after = np.flatnonzero((place % 2 == 0) & (place > 0))
    return _replace(acc, after, fold.combine(_plain(acc.iloc[after - 1]), _plain(acc.iloc[after]))) if len(after) else acc


def _replace(acc: pd.DataFrame, at: np.ndarray, new: pd.DataFrame) -> pd.DataFrame:
    columns = {}
    for name in acc.columns:
        values = acc[name].to_numpy(copy=True)
        values[at] = new[name].to_numpy()
        columns[name] = values
    return pd.DataFrame(columns)


def _totals(fold: Fold, keys: list[str], ordered: bool):
    """One accumulator per group of a frame that is sorted by ``keys``."""
    state = _names(fold.accumulator)

    def totals(frame: pd.DataFrame) -> pd.DataFrame:
        bounds = group_bounds(frame, keys)
        acc = _scan(fold, fold.lift(frame) if ordered else frame[state], bounds)
        return pd.concat([_plain(frame[keys].iloc[bounds[:-1]]), _plain(acc.iloc[bounds[1:] - 1])], axis=1)
    return totals


def running_fold(df: DataFrame, keys: list[str], order: list[str], fold: Fold, before: bool = False,
                 chunk_seconds: float | None = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """``df`` with the fold's result over each key's rows up to and including the current one.

    ``order`` starts with a time column and is unique per key. With ``before``
    the results before the current row come too, as ``before_<name>``; they
    are null at a key's first row. No task holds more than one time chunk of a
    key, whatever share of the rows the key has.
    """
    keys, part, state, own = list(keys), [*keys, _CHUNK], _names(fold.accumulator), df.columns
    chunk = ChunkBy(order[0], chunk_seconds) if chunk_seconds else sized_chunks(df, keys, order[0])
    rows = df.withColumn(_CHUNK, chunk_column(df, keys, chunk))
    # Only the chunks of busy keys have others before them.
    cut = rows if chunk.busy is None else rows.where(F.col(keys[0]).isin(*chunk.busy))
    head = T.StructType([rows.schema[c] for c in part])
    states = T.StructType([*head, *T.StructType.fromDDL(fold.accumulator)])

    def carried(frame: pd.DataFrame) -> pd.DataFrame:
        """What the chunks before each chunk of a key add up to; nothing for its first."""
        bounds = group_bounds(frame, keys)
        acc = _scan(fold, frame[state], bounds)
        later = np.setdiff1d(np.arange(len(frame)), bounds[:-1])
        return pd.concat([_plain(frame[part].iloc[later]), _plain(acc.iloc[later - 1])], axis=1)

    totals = map_whole_groups(cut, part, order, _totals(fold, part, ordered=True), states)
    carry = map_whole_groups(totals, keys, [_CHUNK], carried, states)
    carry = carry.select(*[F.col(c).alias(f"__{i}") for i, c in enumerate(part)], F.struct(*state).alias("__carry"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__{i}")) for i, c in enumerate(part)])
    results = T.StructType.fromDDL(fold.result)
    extra = [T.StructField(f"before_{f.name}", f.dataType) for f in results] if before else []

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        bounds = group_bounds(frame, part)
        lifted = _plain(fold.lift(frame))
        first = bounds[:-1][frame["__carry"].notna().to_numpy()[bounds[:-1]]]
        if len(first):
            entering = pd.DataFrame(frame["__carry"].iloc[first].tolist(), columns=state)
            lifted = _replace(lifted, first, fold.combine(entering, _plain(lifted.iloc[first])))
        acc = _scan(fold, lifted, bounds)
        out = pd.concat([_plain(frame[own]), _plain(fold.finish(acc))[results.names]], axis=1)
        if before:
            earlier = acc.shift(1).astype(object)
            if len(first):
                earlier.iloc[first] = entering.to_numpy(object)
            known = np.ones(len(frame), bool)
            known[np.setdiff1d(bounds[:-1], first)] = False
            ended = _plain(fold.finish(_plain(earlier[known]).astype(acc.dtypes)))
            for name in results.names:
                values = np.full(len(frame), None, object)
                values[known] = ended[name].to_numpy(object)
                out[f"before_{name}"] = values
        return out

    schema = T.StructType([*df.schema, *results, *extra])
    return map_whole_groups(rows.join(carry, same, "left"), part, order, run, schema)


def fold_groups(df: DataFrame, keys: list[str], fold: Fold) -> DataFrame:
    """The fold's result over all rows of each key, added up within tasks before the shuffle."""
    keys = list(keys)
    head = T.StructType([df.schema[c] for c in keys])
    states = T.StructType([*head, *T.StructType.fromDDL(fold.accumulator)])
    add_up, state = _totals(fold, keys, ordered=False), _names(fold.accumulator)
    ship_library(df.sparkSession)

    def merged(frames: list[pd.DataFrame]) -> pd.DataFrame:
        frame = pd.concat(frames, ignore_index=True)
        return add_up(frame.iloc[frame.groupby(keys, dropna=False, sort=True).ngroup().argsort(kind="stable")].reset_index(drop=True))

    def within_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for batch in batches:
            held.append(pd.concat([_plain(batch[keys]), _plain(fold.lift(batch))], axis=1))
            rows += len(batch)
            if rows > GATHERED_ROWS:
                held = [merged(held)]
                rows = len(held[0])
                if rows > GATHERED_ROWS / 2:
                    yield held.pop()
                    rows = 0
        if held:
            yield merged(held)

    def across_tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Partial accumulators come sorted by key; the last key of a batch may go on in the next."""
        open_key = None
        for batch in batches:
            if not len(batch):
                continue
            batch = add_up(batch if open_key is None else pd.concat([open_key, batch], ignore_index=True))
            open_key = batch.tail(1)
            if len(batch) > 1:
                yield done(batch.iloc[:-1])
        if open_key is not None:
            yield done(open_key)

    def done(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([_plain(frame[keys]), _plain(fold.finish(_plain(frame[state])))], axis=1)

    partial = df.mapInPandas(within_task, states)
    return partial.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(
        across_tasks, T.StructType([*head, *T.StructType.fromDDL(fold.result)]))


def step_through(df: DataFrame, keys: list[str], order: list[str], step: Callable[[object, object], object],
                 result: str) -> DataFrame:
    """``df`` with a running value that ``step(value before, row)`` makes; ``result`` is its name and type.

    The value before a key's first row is None. Any function will do, also
    one that isn't associative, so each key's rows go through one task in
    ``order``; only the running value is kept between them. Prefer
    ``running_fold`` where keys may be large.
    """
    keys = list(keys)
    name = _names(result)[0]
    ship_library(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, value = None, None
        for batch in batches:
            values = []
            for key, row in zip(zip(*(batch[k] for k in keys)), batch.itertuples(index=False)):
                value = step(value if key == last else None, row)
                last = key
                values.append(value)
            yield batch.assign(**{name: values})

    arranged = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return arranged.mapInPandas(run, T.StructType([*df.schema, *T.StructType.fromDDL(result)]))


class Smoothing(Fold):
    """Exponential smoothing: a key's first value as it is, then ``1 - weight`` of the value before plus ``weight`` of the next.

    Over a stretch of rows the value before is scaled by ``keep`` and
    ``add`` is added; a key's first row acts as if its own value came before.
    """

    accumulator = "first double, keep double, add double"
    result = "smoothed double"

    def __init__(self, column: str, weight: float):
        self.column, self.weight = column, weight

    def lift(self, rows):
        return pd.DataFrame({"first": rows[self.column], "keep": 1 - self.weight, "add": self.weight * rows[self.column]})

    def combine(self, earlier, later):
        return pd.DataFrame({"first": earlier["first"], "keep": earlier["keep"] * later["keep"],
                             "add": earlier["add"] * later["keep"] + later["add"]})

    def finish(self, accumulators):
        return pd.DataFrame({"smoothed": accumulators["keep"] * accumulators["first"] + accumulators["add"]})


class Spread(Fold):
    """Weight, weighted mean, population standard deviation, minimum and maximum of a column."""

    accumulator = "weight double, mean double, squares double, low double, high double"
    result = "weight double, mean double, deviation double, low double, high double"

    def __init__(self, column: str, weight: str):
        self.column, self.weight = column, weight

    def lift(self, rows):
        value = rows[self.column]
        return pd.DataFrame({"weight": rows[self.weight].astype(float), "mean": value, "squares": 0.0, "low": value, "high": value})

    def combine(self, earlier, later):
        weight = earlier["weight"] + later["weight"]
        apart, share = later["mean"] - earlier["mean"], later["weight"] / weight
        return pd.DataFrame({"weight": weight, "mean": earlier["mean"] + apart * share,
                             "squares": earlier["squares"] + later["squares"] + apart**2 * earlier["weight"] * share,
                             "low": np.minimum(earlier["low"], later["low"]), "high": np.maximum(earlier["high"], later["high"])})

    def finish(self, accumulators):
        deviation = np.sqrt(accumulators["squares"] / accumulators["weight"])
        return accumulators.assign(deviation=deviation)[["weight", "mean", "deviation", "low", "high"]]


class TopTwo(Fold):
    """The two highest values of a column, repeats included; the second is missing after one row."""

    accumulator = "first double, second double"
    result = "top array<double>"

    def __init__(self, column: str):
        self.column = column

    def lift(self, rows):
        return pd.DataFrame({"first": rows[self.column].astype(float), "second": np.nan})

    def combine(self, earlier, later):
        a, b, c, d = (side[name].to_numpy(float) for side in (earlier, later) for name in ("first", "second"))
        return pd.DataFrame({"first": np.maximum(a, c), "second": np.fmax(np.minimum(a, c), np.fmax(b, d))})

    def finish(self, accumulators):
        first, second = (accumulators[name].to_numpy(float) for name in ("first", "second"))
        top = np.empty(len(first), object)
        top[:] = [[a] if b != b else [a, b] for a, b in zip(first.tolist(), second.tolist())]
        return pd.DataFrame({"top": top})


def changelog(df: DataFrame, keys: list[str], order: list[str], fold: Fold) -> DataFrame:
    """A fold that gives several values per key as a changelog of ranks: ``df``'s columns, is_add, rank, value.

    The fold's one result is an array; its places are ranks from 1. A row that
    changes the value at a rank retracts the old one, if there was one, and
    adds the new one, if there is one. Ranks that keep their value give nothing.
    """
    name = _names(fold.result)[0]
    running = running_fold(df, keys, order, fold, before=True)
    old = F.coalesce(f"before_{name}", F.array().cast(running.schema[name].dataType))
    places = F.sequence(F.lit(1), F.greatest(F.size(name), F.size(old), F.lit(1)))
    changes = F.transform(places, lambda i: F.struct(i.alias("rank"), F.get(old, i - 1).alias("old"), F.get(F.col(name), i - 1).alias("new")))
    changed = running.select(*df.columns, F.inline(changes)).where(~F.col("old").eqNullSafe(F.col("new")))
    steps = F.array(F.struct(F.lit(False).alias("is_add"), F.col("old").alias("value")), F.struct(F.lit(True).alias("is_add"), F.col("new").alias("value")))
    return changed.select(*df.columns, "rank", F.inline(steps)).where("value IS NOT NULL").select(*df.columns, "is_add", "rank", "value")
