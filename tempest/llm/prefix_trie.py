"""The trie of conversation beginnings: which conversations share their first turns, and what sharing saves.

Every distinct sequence of first turns is a node. A running digest stands for
each conversation's beginning of each length. Most beginnings occur once, so a
count-min sketch of all digests comes first: its estimates are never too low,
so an estimate of one proves that a beginning has no second member. What
follows in that conversation is then a chain of nodes of its own, written out
where its rows lie. Only beginnings that may be shared are shuffled and
grouped exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm.tables import prepare_workers, save_table
from tempest.operators.scan import Running, keyed_scan

SKETCH_ROWS = 3
#: Counters in a row of the sketch at most. Beyond about as many beginnings it proves fewer single, and more are shuffled.
MOST_COUNTERS_LOG = 24
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)
#: Counters that are merged as one piece.
PIECE = 2**16
#: Turns of one conversation that are numbered in one task.
CHUNK_TURNS = 100_000
#: Width of the id ranges whose member lists are put together in one row.
ID_RANGE = 2**16
NO_MEMBERS = hashlib.sha256(b"").hexdigest()


def _slots(digests: np.ndarray, log_width: int) -> np.ndarray:
    return (digests[None, :] * _FACTORS[:, None]) >> np.uint64(64 - log_width)


def _count(log_width: int):
    """Count a task's digests; counters stop at two, as more says no more."""
    def count(batches):
        counters = np.zeros((SKETCH_ROWS, 2**log_width), np.uint8)
        for batch in batches:
            for row, slots in zip(counters, _slots(batch.column(0).to_numpy().view(np.uint64), log_width)):
                slot, times = np.unique(slots, return_counts=True)
                row[slot] = np.minimum(row[slot] + np.minimum(times, 2), 2)
        pieces = counters.reshape(-1, min(PIECE, 2**log_width))
        used = np.flatnonzero(pieces.any(axis=1))
        for i in used:
            yield pa.RecordBatch.from_arrays(
                [pa.array([i], pa.int64()), pa.array([np.packbits(pieces[i] == 1).tobytes()], pa.binary()),
                 pa.array([np.packbits(pieces[i] == 2).tobytes()], pa.binary())], ["piece", "once", "more"])
    return count


def _merge(batches):
    """Add up the counters of each piece, one task's share after the other."""
    merged = {}
    for batch in batches:
        for piece, once, more in zip(*(c.to_pylist() for c in batch.columns)):
            once, more = np.frombuffer(once, np.uint8), np.frombuffer(more, np.uint8)
            had_once, had_more = merged.get(piece, (np.zeros_like(once), np.zeros_like(more)))
            merged[piece] = (had_once | once, had_more | more | (had_once & once))
    for piece, (_, more) in merged.items():
        yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int64()), pa.array([more.tobytes()], pa.binary())],
                                         ["piece", "more"])


def proven_single(spark: SparkSession, digests: DataFrame, log_width: int | None = None):
    """A function of a digest column that is true only where ``digests`` holds the value at most once.

    ``digests`` has one bigint column. The sketch is sized by their number up
    to a fixed bound; six megabytes at most reach the driver and the executors.
    """
    if log_width is None:
        log_width = min(MOST_COUNTERS_LOG, max(10, int(4 * digests.count()).bit_length()))
    counted = digests.mapInArrow(_count(log_width), "piece long, once binary, more binary")
    pieces = counted.repartition("piece").mapInArrow(_merge, "piece long, more binary").collect()
    more = np.zeros((SKETCH_ROWS * 2**log_width // min(PIECE, 2**log_width), min(PIECE, 2**log_width) // 8), np.uint8)
    for piece, bits in pieces:
        more[piece] = np.frombuffer(bits, np.uint8)
    shared = spark.sparkContext.broadcast(more.reshape(SKETCH_ROWS, -1))

    @F.pandas_udf("boolean")
    def single(values: pd.Series) -> pd.Series:
        slots = _slots(values.to_numpy(np.int64).view(np.uint64), log_width)
        bits = [(row[slot >> np.uint64(3)] >> (7 - (slot & np.uint64(7)).astype(np.uint8))) & 1
                for row, slot in zip(shared.value, slots)]
        return pd.Series(~np.logical_and.reduce(bits))

    return single


def _digest(kind: str) -> Column:
    """One 63-bit half of a beginning's digest from the running sum of its turns' hashes."""
    return (F.coalesce(F.col(kind), F.lit(0)) % F.lit(2**63 - 1)).cast("long")


def beginnings(spark: SparkSession, turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, depth, a, b, up_a, up_b, n_bytes) for each conversation's first 1, 2, ... turns.

    ``a`` and ``b`` are the digest of the beginning, ``up_a`` and ``up_b`` that
    of the one shorter by a turn. Texts are read once and not shuffled. Turns
    go by ``turn``, null first, then by role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = save_table(spark, turns.select(
        F.col(id_col).cast("long").alias("id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.substring(text, 1, 32).alias("start"), F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit(1), text, role).alias("y"), F.octet_length(text).cast("long").alias("n_bytes")), "turns")
    chunk = F.coalesce(F.floor(F.col("turn") / CHUNK_TURNS), F.lit(-(2**62)))
    numbered = save_table(spark, keyed_scan(rows, ["id"], ["turn", "role", "start", "x", "y"], chunk,
                                            running=[Running("depth", "count", F.lit(1))])
                          .select("id", "depth", "n_bytes", F.xxhash64("depth", "x", "y").cast("decimal(20,0)").alias("x"),
                                  F.xxhash64("y", "depth", "x").cast("decimal(20,0)").alias("y")), "numbered")
    sums = [Running(name, "sum", F.col(part), exclusive) for name, part, exclusive in
            (("sum_a", "x", False), ("sum_b", "y", False), ("sum_up_a", "x", True), ("sum_up_b", "y", True))]
    summed = keyed_scan(numbered, ["id"], ["depth"], F.floor(F.col("depth") / CHUNK_TURNS), running=sums)
    return summed.select("id", "depth", _digest("sum_a").alias("a"), _digest("sum_b").alias("b"),
                         _digest("sum_up_a").alias("up_a"), _digest("sum_up_b").alias("up_b"), "n_bytes")


def _hash_lists(batches):
    """SHA-256 of each node's member lists, which come one id range after the other."""
    key, state = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if (a, b) == key:
                state.update(b",")
            else:
                if key is not None:
                    done.append((*key, state.hexdigest()))
                key, state = (a, b), hashlib.sha256()
            state.update(ids.encode())
        yield _hashes(done)
    if key is not None:
        yield _hashes([(*key, state.hexdigest())])


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.string())], ["a", "b", "ends_sha256"])


def _members_ending(rows: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): the hash of the sorted ids in ``rows`` (id, a, b) for each digest.

    Ids are put together by ranges of fixed width, so no row holds more than
    one range; a node with many members is then hashed range by range.
    """
    span = F.floor(F.col("id") / ID_RANGE).alias("span")
    lists = rows.groupBy("a", "b", span).agg(F.array_sort(F.collect_set("id")).alias("ids")).select(
        "a", "b", "span", F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("ids"))
    return (lists.repartition("a", "b").sortWithinPartitions("a", "b", "span").select("a", "b", "ids")
            .mapInArrow(_hash_lists, "a long, b long, ends_sha256 string"))


def prefix_trie(spark: SparkSession, turns: DataFrame, id_col: str = "conv_id", ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conversation id, turn, role, text).

    * ``conv_id``, ``n_convs``: smallest id and number of the conversations that start with the node's turns
    * ``depth``: its number of turns; the root has none and every conversation starts with it
    * ``parent_conv_id``: its parent's ``conv_id``, null for the root
    * ``n_children``; ``n_leaves``: nodes without children below it, itself included
    * ``saved_tokens``: bytes of text that need no second reading if each node's last turn is read once
    * ``ends_sha256``: hash of the comma-joined ids of conversations that end here

    ``ids`` may name all conversations in its first column, so that those
    without turns count at the root. Null roles and texts equal empty ones.
    Rows with a null id are left out; repeated rows are turns like any other.
    No conversations give no rows. Extra columns are ignored.
    """
    prepare_workers(spark)
    turns = turns.where(F.col(id_col).isNotNull())
    named = turns.select(id_col) if ids is None else ids.select(ids.columns[0])
    rows = save_table(spark, beginnings(spark, turns, id_col), "beginnings")
    single = proven_single(spark, rows.select("a"))
    stops = rows.select("id", "depth", single("a").alias("single")).groupBy("id").agg(
        F.max("depth").alias("n"), F.min(F.when(F.col("single"), F.col("depth"))).alias("stop"))
    lengths = save_table(spark, named.toDF("id").where("id IS NOT NULL").distinct().join(stops, "id", "left")
                         .select("id", F.coalesce("n", F.lit(0)).alias("n"), "stop"), "lengths")

    placed = rows.join(lengths, "id")
    ends_here = F.sha2(F.col("id").cast("string").cast("binary"), 256)
    own = placed.where("depth > stop").select(
        F.col("id").alias("conv_id"), "depth", F.col("id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        (F.col("depth") < F.col("n")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("depth") == F.col("n"), ends_here).otherwise(NO_MEMBERS).alias("ends_sha256"))

    root = lengths.select("id", F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(c) for c in ("a", "b")],
                          *[F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")], F.lit(0).cast("long").alias("n_bytes"), "n", "stop")
    shared = save_table(spark, placed.where("stop IS NULL OR depth <= stop").select(root.columns).unionByName(root), "shared")
    nodes = save_table(spark, shared.groupBy("a", "b").agg(
        F.min("id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"), F.max("n_bytes").alias("n_bytes"),
        F.max((F.col("depth") == F.col("stop")) & (F.col("depth") < F.col("n"))).alias("goes_on")), "nodes")
    return _with_subtrees(spark, shared, nodes).unionByName(own)


def _with_subtrees(spark: SparkSession, shared: DataFrame, nodes: DataFrame) -> DataFrame:
    """``nodes`` with what their subtrees hold.

    Each node belongs to its smallest member. A conversation's own nodes are
    the last ones on its way down, so what a node's members own adds up to its
    subtree, save what its smallest member owns further up.
    """
    key = ["a", "b"]
    below = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("below"))
    goes_on = F.coalesce("goes_on", F.lit(False)).cast("long")
    counted = save_table(spark, nodes.join(below, key, "left").withColumn("n_children", F.coalesce("below", F.lit(0)) + goes_on)
                         .withColumn("saves", (F.col("n_convs") - 1) * F.col("n_bytes"))
                         .withColumn("leaf", ((F.col("n_children") == 0) | (goes_on == 1)).cast("long")), "counted")
    owned = counted.groupBy(F.col("conv_id").alias("id")).agg(F.sum("leaf").alias("leaf"), F.sum("saves").alias("saves"))
    within = shared.select("id", *key).join(owned, "id").groupBy(*key).agg(
        F.sum("leaf").alias("all_leaves"), F.sum("saves").alias("all_saved"))
    above = keyed_scan(counted, ["conv_id"], ["depth"], F.floor(F.col("depth") / CHUNK_TURNS), running=[
        Running("leaves_above", "sum", F.col("leaf"), exclusive=True), Running("saved_above", "sum", F.col("saves"), exclusive=True)])
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    ends = _members_ending(shared.where("depth = n").select("id", *key))
    full = above.join(within, key).join(ends, key, "left").join(parents, ["up_a", "up_b"], "left")
    return full.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("all_leaves") - F.coalesce("leaves_above", F.lit(0))).alias("n_leaves"),
        (F.col("all_saved") - F.coalesce("saved_above", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"))
