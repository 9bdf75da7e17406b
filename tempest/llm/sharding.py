"""Shards of nearly equal bytes, by ranges between sampled splitters.

Documents are ordered by a hash of their text, so equal texts stay together. A
sample drawn in proportion to size gives the splitters, every range is then
measured, and ranges that turn out overfull are sampled and divided again. The
measured ranges are dealt to the shards, largest first.
"""

from __future__ import annotations

import heapq
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempest.llm.ranges import range_index
from tempest.llm.tables import save_table

#: Ranges per shard: a shard's size is off by about a part in so many at most, unless one text is larger.
RANGES_PER_SHARD = 64
#: Keys drawn for each range wanted.
SAMPLES_PER_RANGE = 16
#: Rows numbered in one task at most, about.
ROWS_PER_CELL = 100_000


def draw_splitters(records: DataFrame, ranges: int) -> list[int]:
    """About ``ranges`` splitters of ``key``, evenly spaced by ``size``.

    Rows are drawn without replacement with chances in proportion to their
    size. A key that fills a range by itself gets a splitter on each side.
    """
    chance = (F.pmod(F.xxhash64("id", "key", F.lit("draw")), F.lit(2**52)) + 1) / (2.0**52 + 1)
    drawn = sorted(r[0] for r in records.orderBy(-F.log(chance) / F.col("size"), "key")
                   .limit(ranges * SAMPLES_PER_RANGE).select("key").collect())
    spaced = Counter(drawn[::max(1, len(drawn) // ranges)])
    return sorted(set(spaced) | {k + 1 for k, n in spaced.items() if n > 1 and k < 2**63 - 1})


def deal_ranges(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Give each range, largest first, to the shard that holds least so far."""
    heap = [(0, s) for s in range(shards)]
    shard_of = {}
    for r in sorted(sizes, key=lambda r: (-sizes[r], r)):
        held, s = heap[0]
        shard_of[r] = s
        heapq.heapreplace(heap, (held + sizes[r], s))
    return shard_of


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int = 8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus 1. Shards get nearly equal sums of
    sizes; documents with equal texts share a shard, which is fuller than the
    others only if one text's copies outweigh a whole shard. ``slot`` numbers a
    shard's documents from 0 without gaps. A null text counts as empty; null
    and repeated ids are kept as rows of their own; an empty table gives none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = save_table(spark, docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")), "records")

    wanted = shards * RANGES_PER_SHARD
    cuts = draw_splitters(records, wanted)
    while True:
        ranged = save_table(spark, records.withColumn("range", range_index(cuts, F.col("key"))), "ranged")
        found = ranged.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("rows"),
                                            F.min("key").alias("low"), F.max("key").alias("high")).collect()
        fair = sum(r["size"] for r in found) / wanted
        overfull = {r["range"]: r for r in found if r["size"] > 2 * fair and r["low"] < r["high"]}
        if not overfull:
            break
        inside = ranged.where(F.col("range").isin(list(overfull)))
        more = draw_splitters(inside, int(sum(r["size"] for r in overfull.values()) / fair) + 1)
        more += [r["high"] for r in overfull.values()]
        cuts = sorted({*cuts, *more})

    shard_of = deal_ranges({r["range"]: r["size"] for r in found}, shards)
    cells_of = {r["range"]: -(-r["rows"] // ROWS_PER_CELL) for r in found}
    at = range(max(shard_of, default=0) + 1)
    position = F.col("range") + 1
    placed = (ranged.withColumn("shard", F.element_at(F.lit([shard_of.get(r, 0) for r in at]), position))
              .withColumn("cell", F.pmod(F.xxhash64("id"), F.element_at(F.lit([cells_of.get(r, 1) for r in at]), position))))

    # A document's slot is the number of rows in the cells before its own, and its place in that cell.
    before = Window.partitionBy("shard").orderBy("range", "cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (placed.groupBy("shard", "range", "cell").agg(F.count("*").alias("rows"))
             .select("range", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("range", "cell").orderBy("key", "id")) - 1
    return (placed.withColumn("place", place).join(cells, ["range", "cell"])
            .select("id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot")))
