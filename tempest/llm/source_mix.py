"""Mix sources to target weights: capped water-filling, then seeded repetition.

Each source's share of the mix follows its weight, but no source is repeated
more than ``max_epochs`` times: what it can't use is shared out again among
the others by weight. A source's documents are then taken whole as often as
they fit, and once more in a seeded order until the target is met to the word.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempest.llm.tables import few, free_name, save_table

#: A run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def water_fill(sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float) -> list[float]:
    """Targets in proportion to ``weights``, none above ``max_epochs`` times its size.

    They add up to ``total``, or to less if all sources together can't give it.
    """
    targets = [0.0] * len(sizes)
    open_ = [i for i, w in enumerate(weights) if w > 0]
    while open_:
        level = total / sum(weights[i] for i in open_)
        full = [i for i in open_ if level * weights[i] >= max_epochs * sizes[i]]
        for i in full or open_:
            targets[i] = float(max_epochs * sizes[i]) if full else level * weights[i]
        if not full:
            break
        total = max(0.0, total - sum(targets[i] for i in full))
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def mix_sources(spark: SparkSession, docs: DataFrame, weigh: Callable[[list[str | None]], Sequence[float]],
                share: float = 1.5, max_epochs: int = 2, seed: int = 7, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """One row per document: id, source, size, source_size, target, taken.

    ``weigh`` gets the sources in code point order, a null source last, and
    returns their weights; the mix holds ``share`` times the words of all
    documents. ``taken`` is how many of the document's words the mix takes,
    repeats counted: its size times the source's whole repetitions, and once
    more if the seeded order reaches it; the last document reached may be
    taken in part. The driver sees one row per source. A null text has no
    words and nothing is taken of it; an empty table gives an empty result.
    ``row_col`` names a column that tells rows apart where ids don't; it is
    returned too. Rows with a null id are drawn by their text.
    """
    rows = [row_col] if row_col else []
    sized = save_table(spark, docs.select(
        *rows,
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.col(id_col)), F.lit(seed)).alias("draw")).withColumn("cell", F.shiftrightunsigned("draw", 52)), "sized")

    totals = sorted(((r["source"], r["size"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                    key=lambda r: (r[0] is None, r[0] or ""))
    targets = water_fill([n for _, n in totals], weigh([s for s, _ in totals]), share * sum(n for _, n in totals), max_epochs)
    # From Arrow, Spark makes a table without starting further Python workers.
    goals = spark.createDataFrame(pa.table({"source": pa.array([s for s, _ in totals], pa.string()),
                                            "source_size": pa.array([n for _, n in totals], pa.int64()), "target": pa.array(targets, pa.float64())}))

    # Words before a document in its source's seeded order: those of earlier cells, then those in its own.
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (sized.groupBy("source", "cell").agg(F.sum("size").alias("words"))
             .select("source", "cell", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier")))
    same = lambda a, b, *names: [a[n].eqNullSafe(b[n]) for n in names]
    inside = (Window.partitionBy("source", "cell").orderBy("draw", "id", "size", *rows)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ordered = sized.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
    placed = (ordered.join(cells, same(ordered, cells, "source", "cell")).drop(cells["source"], cells["cell"]))
    placed = placed.join(goals, same(placed, goals, "source")).drop(goals["source"])
    goal = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0)
    rest = goal - whole * F.col("source_size") - F.col("earlier") - F.col("inside")
    return placed.select(*rows, "id", "source", "size", "source_size", "target",
                         (whole * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("long").alias("taken"))


def repeat_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mix itself: each document as often as its taken words amount to, rounded to whole copies.

    A document without words has nothing to weigh and is kept once. Ids must be unique.
    """
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    key, count, copy = (free_name(docs, name) for name in ("_id", "_copies", "_copy"))
    times = mixed.select(F.col("id").alias(key), copies.alias(count)).where(F.col(count) > 0)
    return (docs.join(few(times), F.col(id_col).eqNullSafe(F.col(key)))
            .withColumn(copy, F.explode(F.array_repeat(F.lit(0), F.col(count)))).select(*docs.columns))
