"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

A document is the set of its distinct runs of five words. Minima of that set
under 125 hash functions give 25 band keys, which bring similar documents
together, and the low four bits of each minimum give a 64-byte signature,
which estimates the similarity of two documents by counting bits. Only pairs
whose estimate comes near the threshold are compared on their full sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm.components import connected_components
from tempest.llm.tables import WordHashes, few, prepare_workers, save_table

SHINGLE_WORDS = 5
BANDS = 25
ROWS_PER_BAND = 5
LOW_BITS = 4
#: Estimates this far below the threshold still go to the full comparison: four standard errors of the estimate.
MARGIN = 0.13
#: Shingles compared in one task at most, about 8 bytes each; larger groups are compared block against block.
BLOCK_SHINGLES = 6_000_000

HASHES = BANDS * ROWS_PER_BAND
_random = np.random.default_rng(20240506)
_FACTORS = _random.integers(0, 2**31, HASHES, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, HASHES, dtype=np.uint32)[:, None]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: bytes | None, words: WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words in a UTF-8 text.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case. A text of fewer words is one shingle, its whole sequence; a text
    without words, or none, has no shingles.
    """
    tokens = text.lower().split() if text else []
    if not tokens:
        return np.empty(0, np.uint64)
    h = words.of(tokens)
    width = min(size, len(h))
    run = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        run = run * _STEP + h[k:k + len(run)]
    return np.unique(_mix(run))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty shingle set under each hash function."""
    low = np.full(HASHES, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 2048):
        np.minimum(low, (short[start:start + 2048] * _FACTORS + _OFFSETS).min(axis=1), out=low)
    return low


def pack_signature(low: np.ndarray) -> bytes:
    """The low bits of each minimum, packed into 64-bit words."""
    padded = np.zeros(-(-HASHES * LOW_BITS // 64) * 64 // LOW_BITS, np.uint8)
    padded[:HASHES] = low & np.uint32(2**LOW_BITS - 1)
    return (padded[0::2] | (padded[1::2] << LOW_BITS)).tobytes()


def estimate_similarity(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of one signature to the rows of ``others``.

    Slots that differ are counted by bits; the share of equal slots is then
    corrected for the one in 2^b that agree by chance.
    """
    x = others ^ signature
    x |= x >> np.uint64(2)
    x |= x >> np.uint64(1)
    differing = np.bitwise_count(x & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64)
    chance = 2.0**-LOW_BITS
    return (1 - differing / HASHES - chance) / (1 - chance)


def _sketch(batches):
    words = WordHashes()
    for batch in batches:
        rows = {"n_shingles": [], "set_a": [], "set_b": [], "signature": [], "bands": []}
        for text in batch.column(1).cast(pa.binary()):
            s = shingle_set(text.as_py(), words)
            rows["n_shingles"].append(len(s))
            rows["set_a"].append(int(s.sum(dtype=np.uint64).view(np.int64)))
            rows["set_b"].append(int(_mix(s ^ _STEP).sum(dtype=np.uint64).view(np.int64)))
            if len(s):
                low = minima(s)
                rows["signature"].append(pack_signature(low))
                keys = np.arange(BANDS, dtype=np.uint64)
                for part in low.reshape(BANDS, ROWS_PER_BAND).T.astype(np.uint64):
                    keys = _mix(keys * _STEP + part)
                rows["bands"].append(keys.view(np.int64))
            else:
                rows["signature"].append(None)
                rows["bands"].append(None)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(rows["n_shingles"], pa.int64()), pa.array(rows["set_a"], pa.int64()),
            pa.array(rows["set_b"], pa.int64()), pa.array(rows["signature"], pa.binary()),
            pa.array(rows["bands"], pa.list_(pa.int64()))],
            ["id", "n_shingles", "set_a", "set_b", "signature", "bands"])


def _shingles(batches):
    words = WordHashes()
    for batch in batches:
        sets = [shingle_set(t.as_py(), words).tobytes() for t in batch.column(1).cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])


class _Groups:
    """Disjoint sets over 0..n-1; ``label`` is kept flat, so whole rows can be compared at once."""

    def __init__(self, n: int):
        self.label = np.arange(n)
        self.members = {i: [i] for i in range(n)}

    def join(self, a: int, b: int) -> None:
        a, b = self.label[a], self.label[b]
        if len(self.members[a]) < len(self.members[b]):
            a, b = b, a
        moved = self.members.pop(b)
        self.label[moved] = a
        self.members[a] += moved


def link_rows(ids: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray],
              percent: int) -> list[tuple[int, int]]:
    """Links that connect all rows which similar pairs connect, each confirmed on the full sets.

    Pairs with clearly high estimates come first; a pair whose rows are
    connected by then adds nothing and is passed over.
    """
    groups, links = _Groups(len(ids)), []
    sizes = np.array([len(s) for s in sets])
    for floor in (percent / 100 + MARGIN / 4, percent / 100 - MARGIN):
        for i in range(len(ids) - 1):
            rest = slice(i + 1, None)
            near = ((groups.label[rest] != groups.label[i])
                    & (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])))
            at = np.flatnonzero(near) + i + 1
            if not len(at):
                continue
            estimates = estimate_similarity(signatures[i], signatures[at])
            for j in at[estimates >= floor][np.argsort(-estimates[estimates >= floor], kind="stable")]:
                if groups.label[i] != groups.label[j]:
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                        groups.join(i, j)
                        links.append((int(ids[i]), int(ids[j])))
    return links


def _linker(percent: int):
    def link(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id")
        signatures = np.frombuffer(b"".join(frame["signature"]), np.uint64).reshape(len(frame), -1)
        sets = [np.frombuffer(s, np.uint64) for s in frame["shingles"]]
        return pd.DataFrame(link_rows(frame["id"].to_numpy(), signatures, sets, percent),
                            columns=["u", "v"], dtype="int64")
    return link


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 85) -> DataFrame:
    """One row per document: id, n_shingles, component_id.

    Two documents are linked if 100 * |intersection| >= percent * |union| of
    their shingle sets; ``component_id`` is the smallest id reachable over
    links. Documents with equal sets are handled as one from the start, so
    copies cost nothing further. A document without words, or with a null
    text, has 0 shingles and is linked with nothing. Ids are integers; rows
    that repeat an id count as one document each and get that id's component.
    Rows with a null id come back with a null component. An empty table gives
    an empty result.
    """
    prepare_workers(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = save_table(spark, texts.mapInArrow(
        _sketch, "id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"), "sketches")

    # Documents with equal sets form a class, named by its smallest id.
    key = ["n_shingles", "set_a", "set_b"]
    classes = save_table(spark, sketches.where("n_shingles > 0 AND id IS NOT NULL")
                         .groupBy(*key).agg(F.min("id").alias("class_id")), "classes")
    heads = sketches.join(classes.select(F.col("class_id").alias("id"), *key), ["id", *key], "left_semi")

    # Classes that share a band key may be similar; the smallest of each key stands for it.
    keyed = heads.select("id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    families = connected_components(spark, keyed.join(shared.select("band", "low"), "band")
                                    .select(F.col("id").alias("u"), F.col("low").alias("v")))
    families = save_table(spark, families, "families")

    # Inside a family every pair is weighed by signature. A family too large for one task is cut into blocks.
    compared = texts.join(few(families.select(F.col("node").alias("id"))), "id").mapInArrow(
        _shingles, "id long, shingles binary")
    members = (heads.select("id", "n_shingles", "signature")
               .join(families.select(F.col("node").alias("id"), "component"), "id"))
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / (BLOCK_SHINGLES / 2)).alias("blocks"))
    placed = (members.join(blocks, "component")
              .withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))
              .withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "signature", "component", F.least("own", "other").alias("first"),
                      F.greatest("own", "other").alias("second")))
    links = (placed.join(compared, "id").groupBy("component", "first", "second")
             .applyInPandas(_linker(percent), "u long, v long"))
    joined = connected_components(spark, links)

    named = (classes.join(joined.withColumnRenamed("node", "class_id"), "class_id", "left")
             .select(*key, F.coalesce("component", "class_id").alias("component_id")))
    return (sketches.select("id", *key).join(named, key, "left")
            .select("id", "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))
