"""Accept or reject URLs: rules first, then two character models of what the rules decide.

The models predict each character of a URL from up to five before it, one
learnt from accepted URLs and one from rejected ones. A URL's score is the
difference of its log-likelihoods, divided by its length; held-out URLs give
the score from which it is accepted.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempest.llm.tables import few, prepare_workers, save_table


#: Characters of context at most.
ORDER = 5
#: Weight of the next shorter context's prediction, in observations.
SMOOTHING = 1.5
#: One labelled URL in this many is held out of the counts and sets the threshold.
HELD_OUT = 5
#: Steps in which log-likelihoods are added up.
UNIT = 2**30


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a null or a URL without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def _pairs(urls: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each character of all URLs: its URL's place, and the character after a context of 0 to ORDER others.

    The bytes of a context and its character are packed into one number. A URL
    starts after ORDER padding bytes and is closed by an end mark; neither
    byte occurs in UTF-8.
    """
    raw = [b"\xfe" * ORDER + u.as_py().encode("utf-8", "surrogatepass") + b"\xff" for u in urls]
    lengths = np.array([len(r) for r in raw], np.int64)
    chars = np.frombuffer(b"".join(raw), np.uint8).astype(np.int64)
    inside = np.flatnonzero(np.arange(len(chars)) - np.repeat(np.cumsum(lengths) - lengths, lengths) >= ORDER)
    pairs = [chars[inside]]
    for k in range(1, ORDER + 1):
        pairs.append(pairs[-1] | chars[inside - k] << 8 * k)
    return np.repeat(np.arange(len(raw)), lengths - ORDER), pairs


def _count(batches):
    for batch in batches:
        owner, pairs = _pairs(batch.column(0))
        accepted = batch.column(1).fill_null(-1).to_numpy(zero_copy_only=False)[owner]
        for k, found in enumerate(pairs):
            distinct, at = np.unique(found, return_inverse=True)
            counts = [np.bincount(at[accepted == label], minlength=len(distinct)) for label in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(distinct), k, np.int32)), *map(pa.array, [distinct, *counts])],
                                             ["length", "pair", "rejected", "accepted"])


def _longest_pairs(batches):
    for batch in batches:
        owner, pairs = _pairs(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(pairs[-1])], ["row", "pair"])


def pair_gains(spark: SparkSession, urls: DataFrame) -> DataFrame:
    """For each context of ORDER characters and the next one in ``urls``: how much likelier it is if accepted.

    ``urls`` has url and accepted, 1 or 0, or null for a URL that is only to be
    scored. Pairs are counted exactly, in a table that grows with the URLs. A
    pair's chance builds on that under the context without its first
    character, which at most 256 pairs share. Gains are whole numbers of
    1 / UNIT, so that their sums don't depend on the order of rows.
    """
    counted = save_table(spark, urls.select("url", "accepted").mapInArrow(_count, "length int, pair long, rejected long, accepted long")
                         .groupBy("length", "pair").agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted")), "url-pairs")
    context = Window.partitionBy(F.shiftright("pair", 8))
    chance = lambda label, shorter: (F.col(label) + SMOOTHING * shorter) / (F.sum(label).over(context) + SMOOTHING)
    chances = None
    for k in range(ORDER + 1):
        pairs = counted.where(F.col("length") == k)
        before = [F.lit(1 / 256)] * 2
        if chances is not None:
            pairs = pairs.withColumn("shorter", F.col("pair").bitwiseAND(F.lit(2 ** (8 * k) - 1))).join(chances, "shorter")
            before = [F.col("if_rejected"), F.col("if_accepted")]
        chances = pairs.select(F.col("pair").alias("shorter"), chance("rejected", before[0]).alias("if_rejected"),
                               chance("accepted", before[1]).alias("if_accepted"))
    gain = F.round((F.log("if_accepted") - F.log("if_rejected")) * UNIT).cast("long")
    return save_table(spark, chances.select(F.col("shorter").alias("pair"), gain.alias("gain")), "url-gains")


def even_threshold(scores: np.ndarray, accepted: np.ndarray, weights: np.ndarray) -> float:
    """The score at which a URL is as likely to be accepted as not, both classes weighing alike; 0 if one is missing.

    A logistic curve is fitted to all scores, so a few odd ones hardly move it.
    """
    totals = [weights[accepted == label].sum() for label in (0, 1)]
    if not all(totals):
        return 0.0
    totals = np.array(totals, float)
    share = weights / totals[accepted] / 2
    centre, spread = share @ scores, max(np.sqrt(share @ (scores - share @ scores) ** 2), 1e-9)
    rows = np.stack([(scores - centre) / spread, np.ones(len(scores))])
    # Aims a little inside 0 and 1 keep the curve from growing steep without end where the classes don't overlap.
    aims = np.where(accepted == 1, (totals[1] + 1) / (totals[1] + 2), 1 / (totals[0] + 2))
    curve = np.zeros(2)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(curve @ rows, -30, 30)))
        step = np.linalg.solve((rows * share * chance * (1 - chance)) @ rows.T + 1e-4 * np.eye(2), rows @ (share * (aims - chance)) - 1e-4 * curve)
        curve += step / max(1.0, np.abs(step).max())
    slope, offset = curve
    return float(centre - spread * offset / slope) if slope > 1e-6 else 0.0


def filter_urls(spark: SparkSession, pages: DataFrame, rules: list[Rule], id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """One row per page: id, host, path, rule, verdict, score.

    The longest rule that fits decides; where none fits, the verdict comes from
    the score, and ``rule`` is null. Every URL that a rule decides is counted
    by the models, but for one in five, which set the threshold. A null URL
    counts as empty, so no rule fits it and its score decides; with no URLs
    decided by rules all scores are 0 and mean ``allow``.
    """
    prepare_workers(spark)
    host, path = url_parts(F.col(url_col))
    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))
    longest = lambda give: F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), F.lit(give(r))) for r in ranked], F.lit(None).cast("string"))
    judged = (pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
              .withColumn("rule", longest(lambda r: r.host + r.path)).withColumn("ruled", longest(lambda r: r.verdict)))
    judged = save_table(spark, judged.withColumn("row", F.monotonically_increasing_id()), "judged-urls")

    accepted = (F.col("ruled") == "allow").cast("int")
    held_out = F.pmod(F.crc32(F.col("url").cast("binary")), F.lit(HELD_OUT)) == 0
    gains = pair_gains(spark, judged.select("url", F.when(~held_out, accepted).alias("accepted")))
    scores = (judged.select("row", "url").mapInArrow(_longest_pairs, "row long, pair long").join(few(gains), "pair")
              .groupBy("row").agg((F.sum("gain") / F.count("*") / UNIT).alias("score")))
    scored = save_table(spark, judged.join(scores, "row"), "scored-urls")

    bins = (scored.where(held_out & F.col("ruled").isNotNull()).groupBy(F.round("score", 3).alias("score"), accepted.alias("accepted"))
            .agg(F.count("*").alias("n")).toPandas())
    threshold = even_threshold(bins["score"].to_numpy(float), bins["accepted"].to_numpy(), bins["n"].to_numpy())
    return scored.select(
        "id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"), "score")
