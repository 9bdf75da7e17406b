"""Spelling variants: words one edit apart, grouped under the most frequent spelling.

A word is a vector of letter counts. Replacing a letter lowers one count and
raises another; inserting one raises a single count. So words one edit apart
lie within an L1 distance of two, and k-d trees over the counts find them:
each search goes only into boxes that such a step can reach. There is a tree
for every word length, searched by the words of that length and of the one
below. What it finds is confirmed letter by letter.

The upper part of each tree deals words to tasks; its splits come from a
bounded sample, which affects only how even the tasks are.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm.tables import prepare_workers, save_table

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Words from which the trees' splits are chosen, held by the driver.
SAMPLE = 100_000
#: Words of one length that are searched in one task, about.
CELL = 20_000
#: Words of a cell, or searches in it, that one task takes at most; more are dealt in blocks.
BLOCK = 100_000
#: Distinct words whose counts a task adds up before it hands them on.
HELD_WORDS = 300_000
DIMENSIONS = 32
#: Distances worked out at once.
AT_ONCE = 2**22

#: The count that each letter belongs to: one for each of a-z, six for the others together.
_COUNT_OF = np.array([c - 97 if 97 <= c <= 122 else 26 + c % 6 for c in range(256)])


def count_words(spark: SparkSession, docs: DataFrame, text_col: str = "text", min_length: int = 6,
                min_count: int = 5) -> DataFrame:
    """(word, n): runs of Latin letters in all texts, A-Z in lower case, that are long and frequent enough."""
    prepare_workers(spark)

    def counts(batches):
        held = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                if text.is_valid:
                    held.update(WORD.findall(text.as_py().lower().decode()))
                    if len(held) > HELD_WORDS:
                        yield table(held)
                        held.clear()
        yield table(held)

    def table(held: Counter) -> pa.RecordBatch:
        long = [(w, n) for w, n in held.items() if len(w) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])

    return (docs.select(text_col).mapInArrow(counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def letters(words: list[bytes]) -> np.ndarray:
    """Words of one length as a matrix of letters."""
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def letter_counts(matrix: np.ndarray) -> np.ndarray:
    at = np.arange(len(matrix))[:, None] * DIMENSIONS + _COUNT_OF[matrix]
    return np.bincount(at.ravel(), minlength=len(matrix) * DIMENSIONS).reshape(-1, DIMENSIONS).astype(np.float32)


def best_split(vectors: np.ndarray) -> tuple[int, int] | None:
    """The count and the bound that part ``vectors`` most evenly; None if all are equal."""
    middle = np.median(vectors, axis=0).astype(int)
    found = max((min(low := int((vectors[:, d] <= s).sum()), len(vectors) - low), d, s)
                for d in range(DIMENSIONS) for s in (middle[d] - 1, middle[d]))
    return (found[1], int(found[2])) if found[0] else None


def sides(split: tuple[int, int], vectors: np.ndarray, more: np.ndarray, less: np.ndarray):
    """For the lower and the upper side of a split: which searches go there, as what vectors, with which steps left.

    ``more`` and ``less`` tell whether a search may still raise or lower a
    count by one. Crossing to the other side takes that step.
    """
    d, s = split
    value = vectors[:, d]
    for stay, cross, step, left in ((value <= s, (value == s + 1) & less, -1, less), (value > s, (value == s) & more, 1, more)):
        at = np.flatnonzero(stay | cross)
        moved = vectors[at]
        moved[:, d] += np.where(cross[at], step, 0)
        rest = left[at] & ~cross[at]
        yield at, moved, (rest if step > 0 else more[at]), (rest if step < 0 else less[at])


def grow(vectors: np.ndarray, cell: float, first: int = 0):
    """A tree (split, lower, upper) whose leaves are numbered cells of at most ``cell`` vectors, and the next number."""
    split = best_split(vectors) if len(vectors) > cell else None
    if split is None:
        return first, first + 1
    low = vectors[:, split[0]] <= split[1]
    lower, first = grow(vectors[low], cell, first)
    upper, first = grow(vectors[~low], cell, first)
    return (split, lower, upper), first


def cells(tree, at: np.ndarray, vectors: np.ndarray, more: np.ndarray, less: np.ndarray):
    """(rows of ``at``, cell) for every cell that the searches reach."""
    if not len(at):
        return
    if isinstance(tree, int):
        yield at, tree
        return
    for branch, (kept, *state) in zip(tree[1:], sides(tree[0], vectors, more, less)):
        yield from cells(branch, at[kept], *state)


def _router(trees: dict):
    """Send each word to its own cell, and as a search to all cells where a word one edit away may be."""
    def route(batches):
        for batch in batches:
            words, counts = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_numpy()
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            for size in np.unique(sizes):
                of_size = np.flatnonzero(sizes == size)
                vectors = letter_counts(letters([w.encode("latin-1") for w in words[of_size]]))
                yes, no = np.ones(len(of_size), bool), np.zeros(len(of_size), bool)
                for length, stored, more, less in ((size, True, no, no), (size, False, yes, yes), (size + 1, False, yes, no)):
                    for at, cell in cells(trees.get(int(length), 0), of_size, vectors, more, less):
                        yield pa.RecordBatch.from_arrays([
                            pa.array(np.full(len(at), length)), pa.array(np.full(len(at), cell, np.int64)), pa.array(np.full(len(at), stored)),
                            pa.array(words[at], pa.string()), pa.array(counts[at], pa.int64())], ["length", "cell", "stored", "word", "n"])
    return route


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``b`` differ from those of ``a`` by one replaced letter or, if longer, by one inserted letter."""
    size = a.shape[1]
    differs = a != b[:, :size]
    if b.shape[1] == size:
        return differs.sum(axis=1) == 1
    first = np.where(differs.any(axis=1), differs.argmax(axis=1), size)
    shifted = (a != b[:, 1:])[:, ::-1]
    last = np.where(shifted.any(axis=1), size - 1 - shifted.argmax(axis=1), -1)
    return last < first


def search(stored: np.ndarray, searching: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``searching``, row of ``stored``) of words one edit apart, given as letters."""
    step = stored.shape[1] - searching.shape[1]
    homes, origin, found = letter_counts(stored), letter_counts(searching), []
    squares, origin_squares = (homes**2).sum(axis=1), (origin**2).sum(axis=1)

    def visit(at, inside, vectors, more, less):
        if not len(at) or not len(inside):
            return
        split = best_split(homes[inside]) if len(inside) > 512 and len(at) > 64 else None
        if split is not None:
            low = homes[inside, split[0]] <= split[1]
            for part, (kept, *state) in zip((inside[low], inside[~low]), sides(split, vectors, more, less)):
                visit(at[kept], part, *state)
            return
        width = min(len(inside), AT_ONCE)
        for i in range(0, len(inside), width):
            block = inside[i:i + width]
            for j in range(0, len(at), max(1, AT_ONCE // width)):
                rows = at[j:j + max(1, AT_ONCE // width)]
                # No count differs by more than one, so the squared distance is the L1 distance.
                apart = squares[block] + origin_squares[rows, None] - 2 * (origin[rows] @ homes[block].T)
                q, h = np.nonzero(apart <= 2 - step)
                for k in range(0, len(q), max(1, AT_ONCE * 4 // stored.shape[1])):
                    part = slice(k, k + max(1, AT_ONCE * 4 // stored.shape[1]))
                    a, b = rows[q[part]], block[h[part]]
                    near = one_edit(searching[a], stored[b])
                    found.append((a[near], b[near]))

    free = np.ones(len(searching), bool)
    visit(np.arange(len(searching)), np.arange(len(stored)), origin, free, free if step == 0 else ~free)
    if not found:
        return np.empty(0, int), np.empty(0, int)
    return tuple(np.concatenate(side) for side in zip(*found))


def _match(frame: pd.DataFrame) -> pd.DataFrame:
    """For each word of a block, how many of the others are one edit away, and the most frequent of them."""
    encoded = np.array([w.encode("latin-1") for w in frame["word"]], object)
    sizes, counts = frame["word"].str.len().to_numpy(), frame["n"].to_numpy()
    stored = frame["stored"].to_numpy()
    homes = np.flatnonzero(stored)
    pairs = []
    if len(homes):
        matrix = letters(encoded[homes])
        for step in (0, 1):
            asking = np.flatnonzero(~stored & (sizes == matrix.shape[1] - step))
            if len(asking):
                q, h = search(matrix, letters(encoded[asking]))
                pairs.append((asking[q], homes[h]))
                if step:
                    pairs.append((homes[h], asking[q]))
    if not pairs:
        return pd.DataFrame(columns=["word", "n_near", "near", "near_n"], dtype=object)
    word, near = (np.concatenate(side) for side in zip(*pairs))
    found = pd.DataFrame({"word": frame["word"].to_numpy()[word], "near": frame["word"].to_numpy()[near], "n": counts[near]})
    found = found.sort_values(["word", "n", "near"], ascending=[True, False, True])
    groups = found.groupby("word", sort=False)
    best = groups.first()
    return pd.DataFrame({"word": best.index.astype(object), "n_near": groups.size().to_numpy(), "near": best["near"].to_numpy(object),
                         "near_n": best["n"].to_numpy()})


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) for each of ``words`` (word, n) that has others one edit away."""
    share = min(1.0, SAMPLE / max(1, words.count()))
    sample = words.select("word") if share == 1 else words.select("word").sample(share, 7)
    by_length: dict[int, list[bytes]] = {}
    for (word,) in sample.toLocalIterator():
        by_length.setdefault(len(word), []).append(word.encode("latin-1"))
    trees = {size: grow(letter_counts(letters(group)), CELL * share)[0] for size, group in by_length.items()}

    place = ["length", "cell"]
    routed = save_table(spark, words.mapInArrow(_router(trees), "length long, cell long, stored boolean, word string, n long"), "cells")
    blocks = routed.groupBy(*place).agg(*[F.greatest(F.lit(1), F.ceil(F.count_if(F.col("stored") == side) / BLOCK)).alias(name)
                                          for side, name in ((F.lit(True), "stores"), (F.lit(False), "searches"))])
    own = F.xxhash64("word")
    to = F.when(F.col("stored"), F.transform(F.sequence(F.lit(0), F.col("searches") - 1), lambda s: F.struct(F.pmod(own, "stores").alias("x"), s.alias("y")))
                ).otherwise(F.transform(F.sequence(F.lit(0), F.col("stores") - 1), lambda s: F.struct(s.alias("x"), F.pmod(own, "searches").alias("y"))))
    dealt = routed.join(blocks, place).select(*place, "stored", "word", "n", F.inline(to))
    found = dealt.groupBy(*place, "x", "y").applyInPandas(_match, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n"))


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) ends. Each pass doubles the steps taken."""
    current = save_table(spark, forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = current.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = save_table(spark, current.join(ahead, "root", "left"), "roots")
        if moved.where("further IS NOT NULL").isEmpty():
            return current
        current = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(spark: SparkSession, words: DataFrame, times: int = 5) -> DataFrame:
    """Each of ``words`` (word, n) with its usual spelling: word, form, root, n, n_near, form_n.

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other; ``n_near`` counts them. ``form`` is the most frequent near
    word (the first in code point order among equals), if it occurs at least
    ``times`` as often, else null. ``root`` is where following the forms ends:
    the word itself if it has none. Words are distinct, of Latin letters; an
    empty table gives an empty result.
    """
    prepare_workers(spark)
    words = save_table(spark, words.select("word", "n"), "words")
    near = near_words(spark, words)
    is_form = F.col("near_n") >= F.col("n") * times
    known = save_table(spark, words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "forms")
    roots = _roots(spark, known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
