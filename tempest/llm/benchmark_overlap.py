"""Find benchmark items in documents by shared character q-grams.

If an item of m characters appears with at most k edits, at least
m + 1 - (k + 1) * q of its q-grams appear unchanged, on diagonals no more than
k apart. Matching q-grams are counted in overlapping bands of diagonals. Regions
that reach that number, and lack no more than k separate pieces of the item, are
aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm.tables import prepare_workers


Q = 8
#: Edits allowed for each character of an item.
EDIT_RATE = 0.1
#: Lengths of the pieces of an item that are looked up before it is aligned.
PIECES = (5, 4, 3)
#: Characters of benchmark text that are searched for at once; a larger benchmark takes several passes.
BLOCK_CHARS = 8_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 23


def normalise(text: str) -> np.ndarray:
    """Code points in lower case with white space as blanks, one for each character of ``text``."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
    low = low.replace("\n", " ").replace("\t", " ").replace("\r", " ")
    return np.frombuffer(low.encode("utf-32-le", "surrogatepass"), np.uint32)


def qgrams(chars: np.ndarray, size: int = Q) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` characters."""
    if len(chars) < size:
        return np.empty(0, np.uint64)
    h, width = chars.astype(np.uint64), 1
    while width < size:
        shift = min(width, size - width)
        h = (h[:-shift] * _STEP) ^ (h[shift:] + (h[:-shift] >> np.uint64(29)))
        width += shift
    return h * _STEP


def edit_budget(length: int) -> int:
    """Edits allowed in an item: EDIT_RATE of its characters, but so few that some q-gram must stay whole."""
    return max(0, min(int(length * EDIT_RATE), length // Q - 1))


def lacks_too_much(item: np.ndarray, region: np.ndarray, budget: int) -> bool:
    """Whether ``region`` lacks more than ``budget`` separate pieces of ``item``, each of which costs an edit.

    Tells most items that only share a phrase with the region from those it
    holds, at a small part of what aligning them takes.
    """
    for size in PIECES:
        absent = ~np.isin(qgrams(item, size), qgrams(region, size))
        if any(np.count_nonzero(absent[start::size]) > budget for start in range(size)):
            return True
    return False


def align(item: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn ``item`` into a part of ``region``, and that part's bounds; None above the budget.

    Only as many diagonals are looked at as the region is longer than the
    item, and ``budget`` more on either side.
    """
    low, high = -budget, max(len(region) - len(item), 0) + budget
    offset = np.arange(low, high + 1, dtype=np.int64)
    padded = np.full(len(item) + len(offset) + len(region), 2**32 - 1, np.uint32)
    padded[budget:budget + len(region)] = region
    # Edits and the start of the match share a number, so the smallest has fewest edits.
    edit = np.int64(2**32)
    free = (offset >= 0) & (offset <= len(region))
    best = np.where(free, offset, edit * (len(item) + 1))
    sideways = offset * edit
    for i, c in enumerate(item):
        step = best + (padded[i:i + len(offset)] != c) * edit
        np.minimum(step[:-1], best[1:] + edit, out=step[:-1])
        best = np.minimum.accumulate(step - sideways) + sideways
        if i % 16 == 15 and best.min() >= (budget + 1) * edit:
            return None
    ends = offset + len(item)
    best = np.where(ends <= len(region), best, edit * (len(item) + 1))
    at = int(np.argmin(best))
    edits, start = divmod(int(best[at]), int(edit))
    return (edits, start, int(ends[at])) if edits <= budget else None


def _in_word(chars: np.ndarray, at: int) -> bool:
    return 0 < at < len(chars) and chr(chars[at - 1]).isalnum() and chr(chars[at]).isalnum()


@dataclass
class Overlap:
    item: int
    start: int
    end: int
    edits: int


class BenchmarkIndex:
    """Where each q-gram of the items occurs."""

    def __init__(self, texts: list[str]):
        self.items = [normalise(t) for t in texts]
        self.budgets = np.array([edit_budget(len(i)) for i in self.items], np.int64)
        lengths = np.array([len(i) for i in self.items], np.int64)
        self.needed = np.maximum(1, lengths + 1 - (self.budgets + 1) * Q)
        grams = [qgrams(i) for i in self.items]
        flat = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(flat, kind="stable")
        self.position = np.concatenate([np.empty(0, np.int64), *[np.arange(len(g)) for g in grams]]).astype(np.int64)[order]
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        self.place = order.astype(np.int64)
        self.item = self.owner[order]
        self.grams = flat[order]
        self.present = np.zeros(2**_FILTER_BITS, bool)
        self.present[self._slot(self.grams)] = True
        self.fewest = int(self.needed[lengths >= Q].min(initial=2**31))
        self.short = {size: np.flatnonzero(lengths == size) for size in range(1, Q) if (lengths == size).any()}
        self.short_grams = {size: np.concatenate([qgrams(self.items[i], size) for i in of]) for size, of in self.short.items()}

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def _short_places(self, chars: np.ndarray) -> Iterator[Overlap]:
        for size, items in self.short.items():
            grams = qgrams(chars, size)
            for at in np.flatnonzero(np.isin(grams, self.short_grams[size])).tolist():
                if not _in_word(chars, at) and not _in_word(chars, at + size):
                    for i in items[self.short_grams[size] == grams[at]].tolist():
                        yield Overlap(i, at, at + size, 0)

    def search(self, text: str) -> Iterator[Overlap]:
        """Each place where an item appears within its edit budget; one of fewer than Q characters as whole words, unchanged."""
        chars = normalise(text)
        yield from self._short_places(chars)
        grams = qgrams(chars)
        hits = np.flatnonzero(self.present[self._slot(grams)])
        if len(hits) < self.fewest:
            return
        first, last = (np.searchsorted(self.grams, grams[hits], side) for side in ("left", "right"))
        times = last - first
        at = np.repeat(hits, times)
        entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(len(at))
        item, place = self.item[entry], self.place[entry]
        # Bands are two steps wide and start at every step, so k + 1 neighbouring diagonals share one.
        band = np.floor_divide(at - self.position[entry], self.budgets[item] + 1) + 2**31
        # A q-gram of the item counts once in a band, however often the document repeats it.
        seen = np.unique(np.concatenate([(place << 33) + band, (place << 33) + band - 1]))
        regions, counts = np.unique((self.owner[seen >> 33] << 33) + (seen & (2**33 - 1)), return_counts=True)
        where, number = (regions & (2**33 - 1)) - 2**31, regions >> 33
        found: dict[int, list[Overlap]] = {}
        for i, b in zip(number[enough := counts >= self.needed[number]].tolist(), where[enough].tolist()):
            pattern, budget = self.items[i], int(self.budgets[i])
            low = max(0, b * (budget + 1) - budget)
            high = min(len(chars), (b + 2) * (budget + 1) + len(pattern) + budget)
            if any(o.edits == 0 and low <= o.start and o.end <= high for o in found.get(i, [])):
                continue
            if lacks_too_much(pattern, chars[low:high], budget):
                continue
            best = align(pattern, chars[low:high], budget)
            if best:
                found.setdefault(i, []).append(Overlap(i, low + best[1], low + best[2], best[0]))
        for places in found.values():
            kept: list[Overlap] = []
            for o in sorted(places, key=lambda o: (o.edits, o.start)):
                if all(o.end <= k.start or o.start >= k.end for k in kept):
                    kept.append(o)
            yield from kept


def find_benchmark_overlaps(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each place where a document holds a benchmark item: id, item_id, start, end, edits.

    ``start`` and ``end`` bound the place in the document's characters. Case
    and the kind of white space don't count. Documents without an item give no
    row. Items of fewer than eight characters are found as whole words, without
    edits. Null or empty texts match nothing; a repeated document or item is
    found each time. The benchmark is
    sent to the executors in blocks of bounded size.
    """
    prepare_workers(spark)
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where(F.length("text") > 0)
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, item_id long, start long, end long, edits int"
    found = None
    for block in range(max(1, blocks)):
        listed = items.where(F.pmod(F.xxhash64("item"), F.lit(max(1, blocks))) == block).collect()
        part = texts.mapInArrow(_searcher([r["item"] for r in listed], [r["text"] for r in listed]), schema)
        found = part if found is None else found.unionByName(part)
    return found


def _searcher(numbers: list[int], items: list[str]):
    def search(batches):
        index = BenchmarkIndex(items)
        for batch in batches:
            rows = [(doc, numbers[o.item], o.start, o.end, o.edits)
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    if text.is_valid for o in index.search(text.as_py())]
            kinds = [pa.int64()] * 4 + [pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                                             ["id", "item_id", "start", "end", "edits"])
    return search
