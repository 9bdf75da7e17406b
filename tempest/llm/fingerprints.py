"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is
the sum of its paragraphs' vectors. So the order of paragraphs doesn't matter,
and a paragraph is inserted or deleted by adding or subtracting its vector.
The first eight lanes count modulo 2^64 and tell equal texts from others. The
other 128 count modulo 2^32, more than a text has words, and hold a signed sketch
of the paragraph's word pairs, from which the likeness of two documents is read.
"""

from __future__ import annotations

import hashlib
from base64 import b64encode

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tempest.llm.ranges import in_key_order
from tempest.llm.tables import WordHashes, prepare_workers

EXACT_LANES = 8
SKETCH_LANES = 128
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Fingerprint:
    """The sum of a multiset of paragraphs; supports + and -."""

    def __init__(self, exact: np.ndarray, sketch: np.ndarray):
        self.exact, self.sketch = exact, sketch

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact + other.exact, self.sketch + other.sketch)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact - other.exact, self.sketch - other.sketch)

    def __str__(self) -> str:
        return b64encode(self.exact.tobytes() + self.sketch.tobytes()).decode()

    def likeness(self, other: Fingerprint) -> float:
        """Share of word pairs in common, 0 to 1, estimated; 1 for equal fingerprints."""
        if np.array_equal(self.exact, other.exact):
            return 1.0
        square = lambda lanes: float((lanes.view(np.int32).astype(np.float64) ** 2).sum())
        both = square(self.sketch) + square(other.sketch)
        return min(1.0, max(0.0, 1 - square(self.sketch - other.sketch) / both)) if both else 0.0


def fingerprint(text: str, words: WordHashes) -> Fingerprint:
    """Fingerprint of a text whose paragraphs are its lines; an empty text has all lanes 0."""
    raw = text.encode("utf-8", "surrogatepass")
    if not raw:
        return Fingerprint(np.zeros(EXACT_LANES, np.uint64), np.zeros(SKETCH_LANES, np.uint32))
    digests = b"".join(hashlib.blake2b(p).digest() for p in raw.split(b"\n"))
    exact = np.frombuffer(digests, np.uint64).reshape(-1, EXACT_LANES).sum(axis=0, dtype=np.uint64)
    tokens = (b"\n " + raw.replace(b"\n", b" \n ")).split(b" ")
    h = words.of(tokens)
    pairs = (h[:-1] * _STEP + h[1:])[h[1:] != np.uint64(words[b"\n"])]
    pairs = (pairs ^ (pairs >> np.uint64(32))) * _STEP
    lane = (pairs >> np.uint64(56)).astype(np.int64)  # seven bits of lane, one of sign
    counts = np.bincount(lane, minlength=2 * SKETCH_LANES)
    return Fingerprint(exact, (counts[0::2] - counts[1::2]).astype(np.int32).view(np.uint32))


def replace_second_half(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compare(batches):
    words = WordHashes()
    before = None
    for batch in batches:
        rows = []
        for ahead, doc, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
            text = text.as_py()
            if ahead and before is None:
                continue
            own = fingerprint(text, words)
            if before is not None:
                last_doc, last_text, last = before
                edited = replace_second_half(last_text, text)
                after = fingerprint(edited, words)
                rows.append((last_doc, len(last_text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                             str(last), str(after), last.likeness(after), last.likeness(own)))
            before = None if ahead else (doc, text, own)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        columns = list(zip(*rows)) if rows else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], NAMES)


NAMES = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def compare_with_edits(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each document and an edited form of it, whose second half comes from the next document.

    The next document is the one that follows by id; after the last comes the
    first. Returns doc_id, n_chars, edited_sha256, both fingerprints, and the
    document's likeness to its edited form and to the next document. A null
    text counts as empty; a null id sorts first; equal ids go by text; an empty
    table gives an empty result.
    """
    prepare_workers(spark)
    return in_key_order(spark, docs, id_col, text_col, next_first=True).mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")
