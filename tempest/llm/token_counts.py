"""Greedy word-piece counts by a linear longest-match automaton.

The vocabulary is a trie whose nodes have failure links, as in string search.
Each link knows how many pieces are complete when it is followed, so a word's
number of pieces comes from one pass over its characters, and no piece is ever
built.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tempest.llm.tables import prepare_workers
from tempest.llm.text_parts import TextParts


class PieceCounter:
    """Counts the pieces of longest-match-first splitting over a vocabulary.

    Pieces and words are sequences of symbols. ``count`` returns None if some
    part of the word starts no piece of the vocabulary.
    """

    def __init__(self, pieces: Iterable[Sequence[str]]):
        self.next: list[dict[str, int]] = [{}]
        final = set()
        for piece in pieces:
            node = 0
            for symbol in piece:
                if symbol not in self.next[node]:
                    self.next[node][symbol] = len(self.next)
                    self.next.append({})
                node = self.next[node][symbol]
            final.add(node)
        final.discard(0)
        #: Where matching goes on when a node has no way forward, and the pieces completed by going there.
        self.fail: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, node in self.next[parent].items():
                queue.append(node)
                if node in final:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                at, popped = self.fail[parent], self.popped[parent]
                while at is not None and symbol not in self.next[at]:
                    popped += self.popped[at]
                    at = self.fail[at]
                if at is not None:
                    self.fail[node], self.popped[node] = self.next[at][symbol], popped

    def count(self, word: Sequence[str]) -> int | None:
        node = pieces = 0
        for symbol in word:
            while symbol not in self.next[node]:
                pieces += self.popped[node]
                node = self.fail[node]
                if node is None:
                    return None
            node = self.next[node][symbol]
        while node:
            pieces += self.popped[node]
            node = self.fail[node]
            if node is None:
                return None
        return pieces


def word_symbols(word: str, end: str) -> list[str]:
    """The characters of a word, the last one carrying the word-end mark."""
    return [*word[:-1], word[-1] + end]


class TextCounter(dict):
    """Piece counts of texts; each distinct part is analysed once."""

    def __init__(self, tokenizer_json: str, limit: int = 600_000):
        super().__init__()
        model = json.loads(tokenizer_json)["model"]
        self.tokenizer, self.limit = Tokenizer.from_str(tokenizer_json), limit
        self.parts = TextParts(tokenizer_json)
        self.end = model.get("end_of_word_suffix") or ""
        split = lambda piece: word_symbols(piece.removesuffix(self.end), self.end) if self.end and piece.endswith(self.end) and piece != self.end else list(piece)
        self.pieces = PieceCounter(map(split, model["vocab"]))

    def __missing__(self, part: str) -> int:
        text = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
        words = [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if text else []
        value = self[part] = sum(self.pieces.count(word_symbols(w, self.end)) or 1 for w in words)
        return value

    def count(self, text: str) -> int:
        if len(self) > self.limit:
            self.clear()
        return sum(map(self.__getitem__, self.parts.split(text)))


@lru_cache(maxsize=1)
def text_counter(tokenizer_json: str) -> TextCounter:
    """The counter of this process, built once and kept from one task to the next."""
    return TextCounter(tokenizer_json)


def count_pieces(spark: SparkSession, docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: id, n_pieces, the word pieces of its whole text.

    The tokenizer file gives the vocabulary and how texts are split into
    words; it must split at spaces. A word with a part that no piece covers
    counts as one unknown piece. A null or empty text has 0 pieces; rows are
    independent, so nulls and repeats in ids pass through.
    """
    prepare_workers(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def count(batches):
        counter = text_counter(tokenizer_json)
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["id", "n_pieces"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        count, "id long, n_pieces long")
