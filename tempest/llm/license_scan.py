"""Licenses in documents, by diagonal voting over runs of words.

Every run of k words in a document is hashed and joined to the places where
license templates hold the same run. If a document holds a template, the
differences between the two places agree: they lie on one diagonal, or on
neighbouring ones where words were added or left out. Diagonals that gather
enough runs become spans, which are confirmed by how much of the template they
cover.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempest.llm.tables import WordHashes, prepare_workers, save_table

#: Words are runs of ASCII letters, digits and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Template:
    """A text that stands for a license.

    A span must cover ``share`` of its words and be at most twice as long.
    Runs of ``run`` words are looked up; diagonals up to ``drift`` words apart
    belong together.
    """

    label: str
    text: str
    share: float = 1.0
    run: int = 2
    drift: int = 0


#: Names of licenses, found wherever their words stand together.
NAMES = [Template("mit", "MIT License"), Template("apache", "Apache License"), Template("gpl", "General Public License")]


def _notice(label: str, text: str) -> Template:
    return Template(label, text, share=0.7, run=4, drift=12)


#: Other signs of a license: short phrases, and the notices that are copied into files.
NOTICES = [
    Template("cc", "licensed under CC BY"),
    Template("cc", "Creative Commons Attribution"),
    Template("bsd", "BSD License"),
    Template("mpl", "Mozilla Public License"),
    _notice("mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software."""),
    _notice("isc", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    _notice("bsd", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with
        the distribution."""),
    _notice("apache", """
        you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations under
        the License."""),
    _notice("gpl", """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
        even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""),
]


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words, given the words' own hashes."""
    runs = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for k in range(size):
        runs = runs * _STEP + words[k:k + len(runs)]
    return runs


def _places(templates: list[Template]) -> list[tuple[int, int, int]]:
    """(run hash, template number, place in the template) for every run of every template."""
    words = WordHashes()
    return [(int(h), i, at) for i, t in enumerate(templates)
            for at, h in enumerate(run_hashes(words.of(WORD.findall(t.text.encode().lower())), t.run).view(np.int64))]


def _scanner(known: np.ndarray, sizes: list[int]):
    """Hash all runs of a document's words and keep those that any template holds, as a join would."""
    likely = np.zeros(2**16, bool)
    likely[known >> np.uint64(48)] = True

    def scan(batches):
        words = WordHashes()
        for batch in batches:
            totals, found = [], []
            for text in batch.column(1).cast(pa.binary()):
                hashes = words.of(WORD.findall(text.as_py().lower()) if text.is_valid else [])
                totals.append(len(hashes))
                hits = []
                for size in sizes:
                    runs = run_hashes(hashes, size)
                    at = np.flatnonzero(likely[runs >> np.uint64(48)])
                    at = at[np.isin(runs[at], known)]
                    hits += [{"run": int(h), "at": int(i)} for h, i in zip(runs[at].view(np.int64), at)]
                found.append(hits)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()),
                 pa.array(found, pa.list_(pa.struct([("run", pa.int64()), ("at", pa.int64())])))], ["id", "n_words", "hits"])
    return scan


def find_licenses(spark: SparkSession, docs: DataFrame, templates: list[Template] = NAMES + NOTICES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, ``spans`` and ``likeness``.

    ``spans`` lists (template number, label, start, end, share) for every place
    where a template stands, in words from 0; ``share`` tells how much of the
    template it covers. ``likeness`` is the highest share of any place,
    confirmed or not. A null text is empty; documents without a license have no
    spans and a likeness of 0 if no run of theirs is in a template. Null and
    repeated ids are kept as they are. Extra columns are ignored.
    """
    prepare_workers(spark)
    places = _places(templates)
    known = np.unique(np.array([p[0] for p in places], np.int64).view(np.uint64))
    scanned = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _scanner(known, sorted({t.run for t in templates})), "id long, n_words long, hits array<struct<run:long,at:long>>")
    scanned = save_table(spark, scanned.withColumn("row", F.monotonically_increasing_id()), "runs")

    length = {i: len(WORD.findall(t.text.encode().lower())) for i, t in enumerate(templates)}
    held = spark.createDataFrame(places, "run long, template int, place long")
    rules = spark.createDataFrame([(i, t.label, t.share, t.run, t.drift, length[i]) for i, t in enumerate(templates)],
                                  "template int, label string, least double, size int, drift int, length int")
    # Both tables are as small as the list of templates.
    votes = (scanned.select("row", F.inline("hits")).join(F.broadcast(held), "run")
             .groupBy("row", "template", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.collect_list("place").alias("places"), F.min("at").alias("start"), F.max("at").alias("stop"))
             .join(F.broadcast(rules), "template"))

    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("drift"), F.lit(True))
    spans = (votes.withColumn("apart", apart.cast("long")).withColumn("group", F.sum("apart").over(along))
             .groupBy("row", "template", "group", "label", "least", "size", "length")
             .agg(F.flatten(F.collect_list("places")).alias("places"), F.min("start").alias("start"), F.max("stop").alias("stop"))
             .withColumn("covered", F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.col("size") - 1))))))
             .withColumn("share", F.col("covered") / F.col("length")).withColumn("end", F.col("stop") + F.col("size")))
    confirmed = (F.col("share") >= F.col("least")) & (F.col("end") - F.col("start") <= 2 * F.col("length"))
    by_row = spans.groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(confirmed, F.struct("template", "label", "start", "end", "share")))).alias("spans"),
        F.max("share").alias("likeness"))
    return scanned.join(by_row, "row", "left").select(
        "id", "n_words", F.coalesce("spans", F.array().cast(by_row.schema["spans"].dataType)).alias("spans"), F.coalesce("likeness", F.lit(0.0)).alias("likeness"))
