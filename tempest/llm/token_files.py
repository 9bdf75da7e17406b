"""Token ids in Arrow files of equal-length sequences.

Documents are encoded whole, each is closed by an end id, and the ids of all
documents follow one another in id order, cut into sequences of equal length.
A file is in Arrow's IPC file format: every record batch holds fixed-size
lists ``ids`` and ``mask`` (false after the file's last id), so any sequence is
read in place from a memory map. A batch's metadata holds the ids and the
start positions of the documents that begin in it.
"""

from __future__ import annotations

import os
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tempest.llm.ranges import in_key_order
from tempest.llm.tables import prepare_workers, save_table
from tempest.llm.text_parts import TextParts
from tempest.session import new_work_dir

SEQUENCE = 2048
SEQUENCES_PER_BATCH = 256


class TextEncoder(dict):
    """Encodes texts part by part; each distinct part goes through the tokenizer once.

    Values are ids as little-endian bytes of type ``kind``. The table is
    emptied when it has outgrown ``limit`` parts.
    """

    def __init__(self, tokenizer_json: str, kind: str, limit: int = 900_000):
        super().__init__()
        self.tokenizer, self.parts = Tokenizer.from_str(tokenizer_json), TextParts(tokenizer_json)
        self.kind, self.limit = kind, limit

    def __missing__(self, part: str) -> bytes:
        ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        value = self[part] = np.array(ids, self.kind).tobytes()
        return value

    def encode(self, text: str) -> bytes:
        if len(self) > self.limit:
            self.clear()
        return b"".join(map(self.__getitem__, self.parts.split(text)))


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str, kind: str) -> TextEncoder:
    """The encoder of this process, which keeps what it has learnt from one task to the next."""
    return TextEncoder(tokenizer_json, kind)


class SequenceWriter:
    """Writes one file of sequences; at most one record batch of ids is held."""

    def __init__(self, folder: str, kind: str):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        self.path = f"{folder}/tokens-{uuid.uuid4().hex}.arrow"
        self.kind = np.dtype(kind)
        item = pa.from_numpy_dtype(self.kind)
        self.schema = pa.schema([("ids", pa.list_(item, SEQUENCE)), ("mask", pa.list_(pa.bool_(), SEQUENCE))])
        self.sink = store.open_output_stream(f"{root}/{os.path.basename(self.path)}")
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.held, self.docs, self.starts, self.tokens, self.written = bytearray(), [], [], 0, 0

    def add(self, doc: int | None, ids: bytes) -> None:
        self.docs.append(doc)
        self.starts.append(self.tokens)
        self.held += ids
        self.tokens += len(ids) // self.kind.itemsize
        while len(self.held) >= SEQUENCE * SEQUENCES_PER_BATCH * self.kind.itemsize:
            self._write(SEQUENCE * SEQUENCES_PER_BATCH)

    def _write(self, count: int) -> None:
        ids = np.zeros(-(-count // SEQUENCE) * SEQUENCE, self.kind)
        ids[:count] = np.frombuffer(self.held, self.kind, count)
        del self.held[:count * self.kind.itemsize]
        begun = next((i for i, s in enumerate(self.starts) if s >= self.written + count), len(self.starts))
        table = pa.record_batch({"doc": pa.array(self.docs[:begun], pa.int64()), "start": pa.array(self.starts[:begun], pa.int64())})
        del self.docs[:begun], self.starts[:begun]
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(a), SEQUENCE) for a in (ids, np.arange(len(ids)) < count)]
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, table.schema) as writer:
            writer.write_batch(table)
        self.writer.write_batch(pa.record_batch(columns, schema=self.schema), custom_metadata={"documents": stream.getvalue().to_pybytes()})
        self.written += count

    def close(self) -> tuple[str, int]:
        if self.held:
            self._write(len(self.held) // self.kind.itemsize)
        self.writer.close()
        self.sink.close()
        return self.path, self.tokens


def read_documents(path: str):
    """Yield (document id, start in the file, ids) for each document of a file, one batch held at a time."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as source:
        reader = pa.ipc.open_file(source)
        open_doc, parts, position = None, [], 0
        for i in range(reader.num_record_batches):
            batch, meta = reader.get_batch_with_custom_metadata(i)
            count = batch.column("mask").flatten().true_count
            ids = batch.column("ids").flatten().to_numpy()[:count]
            begun = pa.ipc.open_stream(meta[b"documents"]).read_next_batch()
            cut = 0
            for doc, start in zip(begun.column("doc").to_pylist(), begun.column("start").to_pylist()):
                if open_doc:
                    yield *open_doc, np.concatenate([*parts, ids[cut:start - position]])
                open_doc, parts, cut = (doc, start), [], start - position
            parts.append(ids[cut:].copy())
            position += count
        if open_doc:
            yield *open_doc, np.concatenate(parts)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode ``docs`` into token files below ``folder``; returns their list: chunk, path, n_tokens.

    The files, by chunk, hold the documents in ascending id order. Ids take
    two bytes if the vocabulary allows, else four. A null text has only its end
    id. A task that runs again writes a file of another name, and the list
    names the files of the attempts that counted.
    """
    prepare_workers(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    kind = "<u2" if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 2**16 else "<u4"
    end = np.array([end_id], kind).tobytes()

    def write(batches):
        encoder, writer, chunk = text_encoder(tokenizer_json, kind), None, None
        done = lambda: pa.record_batch({"chunk": pa.array([chunk], pa.int32()), "path": [(closed := writer.close())[0]], "n_tokens": [closed[1]]})
        for batch in batches:
            for number, doc, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                if number != chunk:
                    if writer:
                        yield done()
                    writer, chunk = SequenceWriter(folder, kind), number
                writer.add(doc, encoder.encode(text.as_py()) + end)
        if writer:
            yield done()

    return save_table(spark, in_key_order(spark, docs, id_col, text_col).mapInArrow(
        write, "chunk int, path string, n_tokens long"), "token-files")


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """One row per document of the files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    listed = files.orderBy("chunk").collect()  # one row per file
    starts = np.cumsum([0] + [r["n_tokens"] for r in listed]).tolist()
    located = spark.createDataFrame([(r["path"], s) for r, s in zip(listed, starts)], "path string, before long")

    def read(batches):
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = [(doc, before + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for doc, start, ids in read_documents(path)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (located.repartition(max(1, len(listed)), F.col("path"))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def encode_and_read_back(spark: SparkSession, docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Write the token files of ``docs`` to the shared folder and describe each document as read from them."""
    return read_token_files(spark, write_token_files(spark, docs, new_work_dir(spark, "tokens"), tokenizer_path, end_id))
