"""Plain-file sources: text lines, typed CSV and JSON, and line streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A sensor reading as written in CSV files: id, epoch seconds, degrees Celsius.
READING_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("temp", T.DoubleType()),
])


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder as one row per line in column ``value``."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read text files dropped into a folder as an unbounded line stream.

    This replaces a socket source: files are replayable, so a stopped query
    resumes from its checkpoint without losing lines.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType = READING_SCHEMA,
             streaming: bool = False) -> DataFrame:
    """Read header-less CSV with a fixed schema (batch or stream).

    Lines that do not fit the schema become nulls rather than failing the job;
    use ``tempest.operators.ingest`` for the strict, quarantining parser.
    """
    reader = (spark.readStream if streaming else spark.read).schema(schema)
    return reader.option("header", "false").option("mode", "PERMISSIVE").csv(path)


def scan_json(spark: SparkSession, path: str, schema: T.StructType = READING_SCHEMA,
              streaming: bool = False) -> DataFrame:
    """Read JSON lines with a fixed schema; quoted numbers are accepted."""
    string_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    reader = (spark.readStream if streaming else spark.read).schema(string_schema)
    raw = reader.json(path)
    return raw.select(*[raw[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields])
