"""Smaller building blocks: routing helpers, encoders, user functions, writers."""

import json

from pyspark.sql import functions as F

from tempest.functions import udfs
from tempest.operators import aggregates, routing
from tempest.sinks.payloads import encode_rows
from tempest.sinks.writers import write_hash


def sample(spark):
    return spark.createDataFrame(
        [(1, "sensor_1", 10, 35.8), (2, "sensor_6", 11, 15.4), (3, "sensor_1", 12, 36.5)],
        "msg_id bigint, id string, ts bigint, temp double")


def test_key_by_keeps_rows_together(spark):
    df = routing.key_by(sample(spark), ["id"], 4).withColumn("part", F.spark_partition_id())
    parts = {r.id: set() for r in df.collect()}
    for r in df.collect():
        parts[r.id].add(r.part)
    assert df.count() == 3 and all(len(p) == 1 for p in parts.values())


def test_processing_time_column(spark):
    df = routing.with_processing_time(sample(spark))
    assert dict(df.dtypes)["pt"] == "timestamp" and df.filter(F.col("pt").isNull()).count() == 0


def test_encode_rows(spark):
    df = sample(spark)
    as_json = [json.loads(r.value) for r in encode_rows(df, ["id", "temp"], "json").orderBy("msg_id").collect()]
    assert as_json[0] == {"id": "sensor_1", "temp": 35.8}
    as_csv = [r.value for r in encode_rows(df, ["id", "temp"], "csv").orderBy("msg_id").collect()]
    assert as_csv[1] == "sensor_6,15.4"
    as_map = encode_rows(df, ["id", "ts"], "map").orderBy("msg_id").first().value
    assert as_map == {"id": "sensor_1", "ts": "10"}


def test_first_by_arrival(spark):
    df = sample(spark).withColumn("received_at", F.timestamp_seconds("ts"))
    got = {r.id: r.temp for r in aggregates.first_by_arrival(df, "id", ["received_at", "msg_id"], ["temp"]).collect()}
    assert got == {"sensor_1": 35.8, "sensor_6": 15.4}


def test_python_string_length_and_table_function(spark):
    df = sample(spark)
    lengths = [r.n for r in df.select(udfs.string_length_py("id").alias("n")).collect()]
    assert lengths == [8, 8, 8]
    name = udfs.register_split_pieces(spark)
    df.createOrReplaceTempView("api_readings")
    rows = spark.sql(f"SELECT msg_id, p.* FROM api_readings, LATERAL {name}(id) p WHERE msg_id = 2").collect()
    assert [(r.pos, r.word, r.len) for r in rows] == [(0, "sensor", 6), (1, "6", 1)]


class _FileHash:
    """A key-value client made up for this test: it appends each call to a file."""

    path = None

    def hset(self, name, mapping):
        with open(self.path, "a") as out:
            out.write(json.dumps({"name": name, "mapping": mapping}) + "\n")

    def close(self):
        pass


def test_write_hash_sets_fields(spark, tmp_path):
    import sys

    from pyspark import cloudpickle

    # Workers cannot import this test module; ship its classes by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    target = str(tmp_path / "calls.jsonl")

    def factory():
        client = _FileHash()
        client.path = target
        return client

    df = spark.createDataFrame([("a", "1.0"), ("b", "2.5"), ("c", "-3.0")], "field string, value string")
    write_hash(df, factory, "Sensor", batch_size=2)
    merged = {}
    with open(target) as calls:
        for line in calls:
            call = json.loads(line)
            assert call["name"] == "Sensor" and len(call["mapping"]) <= 2
            merged.update(call["mapping"])
    assert merged == {"a": "1.0", "b": "2.5", "c": "-3.0"}
