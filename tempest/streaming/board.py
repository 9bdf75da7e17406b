"""The hottest sensors at every full minute of the feed, from a stream.

Only a sensor's last reading of each minute can reach a board. It stays
current until the sensor's next one, ten minutes at most; each micro-batch
saves the readings that are still current for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempest.operators.rolling import ARRIVAL
from tempest.streaming.in_order import DELAY_SECONDS, Turn, read_table, start_in_order

PLACES = 10
CURRENT_MINUTES = 10
MINUTE_US = 60_000_000
SENSORS = "id string, received_at timestamp, msg_id bigint, temp double"
BOARDS = "minute bigint, rank int, id string, temp double"


def _fill_boards(turn: Turn, places: int) -> None:
    minute = F.floor(F.unix_micros("received_at") / F.lit(MINUTE_US))
    clock = turn.before("clock", "minute bigint").first()
    done = clock["minute"] if clock else None
    newest = turn.ready.agg(F.max(minute)).first()[0]
    last = done if newest is None else newest
    turn.save("clock", turn.ready.sparkSession.range(1).select(F.lit(last).cast("long").alias("minute")))

    readings = turn.ready.select("id", *ARRIVAL, "temp").unionByName(turn.before("sensors", SENSORS))
    latest = readings.groupBy("id", minute.alias("minute")).agg(F.max(F.struct(*ARRIVAL, "temp")).alias("last")).select("id", "minute", "last.*")
    following = F.lead("minute").over(Window.partitionBy("id").orderBy("minute"))
    until = F.least(following, minute + CURRENT_MINUTES, F.lit(last).cast("long"))
    since = F.greatest(F.col("minute"), F.lit(done).cast("long")) + 1
    shown = latest.withColumn("until", until).withColumn("since", since).where("since <= until")
    order = Window.partitionBy("minute").orderBy(F.desc("temp"), "id")
    boards = shown.select("id", "temp", F.explode(F.sequence("since", "until")).alias("minute")).withColumn("rank", F.row_number().over(order))
    turn.save("boards", boards.where(F.col("rank") <= places).select("minute", "rank", "id", "temp"))

    current = readings.groupBy("id").agg(F.max(F.struct(*ARRIVAL, "temp")).alias("last")).select("id", "last.*")
    turn.save("sensors", current.where(minute + CURRENT_MINUTES > F.lit(last).cast("long")))


def start_board(spark: SparkSession, source: str, out_dir: str, checkpoint: str, places: int = PLACES,
                delay_s: int = DELAY_SECONDS, max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Write the ``places`` hottest sensors of every full minute to ``out_dir``/boards."""
    return start_in_order(spark, source, out_dir, checkpoint, lambda turn: _fill_boards(turn, places), delay_s,
                          max_files_per_trigger, available_now)


def read_boards(spark: SparkSession, out_dir: str) -> DataFrame:
    """All boards, each sensor with its place on the one a minute before (null: not on it)."""
    boards = read_table(spark, out_dir, "boards", BOARDS)
    before = boards.select((F.col("minute") + 1).alias("minute"), "id", F.col("rank").alias("prev_rank"))
    return boards.join(before, ["minute", "id"], "left").select(
        F.timestamp_seconds(F.col("minute") * 60).alias("board_at"), "rank", "id", "temp", "prev_rank")
