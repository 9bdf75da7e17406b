"""DuckDB SQL stating what each job returns, for tests against the Spark jobs.

The SQL runs over the raw tables registered as views under their own names
(sensor_feed, word_feed, count_store, latest_temp). It is written for
clarity on one machine - plain window functions over the whole input - and
is deliberately independent of the Spark plans it checks.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(13) || chr(10)"
_NUM_TYPES = "('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"

# Parsing of the sensor feed: one row per msg_id with its reject reason.
CLASSIFIED_FEED_SQL = f"""
feed AS (SELECT DISTINCT msg_id, received_at, channel, payload FROM sensor_feed),
trimmed AS (SELECT *, trim(payload, {_WS}) AS p FROM feed),
parsed AS (
  SELECT *, (payload IS NULL OR p = '') AS is_empty, starts_with(p, '{{') AS is_json,
         CASE WHEN starts_with(p, '{{') THEN json_valid(p) END AS json_ok,
         CASE WHEN starts_with(p, '{{') AND json_valid(p) THEN p END AS jp,
         string_split(p, ',') AS parts
  FROM trimmed),
raw AS (
  SELECT *,
    CASE WHEN is_json THEN CASE WHEN json_type(jp, '$.id') IN {_NUM_TYPES}
                                THEN trim(json_extract_string(jp, '$.id'), {_WS}) END
         WHEN len(parts) >= 3 THEN trim(parts[1], {_WS}) END AS raw_id,
    CASE WHEN is_json THEN CASE WHEN json_type(jp, '$.ts') IN {_NUM_TYPES}
                                THEN trim(json_extract_string(jp, '$.ts'), {_WS}) END
         WHEN len(parts) >= 3 THEN trim(parts[2], {_WS}) END AS raw_ts,
    CASE WHEN is_json THEN CASE WHEN json_type(jp, '$.temp') IN {_NUM_TYPES}
                                THEN trim(json_extract_string(jp, '$.temp'), {_WS}) END
         WHEN len(parts) >= 3 THEN trim(parts[3], {_WS}) END AS raw_temp
  FROM parsed),
classified AS (
  SELECT *, CASE
    WHEN is_empty THEN 'empty'
    WHEN is_json AND NOT json_ok THEN 'bad_json'
    WHEN NOT is_json AND len(parts) < 3 THEN 'too_few_fields'
    WHEN raw_id IS NULL OR raw_id = '' THEN 'bad_id'
    WHEN raw_ts IS NULL OR NOT regexp_full_match(raw_ts, '[+-]?[0-9]+')
         OR TRY_CAST(raw_ts AS BIGINT) IS NULL THEN 'bad_ts'
    WHEN raw_temp IS NULL OR NOT regexp_full_match(raw_temp, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'bad_temp'
    END AS reason
  FROM raw)"""

READINGS_CTE = CLASSIFIED_FEED_SQL + """,
readings AS (
  SELECT msg_id, received_at, channel, raw_id AS id, CAST(raw_ts AS BIGINT) AS ts,
         CAST(raw_temp AS DOUBLE) AS temp, to_timestamp(CAST(raw_ts AS BIGINT)) AS rt,
         epoch_us(received_at) AS rcv_us
  FROM classified WHERE reason IS NULL)"""

# Readings with the arrival-order watermark (delay 2 s).
TRACED_CTE = READINGS_CTE + """,
traced AS (
  SELECT *, max(ts) OVER (ORDER BY received_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS prior_max
  FROM readings),
marked AS (SELECT *, prior_max - 2 AS wm FROM traced)"""

# Tokens of the word feed with Java split rules.
TOKENS_CTE = """
lines AS (
  SELECT line_id, received_at, channel, line, CASE channel WHEN 'file' THEN ' ' WHEN 'topic' THEN ',' END AS sep
  FROM word_feed WHERE line IS NOT NULL),
split_lines AS (
  SELECT line_id, received_at, channel,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, sep) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, sep), sep) END AS parts
  FROM lines),
tokens AS (
  SELECT line_id, CAST(unnest(generate_series(0, len(parts) - 1)) AS INTEGER) AS pos,
         unnest(parts) AS word, received_at, channel
  FROM split_lines)"""


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


def _late_counts(size: int, slide: int, lateness: int) -> str:
    return _with(TRACED_CTE + f""",
starts AS (
  SELECT m.*, (floor(ts / {slide}) * {slide} - k * {slide})::BIGINT AS start
  FROM marked m, range(0, {(size - 1) // slide + 1}) r(k)),
tagged AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < start + {size} THEN 'on_time'
                 WHEN wm < start + {size} + {lateness} THEN 'accepted' ELSE 'rejected' END AS status
  FROM starts WHERE start + {size} > ts)""", f"""
SELECT id, to_timestamp(start) AS window_start, to_timestamp(start + {size}) AS window_end,
       count(*) AS cnt, count(*) FILTER (WHERE status = 'accepted') AS late_cnt
FROM tagged WHERE status <> 'rejected' GROUP BY id, start""")


def _late_rows(size: int, slide: int, lateness: int) -> str:
    return _with(TRACED_CTE, f"""
SELECT msg_id, id, ts, wm FROM marked
WHERE wm IS NOT NULL AND wm >= floor(ts / {slide}) * {slide} + {size} + {lateness}""")


def _sessions(keys: str, time_us: str, gap_s: int, source: str, aggs: str) -> str:
    return f"""
s1 AS (SELECT *, {time_us} AS t_us, lag({time_us}) OVER (PARTITION BY {keys} ORDER BY {time_us}, __tie) AS prev_us
       FROM {source}),
s2 AS (SELECT *, sum(CASE WHEN prev_us IS NULL OR t_us - prev_us > {gap_s * 1_000_000} THEN 1 ELSE 0 END)
                  OVER (PARTITION BY {keys} ORDER BY t_us, __tie ROWS UNBOUNDED PRECEDING) AS sno FROM s1)
SELECT {keys}, make_timestamp(min(t_us)) AS session_start, make_timestamp(max(t_us) + {gap_s * 1_000_000}) AS session_end,
       {aggs}
FROM s2 GROUP BY {keys}, sno"""


def _proc_windows(size: int, slide: int, keys: str, source: str, extra: str = "") -> str:
    n = (size - 1) // slide + 1
    return f"""
pw AS (SELECT s.*, (floor(epoch_us(received_at) / {slide * 1_000_000}) - k)::BIGINT * {slide * 1_000_000} AS start_us
       FROM {source} s, range(0, {n}) r(k))
SELECT {keys}, make_timestamp(start_us) AS window_start, make_timestamp(start_us + {size * 1_000_000}) AS window_end,
       count(*) AS cnt{extra}
FROM pw WHERE epoch_us(received_at) < start_us + {size * 1_000_000} GROUP BY {keys}, start_us"""


_READ = READINGS_CTE
_ARRIVAL = "PARTITION BY id ORDER BY received_at, msg_id"

SENSOR_INGEST_SQL = _with(_READ, "SELECT msg_id, received_at, channel, id, ts, temp, rt FROM readings")

READINGS_RESUME_AFTER_STOP_SQL = _with(_READ, "SELECT msg_id, received_at, channel, id, ts, temp, rt FROM readings")

SENSOR_QUARANTINE_SQL = _with(CLASSIFIED_FEED_SQL, """
SELECT msg_id, received_at, channel, payload, reason FROM classified WHERE reason IS NOT NULL""")

JSON_TOPIC_READINGS_SQL = _with(_READ, """
SELECT r.msg_id, id, ts, temp FROM readings r JOIN classified j USING (msg_id)
WHERE r.channel = 'topic' AND j.is_json""")

FILE_CSV_READINGS_SQL = _with(_READ, """
SELECT r.msg_id, id, ts, temp FROM readings r JOIN classified j USING (msg_id)
WHERE r.channel = 'file' AND NOT j.is_json""")

SENSOR_CHANNEL_PROFILE_SQL = _with(CLASSIFIED_FEED_SQL, """
SELECT f.channel, coalesce(j.reason, 'valid') AS outcome, count(DISTINCT f.msg_id) AS messages, count(*) AS rows
FROM sensor_feed f JOIN classified j USING (msg_id) GROUP BY 1, 2""")

SENSOR_HEALTH_SUMMARY_SQL = _with(_READ, """
SELECT id, count(*) AS readings, count(DISTINCT ts) AS distinct_seconds, min(temp) AS min_temp,
   max(temp) AS max_temp, avg(temp) AS avg_temp, min(rt) AS first_rt, max(rt) AS last_rt,
   count(*) - count(DISTINCT (ts, temp)) AS resent, CAST(count(DISTINCT channel) AS INTEGER) AS channels
FROM readings GROUP BY id""")

WATERMARK_TRACE_SQL = _with(TRACED_CTE, """
SELECT msg_id, id, ts, wm, coalesce(ts <= wm, false) AS late FROM marked""")

ASCENDING_VIOLATIONS_SQL = _with(TRACED_CTE, """
SELECT msg_id, id, ts, prior_max, prior_max - ts AS lag FROM marked WHERE ts < prior_max""")

UNION_SOCKET_FILE_SQL = _with(_READ, """
SELECT msg_id, channel, id, ts, temp FROM readings WHERE channel = 'socket'
UNION ALL SELECT msg_id, channel, id, ts, temp FROM readings WHERE channel = 'file'""")

CONNECT_HIGH_LOW_SQL = _with(_READ, """
SELECT msg_id, CASE WHEN temp > 30.0 THEN 'high' ELSE 'low' END AS side, id,
   CASE WHEN temp > 30.0 THEN NULL ELSE ts END AS ts, temp FROM readings""")

JUMP_ALERT_SQL = _with(_READ + f""",
p AS (SELECT *, lag(temp) OVER ({_ARRIVAL}) AS prev_temp FROM readings)""", """
SELECT msg_id, id, ts, prev_temp, temp, abs(temp - prev_temp) AS diff FROM p
WHERE prev_temp IS NOT NULL AND abs(temp - prev_temp) > 10.0""")

TREND_ROUTE_SQL = _with(_READ + f""",
p AS (SELECT *, coalesce(lag(temp) OVER ({_ARRIVAL}), 0.0) AS prev FROM readings)""", """
SELECT msg_id, id, ts, temp, CASE WHEN temp > prev THEN 'main' ELSE 'side' END AS route,
   CASE WHEN temp > prev THEN NULL ELSE prev - temp END AS "drop" FROM p""")

COUNT_CHANGELOG_SQL = _with(_READ + f""",
n AS (SELECT *, row_number() OVER ({_ARRIVAL}) AS ct FROM readings)""", """
SELECT msg_id, true AS is_add, id, ct FROM n
UNION ALL SELECT msg_id, false AS is_add, id, ct - 1 FROM n WHERE ct > 1""")

MIN_MAX_CHANGELOG_SQL = _with(_READ + f""",
r AS (SELECT *, min(temp) OVER ({_ARRIVAL} ROWS UNBOUNDED PRECEDING) AS mn,
         max(temp) OVER ({_ARRIVAL} ROWS UNBOUNDED PRECEDING) AS mx,
         min(temp) OVER ({_ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_mn,
         max(temp) OVER ({_ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_mx
  FROM readings)""", """
SELECT msg_id, true AS is_add, id, mn AS min_temp, mx AS max_temp FROM r
WHERE old_mn IS NULL OR old_mn <> mn OR old_mx <> mx
UNION ALL SELECT msg_id, false, id, old_mn, old_mx FROM r WHERE old_mn IS NOT NULL AND (old_mn <> mn OR old_mx <> mx)""")

TUMBLE_LATE_CORRECTIONS_SQL = _late_counts(5, 5, 2)

LATE_ROWS_SIDE_SQL = _late_rows(5, 5, 2)

SLIDING_COUNT_LATE_SQL = _late_counts(30, 5, 2)

SLIDING_COUNT_LATE_ROWS_SQL = _late_rows(30, 5, 2)

SLIDING_MAX_TEMP_SQL = _with(TRACED_CTE + """,
starts AS (SELECT m.*, (floor(ts / 5) * 5 - k * 5)::BIGINT AS start FROM marked m, range(0, 6) r(k))""", """
SELECT id, to_timestamp(start) AS window_start, to_timestamp(start + 30) AS window_end, count(*) AS cnt,
   max(temp) AS max_temp
FROM starts WHERE wm IS NULL OR wm < start + 30 GROUP BY id, start""")

LATENESS_PROFILE_SQL = _with(TRACED_CTE, """
SELECT id, count(*) AS readings, count(*) FILTER (WHERE ts <= wm) AS behind,
   count(*) FILTER (WHERE wm >= floor(ts / 5) * 5 + 7) AS rejected,
   CAST(max(floor((rcv_us - ts * 1000000) / 1000000)) AS BIGINT) AS max_delay
FROM marked GROUP BY id""")

ROLLING_MAX_TEMP_SQL = _with(_READ, f"""
SELECT msg_id, id, first_value(ts) OVER ({_ARRIVAL}) AS ts,
   max(temp) OVER ({_ARRIVAL} ROWS UNBOUNDED PRECEDING) AS max_temp FROM readings""")

ROLLING_MAX_BY_TEMP_SQL = _with(_READ + f""",
r AS (SELECT *, arg_max(struct_pack(m := msg_id, t := ts, v := temp),
                    struct_pack(v := temp, a := -rcv_us, b := -msg_id))
            OVER ({_ARRIVAL} ROWS UNBOUNDED PRECEDING) AS best FROM readings)""", """
SELECT msg_id, id, best.m AS max_msg_id, best.t AS ts, best.v AS temp FROM r""")

ROLLING_REDUCE_TEMP_SQL = _with(_READ, f"""
SELECT msg_id, id, ts, max(temp) OVER ({_ARRIVAL} ROWS UNBOUNDED PRECEDING) AS temp FROM readings""")

SENSOR_COUNTS_SQL = _with(_READ, "SELECT id, count(*) AS ct FROM readings GROUP BY id")

SENSOR_COUNTS_SQL_SQL = _with(_READ, "SELECT id, count(*) AS ct FROM readings GROUP BY id")

SENSOR_MIN_MAX_SQL = _with(_READ, "SELECT id, min(temp) AS min_temp, max(temp) AS max_temp FROM readings GROUP BY id")

MAX_TEMP_BY_ID_TS_SQL = _with(_READ, "SELECT id, ts, max(temp) AS max_temp FROM readings GROUP BY id, ts")

OVER_ARRIVAL_COUNTS_SQL = _with(_READ, f"""
SELECT msg_id, id, received_at AS pt, count(*) OVER ({_ARRIVAL} ROWS UNBOUNDED PRECEDING) AS cnt,
   max(temp) OVER ({_ARRIVAL} ROWS UNBOUNDED PRECEDING) AS max_temp FROM readings""")

OVER_EVENT_TIME_COUNTS_SQL = _with(TRACED_CTE + """,
kept AS (SELECT * FROM marked WHERE prior_max IS NULL OR ts >= prior_max)""", """
SELECT msg_id, id, rt, count(*) OVER (PARTITION BY id ORDER BY rt RANGE UNBOUNDED PRECEDING) AS ct,
   max(temp) OVER (PARTITION BY id ORDER BY rt RANGE UNBOUNDED PRECEDING) AS max_temp FROM kept""")

TOP2_TEMPS_SQL = _with(_READ + """,
r AS (SELECT id, temp, row_number() OVER (PARTITION BY id ORDER BY temp DESC) AS rank FROM readings)""", """
SELECT id, temp, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 2""")

AVG_TEMP_BY_SENSOR_SQL = _with(_READ, "SELECT id, count(*) AS cnt, sum(temp) / count(*) AS avg_temp FROM readings GROUP BY id")

ROUTE_SPLIT_SQL = _with(_READ, """
SELECT msg_id, id, ts, temp, CASE WHEN temp > 30.0 THEN 'high' ELSE 'low' END AS label FROM readings""")

ROUTE_SIDE_OUTPUT_SQL = _with(_READ, """
SELECT msg_id, CASE WHEN temp > 30.0 THEN 'main' ELSE 'side' END AS output, id,
   CASE WHEN temp > 30.0 THEN ts END AS ts, temp FROM readings""")

HIGH_LOW_SPLIT_JOB_SQL = _with(_READ, """
SELECT msg_id, CASE WHEN temp > 30.0 THEN 'high' ELSE 'low' END AS stream, id, ts, temp FROM readings""")

FILTER_THRESHOLD_SQL = _with(_READ, "SELECT msg_id, id, temp FROM readings WHERE temp > 30.0")

FILTER_KEY_SQL = _with(_READ, "SELECT msg_id, id, ts, temp FROM readings WHERE id = 'sensor_1'")

READINGS_CSV_SINK_SQL = _with(_READ, "SELECT id, temp FROM readings")

READINGS_TOPIC_SINK_SQL = _with(_READ, "SELECT msg_id, id || ',' || CAST(temp AS VARCHAR) AS value FROM readings")

LATEST_TEMP_HASH_SQL = _with(_READ + """,
last AS (SELECT id AS field, CAST(arg_max(temp, (rcv_us, msg_id)) AS VARCHAR) AS value FROM readings GROUP BY id)""", """
SELECT field, value FROM last
UNION ALL SELECT field, value FROM latest_temp WHERE field NOT IN (SELECT field FROM last)""")

READINGS_INDEX_UPSERT_SQL = _with(_READ, """
SELECT id AS doc_id, id, CAST(arg_max(ts, (rcv_us, msg_id)) AS VARCHAR) AS ts,
   CAST(arg_max(temp, (rcv_us, msg_id)) AS VARCHAR) AS temp FROM readings GROUP BY id""")

ID_TS_INDEX_UPSERT_SQL = _with(_READ, """
SELECT id || '_' || CAST(ts AS VARCHAR) AS doc_id, id, ts, max(temp) AS temp FROM readings GROUP BY id, ts""")

READINGS_DB_APPEND_SQL = _with(_READ, "SELECT msg_id, id, temp FROM readings WHERE length(id) <= 20")

LATEST_TEMP_DB_UPSERT_SQL = _with(_READ, """
SELECT id, CAST(arg_max(temp, (rcv_us, msg_id)) AS VARCHAR) AS temp FROM readings GROUP BY id""")

COUNT_STORE_UPSERT_SQL = _with(_READ + """,
c AS (SELECT id, count(*) AS ct FROM readings GROUP BY id)""", """
SELECT id, ct FROM c UNION ALL SELECT id, ct FROM count_store WHERE id NOT IN (SELECT id FROM c)""")

TUMBLE_EVENT_COUNTS_SQL = _with(_READ, """
SELECT id, to_timestamp(floor(ts / 5) * 5) AS window_start, to_timestamp(floor(ts / 5) * 5 + 5) AS window_end,
   count(*) AS cnt FROM readings GROUP BY id, floor(ts / 5)""")

SLIDE_EVENT_COUNTS_SQL = _with(_READ + """,
s AS (SELECT r.*, (floor(ts / 2) * 2 - k * 2)::BIGINT AS start FROM readings r, range(0, 5) g(k))""", """
SELECT id, to_timestamp(start) AS window_start, to_timestamp(start + 10) AS window_end, count(*) AS cnt,
   max(temp) AS max_temp FROM s GROUP BY id, start""")

SESSION_EVENT_SQL = _with(_READ + ",\nsrc AS (SELECT *, msg_id AS __tie FROM readings),\n" + _sessions(
    "id", "epoch_us(rt)", 5, "src", "count(*) AS cnt, min(temp) AS min_temp, max(temp) AS max_temp").lstrip(), "")

WINDOW_FIELD_AGG_SQL = _with(_READ, """
SELECT id, to_timestamp(floor(ts / 5) * 5) AS window_start, arg_min(ts, (rcv_us, msg_id)) AS first_ts,
   sum(temp) AS sum_temp, max(temp) AS max_temp FROM readings GROUP BY id, floor(ts / 5)""")

TUMBLE_PROCTIME_COUNTS_SQL = _with(_READ + "," + _proc_windows(10, 10, "id", "readings"), "")

SLIDE_PROCTIME_COUNTS_SQL = _with(_READ + "," + _proc_windows(10, 5, "id", "readings"), "")

SLIDE_GAPPED_COUNTS_SQL = _with(_READ + """,
g AS (SELECT *, (floor(rcv_us / 5000000) * 5000000)::BIGINT AS start_us FROM readings)""", """
SELECT id, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 2000000) AS window_end, count(*) AS cnt
FROM g WHERE rcv_us - start_us < 2000000 GROUP BY id, start_us""")

SESSION_PROCTIME_COUNTS_SQL = _with(_READ + ",\nsrc AS (SELECT *, msg_id AS __tie FROM readings),\n" + _sessions(
    "id", "rcv_us", 5, "src", "count(*) AS cnt").lstrip(), "")

COUNT_TUMBLE_TEMPS_SQL = _with(_READ + f""",
n AS (SELECT *, row_number() OVER ({_ARRIVAL}) AS n FROM readings)""", """
SELECT id, (n - 1) // 5 AS window_no, count(*) AS cnt, sum(temp) AS sum_temp, max(temp) AS max_temp,
   arg_max(msg_id, n) AS last_msg_id
FROM n GROUP BY id, (n - 1) // 5 HAVING count(*) = 5""")

COUNT_SLIDE_TEMPS_SQL = _with(_READ + f""",
n AS (SELECT *, row_number() OVER ({_ARRIVAL}) AS n,
         count(*) OVER ({_ARRIVAL} ROWS 4 PRECEDING) AS cnt,
         sum(temp) OVER ({_ARRIVAL} ROWS 4 PRECEDING) AS sum_temp,
         max(temp) OVER ({_ARRIVAL} ROWS 4 PRECEDING) AS max_temp FROM readings)""", """
SELECT id, n, cnt, sum_temp, max_temp, msg_id FROM n WHERE n % 2 = 0""")

LATERAL_SPLIT_IDS_SQL = _with(_READ + """,
pieces AS (
  SELECT msg_id, id, CASE WHEN rtrim(id, '_') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(id, '_'), '_') END AS parts
  FROM readings)""", """
SELECT msg_id, id, CAST(unnest(generate_series(0, len(parts) - 1)) AS INTEGER) AS pos, unnest(parts) AS word,
   CAST(length(unnest(parts)) AS INTEGER) AS len FROM pieces""")

ID_LENGTH_UDF_SQL = _with(_READ, "SELECT msg_id, id, CAST(length(id) AS INTEGER) AS id_len FROM readings")

DELAYED_FOLLOWUPS_SQL = _with(_READ + """,
ms AS (SELECT msg_id, id, (rcv_us // 1000) AS at_ms FROM readings)""", """
SELECT 'record' AS kind, id, make_timestamp(at_ms * 1000) AS at, msg_id FROM ms
UNION ALL SELECT DISTINCT 'timer', id, make_timestamp((at_ms + 2000) * 1000), CAST(NULL AS BIGINT) FROM ms""")

WORD_TOKENS_SQL = _with(TOKENS_CTE, "SELECT line_id, pos, word, received_at FROM tokens")

WORD_COUNT_BATCH_SQL = _with(TOKENS_CTE, "SELECT word, count(*) AS cnt FROM tokens GROUP BY word")

WORD_COUNT_STREAM_RESUME_SQL = _with(TOKENS_CTE, "SELECT word, count(*) AS cnt FROM tokens GROUP BY word")

WORD_COUNT_WITHOUT_STOPWORD_SQL = _with(TOKENS_CTE,
                                     "SELECT word, count(*) AS cnt FROM tokens WHERE word <> 'hello' GROUP BY word")

ROLLING_WORD_COUNT_SQL = _with(TOKENS_CTE, """
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY received_at, line_id, pos
                                      ROWS UNBOUNDED PRECEDING) AS running FROM tokens""")

DISTINCT_WORDS_FIRST_SEEN_SQL = _with(TOKENS_CTE, """
SELECT word, arg_min(line_id, (received_at, line_id, pos)) AS line_id,
   arg_min(pos, (received_at, line_id, pos)) AS pos, min(received_at) AS received_at
FROM tokens GROUP BY word""")

WORD_COUNT_TO_INDEX_SQL = _with(TOKENS_CTE, """
SELECT word AS doc_id, word AS id, count(*) AS sumCount FROM tokens WHERE channel = 'topic' GROUP BY word""")

WORD_COUNT_TO_DB_SQL = _with(TOKENS_CTE, """
SELECT word AS id, count(*) AS ct FROM tokens WHERE channel = 'topic' GROUP BY word""")

WORD_TUMBLE_PROCTIME_SQL = _with(TOKENS_CTE + "," + _proc_windows(10, 10, "word", "tokens"), "")

WORD_SLIDE_PROCTIME_SQL = _with(TOKENS_CTE + "," + _proc_windows(5, 2, "word", "tokens"), "")

WORD_SESSION_PROCTIME_SQL = _with(TOKENS_CTE + ",\nsrc AS (SELECT *, line_id * 100000 + pos AS __tie FROM tokens),\n"
                               + _sessions("word", "epoch_us(received_at)", 5, "src", "count(*) AS cnt").lstrip(), "")

WORD_COUNT_TUMBLE_SQL = _with(TOKENS_CTE + """,
n AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY received_at, line_id, pos) AS n FROM tokens)""", """
SELECT word, (n - 1) // 5 AS window_no, count(*) AS cnt, arg_max(line_id, n) AS line_id, arg_max(pos, n) AS pos
FROM n GROUP BY word, (n - 1) // 5 HAVING count(*) = 5""")

WORD_COUNT_SLIDE_SQL = _with(TOKENS_CTE + """,
n AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY received_at, line_id, pos) AS n FROM tokens)""", """
SELECT word, n, least(n, 5) AS cnt, line_id, pos FROM n WHERE n % 2 = 0""")

WORD_WINDOW_APPLY_SQL = _with(TOKENS_CTE + """,
w AS (SELECT *, (epoch_us(received_at) // 10000000) * 10000000 AS start_us FROM tokens)""", """
SELECT word, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 10000000) AS window_end,
   count(*) AS cnt, list_sort(list(DISTINCT line_id)) AS line_ids FROM w GROUP BY word, start_us""")

# Statement of each job's result, by job name.
ORACLES: dict[str, str] = {
    "sensor_ingest": SENSOR_INGEST_SQL,
    "readings_resume_after_stop": READINGS_RESUME_AFTER_STOP_SQL,
    "sensor_quarantine": SENSOR_QUARANTINE_SQL,
    "json_topic_readings": JSON_TOPIC_READINGS_SQL,
    "file_csv_readings": FILE_CSV_READINGS_SQL,
    "sensor_channel_profile": SENSOR_CHANNEL_PROFILE_SQL,
    "sensor_health_summary": SENSOR_HEALTH_SUMMARY_SQL,
    "watermark_trace": WATERMARK_TRACE_SQL,
    "ascending_violations": ASCENDING_VIOLATIONS_SQL,
    "union_socket_file": UNION_SOCKET_FILE_SQL,
    "connect_high_low": CONNECT_HIGH_LOW_SQL,
    "jump_alert": JUMP_ALERT_SQL,
    "trend_route": TREND_ROUTE_SQL,
    "count_changelog": COUNT_CHANGELOG_SQL,
    "min_max_changelog": MIN_MAX_CHANGELOG_SQL,
    "tumble_late_corrections": TUMBLE_LATE_CORRECTIONS_SQL,
    "late_rows_side": LATE_ROWS_SIDE_SQL,
    "sliding_count_late": SLIDING_COUNT_LATE_SQL,
    "sliding_count_late_rows": SLIDING_COUNT_LATE_ROWS_SQL,
    "sliding_max_temp": SLIDING_MAX_TEMP_SQL,
    "lateness_profile": LATENESS_PROFILE_SQL,
    "rolling_max_temp": ROLLING_MAX_TEMP_SQL,
    "rolling_max_by_temp": ROLLING_MAX_BY_TEMP_SQL,
    "rolling_reduce_temp": ROLLING_REDUCE_TEMP_SQL,
    "sensor_counts": SENSOR_COUNTS_SQL,
    "sensor_counts_sql": SENSOR_COUNTS_SQL_SQL,
    "sensor_min_max": SENSOR_MIN_MAX_SQL,
    "max_temp_by_id_ts": MAX_TEMP_BY_ID_TS_SQL,
    "over_arrival_counts": OVER_ARRIVAL_COUNTS_SQL,
    "over_event_time_counts": OVER_EVENT_TIME_COUNTS_SQL,
    "top2_temps": TOP2_TEMPS_SQL,
    "avg_temp_by_sensor": AVG_TEMP_BY_SENSOR_SQL,
    "route_split": ROUTE_SPLIT_SQL,
    "route_side_output": ROUTE_SIDE_OUTPUT_SQL,
    "high_low_split_job": HIGH_LOW_SPLIT_JOB_SQL,
    "filter_threshold": FILTER_THRESHOLD_SQL,
    "filter_key": FILTER_KEY_SQL,
    "readings_csv_sink": READINGS_CSV_SINK_SQL,
    "readings_topic_sink": READINGS_TOPIC_SINK_SQL,
    "latest_temp_hash": LATEST_TEMP_HASH_SQL,
    "readings_index_upsert": READINGS_INDEX_UPSERT_SQL,
    "id_ts_index_upsert": ID_TS_INDEX_UPSERT_SQL,
    "readings_db_append": READINGS_DB_APPEND_SQL,
    "latest_temp_db_upsert": LATEST_TEMP_DB_UPSERT_SQL,
    "count_store_upsert": COUNT_STORE_UPSERT_SQL,
    "tumble_event_counts": TUMBLE_EVENT_COUNTS_SQL,
    "slide_event_counts": SLIDE_EVENT_COUNTS_SQL,
    "session_event": SESSION_EVENT_SQL,
    "window_field_agg": WINDOW_FIELD_AGG_SQL,
    "tumble_proctime_counts": TUMBLE_PROCTIME_COUNTS_SQL,
    "slide_proctime_counts": SLIDE_PROCTIME_COUNTS_SQL,
    "slide_gapped_counts": SLIDE_GAPPED_COUNTS_SQL,
    "session_proctime_counts": SESSION_PROCTIME_COUNTS_SQL,
    "count_tumble_temps": COUNT_TUMBLE_TEMPS_SQL,
    "count_slide_temps": COUNT_SLIDE_TEMPS_SQL,
    "lateral_split_ids": LATERAL_SPLIT_IDS_SQL,
    "id_length_udf": ID_LENGTH_UDF_SQL,
    "delayed_followups": DELAYED_FOLLOWUPS_SQL,
    "word_tokens": WORD_TOKENS_SQL,
    "word_count_batch": WORD_COUNT_BATCH_SQL,
    "word_count_stream_resume": WORD_COUNT_STREAM_RESUME_SQL,
    "word_count_without_stopword": WORD_COUNT_WITHOUT_STOPWORD_SQL,
    "rolling_word_count": ROLLING_WORD_COUNT_SQL,
    "distinct_words_first_seen": DISTINCT_WORDS_FIRST_SEEN_SQL,
    "word_count_to_index": WORD_COUNT_TO_INDEX_SQL,
    "word_count_to_db": WORD_COUNT_TO_DB_SQL,
    "word_tumble_proctime": WORD_TUMBLE_PROCTIME_SQL,
    "word_slide_proctime": WORD_SLIDE_PROCTIME_SQL,
    "word_session_proctime": WORD_SESSION_PROCTIME_SQL,
    "word_count_tumble": WORD_COUNT_TUMBLE_SQL,
    "word_count_slide": WORD_COUNT_SLIDE_SQL,
    "word_window_apply": WORD_WINDOW_APPLY_SQL,
}
