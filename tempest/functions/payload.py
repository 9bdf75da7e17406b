"""Parsing of raw sensor messages into typed readings.

A message is either a JSON object with members ``id``, ``ts`` and ``temp``
(strings or numbers) or a comma-separated line ``id,ts,temp[,extras...]``.
Everything here is a Spark column expression, so parsing stays inside
whole-stage code generation and scales with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space trimmed around payloads and fields: space, tab, CR, LF.
WHITESPACE = " \t\r\n"

# Reject reasons, in the order the checks are applied.
REJECT_REASONS = ("empty", "bad_json", "too_few_fields", "bad_id", "bad_ts", "bad_temp")

# An optionally signed base-10 integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# In JSON an empty fraction is allowed: unquoted numbers lose it when they are
# read, and quoted ones read alike.
JSON_INTEGER_PATTERN = r"^[+-]?[0-9]+([.]0*)?$"
# A decimal number, with an exponent or without.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# The largest epoch second that a timestamp holds, in either direction.
MAX_EPOCH_SECOND = 2**63 // 1_000_000 - 1
# An object in its usual form, with a number in plain notation for ts and temp, quoted or not. Minus zero isn't
# among them, since a JSON number loses that sign.
PLAIN_OBJECT = (r'^[{]"id":"([A-Za-z0-9_.:-]+)","ts":("?)(0|[1-9][0-9]{0,17})\2,'
                r'"temp":("?)(?!-[0.]+"?[}])(-?(?:0|[1-9][0-9]{0,8})(?:[.][0-9]{1,9})?)\4[}]$')
# A valid line whose id, ts and temp have nothing to trim; further fields may follow.
PLAIN_LINE = r"^[^,\s{][^,\s]*,[0-9]{1,12},-?[0-9]{1,9}([.][0-9]{1,9})?(,|$)"
# JSON scalar kinds accepted for id, ts and temp: strings and numbers.
JSON_SCALAR_PATTERN = r"^(STRING|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _trim(col: Column) -> Column:
    return F.btrim(col, F.lit(WHITESPACE))


def json_member(doc: Column | str, path: str) -> Column:
    """The trimmed text of a string or number in a variant; null for anything else."""
    kind = F.schema_of_variant(F.try_variant_get(doc, path, "variant"))
    return F.when(kind.rlike(JSON_SCALAR_PATTERN), _trim(F.try_variant_get(doc, path, "string")))


def parse_payload_columns(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``reason``, ``id``, ``ts`` and ``temp`` parsed from ``payload``.

    ``reason`` is null for a valid message; otherwise it names the first
    failing check in the order of ``REJECT_REASONS``. The fields are only
    meaningful when the reason is null.

    The parse is staged as successive projections so that the JSON document,
    the split fields and the raw texts are each computed once per row (one
    nested expression would repeat them inside every branch that uses them).
    An object in its usual form is first written as the line that says the
    same, which is much cheaper to read than a JSON document.
    Works on batch and streaming DataFrames. A JSON text with a repeated
    member is ``bad_json``; a ``ts`` that no timestamp can hold is ``bad_ts``.
    """
    keep = df.columns
    text = _trim(F.col(payload))
    staged = df.select(*keep, text.alias("__text"))
    line = F.when(F.col("__text").startswith("{"), F.regexp_replace("__text", PLAIN_OBJECT, "$1,$3,$5")).otherwise(F.col("__text"))
    staged = staged.select(*keep, line.alias("__text"))
    staged = staged.select("*", F.col("__text").rlike(PLAIN_LINE).alias("__plain"))
    is_json = F.col("__text").startswith("{")
    staged = staged.select(
        *keep, "__text", "__plain", is_json.alias("__is_json"),
        # Inside an array with an end mark, text after the object shows up as a further element.
        F.when(is_json, F.try_parse_json(F.concat(F.lit("["), "__text", F.lit(',"end"]')))).alias("__doc"),
        F.when(~is_json, F.split("__text", ",", -1)).alias("__fields"))

    json_text = lambda name: json_member("__doc", f"$[0].{name}")

    n_fields = F.size("__fields")

    def csv_text(i: int) -> Column:
        return F.when(F.col("__plain"), F.get("__fields", i)).when(n_fields >= 3, _trim(F.get("__fields", i)))

    staged = staged.select(
        *keep, "__text", "__plain", "__is_json",
        (~F.coalesce((F.try_variant_get("__doc", "$[1]", "string") == "end")
                     & F.try_variant_get("__doc", "$[2]", "variant").isNull(), F.lit(False))).alias("__doc_null"),
        n_fields.alias("__n_fields"),
        F.when(F.col("__is_json"), json_text("id")).otherwise(csv_text(0)).alias("__id"),
        F.when(F.col("__is_json"), json_text("ts")).otherwise(csv_text(1)).alias("__ts"),
        F.when(F.col("__is_json"), json_text("temp")).otherwise(csv_text(2)).alias("__temp"))

    raw_id, raw_ts, raw_temp = F.col("__id"), F.col("__ts"), F.col("__temp")
    whole = F.when(raw_ts.contains("."), F.regexp_replace(raw_ts, r"[.]0*$", "")).otherwise(raw_ts)
    staged = staged.select("*", whole.try_cast("bigint").alias("__ts_number"), raw_temp.try_cast("double").alias("__temp_value"))
    ts_number, temp_value = F.col("__ts_number"), F.col("__temp_value")
    ts_value = F.when(ts_number.between(-MAX_EPOCH_SECOND, MAX_EPOCH_SECOND), ts_number)
    ts_ok = F.when(F.col("__is_json"), raw_ts.rlike(JSON_INTEGER_PATTERN)).otherwise(raw_ts.rlike(INTEGER_PATTERN)) & ts_value.isNotNull()
    temp_ok = raw_temp.rlike(DECIMAL_PATTERN) & (F.abs(temp_value) < float("inf"))
    is_empty = F.col(payload).isNull() | (F.col("__text") == F.lit(""))
    reason = (
        F.when(F.col("__plain"), F.lit(None))
        .when(is_empty, F.lit("empty"))
        .when(F.col("__is_json") & F.col("__doc_null"), F.lit("bad_json"))
        .when(~F.col("__is_json") & (F.col("__n_fields") < 3), F.lit("too_few_fields"))
        .when(raw_id.isNull() | (raw_id == F.lit("")), F.lit("bad_id"))
        .when(raw_ts.isNull() | ~ts_ok, F.lit("bad_ts"))
        .when(raw_temp.isNull() | ~temp_ok, F.lit("bad_temp"))
    )
    parsed = F.struct(reason.alias("reason"), raw_id.alias("id"), ts_value.alias("ts"),
                      temp_value.alias("temp"))
    # The fields come out of a one-element generator: a later filter on
    # ``reason`` cannot be pushed below it, so it does not re-inline (and
    # re-evaluate) the whole parse inside the filter condition.
    return staged.select(*keep, F.inline(F.array(parsed)))
