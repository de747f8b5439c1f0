"""Decoders from raw message envelopes to typed records.

One ``from_json`` per message with a narrow, declared schema of text leaves, then
explicit coercions.  Everything stays in whole-stage codegen: no Python runs per
row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.coerce import (
    absent_message, integer_or_null, truncated_long, utc_timestamp,
)
from streamtally.schemas import LABELS, text_fields

# Labels in any other form than an object are null; the other fields are read all the same.
METRIC = T.StructType([T.StructField("labels", LABELS), *text_fields(["name", "timestamp", "value"])])

# Reasons a metric message is not a usable traffic sample, in the order checked.
REASONS = ["absent", "malformed", "no_labels", "bad_timestamp", "bad_value"]


def materialize(df: DataFrame, names: list[str]) -> DataFrame:
    """Fix ``names`` as computed columns that later filters cannot be pushed beneath.

    Catalyst pushes a filter below the projection that defines its columns by
    substituting their expressions, so a filter on a decoded field would parse
    the message again for every reference.  A one-element ``inline`` is a
    generator, which filters on its output do not cross: the message is parsed
    exactly once per row.  It is a per-row step in the same stage, no shuffle.
    """
    keep = [c for c in df.columns if c not in names]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(n) for n in names]))))


def with_message(df: DataFrame, fields, value_col: str = "value") -> DataFrame:
    """Add ``_msg``, the parsed ``fields`` of the message (names of text leaves, or a schema), and ``_obj``: is it a JSON object?

    The message is parsed once, as the content of an array: more text after a value is then an error, and a second value
    a second element.
    """
    schema = fields if isinstance(fields, T.StructType) else text_fields(fields)
    wrapped = F.concat(F.lit("["), F.col(value_col), F.lit("]"))
    out = materialize(df.withColumn("_all", F.from_json(wrapped, T.ArrayType(schema), {"allowSingleQuotes": "false"})), ["_all"])
    return out.select(*df.columns, F.get("_all", F.lit(0)).alias("_msg"),
                      F.coalesce((F.size("_all") == 1) & F.get("_all", F.lit(0)).isNotNull(), F.lit(False)).alias("_obj"))


def with_metric_fields(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded metric fields and a ``_reason`` (null for a good sample).

    Adds ``_labels``, ``_name``, ``_timestamp`` (UTC) and ``_value`` (bigint,
    truncated toward zero).  Each message is parsed once, labels and all.
    """
    value = F.col(value_col)
    out = with_message(df, METRIC, value_col)
    out = out.select("*", F.col("_msg.labels").alias("_labels"), F.col("_msg.name").alias("_name"),
                     utc_timestamp(F.col("_msg.timestamp")).alias("_timestamp"), truncated_long(F.col("_msg.value")).alias("_value"))
    reason = (
        F.when(absent_message(value), F.lit("absent"))
        .when(~F.col("_obj"), F.lit("malformed"))
        .when(F.col("_labels").isNull(), F.lit("no_labels"))
        .when(F.col("_timestamp").isNull(), F.lit("bad_timestamp"))
        .when(F.col("_value").isNull(), F.lit("bad_value"))
    )
    out = out.withColumn("_reason", reason)
    return materialize(out.select(*df.columns, "_labels", "_name", "_timestamp", "_value", "_reason"),
                       ["_labels", "_name", "_timestamp", "_value", "_reason"])


def decode_traffic(df: DataFrame, on_error: str = "drop") -> DataFrame:
    """Decode metric messages into traffic samples, keeping the envelope columns.

    A good sample is a JSON object with object ``labels``, a usable
    ``timestamp`` and a usable ``value``.  ``on_error="drop"`` drops the rest;
    ``on_error="fail"`` drops absent messages silently and fails the job on
    any other bad message.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    out = with_metric_fields(df)
    keep = F.col("_reason").isNull()
    if on_error == "fail":
        bad = F.col("_reason").isNotNull() & (F.col("_reason") != F.lit("absent"))
        message = F.concat(
            F.lit("bad metric message ("), F.col("_reason"), F.lit(") at partition "),
            F.col("partition").cast("string"), F.lit(" offset "), F.col("offset").cast("string"))
        keep = F.when(bad, F.raise_error(message).cast("boolean")).otherwise(keep)
    passthrough = [c for c in df.columns if c != "value"]
    return out.filter(keep).select(
        *passthrough,
        F.col("_labels").alias("labels"),
        F.col("_name").alias("name"),
        F.col("_timestamp").alias("timestamp"),
        F.col("_value").alias("value"),
    )


def quarantine_metrics(df: DataFrame) -> DataFrame:
    """Metric messages that fail decoding, with the first reason that applies."""
    out = with_metric_fields(df)
    return out.filter(F.col("_reason").isNotNull()).select(*df.columns, F.col("_reason").alias("reason"))


def decode_raw_metrics(df: DataFrame) -> DataFrame:
    """Decode metric messages into the raw shape, keeping time and value as text.

    Keeps records whose value is a JSON object; ``labels`` is null when it is
    missing or not an object.
    """
    out = with_message(df, METRIC).filter(F.col("_obj"))
    passthrough = [c for c in df.columns if c != "value"]
    return out.select(
        *passthrough,
        F.col("_msg.labels").alias("labels"),
        F.col("_msg.name").alias("name"),
        F.col("_msg.timestamp").alias("timestamp"),
        F.col("_msg.value").alias("value"),
    )


def project_labels(df: DataFrame, labels=("isp", "business")) -> DataFrame:
    """Flatten chosen labels of decoded traffic beside its value."""
    keep = [c for c in df.columns if c not in ("labels", "name", "timestamp", "value")]
    return df.select(*keep, *[F.col(f"labels.{n}").alias(n) for n in labels], "value")


def event_time_from_text(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``event_ms`` from each metric message's ``timestamp`` text.

    0 for an absent message; the instant in epoch ms for usable text (zone-less
    read as UTC); null otherwise.
    """
    value = F.col(value_col)
    out = with_message(df, ["timestamp"], value_col)
    ts = utc_timestamp(F.col("_msg.timestamp"))
    event_ms = F.when(absent_message(value), F.lit(0).cast("bigint")).otherwise(
        F.when(F.col("_obj"), F.unix_millis(ts)))
    return out.withColumn("event_ms", event_ms).drop("_msg", "_obj")


def decode_visits(df: DataFrame, on_error: str = "drop") -> DataFrame:
    """Decode visit messages into ``timeLong, name, bizID, time, message``.

    Keeps JSON objects (``{}`` included).  ``timeLong`` is a JSON integer or
    integer text, 0 when missing, null or unusable.  With ``on_error="fail"``
    a message that is present but not a JSON object fails the job.
    """
    value = F.col("value")
    out = with_message(df, ["timeLong", "name", "bizID", "time", "message"])
    keep = F.col("_obj")
    if on_error == "fail":
        bad = ~F.col("_obj") & ~absent_message(value)
        keep = F.when(bad, F.raise_error(F.lit("malformed visit message")).cast("boolean")).otherwise(keep)
    passthrough = [c for c in df.columns if c != "value"]
    return out.filter(keep).select(
        *passthrough,
        F.coalesce(integer_or_null(F.col("_msg.timeLong")), F.lit(0).cast("bigint")).alias("timeLong"),
        F.col("_msg.name").alias("name"),
        F.col("_msg.bizID").alias("bizID"),
        F.col("_msg.time").alias("time"),
        F.col("_msg.message").alias("message"),
    )


def event_time_from_millis(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``event_ms`` from each visit message's ``timeLong``.

    0 for an absent message or a missing/null field, null for a malformed
    message or one that is not a JSON object.
    """
    value = F.col(value_col)
    out = with_message(df, ["timeLong"], value_col)
    event_ms = (F.when(absent_message(value), F.lit(0).cast("bigint"))
                .when(F.col("_obj"),
                      F.coalesce(integer_or_null(F.col("_msg.timeLong")), F.lit(0).cast("bigint"))))
    return out.withColumn("event_ms", event_ms).drop("_msg", "_obj")


def drop_absent_messages(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Keep messages that decode to a JSON object (``{}`` included), unchanged."""
    return with_message(df, [], value_col).filter(F.col("_obj")).drop("_msg", "_obj")


def extract_user_events(df: DataFrame) -> DataFrame:
    """Pick ``userID, eventTime, eventType, productID`` from each message.

    One row out per row in: a malformed or absent message gives four nulls, and
    a bad ``productID`` (not an integer, or beyond 32 bits) leaves the others.
    """
    out = with_message(df, ["userID", "eventTime", "eventType", "productID"])
    ok = F.col("_obj")
    passthrough = [c for c in df.columns if c != "value"]
    return out.select(
        *passthrough,
        F.when(ok, F.col("_msg.userID")).alias("userID"),
        F.when(ok, F.col("_msg.eventTime")).alias("eventTime"),
        F.when(ok, F.col("_msg.eventType")).alias("eventType"),
        F.when(ok, integer_or_null(F.col("_msg.productID"), "int")).alias("productID"),
    )


def filter_valid_events(df: DataFrame) -> DataFrame:
    """Keep user events with a ``productID``; nothing else is checked."""
    return df.filter(F.col("productID").isNotNull())


def purchases(df: DataFrame) -> DataFrame:
    """User events of type ``purchase``, in any case, with a usable product id."""
    return filter_valid_events(extract_user_events(df)).filter(F.lower("eventType") == "purchase") \
        .select("partition", "offset", "arrival_ts", "userID", "productID")


def named_visits(df: DataFrame) -> DataFrame:
    """Business ids of the visits that name a user."""
    return decode_visits(df).filter(F.col("name").isNotNull()).select("partition", "offset", "arrival_ts", "name", "bizID")


def parse_user_docs(docs: DataFrame) -> DataFrame:
    """User documents to a typed dimension ``doc_id, age, city, tier``.

    ``age`` is a JSON integer or integer text in 32-bit range, else null.
    """
    src = F.from_json(F.col("source"), text_fields(["age", "city", "tier"]))
    return docs.select(
        "doc_id",
        integer_or_null(src["age"], "int").alias("age"),
        src["city"].alias("city"),
        src["tier"].alias("tier"),
    )
