"""Declared schemas for messages, envelopes and dimensions.

Schemas are applied on read and never inferred.  JSON leaves are first read as
text so that numbers given as strings, exponents and out-of-range integers can be
coerced by explicit rules (see ``streamtally.functions.coerce``).
"""

from pyspark.sql import types as T

# Label names of a metric sample, in the order of the sample's label record.
LABEL_NAMES = [
    "name", "business", "city", "device", "hostname", "instance",
    "isp", "job", "port", "sn", "status", "uid",
]

LABELS = T.StructType([T.StructField(n, T.StringType()) for n in LABEL_NAMES])

# Every source returns this envelope: the raw message text plus its position.
ENVELOPE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

TRAFFIC = T.StructType([
    T.StructField("labels", LABELS),
    T.StructField("name", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.LongType()),
])

RAW_METRIC = T.StructType([
    T.StructField("labels", LABELS),
    T.StructField("name", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("value", T.StringType()),
])

VISIT = T.StructType([
    T.StructField("timeLong", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("bizID", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("message", T.StringType()),
])

USER_EVENT = T.StructType([
    T.StructField("userID", T.StringType()),
    T.StructField("eventTime", T.StringType()),
    T.StructField("eventType", T.StringType()),
    T.StructField("productID", T.IntegerType()),
])

USER_DOC_FIELDS = ["age", "city", "tier"]

LINE_FEED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

PINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])

def text_fields(names):
    """A struct of text leaves."""
    return T.StructType([T.StructField(n, T.StringType()) for n in names])
