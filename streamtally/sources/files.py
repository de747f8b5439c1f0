"""Feed folders of text files, read as line streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.schemas import LINE_FEED
from streamtally.storage import stream_parquet


def read_lines(spark: SparkSession, path: str, stream: bool = True) -> DataFrame:
    """One row per line of the UTF-8 text files in ``path``: ``file_name, arrival_ts, value``.

    A line ends at a newline; one carriage return right before it belongs to the line end.  Lines keep all other
    characters, and empty lines count.  ``arrival_ts`` is the time the file was last changed.  A stream reads
    each file once.  Large files are split over many tasks.
    """
    reader = (spark.readStream if stream else spark.read).format("text").option("lineSep", "\n")
    return reader.load(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_modification_time").alias("arrival_ts"),
        F.regexp_replace("value", r"\r\z", "").alias("value"))


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a stored line feed (``file_name, line_no, arrival_ts, line``)."""
    return spark.read.parquet(path).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"),
        F.col("arrival_ts").cast("timestamp").alias("arrival_ts"),
        F.col("line").alias("value"),
    )


def stream_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Stream a stored line feed: new Parquet segments are picked up once each."""
    return stream_parquet(spark, path, LINE_FEED).select("file_name", "line_no", "arrival_ts", F.col("line").alias("value"))
