"""Text-line outputs: one line per result row, one file set per batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import tuple_line


def write_text(df: DataFrame, path: str, line: Column | None = None, batch_id: int | None = None) -> None:
    """Write each row as a text line (a ``(a,b,...)`` tuple unless ``line`` is given).

    With ``batch_id`` the lines go to ``batch=<n>`` under ``path``, overwritten
    on a retry of the same batch.
    """
    text = line if line is not None else tuple_line(*[F.col(c) for c in df.columns])
    target = path if batch_id is None else f"{path.rstrip('/')}/batch={int(batch_id)}"
    df.select(text.alias("value")).write.mode("overwrite").text(target)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text folder written by :func:`write_text` (all batches)."""
    return spark.read.option("recursiveFileLookup", "true").text(path).select(F.col("value").alias("line"))
