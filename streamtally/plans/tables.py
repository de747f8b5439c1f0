"""Loading the stored inputs of a run from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.session import configure
from streamtally.sources.topic import read_log, spread_splits


def path_of(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored message log (``metric_log``, ``visit_log``, ``user_event_log``) as an envelope."""
    configure(spark)
    return spread_splits(read_log(spark, path_of(data_dir, name)))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any other stored table; timestamp columns are read as ``timestamp``."""
    configure(spark)
    df = spark.read.parquet(path_of(data_dir, name))
    casts = [F.col(f.name).cast("timestamp").alias(f.name) if f.dataType.typeName() == "timestamp_ntz"
             else F.col(f.name) for f in df.schema.fields]
    return df.select(*casts)
