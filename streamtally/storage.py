"""Looking at folders on any file system that Spark reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _at(spark: SparkSession, *path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(*path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if there is no such path."""
    system, folder = _at(spark, path)
    return [s.getPath().getName() for s in system.listStatus(folder) if s.isDirectory()] if system.exists(folder) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether Spark has written the folder to its end."""
    system, mark = _at(spark, path, "_SUCCESS")
    return system.exists(mark)


def stream_parquet(spark: SparkSession, path: str, schema, options: dict | None = None) -> DataFrame:
    """Stream a Parquet table: one file, or a folder in which new files are picked up once each."""
    reader = spark.readStream.schema(schema).options(**(options or {}))
    system, table = _at(spark, path)
    if system.exists(table) and system.getFileStatus(table).isFile():
        # A file stream watches a folder; narrow it to this one file.
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.option("recursiveFileLookup", "true").parquet(path)
