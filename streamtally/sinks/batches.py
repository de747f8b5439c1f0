"""Tables on shared storage that are written in numbered batches and merged as they grow.

Batch ``n`` is the folder ``batch=<n>``.  Writing it again replaces just that folder, so a repeated batch changes
nothing.  Merging writes the combined rows of several neighbouring batches to a folder ``merged=<first>..<last>..<level>..<id>``
of its own.  Readers take a merged folder in place of the batches it covers once it is complete.  Nothing is deleted:
readers that have begun go on with the batches, and a merge that stops half-way is ignored.  16 folders of similar size
make one merge, so a table of ``n`` batches is read from about ``16 log16(n)`` folders, and each row is
written again ``log16(n)`` times.  :func:`unused_folders` names those that a retention job may delete.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.storage import is_complete, list_folders

BATCH = "batch"
FAN_IN = 16


class Folder(NamedTuple):
    """Rows of the batches ``first`` to ``last``; ``level`` counts the merges they went through."""

    first: int
    last: int
    level: int
    path: str


def _folders(spark: SparkSession, path: str) -> list[Folder]:
    root, found = path.rstrip("/"), []
    for name in list_folders(spark, path):
        kind, _, numbers = name.partition("=")
        if kind == BATCH:
            found.append(Folder(int(numbers), int(numbers), 0, f"{root}/{name}"))
        elif kind == "merged":
            first, last, level, _ = numbers.split("..")
            found.append(Folder(int(first), int(last), int(level), f"{root}/{name}"))
    return sorted(found, key=lambda f: (f.first, -f.last, f.path))


def current_folders(spark: SparkSession, path: str, before: int | None = None) -> list[Folder]:
    """The folders that hold all batches, or those numbered below ``before``, once each."""
    chosen: list[Folder] = []
    for folder in _folders(spark, path):
        if before is not None and folder.last >= before or chosen and folder.last <= chosen[-1].last:
            continue
        if folder.level == 0 or is_complete(spark, folder.path):
            chosen.append(folder)
    return chosen


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders whose rows are all in a merged folder; readers that began before the merge may still need them."""
    used = current_folders(spark, path)
    return [f.path for f in _folders(spark, path) if f not in used and any(u.first <= f.first and f.last <= u.last for u in used)]


def write_batch(df: DataFrame, path: str, batch: int) -> None:
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={int(batch)}")


def _read(spark: SparkSession, path: str, folders: list[Folder], schema: str | None) -> DataFrame:
    # A batch has its number in its folder's name, a merged row in a column.
    batches, merged = [f.path for f in folders if f.level == 0], [f.path for f in folders if f.level]
    reader = spark.read.schema(f"{schema}, {BATCH} long") if schema else spark.read
    reads = [reader.parquet(*merged)] if merged else []
    if batches:
        reads.append(reader.option("basePath", path).parquet(*batches).withColumn(BATCH, F.col(BATCH).cast("long")))
    return reads[0] if len(reads) == 1 else reads[0].unionByName(reads[1])


def read_batches(spark: SparkSession, path: str, before: int | None = None, schema: str | None = None) -> DataFrame | None:
    """All rows, each with its ``batch``; None before the first batch.

    Name the columns in ``schema`` if some batches lack a few of them.
    """
    folders = current_folders(spark, path, before)
    return _read(spark, path, folders, schema) if folders else None


def merge_batches(spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame], before: int | None = None,
                  schema: str | None = None) -> list[str]:
    """Merge old batches wherever 16 neighbours of one size have come together; returns the folders written.

    ``combine`` brings rows of several batches to fewer rows that mean the same, and keeps a ``batch`` column.
    A job that may repeat its current batch passes that number as ``before``, so that its state without
    the batch stays readable.
    """
    written = []
    while True:
        folders = current_folders(spark, path, before)
        runs = [folders[i:i + FAN_IN] for i in range(len(folders) - FAN_IN + 1)]
        ready = [r for r in runs if len({f.level for f in r}) == 1]
        if not ready:
            return written
        run = ready[0]
        target = f"{path.rstrip('/')}/merged={run[0].first}..{run[-1].last}..{run[0].level + 1}..{uuid.uuid4().hex[:12]}"
        combine(_read(spark, path, run, schema)).write.parquet(target)
        written.append(target)
