"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.session import checkpoint_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BROADCAST_ROWS = 2_000_000
ARROW_ROWS = 1000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    # lower() is several times faster and does the same on plain ASCII.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def split_part(doc_id: Column, parts: int) -> Column:
    """The stable part (0 to ``parts`` - 1) that an id falls in; null for a null id."""
    return F.crc32(doc_id.cast("string")) % parts


@contextmanager
def _arrow_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand at most ``rows`` rows at once to Python; texts are long, and a batch is held several times over."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def hand_over_few_rows(spark: SparkSession) -> None:
    """From now on, hand at most ``ARROW_ROWS`` rows at once to Python in this session; a lower setting stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(setting))
    if not 0 < now <= ARROW_ROWS:
        spark.conf.set(setting, str(ARROW_ROWS))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint folder, so later uses read it and do not recompute it."""
    checkpoint_root(df.sparkSession)
    with _arrow_rows(df.sparkSession, ARROW_ROWS):
        written = df.checkpoint(eager=True)
    # Spark deletes the shuffle files of finished steps when the driver's JVM collects what refers to them.
    df.sparkSession._jvm.System.gc()
    return written


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a materialized join side for broadcast if it has at most ``max_rows`` rows; else Spark shuffles it."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), F.lit(0))


def running_totals(lengths: Column, block: int = 128) -> Column:
    """For each element of an integer array, the sum of those before it.

    Sums within blocks are added to sums over blocks, so an array of a million elements stays cheap.
    """
    def total(xs: Column) -> Column:
        return F.aggregate(xs, F.lit(0).cast("long"), lambda a, x: a + x)

    def before(xs: Column) -> Column:
        """Running totals of a short array."""
        return F.transform(xs, lambda _, i: total(F.slice(xs, F.lit(1), i)))

    def add(blocks: Column) -> Column:
        return F.flatten(F.zip_with(blocks, let(F.transform(blocks, total), before),
                                    lambda xs, at: F.transform(before(xs), lambda x: x + at)))

    def cut(xs: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(xs) - 1) / block).cast("int"))
        return F.when(F.size(xs) > 0, let(F.transform(starts, lambda b: F.slice(xs, b * block + 1, F.lit(block))), add)) \
            .otherwise(F.array().cast("array<bigint>"))

    return let(lengths, cut)


def sliding(values: Column, width: int, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` over every ``width`` neighbours of an array; empty if it has fewer elements.

    Spans of 2, 4, 8, ... elements are joined pairwise and the last two may overlap, so ``join`` must allow
    that: a minimum does, and so does a hash of two hashes.
    """
    def step(xs: Column, by: int) -> Column:
        return let(xs, lambda x: F.zip_with(F.slice(x, F.lit(1), F.greatest(F.size(x) - by, F.lit(0))),
                                            F.slice(x, F.lit(by + 1), F.size(x)), join))

    done = 1
    while done < width:
        by = min(done, width - done)
        values, done = step(values, by), done + by
    return values
