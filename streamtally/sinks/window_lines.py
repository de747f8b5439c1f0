"""Text lines of closed windows: exactly one per window and key, however often a job restarts.

Every batch of a job adds its counts, and says up to which time windows are closed.  Lines are written in slots of a
minute.  When more of a slot's windows close, or records of a partition that is read late change the count of a closed
one, the slot is written anew as a further version, and readers take the newest version of each slot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.sinks.batches import BATCH, merge_batches, read_batches, write_batch
from streamtally.storage import list_folders

SLOT_MS = 60_000
WINDOW = ["window_start", "window_end"]


@dataclass(frozen=True)
class WindowLines:
    """Counts per window and ``keys`` in folder ``out``, and ``line``, the text for each."""

    out: str
    keys: list[str]
    line: Column

    def _sum(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("slot", *WINDOW, *self.keys).agg(F.sum("count").alias("count"), F.max(BATCH).alias(BATCH))

    def add(self, counts: DataFrame, batch: int) -> None:
        """Add the counts of one batch: ``window_start``, ``window_end``, the keys and ``count``."""
        # A window belongs to the slot that its last millisecond lies in.
        slot = F.floor((F.unix_millis("window_end") - 1) / SLOT_MS)
        write_batch(counts.select(slot.alias("slot"), *WINDOW, *self.keys, "count"), f"{self.out}/counts", batch)

    def counts(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Total counts, open windows included, with their lines."""
        rows = self._sum(read_batches(spark, f"{self.out}/counts", before))
        return rows.withColumn("line", self.line).drop("slot", BATCH)

    def _write(self, spark: SparkSession, slots: DataFrame, closed: Column, before: int, version: int) -> None:
        """Write the lines of the ``closed`` windows in ``slots`` as they stand before batch ``before``."""
        slots = slots.select("slot").distinct().persist()
        rows = read_batches(spark, f"{self.out}/counts", before).filter(closed).join(slots, "slot", "left_semi")
        (self._sum(rows).select(self.line.alias("value"), "slot").repartition("slot")
         .write.mode("overwrite").partitionBy("slot").text(f"{self.out}/lines/version={version}"))
        write_batch(slots, f"{self.out}/versions", version)
        slots.unpersist()

    def close(self, spark: SparkSession, closed_ms: int | None, batch: int) -> None:
        """Close the windows that end at or before ``closed_ms`` + 1, and write the lines that this batch closed or changed."""
        progress = f"{self.out}/closed"
        earlier = read_batches(spark, progress, before=batch)
        before = earlier.agg(F.max("closed_ms")).first()[0] if earlier is not None else None
        # This time never falls, even if a partition appears that is far behind.
        now = max((t for t in (before, closed_ms) if t is not None), default=None)
        write_batch(spark.range(1).select(F.lit(now).cast("long").alias("closed_ms")), progress, batch)
        if now is not None:
            last_ms = F.unix_millis("window_end") - 1
            new = F.lit(True) if before is None else (last_ms > before) | (F.col(BATCH) == batch)
            slots = read_batches(spark, f"{self.out}/counts", before=batch + 1).filter((last_ms <= now) & new)
            self._write(spark, slots, last_ms <= now, batch + 1, 2 * batch)
        merge_batches(spark, f"{self.out}/counts", self._sum, batch)
        merge_batches(spark, progress, lambda rows: rows.agg(F.max("closed_ms").alias("closed_ms"), F.max(BATCH).alias(BATCH)), batch)
        merge_batches(spark, f"{self.out}/versions", lambda rows: rows.groupBy("slot").agg(F.max(BATCH).alias(BATCH)), 2 * batch)

    def flush(self, spark: SparkSession) -> None:
        """Close every open window, at the end of the input.  Should more input follow, the lines are brought up to date."""
        progress = read_batches(spark, f"{self.out}/closed")
        if progress is None:
            return
        last, closed = progress.agg(F.max(BATCH), F.max("closed_ms")).first()
        still_open = F.lit(True) if closed is None else F.unix_millis("window_end") - 1 > closed
        self._write(spark, read_batches(spark, f"{self.out}/counts").filter(still_open), F.lit(True), last + 1, 2 * last + 1)

    def lines(self, spark: SparkSession) -> DataFrame:
        """All lines of closed windows, one row each."""
        if not list_folders(spark, f"{self.out}/lines"):
            return spark.createDataFrame([], "line string")
        newest = read_batches(spark, f"{self.out}/versions").groupBy("slot").agg(F.max(BATCH).alias("version"))
        text = spark.read.schema("value string, version long, slot long").option("basePath", f"{self.out}/lines").text(f"{self.out}/lines")
        return text.join(newest, ["slot", "version"], "left_semi").select(F.col("value").alias("line"))
