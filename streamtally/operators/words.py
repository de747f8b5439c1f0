"""Tokens of feed lines and word counts over arrival windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import split_tokens
from streamtally.operators.windows import window_aggregate


def tokenize(lines: DataFrame, sep: str = " ", line_col: str = "value", with_position: bool = False) -> DataFrame:
    """One row per token of each line, split like Java's ``String.split`` on ``sep``.

    No trimming, case folding or normalization.  With ``with_position`` a
    1-based ``pos`` is added.  The split and explode run inside the scan
    stage; no shuffle.
    """
    keep = [c for c in lines.columns if c != line_col]
    tokens = split_tokens(F.col(line_col), sep)
    if with_position:
        return lines.select(*keep, F.posexplode(tokens).alias("pos", "word")).withColumn(
            "pos", (F.col("pos") + 1).cast("int"))
    return lines.select(*keep, F.explode(tokens).alias("word"))


def word_count_tumbling(lines: DataFrame, size: str = "1 second", sep: str = " ") -> DataFrame:
    """Tokens per word per fixed arrival window."""
    words = tokenize(lines.select("arrival_ts", "value"), sep)
    return window_aggregate(words, ["word"], "arrival_ts", size, [F.count(F.lit(1)).alias("count")])


def word_count_sliding(lines: DataFrame, size: str = "2 seconds", every: str = "1 second",
                       sep: str = ",") -> DataFrame:
    """Tokens per word over overlapping arrival windows (each token in size/every windows)."""
    words = tokenize(lines.select("arrival_ts", "value"), sep)
    return window_aggregate(words, ["word"], "arrival_ts", size, [F.count(F.lit(1)).alias("count")],
                            slide=every)


def word_count_total(lines: DataFrame, sep: str = " ") -> DataFrame:
    """Tokens per word over the whole feed."""
    return tokenize(lines.select("value"), sep).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def heavy_hitters(lines: DataFrame, size: str = "1 hour", share: float = 0.01, sep: str = " ") -> DataFrame:
    """Words that make up at least ``share`` of each window's tokens, with exact counts.

    Counting per (window, word) aggregates map-side before the shuffle, so a
    heavy head collapses to one partial row per task; the per-window totals
    are a second small aggregate joined back.  Exact counts satisfy any
    approximate bound.
    """
    counts = word_count_tumbling(lines, size, sep)
    totals = counts.groupBy("window_start").agg(F.sum("count").alias("_n"))
    return (counts.join(totals, "window_start")
                  .filter(F.col("count") >= F.lit(share) * F.col("_n"))
                  .select("window_start", "word", "count"))
