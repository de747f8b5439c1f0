"""Find benchmark passages in a corpus by winnowing.

A passage is a run of ``window`` words of a benchmark item (the whole item if it has fewer).  Documents and
items are fingerprinted by winnowing: of the hashes of ``GRAM`` words that start in a sliding window, the
smallest is kept.  Texts that share ``window`` words then share a fingerprint at the same place in those
words, whatever surrounds them.  Fingerprints are joined, and each hit is extended: every run of ``window``
words around it is looked up among the passages, and runs that are found are merged.  Items shorter than
``window`` words are fingerprinted whole.

Everything runs as DataFrame expressions.  Fingerprints of the benchmark are broadcast if they are few, and
documents never shuffle but for those with a hit.  A text takes memory in proportion to its length, even if it
repeats one word throughout.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.common import ascii_lower, let, materialize, sliding, small_side, table

WINDOW = 13
GRAM = 6
PLACE = (1 << 30) - 1  # low bits of a fingerprint: where it starts; a string holds fewer words than this
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CASED_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of a to z, digits and non-ASCII characters after A to Z are lower-cased; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def count_words(text: Column) -> Column:
    """The number of ``words``, without making them."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), CASED_SEPARATORS), "")).cast("long")


def _runs(tokens: Column, size: int) -> Column:
    """A hash for every ``size`` neighbouring words."""
    return sliding(F.transform(tokens, lambda w: F.xxhash64(w)), size, lambda a, b: F.xxhash64(a, b))


def _grams(tokens: Column, size: int) -> Column:
    """Hashes of ``size`` words in the high bits, their places (from 0) in the low bits."""
    return F.transform(_runs(tokens, size), lambda h, i: h.bitwiseAND(F.lit(~PLACE)).bitwiseOR(i.cast("long")))


def _fingerprints(tokens: Column, window: int, lengths: list[int]) -> Column:
    """Winnowed fingerprints, and those of all runs of each of ``lengths`` words."""
    gram = min(GRAM, window)
    winnowed = F.array_distinct(sliding(_grams(tokens, gram), window - gram + 1, lambda a, b: F.least(a, b)))
    return F.concat(winnowed, *[_grams(tokens, n) for n in lengths])


def _mark(fingerprint: str) -> Column:
    return F.col(fingerprint).bitwiseAND(F.lit(~PLACE)).alias("mark")


def _extended(tokens: Column, places: Column, window: int, lengths: list[int]) -> Column:
    """(start, end, passage) of each run of words that a fingerprint at one of ``places`` can stand for."""
    def runs(size: int, starts: Column) -> Column:
        return let(_runs(tokens, size), lambda found: F.transform(starts, lambda at: F.struct(
            at.alias("start"), (at + size).alias("end"), F.get(found, at).alias("passage"))))

    slack = window - min(GRAM, window)
    around = F.array_distinct(F.flatten(F.transform(places, lambda at: F.sequence(F.greatest(at - slack, F.lit(0)), at))))
    return F.filter(F.concat(runs(window, around), *[runs(n, places) for n in lengths]), lambda r: r["passage"].isNotNull())


def _covered(runs: Column) -> Column:
    """The number of words in the union of sorted (start, end)."""
    begin = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(runs, begin, lambda a, r: F.struct(
        F.greatest(a["end"], r["end"]).alias("end"),
        (a["n"] + F.greatest(r["end"] - F.greatest(a["end"], r["start"]), F.lit(0))).alias("n")), lambda a: a["n"])


def benchmark_hits(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per distinct text of ``docs`` that holds a passage: ``text_key`` (its MD5), ``n_hit`` words, ``items``.

    ``items`` lists the distinct ids, sorted as strings, of the items with a passage in the text.  Null and
    word-less texts and items hit nothing; repeated items count once.  Passages are told apart by 64-bit hashes.
    """
    items = items.select(F.col(item_id).cast("string").alias("item"), words(F.col(item_text)).alias("item_words"))
    items = materialize(items.where(F.size("item_words") > 0).distinct())
    short = F.size("item_words") < window
    lengths = sorted(r[0] for r in items.where(short).select(F.size("item_words")).distinct().collect())
    by_length = [(items.where(~short), window)] + [(items.where(F.size("item_words") == n), n) for n in lengths]
    passages = small_side(materialize(reduce(DataFrame.unionByName, [
        rows.select("item", F.explode(_runs(F.col("item_words"), n)).alias("passage")) for rows, n in by_length]).distinct()))
    prints = [items.where(~short).select(F.explode(_fingerprints(F.col("item_words"), window, [])).alias("print"))]
    prints += [rows.select(F.explode(_grams(F.col("item_words"), n)).alias("print")) for rows, n in by_length[1:]]
    prints = small_side(materialize(reduce(DataFrame.unionByName, prints).select(_mark("print")).distinct()))

    texts = docs.where(F.col(text).isNotNull()).select(F.md5(text).alias("text_key"), F.col(text).alias("body"))
    marks = texts.select("text_key", F.explode(_fingerprints(words(F.col("body")), window, lengths)).alias("print"))
    marks = marks.select("text_key", _mark("print"), F.col("print").bitwiseAND(F.lit(PLACE)).cast("int").alias("place"))
    found = materialize(marks.join(prints, "mark", "left_semi").groupBy("text_key").agg(F.collect_set("place").alias("places")))

    keys = small_side(found.select("text_key"))
    bodies = texts.join(keys, "text_key", "left_semi").dropDuplicates(["text_key"]).select("text_key", words(F.col("body")).alias("doc_words"))
    runs = bodies.join(found, "text_key").select("text_key", F.explode(_extended(F.col("doc_words"), F.col("places"), window, lengths)).alias("run"))
    runs = materialize(runs.select("text_key", "run.*").join(passages.select("passage"), "passage", "left_semi"))
    n_hit = runs.groupBy("text_key").agg(_covered(F.array_sort(F.collect_set(F.struct("start", "end")))).alias("n_hit"))
    named = runs.select("text_key", "passage").distinct().join(passages, "passage").select("text_key", "item").distinct()
    named = named.groupBy("text_key").agg(F.count("*").alias("n_items"), F.array_sort(F.collect_list("item")).alias("items"))
    return n_hit.join(named, "text_key")


def flag_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW, share: int = 20) -> DataFrame:
    """Add to every row ``n_words``, ``n_hit``, ``n_items``, ``items`` and ``contaminated``.

    A document is contaminated if at least one in ``share`` of its words lies in a benchmark passage.  Columns
    of ``docs`` with one of these names are replaced; all rows stay, repeated ones too.
    """
    added = ["n_words", "n_hit", "n_items", "items", "contaminated"]
    docs = docs.drop(*[c for c in added if c != text])
    hits = small_side(materialize(benchmark_hits(docs, items, text, window=window).withColumnRenamed("text_key", "_key")))
    out = docs.withColumn("_key", F.md5(text)).withColumn("n_words", count_words(F.col(text)))
    out = out.join(hits, "_key", "left").drop("_key")
    out = out.withColumns({"n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "n_items": F.coalesce("n_items", F.lit(0).cast("long")),
                           "items": F.coalesce("items", F.array().cast("array<string>"))})
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark contamination of every document, with a digest of the items found in it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    out = flag_contaminated(docs, table(spark, data_dir, "benchmark"))
    return out.select("doc_id", "n_words", "n_hit", "n_items",
                      F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
