"""Document fingerprints that survive edits, by I-Match over randomised lexicon subsets.

The lexicon holds the terms whose document frequency lies in a band: common terms say nothing of a document,
rare ones are often misspellings.  It is divided at random into many disjoint subsets.  A document's distinct
lexicon terms that fall in one subset are sorted and hashed together, so a subset's hash changes only if an
edit adds or removes one of its terms.  The number of subsets follows the document's number of terms (the next
two powers of two), which leaves one or two terms to a subset, and the first ``PRINTS`` subsets are hashed.
Where many texts are near copies their terms are too common for the lexicon, so such texts are also hashed by their own
rarer terms.

Terms are hashed to ``SLOTS`` slots, so the lexicon is a bit set of fixed size at any size of corpus.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.common import let, table
from streamtally.llm.decontamination import words

SLOTS = 1 << 18
PRINTS = 32
WIDTH = 4  # hexadecimal digits of one subset's hash
EMPTY = "-" * WIDTH
FEW = 0.25  # a text has few lexicon terms if they are a smaller share of its terms; about half is usual


def _slots(text: Column) -> Column:
    return F.array_distinct(F.transform(words(text), lambda w: F.pmod(F.xxhash64(w), F.lit(SLOTS)).cast("int")))


def lexicon(docs: DataFrame, text: str = "text", least: float = 0.001, most: float = 0.05) -> Column:
    """Two bit sets of slots, one after the other, as a literal array of bit words.

    The first has the lexicon: slots whose share of the texts lies between ``least`` and ``most``.  The second has the
    slots that over half of the texts hold.  Equal texts count once, so copies do not make their terms common.
    """
    digest = F.md5(F.col(text))
    once = docs.select(digest.alias("digest"), _slots(F.col(text)).alias("slots")).dropDuplicates(["digest"])
    counts = once.select(F.explode("slots").alias("slot")).groupBy("slot").count()
    n = docs.select(digest).distinct().count()

    def bits(chosen: Column) -> Column:
        return F.bit_or(F.when(chosen, F.expr("shiftleft(1L, cast(slot % 64 as int))")).otherwise(F.lit(0).cast("long")))

    share = F.col("count") / F.lit(max(n, 1))
    found = counts.groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(
        bits(share.between(least, most)).alias("band"), bits(share > 0.5).alias("common")).collect()  # at most SLOTS / 64 rows
    words_of_bits = np.zeros(SLOTS // 32, np.int64)
    for r in found:
        words_of_bits[r["word"]], words_of_bits[SLOTS // 64 + r["word"]] = r["band"], r["common"]
    return F.lit(words_of_bits)


def _level(terms: Column, doubled: int) -> Column:
    """``<subsets>:<hash of each>`` for one number of subsets."""
    subsets = F.greatest(F.lit(PRINTS), F.pow(F.lit(2.0), F.floor(F.log2(F.size(terms).cast("double"))) + doubled).cast("int"))
    # A key orders terms by subset, then by slot.
    keys = F.filter(F.transform(terms, lambda t: F.pmod(F.xxhash64(t), subsets) * SLOTS + t), lambda k: k < PRINTS * SLOTS)
    hashes = let(F.array_sort(keys), lambda own: F.transform(
        F.sequence(F.lit(0), F.lit((PRINTS - 1) * SLOTS), F.lit(SLOTS)), lambda r: F.filter(own, lambda k: (k >= r) & (k < r + SLOTS))))
    prints = F.transform(hashes, lambda ts: F.when(F.size(ts) == 0, EMPTY).otherwise(F.right(F.concat(F.lit("0" * WIDTH), F.lower(F.hex(F.xxhash64(ts)))), F.lit(WIDTH))))
    return F.concat(subsets.cast("string"), F.lit(":"), F.array_join(prints, ""))


def fingerprint(text: Column, band: Column) -> Column:
    """The fingerprint of a text under a lexicon.

    A text with few lexicon terms, such as one of many near copies, also gets hashes of all its terms but the commonest
    (marked ``own``).  Only a text without terms gets ``0:`` and its MD5.
    """
    def among(terms: Column, first: int, bit: int) -> Column:
        return F.filter(terms, lambda s: F.getbit(F.get(band, F.shiftright(s, 6) + first), s.bitwiseAND(F.lit(63))) == bit)

    def levels(terms: Column, mark: str = "") -> Column:
        return let(terms, lambda t: F.when(F.size(t) > 0, F.concat(F.lit(mark), _level(t, 0), F.lit(f" {mark}"), _level(t, 1))))

    def own(terms: Column) -> Column:
        return levels(let(among(terms, SLOTS // 64, 0), lambda t: F.when(F.size(t) > 0, t).otherwise(terms)), "own")

    both = let(_slots(text), lambda terms: let(among(terms, 0, 1), lambda known: F.when(F.size(terms) > 0, F.concat_ws(
        " ", levels(known), F.when(F.size(known) < FEW * F.size(terms), own(terms))))))
    return F.coalesce(both, F.concat(F.lit("0:"), F.md5(F.coalesce(text, F.lit("")))))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that either document has terms in, where both use as many subsets."""
    def prints(x: Column) -> Column:
        return F.substring_index(x, ":", -1)

    def equal(x: Column, y: Column) -> Column:
        places = F.transform(F.sequence(F.lit(0), F.lit(PRINTS - 1)),
                             lambda i: F.struct(F.substring(prints(x), i * WIDTH + 1, WIDTH).alias("x"), F.substring(prints(y), i * WIDTH + 1, WIDTH).alias("y")))
        used = F.filter(places, lambda p: (p["x"] != EMPTY) | (p["y"] != EMPTY))
        return F.size(F.filter(used, lambda p: p["x"] == p["y"])) / F.greatest(F.size(used), F.lit(1))

    levels = F.flatten(F.transform(F.split(a, " "), lambda x: F.transform(
        F.filter(F.split(b, " "), lambda y: F.substring_index(x, ":", 1) == F.substring_index(y, ":", 1)), lambda y: equal(x, y))))
    return F.when(a == b, 1.0).when(a.startswith("0:") | b.startswith("0:"), 0.0).otherwise(F.coalesce(F.array_max(levels), F.lit(0.0)))


def with_next(docs: DataFrame, order: str, columns: list[str], rows: int = 2000, most: int = 1000) -> DataFrame:
    """Add ``next_<column>``: the values of the row that follows by descending ``order``; the first follows the last.

    Rows are dealt into ranges of ``order`` of about ``rows`` rows (``most`` ranges at most), so no task sorts
    the table.  Each range also gets a copy of the row that follows its last.  Rows of equal ``order`` are sorted by
    the MD5 of their first column; null comes last.
    """
    n = docs.count()
    cuts = docs.select(F.percentile_approx(order, [i / k for i in range(1, k)], 100_000)).first()[0] if (k := min(most, n // rows)) > 1 else None
    cuts = sorted(set(cuts or []))
    bucket = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c <= F.col(order))) if cuts else F.lit(0)
    docs = docs.withColumn("_range", F.when(F.col(order).isNull(), -1).otherwise(bucket))
    tops = docs.groupBy("_range").agg(F.max(order).alias("top")).orderBy(F.desc("_range")).collect()  # one row a range
    above = [tops[i - 1]["_range"] for i in range(len(tops))]
    ranges = docs.sparkSession.createDataFrame([(t["_range"], t["top"], a) for t, a in zip(tops, above)],
                                               f"_range int, _top {dict(docs.dtypes)[order]}, _above int")
    dealt = docs.join(F.broadcast(ranges), "_range")
    copies = F.when(F.col(order).eqNullSafe(F.col("_top")), F.array(F.struct(F.col("_range").alias("range"), F.lit(0).alias("guest")),
                                                                   F.struct(F.col("_above").alias("range"), F.lit(1).alias("guest")))) \
        .otherwise(F.array(F.struct(F.col("_range").alias("range"), F.lit(0).alias("guest"))))
    dealt = dealt.withColumn("_copy", F.explode(copies)).withColumn("_in", F.col("_copy.range")).withColumn("_guest", F.col("_copy.guest"))
    w = Window.partitionBy("_in").orderBy("_guest", F.col(order).desc_nulls_last(), F.md5(F.col(columns[0])))
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(w) for c in columns}).where("_guest = 0")
            .drop("_range", "_top", "_above", "_copy", "_in", "_guest"))


def edited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fingerprints survive an edit: each document against itself with its last third replaced by the start
    of the next document, and against that next document."""
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    band = lexicon(docs)
    docs = with_next(docs.withColumn("fingerprint", fingerprint(F.col("text"), band)), "doc_id", ["text", "fingerprint"])
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    docs = docs.withColumn("edited", F.concat(F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - third),
                                              F.substring(F.col("next_text"), F.lit(1), third)))
    docs = docs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                       fingerprint(F.col("edited"), band).alias("edited_fingerprint"), "next_fingerprint")
    return docs.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
