"""Tell the language of a text with n-gram filters that hold all languages at once.

Every language has a Bloom filter of the character trigrams that are typical of it.  The filters are
bit-sliced: position ``i`` of one array holds bit ``i`` of all filters, so a few reads give a bit mask of all
languages that contain a trigram.  A text's language is the one that contains most of its trigrams, after the
number that its filter would report by chance is taken off.

Trigram counts come from all labelled texts.  The filters are of bounded size: letters are folded to 64 symbols,
so there are at most 2**18 trigrams, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.common import split_part, table

GRAMS = 1 << 18
HASHES = 3
PIECE = 1 << 21  # bytes of text worked on at once
WORD = 64  # languages in one bit mask
UNKNOWN = "und"
# Letters a to z are 1 to 26 in either case, bytes of other letters 27 to 63, all else is a space.
SYMBOLS = np.array([(b | 32) - 96 if chr(b).isalpha() and b < 128 else 27 + b % 37 if b >= 128 else 0 for b in range(256)], np.int32)


def _trigrams(data: np.ndarray) -> np.ndarray:
    """A number for each trigram of UTF-8 bytes; 0 for those that are mostly space."""
    s = SYMBOLS[data]
    if len(s) < 3:
        return np.zeros(0, np.int32)
    grams = (s[:-2] << 12) | (s[1:-1] << 6) | s[2:]
    grams[((s[:-2] == 0) & (s[1:-1] == 0)) | ((s[1:-1] == 0) & (s[2:] == 0))] = 0
    return grams


def _pieces(text: str | None) -> Iterator[np.ndarray]:
    """The text with a space at either end as bytes, in pieces that overlap by two."""
    data = np.frombuffer(f" {text or ''} ".encode("utf-8", "surrogatepass"), np.uint8)
    for at in range(0, max(len(data) - 2, 1), PIECE):
        yield data[at:at + PIECE + 2]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}

    def hand_over() -> Iterator[pa.RecordBatch]:
        for lang, own in totals.items():
            grams = np.flatnonzero(own[1:]) + 1
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int32()), pa.array(own[grams])],
                                             ["lang", "gram", "n"])
        totals.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if lang not in totals:
                if len(totals) == WORD:  # the counts of one language take 2 MB
                    yield from hand_over()
                totals[lang] = np.zeros(GRAMS, np.int64)
            for piece in _pieces(text.as_py()):
                np.add.at(totals[lang], _trigrams(piece), 1)
    yield from hand_over()


class Filters:
    """Bit-sliced Bloom filters, commonest language first; each row of ``slices`` serves 64 languages."""

    def __init__(self, langs: list[str], grams: np.ndarray, words: np.ndarray, masks: np.ndarray):
        """Language ``64 * words[i] + bit`` contains ``grams[i]`` if ``masks[i]`` has that bit."""
        self.langs = langs
        self.size = 1 << max(10, int(8 * len(grams)).bit_length())
        self.slices = np.zeros((-(-len(langs) // WORD), self.size), np.uint64)
        for places in self._places(grams):
            np.bitwise_or.at(self.slices, (words, places), masks)
        # Share of absent trigrams that each filter reports.
        self.chance = np.array([self.has(self.slices, i).mean() ** HASHES for i in range(len(langs))])

    @staticmethod
    def has(masks: np.ndarray, lang: int) -> np.ndarray:
        return (masks[lang // WORD] >> np.uint64(lang % WORD)) & np.uint64(1)

    def _places(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        x = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for i in range(HASHES):
            yield ((x >> np.uint64(8 + 14 * i)) ^ (x >> np.uint64(40))) & np.uint64(self.size - 1)

    def languages(self, grams: np.ndarray) -> np.ndarray:
        """For each trigram the masks of all languages that contain it."""
        first, *rest = self._places(grams)
        out = self.slices[:, first]
        for places in rest:
            out = out & self.slices[:, places]
        return out


def learn_filters(docs: DataFrame, text: str = "text", lang: str = "lang", typical: float = 0.5) -> Filters:
    """Filters from all rows with a language.

    A language contains a trigram if it uses it at least ``typical`` times as often as the language that uses it
    most.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = known.mapInArrow(_counts, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).cache()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "lang").collect()  # one row a language
    langs = [r["lang"] for r in totals]
    if not langs:
        counts.unpersist()
        return Filters([], np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    order = docs.sparkSession.createDataFrame([(r["lang"], i, float(r["total"])) for i, r in enumerate(totals)], "lang string, bit int, total double")
    rated = counts.join(F.broadcast(order), "lang").withColumn("rate", F.col("n") / F.col("total"))
    rated = rated.withColumn("top", F.max("rate").over(Window.partitionBy("gram"))).where((F.col("rate") >= typical * F.col("top")) & (F.col("n") > 1))
    # At most GRAMS rows for every 64 languages.
    rows = rated.groupBy("gram", F.expr(f"bit div {WORD}").alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, bit % {WORD}))").alias("mask")).toPandas()
    counts.unpersist()
    return Filters(langs, rows["gram"].to_numpy(np.int64), rows["word"].to_numpy(np.int64), rows["mask"].to_numpy(np.int64).view(np.uint64))


def _predict(filters: Filters):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_langs = len(filters.langs)
        masks = filters.languages(np.arange(GRAMS)) if n_langs else None
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(batch.schema.get_field_index("_text")):
                text = text.as_py()
                if not n_langs or not text or not any(map(str.isalpha, text)):
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                found, n = np.zeros(n_langs), 0
                for piece in _pieces(text):
                    grams = _trigrams(piece)
                    own = masks[:, grams[grams > 0]]
                    n += own.shape[1]
                    found += [np.count_nonzero(own[i // WORD] & np.uint64(1 << i % WORD)) for i in range(n_langs)]
                found = np.maximum(found - filters.chance * n, 0) / (1 - filters.chance)
                best = int(found.argmax())
                langs.append(filters.langs[best])
                scores.append(float(min(1.0, found[best] / n)) if n else 0.0)
            yield pa.RecordBatch.from_arrays(
                [c for c, f in zip(batch.columns, batch.schema) if f.name != "_text"] + [pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                [f.name for f in batch.schema if f.name != "_text"] + ["lang_pred", "score"])
    return run


def identify_language(docs: DataFrame, filters: Filters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the text's trigrams that the language contains.

    Only the text is looked at.  A null text or one without a letter gets ``und`` and 0; ties go to the commoner
    language.  Columns with these two names are replaced, all others and all rows are kept.
    """
    docs = docs.drop(*[c for c in ("lang_pred", "score") if c != text])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.withColumn("_text", F.col(text)).mapInArrow(_predict(filters), f"{schema}, lang_pred string, score double")


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", F.coalesce(split_part(F.col("doc_id"), 5) == 0, F.lit(True)).alias("held_out"))
    filters = learn_filters(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), filters).select("doc_id", "held_out", "lang_pred", "score")
