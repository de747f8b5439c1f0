"""Find secrets in text: credential patterns, plus tokens that a battery of randomness tests takes for keys.

Patterns find assignments (``password = ...``), cloud access keys and long hexadecimal strings.  The
battery looks at every other long token.  It infers the token's encoding (upper-case hexadecimal,
base32 or base36 in either case, base62 or base64) from its characters, and a token is reported if it
passes two kinds of test:

* *Looks random.*  A chi-squared test of the alphabet's quarters, a runs test about the alphabet's
  middle and the lag-1 serial correlation do not, together, contradict uniform random characters.
* *Does not look written.*  The ratio of the token's likelihood under ordinary writing and under
  random characters bounds the p-value of ordinary writing (Markov's inequality).  It falls with the
  length, so short tokens need more evidence.  The Benjamini-Hochberg rule over all tokens of the
  corpus keeps the expected share of false reports at or below ``false_share``.

Everything runs as DataFrame expressions.  Offsets count code points; ends are exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.common import let, running_totals, table

# Kind, pattern, group whose length counts, least length.
PATTERNS = [
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
CAPITALS, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
LETTERS = CAPITALS.lower()
BASE64 = CAPITALS + LETTERS + DIGITS + "+/"
# Shares of characters in ordinary writing.  In one case, letters tell by how common they are; digits are 5 %.
ONE_CASE = {"aeinorst": 0.59, "bcdfghlmpu": 0.27, "jkqvwxyz": 0.09, DIGITS: 0.05}
SHOUTED = {kind.upper(): share for kind, share in ONE_CASE.items()}
# Pattern, alphabet and writing of each encoding, from the narrowest.
ENCODINGS = [
    ("^[0-9A-F]+$", DIGITS + "ABCDEF", {"ABCDEF": 0.95, DIGITS: 0.05}),
    ("^[A-Z2-7]+$", CAPITALS + "234567", SHOUTED),
    ("^[a-z2-7]+$", LETTERS + "234567", ONE_CASE),
    ("^[A-Z0-9]+$", CAPITALS + DIGITS, SHOUTED),
    ("^[a-z0-9]+$", LETTERS + DIGITS, ONE_CASE),
    ("^[A-Za-z0-9]+$", BASE64[:62], {LETTERS: 0.87, CAPITALS: 0.08, DIGITS: 0.05}),
    ("", BASE64, {LETTERS: 0.85, CAPITALS: 0.08, DIGITS: 0.05, "+/_-": 0.02}),
]
RANDOM_LIMIT = 20.52  # the upper 0.1 % point of chi-squared with 5 degrees of freedom
SPAN = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def _spans(text: Column, found: Column, pattern: str, rank: int, kind: str) -> Column:
    """Where the matches ``found`` of ``pattern`` lie; the text between matches gives the offsets."""
    def place(x: Column, at: Column) -> Column:
        start = at + x["gap"]
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), (start + x["size"]).alias("end"))

    # Each match with the text before it; what follows the last match is left out.
    sizes = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size")))
    spans = let(sizes, lambda xs: F.zip_with(
        xs, running_totals(F.transform(xs, lambda x: x["gap"] + x["size"])), place))
    return F.when(F.size(found) > 0, spans.cast(SPAN)).otherwise(F.array().cast(SPAN))


def _by_encoding(token: Column, value: Callable[[str, dict[str, float]], Column]) -> Column:
    """``value`` of the narrowest encoding that has all the token's characters."""
    return F.coalesce(*[F.when(token.rlike(pattern), value(alphabet, writing)) for pattern, alphabet, writing in ENCODINGS])


def _written(token: Column) -> Column:
    """Upper bound of log10 of the p-value that ordinary writing made the token."""
    def bound(alphabet: str, writing: dict[str, float]) -> Column:
        # For each kind of character, how much likelier it is among random characters than in writing.
        return -sum((F.length(F.regexp_replace(token, f"[^{kind}]", "")) * F.lit(math.log10(sum(c in kind for c in alphabet) / len(alphabet) / share))
                     for kind, share in writing.items()), F.lit(0.0))

    return F.least(F.lit(0.0), F.when(token.rlike("^[0-9]+$"), 0.0).otherwise(_by_encoding(token, bound)))


def _battery(token: Column) -> Column:
    """Sum of the three tests' statistics: chi-squared with 5 degrees of freedom if characters are random."""
    alphabet = _by_encoding(token, lambda alphabet, _: F.lit(alphabet))
    chars = F.array_remove(F.split(F.translate(token, "-_", "+/"), ""), "")
    return let(F.transform(chars, lambda c: (F.instr(alphabet, c) - 0.5) / F.length(alphabet)), _statistic)


def _statistic(values: Column) -> Column:
    """The battery's sum for characters given as evenly spaced numbers between 0 and 1."""
    n = F.size(values).cast("double")

    def total(xs: Column) -> Column:
        return F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)

    def quarter(q: int) -> Column:
        return F.size(F.filter(values, lambda v: F.floor(v * 4) == q))

    uniform = sum(((quarter(q) - n / 4) * (quarter(q) - n / 4) for q in range(4)), F.lit(0.0)) / (n / 4)
    pairs = F.zip_with(F.slice(values, F.lit(1), F.size(values) - 1), F.slice(values, F.lit(2), F.size(values) - 1),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = F.size(F.filter(pairs, lambda p: (p["a"] < 0.5) != (p["b"] < 0.5))) - (n - 1) / 2
    # Values of random characters have mean 1/2 and variance 1/12.
    serial = total(F.transform(pairs, lambda p: (p["a"] - 0.5) * (p["b"] - 0.5))) * 12
    return uniform + changes * changes / ((n - 1) / 4) + serial * serial / (n - 1)


def _cut(docs: DataFrame, text: str, false_share: float) -> float:
    """The Benjamini-Hochberg limit of log10 p over all tokens of the corpus, on a scale of whole powers of ten."""
    tokens = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(TOKEN), F.lit(0))).alias("token"))
    bins = {r["p"]: r["n"] for r in tokens.groupBy(F.greatest(F.ceil(_written(F.col("token"))), F.lit(-60)).alias("p"))
            .agg(F.count("*").alias("n")).collect()}  # at most 61 rows
    kept = 0
    cut = -math.inf
    for p in sorted(bins):
        kept += bins[p]
        if 10.0 ** p * sum(bins.values()) <= false_share * kept:
            cut = float(p)
    return cut


def find_secrets(docs: DataFrame, text: str = "text", false_share: float = 0.01) -> DataFrame:
    """Add ``secrets``, the spans found in column ``text``: an array of (start, rank, kind, end) in text order.

    Null and empty texts have none.  Pattern matches are taken from the left without overlap for each kind;
    spans of different kinds may overlap.  Tokens that the battery reports (kind ``random``) touch no other
    span.  Equal texts always get equal spans; the false-discovery limit depends on the whole of ``docs``.
    Any other columns are kept; one named ``secrets`` is replaced.
    """
    cut = _cut(docs, text, false_share)
    body = F.coalesce(F.col(text), F.lit(""))
    found = {kind: F.regexp_extract_all(body, F.lit(pattern), F.lit(0)) for kind, pattern, _, _ in PATTERNS}
    found["random"] = F.regexp_extract_all(body, F.lit(TOKEN), F.lit(0))
    out = docs.withColumn("secrets", F.struct(*[x.alias(kind) for kind, x in found.items()]))
    parts = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        spans = _spans(body, F.col("secrets")[kind], pattern, rank, kind)
        if group:
            spans = _long_enough(spans, F.regexp_extract_all(body, F.lit(pattern), F.lit(group)), least)
        parts.append(spans)
    tokens = F.col("secrets")["random"]
    random = let(tokens, lambda ts: F.filter(_spans(body, ts, TOKEN, len(PATTERNS), "random"), lambda _, i: _is_key(F.get(ts, i), cut)))
    none = F.array().cast(SPAN)
    out = out.withColumn("secrets", F.struct(
        F.flatten(F.array(*parts)).alias("base"),
        F.when(F.exists(tokens, lambda t: _is_key(t, cut)), random).otherwise(none).alias("random")))
    base = F.col("secrets")["base"]
    apart = F.filter(F.col("secrets")["random"], lambda r: ~F.exists(base, lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return out.withColumn("secrets", F.array_sort(F.concat(base, apart)))


def _long_enough(spans: Column, groups: Column, least: int) -> Column:
    """The spans whose group has at least ``least`` characters."""
    return let(spans, lambda xs: F.when(F.size(xs) > 0, let(groups, lambda gs: F.filter(xs, lambda _, i: F.length(F.get(gs, i)) >= least))).otherwise(xs))


def _is_key(token: Column, cut: float) -> Column:
    return F.when(_written(token) <= cut, _battery(token) <= RANDOM_LIMIT).otherwise(False)


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "<secret>") -> DataFrame:
    """Replace each secret in column ``text`` by ``mask``; overlapping secrets become one.  Null stays null."""
    found = find_secrets(docs, text)
    # Text between secrets starts at the furthest end so far.
    state = F.aggregate(
        "secrets", F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at")),
        lambda a, s: F.when(s["start"] < a["at"], F.struct(a["done"].alias("done"), F.greatest(a["at"], s["end"]).alias("at")))
        .otherwise(F.struct(F.concat(a["done"], F.substring(F.col(text), (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")), F.lit(mask)).alias("done"),
                            s["end"].alias("at"))),
        lambda a: F.concat(a["done"], F.substring(F.col(text), (a["at"] + 1).cast("int"), F.length(F.col(text)))))
    return found.withColumn(text, F.when(F.size("secrets") > 0, state).otherwise(F.col(text))).drop("secrets")


def span_list(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    secrets = F.col("secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(secrets, lambda s: s["rank"] < len(PATTERNS))
    return found.select("doc_id", *[count(kind) for kind, *_ in PATTERNS], F.sha2(span_list(base), 256).alias("base_sha256"), span_list(secrets).alias("spans"))
