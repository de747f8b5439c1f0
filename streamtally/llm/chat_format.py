"""Turn dialogues into training texts, one for each participant, by rotating the perspective.

For each participant the whole dialogue is rendered with that speaker as the assistant and all others as
named users, and the spans that a model should learn (the speaker's own words) are listed.  Turns of context
roles (``system``) stay what they are and have no perspective of their own.

A long dialogue is rendered in parts of ``part_turns`` turn numbers, so no task ever holds a whole dialogue.  Each part
opens with the latest earlier turn of every context role, so its instructions stay in force.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.common import running_totals, table

CONTEXT_ROLES = ("system",)


def _name(role: Column) -> Column:
    """The name without characters that end a header; they become %XX, so different names stay different."""
    for c in "%|<>\r\n":
        role = F.replace(role, F.lit(c), F.lit(f"%{ord(c):02X}"))
    return role


def _header(role: Column, speaker: Column, context_roles: tuple[str, ...]) -> Column:
    return F.when(role.isin(*context_roles), F.concat(F.lit("<|"), role, F.lit("|>\n"))) \
        .when(role == speaker, F.lit("<|assistant|>\n")).otherwise(F.concat(F.lit("<|user name="), _name(role), F.lit("|>\n")))


def rotate_perspectives(turns: DataFrame, context_roles: tuple[str, ...] = CONTEXT_ROLES, part_turns: int = 256) -> DataFrame:
    """Rows of (conv_id, speaker, part, n_turns, text, targets) from rows of (conv_id, turn, role, text).

    ``targets`` lists the (start, end) of the speaker's words in ``text``, in code points, end exclusive; it is
    empty in a part where the speaker is silent.  ``n_turns`` counts the part's own turns.  Turns are ordered by number, then role, then text; a repeated row
    counts once and a null number comes first.  A null role is a participant named ``unknown``, a null text is empty.
    Turns without a ``conv_id`` belong to no dialogue and give nothing.  ``<|`` in a text is written ``< |``, so text
    cannot pose as a header.  Other columns are ignored.
    """
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.floor(F.coalesce("turn", F.lit(0)) / part_turns).cast("long").alias("part"), "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"))
    speakers = turns.where(~F.col("role").isin(*context_roles)).select("conv_id", F.col("role").alias("speaker")).distinct()
    turn = F.struct("turn", "role", "text")
    # One short row for each part, so a long dialogue is no large group here.
    latest = turns.groupBy("conv_id", "part").agg(F.array(*[F.max(F.when(F.col("role") == r, turn)) for r in context_roles]).alias("context"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.array(*[F.last(F.get("context", F.lit(i)), ignorenulls=True).over(before) for i in range(len(context_roles))])
    views = latest.select("conv_id", "part", F.array_compact(opening).alias("opening")).join(speakers, "conv_id")
    parts = turns.groupBy("conv_id", "part").agg(F.array_sort(F.collect_set(turn)).alias("turns"))
    views = parts.join(views, ["conv_id", "part"])
    speaker = F.col("speaker")
    rendered = views.withColumn("pieces", F.transform(F.concat("opening", "turns"), lambda t: F.struct(
        _header(t["role"], speaker, context_roles).alias("header"), t["text"].alias("text"), (t["role"] == speaker).alias("own"))))
    sizes = F.transform("pieces", lambda p: F.length(p["header"]) + F.length(p["text"]) + 1)
    spans = F.transform(F.arrays_zip(F.col("pieces").alias("piece"), running_totals(sizes).alias("at")), lambda x: F.struct(
        (x["at"] + F.length(x["piece"]["header"])).alias("start"),
        (x["at"] + F.length(x["piece"]["header"]) + F.length(x["piece"]["text"])).alias("end"), x["piece"]["own"].alias("own")))
    return rendered.select(
        "conv_id", "speaker", "part", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["header"], p["text"], F.lit("\n"))), "").alias("text"),
        F.transform(F.filter(spans, lambda s: s["own"]), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("targets"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored conversation from the perspective of each of its participants."""
    return rotate_perspectives(table(spark, data_dir, "conversations"))
