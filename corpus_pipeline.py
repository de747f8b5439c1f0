"""Prepare a corpus of documents for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what it keeps with the columns of ``documents``; the last
returns token ids.  ``run`` writes each stage's result as Parquet and reads it again for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.common import hand_over_few_rows, materialize, small_side, table
from streamtally.llm.decontamination import flag_contaminated
from streamtally.llm.jaccard_join import similar_groups
from streamtally.llm.language_id import UNKNOWN, identify_language, learn_filters
from streamtally.llm.secret_scan import mask_secrets
from streamtally.llm.sentencepiece_fst import tokenize
from streamtally.session import checkpoint_root

LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the corpus's languages."""
    hand_over_few_rows(spark)
    found = identify_language(docs, learn_filters(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word shingles are at least 80 % alike."""
    # Another scan of ``docs`` may be split differently and number its rows anew, so the numbers are written with the rows.
    folder = f"{checkpoint_root(spark).rstrip('/')}/rows-{uuid.uuid4().hex}"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = similar_groups(rows.select("_row", "text"), "_row", size=5, limit=0.8)
    copies = small_side(materialize(groups.where("_row <> component_id").select("_row")))
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more of the words are passages of the benchmark."""
    return flag_contaminated(docs, table(spark, data_dir, "benchmark")).where(~F.col("contaminated")).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts; rows of (doc_id, n_tokens, token_ids, exact)."""
    hand_over_few_rows(spark)
    return tokenize(docs)


STAGES = [
    ("language", keep_known_languages),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_benchmark_copies),
    ("secrets", hide_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; results of the stages lie under the session's checkpoint folder."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
