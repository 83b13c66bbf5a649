"""Prepares a document table for language-model training, stage by stage.

Each stage is a function of (spark, docs, data_dir) over all rows that the stage before it
kept.  All stages but the last return the columns of ``documents``; the last one packs the
documents into training sequences.  Every stage's result is written as Parquet to the
cluster's shared folder and read again, so a failure repeats one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytriage.llm import best_fit_packing, contextual_pii, minmax_dedup, perplexity_rules, toxicity
from skytriage.llm.text_tasks import learning_rows
from skytriage.llm.word_tokens import read_vocabulary
from skytriage.sources.tables import new_work_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    labels = read_table(spark, data_dir, "labels").where(learning_rows(F.col("doc_id")))
    scored = toxicity.score(docs, toxicity.fit(docs, labels), docs.columns)
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the length and repetition rules and lie in their language's perplexity band."""
    return perplexity_rules.judge(docs, docs.columns).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, those of 80 % similarity included."""
    return minmax_dedup.without_near_duplicates(docs, percent=80)


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the new text."""
    found = contextual_pii.find_private(docs, contextual_pii.trusted_patterns(docs), [c for c in docs.columns if c != "text"])
    clean = found.select("row.*", contextual_pii.masked("text", "spans").alias("text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences, with its token ids."""
    return best_fit_packing.pack_documents(docs, read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", mask_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(work, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
