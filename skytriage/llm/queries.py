"""Named queries over the ``documents``, ``labels`` and ``embeddings`` tables.

Each function takes (spark, data_dir), runs its operator over the whole table and
derives checksums and counts from the operator's real output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytriage.llm import (best_fit_packing, compression_quality, contextual_pii, feistel_shuffle, language_id, merkle_manifest, minmax_dedup,
                           packed_output, perplexity_rules, posting_lists, prefix_bpe, repeat_runs, toxicity)
from skytriage.llm.text_tasks import learning_rows
from skytriage.llm.word_tokens import read_vocabulary
from skytriage.sources.tables import read_table


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and checksums of every document's ids and of the text decoded from them."""
    found = prefix_bpe.encode_documents(read_table(spark, data_dir, "documents"), prefix_bpe.read_ranks())
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard (of eight, equal in rows) and slot in a reproducible shuffle."""
    found = feistel_shuffle.shard_rows(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "row_number")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    found = perplexity_rules.judge(read_table(spark, data_dir, "documents"), ["doc_id"])
    return found.select("row.doc_id", *perplexity_rules.MEASURES, "base_failed", "kept",
                        F.exp("surprise").alias("perplexity"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit(docs.where(learning_rows(F.col("doc_id"))))
    found = language_id.predict(docs, model, ["doc_id"])
    return found.select("row.doc_id", (~learning_rows(F.col("row.doc_id"))).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which training sequence each piece of every document lies in, packed online."""
    found = best_fit_packing.pack_documents(read_table(spark, data_dir, "documents"), read_vocabulary())
    return found.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The classifier fitted on the labelled documents among the learning rows."""
    labels = read_table(spark, data_dir, "labels").where(learning_rows(F.col("doc_id")))
    return toxicity.fit(read_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    found = toxicity.score(read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir), ["doc_id"])
    return found.select("row.doc_id", (~learning_rows(F.col("row.doc_id"))).alias("held_out"),
                        F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of token ids with segment ends and positions."""
    return packed_output.packed_sequences(read_table(spark, data_dir, "documents"), read_vocabulary())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, and the one document each group keeps."""
    return minmax_dedup.near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: counts by format and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = contextual_pii.find_private(docs, contextual_pii.trusted_patterns(docs), ["doc_id"])
    counts = [contextual_pii.count_kind("base", k).alias(f"n_{k}") for k in contextual_pii.KINDS]
    return found.select("row.doc_id", *counts, F.sha2(contextual_pii.span_list("base"), 256).alias("base_sha256"),
                        contextual_pii.span_list("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return posting_lists.search(vectors, F.col("vec_id") % 20 == 0, k=20)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model that learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = compression_quality.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    found = compression_quality.score(docs, model, ["doc_id"])
    return found.select("row.doc_id", F.coalesce(F.crc32(F.col("row.doc_id").cast("string")) % 5 == 0, F.lit(False)).alias("held_out"),
                        F.col("quality").alias("score"),
                        (F.col("quality") >= compression_quality.THRESHOLD).cast("int").alias("predicted"))


def check_received(docs: DataFrame) -> DataFrame:
    """Each document's leaf in the manifest of the table, and whether its ``received_text`` still proves to belong there."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    received = merkle_manifest.leaf_hash(*fields, F.col("received_text"))
    found = merkle_manifest.prove(docs.withColumn("received_leaf", received), merkle_manifest.leaf_hash(*fields, F.col("text")),
                                  ["doc_id", "received_leaf"])
    found = found.select("row.doc_id", "leaf", "subroot", "root", F.sha2(merkle_manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
                         merkle_manifest.fold(F.col("row.received_leaf"), F.col("path")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest run, and checksums of all runs and of the text without them."""
    found = repeat_runs.collapse_runs(docs, ["doc_id"])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"),
                                                                 (-r["period"]).alias("less"))))
    found = found.withColumn("longest", longest)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[k].cast("string") for k in ("start", "length", "period")]), F.lit("\n")))
    period = -F.col("longest.less")
    return found.select("row.doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"), "longest.length",
                        period.alias("period"), F.floor(1000 * F.col("longest.length") / period).alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
