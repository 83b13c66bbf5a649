"""Review triage job: per-clause issues and per-review analyses tables.

Each run writes both tables into a new run folder under ``out_dir``; readers
take the latest run whose two tables are complete.  A rerun therefore replaces
what readers see instead of appending to it, and a run that fails part-way
leaves the previous tables readable.  Earlier run folders are left in place.
"""

from __future__ import annotations

import os
import time
import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import triage
from ..rules import Lexicon
from ..sources import files
from ..sources.tables import new_work_dir, read_table, spread

MIN_TEXT_CHARS = 3
TABLES = ("issues", "analyses")


def _complete(spark: SparkSession, run: str) -> bool:
    return all(files.exists(spark, os.path.join(run, t, "_SUCCESS")) for t in TABLES)


def latest_run(spark: SparkSession, out_dir: str) -> str | None:
    """The newest run folder whose tables were both written completely."""
    if not files.exists(spark, out_dir):
        return None
    fs, p = files.hadoop_fs(spark, out_dir)
    runs = sorted((st.getPath().toString() for st in fs.listStatus(p)
                   if st.isDirectory() and st.getPath().getName().startswith("run=")), reverse=True)
    return next((r for r in runs if _complete(spark, r)), None)


def read_table_of_run(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    run = latest_run(spark, out_dir)
    if run is None:
        raise FileNotFoundError(f"no complete triage run under {out_dir}")
    return spark.read.parquet(os.path.join(run, table))


def review_triage(spark: SparkSession, raw: DataFrame, lex: Lexicon, out_dir: str,
                  deciders: Sequence[triage.Decider] = ()) -> DataFrame:
    """Triage every stored review with at least 3 characters of text; return the analyses read back.

    A trained model or a scorer among the ``deciders`` shapes both tables.
    """
    reviews = raw.filter(F.col("text").isNotNull() & (F.length("text") >= MIN_TEXT_CHARS))
    run = os.path.join(out_dir, f"run={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}")
    triage.extract_issues(reviews, lex, ["tweet_id"], deciders=deciders).write.parquet(os.path.join(run, "issues"))
    triage.analyze_reviews(reviews, lex, ["tweet_id"], deciders=deciders).write.parquet(os.path.join(run, "analyses"))
    return read_table_of_run(spark, out_dir, "analyses")


def review_triage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = Lexicon.from_table(read_table(spark, data_dir, "triage_lexicon"))
    return review_triage(spark, spread(read_table(spark, data_dir, "reviews_raw")), lex,
                         new_work_dir(spark, "review_triage"))
