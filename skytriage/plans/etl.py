"""Review ETL job: raw review CSV -> clean, labelled Snappy Parquet, with a report.

The raw and clean row counts are taken with ``Observation`` on the one job that
writes the table, so the CSV is read once (no extra count passes).  The report's
breakdowns are then read from the written Parquet, touching only the columns they
need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics, cleaning
from ..sources import files
from ..sources.tables import spread


def reviews_etl(spark: SparkSession, csv_path: str, out_path: str, report_dir: str,
                partition_by: list[str] | None = None) -> dict:
    """Run the ETL; write the breakdown tables under ``report_dir``; return the counts.

    ``out_path`` is replaced, never appended to, so a rerun leaves the same table.
    A missing required column fails before anything is written.
    """
    raw = files.read_reviews_csv(spark, csv_path)
    raw_obs, clean_obs = Observation("raw"), Observation("clean")
    raw = spread(raw).observe(raw_obs, F.count(F.lit(1)).alias("rows"))
    clean = cleaning.clean_reviews(raw).observe(clean_obs, F.count(F.lit(1)).alias("rows"))
    writer = clean.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out_path)
    raw_rows, clean_rows = raw_obs.get["rows"], clean_obs.get["rows"]
    table = spark.read.parquet(out_path)
    breakdowns = {
        "by_sentiment": table.groupBy("airline_sentiment", "label").agg(F.count(F.lit(1)).alias("n")),
        "by_airline": analytics.airline_volume(table),
        "top_complaints": analytics.top_complaints(table).filter(F.col("scope") == "All Airlines"),
    }
    for name, df in breakdowns.items():
        df.write.mode("overwrite").json(os.path.join(report_dir, name))
    return {"raw_rows": raw_rows, "clean_rows": clean_rows,
            "kept_pct": (clean_rows * 100.0 / raw_rows) if raw_rows else None}


def write_report(spark: SparkSession, report: dict, path: str) -> None:
    """Store the ETL report as one JSON document."""
    import json
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1) \
         .write.mode("overwrite").text(path)


def run(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Run the ETL into ``<out_dir>/reviews_clean`` with its report, and return the table."""
    out = os.path.join(out_dir, "reviews_clean")
    report_dir = os.path.join(out_dir, "etl_report")
    report = reviews_etl(spark, csv_path, out, report_dir)
    write_report(spark, report, os.path.join(report_dir, "counts"))
    return spark.read.parquet(out)
