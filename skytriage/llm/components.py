"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytriage.sources.tables import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node reachable) for every node of the links ``a, b``.

    Each round, a node takes the smallest label among its neighbours' and then its label's
    own label, which halves the remaining distance.  Labels are written to the shared
    folder after each round, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    work = new_work_dir(spark, "components")
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct()
    both.write.parquet(os.path.join(work, "links"))
    both = spark.read.parquet(os.path.join(work, "links"))
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")) \
        .select("node", F.least("node", "near").alias("component"), F.lit(True).alias("changed"))
    turn = 0
    while True:
        path = os.path.join(work, f"labels-{turn}")
        labels.write.parquet(path)
        labels = spark.read.parquet(path)
        if not labels.where("changed").limit(1).count():
            return labels.select("node", "component")
        old = labels.select("node", F.col("component").alias("old"))
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        taken = old.join(near, "node").select("node", "old", F.least("old", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        labels = taken.join(jump, "next", "left").select(
            "node", F.least("next", "further").alias("component"),
            (F.least("next", "further") != F.col("old")).alias("changed"))
        turn += 1
