"""Repeatable samples and splits: bounds, independence from partitioning, class quotas."""

import math

from pyspark.sql import functions as F

from skytriage.operators import analytics, cleaning


def frame(spark, n=20000):
    return spark.range(n).select(F.col("id").alias("tweet_id"), (F.col("id") % 3).cast("int").alias("label"),
                                 F.concat(F.lit("text "), F.col("id")).alias("clean_text"))


def ids(df):
    return sorted(r["tweet_id"] for r in df.select("tweet_id").collect())


def test_estimated_shares_are_close_to_exact(spark):
    # 40,000 made-up reviews of two airlines; a fifth of the first one's complaints are too short to keep.
    df = spark.range(40000).select(
        F.col("id").alias("tweet_id"),
        F.when(F.col("id") % 10 < 7, "A").otherwise("b").alias("airline"),
        F.when(F.col("id") % 3 == 0, "negative").when(F.col("id") % 3 == 1, "positive").otherwise("neutral")
        .alias("airline_sentiment"),
        F.when((F.col("id") % 10 < 7) & (F.col("id") % 15 == 0), "hm").otherwise(F.concat(F.lit("a made up review "), "id"))
        .alias("text"))
    df = df.withColumns({"negativereason": F.lit(None).cast("string"), "tweet_created": F.lit(None).cast("timestamp")})
    exact = {r["scope"]: r for r in analytics.scope_counts(cleaning.clean_reviews(df)).collect()}
    got = {r["scope"]: r for r in analytics.approx_sentiment_kpis(df, 0.1, 42).collect()}
    assert got.keys() == exact.keys() == {"a", "b", "All Airlines"}
    for k, r in got.items():
        n = exact[k]["total_reviews"]
        assert abs(r["est_total"] - n) <= 0.03 * n
        for pct, part in (("negative_pct", "complaints"), ("positive_pct", "compliments"), ("neutral_pct", "neutrals")):
            assert abs(r[pct] - 100 * exact[k][part] / n) <= 1.5
    assert analytics.approx_sentiment_kpis(df.repartition(7), 0.1, 42).filter("scope = 'a'").first() == got["a"]
    assert analytics.approx_sentiment_kpis(df.limit(0), 0.1, 42).count() == 0
