"""Queries without reference SQL: approximations against exact counts, file round trips, ids, jobs."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skytriage.plans import models as model_queries
from skytriage.plans import reviews, tickets
from skytriage.schemas import MODEL_RUNS
from skytriage.sources import files
from skytriage.sources.tables import read_table
from conftest import SMALL


def test_approx_distinct_reviews_close_to_exact(spark):
    est = {r["airline_clean"]: (r["n_rows"], r["distinct_tweets_est"])
           for r in reviews.approx_distinct_reviews(spark, SMALL).collect()}
    clean = reviews.clean(spark, SMALL)
    exact = {r["airline_clean"]: (r["n"], r["d"]) for r in
             clean.groupBy("airline_clean").agg(F.count(F.lit(1)).alias("n"),
                                                F.countDistinct("tweet_id").alias("d")).collect()}
    assert est.keys() == exact.keys()
    for k, (n, d) in exact.items():
        assert est[k][0] == n
        assert abs(est[k][1] - d) <= max(3, 0.05 * d)


def test_approx_complaint_terms_against_exact_counts(spark):
    rows = reviews.approx_complaint_terms(spark, SMALL).collect()
    neg = reviews.clean(spark, SMALL).filter("label = 0")
    docs = [set(r["tokens"]) for r in model_queries.features.remove_stopwords(
        model_queries.features.tokenize(neg)).select("tokens").collect()]
    exact = Counter(t for d in docs for t in d)
    twentieth = sorted(exact.values(), reverse=True)[19]
    assert len(rows) == 20 and [r["term_rank"] for r in rows] == list(range(1, 21))
    for r in rows:
        assert abs(r["est_docs"] - exact[r["term"]]) <= 0.02 * exact[r["term"]]
        assert exact[r["term"]] >= 0.98 * twentieth


def test_predictions_are_distributions(spark):
    p = model_queries.predict_sentiment(spark, SMALL)
    bad = p.filter((F.abs(F.col("prob_negative") + F.col("prob_neutral") + F.col("prob_positive") - 1) > 1e-6)
                   | (F.col("prediction") != F.array_position(
                       F.array("prob_negative", "prob_neutral", "prob_positive"),
                       F.greatest("prob_negative", "prob_neutral", "prob_positive")) - 1))
    assert bad.count() == 0
    assert p.count() == reviews.clean(spark, SMALL).count()


def test_ticket_ids_are_stable_and_unique(spark):
    a = tickets.ticket_ids(spark, SMALL)
    rows = a.collect()
    assert len({r["ticket_id"] for r in rows}) == len(rows) == a.select("review_id", "clause_idx").distinct().count()
    assert all(re.fullmatch(r"TKT-\d{8}-[0-9A-F]{16}", r["ticket_id"]) for r in rows)
    stored = {r["ticket_id"] for r in read_table(spark, SMALL, "support_tickets").select("ticket_id").collect()}
    assert not stored & {r["ticket_id"] for r in rows}
    again = {(r["review_id"], r["clause_idx"]): r["ticket_id"] for r in tickets.ticket_ids(spark, SMALL).collect()}
    assert again == {(r["review_id"], r["clause_idx"]): r["ticket_id"] for r in rows}


def test_run_metrics_round_trip(spark, scratch):
    out = os.path.join(scratch, "metrics")
    back = model_queries.write_run_metrics(spark, SMALL, out)
    runs = read_table(spark, SMALL, "model_runs")
    assert back.exceptAll(runs).count() == 0 and runs.exceptAll(back).count() == 0
    csv = files.read_metrics_csv(spark, os.path.join(out, "csv"))
    assert csv.exceptAll(runs).count() == 0 and runs.exceptAll(csv).count() == 0
    assert len([f for f in os.listdir(os.path.join(out, "csv")) if f.endswith(".csv")]) == 1


def test_read_run_metrics_falls_back_to_per_model_files(spark, scratch):
    runs = read_table(spark, SMALL, "model_runs")
    a, b = os.path.join(scratch, "a.json"), os.path.join(scratch, "b.json")
    runs.filter("model = 'vocab_lr'").write.json(a)
    runs.filter("model = 'hashed_lr'").drop("total_runtime_seconds").write.json(b)
    got = files.read_run_metrics(spark, os.path.join(scratch, "summary.json"), [a, b, os.path.join(scratch, "c.json")])
    assert got.count() == runs.filter("model in ('vocab_lr', 'hashed_lr')").count()
    assert got.filter("model = 'hashed_lr' and total_runtime_seconds is not null").count() == 0
    none = files.read_run_metrics(spark, None, [os.path.join(scratch, "nothing.json")])
    assert none.count() == 0 and none.schema == MODEL_RUNS


def test_clean_or_raw_fallback(spark, scratch):
    raw = read_table(spark, SMALL, "reviews_raw")
    csv = os.path.join(scratch, "csv")
    files.write_reviews_csv(raw, csv, files=2)
    clean_path = os.path.join(scratch, "clean")
    reviews.clean(spark, SMALL).write.parquet(clean_path)
    from_clean = files.read_clean_or_raw(spark, clean_path, csv)
    assert from_clean.count() == reviews.clean(spark, SMALL).count()
    from_csv = files.read_clean_or_raw(spark, os.path.join(scratch, "missing"), csv)
    assert from_csv.count() == raw.count()
    empty = files.read_clean_or_raw(spark, None, os.path.join(scratch, "missing"))
    assert empty.count() == 0 and empty.columns == from_clean.columns == from_csv.columns


def test_csv_reader_fails_without_files_or_required_columns(spark, scratch):
    with pytest.raises(FileNotFoundError):
        files.read_reviews_csv(spark, os.path.join(scratch, "none"))
    bad = os.path.join(scratch, "bad")
    read_table(spark, SMALL, "reviews_raw").drop("negativereason").write.option("header", True).csv(bad)
    with pytest.raises(ValueError):
        files.read_reviews_csv(spark, bad)


def test_csv_columns_follow_each_files_own_header(spark, scratch):
    import pytest
    first = "tweet_id,airline,airline_sentiment,negativereason,text\n1,Air,negative,,lost bag\n"
    other = "text,tweet_created,airline_sentiment,airline,tweet_id,negativereason\n\"good, \"\"crew\"\"\",2026-01-02 10:00:00 +0000,positive,Sky,2,none\n"
    for name, text in (("a.csv", first), ("b.csv", other)):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    rows = files.read_reviews_csv(spark, scratch).orderBy("tweet_id").collect()
    assert [(r.tweet_id, r.airline, r.text, r.negativereason) for r in rows] == \
        [(1, "Air", "lost bag", None), (2, "Sky", 'good, "crew"', "none")]
    with open(os.path.join(scratch, "c.csv"), "w") as f:
        f.write("tweet_id,airline\n3,Air\n")
    with pytest.raises(ValueError, match="required"):
        files.read_reviews_csv(spark, scratch)


def test_csv_headers_of_many_files(spark, scratch):
    # Made-up files in odd folders: two column orders, a byte-order mark, one empty file, one compressed.
    import gzip
    for k, folder in enumerate(["a b", "x=1%2", "c,d"]):
        os.makedirs(os.path.join(scratch, folder))
        for n in range(40):
            with open(os.path.join(scratch, folder, f"part {n}.csv"), "w", encoding="utf-8") as f:
                f.write("tweet_id,text\n1,x\n" if (n + k) % 2 else "﻿text,tweet_id\r\nx,1\r\n")
    open(os.path.join(scratch, "empty.csv"), "w").close()
    with gzip.open(os.path.join(scratch, "z.csv.gz"), "wt") as f:
        f.write("tweet_id\n1\n")
    found = files.csv_headers(spark, scratch)
    assert {names: len(paths) for names, paths in found.items()} == {("tweet_id", "text"): 60, ("text", "tweet_id"): 60, ("tweet_id",): 1}
    assert {spark.read.csv(paths, header=True).count() for paths in found.values()} == {60, 1}


def test_written_csv_files_grow_in_number_not_in_size(spark, scratch):
    # Made-up reviews in eight partitions of 125 rows; texts hold quotes and newlines.
    rows = spark.range(0, 1000, 1, 8).select(
        F.col("id").alias("tweet_id"), F.lit("Air").alias("airline"), F.lit("negative").alias("airline_sentiment"),
        F.lit("late").alias("negativereason"), F.concat(F.lit('a "b",\n'), F.col("id").cast("string")).alias("text"))
    files.write_reviews_csv(rows, scratch + "/csv", files=2, rows_per_file=100)
    assert len([f for f in os.listdir(scratch + "/csv") if f.endswith(".csv")]) == 16
    back = files.read_reviews_csv(spark, scratch + "/csv").select(*rows.columns)
    assert back.count() == 1000 and back.exceptAll(rows).count() == 0
