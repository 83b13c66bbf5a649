"""Features against brute-force recomputation; models against the majority class; save and load."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from skytriage.plans import models as model_queries
from skytriage.plans import reviews
from conftest import SMALL

M32 = 0xFFFFFFFF


def _rotl(x, r):
    return ((x << r) | (x >> (32 - r))) & M32


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2, h, n = 0xCC9E2D51, 0x1B873593, seed, len(data)
    for i in range(0, n - n % 4, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = _rotl((k * c1) & M32, 15) * c2 & M32
        h = (_rotl(h ^ k, 13) * 5 + 0xE6546B64) & M32
    tail, k = data[n - n % 4:], 0
    for j in reversed(range(len(tail))):
        k ^= tail[j] << (8 * j)
    if tail:
        h ^= _rotl((k * c1) & M32, 15) * c2 & M32
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & M32
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & M32
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashing_tf_matches_reference_hash(spark):
    rows = model_queries.hashing_tf(spark, SMALL).limit(300).collect()
    toks = {r["tweet_id"]: r["tokens"] for r in model_queries.remove_stopwords(spark, SMALL).collect()}
    for r in rows:
        c = Counter(murmur3_32(t.encode("utf-8")) % 5000 for t in toks[r["tweet_id"]])
        assert dict(zip(r["indices"], r["counts"])) == {k: float(v) for k, v in c.items()}
        assert list(r["indices"]) == sorted(r["indices"])


def test_idf_formula(spark):
    hashed = model_queries.hashing_tf(spark, SMALL).collect()
    n = len(hashed)
    df = Counter(i for r in hashed for i in set(r["indices"]))
    got = {r["bin"]: (r["df"], r["idf"]) for r in model_queries.idf(spark, SMALL).collect()}
    assert got.keys() == df.keys()
    for b, (d, w) in got.items():
        assert d == df[b] and w == pytest.approx(math.log((n + 1) / (d + 1)))


def test_ngrams_counts(spark):
    for r in model_queries.ngrams(spark, SMALL).limit(200).collect():
        uni = [t for t in r["terms"] if " " not in t]
        assert len(r["terms"]) == len(uni) + max(0, len(uni) - 1)


def test_vocabulary_model_beats_majority(spark):
    r = model_queries.train_lr_vocabulary(spark, SMALL).first()
    assert r["accuracy"] > r["majority_share"] + 0.02
    total = reviews.clean(spark, SMALL).count()
    assert r["train_rows"] + r["test_rows"] == total and 0 <= math.ceil(0.2 * total) - r["test_rows"] <= 2


def test_learning_curve_has_every_slice(spark, scratch):
    clean = reviews.clean(spark, SMALL)
    rows = {(r["framework"], r["slice_pct"]): r for r in model_queries.learning_curve(spark, clean, scratch + "/curve").collect()}
    assert rows.keys() == {(f, p) for f in ("single_node", "distributed") for p in ("10%", "25%", "50%", "100%")}
    for framework in ("single_node", "distributed"):
        sizes = [rows[framework, p]["n_rows"] for p in ("10%", "25%", "50%", "100%")]
        assert sizes == sorted(sizes) and sizes[-1] == clean.count()
        assert all(0 <= rows[framework, p]["accuracy"] <= 1 for p in ("10%", "100%"))


def test_hashed_model_beats_majority(spark):
    r = model_queries.train_lr_hashed(spark, SMALL).first()
    assert r["accuracy"] > r["majority_share"] + 0.02
    assert 0 <= r["weighted_f1"] <= 1
    assert r["weighted_recall"] == pytest.approx(r["accuracy"])


def test_naive_bayes_at_least_majority(spark):
    r = model_queries.train_naive_bayes(spark, SMALL).first()
    assert r["accuracy"] >= r["majority_share"]


def test_saved_model_scores_the_same(spark):
    rows = model_queries.model_save_load(spark, SMALL).collect()
    assert rows and all(r["prediction_before"] == r["prediction_after"] for r in rows)
    assert max(r["max_prob_diff"] for r in rows) <= 1e-12


def test_missing_model_path_fails(spark, scratch):
    from pyspark.ml import PipelineModel
    with pytest.raises(Exception):
        PipelineModel.load(scratch + "/nothing-here")


def test_hybrid_rows(spark):
    df = model_queries.hybrid_sentiment(spark, SMALL)
    rule = reviews.clause_sentiment(spark, SMALL)
    bad = df.filter(~F.col("sentiment").isin("negative", "neutral", "positive")).count()
    assert bad == 0 and df.count() == rule.count()
    model_rows = df.filter(F.abs(F.col("prob_negative") + F.col("prob_neutral") + F.col("prob_positive") - 1) <= 3e-4)
    assert model_rows.filter(F.col("confidence") != F.greatest("prob_negative", "prob_neutral", "prob_positive")) \
                     .count() == 0


@pytest.mark.parametrize("name", ["predict_sentiment", "tfidf_vocabulary", "train_naive_bayes"])
def test_each_review_is_cleaned_once(spark, monkeypatch, name):
    clean = reviews.clean(spark, SMALL)
    seen = spark.sparkContext.accumulator(0)

    def count(text):
        seen.add(1)
        return text

    counted = clean.withColumn("clean_text", F.udf(count, "string")("clean_text"))
    monkeypatch.setattr(model_queries, "_clean", lambda *_: counted)
    getattr(model_queries, name)(spark, SMALL).collect()
    assert seen.value == clean.count()


def test_learning_curve_leaves_caching_of_training_rows_to_the_fit(spark, scratch, monkeypatch):
    fit, cached = model_queries.models.fit_vocabulary_model, []

    def watched(train, **kw):
        cached.append(train.is_cached)
        return fit(train, **kw)

    monkeypatch.setattr(model_queries.models, "fit_vocabulary_model", watched)
    monkeypatch.setattr(model_queries, "SLICES", [(1.0, "100%")])
    assert model_queries.learning_curve(spark, reviews.clean(spark, SMALL), scratch + "/curve").count() == 2
    assert cached == [False]
