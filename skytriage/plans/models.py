"""Named queries and jobs for features, sentiment models and their evaluation."""

from __future__ import annotations

import os
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import string_array
from ..operators import evaluation, features, models, sampling, triage
from ..sources.tables import new_work_dir, read_table, stored
from . import reviews

SEED = 42


def _clean(spark, data_dir):
    return reviews.clean(spark, data_dir)


# ---------------------------------------------------------------- features

def tokenize(spark, data_dir):
    return features.tokenize(_clean(spark, data_dir)).select("tweet_id", "tokens")


def remove_stopwords(spark, data_dir):
    return features.remove_stopwords(features.tokenize(_clean(spark, data_dir))).select("tweet_id", "tokens")


def _hashed(spark, data_dir, bins=features.DEFAULT_BINS):
    toks = features.remove_stopwords(features.tokenize(_clean(spark, data_dir)))
    tf = features.hashing_tf(toks, bins=bins)
    idx, vals = features.vector_parts(F.col("tf"))
    return tf.select("tweet_id", idx.alias("indices"), vals.alias("counts"))


def hashing_tf(spark, data_dir, bins: int = features.DEFAULT_BINS):
    return _hashed(spark, data_dir, bins)


def idf(spark, data_dir, bins: int = features.DEFAULT_BINS):
    return features.document_frequency(_hashed(spark, data_dir, bins))


def ngrams(spark, data_dir):
    return models.vocab_terms(_clean(spark, data_dir), bigram=True).select("tweet_id", "terms")


def tfidf_vocabulary(spark, data_dir, size: int = features.DEFAULT_VOCAB, bigram: bool = False):
    terms = stored(models.vocab_terms(_clean(spark, data_dir), bigram).select("tweet_id", "terms"), "review_terms")
    vocab = features.fit_vocabulary(terms, size=size)
    w = vocab.weights(terms)
    terms_arr = string_array(vocab.terms)
    pairs = F.arrays_zip(F.col("_v_idx").alias("i"), F.col("_v_w").alias("w"))
    return w.select("tweet_id", F.inline(pairs)).select(
        "tweet_id", F.element_at(terms_arr, F.col("i") + 1).alias("term"), F.col("w").alias("weight"))


# ---------------------------------------------------------------- training

def _random_split(spark, data_dir):
    s = sampling.split_random(_clean(spark, data_dir), 0.2, SEED)
    return s.filter(F.col("split") == "train").drop("split"), s.filter(F.col("split") == "test").drop("split")


EVAL_SCHEMA = ("train_rows bigint, test_rows bigint, accuracy double, weighted_precision double, "
               "weighted_recall double, weighted_f1 double, majority_share double")


def train_lr_hashed(spark, data_dir, iterations: int = models.HASHED_ITERATIONS):
    """Fit the hashed model on the random 80% and report its quality on the other 20%.

    The split is cached once, so training and test rows are cleaned only once; the
    one-row report is materialised before the cache is released.
    """
    split = sampling.split_random(_clean(spark, data_dir), 0.2, SEED).select("clean_text", "label", "split").persist()
    try:
        fitted = models.fit_hashed(split.filter(F.col("split") == "train"), iterations=iterations)
        pred = models.score(fitted.model, split.filter(F.col("split") == "test"))
        rows = evaluation.evaluate(pred, fitted.train_rows).collect()
    finally:
        split.unpersist()
    return spark.createDataFrame(rows, EVAL_SCHEMA)


def _train_vocab(spark, data_dir, kind, bigram=False):
    # The split reads its rows three times.
    clean = stored(_clean(spark, data_dir), "reviews_clean")
    s = sampling.split_stratified(clean, "label", 0.2, SEED).select("clean_text", "label", "split")
    s = s.persist()
    try:
        fitted = models.fit_vocabulary_model(s.filter(F.col("split") == "train"), kind=kind, bigram=bigram)
        pred = models.score_vocabulary(fitted, s.filter(F.col("split") == "test"), bigram)
        rows = evaluation.evaluate(pred, fitted.train_rows).collect()
    finally:
        s.unpersist()
    return spark.createDataFrame(rows, EVAL_SCHEMA)


def train_lr_vocabulary(spark, data_dir, bigram: bool = False):
    return _train_vocab(spark, data_dir, "lr", bigram)


def train_naive_bayes(spark, data_dir, bigram: bool = False):
    return _train_vocab(spark, data_dir, "nb", bigram)


def predict_sentiment(spark, data_dir):
    """Score every clean review; training and scoring read the same stored rows."""
    rows = sampling.split_random(_clean(spark, data_dir), 0.2, SEED).select("tweet_id", "clean_text", "label", "split")
    rows = stored(rows, "reviews_split")
    fitted = models.fit_hashed(rows.filter(F.col("split") == "train"))
    return models.score(fitted.model, rows).select(
        "tweet_id", "label", "prediction", "prob_negative", "prob_neutral", "prob_positive")


def model_save_load(spark, data_dir):
    """Save the hashed model, reload it, and compare both models' scores row by row."""
    train, test = _random_split(spark, data_dir)
    fitted = models.fit_hashed(train)
    path = new_work_dir(spark, "sentiment_model")
    fitted.model.write().save(path)
    loaded = PipelineModel.load(path)
    before = models.score(fitted.model, test.select("tweet_id", "clean_text"), prefix="b_")
    both = models.score(loaded, before, prefix="a_")
    diff = F.greatest(*[F.abs(F.col(f"b_prob_{c}") - F.col(f"a_prob_{c}")) for c in ("negative", "neutral", "positive")])
    return both.select("tweet_id", F.col("b_prediction").alias("prediction_before"),
                       F.col("a_prediction").alias("prediction_after"), diff.alias("max_prob_diff"))


def hybrid_sentiment(spark, data_dir):
    """Lexicon decides one-sided clauses; the hashed model decides mixed or unmatched ones."""
    lex = reviews.lexicon(spark, data_dir)
    train, _ = _random_split(spark, data_dir)
    fitted = models.fit_hashed(train)
    return models.decide_unmatched(fitted.model)(triage.clause_sentiment(reviews._clauses(spark, data_dir), lex))


# ---------------------------------------------------------------- evaluation of stored runs

def _predictions(spark, data_dir):
    return read_table(spark, data_dir, "model_predictions")


def confusion_matrix(spark, data_dir):
    return evaluation.confusion_matrix(_predictions(spark, data_dir), ["run_id"])


def classification_metrics(spark, data_dir):
    return evaluation.classification_metrics(_predictions(spark, data_dir), ["run_id"])


def classification_report(spark, data_dir):
    return evaluation.classification_report(_predictions(spark, data_dir), ["run_id"])


def compare_models(spark, data_dir):
    return evaluation.compare_models(read_table(spark, data_dir, "model_runs"))


# ---------------------------------------------------------------- jobs

def sentiment_model_training(spark: SparkSession, clean_path: str, out_dir: str, run_id: str = "hashed_lr",
                             iterations: int = 30) -> DataFrame:
    """Training job: clean table -> split -> hashed model -> evaluation -> saved model and metrics.

    Writes ``model/``, ``metrics.json`` and ``confusion_matrix/`` under ``out_dir``
    and returns the metrics row read back.
    """
    clean = spark.read.parquet(clean_path)
    # The split hashes whole clean rows, as split_random does, so both agree on the rows.
    split = sampling.split_random(clean, 0.2, SEED).select("tweet_id", "clean_text", "label", "split").persist()
    try:
        n_rows = split.count()
        train = split.filter(F.col("split") == "train").drop("split")
        test = split.filter(F.col("split") == "test").drop("split")
        fitted = models.fit_hashed(train, iterations=iterations)
        t0 = time.perf_counter()
        pred = models.score(fitted.model, test).select("label", "prediction").persist()
        test_rows = pred.count()
        inference = time.perf_counter() - t0
        fitted.model.write().overwrite().save(os.path.join(out_dir, "model"))
        cm = evaluation.confusion_matrix(pred.withColumn("run_id", F.lit(run_id)), ["run_id"])
        cm.write.mode("overwrite").parquet(os.path.join(out_dir, "confusion_matrix"))
        m = evaluation.evaluate(pred, fitted.train_rows).first()
        pred.unpersist()
    finally:
        split.unpersist()
    row = {"run_id": run_id, "n_rows": n_rows, "train_rows": fitted.train_rows, "test_rows": test_rows,
           "training_seconds": fitted.training_seconds, "inference_seconds": inference,
           "accuracy": m["accuracy"], "weighted_precision": m["weighted_precision"],
           "weighted_recall": m["weighted_recall"], "weighted_f1": m["weighted_f1"]}
    schema = ("run_id string, n_rows bigint, train_rows bigint, test_rows bigint, training_seconds double, "
              "inference_seconds double, accuracy double, weighted_precision double, weighted_recall double, "
              "weighted_f1 double")
    metrics = spark.createDataFrame([row], schema)
    metrics.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "metrics.json"))
    return spark.read.schema(schema).json(os.path.join(out_dir, "metrics.json"))


def sentiment_model_training_query(spark, data_dir):
    work = new_work_dir(spark, "sentiment_model_training")
    clean_path = os.path.join(work, "reviews_clean")
    _clean(spark, data_dir).write.mode("overwrite").parquet(clean_path)
    return sentiment_model_training(spark, clean_path, os.path.join(work, "run"))


SLICES = [(0.10, "10%"), (0.25, "25%"), (0.50, "50%"), (1.00, "100%")]
CURVE_SCHEMA = ("framework string, slice_pct string, n_rows bigint, feature_extraction_seconds double, "
                "model_training_seconds double, total_runtime_seconds double, accuracy double, weighted_f1 double")


def learning_curve(spark: SparkSession, clean: DataFrame, out_dir: str, seed: int = SEED) -> DataFrame:
    """Retrain both models on growing slices; write and return one row per (framework, slice).

    Each review is cleaned and tokenized once.  The slices are nested, so each reads a part of
    the stored rows; features are fitted per slice, as their time is part of the result.
    """
    key = ["tweet_id", "clean_text", "label"]
    # Slices are sample_reviews of whole clean rows; splits then hash the slice's rows.
    tokens = clean.select(*key, sampling.row_uniform(clean, seed).alias("_place"))
    tokens = features.remove_stopwords(features.tokenize(models.vocab_terms(tokens).drop("words")))
    path = os.path.join(new_work_dir(spark, "learning_curve"), "tokens")
    tokens.write.parquet(path)
    rows = []
    for fraction, label in SLICES:
        part = spark.read.parquet(path).filter(F.col("_place") < fraction).drop("_place").persist()
        try:
            n = part.count()
            # single node model, re-aimed: stratified split, vocabulary TF-IDF, LR
            t0 = time.perf_counter()
            s = sampling.split_stratified(part, "label", 0.2, seed, cols=key)
            train = s.filter(F.col("split") == "train").drop("split")
            test = s.filter(F.col("split") == "test").drop("split")
            fitted = models.fit_vocabulary_model(train, kind="lr")
            m = evaluation.evaluate(models.score_vocabulary(fitted, test), fitted.train_rows).first()
            rows.append(("single_node", label, n, fitted.feature_seconds, fitted.training_seconds,
                         time.perf_counter() - t0, m["accuracy"], m["weighted_f1"]))
            # distributed model: random split, hashed TF-IDF, LR
            t0 = time.perf_counter()
            s = sampling.split_random(part, 0.2, seed, cols=key)
            fitted = models.fit_hashed(s.filter(F.col("split") == "train"), tokens_col="tokens")
            m = evaluation.evaluate(models.score(fitted.model, s.filter(F.col("split") == "test")),
                                    fitted.train_rows).first()
            rows.append(("distributed", label, n, None, fitted.training_seconds,
                         time.perf_counter() - t0, m["accuracy"], m["weighted_f1"]))
        finally:
            part.unpersist()
    result = spark.createDataFrame(rows, CURVE_SCHEMA)
    result.coalesce(1).write.mode("overwrite").option("header", True).csv(os.path.join(out_dir, "csv"))
    result.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "json"))
    return spark.read.schema(CURVE_SCHEMA).json(os.path.join(out_dir, "json"))


def learning_curve_query(spark, data_dir):
    return learning_curve(spark, _clean(spark, data_dir), new_work_dir(spark, "learning_curve"))


def write_run_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the model runs as one CSV file with a header and as JSON; return the JSON read back."""
    from ..schemas import MODEL_RUNS
    from ..sources import files
    out_dir = out_dir or new_work_dir(spark, "run_metrics")
    runs = read_table(spark, data_dir, "model_runs")
    files.write_metrics(runs, os.path.join(out_dir, "csv"), os.path.join(out_dir, "json"))
    return files.read_metrics_json(spark, os.path.join(out_dir, "json"), MODEL_RUNS)
