"""Named queries over the review tables, each a function of (spark, data_dir).

``data_dir`` is a folder holding the Parquet tables (``reviews_raw.parquet``,
``triage_lexicon.parquet``, ...).  Each function returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics, cleaning, features, sampling, triage
from ..rules import Lexicon
from ..schemas import ALL_AIRLINES
from ..sources.tables import read_table, spread

DEFAULT_SCOPE = "Aerolumen"
DEFAULT_SEARCH = "delay"
DEFAULT_ACCOUNT = "lower_admin"
DEFAULT_SEED = 42


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "reviews_raw"))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_reviews(raw_reviews(spark, data_dir))


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon.from_table(read_table(spark, data_dir, "triage_lexicon"))


# ---------------------------------------------------------------- cleaning

def clean_reviews(spark, data_dir):
    return clean(spark, data_dir)


def normalize_text(spark, data_dir):
    raw = raw_reviews(spark, data_dir).filter(F.col("text").isNotNull())
    return cleaning.normalize_text(raw).select("tweet_id", "text", "clean_text")


def encode_label(spark, data_dir):
    return cleaning.encode_label(raw_reviews(spark, data_dir)).select("tweet_id", "airline_sentiment", "label")


def etl_retention(spark, data_dir):
    return analytics.etl_retention(read_table(spark, data_dir, "reviews_raw"))


def preview_cleaning(spark, data_dir, n: int = 3):
    return analytics.preview_cleaning(clean(spark, data_dir), n)


# ---------------------------------------------------------------- dashboards

def sentiment_distribution(spark, data_dir):
    return analytics.sentiment_distribution(clean(spark, data_dir))


def airline_volume(spark, data_dir):
    return analytics.airline_volume(clean(spark, data_dir))


def top_complaints(spark, data_dir):
    return analytics.top_complaints(clean(spark, data_dir))


def sentiment_kpis(spark, data_dir, scope: str | None = ALL_AIRLINES):
    return analytics.sentiment_kpis(clean(spark, data_dir), scope)


def negativity_alert(spark, data_dir):
    return analytics.negativity_alert(clean(spark, data_dir))


def airline_sentiment_matrix(spark, data_dir):
    return analytics.airline_sentiment_matrix(clean(spark, data_dir))


def airline_scorecard(spark, data_dir):
    return analytics.airline_scorecard(clean(spark, data_dir))


def distinct_airlines(spark, data_dir):
    return analytics.distinct_airlines(clean(spark, data_dir))


def scope_tenant(spark, data_dir, scope: str | None = DEFAULT_SCOPE):
    return analytics.scope_tenant(clean(spark, data_dir), scope)


def search_reviews(spark, data_dir, scope: str | None = ALL_AIRLINES, query: str | None = DEFAULT_SEARCH):
    return analytics.search_reviews(clean(spark, data_dir), scope, query)


def scope_by_role(spark, data_dir, username: str = DEFAULT_ACCOUNT, chosen: str | None = None):
    return analytics.scope_by_role(clean(spark, data_dir), read_table(spark, data_dir, "accounts"),
                                   username, chosen)


def approx_distinct_reviews(spark, data_dir):
    return analytics.approx_distinct_reviews(clean(spark, data_dir))


def approx_complaint_terms(spark, data_dir):
    neg = clean(spark, data_dir).filter(F.col("label") == 0)
    return analytics.approx_complaint_terms(features.remove_stopwords(features.tokenize(neg)))


def approx_sentiment_kpis(spark, data_dir, fraction: float = 0.1, seed: int = DEFAULT_SEED):
    return analytics.approx_sentiment_kpis(raw_reviews(spark, data_dir), fraction, seed)


# ---------------------------------------------------------------- sampling

def sample_reviews(spark, data_dir, fraction: float = 0.25, seed: int = DEFAULT_SEED):
    return sampling.sample_reviews(clean(spark, data_dir), fraction, seed)


def split_random(spark, data_dir, test_fraction: float = 0.2, seed: int = DEFAULT_SEED):
    c = clean(spark, data_dir)
    return sampling.split_random(c, test_fraction, seed).select("tweet_id", "clean_text", "label", "split")


def split_stratified(spark, data_dir, test_fraction: float = 0.2, seed: int = DEFAULT_SEED):
    c = clean(spark, data_dir)
    return sampling.split_stratified(c, "label", test_fraction, seed).select("tweet_id", "clean_text", "label", "split")


# ---------------------------------------------------------------- triage

def _clauses(spark, data_dir):
    return triage.clauses(raw_reviews(spark, data_dir), keep=["tweet_id"])


def split_clauses(spark, data_dir):
    return _clauses(spark, data_dir)


def polarity_hits(spark, data_dir):
    return triage.polarity_hits(_clauses(spark, data_dir), lexicon(spark, data_dir))


def clause_sentiment(spark, data_dir):
    return triage.clause_sentiment(_clauses(spark, data_dir), lexicon(spark, data_dir))


def review_sentiment(spark, data_dir):
    return triage.review_sentiment(raw_reviews(spark, data_dir), lexicon(spark, data_dir), ["tweet_id"])


def route_department(spark, data_dir):
    return triage.route_department(_clauses(spark, data_dir), lexicon(spark, data_dir))


def department_scores(spark, data_dir):
    return triage.department_scores(_clauses(spark, data_dir), lexicon(spark, data_dir), ["tweet_id", "clause_idx"])


def assign_priority(spark, data_dir):
    return triage.assign_priority(_clauses(spark, data_dir), lexicon(spark, data_dir))


def extract_issues(spark, data_dir):
    return triage.extract_issues(raw_reviews(spark, data_dir), lexicon(spark, data_dir), ["tweet_id"])


def analyze_reviews(spark, data_dir):
    return triage.analyze_reviews(raw_reviews(spark, data_dir), lexicon(spark, data_dir), ["tweet_id"])


def route_zero_shot(spark, data_dir, scorer=None):
    """Zero-shot routing with a caller-supplied entailment scorer; keyword routing without one."""
    from ..operators import zero_shot
    return zero_shot.route_zero_shot(_clauses(spark, data_dir), lexicon(spark, data_dir), scorer)


def complaint_routing_summary(spark, data_dir):
    """Actionable complaint clauses per airline, department and priority."""
    issues = triage.extract_issues(raw_reviews(spark, data_dir), lexicon(spark, data_dir), [])
    return (issues.filter("is_actionable").groupBy("airline", "department", "priority")
                  .agg(F.count(F.lit(1)).alias("n")))


def rule_sentiment_agreement(spark, data_dir):
    """How often the rule-based overall sentiment agrees with the human label, per scope."""
    lex = lexicon(spark, data_dir)
    c = triage.review_sentiment(clean(spark, data_dir), lex, ["airline_clean", "label"])
    s = F.col("overall_sentiment")
    rule_label = (F.when(s == "negative", 0).when(s == "neutral", 1).otherwise(2))
    df = c.select(analytics.scope_key(F.col("airline_clean")).alias("scope"), "label",
                  rule_label.alias("rule_label"))
    counts = analytics.with_total(df, "scope", [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("rule_label") == F.col("label")).alias("agree"),
        F.count_if(F.col("rule_label") == 0).alias("rule_negative"),
        F.count_if(F.col("label") == 0).alias("label_negative")])
    return counts.select("scope", "n", "agree", (F.col("agree") / F.col("n")).alias("agreement"),
                         "rule_negative", "label_negative")
