"""Dashboard analytics over the clean review table.

Every aggregate here is a hash aggregate with a map-side partial step, so the
shuffle carries one row per group per task however skewed the airlines are (one
carrier writes about a tenth of all reviews).  Per-airline figures and the
all-airlines row come from one scan: the total is summed from the per-airline
partial counts instead of re-reading the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import ALL_AIRLINES, SUPER_ADMIN, UNKNOWN_AIRLINE
from .cleaning import survives_cleaning
from .sampling import row_uniform


def scope_key(airline_clean: Column) -> Column:
    """Tenant scope of a review: its airline lower-cased (spaces kept)."""
    return F.lower(airline_clean)


def scope_tenant(clean: DataFrame, scope: str | None) -> DataFrame:
    """One airline's reviews ignoring case, or every review for 'All Airlines' / None."""
    if scope is None or scope == ALL_AIRLINES:
        return clean
    return clean.filter(scope_key(F.col("airline_clean")) == F.lit(scope.lower()))


_COUNT_COLUMNS = ["total_reviews", "complaints", "compliments", "neutrals"]


def _count_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if(F.col("airline_sentiment") == "negative").alias("complaints"),
        F.count_if(F.col("airline_sentiment") == "positive").alias("compliments"),
        F.count_if(F.col("airline_sentiment") == "neutral").alias("neutrals"),
    ]


def _counts(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(*_count_aggs())


def with_total(df: DataFrame, key: str, aggs: list[Column], total_name: str = ALL_AIRLINES) -> DataFrame:
    """Aggregate per ``key`` plus one total row named ``total_name``, from a single scan.

    ``rollup`` feeds both grouping levels into the same map-side partial
    aggregation, so the input is read and cleaned once.
    """
    g = df.rollup(key).agg(*aggs, F.grouping(key).alias("_total"))
    return g.withColumn(key, F.when(F.col("_total") == 1, F.lit(total_name)).otherwise(F.col(key))).drop("_total")


def _pct(part: Column, total: Column) -> Column:
    return F.try_divide(part.cast("double") * F.lit(100.0), total.cast("double"))


def _kpi_columns() -> list[Column]:
    neg = _pct(F.col("complaints"), F.col("total_reviews"))
    pos = _pct(F.col("compliments"), F.col("total_reviews"))
    return [
        neg.alias("negative_pct"), pos.alias("positive_pct"),
        _pct(F.col("neutrals"), F.col("total_reviews")).alias("neutral_pct"),
        (pos - neg).alias("net_sentiment_score"),
    ]


def _alert() -> Column:
    return (F.col("complaints") * 2 > F.col("total_reviews")).alias("alert")


def sentiment_kpis(clean: DataFrame, scope: str | None = ALL_AIRLINES) -> DataFrame:
    """Headline KPIs for one scope; an empty scope gives zeros and null percentages."""
    name = ALL_AIRLINES if scope is None else scope
    c = _counts(scope_tenant(clean, scope), [])
    return c.select(F.lit(name).alias("scope"), "total_reviews", "complaints", "compliments", "neutrals",
                    *_kpi_columns())


def scope_counts(clean: DataFrame) -> DataFrame:
    """Counts per lower-cased airline plus the 'All Airlines' row, from one scan."""
    return with_total(clean.withColumn("scope", scope_key(F.col("airline_clean"))), "scope", _count_aggs())


def negativity_alert(clean: DataFrame) -> DataFrame:
    c = scope_counts(clean)
    return c.select("scope", "total_reviews", "complaints",
                    _pct(F.col("complaints"), F.col("total_reviews")).alias("negative_pct"), _alert())


def airline_scorecard(clean: DataFrame) -> DataFrame:
    """KPIs of every airline ranked by Net Sentiment Score, plus the all-airlines row."""
    c = scope_counts(clean).select("scope", "total_reviews", "complaints", "compliments", "neutrals",
                                   *_kpi_columns(), _alert())
    is_all = F.col("scope") == ALL_AIRLINES
    # The ranking window sees one row per airline: the input is already aggregated.
    w = Window.partitionBy(is_all).orderBy(F.col("net_sentiment_score").desc_nulls_last(), "scope")
    return c.withColumn("score_rank", F.when(~is_all, F.row_number().over(w)).cast("int"))


def sentiment_distribution(clean: DataFrame) -> DataFrame:
    g = clean.groupBy("airline_sentiment", "label").agg(F.count(F.lit(1)).alias("n"))
    # The share window runs over the few aggregated label rows only.
    return (g.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))
             .orderBy("label", "airline_sentiment"))


def airline_volume(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("airline_clean").agg(F.count(F.lit(1)).alias("n"))
                 .orderBy(F.col("n").desc(), "airline_clean"))


def airline_sentiment_matrix(clean: DataFrame) -> DataFrame:
    return clean.groupBy("airline_clean", "airline_sentiment").agg(F.count(F.lit(1)).alias("n"))


def distinct_airlines(clean: DataFrame) -> DataFrame:
    return clean.select("airline_clean").where(F.col("airline_clean").isNotNull()).distinct() \
                .orderBy("airline_clean")


def top_complaints(clean: DataFrame, top_all: int = 5, top_airline: int = 8) -> DataFrame:
    """Top complaint reasons among exact-'negative' reviews: overall and per lower-cased airline."""
    neg = clean.filter(F.col("airline_sentiment") == "negative") \
               .select(scope_key(F.col("airline_clean")).alias("scope"), "negativereason_clean")
    # Per (reason, scope) and per reason over all scopes, from one scan; the grand total is dropped.
    g = neg.rollup("negativereason_clean", "scope").agg(
        F.count(F.lit(1)).alias("n"), F.grouping("negativereason_clean").alias("_gr"), F.grouping("scope").alias("_gs"))
    both = g.filter(F.col("_gr") == 0).select(
        F.when(F.col("_gs") == 1, F.lit(ALL_AIRLINES)).otherwise(F.col("scope")).alias("scope"),
        "negativereason_clean", "n")
    w = Window.partitionBy("scope").orderBy(F.col("n").desc(), "negativereason_clean")
    ranked = both.withColumn("reason_rank", F.row_number().over(w).cast("int"))
    keep = F.when(F.col("scope") == ALL_AIRLINES, F.lit(top_all)).otherwise(F.lit(top_airline))
    return ranked.filter(F.col("reason_rank") <= keep).select("scope", "reason_rank", "negativereason_clean", "n")


SEARCH_LIMIT = 150


def search_reviews(clean: DataFrame, scope: str | None, query: str | None, limit: int = SEARCH_LIMIT) -> DataFrame:
    """Regex search (lower-cased query) inside a tenant scope; first ``limit`` matches in id order."""
    df = scope_tenant(clean, scope)
    if query:
        df = df.filter(F.col("clean_text").rlike(query.lower()))
    return (df.select("tweet_id", "airline_clean", "clean_text", "airline_sentiment", "negativereason_clean")
              .orderBy("tweet_id", "clean_text", "airline_sentiment").limit(limit))


def account_row(accounts: DataFrame, username: str) -> DataFrame:
    """The account's (role, airline); usernames are unique, so this is at most one row."""
    return accounts.filter(F.col("username") == F.lit(username)).select("role", F.col("airline").alias("acct_airline"))


def scope_by_role(clean: DataFrame, accounts: DataFrame, username: str, chosen: str | None = None) -> DataFrame:
    """Reviews an account may see: all (or a chosen airline) for super admins, else its own airline.

    The account side is one row (unique username), broadcast to every task; the
    review side is filtered in place, with no shuffle.
    """
    acct = F.broadcast(account_row(accounts, username))
    key = scope_key(F.col("airline_clean"))
    if chosen is None or chosen == ALL_AIRLINES:
        admin_ok = F.lit(True)
    else:
        admin_ok = key == F.lit(chosen.lower())
    cond = (((F.col("role") == SUPER_ADMIN) & admin_ok)
            | ((F.col("role") != SUPER_ADMIN) & (key == F.lower(F.col("acct_airline")))))
    return clean.join(acct, cond, "left_semi")


def etl_retention(raw: DataFrame) -> DataFrame:
    """Raw rows, rows that survive cleaning and the share kept, in one pass over the raw table."""
    c = raw.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(survives_cleaning()).alias("clean_rows"))
    return c.select(
        "raw_rows", "clean_rows", (F.col("raw_rows") - F.col("clean_rows")).alias("dropped_rows"),
        F.try_divide(F.col("clean_rows").cast("double") * 100.0, F.col("raw_rows").cast("double")).alias("kept_pct"))


def preview_cleaning(clean: DataFrame, n: int = 3) -> DataFrame:
    return (clean.select("tweet_id", "text", "clean_text", "airline_sentiment")
                 .orderBy("tweet_id", "text", "clean_text").limit(n))


# ---------------------------------------------------------------- approximate

def approx_distinct_reviews(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog++ distinct tweet estimate per airline (mergeable partial sketches)."""
    return clean.groupBy("airline_clean").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("tweet_id", rsd).cast("bigint").alias("distinct_tweets_est"))


def approx_complaint_terms(tokens: DataFrame, k: int = 20) -> DataFrame:
    """Top-k terms by number of negative reviews containing them.

    Each review contributes its distinct tokens once; counts are combined map-side,
    so the shuffle holds one row per distinct term per task, and the top-k is a
    bounded take-ordered.
    """
    docs = tokens.select(F.explode(F.array_distinct("tokens")).alias("term"))
    counts = docs.groupBy("term").agg(F.count(F.lit(1)).alias("est_docs"))
    top = counts.orderBy(F.col("est_docs").desc(), "term").limit(k)
    w = Window.orderBy(F.col("est_docs").desc(), "term")
    # The window sees only the k rows kept above.
    return top.select(F.row_number().over(w).cast("int").alias("term_rank"), "term", "est_docs")


def approx_sentiment_kpis(raw: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sentiment percentages and totals per scope, estimated by cleaning only a sample of the raw reviews.

    One scan counts all raw reviews per scope and sentiment, and cleans a repeatable ``fraction``
    of them to see what share survives; each count is scaled by that share.  Only the survival
    share is estimated, so the percentages vary far less than those of a plain sample.
    """
    sampled = row_uniform(raw, seed, ["tweet_id", "text"]) < F.lit(float(fraction))
    strata = raw.groupBy(scope_key(F.coalesce(F.col("airline"), F.lit(UNKNOWN_AIRLINE))).alias("scope"),
                         "airline_sentiment").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(sampled).alias("sampled"),
        F.count_if(sampled & survives_cleaning()).alias("clean"))
    strata = strata.filter(F.col("clean") > 0).withColumn("est", F.col("rows") * F.col("clean") / F.col("sampled"))
    parts = {"complaints": "negative", "compliments": "positive", "neutrals": "neutral"}
    c = with_total(strata, "scope", [F.sum("est").alias("total")] + [
        F.sum(F.when(F.col("airline_sentiment") == name, F.col("est")).otherwise(0.0)).alias(part)
        for part, name in parts.items()])
    # An empty table has no rows to estimate from, so its total row goes too.
    return c.filter(F.col("total") > 0).select(
        "scope", F.round("total").cast("bigint").alias("est_total"),
        _pct(F.col("complaints"), F.col("total")).alias("negative_pct"),
        _pct(F.col("compliments"), F.col("total")).alias("positive_pct"),
        _pct(F.col("neutrals"), F.col("total")).alias("neutral_pct"))
