"""Clause triage: split reviews into clauses and give each a sentiment, department
and priority, by deterministic lexicon rules.

The rules are compiled from a :class:`~skytriage.rules.Lexicon` into built-in
expressions.  The per-clause logic is written once as three stages over named
fields and is used two ways:

* on an exploded clause table (``extract_issues`` and friends), where each stage
  becomes named columns, so no expression is evaluated twice;
* inside ``transform`` over a review's clause array (``analyze_reviews``), so a
  review and its nested issues are produced in one narrow pass, with no shuffle.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.lexicon import contains_any, distinct_hits, weighted_hits
from ..functions import materialize
from ..functions.text import clause_pieces, strip_ws, with_fallback, word_tokens
from ..rules import Lexicon
from .cleaning import airline_or_unknown

Getter = Callable[[str], Column]

ROUTING_ENGINE = "keyword_rules"

# A decider may replace the sentiment or department that the rules gave each clause, before the
# clause's priority follows from them.  It takes and returns the table of clauses.
Decider = Callable[[DataFrame], DataFrame]

# Rule sentiment constants: confidence = min(CAP, BASE + STEP * hits) for one-sided
# clauses; neutral otherwise.
POLAR_BASE, POLAR_STEP, POLAR_CAP = 0.75, 0.1, 0.98
POLAR_OTHER_NEGATIVE, POLAR_OTHER_NEUTRAL = 0.05, 0.10
NEUTRAL_CONFIDENCE = 0.70
NEUTRAL_PROBS = (0.20, 0.65, 0.15)
# Department confidence = min(CAP, BASE + STEP * score); DEFAULT when nothing hits.
DEPT_BASE, DEPT_STEP, DEPT_CAP, DEPT_DEFAULT_CONFIDENCE = 0.70, 0.08, 0.95, 0.65
# Sentiment confidence must be strictly above this for the HIGH rule.
HIGH_CONFIDENCE = 0.85


def _dept_col(rank: int) -> str:
    return f"dept_score_{rank}"


# ---------------------------------------------------------------- stages

def stage_tokens(get: Getter, clause_field: str = "clause") -> dict[str, Column]:
    lowered = F.lower(get(clause_field))
    return {"lowered": lowered}


def stage_words(get: Getter) -> dict[str, Column]:
    return {"tokens": word_tokens(get("lowered"))}


def stage_hits(get: Getter, lex: Lexicon, departments: bool = True) -> dict[str, Column]:
    tokens, lowered = get("tokens"), get("lowered")
    out = {
        "pos_hits": distinct_hits(tokens, lowered, lex.positive),
        "neg_hits": distinct_hits(tokens, lowered, lex.negative),
    }
    if departments:
        for d in lex.departments:
            out[_dept_col(d.rank)] = weighted_hits(tokens, lowered, d.keywords)
    return out


def rule_sentiment(p: Column, n: Column) -> dict[str, Column]:
    """Sentiment, confidence and (negative, neutral, positive) probabilities from hit counts."""
    pos_only = (p > 0) & (n == 0)
    neg_only = (n > 0) & (p == 0)
    pos_conf = F.least(F.lit(POLAR_CAP), F.lit(POLAR_BASE) + p.cast("double") * F.lit(POLAR_STEP))
    neg_conf = F.least(F.lit(POLAR_CAP), F.lit(POLAR_BASE) + n.cast("double") * F.lit(POLAR_STEP))
    return {
        "sentiment": F.when(pos_only, F.lit("positive")).when(neg_only, F.lit("negative"))
                      .otherwise(F.lit("neutral")),
        "confidence": F.when(pos_only, pos_conf).when(neg_only, neg_conf)
                       .otherwise(F.lit(NEUTRAL_CONFIDENCE)),
        "prob_negative": F.when(pos_only, F.lit(POLAR_OTHER_NEGATIVE)).when(neg_only, neg_conf)
                          .otherwise(F.lit(NEUTRAL_PROBS[0])),
        "prob_neutral": F.when(pos_only | neg_only, F.lit(POLAR_OTHER_NEUTRAL))
                         .otherwise(F.lit(NEUTRAL_PROBS[1])),
        "prob_positive": F.when(pos_only, pos_conf).when(neg_only, F.lit(POLAR_OTHER_NEGATIVE))
                          .otherwise(F.lit(NEUTRAL_PROBS[2])),
    }


def route(get: Getter, lex: Lexicon) -> dict[str, Column]:
    """Best department (ties to the lower rank) and its confidence from the six scores."""
    scores = [get(_dept_col(d.rank)) for d in lex.departments]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    dept = F.when(best <= 0, F.lit(lex.default_department))
    for d, s in zip(lex.departments, scores):
        dept = dept.when(s == best, F.lit(d.name))
    conf = F.when(best <= 0, F.lit(DEPT_DEFAULT_CONFIDENCE)).otherwise(
        F.bround(F.least(F.lit(DEPT_CAP), F.lit(DEPT_BASE) + best * F.lit(DEPT_STEP)), 4))
    return {"department": dept, "department_confidence": conf}


def priority(lowered: Column, sentiment: Column, confidence: Column, department: Column,
             lex: Lexicon) -> Column:
    """First rule that holds: not negative LOW; urgency phrases URGENT; confident or
    serious complaints to departments 1-3 HIGH; service phrases for the service
    department HIGH; otherwise MEDIUM."""
    high_depts = [d.name for d in lex.departments if d.rank in lex.high_ranks]
    urgent = contains_any(lowered, lex.urgent) | (
        lowered.contains(lex.delay_word) & contains_any(lowered, lex.urgent_delay))
    return (F.when(sentiment != F.lit("negative"), F.lit("LOW"))
             .when(urgent, F.lit("URGENT"))
             .when(department.isin(high_depts)
                   & ((confidence > F.lit(HIGH_CONFIDENCE)) | contains_any(lowered, lex.high)),
                   F.lit("HIGH"))
             .when((department == F.lit(lex.service_department)) & contains_any(lowered, lex.service_high),
                   F.lit("HIGH"))
             .otherwise(F.lit("MEDIUM")))


def stage_decide(get: Getter, lex: Lexicon) -> dict[str, Column]:
    out = rule_sentiment(get("pos_hits"), get("neg_hits"))
    out.update(route(get, lex))
    return out


def stage_priority(get: Getter, lex: Lexicon) -> dict[str, Column]:
    return {
        "priority": priority(get("lowered"), get("sentiment"), get("confidence"), get("department"), lex),
        "is_actionable": get("sentiment") == F.lit("negative"),
    }


# ---------------------------------------------------------------- clause tables

def _with(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    return df.withColumns(cols)


def clauses(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per clause of each row with non-null text: ``keep`` columns, clause_idx, clause.

    A review with no clause long enough becomes one clause, its stripped text
    (``posexplode_outer`` yields one empty row for it), so the pieces are
    computed once per review.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != text_col]
    d = df.filter(F.col(text_col).isNotNull()).select(*keep, text_col, clause_pieces(F.col(text_col)).alias("_pieces"))
    d = d.select(*keep, text_col, F.posexplode_outer("_pieces").alias("_pos", "_clause"))
    return d.select(*keep, F.coalesce(F.col("_pos"), F.lit(0)).cast("int").alias("clause_idx"),
                    F.coalesce(F.col("_clause"), strip_ws(F.col(text_col))).alias("clause"))


def _scored(clause_df: DataFrame, lex: Lexicon, departments: bool = True) -> DataFrame:
    df = _with(clause_df, stage_tokens(F.col))
    df = _with(df, stage_words(F.col))
    return _with(df, stage_hits(F.col, lex, departments))


def polarity_hits(clause_df: DataFrame, lex: Lexicon) -> DataFrame:
    df = _scored(clause_df, lex, departments=False)
    return df.select(*clause_df.columns, "pos_hits", "neg_hits")


def clause_sentiment(clause_df: DataFrame, lex: Lexicon) -> DataFrame:
    df = _scored(clause_df, lex, departments=False)
    df = _with(df, rule_sentiment(F.col("pos_hits"), F.col("neg_hits")))
    return df.select(*clause_df.columns, "sentiment", "confidence", "prob_negative", "prob_neutral",
                     "prob_positive")


def route_department(clause_df: DataFrame, lex: Lexicon) -> DataFrame:
    df = _with(_with(_with(clause_df, stage_tokens(F.col)), stage_words(F.col)),
               {_dept_col(d.rank): weighted_hits(F.col("tokens"), F.col("lowered"), d.keywords)
                for d in lex.departments})
    df = _with(df, route(F.col, lex))
    return df.select(*clause_df.columns, "department", "department_confidence")


def department_scores(clause_df: DataFrame, lex: Lexicon, keys: list[str]) -> DataFrame:
    """Six rows per clause: each department's score and its share of the clause's total."""
    df = _with(_with(clause_df, stage_tokens(F.col)), stage_words(F.col))
    df = _with(df, {_dept_col(d.rank): weighted_hits(F.col("tokens"), F.col("lowered"), d.keywords)
                    for d in lex.departments})
    total = None
    for d in lex.departments:
        total = F.col(_dept_col(d.rank)) if total is None else total + F.col(_dept_col(d.rank))
    df = df.withColumn("total_score", total)
    entries = F.array(*[F.struct(F.lit(d.name).alias("department"), F.lit(d.rank).alias("dept_rank"),
                                 F.col(_dept_col(d.rank)).alias("score")) for d in lex.departments])
    out = df.select(*keys, "total_score", F.inline(entries))
    return out.select(*keys, "department", F.col("dept_rank").cast("int").alias("dept_rank"), "score",
                      F.bround(F.col("score") / F.greatest(F.lit(1.0), F.col("total_score")), 4)
                      .alias("share"))


TRIAGE_FIELDS = ["sentiment", "confidence", "prob_negative", "prob_neutral", "prob_positive", "department",
                 "department_confidence", "priority", "is_actionable", "routing_engine"]


def triage_clauses(clause_df: DataFrame, lex: Lexicon, deciders: Sequence[Decider] = ()) -> DataFrame:
    """All per-clause triage fields on an exploded clause table, each evaluated once."""
    df = _scored(clause_df, lex)
    df = _with(df, stage_decide(F.col, lex)).withColumn("routing_engine", F.lit(ROUTING_ENGINE))
    for decide in deciders:
        df = decide(df)
    df = _with(df, stage_priority(F.col, lex))
    return materialize(df.select(*clause_df.columns, "lowered", *TRIAGE_FIELDS), TRIAGE_FIELDS)


def assign_priority(clause_df: DataFrame, lex: Lexicon) -> DataFrame:
    df = triage_clauses(clause_df, lex)
    return df.select(*clause_df.columns, "sentiment", "department", "priority")


ISSUE_COLUMNS = ["issue_description", "department", "department_confidence", "sentiment",
                 "sentiment_confidence", "prob_negative", "prob_neutral", "prob_positive", "priority",
                 "is_actionable", "routing_engine"]


def extract_issues(reviews: DataFrame, lex: Lexicon, key_cols: list[str], text_col: str = "text",
                   airline_col: str | None = "airline", deciders: Sequence[Decider] = ()) -> DataFrame:
    """One row per clause of each review with text: sentiment, department, priority, actionability.

    ``deciders`` let a trained model or an entailment scorer overrule the rules, see
    ``models.decide_unmatched`` and ``zero_shot.decide_department``.
    """
    base = reviews.filter(F.col(text_col).isNotNull())
    cols = list(key_cols)
    if airline_col is not None:
        base = base.withColumn("_airline", airline_or_unknown(F.col(airline_col)))
        cols.append("_airline")
    cl = clauses(base, text_col=text_col, keep=cols)
    df = triage_clauses(cl, lex, deciders)
    out = [*key_cols]
    if airline_col is not None:
        out.append(F.col("_airline").alias("airline"))
    return df.select(
        *out, "clause_idx",
        F.col("clause").alias("issue_description"), "department", "department_confidence", "sentiment",
        F.col("confidence").alias("sentiment_confidence"), "prob_negative", "prob_neutral", "prob_positive",
        "priority", "is_actionable", "routing_engine")


def review_sentiment(reviews: DataFrame, lex: Lexicon, key_cols: list[str], text_col: str = "text") -> DataFrame:
    """Overall sentiment of each whole text: the clause rules applied to the full text."""
    df = reviews.filter(F.col(text_col).isNotNull()).select(*key_cols, F.col(text_col).alias("_text"))
    df = df.withColumn("_lowered", F.lower("_text")).withColumn("_tokens", word_tokens(F.col("_lowered")))
    df = df.withColumns({"_p": distinct_hits(F.col("_tokens"), F.col("_lowered"), lex.positive),
                         "_n": distinct_hits(F.col("_tokens"), F.col("_lowered"), lex.negative)})
    s = rule_sentiment(F.col("_p"), F.col("_n"))
    return df.select(*key_cols, s["sentiment"].alias("overall_sentiment"),
                     s["confidence"].alias("overall_confidence"), s["prob_negative"].alias("prob_negative"),
                     s["prob_neutral"].alias("prob_neutral"), s["prob_positive"].alias("prob_positive"))


def _transform_stage(arr: Column, stage: Callable[[Getter], dict[str, Column]], carry: list[str]) -> Column:
    def f(x):
        new = stage(lambda n: x[n])
        return F.struct(*[x[c].alias(c) for c in carry], *[v.alias(k) for k, v in new.items()])
    return F.transform(arr, f)


def analyze_reviews(reviews: DataFrame, lex: Lexicon, key_cols: list[str], text_col: str = "text",
                    airline_col: str = "airline", deciders: Sequence[Decider] = ()) -> DataFrame:
    """One row per review with text: overall sentiment, clause counts, departments and nested issues.

    Built with array functions over each review's clauses, so it needs no shuffle
    and no review key, and copies of a review stay separate rows.  With ``deciders``
    (see ``extract_issues``) clauses are scored in batches and gathered again per review.
    """
    df = reviews.select(*key_cols, airline_or_unknown(F.col(airline_col)).alias("airline"),
                        F.col(text_col).alias("review_text"))
    if deciders:
        return _summaries(_decided_reviews(df, lex, deciders), key_cols)
    df = review_sentiment(df, lex, [*key_cols, "airline", "review_text"], "review_text")
    df = df.withColumn("_pieces", clause_pieces(F.col("review_text")))
    arr = F.transform(with_fallback(F.col("_pieces"), F.col("review_text")),
                      lambda c, i: F.struct(i.cast("int").alias("clause_idx"), c.alias("clause")))
    carry = ["clause_idx", "clause"]
    arr = _transform_stage(arr, lambda g: stage_tokens(g), carry)
    carry = carry + ["lowered"]
    arr = _transform_stage(arr, lambda g: stage_words(g), carry)
    carry = carry + ["tokens"]
    arr = _transform_stage(arr, lambda g: stage_hits(g, lex), carry)
    carry2 = ["clause_idx", "clause", "lowered"]
    arr = _transform_stage(arr, lambda g: stage_decide(g, lex), carry2)
    arr = _transform_stage(arr, lambda g: stage_priority(g, lex),
                           carry2 + ["sentiment", "confidence", "department", "department_confidence"])
    issues = F.transform(arr, lambda x: F.struct(
        x["clause_idx"].alias("clause_idx"), x["clause"].alias("issue_description"),
        x["department"].alias("department"), x["department_confidence"].alias("department_confidence"),
        x["sentiment"].alias("sentiment"), x["confidence"].alias("sentiment_confidence"),
        x["priority"].alias("priority"), x["is_actionable"].alias("is_actionable")))
    return _summaries(df.withColumn("extracted_issues", issues), key_cols)


def _decided_reviews(reviews: DataFrame, lex: Lexicon, deciders: Sequence[Decider]) -> DataFrame:
    """The reviews with overall sentiment and nested issues, where deciders judge every clause.

    Copies of a review have the same result, so each is scored once, under a checksum of its
    content, and repeated at the end.  The whole text goes along as clause -1; the deciders'
    verdict on it is the overall sentiment.
    """
    kept = reviews.columns
    rows = reviews.filter(F.col("review_text").isNotNull())
    rows = rows.groupBy(F.sha2(F.to_json(F.struct(*kept)), 256).alias("_id"), *kept).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    pieces = F.concat(F.array("review_text"), with_fallback(F.col("_pieces"), F.col("review_text")))
    texts = (rows.withColumn("_pieces", clause_pieces(F.col("review_text")))
             .select("_id", F.struct(*kept, "_copies").alias("_row"), F.posexplode(pieces).alias("_pos", "clause")))
    texts = texts.select("_id", (F.col("_pos") - 1).alias("clause_idx"), "clause", F.when(F.col("_pos") == 0, F.col("_row")).alias("_row"))
    issue = F.struct("clause_idx", F.col("clause").alias("issue_description"), "department", "department_confidence",
                     "sentiment", F.col("confidence").alias("sentiment_confidence"), "priority", "is_actionable")
    whole = F.struct("_row", F.col("sentiment").alias("overall_sentiment"), F.col("confidence").alias("overall_confidence"))
    found = triage_clauses(texts, lex, deciders).groupBy("_id").agg(
        F.first(F.when(F.col("clause_idx") < 0, whole), ignorenulls=True).alias("_whole"),
        F.array_sort(F.collect_list(F.when(F.col("clause_idx") >= 0, issue))).alias("extracted_issues"))
    return found.select("_whole._row.*", "_whole.overall_sentiment", "_whole.overall_confidence", "extracted_issues",
                        F.explode(F.array_repeat(F.lit(0), F.col("_whole._row._copies"))).alias("_copy"))


def _summaries(df: DataFrame, key_cols: list[str]) -> DataFrame:
    return df.select(
        *key_cols, "airline", "review_text", "overall_sentiment", "overall_confidence",
        F.size("extracted_issues").cast("int").alias("total_issues_detected"),
        F.size(F.filter("extracted_issues", lambda x: x["is_actionable"])).cast("int").alias("actionable_issues"),
        F.array_sort(F.array_distinct(F.transform("extracted_issues", lambda x: x["department"])))
        .alias("target_departments"),
        "extracted_issues")
