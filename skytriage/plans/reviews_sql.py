"""Reference SQL (DuckDB dialect) for the review, dashboard and triage queries.

Each constant states, independently of the Spark code, what the query of the same
name returns when the tables are registered as views under their own names.  The
tests run both and compare.  Regular expressions here are RE2, so the Unicode
whitespace and word classes are spelled out as in the Spark code.
"""

# Unicode whitespace and word characters (see skytriage.functions.text).
_WS = r"[\s\x0B\x1C-\x1F\x85\p{Z}]"
_NW = r"[^\p{L}\p{N}_]"
_ASCII_WS = r"[\t\n\x0B\f\r ]"

CLEAN_REVIEWS_CTE = rf"""
clean_base AS (
  SELECT *, lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           regexp_replace(text, '&amp;', ' and ', 'g'),
           '&lt;|&gt;', ' ', 'g'),
           'https?://[^\t\n\x0B\f\r ]+|www\.[^\t\n\x0B\f\r ]+', ' ', 'g'),
           '@[A-Za-z0-9_]+', ' ', 'g'),
           '[^a-zA-Z0-9\t\n\x0B\f\r .,!?''-]', ' ', 'g'),
           '{_ASCII_WS}+', ' ', 'g'))) AS clean_text
  FROM reviews_raw
  WHERE text IS NOT NULL AND airline_sentiment IS NOT NULL AND trim(text) <> ''
),
clean_reviews AS (
  SELECT tweet_id, coalesce(airline, 'Unknown') AS airline_clean, clean_text, text, airline_sentiment,
         CAST(CASE lower(airline_sentiment) WHEN 'negative' THEN 0 WHEN 'neutral' THEN 1
                   WHEN 'positive' THEN 2 END AS INTEGER) AS label,
         airline_sentiment_confidence,
         coalesce(negativereason, 'Not Specified / Non-Negative') AS negativereason_clean,
         CAST(length(clean_text) AS INTEGER) AS char_count,
         CAST(len(string_split(clean_text, ' ')) AS INTEGER) AS word_count,
         tweet_created
  FROM clean_base
  WHERE length(clean_text) > 2 AND lower(airline_sentiment) IN ('negative', 'neutral', 'positive')
)"""

CLEAN_REVIEWS_SQL = f"WITH {CLEAN_REVIEWS_CTE} SELECT * FROM clean_reviews"

NORMALIZE_TEXT_SQL = rf"""WITH {CLEAN_REVIEWS_CTE}
SELECT tweet_id, text, lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           regexp_replace(text, '&amp;', ' and ', 'g'), '&lt;|&gt;', ' ', 'g'),
           'https?://[^\t\n\x0B\f\r ]+|www\.[^\t\n\x0B\f\r ]+', ' ', 'g'), '@[A-Za-z0-9_]+', ' ', 'g'),
           '[^a-zA-Z0-9\t\n\x0B\f\r .,!?''-]', ' ', 'g'), '{_ASCII_WS}+', ' ', 'g'))) AS clean_text
FROM reviews_raw WHERE text IS NOT NULL"""

ENCODE_LABEL_SQL = """
SELECT tweet_id, airline_sentiment,
       CAST(CASE lower(airline_sentiment) WHEN 'negative' THEN 0 WHEN 'neutral' THEN 1
                 WHEN 'positive' THEN 2 END AS INTEGER) AS label
FROM reviews_raw WHERE lower(airline_sentiment) IN ('negative', 'neutral', 'positive')"""

ETL_RETENTION_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT r.n AS raw_rows, c.n AS clean_rows, r.n - c.n AS dropped_rows,
       CASE WHEN r.n > 0 THEN c.n * 100.0 / r.n END::DOUBLE AS kept_pct
FROM (SELECT count(*) AS n FROM reviews_raw) r, (SELECT count(*) AS n FROM clean_reviews) c"""

PREVIEW_CLEANING_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT tweet_id, text, clean_text, airline_sentiment FROM clean_reviews
ORDER BY tweet_id, text, clean_text LIMIT 3"""

SENTIMENT_DISTRIBUTION_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT airline_sentiment, label, count(*) AS n, (count(*) / sum(count(*)) OVER ())::DOUBLE AS share
FROM clean_reviews GROUP BY airline_sentiment, label ORDER BY label, airline_sentiment"""

AIRLINE_VOLUME_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT airline_clean, count(*) AS n FROM clean_reviews GROUP BY airline_clean ORDER BY n DESC, airline_clean"""

AIRLINE_SENTIMENT_MATRIX_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT airline_clean, airline_sentiment, count(*) AS n FROM clean_reviews GROUP BY ALL"""

DISTINCT_AIRLINES_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT DISTINCT airline_clean FROM clean_reviews WHERE airline_clean IS NOT NULL ORDER BY airline_clean"""

TOP_COMPLAINTS_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
neg AS (SELECT lower(airline_clean) AS scope, negativereason_clean FROM clean_reviews
        WHERE airline_sentiment = 'negative'),
counts AS (SELECT scope, negativereason_clean, count(*) AS n FROM neg GROUP BY ALL
           UNION ALL
           SELECT 'All Airlines', negativereason_clean, count(*) FROM neg GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY scope ORDER BY n DESC, negativereason_clean)
                          AS INTEGER) AS reason_rank FROM counts)
SELECT scope, reason_rank, negativereason_clean, n FROM ranked
WHERE reason_rank <= CASE WHEN scope = 'All Airlines' THEN 5 ELSE 8 END"""

_KPI_COUNTS = """count(*) AS total_reviews,
       count(*) FILTER (WHERE airline_sentiment = 'negative') AS complaints,
       count(*) FILTER (WHERE airline_sentiment = 'positive') AS compliments,
       count(*) FILTER (WHERE airline_sentiment = 'neutral') AS neutrals"""

_KPI_PCTS = """CASE WHEN total_reviews > 0 THEN 100.0 * complaints / total_reviews END::DOUBLE AS negative_pct,
       CASE WHEN total_reviews > 0 THEN 100.0 * compliments / total_reviews END::DOUBLE AS positive_pct,
       CASE WHEN total_reviews > 0 THEN 100.0 * neutrals / total_reviews END::DOUBLE AS neutral_pct,
       CASE WHEN total_reviews > 0 THEN 100.0 * compliments / total_reviews
                                        - 100.0 * complaints / total_reviews END::DOUBLE AS net_sentiment_score"""

SENTIMENT_KPIS_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
c AS (SELECT {_KPI_COUNTS} FROM clean_reviews)
SELECT 'All Airlines' AS scope, total_reviews, complaints, compliments, neutrals, {_KPI_PCTS} FROM c"""

_SCOPE_COUNTS = f"""scoped AS (
  SELECT lower(airline_clean) AS scope, {_KPI_COUNTS} FROM clean_reviews GROUP BY 1
  UNION ALL
  SELECT 'All Airlines', {_KPI_COUNTS} FROM clean_reviews)"""

NEGATIVITY_ALERT_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, {_SCOPE_COUNTS}
SELECT scope, total_reviews, complaints,
       CASE WHEN total_reviews > 0 THEN 100.0 * complaints / total_reviews END::DOUBLE AS negative_pct,
       2 * complaints > total_reviews AS alert
FROM scoped"""

AIRLINE_SCORECARD_SQL = f"""WITH {CLEAN_REVIEWS_CTE}, {_SCOPE_COUNTS},
k AS (SELECT scope, total_reviews, complaints, compliments, neutrals, {_KPI_PCTS},
             2 * complaints > total_reviews AS alert FROM scoped)
SELECT *, CASE WHEN scope <> 'All Airlines' THEN CAST(row_number() OVER (
            PARTITION BY scope = 'All Airlines' ORDER BY net_sentiment_score DESC NULLS LAST, scope) AS INTEGER)
          END AS score_rank
FROM k"""

SCOPE_TENANT_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT * FROM clean_reviews WHERE lower(airline_clean) = lower('Aerolumen')"""

SEARCH_REVIEWS_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT tweet_id, airline_clean, clean_text, airline_sentiment, negativereason_clean FROM clean_reviews
WHERE regexp_matches(clean_text, 'delay') ORDER BY tweet_id, clean_text, airline_sentiment LIMIT 150"""

SCOPE_BY_ROLE_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
acct AS (SELECT role, airline FROM accounts WHERE username = 'lower_admin')
SELECT c.* FROM clean_reviews c
WHERE EXISTS (SELECT 1 FROM acct WHERE acct.role = 'super_admin'
                 OR (acct.role <> 'super_admin' AND lower(c.airline_clean) = lower(acct.airline)))"""

TOKENIZE_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT tweet_id, string_split(lower(clean_text), ' ') AS tokens FROM clean_reviews"""

# ---------------------------------------------------------------- clause triage

def _strip(x: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    return "regexp_replace(" + x + ", '^" + _WS + "+|" + _WS + "+$', '', 'g')"


_DELIMITER = (
    "(?i)(?:" + _WS + "*;" + _WS + "*"
    "|" + _WS + "*," + _WS + "*(?:but|however|although|while|and|yet)" + _WS + "*"
    "|" + _WS + "+(?:but|however|although|while|and" + _WS + "+you|and" + _WS + "+they|and" + _WS
    + "+we|and" + _WS + "+my|and" + _WS + "+the)" + _WS + "*"
    r"|\. |\n+)"
)
_LEAD = r"^[@\s\x0B\x1C-\x1F\x85\p{Z},.\-]+"
_PIECE = _strip("regexp_replace(" + _strip("regexp_replace(p, '" + _LEAD + "', '')")
                + r", '@[\p{L}\p{N}_]+', '', 'g')")


def _hit(text: str, term: str, tokens: str) -> str:
    """Whole-word hit: a token for plain words, a guarded pattern for hyphenated terms."""
    return (f"CASE WHEN regexp_matches({term}, '^[\\p{{L}}\\p{{N}}_]+$') THEN list_contains({tokens}, {term}) "
            f"ELSE regexp_matches({text}, '(^|{_NW})' || {term} || '({_NW}|$)') END")


def clauses_cte(source: str) -> str:
    """Triage CTEs over ``source``, a relation with tweet_id, airline and text."""
    return CLAUSES_CTE.replace("FROM reviews_raw WHERE text IS NOT NULL", f"FROM {source} WHERE text IS NOT NULL")


CLAUSES_CTE = f"""
split_raw AS (
  SELECT tweet_id, airline, text,
         list_filter(list_transform(regexp_split_to_array(text, '{_DELIMITER}'), lambda p: {_PIECE}),
                     lambda x: length(x) > 5) AS kept
  FROM reviews_raw WHERE text IS NOT NULL),
split_arr AS (
  SELECT tweet_id, airline, text, CASE WHEN len(kept) > 0 THEN kept ELSE [{_strip('text')}] END AS arr
  FROM split_raw),
clauses AS (
  SELECT row_number() OVER () AS cid, tweet_id, airline, text, clause, CAST(clause_idx AS INTEGER) AS clause_idx
  FROM (SELECT tweet_id, airline, text, unnest(arr) AS clause, generate_subscripts(arr, 1) - 1 AS clause_idx
        FROM split_arr)),
clause_low AS (SELECT *, lower(clause) AS low, regexp_split_to_array(lower(clause), '{_NW}+') AS toks FROM clauses),
hits AS (
  SELECT c.*,
    CAST((SELECT count(DISTINCT l.term) FROM triage_lexicon l
          WHERE l.list_name = 'positive' AND {_hit('c.low', 'l.term', 'c.toks')}) AS INTEGER) AS pos_hits,
    CAST((SELECT count(DISTINCT l.term) FROM triage_lexicon l
          WHERE l.list_name = 'negative' AND {_hit('c.low', 'l.term', 'c.toks')}) AS INTEGER) AS neg_hits
  FROM clause_low c),
dept_names AS (
  SELECT list_order AS dept_rank, max(department) AS department FROM triage_lexicon
  WHERE list_name = 'department' GROUP BY list_order),
dept_terms AS (
  SELECT list_order AS dept_rank, term, max(weight) AS weight FROM triage_lexicon
  WHERE list_name = 'department' GROUP BY list_order, term),
dept_scores AS (
  SELECT c.cid, d.dept_rank, any_value(n.department) AS department,
         coalesce(sum(CASE WHEN {_hit('c.low', 'd.term', 'c.toks')} THEN d.weight END), 0.0)::DOUBLE AS score
  FROM clause_low c, dept_terms d JOIN dept_names n USING (dept_rank)
  GROUP BY c.cid, d.dept_rank),
best AS (SELECT cid, max(score) AS best_score FROM dept_scores GROUP BY cid),
routed AS (
  SELECT b.cid, b.best_score,
         CASE WHEN b.best_score <= 0 THEN 'Customer Experience'
              ELSE (SELECT arg_min(s.department, s.dept_rank) FROM dept_scores s
                    WHERE s.cid = b.cid AND s.score = b.best_score) END AS department,
         CASE WHEN b.best_score <= 0 THEN NULL
              ELSE (SELECT min(s.dept_rank) FROM dept_scores s
                    WHERE s.cid = b.cid AND s.score = b.best_score) END AS dept_rank,
         CASE WHEN b.best_score <= 0 THEN 0.65
              ELSE round_even(least(0.95, 0.70 + 0.08 * b.best_score), 4) END::DOUBLE AS department_confidence
  FROM best b),
decided AS (
  SELECT h.*, r.department, r.dept_rank, r.department_confidence,
    CASE WHEN pos_hits > 0 AND neg_hits = 0 THEN 'positive'
         WHEN neg_hits > 0 AND pos_hits = 0 THEN 'negative' ELSE 'neutral' END AS sentiment,
    CASE WHEN pos_hits > 0 AND neg_hits = 0 THEN least(0.98, 0.75 + 0.1 * pos_hits)
         WHEN neg_hits > 0 AND pos_hits = 0 THEN least(0.98, 0.75 + 0.1 * neg_hits)
         ELSE 0.70 END::DOUBLE AS confidence,
    CASE WHEN pos_hits > 0 AND neg_hits = 0 THEN 0.05
         WHEN neg_hits > 0 AND pos_hits = 0 THEN least(0.98, 0.75 + 0.1 * neg_hits)
         ELSE 0.20 END::DOUBLE AS prob_negative,
    CASE WHEN (pos_hits > 0) <> (neg_hits > 0) THEN 0.10 ELSE 0.65 END::DOUBLE AS prob_neutral,
    CASE WHEN pos_hits > 0 AND neg_hits = 0 THEN least(0.98, 0.75 + 0.1 * pos_hits)
         WHEN neg_hits > 0 AND pos_hits = 0 THEN 0.05
         ELSE 0.15 END::DOUBLE AS prob_positive
  FROM hits h JOIN routed r USING (cid)),
_phrase AS (SELECT list_name, term FROM triage_lexicon),
triaged AS (
  SELECT d.*,
    CASE WHEN sentiment <> 'negative' THEN 'LOW'
         WHEN EXISTS (SELECT 1 FROM _phrase p WHERE p.list_name = 'urgent_phrase' AND contains(d.low, p.term))
              OR (contains(d.low, 'delay') AND EXISTS (SELECT 1 FROM _phrase p
                   WHERE p.list_name = 'urgent_delay_phrase' AND contains(d.low, p.term))) THEN 'URGENT'
         WHEN coalesce(dept_rank, 4) IN (1, 2, 3) AND (confidence > 0.85::DOUBLE OR EXISTS (
              SELECT 1 FROM _phrase p WHERE p.list_name = 'high_phrase' AND contains(d.low, p.term))) THEN 'HIGH'
         WHEN department = 'Customer Experience' AND EXISTS (SELECT 1 FROM _phrase p
              WHERE p.list_name = 'service_high_phrase' AND contains(d.low, p.term)) THEN 'HIGH'
         ELSE 'MEDIUM' END AS priority
  FROM decided d)"""

SPLIT_CLAUSES_SQL = f"WITH {CLAUSES_CTE} SELECT tweet_id, clause_idx, clause FROM clauses"

POLARITY_HITS_SQL = f"WITH {CLAUSES_CTE} SELECT tweet_id, clause_idx, clause, pos_hits, neg_hits FROM hits"

CLAUSE_SENTIMENT_SQL = f"""WITH {CLAUSES_CTE}
SELECT tweet_id, clause_idx, clause, sentiment, confidence, prob_negative, prob_neutral, prob_positive
FROM decided"""

ROUTE_DEPARTMENT_SQL = f"""WITH {CLAUSES_CTE}
SELECT tweet_id, clause_idx, clause, department, department_confidence FROM decided"""

DEPARTMENT_SCORES_SQL = f"""WITH {CLAUSES_CTE},
tot AS (SELECT cid, sum(score) AS total FROM dept_scores GROUP BY cid)
SELECT c.tweet_id, c.clause_idx, s.department, CAST(s.dept_rank AS INTEGER) AS dept_rank, s.score,
       round_even(s.score / greatest(1.0, t.total), 4)::DOUBLE AS share
FROM dept_scores s JOIN tot t USING (cid) JOIN clauses c USING (cid)"""

ASSIGN_PRIORITY_SQL = f"""WITH {CLAUSES_CTE}
SELECT tweet_id, clause_idx, clause, sentiment, department, priority FROM triaged"""

EXTRACT_ISSUES_SQL = f"""WITH {CLAUSES_CTE}
SELECT tweet_id, CASE WHEN airline IS NULL OR airline = '' THEN 'Unknown' ELSE airline END AS airline,
       clause_idx, clause AS issue_description, department, department_confidence, sentiment,
       confidence AS sentiment_confidence, prob_negative, prob_neutral, prob_positive, priority,
       sentiment = 'negative' AS is_actionable, 'keyword_rules' AS routing_engine
FROM triaged"""

COMPLAINT_ROUTING_SUMMARY_SQL = f"""WITH {CLAUSES_CTE}
SELECT CASE WHEN airline IS NULL OR airline = '' THEN 'Unknown' ELSE airline END AS airline,
       department, priority, count(*) AS n
FROM triaged WHERE sentiment = 'negative' GROUP BY ALL"""

_REVIEW_HITS = f"""
rev AS (SELECT tweet_id, text, lower(text) AS low, regexp_split_to_array(lower(text), '{_NW}+') AS toks
        FROM reviews_raw WHERE text IS NOT NULL),
rev_hits AS (
  SELECT r.*,
    (SELECT count(DISTINCT l.term) FROM triage_lexicon l
     WHERE l.list_name = 'positive' AND {_hit('r.low', 'l.term', 'r.toks')}) AS p,
    (SELECT count(DISTINCT l.term) FROM triage_lexicon l
     WHERE l.list_name = 'negative' AND {_hit('r.low', 'l.term', 'r.toks')}) AS n
  FROM rev r)"""

REVIEW_SENTIMENT_SQL = f"""WITH {_REVIEW_HITS}
SELECT tweet_id,
    CASE WHEN p > 0 AND n = 0 THEN 'positive' WHEN n > 0 AND p = 0 THEN 'negative' ELSE 'neutral' END
      AS overall_sentiment,
    CASE WHEN p > 0 AND n = 0 THEN least(0.98, 0.75 + 0.1 * p) WHEN n > 0 AND p = 0 THEN least(0.98, 0.75 + 0.1 * n)
         ELSE 0.70 END::DOUBLE AS overall_confidence,
    CASE WHEN p > 0 AND n = 0 THEN 0.05 WHEN n > 0 AND p = 0 THEN least(0.98, 0.75 + 0.1 * n)
         ELSE 0.20 END::DOUBLE AS prob_negative,
    CASE WHEN (p > 0) <> (n > 0) THEN 0.10 ELSE 0.65 END::DOUBLE AS prob_neutral,
    CASE WHEN p > 0 AND n = 0 THEN least(0.98, 0.75 + 0.1 * p) WHEN n > 0 AND p = 0 THEN 0.05
         ELSE 0.15 END::DOUBLE AS prob_positive
FROM rev_hits"""

RULE_SENTIMENT_AGREEMENT_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
r AS (SELECT lower(airline_clean) AS scope, label, lower(text) AS low,
             regexp_split_to_array(lower(text), '{_NW}+') AS toks FROM clean_reviews),
h AS (SELECT r.*,
    (SELECT count(DISTINCT l.term) FROM triage_lexicon l
     WHERE l.list_name = 'positive' AND {_hit('r.low', 'l.term', 'r.toks')}) AS p,
    (SELECT count(DISTINCT l.term) FROM triage_lexicon l
     WHERE l.list_name = 'negative' AND {_hit('r.low', 'l.term', 'r.toks')}) AS n
  FROM r),
k AS (SELECT scope, label, CASE WHEN p > 0 AND n = 0 THEN 2 WHEN n > 0 AND p = 0 THEN 0 ELSE 1 END AS rule_label
      FROM h),
g AS (SELECT scope, count(*) AS n, count(*) FILTER (WHERE rule_label = label) AS agree,
             count(*) FILTER (WHERE rule_label = 0) AS rule_negative,
             count(*) FILTER (WHERE label = 0) AS label_negative FROM k GROUP BY scope
      UNION ALL
      SELECT 'All Airlines', count(*), count(*) FILTER (WHERE rule_label = label),
             count(*) FILTER (WHERE rule_label = 0), count(*) FILTER (WHERE label = 0) FROM k)
SELECT scope, n, agree, (agree / n)::DOUBLE AS agreement, rule_negative, label_negative FROM g"""

DEPARTMENT_TREND_SQL = """WITH live_src AS (
  SELECT review_id AS tweet_id, any_value(ts) AS ts,
         any_value(CASE WHEN airline IS NULL OR airline = '' THEN 'Unknown' ELSE airline END) AS airline,
         any_value(text) AS text
  FROM live_reviews WHERE text IS NOT NULL AND length(text) >= 3 GROUP BY review_id),
""" + clauses_cte("live_src") + """
SELECT CAST(date_trunc('week', CAST(s.ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start, t.airline,
       t.department, count(*) AS complaints, count(*) FILTER (WHERE t.priority = 'URGENT') AS urgent
FROM triaged t JOIN live_src s USING (tweet_id)
WHERE t.sentiment = 'negative' GROUP BY ALL"""

ALL = {
    "department_trend": DEPARTMENT_TREND_SQL,
    "clean_reviews": CLEAN_REVIEWS_SQL,
    "normalize_text": NORMALIZE_TEXT_SQL,
    "encode_label": ENCODE_LABEL_SQL,
    "etl_retention": ETL_RETENTION_SQL,
    "preview_cleaning": PREVIEW_CLEANING_SQL,
    "sentiment_distribution": SENTIMENT_DISTRIBUTION_SQL,
    "airline_volume": AIRLINE_VOLUME_SQL,
    "airline_sentiment_matrix": AIRLINE_SENTIMENT_MATRIX_SQL,
    "distinct_airlines": DISTINCT_AIRLINES_SQL,
    "top_complaints": TOP_COMPLAINTS_SQL,
    "sentiment_kpis": SENTIMENT_KPIS_SQL,
    "negativity_alert": NEGATIVITY_ALERT_SQL,
    "airline_scorecard": AIRLINE_SCORECARD_SQL,
    "scope_tenant": SCOPE_TENANT_SQL,
    "search_reviews": SEARCH_REVIEWS_SQL,
    "scope_by_role": SCOPE_BY_ROLE_SQL,
    "tokenize": TOKENIZE_SQL,
    "split_clauses": SPLIT_CLAUSES_SQL,
    "polarity_hits": POLARITY_HITS_SQL,
    "clause_sentiment": CLAUSE_SENTIMENT_SQL,
    "route_department": ROUTE_DEPARTMENT_SQL,
    "department_scores": DEPARTMENT_SCORES_SQL,
    "assign_priority": ASSIGN_PRIORITY_SQL,
    "extract_issues": EXTRACT_ISSUES_SQL,
    "complaint_routing_summary": COMPLAINT_ROUTING_SUMMARY_SQL,
    "review_sentiment": REVIEW_SENTIMENT_SQL,
    "rule_sentiment_agreement": RULE_SENTIMENT_AGREEMENT_SQL,
}
