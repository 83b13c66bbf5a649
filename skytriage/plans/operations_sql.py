"""Reference SQL for the operations reports (DuckDB dialect)."""

from .reviews_sql import CLAUSES_CTE, CLEAN_REVIEWS_CTE
from .tickets_sql import VALIDATED_CTE

TICKET_BACKLOG_HISTORY_SQL = f"""WITH {VALIDATED_CTE},
log AS (
  SELECT t.airline, CAST(v.changed_at AT TIME ZONE 'UTC' AS DATE) AS day, v.op, v.status IN ('Open', 'In Progress') AS is_open,
         coalesce(lag(v.status) OVER (PARTITION BY v.ticket_id ORDER BY v.changed_at, v.change_seq), t.status)
           IN ('Open', 'In Progress') AS was_open
  FROM validated v JOIN support_tickets t USING (ticket_id) WHERE v.reject_reason IS NULL),
days AS (
  SELECT airline, day, count(*) FILTER (WHERE op = 'update' AND was_open AND NOT is_open) AS finished,
         count(*) FILTER (WHERE op = 'update' AND NOT was_open AND is_open) AS reopened,
         count(*) FILTER (WHERE op = 'delete' AND was_open) AS removed_open
  FROM log GROUP BY ALL)
SELECT *, CAST((SELECT count(*) FROM support_tickets t WHERE t.airline = d.airline AND t.status IN ('Open', 'In Progress'))
          + sum(reopened - finished - removed_open) OVER (PARTITION BY airline ORDER BY day) AS BIGINT) AS open_at_end
FROM days d"""

COMPLAINT_SURGES_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
posts AS (
  SELECT DISTINCT lower(airline_clean) AS scope, negativereason_clean AS reason, tweet_id,
         CAST(try_strptime(tweet_created, '%Y-%m-%d %H:%M:%S %z') AT TIME ZONE 'UTC' AS DATE) AS day
  FROM clean_reviews
  WHERE airline_sentiment = 'negative' AND try_strptime(tweet_created, '%Y-%m-%d %H:%M:%S %z') IS NOT NULL),
days AS (SELECT scope, day, count(DISTINCT tweet_id) AS complaints FROM posts GROUP BY ALL),
tops AS (
  SELECT scope, day, reason FROM posts GROUP BY scope, day, reason
  QUALIFY row_number() OVER (PARTITION BY scope, day ORDER BY count(DISTINCT tweet_id) DESC, reason) = 1),
means AS (
  SELECT d.*, CASE WHEN d.day - 7 >= (SELECT min(day) FROM days) THEN
           coalesce((SELECT sum(b.complaints) FROM days b WHERE b.scope = d.scope AND b.day BETWEEN d.day - 7 AND d.day - 1), 0) / 7.0
         END::DOUBLE AS usual FROM days d)
SELECT scope, day, complaints, usual, (complaints / nullif(usual, 0))::DOUBLE AS ratio, reason AS top_reason
FROM means JOIN tops USING (scope, day)"""

INTAKE_QUALITY_REPORT_SQL = f"""WITH {VALIDATED_CTE}, {CLEAN_REVIEWS_CTE.lstrip()},
reviews AS (
  SELECT r, CASE WHEN r.text IS NULL OR trim(r.text) = '' THEN 'missing_text' WHEN r.airline_sentiment IS NULL THEN 'missing_label'
                 WHEN length(clean) <= 2 THEN 'text_too_short'
                 WHEN lower(r.airline_sentiment) NOT IN ('negative', 'neutral', 'positive') THEN 'unusable_label'
                 ELSE 'accepted' END AS outcome
  FROM (SELECT r, (SELECT max(b.clean_text) FROM clean_base b WHERE b.text = r.text) AS clean FROM reviews_raw r)),
outcomes AS (
  SELECT 'reviews_raw' AS feed, outcome, r::VARCHAR AS whole FROM reviews
  UNION ALL SELECT 'live_reviews', CASE WHEN text IS NULL THEN 'missing_text' WHEN length(text) < 3 THEN 'text_too_short' ELSE 'accepted' END,
                   l::VARCHAR FROM live_reviews l
  UNION ALL SELECT 'manual_tickets', 'accepted', m::VARCHAR FROM manual_tickets m
  UNION ALL SELECT 'ticket_changes', coalesce(v.reject_reason, 'accepted'), c::VARCHAR FROM ticket_changes c
            JOIN validated v ON c.ticket_id = v.ticket_id AND c.changed_at = v.changed_at AND c.change_seq = v.change_seq
              AND c.op = v.op AND c.status IS NOT DISTINCT FROM v.status
              AND c.resolution_notes IS NOT DISTINCT FROM v.resolution_notes)
SELECT feed, outcome, count(*) AS n_rows, count(DISTINCT whole) AS n_distinct,
       (count(*) / sum(count(*)) OVER (PARTITION BY feed))::DOUBLE AS share
FROM outcomes GROUP BY feed, outcome"""

MODEL_ERRORS_BY_AIRLINE_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
airlines AS (SELECT tweet_id, min(lower(airline_clean)) AS scope FROM clean_reviews GROUP BY tweet_id),
rows AS (SELECT run_id, coalesce(scope, 'unknown') AS scope, label, prediction FROM model_predictions LEFT JOIN airlines USING (tweet_id)),
every AS (SELECT * FROM rows UNION ALL SELECT run_id, 'All Airlines', label, prediction FROM rows)
SELECT run_id, scope, count(*) AS n, avg(CAST(label = prediction AS INTEGER))::DOUBLE AS accuracy,
       count(*) FILTER (WHERE label = 0) AS complaints, count(*) FILTER (WHERE label = 0 AND prediction <> 0) AS missed_complaints,
       count(*) FILTER (WHERE prediction = 0 AND label <> 0) AS false_complaints
FROM every GROUP BY ALL"""

TICKET_HISTORY_SQL = f"""WITH {VALIDATED_CTE},
log AS (
  SELECT ticket_id, airline, status, resolution_notes, NULL::TIMESTAMPTZ AS moment, 0 AS seq, 'stored' AS op FROM support_tickets
  UNION ALL SELECT v.ticket_id, t.airline, v.status, v.resolution_notes, v.changed_at, v.change_seq, v.op
            FROM validated v JOIN support_tickets t USING (ticket_id) WHERE v.reject_reason IS NULL),
states AS (
  SELECT *, last_value(resolution_notes IGNORE NULLS) OVER w AS notes, lead(moment) OVER w AS until
  FROM log WINDOW w AS (PARTITION BY ticket_id ORDER BY moment NULLS FIRST, seq))
SELECT ticket_id, CAST(row_number() OVER (PARTITION BY ticket_id ORDER BY moment NULLS FIRST, seq) - 1 AS INTEGER) AS version,
       airline, status, notes AS resolution_notes, moment AT TIME ZONE 'UTC' AS valid_from, until AT TIME ZONE 'UTC' AS valid_to
FROM states WHERE op <> 'delete' AND (moment IS NULL OR until IS NULL OR moment < until)"""

AIRLINE_COMPLAINT_MIX_SQL = f"""WITH {CLAUSES_CTE},
complaints AS (SELECT coalesce(nullif(lower(airline), ''), 'unknown') AS scope, department FROM triaged WHERE sentiment = 'negative'),
cells AS (SELECT s.scope, d.department FROM (SELECT DISTINCT scope FROM complaints) s,
          (SELECT DISTINCT department FROM triage_lexicon WHERE list_name = 'department' AND department IS NOT NULL) d),
counted AS (SELECT scope, department, count(c.department) AS complaints
            FROM cells LEFT JOIN complaints c USING (scope, department) GROUP BY scope, department),
shares AS (SELECT *, (complaints / sum(complaints) OVER (PARTITION BY scope))::DOUBLE AS share,
                  (sum(complaints) OVER (PARTITION BY department) / sum(complaints) OVER ())::DOUBLE AS overall_share FROM counted)
SELECT *, share / nullif(overall_share, 0) AS ratio FROM shares"""

ALL = {
    "ticket_history": TICKET_HISTORY_SQL,
    "airline_complaint_mix": AIRLINE_COMPLAINT_MIX_SQL,
    "ticket_backlog_history": TICKET_BACKLOG_HISTORY_SQL,
    "complaint_surges": COMPLAINT_SURGES_SQL,
    "intake_quality_report": INTAKE_QUALITY_REPORT_SQL,
    "model_errors_by_airline": MODEL_ERRORS_BY_AIRLINE_SQL,
}
