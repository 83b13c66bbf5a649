"""Reference SQL (DuckDB dialect) for the ticket queries.

Timestamps are returned as UTC wall-clock values without a zone.  Changes of a
ticket are ordered by (changed_at, change_seq); re-delivered copies are removed
with DISTINCT first.
"""

_COLS = ("ticket_id, review_id, clause_idx, airline, department, priority, status, sentiment, issue_description, "
         "original_review, created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at, "
         "resolution_notes")
_PLAIN_COLS = ("ticket_id, review_id, clause_idx, airline, department, priority, status, sentiment, "
               "issue_description, original_review, created_at, updated_at, resolution_notes")

VALIDATED_CTE = """
ch AS (SELECT DISTINCT * FROM ticket_changes),
first_delete AS (
  SELECT ticket_id, changed_at AS fd_at, change_seq AS fd_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at, change_seq) AS rn
    FROM ch WHERE op = 'delete') WHERE rn = 1),
validated AS (
  SELECT ch.*,
    CASE WHEN ch.op = 'update' AND (ch.status IS NULL OR ch.status NOT IN ('Open', 'In Progress', 'Resolved', 'Closed'))
           THEN 'invalid_status'
         WHEN NOT EXISTS (SELECT 1 FROM support_tickets s WHERE s.ticket_id = ch.ticket_id)
              OR (f.fd_at IS NOT NULL AND (ch.changed_at > f.fd_at
                  OR (ch.changed_at = f.fd_at AND ch.change_seq > f.fd_seq)))
           THEN 'unknown_ticket' END AS reject_reason
  FROM ch LEFT JOIN first_delete f USING (ticket_id)),
upd AS (SELECT * FROM validated WHERE reject_reason IS NULL AND op = 'update'),
last_status AS (
  SELECT ticket_id, status AS new_status, changed_at AS new_updated FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, change_seq DESC) AS rn FROM upd)
  WHERE rn = 1),
last_notes AS (
  SELECT ticket_id, resolution_notes AS new_notes FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, change_seq DESC) AS rn
    FROM upd WHERE resolution_notes IS NOT NULL) WHERE rn = 1),
applied AS (
  SELECT t.ticket_id, t.review_id, t.clause_idx, t.airline, t.department, t.priority,
         coalesce(s.new_status, t.status) AS status, t.sentiment, t.issue_description, t.original_review,
         t.created_at, coalesce(s.new_updated, t.updated_at) AS updated_at,
         CASE WHEN n.ticket_id IS NOT NULL THEN n.new_notes ELSE t.resolution_notes END AS resolution_notes
  FROM support_tickets t LEFT JOIN last_status s USING (ticket_id) LEFT JOIN last_notes n USING (ticket_id)),
snapshot AS (
  SELECT * FROM applied a WHERE NOT EXISTS (
    SELECT 1 FROM validated v WHERE v.ticket_id = a.ticket_id AND v.op = 'delete' AND v.reject_reason IS NULL))"""

VALIDATE_LIVE_REVIEWS_SQL = """
SELECT review_id, ts AT TIME ZONE 'UTC' AS ts, text,
       CASE WHEN airline IS NULL OR airline = '' THEN 'Unknown' ELSE airline END AS airline, create_tickets,
       text IS NOT NULL AND length(text) >= 3 AS accepted,
       CASE WHEN text IS NULL THEN 'missing_text' WHEN length(text) < 3 THEN 'text_too_short' END AS reject_reason
FROM live_reviews"""

IMPORT_TICKETS_SQL = """
SELECT 'TKT-' || strftime(ts AT TIME ZONE 'UTC', '%Y%m%d') || '-'
         || upper(substr(sha256(concat_ws(chr(31), 'manual', CAST(request_id AS VARCHAR))), 1, 16)) AS ticket_id,
       request_id, coalesce(airline, 'Unknown') AS airline, department, coalesce(upper(priority), 'MEDIUM') AS priority,
       'Open' AS status, coalesce(lower(sentiment), 'negative') AS sentiment, issue_description, original_review,
       ts AT TIME ZONE 'UTC' AS created_at, ts AT TIME ZONE 'UTC' AS updated_at, CAST(NULL AS VARCHAR) AS resolution_notes
FROM (SELECT DISTINCT * FROM manual_tickets)"""

VALIDATE_TICKET_CHANGES_SQL = f"""WITH {VALIDATED_CTE}
SELECT ticket_id, changed_at AT TIME ZONE 'UTC' AS changed_at, change_seq, op, status, resolution_notes,
       reject_reason IS NULL AS accepted, reject_reason
FROM validated"""

APPLY_TICKET_UPDATES_SQL = f"""WITH {VALIDATED_CTE}
SELECT {_COLS} FROM applied"""

DELETE_TICKETS_SQL = """
SELECT d.ticket_id, s.ticket_id IS NOT NULL AS existed,
       CASE WHEN s.ticket_id IS NOT NULL THEN d.first_at AT TIME ZONE 'UTC' END AS removed_at
FROM (SELECT ticket_id, min(changed_at) AS first_at FROM ticket_changes WHERE op = 'delete' GROUP BY ticket_id) d
LEFT JOIN (SELECT ticket_id FROM support_tickets) s USING (ticket_id)"""

PURGE_TICKETS_SQL = """
SELECT 'Aerolumen' AS airline, count(*) FILTER (WHERE airline = 'Aerolumen') AS purged,
       count(*) FILTER (WHERE airline IS DISTINCT FROM 'Aerolumen') AS remaining
FROM support_tickets"""

TICKET_STATE_REFRESH_SQL = f"""WITH {VALIDATED_CTE}
SELECT {_COLS} FROM snapshot"""

LIST_TICKETS_SQL = f"""
SELECT {_COLS} FROM support_tickets WHERE status = 'Open'
ORDER BY created_at DESC, ticket_id LIMIT 100"""

FORMAT_TICKETS_SQL = """
SELECT ticket_id, review_id, clause_idx, airline, department, priority, status, sentiment, issue_description,
       original_review, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS created_at,
       strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS updated_at,
       coalesce(resolution_notes, '') AS resolution_notes
FROM support_tickets"""

TICKET_BREAKDOWNS_SQL = """
WITH counted AS (
  SELECT 'status' AS dimension, status AS bucket, count(*) AS n FROM support_tickets GROUP BY ALL
  UNION ALL SELECT 'priority', priority, count(*) FROM support_tickets GROUP BY ALL
  UNION ALL SELECT 'department', department, count(*) FROM support_tickets GROUP BY ALL),
fixed AS (
  SELECT 'status' AS dimension, unnest(['Open', 'In Progress', 'Resolved', 'Closed']) AS bucket, 0 AS n
  UNION ALL SELECT 'priority', unnest(['URGENT', 'HIGH', 'MEDIUM', 'LOW']), 0)
SELECT dimension, bucket, CAST(sum(n) AS BIGINT) AS n FROM (SELECT * FROM counted UNION ALL SELECT * FROM fixed)
GROUP BY dimension, bucket"""

TICKET_KPIS_SQL = """
SELECT 'All' AS airline, count(*) AS total_tickets,
       count(*) FILTER (WHERE status IN ('Open', 'In Progress')) AS open_tickets,
       count(*) FILTER (WHERE status IN ('Resolved', 'Closed')) AS resolved_tickets,
       count(*) FILTER (WHERE priority = 'URGENT') AS urgent_tickets
FROM support_tickets"""

OPEN_TICKET_MATRIX_SQL = f"""WITH {VALIDATED_CTE},
g AS (SELECT airline, department, priority, count(*) AS open_tickets FROM snapshot
      WHERE status IN ('Open', 'In Progress') GROUP BY ALL)
SELECT *, (sum(CASE WHEN priority = 'URGENT' THEN open_tickets ELSE 0 END) OVER w
           / sum(open_tickets) OVER w)::DOUBLE AS urgent_share
FROM g WINDOW w AS (PARTITION BY airline, department)"""

ACCOUNT_TICKET_QUEUE_SQL = f"""WITH {VALIDATED_CTE},
acct AS (SELECT role, airline FROM accounts WHERE username = 'aerolumen_admin')
SELECT ticket_id, airline, department, priority, status, sentiment, issue_description, original_review,
       created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at, resolution_notes
FROM snapshot t
WHERE EXISTS (SELECT 1 FROM acct a WHERE a.role = 'super_admin' OR t.airline = a.airline)
ORDER BY t.created_at DESC, ticket_id LIMIT 100"""

TICKET_RESOLUTION_TIMES_SQL = f"""WITH {VALIDATED_CTE},
done AS (SELECT ticket_id, changed_at FROM (
           SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at, change_seq) AS rn
           FROM validated WHERE reject_reason IS NULL AND op = 'update' AND status IN ('Resolved', 'Closed'))
         WHERE rn = 1)
SELECT t.department, t.priority, count(*) AS resolved_tickets,
       avg((epoch_us(d.changed_at) - epoch_us(t.created_at)) / 3.6e9)::DOUBLE AS mean_hours,
       max((epoch_us(d.changed_at) - epoch_us(t.created_at)) / 3.6e9)::DOUBLE AS max_hours
FROM support_tickets t JOIN done d USING (ticket_id) GROUP BY ALL"""

ALL = {
    "ticket_resolution_times": TICKET_RESOLUTION_TIMES_SQL,
    "validate_live_reviews": VALIDATE_LIVE_REVIEWS_SQL,
    "import_tickets": IMPORT_TICKETS_SQL,
    "validate_ticket_changes": VALIDATE_TICKET_CHANGES_SQL,
    "apply_ticket_updates": APPLY_TICKET_UPDATES_SQL,
    "delete_tickets": DELETE_TICKETS_SQL,
    "purge_tickets": PURGE_TICKETS_SQL,
    "ticket_state_refresh": TICKET_STATE_REFRESH_SQL,
    "list_tickets": LIST_TICKETS_SQL,
    "format_tickets": FORMAT_TICKETS_SQL,
    "ticket_breakdowns": TICKET_BREAKDOWNS_SQL,
    "ticket_kpis": TICKET_KPIS_SQL,
    "open_ticket_matrix": OPEN_TICKET_MATRIX_SQL,
    "account_ticket_queue": ACCOUNT_TICKET_QUEUE_SQL,
}
