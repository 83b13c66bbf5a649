"""Ticket dataflow on made-up tickets and changes: validation, folding, deletion, replays."""

import datetime as dt
import os

from pyspark.sql import functions as F

from skytriage.operators import cleaning, tickets
from skytriage.plans import tickets as ticket_jobs
from skytriage.schemas import TICKET_CHANGES, TICKETS
from skytriage.sources.ticket_store import TicketStore

T0 = dt.datetime(2026, 4, 1, 12, 0, 0)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def store(spark):
    # Made-up tickets: A has notes, B has none, C will be deleted.
    rows = [(k, None, None, "Air", "Baggage Services", "HIGH", "Open", "negative", "lost bag", "lost bag here",
             T0, T0, notes) for k, notes in (("A", "first"), ("B", None), ("C", None))]
    return spark.createDataFrame(rows, TICKETS)


def changes(spark):
    rows = [
        ("A", at(1), 1, "update", "In Progress", "triaged"),
        ("A", at(2), 2, "update", "Resolved", None),        # null notes keep the old ones
        ("A", at(2), 2, "update", "Resolved", None),        # re-delivered copy
        ("B", at(1), 1, "update", "Escalated", "x"),        # invalid status
        ("B", at(3), 2, "update", "Closed", ""),            # empty notes replace
        ("C", at(1), 1, "delete", None, None),
        ("C", at(2), 2, "update", "Open", "back?"),         # after the delete: unknown ticket
        ("Z", at(1), 1, "update", "Open", None),            # no such ticket
        ("Z", at(2), 2, "delete", None, None),
    ]
    return spark.createDataFrame(rows, TICKET_CHANGES)


def test_validation_reasons(spark):
    v = {(r["ticket_id"], r["change_seq"]): r["reject_reason"]
         for r in tickets.validate_ticket_changes(changes(spark), store(spark)).collect()}
    assert len(v) == 8
    assert v[("A", 1)] is None and v[("A", 2)] is None
    assert v[("B", 1)] == "invalid_status" and v[("B", 2)] is None
    assert v[("C", 1)] is None and v[("C", 2)] == "unknown_ticket"
    assert v[("Z", 1)] == "unknown_ticket" and v[("Z", 2)] == "unknown_ticket"


def test_snapshot_fold(spark):
    snap, rejected = tickets.current_tickets(store(spark), changes(spark))
    got = {r["ticket_id"]: (r["status"], r["resolution_notes"], r["updated_at"]) for r in snap.collect()}
    assert got == {"A": ("Resolved", "triaged", at(2)), "B": ("Closed", "", at(3))}
    assert rejected.count() == 4


def test_delete_report(spark):
    report, survivors = tickets.delete_tickets(store(spark), changes(spark))
    assert {r["ticket_id"]: (r["existed"], r["removed_at"]) for r in report.collect()} == \
        {"C": (True, at(1)), "Z": (False, None)}
    assert sorted(r["ticket_id"] for r in survivors.collect()) == ["A", "B"]


def test_breakdowns_show_fixed_buckets(spark):
    b = {(r["dimension"], r["bucket"]): r["n"] for r in tickets.ticket_breakdowns(store(spark)).collect()}
    assert b[("status", "Closed")] == 0 and b[("priority", "URGENT")] == 0 and b[("status", "Open")] == 3


def test_list_limit_is_checked(spark):
    import pytest
    with pytest.raises(ValueError):
        tickets.list_tickets(store(spark), limit=501)


def live(spark):
    # Made-up live reviews; review 2 is re-sent, review 4 is too short.
    rows = [(1, at(1), "my bag was lost at the carousel; great crew", "Air", True),
            (2, at(2), "flight delayed 6 hours, but the app error at check-in", "Air", True),
            (2, at(2), "flight delayed 6 hours, but the app error at check-in", "Air", True),
            (3, at(3), "rude gate staff", None, False),
            (4, at(4), "no", "Air", True)]
    return spark.createDataFrame(rows, "review_id long, ts timestamp, text string, airline string, "
                                       "create_tickets boolean")


def test_generated_tickets(spark, lexicon):
    t = tickets.generate_tickets(cleaning.validate_live_reviews(live(spark)), lexicon).collect()
    assert sorted((r["review_id"], r["clause_idx"]) for r in t) == [(1, 0), (2, 0), (2, 1)]
    assert all(r["status"] == "Open" and r["priority"] != "LOW" and r["sentiment"] == "negative" for r in t)
    assert all(r["ticket_id"].startswith("TKT-20260401-") and len(r["ticket_id"]) == 29 for r in t)


def test_dispatch_replay_adds_nothing(spark, lexicon, scratch):
    base = os.path.join(scratch, "base")
    store(spark).write.parquet(base)
    ts = TicketStore(spark, base, os.path.join(scratch, "store"))
    first = ticket_jobs.ticket_dispatch(spark, live(spark), lexicon, ts, os.path.join(scratch, "rej")).count()
    second = ticket_jobs.ticket_dispatch(spark, live(spark), lexicon, ts, os.path.join(scratch, "rej")).count()
    assert first == second == 3 + 3
    assert ts.read().select("ticket_id").distinct().count() == 6
    assert spark.read.parquet(os.path.join(scratch, "rej")).count() == 1


def test_import_tickets_defaults(spark):
    rows = [(7, T0, "r", "i", " Digital Support", "p1", None, None), (7, T0, "r", "i", " Digital Support", "p1", None, None),
            (8, T0, "r", "i", "Baggage Services", None, "NEGATIVE", "air")]
    m = spark.createDataFrame(rows, "request_id long, ts timestamp, original_review string, issue_description string, "
                                    "department string, priority string, sentiment string, airline string")
    got = {r["request_id"]: (r["priority"], r["sentiment"], r["airline"], r["department"])
           for r in tickets.import_tickets(m).collect()}
    assert got == {7: ("P1", "negative", "Unknown", " Digital Support"), 8: ("MEDIUM", "negative", "air",
                                                                          "Baggage Services")}


def test_purge(spark):
    report, remaining = tickets.purge_counts(store(spark), "Air")
    r = report.first()
    assert (r["purged"], r["remaining"], remaining.count()) == (3, 0, 0)
    r = tickets.purge_counts(store(spark), None)[0].first()
    assert (r["airline"], r["purged"]) == (None, 3)
    assert tickets.purge_counts(store(spark), "air")[0].first()["purged"] == 0
    assert F is not None


def test_review_triage_rerun_replaces(spark, lexicon, scratch):
    from skytriage.plans import triage_job
    # Made-up reviews; the third is too short to triage.
    raw = spark.createDataFrame([(1, "lost my bag, but great crew", "Air"), (1, "lost my bag, but great crew", "Air"),
                                 (2, "ok", "Air"), (3, None, "Air")], "tweet_id long, text string, airline string")
    out = os.path.join(scratch, "triage")
    first = triage_job.review_triage(spark, raw, lexicon, out).collect()
    second = triage_job.review_triage(spark, raw, lexicon, out).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, second))
    assert len(second) == 2 and {r["tweet_id"] for r in second} == {1}
    issues = triage_job.read_table_of_run(spark, out, "issues")
    assert issues.count() == 4


def test_review_triage_equals_analyses_of_long_enough_reviews(spark):
    from skytriage.plans import reviews, triage_job
    from conftest import SMALL
    got = triage_job.review_triage_query(spark, SMALL)
    raw = spark.read.parquet(os.path.join(SMALL, "reviews_raw.parquet")).filter(F.length("text") >= 3)
    want = reviews.triage.analyze_reviews(raw, reviews.lexicon(spark, SMALL), ["tweet_id"])
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
