"""Operations reports on small examples worked out by hand.  All rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from skytriage.operators import cleaning, operations, tickets
from skytriage.plans import operations as jobs
from skytriage.schemas import TICKET_CHANGES, TICKETS

T0 = dt.datetime(2026, 4, 1, 12)


def ticket(key, airline="Air", status="Open", priority="LOW"):
    return (key, None, None, airline, "Baggage Services", priority, status, "negative", "x", "y", T0, T0, None)


def change(key, day, seq, op="update", status=None):
    return (key, T0 + dt.timedelta(days=day), seq, op, status, None)


def test_backlog_replays_changes_in_order(spark):
    store = spark.createDataFrame([ticket("A"), ticket("B"), ticket("C", status="Closed"), ticket("D", "Sky")], TICKETS)
    log = [change("A", 0, 1, status="Resolved"), change("A", 0, 2, status="Open"), change("A", 2, 3, status="Closed"),
           change("C", 2, 1, status="In Progress"), change("B", 2, 1, "delete"), change("B", 3, 2, status="Open"),
           change("D", 1, 1, status="Bogus"), change("A", 2, 3, status="Closed")]
    want = {("Air", dt.date(2026, 4, 1), 1, 1, 0, 2), ("Air", dt.date(2026, 4, 3), 1, 1, 1, 1)}
    for order in (log, log[::-1]):
        changes = spark.createDataFrame(order, TICKET_CHANGES)
        assert {tuple(r) for r in operations.backlog_history(store, changes).collect()} == want
    snapshot, _ = tickets.current_tickets(store, changes)
    assert snapshot.filter("airline = 'Air' AND status IN ('Open', 'In Progress')").count() == 1


def test_surges_compare_with_the_week_before(spark):
    posts = [(1, "Air", 1, "Late Flight"), (2, "Air", 2, "Late Flight"), (2, "AIR", 2, "Late Flight"),
             *[(10 + k, "air", 9, "Lost Luggage" if k < 2 else "Bad Flight") for k in range(4)], (20, "Sky", 8, "Late Flight")]
    clean = spark.createDataFrame([(i, a, "negative", r, f"2026-03-{d:02} 23:30:00 -0100") for i, a, d, r in posts]
                                  + [(99, "Air", "negative", "x", "yesterday"), (98, "Air", "Negative", "x", "2026-03-09 10:00:00 +0000")],
                                  "tweet_id long, airline_clean string, airline_sentiment string, negativereason_clean string, tweet_created string")
    found = {(r["scope"], r["day"].day): tuple(r)[2:] for r in operations.complaint_surges(clean).collect()}
    # Half past eleven in the evening one hour west of UTC is the next day there.
    assert found == {("air", 2): (1, None, None, "Late Flight"), ("air", 3): (1, None, None, "Late Flight"),
                     ("air", 10): (4, pytest.approx(1 / 7), pytest.approx(28), "Bad Flight"),
                     ("sky", 9): (1, 0.0, None, "Late Flight")}


def test_repeated_posts_never_multiply_predictions(spark):
    clean = spark.createDataFrame([(1, "Sky"), (1, "Air"), (1, "Air"), (2, "Sky")], "tweet_id long, airline_clean string")
    predictions = spark.createDataFrame([("m", 1, 0, 2), ("m", 1, 0, 2), ("m", 2, 1, 0), ("m", 3, 2, 2)],
                                        "run_id string, tweet_id long, label int, prediction int")
    found = {r["scope"]: tuple(r)[2:] for r in operations.errors_by_airline(predictions, clean).collect()}
    assert found == {"air": (2, 0.0, 2, 2, 0), "sky": (1, 0.0, 0, 0, 1), "unknown": (1, 1.0, 0, 0, 0), "All Airlines": (4, 0.25, 2, 2, 1)}


def test_feed_rows_add_up(spark):
    rows = [(1, "fine text here", "negative")] * 3 + [(2, " ", "negative"), (3, "fine text here", None), (4, "@a", "positive"), (5, "text", "mixed"),
                                                      (None, None, None), (None, None, None)]
    judged = operations.review_outcome(spark.createDataFrame(rows, "tweet_id long, text string, airline_sentiment string"))
    found = {r["outcome"]: (r["n_rows"], r["n_distinct"]) for r in operations.feed_quality(judged, "posts").collect()}
    assert found == {"accepted": (3, 1), "missing_text": (3, 2), "missing_label": (1, 1), "text_too_short": (1, 1), "unusable_label": (1, 1)}


def test_nightly_run_accounts_for_every_ticket_and_repeats(spark, lexicon, scratch):
    store = spark.createDataFrame([ticket("A"), ticket("B"), ticket("C", "Sky", priority="URGENT")], TICKETS)
    changes = spark.createDataFrame([change("A", 1, 1, "delete"), change("B", 1, 1, status="Closed"), change("B", 2, 2, status="Bogus")], TICKET_CHANGES)
    live = spark.createDataFrame([(1, T0, "my bag was lost; great crew", "Air", True)] * 2 + [(2, T0, None, "Air", True)],
                                 "review_id long, ts timestamp, text string, airline string, create_tickets boolean")
    requests = spark.createDataFrame([(7, T0, "whole text", "no refund", "Baggage Services", "high", None, "New Air")] * 2,
                                     "request_id long, ts timestamp, original_review string, issue_description string, department string, "
                                     "priority string, sentiment string, airline string")
    want = {("Air", 2, 1, 1, 0, 2, 1), ("Sky", 1, 0, 0, 0, 1, 1), ("New Air", 0, 0, 0, 1, 1, 1)}
    seen = []
    for _ in range(2):
        found = jobs.nightly_ticket_run(spark, store, changes, live, requests, lexicon, scratch)
        assert {tuple(r)[:-1] for r in found.collect()} == want
        seen.append(sorted(map(str, spark.read.parquet(os.path.join(scratch, "tickets")).collect())))
    assert seen[0] == seen[1] and len(seen[0]) == 4
    assert spark.read.parquet(os.path.join(scratch, "rejected_reviews")).count() == 1
    assert spark.read.parquet(os.path.join(scratch, "rejected_changes")).select("reject_reason").first()[0] == "invalid_status"
    # The next night starts from the new store: the same feeds add nothing.
    later = jobs.nightly_ticket_run(spark, spark.read.parquet(os.path.join(scratch, "tickets")).drop("origin"), changes.limit(0), live, requests,
                                    lexicon, os.path.join(scratch, "next"))
    assert later.agg(F.sum("from_reviews") + F.sum("from_requests")).first()[0] == 0


def test_history_reads_the_store_as_of_any_moment(spark):
    store = spark.createDataFrame([ticket("A"), ticket("B", "Sky")], TICKETS)
    log = [change("A", 1, 1, status="In Progress")[:5] + ("seen",), change("A", 1, 2, status="Resolved"), change("A", 3, 3, status="Closed")[:5] + ("",),
           change("B", 2, 1, "delete"), change("A", 2, 9, status="Bogus")]
    history = operations.ticket_history(store, spark.createDataFrame(log, TICKET_CHANGES))
    day = [T0 + dt.timedelta(days=k) for k in range(4)]
    assert {tuple(r) for r in history.collect()} == {
        ("A", 0, "Air", "Open", None, None, day[1]), ("A", 1, "Air", "Resolved", "seen", day[1], day[3]), ("A", 2, "Air", "Closed", "", day[3], None),
        ("B", 0, "Sky", "Open", None, None, day[2])}
    then = operations.tickets_as_of(history, F.lit(day[2] - dt.timedelta(seconds=1)))
    assert {(r["ticket_id"], r["status"]) for r in then.collect()} == {("A", "Resolved"), ("B", "Open")}
    assert [r["ticket_id"] for r in operations.tickets_as_of(history, F.lit(day[2])).collect()] == ["A"]


def test_misrouted_tickets(spark, lexicon):
    live = spark.createDataFrame([(1, T0, "my bag was lost at the carousel; the seat was broken", "Air", True)],
                                 "review_id long, ts timestamp, text string, airline string, create_tickets boolean")
    fresh = tickets.generate_tickets(cleaning.validate_live_reviews(live), lexicon)
    assert fresh.count() > 0 and operations.misrouted_tickets(fresh, lexicon).count() == 0
    moved = fresh.withColumn("department", F.lit("Lounge Services")).withColumn("issue_description", F.upper("issue_description"))
    found = operations.misrouted_tickets(moved, lexicon).collect()
    assert len(found) == fresh.count()
    assert {r["expected_department"] for r in found} == {r["department"] for r in fresh.collect()}
    assert operations.misrouted_tickets(moved.withColumn("status", F.lit("Closed")), lexicon).count() == 0


def test_complaint_mix_against_all_airlines(spark):
    rows = [("Air", "Baggage", True)] * 3 + [("AIR", "Crew", True), ("Sky", "Crew", True), ("Sky", "Crew", False), ("Low", "Crew", False)]
    found = operations.complaint_mix(spark.createDataFrame(rows, "airline string, department string, is_actionable boolean"), ["Baggage", "Crew", "Refunds"])
    assert {tuple(r) for r in found.collect()} == {
        ("air", "Baggage", 3, 0.75, 0.6, 0.75 / 0.6), ("air", "Crew", 1, 0.25, 0.4, 0.25 / 0.4), ("air", "Refunds", 0, 0.0, 0.0, None),
        ("sky", "Baggage", 0, 0.0, 0.6, 0.0), ("sky", "Crew", 1, 1.0, 0.4, 1 / 0.4), ("sky", "Refunds", 0, 0.0, 0.0, None)}
