"""Streaming jobs equal their batch form across file boundaries and restarts."""

import datetime as dt
import os

from skytriage.operators import cleaning, tickets
from skytriage.sources.ticket_store import conform
from skytriage.streaming import jobs
from skytriage.schemas import TICKET_CHANGES, TICKETS

T0 = dt.datetime(2026, 4, 1, 12, 0, 0)


def at(h):
    return T0 + dt.timedelta(hours=h)


def live_batches(spark):
    # Made-up live reviews in three arrival files; review 2 is re-sent in the last file and
    # review 5 arrives late (its time is behind its neighbours).
    schema = "review_id long, ts timestamp, text string, airline string, create_tickets boolean"
    files = [
        [(1, at(1), "my bag was lost at the carousel; great crew", "Air", True),
         (2, at(2), "flight delayed 6 hours, but the app error at check-in", "", True)],
        [(3, at(3), "rude gate staff", "Sky", True), (4, at(4), "ok", "Air", True),
         (5, at(-30), "terrible wifi and the seat was broken", "Sky", True)],
        [(2, at(2), "flight delayed 6 hours, but the app error at check-in", "", True),
         (6, at(5), None, "Air", True)],
    ]
    return [spark.createDataFrame(rows, schema) for rows in files], schema


def run_staged(spark, frames, source, start):
    for i, df in enumerate(frames):
        df.coalesce(1).write.mode("append").parquet(source)
        start().awaitTermination()


def sort(rows):
    return sorted(map(tuple, rows), key=repr)


def test_stream_triage_equals_batch(spark, lexicon, scratch):
    frames, _ = live_batches(spark)
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    run_staged(spark, frames, src, lambda: jobs.stream_triage(spark, src, lexicon, out))
    got = jobs.read_triage(spark, out)
    allrows = frames[0].unionByName(frames[1]).unionByName(frames[2])
    want = jobs.triage_batch(cleaning.validate_live_reviews(allrows), lexicon)
    assert sort(got.collect()) == sort(want.collect())
    assert spark.read.parquet(os.path.join(out, "rejected")).count() == 2


def test_stream_dispatch_once_per_clause(spark, lexicon, scratch):
    frames, _ = live_batches(spark)
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    base = spark.createDataFrame([], TICKETS)
    run_staged(spark, frames, src, lambda: jobs.stream_dispatch(spark, src, lexicon, base, out))
    got = jobs.read_stream_tickets(spark, out)
    allrows = frames[0].unionByName(frames[1]).unionByName(frames[2])
    want = tickets.generate_tickets(cleaning.validate_live_reviews(allrows), lexicon)
    assert sort(got.collect()) == sort(want.select(*TICKETS.fieldNames()).collect())
    assert got.select("ticket_id").distinct().count() == got.count()


def test_stream_dispatch_leaves_out_stored_tickets(spark, lexicon, scratch):
    frames, _ = live_batches(spark)
    stored = conform(tickets.generate_tickets(cleaning.validate_live_reviews(frames[0]), lexicon))
    base = spark.createDataFrame(stored.limit(1).collect(), TICKETS)
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    run_staged(spark, frames[:1], src, lambda: jobs.stream_dispatch(spark, src, lexicon, base, out))
    ids = {r[0] for r in jobs.read_stream_tickets(spark, out).select("ticket_id").collect()}
    assert ids == {r["ticket_id"] for r in stored.collect()} - {base.first()["ticket_id"]} and ids


def test_stream_ticket_kpis_equal_batch_with_late_change(spark, scratch):
    store = spark.createDataFrame(
        [(k, None, None, air, "Baggage Services", pr, "Open", "negative", "x", "y", T0, T0, None)
         for k, air, pr in (("A", "Air", "URGENT"), ("B", "Air", "HIGH"), ("C", "Sky", "LOW"))], TICKETS)
    files = [
        [("A", at(5), 2, "update", "Resolved", "done")],
        [("A", at(1), 1, "update", "In Progress", None),   # late and older: must not win
         ("C", at(2), 1, "delete", None, None)],
        [("A", at(5), 2, "update", "Resolved", "done"),    # re-delivered
         ("B", at(3), 1, "update", "Bogus", None)],
    ]
    frames = [spark.createDataFrame(r, TICKET_CHANGES) for r in files]
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    run_staged(spark, frames, src, lambda: jobs.stream_ticket_kpis(spark, src, store, out))
    got = jobs.read_ticket_kpis(spark, out)
    allc = frames[0].unionByName(frames[1]).unionByName(frames[2])
    snap, _ = tickets.current_tickets(store, allc)
    want = tickets.ticket_kpis_by_airline(snap)
    assert sort(got.collect()) == sort(want.collect())
    assert sort(jobs.read_ticket_snapshot(spark, out).collect()) == sort(snap.select(*TICKETS.fieldNames()).collect())
    kp = {r["airline"]: r for r in got.collect()}
    assert kp["Air"]["resolved_tickets"] == 1 and "Sky" not in kp


def test_ticket_batches_read_and_write_only_their_own_tickets(spark, scratch):
    # Made up: tickets of two days; the second batch changes one ticket of the second day.
    store = spark.createDataFrame(
        [(f"TKT-2026030{d}-{k}", None, None, "Air", "Baggage Services", "LOW", "Open", "negative", "x", "y", T0, T0, None)
         for d in (1, 2) for k in range(50)], TICKETS)
    frames = [spark.createDataFrame(rows, TICKET_CHANGES) for rows in (
        [(f"TKT-20260301-{k}", at(1), 1, "update", "Closed", None) for k in range(20)],
        [("TKT-20260302-7", at(1), 1, "update", "Resolved", "done")])]
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    run_staged(spark, frames[:1], src, lambda: jobs.stream_ticket_kpis(spark, src, store, out, span="day"))
    # The second batch would fail on these unreadable files if it opened the first day's folders.
    for folder in ("tickets", "state", "change_log"):
        with open(os.path.join(out, folder, "_date=2026-03-01", "_batch=0", "part-unreadable.parquet"), "w") as file:
            file.write("not Parquet")
    run_staged(spark, frames[1:], src, lambda: jobs.stream_ticket_kpis(spark, src, store, out, span="day"))
    total = {r["airline"]: tuple(r)[1:] for r in jobs.read_ticket_kpis(spark, out).collect()}
    assert total == {"Air": (100, 79, 21, 0), "All": (100, 79, 21, 0)}
    assert not [d for d in os.listdir(os.path.join(out, "tickets", "_date=2026-03-01")) if d == "_batch=1"]
    written = spark.read.parquet(os.path.join(out, "tickets", "_date=2026-03-02", "_batch=1"))
    assert [r["ticket_id"] for r in written.collect()] == ["TKT-20260302-7"]


def test_late_delete_quarantines_earlier_updates_once(spark, scratch):
    store = spark.createDataFrame(
        [("A", None, None, "Air", "Baggage Services", "LOW", "Open", "negative", "x", "y", T0, T0, None)], TICKETS)
    frames = [spark.createDataFrame(r, TICKET_CHANGES) for r in (
        [("A", at(1), 1, "update", "In Progress", None), ("A", at(5), 2, "update", "Resolved", "done"),
         ("A", at(6), 3, "update", "Bogus", None)],
        [("A", at(3), 4, "delete", None, None)],
        [("A", at(2), 5, "delete", None, None)])]
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    run_staged(spark, frames, src, lambda: jobs.stream_ticket_kpis(spark, src, store, out))
    got = spark.read.parquet(os.path.join(out, "rejected")).select("change_seq", "reject_reason")
    log = frames[0].unionByName(frames[1]).unionByName(frames[2])
    _, want = tickets.current_tickets(store, log)
    assert sort(got.collect()) == sort(want.select("change_seq", "reject_reason").collect())
    assert sort(got.collect()) == sort([(2, "unknown_ticket"), (3, "invalid_status"), (4, "unknown_ticket")])


def test_stream_airline_sentiment_counts_each_review_once(spark, lexicon, scratch):
    frames, _ = live_batches(spark)
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    run_staged(spark, frames, src, lambda: jobs.stream_airline_sentiment(spark, src, lexicon, out))
    got = {(r["airline"], r["overall_sentiment"]): r["n"] for r in jobs.read_airline_sentiment(spark, out).collect()}
    # Reviews 1, 2, 3 and the late 5 are accepted; 4 is too short and 6 has no text.
    assert sum(got.values()) == 4
    assert got[("Sky", "negative")] == 2
    assert got[("Unknown", "negative")] == 1


def test_stream_urgent_alerts_equal_batch(spark, lexicon, scratch):
    from pyspark.sql import functions as F
    frames, _ = live_batches(spark)
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    run_staged(spark, frames, src, lambda: jobs.stream_urgent_alerts(spark, src, lexicon, out))
    got = jobs.read_urgent_alerts(spark, out)
    allrows = frames[0].unionByName(frames[1]).unionByName(frames[2])
    acc = cleaning.validate_live_reviews(allrows).filter("accepted").dropDuplicates(["review_id"])
    want = jobs.urgent_counts(acc, lexicon, "1 hour")
    assert sort(got.select("window_start", "window_end", "airline", "urgent_clauses").collect()) == \
        sort(want.collect())
    assert got.agg(F.sum("urgent_clauses")).first()[0] == 1


def test_reviews_a_month_late_count_once(spark, lexicon, scratch):
    # Made-up reviews: 7 arrives 30 days behind its neighbours and is sent again after a restart.
    schema = "review_id long, ts timestamp, text string, airline string, create_tickets boolean"
    late = (7, at(-720), "stranded overnight and lost my bag", "Air", True)
    frames = [spark.createDataFrame(rows, schema) for rows in (
        [(1, at(1), "great crew on board", "Air", True)], [late], [late, (8, at(3), "friendly staff", "Air", True)])]
    for start, read, total in (
            (jobs.stream_airline_sentiment, lambda out: jobs.read_airline_sentiment(spark, out).agg({"n": "sum"}), 3),
            (jobs.stream_urgent_alerts, lambda out: jobs.read_urgent_alerts(spark, out).agg({"urgent_clauses": "sum"}), 1)):
        src, out = os.path.join(scratch, start.__name__), os.path.join(scratch, start.__name__ + "-out")
        run_staged(spark, frames, src, lambda: start(spark, src, lexicon, out))
        assert read(out).first()[0] == total
