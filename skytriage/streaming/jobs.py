"""Structured Streaming jobs for live reviews, hand-filed tickets and ticket changes.

Every job reads files with a declared schema, keeps its progress in a checkpoint
folder and writes each micro-batch with ``foreachBatch`` into a folder named by
the batch id, replacing that folder.  A batch replayed after a crash therefore
rewrites the same output instead of adding to it: each batch lands exactly once.

The triage, ticket and change-log logic is the same code the batch jobs use.
"""

from __future__ import annotations

import os
import re
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators import cleaning, tickets, triage
from ..operators.tickets import STATE_SCHEMA, change_state, merge_state, snapshot_from_state
from ..rules import Lexicon
from ..schemas import ALL_TICKETS, LIVE_REVIEWS, MANUAL_TICKETS, STATUSES, TICKET_CHANGES, TICKETS
from ..sources import files
from ..sources.ticket_store import conform

BATCH_DIR = re.compile(r"^batch_id=(\d+)$")


# ---------------------------------------------------------------- helpers

def file_stream(spark: SparkSession, source_dir: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    if not files.exists(spark, root):
        return []
    fs, p = files.hadoop_fs(spark, root)
    out = []
    for st in fs.listStatus(p):
        m = BATCH_DIR.match(st.getPath().getName())
        if m and st.isDirectory() and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def read_batches(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """All committed batch folders (optionally only those with id < ``before``)."""
    ids = [i for i in batch_ids(spark, root) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_path(root, i) for i in ids])


def read_latest(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    ids = [i for i in batch_ids(spark, root) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(root, ids[-1]))


def _dated(rows: DataFrame, date: Column) -> DataFrame:
    return rows.withColumn("_date", F.coalesce(date, F.lit("1970-01-01").cast("date")))


def _ticket_date(span: str = "day") -> Column:
    """The creation day that a ticket id holds, or the first day of its month or year."""
    return F.date_trunc(span, F.try_to_date(F.substring("ticket_id", 5, 8), "yyyyMMdd")).cast("date")


def append_by_date(rows: DataFrame, root: str, batch_id: int) -> None:
    """Add one micro-batch's rows to their dates' folders, replacing an earlier attempt.

    Rows are brought together by date first, so a date gets one file, or several if it is large.
    """
    (rows.withColumn("_batch", F.lit(batch_id).cast("long")).hint("rebalance", "_date").write.partitionBy("_date", "_batch")
     .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(root))


def read_dates(spark: SparkSession, root: str, schema: str, dates: Sequence, before: int) -> DataFrame:
    """The rows of the given dates that batches before ``before`` added; other dates are not even listed."""
    schema = f"{schema}, _date date, _batch bigint"
    paths = [p for p in (os.path.join(root, f"_date={d}") for d in dates) if files.exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).filter(F.col("_batch") < before)


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


# ---------------------------------------------------------------- live review triage

TRIAGE_COLUMNS = ["review_id", "ts", "airline", "clause_idx", "issue_description", "department",
                  "department_confidence", "sentiment", "sentiment_confidence", "priority", "is_actionable"]


def triage_batch(validated: DataFrame, lex: Lexicon, deciders: Sequence[triage.Decider] = ()) -> DataFrame:
    acc = validated.filter("accepted")
    return triage.extract_issues(acc, lex, ["review_id", "ts"], text_col="text", airline_col="airline",
                                 deciders=deciders).select(*TRIAGE_COLUMNS)


def stream_triage(spark: SparkSession, source_dir: str, lex: Lexicon, out_dir: str,
                  available_now: bool = True, max_files: int | None = None,
                  deciders: Sequence[triage.Decider] = ()) -> StreamingQuery:
    """Validate and triage arriving reviews; one row per clause in ``<out_dir>/issues``,
    rejected reviews with their reason in ``<out_dir>/rejected``.  Stateless: a
    re-sent review is triaged again, late reviews are processed like any other."""
    def each(batch: DataFrame, batch_id: int):
        v = cleaning.validate_live_reviews(batch).persist()
        try:
            write_batch(v.filter(~F.col("accepted")), os.path.join(out_dir, "rejected"), batch_id)
            write_batch(triage_batch(v, lex, deciders), os.path.join(out_dir, "issues"), batch_id)
        finally:
            v.unpersist()
    return _start(file_stream(spark, source_dir, LIVE_REVIEWS, max_files), each,
                  os.path.join(out_dir, "_checkpoint"), available_now, "stream_triage")


# ---------------------------------------------------------------- tickets from live reviews

IMPORTED_SCHEMA = ("ticket_id string, request_id bigint, airline string, department string, priority string, "
                   "status string, sentiment string, issue_description string, original_review string, "
                   "created_at timestamp, updated_at timestamp, resolution_notes string")


def _append_new_tickets(spark, candidates: DataFrame, base_store: DataFrame, out_dir: str, batch_id: int) -> None:
    """Append this batch's candidates that no earlier batch (or the base store) holds.

    A ticket id holds its date, so only ids of the batch's own dates are read, however many
    batches came before.
    """
    seen_root = os.path.join(out_dir, "ticket_ids")
    candidates = candidates.persist()
    try:
        new = first_deliveries(spark, tickets.new_tickets(base_store, candidates), seen_root, batch_id,
                               "ticket_id", "string", _ticket_date()).persist()
        append_by_date(new.select("ticket_id", "_date"), seen_root, batch_id)
        write_batch(new.drop("_date"), os.path.join(out_dir, "tickets"), batch_id)
        new.unpersist()
    finally:
        candidates.unpersist()


def stream_dispatch(spark: SparkSession, source_dir: str, lex: Lexicon, base_store: DataFrame, out_dir: str,
                    available_now: bool = True, max_files: int | None = None,
                    deciders: Sequence[triage.Decider] = ()) -> StreamingQuery:
    """Create Open tickets for negative clauses of arriving reviews that ask for them.

    New tickets go to ``<out_dir>/tickets``; a re-sent or replayed review maps to the
    same ticket ids and adds nothing.  Nothing is dropped for lateness.
    """
    def each(batch: DataFrame, batch_id: int):
        v = cleaning.validate_live_reviews(batch).persist()
        try:
            write_batch(v.filter(~F.col("accepted")), os.path.join(out_dir, "rejected"), batch_id)
            _append_new_tickets(spark, conform(tickets.generate_tickets(v, lex, deciders=deciders)), base_store,
                                out_dir, batch_id)
        finally:
            v.unpersist()
    return _start(file_stream(spark, source_dir, LIVE_REVIEWS, max_files), each,
                  os.path.join(out_dir, "_checkpoint"), available_now, "stream_dispatch")


def stream_import_tickets(spark: SparkSession, source_dir: str, base_store: DataFrame, out_dir: str,
                          available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Turn arriving hand-filed requests into Open tickets, once per request id."""
    def each(batch: DataFrame, batch_id: int):
        _append_new_tickets(spark, tickets.import_tickets(batch), base_store, out_dir, batch_id)
    return _start(file_stream(spark, source_dir, MANUAL_TICKETS, max_files), each,
                  os.path.join(out_dir, "_checkpoint"), available_now, "stream_import_tickets")


def read_stream_tickets(spark: SparkSession, out_dir: str, imported: bool = False) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "tickets"), IMPORTED_SCHEMA if imported else TICKETS)


# ---------------------------------------------------------------- ticket change log and KPIs

def kpis_by_airline(snapshot: DataFrame) -> DataFrame:
    return tickets.ticket_kpis_by_airline(snapshot)


def revoked_changes(log: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Logged updates that were accepted until a delete older than them arrived.

    ``before`` and ``after`` are the ticket states around that arrival.
    """
    moved = after.filter(F.col("first_delete").isNotNull()).select("ticket_id", F.col("first_delete").alias("_now")).join(
        before.select("ticket_id", F.col("first_delete").alias("_was")), "ticket_id", "left")
    moved = moved.filter(F.col("_was").isNull() | (F.col("_now") < F.col("_was")))
    order = F.struct("changed_at", "change_seq")
    return log.join(moved, "ticket_id").filter(
        (order > F.col("_now")) & (F.col("_was").isNull() | (order <= F.col("_was")))
        & ((F.col("op") == "delete") | F.col("status").isin(STATUSES))).select(*log.columns)


def _schema_text(schema: StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def current_versions(tickets_of: DataFrame) -> DataFrame:
    """The latest stored version of every ticket that is not deleted."""
    row = F.struct(*TICKETS.fieldNames(), "deleted")
    latest = tickets_of.groupBy("ticket_id").agg(F.max_by(row, "_batch").alias("row"))
    return latest.select("row.*").filter(~F.col("deleted")).drop("deleted")


def add_kpis(total: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Ticket counts after some tickets changed: the earlier total, less their old versions, plus their new ones."""
    measures = [c for c in total.columns if c != "airline"]
    less = kpis_by_airline(before).select("airline", *[(-F.col(c)).alias(c) for c in measures])
    found = (total.unionByName(less).unionByName(kpis_by_airline(after)).groupBy("airline")
             .agg(*[F.sum(c).cast("bigint").alias(c) for c in measures]))
    return found.filter((F.col("total_tickets") > 0) | (F.col("airline") == ALL_TICKETS))


def stream_ticket_kpis(spark: SparkSession, source_dir: str, store: DataFrame, out_dir: str,
                       available_now: bool = True, max_files: int | None = None, span: str = "month") -> StreamingQuery:
    """Log arriving changes once per batch, fold them into per-ticket state, and keep the
    current tickets and per-airline ticket counts under ``out_dir``.

    Tickets, their change log and their folded state lie in folders by the date in the ticket id,
    one for each ``span`` (choose ``day`` where a month has very many tickets, and keep it).
    The first batch copies ``store`` there; after that a batch reads only the folders of its own
    tickets, writes only those tickets' new versions and adjusts the counts by the difference.
    The fold uses only min/max-by aggregates, so changes may arrive late or twice: the result
    equals folding the whole log in (changed_at, change_seq) order.  Rejected changes go to
    ``<out_dir>/rejected`` with their reason, an earlier update that a late delete makes invalid
    when that delete arrives.
    """
    log_root, state_root, tickets_root, kpi_root = (os.path.join(out_dir, d) for d in ("change_log", "state", "tickets", "kpis"))
    opening = os.path.join(out_dir, "opening_kpis")
    versions = f"{_schema_text(TICKETS)}, deleted boolean"

    def open_store() -> None:
        if not files.exists(spark, os.path.join(opening, "_SUCCESS")):
            base = _dated(conform(store).withColumn("deleted", F.lit(False)), _ticket_date(span))
            append_by_date(base, tickets_root, -1)
            kpis_by_airline(store).write.mode("overwrite").parquet(opening)

    def each(batch: DataFrame, batch_id: int):
        open_store()
        changes = _dated(batch.dropDuplicates(), _ticket_date(span)).persist()
        ids, dates = changes.select("ticket_id").distinct(), [r[0] for r in changes.select("_date").distinct().collect()]

        def earlier(root: str, schema: str) -> DataFrame:
            return read_dates(spark, root, schema, dates, batch_id).join(ids, "ticket_id", "left_semi")

        append_by_date(changes, log_root, batch_id)
        known = earlier(tickets_root, versions).persist()
        was = merge_state(spark.createDataFrame([], STATE_SCHEMA), earlier(state_root, STATE_SCHEMA).drop("_date", "_batch")).persist()
        now = merge_state(was, change_state(changes)).persist()
        try:
            append_by_date(_dated(now, _ticket_date(span)), state_root, batch_id)
            base = known.filter(F.col("_batch") == -1).select(*TICKETS.fieldNames())
            write_batch(_rejected(changes.drop("_date"), earlier(log_root, _schema_text(TICKET_CHANGES)), base, was, now),
                        os.path.join(out_dir, "rejected"), batch_id)
            after = snapshot_from_state(base, now)
            gone = base.join(now.filter("first_delete IS NOT NULL").select("ticket_id"), "ticket_id", "left_semi")
            new = after.withColumn("deleted", F.lit(False)).unionByName(gone.withColumn("deleted", F.lit(True)))
            append_by_date(_dated(new, _ticket_date(span)), tickets_root, batch_id)
            earlier_total = read_latest(spark, kpi_root, KPI_SCHEMA, before=batch_id)
            if not [i for i in batch_ids(spark, kpi_root) if i < batch_id]:
                earlier_total = spark.read.schema(KPI_SCHEMA).parquet(opening)
            write_batch(add_kpis(earlier_total, current_versions(known), after), kpi_root, batch_id)
        finally:
            for df in (changes, known, was, now):
                df.unpersist()
    return _start(file_stream(spark, source_dir, TICKET_CHANGES, max_files), each,
                  os.path.join(out_dir, "_checkpoint"), available_now, "stream_ticket_kpis")


def _rejected(changes: DataFrame, log: DataFrame, store: DataFrame, was: DataFrame, now: DataFrame) -> DataFrame:
    """The batch's invalid changes and the logged ones that it revokes, with their reasons.

    All tables hold the batch's tickets only.
    """
    rows = changes.unionByName(revoked_changes(log.select(*changes.columns), was, now)).dropDuplicates()
    rows = (rows.join(store.select("ticket_id", F.lit(True).alias("_known")), "ticket_id", "left")
            .join(now.select("ticket_id", "first_delete"), "ticket_id", "left"))
    bad_status = (F.col("op") == "update") & ~F.coalesce(F.col("status").isin(STATUSES), F.lit(False))
    after_delete = F.col("first_delete").isNotNull() & (F.struct("changed_at", "change_seq") > F.col("first_delete"))
    reason = (F.when(bad_status, F.lit("invalid_status"))
              .when(F.col("_known").isNull() | after_delete, F.lit("unknown_ticket")))
    return rows.select(*changes.columns, reason.alias("reject_reason")).filter(F.col("reject_reason").isNotNull())


def read_ticket_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """All current tickets: the latest version of each that ``stream_ticket_kpis`` stored."""
    schema = f"{_schema_text(TICKETS)}, deleted boolean, _date date, _batch bigint"
    return current_versions(spark.read.schema(schema).parquet(os.path.join(out_dir, "tickets")))


KPI_SCHEMA = "airline string, total_tickets bigint, open_tickets bigint, resolved_tickets bigint, urgent_tickets bigint"


def read_ticket_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, os.path.join(out_dir, "kpis"), KPI_SCHEMA)


# ---------------------------------------------------------------- live sentiment counts

SENTIMENT_COUNT_SCHEMA = "airline string, overall_sentiment string, n bigint"


def first_deliveries(spark: SparkSession, rows: DataFrame, seen_root: str, batch_id: int,
                     key: str = "review_id", key_type: str = "bigint", date: Column | None = None) -> DataFrame:
    """The batch's rows whose ``key`` no earlier batch delivered, once each, however late they arrive.

    A re-sent row repeats its date.  Seen keys are kept by that date, and a batch reads only the
    dates that it holds itself.  The batch's own keys are left out when it is replayed, so a
    replay gives the same rows.
    """
    rows = _dated(rows.dropDuplicates([key]), F.to_date("ts") if date is None else date)
    dates = [r[0] for r in rows.select("_date").distinct().collect()]
    return rows.join(read_dates(spark, seen_root, f"{key} {key_type}", dates, batch_id).select(key), key, "left_anti")


def _start_counts(spark: SparkSession, source_dir: str, out_dir: str, count, available_now: bool,
                  max_files: int | None, name: str) -> StreamingQuery:
    """Run ``count(new reviews, batch_id)`` on every batch's accepted reviews not delivered before."""
    seen_root = os.path.join(out_dir, "seen")

    def each(batch: DataFrame, batch_id: int):
        accepted = cleaning.validate_live_reviews(batch).filter("accepted").persist()
        new = first_deliveries(spark, accepted, seen_root, batch_id).persist()
        try:
            append_by_date(new.select("review_id", "_date"), seen_root, batch_id)
            count(new, batch_id)
        finally:
            new.unpersist()
            accepted.unpersist()
    return _start(file_stream(spark, source_dir, LIVE_REVIEWS, max_files), each,
                  os.path.join(out_dir, "_checkpoint"), available_now, name)


def stream_airline_sentiment(spark: SparkSession, source_dir: str, lex: Lexicon, out_dir: str,
                             available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Live counts of distinct accepted reviews per (airline, overall sentiment).

    Each batch adds its new reviews to the totals of the batch before it.  Re-sent reviews
    count once, and no review is too late to count.
    """
    root = os.path.join(out_dir, "counts")

    def count(new: DataFrame, batch_id: int):
        more = (triage.review_sentiment(new, lex, ["airline"]).groupBy("airline", "overall_sentiment")
                .agg(F.count(F.lit(1)).alias("n")))
        total = read_latest(spark, root, SENTIMENT_COUNT_SCHEMA, before=batch_id).unionByName(more)
        write_batch(total.groupBy("airline", "overall_sentiment").agg(F.sum("n").alias("n")), root, batch_id)
    return _start_counts(spark, source_dir, out_dir, count, available_now, max_files, "stream_airline_sentiment")


def read_airline_sentiment(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, os.path.join(out_dir, "counts"), SENTIMENT_COUNT_SCHEMA)


def read_triage(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = ("review_id bigint, ts timestamp, airline string, clause_idx int, issue_description string, "
              "department string, department_confidence double, sentiment string, sentiment_confidence double, "
              "priority string, is_actionable boolean")
    return read_batches(spark, os.path.join(out_dir, "issues"), schema)



# ---------------------------------------------------------------- urgent alerts by event time

URGENT_COUNT_SCHEMA = "window_start timestamp, window_end timestamp, airline string, urgent_clauses bigint"


def urgent_counts(accepted: DataFrame, lex: Lexicon, window: str) -> DataFrame:
    """URGENT clauses per airline and event-time window (batch or stream input)."""
    issues = triage.extract_issues(accepted, lex, ["review_id", "ts"], text_col="text", airline_col="airline")
    w = F.window("ts", window)
    return (issues.filter(F.col("priority") == "URGENT")
                  .groupBy(w.alias("w"), "airline").agg(F.count(F.lit(1)).alias("urgent_clauses"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "airline", "urgent_clauses"))


def stream_urgent_alerts(spark: SparkSession, source_dir: str, lex: Lexicon, out_dir: str, window: str = "1 hour",
                         available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Live count of URGENT clauses per airline and event-time window.

    Each batch writes what its new reviews add to their windows.  Re-sent reviews count
    once, and no review is too late to count.
    """
    def count(new: DataFrame, batch_id: int):
        write_batch(urgent_counts(new, lex, window), os.path.join(out_dir, "windows"), batch_id)
    return _start_counts(spark, source_dir, out_dir, count, available_now, max_files, "stream_urgent_alerts")


def read_urgent_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each window's count over all batches."""
    parts = read_batches(spark, os.path.join(out_dir, "windows"), URGENT_COUNT_SCHEMA)
    return parts.groupBy("window_start", "window_end", "airline").agg(F.sum("urgent_clauses").alias("urgent_clauses"))
