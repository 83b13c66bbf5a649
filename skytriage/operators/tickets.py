"""Support-ticket dataflow as set operations.

Tickets are immutable rows; edits and deletions arrive as an append-only change
log ordered per ticket by ``(changed_at, change_seq)``.  The current state is a
fold of that log: a per-ticket aggregate (``max_by``, with a map-side partial
step, so a ticket with very many changes does not land whole in one task)
joined back to the store on ``ticket_id``.  Ticket ids are content hashes, so a
replay, a retry or a restarted stream recreates the same ids and adds nothing.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..rules import Lexicon
from ..schemas import (ALL_TICKETS, OPEN_STATUSES, PRIORITIES, RESOLVED_STATUSES, STATUSES, SUPER_ADMIN,
                       TICKET_COLUMNS, UNKNOWN_AIRLINE)
from . import triage

MAX_LIST_LIMIT = 500
DEFAULT_LIST_LIMIT = 100

# Separate hash domains keep automatic and hand-filed ticket ids apart.
AUTO_DOMAIN = "review"
MANUAL_DOMAIN = "manual"


def utc_text(ts: Column, fmt: str) -> Column:
    """Render a timestamp in UTC whatever the session time zone; fractions are dropped."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)


def ticket_id(ts: Column, *parts: Column, domain: str) -> Column:
    """'TKT-<UTC yyyyMMdd>-<16 upper-case hex digits of a SHA-256 of the parts>'."""
    key = F.concat_ws("\u001f", F.lit(domain), *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts])
    return F.concat(F.lit("TKT-"), utc_text(ts, "yyyyMMdd"), F.lit("-"),
                    F.upper(F.substring(F.sha2(key, 256), 1, 16)))


def review_ticket_id(ts: Column, airline: Column, review_id: Column, clause_idx: Column) -> Column:
    return ticket_id(ts, airline, review_id, clause_idx, domain=AUTO_DOMAIN)


def manual_ticket_id(ts: Column, request_id: Column) -> Column:
    return ticket_id(ts, request_id, domain=MANUAL_DOMAIN)


# ---------------------------------------------------------------- creation

def ticket_requests(validated: DataFrame) -> DataFrame:
    """Accepted live reviews that ask for tickets, one row per review_id (re-sends are copies)."""
    return (validated.filter(F.col("accepted") & F.col("create_tickets"))
                     .dropDuplicates(["review_id"]))


def issues_of(reviews: DataFrame, lex: Lexicon, deciders: Sequence[triage.Decider] = ()) -> DataFrame:
    """Per-clause triage of validated live reviews, carrying review_id, ts and the text."""
    base = reviews.withColumn("_text", F.col("text"))
    iss = triage.extract_issues(base, lex, ["review_id", "ts", "_text"], text_col="text", airline_col="airline",
                                deciders=deciders)
    return iss.withColumnRenamed("_text", "original_review")


def generate_tickets(validated: DataFrame, lex: Lexicon, actionable_only: bool = True,
                     deciders: Sequence[triage.Decider] = ()) -> DataFrame:
    """An Open ticket for every complaint clause (or every clause) of the reviews that ask for tickets."""
    iss = issues_of(ticket_requests(validated), lex, deciders)
    if actionable_only:
        iss = iss.filter("is_actionable")
    return iss.select(
        review_ticket_id(F.col("ts"), F.col("airline"), F.col("review_id"), F.col("clause_idx")).alias("ticket_id"),
        "review_id", "clause_idx", "airline", "department", "priority", F.lit("Open").alias("status"),
        "sentiment", "issue_description", "original_review", F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"), F.lit(None).cast("string").alias("resolution_notes"))


def actionable_ticket_ids(validated: DataFrame, lex: Lexicon) -> DataFrame:
    """(review_id, clause_idx, ticket_id) for every actionable clause of accepted reviews."""
    acc = validated.filter("accepted").dropDuplicates(["review_id"])
    iss = issues_of(acc, lex).filter("is_actionable")
    return iss.select("review_id", "clause_idx",
                      review_ticket_id(F.col("ts"), F.col("airline"), F.col("review_id"), F.col("clause_idx"))
                      .alias("ticket_id"))


def import_tickets(manual: DataFrame) -> DataFrame:
    """Hand-filed requests to Open tickets, one per request_id, with normalised defaults."""
    m = manual.dropDuplicates(["request_id"])
    return m.select(
        manual_ticket_id(F.col("ts"), F.col("request_id")).alias("ticket_id"), "request_id",
        F.coalesce(F.col("airline"), F.lit(UNKNOWN_AIRLINE)).alias("airline"), "department",
        F.coalesce(F.upper("priority"), F.lit("MEDIUM")).alias("priority"), F.lit("Open").alias("status"),
        F.coalesce(F.lower("sentiment"), F.lit("negative")).alias("sentiment"), "issue_description",
        "original_review", F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
        F.lit(None).cast("string").alias("resolution_notes"))


def new_tickets(store: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates whose ticket_id is not stored yet.

    Ids start with their date, so the range of the candidates' ids, pushed down to the store's
    scan, leaves little of a long history to compare.  Persist the candidates: they are read twice.
    """
    low, high = candidates.agg(F.min("ticket_id"), F.max("ticket_id")).first()
    ids = store.select("ticket_id").filter(F.col("ticket_id").between(F.lit(low), F.lit(high)))
    return candidates.join(ids, "ticket_id", "left_anti")


# ---------------------------------------------------------------- change log

def _order() -> Column:
    return F.struct("changed_at", "change_seq")


def judge_changes(changes: DataFrame, store: DataFrame) -> DataFrame:
    """Adds ``reject_reason`` to every change: invalid status first, then unknown ticket; null if accepted."""
    known = store.select("ticket_id", F.lit(True).alias("_known"))
    first_delete = (changes.filter(F.col("op") == "delete").groupBy("ticket_id")
                    .agg(F.min(_order()).alias("_first_delete")))
    d = changes.join(known, "ticket_id", "left").join(first_delete, "ticket_id", "left")
    after_delete = F.col("_first_delete").isNotNull() & (_order() > F.col("_first_delete"))
    reason = (F.when((F.col("op") == "update") & ~F.coalesce(F.col("status").isin(STATUSES), F.lit(False)),
                     F.lit("invalid_status"))
               .when(F.col("_known").isNull() | after_delete, F.lit("unknown_ticket")))
    return d.select(*changes.columns, reason.alias("reject_reason"))


def validate_ticket_changes(changes: DataFrame, store: DataFrame) -> DataFrame:
    """Each distinct change with accepted/reject_reason: invalid status first, then unknown ticket."""
    return judge_changes(changes.dropDuplicates(), store).select(
        "ticket_id", "changed_at", "change_seq", "op", "status", "resolution_notes",
        F.col("reject_reason").isNull().alias("accepted"), "reject_reason")


def apply_ticket_updates(store: DataFrame, validated: DataFrame) -> DataFrame:
    """Fold accepted updates into the store: last status, last non-null notes, last change time."""
    upd = validated.filter(F.col("accepted") & (F.col("op") == "update"))
    folded = upd.groupBy("ticket_id").agg(
        F.max_by("status", _order()).alias("_status"),
        F.max_by("resolution_notes", F.when(F.col("resolution_notes").isNotNull(), _order())).alias("_notes"),
        F.max("changed_at").alias("_updated"),
        F.count_if(F.col("resolution_notes").isNotNull()).alias("_n_notes"))
    j = store.join(folded, "ticket_id", "left")
    out = {c: F.col(c) for c in TICKET_COLUMNS}
    out["status"] = F.coalesce(F.col("_status"), F.col("status"))
    out["resolution_notes"] = F.when(F.col("_n_notes") > 0, F.col("_notes")).otherwise(F.col("resolution_notes"))
    out["updated_at"] = F.coalesce(F.col("_updated"), F.col("updated_at"))
    return j.select(*[out[c].alias(c) for c in TICKET_COLUMNS])


def delete_tickets(store: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, survivors): per requested id whether it existed and when it went; the rest of the store."""
    req = (changes.filter(F.col("op") == "delete").groupBy("ticket_id")
                  .agg(F.min("changed_at").alias("_first")))
    known = store.select("ticket_id", F.lit(True).alias("_known"))
    report = req.join(known, "ticket_id", "left").select(
        "ticket_id", F.coalesce(F.col("_known"), F.lit(False)).alias("existed"),
        F.when(F.col("_known"), F.col("_first")).alias("removed_at"))
    survivors = store.join(req.select("ticket_id"), "ticket_id", "left_anti")
    return report, survivors


def resolution_times(store: DataFrame, changes: DataFrame) -> DataFrame:
    """Hours from creation to each ticket's first accepted Resolved or Closed update, per
    department and priority: resolved tickets, mean and longest hours."""
    v = validate_ticket_changes(changes, store)
    done = (v.filter(F.col("accepted") & (F.col("op") == "update") & F.col("status").isin(RESOLVED_STATUSES))
             .groupBy("ticket_id").agg(F.min(_order()).alias("_first")))
    j = store.join(done, "ticket_id")
    hours = (F.unix_micros(F.col("_first.changed_at")) - F.unix_micros(F.col("created_at"))) / F.lit(3.6e9)
    return (j.groupBy("department", "priority")
             .agg(F.count(F.lit(1)).alias("resolved_tickets"), F.avg(hours).alias("mean_hours"),
                  F.max(hours).alias("max_hours")))


# ---------------------------------------------------------------- folded state

STATE_SCHEMA = ("ticket_id string, first_delete struct<changed_at:timestamp,change_seq:bigint>, "
                "last_update struct<changed_at:timestamp,change_seq:bigint>, status string, "
                "notes_order struct<changed_at:timestamp,change_seq:bigint>, notes string, updated_at timestamp")


def change_state(changes: DataFrame) -> DataFrame:
    """Per-ticket summary of a set of changes; merging summaries is order-independent."""
    valid_update = (F.col("op") == "update") & F.coalesce(F.col("status").isin(STATUSES), F.lit(False))
    with_notes = valid_update & F.col("resolution_notes").isNotNull()
    return changes.groupBy("ticket_id").agg(
        F.min(F.when(F.col("op") == "delete", _order())).alias("first_delete"),
        F.max(F.when(valid_update, _order())).alias("last_update"),
        F.max_by("status", F.when(valid_update, _order())).alias("status"),
        F.max(F.when(with_notes, _order())).alias("notes_order"),
        F.max_by("resolution_notes", F.when(with_notes, _order())).alias("notes"),
        F.max(F.when(valid_update, F.col("changed_at"))).alias("updated_at"))


def merge_state(prev: DataFrame, new: DataFrame) -> DataFrame:
    both = prev.unionByName(new)
    return both.groupBy("ticket_id").agg(
        F.min("first_delete").alias("first_delete"),
        F.max("last_update").alias("last_update"),
        F.max_by("status", "last_update").alias("status"),
        F.max("notes_order").alias("notes_order"),
        F.max_by("notes", "notes_order").alias("notes"),
        F.max("updated_at").alias("updated_at"))


def snapshot_from_state(store: DataFrame, state: DataFrame) -> DataFrame:
    """Stored tickets with the folded changes applied and deleted tickets removed."""
    st = state.select("ticket_id", *[F.col(c).alias(f"_s_{c}") for c in
                                     ("first_delete", "status", "notes_order", "notes", "updated_at")])
    # One left join on the key; tickets with a delete drop out.
    j = store.join(st, "ticket_id", "left").filter(F.col("_s_first_delete").isNull())
    out = {c: F.col(c) for c in TICKET_COLUMNS}
    out["status"] = F.coalesce(F.col("_s_status"), F.col("status"))
    out["resolution_notes"] = F.when(F.col("_s_notes_order").isNotNull(), F.col("_s_notes")).otherwise(
        F.col("resolution_notes"))
    out["updated_at"] = F.coalesce(F.col("_s_updated_at"), F.col("updated_at"))
    return j.select(*[out[c].alias(c) for c in TICKET_COLUMNS])


def current_tickets(store: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(snapshot, rejected): the store with the change log applied, and the quarantined changes.

    The snapshot needs no per-change validation: a deleted ticket leaves the
    snapshot whatever came after its delete, and unknown tickets are not in the
    store, so one order-independent aggregate of the log per ticket, joined to
    the store, gives it.  Re-delivered copies change no min or max.
    """
    snap = snapshot_from_state(store, change_state(changes))
    rejected = validate_ticket_changes(changes, store).filter(~F.col("accepted"))
    return snap, rejected


def purge_counts(store: DataFrame, airline: str | None) -> tuple[DataFrame, DataFrame]:
    """(report, remaining) for removing one airline's tickets (exact match) or all of them."""
    hit = F.lit(True) if airline is None else (F.col("airline") == F.lit(airline))
    hit = F.coalesce(hit, F.lit(False))
    report = store.agg(F.count_if(hit).alias("purged"), F.count_if(~hit).alias("remaining")) \
                  .select(F.lit(airline).cast("string").alias("airline"), "purged", "remaining")
    return report, store.filter(~hit)


# ---------------------------------------------------------------- reading

def _is_filter(value: str | None) -> bool:
    return value is not None and value != "" and value != ALL_TICKETS


def filter_tickets(store: DataFrame, department=None, status=None, priority=None, airline=None) -> DataFrame:
    for col, value in (("department", department), ("status", status), ("priority", priority), ("airline", airline)):
        if _is_filter(value):
            store = store.filter(F.col(col) == F.lit(value))
    return store


def list_tickets(store: DataFrame, department=None, status=None, priority=None, airline=None,
                 limit: int = DEFAULT_LIST_LIMIT) -> DataFrame:
    if not isinstance(limit, int) or not 1 <= limit <= MAX_LIST_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIST_LIMIT}")
    return (filter_tickets(store, department, status, priority, airline)
            .orderBy(F.col("created_at").desc(), "ticket_id").limit(limit))


def format_tickets(store: DataFrame) -> DataFrame:
    out = {c: F.col(c) for c in TICKET_COLUMNS}
    out["created_at"] = utc_text(F.col("created_at"), "yyyy-MM-dd HH:mm:ss")
    out["updated_at"] = utc_text(F.col("updated_at"), "yyyy-MM-dd HH:mm:ss")
    out["resolution_notes"] = F.coalesce(F.col("resolution_notes"), F.lit(""))
    return store.select(*[out[c].alias(c) for c in TICKET_COLUMNS])


def scope_airline(store: DataFrame, airline: str | None) -> DataFrame:
    return store.filter(F.col("airline") == F.lit(airline)) if _is_filter(airline) else store


def ticket_kpis(store: DataFrame, airline: str | None = None) -> DataFrame:
    s = scope_airline(store, airline)
    name = airline if _is_filter(airline) else ALL_TICKETS
    return s.agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.count_if(F.col("status").isin(OPEN_STATUSES)).alias("open_tickets"),
        F.count_if(F.col("status").isin(RESOLVED_STATUSES)).alias("resolved_tickets"),
        F.count_if(F.col("priority") == "URGENT").alias("urgent_tickets"),
    ).select(F.lit(name).alias("airline"), "*")


def ticket_kpis_by_airline(store: DataFrame) -> DataFrame:
    """ticket_kpis for every airline value as written plus the 'All' row, from one scan."""
    from .analytics import with_total
    return with_total(store, "airline", [
        F.count(F.lit(1)).alias("total_tickets"),
        F.count_if(F.col("status").isin(OPEN_STATUSES)).alias("open_tickets"),
        F.count_if(F.col("status").isin(RESOLVED_STATUSES)).alias("resolved_tickets"),
        F.count_if(F.col("priority") == "URGENT").alias("urgent_tickets")], ALL_TICKETS)


def ticket_breakdowns(store: DataFrame, airline: str | None = None) -> DataFrame:
    """Counts by status, priority and department; fixed statuses and priorities appear at zero."""
    s = scope_airline(store, airline)
    dims = F.array(
        F.struct(F.lit("status").alias("dimension"), F.col("status").alias("bucket")),
        F.struct(F.lit("priority").alias("dimension"), F.col("priority").alias("bucket")),
        F.struct(F.lit("department").alias("dimension"), F.col("department").alias("bucket")))
    counted = s.select(F.inline(dims)).groupBy("dimension", "bucket").agg(F.count(F.lit(1)).alias("n"))
    domain = store.sparkSession.createDataFrame(
        [("status", v, 0) for v in STATUSES] + [("priority", v, 0) for v in PRIORITIES],
        "dimension string, bucket string, n bigint")
    return counted.unionByName(domain).groupBy("dimension", "bucket").agg(F.sum("n").cast("bigint").alias("n"))


def open_ticket_matrix(snapshot: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    g = (snapshot.filter(F.col("status").isin(OPEN_STATUSES))
                 .groupBy("airline", "department", "priority").agg(F.count(F.lit(1)).alias("open_tickets")))
    # The share window runs over the aggregated (airline, department, priority) rows only.
    w = Window.partitionBy("airline", "department")
    urgent = F.sum(F.when(F.col("priority") == "URGENT", F.col("open_tickets")).otherwise(0)).over(w)
    return g.withColumn("urgent_share", urgent / F.sum("open_tickets").over(w))


def visible_tickets(snapshot: DataFrame, accounts: DataFrame, username: str) -> DataFrame:
    """All tickets for a super admin, otherwise those of the account's airline (exact match)."""
    acct = F.broadcast(accounts.filter(F.col("username") == F.lit(username))
                       .select("role", F.col("airline").alias("_acct_airline")))
    cond = (F.col("role") == SUPER_ADMIN) | (F.col("airline") == F.col("_acct_airline"))
    return snapshot.join(acct, cond, "left_semi")
