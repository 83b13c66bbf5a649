"""Named queries and batch jobs for support tickets."""

from __future__ import annotations

import os
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics, cleaning, tickets
from ..operators.triage import Decider
from ..rules import Lexicon
from ..schemas import ALL_AIRLINES, SUPER_ADMIN, TICKET_COLUMNS
from ..sources.tables import new_work_dir, read_table, spread, table_path
from ..sources.ticket_store import TicketStore
from . import reviews

DEFAULT_ACCOUNT = "aerolumen_admin"


def _store(spark, data_dir):
    return read_table(spark, data_dir, "support_tickets").select(*TICKET_COLUMNS)


def _changes(spark, data_dir):
    return read_table(spark, data_dir, "ticket_changes")


def _validated_live(spark, data_dir):
    return cleaning.validate_live_reviews(spread(read_table(spark, data_dir, "live_reviews")))


def snapshot(spark, data_dir) -> DataFrame:
    """Current tickets: the stored tickets with the change log applied."""
    snap, _ = tickets.current_tickets(_store(spark, data_dir), _changes(spark, data_dir))
    return snap


# ---------------------------------------------------------------- live reviews to tickets

def _quarantined(validated: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write the rejected rows with their reason to ``<out_dir>/rejected`` and return all rows."""
    out_dir = out_dir or new_work_dir(validated.sparkSession, name)
    validated.filter(~F.col("accepted")).write.mode("overwrite").parquet(os.path.join(out_dir, "rejected"))
    return validated


def validate_live_reviews(spark, data_dir, out_dir: str | None = None):
    return _quarantined(_validated_live(spark, data_dir), out_dir, "validate_live_reviews")


def ticket_ids(spark, data_dir):
    return tickets.actionable_ticket_ids(_validated_live(spark, data_dir), reviews.lexicon(spark, data_dir))


def generate_tickets(spark, data_dir, actionable_only: bool = True):
    return tickets.generate_tickets(_validated_live(spark, data_dir), reviews.lexicon(spark, data_dir),
                                    actionable_only)


def import_tickets(spark, data_dir):
    return tickets.import_tickets(read_table(spark, data_dir, "manual_tickets"))


def ticket_dispatch(spark: SparkSession, live: DataFrame, lex: Lexicon, store: TicketStore,
                    quarantine_path: str, deciders: Sequence[Decider] = ()) -> DataFrame:
    """Batch job: validate live reviews, quarantine rejects, append new tickets, return the store.

    Ticket ids are content hashes and the append is an anti join on them, so
    running the job again on the same reviews adds nothing.
    """
    validated = cleaning.validate_live_reviews(live).persist()
    try:
        validated.filter(~F.col("accepted")).write.mode("overwrite").parquet(quarantine_path)
        store.append_new(tickets.generate_tickets(validated, lex, deciders=deciders))
    finally:
        validated.unpersist()
    return store.read()


def ticket_dispatch_query(spark, data_dir):
    work = new_work_dir(spark, "ticket_dispatch")
    store = TicketStore(spark, table_path(data_dir, "support_tickets"), os.path.join(work, "store"))
    live = spread(read_table(spark, data_dir, "live_reviews"))
    return ticket_dispatch(spark, live, reviews.lexicon(spark, data_dir), store, os.path.join(work, "rejected"))


# ---------------------------------------------------------------- change log

def validate_ticket_changes(spark, data_dir, out_dir: str | None = None):
    validated = tickets.validate_ticket_changes(_changes(spark, data_dir), _store(spark, data_dir))
    return _quarantined(validated, out_dir, "validate_ticket_changes")


def apply_ticket_updates(spark, data_dir):
    store = _store(spark, data_dir)
    return tickets.apply_ticket_updates(store, tickets.validate_ticket_changes(_changes(spark, data_dir), store))


def delete_tickets(spark, data_dir, out_dir: str | None = None):
    report, survivors = tickets.delete_tickets(_store(spark, data_dir), _changes(spark, data_dir))
    out_dir = out_dir or new_work_dir(spark, "delete_tickets")
    survivors.write.mode("overwrite").parquet(os.path.join(out_dir, "tickets"))
    return report


def purge_tickets(spark, data_dir, airline: str | None = "Aerolumen", out_dir: str | None = None):
    report, remaining = tickets.purge_counts(_store(spark, data_dir), airline)
    out_dir = out_dir or new_work_dir(spark, "purge_tickets")
    remaining.write.mode("overwrite").parquet(os.path.join(out_dir, "tickets"))
    return report


def ticket_resolution_times(spark, data_dir):
    """How long tickets take to resolve, per department and priority."""
    return tickets.resolution_times(_store(spark, data_dir), _changes(spark, data_dir))


def department_trend(spark, data_dir):
    """Weekly actionable complaint clauses per airline and department, by live-review event time.

    Each accepted review counts once however often it was re-sent; weeks start on
    Monday in UTC.
    """
    v = _validated_live(spark, data_dir).filter("accepted").dropDuplicates(["review_id"])
    iss = tickets.issues_of(v, reviews.lexicon(spark, data_dir)).filter("is_actionable")
    week = F.date_trunc("week", F.to_date(F.to_utc_timestamp(F.col("ts"), F.current_timezone()))).cast("date")
    return (iss.groupBy(week.alias("week_start"), "airline", "department")
               .agg(F.count(F.lit(1)).alias("complaints"),
                    F.count_if(F.col("priority") == "URGENT").alias("urgent")))


def ticket_state_refresh(spark: SparkSession, store: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """Batch job: validate the change log, quarantine rejects, write the new snapshot, read it back.

    The snapshot goes to ``<out_dir>/snapshot`` (a new location; the input store
    is never modified) and rejected changes to ``<out_dir>/rejected``.
    """
    _quarantined(tickets.validate_ticket_changes(changes, store), out_dir, "ticket_state_refresh")
    snap, _ = tickets.current_tickets(store, changes)
    snap.select(*TICKET_COLUMNS).write.mode("overwrite").parquet(os.path.join(out_dir, "snapshot"))
    return spark.read.parquet(os.path.join(out_dir, "snapshot"))


def ticket_state_refresh_query(spark, data_dir):
    return ticket_state_refresh(spark, _store(spark, data_dir), _changes(spark, data_dir),
                                new_work_dir(spark, "ticket_state_refresh"))


# ---------------------------------------------------------------- reading

def list_tickets(spark, data_dir, department=None, status="Open", priority=None, airline=None,
                 limit: int = tickets.DEFAULT_LIST_LIMIT):
    return tickets.list_tickets(_store(spark, data_dir), department, status, priority, airline, limit)


def format_tickets(spark, data_dir):
    return tickets.format_tickets(_store(spark, data_dir))


def ticket_breakdowns(spark, data_dir, airline: str | None = None):
    return tickets.ticket_breakdowns(_store(spark, data_dir), airline)


def ticket_kpis(spark, data_dir, airline: str | None = None):
    return tickets.ticket_kpis(_store(spark, data_dir), airline)


def open_ticket_matrix(spark, data_dir):
    return tickets.open_ticket_matrix(snapshot(spark, data_dir))


def account_ticket_queue(spark, data_dir, username: str = DEFAULT_ACCOUNT, department=None, status=None,
                         priority=None, airline=None, limit: int = tickets.DEFAULT_LIST_LIMIT):
    visible = tickets.visible_tickets(snapshot(spark, data_dir), read_table(spark, data_dir, "accounts"), username)
    out = tickets.list_tickets(visible, department, status, priority, airline, limit)
    return out.select("ticket_id", "airline", "department", "priority", "status", "sentiment", "issue_description",
                      "original_review", "created_at", "updated_at", "resolution_notes")


def executive_dashboard(spark, data_dir, username: str = DEFAULT_ACCOUNT, chosen: str | None = None):
    """Sentiment KPIs and alert over the account's visible reviews, with its open and total tickets.

    The account's scope is one row; its review and ticket figures are one-row
    aggregates, combined by a join on the scope name.
    """
    accounts = read_table(spark, data_dir, "accounts")
    acct = accounts.filter(F.col("username") == F.lit(username))
    is_admin = F.col("role") == SUPER_ADMIN
    admin_scope = F.lit(chosen if chosen is not None else ALL_AIRLINES)
    acct = acct.filter(is_admin | F.col("airline").isNotNull()).select(
        F.when(is_admin, admin_scope).otherwise(F.col("airline")).alias("scope"),
        (is_admin & (admin_scope == ALL_AIRLINES)).alias("sees_all"))
    visible = analytics.scope_by_role(reviews.clean(spark, data_dir), accounts, username, chosen)
    kpi = analytics.sentiment_kpis(visible, None).drop("scope")
    kpi = kpi.select("*", (F.col("complaints") * 2 > F.col("total_reviews")).alias("alert"))
    snap = snapshot(spark, data_dir)
    snap = snap.join(F.broadcast(acct), F.col("sees_all") | (F.col("airline") == F.col("scope")),
                     "left_semi")
    tk = snap.agg(F.count_if(F.col("status").isin(["Open", "In Progress"])).alias("open_tickets"),
                  F.count(F.lit(1)).alias("total_tickets"))
    # Each side is a single row (one account, two global aggregates): join them on a constant key.
    one = F.lit(1).alias("_one")
    out = acct.select("*", one).join(kpi.select("*", one), "_one").join(tk.select("*", one), "_one")
    return out.select("scope", "total_reviews", "negative_pct", "positive_pct", "neutral_pct",
                      "net_sentiment_score", "alert", "open_tickets", "total_tickets")
