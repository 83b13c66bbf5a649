"""Named reports and the nightly job for complaint operations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, operations, tickets
from ..rules import Lexicon
from ..schemas import TICKET_COLUMNS
from ..sources.tables import new_work_dir, read_table, spread
from ..sources.ticket_store import conform
from . import reviews


def ticket_backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day by day, whether each airline's open tickets grow or shrink."""
    return operations.backlog_history(read_table(spark, data_dir, "support_tickets"), read_table(spark, data_dir, "ticket_changes"))


def complaint_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an airline gets more complaints than usual, and their leading reason."""
    return operations.complaint_surges(reviews.clean(spark, data_dir))


def model_errors_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """For which airlines each sentiment model misses complaints or raises false ones."""
    return operations.errors_by_airline(read_table(spark, data_dir, "model_predictions"), reviews.clean(spark, data_dir))


def airline_complaint_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments that get more of an airline's complaints than of other airlines'."""
    lex = reviews.lexicon(spark, data_dir)
    return operations.complaint_mix(reviews.extract_issues(spark, data_dir), lex.department_names)


def ticket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticket's successive states, so that the store can be read as it stood at any moment."""
    return operations.ticket_history(read_table(spark, data_dir, "support_tickets"), read_table(spark, data_dir, "ticket_changes"))


def misrouted_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open tickets whose department or priority the present word lists would change."""
    snapshot, _ = tickets.current_tickets(read_table(spark, data_dir, "support_tickets"), read_table(spark, data_dir, "ticket_changes"))
    return operations.misrouted_tickets(snapshot, reviews.lexicon(spark, data_dir))


def intake_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every delivered row of the four feeds by outcome; rejected rows go to ``<out_dir>/<feed>``."""
    out_dir = out_dir or new_work_dir(spark, "intake_quality")
    feeds = {
        "reviews_raw": operations.review_outcome(spread(read_table(spark, data_dir, "reviews_raw"))),
        "live_reviews": read_table(spark, data_dir, "live_reviews").withColumn("reject_reason", cleaning.live_reject_reason()),
        "manual_tickets": read_table(spark, data_dir, "manual_tickets").withColumn("reject_reason", F.lit(None).cast("string")),
        "ticket_changes": tickets.judge_changes(read_table(spark, data_dir, "ticket_changes"), read_table(spark, data_dir, "support_tickets")),
    }
    report = None
    for feed, judged in feeds.items():
        judged.filter("reject_reason IS NOT NULL").write.mode("overwrite").parquet(os.path.join(out_dir, feed))
        found = operations.feed_quality(judged, feed)
        report = found if report is None else report.unionByName(found)
    return report


def nightly_ticket_run(spark: SparkSession, store: DataFrame, changes: DataFrame, live: DataFrame, requests: DataFrame,
                       lex: Lexicon, out_dir: str) -> DataFrame:
    """Batch job: bring the ticket store up to date and account for every ticket per airline.

    The new store goes to ``<out_dir>/tickets``, in one folder for each origin of its tickets; the
    store that is passed in stays as it is.  Rejected reviews and changes go to ``<out_dir>/rejected_reviews``
    and ``<out_dir>/rejected_changes`` with their reason.  Tickets have content-based ids and those already
    stored are left out, so a rerun gives the same store.
    """
    snapshot, rejected = tickets.current_tickets(store, changes)
    rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "rejected_changes"))
    validated = cleaning.validate_live_reviews(live)
    validated.filter("NOT accepted").write.mode("overwrite").parquet(os.path.join(out_dir, "rejected_reviews"))

    def unknown(candidates: DataFrame) -> DataFrame:
        return conform(candidates).join(store.select("ticket_id"), "ticket_id", "left_anti")

    parts = {"stored": conform(snapshot), "review": unknown(tickets.generate_tickets(validated, lex)),
             "request": unknown(tickets.import_tickets(requests))}
    path = os.path.join(out_dir, "tickets")
    for origin, part in parts.items():
        part.select(*TICKET_COLUMNS).write.mode("overwrite").parquet(os.path.join(path, f"origin={origin}"))
    deleted = store.join(changes.filter("op = 'delete'").select("ticket_id"), "ticket_id", "left_semi")
    return operations.ticket_accounts(store, deleted, spark.read.parquet(path))


def nightly_ticket_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [read_table(spark, data_dir, t) for t in ("support_tickets", "ticket_changes", "live_reviews", "manual_tickets")]
    return nightly_ticket_run(spark, tables[0], tables[1], spread(tables[2]), tables[3], reviews.lexicon(spark, data_dir),
                              new_work_dir(spark, "nightly_ticket_run"))
