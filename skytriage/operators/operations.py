"""Reports for the people who run complaint handling: backlog, surges, intake quality, model errors.

Each report reduces its input to counts in one aggregate before any window, so windows only see
one row per airline and day (or feed, or model run).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_review
from ..schemas import ALL_AIRLINES, OPEN_STATUSES, UNKNOWN_AIRLINE
from ..rules import Lexicon
from . import cleaning, tickets, triage

#: How scraped posts write their time: local time with offset.
POST_TIME = "yyyy-MM-dd HH:mm:ss Z"
POST_TIME_FORM = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d [+-]\d{4}$"
USUAL_DAYS = 7
ACCEPTED = "accepted"


def utc_day(time: Column) -> Column:
    return F.to_date(F.to_utc_timestamp(time, F.current_timezone()))


def _is_open(status: Column) -> Column:
    return F.coalesce(status.isin(OPEN_STATUSES), F.lit(False))


def backlog_history(store: DataFrame, changes: DataFrame) -> DataFrame:
    """Open tickets per airline at the end of every day with accepted changes, and what moved them.

    Each ticket's changes are replayed in order from its stored status; the days' differences
    then add up from the airline's stored open tickets.
    """
    accepted = tickets.validate_ticket_changes(changes, store).filter("accepted")
    log = accepted.select("ticket_id", "changed_at", "change_seq", "op", F.col("status").alias("new")).join(
        store.select("ticket_id", "airline", "status"), "ticket_id")
    before = F.lag("new").over(Window.partitionBy("ticket_id").orderBy("changed_at", "change_seq"))
    log = log.withColumn("was_open", _is_open(F.coalesce(before, "status"))).withColumn("is_open", _is_open(F.col("new")))
    update, delete = F.col("op") == "update", F.col("op") == "delete"
    days = log.groupBy("airline", utc_day(F.col("changed_at")).alias("day")).agg(
        F.count_if(update & F.col("was_open") & ~F.col("is_open")).alias("finished"),
        F.count_if(update & ~F.col("was_open") & F.col("is_open")).alias("reopened"),
        F.count_if(delete & F.col("was_open")).alias("removed_open"))
    first = store.groupBy("airline").agg(F.count_if(_is_open(F.col("status"))).alias("_first"))
    change = F.col("reopened") - F.col("finished") - F.col("removed_open")
    return days.join(first, "airline").select(
        *days.columns, (F.col("_first") + F.sum(change).over(Window.partitionBy("airline").orderBy("day"))).alias("open_at_end"))


def complaint_surges(clean: DataFrame) -> DataFrame:
    """Complaints per airline and day against the airline's mean of the week before, with the leading reason.

    A post counts once a day however often it was scraped.  Days without complaints count zero in
    the mean, which is null until a whole week of data lies before the day.
    """
    written = F.when(F.col("tweet_created").rlike(POST_TIME_FORM), F.try_to_timestamp("tweet_created", F.lit(POST_TIME)))
    posts = clean.filter(F.col("airline_sentiment") == "negative").select(
        F.lower("airline_clean").alias("scope"), utc_day(written).alias("day"), "tweet_id",
        F.col("negativereason_clean").alias("reason")).filter("day IS NOT NULL")
    # A post scraped with several reasons counts for each of them, but once in the day's total.
    posts = posts.groupBy("scope", "day", "tweet_id").agg(F.sort_array(F.collect_set("reason")).alias("reasons"))
    reasons = posts.select("scope", "day", F.posexplode("reasons").alias("nth", "reason")).groupBy("scope", "day", "reason").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("nth") == 0).alias("posts"))
    days = reasons.groupBy("scope", "day").agg(F.sum("posts").alias("complaints"),
                                               F.min(F.struct(-F.col("n"), "reason")).alias("top"))
    number = F.unix_date("day")
    week = Window.partitionBy("scope").orderBy(number).rangeBetween(-USUAL_DAYS, -1)
    known = number - F.min(number).over(Window.partitionBy()) >= USUAL_DAYS  # one row per airline and day
    usual = F.when(known, F.coalesce(F.sum("complaints").over(week), F.lit(0)) / F.lit(float(USUAL_DAYS)))
    return days.withColumn("usual", usual).select(
        "scope", "day", "complaints", "usual",
        (F.col("complaints") / F.when(F.col("usual") > 0, F.col("usual"))).alias("ratio"), F.col("top.reason").alias("top_reason"))


def review_outcome(raw: DataFrame) -> DataFrame:
    """Adds ``reject_reason``: why cleaning drops a raw review, or null."""
    text, label = F.col("text"), F.col("airline_sentiment")
    reason = (F.when(text.isNull() | (F.trim(text) == ""), "missing_text")
              .when(label.isNull(), "missing_label")
              .when(F.length(normalize_review(text)) <= cleaning.MIN_CLEAN_CHARS, "text_too_short")
              .when(cleaning.label_of(label).isNull(), "unusable_label"))
    return raw.withColumn("reject_reason", reason)


def row_checksum(df: DataFrame) -> Column:
    """SHA-256 of a whole row; rows agree in it when all columns are equal, nulls included."""
    texts = [F.col(c).cast("string") for c in df.columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def feed_quality(judged: DataFrame, feed: str) -> DataFrame:
    """Rows, different rows and share of one feed's rows by outcome, from one pass over it."""
    rows = judged.select(row_checksum(judged).alias("_row"), F.coalesce("reject_reason", F.lit(ACCEPTED)).alias("outcome"))
    found = (rows.groupBy("outcome", "_row").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("outcome").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")))
    return found.select(F.lit(feed).alias("feed"), "*", (F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())).alias("share"))


def errors_by_airline(predictions: DataFrame, clean: DataFrame) -> DataFrame:
    """Accuracy, missed and false complaints of every model run, per airline and overall.

    Each post has one airline, however often it was scraped, so no prediction is counted twice.
    """
    airlines = clean.groupBy("tweet_id").agg(F.min(F.lower("airline_clean")).alias("scope"))
    rows = predictions.join(airlines, "tweet_id", "left").select(
        "run_id", F.coalesce("scope", F.lit(UNKNOWN_AIRLINE.lower())).alias("scope"), "label", "prediction")
    complaint, called = F.col("label") == 0, F.col("prediction") == 0
    found = rows.groupingSets([["run_id", "scope"], ["run_id"]], "run_id", "scope").agg(
        F.grouping("scope").alias("_all"), F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("int")).alias("accuracy"),
        F.count_if(complaint).alias("complaints"), F.count_if(complaint & ~called).alias("missed_complaints"),
        F.count_if(called & ~complaint).alias("false_complaints"))
    return found.withColumn("scope", F.when(F.col("_all") == 1, ALL_AIRLINES).otherwise(F.col("scope"))).drop("_all")


def ticket_accounts(before: DataFrame, deleted: DataFrame, after: DataFrame) -> DataFrame:
    """Per airline as written: tickets stored before, removed, added by source, and open afterwards.

    ``after`` names each ticket's ``origin``: stored, review or request.  Fails if an airline's figures
    don't add up.
    """
    opened = _is_open(F.col("status"))
    parts = {
        "stored_before": before.select("airline"), "removed": deleted.select("airline"),
        "from_reviews": after.filter("origin = 'review'").select("airline"),
        "from_requests": after.filter("origin = 'request'").select("airline"),
        "total_after": after.select("airline"), "open_after": after.filter(opened).select("airline"),
        "urgent_open_after": after.filter(opened & (F.col("priority") == "URGENT")).select("airline"),
    }
    rows = None
    for name, part in parts.items():
        counted = part.groupBy("airline").agg(F.count(F.lit(1)).alias("n")).withColumn("what", F.lit(name))
        rows = counted if rows is None else rows.unionByName(counted)
    found = rows.groupBy("airline").agg(*[F.coalesce(F.sum(F.when(F.col("what") == name, F.col("n"))), F.lit(0)).alias(name)
                                          for name in parts])
    adds_up = F.col("total_after") == F.col("stored_before") - F.col("removed") + F.col("from_reviews") + F.col("from_requests")
    return found.withColumn("total_after", F.when(adds_up, F.col("total_after")).otherwise(
        F.raise_error(F.concat(F.lit("tickets don't add up for airline "), F.col("airline"))).cast("bigint")))


def ticket_history(store: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state each stored ticket has held, with the time from and to which it held.

    The first state is the stored one.  An update ends it and starts the next; null notes keep the
    earlier ones.  A delete ends the last.  States that lasted no time are left out.
    """
    accepted = tickets.validate_ticket_changes(changes, store).filter("accepted").join(store.select("ticket_id", "airline"), "ticket_id")
    kept = ["ticket_id", "airline", "status", "resolution_notes"]
    log = store.select(*kept, F.lit(None).cast("timestamp").alias("valid_from"), F.lit(0).cast("long").alias("_seq"), F.lit("stored").alias("op")) \
        .unionByName(accepted.select(*kept, F.col("changed_at").alias("valid_from"), F.col("change_seq").alias("_seq"), "op"))
    order = Window.partitionBy("ticket_id").orderBy(F.col("valid_from").asc_nulls_first(), "_seq")
    states = log.withColumns({"resolution_notes": F.last("resolution_notes", ignorenulls=True).over(order),
                              "valid_to": F.lead("valid_from").over(order)})
    states = states.filter((F.col("op") != "delete") & (F.col("valid_from").isNull() | F.col("valid_to").isNull()
                                                        | (F.col("valid_from") < F.col("valid_to"))))
    return states.select("ticket_id", (F.row_number().over(order) - 1).cast("int").alias("version"), "airline", "status",
                         "resolution_notes", "valid_from", "valid_to")


def tickets_as_of(history: DataFrame, moment: Column) -> DataFrame:
    """The tickets that existed at a moment, in the state that they had then."""
    return history.filter((F.col("valid_from").isNull() | (F.col("valid_from") <= moment))
                          & (F.col("valid_to").isNull() | (moment < F.col("valid_to")))).drop("version", "valid_from", "valid_to")


def misrouted_tickets(snapshot: DataFrame, lex: Lexicon) -> DataFrame:
    """Open tickets from reviews that the present word lists would route or rank differently."""
    kept = ["ticket_id", "airline", "issue_description", "department", "priority"]
    clauses = snapshot.filter(_is_open(F.col("status")) & F.col("review_id").isNotNull()).select(
        F.struct(*kept).alias("ticket"), F.col("issue_description").alias("clause"))
    found = triage.triage_clauses(clauses, lex).select(
        "ticket.ticket_id", "ticket.airline", "ticket.issue_description", "ticket.department", F.col("department").alias("expected_department"),
        "ticket.priority", F.col("priority").alias("expected_priority"),
        (F.col("department_confidence") != triage.DEPT_DEFAULT_CONFIDENCE).alias("keyword_found"))
    return found.filter((F.col("department") != F.col("expected_department")) | (F.col("priority") != F.col("expected_priority")))


def complaint_mix(issues: DataFrame, departments: list[str]) -> DataFrame:
    """Each airline's complaint clauses by department, against the mix of all airlines."""
    counts = issues.filter("is_actionable").groupBy(F.lower("airline").alias("scope")).agg(
        F.array(*[F.struct(F.lit(d).alias("department"), F.count_if(F.col("department") == d).alias("complaints")) for d in departments]).alias("mix"))
    share = F.col("complaints") / F.sum("complaints").over(Window.partitionBy("scope"))
    # The windows see one row per airline and department.
    overall = F.sum("complaints").over(Window.partitionBy("department")) / F.sum("complaints").over(Window.partitionBy())
    rows = counts.select("scope", F.inline("mix")).withColumns({"share": share, "overall_share": overall})
    return rows.withColumn("ratio", F.col("share") / F.when(F.col("overall_share") > 0, F.col("overall_share")))
