"""Schemas and fixed domains of the review, triage, ticket and model tables."""

from pyspark.sql import types as T

# Sentiment classes in label order: 0 negative, 1 neutral, 2 positive.
SENTIMENTS = ["negative", "neutral", "positive"]

# Departments in routing order; ties between equal keyword scores go to the earlier one.
DEPARTMENTS = [
    "Flight Operations",
    "Baggage Services",
    "Reservations & Ticketing",
    "Customer Experience",
    "In-flight Services",
    "Digital Support",
]

# Ticket priorities and statuses, in display order.
PRIORITIES = ["URGENT", "HIGH", "MEDIUM", "LOW"]
STATUSES = ["Open", "In Progress", "Resolved", "Closed"]
OPEN_STATUSES = ["Open", "In Progress"]
RESOLVED_STATUSES = ["Resolved", "Closed"]

# Scope names meaning "no filter".
ALL_AIRLINES = "All Airlines"
ALL_TICKETS = "All"

UNKNOWN_AIRLINE = "Unknown"
NO_REASON = "Not Specified / Non-Negative"

SUPER_ADMIN = "super_admin"

RAW_REVIEWS = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("airline", T.StringType()),
    T.StructField("airline_sentiment", T.StringType()),
    T.StructField("airline_sentiment_confidence", T.DoubleType()),
    T.StructField("negativereason", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("tweet_created", T.StringType()),
])
RAW_REQUIRED = ["airline", "airline_sentiment", "negativereason", "text"]

CLEAN_COLUMNS = [
    "tweet_id", "airline_clean", "clean_text", "text", "airline_sentiment", "label",
    "airline_sentiment_confidence", "negativereason_clean", "char_count", "word_count",
    "tweet_created",
]

LIVE_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("airline", T.StringType()),
    T.StructField("create_tickets", T.BooleanType()),
])

TICKETS = T.StructType([
    T.StructField("ticket_id", T.StringType()),
    T.StructField("review_id", T.LongType()),
    T.StructField("clause_idx", T.IntegerType()),
    T.StructField("airline", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("issue_description", T.StringType()),
    T.StructField("original_review", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("resolution_notes", T.StringType()),
])
TICKET_COLUMNS = TICKETS.fieldNames()

TICKET_CHANGES = T.StructType([
    T.StructField("ticket_id", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("change_seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("resolution_notes", T.StringType()),
])

MANUAL_TICKETS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("original_review", T.StringType()),
    T.StructField("issue_description", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("airline", T.StringType()),
])

MODEL_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("framework", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("features", T.StringType()),
    T.StructField("slice_pct", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("feature_extraction_seconds", T.DoubleType()),
    T.StructField("model_training_seconds", T.DoubleType()),
    T.StructField("total_runtime_seconds", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("weighted_f1", T.DoubleType()),
    T.StructField("recorded_at", T.TimestampType()),
])

ISSUE_STRUCT = T.StructType([
    T.StructField("clause_idx", T.IntegerType()),
    T.StructField("issue_description", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("department_confidence", T.DoubleType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("sentiment_confidence", T.DoubleType()),
    T.StructField("priority", T.StringType()),
    T.StructField("is_actionable", T.BooleanType()),
])
