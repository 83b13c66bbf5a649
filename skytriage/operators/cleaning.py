"""Review cleaning operators: raw scraped reviews to the labelled clean table.

All steps are narrow (no shuffle) built-in expressions, so the whole cleaning
chain fuses into one codegen stage after the scan and scales with the input's
partitions.  Nothing is deduplicated: re-scraped copies are kept, as the
dashboards count what was scraped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import materialize
from ..functions.text import normalize_review, regex_split
from ..schemas import CLEAN_COLUMNS, NO_REASON, SENTIMENTS, UNKNOWN_AIRLINE

MIN_CLEAN_CHARS = 2
MIN_LIVE_TEXT_CHARS = 3


def label_of(sentiment: Column) -> Column:
    """0/1/2 for negative/neutral/positive ignoring case (not trimmed), else null."""
    low = F.lower(sentiment)
    expr = None
    for i, name in enumerate(SENTIMENTS):
        expr = (F.when(low == name, F.lit(i)) if expr is None else expr.when(low == name, F.lit(i)))
    return expr.cast("int")


def filter_required(df: DataFrame) -> DataFrame:
    """Drop rows with null text, null sentiment or text blank after trimming spaces."""
    return df.filter(F.col("text").isNotNull() & F.col("airline_sentiment").isNotNull()
                     & (F.trim(F.col("text")) != ""))


def normalize_text(df: DataFrame, text_col: str = "text", out_col: str = "clean_text") -> DataFrame:
    """Add the clean lower-case form of ``text_col``."""
    return df.withColumn(out_col, normalize_review(F.col(text_col)))


def encode_label(df: DataFrame) -> DataFrame:
    """Add ``label`` from ``airline_sentiment`` and drop rows whose label is unusable."""
    return df.withColumn("label", label_of(F.col("airline_sentiment"))).filter(F.col("label").isNotNull())


def fill_defaults(df: DataFrame) -> DataFrame:
    return (df.withColumn("negativereason_clean", F.coalesce(F.col("negativereason"), F.lit(NO_REASON)))
              .withColumn("airline_clean", F.coalesce(F.col("airline"), F.lit(UNKNOWN_AIRLINE))))


def text_stats(df: DataFrame) -> DataFrame:
    return (df.withColumn("char_count", F.length("clean_text"))
              .withColumn("word_count", F.size(regex_split(F.col("clean_text"), r"\s+")).cast("int")))


def project_reviews(df: DataFrame) -> DataFrame:
    """Select the clean table's columns in order, skipping optional ones that are absent."""
    return df.select([c for c in CLEAN_COLUMNS if c in df.columns])


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Raw reviews to the clean, labelled table (one narrow stage, copies kept)."""
    df = filter_required(raw)
    df = materialize(normalize_text(df), ["clean_text"])
    df = df.filter(F.length("clean_text") > MIN_CLEAN_CHARS)
    df = encode_label(df)
    df = fill_defaults(df)
    df = text_stats(df)
    return project_reviews(df)


def survives_cleaning() -> Column:
    """True for a raw row that :func:`clean_reviews` keeps."""
    text, sent = F.col("text"), F.col("airline_sentiment")
    return F.coalesce(
        text.isNotNull() & sent.isNotNull() & (F.trim(text) != "")
        & (F.length(normalize_review(text)) > MIN_CLEAN_CHARS) & label_of(sent).isNotNull(),
        F.lit(False))


def airline_or_unknown(airline: Column) -> Column:
    """The given airline, or 'Unknown' when null or the empty string."""
    return F.coalesce(F.nullif(airline, F.lit("")), F.lit(UNKNOWN_AIRLINE))


def live_reject_reason() -> Column:
    """Why a submitted review can't be triaged, or null."""
    return (F.when(F.col("text").isNull(), F.lit("missing_text"))
             .when(F.length("text") < MIN_LIVE_TEXT_CHARS, F.lit("text_too_short")))


def validate_live_reviews(live: DataFrame) -> DataFrame:
    """Mark each submitted review accepted or rejected, with a reason and a default airline."""
    reason = live_reject_reason()
    return live.select(
        "review_id", "ts", "text",
        airline_or_unknown(F.col("airline")).alias("airline"),
        "create_tickets",
        reason.isNull().alias("accepted"),
        reason.alias("reject_reason"),
    )
