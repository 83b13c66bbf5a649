"""Review cleaning and live-review validation on made-up rows."""

import pytest

from skytriage.operators import cleaning
from skytriage.schemas import RAW_REVIEWS


@pytest.fixture(scope="module")
def cleaned(spark):
    # Made-up posts covering entities, links, mentions, accents, blanks and unusable labels.
    rows = [
        (1, "air", "Negative", 0.9, None, "@air Bags &amp; seats &lt;3 http://lnk.example/x #Fail!", "t"),
        (2, None, "neutral", None, None, "Café was OK", "t"),
        (3, "air", "neutral", None, None, "@air ok", "t"),
        (4, "air", "positive", None, None, None, "t"),
        (5, "air", "positive", None, None, "     ", "t"),
        (6, "air", None, None, None, "fine flight", "t"),
        (7, "air", "mixed", None, None, "fine flight", "t"),
        (8, "air", " neutral", None, None, "fine flight", "t"),
        (9, "air", "POSITIVE", None, "Late", "fine flight", "t"),
        (9, "air", "POSITIVE", None, "Late", "fine flight", "t"),
    ]
    df = spark.createDataFrame(rows, RAW_REVIEWS)
    return {r["tweet_id"]: r for r in cleaning.clean_reviews(df).collect()}, cleaning.clean_reviews(df).count()


def test_entities_links_mentions_and_symbols(cleaned):
    r = cleaned[0][1]
    assert (r["clean_text"], r["label"], r["char_count"], r["word_count"]) == ("bags and seats 3 fail!", 0, 22, 5)
    assert r["airline_sentiment"] == "Negative"
    assert r["negativereason_clean"] == "Not Specified / Non-Negative"


def test_accents_become_spaces_and_airline_defaults(cleaned):
    r = cleaned[0][2]
    assert (r["clean_text"], r["label"], r["airline_clean"], r["char_count"], r["word_count"]) == \
        ("caf was ok", 1, "Unknown", 10, 3)


def test_dropped_rows_and_copies_kept(cleaned):
    by_id, n = cleaned
    assert sorted(by_id) == [1, 2, 9]
    assert n == 4
    assert by_id[9]["label"] == 2 and by_id[9]["negativereason_clean"] == "Late"


def test_clean_text_laws(spark):
    from skytriage.sources.tables import read_table
    from conftest import SMALL
    df = cleaning.clean_reviews(read_table(spark, SMALL, "reviews_raw"))
    bad = df.filter("clean_text rlike '[A-Z]' or clean_text like '%  %' or clean_text rlike '^ | $' "
                    "or clean_text rlike '[^\\\\x00-\\\\x7F]' or length(clean_text) <= 2 "
                    "or word_count != size(split(clean_text, ' '))")
    assert bad.count() == 0


def test_validate_live_reviews(spark):
    rows = [(1, None, None, "air", True), (2, None, "ab", "", True), (3, None, "abc", None, False),
            (4, None, " a ", "Air ", True)]
    df = spark.createDataFrame(rows, "review_id long, ts timestamp, text string, airline string, create_tickets boolean")
    got = {r["review_id"]: (r["accepted"], r["reject_reason"], r["airline"])
           for r in cleaning.validate_live_reviews(df).collect()}
    assert got == {1: (False, "missing_text", "air"), 2: (False, "text_too_short", "Unknown"),
                   3: (True, None, "Unknown"), 4: (True, None, "Air ")}
