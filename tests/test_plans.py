"""Physical plans: the rule path stays in the JVM without shuffles; filters reach the scan."""

from skytriage.operators import triage
from skytriage.plans import reviews, tickets
from skytriage.sources.tables import read_table
from conftest import SMALL


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_triage_has_no_exchange_and_no_python(spark, lexicon):
    raw = read_table(spark, SMALL, "reviews_raw")
    p = plan(triage.extract_issues(raw, lexicon, ["tweet_id"]))
    assert "Exchange" not in p
    assert "EvalPython" not in p and "PythonUDF" not in p
    p = plan(triage.analyze_reviews(raw, lexicon, ["tweet_id"]))
    assert "Exchange" not in p and "EvalPython" not in p


def test_scan_reads_only_needed_columns(spark):
    p = plan(reviews.sentiment_kpis(spark, SMALL))
    # The all-airlines KPIs need only the label and the text (for the cleaning filters).
    assert "ReadSchema: struct<airline_sentiment:string,text:string>" in p
    assert "PushedFilters: [IsNotNull(text), IsNotNull(airline_sentiment)]" in p


def test_ticket_filter_is_pushed_to_the_scan(spark):
    p = plan(tickets.list_tickets(spark, SMALL))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Open)]" in p


def test_role_scope_broadcasts_the_account(spark):
    p = plan(reviews.scope_by_role(spark, SMALL))
    assert "BroadcastExchange" in p or "BroadcastNestedLoopJoin" in p
