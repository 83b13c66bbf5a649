"""Role scoping of the dashboard and the ticket queue, across account kinds."""

import pytest
from pyspark.sql import functions as F

from skytriage.operators import analytics
from skytriage.plans import reviews, tickets
from conftest import SMALL


@pytest.fixture(scope="module")
def clean(spark):
    df = reviews.clean(spark, SMALL).persist()
    yield df
    df.unpersist()


@pytest.fixture(scope="module")
def snap(spark):
    df = tickets.snapshot(spark, SMALL).persist()
    yield df
    df.unpersist()


def expected_dashboard(clean, snap, scope, review_filter, ticket_filter):
    k = analytics.sentiment_kpis(clean.filter(review_filter), None).first()
    t = snap.filter(ticket_filter)
    return (scope, k["total_reviews"], k["negative_pct"], k["positive_pct"], k["neutral_pct"],
            k["net_sentiment_score"], k["complaints"] * 2 > k["total_reviews"],
            t.filter(F.col("status").isin("Open", "In Progress")).count(), t.count())


@pytest.mark.parametrize("username,scope,review_filter,ticket_filter", [
    ("ops_root", "All Airlines", lambda: F.lit(True), lambda: F.lit(True)),
    ("aerolumen_admin", "Aerolumen", lambda: F.lower("airline_clean") == "aerolumen",
     lambda: F.col("airline") == "Aerolumen"),
    ("lower_admin", "bluecrest air", lambda: F.lower("airline_clean") == "bluecrest air",
     lambda: F.col("airline") == "bluecrest air"),
    ("auditor", "Cindral Airways", lambda: F.lower("airline_clean") == "cindral airways",
     lambda: F.col("airline") == "Cindral Airways"),
    ("group_desk", "All", lambda: F.lit(False), lambda: F.lit(False)),
])
def test_executive_dashboard(spark, clean, snap, username, scope, review_filter, ticket_filter):
    got = tickets.executive_dashboard(spark, SMALL, username=username).collect()
    assert len(got) == 1
    assert tuple(got[0]) == expected_dashboard(clean, snap, scope, review_filter(), ticket_filter())


@pytest.mark.parametrize("username", ["blank_admin", "nobody_here"])
def test_dashboard_has_no_row_without_a_scope(spark, username):
    assert tickets.executive_dashboard(spark, SMALL, username=username).count() == 0


def test_super_admin_with_chosen_airline(spark, clean, snap):
    got = tickets.executive_dashboard(spark, SMALL, username="night_desk", chosen="Aerolumen").first()
    want = expected_dashboard(clean, snap, "Aerolumen", F.lower("airline_clean") == "aerolumen",
                              F.col("airline") == "Aerolumen")
    assert tuple(got) == want


def test_ticket_queue_by_role(spark, snap):
    assert tickets.account_ticket_queue(spark, SMALL, username="group_desk").count() == 0
    assert tickets.account_ticket_queue(spark, SMALL, username="blank_admin").count() == 0
    assert tickets.account_ticket_queue(spark, SMALL, username="ops_root", limit=500).count() == min(500, snap.count())
    rows = tickets.account_ticket_queue(spark, SMALL, username="aerolumen_admin", status="Open").collect()
    assert rows and all(r["airline"] == "Aerolumen" and r["status"] == "Open" for r in rows)
    assert [r["created_at"] for r in rows] == sorted((r["created_at"] for r in rows), reverse=True)


def test_scope_by_role_for_all_account_sees_nothing(spark):
    assert reviews.scope_by_role(spark, SMALL, username="group_desk").count() == 0
    assert reviews.scope_by_role(spark, SMALL, username="ops_root").count() == reviews.clean(spark, SMALL).count()


def test_rejected_rows_are_quarantined_with_their_reason(spark, scratch):
    for query in (tickets.validate_live_reviews, tickets.validate_ticket_changes):
        out = f"{scratch}/{query.__name__}"
        rejected = query(spark, SMALL, out_dir=out).filter("not accepted")
        kept = spark.read.parquet(f"{out}/rejected")
        assert kept.count() == rejected.count() > 0 and kept.filter("reject_reason is null").count() == 0
