"""The plans taken when tables are too large to broadcast give the same results."""

import pytest

from rentwise.operators import joins
from rentwise.plans import dashboard, insights, recommend
from tests.rules import Rules, assert_follows


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    # size-checked broadcasts take their shuffle-join route as well
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", -1)
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_flagship_without_broadcast(no_broadcast, odd):
    df = recommend.recommendations(no_broadcast, odd)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    assert_follows(df, Rules.of(odd).recommendations)


def test_report_without_broadcast(no_broadcast, odd):
    rules = Rules.of(odd)
    assert_follows(insights.customer_insight_report(no_broadcast, odd), rules.customer_insight_report)
    assert_follows(dashboard.category_share_chart(no_broadcast, odd), rules.category_share_chart)


def test_sketch_percentile_without_broadcast(spark, odd):
    counts = recommend.RentalAnalysis.from_lake(spark, odd).counts
    a = {tuple(r) for r in insights.approx_percentiles_of(counts).select(*insights.PERCENTILE_COLUMNS).collect()}
    b = {
        tuple(r)
        for r in insights.approx_percentiles_of(counts, broadcast_limit=0).select(*insights.PERCENTILE_COLUMNS).collect()
    }
    assert a == b


def test_head_positions_are_broadcast_when_small(spark, sf0001):
    df = recommend.recommendations(spark, sf0001)
    df.write.format("noop").mode("overwrite").save()
    assert "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_plan_has_no_cartesian_product_or_python(spark, sf0001):
    df = recommend.recommendations(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert op not in plan
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized or "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    analysis = recommend.RentalAnalysis.from_lake(spark, sf0001)
    plan = analysis.facts._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    text = "\n".join(schemas)
    assert "return_date" not in text and "staff_id" not in text
    assert "description" not in text and "fulltext" not in text
    assert "rental_date" in text and "title" in text


def assert_pairs_stay_in_place(df):
    """No step above the join that makes the pairs moves or sorts them."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    above = plan[: plan.index("Join")]
    assert not any(step in above for step in ("Window", "Sort", "Aggregate", "Repartition"))
    assert plan[plan.index("Join") :].startswith("Join Inner")


def test_ranked_candidates_are_not_shuffled(spark, sf0001):
    assert_pairs_stay_in_place(recommend.recommendation_ranks(spark, sf0001))


def test_unwatched_candidates_are_not_shuffled(spark, sf0001):
    assert_pairs_stay_in_place(recommend.unwatched_candidates(spark, sf0001))
