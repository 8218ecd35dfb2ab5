import tempfile

import pytest

from rentwise.plans import dashboard, insights, lake_checks, recommend
from tests.golden import EXPECTED_RECOMMENDATIONS, write_golden_lake


@pytest.fixture(scope="module")
def lake(spark):
    return write_golden_lake(spark, tempfile.mkdtemp(prefix="run-golden-", dir="/tmp"))


def rows(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


RECO_COLS = ("customer_id", "category_name", "category_rank", "film_id", "title", "rental_counts", "reco_rank")


def test_recommendations(spark, lake):
    got = rows(recommend.category_recommendations_ranked(spark, lake, table_path=f"{lake}/out"), *RECO_COLS)
    assert got == EXPECTED_RECOMMENDATIONS


def test_rerun_leaves_same_table(spark, lake):
    first = rows(recommend.category_recommendations_ranked(spark, lake, table_path=f"{lake}/out2"), *RECO_COLS)
    second = rows(recommend.category_recommendations_ranked(spark, lake, table_path=f"{lake}/out2"), *RECO_COLS)
    assert first == second == EXPECTED_RECOMMENDATIONS


def test_top_two_drops_third_category(spark, lake):
    got = rows(recommend.top_two_category_recommendations(spark, lake), *RECO_COLS)
    assert got == {r for r in EXPECTED_RECOMMENDATIONS if r[0] != 2}


def test_full_ranking_agrees_with_bounded(spark, lake):
    full = recommend.recommendation_ranks(spark, lake).where("reco_rank <= 3")
    assert rows(full, *RECO_COLS) == EXPECTED_RECOMMENDATIONS


def test_totals_and_averages(spark, lake):
    assert rows(insights.total_counts(spark, lake), "customer_id", "total_count") == {(1, 3), (2, 8), (3, 2)}
    got = rows(insights.average_category_count(spark, lake), "category_name", "average_rental_count")
    assert got == {("Action", 3.0), ("Comedy", 1.0), ("Drama", 1.0)}


def test_top_and_second_insights(spark, lake):
    top = rows(
        insights.top_category_insights(spark, lake),
        "customer_id", "category_name", "rental_count", "average_comparison", "percentile",
    )
    assert top == {(1, "Action", 2, -1.0, 67), (2, "Action", 6, 3.0, 34), (3, "Action", 1, -2.0, 100)}
    second = rows(insights.second_category_insights(spark, lake), "customer_id", "category_name", "rental_count", "total_share")
    assert second == {(1, "Comedy", 1, 33.3333), (2, "Drama", 1, 12.5), (3, "Comedy", 1, 50.0)}


def test_report_lists(spark, lake):
    report = {r["customer_id"]: r for r in insights.customer_insight_report(spark, lake).collect()}
    assert report[1]["top_films"] == [2, 3, 4, 5] and report[1]["second_films"] == [9]
    assert report[2]["top_films"] == [] and report[2]["second_films"] == []
    assert report[3]["top_films"] == [1, 3, 4, 5] and report[3]["second_films"] == [9]
    assert 4 not in report


def test_charts(spark, lake):
    assert rows(dashboard.category_share_chart(spark, lake), "category_name", "sum_category_rank") == {
        ("Action", 8),
        ("Comedy", 7),
    }
    bar = [tuple(r) for r in dashboard.category_rank_chart(spark, lake).collect()]
    assert bar == [(1, 8, 11), (2, 4, 2), (3, 3, 2)]


def test_orphan_rental(spark, lake):
    assert rows(lake_checks.orphan_rentals(spark, lake), "rental_id", "inventory_id", "reason") == {(14, 999, "no_inventory")}


def test_all_reports_from_one_analysis(spark, lake, tmp_path):
    from rentwise.plans import bundle

    paths = bundle.write_reports(spark, lake, str(tmp_path / "reports"))
    recs = spark.read.parquet(paths["category_recommendations_ranked"])
    assert rows(recs, *RECO_COLS) == EXPECTED_RECOMMENDATIONS
    bar = [tuple(r) for r in spark.read.parquet(paths["category_rank_chart"]).orderBy("category_rank").collect()]
    assert sorted(bar) == [(1, 8, 11), (2, 4, 2), (3, 3, 2)]
    totals = rows(spark.read.parquet(paths["total_counts"]), "customer_id", "total_count")
    assert totals == {(1, 3), (2, 8), (3, 2)}
