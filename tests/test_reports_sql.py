import pytest

from rentwise.plans import catalog, dashboard, insights, lake_checks, operations
from tests.oracle import assert_matches
from tests.rules import Rules, assert_follows

CASES = [
    (catalog.customer_rental_summary, catalog.CUSTOMER_RENTAL_SUMMARY_SQL),
    (catalog.film_popularity_with_stock, catalog.FILM_POPULARITY_WITH_STOCK_SQL),
    (catalog.store_rental_counts, catalog.STORE_RENTAL_COUNTS_SQL),
    (catalog.actor_rental_counts, catalog.ACTOR_RENTAL_COUNTS_SQL),
    (catalog.never_rented_films, catalog.NEVER_RENTED_FILMS_SQL),
    (catalog.open_rentals, catalog.OPEN_RENTALS_SQL),
    (lake_checks.constraint_violations, lake_checks.CONSTRAINT_VIOLATIONS_SQL),
    (lake_checks.table_row_counts, lake_checks.TABLE_ROW_COUNTS_SQL),
    (lake_checks.duplicate_rows_report, lake_checks.DUPLICATE_ROWS_REPORT_SQL),
    (lake_checks.orphan_rentals, lake_checks.ORPHAN_RENTALS_SQL),
    (lake_checks.merge_rental_versions, lake_checks.MERGE_RENTAL_VERSIONS_SQL),
    (lake_checks.merge_film_versions, lake_checks.MERGE_FILM_VERSIONS_SQL),
    (lake_checks.merge_inventory_versions, lake_checks.MERGE_INVENTORY_VERSIONS_SQL),
    (lake_checks.topic_offset_ranges, lake_checks.TOPIC_OFFSET_RANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_matches(job(spark, path), path, sql)


@pytest.mark.parametrize(
    "job",
    [
        insights.total_counts, insights.average_category_count, insights.top_category_percentile, insights.top_category_insights,
        insights.second_category_insights, insights.customer_insight_report, dashboard.category_share_chart, dashboard.category_rank_chart,
        dashboard.recommendations_preview, catalog.category_popularity, operations.monthly_category_trend,
    ],
    ids=lambda job: job.__name__,
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_follows_the_rules(spark, request, folder, job):
    path = request.getfixturevalue(folder)
    assert_follows(job(spark, path), getattr(Rules.of(path), job.__name__))


def test_merge_is_idempotent(spark, odd, tmp_path):
    once = lake_checks.merge_versions(spark, odd, "rental", str(tmp_path / "a"))
    twice = lake_checks.merge_versions(spark, str(tmp_path / "a"), "rental", str(tmp_path / "b"))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_percentile_within_allowance(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = {(r.customer_id, r.category_name): r for r in insights.top_category_percentile(spark, path).collect()}
    approx = insights.approx_top_category_percentile(spark, path).collect()
    assert len(approx) == len(exact)
    import bisect

    counts = {}
    for (c, cat), r in exact.items():
        counts.setdefault(cat, []).append(r.rental_count)
    for v in counts.values():
        v.sort()
    by_cat = {}
    for r in approx:
        e = exact[(r.customer_id, r.category_name)]
        assert r.rental_count == e.rental_count and 1 <= r.percentile <= 100
        # some m2 within 0.01 * n of m gives this estimate
        size = len(counts[r.category_name])
        m = size - bisect.bisect_left(counts[r.category_name], e.rental_count)
        lo, hi = m - 0.01 * size, m + 0.01 * size
        assert any(-(-100 * m2 // size) == r.percentile for m2 in range(max(0, int(lo) - 1), int(hi) + 2) if lo <= m2 <= hi)
        by_cat.setdefault(r.category_name, []).append((r.rental_count, r.percentile))
    for pairs in by_cat.values():
        pairs.sort()
        for (c1, p1), (c2, p2) in zip(pairs, pairs[1:]):
            assert p2 <= p1 and (c1 != c2 or p1 == p2)
