import pytest

from rentwise.plans import operations
from tests.oracle import assert_matches, duck
from rentwise.plans.sql_common import with_current
from rentwise.operators.facts import FACT_COLUMNS


@pytest.mark.parametrize(
    "job,sql",
    [
        (operations.overdue_rentals, operations.OVERDUE_RENTALS_SQL),
        (operations.store_category_mix, operations.STORE_CATEGORY_MIX_SQL),
    ],
    ids=["overdue_rentals", "store_category_mix"],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_matches(job(spark, path), path, sql)


def test_return_durations_close_to_exact(spark, sf001):
    got = {r.category_name: r for r in operations.return_duration_by_category(spark, sf001).collect()}
    keep = dict(FACT_COLUMNS, rental=["inventory_id", "customer_id", "rental_date", "return_date"])
    exact = duck(sf001).sql(
        f"""WITH {with_current("rental", "inventory", "film", "film_category", "category", keep=keep)},
        d AS (SELECT c.name AS category_name, r.rental_date, r.return_date,
                     (epoch(r.return_date) - epoch(r.rental_date)) / 86400 AS days
              FROM rental_cur r JOIN inventory_cur i ON r.inventory_id = i.inventory_id
              JOIN film_cur f ON i.film_id = f.film_id JOIN film_category_cur fc ON f.film_id = fc.film_id
              JOIN category_cur c ON fc.category_id = c.category_id)
        SELECT category_name, count(*) FILTER (WHERE return_date >= rental_date) AS n,
               avg(days) FILTER (WHERE return_date >= rental_date) AS mean_days,
               quantile_cont(days, 0.5) FILTER (WHERE return_date >= rental_date) AS med,
               count(*) FILTER (WHERE return_date < rental_date) AS bad
        FROM d GROUP BY 1"""
    ).fetchall()
    assert len(exact) == len(got)
    for name, n, mean, med, bad in exact:
        r = got[name]
        assert r.returned == n and r.returned_before_rental == bad
        assert r.mean_days == pytest.approx(mean, rel=1e-9)
        assert abs(r.median_days - med) <= 0.5


def test_durations_do_not_depend_on_session_time_zone(spark, sf001):
    utc = {r.category_name: r.mean_days for r in operations.return_duration_by_category(spark, sf001).collect()}
    overdue_utc = sorted(map(tuple, operations.overdue_rentals(spark, sf001).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = {r.category_name: r.mean_days for r in operations.return_duration_by_category(spark, sf001).collect()}
        overdue_local = sorted(map(tuple, operations.overdue_rentals(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local == utc and overdue_local == overdue_utc
