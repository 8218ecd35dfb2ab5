"""Store income, shortages and similar films on small made-up lakes, against hand-worked or brute-force results."""

import datetime as dt
import random
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from rentwise import registry
from rentwise.plans import catalog, similar, stores, warehouse
from tests.rules import assert_follows


def day(n, hour=0):
    return n and dt.datetime(2024, 1, 1) + dt.timedelta(days=n - 1, hours=hour)


def write(spark, folder, **tables):
    """Tables of rows given as dicts; columns left out are null."""
    for name, rows in tables.items():
        spec = registry.table(name)
        spark.createDataFrame([tuple(r.get(c) for c in spec.names) for r in rows], spec.schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rental(key, copy, out, back=None, customer=1, written=1):
    return dict(rental_id=key, inventory_id=copy, rental_date=out, return_date=back, customer_id=customer, last_update=day(written))


def copy(key, film, store=1, written=1):
    return dict(inventory_id=key, film_id=film, store_id=store, last_update=day(written))


def film(key, rate="1.00", written=1):
    return dict(film_id=key, rental_rate=rate and Decimal(rate), last_update=day(written))


def test_income_uses_the_price_and_store_of_the_day(spark, tmp_path):
    lake = write(
        spark, tmp_path,
        film=[film(1, "1.00", 10), film(1, "2.50", 40), film(1, "2.50", 40), film(2, None, None), film(2, "9.00", 45)],
        inventory=[copy(1, 1, 1, 10), copy(1, 1, 2, 35), copy(2, 2, None), copy(3, 77)],
        rental=[
            rental(1, 1, day(5)), rental(1, 1, day(5)),  # before any version: the earliest one; a repeat
            rental(2, 1, day(35)),  # the moment the copy moved
            rental(3, 1, day(39, 23)), rental(4, 1, day(40)),  # either side of the new price
            rental(5, 2, day(44)), rental(6, 2, day(45)),
            rental(7, 3, day(5)), rental(8, 1, None), rental(9, None, day(5)),  # no film, no date, no copy
            rental(10, 2, day(6), written=1), rental(10, 1, day(6), written=2),  # corrected later
        ],
    )
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    expected = [
        (1, january, 2, Decimal("2.00")), (2, february, 3, Decimal("4.50")), (None, february, 2, Decimal("9.00")),
    ]
    assert_follows(stores.store_revenue_by_month(spark, lake), expected)


def test_shortages_of_overlapping_rentals(spark, tmp_path):
    lake = write(
        spark, tmp_path,
        inventory=[copy(1, 1), copy(2, 1), copy(3, 1, 2), copy(4, 2, None), copy(5, 2, None), copy(6, None), copy(7, 3, 1, 1), copy(7, 3, 2, 2)],
        rental=[
            rental(1, 1, day(1), day(5)), rental(2, 1, day(3), day(6)),  # one absence of copy 1: days 1 to 6
            rental(3, 2, day(4), day(5, 12)), rental(4, 2, day(5, 12), day(7)),  # back and out at the same moment
            rental(5, 3, day(9)),  # still out
            rental(6, 4, day(1), day(2)), rental(7, 5, day(2), day(3)),  # one leaves as the other returns
            rental(8, 4, day(5), day(4)), rental(9, 4, None, day(4)), rental(10, 7, day(1), day(2)),
            rental(11, 99, day(10)),  # the latest rental
        ],
    )
    expected = [(1, 1, 2, 2, 48.0), (2, 1, 1, 1, 24.0), (None, 2, 2, 1, 0.0), (2, 3, 1, 1, 24.0)]
    assert_follows(stores.film_stock_shortages(spark, lake), expected)


def brute_force(pairs, most):
    renters = defaultdict(set)
    for f, c in pairs:
        renters[f].add(c)
    out = []
    for f in renters:
        near = [(-len(renters[f] & renters[g]) / len(renters[f] | renters[g]), g, len(renters[f] & renters[g])) for g in renters if g != f and renters[f] & renters[g]]
        out += [(f, i, g, shared, -s) for i, (s, g, shared) in enumerate(sorted(near)[:most], 1)]
    return out


@pytest.mark.parametrize("seed,many,heavy", [(1, 500, 8), (2, 12, 8), (3, 12, 2), (4, 0, 3), (5, 20, 8)])
def test_similar_films_equal_a_comparison_of_all_pairs(spark, seed, many, heavy):
    """Whatever customers count as heavy, every one of them counts."""
    rng = random.Random(seed)
    pairs = {(rng.randrange(60), rng.randrange(40)) for _ in range(300)}
    pairs |= {(f, 100 + h) for h in range(4) for f in range(70) if rng.random() < 0.9 - 0.2 * h}
    renters = spark.createDataFrame(sorted(pairs), "film_id bigint, customer_id bigint")
    assert_follows(similar.overlaps(renters, 10, many, heavy), brute_force(pairs, 10), digits=12)


@pytest.mark.parametrize("many,heavy,crowd", [(12, 3, 7), (500, 8, 2), (12, 8, 30)])
def test_similar_films_of_crowded_films(spark, many, heavy, crowd):
    """A film compared in several parts has the same most similar films."""
    rng = random.Random(many + crowd)
    pairs = {(rng.randrange(30), rng.randrange(60)) for _ in range(500)} | {(f, 100 + h) for h in range(4) for f in range(h, 40)}
    renters = spark.createDataFrame(sorted(pairs), "film_id bigint, customer_id bigint")
    found = similar.overlaps(renters, 10, many, heavy, crowd)
    assert_follows(found, brute_force(pairs, 10), digits=12)
    # customers are never joined with themselves to pair their films
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Join Inner, .*customer_id#\d+L? = customer_id#", plan)


def test_similar_films_read_current_rentals_of_known_films(spark, tmp_path):
    lake = write(
        spark, tmp_path,
        film=[film(1), film(1, "2.00", 5), film(2), film(3)],
        inventory=[copy(1, 1), copy(2, 2), copy(3, 3), copy(4, 9), copy(5, 3, 1, 1), copy(5, 2, 1, 2)],
        rental=[
            rental(1, 1, day(1), customer=1), rental(2, 1, day(2), customer=1), rental(3, 2, day(1), customer=1), rental(4, 5, day(1), customer=2),
            rental(5, 1, day(1), customer=None), rental(6, 3, day(1), customer=None), rental(7, 4, day(1), customer=1), rental(8, 3, day(1), customer=3),
        ],
    )
    assert_follows(similar.similar_films(spark, lake), [(1, 1, 2, 1, 0.5), (2, 1, 1, 1, 0.5)])


def test_warehouse_binds_rentals_to_the_versions_of_their_day(spark, tmp_path):
    lake = write(
        spark, tmp_path / "lake",
        film=[film(1, "1.00", 10), film(1, "2.50", 40), film(1, "2.50", 40), film(2, "9.00", None)],
        inventory=[copy(1, 1, 1, 10), copy(1, 2, 2, 35), copy(3, 77)],
        rental=[
            rental(1, 1, day(5)), rental(1, 1, day(5)), rental(2, 1, day(34, 23), customer=None), rental(3, 1, day(35)),
            rental(4, 1, None), rental(5, 3, day(9)), rental(6, None, day(9)), rental(7, 88, day(9)),
        ],
    )
    expected = [
        (1, day(10), 1, 1, day(10), Decimal("1.00")), (2, day(10), 1, 1, day(10), Decimal("1.00")),
        (3, day(35), 2, 2, None, Decimal("9.00")), (4, day(35), 2, 2, None, Decimal("9.00")),
        (5, day(1), 1, 77, None, None), (6, None, None, None, None, None), (7, None, None, None, None, None),
    ]
    columns = ["rental_id", "copy_version", "store_id", "film_id", "film_version", "rental_rate"]
    for _ in range(2):  # loading again changes nothing
        facts = warehouse.load_rental_warehouse(spark, lake, f"{tmp_path}/warehouse")
        assert_follows(facts.select(*columns), expected)
        history = spark.read.parquet(f"{tmp_path}/warehouse/copy_history").select("inventory_id", "valid_from", "valid_until", "store_id")
        assert_follows(history, [(1, None, day(35), 1), (1, day(35), None, 2), (3, None, None, 1)])
        assert spark.read.parquet(f"{tmp_path}/warehouse/film_history").count() == 3


def test_retention_counts_each_customer_once_a_month(spark, tmp_path):
    rows = [(1, 1), (1, 2), (1, 40), (2, 5), (2, 70), (3, 35), (3, 130), (None, 1), (4, None)]
    lake = write(spark, tmp_path, rental=[rental(i, None, day(d), customer=c) for i, (c, d) in enumerate(rows)] + [rental(0, None, day(1))])
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    expected = [(january, n, 2, a, a / 2) for n, a in enumerate([2, 1, 1, 0, 0])] + [(february, n, 1, a, float(a)) for n, a in enumerate([1, 0, 0, 1])]
    assert_follows(catalog.customer_retention(spark, lake), expected)


def test_empty_lake(spark, tmp_path):
    for job in (stores.store_revenue_by_month, stores.film_stock_shortages, similar.similar_films, catalog.customer_retention, warehouse.load_rental_warehouse):
        assert job(spark, str(tmp_path)).count() == 0
