"""Property: the bounded top-k plan equals the full ranking on random small lakes.

The lakes are generated here (made up for the test): few titles so that
films tie, a heavy customer, a null customer, null dates and titles, copies
without a film, films in two categories and repeated rows.
"""

import datetime as dt
import random
import tempfile

import pytest

from rentwise import registry
from rentwise.operators.candidates import recommendation_ranks
from rentwise.plans import insights, recommend
from tests.rules import Rules, assert_follows

STAMP = dt.datetime(2024, 1, 1)


def random_lake(spark, seed: int) -> str:
    rng = random.Random(seed)
    folder = tempfile.mkdtemp(prefix=f"run-prop-{seed}-", dir="/tmp")
    n_cat = rng.randint(2, 5)
    n_film = rng.randint(8, 30)
    titles = ["ALPHA", "BRAVO", "alpha", "ALPHA ", None]
    category = [(c, f"Cat{c}", STAMP) for c in range(1, n_cat + 1)]
    film = [
        (f, rng.choice(titles), None, 2000, 1, None, 3, None, 90, None, "G", STAMP, "{}", None)
        for f in range(1, n_film + 1)
    ]
    film_category = [(f, rng.randint(1, n_cat), STAMP) for f in range(1, n_film + 1)]
    film_category += [(f, rng.randint(1, n_cat + 1), STAMP) for f in rng.sample(range(1, n_film + 1), 3)]
    inventory = [(100 * f + k, f, 1, STAMP) for f in range(1, n_film + 1) for k in range(rng.randint(1, 2))]
    inventory.append((9999, None, 1, STAMP))
    copies = [row[0] for row in inventory] + [4242]
    customers = [None, 1, 2, 3, 4, 5, 6, 7, 7, 7, 7, 7, 7]
    rental = []
    for r in range(1, rng.randint(60, 250)):
        day = None if rng.random() < 0.05 else dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 20))
        rental.append((r, day, rng.choice(copies), rng.choice(customers), None, 1, STAMP))
    rental += rng.sample(rental, 5)
    tables = {
        "category": category,
        "film": film,
        "film_category": film_category,
        "inventory": inventory,
        "rental": rental,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, registry.table(name).schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_bounded_equals_full_ranking(spark, seed):
    lake = random_lake(spark, seed)
    rules = Rules.of(lake)
    assert_follows(recommend.recommendations(spark, lake), rules.recommendations)
    assert_follows(recommend.recommendation_ranks(spark, lake), rules.recommendation_ranks)
    assert_follows(insights.top_category_percentile(spark, lake), rules.top_category_percentile)


@pytest.mark.parametrize("block", [1, 3])
def test_full_ranking_over_many_blocks(spark, block):
    lake = random_lake(spark, 6)
    steps = recommend.RentalAnalysis.from_lake(spark, lake)
    ranked = recommendation_ranks(steps.ranks, steps.positions, steps.watched, salts=2, block=block)
    assert_follows(ranked, Rules.of(lake).recommendation_ranks)
