import datetime as dt

import pytest

from rentwise.plans import recommend as rec
from tests.rules import Rules, assert_follows

PAIRING = ["customer_id", "category_name", "category_rank", "film_id", "title", "rental_counts"]
CASES = {
    "facts": rec.complete_joint_dataset,
    "category_counts": rec.category_counts,
    "category_ranks": rec.category_ranks,
    "film_counts": rec.film_counts,
    "top_films_per_category": rec.top_films_per_category,
    "recommendations": rec.category_recommendations_ranked,
}
FULL_PAIRING = {
    "category_candidates": rec.category_candidates,
    "unwatched_candidates": rec.unwatched_candidates,
    "recommendation_ranks": rec.recommendation_ranks,
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_follows_the_rules(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_follows(CASES[name](spark, path), getattr(Rules.of(path), name))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parts_of_results(spark, request, folder):
    path = request.getfixturevalue(folder)
    rules = Rules.of(path)
    assert_follows(rec.top_categories(spark, path), [r for r in rules.category_ranks if r[4] <= 2])
    assert_follows(rec.top_two_category_recommendations(spark, path), [r for r in rules.recommendations if r[2] <= 2])
    assert_follows(rec.category_film_exclusions(spark, path), [(f[1], f[0]) for f in rules.facts])


@pytest.mark.parametrize("name", FULL_PAIRING)
def test_full_pairing_follows_the_rules(spark, sf0001, odd, name):
    for path in (sf0001, odd):
        df = FULL_PAIRING[name](spark, path)
        assert_follows(df.select(*PAIRING, *[c for c in df.columns if c == "reco_rank"]), getattr(Rules.of(path), name))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backtest_recommends_from_the_past_alone(spark, request, folder):
    path, cutoff = request.getfixturevalue(folder), dt.datetime(2024, 10, 1)
    later = {f[:2] for f in Rules.of(path, since=cutoff).facts}
    expected = {}
    for r in Rules.of(path, until=cutoff).recommendations:
        if r[0] is not None:
            expected.setdefault((r[2], r[6]), []).append((r[0], r[3]) in later)
    rows = [(*ranks, len(hits), sum(hits), sum(hits) / len(hits)) for ranks, hits in expected.items()]
    assert sum(r[3] for r in rows) > 0
    assert_follows(rec.recommendation_backtest(spark, path), rows)
