import datetime as dt
import json

import pytest

from rentwise.plans import landing
from rentwise.sources import topics
from tests.oracle import assert_matches


@pytest.mark.parametrize(
    "job,sql",
    [
        (landing.stream_dedup_by_key, landing.STREAM_DEDUP_BY_KEY_SQL),
        (landing.stream_film_popularity, landing.STREAM_FILM_POPULARITY_SQL),
        (landing.stream_category_counts, landing.STREAM_CATEGORY_COUNTS_SQL),
    ],
    ids=["stream_dedup_by_key", "stream_film_popularity", "stream_category_counts"],
)
def test_stream_results_match_batch_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)
