"""Checks of the message log; the odd payloads are made up for the test."""

import datetime as dt
import json

from rentwise import registry
from rentwise.functions import codec
from rentwise.sources import topics

PAYLOADS = {
    '{"rental_id":"1","last_update":"2024-01-01 00:00:00"}': None,
    '{"rental_id":"1","film_id":"no such column"}': None,
    '{"rental_id":"one"}': "cast",
    '{"rental_id":"1","rental_date":"2024-01-01 00:00:00.5"}': "cast",
    '{"rental_id":"1"} trailing': "malformed",
    '{"rental_id":"1"}{"rental_id":"2"}': "malformed",
    '{"rental_id":"1"},{"rental_id":"2"}': "malformed",
    '[{"rental_id":"1"}]': "malformed",
    '{"rental_id":"1"': "malformed",
    "": "malformed",
    "null": "malformed",
}


def write_log(spark, folder, topic="rental"):
    rows = [(None, bytearray(p.encode()), topic, 0, i, dt.datetime(2024, 1, 1), 0) for i, p in enumerate(PAYLOADS)]
    rows += [(None, None, topic, 0, 98, dt.datetime(2024, 1, 1), 0), (None, bytearray(b'{"a":"\xff"}'), topic, 0, 99, dt.datetime(2024, 1, 1), 0)]
    spark.createDataFrame(rows, registry.ENVELOPE).write.parquet(topics.log_path(str(folder)))


def test_all_topics_are_classified_in_one_scan_as_each_is_decoded(spark, odd):
    log = topics.read_log(spark, topics.log_path(odd))
    key = ["topic", "partition", "offset"]
    reasons = codec.reject_reasons(log, key)
    assert reasons._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    together = {tuple(r)[:3]: r["reason"] for r in reasons.collect()}
    apart = {}
    for topic in registry.TOPICS:
        apart |= {tuple(r)[:3]: r["_reject"] for r in codec.decode(log.where(log.topic == topic), topic, key).select(*key, "_reject").collect()}
    assert together == apart and set(together.values()) == {None, "cast", "malformed"}
