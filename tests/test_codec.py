import datetime as dt
import json
from decimal import Decimal

import pytest

from rentwise import registry
from rentwise.functions import codec, stamps
from rentwise.sources import topics


def envelope(spark, rows):
    data = [(None, None if v is None else bytearray(v.encode() if isinstance(v, str) else v), t, 0, i, dt.datetime(2024, 12, 1), 0) for i, (t, v) in enumerate(rows)]
    return spark.createDataFrame(data, registry.ENVELOPE)


def decode(spark, topic, payloads):
    df = envelope(spark, [(topic, p) for p in payloads])
    return [r.asDict() for r in codec.decode(df, topic, keep=["offset"]).orderBy("offset").collect()]


def test_strings_and_missing_fields(spark):
    (r,) = decode(spark, "inventory", ['{"inventory_id":"1","film_id":"2"}'])
    assert (r["inventory_id"], r["film_id"], r["store_id"], r["_reject"]) == (1, 2, None, None)


def test_numbers_and_extra_fields(spark):
    (r,) = decode(spark, "inventory", ['{"inventory_id":1,"film_id":2,"x":"y"}'])
    assert (r["inventory_id"], r["film_id"], r["_reject"]) == (1, 2, None)


def test_bad_literal_rejects(spark):
    got = decode(spark, "inventory", ['{"inventory_id":"abc"}', '{"inventory_id":"0.99"}'])
    assert [r["_reject"] for r in got] == ["cast", "cast"]


def test_category_name_aliases(spark):
    got = decode(
        spark,
        "category",
        ['{"category_id":"1","last_name":"Action"}', '{"category_id":"2","first_name":"Noir "}', '{"category_id":"3","name":"War","first_name":"x"}'],
    )
    assert [r["name"] for r in got] == ["Action", "Noir ", "War"]


def test_decimal_must_fit_exactly(spark):
    got = decode(
        spark,
        "film",
        [
            '{"film_id":"1","rental_rate":"0.99","original_language_id":""}',
            '{"film_id":"2","rental_rate":"2.999"}',
            '{"film_id":"3","rental_rate":"1234.5"}',
            '{"film_id":"4","rental_rate":4.5}',
        ],
    )
    assert got[0]["rental_rate"] == Decimal("0.99") and got[0]["original_language_id"] is None
    assert [r["_reject"] for r in got] == [None, "cast", "cast", None]
    assert got[3]["rental_rate"] == Decimal("4.50")


def test_timestamps(spark):
    got = decode(
        spark,
        "rental",
        [
            '{"rental_id":"1","rental_date":"2024-12-03 10:15:00","return_date":""}',
            '{"rental_id":"2","rental_date":"2024-12-03"}',
            '{"rental_id":"3","rental_date":"2024-02-30 00:00:00"}',
        ],
    )
    assert got[0]["rental_date"] == dt.datetime(2024, 12, 3, 10, 15) and got[0]["return_date"] is None
    assert [r["_reject"] for r in got] == [None, "cast", "cast"]


def test_malformed_payloads(spark):
    # made-up broken payloads: cut off, empty, null, not an object, not UTF-8
    got = decode(spark, "rental", ['{"rental_id": "5', "", None, "[1,2]", b"\xff\xfe{}"])
    assert [r["_reject"] for r in got] == ["malformed"] * 5


def test_reject_reasons_match_per_topic_decode(spark, sf001):
    log = topics.read_log(spark, topics.log_path(sf001))
    reasons = codec.reject_reasons(log, ["topic", "offset", "partition"]).where("reason is not null")
    assert reasons.count() > 0
    for topic in registry.TOPICS:
        one = codec.rejected(codec.decode(log.where(f"topic = '{topic}'"), topic, ["offset", "partition"]))
        assert one.count() == reasons.where(f"topic = '{topic}'").count()


def test_unknown_topic_is_an_error():
    with pytest.raises(ValueError):
        topics.check_topics(["rentals"])


def test_encode_round_trip(spark, odd):
    from rentwise.sources import lake

    film = lake.read_table(spark, odd, "film")
    records = topics.envelopes(film, "film")
    back = codec.valid(codec.decode(records, "film", fractions=True))
    # nulls and empty strings both travel as empty strings and come back null
    expected = film.selectExpr(
        *[f"CASE WHEN `{c}` = '' THEN NULL ELSE `{c}` END AS `{c}`" if c in registry.table("film").string_columns else f"`{c}`" for c in film.columns]
    )
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_created_at_keeps_types(spark):
    df = envelope(spark, [("film", '{"film_id": 12, "title": "A", "created_at": "old", "o": {"x": [1]}}')])
    out = df.select(stamps.with_created_at(df.value, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)).alias("v")).first().v
    assert json.loads(out) == {"film_id": 12, "title": "A", "created_at": "01/01/2025, 00:00:00", "o": {"x": [1]}}


def test_record_uuid_shape_and_stability(spark):
    df = envelope(spark, [("rental", "{}"), ("rental", "{}")])
    u = [r[0] for r in df.select(stamps.record_uuid("topic", "partition", "offset")).collect()]
    assert len(set(u)) == 2
    import re

    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", x) for x in u)
    again = [r[0] for r in df.select(stamps.record_uuid("topic", "partition", "offset")).collect()]
    assert u == again


def test_payload_must_be_one_json_object(spark):
    good = '{"inventory_id":"1","film_id":"2"}'
    # made-up damaged payloads
    bad = [good + " trailing", good + good, good + " " + good, good + "," + good, good + ',"x":1', good + "]", f"[{good}]", "5", '"text"', "null", " ", good[:-1], good[:-3], good[:20]]
    got = decode(spark, "inventory", [good, f" {good}\n", '{"inventory_id":"3","note":{"a":[1,2]}}', "{}", *bad])
    assert [r["_reject"] for r in got] == [None] * 4 + ["malformed"] * len(bad)
    assert [r["inventory_id"] for r in got[:4]] == [1, 1, 3, None]


def test_messages_carry_whole_seconds(spark):
    got = decode(spark, "rental", ['{"rental_id":"1","rental_date":"2024-12-03 10:15:00"}', '{"rental_id":"2","rental_date":"2024-12-03 10:15:00.5"}'])
    assert [r["_reject"] for r in got] == [None, "cast"]


def test_second_publish_continues_offsets(spark, tmp_path):
    log = f"{tmp_path}/log"
    rows = spark.createDataFrame([(i,) for i in range(20)], "inventory_id long")
    for _ in range(3):
        topics.publish(topics.envelopes(rows, "inventory"), log)
    records = topics.read_log(spark, log)
    assert records.count() == 60
    assert records.select("topic", "partition", "offset").distinct().count() == 60
    assert records.select(stamps.record_uuid("topic", "partition", "offset")).distinct().count() == 60
