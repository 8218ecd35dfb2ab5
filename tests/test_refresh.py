"""Replacing tables of a lake by their current state, on small made-up lakes."""

import datetime as dt
import json
import os

import pytest

from rentwise import registry
from rentwise.functions import stamps
from rentwise.operators.facts import FACT_TABLES
from rentwise.plans import lake_checks, landing, recommend
from rentwise.sources import lake as lake_io
from rentwise.sources import topics
from rentwise.sources.keyed_store import KeyedStoreTable
from rentwise.streaming import ingest
from tests.rules import Rules, assert_follows

DAY = dt.datetime(2024, 6, 1)


def rental(key, day, customer=1):
    """A rental last written ``day`` days into June; None: never."""
    return key, DAY, 5, customer, None, 1, None if day is None else DAY + dt.timedelta(days=day)


def message(topic, offset, **fields):
    """A made-up log record."""
    return None, bytearray(json.dumps(fields).encode()), topic, 0, offset, DAY, 0


def rental_message(offset, key, day, customer):
    at = (DAY + dt.timedelta(days=day)).strftime("%Y-%m-%d %H:%M:%S")
    return message("rental", offset, rental_id=str(key), rental_date=at, customer_id=str(customer), last_update=at)


def append_log(spark, lake, records):
    spark.createDataFrame(records, registry.ENVELOPE).coalesce(1).write.mode("append").parquet(topics.log_path(lake))


@pytest.fixture
def lake(spark, tmp_path):
    """Rentals 1 to 40 and some without a key, two versions of rental 1, and a link table with a repeat."""
    folder = f"{tmp_path}/lake"
    rows = [rental(k, 1) for k in range(1, 41)] + [rental(1, 0, 9), rental(2, None, 9), rental(None, 3)]
    spark.createDataFrame(rows, registry.table("rental").schema).write.parquet(f"{folder}/rental.parquet")
    links = [(1, 1, DAY), (1, 1, DAY), (1, 2, DAY), (None, 2, DAY)]
    spark.createDataFrame(links, registry.table("film_actor").schema).write.parquet(f"{folder}/film_actor.parquet")
    append_log(spark, folder, [rental_message(0, 1, 5, 70), rental_message(1, 3, 0, 71), rental_message(2, 99, 5, 72), rental_message(3, 99, 5, 72), message("rental", 4, rental_id="x")])
    return folder


def customers(spark, lake):
    return {r["rental_id"]: r["customer_id"] for r in lake_io.read_table(spark, lake, "rental").collect()}


def report(df):
    return {r["table_name"]: tuple(r)[1:] for r in df.collect()}


def files_below(folder):
    return {os.path.join(at, n): os.stat(os.path.join(at, n)).st_mtime_ns for at, _, names in os.walk(folder) for n in names}


def test_streamed_upsert_resumes_and_leaves_the_given_lake_alone(spark, lake, tmp_path):
    before = files_below(lake)
    work = f"{tmp_path}/work"
    got = landing.stream_upsert_rentals(spark, lake, work=work)
    assert {r["rental_id"]: r["customer_id"] for r in got.collect()} == {k: 1 for k in range(1, 41)} | {1: 70, 99: 72}
    assert files_below(lake) == before
    append_log(spark, lake, [rental_message(5, 2, 9, 74)])
    got = landing.stream_upsert_rentals(spark, lake, work=work)
    assert {r["rental_id"]: r["customer_id"] for r in got.collect()} == {k: 1 for k in range(1, 41)} | {1: 70, 2: 74, 99: 72}


def test_merge_in_place(spark, lake):
    assert lake_checks.merge_versions(spark, lake, "rental").count() == 40
    assert sorted(customers(spark, lake)) == list(range(1, 41))
    state = files_below(f"{lake}/versions")
    lake_checks.merge_versions(spark, lake, "rental")
    assert files_below(f"{lake}/versions") == state


def test_processing_time_ingest_resumes(spark, lake, tmp_path):
    where = {"into": f"{tmp_path}/landed", "work": f"{tmp_path}/work", "interval": "1 second"}
    assert landing.continuous_rental_ingest(spark, lake, **where).count() == 4
    append_log(spark, lake, [rental_message(5, 100, 6, 73)])
    assert landing.continuous_rental_ingest(spark, lake, **where).count() == 5


def test_keyed_store_keeps_one_copy_of_a_replayed_record(spark, lake, tmp_path):
    table = KeyedStoreTable("rentals", "rental", fmt="parquet", path=f"{tmp_path}/store")
    got = landing.land_rental_topic_with_uuid(spark, lake, table, f"{tmp_path}/work")
    rows = sorted(map(tuple, got.collect()))
    assert [r[1] for r in sorted(rows, key=lambda r: r[1])] == [1, 3, 99, 99] and len({r[0] for r in rows}) == 4
    log = topics.read_log(spark, topics.log_path(lake)).where("offset = 2")
    record = log.select(stamps.record_uuid("topic", "partition", "offset").alias("uuid")).first()[0]
    table.write_batch(got.where(got.uuid == record), 1 << 60)  # delivered again in another batch
    assert sorted(map(tuple, table.read(spark, "uuid string, " + ", ".join(f"{n} {t.simpleString()}" for n, t in registry.RENTAL.columns)).collect())) == rows


def test_load_number_does_not_depend_on_how_the_path_is_written(spark, lake, tmp_path):
    ingest.ingest(spark, topics.log_path(lake), f"{tmp_path}/landed", f"{tmp_path}/work", ["rental"])
    assert ingest.load_number(spark, f"{tmp_path}/work/checkpoint") == ingest.load_number(spark, f"file:{tmp_path}/work/checkpoint/")


def test_recommendation_changes_lead_from_the_old_table_to_the_new(spark, sf0001, tmp_path):
    work = f"{tmp_path}/work"

    def ranks(rows):
        return {(r["customer_id"], r["category_name"], r["film_id"]): (r["category_rank"], r["reco_rank"]) for r in rows}

    changes = landing.recommendation_changes(spark, sf0001, work=work).collect()
    after = recommend.recommendations(spark, f"{work}/lake").collect()
    tables = {n: [r.asDict() for r in lake_io.read_table(spark, f"{work}/lake", n).collect()] for n in FACT_TABLES}
    assert_follows(recommend.recommendations(spark, f"{work}/lake"), Rules(tables).recommendations)  # lake and landed rows
    state = ranks(recommend.recommendations(spark, sf0001).collect())
    for r in changes:
        key, old, new = tuple(r)[:3], (r["old_category_rank"], r["old_reco_rank"]), (r["new_category_rank"], r["new_reco_rank"])
        assert state.get(key, (None, None)) == old != new
        assert r["change"] == ("added" if old == (None, None) else "dropped" if new == (None, None) else "moved")
        state[key] = new
    assert {r["change"] for r in changes} == {"added", "dropped", "moved"}
    assert {k: v for k, v in state.items() if v != (None, None)} == ranks(after)
    stored = spark.read.parquet(f"{work}/warehouse/{recommend.RESULT_TABLE}").collect()
    assert ranks(stored) == ranks(after)


def test_comparison_holds_no_titles(spark, sf0001, tmp_path, monkeypatch):
    held, stage = {}, landing.lake_io.stage

    def noted(df, name, *made):
        held[name] = df.columns
        return stage(df, name, *made)

    monkeypatch.setattr(landing.lake_io, "stage", noted)
    landing.recommendation_changes(spark, sf0001, work=f"{tmp_path}/work")
    assert held["recommendations-before"] == ["customer_id", "category_name", "film_id", "category_rank", "reco_rank"]
