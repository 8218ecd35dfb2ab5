import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rentwise import registry
from rentwise.functions import codec
from rentwise.plans import landing
from rentwise.sources import lake as lake_io
from rentwise.sources import topics
from rentwise.streaming import ingest as ing
from rentwise.streaming import stateful


def scratch():
    return tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")


def rental_json(rental_id, second=0, customer=1):
    when = (dt.datetime(2024, 12, 1) + dt.timedelta(seconds=second)).strftime("%Y-%m-%d %H:%M:%S")
    return json.dumps(
        {
            "rental_id": str(rental_id),
            "rental_date": when,
            "inventory_id": "1",
            "customer_id": str(customer),
            "return_date": "",
            "staff_id": "1",
            "last_update": when,
        }
    )


def write_log_file(spark, folder, name, payloads, start_offset=0, mtime=None, topic="rental"):
    rows = [
        (None, bytearray(p.encode()), topic, 0, start_offset + i, dt.datetime(2024, 12, 1), 0)
        for i, p in enumerate(payloads)
    ]
    path = f"{folder}/{name}"
    spark.createDataFrame(rows, registry.ENVELOPE).coalesce(1).write.parquet(path)
    if mtime is not None:
        for f in os.listdir(path):
            os.utime(f"{path}/{f}", (mtime, mtime))
    return path


def landed(spark, lake):
    return sorted(r.rental_id for r in lake_io.read_table(spark, lake, "rental").collect())


def test_restart_and_increment(spark):
    base = scratch()
    write_log_file(spark, f"{base}/log", "a", [rental_json(1), rental_json(2)], mtime=1_700_000_000)
    first = ing.ingest(spark, f"{base}/log/*", f"{base}/lake", base, ["rental"])
    assert landed(spark, f"{base}/lake") == [1, 2] and first == {"batches": 1, "input_rows": 2}
    again = ing.ingest(spark, f"{base}/log/*", f"{base}/lake", base, ["rental"])
    assert landed(spark, f"{base}/lake") == [1, 2] and again["input_rows"] == 0
    write_log_file(spark, f"{base}/log", "b", [rental_json(3)], start_offset=2, mtime=1_700_000_100)
    ing.ingest(spark, f"{base}/log/*", f"{base}/lake", base, ["rental"])
    assert landed(spark, f"{base}/lake") == [1, 2, 3]


def test_replayed_batch_leaves_lake_unchanged(spark):
    base = scratch()
    # the third payload is a made-up cut-off message
    path = write_log_file(spark, f"{base}/log", "a", [rental_json(1), rental_json(2), "{bad"])
    batch = topics.read_log(spark, path)
    sink = ing.LakeSink(f"{base}/lake", f"{base}/quarantine", ["rental"])
    sink(batch, 0)
    sink(batch, 0)
    assert landed(spark, f"{base}/lake") == [1, 2]
    assert spark.read.parquet(f"{base}/quarantine").count() == 1


def test_sink_failure_fails_query_and_restart_loads_batch(spark):
    base = scratch()
    write_log_file(spark, f"{base}/log", "a", [rental_json(1)])
    real = ing.LakeSink(f"{base}/lake", f"{base}/quarantine", ["rental"])

    class FailOnce:
        failed = False

        def __call__(self, df, batch_id):
            if not FailOnce.failed:
                FailOnce.failed = True
                raise RuntimeError("sink unavailable")
            real(df, batch_id)

    source = topics.stream_log(spark, f"{base}/log/*", ["rental"])

    def run():
        q = (
            source.writeStream.foreachBatch(FailOnce())
            .option("checkpointLocation", f"{base}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        ing.drain(q)

    with pytest.raises(Exception):
        run()
    assert landed(spark, f"{base}/lake") == []
    run()
    assert landed(spark, f"{base}/lake") == [1]


def test_dedup_within_watermark_drops_late_and_repeated(spark):
    base = scratch()
    # three arrivals of key@second: a@100; b@101, a@100; c@50, d@90
    batches = [[(1, 100)], [(2, 101), (1, 100)], [(3, 50), (4, 90)]]
    offset = 0
    for i, batch in enumerate(batches):
        write_log_file(spark, f"{base}/log", f"b{i}", [rental_json(k, s) for k, s in batch], offset, 1_700_000_000 + i)
        offset += len(batch)
    stream = codec.valid(codec.decode(topics.stream_log(spark, f"{base}/log/*", ["rental"], max_files_per_trigger=1), "rental"))
    deduped = stateful.dedup_within_watermark(stream, ["rental_id"], "rental_date", "15 seconds")
    q = (
        deduped.writeStream.format("parquet")
        .option("path", f"{base}/out")
        .option("checkpointLocation", f"{base}/ck")
        .trigger(availableNow=True)
        .start()
    )
    ing.drain(q)
    assert sorted(r.rental_id for r in spark.read.parquet(f"{base}/out").collect()) == [1, 2, 4]

    late = landing.late_rentals(spark, f"{base}/log/*", f"{base}/late-run", 15, max_files_per_trigger=1)
    assert [r.rental_id for r in late.collect()] == [3]


def test_every_record_is_kept_or_reported_late(spark):
    base = scratch()
    # rental_id@second; with a delay of 15 s, 3 and 5 lie exactly at the watermark that applies to them
    batches = [[(1, 100)], [(2, 110)], [(3, 85), (4, 86)], [(5, 95), (6, 96)]]
    for i, batch in enumerate(batches):
        write_log_file(spark, f"{base}/log", f"b{i}", [rental_json(k, s) for k, s in batch], 10 * i, 1_700_000_000 + i)
    kept = landing.dedup_rentals_within_watermark(spark, f"{base}/log/*", f"{base}/dedup", max_files_per_trigger=1)
    late = landing.late_rentals(spark, f"{base}/log/*", f"{base}/late", 15, max_files_per_trigger=1)
    assert sorted(r.rental_id for r in kept.collect()) == [1, 2, 4, 6]
    assert sorted(r.rental_id for r in late.collect()) == [3, 5]


def test_state_has_as_many_partitions_as_asked_for(spark):
    base = scratch()
    for i, second in enumerate((100, 200)):
        write_log_file(spark, f"{base}/log", f"b{i}", [rental_json(1, second), rental_json(i + 2, second)], 10 * i, 1_700_000_000 + i)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    kept = landing.dedup_rentals_within_watermark(spark, f"{base}/log/*", f"{base}/dedup", partitions=3, max_files_per_trigger=1)
    assert sorted(r.rental_id for r in kept.collect()) == [1, 2, 3]
    assert sorted(n for n in os.listdir(f"{base}/dedup/checkpoint/state/0") if n.isdigit()) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_keyed_count_updates(spark):
    base = scratch()
    write_log_file(spark, f"{base}/log", "b0", [rental_json(1), rental_json(1), rental_json(2)], 0, 1_700_000_000)
    write_log_file(spark, f"{base}/log", "b1", [rental_json(1)], 3, 1_700_000_001)
    stream = codec.valid(codec.decode(topics.stream_log(spark, f"{base}/log/*", ["rental"], max_files_per_trigger=1), "rental"))
    counts = stateful.count_by_key(stream, ["rental_id"])
    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(stateful.ChangelogSink(f"{base}/changelog"))
        .option("checkpointLocation", f"{base}/ck")
        .trigger(availableNow=True)
        .start()
    )
    ing.drain(q)
    changes = sorted((r.batch_id, r.rental_id, r.records) for r in spark.read.parquet(f"{base}/changelog").collect())
    assert changes == [(0, 1, 2), (0, 2, 1), (1, 1, 3)]
    final = stateful.latest_state(spark, f"{base}/changelog", ["rental_id"], "rental_id bigint, records bigint")
    assert sorted(map(tuple, final.collect())) == [(1, 3), (2, 1)]


def test_ingest_all_counts_every_record(spark, sf001):
    counts = {r.topic: (r.landed, r.rejected) for r in landing.ingest_all_topics(spark, sf001).collect()}
    log = topics.read_log(spark, topics.log_path(sf001))
    per_topic = {r.topic: r["count"] for r in log.groupBy("topic").count().collect()}
    assert set(counts) == set(registry.TOPICS)
    for topic, n in per_topic.items():
        assert sum(counts[topic]) == n


def test_landed_rows_equal_batch_decode(spark, sf001):
    got = landing.land_rental_topic(spark, sf001)
    log = topics.read_log(spark, topics.log_path(sf001), ["rental"])
    expected = codec.valid(codec.decode(log, "rental"))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_unknown_topic_fails_before_start(spark):
    base = scratch()
    with pytest.raises(ValueError):
        ing.start_ingest(spark, f"{base}/log", f"{base}/lake", f"{base}/q", f"{base}/ck", ["rentals"])


def test_upsert_keeps_newest_version(spark, sf001):
    merged = landing.stream_upsert_rentals(spark, sf001)
    assert merged.where(F.col("rental_id").isNull()).count() == 0
    assert merged.count() == merged.select("rental_id").distinct().count()


def test_one_query_per_topic_lands_the_same_rows(spark, sf0001):
    base = scratch()
    ing.ingest_per_topic(spark, topics.log_path(sf0001), f"{base}/per-topic", f"{base}/w1")
    ing.ingest(spark, topics.log_path(sf0001), f"{base}/shared", f"{base}/w2")
    for topic in registry.TOPICS:
        a = lake_io.read_table(spark, f"{base}/per-topic", topic)
        b = lake_io.read_table(spark, f"{base}/shared", topic)
        assert a.count() == b.count() and a.exceptAll(b).count() == 0
