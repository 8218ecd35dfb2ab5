"""Several loads into one lake: no load hides or replaces another's rows."""

import datetime as dt
import json
import uuid

from rentwise.sources import lake as lake_io
from rentwise.streaming import ingest

SENT = dt.datetime(2024, 12, 1)


def category_message(key: int, offset: int, value: str | None = None) -> tuple:
    """A made-up log record of the category topic."""
    body = value or json.dumps({"category_id": str(key), "name": f"C{key}", "last_update": "2024-01-01 00:00:00"})
    return None, body.encode(), "category", 0, offset, SENT, 0


def write_log(spark, path: str, records: list[tuple]) -> None:
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    spark.createDataFrame(records, schema).write.parquet(path)


def ids(spark, lake: str) -> list[int]:
    return sorted(r["category_id"] for r in lake_io.read_table(spark, lake, "category").collect())


def test_two_queries_and_a_bulk_load_share_a_table(spark, tmp_path):
    base = f"{tmp_path}/{uuid.uuid4().hex}"
    lake = f"{base}/lake"
    spark.createDataFrame([(1, "Bulk", dt.datetime(2023, 1, 1))], "category_id bigint, name string, last_update timestamp_ntz").write.parquet(f"{lake}/category.parquet")
    for key in (2, 3):
        write_log(spark, f"{base}/log{key}", [category_message(key, 0)])
        ingest.ingest(spark, f"{base}/log{key}", lake, f"{base}/work{key}", ["category"])
    assert ids(spark, lake) == [1, 2, 3]
    ingest.ingest(spark, f"{base}/log3", lake, f"{base}/work3", ["category"])  # resumes; nothing is new
    assert ids(spark, lake) == [1, 2, 3]


def test_counts_of_a_log_without_rejects_and_of_one_with_nothing_else(spark, tmp_path):
    for name, value, expected in (("clean", None, (1, 0)), ("broken", "{cut off", (0, 1))):
        base = f"{tmp_path}/{name}"
        write_log(spark, f"{base}/log", [category_message(1, 0, value)])
        ingest.ingest(spark, f"{base}/log", f"{base}/lake", f"{base}/work", ["category"])
        row = ingest.landed_counts(spark, f"{base}/lake", f"{base}/work/quarantine", ["category"]).first()
        assert (row["landed"], row["rejected"]) == expected
