"""Stateful operators on the decoded rental stream.

* :func:`dedup_by_key` keeps the first record of each key; without a
  watermark its state holds every key seen.
* :func:`dedup_within_watermark` bounds that state: keys are forgotten once
  the event-time watermark passes them, and records later than the
  watermark are dropped.
* :func:`count_by_key` and :func:`counts_by` keep running counts, emitted
  as updates and merged into a changelog table by :class:`ChangelogSink`.
* :class:`LateRowSink` reports the records a watermark would reject.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.streaming.ingest import write_batch_partition
from rentwise.sources import lake as lake_io


@contextmanager
def state_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Stateful queries started inside keep their state in ``count`` partitions (None: as the session says).

    Every batch opens and commits each partition of the state, however few keys it
    holds, so small batches need few.  A query takes the number when it first starts and
    keeps it in its checkpoint.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    if count:
        spark.conf.set(name, str(count))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def event_time(df: DataFrame, column: str, alias: str = "event_time") -> DataFrame:
    """Add ``alias``, the event-time column as a session-time-zone timestamp
    (watermarks need ``TIMESTAMP``, the lake stores ``TIMESTAMP_NTZ``)."""
    return df.withColumn(alias, F.col(column).cast("timestamp"))


def dedup_by_key(stream: DataFrame, key: list[str]) -> DataFrame:
    return stream.dropDuplicates(key)


def dedup_within_watermark(stream: DataFrame, key: list[str], column: str, delay: str = "15 seconds") -> DataFrame:
    timed = event_time(stream, column).withWatermark("event_time", delay)
    return timed.dropDuplicatesWithinWatermark(key).drop("event_time")


def count_by_key(stream: DataFrame, key: list[str], name: str = "records") -> DataFrame:
    return stream.groupBy(*key).agg(F.count(F.lit(1)).alias(name))


@dataclass
class ChangelogSink:
    """``foreachBatch`` sink for update-mode aggregates.

    Each batch's updated rows are written as partition ``batch_id`` (replay
    safe); :func:`latest_state` reads the newest value of every key.
    """

    path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, self.path, batch_id)


def latest_state(spark: SparkSession, path: str, key: list[str], schema: str) -> DataFrame:
    """The newest row of every key in a changelog table."""
    if not lake_io.has_data(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    cols = [c for c in log.columns if c != "batch_id"]
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*cols)


@dataclass
class LateRowSink:
    """Report the records that a stateful operator would drop as late.

    Spark drops a record at or before the watermark of the preceding batch.
    That watermark is the greatest event time of the batches before the
    preceding one, in whole milliseconds, minus the delay.  Each batch writes
    the greatest event time seen so far as its own partition of ``state``, and
    batch ``n`` reads only the partition of batch ``n - 2``, so a replayed batch
    sees the same watermark as the first attempt.
    """

    output: str
    state: str
    column: str
    delay_seconds: int = 15

    def _high(self, spark, before: int):
        earlier = [
            int(name.split("=", 1)[1])
            for name in lake_io.list_names(spark, self.state)
            if name.startswith("batch_id=") and int(name.split("=", 1)[1]) < before
        ]
        if not earlier:
            return None
        return spark.read.parquet(f"{self.state}/batch_id={max(earlier)}").first()["max_event_time"]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            # wall-clock text, so no session time zone applies
            clock = lambda t, precision: F.lit(t and t.isoformat(" ", precision)).cast("timestamp_ntz")
            limit = clock(self._high(spark, batch_id - 1), "milliseconds") - F.expr(f"INTERVAL {self.delay_seconds} SECONDS")
            late = batch.where(F.col(self.column) <= limit)
            write_batch_partition(late, self.output, batch_id)
            seen = batch.agg(F.greatest(F.max(self.column), clock(self._high(spark, batch_id), "microseconds")).alias("max_event_time"))
            write_batch_partition(seen, self.state, batch_id)
        finally:
            batch.unpersist()
