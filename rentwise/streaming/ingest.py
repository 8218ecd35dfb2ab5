"""Stream the message log into typed lake tables.

A query reads one subscription over the chosen topics and hands each
micro-batch to :class:`LakeSink`, which decodes every topic of the batch,
appends the valid rows to the topic's lake table and the rejected records,
with their raw payload, to the quarantine.

Exactly-once results rest on two things:

* the checkpoint records which log positions each batch covered, so a
  restart resumes after the last committed batch and never reads a committed
  record again;
* every write goes to the partition ``batch_id=<id>`` of its table, where the
  id holds the query's number and the batch's, with
  dynamic partition overwrite, so a batch that is handed to the sink again
  (a crash after the write, before the commit) replaces its own partition
  instead of adding a second copy.

Sink errors are not caught: a failed write fails the query, and the restart
processes the failed batch again.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentwise.functions import codec
from rentwise.sources import lake as lake_io
from rentwise.sources import topics as topic_io
from rentwise.sources.files import read_text

QUARANTINE_KEY = ["topic", "partition", "offset"]


def write_batch_partition(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as partition ``batch_id`` of the table at ``path``, replacing
    that partition if a previous attempt of the same batch wrote it."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(partition_by or []), "batch_id")
        .parquet(path)
    )


def load_number(spark: SparkSession, checkpoint: str) -> int:
    """A 31-bit number of the query that keeps its progress in ``checkpoint``.

    Every query counts its batches from 0, so tables that several queries write
    need both numbers to tell a repeated batch from another query's.  The number
    comes from the id that Spark keeps in the checkpoint, so it stays the same
    after a restart, however the folder's path is written.
    """
    query_id = json.loads(read_text(spark, f"{checkpoint}/metadata"))["id"]
    return int.from_bytes(hashlib.sha256(query_id.encode()).digest()[:4]) >> 1


@dataclass
class LakeSink:
    """``foreachBatch`` sink: decode each topic, land valid rows, quarantine the rest.

    ``transform`` (optional) maps a topic's valid rows, which still carry the
    envelope columns, before they are written; for example to add a key
    derived from the record's log position.
    """

    lake: str
    quarantine: str
    topics: list[str]
    transform: dict = field(default_factory=dict)
    # Optional per-topic table writers (for example a JDBC table); the
    # default writes the lake's batch partition.
    writers: dict = field(default_factory=dict)
    # Folder of the query's progress; its number tells this query's batches from those of others.
    checkpoint: str | None = None
    # Whether times in messages may have fractional seconds, as those of published lake tables do.
    fractions: bool = False

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.checkpoint:
            batch_id += load_number(batch.sparkSession, self.checkpoint) << 32
        # The batch is read from its source once (cached), and each topic's
        # records are decoded once: the decoded frame feeds both the table
        # write and the quarantine.  The writes are independent Spark jobs,
        # submitted together so that they run side by side; any failed write
        # fails the batch.
        spark = batch.sparkSession
        batch = batch.persist()
        decoded_frames = [batch]
        try:
            writes, rejects = [], []
            for topic in self.topics:
                records = batch.where(F.col("topic") == F.lit(topic))
                decoded = codec.decode(records, topic, keep=QUARANTINE_KEY + ["value"], fractions=self.fractions).persist()
                decoded_frames.append(decoded)
                rows = codec.valid(decoded)
                if topic in self.transform:
                    rows = self.transform[topic](rows)
                rows = rows.drop(*QUARANTINE_KEY, "value")
                writer = self.writers.get(topic) or partial(write_batch_partition, path=lake_io.table_files(spark, self.lake, topic).landing)
                writes.append(partial(writer, rows, batch_id=batch_id))
                rejects.append(codec.rejected(decoded).select(*QUARANTINE_KEY, "value", F.col("_reject").alias("reason")))
            quarantined = reduce(DataFrame.unionByName, rejects)
            writes.append(partial(write_batch_partition, quarantined, path=self.quarantine, batch_id=batch_id))
            with ThreadPoolExecutor(max_workers=len(writes)) as pool:
                for done in [pool.submit(inheritable_thread_target(spark)(w)) for w in writes]:
                    done.result()
        finally:
            for frame in decoded_frames:
                frame.unpersist()


def start_ingest(
    spark: SparkSession,
    log: str,
    lake: str,
    quarantine: str,
    checkpoint: str,
    topics: list[str] | None = None,
    trigger: str = "available_now",
    transport: str = "files",
    max_files_per_trigger: int | None = topic_io.DEFAULT_MAX_FILES_PER_TRIGGER,
    kafka_options: dict[str, str] | None = None,
    transform: dict | None = None,
    writers: dict | None = None,
    query_name: str | None = None,
    fractions: bool = False,
) -> StreamingQuery:
    """Start one query landing ``topics`` of the log into ``lake``.

    ``trigger`` is ``"available_now"`` (drain what the log holds, then stop),
    ``"once"``, or a processing-time interval such as ``"15 seconds"``.
    Unknown topics fail here, before the query starts; missing lake tables are
    created.
    """
    chosen = topic_io.check_topics(topics)
    lake_io.create_lake_tables(spark, lake, chosen)
    source = topic_io.stream_log(
        spark, log, chosen, transport=transport, max_files_per_trigger=max_files_per_trigger, kafka_options=kafka_options
    )
    sink = LakeSink(lake, quarantine, chosen, transform or {}, writers or {}, checkpoint, fractions)
    writer = source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger == "once":
        writer = writer.trigger(once=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def drain(query: StreamingQuery) -> dict[str, int]:
    """Wait until the query has processed everything available, then stop it.

    A drain-once query stops by itself; a continuous one is stopped after its
    last batch.  A failed batch raises here.  Returns the number of batches
    and input rows the query reported while it ran.
    """
    query.processAllAvailable()
    query.stop()
    if query.exception() is not None:
        raise query.exception()
    progress = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
    return {"batches": len(progress), "input_rows": int(sum(p["numInputRows"] for p in progress))}


def ingest(
    spark: SparkSession, log: str, lake: str, work: str, topics: list[str] | None = None, **kwargs
) -> dict[str, int]:
    """Land ``topics`` of ``log`` into ``lake`` until drained; returns the
    batches and input records processed.

    ``work`` holds the checkpoint and the quarantine; rerunning with the
    same ``work`` folder lands nothing twice.
    """
    q = start_ingest(spark, log, lake, f"{work}/quarantine", f"{work}/checkpoint", topics, **kwargs)
    return drain(q)


def ingest_per_topic(spark: SparkSession, log: str, lake: str, work: str, topics: list[str] | None = None, **kwargs) -> None:
    """One query and one checkpoint per topic, all started before any is awaited."""
    chosen = topic_io.check_topics(topics)
    queries = [
        start_ingest(spark, log, lake, f"{work}/quarantine/{t}", f"{work}/checkpoint/{t}", [t], **kwargs)
        for t in chosen
    ]
    for q in queries:
        drain(q)


def landed_counts(spark: SparkSession, lake: str, quarantine: str, topics: list[str] | None = None) -> DataFrame:
    """Per topic: valid records landed and records rejected."""
    chosen = topic_io.check_topics(topics)
    landed = None
    for t in chosen:
        part = lake_io.read_table(spark, lake, t).select(F.lit(t).alias("topic"))
        landed = part if landed is None else landed.unionByName(part)
    landed = landed.groupBy("topic").agg(F.count(F.lit(1)).alias("landed"))
    if lake_io.has_data(spark, quarantine):
        rejected = spark.read.schema("topic string").parquet(quarantine).groupBy("topic").agg(F.count(F.lit(1)).alias("rejected"))
    else:
        rejected = spark.createDataFrame([], "topic string, rejected bigint")
    names = spark.createDataFrame([(t,) for t in chosen], "topic string")
    return (
        names.join(landed, "topic", "left")
        .join(rejected, "topic", "left")
        .select(
            "topic",
            F.coalesce("landed", F.lit(0)).cast("bigint").alias("landed"),
            F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        )
    )
