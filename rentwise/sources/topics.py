"""The message log: topics of JSON records in Kafka's record shape.

Two transports carry the same envelope (``key, value, topic, partition,
offset, timestamp, timestampType``):

* ``kafka``: Spark's Kafka source and sink, one subscription over the topics;
* ``files``: a folder (or single file) of Parquet files holding envelopes,
  read by the file stream source.  Each new file is one more stretch of the
  log; ``max_files_per_trigger`` plays the part of ``maxOffsetsPerTrigger``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise import registry
from rentwise.functions import codec
from rentwise.sources import lake as lake_io

LOG_TABLE = "topic_messages"
# Micro-batch caps, so that a backlog drains as a series of bounded batches.
DEFAULT_MAX_FILES_PER_TRIGGER = 1000
DEFAULT_MAX_OFFSETS_PER_TRIGGER = 5_000_000


def log_path(lake: str) -> str:
    """The message log kept beside the lake tables."""
    return f"{lake}/{LOG_TABLE}.parquet"


def check_topics(topics: Iterable[str] | None) -> list[str]:
    """The topics to read; an unknown topic is an error before any query starts."""
    chosen = list(topics) if topics is not None else list(registry.TOPICS)
    for t in chosen:
        registry.table(t)
    return chosen


def conform_envelope(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in registry.ENVELOPE.fields])


def read_log(spark: SparkSession, path: str, topics: Iterable[str] | None = None) -> DataFrame:
    """The whole log as a batch frame, optionally limited to ``topics``."""
    df = conform_envelope(spark.read.parquet(path))
    if topics is not None:
        df = df.where(F.col("topic").isin(check_topics(topics)))
    return df


def _file_stream_path(spark: SparkSession, path: str) -> str:
    # The file stream source lists a folder or a glob; a single file is read
    # through a glob that matches only that file.
    if lake_io.is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_log(
    spark: SparkSession,
    path: str | None = None,
    topics: Iterable[str] | None = None,
    transport: str = "files",
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """The log as a stream from the earliest record, limited to ``topics``.

    ``max_files_per_trigger`` (or ``maxOffsetsPerTrigger`` among the Kafka
    options) caps a micro-batch, so a backlog drains as a series of batches
    of bounded size, even with a drain-once trigger.
    """
    chosen = check_topics(topics)
    if transport == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("subscribe", ",".join(chosen))
            .option("startingOffsets", "earliest")
            .option("maxOffsetsPerTrigger", str(DEFAULT_MAX_OFFSETS_PER_TRIGGER))
            .options(**(kafka_options or {}))
        )
        return conform_envelope(reader.load())
    if transport != "files":
        raise ValueError(f"unknown transport {transport!r}")
    reader = spark.readStream.schema(registry.ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = conform_envelope(reader.parquet(_file_stream_path(spark, path)))
    return df.where(F.col("topic").isin(chosen))


def envelopes(df: DataFrame, topic: str, partitions: int = 3) -> DataFrame:
    """Rows of ``df`` as log records of ``topic``: null key, JSON value.

    The partition is a hash of the payload; offsets increase within each
    write task, as a broker would assign them.
    """
    registry.table(topic)
    value = codec.encode(df)
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        value.alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(value), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.localtimestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish(
    records: DataFrame,
    path: str | None = None,
    transport: str = "files",
    kafka_options: dict[str, str] | None = None,
) -> None:
    """Append log records: to Kafka, or as new Parquet files of the log folder.

    In files, offsets continue after the last one of each topic partition, so no
    two records share a position.  One publisher at a time may write a folder.
    """
    if transport == "kafka":
        records.select("key", "value", "topic").write.format("kafka").options(**(kafka_options or {})).save()
        return
    if transport != "files":
        raise ValueError(f"unknown transport {transport!r}")
    spark = records.sparkSession
    if lake_io.has_data(spark, path):
        # one row per topic partition, whatever the length of the log
        held = read_log(spark, path).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_next"))
        moved = (F.col("offset") + F.coalesce("_next", F.lit(0))).alias("offset")
        columns = [moved if c == "offset" else F.col(c) for c in records.columns]
        records = records.join(F.broadcast(held), ["topic", "partition"], "left").select(*columns)
    records.write.mode("append").parquet(path)
