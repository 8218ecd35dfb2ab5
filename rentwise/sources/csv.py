"""CSV files: publish a table's rows to its topic, or bulk-load them into the lake.

Files follow the source system's export: UTF-8, a header row, fields quoted
where needed with quotes doubled, embedded newlines allowed, nulls as empty
fields.  Every field is read as text; typing happens afterwards by the
registry (:func:`rentwise.functions.codec.conform`), exactly as for messages.

``multi_line`` reads quoted newlines correctly but makes each file a single
task; a table exported as many part files still reads in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise import registry
from rentwise.functions import codec
from rentwise.sources import lake as lake_io
from rentwise.sources import topics as topic_io

# Quotes are doubled inside quoted fields; blanks around values are data.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_path(folder: str, topic: str) -> str:
    return f"{folder}/{topic}.csv"


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A CSV file (or folder of part files) with every field as text."""
    if not lake_io.path_exists(spark, path):
        raise FileNotFoundError(path)
    return spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)


def topic_records(spark: SparkSession, folder: str, topic: str, multi_line: bool = True) -> DataFrame:
    """The rows of ``<folder>/<topic>.csv`` as log records of ``topic``.

    The payload maps every header name to its field text; an empty field is
    sent as an empty string.
    """
    registry.table(topic)
    return topic_io.envelopes(read_csv_text(spark, csv_path(folder, topic), multi_line), topic)


def publish_csv(
    spark: SparkSession, folder: str, log: str, topics: list[str] | None = None, transport: str = "files", **kwargs
) -> None:
    """Publish each ``<folder>/<topic>.csv`` to its topic."""
    chosen = topic_io.check_topics(topics)
    for topic in chosen:
        topic_io.publish(topic_records(spark, folder, topic), log, transport, **kwargs)


def load_csv(spark: SparkSession, path: str, name: str, multi_line: bool = True) -> DataFrame:
    """Type a CSV export of table ``name``; ``_reject`` marks rows failing a type.

    Columns the file lacks are null; extra columns are ignored.  ``raw`` is the text of a
    row that fails, and null for all others, so whoever keeps the frame holds them once.
    """
    texts = read_csv_text(spark, path, multi_line)
    spec = registry.table(name)
    present = [c for c in spec.input_fields if c in texts.columns]
    raw = F.to_json(F.struct(*[F.col(c) for c in texts.columns])).alias("raw")
    typed = codec.conform(texts.select(*present, raw), name, keep=["raw"], fractions=True)
    return typed.withColumn("raw", F.when(F.col("_reject").isNotNull(), F.col("raw")))


def bulk_load(spark: SparkSession, path: str, name: str, lake: str, quarantine: str, multi_line: bool = True) -> DataFrame:
    """Append the valid rows of a CSV export to lake table ``name``; keep the rest
    with their raw text in ``quarantine``.  Returns the appended rows."""
    typed = load_csv(spark, path, name, multi_line).persist()
    try:
        rows = codec.valid(typed).drop("raw")
        rows.write.mode("append").parquet(f"{lake}/{name}")
        codec.rejected(typed).select("raw", "_reject").write.mode("append").parquet(quarantine)
    finally:
        typed.unpersist()
    return lake_io.read_table(spark, lake, name)
