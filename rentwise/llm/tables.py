"""Small helpers over document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW = "_row"
SPLITS = "spark.sql.files.minPartitionNum"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(of: int) -> Column:
    """Which of ``of`` folds a document falls into: crc32 of its id as text (a null id: 0)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of, F.lit(0)).cast("int")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number per row in ``_row``, so that repeated rows can be told apart.

    A stored table gives each row the same number on every read, also when a
    task runs again, as long as it is split alike.  Spark splits small files by
    the number of cores, which changes when executors come and go, so that
    setting is held at its first value for the session.
    """
    spark = docs.sparkSession
    if spark.conf.get(SPLITS, None) is None:
        spark.conf.set(SPLITS, str(spark.sparkContext.defaultParallelism))
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def bounded_sample(docs: DataFrame, most: int, seed: int = 0) -> DataFrame:
    """At most ``most`` ids of ``docs``, the ones with the smallest hashes; the bound makes them safe to broadcast."""
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    return ids.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most)
