"""Wide-column store tables keyed by a UUID first column.

Rows are written with ``uuid`` first, as the store's tables are keyed.  The UUID
derives from the record's log position, so a record that is delivered again writes
the same key, and the store keeps one row for it.

``fmt`` names the Spark data source.  The Cassandra connector is
``org.apache.spark.sql.cassandra`` with ``keyspace`` and ``table`` options.  With
``fmt="parquet"`` the table is a folder that keeps every write as a batch and lets the
latest row of a key win when it is read, as such a store does on disk.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rentwise.operators.current import latest_per_key
from rentwise.streaming.ingest import write_batch_partition

KEY = "uuid"


@dataclass
class KeyedStoreTable:
    keyspace: str
    table: str
    fmt: str = "org.apache.spark.sql.cassandra"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of a batch by their key."""
        if self.fmt == "parquet":
            write_batch_partition(df, self.path, batch_id)
            return
        (
            df.write.format(self.fmt)
            .options(keyspace=self.keyspace, table=self.table, **self.options)
            .mode("append")
            .save()
        )

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """The table's rows, one for each key."""
        if self.fmt == "parquet":
            held = spark.read.schema(f"{schema}, batch_id bigint").parquet(self.path)
            return latest_per_key(held, [KEY], "batch_id").drop("batch_id")
        return spark.read.format(self.fmt).options(keyspace=self.keyspace, table=self.table, **self.options).load()
