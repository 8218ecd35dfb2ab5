"""Relational database tables over JDBC: replay-safe batch appends and partitioned reads.

Each landed row carries the ``batch_id`` of the micro-batch that wrote it.
Writing batch ``n`` first deletes the rows of batch ``n`` (left by an earlier
attempt that crashed before its commit) and then appends, so handing the same
batch to the sink twice leaves one copy.  The table is created on first use.
The database must be reachable from the driver (for the delete) and from
every executor (for the parallel append).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class JdbcTable:
    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    write_partitions: int = 8
    batch_size: int = 10000

    @classmethod
    def postgres(
        cls, host: str, database: str, table: str, user: str, password: str, schema: str | None = None, port: int = 5432
    ) -> "JdbcTable":
        """A PostgreSQL table, optionally inside ``schema``."""
        name = f"{schema}.{table}" if schema else table
        props = {"user": user, "password": password, "driver": "org.postgresql.Driver"}
        return cls(f"jdbc:postgresql://{host}:{port}/{database}", name, props)

    @classmethod
    def mysql(cls, host: str, database: str, table: str, user: str, password: str, port: int = 3306) -> "JdbcTable":
        """A MySQL table."""
        props = {"user": user, "password": password, "driver": "com.mysql.cj.jdbc.Driver"}
        return cls(f"jdbc:mysql://{host}:{port}/{database}", table, props)

    def _execute(self, spark: SparkSession, sql: str) -> None:
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            stmt = conn.createStatement()
            stmt.executeUpdate(sql)
            stmt.close()
        finally:
            conn.close()

    def create_if_missing(self, df: DataFrame) -> None:
        """Create the table with ``df``'s columns (an empty append creates it)."""
        df.where(F.lit(False)).write.mode("append").jdbc(self.url, self.table, properties=self.properties)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Replace the rows of ``batch_id`` with ``df``."""
        rows = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        self.create_if_missing(rows)
        self._execute(df.sparkSession, f"DELETE FROM {self.table} WHERE batch_id = {int(batch_id)}")
        (
            rows.repartition(self.write_partitions)
            .write.mode("append")
            .option("batchsize", str(self.batch_size))
            .jdbc(self.url, self.table, properties=self.properties)
        )

    def read(self, spark: SparkSession, column: str | None = None, lower: int = 0, upper: int = 0, partitions: int = 1) -> DataFrame:
        """Read the table, split into ``partitions`` ranges of ``column`` when given."""
        if column:
            return spark.read.jdbc(
                self.url, self.table, column=column, lowerBound=lower, upperBound=upper,
                numPartitions=partitions, properties=self.properties,
            )
        return spark.read.jdbc(self.url, self.table, properties=self.properties)
