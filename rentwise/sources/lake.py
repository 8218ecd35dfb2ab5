"""The file lake: typed Parquet tables in one folder.

A lake folder holds each table as ``<name>.parquet`` (a bulk-loaded
table, file or folder), as ``<name>/`` partitioned by ``batch_id`` (a table
that a stream appends to, one partition per micro-batch), or as both.  Once a
table was replaced by its current state, :mod:`rentwise.sources.versions` says where
its rows lie.  Readers see all of these the same way: the registry's columns in the
registry's types.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise import registry
from rentwise.sources.files import fs_path, has_data, is_file, list_names, path_exists
from rentwise.sources.versions import TableFiles, read_state


def table_files(spark: SparkSession, lake: str, name: str) -> TableFiles:
    """Where the rows of table ``name`` lie in ``lake``."""
    registry.table(name)
    kept = read_state(spark, lake).get(name)
    if kept:
        return kept
    bulk = f"{lake}/{name}.parquet"
    return TableFiles(landing=f"{lake}/{name}", loose=(bulk,) if path_exists(spark, bulk) else ())


def conform_columns(df: DataFrame, name: str) -> DataFrame:
    """The registry's columns of ``name``, cast to their registry types."""
    spec = registry.table(name)
    cols = []
    for c, t in spec.columns:
        cols.append(F.col(c).cast(t).alias(c) if c in df.columns else F.lit(None).cast(t).alias(c))
    return df.select(*cols)


def read_files(spark: SparkSession, name: str, files: TableFiles) -> DataFrame:
    """The rows of table ``name`` in ``files``.  The schema is given, not inferred,
    so no file footers are read to plan the scan."""
    spec = registry.table(name)
    held = [[path] for path in (*files.loose, files.landing) if path and has_data(spark, path)]
    if parts := [part.path for part in files.parts if part.rows]:
        held.append(parts)
    if not held:
        return spark.createDataFrame([], spec.schema)
    frames = [conform_columns(spark.read.schema(spec.schema).parquet(*paths), name) for paths in held]
    return reduce(DataFrame.unionByName, frames)


def read_table(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """Read one lake table in its registry schema; a missing or empty table reads as empty."""
    return read_files(spark, name, table_files(spark, lake, name))


def read_tables(spark: SparkSession, lake: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, lake, n) for n in names}


def read_union(spark: SparkSession, lakes: Iterable[str], name: str) -> DataFrame:
    """A table as the union of its rows in several lakes (for example a bulk
    lake and the tables a stream landed)."""
    frames = [read_table(spark, lake, name) for lake in lakes]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def create_lake_tables(spark: SparkSession, lake: str, names: Iterable[str] | None = None) -> None:
    """Create the folder of each missing table of the lake.

    An empty table folder reads as an empty table with the registry schema;
    streams then add one partition per micro-batch.
    """
    for name in names or registry.TOPICS:
        files = table_files(spark, lake, name)
        if not files.loose and not files.parts and not path_exists(spark, files.landing):
            fs, hpath = fs_path(spark, files.landing)
            fs.mkdirs(hpath)


def table_ddl(name: str, database: str, location: str) -> str:
    """``CREATE TABLE IF NOT EXISTS`` for lake table ``name`` from the registry."""
    spec = registry.table(name)
    cols = ", ".join(f"`{c}` {t.simpleString()}" for c, t in spec.columns)
    return f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({cols}) USING parquet LOCATION '{location}/{name}'"


def create_catalog_tables(spark: SparkSession, database: str, location: str, names: Iterable[str] | None = None) -> list[str]:
    """Create the database and each missing lake table in the session catalogue,
    stored as Parquet under ``location``; returns the tables' names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    chosen = list(names or registry.TOPICS)
    for name in chosen:
        spark.sql(table_ddl(name, database, location))
    return chosen


def materialize(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table.

    The result is read back from storage, so later steps read the written
    table instead of recomputing the plan that produced it.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def stage(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """Write an intermediate result once and continue from the written table.

    The table goes to a new folder under the shared checkpoint folder, so it
    survives the loss of executors and cuts the lineage of later steps.  The
    folder is appended to ``made``, for :func:`remove_made` once nothing
    reads it any more.
    """
    from rentwise.session import run_folder

    path = run_folder(df.sparkSession, f"stage-{name}")
    df.write.parquet(path)
    if made is not None:
        made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_made(spark: SparkSession, made: list[str]) -> None:
    """Delete staged folders this process created (and only those), emptying ``made``."""
    while made:
        fs, hpath = fs_path(spark, made.pop())
        fs.delete(hpath, True)
