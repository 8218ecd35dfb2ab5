"""The rental warehouse: films and copies with their history, and a fact for every rental.

The lake overwrites or repeats rows as they change.  The warehouse keeps every version with
the time it held, and binds each rental to the versions in force when it went out, so later
price changes and moves alter no earlier fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.operators.asof import FROM, UNTIL, validity
from rentwise.operators.facts import load_current
from rentwise.operators.joins import left_join
from rentwise.session import run_folder
from rentwise.sources import lake as lake_io

RENTAL_COLUMNS = ["customer_id", "rental_date", "return_date", "inventory_id"]


def history(spark: SparkSession, lake: str, name: str, columns: list[str]) -> DataFrame:
    """Every version of the rows of a table, with the time from which and until which it held."""
    versions = validity(lake_io.read_table(spark, lake, name).withColumn("version", F.col("last_update")), f"{name}_id", ["version", *columns])
    return versions.withColumnsRenamed({FROM: "valid_from", UNTIL: "valid_until"})


def bound(facts: DataFrame, versions: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """``facts`` with ``columns`` of the version of ``key`` in force at the rental date; nulls where there is none.

    Without a date the last version counts.  The versions of a key are few, so they travel as
    one list per key and no fact is multiplied.
    """
    kept = F.struct("valid_from", "valid_until", *columns)
    lists = versions.groupBy(key).agg(F.collect_list(kept).alias("_versions"))
    at = F.col("rental_date")

    def holds(v):
        since = v["valid_from"].isNull() | (v["valid_from"] <= at)
        return F.when(at.isNull(), v["valid_until"].isNull()).otherwise(since & (v["valid_until"].isNull() | (at < v["valid_until"])))

    joined = left_join(facts, lists, key).withColumn("_held", F.get(F.filter("_versions", holds), 0))
    return joined.select(*facts.columns, *[F.col(f"_held.{c}").alias(name) for c, name in columns.items()])


def load_rental_warehouse(spark: SparkSession, lake: str, warehouse: str | None = None) -> DataFrame:
    """Write the tables ``film_history``, ``copy_history`` and ``rental_fact``, and return the facts.

    Loading again writes the same three tables.  By default they go to a new folder.
    """
    target = warehouse or f"{run_folder(spark, 'warehouse')}/tables"
    films = lake_io.materialize(history(spark, lake, "film", ["title", "rental_rate"]), f"{target}/film_history")
    copies = lake_io.materialize(history(spark, lake, "inventory", ["film_id", "store_id"]), f"{target}/copy_history")
    rentals = load_current(spark, lake, ["rental"], {"rental": RENTAL_COLUMNS})["rental"].select("rental_id", *RENTAL_COLUMNS)
    facts = bound(rentals, copies, "inventory_id", {"version": "copy_version", "store_id": "store_id", "film_id": "film_id"})
    facts = bound(facts, films, "film_id", {"version": "film_version", "rental_rate": "rental_rate"})
    return lake_io.materialize(facts, f"{target}/rental_fact")
