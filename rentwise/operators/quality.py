"""Checks of landed tables against their keys and text limits.

The source database enforced primary keys and ``varchar(n)`` limits; the lake
does not, so these checks report what the database would have refused.  Each
table is scanned once for null keys and over-long text (the per-row checks
are exploded into (violation, column) pairs and counted in one aggregation),
and aggregated once by key for duplicates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise import registry
from rentwise.operators.joins import left_join

VIOLATION_COLUMNS = ("table_name", "violation", "column_name", "key_value", "rows")


def key_text(name: str) -> F.Column:
    """The key as decimal text, composite parts joined by commas; null if any part is null."""
    spec = registry.table(name)
    parts = [F.col(k).cast("string") for k in spec.key]
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in spec.key])
    return F.when(~any_null, F.concat_ws(",", *parts))


def row_violations(df: DataFrame, name: str) -> DataFrame:
    """Null keys and over-long text, counted per (violation, column, key)."""
    spec = registry.table(name)
    checks = []
    for k in spec.key:
        checks.append(
            F.when(F.col(k).isNull(), F.struct(F.lit("null_key").alias("v"), F.lit(k).alias("c"), F.lit(None).cast("string").alias("k")))
        )
    kt = key_text(name)
    for c in spec.string_columns:
        checks.append(
            F.when(
                F.char_length(c) > spec.text_limit(c),
                F.struct(F.lit("too_long").alias("v"), F.lit(c).alias("c"), kt.alias("k")),
            )
        )
    found = df.select(F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("x"))
    return found.groupBy(
        F.lit(name).alias("table_name"),
        F.col("x.v").alias("violation"),
        F.col("x.c").alias("column_name"),
        F.col("x.k").alias("key_value"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_keys(df: DataFrame, name: str) -> DataFrame:
    """Non-null key values held by two or more rows, exact repeats included."""
    spec = registry.table(name)
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.key])
    per_key = df.where(not_null).groupBy(*spec.key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    return per_key.select(
        F.lit(name).alias("table_name"),
        F.lit("duplicate_key").alias("violation"),
        F.lit(",".join(spec.key)).alias("column_name"),
        key_text(name).alias("key_value"),
        "rows",
    )


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, violation, column, key) found, with its row count."""
    parts = []
    for name, df in tables.items():
        parts.append(row_violations(df, name).select(*VIOLATION_COLUMNS))
        parts.append(duplicate_keys(df, name).select(*VIOLATION_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows per table, repeats and versions included."""
    parts = [df.select(F.lit(name).alias("table_name"), F.lit(1).alias("_one")) for name, df in tables.items()]
    counted = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
    names = tables[next(iter(tables))].sparkSession.createDataFrame([(n,) for n in tables], "table_name string")
    return names.join(counted, "table_name", "left").select(
        "table_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def duplicate_summary(df: DataFrame, name: str) -> DataFrame:
    """Stored rows, distinct rows, distinct keys and keys with several versions.

    Rows are first counted per distinct row (nulls compare equal), then per
    key; both steps are aggregations with map-side combining.
    """
    spec = registry.table(name)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*spec.key).agg(F.sum("_n").alias("_total"), F.count(F.lit(1)).alias("_distinct"))
    return per_key.agg(
        F.coalesce(F.sum("_total"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("_distinct") > 1, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("versioned_keys"),
    ).select(F.lit(name).alias("table_name"), "*")


def orphan_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Current rentals that yield no fact, with the first missing link.

    The link is found once for each copy; the rentals are then joined to the
    copies alone.
    """
    categorized = film_category.join(category.select("category_id"), "category_id").select("film_id").distinct()
    films = film.select("film_id").join(categorized.withColumn("_known", F.lit(True)), "film_id", "left")
    films = films.select("film_id", F.when(F.col("_known"), "").otherwise("no_category").alias("_film"))
    copies = left_join(inventory.select("inventory_id", "film_id"), films, "film_id")
    copies = copies.select("inventory_id", F.coalesce("_film", F.lit("no_film")).alias("_copy"))
    linked = left_join(rental.select("rental_id", "inventory_id"), copies, "inventory_id")
    return linked.select("rental_id", "inventory_id", F.coalesce("_copy", F.lit("no_inventory")).alias("reason")).where("reason != ''")
