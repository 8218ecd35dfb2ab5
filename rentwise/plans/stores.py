"""Store reports: income by month, and films that ran out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.operators.asof import in_force
from rentwise.operators.facts import load_current
from rentwise.sources import lake as lake_io


def store_revenue_by_month(spark: SparkSession, lake: str) -> DataFrame:
    """Rental income per store and month, each rental at the price and store in force when the copy went out.

    A later price change or move of a copy leaves earlier months as they were.
    """
    rentals = load_current(spark, lake, ["rental"], {"rental": ["rental_date", "inventory_id"]})["rental"]
    copies = in_force(rentals, "rental_date", lake_io.read_table(spark, lake, "inventory"), "inventory_id", ["film_id", "store_id"])
    priced = in_force(copies, "rental_date", lake_io.read_table(spark, lake, "film"), "film_id", ["rental_rate"])
    price = F.coalesce("rental_rate", F.lit(0).cast("decimal(5,2)"))
    return priced.groupBy("store_id", F.trunc("rental_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rentals"), F.sum(price).cast("decimal(15,2)").alias("revenue")
    )


def microseconds(start: str, end: str) -> Column:
    """Time between two columns, free of any time zone."""
    return F.expr(f"cast(cast(({end} - {start}) as interval second) as decimal(18,6)) * 1000000").cast("long")


def absences(rentals: DataFrame) -> DataFrame:
    """(inventory_id, out, back): when each copy was away, overlapping rentals taken as one.

    ``rentals`` has the columns inventory_id, out and back.
    """
    earlier = Window.partitionBy("inventory_id").orderBy("out", "back").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("inventory_id").orderBy("out", "back")
    fresh = F.coalesce(F.col("out") > F.max("back").over(earlier), F.lit(True)).cast("int")
    numbered = rentals.withColumn("fresh", fresh).withColumn("absence", F.sum("fresh").over(so_far))
    return numbered.groupBy("inventory_id", "absence").agg(F.min("out").alias("out"), F.max("back").alias("back")).drop("absence")


def film_stock_shortages(spark: SparkSession, lake: str) -> DataFrame:
    """Per store and film: copies held, the most out at once, and the hours in which none was left to rent.

    A copy not yet returned counts as out until the latest rental in the lake.  The copies
    going out and coming back are swept in order of time, separately for each store and film.
    """
    tables = load_current(spark, lake, ["rental", "inventory"], {"rental": ["rental_date", "inventory_id", "return_date"], "inventory": ["film_id", "store_id"]})
    latest = tables["rental"].agg(F.max("rental_date").cast("string")).first()[0]
    as_of = F.lit(latest).cast("timestamp_ntz")
    rented = tables["rental"].select("inventory_id", F.col("rental_date").alias("out"), F.coalesce("return_date", as_of).alias("back"))
    away = absences(rented.where("inventory_id is not null and out < back"))
    copies = tables["inventory"].where("film_id is not null")
    held = copies.select("store_id", "film_id", F.lit(None).cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"), F.lit(1).alias("copy"))
    moves = F.array(*[F.struct(F.col(at).alias("at"), F.lit(change).alias("change")) for at, change in (("out", 1), ("back", -1))])
    moves = copies.join(away, "inventory_id").select("store_id", "film_id", F.inline(moves), F.lit(0).alias("copy"))
    steps = held.unionByName(moves).groupBy("store_id", "film_id", "at").agg(F.sum("change").alias("change"), F.sum("copy").alias("copy"))
    shelf = Window.partitionBy("store_id", "film_id")
    in_time = shelf.orderBy(F.col("at").asc_nulls_first())
    swept = steps.select(
        "store_id", "film_id", "at", F.sum("copy").over(shelf).alias("copies"), F.sum("change").over(in_time).alias("out"), F.lead("at").over(in_time).alias("until")
    )
    empty = F.when(F.col("out") == F.col("copies"), microseconds("at", "until"))
    return swept.groupBy("store_id", "film_id").agg(
        F.max("copies").alias("copies"), F.max("out").alias("peak_out"), (F.coalesce(F.sum(empty), F.lit(0)) / 3.6e9).alias("hours_all_out")
    )
