"""Store operations reports: overdue rentals, monthly category trends and
return durations.

They read current rows like the other reports.  The as-of time for
overdue rentals defaults to the latest rental date in the lake, so a report
over a historical lake is stated as of the end of its data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.operators import facts as fx
from rentwise.plans.recommend import RentalAnalysis
from rentwise.plans.sql_common import with_current

OVERDUE_COLUMNS = {
    "rental": ["customer_id", "inventory_id", "rental_date", "return_date"],
    "inventory": ["film_id", "store_id"],
    "film": ["title", "rental_duration"],
}
SECONDS_PER_DAY = 86400


def _days_between(start: F.Column, end: F.Column) -> F.Column:
    """Days (with fraction) from ``start`` to ``end``, both without time zone.

    Subtracting the two values gives a day-time interval on the wall-clock
    values, so neither the session's time zone nor its clock changes play a
    part (``timestampdiff`` would first convert both to session time).
    """
    gap = end - start
    seconds = (
        F.extract(F.lit("DAY"), gap) * 86400
        + F.extract(F.lit("HOUR"), gap) * 3600
        + F.extract(F.lit("MINUTE"), gap) * 60
        + F.extract(F.lit("SECOND"), gap)
    )
    return seconds.cast("double") / SECONDS_PER_DAY


def overdue_rentals(spark: SparkSession, lake: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Open rentals kept past their film's rental duration, as of ``as_of``
    (a wall-clock time; an aware datetime is taken in UTC).

    ``due_date`` is the rental date plus the film's ``rental_duration`` days;
    ``days_overdue`` counts whole days from the due date to ``as_of``.
    """
    t = fx.load_current(spark, lake, ("rental", "inventory", "film"), OVERDUE_COLUMNS)
    rental = t["rental"]
    if as_of is None:
        as_of = rental.agg(F.max("rental_date")).first()[0]
    if as_of is None:
        return spark.createDataFrame([], OVERDUE_SCHEMA)
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    # The wall-clock text, so no session time zone applies to the literal.
    now = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    open_ = rental.where(F.col("return_date").isNull() & F.col("rental_date").isNotNull())
    joined = (
        open_.select("rental_id", "customer_id", "inventory_id", "rental_date")
        .join(t["inventory"].select("inventory_id", "film_id", "store_id"), "inventory_id")
        .join(t["film"].select("film_id", "title", "rental_duration"), "film_id")
        .where(F.col("rental_duration").isNotNull())
        .withColumn("due_date", F.expr("timestampadd(DAY, rental_duration, rental_date)"))
    )
    overdue = joined.where(F.col("due_date") < now)
    return overdue.select(
        "rental_id",
        "customer_id",
        "store_id",
        "film_id",
        "title",
        "rental_date",
        "due_date",
        F.floor(_days_between(F.col("due_date"), now)).cast("bigint").alias("days_overdue"),
    )


OVERDUE_SCHEMA = (
    "rental_id bigint, customer_id bigint, store_id bigint, film_id bigint, title string, "
    "rental_date timestamp_ntz, due_date timestamp_ntz, days_overdue bigint"
)


STORE_MIX_COLUMNS = dict(
    rental=["inventory_id"], inventory=["film_id", "store_id"], film=["title"], category=["name"]
)


def store_category_mix(spark: SparkSession, lake: str) -> DataFrame:
    """Rental facts per store and category, with each category's share of the
    store's facts, from current rows; a moved copy counts at its newest store.

    Rentals are counted per copy first (map-side combined), so the join to
    the copies carries one row per rented copy.
    """
    t = fx.load_current(spark, lake, keep=STORE_MIX_COLUMNS)
    per_copy = (
        t["rental"].where(F.col("inventory_id").isNotNull()).groupBy("inventory_id").agg(F.count(F.lit(1)).alias("_n"))
    )
    copies = t["inventory"].select("inventory_id", "store_id").join(fx.copy_categories(t), "inventory_id")
    per_store = copies.join(per_copy, "inventory_id").groupBy("store_id", "category_name").agg(
        F.sum("_n").cast("bigint").alias("rentals")
    )
    store_total = F.sum("rentals").over(Window.partitionBy("store_id"))
    return per_store.withColumn("share", F.round(F.col("rentals") * 100.0 / store_total, 4))


def monthly_category_trend(spark: SparkSession, lake: str) -> DataFrame:
    """Rental facts and distinct renting customers per category and calendar month."""
    facts = RentalAnalysis.from_lake(spark, lake).facts
    return facts.groupBy(
        "category_name", F.date_trunc("month", "rental_date").cast("timestamp_ntz").alias("month")
    ).agg(F.count(F.lit(1)).alias("rentals"), F.countDistinct("customer_id").alias("customers"))


def return_duration_by_category(spark: SparkSession, lake: str, accuracy: int = 10000) -> DataFrame:
    """Days between rental and return per category: count, mean and approximate
    median and 90th percentile (mergeable sketches, so one category's many
    rentals are combined map-side).  Returns dated before the rental are
    counted apart and left out of the statistics."""
    keep = dict(fx.FACT_COLUMNS, rental=["inventory_id", "customer_id", "rental_date", "return_date"])
    t = fx.load_current(spark, lake, keep=keep)
    rentals = t["rental"].select("inventory_id", "rental_date", "return_date")
    joined = rentals.join(fx.copy_categories(t), "inventory_id")
    days = _days_between(F.col("rental_date"), F.col("return_date"))
    valid = F.col("return_date").isNotNull() & F.col("rental_date").isNotNull() & (F.col("return_date") >= F.col("rental_date"))
    d = F.when(valid, days)
    return joined.groupBy("category_name").agg(
        F.count(d).alias("returned"),
        F.avg(d).alias("mean_days"),
        F.percentile_approx(d, 0.5, accuracy).alias("median_days"),
        F.percentile_approx(d, 0.9, accuracy).alias("p90_days"),
        F.count(F.when(F.col("return_date") < F.col("rental_date"), 1)).alias("returned_before_rental"),
    )


# -- the same results in plain SQL -------------------------------------------

OVERDUE_RENTALS_SQL = f"""WITH {with_current("rental", "inventory", "film", keep=OVERDUE_COLUMNS)},
now AS (SELECT max(rental_date) AS as_of FROM rental_cur),
due AS (
    SELECT r.rental_id, r.customer_id, i.store_id, f.film_id, f.title, r.rental_date,
           r.rental_date + f.rental_duration * INTERVAL 1 DAY AS due_date
    FROM rental_cur r
    JOIN inventory_cur i ON r.inventory_id = i.inventory_id
    JOIN film_cur f ON i.film_id = f.film_id
    WHERE r.return_date IS NULL AND r.rental_date IS NOT NULL AND f.rental_duration IS NOT NULL
)
SELECT due.*, floor((epoch(now.as_of) - epoch(due_date)) / 86400)::BIGINT AS days_overdue
FROM due, now WHERE due_date < now.as_of"""

STORE_CATEGORY_MIX_SQL = f"""WITH {with_current("rental", "inventory", "film", "film_category", "category", keep=STORE_MIX_COLUMNS)},
per_store AS (
    SELECT i.store_id, c.name AS category_name, count(*) AS rentals
    FROM rental_cur r
    JOIN inventory_cur i ON r.inventory_id = i.inventory_id
    JOIN film_cur f ON i.film_id = f.film_id
    JOIN film_category_cur fc ON f.film_id = fc.film_id
    JOIN category_cur c ON fc.category_id = c.category_id
    GROUP BY ALL
)
SELECT store_id, category_name, rentals,
       round(100.0 * rentals / sum(rentals) OVER (PARTITION BY store_id), 4) AS share
FROM per_store"""
