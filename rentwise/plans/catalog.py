"""Catalogue and customer summaries over current rows.

These reports read fewer tables than the recommendations.  Where rentals are
counted per copy, they are first aggregated per ``inventory_id`` (partial
aggregation combines the popular copies map-side) and only then joined to the
copies, so the join input is one row per rented copy, not one per rental.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.operators import facts as fx
from rentwise.operators.current import current_rows
from rentwise.operators.joins import left_join
from rentwise.plans.recommend import RentalAnalysis
from rentwise.plans.sql_common import with_current
from rentwise.sources import lake as lake_io


# Columns each job reads per table, besides key and version; the SQL
# statements below read the same ones.
SUMMARY_COLUMNS = {"rental": ["inventory_id", "customer_id", "rental_date"], "inventory": ["film_id"]}
STOCK_COLUMNS = {"film": ["title"], "inventory": ["film_id"], "rental": ["inventory_id"]}
STORE_COLUMNS = {"inventory": ["store_id"], "rental": ["inventory_id"]}
ACTOR_COLUMNS = {"actor": ["first_name", "last_name"], "inventory": ["film_id"], "rental": ["inventory_id"]}
OPEN_COLUMNS = {"rental": ["customer_id", "inventory_id", "rental_date", "return_date"]}


def _current(spark: SparkSession, lake: str, keep: dict[str, list[str]], *names: str) -> fx.CurrentTables:
    return fx.load_current(spark, lake, names, keep)


def rentals_per_copy(rental: DataFrame) -> DataFrame:
    """(inventory_id, rentals) for every rented copy."""
    return (
        rental.where(F.col("inventory_id").isNotNull())
        .groupBy("inventory_id")
        .agg(F.count(F.lit(1)).alias("rentals"))
    )


def rentals_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """(film_id, rentals) for every film with a rented copy."""
    return (
        rentals_per_copy(rental)
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .where(F.col("film_id").isNotNull())
        .groupBy("film_id")
        .agg(F.sum("rentals").cast("bigint").alias("rentals"))
    )


def customer_rental_summary(spark: SparkSession, lake: str) -> DataFrame:
    """Per customer: rentals, distinct films, first and last rental date."""
    t = _current(spark, lake, SUMMARY_COLUMNS, "rental", "inventory")
    rentals = t["rental"].select("customer_id", "inventory_id", "rental_date")
    joined = left_join(rentals, t["inventory"].select("inventory_id", "film_id"), "inventory_id")
    return joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.countDistinct("film_id").alias("distinct_films"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
    )


def category_popularity(spark: SparkSession, lake: str) -> DataFrame:
    """Per category: facts, distinct renting customers and distinct films."""
    cf = RentalAnalysis.from_lake(spark, lake).customer_films
    return cf.groupBy("category_name").agg(
        F.sum("rentals").cast("bigint").alias("rentals"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("film_id").alias("films"),
    )


def film_popularity_with_stock(spark: SparkSession, lake: str) -> DataFrame:
    """Per catalogue film: copies in stock and rentals of those copies."""
    t = _current(spark, lake, STOCK_COLUMNS, "film", "inventory", "rental")
    inv = t["inventory"].select("inventory_id", "film_id")
    per_copy = inv.join(rentals_per_copy(t["rental"]), "inventory_id", "left")
    per_film = per_copy.where(F.col("film_id").isNotNull()).groupBy("film_id").agg(
        F.count(F.lit(1)).alias("copies"), F.coalesce(F.sum("rentals"), F.lit(0)).cast("bigint").alias("rentals")
    )
    return (
        t["film"]
        .select("film_id", "title")
        .join(per_film, "film_id", "left")
        .select(
            "film_id",
            "title",
            F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
            F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        )
    )


def store_rental_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Per store: copies held and rentals of those copies (a moved copy counts at its newest store)."""
    t = _current(spark, lake, STORE_COLUMNS, "inventory", "rental")
    per_copy = t["inventory"].select("inventory_id", "store_id").join(
        rentals_per_copy(t["rental"]), "inventory_id", "left"
    )
    return per_copy.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("copies"), F.coalesce(F.sum("rentals"), F.lit(0)).cast("bigint").alias("rentals")
    )


def actor_rental_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Per actor: films appeared in and rentals of those films."""
    t = _current(spark, lake, ACTOR_COLUMNS, "actor", "film_actor", "inventory", "rental")
    pairs = t["film_actor"].where(F.col("actor_id").isNotNull() & F.col("film_id").isNotNull())
    per_film = rentals_per_film(t["rental"], t["inventory"])
    per_actor = (
        pairs.join(per_film, "film_id", "left")
        .groupBy("actor_id")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.coalesce(F.sum("rentals"), F.lit(0)).cast("bigint").alias("rentals"),
        )
    )
    names = t["actor"].select("actor_id", "first_name", "last_name")
    return per_actor.join(names, "actor_id", "left").select("actor_id", "first_name", "last_name", "films", "rentals")


def never_rented_films(spark: SparkSession, lake: str) -> DataFrame:
    """Catalogue films with no rental of any of their copies."""
    t = _current(spark, lake, STOCK_COLUMNS, "film", "inventory", "rental")
    rented = rentals_per_film(t["rental"], t["inventory"]).select("film_id")
    return t["film"].select("film_id", "title").join(rented, "film_id", "left_anti")


def customer_retention(spark: SparkSession, lake: str) -> DataFrame:
    """Of the customers who first rented in a given month, how many rent again in each later month.

    Months up to that of the latest rental have a row even if nobody of the cohort rented.
    Rentals are reduced to one row per customer and month before customers are grouped.
    """
    rental = current_rows(lake_io.read_table(spark, lake, "rental"), "rental", ["customer_id", "rental_date"])
    known = rental.where("customer_id is not null and rental_date is not null")
    months = lake_io.stage(known.select("customer_id", F.trunc("rental_date", "month").alias("month")).distinct(), "customer-months")
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    since = F.months_between("month", "cohort").cast("long")
    active = months.join(first, "customer_id").groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active"))
    # one row per cohort and month from here on
    latest = F.lit(months.agg(F.max("month")).first()[0]).cast("date")
    sizes = active.where("months_since = 0").select("cohort", F.col("active").alias("customers"))
    steps = F.sequence(F.lit(0).cast("long"), F.months_between(latest, "cohort").cast("long"))
    grid = sizes.select("cohort", "customers", F.explode(steps).alias("months_since"))
    seen = F.coalesce("active", F.lit(0)).cast("long")
    return grid.join(active, ["cohort", "months_since"], "left").select(
        "cohort", "months_since", "customers", seen.alias("active"), (seen / F.col("customers")).alias("retention")
    )


def open_rentals(spark: SparkSession, lake: str) -> DataFrame:
    """Rentals whose newest version has no return date."""
    rental = current_rows(lake_io.read_table(spark, lake, "rental"), "rental", OPEN_COLUMNS["rental"])
    return rental.where(F.col("return_date").isNull()).select(
        "rental_id", "customer_id", "inventory_id", "rental_date"
    )


# -- the same results in plain SQL -------------------------------------------

CUSTOMER_RENTAL_SUMMARY_SQL = f"""WITH {with_current("rental", "inventory", keep=SUMMARY_COLUMNS)}
SELECT r.customer_id, count(*) AS rentals, count(DISTINCT i.film_id) AS distinct_films,
       min(r.rental_date) AS first_rental, max(r.rental_date) AS last_rental
FROM rental_cur r LEFT JOIN inventory_cur i ON r.inventory_id = i.inventory_id
GROUP BY r.customer_id"""

FILM_POPULARITY_WITH_STOCK_SQL = f"""WITH {with_current("film", "inventory", "rental", keep=STOCK_COLUMNS)}
SELECT f.film_id, f.title,
       (SELECT count(*) FROM inventory_cur i WHERE i.film_id = f.film_id) AS copies,
       (SELECT count(*) FROM rental_cur r JOIN inventory_cur i ON r.inventory_id = i.inventory_id
        WHERE i.film_id = f.film_id) AS rentals
FROM film_cur f"""

STORE_RENTAL_COUNTS_SQL = f"""WITH {with_current("inventory", "rental", keep=STORE_COLUMNS)}
SELECT i.store_id, count(DISTINCT i.inventory_id) AS copies, count(r.rental_id) AS rentals
FROM inventory_cur i LEFT JOIN rental_cur r ON r.inventory_id = i.inventory_id
GROUP BY i.store_id"""

ACTOR_RENTAL_COUNTS_SQL = f"""WITH {with_current("actor", "film_actor", "inventory", "rental", keep=ACTOR_COLUMNS)},
pairs AS (SELECT actor_id, film_id FROM film_actor_cur WHERE actor_id IS NOT NULL AND film_id IS NOT NULL),
film_rentals AS (
    SELECT i.film_id, count(*) AS rentals FROM rental_cur r JOIN inventory_cur i ON r.inventory_id = i.inventory_id
    GROUP BY i.film_id
)
SELECT p.actor_id, a.first_name, a.last_name, count(*) AS films, coalesce(sum(fr.rentals), 0)::BIGINT AS rentals
FROM pairs p LEFT JOIN film_rentals fr ON fr.film_id = p.film_id LEFT JOIN actor_cur a ON a.actor_id = p.actor_id
GROUP BY p.actor_id, a.first_name, a.last_name"""

NEVER_RENTED_FILMS_SQL = f"""WITH {with_current("film", "inventory", "rental", keep=STOCK_COLUMNS)}
SELECT f.film_id, f.title FROM film_cur f
WHERE NOT EXISTS (SELECT 1 FROM rental_cur r JOIN inventory_cur i ON r.inventory_id = i.inventory_id
                  WHERE i.film_id = f.film_id)"""

OPEN_RENTALS_SQL = f"""WITH {with_current("rental", keep=OPEN_COLUMNS)}
SELECT rental_id, customer_id, inventory_id, rental_date FROM rental_cur WHERE return_date IS NULL"""
