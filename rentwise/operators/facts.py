"""Rental facts: who rented which film, in which category, and when.

A fact is one current rental joined through its copy (``inventory``) to the
film, the film's categories and the category names.  All joins are inner
equi-joins, so rentals with a missing or null link drop out, and a film
listed in two categories yields two facts per rental.

The three film dimensions are joined first (they are a fraction of the size of
the rentals), and the rentals are joined once to the result, keyed on
``inventory_id``.  Nothing is broadcast by hint: adaptive execution picks a
broadcast join when the copies are small enough and a sort-merge join, with
skewed copies split, otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.operators.current import current_rows
from rentwise.sources import lake as lake_io

FACT_TABLES = ("rental", "inventory", "film", "film_category", "category")

# Columns (besides key and version) each table contributes to the facts.
FACT_COLUMNS: dict[str, list[str]] = {
    "rental": ["inventory_id", "customer_id", "rental_date"],
    "inventory": ["film_id"],
    "film": ["title"],
    "category": ["name"],
}


@dataclass
class CurrentTables:
    """Current rows of the lake tables a job reads, keyed by table name."""

    frames: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.frames[name]


def load_current(
    spark: SparkSession, lakes: str | list[str], names=FACT_TABLES, keep: dict[str, list[str]] | None = None
) -> CurrentTables:
    """Read ``names`` from one lake (or the union of several) as current rows.

    ``keep`` names, per table, the columns the caller needs; other columns
    are not read.  Tables not in ``keep`` keep all columns.
    """
    lakes = [lakes] if isinstance(lakes, str) else list(lakes)
    keep = keep or {}
    return CurrentTables(
        {n: current_rows(lake_io.read_union(spark, lakes, n), n, keep.get(n)) for n in names}
    )


def film_categories(film: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """(film_id, title, category_name) for every film with an existing category."""
    return (
        film.select("film_id", "title")
        .join(film_category.select("film_id", "category_id"), "film_id")
        .join(category.select("category_id", F.col("name").alias("category_name")), "category_id")
        .select("film_id", "title", "category_name")
    )


def copy_categories(tables: CurrentTables) -> DataFrame:
    """(inventory_id, film_id, title, category_name) for every copy that yields facts."""
    films = film_categories(tables["film"], tables["film_category"], tables["category"])
    return tables["inventory"].select("inventory_id", "film_id").join(films, "film_id")


def joint_facts(tables: CurrentTables) -> DataFrame:
    """One row per current rental and category of its film.

    Columns: customer_id, film_id, title, category_name, rental_date.
    """
    rentals = tables["rental"].select("inventory_id", "customer_id", "rental_date")
    return rentals.join(copy_categories(tables), "inventory_id").select(
        "customer_id", "film_id", "title", "category_name", "rental_date"
    )


def customer_film_facts(facts: DataFrame) -> DataFrame:
    """Facts aggregated per (customer, film, category).

    Every later step (category counts, film popularity, watched films) reads
    this aggregate instead of the raw facts, so the rentals are shuffled once.
    Partial aggregation combines repeat rentals map-side, so one very heavy
    customer does not send all their rows to one task.

    Columns: customer_id, film_id, title, category_name, rentals, latest_rental_date.
    """
    return facts.groupBy("customer_id", "film_id", "title", "category_name").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.max("rental_date").alias("latest_rental_date"),
    )


def watched_films(customer_films: DataFrame) -> DataFrame:
    """Distinct (customer_id, film_id) pairs the customer has a fact for."""
    return customer_films.select("customer_id", "film_id").distinct()
