"""Counting and ranking: category counts and ranks, film popularity and positions.

Ordering rules, shared with the SQL oracles:

* a customer's categories rank by rental count descending, latest rental
  descending with nulls first, then category name ascending in binary order;
* films rank within a category by popularity descending, then title ascending
  with nulls last, in binary order; films equal on both share a rank.

Ranks are dense and returned as ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.sources import lake as lake_io


def category_counts(customer_films: DataFrame) -> DataFrame:
    """Rentals, latest rental date and distinct watched films per (customer, category).

    Columns: customer_id, category_name, rental_count, latest_rental_date, watched_films.
    """
    return customer_films.groupBy("customer_id", "category_name").agg(
        F.sum("rentals").cast("bigint").alias("rental_count"),
        F.max("latest_rental_date").alias("latest_rental_date"),
        F.count(F.lit(1)).alias("watched_films"),
    )


def category_ranks(counts: DataFrame) -> DataFrame:
    """Adds ``category_rank``, the dense rank of each category within its customer.

    A window partition holds one customer's categories, so its size is bounded
    by the number of categories however many rentals the customer has.
    """
    w = Window.partitionBy("customer_id").orderBy(
        F.col("rental_count").desc(),
        F.col("latest_rental_date").desc_nulls_first(),
        F.col("category_name").asc(),
    )
    return counts.withColumn("category_rank", F.dense_rank().over(w).cast("bigint"))


def film_counts(customer_films: DataFrame) -> DataFrame:
    """Popularity of every rented film, one row per (film, category).

    ``rental_counts`` counts all facts of the film over all its categories.
    One aggregation keyed on ``film_id`` gives both the count and the set of
    the film's categories (bounded by the number of categories).

    Columns: film_id, title, category_name, rental_counts.
    """
    per_film = customer_films.groupBy("film_id").agg(
        F.sum("rentals").cast("bigint").alias("rental_counts"),
        F.max("title").alias("title"),
        F.collect_set("category_name").alias("categories"),
    )
    return per_film.select(
        "film_id", "title", F.explode("categories").alias("category_name"), "rental_counts"
    )


def film_positions(counts: DataFrame) -> DataFrame:
    """Adds ``film_rank``: the dense rank of each film within its category.

    Ranking by one window per category would give only as many tasks as
    there are categories.  Instead the rank is split in two exact parts:

    1. distinct (category, popularity, title) keys are counted per
       (category, popularity); a running sum over that small histogram gives
       the number of keys ranked above each popularity value;
    2. a window per (category, popularity) ranks the titles within it.

    ``film_rank`` is the sum of the two.  Films that tie on both popularity
    and title share a key, hence a rank.
    """
    keys = counts.select("category_name", "rental_counts", "title").distinct()
    per_count = keys.groupBy("category_name", "rental_counts").agg(F.count(F.lit(1)).alias("_titles"))
    above = Window.partitionBy("category_name").orderBy(F.col("rental_counts").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_count.select(
        "category_name",
        "rental_counts",
        F.coalesce(F.sum("_titles").over(above), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy("category_name", "rental_counts").orderBy(F.col("title").asc_nulls_last())
    ranked_keys = keys.withColumn("_title_rank", F.row_number().over(within)).join(
        offsets, ["category_name", "rental_counts"]
    )
    ranked_keys = ranked_keys.select(
        F.col("category_name").alias("_c"),
        F.col("rental_counts").alias("_n"),
        F.col("title").alias("_t"),
        (F.col("_offset") + F.col("_title_rank")).cast("bigint").alias("film_rank"),
    )
    joined = counts.join(
        ranked_keys,
        (counts.category_name == ranked_keys._c)
        & (counts.rental_counts == ranked_keys._n)
        & counts.title.eqNullSafe(ranked_keys._t),
    )
    return joined.select("film_id", "title", "category_name", "rental_counts", "film_rank")


def top_films_per_category(positions: DataFrame, k: int = 3) -> DataFrame:
    """Films ranked ``k`` or better in their category, ties kept."""
    return positions.where(F.col("film_rank") <= k).select(
        "category_name", "film_id", "title", "rental_counts", "film_rank"
    )


def dense_numbers(rows: DataFrame, index: str) -> DataFrame:
    """``rows`` with a dense integer ``index`` (0, 1, ...), in their order if they are sorted.

    Rows are numbered within the tasks that write them, and each task's numbers are
    moved behind those of the tasks before it.
    """
    held = lake_io.stage(rows.withColumn("_id", F.monotonically_increasing_id()), f"index-{index}")
    held = held.select(*rows.columns, F.shiftright("_id", 33).alias("_task"), F.col("_id").bitwiseAND((1 << 33) - 1).alias("_place"))
    # one row per task
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = held.groupBy("_task").count().select("_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return held.join(F.broadcast(tasks), "_task").select(*rows.columns, (F.col("_start") + F.col("_place")).cast("int").alias(index))
