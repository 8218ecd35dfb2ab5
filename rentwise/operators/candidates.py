"""Recommendation candidates: pair customers with films, drop watched films, rank.

Two forms of the same ranking:

* :func:`category_candidates` and :func:`recommendation_ranks` build every
  (customer, category, film) pair, as the full listing needs them.  The pair
  join is keyed on category, which has very few values, so both sides are
  salted: each customer goes to one of ``salts`` buckets and each film is
  copied into all of them, spreading every category over ``salts`` tasks.
  The pairs are never shuffled or sorted: what a customer has watched is
  attached before the join, so each pair is kept and ranked where it is made.
* :func:`top_unwatched` returns only the top ``k`` unwatched ranks and never
  builds the full pairing.  If a customer has watched ``w`` distinct films of
  a category, each of them removes at most one rank position, so the top
  ``k`` unwatched films lie within the category's first ``k + w`` positions.
  The customer gets exactly ``k + w`` slots, joined by (category, position),
  which bounds the work by the number of facts instead of customers times
  films.  The result equals the full ranking, ties included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.operators.joins import broadcast_if_small

RANK_COLUMNS = ("customer_id", "category_name", "category_rank", "film_id", "title", "rental_counts")
RECO_COLUMNS = RANK_COLUMNS + ("reco_rank",)
# Ranks of a category that share one row of what a customer has watched.
BLOCK = 512


def _paired(ranks: DataFrame, films: DataFrame, on: list[str], salts: int) -> DataFrame:
    """``ranks`` joined with ``films`` on ``on``, every value of it spread over ``salts`` tasks."""
    left = ranks.withColumn("_salt", F.pmod(F.xxhash64("customer_id"), F.lit(salts)))
    right = films.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return left.join(right, [*on, "_salt"])


def category_candidates(ranks: DataFrame, films: DataFrame, salts: int = 16) -> DataFrame:
    """Each ranked (customer, category) with every rented film of the category.

    ``films`` has (film_id, title, category_name, rental_counts).
    """
    pairs = ranks.select("customer_id", "category_name", "category_rank")
    return _paired(pairs, films, ["category_name"], salts).select(*RANK_COLUMNS)


def remove_watched(candidates: DataFrame, watched: DataFrame) -> DataFrame:
    """Candidates minus films the customer has any fact for.

    A left anti join on plain equality: a null customer excludes nothing.
    """
    return candidates.join(watched, ["customer_id", "film_id"], "left_anti")


def recommendation_ranks(
    ranks: DataFrame, positions: DataFrame, watched: DataFrame, salts: int = 16, block: int = BLOCK
) -> DataFrame:
    """All unwatched candidates with ``reco_rank``: dense rank by popularity, then title.

    A category's films are cut into blocks of ``block`` ranks.  Each customer
    has one row per block, with the films of it they have watched and the
    ranks at which they have watched every film.  A candidate's rank is its
    film's rank in the category less those used-up ranks before it.
    """
    films = positions.withColumn("_block", F.expr(f"(film_rank - 1) div {block}"))
    sizes = films.groupBy("category_name", "film_rank").agg(F.count(F.lit(1)).alias("_films"))
    places = films.select("film_id", "category_name", "film_rank", "_block").join(sizes, ["category_name", "film_rank"])
    key = ["customer_id", "category_name", "_block"]
    seen = watched.join(places, "film_id").groupBy(*key, "film_rank", "_films").agg(F.collect_list("film_id").alias("_seen"))
    used_up = F.when(F.size("_seen") == F.col("_films"), F.col("film_rank"))
    seen = seen.groupBy(*key).agg(F.flatten(F.collect_list("_seen")).alias("_seen"), F.collect_list(used_up).alias("_gone"))

    last = films.groupBy("category_name").agg(F.max("_block").alias("_last"))  # one row per category
    parts = ranks.select("customer_id", "category_name", "category_rank").join(F.broadcast(last), "category_name")
    parts = parts.select("customer_id", "category_name", "category_rank", F.explode(F.sequence(F.lit(0).cast("long"), "_last")).alias("_block"))
    # plain equality: a null customer excludes nothing
    parts = parts.join(seen, key, "left")
    earlier = Window.partitionBy("customer_id", "category_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum(F.array_size("_gone")).over(earlier), F.lit(0)))

    pairs = _paired(parts, films, ["category_name", "_block"], salts)
    unwatched = pairs.where(F.col("_seen").isNull() | ~F.array_contains("_seen", F.col("film_id")))
    here = F.when(F.array_size("_gone") > 0, F.size(F.filter("_gone", lambda rank: rank < F.col("film_rank")))).otherwise(0)
    return unwatched.withColumn("reco_rank", F.col("film_rank") - F.col("_before") - here).select(*RECO_COLUMNS)


def top_k(ranked: DataFrame, k: int = 3) -> DataFrame:
    """Keep ``reco_rank <= k``; ties can give more than ``k`` rows."""
    return ranked.where(F.col("reco_rank") <= k)


def top_unwatched(
    ranks: DataFrame,
    positions: DataFrame,
    watched: DataFrame,
    k: int = 3,
    head: int = 32,
) -> DataFrame:
    """The top ``k`` unwatched films of every ranked (customer, category).

    ``ranks`` has customer_id, category_name, category_rank and
    watched_films; ``positions`` has film_id, title, category_name,
    rental_counts and film_rank.

    Slots at positions up to ``head`` are wanted by nearly every customer, so
    they are joined apart from deeper slots: the head of the position table
    is a few rows per category and is broadcast after a row-count check, so
    the head slots are never shuffled; deeper positions are asked for only by
    customers who have watched more than ``head - k`` films of the category
    and take a shuffle join.
    """
    limit = F.col("watched_films") + F.lit(k)
    pairs = ranks.select("customer_id", "category_name", "category_rank", limit.alias("_slots"))
    head_slots = pairs.select(
        "customer_id",
        "category_name",
        "category_rank",
        F.explode(F.sequence(F.lit(1), F.least(F.col("_slots"), F.lit(head)))).alias("film_rank"),
    )
    tail_slots = pairs.where(F.col("_slots") > head).select(
        "customer_id",
        "category_name",
        "category_rank",
        F.explode(F.sequence(F.lit(head + 1), F.col("_slots"))).alias("film_rank"),
    )
    pos = positions.select("category_name", "film_rank", "film_id", "title", "rental_counts")
    on = ["category_name", "film_rank"]
    head_positions = broadcast_if_small(pos.where(F.col("film_rank") <= head))
    candidates = head_slots.join(head_positions, on).unionByName(
        tail_slots.join(pos.where(F.col("film_rank") > head), on)
    )
    unwatched = remove_watched(candidates, watched)
    w = Window.partitionBy("customer_id", "category_rank").orderBy("film_rank")
    ranked = unwatched.withColumn("reco_rank", F.dense_rank().over(w).cast("bigint"))
    return ranked.where(F.col("reco_rank") <= k).select(*RECO_COLUMNS)
