"""Category recommendations: for every customer and every category they rented
from, the most popular films of that category they have not rented yet.

:class:`RentalAnalysis` builds the shared steps once per job: current rows,
facts, the per-(customer, film, category) aggregate, category ranks, film
popularity and positions.  The job functions below each take a Spark session
and a lake folder and return one result.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.operators import candidates as cand
from rentwise.operators import facts as fx
from rentwise.operators import ranking
from rentwise.session import checkpoint_root
from rentwise.sources import lake as lake_io

RESULT_TABLE = "category_recommendations_ranked"


class RentalAnalysis:
    """Lazily built steps of the recommendation analysis over current tables."""

    def __init__(self, tables: fx.CurrentTables, only: Column | None = None):
        self.tables = tables
        self.only = only  # a condition on facts; the others are unknown to every step
        self.staged: list[str] = []

    def release(self, spark: SparkSession) -> None:
        """Delete the intermediate tables this analysis wrote.  Call only once
        every result built from them has been written or collected."""
        lake_io.remove_made(spark, self.staged)

    @classmethod
    def from_lake(cls, spark: SparkSession, lakes: str | list[str]) -> "RentalAnalysis":
        return cls(fx.load_current(spark, lakes, keep=fx.FACT_COLUMNS))

    @cached_property
    def facts(self) -> DataFrame:
        facts = fx.joint_facts(self.tables)
        return facts if self.only is None else facts.where(self.only)

    @cached_property
    def customer_films(self) -> DataFrame:
        """The per-(customer, film, category) aggregate, written once.

        Category counts, film popularity, film positions and watched films
        all read it; written as a table in the shared checkpoint folder, it
        is computed once instead of once per branch, and a lost executor
        re-reads the table instead of recomputing the rentals.
        """
        return lake_io.stage(fx.customer_film_facts(self.facts), "customer-films", self.staged)

    @cached_property
    def counts(self) -> DataFrame:
        return ranking.category_counts(self.customer_films)

    @cached_property
    def ranks(self) -> DataFrame:
        """Ranked categories per customer (one row per customer and category),
        written once since the recommendations read them in two joins."""
        return lake_io.stage(ranking.category_ranks(self.counts), "category-ranks", self.staged)

    @cached_property
    def positions(self) -> DataFrame:
        """Film popularity with each film's rank in its category (one row per
        film and category), written once for the same reason."""
        return lake_io.stage(
            ranking.film_positions(ranking.film_counts(self.customer_films)), "film-positions", self.staged
        )

    @cached_property
    def films(self) -> DataFrame:
        return self.positions.drop("film_rank")

    @cached_property
    def watched(self) -> DataFrame:
        return fx.watched_films(self.customer_films)

    def prepare(self) -> None:
        """Write the category ranks and the film positions side by side.

        Both read only the staged customer-film aggregate, so their two
        Spark jobs can run at the same time.
        """
        self.customer_films
        with ThreadPoolExecutor(max_workers=2) as pool:
            for done in [pool.submit(lambda: self.ranks), pool.submit(lambda: self.positions)]:
                done.result()

    def recommendations(self, k: int = 3, top_categories: int | None = None) -> DataFrame:
        """Top ``k`` unwatched films per (customer, category), ties kept.

        With ``top_categories`` set, only categories ranked that high are
        considered; lower categories never move up.
        """
        self.prepare()
        ranks = self.ranks
        if top_categories is not None:
            ranks = ranks.where(F.col("category_rank") <= top_categories)
        return cand.top_unwatched(ranks, self.positions, self.watched, k=k)

    def candidates(self) -> DataFrame:
        return cand.category_candidates(self.ranks, self.films)

    def ranked_candidates(self) -> DataFrame:
        return cand.recommendation_ranks(self.ranks, self.positions, self.watched)


def warehouse_path(spark: SparkSession, name: str) -> str:
    """Stable location of result table ``name`` in the shared folder."""
    return f"{checkpoint_root(spark)}/rentwise-warehouse/{name}"


# -- jobs --------------------------------------------------------------------


def complete_joint_dataset(spark: SparkSession, lake: str) -> DataFrame:
    """Joined rental facts: who rented which film, its title, category and when."""
    return RentalAnalysis.from_lake(spark, lake).facts


def category_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Rentals and latest rental date per customer and category."""
    return RentalAnalysis.from_lake(spark, lake).counts.drop("watched_films")


def category_ranks(spark: SparkSession, lake: str) -> DataFrame:
    """Each customer's categories ranked by rentals, recency and name."""
    return RentalAnalysis.from_lake(spark, lake).ranks.drop("watched_films")


def top_categories(spark: SparkSession, lake: str) -> DataFrame:
    """Each customer's two top-ranked categories."""
    return category_ranks(spark, lake).where(F.col("category_rank") <= 2)


def film_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Popularity of every rented film, listed under each of its categories."""
    return RentalAnalysis.from_lake(spark, lake).films


def top_films_per_category(spark: SparkSession, lake: str, k: int = 3) -> DataFrame:
    """The most popular rented films of each category, top ``k`` ranks with ties."""
    return ranking.top_films_per_category(RentalAnalysis.from_lake(spark, lake).positions, k)


def category_film_exclusions(spark: SparkSession, lake: str) -> DataFrame:
    """Every (film, customer) fact: the films each customer has already rented."""
    return RentalAnalysis.from_lake(spark, lake).facts.select("film_id", "customer_id")


def category_candidates(spark: SparkSession, lake: str) -> DataFrame:
    """Each ranked category of a customer paired with every rented film of it."""
    return RentalAnalysis.from_lake(spark, lake).candidates()


def unwatched_candidates(spark: SparkSession, lake: str) -> DataFrame:
    """Candidate films minus the films the customer has already rented."""
    return RentalAnalysis.from_lake(spark, lake).ranked_candidates().drop("reco_rank")


def recommendation_ranks(spark: SparkSession, lake: str) -> DataFrame:
    """Every unwatched candidate with its recommendation rank."""
    return RentalAnalysis.from_lake(spark, lake).ranked_candidates()


def recommendations(spark: SparkSession, lake: str | list[str], k: int = 3) -> DataFrame:
    """The recommendation result, computed but not stored."""
    return RentalAnalysis.from_lake(spark, lake).recommendations(k)


def category_recommendations_ranked(
    spark: SparkSession, lake: str, k: int = 3, table_path: str | None = None
) -> DataFrame:
    """Top ``k`` unwatched films per customer and category, stored as a table.

    The table at ``table_path`` (default: the shared warehouse folder) is
    replaced by the result and returned as stored; the intermediate tables
    are deleted once it is written.
    """
    path = table_path or warehouse_path(spark, RESULT_TABLE)
    analysis = RentalAnalysis.from_lake(spark, lake)
    stored = lake_io.materialize(analysis.recommendations(k), path)
    analysis.release(spark)
    return stored


def top_two_category_recommendations(spark: SparkSession, lake: str, k: int = 3) -> DataFrame:
    """The recommendations limited to each customer's two top-ranked categories."""
    return RentalAnalysis.from_lake(spark, lake).recommendations(k, top_categories=2)


def recommendation_backtest(spark: SparkSession, lake: str, cutoff: str = "2024-10-01 00:00:00", k: int = 3) -> DataFrame:
    """Recommend from the rentals before ``cutoff``, and count which of the films the customers rented afterwards.

    One row per category rank and recommendation rank.  Category ranks, popularity and
    exclusions know nothing of later rentals.  Rentals without a date are neither earlier nor
    later, and recommendations to the null customer are left out.
    """
    tables = fx.load_current(spark, lake, keep=fx.FACT_COLUMNS)
    at = F.lit(cutoff).cast("timestamp_ntz")
    before = RentalAnalysis(tables, F.col("rental_date") < at).recommendations(k).where("customer_id is not null")
    later = fx.joint_facts(tables).where(F.col("rental_date") >= at).select("customer_id", "film_id", F.lit(1).alias("hit")).distinct()
    judged = before.join(later, ["customer_id", "film_id"], "left")
    return judged.groupBy(F.col("category_rank").cast("long").alias("category_rank"), F.col("reco_rank").cast("long").alias("reco_rank")).agg(
        F.count(F.lit(1)).alias("recommended"), F.count("hit").alias("hits"), (F.count("hit") / F.count(F.lit(1))).alias("hit_rate")
    )
