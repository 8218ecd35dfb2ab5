"""Customer insights: totals, category averages, top-percent standing, and the
per-customer report that combines them with the recommendations.

Percentiles use a histogram instead of a window over each category: the
(category, rental_count) histogram has one row per distinct count value, so
a running sum over it is small however many customers rent from a category.
Each customer's row then joins the histogram on (category, count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.operators.joins import broadcast_if_small
from rentwise.plans.recommend import RentalAnalysis


PERCENTILE_COLUMNS = ("customer_id", "category_name", "rental_count", "percentile")


def total_counts_of(counts: DataFrame) -> DataFrame:
    return counts.groupBy("customer_id").agg(F.sum("rental_count").cast("bigint").alias("total_count"))


def average_counts_of(counts: DataFrame) -> DataFrame:
    return counts.groupBy("category_name").agg(F.avg("rental_count").alias("average_rental_count"))


def percentiles_of(counts: DataFrame) -> DataFrame:
    """Adds ``percentile = ceil(100 * m / n)`` to per-(customer, category) rows, exact.

    ``n`` is the number of customers with a fact in the category and ``m``
    those whose count is at least this one.  Integer arithmetic keeps it
    exact: ``ceil(a / b) = (a + b - 1) div b``.  All input columns are kept.
    """
    hist = counts.groupBy("category_name", "rental_count").agg(F.count(F.lit(1)).alias("_customers"))
    at_least = Window.partitionBy("category_name").orderBy(F.col("rental_count").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy("category_name")
    hist = hist.select(
        "category_name",
        "rental_count",
        (F.sum("_customers").over(at_least) * 100 + F.sum("_customers").over(whole) - 1)
        .cast("bigint")
        .alias("_num"),
        F.sum("_customers").over(whole).cast("bigint").alias("_n"),
    )
    pct = F.expr("_num div _n").cast("bigint")
    # One row per (category, distinct count): broadcast when small, so the
    # per-customer rows, whose low counts are very common, are not shuffled
    # onto a few hot keys.
    hist = broadcast_if_small(hist)
    return counts.join(hist, ["category_name", "rental_count"]).withColumn("percentile", pct).drop("_num", "_n")


def category_insights_of(ranks: DataFrame) -> DataFrame:
    """Per (customer, category): count, difference from the category average,
    percentile and share of the customer's rentals.

    The average is one row per category; the customer's total is a window
    sum over the customer's own categories, so no join is keyed on the
    customer and a null customer stays one customer.
    """
    averages = average_counts_of(ranks)
    per_customer = Window.partitionBy("customer_id")
    return (
        percentiles_of(ranks)
        .join(averages, "category_name")
        .select(
            "customer_id",
            "category_name",
            "category_rank",
            "rental_count",
            F.round(F.col("rental_count") - F.col("average_rental_count"), 4).alias("average_comparison"),
            "percentile",
            F.round(F.col("rental_count") * 100.0 / F.sum("rental_count").over(per_customer), 4).alias(
                "total_share"
            ),
        )
    )


def top_insights_of(ranks: DataFrame) -> DataFrame:
    return (
        category_insights_of(ranks)
        .where(F.col("category_rank") == 1)
        .select("customer_id", "category_name", "rental_count", "average_comparison", "percentile")
    )


def second_insights_of(ranks: DataFrame) -> DataFrame:
    return (
        category_insights_of(ranks)
        .where(F.col("category_rank") == 2)
        .select("customer_id", "category_name", "rental_count", "total_share")
    )


# -- jobs --------------------------------------------------------------------


def total_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Total rental facts per customer."""
    return total_counts_of(RentalAnalysis.from_lake(spark, lake).counts)


def average_category_count(spark: SparkSession, lake: str) -> DataFrame:
    """Mean rentals per customer in each category, over customers who rented from it."""
    return average_counts_of(RentalAnalysis.from_lake(spark, lake).counts)


def top_category_percentile(spark: SparkSession, lake: str) -> DataFrame:
    """Each customer's top-percent standing in every category they rented from."""
    return percentiles_of(RentalAnalysis.from_lake(spark, lake).counts).select(*PERCENTILE_COLUMNS)


def approx_percentiles_of(
    counts: DataFrame, resolution: int = 250, accuracy: int = 10000, broadcast_limit: int = 100000
) -> DataFrame:
    """Adds an estimate of ``ceil(100 * m / n)`` from per-category quantile sketches.

    Each category gets ``resolution - 1`` cut points, its approximate
    ``i / resolution`` quantiles of rental_count (``percentile_approx``, a
    mergeable sketch combined map-side).  With ``j`` cut points below a
    count, ``m2 = round(n * (resolution - j) / resolution)`` stands in for
    ``m``: it is off by less than ``n / resolution`` plus the sketch's rank
    error ``n / accuracy``, and exact for categories with fewer than
    ``resolution / 2`` customers, so ``|m2 - m| <= 0.01 * n`` for every
    category size.  Larger counts never get larger estimates and equal
    counts get equal ones.

    The cut points are one row per category, so, after checking that the
    number of categories is within ``broadcast_limit``, they are broadcast
    and the per-customer rows are not shuffled at all.
    """
    r = resolution
    fractions = [i / r for i in range(1, r)]
    cuts = (
        counts.groupBy("category_name")
        .agg(
            F.percentile_approx("rental_count", fractions, accuracy).alias("_cuts"),
            F.count(F.lit(1)).alias("_n"),
        )
        .persist()
    )
    small = cuts.count() <= broadcast_limit
    joined = counts.join(F.broadcast(cuts) if small else cuts, "category_name")
    below = F.size(F.filter("_cuts", lambda c: c < F.col("rental_count"))).cast("bigint")
    n = F.col("_n")
    m2 = F.floor((F.lit(2) * n * (F.lit(r) - below) + F.lit(r)) / F.lit(2 * r))
    pct = F.floor((m2 * 100 + n - 1) / n)
    clamped = F.greatest(F.lit(1), F.least(F.lit(100), pct)).cast("bigint")
    return joined.withColumn("percentile", clamped).drop("_cuts", "_n")


def approx_top_category_percentile(spark: SparkSession, lake: str) -> DataFrame:
    """Estimated top-percent standing of every customer in every category they
    rented from, without sorting or shuffling the customers of a category."""
    return approx_percentiles_of(RentalAnalysis.from_lake(spark, lake).counts).select(*PERCENTILE_COLUMNS)


def top_category_insights(spark: SparkSession, lake: str) -> DataFrame:
    """Per customer: top category, its count, difference from average, percentile."""
    return top_insights_of(RentalAnalysis.from_lake(spark, lake).ranks)


def second_category_insights(spark: SparkSession, lake: str) -> DataFrame:
    """Per customer: second category, its count and share of all their rentals."""
    return second_insights_of(RentalAnalysis.from_lake(spark, lake).ranks)


def customer_insight_report(spark: SparkSession, lake: str, k: int = 3) -> DataFrame:
    """One row per customer: top and second category insights and film lists."""
    return customer_insight_report_of(RentalAnalysis.from_lake(spark, lake), k)


def customer_insight_report_of(analysis: RentalAnalysis, k: int = 3) -> DataFrame:
    """The customer report from an analysis's staged steps.

    The insight rows of the first two categories and the recommendation rows
    are unioned and folded in one aggregation keyed on the customer, so the
    report costs one shuffle and a null customer stays one customer.
    """
    insights = category_insights_of(analysis.ranks).where(F.col("category_rank") <= 2)
    recs = analysis.recommendations(k, top_categories=2).select(
        "customer_id", "category_rank", F.struct("reco_rank", "film_id").alias("_film")
    )
    rows = insights.withColumn("_film", F.lit(None).cast("struct<reco_rank:bigint,film_id:bigint>")).unionByName(
        recs, allowMissingColumns=True
    )
    is_info = F.col("_film").isNull()

    def info(rank: int, column: str):
        return F.max(F.when(is_info & (F.col("category_rank") == rank), F.col(column)))

    def films(rank: int):
        picked = F.collect_list(F.when(~is_info & (F.col("category_rank") == rank), F.col("_film")))
        return F.transform(F.sort_array(picked), lambda s: s["film_id"])

    out = rows.groupBy("customer_id").agg(
        info(1, "category_name").alias("top_category"),
        info(1, "rental_count").alias("top_count"),
        info(1, "average_comparison").alias("average_comparison"),
        info(1, "percentile").alias("percentile"),
        films(1).alias("top_films"),
        info(2, "category_name").alias("second_category"),
        info(2, "rental_count").alias("second_count"),
        info(2, "total_share").alias("total_share"),
        films(2).alias("_second_films"),
    )
    return out.withColumn(
        "second_films", F.when(F.col("second_category").isNotNull(), F.col("_second_films"))
    ).drop("_second_films")
