"""Dashboard data: the two chart aggregates and a preview of the recommendation table.

Each takes the recommendation result (a DataFrame, or the stored table) and
aggregates it.  The metrics are sums of ``category_rank`` and of
``rental_counts``, as the dashboard defines them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.plans.recommend import recommendations

BAR_CHART_ROW_LIMIT = 10000
PREVIEW_ROWS = 10


def chart_data(
    df: DataFrame,
    group_by: list[str],
    metrics: dict[str, F.Column],
    order_by: list[F.Column] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """A chart's dataset: group, aggregate, order and cap the rows."""
    out = df.groupBy(*group_by).agg(*[m.alias(n) for n, m in metrics.items()])
    if order_by:
        out = out.orderBy(*order_by)
    if limit is not None:
        out = out.limit(limit)
    return out


def category_share_of(recs: DataFrame) -> DataFrame:
    """Pie data: sum of category_rank per category and each slice's share.

    The share divides by the total over the aggregated slices (one row per
    category), so the window that sums them sees a handful of rows.
    """
    slices = chart_data(recs, ["category_name"], {"sum_category_rank": F.sum("category_rank").cast("bigint")})
    return slices.withColumn(
        "share", F.col("sum_category_rank") * 100.0 / F.sum("sum_category_rank").over(Window.partitionBy())
    )


def category_rank_chart_of(recs: DataFrame) -> DataFrame:
    """Bar data: per category rank, sums of rank and popularity, largest popularity first."""
    return chart_data(
        recs,
        ["category_rank"],
        {
            "sum_category_rank": F.sum("category_rank").cast("bigint"),
            "sum_rental_counts": F.sum("rental_counts").cast("bigint"),
        },
        order_by=[F.col("sum_rental_counts").desc(), F.col("category_rank").asc()],
        limit=BAR_CHART_ROW_LIMIT,
    )


def preview_of(recs: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first rows of the recommendation table in a total order."""
    return recs.orderBy(
        F.col("customer_id").asc_nulls_first(),
        F.col("category_rank").asc(),
        F.col("reco_rank").asc(),
        F.col("film_id").asc(),
    ).limit(rows)


# -- jobs --------------------------------------------------------------------


def category_share_chart(spark: SparkSession, lake: str) -> DataFrame:
    """Pie-chart data over the recommendation result."""
    return category_share_of(recommendations(spark, lake))


def category_rank_chart(spark: SparkSession, lake: str) -> DataFrame:
    """Bar-chart data over the recommendation result."""
    return category_rank_chart_of(recommendations(spark, lake))


def recommendations_preview(spark: SparkSession, lake: str) -> DataFrame:
    """Ten rows of the recommendation result, for a quick look."""
    return preview_of(recommendations(spark, lake))
