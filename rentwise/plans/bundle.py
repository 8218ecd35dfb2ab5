"""All recommendation reports from one analysis.

The shared steps (current rows, the customer-film aggregate, category ranks
and film positions) are computed and staged once; every report then reads
them.  Each result is written under ``<output>/<name>``, and the staged
tables are deleted once all results are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentwise.plans import dashboard, insights
from rentwise.plans.recommend import RentalAnalysis
from rentwise.sources import lake as lake_io


def reports_of(analysis: RentalAnalysis, recs: DataFrame, k: int = 3) -> dict[str, DataFrame]:
    """Every report besides the recommendations themselves, given the stored
    recommendation table ``recs``."""
    ranks = analysis.ranks
    return {
        "top_two_category_recommendations": analysis.recommendations(k, top_categories=2),
        "category_ranks": ranks.drop("watched_films"),
        "film_counts": analysis.films,
        "total_counts": insights.total_counts_of(ranks),
        "average_category_count": insights.average_counts_of(ranks),
        "top_category_insights": insights.top_insights_of(ranks),
        "second_category_insights": insights.second_insights_of(ranks),
        "customer_insight_report": insights.customer_insight_report_of(analysis, k),
        "category_share_chart": dashboard.category_share_of(recs),
        "category_rank_chart": dashboard.category_rank_chart_of(recs),
    }


def write_reports(spark: SparkSession, lake: str, output: str, k: int = 3) -> dict[str, str]:
    """Write every report of ``lake`` under ``output``; returns name -> path."""
    analysis = RentalAnalysis.from_lake(spark, lake)
    recs_path = f"{output}/category_recommendations_ranked"
    stored = lake_io.materialize(analysis.recommendations(k), recs_path)
    paths = {"category_recommendations_ranked": recs_path}
    for name, df in reports_of(analysis, stored, k).items():
        df.write.mode("overwrite").parquet(f"{output}/{name}")
        paths[name] = f"{output}/{name}"
    analysis.release(spark)
    return paths
