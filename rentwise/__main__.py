"""Command line: run one job over a lake folder and write its result.

    python -m rentwise <job> <lake folder> <output folder> [--master local[8]]
    python -m rentwise --list
    python -m rentwise all_reports <lake folder> <output folder>

``all_reports`` writes every recommendation, insight and chart result,
computing the shared steps once.

The result is written as Parquet to the output folder (replaced if present).
"""

from __future__ import annotations

import argparse
import sys

from rentwise.plans import (
    bundle,
    catalog,
    dashboard,
    insights,
    lake_checks,
    landing,
    messages,
    operations,
    recommend,
    scoring,
    similar,
    stores,
    warehouse,
)
from rentwise.session import build_session

JOBS = {
    "category_recommendations_ranked": recommend.category_recommendations_ranked,
    "top_two_category_recommendations": recommend.top_two_category_recommendations,
    "complete_joint_dataset": recommend.complete_joint_dataset,
    "category_ranks": recommend.category_ranks,
    "film_counts": recommend.film_counts,
    "top_films_per_category": recommend.top_films_per_category,
    "customer_insight_report": insights.customer_insight_report,
    "top_category_insights": insights.top_category_insights,
    "second_category_insights": insights.second_category_insights,
    "top_category_percentile": insights.top_category_percentile,
    "approx_top_category_percentile": insights.approx_top_category_percentile,
    "category_share_chart": dashboard.category_share_chart,
    "category_rank_chart": dashboard.category_rank_chart,
    "recommendations_preview": dashboard.recommendations_preview,
    "customer_rental_summary": catalog.customer_rental_summary,
    "category_popularity": catalog.category_popularity,
    "film_popularity_with_stock": catalog.film_popularity_with_stock,
    "store_rental_counts": catalog.store_rental_counts,
    "actor_rental_counts": catalog.actor_rental_counts,
    "never_rented_films": catalog.never_rented_films,
    "open_rentals": catalog.open_rentals,
    "overdue_rentals": operations.overdue_rentals,
    "monthly_category_trend": operations.monthly_category_trend,
    "store_category_mix": operations.store_category_mix,
    "return_duration_by_category": operations.return_duration_by_category,
    "approx_distinct_customers_per_film": scoring.approx_distinct_customers_per_film,
    "approx_heavy_hitter_films": scoring.approx_heavy_hitter_films,
    "implicit_feedback_film_recommendations": scoring.implicit_feedback_film_recommendations,
    "customer_retention": catalog.customer_retention,
    "recommendation_backtest": recommend.recommendation_backtest,
    "similar_films": similar.similar_films,
    "store_revenue_by_month": stores.store_revenue_by_month,
    "film_stock_shortages": stores.film_stock_shortages,
    "load_rental_warehouse": warehouse.load_rental_warehouse,
    "constraint_violations": lake_checks.constraint_violations,
    "table_row_counts": lake_checks.table_row_counts,
    "duplicate_rows_report": lake_checks.duplicate_rows_report,
    "orphan_rentals": lake_checks.orphan_rentals,
    "topic_offset_ranges": lake_checks.topic_offset_ranges,
    "quarantine_rejected_messages": messages.quarantine_rejected_messages,
    "publish_lake_tables": messages.publish_lake_tables,
    "ingest_all_topics": landing.ingest_all_topics,
    "recommendations_from_messages": landing.recommendations_from_messages,
    "recommendation_changes": landing.recommendation_changes,
    "refresh_lake_from_log": landing.refresh_lake_from_log,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rentwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("lake", nargs="?", help="lake folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted([*JOBS, "all_reports"])))
        return 0
    if (args.job not in JOBS and args.job != "all_reports") or not args.lake or not args.output:
        parser.error("give a known job, a lake folder and an output folder")
    spark = build_session(args.master)
    if args.job == "all_reports":
        for name, path in sorted(bundle.write_reports(spark, args.lake, args.output).items()):
            print(f"{name}\t{path}")
        return 0
    JOBS[args.job](spark, args.lake).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
