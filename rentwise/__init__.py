"""rentwise: rental analytics on Spark.

Streams the rental message log into a typed Parquet lake, recommends unrented
films per customer and category, and computes the insights, dashboard
aggregates and lake checks around them.  Jobs live in :mod:`rentwise.plans`.
"""
