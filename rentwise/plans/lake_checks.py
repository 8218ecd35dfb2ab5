"""Load checks and maintenance of the lake: violations, counts, duplicates,
orphans, version merges and message-log positions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise import registry
from rentwise.operators import facts as fx
from rentwise.operators import quality
from rentwise.operators.merge import branch, replace_by_current
from rentwise.plans.sql_common import with_current
from rentwise.session import run_folder
from rentwise.sources import lake as lake_io
from rentwise.sources import topics


# Columns the orphan check reads per table, besides key and version.
ORPHAN_COLUMNS = {"rental": ["inventory_id"], "inventory": ["film_id"], "film": [], "category": []}


def _raw(spark: SparkSession, lake: str) -> dict[str, DataFrame]:
    return lake_io.read_tables(spark, lake, registry.TOPICS)


def constraint_violations(spark: SparkSession, lake: str) -> DataFrame:
    """Check the seven lake tables against their keys and text limits."""
    return quality.constraint_violations(_raw(spark, lake))


def table_row_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Row count of each landed lake table, zero for an empty table."""
    return quality.row_counts(_raw(spark, lake))


def duplicate_rows_report(spark: SparkSession, lake: str) -> DataFrame:
    """Per table: stored rows, distinct rows, distinct keys, keys with several versions."""
    parts = [quality.duplicate_summary(df, name) for name, df in _raw(spark, lake).items()]
    return reduce(DataFrame.unionByName, parts)


def orphan_rentals(spark: SparkSession, lake: str) -> DataFrame:
    """Current rentals that drop out of the recommendation join, with the first missing link."""
    t = fx.load_current(spark, lake, keep=ORPHAN_COLUMNS)
    return quality.orphan_rentals(t["rental"], t["inventory"], t["film"], t["film_category"], t["category"])


def merge_versions(spark: SparkSession, lake: str, name: str, into: str | None = None) -> DataFrame:
    """Replace table ``name`` by its current state (newest row per key) and return it.

    By default the lake's own table is replaced.  With ``into``, a new lake in that
    folder gets the new table, and ``lake`` stays as it is.  Merging again changes nothing.
    """
    target = branch(spark, lake, into) if into else lake
    replace_by_current(spark, target, [name])
    return lake_io.read_table(spark, target, name)


def _merge_job(name: str):
    def job(spark: SparkSession, lake: str) -> DataFrame:
        return merge_versions(spark, lake, name, f"{run_folder(spark, f'merge-{name}')}/lake")

    job.__name__ = f"merge_{name}_versions"
    job.__doc__ = f"Collapse the lake {name} table to one current row per key, the newest version."
    return job


merge_rental_versions = _merge_job("rental")
merge_film_versions = _merge_job("film")
merge_inventory_versions = _merge_job("inventory")


def topic_offset_ranges(spark: SparkSession, lake: str) -> DataFrame:
    """Per topic partition of the message log: records, offset and send-time ranges."""
    log = topics.read_log(spark, topics.log_path(lake))
    return log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


# -- the same results in plain SQL -------------------------------------------


def _limits_sql() -> str:
    parts = []
    for name, spec in registry.TABLES.items():
        key_cols = list(spec.key)
        kt = "CASE WHEN " + " OR ".join(f"{k} IS NULL" for k in key_cols) + " THEN NULL ELSE " + (
            " || ',' || ".join(f"CAST({k} AS VARCHAR)" for k in key_cols)
        ) + " END"
        for k in key_cols:
            parts.append(
                f"SELECT '{name}' AS table_name, 'null_key' AS violation, '{k}' AS column_name, "
                f"NULL::VARCHAR AS key_value, count(*) AS rows FROM {name} WHERE {k} IS NULL HAVING count(*) > 0"
            )
        nn = " AND ".join(f"{k} IS NOT NULL" for k in key_cols)
        parts.append(
            f"SELECT '{name}', 'duplicate_key', '{','.join(key_cols)}', {kt}, count(*) FROM {name} "
            f"WHERE {nn} GROUP BY {', '.join(key_cols)} HAVING count(*) > 1"
        )
        for c in spec.string_columns:
            parts.append(
                f"SELECT '{name}', 'too_long', '{c}', {kt} AS kv, count(*) FROM {name} "
                f"WHERE length({c}) > {spec.text_limit(c)} GROUP BY kv"
            )
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _limits_sql()

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n}" for n in registry.TOPICS
)

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {', '.join(s.key)} FROM {n})) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {', '.join(s.key)} FROM (SELECT DISTINCT * FROM {n})
                              GROUP BY ALL HAVING count(*) > 1)) AS versioned_keys"""
    for n, s in registry.TABLES.items()
)

ORPHAN_RENTALS_SQL = f"""WITH {with_current("rental", "inventory", "film", "film_category", "category", keep=ORPHAN_COLUMNS)}
SELECT r.rental_id, r.inventory_id,
    CASE WHEN i.inventory_id IS NULL THEN 'no_inventory'
         WHEN f.film_id IS NULL THEN 'no_film'
         ELSE 'no_category' END AS reason
FROM rental_cur r
LEFT JOIN inventory_cur i ON r.inventory_id = i.inventory_id
LEFT JOIN film_cur f ON i.film_id = f.film_id
WHERE NOT EXISTS (
    SELECT 1 FROM film_category_cur fc JOIN category_cur c ON fc.category_id = c.category_id
    WHERE fc.film_id = f.film_id)"""

MERGE_RENTAL_VERSIONS_SQL = f"WITH {with_current('rental')} SELECT * FROM rental_cur"
MERGE_FILM_VERSIONS_SQL = f"WITH {with_current('film')} SELECT * FROM film_cur"
MERGE_INVENTORY_VERSIONS_SQL = f"WITH {with_current('inventory')} SELECT * FROM inventory_cur"

TOPIC_OFFSET_RANGES_SQL = """SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM topic_messages GROUP BY topic, "partition\""""
