"""Current rows: collapse landed rows to one row per key, the newest version.

The loader lands rows at least once, so a table may hold exact repeats and
several versions of a key.  The newest version is the one with the greatest
``last_update``; a null ``last_update`` loses to any value.  Among distinct
rows tied on it, the tie is broken by the remaining columns, so a rerun keeps
the same row.

The plan is a ``row_number() = 1`` filter, which Spark runs as a partial
``WindowGroupLimit`` before the shuffle and a final one after it: every map
task already keeps one row per key, so a key with very many versions costs
no more shuffle than a key with one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise import registry


def latest_per_key(
    df: DataFrame, key: list[str] | tuple[str, ...], version: str = "last_update", keep: list[str] | None = None
) -> DataFrame:
    """One row per distinct ``key`` (null is one value): the newest version.

    With ``keep``, only the key, the version and those columns are kept, and
    ties are broken on them alone: the result stays the same on every run,
    and the scan reads only the columns the caller needs.
    """
    if keep is not None:
        df = df.select(*key, version, *[c for c in keep if c not in key and c != version])
    rest = [c for c in df.columns if c not in key and c != version]
    order = [F.col(version).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def current_rows(df: DataFrame, name: str, keep: list[str] | None = None) -> DataFrame:
    """Current rows of lake table ``name``.

    Versioned tables keep the newest row per key.  Link tables
    (``film_category``, ``film_actor``) have no versions: each distinct pair
    counts once, and the result holds just the pair columns.
    """
    spec = registry.table(name)
    if spec.version is None:
        return link_pairs(df, name)
    return latest_per_key(df, list(spec.key), spec.version, keep)


def link_pairs(df: DataFrame, name: str) -> DataFrame:
    """Distinct pairs of a link table, without their timestamps."""
    return df.select(*registry.table(name).identity).distinct()
