"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may hold to be broadcast to every task (a few megabytes for
# the narrow tables this is used on).
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows
    (default :data:`BROADCAST_ROW_LIMIT`).

    The row count is measured (one small job), so the broadcast never grows
    with the data beyond the limit; above it the join stays a shuffle join.
    Marking the side up front keeps the other, large side from being
    shuffled at all, which adaptive execution alone cannot promise.
    """
    limit = BROADCAST_ROW_LIMIT if max_rows is None else max_rows
    return F.broadcast(df) if df.count() <= limit else df


def left_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Left join on a whole-number ``key`` in which rows without a key do not all meet in one task.

    They match nothing, so a second key spreads them.  It is the same for all other
    rows, but computed from the key: a constant would be taken out of the join's keys.
    """
    same = F.pmod(F.col(key), F.lit(1).cast("long"))
    spread = F.coalesce(same, F.pmod(F.xxhash64(*df.columns), F.lit(1000)))
    return df.withColumn("_spread", spread).join(other.withColumn("_spread", same), [key, "_spread"], "left").drop("_spread")
