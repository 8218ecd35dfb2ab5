"""Join facts to the version of a row that was in force when they happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.operators.current import latest_per_key

FROM, UNTIL = "_valid_from", "_valid_until"


def validity(rows: DataFrame, key: str, columns: list[str], version: str = "last_update") -> DataFrame:
    """Every version of ``rows`` with the time it was in force: from its own time until the next one's.

    The first version of a key also holds for all time before it, and a null time comes
    before any other.  Of several versions written at the same time one is kept.
    """
    versions = latest_per_key(rows.where(F.col(key).isNotNull()).select(key, version, *columns), [key, version], version)
    w = Window.partitionBy(key).orderBy(F.col(version).asc_nulls_first())
    since = F.when(F.row_number().over(w) > 1, F.col(version))
    return versions.select(key, *columns, since.alias(FROM), F.lead(version).over(w).alias(UNTIL))


def in_force(facts: DataFrame, time: str, rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``facts`` with ``columns`` of the version of ``key`` in force at ``time``.

    Facts without a time or a matching key drop out.  The join is on the key, and the
    time only chooses among its few versions.
    """
    versions = validity(rows, key, columns)
    held = (F.col(FROM).isNull() | (F.col(FROM) <= F.col(time))) & (F.col(UNTIL).isNull() | (F.col(time) < F.col(UNTIL)))
    return facts.where(F.col(time).isNotNull()).join(versions, key).where(held).drop(FROM, UNTIL)
