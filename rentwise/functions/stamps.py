"""Generated columns: record UUIDs and created_at stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

CREATED_AT_FORMAT = "%m/%d/%Y, %H:%M:%S"


def created_at_text(clock: dt.datetime) -> str:
    """``clock`` in UTC as ``MM/dd/yyyy, HH:mm:ss``."""
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=dt.timezone.utc)
    return clock.astimezone(dt.timezone.utc).strftime(CREATED_AT_FORMAT)


def with_created_at(value: Column, clock: dt.datetime | None = None) -> Column:
    """The JSON object in ``value`` with field ``created_at`` set from ``clock``.

    The object is parsed into a map of variants, so other fields keep their
    values and JSON types; an existing ``created_at`` is replaced.
    """
    stamp = created_at_text(clock or dt.datetime.now(dt.timezone.utc))
    fields = F.from_json(value.cast("string"), "map<string,variant>")
    kept = F.map_filter(fields, lambda k, v: k != F.lit("created_at"))
    stamped = F.map_concat(kept, F.create_map(F.lit("created_at"), F.parse_json(F.lit(f'"{stamp}"'))))
    return F.to_json(stamped)


def record_uuid(*cols: str) -> Column:
    """A version-4-shaped UUID derived from the record's identity.

    The 122 free bits come from SHA-256 of the identifying columns, so a
    replayed record gets the same key (an upsert on the keyed store keeps one
    copy), while distinct records get distinct keys.
    """
    h = F.sha2(F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]), 256)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.lower(
        F.concat(
            F.substring(h, 1, 8),
            F.lit("-"),
            F.substring(h, 9, 4),
            F.lit("-4"),
            F.substring(h, 14, 3),
            F.lit("-"),
            variant,
            F.substring(h, 18, 3),
            F.lit("-"),
            F.substring(h, 21, 12),
        )
    )
