"""The seven rental lake tables: columns, types, keys, text limits and event time.

One registry feeds every consumer: the message decoder and CSV loader type
columns by it, the quality checks read keys and limits from it, and the lake
writer creates tables from it.  Nothing else in the package spells out a
table's columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Table:
    """Schema and constraints of one lake table."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    # Alternative field names accepted on input, in order of preference after
    # the column's own name.
    aliases: dict[str, tuple[str, ...]] = field(default_factory=dict)
    # Column holding event time (used by watermarks).
    event_time: str = "last_update"
    # Column deciding which of several versions of a key is the newest.
    version: str | None = "last_update"

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]

    @property
    def string_columns(self) -> list[str]:
        return [c for c, t in self.columns if isinstance(t, T.StringType)]

    def text_limit(self, column: str) -> int:
        return LONG_TEXT_LIMIT if column in LONG_TEXT_COLUMNS else TEXT_LIMIT

    @property
    def identity(self) -> tuple[str, ...]:
        """Columns that tell one current row from another: the key, or both ids of a link table."""
        return self.key if self.version else tuple(c for c in self.names if c != "last_update")

    @property
    def input_fields(self) -> list[str]:
        """Every field name the decoder reads: columns first, then aliases."""
        out = list(self.names)
        for alts in self.aliases.values():
            out.extend(a for a in alts if a not in out)
        return out


BIGINT = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(5, 2)

# Character limits of the source database's text columns: description and
# fulltext hold up to 1,000 characters, every other text column up to 100.
LONG_TEXT_COLUMNS = ("description", "fulltext")
LONG_TEXT_LIMIT = 1000
TEXT_LIMIT = 100

ACTOR = Table(
    "actor",
    (("actor_id", BIGINT), ("first_name", TEXT), ("last_name", TEXT), ("last_update", TS)),
    key=("actor_id",),
)
CATEGORY = Table(
    "category",
    (("category_id", BIGINT), ("name", TEXT), ("last_update", TS)),
    key=("category_id",),
    # The source sends the category's text under any of these three names.
    aliases={"name": ("last_name", "first_name")},
)
FILM = Table(
    "film",
    (
        ("film_id", BIGINT),
        ("title", TEXT),
        ("description", TEXT),
        ("release_year", INT),
        ("language_id", BIGINT),
        ("original_language_id", BIGINT),
        ("rental_duration", INT),
        ("rental_rate", MONEY),
        ("length", INT),
        ("replacement_cost", MONEY),
        ("rating", TEXT),
        ("last_update", TS),
        ("special_features", TEXT),
        ("fulltext", TEXT),
    ),
    key=("film_id",),
)
FILM_ACTOR = Table(
    "film_actor",
    (("actor_id", BIGINT), ("film_id", BIGINT), ("last_update", TS)),
    key=("actor_id", "film_id"),
    version=None,
)
FILM_CATEGORY = Table(
    "film_category",
    (("film_id", BIGINT), ("category_id", BIGINT), ("last_update", TS)),
    key=("film_id",),
    version=None,
)
INVENTORY = Table(
    "inventory",
    (("inventory_id", BIGINT), ("film_id", BIGINT), ("store_id", BIGINT), ("last_update", TS)),
    key=("inventory_id",),
)
RENTAL = Table(
    "rental",
    (
        ("rental_id", BIGINT),
        ("rental_date", TS),
        ("inventory_id", BIGINT),
        ("customer_id", BIGINT),
        ("return_date", TS),
        ("staff_id", BIGINT),
        ("last_update", TS),
    ),
    key=("rental_id",),
    event_time="rental_date",
)

TABLES: dict[str, Table] = {
    t.name: t for t in (ACTOR, CATEGORY, FILM, FILM_ACTOR, FILM_CATEGORY, INVENTORY, RENTAL)
}
TOPICS: tuple[str, ...] = tuple(TABLES)

# Kafka record shape, as Spark's Kafka source produces it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampNTZType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)


def table(name: str) -> Table:
    """Look up a table; an unknown name is an error, never a silent default."""
    try:
        return TABLES[name]
    except KeyError:
        raise ValueError(f"unknown table or topic {name!r}; expected one of {sorted(TABLES)}") from None
