"""Column expressions that encode rows as JSON messages and decode them back.

Decoding follows the source system's conventions: every value travels as
text (a JSON string, or occasionally a JSON number), an empty string means
null, absent fields are null and extra fields are ignored.  Each column is
then typed by the registry:

* ``bigint`` / ``int``: an integer literal that fits the type;
* ``decimal(5,2)``: a number that fits exactly (``2.999`` is refused, not
  rounded);
* ``timestamp``: ``yyyy-MM-dd HH:mm:ss``, read without time zone.  A fraction of
  up to six digits is refused unless ``fractions`` is set, as it is for CSV files;
  set it to replay tables that were published from the lake.

A value that is present, non-empty and not a valid literal rejects the whole
record with reason ``cast``; a payload that is null, empty, not UTF-8 or not
exactly one JSON object is rejected as ``malformed``.  Everything is built from Spark
SQL functions, so decoding stays inside generated code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise import registry

END = "_end_of_payload"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
FRACTION_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
REJECT_MALFORMED = "malformed"
REJECT_CAST = "cast"


def text_schema(fields: list[str]) -> T.StructType:
    """``fields`` as strings, plus the end mark."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in [*fields, END]])


def framed(value: Column) -> Column:
    """A payload as the first of two array elements, the second being an end mark; null if it is empty or not UTF-8.

    The JSON parser stops at the end of an object and ignores what follows it.
    In the frame, text after the object breaks the array or moves the mark.
    """
    text = value.cast("string")
    usable = value.isNotNull() & (F.length(value) > 0) & F.is_valid_utf8(text)
    return F.when(usable, F.concat(F.lit("["), text, F.lit(f',{{"{END}":"1"}}]')))


def is_whole(parsed: Column) -> Column:
    """Whether a parsed frame held exactly one object."""
    return F.coalesce((F.size(parsed) == 2) & F.get(parsed, 0).isNotNull() & (F.get(parsed, 1)[END] == "1"), F.lit(False))


def empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def typed(text: Column, dtype: T.DataType, fractions: bool = False) -> tuple[Column, Column]:
    """``(value, ok)``: ``text`` cast to ``dtype`` and whether the cast is valid.

    ``text`` is already null for absent and empty values; those are valid.
    """
    if isinstance(dtype, T.StringType):
        return text, F.lit(True)
    if isinstance(dtype, T.TimestampNTZType):
        value = F.when(text.rlike(FRACTION_PATTERN if fractions else TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    elif isinstance(dtype, T.DecimalType):
        narrow = text.try_cast(dtype)
        wide = text.try_cast(T.DecimalType(38, 18))
        value = F.when(narrow == wide, narrow)
    else:
        value = text.try_cast(dtype)
    return value, text.isNull() | value.isNotNull()


def conform(texts: DataFrame, name: str, keep: list[str] | None = None, fractions: bool = False) -> DataFrame:
    """Type a frame of text columns by the registry schema of ``name``.

    ``texts`` holds one string column per input field of the table (absent
    fields may be missing).  Returns the typed columns, the columns named in
    ``keep`` unchanged, and ``_reject``: null for a valid row, else the reason.
    Aliases fill a column in order (the category name may arrive as
    ``last_name`` or ``first_name``).  ``fractions`` allows fractional seconds.
    """
    spec = registry.table(name)

    def field(c: str) -> Column:
        return empty_to_null(F.col(c)) if c in texts.columns else F.lit(None).cast("string")

    cols, oks = [], []
    for c, dtype in spec.columns:
        text = F.coalesce(field(c), *[field(a) for a in spec.aliases.get(c, ())])
        value, ok = typed(text, dtype, fractions)
        cols.append(value.alias(c))
        oks.append(ok)
    all_ok = reduce(lambda a, b: a & b, oks)
    prior = F.col("_reject") if "_reject" in texts.columns else F.lit(None).cast("string")
    reject = F.coalesce(prior, F.when(~all_ok, F.lit(REJECT_CAST)))
    return texts.select(*(keep or []), *cols, reject.alias("_reject"))


def parse_once(messages: DataFrame, keep: list[str], parsed: Column) -> DataFrame:
    """``keep`` plus the parsed payload as column ``_p``, parsed once per record.

    A filter on anything derived from ``_p`` (such as the reject reason) would
    otherwise be pushed below the projection that parses it, with the parse
    inlined once per field the filter reads.  Producing ``_p`` from a
    one-element ``inline`` makes it generator output, which filters are not
    pushed beneath.
    """
    return messages.select(*keep, F.inline(F.array(F.struct(parsed.alias("_p")))))


def payload_texts(messages: DataFrame, fields: list[str], keep: list[str]) -> DataFrame:
    """The payloads' ``fields`` as text, with ``_reject`` set where a payload is malformed."""
    parsed = F.from_json(framed(F.col("value")), T.ArrayType(text_schema(fields)), {"mode": "PERMISSIVE"})
    staged = parse_once(messages, keep, parsed)
    payload = F.get("_p", 0)
    return staged.select(*keep, *[payload[c].alias(c) for c in fields], F.when(~is_whole(F.col("_p")), F.lit(REJECT_MALFORMED)).alias("_reject"))


def decode(messages: DataFrame, name: str, keep: list[str] | None = None, fractions: bool = False) -> DataFrame:
    """Decode message payloads of topic ``name`` into typed rows with ``_reject``.

    ``messages`` has a binary ``value`` column; ``keep`` names envelope
    columns to carry along.
    """
    texts = payload_texts(messages, registry.table(name).input_fields, keep or [])
    return conform(texts, name, keep, fractions)


def valid(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("_reject").isNull()).drop("_reject")


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("_reject").isNotNull())


def encode(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A JSON object of ``columns`` as UTF-8 bytes, every value a JSON string.

    Nulls become empty strings, as the source system sends them.
    """
    cols = columns or df.columns
    return F.to_json(F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in cols])).cast(
        "binary"
    )


def is_json_object(value: Column) -> Column:
    """Whether a binary payload is UTF-8 text holding exactly one JSON object."""
    return is_whole(F.from_json(framed(value), "array<map<string,string>>"))


def reject_reasons(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Classify records of all topics: ``reason`` is null for a valid record, else ``malformed`` or ``cast``.

    ``keep`` includes ``topic``.  Each payload is parsed once, with the fields of all topics.  A
    field means the same in every table, so each typed field is checked once too, and
    sets its bit if it fails; the topic then says which bits matter.
    """
    fields = list(dict.fromkeys(f for spec in registry.TABLES.values() for f in spec.input_fields))
    checks: dict[tuple, int] = {}
    matters = F.lit(0).cast("long")
    for name, spec in registry.TABLES.items():
        bits = 0
        for column, dtype in spec.columns:
            if not isinstance(dtype, T.StringType):
                bits |= 1 << checks.setdefault(((column, *spec.aliases.get(column, ())), dtype), len(checks))
        matters = F.when(F.col("topic") == name, F.lit(bits).cast("long")).otherwise(matters)
    texts = payload_texts(messages, fields, keep)
    failed = F.lit(0).cast("long")
    for (names, dtype), bit in checks.items():
        _, ok = typed(F.coalesce(*[empty_to_null(F.col(n)) for n in names]), dtype)
        failed = failed + F.when(ok, F.lit(0).cast("long")).otherwise(F.lit(1 << bit).cast("long"))
    reason = F.coalesce("_reject", F.when(failed.bitwiseAND(matters) != 0, F.lit(REJECT_CAST)))
    return texts.select(*keep, reason.alias("reason"))
