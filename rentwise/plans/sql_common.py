"""SQL building blocks for the plain-SQL statements of the reports.

Several modules keep a SQL statement beside their Spark code that states the same
result in the direct, unoptimised form.  The statements run on DuckDB over views
named after the lake tables, and the tests compare the two.

The current-row common table expressions are generated from the registry, so
the column lists and the tie-break order are the same as in
:mod:`rentwise.operators.current`.
"""

from __future__ import annotations

from rentwise import registry


def current_rows_cte(name: str, source: str | None = None, keep: list[str] | None = None) -> str:
    """``<name>_cur AS (...)``: current rows of ``name`` (read from ``source``,
    by default the table of that name) in SQL; with ``keep``, only those
    columns besides key and version, ties broken on them alone."""
    spec = registry.table(name)
    names = spec.names
    if keep is not None:
        names = [c for c in names if c in spec.key or c == spec.version or c in keep]
    cols = ", ".join(names)
    source = source or name
    if spec.version is None:
        pair = "film_id, category_id" if name == "film_category" else "actor_id, film_id"
        return f"{name}_cur AS (SELECT DISTINCT {pair} FROM {source})"
    rest = [c for c in names if c not in spec.key and c != spec.version]
    order = ", ".join([f"{spec.version} DESC NULLS LAST"] + [f"{c} ASC NULLS FIRST" for c in rest])
    keys = ", ".join(spec.key)
    return (
        f"{name}_cur AS (SELECT {cols} FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {keys} ORDER BY {order}) AS _rn FROM {source}) WHERE _rn = 1)"
    )


def with_current(*names: str, sources: dict[str, str] | None = None, keep: dict[str, list[str]] | None = None) -> str:
    return ",\n".join(current_rows_cte(n, (sources or {}).get(n), (keep or {}).get(n)) for n in names)


# -- decoding the message log in SQL -----------------------------------------

TIMESTAMP_PATTERN = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"


def _typed_sql(text: str, dtype) -> str:
    from pyspark.sql import types as T

    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.TimestampNTZType):
        return f"CASE WHEN regexp_full_match({text}, '{TIMESTAMP_PATTERN}') THEN TRY_CAST({text} AS TIMESTAMP) END"
    if isinstance(dtype, T.DecimalType):
        narrow = f"TRY_CAST({text} AS DECIMAL({dtype.precision},{dtype.scale}))"
        return f"CASE WHEN TRY_CAST({text} AS DECIMAL(38,18)) = {narrow} THEN {narrow} END"
    sql_type = "INTEGER" if isinstance(dtype, T.IntegerType) else "BIGINT"
    return f"CASE WHEN regexp_full_match({text}, '\\s*[+-]?\\d+\\s*') THEN TRY_CAST({text} AS {sql_type}) END"


def decoded_sql(topic: str, where: str = "TRUE") -> str:
    """A query decoding the records of ``topic`` in ``topic_messages``:
    envelope key, value, typed columns and ``_reject`` (null, 'malformed' or
    'cast'), by the same rules as :mod:`rentwise.functions.codec`."""
    spec = registry.table(topic)
    fields = ", ".join(
        f"CASE WHEN NOT _malformed THEN NULLIF(json_extract_string(_t, '$.\"{f}\"'), '') END AS \"f_{f}\""
        for f in spec.input_fields
    )
    typed, oks = [], []
    for c, dtype in spec.columns:
        text = "coalesce(" + ", ".join(f'"f_{a}"' for a in (c, *spec.aliases.get(c, ()))) + ")"
        value = _typed_sql(text, dtype)
        typed.append(f"{value} AS {c}")
        oks.append(f"({text} IS NULL OR ({value}) IS NOT NULL)")
    return f"""(WITH _src AS (
    SELECT topic, "partition", "offset", "timestamp", value, try(decode(value)) AS _t
    FROM topic_messages WHERE topic = '{topic}' AND ({where})
), _p AS (
    SELECT *, (_t IS NULL OR octet_length(value) = 0
               OR coalesce(CASE WHEN json_valid(_t) THEN json_type(_t) END, '') <> 'OBJECT') AS _malformed
    FROM _src
), _f AS (SELECT *, {fields} FROM _p)
SELECT topic, "partition", "offset", "timestamp", value, {", ".join(typed)},
       CASE WHEN _malformed THEN 'malformed' WHEN NOT ({" AND ".join(oks)}) THEN 'cast' END AS _reject
FROM _f)"""


def landed_sql(topic: str, where: str = "TRUE") -> str:
    """The valid records of ``topic`` as typed table rows."""
    cols = ", ".join(registry.table(topic).names)
    return f"(SELECT {cols} FROM {decoded_sql(topic, where)} WHERE _reject IS NULL)"
