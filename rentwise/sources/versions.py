"""Which files make up the current tables of a lake.

Replacing a table writes new files beside the old ones and then a new state file,
``<lake>/versions/state-<n>.json``.  The state with the highest number counts, so all
tables named in it switch at once, readers see the old rows until then, and a run that
stops half-way changes nothing.  One job at a time may replace tables of a lake.

A replaced table is split into parts by a hash of its key, and the state names each
part's folder, so a later merge rewrites only the parts it touches.  A lake without a
state file holds its tables where they were loaded and landed.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import SparkSession

from rentwise.sources.files import list_names, qualified, read_text, write_text

# Begins a path relative to the lake's own folder.
INSIDE = "lake:"


@dataclass(frozen=True)
class Part:
    """One part of a split table; a part without rows has no folder."""

    path: str = ""
    rows: int = 0


@dataclass(frozen=True)
class TableFiles:
    """Where the rows of one table lie."""

    landing: str  # streams add their batches here
    loose: tuple[str, ...] = ()  # rows as loaded, not yet split
    parts: tuple[Part, ...] = ()  # current rows, split by key
    aside: tuple[str, ...] = ()  # rows without a key, which no longer belong to the table

    @property
    def split_rows(self) -> int:
        return sum(part.rows for part in self.parts)


def _state_numbers(spark: SparkSession, lake: str) -> list[int]:
    names = list_names(spark, f"{lake}/versions")
    return sorted(int(n[6:-5]) for n in names if n.startswith("state-") and n.endswith(".json"))


def read_state(spark: SparkSession, lake: str) -> dict[str, TableFiles]:
    """The files of every table that the current state names."""
    numbers = _state_numbers(spark, lake)
    if not numbers:
        return {}

    def under(path: str) -> str:
        return f"{lake}/{path.removeprefix(INSIDE)}" if path.startswith(INSIDE) else path

    tables = json.loads(read_text(spark, f"{lake}/versions/state-{numbers[-1]:08d}.json"))
    return {
        name: TableFiles(
            under(t["landing"]), tuple(map(under, t["loose"])), tuple(Part(under(p["path"]), p["rows"]) for p in t["parts"]), tuple(map(under, t["aside"]))
        )
        for name, t in tables.items()
    }


def write_state(spark: SparkSession, lake: str, changed: dict[str, TableFiles]) -> None:
    """Switch the tables in ``changed`` to their new files, all at once.

    Paths inside the lake are kept relative to it, so a lake can be moved.
    """

    def inside(path: str) -> str:
        return INSIDE + path.removeprefix(f"{lake}/") if path.startswith(f"{lake}/") else path

    tables = {}
    for name, files in {**read_state(spark, lake), **changed}.items():
        parts = tuple(replace(p, path=inside(p.path)) for p in files.parts)
        tables[name] = asdict(TableFiles(inside(files.landing), tuple(map(inside, files.loose)), parts, tuple(map(inside, files.aside))))
    number = max(_state_numbers(spark, lake), default=0) + 1
    write_text(spark, f"{lake}/versions/state-{number:08d}.json", json.dumps(tables, indent=1))


def branched(spark: SparkSession, files: TableFiles, landing: str) -> TableFiles:
    """``files`` as read-only rows of another lake, which lands its own batches in ``landing``."""
    loose = tuple(qualified(spark, p) for p in (*files.loose, files.landing))
    parts = tuple(replace(p, path=p.path and qualified(spark, p.path)) for p in files.parts)
    return TableFiles(landing, loose, parts, tuple(qualified(spark, p) for p in files.aside))
