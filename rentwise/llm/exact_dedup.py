"""Exact duplicates through a minimal perfect hash over historical digests.

Texts are equal when they are identical after deleting ``[\\x20\\x09-\\x0D]``.
The corpus arrives in two loads.  The distinct digests of the first load, the
history, are indexed by a minimal perfect hash: every digest owns one slot of a
dense table, and the slot holds the full digest, the place of the row that
stays (its winner) and the number of copies.  The distinct digests of the second load are
looked up there.  A hash gives some slot to every digest, so the digest in the
slot is compared byte by byte; members join the slot's group, nonmembers form
groups of their own.

Both loads are reduced to one row per distinct digest before they are shuffled,
so the number of copies of a text never decides how much a task holds.  The
index is cut into shards by digest, each of about ``SHARD_DIGESTS`` slots.

Defined cases: a null text counts as empty; all texts without a visible
character are equal; of equal rows with equal length and id the first stored
one stays; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.tables import ROW, documents, numbered
from rentwise.llm.text import mix
from rentwise.sources.lake import stage

SHARD_DIGESTS = 50_000
SLOTS = "shard long, levels array<binary>, digests binary, rows binary, points binary, ids binary, sizes binary"
GROUPS = "digest binary, keep_row long, keep_id long, group_size long"


def digests(docs: DataFrame) -> DataFrame:
    """Per row: its number, id, code points and the SHA-256 of its text without white space."""
    text = F.coalesce("text", F.lit(""))
    bare = F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", "")
    return numbered(docs).select(
        ROW, F.col("doc_id").cast("long").alias("doc_id"), F.length(text).cast("long").alias("points"), F.unhex(F.sha2(bare, 256)).alias("digest")
    )


def distinct_groups(rows: DataFrame, shards: int) -> DataFrame:
    """One row per digest: the row that stays, how many there are, and the digest's shard."""
    best = F.min(F.struct((-F.col("points")).alias("minus_points"), "doc_id", ROW)).alias("best")
    groups = rows.groupBy("digest").agg(best, F.count(F.lit(1)).alias("size"))
    return groups.select(
        F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard"), "digest",
        F.col(f"best.{ROW}").alias("row"), (-F.col("best.minus_points")).alias("points"), F.col("best.doc_id").alias("id"), "size",
    )


def _words(digest: np.ndarray) -> np.ndarray:
    """Digests of 32 bytes as rows of four integers."""
    return np.frombuffer(b"".join(digest), dtype="<u8").reshape(-1, 4)


def _place(words: np.ndarray, level: int, bits: int) -> np.ndarray:
    return (mix(words[:, level % 4] + np.uint64(level * 0x9E3779B9)) % np.uint64(bits)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> list[bytes]:
    """Bit arrays, one per level: a digest's bit is set on the first level where it shares its place with no other."""
    levels, left = [], words
    while len(left):
        bits = max(8, -(-len(left) * 2 // 8) * 8)
        at = _place(left, len(levels), bits)
        alone = np.bincount(at, minlength=bits) == 1
        levels.append(np.packbits(alone).tobytes())
        left = left[~alone[at]]
    return levels


def slots_of(words: np.ndarray, levels: list[bytes]) -> np.ndarray:
    """Each digest's slot: the rank of its bit among all set bits; -1 if no level holds one."""
    slot, left, before = np.full(len(words), -1), np.arange(len(words)), 0
    for level, packed in enumerate(levels):
        held = np.unpackbits(np.frombuffer(packed, dtype=np.uint8))
        at = _place(words[left], level, len(held))
        hit = held[at] == 1
        slot[left[hit]] = before + np.cumsum(held, dtype=np.int64)[at[hit]] - 1
        before += int(held.sum())
        left = left[~hit]
    return slot


def _index_shard(group: pd.DataFrame) -> pd.DataFrame:
    words = _words(group["digest"].to_numpy())
    levels = perfect_hash(words)
    order = np.argsort(slots_of(words, levels))
    ids = group["id"].astype("Int64").fillna(NULL_ID).to_numpy(dtype="<i8")
    packed = [words[order].tobytes(), *(np.ascontiguousarray(x[order], dtype="<i8").tobytes() for x in (group["row"].to_numpy(), group["points"].to_numpy(), ids, group["size"].to_numpy()))]
    return pd.DataFrame([[group["shard"].iloc[0], levels, *packed]], columns=["shard", "levels", "digests", "rows", "points", "ids", "sizes"])


#: Stands for a null id in packed slots; it sorts first, as null does.
NULL_ID = -(2**63)


def build_index(history: DataFrame) -> DataFrame:
    """The perfect-hash index over distinct digests, one row per shard."""
    return history.groupBy("shard").applyInPandas(_index_shard, SLOTS)


def _look_up(new: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """All groups of a shard after a load: the slots with what the load adds to them, then the nonmembers."""
    ids = new["id"].astype("Int64").fillna(NULL_ID).to_numpy(dtype="int64")
    fresh = pd.DataFrame({"minus": -new["points"].to_numpy(dtype="int64"), "id": ids, "row": new["row"].to_numpy(dtype="int64"), "size": new["size"].to_numpy(dtype="int64")})
    digest = new["digest"].to_numpy()
    if len(index):
        shard = index.iloc[0]
        rows, points, old_ids, sizes = (np.frombuffer(shard[c], dtype="<i8") for c in ("rows", "points", "ids", "sizes"))
        held = np.frombuffer(shard["digests"], dtype="<u8").reshape(-1, 4)
        old = pd.DataFrame({"minus": -points, "id": old_ids, "row": rows, "size": sizes})
        words = _words(digest)
        slot = slots_of(words, list(shard["levels"])) if len(words) else np.zeros(0, np.int64)
        member = (slot >= 0) & (held[slot] == words).all(axis=1)
        at = slot[member]
        both = old.iloc[at].reset_index(drop=True)
        more = fresh[member].reset_index(drop=True)
        better = (more["minus"] < both["minus"]) | (more["minus"] == both["minus"]) & ((more["id"] < both["id"]) | (more["id"] == both["id"]) & (more["row"] < both["row"]))
        merged = both.where(~better, more)
        merged["size"] = both["size"] + more["size"]
        old.iloc[at] = merged.to_numpy()
        raw = held.tobytes()
        digest = np.array([*(raw[i : i + 32] for i in range(0, len(raw), 32)), *digest[~member]], dtype=object)
        fresh = pd.concat([old, fresh[~member]], ignore_index=True)
    keep_id = fresh["id"].astype("Int64").mask(fresh["id"] == NULL_ID)
    return pd.DataFrame({"digest": digest, "keep_row": fresh["row"], "keep_id": keep_id, "group_size": fresh["size"]})


def groups_after_load(new: DataFrame, index: DataFrame) -> DataFrame:
    """Look the new load's distinct digests up in the index; all groups, old and new."""
    return new.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(_look_up, GROUPS)


def duplicate_groups(docs: DataFrame, historical: Column | None = None) -> DataFrame:
    """Per row of ``docs``: the row that stays of its group, the group's size, and whether it is the one.

    ``historical`` marks the rows of the first load (by default half of them, by a hash of the id).
    """
    first = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0 if historical is None else historical
    rows = stage(digests(docs).withColumn("first", F.coalesce(first, F.lit(False))), "digests")
    shards = max(1, -(-rows.count() // SHARD_DIGESTS))
    index = stage(build_index(distinct_groups(rows.where("first"), shards)), "digest-index")
    groups = groups_after_load(distinct_groups(rows.where("not first"), shards), index)
    return rows.join(groups, "digest").withColumn("kept", F.col(ROW) == F.col("keep_row"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: which document of its group of equal texts stays."""
    found = duplicate_groups(documents(spark, folder))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    kept = duplicate_groups(docs).where("kept").select(ROW)
    return numbered(docs).join(kept, ROW, "left_semi").select(*docs.columns)


