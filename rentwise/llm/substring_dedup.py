"""Removal of passages of 400 bytes and more that occur elsewhere.

A suffix array would put equal 400-byte prefixes next to each other; building
one over all bytes costs many times the corpus in shuffles.  This is the
difference-cover way to it, cut down to what equality needs:

1. **Sample.**  A difference cover is a sample of positions such that any two
   equal strings have a sampled position at the same offset.  Here the sampled
   position of a 400-byte string is that of its tuple of ``TUPLE`` bytes with
   the smallest hash, so equal strings agree on it wherever they lie, and one
   position in about 65 is sampled.
2. **Name.**  Sampled tuples are named by their hashes.  A name that occurs once
   rules out all strings around it, which leaves only passages that may repeat.
3. **Recurse on names.**  Neighbouring strings with the same sampled position
   form a segment, named by its whole text.  Segments with equal names repeat as
   a whole and are settled without looking at single positions.
4. **Merge the rest.**  The positions of the segments left, at the ends of
   repeated passages, are brought together by their 400-byte prefixes, and
   equal neighbours mark both as repeated.

Copies of a segment are counted before rows are shuffled and only one of each
goes on to step 4, so the number of copies of a text does not matter.  Names are
64-bit hashes.

Defined cases: a null text counts as empty; texts shorter than 400 bytes keep
every byte; repeated rows remove each other; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.tables import ROW, documents, numbered
from rentwise.llm.text import mix, text_buffer
from rentwise.sources.lake import stage

LENGTH = 400
TUPLE = 272
PIECE = 1 << 20
PLACE = np.uint64((1 << 21) - 1)
FILTER_BITS = 1 << 26
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(400).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Hashes:
    """Hashes of any substring of texts up to a given length."""

    def __init__(self) -> None:
        self.power = self.inverse = np.ones(1, np.uint64)

    def prepare(self, text: np.ndarray) -> None:
        if len(self.power) <= len(text):
            n = max(2 * len(self.power), len(text) + 1)
            for name, base in (("power", _BASE), ("inverse", pow(_BASE, -1, 2**64))):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(_VALUES[text] * self.power[: len(text)])))

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every window of ``width`` values."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def segments_of(text: np.ndarray, hashes: Hashes) -> Iterator[tuple[np.ndarray, ...]]:
    """(first start, last start, sampled name, name of the whole) of the segments of one text.

    Very long texts are read in overlapping pieces; a segment cut by a piece's end is just shorter.
    """
    for at in range(0, len(text) - LENGTH + 1, PIECE):
        part = text[at : at + PIECE + LENGTH - 1]
        hashes.prepare(part)
        names = hashes.of(slice(0, len(part) - TUPLE + 1), slice(TUPLE, len(part) + 1))
        ranked = (names & ~PLACE) | np.arange(len(names), dtype=np.uint64)  # of equal tuples the first one counts
        place = sliding_minimum(ranked, LENGTH - TUPLE + 1) & PLACE
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        last = np.append(first[1:], len(place)) - 1
        yield first + at, last + at, names[place[first].astype(np.int64)], hashes.of(first, last + LENGTH)


def segments(docs: DataFrame) -> DataFrame:
    schema = f"{ROW} long, first long, last long, name long, whole long"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for batch in batches:
            data, bounds = text_buffer(batch.column(1))
            rows, found = batch.column(0).to_numpy(), []
            for i in np.flatnonzero(np.diff(bounds) >= LENGTH):
                for part in segments_of(data[bounds[i] : bounds[i + 1]], hashes):
                    found.append((np.full(len(part[0]), rows[i]), *part))
            if found:
                columns = [pa.array(np.concatenate(c).view(np.int64)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    return docs.select(ROW, "text").mapInArrow(run, schema)


def with_text(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (a row per ``_row``) joined with the texts.

    A bitmap of fixed size keeps most other texts from being shuffled.
    """
    bit = F.pmod(F.xxhash64(ROW), F.lit(FILTER_BITS))
    words = wanted.select(F.floor(bit / 32).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64({ROW}), 32) as int))").alias("bit"))
    held = np.zeros(FILTER_BITS // 32, dtype=np.uint32)
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    held[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(held)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            keep = (shared.value[at // 32] >> (at % 32).astype(np.uint32)) & np.uint32(1) == 1
            yield batch.filter(pa.array(keep)).select([0, 1])

    likely = docs.select(ROW, "text", bit.alias("bit")).mapInArrow(run, f"{ROW} long, text string")
    return wanted.join(likely, ROW)


def prefixes(passages: DataFrame) -> DataFrame:
    """(key, _row, start) of every position of the ``open`` segments of the passages' texts."""
    schema = f"key long, {ROW} long, start int"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for batch in batches:
            data, bounds = text_buffer(batch.column(2))
            for i, (row, parts) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                text, keys, starts = data[bounds[i] : bounds[i + 1]], [], []
                for part in parts:
                    piece = text[part["first"] : part["last"] + LENGTH]
                    hashes.prepare(piece)
                    n = len(piece) - LENGTH + 1
                    keys.append(hashes.of(slice(0, n), slice(LENGTH, LENGTH + n)))
                    starts.append(np.arange(part["first"], part["last"] + 1, dtype=np.int32))
                start = np.concatenate(starts)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.full(len(start), row)), pa.array(start)], [c.split()[0] for c in schema.split(", ")])

    return passages.select(ROW, "open", "text").mapInArrow(run, schema)


def repeated_starts(docs: DataFrame) -> DataFrame:
    """(_row, first, last): ranges of positions whose next 400 bytes also start elsewhere."""
    found = stage(segments(docs), "segments")
    wholes = found.groupBy("name", "whole").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(ROW, "first", "last")).alias("one"))
    per_name = wholes.groupBy("name").agg(F.sum("copies").alias("n"), F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("fewest")).where("n > 1")
    kept = stage(wholes.join(per_name.select("name", "kinds", "fewest"), "name"), "repeated-names")
    # every copy of a segment that repeats as a whole
    settled = found.join(kept.where("copies > 1").select("name", "whole"), ["name", "whole"]).select(ROW, "first", "last")
    # one of each kind where some kind has no copy: its positions are compared one by one
    part = F.struct(F.col("one.first").alias("first"), F.col("one.last").alias("last"))
    open_rows = kept.where("kinds > 1 and fewest = 1").groupBy(F.col(f"one.{ROW}").alias(ROW)).agg(F.collect_list(part).alias("open"))
    starts = stage(prefixes(with_text(docs, stage(open_rows, "open-segments"))), "prefixes")
    twice = starts.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    single = starts.join(twice, "key").select(ROW, F.col("start").cast("long").alias("first"), F.col("start").cast("long").alias("last"))
    return settled.unionByName(single)


def cut(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (with ``_row``): what repeated passages take away and the digest of the rest."""
    marks = repeated_starts(docs).groupBy(ROW).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("starts"))
    schema = f"{ROW} long, n_removed long, n_spans long, kept_sha256 string"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffer(batch.column(2))
            ranges, ends = batch.column(1).flatten(), batch.column(1).offsets.to_numpy()
            first, last = (ranges.field(i).to_numpy() for i in (0, 1))
            out = []
            for i in range(batch.num_rows):
                text = data[bounds[i] : bounds[i + 1]]
                a, b = first[ends[i] - ends[0] : ends[i + 1] - ends[0]], last[ends[i] - ends[0] : ends[i + 1] - ends[0]]
                change = np.bincount(a, minlength=len(text) + 1) - np.bincount(b + LENGTH, minlength=len(text) + 1)
                gone = np.cumsum(change)[:-1] > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((int(gone.sum()), spans, hashlib.sha256(text[~gone].tobytes()).hexdigest()))
            columns = [pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.string()))] if out else [pa.array([], k) for k in (pa.int64(), pa.int64(), pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [c.split()[0] for c in schema.split(", ")])

    removed = stage(with_text(docs, stage(marks, "repeated-starts")).select(ROW, "starts", "text").mapInArrow(run, schema), "removed")
    text = F.coalesce("text", F.lit(""))
    whole = docs.select(ROW, "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256"))
    zero = F.lit(0).cast("long")
    return whole.join(removed, ROW, "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", zero).alias("n_removed"), F.coalesce("n_spans", zero).alias("n_spans"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many bytes repeat elsewhere, and the digest of what is left without them."""
    return cut(numbered(documents(spark, folder)))
