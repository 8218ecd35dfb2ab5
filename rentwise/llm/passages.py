"""Removal of passages of 35 words and more that occur elsewhere, by relative Lempel-Ziv parsing.

Such a parse writes a text as factors copied from a reference, here the whole
table, itself included:

1. **Index the reference.**  Texts are cut into phrases at places that their own
   words choose: every window of 35 words belongs to the phrase of its anchor, the
   run of ``ANCHOR`` words with the smallest hash.  Equal windows have equal
   anchors, so equal passages are cut alike wherever they lie.  The index holds
   each distinct phrase with its first and last place; it is a table dealt out in
   blocks by phrase, and every text is looked up in every block that can match.
2. **Factor greedily.**  A phrase found at another place starts a factor, which runs
   on for as long as the next phrases are found next to each other at the source too.
3. **Check the boundaries.**  Where a factor ends, or where only an anchor is
   shared, part of a phrase may still repeat.  The windows of these phrases are
   compared one by one.

Every window inside a factor occurs at its source, and every other repeated window
lies in a phrase of step 3, so the result is exact.  Copies of a phrase are counted
before rows are shuffled, and one of each goes on to step 3, so a passage may have
any number of copies.  Phrases and windows are named by 64-bit hashes.

Defined cases: a null text has no words; texts under 35 words keep every word; words
are compared as written; repeated rows remove each other; a very long text is read in
overlapping pieces; an empty table gives an empty result; other columns are ignored.
Of equal anchors in one window the first counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.substring_dedup import sliding_minimum, with_text
from rentwise.llm.tables import ROW, documents, numbered
from rentwise.llm.text import AS_WRITTEN, mix, slices, text_buffer, word_spans
from rentwise.sources.lake import remove_made, stage

WINDOW = 35
ANCHOR = 12
PIECE = 1 << 20
PLACE = np.uint64((1 << 21) - 1)
# Places in the reference: 2**40 words for each part of the table.
ROW_BITS, PLACE_BITS = 33, 40
_BASE = 0x9E3779B97F4A7C15
PHRASES = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("name", pa.int64()), ("whole", pa.int64())]))


class Runs:
    """Hashes of runs of words."""

    power = inverse = np.ones(1, np.uint64)

    def __init__(self, keys: np.ndarray) -> None:
        if len(Runs.power) <= len(keys):
            for name, base in (("power", _BASE), ("inverse", pow(_BASE, -1, 2**64))):
                steps = np.full(2 * len(keys) + 1, base, dtype=np.uint64)
                steps[0] = 1
                setattr(Runs, name, np.multiply.accumulate(steps))
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(keys * Runs.power[: len(keys)])))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * Runs.inverse[start])


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, word keys, starts and ends of all texts end to end, and each text's bounds among the words."""
    data, bounds = text_buffer(texts)
    found = list(word_spans(data, bounds, AS_WRITTEN)) or [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    keys, starts, ends = (np.concatenate(part) for part in zip(*found))
    return data, keys, starts, ends, np.searchsorted(starts, bounds)


def digest(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> str:
    """SHA-256 of the words at these places of ``data``, joined by single spaces."""
    if not len(starts):
        return hashlib.sha256(b"").hexdigest()
    base, size = starts[0], ends[-1] - starts[0]
    # each word with the byte behind it, which is white space or the end
    change = np.zeros(size + 2, np.int8)
    change[starts - base] += 1
    change[ends + 1 - base] -= 1
    inside = np.cumsum(change, dtype=np.int8)[:size] > 0
    gap = np.zeros(size, bool)
    gap[ends[:-1] - base] = True
    return hashlib.sha256(np.where(gap, np.uint8(0x20), data[base : base + size])[inside].tobytes()).hexdigest()


def cut_phrases(keys: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(first window, last window, anchor name, name of the whole) of the phrases of texts laid end to end."""
    ends = np.repeat(bounds[1:], np.diff(bounds))  # of the text that a word belongs to
    for at in range(0, len(keys) - WINDOW + 1, PIECE):
        part = keys[at : at + PIECE + WINDOW - 1]
        runs, n = Runs(part), len(part) - WINDOW + 1
        tuples = np.arange(len(part) - ANCHOR + 1)
        names = runs.of(tuples, tuples + ANCHOR)
        anchor = sliding_minimum((names & ~PLACE) | tuples.astype(np.uint64), WINDOW - ANCHOR + 1) & PLACE
        whole = np.arange(at, at + n) + WINDOW <= ends[at : at + n]  # windows within one text
        fresh = np.ones(n, bool)
        fresh[1:] = (anchor[1:] != anchor[:-1]) | ~whole[:-1]
        first = np.flatnonzero(fresh & whole)
        stop = np.flatnonzero(np.append(fresh[1:] | ~whole[1:], True) & whole)
        yield first + at, stop + at, names[anchor[first].astype(np.int64)], runs.of(first, stop + WINDOW)


def parsed(docs: DataFrame) -> DataFrame:
    """Per row: its place in the reference, words, digest of all words, and phrases (places counted in words of the text)."""
    schema = f"{ROW} long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, place long, n_words long, sha256 string, phrases array<struct<first int, last int, name long, whole long>>"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = 0  # words of this part of the table so far
        for batch in (s for b in batches for s in slices(b, 2)):
            data, keys, starts, ends, bounds = words_of(batch.column(2))
            found = list(cut_phrases(keys, bounds)) or [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2]
            first, last, name, whole = (np.concatenate(c) for c in zip(*found))
            own = np.searchsorted(first, bounds)
            base = np.repeat(bounds[:-1], np.diff(own))
            columns = [(first - base).astype(np.int32), (last - base).astype(np.int32), name.view(np.int64), whole.view(np.int64)]
            items = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(PHRASES.value_type))
            rows = batch.column(0).to_numpy()
            place = ((rows >> ROW_BITS) << PLACE_BITS) + read + bounds[:-1]
            read += int(bounds[-1])
            sums = [digest(data, starts[a:b], ends[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(place), pa.array(np.diff(bounds)), pa.array(sums, pa.string()), pa.ListArray.from_arrays(pa.array(own.astype(np.int32)), items)],
                [ROW, "doc_id", "place", "n_words", "sha256", "phrases"],
            )

    return docs.select(ROW, "doc_id", "text").mapInArrow(run, schema)


def window_names(phrases: DataFrame) -> DataFrame:
    """(key, _row, first) of every window of the ``open`` phrases of the texts."""
    names = ["key", ROW, "first"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, 2)):
            _, keys, _, _, bounds = words_of(batch.column(2))
            spans, ends = batch.column(1).flatten(), np.diff(batch.column(1).offsets.to_numpy())
            first, last = (spans.field(i).to_numpy().astype(np.int64) for i in (0, 1))
            count = last - first + 1
            own = np.repeat(np.arange(batch.num_rows), ends)  # the row of each phrase
            at = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            row = np.repeat(own, count)
            start = at + bounds[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(Runs(keys).of(start, start + WINDOW).view(np.int64)), pa.array(batch.column(0).to_numpy()[row]), pa.array(at.astype(np.int32))], names
            )

    return phrases.select(ROW, "open", "text").mapInArrow(run, f"key long, {ROW} long, first int")


def matches(docs: DataFrame, texts: DataFrame, made: list[str]) -> DataFrame:
    """(_row, first, last, shift): runs of windows that also occur ``shift`` words further on in the reference.

    ``texts`` is the parse of ``docs``.  The shift is 0 where windows were compared one by one.
    """
    phrases = texts.select(ROW, "place", F.inline("phrases")).withColumn("place", F.col("place") + F.col("first"))
    kinds = phrases.groupBy("name", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.min("place").alias("here"), F.max("place").alias("there"),
        F.min(ROW).alias(ROW), F.min_by("first", "place").alias("first"), F.max(F.col("last") - F.col("first")).alias("more"),
    )
    kinds = stage(kinds, "phrase-index", made)
    shared = kinds.groupBy("name").agg(F.sum("copies").alias("n"), F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("fewest"))
    source = F.when(F.col("place") == F.col("here"), F.col("there")).otherwise(F.col("here"))
    copied = phrases.join(kinds.where("copies > 1").select("name", "whole", "here", "there"), ["name", "whole"])
    copied = copied.select(ROW, "first", "last", (source - F.col("place")).alias("shift"))
    # one of each kind of phrase that shares its anchor with others, some of which have no copy
    unsure = kinds.join(shared.where("kinds > 1 and fewest = 1").select("name"), "name")
    span = F.struct("first", (F.col("first") + F.col("more")).alias("last"))
    unsure = stage(unsure.groupBy(ROW).agg(F.collect_list(span).alias("open")), "open-phrases", made)
    windows = stage(window_names(with_text(docs, unsure)), "windows", made)
    twice = windows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    single = windows.join(twice, "key").select(ROW, "first", F.col("first").alias("last"), F.lit(0).cast("long").alias("shift"))
    return copied.unionByName(single)


def greedy(first: np.ndarray, last: np.ndarray, shift: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join runs of windows into factors (first word, end, shift), each as long as its source goes on."""
    order = np.lexsort((-last, first))
    first, last, shift = first[order], last[order], shift[order]
    new = np.append(True, last[1:] > np.maximum.accumulate(last)[:-1])  # the others lie in a run before them
    first, last, shift = first[new], last[new], shift[new]
    at = np.flatnonzero(np.append(True, (first[1:] != last[:-1] + 1) | (shift[1:] != shift[:-1])))
    return first[at], last[np.append(at[1:], len(first)) - 1] + WINDOW, shift[at]


def factored(docs: DataFrame, texts: DataFrame, made: list[str]) -> DataFrame:
    """Per row with repeated passages: its factors (in words of the text), what they remove and the digest of the rest."""
    found = matches(docs, texts, made).groupBy(ROW).agg(F.collect_list(F.struct("first", "last", "shift")).alias("runs"))
    schema = f"{ROW} long, n_removed long, kept_sha256 string, factors array<struct<first long, end long, shift long>>"
    kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("shift", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, 2)):
            data, _, starts, ends, bounds = words_of(batch.column(2))
            runs, own = batch.column(1).flatten(), batch.column(1).offsets.to_numpy()
            first, last, shift = (runs.field(i).to_numpy().astype(np.int64) for i in range(3))
            out = []
            for i in range(batch.num_rows):
                mine = slice(own[i] - own[0], own[i + 1] - own[0])
                begin, end, far = greedy(first[mine], last[mine], shift[mine])
                n = int(bounds[i + 1] - bounds[i])
                kept = np.cumsum(np.bincount(begin, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n] <= 0
                at = np.flatnonzero(kept) + bounds[i]
                factors = [{"first": a, "end": b, "shift": s or None} for a, b, s in zip(begin.tolist(), end.tolist(), far.tolist())]
                out.append((n - len(at), digest(data, starts[at], ends[at]), factors))
            columns = [pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.string(), kind))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [ROW, "n_removed", "kept_sha256", "factors"])

    return with_text(docs, stage(found, "repeated-runs", made)).select(ROW, "runs", "text").mapInArrow(run, schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: words, words removed, the digest of the rest, and the factors that removed them.

    A factor has its first word, its end and, where it was found as a whole, how many
    words of the reference lie between it and its source.  ``docs`` is read several
    times, so it must be a stored table or another source with a fixed order of rows.
    """
    rows, made = numbered(docs), []
    texts = stage(parsed(rows), "parsed-texts", made)
    cut = stage(factored(rows, texts, made), "factored-texts")
    result = texts.join(cut, ROW, "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256"), "factors"
    )
    remove_made(docs.sparkSession, made[1:])
    return result


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many words lie in passages that repeat elsewhere, and the digest of the words left."""
    return remove_repeats(documents(spark, folder)).drop("factors")
