"""Benchmark items that leaked into training texts.

The items form the index: BM25 scores with each term's impact on an item scaled
by the score that the item's own text gets, so one threshold fits short and
long items.  Long items are indexed in parts.  Every document is cut into
overlapping passages, and every passage is a query.  Block-max WAND finds all
parts that score at least ``threshold``: it skips parts, and whole blocks of a
posting list, whose upper bounds cannot reach it.  Before that, a passage whose
rarer words cannot reach the threshold, whatever common words it holds, is
passed over; this bound, taken per block of parts, loses nothing either.

An item that was found is then verified on the whole document: at least
``overlap`` of the words of its question and of its answer must lie in runs of
five words that the document has too.  Without an answer column the last
quarter of an item's text is its answer.

Items are indexed in blocks of ``ITEM_BLOCK``, each broadcast for one pass over
the documents, so the index held by a task does not grow with the benchmark.

Defined cases: null and empty texts and items match nothing; items shorter than
five words are compared as a whole; repeated rows are reported each; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.tables import ROW, documents, numbered
from rentwise.llm.text import shingle_keys, word_keys

PASSAGE, STRIDE, PART = 64, 32, 64
SHINGLE = 5
ITEM_BLOCK = 20_000
POSTING_BLOCK = 64
BOUND_BLOCKS = 256
K1, B = 1.2, 0.75


class ItemIndex:
    """Inverted index over parts of items, with block maxima."""

    def __init__(self, texts: list[str | None], threshold: float, answer_share: float):
        keys, bounds = word_keys(pa.array(texts, pa.string()))
        self.threshold, self.parts, self.answers, self.words = threshold, [], [], []
        bags = []
        for item, (a, b) in enumerate(zip(bounds, bounds[1:])):
            words = keys[a:b]
            self.words.append(words)
            self.answers.append(len(words) - max(1, round(answer_share * len(words))) if len(words) > 1 else 0)
            for part in np.array_split(words, -(-len(words) // PART)) if len(words) else []:
                self.parts.append(item)
                bags.append(Counter(part.tolist()))
        held = Counter(t for bag in bags for t in bag)
        mean = sum(sum(b.values()) for b in bags) / max(1, len(bags))
        postings = defaultdict(list)
        for part, bag in enumerate(bags):
            norm = K1 * (1 - B + B * sum(bag.values()) / mean)
            impact = {t: np.log1p((len(bags) - held[t] + 0.5) / (held[t] + 0.5)) * f * (K1 + 1) / (f + norm) for t, f in bag.items()}
            whole = sum(impact.values())
            for t, x in impact.items():
                postings[t].append((part, x / whole))
        self.terms = np.array(sorted(postings), dtype=np.uint64)
        self.lists = []
        for t in self.terms.tolist():
            parts, impacts = [p for p, _ in postings[t]], [x for _, x in postings[t]]
            tops = [max(impacts[i : i + POSTING_BLOCK]) for i in range(0, len(parts), POSTING_BLOCK)]
            self.lists.append((parts, impacts, max(impacts), tops))
        self._bound_blocks(len(bags))

    def _bound_blocks(self, parts: int) -> None:
        """For each rarer term and block of parts, the largest share it gives of what a part needs from its rarer terms."""
        common = np.zeros(parts)
        rare = np.ones(len(self.terms), dtype=bool)
        for t in sorted(range(len(self.terms)), key=lambda t: (-len(self.lists[t][0]), t)):
            at, impacts = self.lists[t][:2]
            if len(at) < 2 or (common[at] + impacts).max() > 0.5 * self.threshold:
                break
            common[at] += impacts
            rare[t] = False
        self.blocks = min(max(parts, 1), BOUND_BLOCKS)
        shares = []
        for t, (at, impacts, _, _) in enumerate(self.lists):
            tops: dict[int, float] = {}
            for p, x in zip(at, impacts) if rare[t] else ():
                block = p * self.blocks // parts
                tops[block] = max(tops.get(block, 0.0), x / (self.threshold - common[p]))
            shares.append(tops)
        self.many = np.array([len(s) for s in shares], dtype=np.int64)
        self.first = np.cumsum(self.many) - self.many
        self.block = np.array([b for s in shares for b in s], dtype=np.int64)
        self.share = np.array([x for s in shares for x in s.values()], dtype=float)

    def promising(self, terms: np.ndarray, places: np.ndarray, words: int) -> np.ndarray:
        """Starts of the passages whose terms could reach the threshold in some block of parts."""
        steps = -(-words // STRIDE)
        many = self.many[terms]
        at = np.arange(many.sum()) + np.repeat(self.first[terms] - np.cumsum(many) + many, many)
        cell = np.repeat(places // STRIDE, many) * self.blocks + self.block[at]
        sums = np.bincount(cell, self.share[at], minlength=steps * self.blocks).reshape(steps, self.blocks)
        sums[:-1] += sums[1:].copy()  # a passage is two steps long
        return np.flatnonzero(sums.max(axis=1) >= 1 - 1e-9) * STRIDE

    def search(self, terms: list[int]) -> Iterator[tuple[int, float]]:
        """All parts that the distinct ``terms`` give at least the threshold, by block-max WAND."""
        cursors = [[self.lists[t][0][0], 0, self.lists[t]] for t in terms]  # current part, place, list
        least = self.threshold - 1e-9

        def move(cursor: list, part: int) -> None:
            place = bisect_left(cursor[2][0], part, cursor[1])
            cursor[0], cursor[1] = (cursor[2][0][place], place) if place < len(cursor[2][0]) else (1 << 60, place)

        while True:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for i, c in enumerate(cursors):
                bound += c[2][2]
                if c[0] == 1 << 60:
                    return
                if bound >= least:
                    pivot = c[0]
                    break
            if pivot is None:
                return
            ahead = [c for c in cursors if c[0] <= pivot]
            bound, jump = 0.0, cursors[len(ahead)][0] if len(ahead) < len(cursors) else 1 << 60
            for c in ahead:
                place = bisect_left(c[2][0], pivot, c[1])
                if place < len(c[2][0]):
                    block = place // POSTING_BLOCK
                    bound += c[2][3][block]
                    jump = min(jump, c[2][0][min(len(c[2][0]), (block + 1) * POSTING_BLOCK) - 1] + 1)
            if bound < least:  # no part before the end of these blocks can reach it
                for c in ahead:
                    move(c, max(jump, pivot + 1))
                continue
            for c in ahead:
                if c[0] < pivot:
                    move(c, pivot)
            score = sum(c[2][1][c[1]] for c in ahead if c[0] == pivot)
            if score >= least:
                yield pivot, score
            for c in ahead:
                if c[0] == pivot:
                    move(c, pivot + 1)

    def overlaps(self, item: int, text_words: np.ndarray) -> tuple[float, float]:
        """Shares of the question's and the answer's words that lie in runs shared with a text."""
        words, cut = self.words[item], self.answers[item]
        size = min(SHINGLE, len(words))
        ends = lambda w: np.array([0, len(w)])
        own = shingle_keys(words, ends(words), size)[0]
        shared = np.isin(own, shingle_keys(text_words, ends(text_words), size)[0])
        covered = np.zeros(len(words), dtype=bool)
        for i in range(size):
            covered[i : i + len(own)] |= shared
        return float(covered[:cut].mean()) if cut else 1.0, float(covered[cut:].mean())

    def matches(self, words: np.ndarray, overlap: float) -> Iterator[tuple[int, float, float, float]]:
        """Verified items of one text: item, best score of a passage, overlaps."""
        if not len(words) or not len(self.terms):
            return
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[term] == words
        best: dict[int, float] = {}
        for at in self.promising(term[known], np.flatnonzero(known), len(words)):
            here = slice(at, at + PASSAGE)
            for part, score in self.search(np.unique(term[here][known[here]]).tolist()):
                best[self.parts[part]] = max(score, best.get(self.parts[part], 0.0))
        for item, score in sorted(best.items()):
            question, answer = self.overlaps(item, words)
            if question >= overlap and answer >= overlap:
                yield item, score, question, answer


def leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.6, answer_share: float = 0.25) -> DataFrame:
    """Every (document, item) whose item leaked into the document; ``docs`` has a ``_row``, doc_id and text."""
    spark = docs.sparkSession
    blocks = max(1, -(-items.count() // ITEM_BLOCK))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    schema = f"{ROW} long, doc_id long, item_id long, score double, question_overlap double, answer_overlap double"

    def scan(b: int) -> DataFrame:
        rows = items.where(F.coalesce(block, F.lit(0)) == b).select(F.col("item_id").cast("long").alias("item_id"), "text").collect()
        shared = spark.sparkContext.broadcast(([r["item_id"] for r in rows], ItemIndex([r["text"] for r in rows], threshold, answer_share)))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, index = shared.value
            for batch in batches:
                keys, bounds = word_keys(batch.column(2))
                found = [
                    (batch.column(0)[i].as_py(), batch.column(1)[i].as_py(), names[item], *rest)
                    for i in range(batch.num_rows)
                    for item, *rest in index.matches(keys[bounds[i] : bounds[i + 1]], overlap)
                ]
                if found:
                    kinds = [pa.int64()] * 3 + [pa.float64()] * 3
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], [f.split()[0] for f in schema.split(", ")])

        return docs.select(ROW, F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)

    return reduce(DataFrame.unionByName, (scan(b) for b in range(blocks)))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold a benchmark item, with the item and how much of it they hold."""
    return leaks(numbered(documents(spark, folder)), spark.read.parquet(f"{folder}/benchmark.parquet")).drop(ROW)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    rows = numbered(docs)
    return rows.join(leaks(rows, items).select(ROW), ROW, "left_anti").select(*docs.columns)
