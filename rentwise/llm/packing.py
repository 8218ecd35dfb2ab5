"""Packing of documents into training sequences with balanced attention cost.

A piece of ``n`` tokens costs ``linear * n + quadratic * n**2``: the quadratic
part is attention, which does not look across documents.  Every task packs the
documents it reads, in loads of about ``load_tokens``:

1. A document longer than a sequence is cut into full sequences and a rest.
2. Rests and short documents go, costliest first, to the sequence of lowest
   cost so far that still has room for the whole piece.
3. Pieces that fit nowhere whole are cut over the room that is left.

A load opens only as many sequences as its tokens need, so padding is below one
sequence per load.  The last sequence of a load holds what the others do not
and may be shorter: it is padded to the next power of two.

Token ids are looked up per word, as the tokenizer never joins text across
white space; a bounded cache holds the ids of recent words.

Defined cases: a null text counts as empty and has only the end id; repeated
rows are packed each; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

import array
import functools
import heapq
import os
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from rentwise.llm.tables import documents

SEQUENCE_TOKENS = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS, CACHED_STEMS = 1_000_000, 1_000_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@functools.cache
def word_encoder(path: str) -> Callable[[str], bytes]:
    """A function that gives a text's token ids as little-endian 32-bit integers, the end id last.

    One encoder serves all tasks of a worker process, so its caches stay warm.
    The tokenizer ignores the case of letters and splits letters from the
    punctuation after them, so a word is looked up in lower case and without a
    final dot or comma.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
    tokenizer = Tokenizer.from_file(path)
    whole: dict[bytes, bytes] = {}
    stems: dict[bytes, bytes] = {}
    ids_of = lambda found: array.array("I", found.ids).tobytes()
    end = array.array("I", [END_ID]).tobytes()
    marks = {mark: ids_of(tokenizer.encode(mark.decode(), add_special_tokens=False)) for mark in (b".", b",")}

    def parts(word: bytes) -> tuple[bytes, bytes]:
        if b"<|" in word:  # may hold a special token, which is written in one way only
            return word, b""
        lower = word.lower()
        return (lower[:-1], lower[-1:]) if lower[-1:] in marks and lower[-2:-1].isalpha() else (lower, b"")

    def learn(words: set[bytes]) -> None:
        cut = {w: parts(w) for w in words}
        new = list({stem for stem, _ in cut.values() if stem not in stems})
        if len(stems) + len(new) > CACHED_STEMS:
            stems.clear()
            new = list({stem for stem, _ in cut.values()})
        for stem, found in zip(new, tokenizer.encode_batch_fast([s.decode() for s in new], add_special_tokens=False)):
            stems[stem] = ids_of(found)
        for w, (stem, mark) in cut.items():
            whole[w] = stems[stem] + marks[mark] if mark else stems[stem]

    def encode(text: str) -> bytes:
        words = text.encode().split()
        new = {w for w in words if w not in whole}
        if new:
            if len(whole) + len(new) > CACHED_WORDS:
                whole.clear()
                new = set(words)
            learn(new)
        return b"".join(map(whole.__getitem__, words)) + end

    return encode


def pack(lengths: list[int], size: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) for documents of the given lengths."""
    out, rests, sequence = [], [], 0
    for doc, n in enumerate(lengths):
        for at in range(0, n - size + 1, size):
            out.append((doc, at, size, sequence, 0))
            sequence += 1
        if n % size:
            rests.append((n % size, doc, n - n % size))
    total = sum(n for n, _, _ in rests)
    if not total:
        return out
    count = -(-total // size)
    room = np.full(count, size)
    room[-1] = total - size * (count - 1)  # the last one is as long as what is left for it
    capacity, spent = room.copy(), np.zeros(count)
    cost = lambda n: linear * n + quadratic * n * n
    over = []
    for n, doc, at in sorted(rests, key=lambda r: (-r[0], r[1])):
        open_costs = np.where(room >= n, spent, np.inf)
        k = int(open_costs.argmin())
        if room[k] < n:
            over.append((n, doc, at))
            continue
        out.append((doc, at, n, sequence + k, int(capacity[k] - room[k])))
        room[k] -= n
        spent[k] += cost(n)
    free = [(-int(room[k]), int(k)) for k in np.flatnonzero(room)]
    heapq.heapify(free)
    for n, doc, at in over:
        while n:
            left, k = heapq.heappop(free)
            part = min(n, -left)
            out.append((doc, at, part, sequence + k, int(capacity[k] - room[k])))
            room[k] -= part
            if room[k]:
                heapq.heappush(free, (-int(room[k]), k))
            at, n = at + part, n - part
    return out


def packed(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, linear: float = 1.0, quadratic: float = 1 / 4096, load_tokens: int = 4_000_000) -> DataFrame:
    """Pieces of all documents with their places in sequences of ``size`` tokens.

    ``sequence_id`` is made of the task's partition and a count within it, so a
    task that runs again gives its sequences the same ids.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_file)
        base = TaskContext.get().partitionId() << 40
        ids: list[bytes] = []
        names: list[int | None] = []
        held = 0

        def load() -> pa.RecordBatch:
            nonlocal base, held
            pieces = pack([len(b) // 4 for b in ids], size, linear, quadratic)
            rows = [(names[d], at, n, zlib.crc32(ids[d][4 * at : 4 * (at + n)]), len(ids[d]) // 4, base + s, o) for d, at, n, s, o in pieces]
            base += 1 + max(s for _, _, _, s, _ in pieces)
            ids.clear()
            names.clear()
            held = 0
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in PIECES.split(", ")])

        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1)):
                names.append(name.as_py())
                ids.append(encode(text.as_py() or ""))
                held += len(ids[-1]) // 4
                if held >= load_tokens:
                    yield load()
        if ids:
            yield load()

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, PIECES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, folder))


def pack_documents(docs: DataFrame) -> DataFrame:
    """``docs`` packed with the tokenizer file in the folder that TOKENIZER_DIR names."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
