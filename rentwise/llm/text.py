"""Words of whole texts as 64-bit keys, computed for Arrow batches.

A word is a maximal run of bytes outside ``[\\x20\\x09-\\x0D]`` of the UTF-8
text, with A-Z lower-cased unless a caller passes ``AS_WRITTEN``.  Words are
hashed where they lie in the batch's buffer, so no Python object is made per
word.  Two different words share a key with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18
SLICE_BYTES = 1 << 22
_rng = np.random.default_rng(20240229)
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Values of the bytes of a word as it stands, and with A-Z taken as a-z.
AS_WRITTEN = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
AS_WRITTEN[IS_SPACE] = 0
_BYTE_VALUES = AS_WRITTEN.copy()
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and each text's bounds in them.  Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    if not len(bounds):
        return data[:0], np.zeros(1, np.int64)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows of about SLICE_BYTES of text each."""
    _, bounds = text_buffer(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def _cuts(data: np.ndarray, bounds: np.ndarray) -> list[int]:
    """Positions that split the buffer into pieces of about PIECE_BYTES, never inside a word."""
    cuts, at = [0], 0
    while len(data) - at > PIECE_BYTES:
        want = at + PIECE_BYTES
        before = bounds[np.searchsorted(bounds, want, "right") - 1]
        spaces = np.flatnonzero(IS_SPACE[data[max(at + 1, want - 4096) : want]])
        if len(spaces):
            at = max(at + 1, want - 4096) + int(spaces[-1])
        elif before > at:
            at = int(before)
        else:  # one word longer than a piece
            later = np.flatnonzero(IS_SPACE[data[want:]])
            after = bounds[min(np.searchsorted(bounds, want, "right"), len(bounds) - 1)]
            at = int(min(want + later[0] if len(later) else len(data), after))
        cuts.append(at)
    return cuts if cuts[-1] == len(data) and len(cuts) > 1 else [*cuts, len(data)]


def word_spans(
    data: np.ndarray, bounds: np.ndarray, values: np.ndarray = _BYTE_VALUES
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(keys, starts, ends) of the words of successive pieces of the buffer."""
    cuts = _cuts(data, bounds)
    for a, b in zip(cuts, cuts[1:]):
        part = data[a:b]
        if not len(part):
            continue
        word = ~IS_SPACE[part]
        fresh = np.zeros(b - a + 1, dtype=bool)  # a text starts here
        inside = bounds[np.searchsorted(bounds, a) : np.searchsorted(bounds, b, "right")]
        fresh[inside - a] = True
        first = word.copy()
        first[1:] &= ~word[:-1] | fresh[1:-1]
        starts = np.flatnonzero(first)
        if not len(starts):
            continue
        last = word.copy()
        last[:-1] &= ~word[1:] | fresh[1:-1]
        ends = np.flatnonzero(last) + 1
        place = np.arange(b - a)
        place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, b - a)))
        place[: starts[0]] = 0
        np.minimum(place, np.repeat(np.append(0, ends - starts), np.diff(np.concatenate(([0], starts, [b - a])))), out=place)
        coded = values[part] * _powers(int((ends - starts).max()) + 1)[place]
        yield mix(np.add.reduceat(coded, starts)), starts + a, ends + a


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words of all texts in order, and each text's bounds among them."""
    data, bounds = text_buffer(texts)
    keys, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for k, s, _ in word_spans(data, bounds):
        keys.append(k)
        starts.append(s)
    return np.concatenate(keys), np.searchsorted(np.concatenate(starts), bounds)


def key_of(word: str) -> int:
    """The key of one word."""
    return int(word_keys(pa.array([word]))[0][0])


def shingle_keys(keys: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the runs of ``size`` words of each text, and each text's bounds among them.

    A text with fewer words, but at least one, has its whole word sequence as its only shingle.
    """
    count = np.diff(bounds)
    n = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    out_bounds = np.concatenate(([0], np.cumsum(n)))
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], n)
    end = np.repeat(bounds[1:], n)
    out = np.zeros(len(at), dtype=np.uint64)
    for i in range(size):
        here = np.minimum(at + i, max(len(keys) - 1, 0))
        out = mix(out * np.uint64(_BASE) + np.where(at + i < end, keys[here], np.uint64(0)) + np.uint64(i + 1)) if len(at) else out
    return out, out_bounds
