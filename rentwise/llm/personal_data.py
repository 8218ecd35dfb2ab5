"""Personal data in whole texts: fixed patterns plus a semi-Markov random field.

Four kinds are found: e-mail addresses, IP addresses, payment cards and phone
numbers.  Fixed patterns with checks (Luhn, number ranges) give the base spans.
A semi-Markov conditional random field then reads the runs of words that hold a
digit or ``@``: it scores whole candidate segments of up to ``MAX_WORDS`` words
by features of the segment, and a dynamic program picks the best cut of the run
into segments and their kinds together.  Segments that overlap no base span are
added, such as phone numbers written without a leading ``+``.

The field is trained on a bounded sample, with the base spans as its answers.

Defined cases: null counts as empty and has no spans; repeated rows get equal
results; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.tables import bounded_sample, documents

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")
WORD = re.compile(r"\S+")
PHONE_SHAPE = re.compile(r"\+?[ ().0-9-]+")
#: Numbers without a country code, in groups parted by blanks or dots.  Dates, versions and amounts like 612.345.678 group otherwise.
LOCAL_PHONE = re.compile(
    r"0[0-9]([ .])[0-9]{2}(?:\1[0-9]{2}){3}"  # 06 12 34 56 78
    r"|0[0-9]{2,4}[ .][0-9]{5,8}"  # 030 12345678
    r"|0[0-9]{2,4}([ .])[0-9]{2,4}(?:\2[0-9]{2,4}){1,3}"  # 030 1234 5678
    r"|[2-9][0-9]{2}([ .])[0-9]{3}\3[0-9]{4}"  # 555.123.4567
    r"|[6-9][0-9]{2} [0-9]{3} [0-9]{3}|[6-9][0-9]{2}(?: [0-9]{2}){3}|[6-9][0-9] [0-9]{3}(?: [0-9]{2}){2}"  # 612 345 678, 612 34 56 78, 91 234 56 78
)
#: Punctuation that may stand around a span without belonging to it.
AROUND = ".,;:!?\"'<>[]{}|"
#: Words that announce a kind.
CUES = {"email": "email mail correo courriel", "ip": "ip host server", "card": "card visa karte carte tarjeta", "phone": "phone tel call telefon téléphone teléfono"}
MAX_WORDS = 5
FEATURES = 24
Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def address(parts: list[str]) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield 0, start, done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and place."""
    spans = list(emails(text))
    spans += [(1, m.start(), m.end()) for m in IP.finditer(text) if address(m[0].split("."))]
    spans += [(2, m.start(), m.end()) for m in CARD.finditer(text) if 13 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    return spans + [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]


def runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that each hold a digit or ``@``, as (start, end) of the words."""
    run: list[tuple[int, int]] = []
    at = 0
    while m := TRIGGER.search(text, at):
        start = m.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        at = WORD.match(text, start).end()
        if run and (start - run[-1][1] > 1 or text[run[-1][1] : start] == "\n"):
            yield run
            run = []
        run.append((start, at))
    if run:
        yield run


def segments(text: str, run: list[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int, list[int]]]:
    """Candidate segments of a run: (first word, word after) to (start, end, features)."""
    before = text[max(0, run[0][0] - 16) : run[0][0]].lower().split()[-1:]
    cue = next((k for k, name in enumerate(KINDS) if before and before[0].strip(":") in CUES[name].split()), None)
    out = {}
    for i in range(len(run)):
        for j in range(i + 1, min(len(run), i + MAX_WORDS) + 1):
            start, end = run[i][0], run[j - 1][1]
            body = text[start:end]
            start += len(body) - len(body.lstrip(AROUND))
            part = body.strip(AROUND)
            if part:
                out[i, j] = (start, start + len(part), features(part) + ([17 + cue] if cue is not None and not i else []))
    return out


def possible(part: str) -> list[bool]:
    """Which kinds a whole segment can be at all."""
    digits = digits_of(part)
    plain = bool(PHONE_SHAPE.fullmatch(part))
    pieces = part.split(".")
    return [
        "@" in part and " " not in part,
        len(pieces) == 4 and all(p.isdigit() and p.isascii() for p in pieces) and address(pieces),
        plain and 13 <= len(digits) <= 19 and luhn(digits),
        plain and 9 <= len(digits) <= 15 and (part[0] == "+" or "(" in part or part.count("-") == 2 and len(part.split("-")[0]) < 4 or bool(LOCAL_PHONE.fullmatch(part))),
    ]


def features(part: str) -> list[int]:
    """Numbers of the features that hold for a whole segment."""
    digits = digits_of(part)
    n, pieces = len(digits), part.split(".")
    letters = any(c.isalpha() for c in part)
    dotted = len(pieces) == 4 and all(p and not p.strip("0123456789") for p in pieces)
    checks = {
        0: True,
        1: "@" in part,
        2: "@" in part and bool(DOMAIN.fullmatch(part.rpartition("@")[2])),
        3: part.count("@") > 1 or "@" in part and " " in part,
        4: dotted,
        5: dotted and address(pieces),
        6: letters,
        7: letters and "@" not in part,
        8: n < 9,
        9: 9 <= n <= 12,
        10: 13 <= n <= 19,
        11: n > 19,
        12: 13 <= n <= 19 and luhn(digits),
        13: n == len(part),
        14: any(c in part for c in "()"),
        15: part.count("(") != part.count(")"),
        16: "-" in part and not letters,
        21: any(c in part for c in ":/=_#"),
        22: 9 <= n <= 15 and not letters and not dotted and n < len(part) - ("+" in part),
        23: bool(LOCAL_PHONE.fullmatch(part)),
    }
    return [k for k, holds in checks.items() if holds]


def stretches(run: list[tuple[int, int]], base: Iterable[tuple[int, int]], least: int = 12) -> Iterator[list[tuple[int, int]]]:
    """A run in stretches of at least ``least`` words, the last one excepted, none of which ends inside a base span."""
    begin = 0
    for i in range(1, len(run)):
        if i - begin >= least and not any(s < run[i][0] < e for s, e in base):
            yield run[begin:i]
            begin = i
    yield run[begin:]


def train(texts: Iterable[str], epochs: int = 30, rate: float = 0.5) -> np.ndarray:
    """Weights per kind and feature that make the base spans likely, by gradient ascent."""
    cases = []
    for text in texts:
        base = {(s, e): k for k, s, e in base_spans(text)}
        for run in (part for whole in runs(text) for part in stretches(whole, base)):
            found = segments(text, run)
            cases.append((len(run), [(i, j, f, base.get((s, e))) for (i, j), (s, e, f) in found.items()]))
    weights = np.zeros((len(KINDS), FEATURES))
    weights[:, 0] = -2.0
    weights[3, 23] = 2.0  # the base spans all have a country code, so they cannot teach this one
    for epoch in range(epochs if cases else 0):
        gradient = -0.001 * len(cases) * weights
        for n, found in cases:
            scores = [np.exp(np.minimum(weights[:, f].sum(axis=1), 30)) for _, _, f, _ in found]
            left, right = [1.0] + [0.0] * n, [0.0] * n + [1.0]  # sums over all cuts of what lies before and after
            for t in range(1, n + 1):
                left[t] = left[t - 1] + sum(left[i] * s.sum() for (i, j, _, _), s in zip(found, scores) if j == t)
            for t in range(n - 1, -1, -1):
                right[t] = right[t + 1] + sum(right[j] * s.sum() for (i, j, _, _), s in zip(found, scores) if i == t)
            for (i, j, f, kind), s in zip(found, scores):
                expected = left[i] * s * right[j] / left[n]
                if kind is not None:
                    expected[kind] -= 1
                gradient[:, f] -= expected[:, None]
        weights += rate * 10 / (10 + epoch) * gradient / max(1, len(cases)) ** 0.5 / 4
    return weights


def decode(text: str, weights: np.ndarray) -> Iterator[Span]:
    """The best segments and kinds of every run of the text."""
    for run in runs(text):
        found, best, back = segments(text, run), [0.0], [None]
        for j in range(1, len(run) + 1):
            top, how = best[j - 1], None
            for i in range(max(0, j - MAX_WORDS), j):
                if (i, j) in found:
                    start, end, holds = found[i, j]
                    scores = np.where(possible(text[start:end]), weights[:, holds].sum(axis=1), -np.inf)
                    if best[i] + scores.max() > top:
                        top, how = best[i] + scores.max(), (i, int(scores.argmax()))
            best.append(top)
            back.append(how)
        j = len(run)
        while j:
            if back[j]:
                i, kind = back[j]
                yield kind, *found[i, j][:2]
                j = i
            else:
                j -= 1


def spans_text(spans: Iterable[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in sorted(spans))


def learn(docs: DataFrame, most: int = 3000) -> np.ndarray:
    """The field's weights from ``most`` documents that hold a digit or ``@``, those whose ids have the smallest hashes."""
    hot = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text")
    texts = hot.join(F.broadcast(bounded_sample(hot, most)), "doc_id")
    schema = "weights binary"
    fitted = texts.groupBy().applyInPandas(lambda g: pd.DataFrame({"weights": [train(sorted(g["text"])).astype("<f8").tobytes()]}), schema).collect()
    return np.frombuffer(fitted[0]["weights"], "<f8").reshape(len(KINDS), FEATURES) if fitted else train([])


def find(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Per document: base spans by kind, their digest, all spans, and how many the field added."""
    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long"

    def row(text: str) -> tuple:
        if not TRIGGER.search(text):
            return 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0
        base = base_spans(text)
        more = [x for x in decode(text, weights) if all(x[2] <= s or e <= x[1] for _, s, e in base)]
        counts = [sum(k == i for k, _, _ in base) for i in range(len(KINDS))]
        return *counts, hashlib.sha256(spans_text(base).encode()).hexdigest(), spans_text(base + more), len(more)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in schema.split(", ")]
        for batch in batches:
            rows = [row(t.as_py() or "") for t in batch.column(1)]
            columns = [pa.array(c, pa.string() if isinstance(c[0], str) else pa.int64()) for c in zip(*rows)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    docs = documents(spark, folder)
    return find(docs, learn(docs))
