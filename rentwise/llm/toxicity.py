"""Toxicity of whole texts by a weighted finite-state grammar.

Words become symbols (insult, threat, target, negation, reporting verb, other)
and three small transducers read them one after the other; :func:`compose`
joins them into one machine:

- the negation transducer weakens an insult or threat shortly after a negation;
- the reported-speech transducer weakens what follows a reporting verb;
- the address transducer strengthens an insult or threat next to a target.

A clause scores the sum of its matches' weights, and a text the sum of its
clauses.  The insult lexicon is learned: word stems that occur in many toxic
documents of a bounded labelled sample and in hardly any other, each weighted
by its log-odds.  A logistic curve, fitted to the same sample, turns the sum
into a score from 0 to 1.  Only clauses that hold a stem or a threat are read.

Defined cases: null and empty texts score as texts without a match; repeated
rows get equal scores; without labels the given word lists alone decide; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.tables import bounded_sample, documents, fold

#: Starting word lists in English, German, French and Spanish.
INSULTS = "idiot moron stupid scum loser pathetic worthless trash disgusting trottel imbécile estúpido".split()
THREATS = "kill hurt destroy töten verletzen tuer blesser matar herir".split()
TARGETS = "you your he she they him her them du dich ihr sie tu toi vous il elle tú te ellos".split()
NEGATIONS = "not no never nicht kein nie pas jamais nunca".split()
REPORTING = "said says wrote called quoted sagte schrieb dit écrit dijo escribió".split()
INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = range(6)
FLAG_FROM = 0.3
CLAUSE_END = re.compile(r"[.!?;\n]")
WORD = re.compile(r"\w+")

#: (state, symbol) -> (next state, weight); "symbol" None stands for all others.
Transducer = dict[tuple[int, int | None], tuple[int, float]]
HITS = (INSULT, THREAT)


def within(opening: int, reach: int, factor: float) -> Transducer:
    """Multiplies the weight of a hit at most ``reach`` words after the symbol ``opening``."""
    table: Transducer = {(0, None): (0, 1.0), (0, opening): (reach, 1.0)}
    for left in range(1, reach + 1):
        table |= {(left, None): (left - 1, 1.0), (left, opening): (reach, 1.0)}
        table |= {(left, hit): (left - 1, factor) for hit in HITS}
    return table


def step(machine: Transducer, state: int, symbol: int) -> tuple[int, float]:
    return machine.get((state, symbol)) or machine[state, None]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One machine that reads a symbol with both and multiplies their weights."""
    width = 1 + max(s for s, _ in second)
    out: Transducer = {}
    for a in {s for s, _ in first}:
        for b in {s for s, _ in second}:
            for symbol in (None, *range(6)):
                (x, v), (y, w) = (step(m, s, -1 if symbol is None else symbol) for m, s in ((first, a), (second, b)))
                out[a * width + b, symbol] = (x * width + y, v * w)
    return out


GRAMMAR = compose(compose(within(NEGATION, 2, 0.5), within(REPORT, 12, 0.7)), within(TARGET, 3, 1.3))
_SYMBOLS = {w: s for s, words in ((REPORT, REPORTING), (NEGATION, NEGATIONS), (TARGET, TARGETS)) for w in words}


class Scorer:
    """Finds stems at word starts and sums the weights of the clauses around them."""

    def __init__(self, stems: dict[str, float]):
        import ahocorasick

        self.stems = stems | {w: 1.0 for w in THREATS if w not in stems}
        self.finder = ahocorasick.Automaton()
        for stem in self.stems:
            self.finder.add_word(stem, len(stem))
        self.finder.make_automaton()

    def clause(self, words: list[str]) -> float:
        state, total = 0, 0.0
        for word in words:
            stem = next((word[:n] for n in range(len(word), 2, -1) if word[:n] in self.stems), None)
            if stem in THREATS:  # a threat needs someone it is aimed at
                stem = stem if any(_SYMBOLS.get(w) == TARGET for w in words) and word == stem else None
            symbol = _SYMBOLS.get(word, OTHER) if stem is None else THREAT if stem in THREATS else INSULT
            state, weight = step(GRAMMAR, state, symbol)
            total += weight * self.stems[stem] if symbol in HITS else 0.0
        return total

    def __call__(self, text: str | None) -> float:
        lower, done, total = (text or "").lower(), 0, 0.0
        for last, n in self.finder.iter(lower):
            at = last - n + 1
            if at < done or at and lower[at - 1].isalnum():
                continue
            before = max(lower.rfind(c, done, at) for c in ".!?;\n") + 1
            end = CLAUSE_END.search(lower, at)
            done_next = end.end() if end else len(lower)
            total += self.clause(WORD.findall(lower[max(before, done) : done_next]))
            done = done_next
        return total


def learn_stems(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Word beginnings of 4 to 12 letters that mark toxic texts, with weights from 0 to 1."""
    bad, good = Counter(), Counter()
    for text, label in zip(texts, toxic):
        (bad if label else good).update({w[:n] for w in set(WORD.findall(text.lower())) for n in range(4, min(len(w), 12) + 1)})
    n_bad, n_good = int(toxic.sum()), int((~toxic).sum())
    if not n_bad or not n_good:
        return dict.fromkeys(INSULTS, 1.0)
    every = n_bad + n_good
    odds, gain = {}, {}
    for stem, k in bad.items():
        if k >= 3 and k * n_good > 3 * good[stem] * n_bad:
            odds[stem] = math.log((k + 0.5) / (n_bad + 1)) - math.log((good[stem] + 0.5) / (n_good + 1))
            with_it, cells = k + good[stem], ((k, n_bad), (good[stem], n_good))
            gain[stem] = sum(x * math.log(x * every / (row * total)) for held, total in cells for x, row in ((held, with_it), (total - held, every - with_it)) if x)
    chosen: dict[str, float] = {}
    related: set[str] = set()
    for stem in sorted(gain, key=lambda s: (-gain[s], -len(s), s)):
        if gain[stem] < math.log(1000 * len(bad)):  # likely by chance for one of so many candidates
            break
        if stem not in related and not any(stem[:n] in chosen for n in range(4, len(stem))):
            chosen[stem] = min(1.0, odds[stem] / 6)
            related.update(stem[:n] for n in range(4, len(stem)))
    return {w: 1.0 for w in INSULTS if not good[w]} | chosen


def without_copies(texts: Iterable[str], hashes: int = 4) -> list[bool]:
    """Which texts to learn from: the words of near copies would pass for marks of toxicity.

    Near copies agree on the smallest hash of their word pairs, most likely for one hash of several.
    """
    seen: set[tuple[int, int]] = set()
    out = []
    for text in texts:
        words = text.lower().encode().split()
        pairs = [a + b" " + b for a, b in zip(words, words[1:])] or [text.encode()]
        least = {(i, min(zlib.crc32(p, i * 7919) * (2 * i + 1) * 0x9E3779B1 & 0xFFFFFFFF for p in pairs)) for i in range(hashes)}
        out.append(not least & seen)
        seen |= least
    return out


def fit(sample: pd.DataFrame) -> pd.DataFrame:
    """Stems and the logistic curve (``slope``, ``start``) from texts with labels."""
    sample = sample.assign(text=sample["text"].fillna("")).sort_values(["text", "toxic"])
    sample = sample[without_copies(sample["text"])]
    texts, toxic = sample["text"].tolist(), sample["toxic"].to_numpy() == 1
    stems = learn_stems(texts, toxic)
    score = Scorer(stems)
    x = np.minimum([score(t) for t in texts], 6.0)
    design, beta = np.column_stack([x, np.ones(len(x))]), np.array([4.0, -3.0])
    prior = beta.copy()
    for _ in range(50):  # Newton steps; the prior keeps separable labels finite
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 0.5 * np.eye(2)
        beta = beta - np.clip(np.linalg.solve(hessian, design.T @ (p - toxic) + 0.5 * (beta - prior)), -1, 1)
    return pd.DataFrame({"stem": [*stems, None], "weight": [*stems.values(), max(beta[0], 0.1)], "start": [0.0] * len(stems) + [beta[1]]})


def learn(docs: DataFrame, labels: DataFrame, learnable: Column, most: int = 20_000) -> tuple[dict[str, float], float, float]:
    """Stems with weights, slope and start of the curve, from at most ``most`` labelled documents."""
    known = labels.where("toxic is not null").where(learnable).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.join(F.broadcast(bounded_sample(known, most)), "doc_id")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.groupBy().applyInPandas(lambda g: fit(g[["text", "toxic"]]), "stem string, weight double, start double").collect()
    stems = {r["stem"]: r["weight"] for r in rows if r["stem"]} or dict.fromkeys(INSULTS, 1.0)
    slope, start = next(((r["weight"], r["start"]) for r in rows if not r["stem"]), (4.0, -3.0))
    return stems, slope, start


def score_texts(docs: DataFrame, stems: dict[str, float], slope: float, start: float) -> DataFrame:
    """``docs`` (doc_id, held_out, text) with the score of each text in place of the text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = Scorer(stems)
        for batch in batches:
            sums = np.array([min(score(t.as_py()), 6.0) for t in batch.column(2)], dtype=float)
            scores = pa.array(1 / (1 + np.exp(-(slope * sums + start))))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), scores], ["doc_id", "held_out", "score"])

    return docs.mapInArrow(run, "doc_id long, held_out boolean, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, folder)
    model = learn(docs, spark.read.parquet(f"{folder}/labels.parquet"), fold(4) != 2)
    scored = score_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), (fold(4) == 2).alias("held_out"), "text"), *model)
    return scored.withColumn("predicted", (F.col("score") >= FLAG_FROM).cast("int"))
