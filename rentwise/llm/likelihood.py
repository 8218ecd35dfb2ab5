"""Log-likelihood of whole documents under a recurrent language model.

The vocabulary is counted over all training documents.  Its most frequent words
are tokens of the model; every other word, seen or not, belongs to a class by
its last three bytes.  Classes gather word endings and words that occur in the
same documents.  A rare word's probability is that of its class, which the
recurrent model gives, times the word's share of the class, which the counts
give; a class keeps half a count for unseen words, so all probabilities add up
to one.

Word classes and weights are learned from all training documents.  Tasks train
on their own documents, and their weights are averaged ``TURNS`` times during
the one pass over the text.  Counts of the ``COUNTED_WORDS`` most frequent words
travel to the tasks; all others are joined by word.

Defined cases: a null or empty text is the end token alone; repeated rows get
equal scores; without training documents every word is unseen; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm import recurrent
from rentwise.llm.tables import ROW, documents, fold, numbered
from rentwise.llm.text import slices, text_buffer, word_spans
from rentwise.sources.lake import stage

MODEL_WORDS = 4096
RARE_CLASSES = 32
COUNTED_WORDS = 1_000_000
HIDDEN = 24
TURNS = 4
#: Tokens that a task trains on at least, if there are as many; fewer give too few steps between two averages.
TASK_TOKENS = 1_000_000
#: Dimensions of the space in which words lie near each other if they occur in the same documents.
WIDTH = 16
PIECE = 4096
END_KEY = np.uint64(1)
END_TAIL = 0
_LOWER = np.arange(256, dtype=np.int64)
_LOWER[ord("A") : ord("Z") + 1] += 32


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word keys and endings (last three bytes) of all texts, an end token after each; each text's bounds."""
    data, bounds = text_buffer(texts)
    keys, tails, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k, s, e in word_spans(data, bounds):
        tail = _LOWER[data[e - 1]]
        for i in (2, 3):
            tail |= np.where(e - i >= s, _LOWER[data[np.maximum(e - i, 0)]], 0) << (8 * (i - 1))
        keys.append(k)
        tails.append(tail)
        starts.append(s)
    ends = np.searchsorted(np.concatenate(starts), bounds[1:])
    return np.insert(np.concatenate(keys), ends, END_KEY), np.insert(np.concatenate(tails), ends, END_TAIL), np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))


def word_counts(docs: DataFrame) -> DataFrame:
    """(key, n, tail) of every word of ``docs``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, 0)):
            keys, tails, _ = tokens(batch.column(0))
            found, at, n = np.unique(keys, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n), pa.array(tails[at])], ["key", "n", "tail"])

    parts = docs.select("text").mapInArrow(run, "key long, n long, tail long")
    return parts.groupBy("key").agg(F.sum("n").alias("n"), F.min("tail").alias("tail"))


def training_tokens(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """(turn, tokens) of all texts of ``docs``: places in ``known``, which is sorted, or its length plus the word's ending."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in (s for b in batches for s in slices(b, 0)):
            keys, tails, bounds = tokens(batch.column(0))
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            found = np.where(known[at] == keys, at, len(known) + tails).astype("<u4")
            turn = np.repeat((seen + np.arange(batch.num_rows)) % TURNS, np.diff(bounds))
            seen += batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(range(TURNS), pa.int32()), pa.array([found[turn == i].tobytes() for i in range(TURNS)])], ["turn", "tokens"])

    return docs.select("text").mapInArrow(run, "turn int, tokens binary").where("length(tokens) > 0")


def summed(parts: DataFrame, work: Callable[[Iterator[np.ndarray]], np.ndarray]) -> np.ndarray:
    """The sum of the vectors that ``work`` makes of the tokens of each partition, always added in the same order."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = work(np.frombuffer(x.as_py(), "<u4") for batch in batches for x in batch.column(0)).astype("<f8")
        at = range(0, len(vector), PIECE)
        columns = [pa.array(at, pa.int64()), pa.array([TaskContext.get().partitionId()] * len(at), pa.int64()), pa.array([vector[i : i + PIECE].tobytes() for i in at])]
        yield pa.RecordBatch.from_arrays(columns, ["at", "task", "part"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, "<f8") for x in group.sort_values("task")["part"])
        return pd.DataFrame({"at": group["at"].iloc[:1], "part": [total.tobytes()]})

    rows = parts.select("tokens").mapInArrow(run, "at long, task long, part binary").groupBy("at").applyInPandas(add, "at long, part binary").collect()
    return np.concatenate([np.frombuffer(r["part"], "<f8") for r in sorted(rows, key=lambda r: r["at"])] or [np.zeros(0)])


def text_tables(stream: np.ndarray, known: int, end: int, rows: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: how often each holds each known word, and the endings of its other words with their text."""
    bounds = np.concatenate(([0], np.flatnonzero(stream == end) + 1))
    for at in range(0, len(bounds) - 1, rows):
        some = bounds[at : at + rows + 1]
        part = stream[some[0] : some[-1]].astype(np.int64)
        owner = np.repeat(np.arange(len(some) - 1), np.diff(some))
        held = part < known
        counts = np.bincount(owner[held] * known + part[held], minlength=(len(some) - 1) * known).reshape(-1, known)
        yield counts.astype(np.float32), part[~held] - known, owner[~held]


def text_places(counts: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Where texts lie: the mean place of their known words."""
    return (counts @ place.astype(np.float32) / counts.sum(axis=1, keepdims=True)).astype(float)


def cluster(parts: DataFrame, known_n: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A cluster for each known word, and endings with theirs: words that occur in the same documents lie together."""
    rng, many = np.random.default_rng(0), len(known_n)
    place = rng.standard_normal((many, WIDTH))
    for _ in range(8):  # power iteration on the table of words and documents

        def work(runs: Iterator[np.ndarray], place: np.ndarray = place) -> np.ndarray:
            words, square, line = np.zeros((many, WIDTH)), np.zeros((WIDTH, WIDTH)), np.zeros(WIDTH + 1)
            for stream in runs:
                for counts, _, _ in text_tables(stream, many, end):
                    texts = text_places(counts, place)
                    words += counts.T @ texts.astype(np.float32)
                    square += texts.T @ texts
                    line += np.append(texts.sum(axis=0), len(texts))
            return np.concatenate([words.ravel(), square.ravel(), line])

        words, square, line, texts = np.split(summed(parts, work), np.cumsum([many * WIDTH, WIDTH * WIDTH, WIDTH]))
        mean = line / texts
        size, turned = np.linalg.eigh(square.reshape(WIDTH, WIDTH) - texts * np.outer(mean, mean))
        basis = turned * np.where(size > 1e-6 * max(size.max(), 1e-9), 1 / np.sqrt(np.maximum(size, 1e-12)), 0)
        before, place = place, (words.reshape(many, WIDTH) / np.maximum(known_n, 1)[:, None] - mean) @ basis
    place[known_n == 0] = 0
    place /= np.linalg.norm(place, axis=1, keepdims=True) + 1e-9
    centres = place[rng.choice(np.flatnonzero(known_n), RARE_CLASSES)]
    weight = np.sqrt(known_n)
    for _ in range(15):
        own = (place @ centres.T).argmax(axis=1)
        for c in range(RARE_CLASSES):
            if (own == c).any():
                centres[c] = (place[own == c] * weight[own == c, None]).sum(axis=0)
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-9
    names = [f"x{i}" for i in range(WIDTH)]
    scale = 2.0**24 / (np.abs(basis).max() + 1e-9)  # sums of whole numbers do not depend on their order

    def endings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.column(0):
                for counts, tails, owner in text_tables(np.frombuffer(x.as_py(), "<u4"), many, end):
                    if len(tails):
                        texts = np.rint((text_places(counts, before) - mean) @ basis * scale).astype(np.int64)
                        order = np.argsort(tails, kind="stable")
                        found, firsts = np.unique(tails[order], return_index=True)
                        sums = np.add.reduceat(texts[owner[order]], firsts)
                        yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(c) for c in sums.T)], ["tail", *names])

    def nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.stack([c.to_numpy() for c in batch.columns[1:]], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((sums @ centres.T).argmax(axis=1))], ["tail", "class"])

    sums = parts.select("tokens").mapInArrow(endings, ", ".join(f"{c} long" for c in ["tail", *names])).groupBy("tail").agg(*(F.sum(c).alias(c) for c in names))
    found = sums.mapInArrow(nearest, "tail long, class long").toArrow().to_pandas().sort_values("tail")
    return own, found["tail"].to_numpy(), found["class"].to_numpy()


def train(parts: DataFrame, weights: recurrent.Weights, number: np.ndarray, model: Model) -> recurrent.Weights:
    """Weights after one pass over all training tokens; ``number`` has the model's number of each known word."""
    shapes = {k: x.shape for k, x in weights.items()}
    for turn in range(TURNS):
        shared = parts.sparkSession.sparkContext.broadcast((weights, number, model))

        def work(runs: Iterator[np.ndarray], turn: int = turn, shared=shared) -> np.ndarray:
            weights, number, model = shared.value
            found = np.concatenate([np.zeros(0, "<u4"), *runs]).astype(np.int64)
            held = found < len(number)
            found[held] = number[found[held]]
            found[~held] = len(number) + model.rare_class(found[~held] - len(number))
            own = recurrent.train({k: x.copy() for k, x in weights.items()}, found, len(number), turn / TURNS, (turn + 1) / TURNS)
            return np.append(np.concatenate([x.ravel() for x in own.values()]).astype(float) * len(found), len(found))

        total = summed(parts.where(F.col("turn") == turn), work)
        if len(total) and total[-1]:
            cuts = np.cumsum([x.size for x in weights.values()])[:-1]
            weights = {k: x.reshape(shapes[k]).astype(np.float32) for k, x in zip(shapes, np.split(total[:-1] / total[-1], cuts))}
    return weights


class Model:
    """What tasks need to number tokens and score documents."""

    weights: recurrent.Weights

    def __init__(self, words: np.ndarray, endings: np.ndarray, classes: np.ndarray, counted: tuple[np.ndarray, np.ndarray]):
        self.words = len(words)
        self.counted_keys, self.counted = counted
        self.number = np.full(len(self.counted_keys) + 1, -1)
        at = np.searchsorted(self.counted_keys, words)
        held = (at < len(self.counted_keys)) & (self.counted_keys[np.minimum(at, len(self.counted_keys) - 1)] == words) if len(self.counted_keys) else np.zeros(self.words, bool)
        self.number[at[held]] = np.flatnonzero(held)
        self.end = int(np.flatnonzero(words == END_KEY)[0])
        self.endings, self.classes, self.class_words = endings, classes, np.zeros((RARE_CLASSES, 2))

    def rare_class(self, tails: np.ndarray) -> np.ndarray:
        """The class of rare words by their endings; unknown endings fall in the first."""
        if not len(self.endings):
            return np.zeros(len(tails), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.endings, tails), len(self.endings) - 1)
        return np.where(self.endings[at] == tails, self.classes[at], 0)


def counted_words(counts: DataFrame, most: int) -> pd.DataFrame:
    """The words with the highest counts, as many whole counts as fit into ``most`` words."""
    steps = counts.groupBy(F.floor(F.log2("n") * 8).alias("step")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).collect()
    least, held = None, 0
    for r in sorted(steps, key=lambda r: -r["step"]):
        held += r["words"]
        if held > most:
            break
        least = r["least"]
    rows = counts.where(F.col("n") >= least) if least is not None else counts.where("false")
    return rows.select("key", "n").toArrow().to_pandas()


def learn(docs: DataFrame, learnable: Column) -> tuple[Model, DataFrame, int, int]:
    """The model, all word counts, and how many training tokens and distinct ones there are."""
    spark = docs.sparkSession
    known = docs.where(learnable)
    counts = stage(word_counts(known), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counted_words(counts, COUNTED_WORDS).sort_values(["n", "key"], ascending=[False, True])
    head = top.head(MODEL_WORDS)
    frequent_keys = np.union1d(head["key"].to_numpy(dtype=np.int64).view(np.uint64), [END_KEY])
    keys = top["key"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    counted = keys[order], top["n"].to_numpy()[order]
    frequent_n = np.zeros(len(frequent_keys), dtype=np.int64)
    held = np.isin(frequent_keys, counted[0])
    frequent_n[held] = counted[1][np.searchsorted(counted[0], frequent_keys[held])]
    own, endings, classes_of = np.zeros(len(frequent_keys), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if total:
        parts = stage(training_tokens(known, frequent_keys), "training-tokens").coalesce(max(1, total // TASK_TOKENS))
        own, endings, classes_of = cluster(parts, frequent_n, int(np.searchsorted(frequent_keys, END_KEY)))
    by_class = np.lexsort((-frequent_n, own))  # words of a cluster share classes
    model = Model(frequent_keys[by_class], endings, classes_of, counted)
    # tokens and distinct words of each class of rare words, over the whole vocabulary
    frequent = spark.createDataFrame(pd.DataFrame({"key": frequent_keys.view(np.int64)}))
    shared = spark.sparkContext.broadcast(model)

    def classes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, RARE_CLASSES))
        for batch in batches:
            c = shared.value.rare_class(batch.column(1).to_numpy())
            sums += [np.bincount(c, batch.column(0).to_numpy(), RARE_CLASSES), np.bincount(c, minlength=RARE_CLASSES)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(RARE_CLASSES)), pa.array(sums[0]), pa.array(sums[1])], ["class", "n", "words"])

    rare = counts.join(F.broadcast(frequent), "key", "left_anti").select("n", "tail").mapInArrow(classes, "class long, n double, words double")
    for r in rare.groupBy("class").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).collect():
        model.class_words[r["class"]] = r["n"], r["words"]
    model.weights = recurrent.initial(np.concatenate([frequent_n[by_class], model.class_words[:, 0]]), model.words, HIDDEN)
    if total:
        model.weights = train(parts, model.weights, np.argsort(by_class), model)
    return model, counts, total, distinct


def score_documents(docs: DataFrame, learnable: Column) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, token counts, the score by counts alone, and the model's score."""
    model, counts, total, distinct = learn(docs, learnable)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"{ROW} long, doc_id long, held_out boolean, n_tokens long, known long, base double, model double, rare array<long>"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        share = np.log10(m.class_words[:, 0] + 0.5 * (m.class_words[:, 1] + 1))
        for batch in (s for b in batches for s in slices(b, 3)):
            keys, tails, bounds = tokens(batch.column(3))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            at = np.searchsorted(m.counted_keys, keys)
            counted = np.append(m.counted_keys, 0)[at] == keys
            number = np.where(counted, m.number[at], m.end if not len(m.counted_keys) else -1)
            number[keys == END_KEY] = m.end
            rare = number < 0
            classes = m.rare_class(tails[rare])
            number[rare] = m.words + classes
            own = np.log10(np.append(m.counted, 0)[at] + 0.5)
            own[~counted] = 0  # joined by word later
            add = lambda of, x: np.bincount(of, x, minlength=batch.num_rows)
            model = recurrent.document_log_likelihoods(m.weights, number, bounds, m.end, m.words) / np.log(10)
            model += add(owner[rare], own[rare] - share[classes])
            open_ends = np.concatenate(([0], np.cumsum(np.bincount(owner[~counted], minlength=batch.num_rows))))
            lists = pa.ListArray.from_arrays(pa.array(open_ends, pa.int32()), pa.array(keys[~counted].view(np.int64)))
            columns = [*batch.columns[:3], pa.array(np.diff(bounds)), pa.array(add(owner, counted).astype(np.int64)), pa.array(add(owner, own)), pa.array(model), lists]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    rows = docs.select(ROW, F.col("doc_id").cast("long").alias("doc_id"), (~learnable).alias("held_out"), "text")
    scored = stage(rows.mapInArrow(run, schema), "scores")
    words = scored.select(ROW, F.explode("rare").alias("key")).join(counts.select("key", "n"), "key", "left")
    late = words.groupBy(ROW).agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("late"), F.count("n").alias("late_known"))
    late_score = F.coalesce("late", F.lit(0.0))
    return scored.drop("rare").join(late, ROW, "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("late_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + late_score - F.col("n_tokens") * F.lit(float(np.log10(total + 0.5 * (distinct + 1))))).alias("base_score"), (F.col("model") + late_score).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under a model of four fifths of them."""
    return score_documents(numbered(documents(spark, folder)), fold(5) != 1)
