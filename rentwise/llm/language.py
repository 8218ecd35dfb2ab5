"""Language of whole texts by a string kernel.

Two texts are as similar as the sets of byte n-grams (1 to 4 bytes, A-Z
lower-cased) that occur in them: the number they share over the geometric mean
of their sizes.  A bounded sample of ``per_language`` labelled documents per
language is compared with ``landmarks`` of its members only (the Nystrom
method), and one kernel ridge regression per language learns to tell it from
the rest.  As the kernel is a product of presence vectors, the landmarks fold
into one weight per n-gram and language, and whole batches are scored by one
matrix product.

Defined cases: a text that is null or has no letter is ``und`` with score 0,
and so is every text if nothing was learned; ties go to the alphabetically
first language; repeated rows get equal results; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.llm.tables import documents, fold
from rentwise.llm.text import text_buffer

BUCKETS = 1 << 15
LENGTHS = 4
BATCH_TEXTS = 64
UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A") : ord("Z") + 1] += 32


def presence(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per text: 1 for each hashed n-gram that occurs in it, scaled to length 1."""
    out = np.zeros((len(bounds) - 1, BUCKETS), dtype=np.float32)
    for row, (a, b) in enumerate(zip(bounds, bounds[1:])):
        flags = out[row]
        for at in range(a, b, 1 << 18):  # overlapping pieces bound what a very long text needs
            part = _LOWER[data[at : min(b, at + (1 << 18) + LENGTHS - 1)]]
            code = part * np.uint32(0x9E3779B1)
            flags[code >> np.uint32(17)] = 1
            for n in range(1, LENGTHS):
                if len(part) > n:
                    code = (code[:-1] ^ (part[n:] + np.uint32(n << 8))) * np.uint32(0x85EBCA6B)
                    flags[code >> np.uint32(17)] = 1
    return out / np.maximum(np.sqrt(out.sum(axis=1, keepdims=True)), 1)


def fit(sample: pd.DataFrame, landmarks: int, ridge: float) -> pd.DataFrame:
    """Weights per n-gram for each language of ``sample`` (text, lang, order)."""
    sample = sample.sort_values(["order", "text"]).reset_index(drop=True)
    names = sorted(sample["lang"].unique())
    data, bounds = text_buffer(pa.array(sample["text"], pa.large_string()))
    target = np.where(sample["lang"].to_numpy()[:, None] == np.array(names), 1.0, -1.0)
    marks = presence(data, bounds[: min(landmarks, len(sample)) + 1])
    among = marks @ marks.T
    left, right = ridge * len(sample) * among.astype(np.float64), np.zeros((len(marks), len(names)))
    for at in range(0, len(sample), BATCH_TEXTS):
        near = (presence(data, bounds[at : at + BATCH_TEXTS + 1]) @ marks.T).astype(np.float64)
        left += near.T @ near
        right += near.T @ target[at : at + BATCH_TEXTS]
    alpha = np.linalg.lstsq(left + 1e-8 * np.eye(len(marks)), right, rcond=None)[0]
    weights = (marks.T @ alpha).astype("<f4")
    return pd.DataFrame({"lang": names, "weights": [weights[:, i].tobytes() for i in range(len(names))]})


def first_ids(known: DataFrame, most: int) -> DataFrame:
    """(doc_id, lang) of the ``most`` rows of each language whose ids have the smallest hashes.

    Hashes are first counted in bins that narrow towards the smallest, and only rows up to the
    bin that completes ``most`` are ranked, so a language that holds most rows is never sorted.
    """
    order = F.xxhash64("doc_id")
    rows = known.select("doc_id", "lang", F.floor(4 * F.log2(F.greatest(order.cast("double") + 2.0**63, F.lit(1.0)))).alias("bin"))
    before = F.sum("n").over(Window.partitionBy("lang").orderBy("bin")) - F.col("n")
    bins = rows.groupBy("lang", "bin").agg(F.count(F.lit(1)).alias("n")).withColumn("before", before)
    last = bins.where(F.col("before") < most).groupBy("lang").agg(F.max("bin").alias("last"))
    # one row per language, as in the model
    few = rows.join(F.broadcast(last), "lang").where("bin <= last")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id"))
    return few.withColumn("place", place).where(F.col("place") <= most).select("doc_id", "lang")


def learn(docs: DataFrame, learnable: Column, per_language: int = 1000, landmarks: int = 256, ridge: float = 1e-4) -> tuple[list[str], np.ndarray]:
    """Languages and their n-gram weights from at most ``per_language`` documents each."""
    order = F.xxhash64("doc_id")
    known = docs.where(learnable & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    chosen = known.join(F.broadcast(first_ids(known, per_language).select("doc_id").distinct()), "doc_id").where("text is not null").select("text", "lang", order.alias("order"))
    fitted = chosen.groupBy().applyInPandas(lambda g: fit(g[["text", "lang", "order"]], landmarks, ridge), "lang string, weights binary").collect()
    fitted.sort(key=lambda r: r["lang"])
    return [r["lang"] for r in fitted], np.array([np.frombuffer(r["weights"], "<f4") for r in fitted]).reshape(-1, BUCKETS).T


def has_letter(text: str | None) -> bool:
    return text is not None and any(c.isalpha() for c in text)


def predict(docs: DataFrame, names: list[str], weights: np.ndarray) -> DataFrame:
    """``docs`` with the predicted language ``lang_pred`` and its ``score``; text must be a column."""
    model = docs.sparkSession.sparkContext.broadcast((names, weights))
    added = "lang_pred string, score double"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights = model.value
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text"))
            data, bounds = text_buffer(text)
            found, score = np.full(len(text), UNKNOWN, dtype=object), np.zeros(len(text))
            for at in range(0, len(text) if names else 0, BATCH_TEXTS):
                margin = presence(data, bounds[at : at + BATCH_TEXTS + 1]) @ weights
                found[at : at + BATCH_TEXTS] = np.array(names, dtype=object)[margin.argmax(axis=1)]
                score[at : at + BATCH_TEXTS] = np.clip((margin.max(axis=1) + 1) / 2, 0, 1)
            none = np.array([not has_letter(t.as_py()) for t in text], dtype=bool)
            found[none], score[none] = UNKNOWN, 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(score)], [*batch.schema.names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, {added}")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, folder)
    names, weights = learn(docs, fold(4) != 2)
    return predict(docs.select("doc_id", (fold(4) == 2).alias("held_out"), "text"), names, weights).drop("text")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that have no language: null ones and those without a letter."""
    names, weights = learn(docs, F.lit(True))
    if not names:  # without labels, a text still has a language if it has a letter
        names, weights = ["any"], np.zeros((BUCKETS, 1), dtype=np.float32)
    own = {c: f"_own_{c}" for c in ("lang_pred", "score") if c in docs.columns}
    kept = predict(docs.withColumnsRenamed(own), names, weights).where(F.col("lang_pred") != UNKNOWN).drop("lang_pred", "score")
    return kept.withColumnsRenamed({held: c for c, held in own.items()}).select(*docs.columns)
