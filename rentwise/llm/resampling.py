"""Selection of target-like texts by importance resampling.

Two generative models of hashed words and word pairs are counted: one of the
target, a bounded sample of documents labelled good, and one of the raw corpus,
over all its documents.  A document's importance is the ratio of the
probabilities that the two models give its text, taken per word: the plain
ratio of whole texts grows with their length, which ranks short unsuitable
texts above long suitable ones.  Gumbel noise, drawn from a hash of the
document's id, is added to the logarithm; the ``k`` highest sums are a sample
without replacement in proportion to importance.

``k`` is a share of the corpus: by default the share of good ones among the
labelled documents.  The cut is exact and found by narrowing a histogram, so no
task sorts or holds all documents.

Defined cases: null and empty texts have the importance 1; without good labels
the two models are equal and chance decides; rows that tie at the cut, such as
repeated ones, all stay; an empty table gives an empty result; other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.tables import bounded_sample, documents
from rentwise.llm.text import shingle_keys, word_keys
from rentwise.sources.lake import stage

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
SLICE_TEXTS = 2000


def buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of all texts as buckets, whose text each is of, and each text's number of words."""
    keys, bounds = word_keys(texts)
    pairs, pair_bounds = shingle_keys(keys, bounds, 2)
    owner = [np.repeat(np.arange(len(texts)), np.diff(b)) for b in (bounds, pair_bounds)]
    return (np.concatenate([keys, pairs]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate(owner), np.diff(bounds)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, SLICE_TEXTS):
        yield batch.slice(at, SLICE_TEXTS)


def feature_counts(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the target (row 0) and in all documents (row 1)."""
    marked = docs.select("doc_id", "text").join(F.broadcast(good.withColumn("good", F.lit(True))), "doc_id", "left")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                bucket, owner, _ = buckets(part.column(1))
                target = part.column(2).fill_null(False).to_numpy(zero_copy_only=False)
                counts[0] += np.bincount(bucket[target[owner]], minlength=BUCKETS)
                counts[1] += np.bincount(bucket, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts[0]), pa.array(counts[1])], ["bucket", "target", "raw"])

    parts = marked.select("doc_id", "text", "good").mapInArrow(run, "bucket long, target long, raw long")
    out = np.zeros((2, BUCKETS), dtype=np.int64)
    for r in parts.groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).collect():
        out[:, r["bucket"]] = r["target"], r["raw"]
    return out


def log_ratio(counts: np.ndarray) -> np.ndarray:
    """Per bucket: log probability in the target less that in the raw corpus; the raw model also fills in for rare buckets."""
    raw = (counts[1] + 1) / (counts[1].sum() + BUCKETS)
    target = (counts[0] + 1000 * raw) / (counts[0].sum() + 1000)
    return np.log(target / raw)


def weigh(docs: DataFrame, ratio: np.ndarray, sharpness: float) -> DataFrame:
    """Per document the log importance: ``sharpness`` times the mean log ratio per word."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                bucket, owner, words = buckets(part.column(1))
                total = np.bincount(owner, ratio[bucket], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sharpness * total / np.maximum(words, 1))], ["doc_id", "log_weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, log_weight double")


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The exact ``k``-th largest value, by histograms over ever narrower ranges."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        step = (high - low) / bins
        bin_of = F.least(F.floor((F.col(column) - low) / step), F.lit(bins - 1)) if step else F.lit(0)
        inside = rows.where(F.col(column).between(low, high)).groupBy(bin_of.alias("bin"))
        for r in sorted(inside.agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect(), key=lambda r: -r["bin"]):
            if k <= r["n"]:
                low, high = r["low"], r["high"]
                break
            k -= r["n"]
    return low


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, target_documents: int = 20_000, sharpness: float = 100.0) -> DataFrame:
    """Per document: log importance, the sum with noise that ranks it, and whether it is drawn."""
    judged = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    if share is None:
        share = judged.agg(F.avg("quality")).first()[0]
        share = 1.0 if share is None else float(share)
    ratio = log_ratio(feature_counts(docs, bounded_sample(judged.where("quality = 1"), target_documents)))
    uniform = (F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0)), F.lit(7)), F.lit(2**52)) + 0.5) / 2**52
    ranked = stage(weigh(docs, ratio, sharpness).withColumn("rank_value", F.col("log_weight") - F.log(-F.log(uniform))), "importance")
    count = ranked.count()
    cut = kth_largest(ranked, "rank_value", max(1, round(share * count))) if count else 0.0
    return ranked.withColumn("kept", F.col("rank_value") >= cut)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn as target-like, with their importance."""
    drawn = resample(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
    return drawn
