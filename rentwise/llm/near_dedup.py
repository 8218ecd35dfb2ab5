"""Near duplicates by a multi-index Hamming join over MinHash signatures.

A text's set is its distinct word shingles.  Its signature has ``VALUES``
MinHash values of 16 bits each; two signatures are as far apart as values
differ.  The values are cut into chunks of four.  By the pigeonhole principle,
of two signatures at most ``MAX_DISTANCE`` apart some chunk differs in one
value or none, so every chunk is indexed four times, with each value left out
once, and such a pair meets in at least one bucket.  Sets that overlap by 80 %
lie further apart than that with a chance of about 1 in 40,000.  Links are
confirmed on the full sets.

Only the components of the links are asked for, so the pairs inside a bucket
are never listed:

1. Texts with equal sets become one node.
2. In every bucket each node is compared with one hub, and the confirmed links
   are joined into components.  This repeats with other hubs while many nodes
   of a bucket still lie in different components.
3. In small buckets, the sets that still lie in different components are compared by
   their parities: ``BITS`` bits, each of which a shingle flips.  Two sets' parities
   differ in no more bits than the sets differ in shingles, so no link is lost.
4. In large buckets such sets are described by how they differ from what most of
   their crowd holds.  Only those that share an early difference are compared, by their
   parities as well, which loses no link between them either.

Defined cases: a text with fewer words than a shingle has its whole sequence as
its one shingle; null texts and texts without a word have an empty set and are
linked with nothing; repeated rows are equal sets; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.components import components
from rentwise.llm.substring_dedup import with_text
from rentwise.llm.tables import ROW, documents, numbered
from rentwise.llm.text import mix, shingle_keys, slices, word_keys
from rentwise.sources.lake import stage

VALUES, CHUNK = 40, 4
MAX_DISTANCE = 2 * (VALUES // CHUNK) - 1
SLICE_TEXTS = 1000
#: Pairs in different components per indexed row, above which another round of hubs pays.  A pair may meet in
#: several buckets and is compared once.
PAIRS_PER_ROW = 100
MOST_ROUNDS = 6
BITS = 512
_seeds = np.random.default_rng(5).integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted, and each text's bounds among them."""
    keys, bounds = shingle_keys(*word_keys(texts), size)
    sets = [np.unique(keys[a:b]) for a, b in zip(bounds, bounds[1:])]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def signatures(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of 16-bit MinHash values per non-empty set."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.zeros((len(starts), VALUES), dtype="<u2")
    for i, seed in enumerate(_seeds if len(starts) else ()):
        least = np.minimum.reduceat((keys ^ (seed >> np.uint64(7))) * seed, starts)
        out[:, i] = (mix(least) >> np.uint64(48)).astype("<u2")
    return out


def parities(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``BITS`` bits per set, as 64-bit integers: whether an odd number of its shingles falls on each bit."""
    many = len(bounds) - 1
    at = np.repeat(np.arange(many) * BITS, np.diff(bounds)) + (keys % np.uint64(BITS)).astype(np.int64)
    odd = np.bincount(at, minlength=many * BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).reshape(many, BITS // 64)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def may_overlap(percent: int) -> str:
    """Whether sets ``a`` and ``b`` can overlap by ``percent``, as far as their sizes ``n`` and parities ``bits`` tell."""
    differ = " + ".join(f"bit_count(bits_a[{i}] ^ bits_b[{i}])" for i in range(BITS // 64))
    return f"{100 + percent} * greatest(abs(n_a - n_b), {differ}) <= {100 - percent} * (n_a + n_b)"


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """Per row: its id, the number of its shingles, a 128-bit digest of the set, its signature, and its parities."""
    schema = f"{ROW} long, doc_id long, n_shingles long, d1 long, d2 long, signature binary, bits array<long>"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_TEXTS):
                part = batch.slice(at, SLICE_TEXTS)
                keys, bounds = distinct_shingles(part.column(2), size)
                count = np.diff(bounds)
                sums = [np.concatenate(([np.uint64(0)], np.cumsum(mix(keys + np.uint64(k))))) for k in (1, 2)]
                digest = [pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums]
                signature = np.full(part.num_rows, None, dtype=object)
                signature[count > 0] = [s.tobytes() for s in signatures(keys, bounds)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(count), *digest, pa.array(signature, pa.binary()), lists(parities(keys, bounds))], [c.split()[0] for c in schema.split(", ")])

    return docs.select(ROW, F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def bucket_keys(nodes: DataFrame) -> DataFrame:
    """(key, node): for every chunk the keys of its values with one left out."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype="<u2").reshape(-1, VALUES // CHUNK, CHUNK).astype(np.uint64)
            node = batch.column(0).to_numpy()
            for chunk in range(VALUES // CHUNK):
                for left_out in range(CHUNK):
                    kept = np.delete(values[:, chunk], left_out, axis=1)
                    key = (kept[:, 0] << np.uint64(32)) | (kept[:, 1] << np.uint64(16)) | kept[:, 2]
                    key = mix(key + (np.uint64(chunk * CHUNK + left_out) << np.uint64(48)))
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(node)], ["key", "node"])

    return nodes.select("node", "signature").mapInArrow(run, "key long, node long")


def confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose signatures are near and whose full sets overlap by ``percent``."""

    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype="<u2").reshape(-1, VALUES) for c in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((one != two).sum(axis=1) <= MAX_DISTANCE))

    def alike(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple = (None, None)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_TEXTS):
                part = batch.slice(at, SLICE_TEXTS)
                names = part.column(0).to_pylist()
                keys, bounds = distinct_shingles(part.column(3), size)
                good = []
                for i, name in enumerate(names):
                    if held[0] != name:  # neighbouring rows share their first text
                        held = (name, distinct_shingles(part.column(2).slice(i, 1), size)[0])
                    other = keys[bounds[i] : bounds[i + 1]]
                    both = len(np.intersect1d(held[1], other, assume_unique=True))
                    good.append(100 * both >= percent * (len(held[1]) + len(other) - both))
                yield part.select([0, 1]).filter(pa.array(good, pa.bool_()))

    side = lambda name: nodes.select(F.col("node").alias(name), F.col("signature").alias(f"signature_{name}"))
    close = stage(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "signature_a", "signature_b").mapInArrow(near, "a long, b long"), "near-pairs")
    # the texts of the few rows that are in a pair, written once
    asked = close.select(F.explode(F.array("a", "b")).alias(ROW)).distinct()
    texts = stage(with_text(docs, stage(asked, "near-rows")), "near-texts")
    text = lambda name: texts.select(F.col(ROW).alias(name), F.col("text").alias(f"text_{name}"))
    both = close.join(text("b"), "b").join(text("a"), "a").select("a", "b", "text_a", "text_b")
    return stage(both.mapInArrow(alike, "a long, b long"), "links")


def differences(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """How the sets of each group differ from what most of the group holds, for ``members`` (crowd, node, root).

    Two linked sets of ``n`` and ``m`` shingles differ in at most
    ``(100 - percent) / (100 + percent) * (n + m)`` of them, and their differences from a
    third set differ in the same ones.  So if both differ from the third in few
    shingles, they are linked.  If not, they share a difference, and with all differences in
    one order, rare ones first, the places of the first shared one add up to no more than that
    bound.  What most of a group holds is thus never listed.

    Returns (crowd, node, root, n, gap, entry, place, bits): the first differences of each
    set, and a row of place -1 for the set itself.  Sets whose gaps add up to 0 or less are linked.
    Every row has the parities of its set.
    """
    schema = "crowd long, node long, root long, n long, gap long, entry long, place long, bits array<long>"

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                keys, bounds = distinct_shingles(part.column(1), size)
                crowds = np.repeat(part.column(0).to_numpy(), np.diff(bounds))
                order = np.lexsort((keys, crowds))
                crowds, keys = crowds[order], keys[order]
                first = np.flatnonzero(np.concatenate(([True], (crowds[1:] != crowds[:-1]) | (keys[1:] != keys[:-1])))[: len(keys)])
                count = np.diff(np.append(first, len(keys)))
                yield pa.RecordBatch.from_arrays([pa.array(crowds[first]), pa.array(keys[first].view(np.int64)), pa.array(count)], ["crowd", "shingle", "n"])

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 4):
                keys, bounds = distinct_shingles(part.column(4), size)
                common = part.column(3)
                ends = common.offsets.to_numpy()
                shingle = common.values.field("shingle").to_numpy().view(np.uint64)
                most = common.values.field("most").to_numpy(zero_copy_only=False)
                count, entries, gap = np.diff(bounds), [], []
                for i, n in enumerate(count):
                    mine, known = keys[bounds[i] : bounds[i + 1]], slice(ends[i], ends[i + 1])
                    has = np.isin(shingle[known], mine, assume_unique=True)
                    differs = np.concatenate((np.setdiff1d(mine, shingle[known], assume_unique=True), shingle[known][has != most[known]]))
                    gap.append((100 + percent) * len(differs) - (100 - percent) * n)
                    entries.append(np.concatenate(([np.uint64(0)], differs[: (100 - percent) * n // percent + 1])))
                lengths = np.array([len(e) for e in entries])
                place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) - 1
                columns = [np.repeat(c, lengths) for c in (*(part.column(c).to_numpy() for c in range(3)), count, np.array(gap))]
                columns += [np.concatenate(entries).view(np.int64), place]
                bits = lists(np.repeat(parities(keys, bounds), lengths, axis=0))
                yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in columns), bits], [c.split()[0] for c in schema.split(", ")])

    asked = members.select(F.col("node").alias(ROW)).distinct()
    texts = stage(with_text(docs, asked), "open-texts").withColumnRenamed(ROW, "node")
    both = members.join(texts, "node")
    held = both.select("crowd", "text").mapInArrow(listed, "crowd long, shingle long, n long").groupBy("crowd", "shingle").agg(F.sum("n").alias("n"))
    # of each crowd the shingles that a tenth of its sets hold, at most ten times as many as a set has on average
    held = held.join(members.groupBy("crowd").agg(F.count(F.lit(1)).alias("sets")), "crowd").where("n > 1 and 10 * n >= sets")
    entry = F.struct(F.least("n", F.col("sets") - F.col("n")).alias("differ"), "shingle", (2 * F.col("n") > F.col("sets")).alias("most"))
    common = held.groupBy("crowd").agg(F.sort_array(F.collect_list(entry)).alias("common"))
    none = F.array().cast(common.schema["common"].dataType)
    known = both.join(common, "crowd", "left").select("crowd", "node", "root", F.coalesce("common", none).alias("common"), "text")
    return known.mapInArrow(compared, schema)


def crowded_pairs(members: DataFrame, docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """(links, pairs) that connect every two linked sets of a crowd with different roots; the pairs are to be confirmed."""
    parts = stage(differences(members, docs, size, percent), "differences")
    heads = parts.where("place = -1")
    # whatever set is linked by its gap to any other is also linked to the one of least gap
    middle = heads.groupBy("crowd").agg(F.min(F.struct("gap", "node", "root")).alias("middle"))
    near = F.col("gap") + F.col("middle.gap") <= 0
    links = heads.join(middle, "crowd").where(near).select(F.col("middle.node").alias("a"), F.col("node").alias("b"))
    parts = parts.where("place >= 0").join(middle, "crowd").withColumn("joined", F.when(near, F.col("middle.root")).otherwise(F.col("root")))
    one, two = (parts.select("crowd", "entry", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "root", "joined", "n", "place", "bits"))) for side in "ab")
    within = f"{100 + percent} * (place_a + place_b) <= {100 - percent} * (n_a + n_b)"
    pairs = one.join(two, ["crowd", "entry"]).where(f"node_a < node_b and root_a != root_b and joined_a != joined_b and {within} and {may_overlap(percent)}")
    return links, pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def bucket_pairs(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(a, b) of every two sets of a bucket of ``members`` (key, node, root) that have different roots and may be linked."""
    known = members.join(nodes.select("node", F.col("n_shingles").alias("n"), "bits"), "node")
    one, two = (known.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "root", "n", "bits"))) for side in "ab")
    pairs = one.join(two, "key").where(f"node_a < node_b and root_a != root_b and {may_overlap(percent)}")
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def labelled(keys: DataFrame, links: DataFrame) -> DataFrame:
    """``keys`` with each node's component, the node itself where it has no link."""
    roots = components(links)
    return keys.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))


def near_duplicate_groups(docs: DataFrame, size: int, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (with ``_row``): doc_id, n_shingles, and ``group``, equal for all rows that links connect."""
    spark = docs.sparkSession
    rows = stage(sketch(docs, size), "sketches")
    sets = rows.where("n_shingles > 0").groupBy("d1", "d2", "n_shingles")
    nodes = stage(sets.agg(F.min(ROW).alias("node"), F.first("signature").alias("signature"), F.first("bits").alias("bits")), "sets")
    keys = bucket_keys(nodes)
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    keys = stage(keys.join(shared, "key"), "buckets")
    indexed = keys.count()
    links = spark.createDataFrame([], "a long, b long")
    held, before = keys.withColumn("root", F.col("node")), float("inf")
    for turn in range(MOST_ROUNDS):
        hub = F.min(F.struct(F.xxhash64("node", F.lit(turn)), "node", "root")).alias("hub")
        spread = held.groupBy("key").agg(hub, F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        pairs = held.join(spread, "key").where("root != hub.root").select(F.col("hub.node").alias("a"), F.col("node").alias("b"))
        links = links.unionByName(confirmed(pairs.distinct(), nodes, docs, size, percent))
        held = stage(labelled(keys, links), "labelled")
        sizes = held.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
        per_key = sizes.groupBy("key").agg(F.sum("n").alias("all"), F.max(F.struct("n", "root")).alias("main"), F.sum(F.col("n") * F.col("n")).alias("inside"))
        open_keys = stage(per_key.where("all * all > inside"), "open-buckets")
        left = open_keys.agg(F.sum((F.col("all") * F.col("all") - F.col("inside")) / 2)).first()[0] or 0
        if left <= PAIRS_PER_ROW * indexed or left > before / 2:
            break  # few are left, or most of them are no duplicates
        before = left
    still = stage(held.join(open_keys.select("key", "all", F.col("main.root").alias("crowd")), "key"), "open")
    small = F.col("all") <= 2 * PAIRS_PER_ROW
    rest = bucket_pairs(still.where(small).select("key", "node", "root"), nodes, percent)
    # the sets of a large bucket belong to the crowd named by the root of its largest component
    crowds = stage(still.where(~small).select("crowd", "node", "root").distinct(), "crowds")
    if not crowds.isEmpty():
        linked, crowded = crowded_pairs(crowds, docs, size, percent)
        links, rest = links.unionByName(linked), rest.unionByName(crowded)
    links = links.unionByName(confirmed(rest.distinct(), nodes, docs, size, percent))
    group = nodes.join(components(links), "node", "left")
    group = group.select("d1", "d2", "n_shingles", F.coalesce("root", "node").alias("group"))
    return rows.join(group, ["d1", "d2", "n_shingles"], "left").select(ROW, "doc_id", "n_shingles", F.coalesce("group", ROW).alias("group"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: its component of texts that overlap by 80 % of their word pairs."""
    rows = stage(near_duplicate_groups(numbered(documents(spark, folder)), 2), "near-duplicates")
    first = rows.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return rows.join(first, "group").select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, size: int = 5) -> DataFrame:
    """``docs`` with one row, the one of smallest id, of each group of near duplicates."""
    rows = numbered(docs)
    kept = near_duplicate_groups(rows, size).groupBy("group").agg(F.min(F.struct("doc_id", ROW)).alias("first"))
    return rows.join(kept.select(F.col(f"first.{ROW}").alias(ROW)), ROW, "left_semi").select(*docs.columns)
