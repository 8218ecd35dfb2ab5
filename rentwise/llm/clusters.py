"""Clustering of embeddings around centroids, with ns-bounds that spare most distance computations.

Vectors and centroids are whole numbers, so that any order of summing gives the same
result.  Every round assigns each vector to its nearest centroid and moves each centroid
to the floor of the mean of its vectors.

A vector keeps the round in which all its distances were last computed, the distance to
its own centroid then, and that to the nearest other one.  All earlier centroids are
kept too.  Since that round, a centroid has moved by the norm of its total displacement,
which is never more than the sum of its moves in the rounds between.  The own distance
may have grown by the own centroid's displacement, and the other one shrunk by the
largest of the others.  As long as the first stays below the second, the vector stays
where it is; otherwise its distances are all computed again, exactly.

The vectors are written anew with their bounds after every round, so a lost executor costs
the tasks of one round.  Each task adds up only the vectors that changed their cluster,
and a round sends the driver one row per centroid and component.

Defined cases: vectors of another length, or with a null or non-finite component, are left
out; equally near centroids: the one with the smaller number; with fewer vectors than
centroids each vector starts one; repeated rows count each time, and may start several
centroids; an empty table gives an empty result; other columns are ignored.  A component of
2**27 or more after scaling is an error, since its distances exceed 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.sources.lake import remove_made, stage

SIZE = 64
SCALE = 1024
LARGEST = 1 << 27
CENTROIDS = 8
ROUNDS = 10
# Bounds are rounded numbers; a gap narrower than this share of them is settled exactly.
ROUNDING = 1e-9
STATE = "vec_id long, v array<int>, cluster int, seen int, own double, other double, moved array<long>, n long"


def whole_vectors(vectors: DataFrame, column: str = "embedding", size: int = SIZE) -> DataFrame:
    """(vec_id, v): the complete vectors, each component scaled and rounded down."""
    x = F.col(column)
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double")) < F.lit(float("inf")), F.lit(False)))
    scaled = F.transform(x, lambda c: F.floor(c.cast("double") * SCALE))
    checked = F.when(F.forall(scaled, lambda c: F.abs(c) < LARGEST), scaled.cast("array<int>"))
    message = F.concat(F.lit("components too large to cluster in vector "), F.coalesce(F.col("vec_id").cast("string"), F.lit("null")))
    return vectors.where((F.size(x) == size) & finite).select("vec_id", F.coalesce(checked, F.raise_error(message).cast("array<int>")).alias("v"))


def first_centroids(vectors: DataFrame, k: int = CENTROIDS, seed: int = 3) -> np.ndarray:
    """The vectors with the ``k`` smallest hashes of seed and id, in their order."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r["v"] for r in vectors.select("v", mark.alias("mark")).orderBy("mark", "v").limit(k).collect()], dtype=np.int64)


def matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, size)


def squared(v: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of every vector to every centroid, exact."""
    return np.stack([np.square(v - c).sum(axis=1) for c in centroids], axis=1)


def reach(history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each earlier round: how far each centroid lies from its place then, and the farthest of the others."""
    moved = np.sqrt(np.stack([np.square(history[-1] - then).sum(axis=1) for then in history]).astype(float))
    others = np.stack([np.where(np.eye(len(m), dtype=bool), 0.0, m).max(axis=1) for m in moved])
    return moved, others


def assign(v: np.ndarray, cluster: np.ndarray, seen: np.ndarray, own: np.ndarray, other: np.ndarray, history: list[np.ndarray]) -> int:
    """Bring clusters and bounds up to the last centroids of ``history``, in place; returns how many vectors were scanned.

    ``seen`` is the round of a vector's last scan, or -1 before the first.
    """
    moved, others = reach(history)
    known = np.maximum(seen, 0), np.maximum(cluster, 0)
    high = own + moved[known]
    low = other - others[known]
    scan = np.flatnonzero((seen < 0) | ~(high * (1 + ROUNDING) < low * (1 - ROUNDING)))
    if len(scan):
        distance = squared(v[scan], history[-1])
        nearest = distance.argmin(axis=1)
        rows = np.arange(len(scan))
        cluster[scan], seen[scan], own[scan] = nearest, len(history) - 1, np.sqrt(distance[rows, nearest])
        rest = distance.astype(float)
        rest[rows, nearest] = np.inf
        other[scan] = np.sqrt(rest.min(axis=1))
    return len(scan)


def one_round(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """The vectors with new clusters and bounds, then per task and centroid what its vectors' sum and number changed by."""
    k, size = history[-1].shape
    names = [c.split()[0] for c in STATE.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            v = matrix(batch.column(1), size)
            before, seen, own, other = (batch.column(i).to_numpy().copy() for i in range(2, 6))
            cluster = before.copy()
            assign(v, cluster, seen, own, other, history)
            for at, sign in ((cluster, 1), (before, -1)):
                for j in np.unique(at[(before != cluster) & (at >= 0)]):
                    chosen = (at == j) & (before != cluster)
                    sums[j] += sign * v[chosen].sum(axis=0)
                    counts[j] += sign * int(chosen.sum())
            nothing = [pa.nulls(len(v), t) for t in (pa.list_(pa.int64()), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, (cluster, seen, own, other)), *nothing], names)
        empty = [pa.nulls(k, t) for t in (pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.float64(), pa.float64())]
        yield pa.RecordBatch.from_arrays(
            [empty[0], empty[1], pa.array(np.arange(k, dtype=np.int32)), *empty[2:], pa.array(sums.tolist(), pa.list_(pa.int64())), pa.array(counts)], names
        )

    return state.select(*names[:6]).mapInArrow(run, STATE)


def changes(written: DataFrame, k: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """What the vectors' sum and number changed by, per centroid."""
    rows = written.where("n is not null").select("cluster", "n", F.posexplode("moved").alias("i", "x"))
    sums, counts = np.zeros((k, size), dtype=object), np.zeros(k, dtype=object)
    for r in rows.groupBy("cluster", "i").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("x"), F.sum("n").alias("n")).collect():
        sums[r["cluster"], r["i"]], counts[r["cluster"]] = int(r["x"]), r["n"]
    return sums, counts


def cluster(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, v, cluster) of every vector of ``vectors`` (vec_id, v), and the centroids after ``rounds`` rounds."""
    spark = vectors.sparkSession
    made: list[str] = []
    new = {"cluster": F.lit(-1), "seen": F.lit(-1), "own": F.lit(0.0), "other": F.lit(0.0)}
    state = stage(vectors.select("vec_id", "v", *[c.alias(n) for n, c in new.items()]), "vectors", made)
    start = first_centroids(state, k, seed)
    if not len(start):
        return state, start
    history = [start]
    sums, counts = np.zeros(start.shape, dtype=object), np.zeros(len(start), dtype=object)
    for last in [False] * rounds + [True]:
        before, made = made, []
        written = stage(one_round(state, history), "clusters", made)
        remove_made(spark, before)
        state = written.where("n is null")
        if not last:
            more = changes(written, *start.shape)
            sums, counts = sums + more[0], counts + more[1]
            history.append(np.array([[x // n for x in s] if n else c for s, n, c in zip(sums, counts, history[-1])], dtype=np.int64))
    return state, history[-1]


def with_distances(clustered: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Each vector's squared distance to its centroid, with the sums over its cluster and over all."""
    spark = clustered.sparkSession
    square = F.aggregate(F.zip_with("v", "c", lambda a, b: (a - b) * (a - b)), F.lit(0).cast("long"), lambda s, x: s + x)

    def measured(extra: dict[str, list], types: str) -> DataFrame:
        table = list(zip(range(len(centroids)), centroids.tolist(), *extra.values()))
        return clustered.join(F.broadcast(spark.createDataFrame(table, f"cluster int, c array<long>{types}")), "cluster").select("vec_id", "cluster", square.alias("distance"), *extra)

    sums = {r["cluster"]: r["s"] for r in measured({}, "").groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    inertia = [sums.get(j, 0) for j in range(len(names))]
    extra = {"cluster_inertia": inertia, "inertia": [sum(inertia)] * len(names), "centroid_sha256": names}
    return measured(extra, ", cluster_inertia long, inertia long, centroid_sha256 string")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, squared distance and inertia of every complete vector of the embedding table."""
    clustered, centroids = cluster(whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")))
    return with_distances(clustered, centroids)
