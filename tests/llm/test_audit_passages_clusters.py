"""Filter audit, passage removal and clustering on small made-up tables, against brute-force versions."""

import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pytest

from rentwise.llm import clusters, filter_audit, passages

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, mask string"
SPACE = r"[ \t-\r]+"


def made_up(seed: int, n: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


PASSAGE = made_up(1, 80, 500)
BORDER = made_up(2, 35, 500)
TEXTS = [
    None, "", " \t\n", "one two", made_up(3, 90), made_up(3, 90), PASSAGE,
    made_up(4, 50) + "  " + PASSAGE + "\n" + made_up(5, 60), made_up(6, 20) + " " + " ".join(PASSAGE.split()[10:70]) + " Tail " + made_up(7, 40),
    "on " * 300, "on and " * 40, made_up(8, 30) + " " + BORDER + " " + made_up(9, 30), BORDER + " end", " ".join(BORDER.split()[1:]) + " other",
    PASSAGE.upper(), made_up(10, 9000, 4), "é ñ # " * 20, "COST $5", PASSAGE + " " + PASSAGE, "x" * 5000, made_up(11, 34), made_up(11, 34),
]
SOURCES = ["web", None, "", "books"]


def table(spark, texts):
    """One row a text, with a repeated row, a null id and columns named like the operators' own."""
    rows = [(i, t, "xx", SOURCES[i % 4], "kept", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[4], None, None, None, None)], SCHEMA)


def documents_of(df):
    return [(r["doc_id"], r["text"] or "", r["source"] or "") for r in df.collect()]


def words(text):
    return [w for w in re.split(SPACE, text) if w]


def without_repeats(texts, window=35):
    """For each text its words and those left, by counting every window."""
    split = [words(t) for t in texts]
    seen = {}
    for w in split:
        for i in range(len(w) - window + 1):
            key = tuple(w[i : i + window])
            seen[key] = seen.get(key, 0) + 1
    out = []
    for w in split:
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        out.append((w, [x for x, g in zip(w, gone) if not g]))
    return out


def check_passages(df):
    docs = documents_of(df)
    expected = sorted(
        ((i is None, i or 0), len(w), len(w) - len(k), hashlib.sha256(" ".join(k).encode()).hexdigest())
        for (i, _, _), (w, k) in zip(docs, without_repeats([t for _, t, _ in docs]))
    )
    got = passages.remove_repeats(df).collect()
    assert sorted(((r["doc_id"] is None, r["doc_id"] or 0), r["n_words"], r["n_removed"], r["kept_sha256"]) for r in got) == expected
    return got


def test_passages_equal_a_count_of_all_windows(spark):
    got = check_passages(table(spark, TEXTS))
    assert sum(r["n_removed"] > 0 for r in got) > 10
    for r in got:
        for f in r["factors"] or []:
            assert f["end"] - f["first"] >= 35


@pytest.mark.parametrize("seed", range(3))
def test_passages_of_random_copies(spark, seed, tmp_path):
    rng = random.Random(seed)
    pool = words(made_up(seed, 3000, 40))
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            at, n = rng.randrange(2900), rng.choice([5, 20, 34, 35, 36, 60, 150])
            parts += pool[at : at + n] + [rng.choice(["x", "y", "z"])] * rng.randrange(3)
        texts.append(" ".join(parts))
    table(spark, texts).repartition(5).write.parquet(f"{tmp_path}/texts")
    check_passages(spark.read.parquet(f"{tmp_path}/texts"))


def test_long_texts_are_cut_without_loss(spark, monkeypatch):
    keys = np.random.default_rng(1).integers(0, 5, 3000).astype(np.uint64) * np.uint64(977)
    bounds = np.array([0, 10, 10, 1500, 3000])
    whole = [np.concatenate(c) for c in zip(*passages.cut_phrases(keys, bounds))]
    monkeypatch.setattr(passages, "PIECE", 100)
    pieces = [np.concatenate(c) for c in zip(*passages.cut_phrases(keys, bounds))]
    starts = [[i for a, b in zip(first, last) for i in range(a, b + 1)] for first, last, *_ in (whole, pieces)]
    assert starts[0] == starts[1] == [*range(10, 1466), *range(1500, 2966)]


def test_audit_equals_running_the_filters_in_every_order(spark):
    df = table(spark, TEXTS)
    labels = spark.createDataFrame([(i, i % 2, (i // 2) % 2 if i % 3 else None) for i in range(0, 20)] + [(99, 1, 1)], "doc_id bigint, quality int, toxic int")
    marks = {r["doc_id"]: r for r in labels.collect()}
    docs = documents_of(df)
    last = math.inf
    masks = []
    for i, text, part in docs:
        w = words(text)
        fails = {
            "A": len(w) < 50,
            "B": 100 * len(set(w)) < 65 * len(w),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(t == text and (last if j is None else j) < (last if i is None else i) for j, t, _ in docs),
        }
        mark = marks.get(i)
        masks.append((part, {f for f, bad in fails.items() if bad}, bool(mark and mark["quality"] == 1), bool(mark and mark["toxic"] == 1)))
    expected, removed_by = {}, {}
    for part in {p for p, *_ in masks}:
        for order in itertools.permutations("ABCDE"):
            left = [m for m in masks if m[0] == part]
            out = []
            for step, letter in enumerate(order):
                gone = [m for m in left if letter in m[1]]
                left = [m for m in left if letter not in m[1]]
                own = [m for m in masks if m[0] == part]
                redundant = sum(letter in m[1] for m in own) - len(gone)
                unique = sum(m[1] == {letter} for m in own)
                expected[part, "".join(order), step + 1] = (len(left), len(gone), redundant, unique, sum(m[2] for m in gone), sum(m[3] for m in gone))
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(gone)
    got = filter_audit.interactions(df, labels).collect()
    assert len(got) == len(expected) == 600 * 3
    for r in got:
        key = r["part"], r["filter_order"], r["step"]
        assert tuple(r[3:9]) == expected[key]
        assert r["shapley"] == removed_by[r["part"], r["filter_order"][r["step"] - 1]]


def vectors(spark, n=400, size=64, seed=5):
    """Made-up vectors around a few centres, with ties, a repeated row and rows to leave out."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, size))
    rows = [(i, (centres[i % 12] + rng.normal(size=size) * 0.4).tolist()) for i in range(n)]
    rows += [rows[3], (n, rows[3][1]), (n + 1, [0.0] * size), (n + 2, None), (n + 3, [1.0]), (n + 4, [*rows[0][1][1:], None]), (n + 5, [*rows[0][1][1:], math.nan]), (n + 6, [*rows[0][1][1:], math.inf])]
    return spark.createDataFrame([(i, v, "kept", 1) for i, v in rows], "vec_id bigint, embedding array<float>, v string, cluster int").repartition(4)


def lloyd(rows, k=8, rounds=10, seed=3):
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in rows[:k]]
    for step in range(rounds + 1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in rows]
        if step == rounds:
            return [(i, j, d) for (i, _), (d, j) in zip(rows, near)], centroids
        for j in range(len(centroids)):
            own = [v for (_, v), (_, at) in zip(rows, near) if at == j]
            if own:
                centroids[j] = [sum(x) // len(own) for x in zip(*own)]


def test_clusters_equal_a_full_search(spark):
    df = vectors(spark)
    kept = clusters.whole_vectors(df)
    rows = [(r["vec_id"], r["v"]) for r in kept.collect()]
    assert len(rows) == 403
    for r in df.where("vec_id = 7").collect():
        assert dict(rows)[7] == [math.floor(1024 * x) for x in r["embedding"]]
    expected, centroids = lloyd(rows)
    got = clusters.with_distances(*clusters.cluster(kept)).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got) == sorted(expected)
    for r in got:
        assert r["cluster_inertia"] == sum(d for _, j, d in expected if j == r["cluster"])
        assert r["inertia"] == sum(d for *_, d in expected)
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_bounds_spare_scans_and_keep_every_assignment():
    rng = np.random.default_rng(2)
    v = rng.integers(-1000, 1000, (500, 8))
    history = [v[:6].copy()]
    cluster, seen, own, other = np.full(500, -1, np.int32), np.full(500, -1, np.int32), np.zeros(500), np.zeros(500)
    scanned = []
    for _ in range(12):
        scanned.append(clusters.assign(v, cluster, seen, own, other, history))
        assert (cluster == clusters.squared(v, history[-1]).argmin(axis=1)).all()
        history.append(np.array([v[cluster == j].sum(axis=0) // max(1, (cluster == j).sum()) for j in range(6)]))
    assert scanned[0] == 500 and scanned[-1] < 400


def test_few_vectors_and_too_large_ones(spark):
    few = clusters.whole_vectors(vectors(spark).where("vec_id < 3"))
    got = clusters.with_distances(*clusters.cluster(few)).collect()
    assert sorted(r["distance"] for r in got) == [0, 0, 0] and len({r["cluster"] for r in got}) == 3
    huge = spark.createDataFrame([(1, [1e9] * 64)], "vec_id bigint, embedding array<double>")
    with pytest.raises(Exception, match="too large to cluster in vector 1"):
        clusters.whole_vectors(huge).collect()


def test_empty_tables(spark):
    none = table(spark, TEXTS).where("false")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert passages.remove_repeats(none).count() == 0
    assert filter_audit.interactions(none, labels).count() == 0
    assert clusters.with_distances(*clusters.cluster(clusters.whole_vectors(vectors(spark).where("false")))).count() == 0


def test_registered_functions_return_their_columns(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    assert passages.document_repeats(spark, folder).columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert clusters.embedding_clusters(spark, folder).columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    audit = filter_audit.filter_interactions(spark, folder)
    assert audit.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert dict(audit.dtypes)["removed"] == "bigint"
