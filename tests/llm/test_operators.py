"""Corpus operators on small made-up texts, against brute-force versions."""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentwise.llm import decontamination, exact_dedup, language, likelihood, near_dedup, packing, personal_data, recurrent, resampling, substring_dedup, toxicity
from rentwise.llm.tables import fold, numbered

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"
WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("n", "r", "st", "m")]


def made_up(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


LONG = made_up(1, 400)
TEXTS = [
    None, "", " \n", "12 34 !!", "Hello World", "hello   world", "HelloWorld", LONG, LONG, LONG.replace(" ", "  ", 1), LONG + " tail", made_up(2, 90),
    made_up(3, 40) + " " + LONG[:900] + " " + made_up(4, 30), "on and " * 300, "é ñ ß", made_up(5, 5000), "a", "a b",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, blanks, copies, a repeated row, a very long text, and a column that operators also add."""
    rows = [(i, t, "xx" if i % 2 else None, None, None, "kept") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[11]], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def bare(text):
    return re.sub(r"[ \t-\r]", "", text or "")


def test_exact_duplicates_keep_the_longest_then_the_first(docs, none):
    got = exact_dedup.duplicate_groups(docs).collect()
    groups = {}
    for i, t in [*enumerate(TEXTS), (11, TEXTS[11])]:
        groups.setdefault(bare(t), []).append((-len(t or ""), i))
    assert len(got) == len(TEXTS) + 1
    for r in got:
        group = groups[bare(TEXTS[r["doc_id"]])]
        assert (r["keep_id"], r["group_size"]) == (min(group)[1], len(group))
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.duplicate_groups(none).count() == 0


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, none):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()

    sets = [shingles(t) for t in TEXTS]
    root = list(range(len(TEXTS)))
    for _ in root:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    groups = {}
    for r in near_dedup.near_duplicate_groups(numbered(docs), 2).collect():
        assert r["n_shingles"] == len(sets[r["doc_id"]])
        groups.setdefault(r["group"], set()).add(r["doc_id"])
    assert sorted(map(sorted, groups.values())) == sorted([i for i in range(len(root)) if root[i] == k] for k in set(root))
    assert near_dedup.drop_near_duplicates(none).count() == 0


def edited_copies() -> tuple[list[str], set[tuple[int, int]]]:
    """120 edited copies of one text, most of them about 70 % alike, and the pairs that overlap by 80 % of their word pairs."""
    rng = random.Random(8)
    texts = []
    for i in range(120):
        words = LONG.split()[:150]
        for at in rng.sample(range(len(words)), rng.choice([2, 8, 13, 16])):
            words[at] = f"w{rng.randrange(400)}"
        texts.append(" ".join(words[rng.randrange(3) :]))
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    return texts, {(a, b) for a in range(120) for b in range(a + 1, 120) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}


def test_near_misses_are_dropped_while_pairs_are_made(spark):
    texts, true = edited_copies()
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "_row long, doc_id long, text string")
    nodes = near_dedup.sketch(docs, 2).withColumnRenamed("_row", "node")
    members = spark.createDataFrame([(0, i, i) for i in range(120)], "key long, node long, root long")
    pairs = {tuple(r) for r in near_dedup.bucket_pairs(members, nodes, 80).collect()}
    assert true <= pairs and len(pairs - true) < 120 * 119 / 2 / 20
    members = spark.createDataFrame([(0, i, i) for i in range(120)], "crowd long, node long, root long")
    assert len({tuple(sorted(r)) for r in near_dedup.crowded_pairs(members, docs, 2, 80)[1].collect()} - true) < 120 * 119 / 2 / 20


def test_crowded_pairs_connect_every_link_without_listing_all_pairs(spark):
    texts, true = edited_copies()
    docs = spark.createDataFrame(list(enumerate(texts)), "_row long, text string")
    members = spark.createDataFrame([(0, i, i) for i in range(120)], "crowd long, node long, root long")
    links, pairs = ({tuple(sorted(r)) for r in df.collect()} for df in near_dedup.crowded_pairs(members, docs, 2, 80))
    links = {(a, b) for a, b in links if a != b}
    assert links and links <= true < set(itertools.combinations(range(120), 2))
    root = list(range(120))
    for a, b in links:
        root = [root[a] if r == root[b] else r for r in root]
    assert all((a, b) in pairs or root[a] == root[b] for a, b in true)
    assert len(pairs - true) < 120 * 119 / 2 / 4


def test_repeated_passages_equal_a_count_of_all_substrings(docs, none):
    texts = [(t or "").encode() for t in [*TEXTS, TEXTS[11]]]
    seen = {}
    for t in texts:
        for i in range(len(t) - 399):
            seen[t[i : i + 400]] = seen.get(t[i : i + 400], 0) + 1
    expected = {}
    for i, t in enumerate(texts[:-1]):
        gone = set()
        for at in range(len(t) - 399):
            if seen[t[at : at + 400]] > 1:
                gone.update(range(at, at + 400))
        expected[i] = (len(t), len(gone))
    got = substring_dedup.cut(numbered(docs)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"]) for r in got} == expected
    assert substring_dedup.cut(numbered(none)).count() == 0


def test_leaked_items_are_found_and_others_are_not(spark, docs, none):
    items = spark.createDataFrame([(1, made_up(2, 90)[40:300]), (2, made_up(99, 40)), (3, None), (4, "")], "item_id bigint, text string")
    found = decontamination.leaks(numbered(docs), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(11, 1)}
    assert decontamination.drop_contaminated(docs, items).where("doc_id = 11").count() == 0
    assert decontamination.leaks(numbered(none), items).count() == 0


def test_block_max_search_equals_full_scoring():
    index = decontamination.ItemIndex([made_up(i, 20 + i % 50) for i in range(300)], 0.3, 0.25)
    rng = random.Random(0)
    for _ in range(50):
        terms = sorted(rng.sample(range(len(index.terms)), 40))
        scores = [0.0] * len(index.parts)
        for t in terms:
            for part, x in zip(*index.lists[t][:2]):
                scores[part] += x
        assert {p for p, _ in index.search(terms)} == {p for p, s in enumerate(scores) if s >= 0.3 - 1e-9}


def test_packing_round_trip(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    odd = "Foo). bar,, É. 'S X<|endoftext|>. <|ENDOFTEXT|> 3. “q”. ΑΣ"
    for text in [odd, *(t or "" for t in TEXTS)]:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert packing.word_encoder(path)(text) == b"".join(i.to_bytes(4, "little") for i in ids)
    pieces = packing.packed(docs, path, size=64).collect()
    places = {}
    for p in pieces:
        places.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.packed(none, path).count() == 0


def test_language_of_held_out_texts(spark, none):
    """Two made-up languages with different letters."""
    rows = [(i, made_up(i, 30) if i % 2 else made_up(i, 30).translate(str.maketrans("aeioubdfgk", "uoieapvwzj")), "ab"[i % 2]) for i in range(200)]
    known = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    names, weights = language.learn(known, fold(4) != 2)
    odd = spark.createDataFrame([(900, None, None), (901, "12!", None)], known.schema)
    got = language.predict(known.unionByName(odd), names, weights).collect()
    assert all(r["lang_pred"] == (r["lang"] or "und") and 0 <= r["score"] <= 1 for r in got)
    assert language.keep_known_languages(none).count() == 0


@pytest.mark.parametrize("most", [1, 20, 1000])
def test_languages_are_learned_from_the_first_ids_in_hash_order(spark, most):
    """One language holds most rows, one has only a few, and some ids repeat."""
    rows = [(i % 2900, "aa" if i % 50 else "bb") for i in range(3000)] + [(7, "cc")]
    known = spark.createDataFrame(rows, "doc_id bigint, lang string")
    hashed = sorted((r["lang"], r["h"], r["doc_id"]) for r in known.withColumn("h", F.xxhash64("doc_id")).collect())
    expected = [(i, lang) for lang in ("aa", "bb", "cc") for _, _, i in [x for x in hashed if x[0] == lang][:most]]
    assert sorted(map(tuple, language.first_ids(known, most).collect())) == sorted(expected)


def test_kept_languages_leave_columns_alone(docs):
    kept = language.keep_known_languages(docs)
    assert kept.columns == docs.columns and kept.where("score = 'kept'").count() == kept.count()
    assert {0, 1, 2, 3}.isdisjoint(r["doc_id"] for r in kept.collect())


def test_texts_are_kept_without_labels_or_with_few(docs):
    wordless = {0, 1, 2, 3}
    expected = sorted(i for i in [*range(len(TEXTS)), 11] if i not in wordless)
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    one_fold = docs.withColumn("lang", F.when(fold(4) == 2, "xx"))
    for some in (unlabelled, one_fold):
        assert sorted(r["doc_id"] for r in language.keep_known_languages(some).collect()) == expected


def test_grammar_weakens_denied_and_reported_insults():
    score = toxicity.Scorer({"idiot": 1.0})
    plain = score("an idiot indeed")
    assert score("not an idiot") < plain and score("he said an idiot") != plain and score("they said such an idiot") < score("they are such an idiot")
    assert score("you idiot") > plain and score("a fine day") == score(None) == 0


def test_toxicity_is_learned_from_labels(spark):
    """Made-up texts; the word "zorbel" marks the toxic ones."""
    rows = [(i, made_up(i, 40) + (" zorbelu x zorbela" if i % 5 == 0 else "")) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = texts.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    model = toxicity.learn(texts, labels, fold(4) != 2)
    got = toxicity.score_texts(texts.select("doc_id", (fold(4) == 2).alias("held_out"), "text"), *model).collect()
    assert all((r["score"] >= toxicity.FLAG_FROM) == (r["doc_id"] % 5 == 0) for r in got)


def test_personal_data_patterns_and_added_spans():
    """Made-up addresses and numbers."""
    text = "a@b.c_d@e.f 1.2.3.4.5.6.7.8 1.2.3.999 card 4111 1111 1111 1111, +49 30 1234567. x@y"
    spans = {(personal_data.KINDS[k], text[s:e]) for k, s, e in personal_data.base_spans(text)}
    assert spans == {("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"), ("phone", "+49 30 1234567")}
    sample = [f"word +1 ({i}) 555-2{i} word u{i}@mail.example word 4.{i} word" for i in range(200, 400)]
    weights = personal_data.train(sample)
    number = "call (456) 555-2186 now"
    assert [(personal_data.KINDS[k], number[s:e]) for k, s, e in personal_data.decode(number, weights)] == [("phone", "(456) 555-2186")]
    assert not list(personal_data.decode("version 4.0 of 2024-01-02", weights))


def test_local_phone_numbers_are_added_and_other_numbers_are_not():
    """Made-up numbers."""
    weights = personal_data.train([f"word +1 (456) 555-2{i} word u{i}@mail.example word 4.{i} word {i} word" for i in range(200, 400)])
    for number in ("06 12 34 56 78", "030 12345678", "030 1234 5678", "555.123.4567", "612 345 678", "91 234 56 78"):
        text = f"then {number}, or later"
        assert [(personal_data.KINDS[k], text[s:e]) for k, s, e in personal_data.decode(text, weights)] == [("phone", number)]
    for other in ("2024-01-02 12:30", "01.02.2024 10", "01 02 2024 12", "version 10.0.19041.1234", "1234567890", "0612345678901", "612.345.678", "1 234 567 890"):
        assert not list(personal_data.decode(f"then {other}, or later", weights))


def test_personal_data_learns_from_runs_of_any_length():
    """Made-up numbers; the run is far longer than a stretch."""
    run = " ".join(f"{i} +1 (456) 555-2{i}" for i in range(200, 300))
    base = [(s, e) for _, s, e in personal_data.base_spans(run)]
    (whole,) = personal_data.runs(run)
    parts = list(personal_data.stretches(whole, base))
    assert sum(parts, []) == whole and len(parts) > 10
    assert not any(s < part[0][0] < e for part in parts for s, e in base)
    assert (personal_data.train([run]) != personal_data.train([])).any()
    long_address = "u" * 300 + "@mail.example"
    assert (0, 1) in personal_data.segments(long_address, next(personal_data.runs(long_address)))


def test_personal_data_sample_is_the_same_on_every_run(spark):
    rows = [(i, f"word +1 ({i}) 555-2{i} word {i}.5" if i % 2 else "no numbers") for i in range(200, 300)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string")
    first = personal_data.learn(texts, 20)
    assert (first == personal_data.learn(texts.repartition(7), 20)).all() and (first != personal_data.learn(texts, 40)).any()


def test_personal_data_of_odd_rows(docs, none):
    weights = personal_data.train([])
    assert personal_data.find(docs, weights).count() == len(TEXTS) + 1
    assert personal_data.find(none, weights).count() == 0


def test_resampling_prefers_target_like_texts(spark, none):
    """Made-up texts; odd ids repeat one word."""
    texts = spark.createDataFrame([(i, "noise " * 50 if i % 2 else made_up(i, 50)) for i in range(400)], "doc_id bigint, text string")
    labels = texts.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    kept = [r["doc_id"] for r in resampling.resample(texts, labels).where("kept").collect()]
    assert len(kept) == 200 and sum(i % 2 for i in kept) < 10
    assert resampling.resample(none, labels).count() == 0


def test_likelihood_beats_counts_and_adds_up(spark, docs):
    rows = [(i, " ".join(["left right"] * 20 if i % 2 else ["up down"] * 20)) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = likelihood.score_documents(numbered(texts), fold(5) != 1).collect()
    assert {r["doc_id"] for r in got if r["held_out"]} == {i for i in range(300) if zlib.crc32(str(i).encode()) % 5 == 1}
    assert sum(r["score"] for r in got if r["held_out"]) > sum(r["base_score"] for r in got if r["held_out"])
    odd = {r["doc_id"]: r for r in likelihood.score_documents(numbered(docs), fold(5) != 1).collect()}
    assert odd[0]["n_tokens"] == odd[1]["n_tokens"] == 1 and all(r["score"] < 0 for r in odd.values())


def test_likelihood_learns_from_every_training_document(spark):
    """Made-up texts; the last fifth of the ids in hash order holds words of its own."""
    order = F.xxhash64("doc_id", F.lit(0))
    ids = [r["doc_id"] for r in spark.range(5000).withColumnRenamed("id", "doc_id").orderBy(order).collect()]
    texts = spark.createDataFrame([(i, "left right " * 20 if at >= 4000 else "up down " * 20) for at, i in enumerate(ids)], "doc_id bigint, text string")
    late = set(ids[4000:])
    got = [r for r in likelihood.score_documents(numbered(texts), fold(5) != 1).collect() if r["held_out"] and r["doc_id"] in late]
    assert got and all(r["score"] > r["base_score"] / 2 for r in got)


def test_every_token_is_trained_on():
    """Ten tokens change the weights, and so does the last one of a long stream."""
    start = recurrent.initial(np.ones(70), 64, 8)

    def after(stream):
        return recurrent.train({k: x.copy() for k, x in start.items()}, np.array(stream), 64)["class_bias"]

    assert (after([3, 5] * 5) != start["class_bias"]).any()
    stream = [3, 5] * 2500
    assert (after([*stream, 68]) != after([*stream, 69])).any()
