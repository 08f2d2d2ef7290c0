"""Repeated passages against a brute-force search over all windows."""

import hashlib
import random
import re

import numpy as np

from stratocast.llm.key_filter import key_bitmap, maybe_among, split_by_keys
from stratocast.llm.repeated_passages import COVERS, kept_words, remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts, length):
    """{id: kept words} where texts is {id: text}."""
    first = {}
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    for i in sorted(words):
        for a in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][a : a + length]), i)
    kept = {}
    for i, own in words.items():
        cut = set()
        for a in range(len(own) - length + 1):
            if first[tuple(own[a : a + length])] < i:
                cut.update(range(a, a + length))
        kept[i] = [w for a, w in enumerate(own) if a not in cut]
    return kept


def test_covers_align_every_pair_of_places():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_key_filter_never_loses_a_key(spark):
    keys = spark.range(0, 3_000, 7)
    hashed = keys.selectExpr("xxhash64(id) as h")
    among = np.array([r.h for r in hashed.collect()])
    bitmap = key_bitmap(hashed, "h", 1 << 16)
    assert maybe_among(bitmap, among).all() and not maybe_among(bitmap, among + 1).all()
    without, others = split_by_keys(spark.range(3_000), keys, "id", 1 << 16)
    assert without.join(keys, "id").count() == 0 and without.count() + others.count() == 3_000 and without.count() > 2_000


def test_small_texts_match_brute_force(spark):
    rng = random.Random(7)
    passage = " ".join(f"p{i}" for i in range(23))
    texts = {0: None, 1: "", 2: f"x {passage} y", 3: f"{passage}", 4: f"{passage}", 9: f"a\tb\n{passage} c {passage}", 10: "é " * 40, 11: "é " * 60}
    for i in range(12, 40):
        words = [rng.choice("abc") for _ in range(rng.randrange(40))]
        texts[i] = " ".join([*words, *passage.split()[rng.randrange(20) :], *words])
    documents = spark.createDataFrame([(i, t, "s", 1, "r") for i, t in texts.items()], "doc_id long, text string, id string, start int, repeats string")
    for length in (5, 12, 20):
        cleaned = remove_repeats(documents, length)
        assert cleaned.columns == documents.columns
        rows = {r.doc_id: r.text for r in cleaned.collect()}
        expected = brute_force(texts, length)
        assert {i: WORD.findall(t or "") for i, t in rows.items()} == expected
        assert rows[0] is None and rows[2] == texts[2]
    unusual = documents.unionByName(documents).selectExpr("if(doc_id > 20, null, doc_id) as doc_id", "text", "id", "start")
    assert remove_repeats(unusual, 5).count() == 2 * len(texts)
    assert remove_repeats(documents.limit(0)).count() == 0


def test_whole_table_matches_brute_force(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    expected = brute_force(texts, 50)
    rows = kept_words(spark, small_dir).collect()
    assert len(rows) == len(texts) and any(r.n_removed for r in rows)
    for r in rows:
        assert r.n_words - r.n_removed == len(expected[r.doc_id])
        assert r.kept_sha256 == hashlib.sha256(" ".join(expected[r.doc_id]).encode()).hexdigest()
