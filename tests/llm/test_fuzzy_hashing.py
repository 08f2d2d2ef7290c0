"""Fingerprints and their components against plain definitions."""

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from stratocast.llm import fuzzy_hashing
from stratocast.llm.fuzzy_hashing import close_links, document_components, segment_keys, similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values):
    """{value: smallest value reachable over at most three differing bits}"""
    values, label = np.array(sorted(set(values)), np.uint64), {}
    for start in range(len(values)):
        if int(values[start]) in label:
            continue
        open_, label[int(values[start])] = [values[start]], int(values[start])
        while open_:
            value = open_.pop()
            for other in values[np.bitwise_count(values ^ value) <= 3].tolist():
                if other not in label:
                    label[other] = int(values[start])
                    open_.append(np.uint64(other))
    return label


def expected_components(fingerprints):
    label, smallest = components(fingerprints.values()), {}
    for i in sorted(fingerprints):
        smallest.setdefault(label[fingerprints[i]], i)
    return {i: smallest[label[f]] for i, f in fingerprints.items()}


def test_segments_one_bit_apart_share_a_codeword():
    first, keys = segment_keys()
    sets = [set(keys[a:b].tolist()) for a, b in zip(first, first[1:])]
    rng = random.Random(3)
    for segment in rng.sample(range(1 << 16), 3_000):
        assert all(sets[segment] & sets[segment ^ 1 << bit] for bit in range(16))


def close_family(rng, n):
    """Random fingerprints and others one to six bits away from them."""
    values = [rng.getrandbits(64) for _ in range(n)]
    for value in values[:]:
        for _ in range(4):
            for bit in rng.sample(range(64), rng.randrange(1, 7)):
                value ^= 1 << bit
            values.append(value)
    return values


def test_links_match_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    values = list(dict.fromkeys([*close_family(rng, 200), *range(300)]))
    rows = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    for group in (1_000, 5):  # the small limit makes crowded groups take finer keys
        monkeypatch.setattr(fuzzy_hashing, "GROUP_FINGERPRINTS", group)
        links = [(a % (1 << 64), b % (1 << 64)) for a, b in close_links(spark.createDataFrame(rows, "fingerprint long")).collect()]
        label = {v: v for v in values}
        for _ in range(40):
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        assert label == components(values)


def test_texts_of_all_kinds(spark):
    long = "word " * 70_000 + "end"
    texts = ["One two  three\tfour", "one TWO three four", None, "", " \n", "a", "a b", "É é x", long, "a\x00b c d e", "one two three four five"]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string, id int")
    found = {r.id: r for r in similar_documents(frame).collect()}
    fingerprints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == fingerprints
    assert {i: r.component_id for i, r in found.items()} == expected_components(fingerprints)
    assert similar_documents(frame.limit(0)).count() == 0
    assert similar_documents(frame.unionByName(frame).selectExpr("nullif(doc_id, 3) as doc_id", "text")).count() == 2 * (len(texts) - 1)


def test_whole_table_matches_plain_search(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    fingerprints = {i: plain_fingerprint(t) for i, t in texts.items()}
    expected = expected_components(fingerprints)
    rows = document_components(spark, small_dir).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{fingerprints[i]:016x}", expected[i]) for i in texts}
    assert any(r.doc_id != r.component_id for r in rows)
