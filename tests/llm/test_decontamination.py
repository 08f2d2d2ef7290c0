"""Benchmark overlap against a brute-force search on small, made-up texts."""

import hashlib
import re

from stratocast.llm.decontamination import benchmark_overlap, decontaminate, with_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, length=10):
    doc = words(text)
    hit, found = set(), set()
    for item, item_text in items:
        own = words(item_text)
        n = min(length, len(own))
        grams = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1):
            if n and tuple(doc[i : i + n]) in grams:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(doc), len(hit), sorted(found)


PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [(1, PASSAGE), (10, "Short, item!"), (2, PASSAGE.replace("twelve", "dozen")), (3, None), (4, ""), (5, "?!")]
TEXTS = [None, "", "  \n", "short ITEM again short item", f"before {PASSAGE.upper()}. after", PASSAGE * 3, "Ébène " * 4 + "two three", "clean words only"]


def test_matches_brute_force_and_keeps_other_columns(spark):
    documents = spark.createDataFrame([(i, t, f"s{i}", i) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string, key int")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    for per_scan in (1_000, 3):
        rows = with_overlap(documents, benchmark, grams_per_scan=per_scan).collect()
        assert len(rows) == len(TEXTS)
        for r in rows:
            got = (r.overlap.n_words, sum(s.stop - s.start for s in r.overlap.spans), r.overlap["items"])
            assert got == brute_force(r.text, ITEMS), r
            assert r["n_words"] == f"s{r.doc_id}"
    kept = decontaminate(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 6, 7]
    assert with_overlap(documents, benchmark.limit(0)).where("size(overlap.spans) > 0").count() == 0
    assert with_overlap(documents.limit(0), benchmark).count() == 0


def test_whole_table_matches_brute_force(spark, small_dir):
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = benchmark_overlap(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, hit, found = brute_force(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(found), hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
