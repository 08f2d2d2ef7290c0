"""Token files against the tokenizer's own ids."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from stratocast.llm import token_files
from stratocast.llm.token_files import WordTokenizer, compress, document_tokens, expand, read_token_files, rule_lengths, write_token_files

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected(rows):
    tokenizer = Tokenizer.from_file(MODEL)
    start, found = 0, []
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        found.append((key, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    return found


def test_grammar_round_trip():
    random = np.random.default_rng(2)
    for ids in (np.tile([5, 5, 5, 7], 900), random.integers(0, 4, 5_000), np.array([0]), random.integers(0, 60_000, 3_000)):
        ends = np.unique(np.append(random.integers(1, len(ids) + 1, 9), len(ids)))
        symbols, cut, rules, first = compress(ids.astype(np.uint32), ends)
        lengths = rule_lengths(rules, first)
        assert (expand(symbols, rules, lengths, first) == ids).all()
        assert [len(expand(s, rules, lengths, first)) for s in np.split(symbols, cut[:-1])] == np.diff(ends, prepend=0).tolist()
    assert len(compress(np.tile([5, 6, 7, 8], 900).astype(np.uint32), np.array([3_600]))[0]) < 100


def test_odd_texts(spark, tmp_path):
    texts = [None, "", " ", "a  b\n\n c\t d ", "<|endoftext|> it's  <|endoftext|>\n\n 12,5\xa0%<|endoftext|><|endoftext|>", "é\u2003漢字 \x1c x \x85y", "word " * 40_000, "same", "same"]
    rows = [(7 * i % 9, t) for i, t in enumerate(texts)]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int")
    write_token_files(documents, str(tmp_path / "a"), MODEL)
    assert sorted(map(tuple, read_token_files(spark, str(tmp_path / "a")).collect())) == sorted(expected(rows))
    write_token_files(documents.limit(0), str(tmp_path / "b"), MODEL)
    assert read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_words_that_differ_by_signs_are_encoded_once():
    with open(MODEL, encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    plain = Tokenizer.from_file(MODEL)
    for text in ("so end, end. end; end! end", "it's 'sx a''s b' (c) d_e `f` 5a,b5 é,ab abé. ab漢. ab\u0301 a'", " x .y ,\t,z\r\n", "a\x00c \x1cb ab½ <|endoftext|>b."):
        assert tokenizer.encode([text])[0].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 0]
    assert sum(word.startswith(" end") for word in tokenizer.number) <= 2


def test_words_are_cut_at_any_white_space_and_special_token():
    with open(MODEL, encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    plain, random = Tokenizer.from_file(MODEL), np.random.default_rng(5)
    # Made up for the test: parts that byte-level BPE splits or joins differently by what stands beside them.
    parts = [*" \t\n\x0b\x1c\x00\x85\xa0\u2003\u3000ab,.'s5\u00e9\u6f22\u0301\uff11\u00bd", "  ", "'re", "<|endoftext|>", "<|endof", "text|>"]
    for _ in range(300):
        texts = ["".join(random.choice(parts, random.integers(0, 14))) for _ in range(6)]
        assert tokenizer.encode(texts)[0].tolist() == [i for t in texts for i in (*plain.encode(t, add_special_tokens=False).ids, 0)]


def test_tasks_of_a_worker_share_encoded_words(spark, tmp_path, monkeypatch):
    made = spark.sparkContext.accumulator(0)

    class Counted(WordTokenizer):
        def __init__(self, definition):
            made.add(1)
            super().__init__(definition)

    monkeypatch.setattr(token_files, "WordTokenizer", Counted)
    documents = spark.range(4_000).selectExpr("id AS doc_id", "concat('word ', id) AS text")
    monkeypatch.setattr(token_files, "_BYTES_AT_ONCE", 1 << 10)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        write_token_files(documents, str(tmp_path / "a"), MODEL)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert 0 < made.value < 64


def test_all_documents(spark, mid_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()]
    assert sorted(map(tuple, document_tokens(spark, mid_dir).collect())) == expected(rows)
