"""Token alignments against a search over all pairs of tokens."""

import hashlib
import os
from collections import Counter
from functools import partial

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stratocast.llm import alignment
from stratocast.llm.alignment import align, byte_encoder, document_alignments, piece_encoder

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST, SECOND = partial(byte_encoder, f"{FOLDER}/byte_bpe_50k.json"), partial(piece_encoder, f"{FOLDER}/piece_bpe_32k.model")

ODD_TEXTS = [
    None, "", " ", "a", "  two  gaps\n\tand tabs ", "<|endoftext|> and <s> </s> <unk> <0x41>", "the ▁ sign", "naïve café — 你好 🙂🙂",
    "don't 12345 x", "\x00\x01", "é", "ﬁ", " " * 6_000 + "x", "word" * 3_000,
]


@pytest.fixture(scope="module")
def plain():
    """Ids and byte ranges of both token lists of a text, or None."""
    tokenizer, model = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    tokenizer.encode_special_tokens = True
    spelling = FIRST().spelling, SECOND().spelling

    def ranges(text):
        both = []
        for ids, spelled in zip((tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)), spelling):
            found, at = [], 0
            for i in ids:
                found.append((i, at, at + len(spelled[i])))
                at += len(spelled[i])
            if b"".join(spelled[i] for i in ids) != b" " + text.encode():
                return None
            both.append(found)
        return both

    return lambda text: ranges(text) if text else None


def plain_groups(a, b):
    ends = sorted({x[2] for x in a} & {x[2] for x in b})
    return [[[x[0] for x in side if low < x[2] <= high] for side in (a, b)] for low, high in zip([0, *ends], ends)]


def plain_links(a, b):
    return [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]


def test_groups_of_odd_texts(spark, plain):
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD_TEXTS)], "doc_id int, text string, a int")
    rows = {r.id: r for r in align(frame, FIRST, SECOND).collect()}
    assert len(rows) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        row, both = rows[i], plain(text)
        if both is None:
            assert (row.a, row.b, row.cuts_a, row.cuts_b) == ([], [], [], [])
            continue
        groups = [[row.a[p:q], row.b[r:s]] for p, q, r, s in zip([0, *row.cuts_a], row.cuts_a, [0, *row.cuts_b], row.cuts_b)]
        assert groups == plain_groups(*both)
    assert align(frame.limit(0), FIRST, SECOND).count() == 0


@pytest.mark.parametrize("pairs_at_once", [1_000_000, 3_000])
def test_digests_and_counts(spark, plain, tmp_path, monkeypatch, pairs_at_once):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", pairs_at_once)
    texts = [r.text for r in spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet").where("n_chars < 1500").collect()]
    texts = dict(enumerate([*ODD_TEXTS[:12], *texts]))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in document_alignments(spark, str(tmp_path)).collect()}
    assert rows.keys() == texts.keys()
    links = {i: plain_links(*both) if (both := plain(t)) else [] for i, t in texts.items()}
    counts = Counter(link for own in links.values() for link in own)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for i, text in texts.items():
        row, both = rows[i], plain(text)
        groups = plain_groups(*both) if both else []
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if both else "")
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (*map(len, both or ([], [])), len(groups), len(links[i]))
        assert row.count_sum == sum(counts[link] for link in links[i])
        assert row.n_best == sum(counts[link] == most[link[1]] for link in links[i])
