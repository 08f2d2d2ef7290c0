"""Sampled segmentations against all segmentations of short, made-up texts."""

from collections import Counter
from math import exp, isclose, log

import numpy as np
from sentencepiece import SentencePieceProcessor

from stratocast.llm.segmentation import Pieces, build_lattices, decode_ids, default_model, draw, sample_segmentations


def every_path(pieces, text):
    """{ids: probability} of all segmentations."""
    if not text:
        return {(): 1.0}
    found = {}
    for end in range(1, len(text) + 1):
        if piece := pieces.log_probability.get(text[:end]):
            for ids, p in every_path(pieces, text[end:]).items():
                found[(piece[0], *ids)] = p * exp(piece[1])
    return found


def test_draws_follow_the_probabilities_without_replacement():
    pieces = Pieces(open(default_model(), "rb").read())
    lattices = build_lattices(["▁an", "▁other", "▁the"], pieces)
    start = lattices.word[[2, 0]]
    exact = every_path(pieces, "▁the▁an")
    total = sum(exact.values())
    seeds = np.random.default_rng(5).integers(0, 1 << 63, 4_000, np.uint64)
    first, second, weight = Counter(), Counter(), 0.0
    for (a, p, x), (b, _, y) in draw(lattices, [start] * 4_000, 2, seeds):
        a, b = tuple(lattices.piece[a].tolist()), tuple(lattices.piece[b].tolist())
        assert a != b and isclose(exp(p), exact[a] / total, rel_tol=1e-6)
        first[a] += 1
        second[b] += 1
        weight += (exact[a] * exp(-x) + exact[b] * exp(-y)) / total
    assert abs(weight / 4_000 - 1) < 0.05
    for ids, p in exact.items():
        p /= total
        assert abs(first[ids] / 4_000 - p) < 0.03
        after = sum(q / total * p / (1 - q / total) for other, q in exact.items() if other != ids)
        assert abs(second[ids] / 4_000 - after) < 0.03
    few = draw(lattices, [start[:0]], 3, seeds[:1])[0]
    assert len(few) == 1 and few[0][1:] == (0.0, 0.0)
    likely = {ids for ids, p in exact.items() if p / total > 1e-9}
    assert likely <= {tuple(lattices.piece[path].tolist()) for path, _, _ in draw(lattices, [start], 10_000, seeds[:1])[0]}
    assert log(total) < 0


def test_round_trip_of_odd_texts(spark):
    texts = [None, "", " ", "a", "two  spaces\n and\ttabs ", "ünïcödé 漢字 \U0001f600 ▁", "x" * 5_000, "many words " * 9_000]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, sample int")
    drawn = sample_segmentations(documents, default_model(), samples=3)
    rows = drawn.collect()
    assert all(r.decoded for r in rows) and {r.doc_id for r in rows} == set(range(len(texts)))
    assert len({(r.doc_id, tuple(r.ids)) for r in rows}) == len(rows)
    assert [r.ids for r in rows if r.doc_id < 2] == [[], []]
    processor = SentencePieceProcessor(model_file=default_model())
    assert all(processor.decode(r.ids) == (texts[r.doc_id] or "").replace("▁", " ") for r in rows)
    assert all(r.text == (texts[r.doc_id] or "").replace("▁", " ") for r in decode_ids(drawn, default_model()).collect())
    again = sample_segmentations(documents.repartition(5), default_model(), samples=3).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    assert sample_segmentations(documents.limit(0), default_model()).count() == 0
