"""Near-copy classes against brute-force comparison of made-up texts."""

import random

from stratocast.llm.components import connected_components
from stratocast.llm.near_copies import drop_near_copies, near_copy_classes


def shingle_set(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_texts():
    """Families of a text with one to six changed words, beside unrelated texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = []
    for family in range(25):
        base = [word() for _ in range(150)]
        for changes in range(family % 6):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(150)] = word()
            texts.append((family, " ".join(copy)))
        texts.append((family, " ".join(base)))
    return texts + [(-1, " ".join(word() for _ in range(12))) for _ in range(600)]


def classes_of(found, ids):
    named = {r.id: r.class_id for r in found.collect()}
    return {i: named.get(i, i) for i in ids}


def test_classes_match_brute_force(spark):
    texts = made_up_texts()
    documents = spark.createDataFrame([(i, t, "x", 0) for i, (_, t) in enumerate(texts)], "doc_id long, text string, id string, band int")
    sets = [shingle_set(t) for _, t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    expected = list(range(len(sets)))
    for _ in range(6):
        for i, j in links:
            expected[i] = expected[j] = min(expected[i], expected[j])
    assert classes_of(near_copy_classes(documents), range(len(sets))) == dict(enumerate(expected))
    kept = drop_near_copies(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


def test_close_pairs_in_a_large_family_just_below_the_threshold(spark):
    """Texts with seven words changed are 0.72 to 0.79 alike; pairs that share three changes, 0.83."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    base, rows = [word() for _ in range(624)], []
    for pair in range(150):
        shared = {i: word() for i in rng.sample(range(5, 620, 5), 3 if pair < 15 else 0)}
        for _ in range(2):
            free = [i for i in range(5, 620, 5) if i not in shared]
            changes = shared | {i: word() for i in rng.sample(free, 7 - len(shared))}
            rows.append((len(rows), " ".join(changes.get(i, w) for i, w in enumerate(base))))
    texts = spark.createDataFrame(rows, "id long, text string")
    assert {r.id: r.class_id for r in near_copy_classes(texts, key="id").collect()} == {i: i - i % 2 for i in range(30)}


def test_odd_rows(spark):
    long = "word salad with much to say " * 20_000
    rows = [(1, None), (2, None), (3, ""), (4, ""), (5, "two words"), (6, "Two, words!"), (7, long), (8, long + "end"), (9, "two words"), (None, "two words"), (None, None), (10, "..."), (11, "!")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert classes_of(near_copy_classes(documents), range(1, 12)) == {1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7, 8: 7, 9: 5, 10: 10, 11: 11}
    assert drop_near_copies(documents).count() == 9
    assert drop_near_copies(documents.limit(0)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 160)}}
