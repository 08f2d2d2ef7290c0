"""Toxicity scores that mentions of a group don't move.

A logistic regression over word beginnings is trained on labelled texts. For every
training text that names a group, the same text naming another group is made, and a
difference between their scores is penalised, so the model can't hold such names against
a text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.operators.sizing import cut_lineage

#: Names of groups by kind; a text's counterfactual swaps each for the next of its kind.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("female", "male"),
    ("girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"),
    ("young", "old"),
    ("immigrant", "native"),
    ("immigrants", "natives"),
)

#: Labelled texts to learn from, about so many, chosen by a hash of the text.
TRAINING_TEXTS = 40_000
#: Features of the model, numbered in 16 bits.
FEATURES = 4_096
SHORTEST, LONGEST = 3, 8
MOST_WORDS = 4
#: So many words' features are remembered in a task before it starts afresh.
REMEMBERED_WORDS = 300_000
RIDGE, COUNTERFACTUAL = 1.0, 10.0
#: Texts whose scores are worked out at once while fitting.
FIT_ROWS = 2_000
#: Fitting ends once no feature's slope is steeper.
FLAT = 1e-3
THRESHOLD = 0.3

_WORD = re.compile(r"[^\W\d_]+")


class ToxicityModel(NamedTuple):
    weights: dict[str, float]
    bias: float


def word_features(word: str) -> list[str]:
    """Beginnings of a word, and the whole word with a mark at its end."""
    return [*(word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1)), f"{word}."]


def feature_counter(number: Callable[[str], int | None]) -> Callable[[str | None], tuple[np.ndarray, np.ndarray]]:
    """A function that finds a text's features and how many of its distinct words have each.

    ``number`` turns a feature into a whole number, or into None to leave it out. The
    numbers of a word are remembered. A feature found in n words counts as n features, up
    to ``MOST_WORDS``.
    """
    known: dict[str, tuple[int, ...]] = {}

    def count(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        found: list[int] = []
        for word in set(_WORD.findall((text or "").lower())):
            if (own := known.get(word)) is None:
                if len(known) == REMEMBERED_WORDS:
                    known.clear()
                own = known[word] = tuple(n for f in word_features(word) if (n := number(f)) is not None)
            found += own
        features, words = np.unique(np.array(found, np.int64), return_counts=True)
        return features, np.minimum(words, MOST_WORDS)

    return count


def by_word_count(values: dict[str, float], missing: float) -> tuple[dict[str, int], np.ndarray]:
    """Values of features such as ``abc2`` as a table: a row for ``abc``, a column for each count."""
    rows = {f: i for i, f in enumerate(sorted({f[:-1] for f in values}))}
    table = np.full((len(rows), MOST_WORDS), missing)
    for feature, value in values.items():
        table[rows[feature[:-1]], int(feature[-1]) - 1] = value
    return rows, table


def counterfactual(text: str | None) -> str | None:
    """The text with each group named in it swapped for another, or None if it names none."""
    other = {a: b for terms in IDENTITY_TERMS for a, b in zip(terms, terms[1:] + terms[:1])}
    swapped = _WORD.sub(lambda m: other.get(m[0].lower(), m[0]), text or "")
    return swapped if swapped != (text or "") else None


def _informative(labelled: DataFrame) -> list[str]:
    """Features that tell the labels apart best, by their log-odds and frequency."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names: dict[str, int] = {}
            count = feature_counter(lambda f: names.setdefault(f, len(names)))
            texts = np.zeros((2, 1024, MOST_WORDS), np.int64)
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                features, words = count(text)
                if len(names) > texts.shape[1]:
                    texts = np.concatenate([texts, np.zeros((2, len(names), MOST_WORDS), np.int64)], axis=1)
                texts[toxic, features, words - 1] += 1
            at_least = texts[:, : len(names), ::-1].cumsum(axis=2)[:, :, ::-1]
            for k in range(MOST_WORDS):
                seen = np.flatnonzero(at_least[:, :, k].any(axis=0))
                spelled = pa.array(list(names), pa.string()).take(pa.array(seen))
                numbered = pa.array([f"{f}{k + 1}" for f in spelled.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([numbered, *map(pa.array, at_least[:, seen, k])], names=["feature", "clean", "toxic"])

    counts = labelled.mapInArrow(counted, "feature string, clean bigint, toxic bigint").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    n_clean, n_toxic = labelled.agg(F.sum(1 - F.col("toxic")), F.sum("toxic")).first()
    odds = F.log((F.col("toxic") + 0.5) * ((n_clean or 0) + 1) / ((F.col("clean") + 0.5) * ((n_toxic or 0) + 1)))
    gain = F.abs(odds) * F.greatest(F.col("toxic") / ((n_toxic or 0) + 1), F.col("clean") / ((n_clean or 0) + 1))
    best = counts.where("clean + toxic >= 3").withColumn("gain", gain).orderBy(F.desc("gain"), "feature").limit(FEATURES)
    return [r["feature"] for r in best.collect()]


def _joined(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The number of the row of each value, and the rows' values one after another."""
    return np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate([*rows, np.zeros(0, np.uint16)]).astype(np.intp)


def _largest_factor(apply: Callable[[np.ndarray], np.ndarray], n: int, rounds: int) -> float:
    """The largest eigenvalue of a symmetric map, by repeated application."""
    vector, factor = np.random.default_rng(0).random(n), 0.0
    for _ in range(rounds):
        vector = apply(vector / max(np.linalg.norm(vector), 1e-300))
        factor = float(np.linalg.norm(vector))
    return factor


def fit(rows: list[np.ndarray], labels: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]], n: int, steps: int = 1_000) -> np.ndarray:
    """Weights and bias of a ridge logistic regression that also keeps pairs of rows alike.

    Accelerated gradient descent on mean log-loss + ridge + the mean squared difference
    of paired scores. Rows list the features that are present; a pair lists those that
    only its first text has and those that only its second has.
    """
    weights = np.zeros(n + 1)
    if not rows:
        return weights
    change_row, change_column = _joined([np.concatenate(pair) for pair in pairs])
    sign = np.concatenate([np.repeat([1.0, -1.0], [len(a), len(b)]) for a, b in pairs]) if pairs else np.zeros(0)

    def texts_curvature(v: np.ndarray) -> np.ndarray:
        out = np.zeros(n + 1)
        for start in range(0, len(rows), FIT_ROWS):
            row, column = _joined(rows[start : start + FIT_ROWS])
            sums = np.bincount(row, v[column], len(rows[start : start + FIT_ROWS])) + v[-1]
            out += np.append(np.bincount(column, sums[row], n), sums.sum())
        return out / len(rows) / 4

    def pairs_curvature(v: np.ndarray) -> np.ndarray:
        apart = np.bincount(change_row, sign * v[change_column], len(pairs))
        return 2 * COUNTERFACTUAL / len(pairs) * np.bincount(change_column, sign * apart[change_row], n + 1)

    steepest = _largest_factor(texts_curvature, n + 1, 10) + (_largest_factor(pairs_curvature, n + 1, 100) if pairs else 0)
    rate = 1 / (1.2 * steepest + RIDGE / len(rows))
    ahead, before = weights.copy(), weights
    for step in range(steps):
        gradient = np.zeros(n + 1)
        for start in range(0, len(rows), FIT_ROWS):
            part = slice(start, start + FIT_ROWS)
            row, column = _joined(rows[part])
            error = 1 / (1 + np.exp(-np.bincount(row, ahead[column], len(rows[part])) - ahead[-1])) - labels[part]
            gradient[:-1] += np.bincount(column, error[row], n)
            gradient[-1] += error.sum()
        gradient /= len(rows)
        gradient[:-1] += RIDGE / len(rows) * ahead[:-1]
        if pairs:
            apart = np.bincount(change_row, sign * ahead[change_column], len(pairs))
            gradient[:-1] += 2 * COUNTERFACTUAL / len(pairs) * np.bincount(change_column, sign * apart[change_row], n)
        if np.abs(gradient).max() < FLAT:
            break
        before, weights = weights, ahead - rate * gradient
        ahead = weights + step / (step + 3) * (weights - before)
    return weights


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", training_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from about ``training_texts`` of the rows with a label of 0 or 1; without any, all scores are a half."""
    usable = labelled.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("toxic")).where("toxic in (0, 1)")
    every = max(1, usable.count() // training_texts)
    sample = cut_lineage(usable.where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0))
    names = _informative(sample)
    index = labelled.sparkSession.sparkContext.broadcast(by_word_count({f: i for i, f in enumerate(names)}, -1))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, places = index.value
        count = feature_counter(rows.get)

        def of(text: str | None) -> np.ndarray:
            features, words = count(text)
            found = places[features][np.arange(MOST_WORDS) < words[:, None]]
            return np.sort(found[found >= 0]).astype(np.uint16)

        for batch in batches:
            packed = []
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own, swapped = of(text), counterfactual(text)
                pair = (None, None)
                if swapped is not None:
                    other = of(swapped)
                    pair = (np.setdiff1d(own, other).tobytes(), np.setdiff1d(other, own).tobytes())
                packed.append((toxic, own.tobytes(), *pair))
            names = ["toxic", "features", "lost", "gained"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, p)) for p in packed], pa.schema(list(zip(names, [pa.int32(), *[pa.binary()] * 3]))))

    features, labels, pairs = [], [], []
    # Stored first, so that the rows come to the driver one partition at a time.
    for row in cut_lineage(sample.mapInArrow(present, "toxic int, features binary, lost binary, gained binary")).toLocalIterator():
        features.append(np.frombuffer(row["features"], np.uint16))
        labels.append(row["toxic"])
        if row["lost"] is not None:
            pairs.append((np.frombuffer(row["lost"], np.uint16), np.frombuffer(row["gained"], np.uint16)))
    weights = fit(features, np.array(labels, float), pairs, len(names))
    return ToxicityModel(dict(zip(names, weights[:-1].tolist())), float(weights[-1]))


def score(documents: DataFrame, model: ToxicityModel, column: str = "score", text: str = "text") -> DataFrame:
    """The documents with the probability of being labelled toxic; a null text scores as an empty one."""
    held = documents.sparkSession.sparkContext.broadcast((model.weights, model.bias))
    rows = documents.withColumn(column, F.lit(0.0))
    text_at, score_at = rows.columns.index(text), rows.columns.index(column)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_feature, bias = held.value
        rows, weights = by_word_count(of_feature, 0.0)
        count, worth = feature_counter(rows.get), weights.cumsum(axis=1)
        for batch in batches:
            sums = []
            for value in batch.column(text_at).to_pylist():
                features, words = count(value)
                sums.append(bias + worth[features, words - 1].sum())
            columns = batch.columns
            columns[score_at] = pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -500, 500))))
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return rows.mapInArrow(scored, rows.schema)


def with_labels(documents: DataFrame, labels: DataFrame, key: str = "doc_id", training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """The documents of about ``training_texts`` up to twice as many labels, drawn by a hash of the key.

    The drawn labels are few enough to send to all tasks, so the documents are not shuffled.
    """
    every = max(1, labels.count() // training_texts)
    return documents.join(F.broadcast(labels.where(F.pmod(F.xxhash64(key), F.lit(every)) == 0)), key)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of them, by doc_id, is never learned from."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic").where(F.col("toxic").isNotNull() & ~held_out)
    model = train(with_labels(documents, labels))
    scored = score(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
