"""Sampled SentencePiece segmentations of whole texts, and their decoding.

A text's segmentations form a lattice, and each has a probability under a unigram model
of the pieces. A perturbed A* search draws several distinct ones without replacement: the
best Gumbel-perturbed log-probability of every unexplored part of the lattice is known
from its total mass, so the search only walks the paths it emits.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stratocast.llm.words import chunks, mix

SAMPLES = 2

_WORD = re.compile("▁*[^▁]+|▁+")

#: Bytes of text whose lattices a task holds at once.
_BYTES_AT_ONCE = 1 << 19
_SLOTS = 1 << 20


class Pieces:
    """A model's pieces with log-probabilities, and the bytes that each id stands for.

    Unigram models carry log-probabilities. Byte-pair models carry ranks, which are read
    as a Zipf distribution. Bytes stand in for characters without a piece.
    """

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.get_piece_size())
        score = np.array([self.processor.get_score(i) for i in ids])
        if (score == np.floor(score)).all():
            score = -np.log(2.7 - score)
            score -= np.log(np.exp(score).sum())
        self.log_probability: dict[str, tuple[int, float]] = {}
        self.byte_id, self.lowest, written = {}, float(score.min()), []
        for i in ids:
            piece = self.processor.id_to_piece(i)
            if self.processor.is_byte(i):
                self.byte_id[int(piece[1:-1], 16)] = i
                written.append(bytes([int(piece[1:-1], 16)]))
            elif self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_unused(i):
                written.append(b"")
            else:
                if "▁" in piece.lstrip("▁"):
                    raise ValueError(f"pieces must not reach over a word's start: {piece!r}")
                self.log_probability[piece] = i, float(score[i])
                written.append(piece.replace("▁", " ").encode())
        self._grow_tree()
        self.size = np.array([len(x) for x in written])
        self.offset = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(written), np.uint8)

    def _grow_tree(self) -> None:
        """The pieces' beginnings as nodes; a step is looked up by node and next character."""
        node = {"": 0}
        for piece in self.log_probability:
            for n in range(1, len(piece) + 1):
                node.setdefault(piece[:n], len(node))
        steps = sorted((node[x[:-1]] << 21 | ord(x[-1]), i) for x, i in node.items() if x)
        self.step, self.next = (np.array(x, np.int64) for x in zip(*steps))
        self.slot = np.full(_SLOTS, -1, np.int64)
        self.slot[self._slots(self.step)] = np.arange(len(self.step))
        found = [self.log_probability.get(x, (-1, 0.0)) for x in node]
        self.node_piece, self.node_score = np.array([i for i, _ in found]), np.array([p for _, p in found])

    @staticmethod
    def _slots(key: np.ndarray) -> np.ndarray:
        return ((key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    def follow(self, key: np.ndarray) -> np.ndarray:
        """Nodes that steps lead to, or -1; a slot taken by another step asks for a search."""
        place = self.slot[self._slots(key)]
        right = (place >= 0) & (self.step[place] == key)
        other = np.flatnonzero((place >= 0) & ~right)
        searched = np.minimum(np.searchsorted(self.step, key[other]), len(self.step) - 1)
        place[other], right[other] = searched, self.step[searched] == key[other]
        return np.where(right, self.next[place], -1)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids spell, without the space that encoding puts in front."""
        size = self.size[ids]
        at = np.repeat(self.offset[ids] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        return self.data[at].tobytes().decode(errors="replace").removeprefix(" ")


class Lattices(NamedTuple):
    """Lattices of distinct words. Each character is a state; the last state is every word's end.

    The edges of state ``s`` are ``first[s]`` up to ``first[s + 1]``, longest piece first,
    with their probabilities from there to the word's end. ``word`` is each word's state.
    """

    word: np.ndarray
    first: np.ndarray
    share: np.ndarray
    log_share: np.ndarray
    target: np.ndarray
    piece: np.ndarray


def build_lattices(words: list[str], pieces: Pieces) -> Lattices:
    """All segmentations of each word; characters without a piece become bytes.

    States are numbered by their distance from the end of their word, so that the mass
    behind a state is summed up for all words at once.
    """
    sizes = np.array([len(w) for w in words], np.int64)
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    begin = np.cumsum(sizes) - sizes
    left = np.repeat(begin + sizes, sizes) - np.arange(len(points))
    order = np.argsort(left.astype(np.uint16) if len(left) and left.max() < 1 << 16 else left, kind="stable")
    state = np.empty(len(points) + 1, np.int64)
    state[order] = np.arange(len(points))
    at, node, edges = np.arange(len(points)), np.zeros(len(points), np.int64), []
    for n in range(1, len(points) + 1):
        fits = left[at] >= n
        at, node = at[fits], node[fits]
        node = pieces.follow(node << 21 | points[at + n - 1])
        if n == 1:
            other = at[(node < 0) | (pieces.node_piece[node] < 0)]
            edges.append((1, other, -points[other] - 1, np.full(len(other), pieces.lowest)))
        at, node = at[node >= 0], node[node >= 0]
        if not len(at):
            break
        whole = pieces.node_piece[node] >= 0
        edges.append((n, at[whole], pieces.node_piece[node[whole]], pieces.node_score[node[whole]]))
    count = np.zeros(len(points) + 2, np.int64)
    for _, source, _, _ in edges:
        count[state[source] + 1] += 1
    first = np.cumsum(count)
    target, piece, mass = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64), np.empty(first[-1])
    filled = first[:-1].copy()
    for n, source, own_piece, score in reversed(edges):
        own = state[source]
        edge = filled[own]
        filled[own] += 1
        target[edge] = np.where(left[source] == n, len(points), state[np.minimum(source + n, len(points) - 1)])
        piece[edge], mass[edge] = own_piece, score
    rest, low = np.zeros(len(points) + 1), 0
    for high in np.cumsum(np.bincount(left)[1:]).tolist():
        own = slice(first[low], first[high])
        mass[own] += rest[target[own]]
        rest[low:high] = np.logaddexp.reduceat(mass[own], first[low:high] - first[low])
        low = high
    log_share = np.minimum(mass - np.repeat(rest, np.diff(first)), 0)
    return Lattices(state[begin], first, np.exp(log_share), log_share, target, piece)


def _uniform(seed: np.ndarray) -> np.ndarray:
    """A number between 0 and 1 for each 64-bit seed."""
    return ((mix(seed) >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53


def _walk(lattices: Lattices, state: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Draw a path to the end of each word from the given states; (word, edge) in order."""
    end = len(lattices.first) - 2
    total = len(state)
    word, rows, edges = np.arange(total), [], []
    while len(state):
        edge, last = lattices.first[state], lattices.first[state + 1] - 1
        seed = seed + np.uint64(0x9E3779B97F4A7C15)
        over = _uniform(seed) - lattices.share[edge]
        more = np.flatnonzero((over >= 0) & (edge < last))
        while len(more):
            edge[more] += 1
            over[more] -= lattices.share[edge[more]]
            more = more[(over[more] >= 0) & (edge[more] < last[more])]
        rows.append(word)
        edges.append(edge)
        state = lattices.target[edge]
        inner = state < end
        word, state, seed = word[inner], state[inner], seed[inner]
    size = np.bincount(np.concatenate(rows), minlength=total) if rows else np.zeros(0, np.int64)
    path, first = np.empty(size.sum(), np.int64), np.cumsum(size) - size
    for turn, (word, edge) in enumerate(zip(rows, edges)):
        path[first[word] + turn] = edge
    return np.repeat(np.arange(total), size), path


class _Part(NamedTuple):
    """Segmentations that start with fixed edges and don't go on with the barred ones."""

    best: float
    number: int
    prefix: np.ndarray
    word: int
    barred: tuple[int, ...]


def draw(lattices: Lattices, texts: list[np.ndarray], samples: int, seeds: np.ndarray) -> list[list[tuple[np.ndarray, float, float]]]:
    """Up to ``samples`` distinct (edges, log-probability, log-probability of inclusion) for each text.

    A text is given by its words' states. Parts of its lattice wait in a heap under minus
    their best perturbed log-probability; the paths of one turn are walked for all texts
    together. Parts with less than about 1e-12 of the mass around them are left out.
    """
    log_share, end = lattices.log_share, len(lattices.first) - 2
    gumbel = lambda seed: -np.log(-np.log(_uniform(seed)))
    steps = np.arange(max(map(len, texts), default=0) + 1_000, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
    parts = [[_Part(-x, 0, np.zeros(0, np.int64), 0, ())] for x in gumbel(mix(seeds)).tolist()]
    found: list[list[tuple[np.ndarray, float]]] = [[] for _ in texts]
    for turn in range(samples):
        open_texts, rest, rest_seeds = [i for i, p in enumerate(parts) if p], [], []
        for_edge, for_walk, for_parts = (mix(seeds + np.uint64(3 * turn + purpose)) for purpose in (1, 2, 3))
        at_edge = _uniform(for_edge).tolist()
        popped, fixed = [heapq.heappop(parts[i]) for i in open_texts], []
        for i, part in zip(open_texts, popped):
            words, prefix = texts[i][part.word :], part.prefix
            if part.barred:
                state = int(np.searchsorted(lattices.first, part.barred[0], "right")) - 1
                low, high = lattices.first[state : state + 2]
                share = lattices.share[low:high].copy()
                share[np.array(part.barred) - low] = 0
                total = np.cumsum(share)
                edge = low + int(np.searchsorted(total, at_edge[i] * total[-1], "right"))
                prefix = np.append(prefix, edge)
                words = words[1:] if lattices.target[edge] == end else np.append(lattices.target[edge], words[1:])
            fixed.append(prefix)
            rest.append(words)
            rest_seeds.append(steps[: len(words)] + for_walk[i])
        if not open_texts:
            break
        word, edges = _walk(lattices, np.concatenate(rest), np.concatenate(rest_seeds))
        bounds = np.searchsorted(word, np.cumsum([len(r) for r in rest]))
        for i, part, prefix, walked in zip(open_texts, popped, fixed, np.split(edges, bounds[:-1])):
            path, own = np.concatenate([prefix, walked]), len(part.prefix)
            share = log_share[path]
            found[i].append((path, float(share.sum())))
            before = np.cumsum(share) - share
            near = own + min(int(np.searchsorted(before[own] - before[own:], 40)), len(steps)) if len(path) else 0
            left = -np.expm1(share[own:near])
            if part.barred:
                left[0] -= lattices.share[list(part.barred)].sum()
            places = own + np.flatnonzero(left > 1e-12)
            value = -np.logaddexp(part.best, -(before[places] + np.log(left[places - own]) + gumbel(steps[: len(places)] + for_parts[i])))
            for k in np.argsort(-value)[: samples - turn]:
                at = int(places[k])
                barred = (int(path[at]), *(part.barred if at == own else ()))
                heapq.heappush(parts[i], _Part(-float(value[k]), len(path) * turn + at, path[:at], int((lattices.target[path[:at]] == end).sum()), barred))
    return [[(path, p, _log_inclusion(p + rest[0].best) if rest else 0.0) for path, p in own] for own, rest in zip(found, parts)]


def _log_inclusion(excess: float) -> float:
    """Log-probability that a Gumbel value lies above a limit, by log-probability minus limit."""
    return excess if excess < -30 else math.log(-math.expm1(-math.exp(min(excess, 50.0))))


def sample_segmentations(documents: DataFrame, model_path: str, samples: int = SAMPLES, seed: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, sample, ids, log_probability, log_inclusion, decoded) of up to ``samples`` segmentations a text.

    Segmentations of a text are distinct and drawn without replacement, the first with its
    own probability; a text with fewer of them gives fewer rows. ``log_inclusion`` is the
    log-probability of being among those drawn, for weighting. Draws depend on the row's
    key, the text and ``seed`` alone. ``decoded`` tells whether the ids spell the normalised
    text again. A null or empty text has one segmentation without ids.
    """
    with open(model_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def segmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.value)
        for batch in batches:
            for low, high, _, _ in chunks(batch.column(2), _BYTES_AT_ONCE):
                part = batch.slice(low, high - low)
                texts = [pieces.processor.normalize(t) if t else "" for t in part.column(2).to_pylist()]
                words = [_WORD.findall(t) for t in texts]
                code, distinct = pd.factorize(np.array([*chain.from_iterable(words)], object))
                lattices = build_lattices(distinct.tolist(), pieces)
                starts = np.split(lattices.word[code], np.cumsum([len(w) for w in words[:-1]]))
                rows, number, ids, scores, decoded = [], [], [], [], []
                seeds = part.column(1).to_numpy().view(np.uint64)
                for i, drawn in enumerate(draw(lattices, starts, samples, seeds)):
                    for k, (path, *score) in enumerate(drawn):
                        own = lattices.piece[path]
                        if len(own) and own.min() < 0:
                            own = np.array([b for p in own.tolist() for b in ([p] if p >= 0 else map(pieces.byte_id.get, chr(-p - 1).encode()))])
                        rows.append(i)
                        number.append(k)
                        ids.append(own.astype(np.int32))
                        scores.append(score)
                        decoded.append(pieces.decode(own) == texts[i].replace("▁", " ").removeprefix(" "))
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                probability, inclusion = np.array(scores).T
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(np.array(number, np.int32)), lists, pa.array(probability), pa.array(inclusion), pa.array(decoded)],
                    names=[key, "sample", "ids", "log_probability", "log_inclusion", "decoded"],
                )

    row_seed = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, row_seed.alias("row_seed"), text).mapInArrow(
        segmented, f"`{key}` {kind}, sample int, ids array<int>, log_probability double, log_inclusion double, decoded boolean"
    )


def decode_ids(encoded: DataFrame, model_path: str, ids: str = "ids", column: str = "text") -> DataFrame:
    """Replace a column of piece ids by the text they spell; a null stays null."""
    with open(model_path, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())
    rows = encoded.withColumn(column, F.lit(None).cast("string"))
    ids_at, text_at = rows.columns.index(ids), rows.columns.index(column)

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.value)
        for batch in batches:
            columns = batch.columns
            texts = [None if x is None else pieces.decode(np.array(x, np.int64)) for x in batch.column(ids_at).to_pylist()]
            columns[text_at] = pa.array(texts, batch.schema.field(text_at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return rows.mapInArrow(spelled, rows.schema).drop(ids)


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document, with a hash in place of the ids."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    drawn = sample_segmentations(documents, default_model())
    return drawn.select("doc_id", "sample", F.size("ids").alias("n_ids"), F.xxhash64("ids").alias("ids_hash"), "log_probability", "log_inclusion", "decoded")
