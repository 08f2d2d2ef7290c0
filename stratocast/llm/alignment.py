"""Alignment of the tokens that two tokenizers make of the same text.

Both token lists spell out the same bytes. Each token's end is its offset in these bytes,
and dictionaries from ends to token numbers give the offsets at which tokens of both lists
end. These cut the lists into groups of tokens with equal bytes. Within a group, two
tokens are linked if their byte ranges overlap.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.llm.words import chunks
from stratocast.operators.sizing import cut_lineage

#: Words, numbers, signs and white space, as byte-level tokenizers of this kind split them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pairs of ids whose counts are sent to all tasks at once; more take further passes.
PAIRS_AT_ONCE = 1_000_000


class Encoder(NamedTuple):
    """``encode`` turns texts into lists of ids; ``spelling`` and ``sizes`` hold each id's bytes and their number."""

    encode: Callable[[list[str]], list[list[int]]]
    spelling: list[bytes]
    sizes: np.ndarray


def _byte_of_character() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def byte_encoder(path: str) -> Encoder:
    """Byte-level BPE of a tokenizers file, applied to a space and the text.

    The vocabulary must number its merges in order. Strings of special tokens are ordinary
    text. Long runs of white space, which tiktoken can't split, go through tokenizers.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = {token["content"] for token in described["added_tokens"]}
    of_character = _byte_of_character()
    ranks = {bytes(of_character[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
    spelling = [b""] * (max(described["model"]["vocab"].values()) + 1)
    for token, i in ranks.items():
        spelling[i] = token
    fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    thorough = Tokenizer.from_file(path)
    thorough.encode_special_tokens = True
    long_gap = re.compile(r"\s{5000}")

    def encode(texts: list[str]) -> list[list[int]]:
        spaced = (" " + text for text in texts)
        return [thorough.encode(t, add_special_tokens=False).ids if len(t) > 5000 and long_gap.search(t) else fast.encode_ordinary(t) for t in spaced]

    return Encoder(encode, spelling, np.array([len(s) for s in spelling]))


@cache
def piece_encoder(path: str) -> Encoder:
    """A SentencePiece model, which puts a space before the text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    spelling = [
        bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]
    return Encoder(lambda texts: model.encode(texts, num_threads=1), spelling, np.array([len(s) for s in spelling]))


class Alignment(NamedTuple):
    """Two lists of ids with the ends of their tokens in bytes, cut into groups of equal bytes.

    Group g holds the tokens from number ``cuts_a[g - 1]`` up to ``cuts_a[g]`` of the first
    list, and likewise for the second.
    """

    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray
    cuts_a: np.ndarray
    cuts_b: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the linked tokens: each of the first list with all of its group that it overlaps."""
        low = np.searchsorted(self.ends_b, np.concatenate([[0], self.ends_a[:-1]]), "right")
        n = np.searchsorted(self.ends_b, self.ends_a) - low + 1
        return np.repeat(np.arange(len(n)), n), np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())


NOTHING = Alignment(*(np.zeros(0, np.int64) for _ in range(6)))


def align_tokens(a: list[int], b: list[int], sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Groups of two token lists that spell the same bytes; sizes are bytes by id."""
    ids_a, ids_b = np.array(a), np.array(b)
    ends_a, ends_b = np.cumsum(sizes_a[ids_a]), np.cumsum(sizes_b[ids_b])
    index_a, index_b = dict(zip(ends_a.tolist(), count(1))), dict(zip(ends_b.tolist(), count(1)))
    common = list(filter(index_a.__contains__, index_b))  # in order, as dictionaries keep theirs
    cuts_a, cuts_b = (np.fromiter(map(index.__getitem__, common), np.int64, len(common)) for index in (index_a, index_b))
    return Alignment(ids_a, ids_b, ends_a, ends_b, cuts_a, cuts_b)


def align_texts(texts: list[str | None], first: Encoder, second: Encoder) -> Iterator[Alignment]:
    """The alignment of each text; nothing for null and empty texts and those that a tokenizer changes."""
    encoders, some = (first, second), [t for t in texts if t]
    encoded = zip(*(e.encode(some) for e in encoders))
    for text in texts:
        if not text:
            yield NOTHING
            continue
        spaced, both = b" " + text.encode(), next(encoded)
        whole = all(b"".join(map(e.spelling.__getitem__, ids)) == spaced for e, ids in zip(encoders, both))
        yield align_tokens(*both, first.sizes, second.sizes) if whole else NOTHING


def _in_tasks(documents: DataFrame, key: str, text: str, first: Callable[[], Encoder], second: Callable[[], Encoder], columns: dict[str, str], row: Callable) -> DataFrame:
    """One row for each document: its id and what ``row`` makes of its alignment."""
    texts = documents.select(documents[key].alias("id"), documents[text].alias("text"))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = first(), second()
        for batch in batches:
            for low, high, _, _ in chunks(batch.column(1)):
                part = batch.slice(low, high - low)
                rows = [row(found, encoders) for found in align_texts(part.column(1).to_pylist(), *encoders)]
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c) for c in zip(*rows))], names=["id", *columns])

    schema = ", ".join(f"{name} {kind}" for name, kind in {"id": texts.schema["id"].dataType.simpleString(), **columns}.items())
    return texts.mapInArrow(aligned, schema)


def align(documents: DataFrame, first: Callable[[], Encoder], second: Callable[[], Encoder], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, a, b, cuts_a, cuts_b) of every document: both lists of ids and the ends of their groups.

    ``first`` and ``second`` make the encoders inside the tasks. Lists are empty for null
    and empty texts, and for texts that a tokenizer changes, so that its tokens don't spell
    a space and the text. Rows keep null and repeated ids; other columns play no part.
    """
    names = ("a", "b", "cuts_a", "cuts_b")
    return _in_tasks(documents, key, text, first, second, dict.fromkeys(names, "array<bigint>"), lambda found, _: [getattr(found, n) for n in names])


def _notation(found: Alignment, words: list[str]) -> str:
    """Groups as ``a1,a2|b1;a3|b2,b3``; ``words`` holds every id followed by each of the three signs."""
    n = len(words) // 3
    sizes = np.diff(found.cuts_a, prepend=0), np.diff(found.cuts_b, prepend=0)
    start_b = found.cuts_a + np.concatenate([[0], found.cuts_b[:-1]])  # place of a group's first token of b
    codes = np.empty(len(found.a) + len(found.b), np.int64)
    codes[np.arange(len(found.a)) + np.repeat(start_b - found.cuts_a, sizes[0])] = found.a
    codes[np.arange(len(found.b)) + np.repeat(found.cuts_a, sizes[1])] = found.b
    codes[start_b - 1] += n
    codes[found.cuts_a + found.cuts_b - 1] += 2 * n
    return "".join(map(words.__getitem__, codes.tolist()))[:-1]


def linked_ids(documents: DataFrame, first: Callable[[], Encoder], second: Callable[[], Encoder], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, groups_sha256, links) of every document, from the groups of :func:`align`.

    The digest is that of the groups written as ``a1,a2|b1;a3|b2,b3``, or '' without
    tokens. A link is written as one number: the first id times 2 ** 32, and the second.
    """
    words: list[str] = []

    def row(found: Alignment, encoders: tuple[Encoder, Encoder]) -> tuple:
        if not words:
            ids = range(max(len(e.spelling) for e in encoders))
            words.extend(f"{i}{sign}" for sign in ",|;" for i in ids)
        if not len(found.a):
            return 0, 0, 0, "", found.a
        a, b = found.links()
        digest = hashlib.sha256(_notation(found, words).encode()).hexdigest()
        return len(found.a), len(found.b), len(found.cuts_a), digest, found.a[a] << 32 | found.b[b]

    columns = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "groups_sha256": "string", "links": "array<bigint>"}
    return _in_tasks(documents, key, text, first, second, columns, row)


def link_counts(linked: DataFrame) -> DataFrame:
    """(link, n, best) of each pair of ids: its links in all documents, and whether no other has more for its second id."""
    counts = cut_lineage(linked.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")))
    second = F.col("link").bitwiseAND(F.lit((1 << 32) - 1)).alias("second")
    most = counts.groupBy(second).agg(F.max("n").alias("most"))
    return counts.select("link", "n", second).join(most, "second").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def count_links(linked: DataFrame) -> DataFrame:
    """(id, n_best, count_sum) of documents with links, looked up in :func:`link_counts`.

    ``linked`` has a unique id and links. The counts are sent to all tasks, a bounded number
    at a time, so links are never shuffled.
    """
    counts = cut_lineage(link_counts(linked))
    passes = max(1, -(-counts.count() // PAIRS_AT_ONCE))
    found, links = None, linked.select("id", F.explode("links").alias("link"))
    for turn in range(passes):
        some = F.broadcast(counts.where(F.pmod(F.xxhash64("link"), F.lit(passes)) == turn))
        part = links.join(some, "link").select("id", "n", "best")
        found = part if found is None else found.unionByName(part)
    return found.groupBy("id").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of every document's tokens by a byte-level and a SentencePiece tokenizer."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoders = partial(byte_encoder, f"{folder}/byte_bpe_50k.json"), partial(piece_encoder, f"{folder}/piece_bpe_32k.model")
    linked = cut_lineage(linked_ids(spark.read.parquet(f"{data_dir}/documents.parquet"), *encoders))
    rows = linked.select("id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), "groups_sha256").join(count_links(linked), "id", "left")
    sums = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return rows.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", *sums, "groups_sha256")
