"""Remove passages that an earlier document holds word for word.

A passage is a window of consecutive words. Hashing and shuffling every window would move
several times the corpus, so shorter anchors are hashed first, and only at the positions
of a difference cover: whatever the places of two equal windows in their documents, some
anchor inside them is aligned with both. Only windows around anchors that several
documents share are then hashed whole and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.llm.copies import later_copies, without_ids
from stratocast.llm.key_filter import key_bitmap, maybe_among, split_by_keys
from stratocast.llm.words import WordReader, chunks, white_space_separated
from stratocast.operators.sizing import cut_lineage

PASSAGE_WORDS = 50

#: Difference covers by period: every remainder is the difference of two members.
COVERS = {1: (0,), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18), 57: (0, 1, 3, 13, 32, 36, 43, 52)}


def cover_for(length: int) -> tuple[np.ndarray, int]:
    """(positions of the cover as a mask over one period, words of an anchor)."""
    period = max(p for p in COVERS if p <= max(1, length * 2 // 3))
    mask = np.zeros(period, bool)
    mask[list(COVERS[period])] = True
    return mask, length - period + 1


def shared_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Hashes of the anchors that several documents hold; ``texts`` has id and text."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cover, words_of_anchor = cover_for(length)
        reader = WordReader(white_space_separated())
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column(1)):
                words = reader.words(data, offsets)
                at, hashes = reader.windows(words, words_of_anchor)
                text = np.searchsorted(words.first, at, "right") - 1
                own = cover[(at - words.first[text]) % len(cover)]
                text, hashes = text[own], hashes[own]
                order = np.lexsort((hashes, text))
                text, hashes = text[order], hashes[order]
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(hashes[new].view(np.int64))], names=["anchor"])

    return texts.mapInArrow(anchors, "anchor bigint").groupBy("anchor").count().where("count > 1").select("anchor")


def windows_around(texts: DataFrame, anchors: np.ndarray, length: int) -> DataFrame:
    """(id, start, key, more) of all windows that hold an anchor of the bitmap."""
    table = texts.sparkSession.sparkContext.broadcast(anchors)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cover, words_of_anchor = cover_for(length)
        reader = WordReader(white_space_separated())
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column(1)):
                words = reader.words(data, offsets)
                at, hashes = reader.windows(words, words_of_anchor)
                text = np.searchsorted(words.first, at, "right") - 1
                own = cover[(at - words.first[text]) % len(cover)]
                at = at[own][maybe_among(table.value, hashes[own])]
                around = np.zeros(len(words.hash) + 1, np.int64)
                np.add.at(around, np.maximum(at - len(cover) + 1, 0), 1)
                np.add.at(around, at + 1, -1)
                around = np.cumsum(around) > 0
                start, key = reader.windows(words, length)
                _, more = reader.windows(words, length, seed=1)
                near = around[start]
                start, key, more = start[near], key[near], more[near]
                text = np.searchsorted(words.first, start, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(low + text)),
                        pa.array((start - words.first[text]).astype(np.int32)),
                        pa.array(key.view(np.int64)),
                        pa.array((more >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                    ],
                    names=["id", "start", "key", "more"],
                )

    return texts.mapInArrow(windows, f"id {texts.schema['id'].dataType.simpleString()}, start int, key bigint, more int")


def repeated_windows(documents: DataFrame, length: int = PASSAGE_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, whole, starts): for each document, the windows that start in an earlier one too.

    ``starts`` are word positions. ``whole`` marks copies of an entire earlier text, whose
    windows all repeat. Documents without repeats are absent. Ids say which document is
    earlier; rows that share an id count as one document, and rows without id take no part.
    """
    texts = documents.select(documents[key].alias("id"), documents[text].alias("text")).where("id is not null and text is not null")
    later = cut_lineage(later_copies(texts))
    distinct = without_ids(texts, later)
    anchors = key_bitmap(shared_anchors(distinct, length), "anchor")
    windows = cut_lineage(windows_around(distinct, anchors, length))
    first = windows.groupBy("key", "more").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    repeats = windows.join(cut_lineage(first), ["key", "more"]).where("id > first")
    starts = repeats.groupBy("id").agg(F.collect_set("start").alias("starts")).select("id", F.lit(False).alias("whole"), "starts")
    return starts.unionByName(later.select("id", F.lit(True).alias("whole"), F.array().cast("array<int>").alias("starts")))


def _kept(n_words: int, repeated: dict | None, length: int) -> np.ndarray:
    """Which words no repeated window covers."""
    if not repeated:
        return np.ones(n_words, bool)
    if repeated["whole"]:
        return np.full(n_words, n_words < length)
    change = np.zeros(n_words + 1, np.int64)
    starts = np.array(repeated["starts"], np.int64)
    starts = starts[starts + length <= n_words]
    change[starts] += 1
    np.add.at(change, starts + length, -1)
    return np.cumsum(change)[:-1] == 0


def _with_repeats(documents: DataFrame, length: int, key: str, text: str, column: str) -> DataFrame:
    """The documents with a struct column of their repeats; only those that may have some are shuffled."""
    repeats = cut_lineage(repeated_windows(documents, length, key, text))
    kind = "struct<whole:boolean,starts:array<int>>"
    without, others = split_by_keys(documents, repeats.select(F.col("id").alias(key)), key)
    found = repeats.select(F.col("id").alias(f"{column}_id"), F.struct("whole", "starts").cast(kind).alias(column))
    others = others.join(found, others[key] == found[f"{column}_id"], "left").drop(f"{column}_id")
    return without.withColumn(column, F.lit(None).cast(kind)).unionByName(others)


def remove_repeats(documents: DataFrame, length: int = PASSAGE_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut the words out of each text that a window repeated from an earlier document covers.

    Words are separated by spaces, tabs or line ends, and windows are judged on the texts
    as given. A cut word goes with the white space after it. Documents that repeat whole
    end up with an empty text. Null texts stay null. All rows and columns stay.
    """
    column = "repeats"
    while any(c.lower().startswith(column) for c in documents.columns):
        column += "_"
    marked = _with_repeats(documents, length, key, text, column)
    text_at, repeats_at = marked.columns.index(text), marked.columns.index(column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(white_space_separated())
        for batch in batches:
            texts, repeats = batch.column(text_at).to_pylist(), batch.column(repeats_at).to_pylist()
            for i, repeated in enumerate(repeats):
                if repeated and texts[i]:
                    data = np.frombuffer(texts[i].encode(), np.uint8)
                    words = reader.words(data, np.array([0, len(data)]))
                    kept = _kept(len(words.start), repeated, length)
                    of_word = np.searchsorted(words.start, np.arange(len(data)), "right") - 1
                    texts[i] = data[(of_word < 0) | kept[of_word]].tobytes().decode() if len(kept) else texts[i]
            columns = batch.columns
            columns[text_at] = pa.array(texts, batch.schema.field(text_at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return marked.mapInArrow(cut, marked.schema).drop(column)


def kept_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words cut as repeated, and a digest of the words kept."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    marked = _with_repeats(documents, PASSAGE_WORDS, "doc_id", "text", "repeats")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, repeated in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = (text or "").encode().split()
                kept = _kept(len(words), repeated, PASSAGE_WORDS)
                left = words if kept.all() else [words[i] for i in np.flatnonzero(kept)]
                rows.append((len(words), len(words) - len(left), hashlib.sha256(b" ".join(left)).hexdigest()))
            n_words, n_removed, digest = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digest, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256"],
            )

    return marked.mapInArrow(digests, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")
