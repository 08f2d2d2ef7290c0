"""Near-duplicate texts by SimHash fingerprints, found with the binary Golay code.

A fingerprint has one bit for each bit of a 64-bit hash, set if most shingles of the text
have it set. To find fingerprints that differ in few bits, they are cut into four segments
of 16 bits. With at most three differing bits in all, some segment is equal while the next
one differs in one bit at most. The perfect Golay code of 23 bits maps segments to nearby
codewords: two segments one bit apart share a codeword's index if each is also given the
lower indices around it. So each fingerprint gets about ten keys of 28 bits, and those
that share a key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stratocast.llm.components import connected_components
from stratocast.llm.words import chunks
from stratocast.operators.sizing import broadcast_if_small, cut_lineage

SHINGLE_WORDS = 3
HASH_SEED = 42

#: Most differing bits of linked fingerprints. The keys are made for this number.
DISTANCE = 3

#: Coefficients of the Golay code's generator polynomial,
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101

#: Fingerprints with one key that a task compares at once; larger groups get finer keys.
GROUP_FINGERPRINTS = 1_000

#: Pieces of a fingerprint for finer keys, which hold all pieces but three. The last keys
#: leave 12 bits open, so no group of them has more than 4,096 fingerprints.
FINER_PIECES = (6, 8, 16)

_SHINGLES_AT_ONCE = 1 << 16
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes) -> int:
    """SimHash of a UTF-8 text; 0 if it has no words.

    Words end at spaces, tabs and line ends; A-Z count as lower case. A text of one or
    two words is a single shingle.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    size = min(SHINGLE_WORDS, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    hashes, n, ones = map(xxh64_intdigest, shingles, repeat(HASH_SEED)), len(words) - size + 1, np.zeros(64, np.int64)
    for start in range(0, n, _SHINGLES_AT_ONCE):
        block = np.fromiter(hashes, "<u8", min(_SHINGLES_AT_ONCE, n - start))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words, as polynomials, by the generator."""
    for bit in range(22, 10, -1):
        words = words ^ (words >> bit & 1) * (GENERATOR << (bit - 11))
    return words


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Index from 0 to 4,095 of the only codeword within three bits of each 23-bit word."""
    errors = np.array([sum(1 << bit for bit in bits) for n in range(4) for bits in combinations(range(23), n)])
    by_remainder = np.empty(1 << 11, np.int64)
    by_remainder[_remainders(errors)] = errors
    return (words ^ by_remainder[_remainders(words)]) >> 11


def segment_keys() -> tuple[np.ndarray, np.ndarray]:
    """(first, keys): keys[first[s]:first[s + 1]] are the codeword indices of the 16-bit segment s.

    Segments that differ in one bit have an index in common.
    """
    segments = np.arange(1 << 16)
    own = codeword_indices(segments)
    around = own[segments[:, None] ^ (1 << np.arange(16))]
    keys = np.sort(np.column_stack([own, np.minimum(around, own[:, None])]), axis=1)
    new = np.diff(keys, axis=1, prepend=-1) > 0
    return np.concatenate([[0], np.cumsum(new.sum(axis=1))]), keys[new]


def golay_keys(fingerprints: DataFrame) -> DataFrame:
    """(part, key, fingerprint): one segment of each fingerprint with the codeword indices of the next."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, keys = segment_keys()
        for batch in batches:
            values = batch.column(0).to_numpy()
            segments = values.view(np.uint64)[:, None] >> np.arange(0, 64, 16, dtype=np.uint64) & np.uint64(0xFFFF)
            segments = segments.astype(np.int64)
            for part in range(4):
                following = segments[:, (part + 1) % 4]
                n = first[following + 1] - first[following]
                at = np.repeat(first[following] - np.cumsum(n) + n, n) + np.arange(n.sum())
                key = np.repeat(segments[:, part] << 12, n) | keys[at]
                columns = [np.full(len(key), part, np.int32), key, np.repeat(values, n)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "key", "fingerprint"])

    return fingerprints.select("fingerprint").mapInArrow(keyed, "part int, key bigint, fingerprint bigint")


def finer_keys(fingerprints: DataFrame, pieces: int) -> DataFrame:
    """(part, key, fingerprint) for each choice of all but three of equal pieces.

    Three differing bits spoil three pieces at most, so linked fingerprints share a key.
    """
    ends = [64 * i // pieces for i in range(pieces + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(ends, ends[1:])]
    kept = [sum(choice) for choice in combinations(masks, pieces - DISTANCE)]
    signed = [F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in kept]
    every = fingerprints.select("fingerprint", F.posexplode(F.array(*signed)).alias("part", "mask"))
    return every.select("part", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint")


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links with the same components, but only one for each value: to the smallest it is connected with."""
    values, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, label = ends[: len(a)], ends[len(a) :], np.arange(len(values))
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != label[label]).any():
            label = label[label]
    linked = label != np.arange(len(values))
    return values[linked], values[label[linked]]


def close_pairs(part: np.ndarray, key: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among values in order of part and key that share both; see :func:`star_links`."""
    bits, found, pending = value.view(np.uint64), [], 0
    at, apart = np.arange(len(value)), 0
    while len(at):
        apart += 1
        at = at[at + apart < len(value)]
        at = at[(key[at] == key[at + apart]) & (part[at] == part[at + apart])]
        near = at[np.bitwise_count(bits[at] ^ bits[at + apart]) <= DISTANCE]
        found.append((value[near], value[near + apart]))
        pending += len(near)
        if pending > 1 << 20:
            found = [star_links(*(np.concatenate(x) for x in zip(*found)))]
            pending = 0
    return star_links(*(np.concatenate(x) for x in zip(*found))) if found else (value[:0], value[:0])


def links_by_key(keyed: DataFrame) -> DataFrame:
    """(a, b): links that connect all fingerprints close to each other with the same key."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for batch in batches:
            part, key, value = (np.concatenate([x, c.to_numpy()]) for x, c in zip(held, batch.columns))
            if not len(key):
                continue
            last = len(key) - int(((key == key[-1]) & (part == part[-1])).sum())
            held = [part[last:], key[last:], value[last:]]  # the next batch may go on with this key
            a, b = close_pairs(part[:last], key[:last], value[:last])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
        a, b = close_pairs(*held)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    ordered = keyed.select("part", "key", "fingerprint").repartition("part", "key").sortWithinPartitions("part", "key")
    return ordered.mapInArrow(linked, "a bigint, b bigint")


def close_links(fingerprints: DataFrame) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints of at most three differing bits.

    Groups with too many members for one task are taken apart by finer keys.
    """
    keyed, links = cut_lineage(golay_keys(fingerprints)), None
    for pieces in (*FINER_PIECES, None):
        crowded = None
        if pieces:
            crowded = cut_lineage(keyed.groupBy("part", "key").count().where(F.col("count") > GROUP_FINGERPRINTS).select("part", "key"))
            if crowded.isEmpty():
                crowded = None
        small = keyed.join(broadcast_if_small(crowded), ["part", "key"], "left_anti") if crowded else keyed
        found = links_by_key(small)
        links = found if links is None else links.unionByName(found)
        if crowded is None:
            return links.distinct()
        members = keyed.join(broadcast_if_small(crowded), ["part", "key"]).select("fingerprint").distinct()
        keyed = cut_lineage(finer_keys(members, pieces))
    return links


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, fingerprint) of every document with an id; the fingerprint is a signed 64-bit number."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.zeros(batch.num_rows, np.uint64)
            for low, high, data, offsets in chunks(batch.column(1)):
                whole = data.tobytes()
                values[low:high] = [fingerprint(whole[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["id", "fingerprint"])

    texts = documents.select(documents[key].cast("long").alias("id"), documents[text].alias("text")).where("id is not null")
    return texts.mapInArrow(hashed, "id bigint, fingerprint bigint")


def similar_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) of every document; ids are whole numbers.

    Documents are linked if their fingerprints differ in three bits at most, and a
    component is named by the smallest id that links lead to. Null and empty texts have the
    fingerprint 0 and are linked like others. Rows without id are left out; a repeated id
    keeps all its rows. Other columns of the input play no part.
    """
    hashed = cut_lineage(fingerprints(documents, key, text))
    first = cut_lineage(hashed.groupBy("fingerprint").agg(F.min("id").alias("first")))
    labels = connected_components(close_links(first)).withColumnRenamed("id", "fingerprint")
    named = first.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    known = cut_lineage(named.join(smallest, "component").select("fingerprint", "component_id"))
    return hashed.join(broadcast_if_small(known), "fingerprint").select("id", "fingerprint", "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
