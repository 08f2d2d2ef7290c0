"""Near-duplicate texts by consistent weighted sampling of TF-IDF shingles.

A text is a weighted set of shingles of five words. Improved consistent weighted sampling
draws, for each of many hashes, one shingle and level of a text, so that two texts draw
the same one with a probability equal to their weighted Jaccard similarity. Texts that
agree on a whole band of draws are compared, and linked if the similarity is reached.
Most links are found by comparing each text with two members of its band group. Where a
group still falls into several classes, all texts of different classes are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.llm.components import connected_components
from stratocast.llm.copies import later_copies, without_ids
from stratocast.llm.key_filter import split_by_keys
from stratocast.llm.words import WordReader, chunks, lower_case_letters_and_digits, mix
from stratocast.operators.sizing import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: Two texts of similarity 0.8 share a band of 5 draws with probability 0.33, and at least
#: one of 16 bands with probability 0.998; those of similarity 0.4, with 0.15.
BANDS, BAND_DRAWS = 16, 5

#: Shingles are counted by hash bucket, so the table of frequencies has a fixed size.
BUCKETS = 1 << 18

#: A shingle loses weight when more than one in so many texts has it.
RARE = 100


#: Texts on either side of a block of comparisons, which one task makes at once.
BLOCK_TEXTS = 250


def shingles(reader: WordReader, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count) of a chunk's distinct shingles in order of text.

    A text of one to four words is a single shingle.
    """
    words = reader.words(data, offsets)
    size = np.diff(words.first)
    at, hashes = reader.windows(words, SHINGLE_WORDS)
    found = [(np.searchsorted(words.first, at, "right") - 1, hashes)]
    for n in range(1, SHINGLE_WORDS):
        if (size == n).any():
            at, hashes = reader.windows(words, n)
            text = np.searchsorted(words.first, at, "right") - 1
            found.append((text[size[text] == n], hashes[size[text] == n]))
    text, hashes = (np.concatenate(x) for x in zip(*found))
    both = np.sort((text.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    start = np.flatnonzero(np.diff(both, prepend=~both[:1]))
    count = np.diff(start, append=len(both))
    return (both[start] >> np.uint64(40)).astype(np.int64), both[start] & np.uint64((1 << 40) - 1), count


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency by hash bucket over all texts, from 1 down to a half.

    Shingles of up to one in ``RARE`` texts weigh 1, those of all texts a half. The range
    is narrow so that a large group of near copies, whose common shingles are frequent for
    that very reason, still comes out as similar.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, total = WordReader(lower_case_letters_and_digits()), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                _, shingle, _ = shingles(reader, data, offsets)
                total += np.bincount((shingle % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    n = texts.count()
    counts = texts.select("text").mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    share = np.zeros(BUCKETS)
    share[counts["bucket"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64) / max(1, n)
    return (0.5 - 0.5 * np.log(np.clip(share, 1 / RARE, 1)) / np.log(RARE)).astype(np.float32)


def _gamma_quantiles(n: int) -> np.ndarray:
    """Middle quantiles of the gamma distribution with shape 2."""
    x = np.concatenate([np.geomspace(1e-6, 1, 20_000), np.linspace(1.001, 40, 20_000)])
    return np.interp((np.arange(n) + 0.5) / n, 1 - np.exp(-x) * (1 + x), x).astype(np.float32)


def band_keys(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """One key for each text and band; texts without shingles keep zeros."""
    keys = np.zeros((n_texts, BANDS), np.uint64)
    if not len(text):
        return keys
    rates = _gamma_quantiles(1 << 12)
    log_rates = np.log(_gamma_quantiles(1 << 16))
    start = np.flatnonzero(np.diff(text, prepend=-1))
    size = np.diff(start, append=len(text))
    seed, log_weight = mix(shingle + np.uint64(1)), np.log(weight)
    high, low = (seed >> np.uint64(32)).astype(np.uint32), seed.astype(np.uint32)
    multipliers = (mix(np.arange(1, 3 * BANDS * BAND_DRAWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    for k in range(BANDS * BAND_DRAWS):
        for_rate, for_rank, for_shift = multipliers[3 * k : 3 * k + 3]
        r = rates.take(high * for_rate >> np.uint32(20))
        shift = (low * for_shift).astype(np.float32)
        shift *= np.float32(2**-32)
        level = log_weight / r
        level += shift
        np.floor(level, out=level)
        shift -= level
        shift -= 1
        shift *= r
        shift += log_rates.take((high ^ low) * for_rank >> np.uint32(16))
        lowest = np.flatnonzero(shift == np.repeat(np.minimum.reduceat(shift, start), size))
        lowest = lowest[np.diff(text[lowest], prepend=-1) != 0]
        drawn = mix(seed[lowest] + level[lowest].astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        row = text[lowest]
        keys[row, k // BAND_DRAWS] = mix(keys[row, k // BAND_DRAWS] + drawn)
    return keys


def signatures(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """(id, band, key) of all texts with words."""
    table = texts.sparkSession.sparkContext.broadcast(weights)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(lower_case_letters_and_digits())
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column(1)):
                text, shingle, count = shingles(reader, data, offsets)
                weight = table.value[shingle % np.uint64(BUCKETS)] * count.astype(np.float32)
                keys = band_keys(text, shingle, weight, high - low)
                some = np.unique(text)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * BANDS), pa.array(keys[some].view(np.int64).reshape(-1)))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(low + some)), lists], names=["id", "keys"])

    return texts.mapInArrow(signed, "id bigint, keys array<bigint>").select("id", F.posexplode("keys").alias("band", "key"))


def candidate_pairs(signed: DataFrame) -> DataFrame:
    """(id, other, bands): each text with two members of every band group it is in.

    Both are picked by an order of ids that differs from band to band, so a group gets
    links of many kinds without all of its pairs.
    """
    order = F.xxhash64("band")
    ends = signed.groupBy("band", "key").agg(F.min(F.col("id").bitwiseXOR(order)).alias("low"), F.max(F.col("id").bitwiseXOR(order)).alias("high"))
    ends = ends.where("low < high").select("band", "key", F.array(F.col("low").bitwiseXOR(order), F.col("high").bitwiseXOR(order)).alias("others"))
    pairs = signed.join(cut_lineage(ends), ["band", "key"]).select("id", F.explode("others").alias("other")).where("id != other")
    return pairs.groupBy("id", "other").agg(F.count("*").alias("bands"))


def similar(pairs: DataFrame, texts: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """(a, b) of the pairs whose weighted Jaccard similarity over all shingles is reached."""
    table = texts.sparkSession.sparkContext.broadcast(weights)

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(lower_case_letters_and_digits())
        weighted = {}
        for batch in batches:
            kept = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                sets = []
                for column in (2, 3):
                    data = np.frombuffer(batch.column(column)[i].as_buffer(), np.uint8)
                    own = weighted.get(batch.column(column - 2)[i].as_py()) if column == 3 else None
                    if own is None:
                        _, shingle, count = shingles(reader, data, np.array([0, len(data)]))
                        own = shingle, count * table.value[shingle % np.uint64(BUCKETS)]
                    sets.append(own)
                weighted = {batch.column(1)[i].as_py(): sets[1]}  # rows with the same partner come together
                (a, x), (b, y) = sets
                _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                common = np.minimum(x[in_a], y[in_b]).sum()
                kept[i] = common >= similarity * (x.sum() + y.sum() - common)
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(kept)) for c in batch.columns[:2]], names=["a", "b"])

    first = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = first.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(verified, "a bigint, b bigint")


def open_blocks(signed: DataFrame, labels: DataFrame) -> DataFrame:
    """(band, key, row, column, asks, id, component): blocks of comparisons that are still open.

    In a band group, texts outside its largest component ask all members. Both sides are
    dealt into blocks, so a text is repeated once for each block and not for each pair.
    Groups of up to three are decided by two members; equal groups of several bands count once.
    """
    groups = signed.groupBy("band", "key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members")).where("n > 3")
    groups = groups.groupBy("n", "members").agg(F.min(F.struct("band", "key")).alias("group")).select("n", "group.*")
    members = signed.join(cut_lineage(groups), ["band", "key"]).join(labels, "id", "left")
    members = cut_lineage(members.withColumn("component", F.coalesce("component", "id")))
    sizes = members.groupBy("band", "key", "n", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("band", "key", "n").agg(F.max(F.struct("size", "component")).alias("largest")).where("largest.size < n")
    blocks = lambda texts: F.ceil(texts / BLOCK_TEXTS).cast("int")
    largest = largest.select("band", "key", F.col("largest.component").alias("main"), blocks(F.col("n") - F.col("largest.size")).alias("rows"), blocks(F.col("n")).alias("columns"))
    dealt = members.join(cut_lineage(largest), ["band", "key"])
    own, each = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asking = dealt.where("component != main").select("band", "key", own("rows").alias("row"), each("columns").alias("column"), F.lit(True).alias("asks"), "id", "component")
    asked = dealt.select("band", "key", each("rows").alias("row"), own("columns").alias("column"), F.lit(False).alias("asks"), "id", "component")
    return asking.unionByName(asked)


def links_in_blocks(blocks: DataFrame, texts: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """(a, b): links that join the components of each block wherever the similarity is reached."""
    table = texts.sparkSession.sparkContext.broadcast(weights)

    def linked(block: pa.Table) -> pa.Table:
        reader = WordReader(lower_case_letters_and_digits())
        asks, ids, component = (block.column(c).to_numpy() for c in ("asks", "id", "component"))
        column, sets = block.column("text").combine_chunks(), []
        for i in range(len(ids)):
            data = np.frombuffer(column[i].as_buffer(), np.uint8)
            _, shingle, count = shingles(reader, data, np.array([0, len(data)]))
            sets.append((shingle, count * table.value[shingle % np.uint64(BUCKETS)]))
        total = np.array([w.sum() for _, w in sets])
        asked, component = np.flatnonzero(~asks), component.copy()
        found: list[tuple[int, int]] = []
        if len(asked) and asks.any():
            every = np.concatenate([sets[i][0] for i in asked])
            order = np.argsort(every, kind="stable")
            every, weight = every[order], np.concatenate([sets[i][1] for i in asked])[order]
            holder = np.repeat(np.arange(len(asked)), [len(sets[i][0]) for i in asked])[order]
            for i in np.flatnonzero(asks):
                shingle, own = sets[i]
                start = np.searchsorted(every, shingle)
                n = np.searchsorted(every, shingle, "right") - start
                at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                common = np.bincount(holder[at], np.minimum(np.repeat(own, n), weight[at]), len(asked))
                alike = common >= similarity * (total[i] + total[asked] - common)
                for j in asked[alike]:
                    if component[i] != component[j]:
                        found.append((ids[i], ids[j]))
                        component[component == component[j]] = component[i]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return blocks.join(texts, "id").groupBy("band", "key", "row", "column").applyInArrow(linked, "a bigint, b bigint")


def near_copy_classes(documents: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, class_id) of every document that has a copy or near copy; others are absent.

    A class holds all documents connected by exact copies or by texts of at least the
    given similarity, and is named by its smallest id. Texts without words only match
    exact copies. Rows without id or text take no part; ids are whole numbers.
    """
    texts = documents.select(documents[key].cast("long").alias("id"), documents[text].alias("text")).where("id is not null and text is not null")
    later = cut_lineage(later_copies(texts))
    distinct = without_ids(texts, later)
    weights = shingle_weights(distinct)
    signed = cut_lineage(signatures(distinct, weights))
    pairs = cut_lineage(candidate_pairs(signed))
    _, in_pairs = split_by_keys(distinct, pairs.select("id").distinct(), "id")
    compared = cut_lineage(in_pairs)
    best = pairs.groupBy("id").agg(F.max_by("other", F.struct("bands", "other")).alias("other"))
    links = cut_lineage(similar(best.toDF("a", "b"), compared, weights, similarity))
    labels = connected_components(links)
    apart = pairs.join(best, ["id", "other"], "left_anti")
    for end in ("id", "other"):
        own = labels.select(F.col("id").alias(end), F.col("component").alias(f"{end}_component"))
        apart = apart.join(own, end, "left")
    apart = apart.where(F.coalesce("id_component", "id") != F.coalesce("other_component", "other"))
    apart = apart.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    more = cut_lineage(similar(cut_lineage(apart), compared, weights, similarity))
    links = links.unionByName(more)
    blocks = cut_lineage(open_blocks(signed, connected_components(links)))
    rest = cut_lineage(links_in_blocks(blocks, compared, weights, similarity))
    copies = later.select(F.col("id").alias("a"), F.col("first").alias("b"))
    return connected_components(links.unionByName(rest).unionByName(copies)).withColumnRenamed("component", "class_id")


def drop_near_copies(documents: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class stays, the one with the smallest id. Rows without id or text stay."""
    classes = cut_lineage(near_copy_classes(documents, similarity, key, text))
    return without_ids(documents, classes.where("id != class_id"), key)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies of every document; a document without any is its own class."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    classes = near_copy_classes(documents).withColumnRenamed("id", "doc_id")
    return documents.select("doc_id").join(classes, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
