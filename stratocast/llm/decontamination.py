"""Find and remove benchmark passages in training documents.

The benchmark's n-grams of normalised words form a hash set that every task holds. One
scan over the documents looks up each window of words, checks every hit with a second,
independent hash, and reports the words covered and the items found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratocast.llm.words import WordReader, chunks, lower_case_letters_and_digits
from stratocast.operators.sizing import cut_lineage

WINDOW_WORDS = 10

#: N-grams held by every task at once, about 24 bytes each. A larger benchmark takes
#: several scans, each with its own share of the n-grams.
GRAMS_PER_SCAN = 4_000_000

OVERLAP = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())]))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def benchmark_grams(benchmark: DataFrame, length: int = WINDOW_WORDS, text: str = "text", item: str = "item_id") -> DataFrame:
    """Distinct windows of ``length`` words with the items they come from.

    A shorter item is one window of all its words; an item without words, or with a null
    text or id, has none.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = [WordReader(lower_case_letters_and_digits(), seed) for seed in (0, 1)]
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column(1)):
                words = [r.words(data, offsets) for r in readers]
                own_length = np.minimum(np.diff(words[0].first), length)
                of_word = np.repeat(np.arange(high - low), np.diff(words[0].first))
                for n in np.unique(own_length[own_length > 0]):
                    (at, key), (_, check) = (r.windows(w, n) for r, w in zip(readers, words))
                    fits = own_length[of_word[at]] == n
                    item_ids = batch.column(0).take(pa.array(low + of_word[at][fits]))
                    hashes = [pa.array(h[fits].view(np.int64)) for h in (key, check)]
                    yield pa.RecordBatch.from_arrays(
                        [item_ids, pa.array(np.full(fits.sum(), n, np.int32)), *hashes], names=["item", "n_words", "key", "check"]
                    )

    named = benchmark.select(benchmark[item].cast("string").alias("item"), benchmark[text].alias("text"))
    grams = named.where("item is not null").mapInArrow(windows, "item string, n_words int, key bigint, check bigint")
    return grams.groupBy("n_words", "key", "check").agg(F.collect_set("item").alias("items"))


def _merged(spans: list[dict], start: np.ndarray, n: int) -> list[dict]:
    """The runs of words covered by the spans and by windows of ``n`` words."""
    runs: list[dict] = []
    for a, b in sorted([*((x["start"], x["stop"]) for x in spans), *((x, x + n) for x in start.tolist())]):
        if runs and a <= runs[-1]["stop"]:
            runs[-1]["stop"] = max(b, runs[-1]["stop"])
        else:
            runs.append({"start": a, "stop": b})
    return runs


def _scan(documents: DataFrame, overlap: str, text: str, grams: list) -> DataFrame:
    """Add the hits of one share of the n-grams to the overlap column."""
    grams = sorted(grams, key=lambda g: g["key"])
    table = documents.sparkSession.sparkContext.broadcast(
        (
            np.array([g["key"] for g in grams], np.int64),
            np.array([g["check"] for g in grams], np.int64),
            [g["items"] for g in grams],
            sorted({g["n_words"] for g in grams}),
        )
    )
    overlap_at, text_at = documents.columns.index(overlap), documents.columns.index(text)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, checks, items, lengths = table.value
        reader, checker = (WordReader(lower_case_letters_and_digits(), seed) for seed in (0, 1))
        for batch in batches:
            found = batch.column(overlap_at).to_pylist()
            for low, _, data, offsets in chunks(batch.column(text_at)):
                words = reader.words(data, offsets)
                for i, n in enumerate(np.diff(words.first).tolist(), low):
                    found[i] = found[i] or {"n_words": n, "spans": [], "items": []}
                for n in lengths:
                    at, hashes = reader.windows(words, n)
                    hashes = hashes.view(np.int64)
                    gram = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                    hit = keys[gram] == hashes
                    at, gram = at[hit], gram[hit]
                    text_of = np.searchsorted(words.first, at, "right") - 1
                    for i in np.unique(text_of):
                        own = text_of == i
                        whole = data[offsets[i] : offsets[i + 1]]
                        _, second = checker.windows(checker.words(whole, np.array([0, len(whole)])), n)
                        start = at[own] - words.first[i]
                        true = second.view(np.int64)[start] == checks[gram[own]]
                        entry = found[low + i]
                        entry["spans"] = _merged(entry["spans"], start[true], n)
                        entry["items"] = sorted({*entry["items"]}.union(*(items[g] for g in np.unique(gram[own][true]))))
            columns = batch.columns
            columns[overlap_at] = pa.array(found, batch.schema.field(overlap_at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return documents.mapInArrow(marked, documents.schema)


def with_overlap(
    documents: DataFrame, benchmark: DataFrame, column: str = "overlap", text: str = "text", length: int = WINDOW_WORDS, grams_per_scan: int = GRAMS_PER_SCAN
) -> DataFrame:
    """The documents with a struct column saying what they share with the benchmark.

    ``n_words`` counts the document's words, ``spans`` are the runs of words [start, stop)
    inside any occurrence of a benchmark window, and ``items`` the sorted ids of the items
    whose windows occur. A null or empty text has no words. All rows and columns stay.
    """
    grams = cut_lineage(benchmark_grams(benchmark, length))
    shares = max(1, -(-grams.count() // grams_per_scan))
    documents = documents.withColumn(column, F.lit(None).cast(OVERLAP))
    for share in range(shares):
        if share:
            documents = cut_lineage(documents)
        documents = _scan(documents, column, text, grams.where(F.pmod("key", F.lit(shares)) == share).collect())
    return documents


def decontaminate(documents: DataFrame, benchmark: DataFrame, min_words: int = WINDOW_WORDS, text: str = "text") -> DataFrame:
    """Drop the documents that hold a benchmark passage of at least ``min_words`` words.

    Items shorter than that are looked up too, but a document stays when such short
    phrases are all it shares. Null and empty texts stay. The columns are unchanged.
    """
    column = "overlap"
    while column in documents.columns:
        column += "_"
    longest = F.array_max(F.transform(F.col(column)["spans"], lambda s: s["stop"] - s["start"]))
    marked = with_overlap(documents, benchmark, column, text)
    return marked.where(F.coalesce(longest, F.lit(0)) < min_words).drop(column)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items found."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = with_overlap(documents, benchmark)
    n_hit = F.aggregate("overlap.spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id",
        "overlap.n_words",
        n_hit.alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
