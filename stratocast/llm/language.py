"""Language identification with Kneser-Ney character models.

One interpolated Kneser-Ney model of four characters is learned per language from all
labelled texts. Spark counts the n-grams. Tasks look them up in sorted key arrays, of which
they hold a bounded part at a time: everything that the probability of a character needs
goes with the character before it, so the parts are ranges of that one. A text gets the
language with the lowest cross-entropy per character, and is rejected when even that one is
beyond what labelled texts reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.llm.words import CHUNK_BYTES, chunks
from stratocast.operators.sizing import cut_lineage

ORDER = 4

#: N-grams that a task holds at once, at about 60 bytes each; more of them take more passes.
PART_GRAMS = 2_000_000

UNKNOWN = "und"

_BOUNDARY = 1


class CharacterModel(NamedTuple):
    """One language, or a part of it: log-probabilities and backoff weights by n-gram length.

    ``keys[n]`` are sorted n-grams of n + 1 characters, 16 bits for each character.
    """

    keys: list[np.ndarray]
    log_probability: list[np.ndarray]
    contexts: list[np.ndarray]
    log_backoff: list[np.ndarray]
    unseen: float


class LanguageModels(NamedTuple):
    """What all labelled texts say; the n-grams themselves stay in a stored table.

    ``parts`` are ranges of the last character but one. ``singles`` has the single characters
    of each language with how many different ones precede them, ``discounts`` has one value
    for each n-gram length. ``usual`` is a language's mean entropy, ``limit`` the highest
    accepted (entropy - usual) * sqrt(characters).
    """

    languages: list[str]
    grams: DataFrame
    parts: list[tuple[int, int]]
    singles: list[tuple[np.ndarray, np.ndarray]]
    discounts: list[list[float]]
    usual: list[float]
    limit: list[float]


def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_stream(column: pa.Array, is_letter: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, 4-gram ending at each character, end of each text) for runs of rows.

    Only letters count, in lower case; whatever stands between two words is one boundary.
    The context of a character reaches back to the start of its word.
    """
    lower = pc.binary_join_element_wise(pc.utf8_lower(column.fill_null("")), "", "\n")
    sizes = pc.utf8_length(lower).to_numpy(zero_copy_only=False)
    for low, high, data, _ in chunks(lower, CHUNK_BYTES):
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        letter = is_letter[points]
        kept = letter.copy()
        kept[1:] |= letter[:-1]
        ends = np.cumsum(kept)[np.cumsum(sizes[low:high]) - 1]
        now = np.where(letter, points & 0xFFFF, _BOUNDARY)[kept].astype(np.uint64)
        key, before = now, now
        for n in range(1, ORDER):
            earlier = np.full(len(now), _BOUNDARY, np.uint64)
            earlier[n:] = now[:-n]
            before = np.where(before == _BOUNDARY, before, earlier) if n > 1 else earlier
            key = key | (before << np.uint64(16 * n))
        yield low, key, ends


def count_grams(documents: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """(lang, gram, n): how often each 4-gram occurs in all texts of each language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_letter = letters()
        for batch in batches:
            code, names = pd.factorize(batch.column(1).to_numpy(zero_copy_only=False))
            for low, key, ends in gram_stream(batch.column(0), is_letter):
                own = np.repeat(code[low : low + len(ends)], np.diff(ends, prepend=0))
                gram, grams = pd.factorize(key)
                n = np.bincount(gram * len(names) + own, minlength=len(grams) * len(names))
                at = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[at % len(names)], pa.string()), pa.array(grams[at // len(names)].view(np.int64)), pa.array(n[at])],
                    names=["lang", "gram", "n"],
                )

    labelled = documents.select(documents[text], documents[language]).where(F.col(text).isNotNull() & F.col(language).isNotNull())
    return labelled.mapInArrow(counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def discount(ones: int, twos: int) -> float:
    """What an n-gram's count loses, by how many n-grams occur once and twice."""
    return ones / (ones + 2 * twos) if ones and twos else 0.5


def _shorter(order: int) -> np.uint64:
    return np.uint64((1 << 16 * (order - 1)) - 1)


def kneser_ney(grams: np.ndarray, counts: np.ndarray, singles: tuple[np.ndarray, np.ndarray], discounts: list[float]) -> CharacterModel:
    """Interpolated Kneser-Ney from sorted 4-grams; shorter n-grams count their left neighbours.

    The 4-grams may be a part of a language, if it has all those with the same last
    character but one.
    """
    levels = []
    for order in range(ORDER, 1, -1):
        levels.append((grams, counts))
        grams, counts = np.unique(grams & _shorter(order), return_counts=True)
    model = CharacterModel([], [], [], [], 0.0)
    for order, (grams, counts) in enumerate([singles, *reversed(levels)], 1):
        contexts, context, successors = np.unique(grams >> np.uint64(16), return_inverse=True, return_counts=True)
        total = np.bincount(context, counts)
        backoff = discounts[order - 1] * successors / total
        if order == 1:
            lower = np.full(len(grams), 1 / 65_536)
            model = model._replace(unseen=float(np.log(backoff[0] / 65_536)))
        else:
            lower = np.exp(model.log_probability[-1][np.searchsorted(model.keys[-1], grams & _shorter(order))])
        model.keys.append(grams)
        model.log_probability.append(np.log((counts - discounts[order - 1]) / total[context] + backoff[context] * lower))
        model.contexts.append(contexts)
        model.log_backoff.append(np.log(backoff))
    return model


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: np.ndarray | float) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted)) + default
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def log_probabilities(model: CharacterModel, grams: np.ndarray) -> np.ndarray:
    """Natural log-probability of the last character of each 4-gram."""
    result = np.full(len(grams), model.unseen)
    for order in range(1, ORDER + 1):
        own = grams & np.uint64((1 << 16 * order) - 1)
        if order > 1:
            result = result + _look_up(model.contexts[order - 1], model.log_backoff[order - 1], own >> np.uint64(16), 0.0)
        result = _look_up(model.keys[order - 1], model.log_probability[order - 1], own, result)
    return result


def count_orders(grams: DataFrame) -> list[DataFrame]:
    """(lang, gram, n) for one to four characters; shorter n-grams count their left neighbours."""
    levels = [grams]
    for order in range(ORDER, 1, -1):
        shorter = F.col("gram").bitwiseAND(F.lit(int(_shorter(order))))
        levels.insert(0, levels[0].groupBy("lang", shorter.alias("gram")).agg(F.count("*").alias("n")))
    return levels


def _previous() -> Column:
    return F.shiftrightunsigned("gram", 16).bitwiseAND(F.lit(0xFFFF))


def _parts(grams: DataFrame, most: int) -> list[tuple[int, int]]:
    """Ranges of the last character but one with at most ``most`` n-grams, or with one such character."""
    parts, held = [[0, 0]], 0
    for character, n in grams.groupBy(_previous().alias("previous")).count().orderBy("previous").collect():
        if held and held + n > most:
            parts[-1][1] = character
            parts.append([character, 0])
            held = 0
        held += n
    parts[-1][1] = 1 << 16
    return [(low, high) for low, high in parts]


def _load(models: LanguageModels, low: int, high: int) -> tuple[list[CharacterModel], list[float]]:
    """(models of one part, sum of log-probabilities of each language's own characters in it)."""
    table = models.grams.where(_previous().between(low, high - 1)).toPandas()
    keys, own_sums = [], []
    by_language = dict(iter(table.groupby("lang")))
    for name, singles, discounts in zip(models.languages, models.singles, models.discounts):
        own = by_language.get(name, table.iloc[:0])
        gram, n = own["gram"].to_numpy(np.int64).view(np.uint64), own["n"].to_numpy(np.float64)
        order = np.argsort(gram)
        keys.append(kneser_ney(gram[order], n[order], singles, discounts))
        own_sums.append(float((n[order] * keys[-1].log_probability[-1]).sum()))
    return keys, own_sums


def add_log_likelihoods(documents: DataFrame, models: LanguageModels, column: str, text: str) -> tuple[DataFrame, np.ndarray]:
    """The documents with a struct column (size, sums), and each language's sum over its own texts.

    ``size`` counts characters, ``sums`` has a text's log-probability for each language. Each
    part of the models takes one pass; between passes the rows are stored.
    """
    rows = documents.withColumn(column, F.lit(None).cast("struct<size:bigint,sums:array<double>>"))
    schema, text_at, width = rows.schema, documents.columns.index(text), len(models.languages)
    own_sums = np.zeros(width)
    for number, (low, high) in enumerate(models.parts):
        part, sums = _load(models, low, high)
        own_sums += sums
        held = documents.sparkSession.sparkContext.broadcast([tuple(m) for m in part])

        def added(batches: Iterator[pa.RecordBatch], held=held, low=low, high=high) -> Iterator[pa.RecordBatch]:
            part, is_letter = [CharacterModel(*m) for m in held.value], letters()
            for batch in batches:
                before = batch.column(batch.num_columns - 1)
                size, sums = np.zeros(len(before), np.int64), np.zeros((len(before), width))
                if before.null_count == 0 and len(before):
                    sums += before.field(1).flatten().to_numpy().reshape(sums.shape)
                for first, key, ends in gram_stream(batch.column(text_at), is_letter):
                    own = slice(first, first + len(ends))
                    size[own] = np.diff(ends, prepend=0)
                    gram, grams = pd.factorize(key)
                    previous = (grams >> np.uint64(16)) & np.uint64(0xFFFF)
                    here = (previous >= low) & (previous < high)
                    for k, model in enumerate(part):
                        running = np.concatenate([[0.0], np.cumsum(np.where(here, log_probabilities(model, grams), 0.0)[gram])])
                        sums[own, k] += np.diff(running[ends], prepend=0.0)
                kind = batch.schema.field(batch.num_columns - 1).type
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * width, pa.int32()), pa.array(sums.ravel()))
                struct = pa.StructArray.from_arrays([pa.array(size), lists.cast(kind.field(1).type)], fields=list(kind))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], struct], schema=batch.schema)

        rows = rows.mapInArrow(added, schema)
        if number + 1 < len(models.parts):
            rows = cut_lineage(rows)
            held.destroy()
    return rows, own_sums


def train(documents: DataFrame, text: str = "text", language: str = "lang", part_grams: int = PART_GRAMS) -> LanguageModels:
    """Learn a model for every language that labels a text; unlabelled and null texts don't count.

    N-gram counts and the limits of rejection cover all labelled texts, so none of them is
    ever rejected by its own models. ``part_grams`` bounds memory and changes no result.
    """
    grams = cut_lineage(count_grams(documents, text, language))
    orders = count_orders(grams)
    tally = [
        level.groupBy("lang").agg(F.lit(i).alias("i"), F.count_if(F.col("n") == 1).alias("ones"), F.count_if(F.col("n") == 2).alias("twos"), F.sum("n").alias("n"))
        for i, level in enumerate(orders)
    ]
    found = {(r["lang"], r["i"]): r for r in reduce(DataFrame.union, tally).collect()}
    names = sorted({name for name, _ in found})
    if not names:
        return LanguageModels([], grams, [], [], [], [], [])
    single = {name: own.sort_values("gram") for name, own in orders[0].toPandas().groupby("lang")}
    singles = [(single[x]["gram"].to_numpy(np.int64).view(np.uint64), single[x]["n"].to_numpy(np.float64)) for x in names]
    discounts = [[discount(found[x, i]["ones"], found[x, i]["twos"]) for i in range(ORDER)] for x in names]
    models = LanguageModels(names, grams, _parts(grams, part_grams), singles, discounts, [], [])

    labelled = documents.select(documents[text].alias("text"), documents[language].alias("lang")).where("text is not null and lang is not null")
    rows, own_sums = add_log_likelihoods(labelled, models, "likelihood", "text")
    usual = [-float(total) / found[x, ORDER - 1]["n"] for x, total in zip(names, own_sums)]
    at = F.array_position(F.lit(names), F.col("lang")).cast("int")
    size = F.col("likelihood.size")
    beyond = (-F.element_at("likelihood.sums", at) / size - F.element_at(F.lit(usual), at)) * F.sqrt(size)
    highest = dict(rows.where(size > 0).groupBy("lang").agg(F.max(beyond)).collect())
    return models._replace(usual=usual, limit=[max(10.0, 1.5 * highest.get(x, 0.0)) for x in names])


def identify(documents: DataFrame, models: LanguageModels, column: str = "language", text: str = "text") -> DataFrame:
    """The documents with a struct column: language, score from 0 to 1, rejected.

    A null text, or one without letters, is rejected as ``und`` with score 0. The score
    is the language's share of the likelihoods per 20 characters. Ties go to the first
    language by name. All rows and columns stay; a column of the same name is replaced.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if not models.languages:
        return documents.withColumn(column, unknown)
    rows, _ = add_log_likelihoods(documents.drop(column), models, column, text)
    size, sums = F.col(column)["size"], F.col(column)["sums"]
    most = F.array_max(sums)
    best = F.array_position(sums, most).cast("int")
    share = F.aggregate(sums, F.lit(0.0), lambda total, x: total + F.exp(F.least(F.lit(20), size) * (x - most) / size))
    rejected = (-most / size - F.element_at(F.lit(models.usual), best)) * F.sqrt(size) > F.element_at(F.lit(models.limit), best)
    known = F.struct(F.element_at(F.lit(models.languages), best).alias("language"), (1 / share).alias("score"), rejected.alias("rejected"))
    return rows.withColumn(column, F.when(size > 0, known).otherwise(unknown))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them, by doc_id, is never learned from."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    models = train(documents.where(~held_out))
    found = identify(documents.select("doc_id", "text"), models)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.language").alias("lang_pred"), "language.score", "language.rejected")
