"""Token files: whole texts as token ids, grammar-compressed by shard.

Documents are sorted by id over all partitions and cut into shards of about a million
ids. In each shard frequent neighbours are replaced by new symbols again and again; the
rules and the length of what each symbol stands for are stored beside the symbols, so any
document can be read on its own. A shard is one row of a Parquet folder.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import compress as select
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from stratocast.llm.words import chunks
from stratocast.plans.common import output_folder

END_ID = 0
SHARD_IDS = 1 << 20
ROUNDS = 6

#: A pair becomes a rule when it occurs at least so often in a shard.
LEAST_COUNT = 64

#: Words whose ids a Python worker remembers, at some 200 bytes each.
KEPT_WORDS = 1_000_000

_BUCKETS = 1 << 17
_BYTES_AT_ONCE = 1 << 22

#: White space at which byte-level BPE splits: a word takes one space in front of it along.
_ASCII_SPACE = np.isin(np.arange(256), [*b"\t\n\v\f\r "])
_WIDE_SPACE = re.compile("|".join("\x85 \xa0 \u1680 [\u2000-\u200a] \u2028 \u2029 \u202f \u205f \u3000".split(" ")))
_WIDE_SPACES = re.compile(b"|".join(chr(c).encode() for c in range(0x80, 0x3001) if _WIDE_SPACE.match(chr(c))))
_WIDE_LEADS = np.array([*{chr(c).encode()[0] for c in range(0x80, 0x3001) if _WIDE_SPACE.match(chr(c))}], np.uint8)
#: It also splits plain letters from a sign other than an apostrophe, so "end," and "end." share a word.
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_SIGN = np.array([32 < b < 127 and not chr(b).isalnum() and b != 39 for b in range(256)])

#: Words that byte-level BPE doesn't split before it merges: letters of common scripts, after a space or not.
_WHOLE = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af\u0400-\u0481\u048a-\u0527\u3400-\u4db5\u4e00-\u9fcc\uac00-\ud7a3]+")

#: The character by which byte-level BPE names each byte; those without a visible one are numbered from 256.
_VISIBLE = np.isin(np.arange(256), [*range(33, 127), *range(161, 173), *range(174, 256)])
_BYTE_NAMES = np.where(_VISIBLE, np.arange(256), 255 + np.cumsum(~_VISIBLE)).astype("<u2")
#: Words of letters hold no zero byte, so it can stand for the plain space between them.
_BYTE_NAMES[0] = 32

_SHARD = (
    "part int, shard int, keys array<bigint>, symbols_of array<int>, ids_of array<int>, n_ids bigint, "
    "first_rule int, rules binary, lengths binary, symbol_bytes int, symbols binary"
)


class _Numbers(dict[str, int]):
    """Words numbered in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes of all texts, end of each text in them); a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]], at[1:].astype(np.int64) - at[0]


class WordTokenizer:
    """Ids of whole texts by byte-level BPE; a distinct word meets the tokenizer once, as long as it is remembered.

    The ids of all words stand in one array, in which each word has a start and a size.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        special = sorted((re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(special).encode()) if special else None
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        (self.line_end,) = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.forget()

    def _specials(self, data: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
        """Where strings of special tokens stand; none reaches over the end of a text."""
        found, at, content = [], 0, data.tobytes() if self.special else b""
        while self.special and (match := self.special.search(content, at)):
            at = int(ends[np.searchsorted(ends, match.start(), "right")])
            found += [m.span() for m in self.special.finditer(content, match.start(), at)]
        return found

    def _word_starts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where words start. The string of a special token is one, and the text before it ends there.

        The last white space before a word is parted from the white space before it, and from
        the word too unless it is a plain space.
        """
        blank = _ASCII_SPACE[data]
        wide = []
        if np.isin(data, _WIDE_LEADS).any():
            wide = [m.span() for m in _WIDE_SPACES.finditer(data.tobytes())]
            for low, high in wide:
                blank[low:high] = True
        specials = self._specials(data, ends)
        for low, high in specials:
            blank[low:high] = False
        stops = np.concatenate([ends, np.array([low for low, _ in specials], np.int64)])
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (blank[1:] & ~blank[:-1]) | (_LETTER[data[:-1]] & _SIGN[data[1:]])
        before_word = np.append(blank[:-1] & ~blank[1:], False)
        before_word[stops[stops > 0] - 1] = False
        last = np.flatnonzero(before_word)
        cut[last[data[last] < 128]] = True
        cut[last[data[last] != 32] + 1] = True
        for low, high in wide:
            cut[low] |= before_word[high - 1]
        for low, high in specials:
            cut[low + 1 : high] = False
            cut[[low, high]] = True
        cut[0] = cut[ends] = True
        return np.flatnonzero(cut[:-1])

    def forget(self) -> None:
        self.number = _Numbers()
        self.ids, self.start, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words together.

        Words of letters need no further split, so they go to the merges alone, by the names of
        their bytes and with a line end after each. The tokenizer splits the others itself.
        """
        whole = np.fromiter(map(bool, map(_WHOLE.fullmatch, words)), bool, len(words))
        size, start = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        content = "\0\n\0".join([*select(words, whole), ""]).encode()
        names = _BYTE_NAMES[np.frombuffer(content, np.uint8)].tobytes().decode("utf-16-le")
        (lines,) = self.merges.encode_batch_fast([names], add_special_tokens=False)
        found = np.array(lines.ids, np.uint32)
        size[whole] = np.diff(np.flatnonzero(found == self.line_end), prepend=-1) - 1
        ids = found[found != self.line_end]
        start[whole] = np.cumsum(size[whole]) - size[whole]
        if not whole.all():
            rest = self.tokenizer.encode([*select(words, ~whole)], is_pretokenized=True, add_special_tokens=False)
            size[~whole] = np.bincount(np.array(rest.word_ids, np.int64), minlength=int((~whole).sum()))
            start[~whole] = len(ids) + np.cumsum(size[~whole]) - size[~whole]
            ids = np.concatenate([ids, np.array(rest.ids, np.uint32)])
        self.start = np.concatenate([self.start, len(self.ids) + start])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.StringArray | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts with the end id after each, how many each text has)."""
        if len(self.number) > KEPT_WORDS:
            self.forget()
        data, ends = _text_bytes(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        starts = self._word_starts(data, ends) if len(data) else np.zeros(0, np.int64)
        offsets = np.append(starts, len(data)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        distinct, known = words.dictionary.to_numpy(zero_copy_only=False).tolist(), len(self.number)
        number = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))
        if len(self.number) > known:
            self._learn([*islice(self.number, known, None)])
        word = number[words.indices.to_numpy()]
        size = self.size[word]
        before = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.start[word] - before[:-1], size) + np.arange(before[-1])]
        text_ends = before[np.searchsorted(starts, ends)]
        return np.insert(ids, text_ends, np.uint32(END_ID)), np.diff(text_ends, prepend=0) + 1


def _positions(pairs: np.ndarray, pair: np.ndarray, bucket: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(those places of ``at`` whose pair is among the sorted ``pairs``, the number of that pair)."""
    if not len(pairs):
        return at[:0], at[:0]
    number = np.zeros(_BUCKETS, np.int32)
    number[_bucket(pairs)] = np.arange(len(pairs))
    sought = pair[at]
    which = number[bucket[at]]
    missed = np.flatnonzero(pairs[which] != sought)
    # Pairs that share a bucket with another, and rare ones.
    which[missed] = np.minimum(np.searchsorted(pairs, sought[missed]), len(pairs) - 1)
    found = pairs[which] == sought
    return at[found], which[found]


def _bucket(pair: np.ndarray) -> np.ndarray:
    return ((pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47)).astype(np.int64)


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(symbols, end of each text in symbols, rules, first rule's symbol).

    No rule reaches over the end of a text. Each round replaces all pairs frequent enough,
    from left to right where they overlap.
    """
    first = int(ids.max()) + 1 if len(ids) else 1
    symbols, rules, last = ids.astype(np.uint64), [], np.zeros(len(ids), bool)
    last[ends - 1] = True
    made = first
    for _ in range(ROUNDS):
        pair = (symbols[:-1] << np.uint64(32)) | symbols[1:]
        bucket = _bucket(pair)
        often = (np.bincount(bucket, minlength=_BUCKETS) >= LEAST_COUNT)[bucket] & ~last[:-1]
        at = np.flatnonzero(often)
        pairs, count = np.unique(pair[at], return_counts=True)
        pairs = pairs[count >= LEAST_COUNT]
        at, which = _positions(pairs, pair, bucket, at)
        if not len(at):
            break
        run = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        turn = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
        at, which = at[turn % 2 == 0], which[turn % 2 == 0]
        present = np.bincount(which, minlength=len(pairs)) > 0
        used, new = np.flatnonzero(present), (np.cumsum(present) - 1)[which]
        rules.append(np.stack([pairs[used] >> np.uint64(32), pairs[used] & np.uint64(0xFFFFFFFF)], axis=1))
        symbols[at] = made + new.astype(np.uint64)
        last[at] = last[at + 1]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, last = symbols[kept], last[kept]
        made += len(used)
    return symbols, np.flatnonzero(last) + 1, np.concatenate(rules) if rules else np.zeros((0, 2), np.uint64), first


def rule_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    lengths: list[int] = []
    for pair in rules.tolist():
        lengths.append(sum(1 if s < first else lengths[s - first] for s in pair))
    return np.array(lengths, np.uint32)


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """The ids that symbols stand for."""
    lengths = lengths.astype(np.int64)
    start = np.cumsum(lengths) - lengths
    spelled = np.zeros(int(lengths.sum()), np.uint32)
    for at, n, (left, right) in zip(start.tolist(), lengths.tolist(), rules.tolist()):
        middle = 1 if left < first else int(lengths[left - first])
        spelled[at : at + middle] = left if left < first else spelled[start[left - first] : start[left - first] + middle]
        spelled[at + middle : at + n] = right if right < first else spelled[start[right - first] : start[right - first] + n - middle]
    rule = np.maximum(symbols.astype(np.int64) - first, 0)
    plain = symbols < first
    size = np.where(plain, 1, lengths[rule] if len(lengths) else 1)
    offset = np.cumsum(size) - size
    ids = np.repeat(symbols.astype(np.uint32), size)
    inner = np.repeat(~plain, size)
    if inner.any():
        within = np.arange(len(ids)) - np.repeat(offset, size)
        ids[inner] = spelled[(np.repeat(start[rule], size) + within)[inner]]
    return ids


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts, in ascending order of the key, as token files under ``path``.

    A null text counts as empty and only has its end id. Rows with a null key come first;
    rows with equal keys all stay.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        # A Python worker keeps a broadcast value from task to task, and with it the words already encoded.
        kept = documents.sparkSession.sparkContext.broadcast({"definition": file.read()})

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "tokenizer" not in kept.value:
            kept.value["tokenizer"] = WordTokenizer(kept.value["definition"])
        tokenizer, part, number = kept.value["tokenizer"], TaskContext.get().partitionId(), 0
        keys, texts, lengths = [], [], []

        def shard() -> pa.RecordBatch:
            sizes = np.array(lengths)
            symbols, ends, rules, first = compress(np.concatenate(texts), np.cumsum(sizes))
            narrow = np.uint16 if not len(symbols) or symbols.max() < 1 << 16 else np.uint32
            row = [part, number, keys, np.diff(ends, prepend=0), sizes, int(sizes.sum()), first, rules.astype(np.uint32).tobytes(), rule_lengths(rules, first).tobytes(), np.dtype(narrow).itemsize, symbols.astype(narrow).tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names=names)

        names = [x.split()[0] for x in _SHARD.split(", ")]
        types = [{"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64())}[x.split()[1]] for x in _SHARD.split(", ")]
        for batch in batches:
            for low, high, _, _ in chunks(batch.column(1), _BYTES_AT_ONCE):
                some = batch.slice(low, high - low)
                ids, sizes = tokenizer.encode(some.column(1))
                keys += some.column(0).to_pylist()
                lengths += sizes.tolist()
                texts.append(ids)
                if sum(map(len, texts)) >= SHARD_IDS:
                    yield shard()
                    number += 1
                    for x in (keys, texts, lengths):
                        x.clear()
        if keys:
            yield shard()

    ordered = documents.select(documents[key].cast("long").alias("key"), documents[text].alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(shards, _SHARD).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, n_ids, ids_crc32) of every document, decoded from token files.

    ``start`` counts the ids of all documents before it. Only one number for each
    partition of the writing job is summed up in a single task.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                symbols = np.frombuffer(row["symbols"], np.uint16 if row["symbol_bytes"] == 2 else np.uint32)
                rules, lengths = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2), np.frombuffer(row["lengths"], np.uint32)
                ids = expand(symbols, rules, lengths, row["first_rule"]).astype("<u4")
                size = np.array(row["ids_of"], np.int64)
                start = np.cumsum(size) - size
                check = [zlib.crc32(ids[a : a + n]) for a, n in zip(start.tolist(), size.tolist())]
                n = len(size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["shard"]] * n, pa.int32()), pa.array(row["keys"], pa.int64()), pa.array(start), pa.array(size), pa.array(check, pa.int64())],
                    names=["part", "shard", "key", "within", "n_ids", "ids_crc32"],
                )

    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before_part = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    by_part = Window.partitionBy("part").orderBy("shard")
    before = files.select("part", "shard", (F.sum("n_ids").over(by_part) - F.col("n_ids")).alias("before_shard")).join(before_part, "part")
    documents = files.mapInArrow(decoded, "part int, shard int, key bigint, within bigint, n_ids bigint, ids_crc32 bigint")
    start = F.col("before_part") + F.col("before_shard") + F.col("within")
    return documents.join(before, ["part", "shard"]).select("key", start.alias("start"), "n_ids", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report each one as read back."""
    path = output_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path).toDF("doc_id", "start", "n_tokens", "ids_crc32")
