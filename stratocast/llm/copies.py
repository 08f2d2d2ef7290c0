"""Exact copies of texts, set aside so that each distinct text is worked on once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.llm.key_filter import split_by_keys
from stratocast.operators.sizing import cut_lineage


def later_copies(texts: DataFrame) -> DataFrame:
    """(id, first) of each text that a row with a smaller id has too; ``texts`` has id and text.

    Rows without id or text take no part.
    """
    whole = texts.select("id", F.sha2("text", 256).alias("digest")).where("id is not null and digest is not null")
    first = whole.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return whole.join(cut_lineage(first), "digest").where("id > first").groupBy("id").agg(F.min("first").alias("first"))


def without_ids(rows: DataFrame, dropped: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose key is not in ``dropped.id``; only rows that may be in it are shuffled."""
    ids = dropped.select(F.col("id").alias(key))
    surely_kept, others = split_by_keys(rows, ids, key)
    return surely_kept.unionByName(others.join(ids, key, "left_anti").select(rows.columns))
