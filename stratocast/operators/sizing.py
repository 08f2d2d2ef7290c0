"""Size-checked broadcasts and lineage cuts.

A side of a join is broadcast only after its row count is proven to be below a limit;
beyond it the join stays a shuffle join, where adaptive execution may still convert it
or split skewed partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.session import checkpoint_root

# Largest number of rows of a join side that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most ``limit + 1`` rows."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its row count is proven at most ``limit``, else ``df``."""
    return F.broadcast(df) if row_count_at_most(df, limit) else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used by iterative jobs so that each step starts from stored data instead of
    replaying the plan that built it; a lost executor re-reads the files.  The plan is
    computed once, and the stored table gives later plans column pruning and exact
    size statistics.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/stratocast-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
