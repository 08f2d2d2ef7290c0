"""Order-based operators that stay balanced when one group holds a large share of rows.

A plain ``Window.partitionBy(group)`` sends every row of a group to one task, so a
station holding a third of all readings would become one enormous task.  These
operators split every group larger than ``chunk_rows`` into consecutive chunks of
its ordering column, cut at approximate quantiles.  Window work is done per
(group, chunk); the rows at chunk edges are then fixed with a table that has one row
per chunk.  Chunk edges are computed once and materialised, so every branch of a
plan assigns a row to the same chunk.

Rows with equal ordering values share a chunk.  Only where so many of them are found that
they would fill one, exact copies are collapsed before the window and expanded after it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratocast.operators.sizing import cut_lineage

# Rows of one group handled by one window task before the group is split.
CHUNK_ROWS = 500_000
# Rows that a window task gets on average, where there are enough to fill many tasks.
TASK_ROWS = 250_000
# Below so many tasks the session's settings deal out the rows.
FEW_TASKS = 16
# Most chunks a single group is cut into.
MAX_CHUNKS = 4096

CHUNK = "_chunk"
ROW = "_row"
SPLITS = "_splits"
PILED = "_piled"
COPIES = "_copies"
POS = "_pos"
LAST = "_last_in_chunk"
FIRST = "_chunk_first"
NEXT_FIRST = "_next_chunk_first"


def _position(df: DataFrame, name: str) -> Column:
    """A number that orders like the column ``name`` (timestamps and numbers)."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(F.col(name)).cast("double")
    if isinstance(dtype, T.TimestampNTZType):
        return F.unix_micros(F.col(name).cast("timestamp")).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(name)).cast("double")
    return F.col(name).cast("double")


def _same(left: Sequence[Column], right: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond


def chunk_cuts(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    chunk_rows: int = CHUNK_ROWS,
    sizes_from: DataFrame | None = None,
) -> DataFrame | None:
    """One stored row per group of more than ``chunk_rows`` rows, or ``None`` without any.

    ``_splits`` are the positions of ``order_col`` where the group is cut, and ``_piled``
    says whether a single position holds so many rows that cuts fell on it repeatedly.

    ``sizes_from`` may give a cheaper frame with the group columns whose group sizes
    bound those of ``df`` (for example the raw rows before copies are collapsed); it
    is scanned instead of ``df`` to decide whether any group needs splitting, and,
    when it also has ``order_col``, to place the cut points.
    """
    counted = sizes_from if sizes_from is not None else df
    if sizes_from is not None and counted.count() <= chunk_rows:
        # No group can be larger than the whole (cheaply counted) input.
        return None
    sizes = counted.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    hot = cut_lineage(sizes.where(F.col("_n") > chunk_rows))
    largest = hot.agg(F.max("_n")).first()[0]
    if largest is None:
        return None
    pieces = min(MAX_CHUNKS, math.ceil(largest / chunk_rows))
    fractions = [i / pieces for i in range(1, pieces)]
    # A group of n rows keeps about n / chunk_rows of the cut points, so all cut points
    # together number at most one per chunk_rows input rows plus one per hot group:
    # small enough to broadcast at any input size.
    stride = F.greatest(
        F.lit(1), F.floor(F.lit(pieces) / F.ceil(F.col("_n") / F.lit(chunk_rows)))
    ).cast("int")
    source = counted if order_col in counted.columns else df
    quantiles = (
        source.withColumn(POS, _position(source, order_col))
        .join(F.broadcast(hot.select(*group_cols)), list(group_cols), "left_semi")
        .groupBy(*group_cols)
        .agg(F.percentile_approx(POS, fractions, 10_000).alias("_q"))
        .join(F.broadcast(hot), list(group_cols))
    )
    thinned = F.filter(F.col("_q"), lambda q, i: (i + 1) % stride == 0)
    distinct = F.array_distinct(thinned)
    return cut_lineage(
        quantiles.select(*group_cols, distinct.alias(SPLITS), (F.size(distinct) < F.size(thinned)).alias(PILED))
    )


def _chunked(df: DataFrame, group_cols: Sequence[str], order_col: str, cuts: DataFrame | None) -> DataFrame:
    """``df`` with ``_chunk``, the number of the group's cuts at or below the row's position."""
    if cuts is None:
        return df.withColumn(CHUNK, F.lit(0))
    positioned = df.withColumn(POS, _position(df, order_col))
    joined = positioned.join(F.broadcast(cuts.drop(PILED)), list(group_cols), "left")
    chunk = F.coalesce(F.size(F.filter(F.col(SPLITS), lambda s: s <= F.col(POS))), F.lit(0))
    return joined.withColumn(CHUNK, chunk).drop(SPLITS, POS)


def chunk_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    chunk_rows: int = CHUNK_ROWS,
    sizes_from: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Add ``_chunk``: 0 for groups of at most ``chunk_rows`` rows, else the number
    of quantile cut points of ``order_col`` at or below the row's value.

    Rows with equal ``order_col`` values always share a chunk, and chunk numbers grow
    with ``order_col``, so (group, chunk, order) sorts like (group, order).
    ``sizes_from`` is as for :func:`chunk_cuts`.

    Returns the chunked frame and the groups that were split, or ``None`` when no group
    needed splitting.
    """
    cuts = chunk_cuts(df, group_cols, order_col, chunk_rows, sizes_from)
    return _chunked(df, group_cols, order_col, cuts), None if cuts is None else cuts.select(*group_cols)


def next_in_order(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    out_cols: Sequence[str],
    chunk_rows: int = CHUNK_ROWS,
    sizes_from: DataFrame | None = None,
    *,
    keep_chunk: bool = False,
) -> DataFrame:
    """Add, for each row, the values of the next row of its group.

    Rows of a group are ordered by ``order_cols`` ascending (NULLs first); the first
    ordering column must be a timestamp, date or number.  The last row of a group
    gets NULLs.  Rows with equal group and ordering values are ordered arbitrarily
    among themselves.  Output: every input column plus ``out_cols``.

    A pile of copies that would fill a chunk is collapsed to one row with their number,
    on the map side, so it never reaches one task.  Of ``c`` copies the first ``c - 1``
    are followed by a copy of themselves, the last by the next row.

    ``keep_chunk`` keeps ``_chunk`` where groups were split, and adds ``_row``, a number that
    orders the rows of a group and chunk. Rows lie together by the group columns and
    ``_chunk``, so sums by these and further columns need no other shuffle.
    """
    cuts = chunk_cuts(df, group_cols, order_cols[0], chunk_rows, sizes_from)
    tasks = math.ceil(sizes_from.count() / TASK_ROWS) if sizes_from is not None else 0
    if cuts is None or cuts.where(PILED).isEmpty():
        following = _next_rows(df, group_cols, order_cols, value_cols, out_cols, cuts, tasks)
        return following if keep_chunk else following.drop(CHUNK, ROW)
    single = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))
    following = _next_rows(single, group_cols, order_cols, value_cols, out_cols, cuts, tasks)
    expanded = following.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(COPIES))))
    last = F.col("_copy") == F.col(COPIES)
    chunk = [CHUNK, ROW] if keep_chunk else []
    return expanded.select(*df.columns, *chunk, *[F.when(last, F.col(o)).otherwise(F.col(v)).alias(o) for v, o in zip(value_cols, out_cols)])


def _next_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    out_cols: Sequence[str],
    cuts: DataFrame | None,
    tasks: int = 0,
) -> DataFrame:
    """:func:`next_in_order` with ``_row`` and known cuts, which add ``_chunk``, without regard to piles of copies.

    From :data:`FEW_TASKS` on, rows are dealt to so many ``tasks``, so that a task's memory
    doesn't grow with the input.
    """
    chunked = _chunked(df, group_cols, order_cols[0], cuts)
    if tasks >= FEW_TASKS:
        chunked = chunked.repartition(tasks, *group_cols, *([] if cuts is None else [CHUNK]))
    w = Window.partitionBy(*group_cols, CHUNK).orderBy(*order_cols)
    leads = [*[F.lead(v).over(w).alias(o) for v, o in zip(value_cols, out_cols)], F.row_number().over(w).alias(ROW)]
    if cuts is None:
        return chunked.select(*df.columns, *leads)
    inner = chunked.select("*", *leads, F.lead(F.lit(1)).over(w).isNull().alias(LAST))
    # Only split groups have chunk edges to fix: one row per chunk of such a group.
    firsts = (
        chunked.join(F.broadcast(cuts.select(*group_cols)), list(group_cols), "left_semi")
        .groupBy(*group_cols, CHUNK)
        .agg(F.min_by(F.struct(*value_cols), F.struct(*order_cols)).alias(FIRST))
    )
    edges = firsts.select(
        *group_cols,
        CHUNK,
        F.lead(FIRST).over(Window.partitionBy(*group_cols).orderBy(CHUNK)).alias(NEXT_FIRST),
    ).where(F.col(NEXT_FIRST).isNotNull())
    joined = inner.join(F.broadcast(edges), [*group_cols, CHUNK], "left")
    fixed = [
        F.when(F.col(LAST) & F.col(NEXT_FIRST).isNotNull(), F.col(NEXT_FIRST)[v])
        .otherwise(F.col(o))
        .alias(o)
        for v, o in zip(value_cols, out_cols)
    ]
    return joined.select(*df.columns, CHUNK, ROW, *fixed)


def order_prefix(value: str | Column, length: int = 2) -> Column:
    """An order-preserving coarse key of a text: its first ``length`` characters."""
    v = F.col(value) if isinstance(value, str) else value
    return F.substring(v, 1, length)


def number_in_order(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    out_col: str,
    prefix_length: int = 2,
) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... by the text column ``order_col``.

    Rows are numbered within (group, prefix of the text) buckets, which sort like the
    text itself, then shifted by the row counts of the earlier buckets of the same
    group.  The offsets table has one row per bucket: at most the number of distinct
    ``prefix_length``-character prefixes per group, so it is broadcast.  Ties get
    distinct numbers in arbitrary order.
    """
    bucketed = df.withColumn("_bucket", order_prefix(order_col, prefix_length))
    local = bucketed.withColumn(
        "_local",
        F.row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy(order_col)) - 1,
    )
    counts = bucketed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (
        Window.partitionBy(*group_cols)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(
        *group_cols, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    out = local.join(F.broadcast(offsets), [*group_cols, "_bucket"], "inner")
    return out.select(
        *df.columns, (F.col("_local") + F.col("_offset")).cast("bigint").alias(out_col)
    )


def running_max_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    chunk_rows: int = CHUNK_ROWS,
    sizes_from: DataFrame | None = None,
) -> DataFrame:
    """Add the largest ``value_col`` among earlier rows of the group (by ``order_col``).

    Within a chunk a running window gives the maximum of earlier rows; the maxima of
    all earlier chunks of a split group (one row per chunk) are combined in.  NULL for
    a group's first row.  Rows with equal ``order_col`` values count each other as
    earlier in arbitrary order, so ``order_col`` should be unique within a group.
    """
    chunked, split_groups = chunk_groups(df, group_cols, order_col, chunk_rows, sizes_from)
    before = (
        Window.partitionBy(*group_cols, CHUNK)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within = F.max(value_col).over(before)
    if split_groups is None:
        return chunked.select(*df.columns, within.alias(out_col))
    inner = chunked.withColumn("_within", within)
    chunk_max = (
        chunked.join(F.broadcast(split_groups), list(group_cols), "left_semi")
        .groupBy(*group_cols, CHUNK)
        .agg(F.max(value_col).alias("_chunk_max"))
    )
    earlier_chunks = chunk_max.select(
        *group_cols,
        CHUNK,
        F.max("_chunk_max")
        .over(Window.partitionBy(*group_cols).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_earlier"),
    )
    joined = inner.join(F.broadcast(earlier_chunks), [*group_cols, CHUNK], "left")
    return joined.select(*df.columns, F.greatest("_within", "_earlier").alias(out_col))
