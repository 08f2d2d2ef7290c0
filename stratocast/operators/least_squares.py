"""Linear models with one weight per location, fitted at any number of locations.

An example is a sparse vector: a slot of its own location and a few shared slots (day, sky,
measurements). The calendar bounds the shared slots, so their weights fit anywhere.
Locations grow with the data, so their weights never gather in one place.

A fit reads the examples once. It keeps the products of shared slots, and one stored row
per location with the sums of its examples. Each pass then reads those rows only. A task
works out its locations' weights from the shared weights of the steps since they were last
stored, so a lost executor costs nothing but its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.operators.sizing import broadcast_if_small, cut_lineage

#: Locations whose sums a task spreads out at once.
LOCATIONS_AT_ONCE = 64

#: Steps after which the locations' weights are stored again.
STORED_EVERY = 25

#: Bytes of location weights that a join may send to all tasks.
BROADCAST_BYTES = 32 << 20

#: Directions that examples share to this part of their squared length count as dependent.
DEPENDENT = 1e-12


class Sums(NamedTuple):
    """Sums over examples by ``part``, a small number that says which fits an example belongs to.

    ``by_location`` has location, slot and the lists part, idx and total. Shared slots count
    from 0; slot ``shared`` is 1 in every example, and the one after it holds the label.
    ``product[i]`` sums the products of slots ``row[i]`` and ``column[i]`` in ``part[i]``.
    """

    by_location: DataFrame
    shared: int
    locations: int
    part: np.ndarray
    row: np.ndarray
    column: np.ndarray
    product: np.ndarray

    def times(self, weights: np.ndarray, member: np.ndarray) -> np.ndarray:
        """Products of all slots with the weighted sum of slots, for each column of weights."""
        terms = self.product[:, None] * weights[self.column] * member[:, self.part].T
        starts = np.flatnonzero(np.diff(self.row, prepend=-1))
        out = np.zeros((self.shared + 2, weights.shape[1]))
        if len(starts):
            out[self.row[starts]] = np.add.reduceat(terms, starts)
        return out


class Candidate(NamedTuple):
    """One fit by gradient descent: step size, penalties, and the parts whose examples it uses."""

    step: float
    l1: float = 0.0
    l2: float = 0.0
    intercept: bool = False
    parts: tuple[int, ...] = (0,)


class Weights(NamedTuple):
    """Weights of several models: ``shared`` has a column for each, the last row being intercepts.

    ``by_location`` has location, slot and a list of one weight per model. A location that
    is absent has weight 0.
    """

    shared: np.ndarray
    by_location: DataFrame
    locations: int

    def table(self, model: int = 0) -> DataFrame:
        """(idx, weight) of every slot of one model, without its intercept."""
        shared = [(self.locations + i, float(w)) for i, w in enumerate(self.shared[:-1, model])]
        own = self.by_location.select(F.col("slot").alias("idx"), F.col("weights")[model].alias("weight"))
        return own.unionByName(self.by_location.sparkSession.createDataFrame(shared, "idx bigint, weight double"))


def example_sums(examples: DataFrame, locations: int, width: int) -> Sums:
    """Sums of ``examples`` (location, label, idx, val and perhaps part).

    Slots below ``locations`` stand for locations; every example has one of them.
    """
    shared = width - locations
    part = F.col("part") if "part" in examples.columns else F.lit(0)
    both = F.filter(F.arrays_zip("idx", "val"), lambda e: e["idx"] >= locations)
    entries = F.transform(both, lambda e: F.struct((e["idx"] - locations).cast("int").alias("i"), e["val"].alias("v")))
    always = F.array(*[F.struct(F.lit(shared + k).alias("i"), v.cast("double").alias("v")) for k, v in enumerate((F.lit(1), F.col("label")))])
    slot = F.get(F.filter("idx", lambda i: i < locations), 0).alias("slot")
    rows = examples.select("location", slot, part.cast("int").alias("part"), F.concat(entries, always).alias("e"))
    single = rows.select("location", "slot", "part", F.inline("e")).groupBy("location", "slot", "part", "i").agg(F.sum("v").alias("v"))
    lists = single.groupBy("location", "slot").agg(F.collect_list(F.struct("part", "i", "v")).alias("e"))
    stored = cut_lineage(lists.select("location", "slot", F.col("e.part").alias("part"), F.col("e.i").alias("idx"), F.col("e.v").alias("total")))
    # Every two slots meet once; the products are the same the other way round.
    first = rows.select("part", F.posexplode("e").alias("at", "a"), "e")
    pairs = first.select("part", "a", F.explode(F.slice("e", F.col("at") + 1, F.size("e"))).alias("b"))
    products = pairs.groupBy("part", F.col("a.i").alias("row"), F.col("b.i").alias("column")).agg(F.sum(F.col("a.v") * F.col("b.v")).alias("product"))
    half = products.toPandas()
    mirrored = half[half["row"] != half["column"]].rename(columns={"row": "column", "column": "row"})
    found = pd.concat([half, mirrored]).sort_values(["row", "column", "part"])
    return Sums(stored, shared, locations, *(found[c].to_numpy() for c in ("part", "row", "column", "product")))


def _columns(n: int) -> list[str]:
    return [f"v{i}" for i in range(n)]


def _spread(batches: Iterator[pa.RecordBatch], parts: int, slots: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """(rows, their sums by part and slot) for a bounded number of locations at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, LOCATIONS_AT_ONCE):
            rows = batch.slice(start, LOCATIONS_AT_ONCE)
            part, idx, total = (rows.column(rows.schema.get_field_index(c)) for c in ("part", "idx", "total"))
            row = np.repeat(np.arange(rows.num_rows), np.diff(idx.offsets.to_numpy()))
            sums = np.zeros((rows.num_rows, parts, slots))
            sums[row, part.flatten().to_numpy(), idx.flatten().to_numpy()] = total.flatten().to_numpy()
            yield rows, sums


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def _list_array(values: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(values).reshape(-1)))


class _Descent(NamedTuple):
    """What tasks need to work out their locations' weights."""

    member: np.ndarray
    counts: np.ndarray
    l1: np.ndarray
    l2: np.ndarray

    def step(self, weights: np.ndarray, gradient: np.ndarray, rate: np.ndarray) -> np.ndarray:
        """The weights after one step; a rate of 0 leaves them as they are."""
        moved = (1 - rate * self.l2) * weights - rate * gradient / self.counts
        return np.sign(moved) * np.maximum(np.abs(moved) - rate * self.l1, 0)

    def follow(self, sums: np.ndarray, weights: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
        """The locations' weights after each step of the history."""
        known = np.concatenate([shared for shared, _ in history], axis=1)
        steps, models = len(history), len(self.counts)
        fixed = sum(np.einsum("lk,k->lk", (sums[:, p, :-1] @ known).reshape(-1, models), self.member[:, p]).reshape(-1, steps, models) for p in range(sums.shape[1]))
        n, label = sums[:, :, -2] @ self.member.T, sums[:, :, -1] @ self.member.T
        for t, (_, rate) in enumerate(history):
            weights = self.step(weights, fixed[:, t] + n * weights - label, rate)
            yield weights


def _pass(state: DataFrame, descent: _Descent, history: list, slots: int) -> np.ndarray:
    """Sums over locations: their slots times their weights, and how far the last step moves them.

    The last two rows are the squared change and the squared size after the step.
    """
    models = len(descent.counts)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((slots + 2, models))
        for rows, sums in _spread(batches, descent.member.shape[1], slots):
            last = new = _matrix(rows.column(rows.schema.get_field_index("weights")), models)
            for weights in descent.follow(sums, new, history):
                last, new = new, weights
            for p in range(sums.shape[1]):
                out[:slots] += sums[:, p].T @ (last * descent.member[:, p])
            out[slots] += ((new - last) ** 2).sum(axis=0)
            out[slots + 1] += (new**2).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(slots + 2)), *map(pa.array, out.T)], names=["i", *_columns(models)])

    return _total(state.select("part", "idx", "total", "weights").mapInArrow(summed, _schema(models)), slots + 2, models)


def _schema(models: int) -> str:
    return ", ".join(["i bigint", *(f"{c} double" for c in _columns(models))])


def _total(rows: DataFrame, length: int, width: int) -> np.ndarray:
    """The sum of the matrices that tasks return row by row."""
    found = rows.groupBy("i").agg(*(F.sum(c).alias(c) for c in _columns(width))).toPandas()
    total = np.zeros((length, width))
    total[found["i"].to_numpy()] = found[_columns(width)].to_numpy()
    return total


def _stored(state: DataFrame, descent: _Descent, history: list, slots: int, keep: bool) -> DataFrame:
    """The state after the steps of the history; ``keep`` adds its weights to the list ``kept``."""
    models = len(descent.counts)

    def advanced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sums in _spread(batches, descent.member.shape[1], slots):
            weights = _matrix(rows.column(rows.schema.get_field_index("weights")), models)
            for weights in descent.follow(sums, weights, history) if history else ():
                pass
            columns = rows.columns
            columns[rows.schema.get_field_index("weights")] = _list_array(weights)
            yield pa.RecordBatch.from_arrays(columns, names=rows.schema.names)

    state = state.mapInArrow(advanced, state.schema)
    return cut_lineage(state.withColumn("kept", F.concat("kept", "weights")) if keep else state)


class Descent(NamedTuple):
    """Weights of all candidates after some numbers of steps, and the steps that each really took."""

    shared: dict[int, np.ndarray]
    taken: dict[int, list[int]]
    kept: DataFrame
    locations: int

    def weights(self, cells: Sequence[tuple[int, int]]) -> Weights:
        """The models of the given (candidate, number of steps)."""
        order, models = list(self.shared), next(iter(self.shared.values())).shape[1]
        own = [F.col("kept")[order.index(steps) * models + k] for k, steps in cells]
        shared = np.stack([self.shared[steps][:, k] for k, steps in cells], axis=1)
        return Weights(shared, self.kept.select("location", "slot", F.array(*own).alias("weights")), self.locations)


def descend(sums: Sums, candidates: Sequence[Candidate], steps: Sequence[int], tolerance: float = 1e-3) -> Descent:
    """Full-batch gradient descent of all candidates together, up to the largest of ``steps``.

    Weights start at 0, intercepts at 1. Step t moves the weights against the mean gradient
    by ``step / sqrt(t)`` times its length. L2 shrinks the weights by the step's part of the
    penalty first; L1 then moves each towards 0, but not past it. From the second step on a
    candidate stops once its weights change by less than ``tolerance`` times their length,
    or times 1 if that is larger. Candidates without examples keep their first weights.
    """
    models, slots = len(candidates), sums.shared + 2
    parts = 1 + max([int(p) for c in candidates for p in c.parts] + sums.part.tolist())
    member = np.array([[float(p in c.parts) for p in range(parts)] for c in candidates])
    one = np.zeros((slots, models))
    one[-2] = 1
    n = sums.times(one, member)[-2]
    descent = _Descent(member, np.maximum(n, 1), np.array([c.l1 for c in candidates]), np.array([c.l2 for c in candidates]))
    label = np.zeros((slots, models))
    label[-1] = 1
    target, rates = sums.times(label, member)[:-1], np.array([c.step for c in candidates])
    shared = np.zeros((slots - 1, models))
    free = np.ones_like(shared)
    free[-1] = shared[-1] = [c.intercept for c in candidates]
    zeros = F.array_repeat(F.lit(0.0), models)
    state = sums.by_location.withColumns({"weights": zeros, "kept": F.array().cast("array<double>")})
    active, taken, history = n > 0, np.zeros(models, int), []
    kept: dict[int, np.ndarray] = {}
    kept_taken: dict[int, list[int]] = {}
    for t in range(1, max(steps) + 1):
        if active.any():
            rate = np.where(active, rates / np.sqrt(t), 0)
            history.append((shared, rate))
            pulled = _pass(state, descent, history, slots)
            gradient = sums.times(np.vstack([shared, np.zeros(models)]), member)[:-1] + pulled[: slots - 1] - target
            new = descent.step(shared, gradient, rate) * free
            change, size = np.sqrt(((new - shared) ** 2).sum(axis=0) + pulled[-2]), np.sqrt((new**2).sum(axis=0) + pulled[-1])
            shared, taken = new, np.where(active, t, taken)
            if t > 1:
                active = active & (change >= tolerance * np.maximum(size, 1))
        if t in steps or len(history) == STORED_EVERY:
            state, history = _stored(state, descent, history, slots, t in steps), []
        if t in steps:
            kept[t], kept_taken[t] = shared, taken.tolist()
    return Descent(kept, kept_taken, state.select("location", "slot", "kept"), sums.locations)


def _reduced(sums: Sums, weights: np.ndarray, penalty: float) -> np.ndarray:
    """What the locations' own weights take away from products of slots, for each column of weights."""
    slots, width, parts = sums.shared + 2, weights.shape[1], 1 + int(max(sums.part, default=0))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((slots, width))
        for _, by_part in _spread(batches, parts, slots):
            own = by_part.sum(axis=1)
            out += own.T @ (own @ weights / (own[:, -2:-1] + penalty))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(slots)), *map(pa.array, out.T)], names=["i", *_columns(width)])

    return _total(sums.by_location.select("part", "idx", "total").mapInArrow(summed, _schema(width)), slots, width)


def solve(sums: Sums, days: int, penalty: float = 0.0, day_weights: bool = True) -> Weights:
    """The weights with the least squared errors plus ``penalty`` times the squared weights, over all parts.

    Each location's weight follows from the shared ones, which leaves equations for the
    shared slots alone. The first ``days`` of them are solved by conjugate gradients, for all
    other slots and the label at once; few slots remain, whose equations are solved directly.
    Where the weights aren't unique, slots that depend on others get no weight of their own.
    Without ``day_weights`` the first slots play no part.
    """
    slots, days = sums.shared + 2, min(days, sums.shared)
    parts = 1 + int(max(sums.part, default=0))

    def apply(weights: np.ndarray) -> np.ndarray:
        member = np.ones((weights.shape[1], parts))
        return sums.times(weights, member) + penalty * weights - _reduced(sums, weights, penalty)

    others = np.array([*range(days, sums.shared), slots - 1])
    start = np.zeros((slots, len(others)))
    start[others, np.arange(len(others))] = 1
    known = apply(start)
    target = known[:days] if day_weights else np.zeros((days, len(others)))
    of_days = _conjugate_gradients(lambda w: apply(np.vstack([w, np.zeros((slots - days, w.shape[1]))]))[:days], target)
    rest = known[others] - known[:days].T @ of_days
    length = np.sqrt(np.maximum(np.diag(sums_of_squares(sums, others)) + penalty, 1e-300))[:-1]
    scaled = rest[:-1, :-1] / np.outer(length, length)
    values, directions = np.linalg.eigh((scaled + scaled.T) / 2)
    used = values > DEPENDENT
    small = directions[:, used] @ ((directions[:, used].T @ (rest[:-1, -1] / length)) / values[used]) / length
    shared = np.concatenate([of_days[:, -1] - of_days[:, :-1] @ small, small, [0.0]])[:, None]

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, by_part in _spread(batches, parts, slots):
            own = by_part.sum(axis=1)
            weights = (own[:, -1:] - own[:, :-1] @ shared) / (own[:, -2:-1] + penalty)
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), _list_array(weights)], names=["location", "slot", "weights"])

    by_location = cut_lineage(sums.by_location.mapInArrow(weighed, "location string, slot bigint, weights array<double>"))
    return Weights(shared, by_location, sums.locations)


def sums_of_squares(sums: Sums, slots: np.ndarray) -> np.ndarray:
    """A diagonal matrix of the given slots' sums of squares over all examples."""
    own = np.zeros(sums.shared + 2)
    same = sums.row == sums.column
    np.add.at(own, sums.row[same], sums.product[same])
    return np.diag(own[slots])


def _conjugate_gradients(apply, target: np.ndarray, tolerance: float = 1e-12) -> np.ndarray:
    """The solutions of ``apply(x) = target`` for all columns, by at most one step per row.

    ``apply`` is symmetric and has no negative eigenvalues; a dependent row is no harm as
    long as the target agrees with it.
    """
    found, left = np.zeros_like(target), target.copy()
    direction, square = left.copy(), (left**2).sum(axis=0)
    enough = square * tolerance**2
    for _ in range(len(target)):
        open_ = square > enough
        if not open_.any():
            break
        image = apply(direction)
        curve = (direction * image).sum(axis=0)
        length = np.where(open_ & (curve > 0), square / np.where(curve > 0, curve, 1), 0)
        found, left = found + length * direction, left - length * image
        before, square = square, (left**2).sum(axis=0)
        direction = left + np.where(open_, square / np.where(before > 0, before, 1), 0) * direction
    return found


def score(examples: DataFrame, weights: Weights, names: Sequence[str] = ("0",), keep: Sequence[str] = ()) -> DataFrame:
    """(candidate, location, obs_date, actual, predicted) of every example and model, and the columns to keep.

    A location or shared slot that the model doesn't know adds nothing to a prediction.
    """
    names, keep, models, locations = list(names), list(keep), weights.shared.shape[1], weights.locations
    own = weights.by_location.select("location", F.col("weights").alias("own"))
    own = broadcast_if_small(own, BROADCAST_BYTES // (8 * models + 32))
    joined = examples.join(own, "location", "left").withColumn("own", F.coalesce("own", F.array_repeat(F.lit(0.0), models)))
    columns, shared = ["location", "obs_date", "label", *keep], weights.shared

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given, (idx, val, own) = batch.columns[: len(columns)], batch.columns[len(columns) :]
            row = np.repeat(np.arange(batch.num_rows), np.diff(idx.offsets.to_numpy()))
            slot, value = idx.flatten().to_numpy() - locations, val.flatten().to_numpy()
            row, slot, value = (x[slot >= 0] for x in (row, slot, value))
            own = _matrix(own, models) + shared[-1]
            for k, name in enumerate(names):
                predicted = own[:, k] + np.bincount(row, shared[slot, k] * value, batch.num_rows)
                yield pa.RecordBatch.from_arrays([pa.array([name] * batch.num_rows, pa.string()), *given, pa.array(predicted)], names=["candidate", *columns, "predicted"])

    chosen = joined.select(*columns, "idx", "val", "own")
    schema = ", ".join(["candidate string", *(f"{f.name} {f.dataType.simpleString()}" for f in chosen.schema.fields[: len(columns)]), "predicted double"])
    return chosen.mapInArrow(scored, schema).select("candidate", "location", "obs_date", F.col("label").alias("actual"), "predicted", *keep)


def predict(examples: DataFrame, weights: Weights, keep: Sequence[str] = ()) -> DataFrame:
    """(location, obs_date, actual, predicted) of every example by a single model."""
    return score(examples, weights, keep=keep).drop("candidate")
