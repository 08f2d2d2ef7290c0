"""Feature vectors of the daily table.

Each daily row becomes a sparse vector: one-hot blocks for location, day and sky
(vocabulary slots), followed by the five measurements scaled to unit Euclidean
length.  A vector has at most eight non-zero entries, so examples are stored as
``(idx array<bigint>, val array<double>)`` and never as dense vectors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratocast.operators.readings import MEASUREMENTS
from stratocast.operators.sequence import number_in_order
from stratocast.operators.sizing import BROADCAST_ROW_LIMIT, cut_lineage

CATEGORICAL = ["location", "obs_date", "sky"]
FEATURE_ORDER = {"location": 0, "obs_date": 1, "sky": 2}


def _category_value(feature: str) -> F.Column:
    if feature == "obs_date":
        return F.date_format("obs_date", "yyyy-MM-dd")
    return F.col(feature)


def category_vocabulary(imputed: DataFrame) -> DataFrame:
    """``feature, value, idx, slot`` for every distinct location, day and sky value.

    Values are numbered within their feature in code-point order; ``slot`` adds the
    sizes of the preceding features (location, then day, then sky).
    """
    # Each feature reads its own column; the few values found are stored, as numbering reads them several times.
    found = [
        imputed.select(f).distinct().select(F.lit(f).alias("feature"), _category_value(f).alias("value"))
        for f in CATEGORICAL
    ]
    values = cut_lineage(reduce(DataFrame.unionByName, found).where(F.col("value").isNotNull()))
    numbered = number_in_order(values, ["feature"], "value", "idx")
    order = F.create_map(*[x for f, i in FEATURE_ORDER.items() for x in (F.lit(f), F.lit(i))])
    sizes = numbered.groupBy("feature").agg(F.count(F.lit(1)).alias("size"))
    offsets = sizes.select(
        "feature",
        F.coalesce(
            F.sum("size").over(
                Window.orderBy(order[F.col("feature")]).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("offset"),
    )
    return numbered.join(F.broadcast(offsets), "feature").select(
        "feature", "value", "idx", (F.col("idx") + F.col("offset")).cast("bigint").alias("slot")
    )


def unit_length() -> list[F.Column]:
    """The measurements divided by their Euclidean norm in each row; all 0 stay 0."""
    norm = F.sqrt(sum(F.pow(F.col(c), 2) for c in MEASUREMENTS))
    return [F.when(norm > 0, F.col(c) / norm).otherwise(F.col(c)) for c in MEASUREMENTS]


def standardized(training: DataFrame) -> list[F.Column]:
    """The measurements less their mean, by their population deviation, both taken from ``training``.

    A measurement that never changes there becomes 0.
    """
    fitted = training.agg(
        *[F.avg(c).alias(f"mean_{c}") for c in MEASUREMENTS],
        *[F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias(f"deviation_{c}") for c in MEASUREMENTS],
    ).first()
    scaled = []
    for c in MEASUREMENTS:
        mean, deviation = fitted[f"mean_{c}"], fitted[f"deviation_{c}"]
        scaled.append((F.col(c) - F.lit(mean)) / F.lit(deviation) if deviation else F.lit(0.0))
    return scaled


def example_vectors(
    daily: DataFrame,
    vocabulary: DataFrame,
    width: int,
    numbers: Sequence[F.Column] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per daily row: ``location, obs_date, label, idx, val`` (sparse vector).

    ``numbers`` are the scaled measurements, by default those of :func:`unit_length`;
    ``keep`` names further columns to carry along.

    ``width`` is the number of vocabulary rows; the measurement slots are
    ``width .. width + 4``.  Categories missing from the vocabulary get no entry (an
    all-zero block), and entries equal to 0 are left out.  The vocabulary is
    broadcast for the slot lookups when ``width`` (its counted size) is within the
    broadcast limit.
    """
    small = width <= BROADCAST_ROW_LIMIT
    lookups = daily
    for f in CATEGORICAL:
        slots = vocabulary.where(F.col("feature") == f).select(
            F.col("value").alias(f"_v_{f}"), F.col("slot").alias(f"_slot_{f}")
        )
        lookups = lookups.join(
            F.broadcast(slots) if small else slots, _category_value(f) == F.col(f"_v_{f}"), "left"
        )
    scaled = list(numbers) if numbers is not None else unit_length()
    entries = [
        *[F.struct(F.col(f"_slot_{f}").alias("i"), F.lit(1.0).alias("v")) for f in CATEGORICAL],
        *[
            F.struct(F.lit(width + k).cast("bigint").alias("i"), s.alias("v"))
            for k, s in enumerate(scaled)
        ],
    ]
    kept = F.filter(F.array(*entries), lambda e: e["i"].isNotNull() & (e["v"] != 0))
    return lookups.select(
        "location", "obs_date", "label", *keep, kept.alias("_e")
    ).select(
        "location",
        "obs_date",
        "label",
        F.col("_e.i").alias("idx"),
        F.col("_e.v").alias("val"),
        *keep,
    )


def example_entries(examples: DataFrame) -> DataFrame:
    """Long form of the example vectors: one row per non-zero entry."""
    return examples.select(
        "location",
        "obs_date",
        "label",
        F.explode(F.arrays_zip(F.col("idx").alias("idx"), F.col("val").alias("value"))).alias("e"),
    ).select("location", "obs_date", "label", F.col("e.idx").alias("idx"), F.col("e.value").alias("value"))
