"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.operators.sizing import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links(a, b)``; a component is named by its smallest id.

    Each turn gives a node the smallest label among its neighbours and then that label's
    own label, so that long chains shrink by half. Node and link tables stay distributed.
    """
    links = cut_lineage(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut_lineage(links.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("component")))
    while True:
        near = links.join(labels, links["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, labels["id"] == near["a"]).select("id", F.least("component", "near").alias("next"), "component")
        step = cut_lineage(step)
        jump = step.select(F.col("id").alias("next"), F.col("next").alias("further"))
        moved = cut_lineage(step.join(jump, "next").select("id", F.least("next", "further").alias("component"), (F.col("component") != F.least("next", "further")).alias("moved")))
        labels = moved.select("id", "component")
        if moved.where("moved").isEmpty():
            return labels
