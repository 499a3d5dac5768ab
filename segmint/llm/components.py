"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from segmint.session import stable


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in the
    edges ``a``, ``b``.

    Each round gives every id the smallest component among its neighbours and
    then follows that component's own one, so the rounds grow with the logarithm
    of a component's width.  Every round's table is durable.
    """
    both = stable(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = stable(both.groupBy(F.col("a").alias("id"))
                    .agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (both.join(labels, both.b == labels.id).groupBy("a")
                .agg(F.min("component").alias("near")))
        lower = (labels.join(near, labels.id == near.a)
                 .select("id", F.col("component").alias("old"),
                         F.least("component", "near").alias("step")))
        onward = labels.select(F.col("id").alias("step"), F.col("component").alias("beyond"))
        moved = stable(lower.join(onward, "step")
                       .select("id", F.least("step", "beyond").alias("component"), "old"))
        labels = moved.select("id", "component")
        if moved.filter("component < old").isEmpty():
            return labels
