"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named
    by one of its nodes.

    Each round sends every node to its smallest neighbour (or itself) and joins
    the ends of every edge the same way, until no edge is left; the steps are then
    followed from the first to the last.  Rounds grow with the logarithm of the
    graph's diameter, and a node with very many neighbours is only ever a key of
    an aggregation."""
    steps: list[DataFrame] = []
    edges = stored(edges.where("a <> b").select("a", "b"), "component-edges")
    while edges.take(1):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to")), "component-step")
        steps.append(step)
        ends = [step.select(F.col("a").alias(x), F.col("to").alias(f"to_{x}")) for x in "ab"]
        edges = stored(edges.join(ends[0], "a").join(ends[1], "b").where("to_a <> to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
                       "component-edges")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0].select(F.col("a").alias("node"), F.col("to").alias("component"))
    for step in steps[1:]:
        found = found.join(step.select(F.col("a").alias("component"), "to"), "component", "left") \
            .select("node", F.coalesce("to", "component").alias("component"))
    return stored(found, "components")
