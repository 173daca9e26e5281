"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import staged


def _stars(links: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them all.

    ``upward``: the neighbours above the node, where links are seen from both
    ends; else those below it, with the node itself.
    """
    both = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low"))) if upward else links
    near = both.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = near.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    joined = near.join(least, "node")
    if upward:
        new = joined.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        new = joined.select(F.col("other").alias("high"), F.col("least").alias("low")).unionAll(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return new.where("high <> low").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b): the smallest node it reaches.

    Alternates two star contractions until nothing changes, which takes a number
    of steps that grows with the logarithm of the graph's size.
    """
    edges = staged(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high <> low").distinct(),
        "component-links",
    )
    state = F.struct(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).alias("state")
    before = edges.agg(state).first()["state"]
    while before[0]:
        edges = staged(_stars(_stars(edges, upward=True), upward=False), "component-links")
        after = edges.agg(state).first()["state"]
        if after == before:
            break
        before = after
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(roots)
