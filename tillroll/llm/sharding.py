"""Placing rows on storage shards by a hierarchical weighted hash tree.

A tree of regions, racks and shards carries a weight per shard.  A row descends
from the root; at each level every child draws a hash of (row id, child) scaled
by the child's weight, and the highest draw wins.  Changing one subtree's weight
moves rows only into or out of that subtree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import documents, numbered, staged, whole_text

#: {region: {rack: {shard number: weight}}}
Tree = dict[str, dict[str, dict[int, float]]]

SHARDS_PER_RACK = 2
RACKS_PER_REGION = 2


def tree_of(shards: int, planned: int = 8) -> Tree:
    """The tree for a number of shards of weight 1.

    The ``planned`` ones fill racks and regions; each one added to them later has a region of its own,
    so that growing by one moves rows only to the new shard.
    """
    tree: Tree = {}
    for shard in range(min(shards, planned)):
        rack = shard // SHARDS_PER_RACK
        region = tree.setdefault(f"region-{rack // RACKS_PER_REGION}", {})
        region.setdefault(f"rack-{rack}", {})[shard] = 1.0
    for shard in range(planned, shards):
        tree = with_new_region(tree, shard)
    return tree


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard in a region of its own, so rows move only to it."""
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _children(tree: Tree) -> dict[str, list[tuple[str, float]]]:
    """The children of each node with their weights; a node weighs what its shards weigh."""
    found: dict[str, list[tuple[str, float]]] = {"root": []}
    for region, racks in tree.items():
        found["root"].append((region, sum(sum(s.values()) for s in racks.values())))
        found[region] = [(f"{region}/{rack}", sum(s.values())) for rack, s in racks.items()]
        for rack, shards in racks.items():
            found[f"{region}/{rack}"] = [(str(shard), w) for shard, w in shards.items()]
    return {node: [c for c in kids if c[1] > 0] for node, kids in found.items()}


def place(row_id: Column, tree: Tree) -> Column:
    """The shard number of a row id (null ids share one shard)."""
    pairs = []
    for node, kids in _children(tree).items():
        if kids:
            options = [F.struct(F.lit(c).alias("node"), F.lit(float(w)).alias("weight")) for c, w in kids]
            pairs += [F.lit(node), F.array(*options)]
    children = F.create_map(*pairs)

    def draw(child: Column) -> Column:
        # Uniform in (0, 1); ln(u) / weight is highest for each child in proportion to its weight.
        u = (F.pmod(F.xxhash64(row_id, child["node"]), F.lit(1 << 52)) + 1) / F.lit(float((1 << 52) + 1))
        return F.struct((F.ln(u) / child["weight"]).alias("draw"), child["node"].alias("node"))

    node = F.lit("root")
    for _ in ("region", "rack", "shard"):
        node = F.array_max(F.transform(children[node], draw))["node"]
    return node.cast("int")


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 8, its slot there, and its shard once a ninth is added.

    Null text has no bytes; each row weighs its UTF-8 bytes plus 1.
    """
    docs = documents(spark, folder)
    text = whole_text(F.col("text"))
    placed = staged(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.lit("key").alias("law"),
            place(F.col("doc_id"), tree_of(8)).alias("shard"),
            place(F.col("doc_id"), tree_of(9)).alias("grown_shard"),
        ),
        "sharding",
    )
    return numbered(placed, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
