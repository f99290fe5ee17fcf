"""Entity resolution: ids that share an identifier, taken transitively.

Ids are linked through shared link values (a normalised e-mail, a CPF).
Instead of emitting every pair of ids that share a value, each value links
its ids to the smallest of them (a star), so a value shared by a third of
all ids costs one edge per id.  Connected components are then found by
alternating two steps: every node links its
larger neighbours to the smallest node it knows, then links its smaller
neighbours and itself to the smallest of them.  This turns each component
into a star around its smallest node in few rounds, however long its chains.
Edges are checkpointed each round; the driver only sees how many nodes are not
part of a star yet, and stops when there is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.groups import with_group_values
from tessera.sources.tables import cut_lineage


def star_edges(links: DataFrame, node: str = "node", value: str = "value") -> DataFrame:
    """Undirected edges (src, dst) from each node to the smallest node sharing a value."""
    links = links.select(node, value).where(F.col(value).isNotNull()).distinct()
    anchors = links.groupBy(value).agg(F.min(node).alias("_anchor"))
    pairs = links.join(anchors, on=value).where(F.col(node) != F.col("_anchor"))
    forward = pairs.select(F.col(node).alias("src"), F.col("_anchor").alias("dst"))
    backward = pairs.select(F.col("_anchor").alias("src"), F.col(node).alias("dst"))
    return forward.unionByName(backward).distinct()


def _to_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` with the smallest ``dst`` of each ``src``."""
    return with_group_values(edges, "src", _smallest=F.min("dst"))


def _are_stars(links: DataFrame) -> bool:
    """Whether each node of ``links`` (src > dst) has one smaller neighbour and no larger one, or only larger ones."""
    ends = links.select(F.inline(F.array(*[F.struct(F.col(end).alias("node"), F.lit(smaller).alias("smaller"))
                                           for end, smaller in (("src", 1), ("dst", 0))])))
    nodes = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.min("smaller").alias("least"))
    return nodes.where("smaller > 1 OR (smaller = 1 AND least = 0)").count() == 0


def both_ways(edges: DataFrame) -> DataFrame:
    """``edges`` (src, dst) and their reverses; ``edges`` is evaluated once."""
    return edges.select(F.inline(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """(node, component) where component is the smallest node of the node's component."""
    links = edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    links = cut_lineage(links.distinct())
    while not _are_stars(links):
        raised = _to_smallest(both_ways(links)).where("dst > src").select(
            F.col("dst").alias("src"), F.least("src", "_smallest").alias("dst")).distinct()
        # a union would plan, and partly run, all steps before it once for each side
        linked = F.array(F.struct("src", F.col("_smallest").alias("dst")), F.struct(F.col("dst").alias("src"), F.col("_smallest").alias("dst")))
        links = cut_lineage(_to_smallest(raised).select(F.inline(linked)).where("src != dst").distinct())
    return (nodes.select(F.col(node).alias("node")).distinct()
            .join(links.withColumnRenamed("src", "node"), on="node", how="left")
            .select("node", F.coalesce("dst", "node").alias("component")))


def resolve_entities(links: DataFrame, node: str, value: str) -> DataFrame:
    """(node, entity_id, entity_size) for every node in ``links``; unlinked nodes stand alone."""
    nodes = links.select(F.col(node).alias("node")).where(F.col("node").isNotNull()).distinct()
    comps = connected_components(nodes, star_edges(links.select(F.col(node).alias("node"), value), "node", value))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("entity_size"))
    return comps.join(sizes, on="component").select(
        F.col("node").alias(node), F.col("component").alias("entity_id"), "entity_size")
