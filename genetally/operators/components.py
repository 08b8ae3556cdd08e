"""Connected components by alternating large-star and small-star operations (Kiveris et al., SoCC 2014).

Each step is a min aggregation and a join, so adjacency lists are never collected. The number of
iterations needed to converge on a path is logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from genetally.cluster import materialize
from genetally.functions.general import alias_columns
from genetally.operators.joins import Lookup


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    Roots and isolated nodes are omitted.
    """
    endpoints = alias_columns(high=greatest(*edges.columns), low=least(*edges.columns))
    oriented_edges = materialize(
        edges.select(*endpoints).where(col("high") != col("low")), "links"
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = _small_star(_large_star(oriented_edges))
    return oriented_edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one edge."""
    return (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg((bool_or(col("end") == "high") & (count("*") > 1)).alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def _smallest_neighbours(edges: DataFrame) -> Lookup:
    return Lookup.stored(
        edges.groupBy("high").agg(F.min("low").alias("smallest")), "smallest-neighbours"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    min_neighbours = _smallest_neighbours(edges).select("smallest", low="high")
    joined = min_neighbours.join(edges, ["low"], "left", spread_by="high", stored=True)
    return materialize(
        joined.select("high", coalesce("smallest", "low").alias("low")).distinct(),
        "links",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = _smallest_neighbours(edges).join(
        edges, ["high"], spread_by="low", stored=True
    )
    leaf = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return materialize(
        joined.select(*alias_columns(high=leaf, low=col("smallest"))).distinct(),
        "links",
    )
