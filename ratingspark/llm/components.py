"""Connected components by alternating large-star and small-star steps.

Each step reconnects a node's neighbours to the minimum node in its neighbourhood, until every
component is a star rooted at its minimum node (Kiveris et al., 2014, "Connected Components in
MapReduce and Beyond"). Chains converge in a logarithmic number of steps. Minima use map-side
aggregation and salted joins, so no task has to process an entire neighbourhood.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from ratingspark.cluster import release_scratch_files, materialise
from ratingspark.operators.skew import lookup_join


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum reachable id. Roots are omitted.

    ``raw_edges`` has two id columns. Duplicates, self-loops and edges with a null id are ignored.
    """
    pairs = raw_edges.toDF("one", "other").filter("one <> other")
    edges = pairs.select(greatest("one", "other"), least("one", "other")).toDF(
        "node", "to"
    )
    edges = materialise(edges.distinct())
    while not _is_star_forest(edges):
        large_star_edges = materialise(_large_star(edges))
        release_scratch_files(edges)
        edges = materialise(_small_star(large_star_edges))
        release_scratch_files(large_star_edges)
    return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "to")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), count("*").alias("n_edges")
    )
    return degrees.filter("end = 0 AND n_edges > 1").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("to").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "to")
    joined = lookup_join(edges, min_neighbours, "to", "left")
    return joined.select("node", coalesce("smallest", "to").alias("to"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum among them."""
    joined = lookup_join(edges, _min_neighbours(edges), "node")
    src_node = when(col("to") == col("smallest"), col("node")).otherwise(col("to"))
    return joined.select(src_node.alias("node"), col("smallest").alias("to")).distinct()
