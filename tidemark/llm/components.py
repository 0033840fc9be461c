"""Connected components of a graph that may hold very large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("smallest"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (columns ``a`` and ``b``) but the smallest of its component.

    ``component`` is the smallest node that can be reached.  Each round links the larger
    neighbours of every node to its smallest one, then the smaller ones likewise, until all
    nodes hang on the smallest of their component; the number of rounds grows with the
    logarithm of a component's width, and no node's neighbours are gathered in one row.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(),
        "links",
    )
    mark = None
    while True:
        both = edges.unionAll(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        smallest = _smallest_neighbour(both).withColumn("smallest", F.least("node", "smallest"))
        larger = both.join(smallest, "node").where("other > node")
        edges = larger.select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct()
        smallest = _smallest_neighbour(edges)
        smaller = edges.join(smallest, "node").where("other > smallest")
        edges = smaller.select(F.col("other").alias("node"), F.col("smallest").alias("other")).unionAll(
            smallest.select("node", F.col("smallest").alias("other"))
        )
        edges = stored(edges.distinct(), "links")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if found == mark:
            return edges.select("node", F.col("other").alias("component"))
        mark = found
