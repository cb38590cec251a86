"""Connected components of a graph given by its links.

Every round first ties each node's larger neighbours to the smallest node it
knows, then each node's smaller neighbours to the smallest among them.  Paths
shorten by about half each round, so a chain of a thousand nodes takes some ten
rounds, and there is no limit after which links would be lost.  A node with
very many links is only ever aggregated and joined, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolstat.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (columns a and b, of one orderable type) with
    ``component``, the smallest node that can be reached from it.

    A node that is only linked with itself is its own component.  Links with a
    null end are left out.
    """
    nodes = links.where("a IS NOT NULL AND b IS NOT NULL")
    edges = materialize(nodes.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "components")
    before = None
    while (state := _state(edges)) != before:
        before = state
        least = (edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
                 .union(edges.select("b", F.least("a", "b")))
                 .groupBy("node").agg(F.min("near").alias("root")))
        tied = edges.join(least, edges["b"] == least["node"]).select("a", F.least("b", "root").alias("b"))
        lowest = tied.groupBy("a").agg(F.min("b").alias("root"))
        ties = tied.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("root").alias("b")),
                                                               F.struct(F.col("b").alias("a"), F.col("root").alias("b")))))
        edges = materialize(ties.select("col.*").where("a <> b").distinct(), "components")
    # What has no link left is a root, or was linked with itself only.
    own = nodes.select(F.explode(F.array("a", "b")).alias("a")).distinct()
    return own.join(edges, "a", "left").select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
