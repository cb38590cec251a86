"""Nearest neighbours by inner product, from one small-world graph per shard.

Equal vectors enter the index once, so a vector that fills a third of a table
neither crowds a graph nor a task; its rows come back when results are put
together.  Every shard is searched for every query and the results are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrolstat.llm.navigable_graph import BLOCK, Graph, build
from enrolstat.session import materialize

INDEX = "size int, band int, shard int, members binary, vectors binary, layers array<binary>"

# A shard of this many vectors takes some tens of megabytes while it is built.
SHARD_ROWS = 8192
QUERIES_AT_ONCE = 8192


def valid_vectors(table: DataFrame) -> DataFrame:
    """The rows (vec_id, embedding) with an id and a vector that is not null,
    empty or zero and has only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select("vec_id", "embedding")
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each shard of ``vectors`` (vec_id, embedding), all different:
    the ids and vectors in the graph's order, and each layer's neighbours as one
    flat array.  Vectors of different size go to different shards, as do those whose
    lengths differ many times over: beside very long ones, a graph could not tell
    the others apart."""
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    vectors = vectors.select("vec_id", "embedding", F.size("embedding").alias("size"),
                             F.coalesce(F.floor(F.log2(length) / 3), F.lit(0)).cast("int").alias("band"))
    shards = vectors.groupBy("size", "band").agg((F.floor(F.count("*") / shard_rows) + 1).alias("shards"))

    def index(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = np.array(rows["embedding"].tolist(), np.float64)
        order, graph = build(own)
        return pd.DataFrame([{"size": key[0], "band": key[1], "shard": key[2],
                              "members": rows["vec_id"].to_numpy(np.int64)[order].tobytes(),
                              "vectors": own[order].tobytes(), "layers": graph.stored()}])

    return (vectors.join(F.broadcast(shards), ["size", "band"])
            .withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards").cast("int"))
            .groupBy("size", "band", "shard").applyInPandas(index, INDEX))


def search_index(index: DataFrame, queries: DataFrame, k: int, width: int = 256) -> DataFrame:
    """The nearest vectors found in each shard: query_id, vec_id, score.

    ``queries`` has query_id and embedding.  Each shard gives ``k`` vectors for
    each query, or all it has.  Scores are inner products in double precision.
    """
    parts = queries.count() // QUERIES_AT_ONCE + 1

    def search(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        row = shard.iloc[0]
        members = np.frombuffer(row["members"], np.int64)
        vectors = np.frombuffer(row["vectors"], np.float64).reshape(len(members), -1)
        graph = Graph.of(vectors, row["layers"])
        found = []
        for at in range(0, len(asked), BLOCK):
            block = asked.iloc[at:at + BLOCK]
            wanted = np.array(block["embedding"].tolist(), np.float64)
            ids = graph.search(wanted, max(width, k))[0][:, :k]
            query, place = np.nonzero(ids >= 0)
            hits = ids[query, place]
            found.append(pd.DataFrame({"query_id": block["query_id"].to_numpy()[query], "vec_id": members[hits],
                                       "score": np.einsum("nd,nd->n", wanted[query], vectors[hits])}))
        return pd.concat(found)

    shards = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    places = index.groupBy("size").agg(F.collect_list(F.struct("band", "shard")).alias("shards"))
    asked = (queries.withColumn("size", F.size("embedding")).join(F.broadcast(places), "size")
             .withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int"))
             .select("query_id", "embedding", "size", "part", F.inline("shards")))
    keys = ["size", "band", "shard", "part"]
    return (shards.groupBy(*keys).cogroup(asked.groupBy(*keys))
            .applyInPandas(search, "query_id long, vec_id long, score double"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows found for each row where ``is_query`` holds.

    ``vectors`` has vec_id and embedding.  Nearness is the inner product; equal
    scores go by smaller vec_id.  Rows that share one vec_id are one row.  A
    row without a usable vector is neither asked nor found; one with fewer than
    ``k`` others of its length gets all of them.  Returns query_id, rank (from
    1), vec_id and score.
    """
    rows = valid_vectors(vectors).dropDuplicates(["vec_id"])
    rows = materialize(rows.withColumn("same", F.struct(F.xxhash64("embedding"), F.hash("embedding")))
                       .withColumn("asked", is_query), "vectors")
    # Of equal vectors the first k + 1 suffice: one may be the query itself.
    first = Window.partitionBy("same").orderBy("vec_id")
    members = materialize(rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
                          .drop("asked"), "vector-members")
    leaders = members.where("place = 1")
    index = materialize(build_index(leaders.select("vec_id", "embedding")), "graph-index")

    asked = rows.where("asked").select(F.col("vec_id").alias("query_id"), "same")
    leading = leaders.select("same", F.col("vec_id").alias("leader"))
    wanted = (leaders.join(asked.select("same").distinct(), "same", "left_semi")
              .select(F.col("vec_id").alias("query_id"), "embedding"))
    found = search_index(index, wanted, k + 1).select(F.col("query_id").alias("asker"),
                                                      F.col("vec_id").alias("leader"), "score")
    best = Window.partitionBy("asker").orderBy(F.desc("score"), "leader")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)

    # Put the rows with equal vectors back, then rank for each asking row.
    expanded = (found.select("asker", "leader", "score").join(leading, "leader")
                .join(members.select("same", "vec_id"), "same").select("asker", "score", "vec_id"))
    near = Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id")
    hits = (expanded.withColumn("place", F.row_number().over(near)).where(F.col("place") <= k + 1)
            .groupBy("asker").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("hits")))
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, k)
    return (asked.join(leading, "same").join(hits, F.col("leader") == F.col("asker"))
            .select("query_id", F.posexplode(others).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score"))
