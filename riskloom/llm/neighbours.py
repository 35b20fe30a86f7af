"""Nearest vectors by largest inner product, over a neighbour graph.

The nodes of the graph are small cells of vectors around pivots. NN-descent
links each pivot with its nearest ones: starting from random links, Spark joins
bring together neighbours of neighbours, and each pivot keeps the best, until
little changes. A query starts at the cells whose pivots suit it best and walks
greedily through this graph, along links in both directions and always on from
the best cell not yet expanded; where no link leads further, as between tight
clusters, it goes on from the best cell not yet seen. It is compared with all
vectors of the cells that it visits. Every vector is in the index; only the number of pivots is bounded.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import Staging
from riskloom.llm.vectors import usable
from riskloom.sources.tables import read_table

NEAREST = 20
CELL = 16  # vectors in a cell, about, as long as MAX_PIVOTS allows
MAX_PIVOTS = 4096
LINKS = 24
ROUNDS = 8
STARTS = 8
VISITED = 0.5  # share of the cells a query visits; vectors without clusters need as many for a recall of 0.9
MIN_VISITED = 128
BLOCK = 1024


def _own_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of the nearest centre for each vector, worked out for ``BLOCK`` vectors at a time."""
    half = (centres ** 2).sum(axis=1) / 2
    parts = [(vectors[a:a + BLOCK] @ centres.T - half).argmax(axis=1) for a in range(0, len(vectors), BLOCK)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _pivots(rows: DataFrame, count: int) -> np.ndarray:
    """Centres fitted on a sample of at most ``4 * count`` vectors; at most 16,384 reach the driver."""
    sample = np.array(rows.orderBy(F.xxhash64("id")).limit(4 * count).toPandas()["vector"].tolist(), dtype=np.float64)
    norm = np.linalg.norm(sample, axis=1)
    centres = sample[:count].copy()
    for _ in range(3):
        own = _own_centre(sample, centres)
        size = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, sample)
        # A mean is shorter than its vectors; products with queries compare if it is as long as they are.
        long = np.bincount(own, weights=norm, minlength=len(centres)) / np.maximum(size, 1) / np.maximum(np.linalg.norm(total, axis=1), 1e-300)
        centres = np.where(size[:, None] > 0, total * long[:, None], centres)
    return centres


def neighbour_graph(spark: SparkSession, pivots: np.ndarray, staging: Staging) -> list[np.ndarray]:
    """NN-descent: the pivots linked with each pivot, found among neighbours of neighbours.

    Two pivots are linked if either is among the ``LINKS`` nearest of the other.
    """
    shared = spark.sparkContext.broadcast(pivots)

    @F.pandas_udf("double")
    def closeness(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(-((shared.value[a] - shared.value[b]) ** 2).sum(axis=1), dtype=float)

    n = len(pivots)
    best = Window.partitionBy("a").orderBy(F.desc("near"), "b")
    start = spark.range(n).select(F.col("id").alias("a"), F.explode(F.sequence(F.lit(1), F.lit(LINKS))).alias("k"))
    pairs = start.select("a", F.pmod(F.xxhash64("a", "k"), F.lit(n)).alias("b"))
    links, before = None, None
    for _ in range(ROUNDS):
        scored = pairs.filter("a <> b").distinct().withColumn("near", closeness("a", "b"))
        links = staging.write(scored.withColumn("r", F.row_number().over(best)).filter(F.col("r") <= LINKS).select("a", "b", "near"), "graph")
        total = links.agg(F.sum("near")).first()[0]
        if before is not None and total - before < 1e-3 * abs(before):
            break
        before = total
        ways = links.select("a", "b").union(links.select("b", "a")).distinct()
        pairs = ways.union(ways.toDF("m", "a").join(ways.toDF("m", "b"), "m").select("a", "b"))
    table = links.select("a", "b").toPandas().to_numpy(np.int64)  # at most LINKS for each of MAX_PIVOTS
    both = np.unique(np.concatenate([table, table[:, ::-1]]), axis=0)
    return np.split(both[:, 1], np.searchsorted(both[:, 0], np.arange(1, n)))


def walk(query: np.ndarray, pivots: np.ndarray, graph: list[np.ndarray], count: int) -> np.ndarray:
    """The cells that a greedy search visits: ``count`` of them, or all if there are fewer."""
    score = pivots @ query
    ranked, at = np.argsort(-score, kind="stable"), 0
    seen = np.zeros(len(pivots), dtype=bool)
    seen[ranked[:STARTS]] = True
    heap, visited = [(-score[s], s) for s in ranked[:STARTS].tolist()], []
    heapq.heapify(heap)
    while len(visited) < min(count, len(pivots)):
        if not heap:
            while seen[ranked[at]]:
                at += 1
            seen[ranked[at]] = True
            heap.append((-score[ranked[at]], int(ranked[at])))
        _, cell = heapq.heappop(heap)
        visited.append(cell)
        new = graph[cell]
        new = new[~seen[new]]
        seen[new] = True
        for c in new.tolist():
            heapq.heappush(heap, (-score[c], c))
    return np.array(visited, dtype=np.int64)


def _blocks(rows: DataFrame, order: list[str], columns: list[str], schema: str) -> DataFrame:
    """Rows in blocks of up to ``BLOCK``: arrays of the columns, and the vectors as one binary."""
    def cut(frames):
        for frame in frames:
            for a in range(0, len(frame), BLOCK):
                part = frame.iloc[a:a + BLOCK]
                yield pd.DataFrame({"block": [part["id"].iloc[0]], **{c: [part[c].to_numpy()] for c in columns},
                                    "vectors": [np.array(part["vector"].tolist(), dtype=np.float64).tobytes()]})

    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(cut, f"block long, {schema}, vectors binary")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = NEAREST,
                    visited: float = VISITED) -> DataFrame:
    """``query_id, rank, vec_id, score``: up to ``k`` vectors of largest inner product with each query, itself left out.

    Vectors that are null, zero or not finite take no part; all others need
    one length. Rows of null id are left out, repeated rows count once. Ties
    go to the smaller id. An empty index or query set gives no rows.
    """
    spark, staging = vectors.sparkSession, Staging(vectors.sparkSession, "nearest")

    def fit(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.filter(F.col("id").isNotNull() & usable(F.col("vector"))).dropDuplicates(["id"])

    rows = staging.write(fit(vectors), "vectors")
    count = rows.count()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of anything.
    same = Window.partitionBy(F.xxhash64("vector"), F.xxhash64(F.lit(7), "vector")).orderBy("id")
    index = rows.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1).drop("copy")
    pivots = _pivots(rows, min(MAX_PIVOTS, max(1, count // CELL)))
    graph = neighbour_graph(spark, pivots, staging)
    shared, visits = spark.sparkContext.broadcast((pivots, graph)), max(MIN_VISITED, int(np.ceil(visited * len(pivots))))

    @F.pandas_udf("long")
    def cell(own: pd.Series) -> pd.Series:
        return pd.Series(_own_centre(np.array(own.tolist()).reshape(len(own), -1), shared.value[0]) if len(own) else [], dtype=np.int64)

    @F.pandas_udf("array<long>")
    def walked(own: pd.Series) -> pd.Series:
        return pd.Series([walk(np.asarray(v), *shared.value, visits) for v in own], dtype=object)

    tiles = staging.write(_blocks(index.withColumn("cell", cell("vector")), ["cell", "id"], ["id", "cell"], "id array<long>, cell array<long>"), "tiles")
    asked = staging.write(fit(queries).withColumn("cells", walked("vector")), "queries")
    # A query goes once to each tile that holds a cell it visits.
    held = tiles.select("block", F.explode(F.array_distinct("cell")).alias("cell"))
    sent = asked.select("id", F.explode("cells").alias("cell")).join(held, "cell").groupBy("block", "id").agg(F.collect_list("cell").alias("cells"))
    sent = sent.join(asked.select("id", "vector"), "id").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(max(1, count // 20 // BLOCK))))
    grouped = sent.groupBy("block", "part").agg(F.collect_list(F.struct("id", "vector", "cells")).alias("queries"))

    def compare(frames):
        for frame in frames:
            for r in frame.itertuples(index=False):
                ids, cells = np.asarray(r.id), np.asarray(r.cell)
                own = np.frombuffer(r.vectors, dtype=np.float64).reshape(len(ids), -1)
                query = np.array([q["id"] for q in r.queries])
                score = np.array([q["vector"] for q in r.queries]) @ own.T
                for at, q in enumerate(r.queries):
                    score[at, ~np.isin(cells, q["cells"]) | (ids == query[at])] = -np.inf
                order = np.lexsort((np.broadcast_to(ids, score.shape), -score), axis=1)[:, :k]
                value = np.take_along_axis(score, order, axis=1)
                real = value > -np.inf
                yield pd.DataFrame({"query_id": np.repeat(query, real.sum(axis=1)), "vec_id": ids[order][real], "score": value[real]})

    found = grouped.join(tiles, "block").select("id", "cell", "vectors", "queries").mapInPandas(compare, "query_id long, vec_id long, score double")
    top = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(top)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))
