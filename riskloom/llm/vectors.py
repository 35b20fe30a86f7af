"""Near-duplicate vectors with one label, by tiled comparison in PCA order.

Vectors are sorted by their leading principal coordinate and cut into tiles.
Similar unit vectors are close in every coordinate, so only tiles whose ranges
nearly touch are compared. In a pair of tiles the leading coordinates are
multiplied first; what the rest can add is bounded by the norms of the
remaining parts, and only pairs that can still reach the threshold are
computed in full, on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.components import components
from riskloom.llm.frames import Staging
from riskloom.sources.tables import read_table

THRESHOLD = 0.98
TILE = 1024
SAMPLE = 5000  # vectors that the principal axes are fitted on; they only order the work
STEP = 16  # coordinates added at a time


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Principal axes for each number of dimensions that occurs, from a sample."""
    rows = vectors.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()["vector"]
    out = {}
    for size in {len(v) for v in rows}:
        own = np.array([v for v in rows if len(v) == size], dtype=np.float64)
        own /= np.linalg.norm(own, axis=1, keepdims=True)
        out[size] = np.linalg.eigh(own.T @ own)[1][:, ::-1].copy()
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of all pairs of unit vectors with a product of at least ``threshold``."""
    x, y = (a @ axes, b @ axes) if axes is not None else (a, b)
    near = x[:, :STEP] @ y[:, :STEP].T
    rest = np.outer(np.linalg.norm(x[:, STEP:], axis=1), np.linalg.norm(y[:, STEP:], axis=1))
    i, j = np.nonzero(near + rest >= threshold - 1e-9)
    total = near[i, j]
    for k in range(STEP, x.shape[1], STEP):
        if not len(i):
            break
        total = total + np.einsum("ij,ij->i", x[i, k:k + STEP], y[j, k:k + STEP])
        tail = np.linalg.norm(x[:, k + STEP:], axis=1)[i] * np.linalg.norm(y[:, k + STEP:], axis=1)[j]
        stay = total + tail >= threshold - 1e-9
        i, j, total = i[stay], j[stay], total[stay]
    sure = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return i[sure], j[sure]


def _forest(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that links ``i, j`` connect it with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _tiles(classes: DataFrame, axes: dict[int, np.ndarray]) -> DataFrame:
    """``tile, label, dims, low, high, ids, sizes, vectors``: runs of vectors in the order of their leading coordinate."""
    shared = classes.sparkSession.sparkContext.broadcast(axes)

    @F.pandas_udf("double")
    def leading(vectors: pd.Series) -> pd.Series:
        return pd.Series([float(_unit(np.asarray(v, dtype=np.float64)[None])[0] @ (ax[:, 0] if (ax := shared.value.get(len(v))) is not None else np.eye(len(v))[0]))
                          for v in vectors], dtype=float)

    def cut(frames):
        for frame in frames:
            for (label, dims), own in frame.groupby(["label", "dims"], sort=False):
                for a in range(0, len(own), TILE):
                    part = own.iloc[a:a + TILE]
                    yield pd.DataFrame({
                        "tile": [part["id"].iloc[0]], "label": [label], "dims": [dims], "low": [part["place"].min()], "high": [part["place"].max()],
                        "ids": [part["id"].to_numpy()], "sizes": [part["n"].to_numpy()],
                        "vectors": [np.array(part["vector"].tolist(), dtype=np.float64).tobytes()]})

    rows = classes.withColumns({"place": leading("vector"), "dims": F.size("vector")})
    dealt = rows.repartitionByRange("label", "dims", "place", "id").sortWithinPartitions("label", "dims", "place", "id")
    return dealt.mapInPandas(cut, "tile long, label long, dims int, low double, high double, ids array<long>, sizes array<long>, vectors binary")


def _compared(pairs: DataFrame, axes: dict[int, np.ndarray], threshold: float) -> DataFrame:
    """``id, links, other`` for the vectors that a pair of tiles links: how many, and one vector of the same component."""
    shared = pairs.sparkSession.sparkContext.broadcast(axes)

    def run(frames):
        for frame in frames:
            for r in frame.itertuples(index=False):
                a, b = (_unit(np.frombuffer(v, dtype=np.float64).reshape(-1, r.dims)) for v in (r.vectors, r.vectors2))
                i, j = linked_pairs(a, b, shared.value.get(r.dims), threshold)
                ids, sizes = np.asarray(r.ids), np.asarray(r.sizes)
                if r.tile == r.tile2:
                    i, j = i[i != j], j[i != j]
                    links = np.bincount(i, weights=sizes[j], minlength=len(ids))
                else:
                    ids, sizes, j = np.append(ids, r.ids2), np.append(sizes, r.sizes2), j + len(a)
                    links = np.bincount(i, weights=sizes[j], minlength=len(ids)) + np.bincount(j, weights=sizes[i], minlength=len(ids))
                some = links > 0
                yield pd.DataFrame({"id": ids[some], "links": links[some].astype(np.int64), "other": ids[_forest(i, j, len(ids))][some]})

    return pairs.mapInPandas(run, "id long, links long, other long")


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    threshold: float = THRESHOLD) -> DataFrame:
    """``id, n_links, component`` for every id: directly linked other vectors, and the smallest id reachable over links.

    Vectors are linked if their labels are equal and not null and their cosine
    is at least ``threshold``. Null, zero or non-finite vectors, and vectors of
    different length, link with nothing. Equal vectors are compared once. Rows
    of null id are left out; each row of a repeated id counts as a vector.
    """
    staging = Staging(vectors.sparkSession, "similar_vectors")
    rows = vectors.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).cast("long").alias("label"))
    keys = [F.xxhash64("vector").alias("v1"), F.xxhash64(F.lit(7), "vector").alias("v2")]
    good = rows.filter(usable(F.col("vector")) & F.col("label").isNotNull()).select("id", "label", "vector", *keys)
    groups = good.groupBy("label", "v1", "v2").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
    classes = staging.write(groups.join(good.select("id", "label", "v1", "v2", "vector").dropDuplicates(["id", "label", "v1", "v2"]), ["id", "label", "v1", "v2"]), "classes")
    axes = _axes(classes)
    tiles = staging.write(_tiles(classes, axes), "tiles")
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-6
    a, b = tiles.select("tile", "label", "dims", "low", "high"), tiles.select(F.col("tile").alias("tile2"), "label", "dims", F.col("low").alias("low2"), F.col("high").alias("high2"))
    near = a.join(b, ["label", "dims"]).filter((F.col("low2") <= F.col("high") + reach) & (F.col("low") <= F.col("high2") + reach) & (F.col("tile") <= F.col("tile2")))
    own, other = tiles.select("tile", "ids", "sizes", "vectors"), tiles.select(F.col("tile").alias("tile2"), F.col("ids").alias("ids2"), F.col("sizes").alias("sizes2"), F.col("vectors").alias("vectors2"))
    found = staging.write(_compared(near.select("tile", "tile2", "dims").join(own, "tile").join(other, "tile2"), axes, threshold), "links")
    linked = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")), staging)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = classes.select("id", "label", "v1", "v2", "n").join(links, "id", "left").join(linked.toDF("id", "component"), "id", "left")
    classes = classes.select("label", "v1", "v2", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    fine = usable(F.col("vector"))
    return rows.select("id", F.when(fine, F.col("label")).alias("label"), *keys).join(classes, ["label", "v1", "v2"], "left") \
        .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))


def similar_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near duplicates every embedding has under its label, and the group it belongs to."""
    found = similar_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
