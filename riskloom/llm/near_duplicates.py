"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its five-word shingles. Texts with equal sets form a
class, which one document stands for. The signatures of these documents are
sorted in several orders, each led by other MinHash values. In an order, the
documents sharing the first ``MIN_DEPTH`` values form a region. In a small region every
two documents are compared. In a large one a document is first compared with
its next neighbour in the order, which shares the longest prefix. What these
links leave in different groups is then compared with further neighbours and
with the region's centres: the documents that share most regions with others,
and those with most links. Copies of one original, which may be less alike
among themselves, so find it.
Candidates whose signatures agree are confirmed on the full shingle sets.
Where a large region still holds documents of several groups, all its documents
are compared with each other on their full sets, in blocks. So no pair that
shares a region depends on its place in an order.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.components import components
from riskloom.llm.frames import ROW, Staging, packed, text_batches, unpacked
from riskloom.llm.lines import LOWER, UPPER
from riskloom.sources.tables import read_table

WORDS = 5
SIMILARITY = 85  # per cent
ORDERS = 16
DEPTH = 6
MIN_DEPTH = 4
NEIGHBOURS = 4
BALLOTS = 4
PART_DOCS = 2048  # documents of a region that are compared in one block with as many others
PART_SHINGLES = 2_000_000
COLUMNS = 2048
SLACK = 0.19  # how far agreement of signatures may fall short of the similarity, about five standard deviations

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans(UPPER, LOWER)
_SEEDS = np.random.default_rng(20).integers(1, 1 << 31, size=ORDERS * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, one without words has none."""
    words = _WORD.findall((text or "").translate(_LOWER))
    if not words:
        return np.zeros(0, np.uint64)
    digest = xxhash.xxh3_64_intdigest
    if len(words) < WORDS:
        return np.array([digest("\n".join(words))], dtype=np.uint64)
    known = {w: digest(w) for w in set(words)}
    own = np.fromiter((known[w] for w in words), dtype=np.uint64, count=len(words))
    n = len(own) - WORDS + 1
    found = np.full(n, WORDS, dtype=np.uint64)
    for k in range(WORDS):
        found = (found ^ own[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return np.unique(found)


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``ORDERS * DEPTH`` multiplicative hashes."""
    values = ((found ^ (found >> np.uint64(29))) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    least = np.full(len(_SEEDS), 0xFFFFFFFF, dtype=np.uint32)
    for a in range(0, len(values), 2048):
        mixed = values[a:a + 2048, None] * _SEEDS
        least = np.minimum(least, (mixed ^ (mixed >> np.uint32(15))).min(axis=0))
    return least


def sketches(docs: DataFrame) -> DataFrame:
    """``doc, n_shingles, set1, set2, signature`` of each row of ``doc, text``."""
    def run(frames):
        for frame in text_batches(frames):
            sets = [shingles(t) for t in frame["text"]]
            whole = [xxhash.xxh3_128_intdigest(s.tobytes()) for s in sets]
            yield pd.DataFrame({
                "doc": frame["doc"], "n_shingles": [len(s) for s in sets],
                "set1": np.array([w >> 64 for w in whole], dtype=np.uint64).view(np.int64),
                "set2": np.array([w & (1 << 64) - 1 for w in whole], dtype=np.uint64).view(np.int64),
                "signature": [signature(s).tobytes() for s in sets]})

    return docs.mapInPandas(run, "doc long, n_shingles long, set1 long, set2 long, signature binary")


def _orders(reps: DataFrame) -> DataFrame:
    """A row for each document and order: the order's number and region, and the deeper values to sort by."""
    def run(frames):
        for frame in frames:
            if not len(frame):
                continue
            values = np.frombuffer(b"".join(frame["signature"]), dtype=np.uint32).reshape(-1, ORDERS, DEPTH)
            region = np.full((len(frame), ORDERS), 7, dtype=np.uint64)
            for k in range(MIN_DEPTH):
                region = (region ^ values[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
                region ^= region >> np.uint64(32)
            deeper = (values[:, :, MIN_DEPTH].astype(np.uint64) << np.uint64(32) | values[:, :, MIN_DEPTH + 1]).view(np.int64)
            yield pd.DataFrame({"tree": np.tile(np.arange(ORDERS), len(frame)), "region": region.view(np.int64).ravel(),
                                "deeper": deeper.ravel(), "doc": np.repeat(frame["doc"].to_numpy(), ORDERS)})

    return reps.select("doc", "signature").mapInPandas(run, "tree int, region long, deeper long, doc long")


def _next_in_order(orders: DataFrame, nearest: int, farthest: int) -> DataFrame:
    """Pairs of documents of different groups that stand ``nearest`` to ``farthest`` places apart in an order and share its region."""
    columns = ["tree", "region", "doc", "component"]

    def run(frames):
        last = pd.DataFrame({c: pd.Series(dtype=np.int64) for c in columns})
        for frame in frames:
            both = pd.concat([last, frame[columns]], ignore_index=True)
            tree, region, doc, group = (both[c].to_numpy() for c in columns)
            for k in range(nearest, farthest + 1):
                fresh = np.arange(max(k, len(last)), len(both))
                same = fresh[(tree[fresh] == tree[fresh - k]) & (region[fresh] == region[fresh - k]) & (group[fresh] != group[fresh - k])]
                yield pd.DataFrame({"a": doc[same - k], "b": doc[same]})
            last = both.tail(farthest)

    # By range, so that one very large region is spread over tasks.
    dealt = orders.repartitionByRange("tree", "region", "deeper", "doc").sortWithinPartitions("tree", "region", "deeper", "doc")
    return dealt.mapInPandas(run, "a long, b long")


def _in_small_regions(shared: DataFrame) -> DataFrame:
    """All pairs of documents that share a region of at most ``NEIGHBOURS + 1``."""
    small = shared.filter(F.col("size") <= NEIGHBOURS + 1).groupBy("tree", "region").agg(F.collect_list("doc").alias("docs"))
    first = small.select("docs", F.posexplode("docs").alias("i", "a"))
    return first.select("a", F.explode(F.slice("docs", F.col("i") + 2, F.lit(NEIGHBOURS))).alias("b"))


def _in_large_regions(shared: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """The documents of all other regions, each with the group that it is in so far: its own id, if in none."""
    large = shared.filter(F.col("size") > NEIGHBOURS + 1)
    if groups is None:
        return large.withColumn("component", F.col("doc"))
    return large.join(groups.toDF("doc", "component"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))


def _regions(reps: DataFrame, staging: Staging) -> DataFrame:
    """The orders without documents that are alone in their region."""
    orders = _orders(reps)
    sizes = orders.groupBy("tree", "region").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    return staging.write(orders.join(sizes, ["tree", "region"]), "orders")


def _with_centres(large: DataFrame, weight: DataFrame, ballots: int = 1) -> DataFrame:
    """Pairs of each document with the centres of its region that are in other groups.

    A centre has the largest ``weight`` of those on its ballot; documents are
    dealt to ``ballots`` in another way in each order.
    """
    dealt = large.join(weight, "doc").withColumn("ballot", F.pmod(F.xxhash64("doc", "tree"), F.lit(ballots)))
    centres = dealt.groupBy("tree", "region", "ballot").agg(F.max_by(F.struct("doc", "component"), F.col("weight")).alias("centre"))
    return large.join(centres, ["tree", "region"]).filter(F.col("centre.component") != F.col("component")) \
        .select(F.col("centre.doc").alias("a"), F.col("doc").alias("b"))


def _distinct(pairs: DataFrame) -> DataFrame:
    return pairs.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _alike(pairs: DataFrame, reps: DataFrame, similarity: int) -> DataFrame:
    """Pairs whose signatures agree in nearly the share of values that the similarity asks for."""
    least = int(np.floor(len(_SEEDS) * (similarity / 100 - SLACK)))

    @F.pandas_udf("boolean")
    def agree(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series(dtype=bool)
        own, other = (np.frombuffer(b"".join(x), dtype=np.uint32).reshape(len(a), -1) for x in (a, b))
        return pd.Series((own == other).sum(axis=1) >= least)

    ratio = similarity / 100
    left = reps.select(F.col("doc").alias("a"), F.col("signature").alias("sa"), F.col("n_shingles").alias("na"))
    right = reps.select(F.col("doc").alias("b"), F.col("signature").alias("sb"), F.col("n_shingles").alias("nb"))
    both = pairs.join(left, "a").join(right, "b").filter(F.least("na", "nb") >= F.greatest("na", "nb") * (ratio - 1e-9))
    return both.filter(agree("sa", "sb")).select("a", "b")


def _sets(texts: DataFrame, named: DataFrame, staging: Staging) -> DataFrame:
    """``doc, found``: the full shingle sets of the named documents."""
    def run(frames):
        for frame in text_batches(frames):
            yield pd.DataFrame({"doc": frame["doc"], "found": [shingles(t).tobytes() for t in frame["text"]]})

    # Stored, the ids have a known size: Spark sends them to the texts where they are few, instead of shuffling all texts.
    named = staging.write(named, "named")
    return staging.write(texts.join(named, "doc", "left_semi").mapInPandas(run, "doc long, found binary"), "sets")


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: int, staging: Staging) -> DataFrame:
    """Pairs whose full shingle sets are similar."""
    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        def test(x: bytes, y: bytes) -> bool:
            own, other = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
            common = len(np.intersect1d(own, other, assume_unique=True))
            return 100 * common >= similarity * (len(own) + len(other) - common)

        return pd.Series([test(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)

    named = pairs.select(F.col("a").alias("doc")).union(pairs.select(F.col("b").alias("doc"))).distinct()
    found = _sets(texts, named, staging)
    both = pairs.join(found.toDF("a", "fa"), "a").join(found.toDF("b", "fb"), "b")
    return both.filter(similar("fa", "fb")).select("a", "b")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share; counts of a set with itself are not filled in."""
    n = len(sets)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    row, values = row[order], values[order]
    _, column, size = np.unique(values, return_inverse=True, return_counts=True)
    common = np.zeros((n, n), dtype=np.float32)
    # Shingles in few sets are counted pair by pair, the others as products of 0/1 matrices.
    few = (size[column] > 1) & (size[column] <= max(2, n // 16))
    rare, held = row[few], column[few]
    for k in range(1, int(size[held].max(initial=1))):
        same = np.flatnonzero(held[k:] == held[:-k])
        np.add.at(common, (rare[same], rare[same + k]), np.float32(1))
    common += common.T
    many = size[column] > max(2, n // 16)
    row, column = row[many], np.unique(column[many], return_inverse=True)[1]
    for a in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        first, last = np.searchsorted(column, [a, a + COLUMNS])
        holds = np.zeros((n, COLUMNS), dtype=np.float32)
        holds[row[first:last], column[first:last] - a] = 1
        common += holds @ holds.T
    return common


def _between_groups(shared: DataFrame, linked: DataFrame, reps: DataFrame, texts: DataFrame, similarity: int, staging: Staging) -> DataFrame:
    """Pairs of groups that hold similar documents, from all pairs in regions that neighbours don't cover."""
    heavy = _in_large_regions(shared, linked).select("tree", "region", "doc", "component").join(reps.select("doc", "n_shingles"), "doc")
    regions = heavy.groupBy("tree", "region").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("total"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.bit_xor(F.xxhash64("doc")).alias("h1"), F.bit_xor(F.xxhash64(F.lit(7), "doc")).alias("h2")).filter("low < high")
    # Regions of several orders with the same documents are compared once.
    regions = regions.groupBy("docs", "total", "h1", "h2").agg(F.min(F.struct("tree", "region")).alias("r"))
    parts = F.ceil(F.greatest(F.col("docs") / PART_DOCS, F.col("total") / PART_SHINGLES)).cast("int")
    regions = staging.write(regions.select("r.tree", "r.region", parts.alias("parts")), "regions")
    part = F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int")
    # Each two parts of a region meet in one block.
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part")))
    placed = heavy.join(regions, ["tree", "region"]).withColumn("part", part).withColumn("other", F.explode(others))
    placed = staging.write(placed.select("tree", "region", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "doc", "component"), "placed")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(f, dtype=np.uint64) for f in frame["found"]]
        size, group, common = np.array([len(s) for s in sets]), frame["component"].to_numpy(), shared_counts(sets)
        out = [np.zeros((0, 2), dtype=np.int64)]
        for a in range(0, len(sets), 256):
            own = common[a:a + 256].astype(np.int64)
            near = (100 * own >= similarity * (size[a:a + 256, None] + size - own)) & (group[a:a + 256, None] < group)
            x, y = np.nonzero(near)
            out.append(np.unique(np.stack([group[a + x], group[y]], axis=1), axis=0))
        return pd.DataFrame(np.unique(np.concatenate(out), axis=0), columns=["a", "b"])

    found = _sets(texts, placed.select("doc").distinct(), staging)
    return placed.join(found, "doc").groupBy("tree", "region", "p", "q").applyInPandas(compare, "a long, b long").distinct()


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """``doc, n_shingles, component`` for every id: the smallest id among the documents linked with it, over any number of links.

    Two documents are linked if the shingles they share are at least
    ``similarity`` per cent of those that either has. Texts without words are
    linked with nothing. Null ids are left out; of rows with one id, the text
    that sorts first counts.
    """
    staging = Staging(docs.sparkSession, "near_duplicates")
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    drawn = staging.write(sketches(texts), "sketches")
    repeated = drawn.groupBy("doc").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    if not repeated.isEmpty():
        texts = texts.groupBy("doc").agg(F.min("text").alias("text"))
        drawn = staging.write(sketches(texts), "single_sketches")
    classes = drawn.filter("n_shingles > 0").groupBy("set1", "set2").agg(F.min("doc").alias("doc"))
    reps = staging.write(drawn.join(classes.select("doc"), "doc", "left_semi").filter("n_shingles > 0"), "representatives")
    shared = _regions(reps, staging)
    near = _distinct(_in_small_regions(shared).union(_next_in_order(_in_large_regions(shared), 1, 1)))
    pairs = staging.write(_alike(near, reps, similarity), "pairs")
    links = staging.write(_confirmed(pairs, texts, similarity, staging), "links")
    # Documents that are linked already, over any number of links, need no further comparison.
    large = staging.write(_in_large_regions(shared, components(links, staging)), "large_regions")
    size = shared.groupBy("doc").agg(F.sum("size").alias("weight"))
    degree = links.select(F.explode(F.array("a", "b")).alias("doc")).groupBy("doc").agg(F.count(F.lit(1)).alias("weight"))
    apart = _next_in_order(large, 2, NEIGHBOURS).union(_with_centres(large, size)).union(_with_centres(large, degree, BALLOTS))
    more = _alike(_distinct(apart).join(pairs, ["a", "b"], "left_anti"), reps, similarity)
    more = staging.write(_confirmed(staging.write(more, "more_pairs"), texts, similarity, staging), "more_links")
    linked = staging.write(components(links.union(more), staging), "groups")
    merged = components(staging.write(_between_groups(shared, linked, reps, texts, similarity, staging), "group_links"), staging)
    named = classes.join(linked.toDF("doc", "component"), "doc", "left") \
        .select("set1", "set2", F.coalesce("component", "doc").alias("group")) \
        .join(merged.toDF("group", "component"), "group", "left").select("set1", "set2", F.coalesce("component", "group").alias("component"))
    return drawn.drop("signature").join(named, ["set1", "set2"], "left") \
        .select("doc", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc")).alias("component"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """The documents without their near duplicates: of each group the one of smallest id stays.

    Rows of null id stay, and so do repeated rows of a document that stays.
    """
    gone = similar_groups(docs, id_col, text_col, similarity).filter("component <> doc").select("doc")
    rows = packed(docs, doc=F.col(id_col).cast("long")).join(gone, "doc", "left_anti")
    return unpacked(rows.select(ROW), docs.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    found = similar_groups(read_table(spark, data_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        (F.col("doc") == F.col("component")).alias("kept"))
