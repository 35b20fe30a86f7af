"""Frame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import fresh_workspace

ROW = "__row"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def packed(df: DataFrame, **working: Column) -> DataFrame:
    """All columns of ``df`` in one struct beside the named working columns.

    The input's own columns can then have any names without clashing with
    those that an operator works with.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]) if df.columns else F.struct(F.lit(None).alias("_"))
    return df.select(row.alias(ROW), *[c.alias(n) for n, c in working.items()])


def unpacked(df: DataFrame, columns: Iterable[str], **results: Column) -> DataFrame:
    """The packed input ``columns`` again, with ``results`` added.

    A result replaces an input column of the same name (in any letter case).
    """
    new = {n.lower() for n in results}
    old = [F.col(ROW).getField(c).alias(c) for c in columns if c.lower() not in new]
    return df.select(*old, *[c.alias(n) for n, c in results.items()])


class Staging:
    """Parquet folders that one run writes below the shared checkpoint folder.

    A written step cuts the lineage, and every executor can read it again
    after another is lost. Nothing needs its shuffle files then, so Spark is
    told to delete them at once; else they stay until the driver happens to
    collect garbage, and fill the disk beside those of later steps. ``drop``
    removes steps that nothing reads any more; it only knows folders written
    through this object.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.home, self.paths, self.count = spark, fresh_workspace(spark, "llm", label), {}, 0

    def write(self, df: DataFrame, name: str) -> DataFrame:
        self.count += 1
        path = f"{self.home}/{self.count:03d}_{name}"
        before = self.spark.conf.get(FREE_SHUFFLES, None)
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(FREE_SHUFFLES)
            else:
                self.spark.conf.set(FREE_SHUFFLES, before)
        self.drop(name)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            if path := self.paths.pop(name, None):
                hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                with suppress(Exception):  # a folder that stays only costs space
                    hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(hadoop, True)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of many slices, one after another: ``starts[0]..``, ``starts[1]..``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def text_batches(frames, column: str = "text", limit: int = 4_000_000):
    """Cut pandas frames into pieces holding about ``limit`` characters each.

    The memory of vectorised work then depends on the longest text, not on how
    many rows Arrow puts into a batch.
    """
    for frame in frames:
        if not len(frame):
            continue
        size = frame[column].str.len().fillna(0).to_numpy(np.int64)
        part = np.cumsum(size) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(frame)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield frame.iloc[a:b].reset_index(drop=True)
