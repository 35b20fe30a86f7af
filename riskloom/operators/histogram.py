"""Equal-width density histograms over each group's own value range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def density_histogram(df: DataFrame, value: Column, group_cols: list[str], bins: int) -> DataFrame:
    """Density histogram of ``value`` per group.

    Per group ``lo, hi`` are the min and max non-null values and
    ``w = (hi - lo) / bins``. Bin ``k`` (1-based) holds ``lo + (k-1)w <= x < lo + kw``;
    the last bin also holds ``hi``. Every bin is returned, empty ones with
    count 0. A group with ``lo == hi`` gets a single bin 1 of width 0 and a
    NULL density. Output: ``*group_cols, bin, bin_start, bin_end, count, density``.
    """
    data = df.select(*group_cols, value.alias("_x")).filter(F.col("_x").isNotNull())
    stats = data.groupBy(*group_cols).agg(
        F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    # One row per group: broadcasting the range table is bounded by the group count.
    x, lo, w = F.col("_x"), F.col("_lo"), F.col("_w")
    k0 = F.floor((x - lo) / w) + 1
    # Correct the estimate against the bin edges as defined, then clamp.
    k1 = (F.when(x < lo + (k0 - 1) * w, k0 - 1)
          .when(x >= lo + k0 * w, k0 + 1).otherwise(k0))
    k = F.when(w == 0, F.lit(1)).otherwise(F.least(F.greatest(k1, F.lit(1)), F.lit(bins))).cast("int")
    counts = (data.join(F.broadcast(stats), group_cols)
              .groupBy(*group_cols, k.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    frame = stats.crossJoin(F.broadcast(all_bins)).filter((F.col("_w") > 0) | (F.col("bin") == 1))
    out = frame.join(counts, [*group_cols, "bin"], "left")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return out.select(
        *group_cols, "bin",
        (lo + (F.col("bin") - 1) * w).alias("bin_start"),
        (lo + F.col("bin") * w).alias("bin_end"),
        cnt.alias("count"),
        F.when(w > 0, cnt / (F.col("_n") * w)).alias("density"),
    ).orderBy(*group_cols, "bin")
