"""Approximate aggregates: one pass, bounded memory, stated error.

These trade exactness for plans without any global ordering or join back on
a high-cardinality key: mergeable sketches (quantiles, distinct counts) and
fixed-width score histograms.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import count_if, hour_of_day
from riskloom.functions.grid import THRESHOLD_GRID, grid_frame

DEFAULT_PROBABILITIES = [0.01, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_amount_quantiles(txns: DataFrame, probabilities: list[float] | None = None,
                            accuracy: int = 10000) -> DataFrame:
    """Per class and probability, an amount whose rank is within ``n / accuracy`` of ``p * n``."""
    ps = probabilities or DEFAULT_PROBABILITIES
    agg = txns.groupBy("class").agg(
        F.percentile_approx("amount", ps, accuracy).alias("_q"), F.count(F.lit(1)).alias("n_rows"))
    probs = F.array(*[F.lit(float(p)) for p in ps])
    out = agg.select("class", "n_rows", F.posexplode("_q").alias("_i", "value"))
    return out.select("class", F.element_at(probs, F.col("_i") + 1).alias("probability"), "value", "n_rows") \
        .orderBy("class", "probability")


def approx_distinct_cards_by_hour(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per hour of day: exact transaction count and a HyperLogLog++ distinct card count."""
    return txns.groupBy(hour_of_day("time_seconds").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.approx_count_distinct("card_id", rsd).alias("distinct_cards")).orderBy("hour_of_day")


def approx_score_sweep(scored: DataFrame, resolution: int = 10000, grid: list[float] | None = None) -> DataFrame:
    """Sweep counts from fixed-width score histograms (width ``1 / resolution``).

    A row is counted at grid point ``g`` when its histogram bin starts at or
    above ``floor(g * resolution)``; only rows in the bin holding ``g`` can
    be miscounted, and those lie within one bin width of ``g``. Histogram
    bins are mapped to grid intervals by binary search and summed from the
    top, so no bin is compared with every grid point.
    """
    pts = THRESHOLD_GRID if grid is None else grid
    spark = scored.sparkSession
    h = scored.groupBy("label", F.floor(F.col("s") * resolution).cast("double").alias("_b")).agg(
        count_if(F.col("class") == 1).alias("_f"), count_if(F.col("class") == 0).alias("_l"))
    starts = sorted({float(int(g * resolution)) for g in pts})
    b = Bucketizer(splits=[float("-inf"), *starts, float("inf")], inputCol="_b", outputCol="_j")
    per_j = b.transform(h).groupBy("label", F.col("_j").cast("int").alias("_j")).agg(
        F.sum("_f").alias("_f"), F.sum("_l").alias("_l"))
    totals = per_j.groupBy("label").agg(F.sum("_f").cast("bigint").alias("n_fraud"),
                                        F.sum("_l").cast("bigint").alias("n_legit"))
    start_index = {v: i for i, v in enumerate(starts)}
    g = spark.createDataFrame([(i, float(x), start_index[float(int(x * resolution))] + 1) for i, x in enumerate(pts)],
                              "grid_index int, threshold_raw double, _j int")
    # Labels x grid points, a small frame; interval j holds bins from start j on.
    j_frame = totals.crossJoin(F.broadcast(g.select("_j").distinct()))
    cum = j_frame.join(per_j, ["label", "_j"], "left").select(
        "label", "_j", "n_fraud", "n_legit",
        F.coalesce(F.col("_f"), F.lit(0)).alias("_f"), F.coalesce(F.col("_l"), F.lit(0)).alias("_l"))
    w = Window.partitionBy("label").orderBy(F.desc("_j")).rowsBetween(Window.unboundedPreceding, 0)
    cum = cum.select("label", "_j", "n_fraud", "n_legit",
                     F.sum("_f").over(w).cast("bigint").alias("tp"), F.sum("_l").over(w).cast("bigint").alias("fp"))
    out = cum.join(F.broadcast(g), "_j")
    return out.select("label", F.round("threshold_raw", 4).alias("threshold"), "tp", "fp", "n_fraud", "n_legit") \
        .orderBy("label", "threshold")


def approx_amount_percentile(txns: DataFrame, points: int = 5000, accuracy: int = 20000) -> DataFrame:
    """Each row's amount percentile (average rank / n) from a quantile sketch.

    One sketch pass yields ``points`` quantiles; each row then finds how many
    quantiles lie below and at its amount by binary search, with no sort,
    shuffle or join back on amount. Error is at most ``1/points + 1/accuracy``.
    """
    ps = [k / points for k in range(1, points + 1)]
    sk = txns.agg(F.percentile_approx("amount", ps, accuracy).alias("q"), F.count(F.lit(1)).alias("n")).first()
    qs, n = list(sk["q"] or []), int(sk["n"] or 0)
    if n == 0:
        return txns.select("txn_id", F.lit(None).cast("double").alias("amount_percentile"))
    distinct = sorted(set(float(x) for x in qs))
    le_counts, c = [], 0
    for u in distinct:
        c += sum(1 for x in qs if x == u)
        le_counts.append(c)
    lt_counts = [0] + le_counts[:-1]
    b = Bucketizer(splits=[float("-inf"), *distinct, float("inf")], inputCol="_a", outputCol="_idx")
    t = b.transform(txns.select("txn_id", F.col("amount").alias("_a")))
    idx = F.col("_idx").cast("int")
    u_arr = F.array(*[F.lit(x) for x in distinct])
    le_arr = F.array(*[F.lit(x) for x in le_counts])
    lt_arr = F.array(*[F.lit(x) for x in lt_counts])
    at_split = (idx >= 1) & (F.element_at(u_arr, F.greatest(idx, F.lit(1))) == F.col("_a"))
    le = F.when(idx >= 1, F.element_at(le_arr, F.greatest(idx, F.lit(1)))).otherwise(F.lit(0))
    lt = F.when(at_split, F.element_at(lt_arr, F.greatest(idx, F.lit(1)))).otherwise(le)
    est = (lt + le) / (2.0 * points) + 1.0 / (2.0 * n)
    return t.select("txn_id", F.least(F.lit(1.0), F.greatest(F.lit(1.0 / n), est)).alias("amount_percentile"))
