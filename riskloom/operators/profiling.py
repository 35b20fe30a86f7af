"""Exploratory statistics of amounts, hours and the anonymised components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import count_if, hour_of_day, round_half_even
from riskloom.operators.hash_sample import smallest_by_hash
from riskloom.operators.histogram import density_histogram
from riskloom.session import materialize
from riskloom.sources.transactions import V_COLUMNS


def class_balance(txns: DataFrame) -> DataFrame:
    """Legit and fraud counts, fraud percentage, legit rows per fraud."""
    agg = txns.agg(count_if(F.col("class") == 0).alias("legit_count"),
                   count_if(F.col("class") == 1).alias("fraud_count"))
    total = F.col("legit_count") + F.col("fraud_count")
    return agg.select(
        "legit_count", "fraud_count",
        F.when(total > 0, F.col("fraud_count") * 100.0 / total).alias("fraud_pct"),
        F.when(F.col("fraud_count") > 0, F.col("legit_count") / F.col("fraud_count")).alias("legit_per_fraud"),
    )


def amount_profile_by_class(txns: DataFrame) -> DataFrame:
    """Per class: count, mean, sample deviation, min, exact quartiles, max (2 dp, half to even).

    ``percentile`` keeps one counter per distinct amount and merges partial
    aggregates, so memory follows the amount domain, not the row count.
    """
    q = F.percentile("amount", [0.25, 0.5, 0.75])
    agg = txns.groupBy("class").agg(
        F.count(F.lit(1)).alias("count"), F.avg("amount").alias("mean"),
        F.stddev_samp("amount").alias("std"), F.min("amount").alias("min"),
        q.alias("_q"), F.max("amount").alias("max"))
    def r(c):
        return round_half_even(c, 2)
    return agg.select(
        "class", "count", r(F.col("mean")).alias("mean"),
        F.when(F.col("count") > 1, r(F.col("std"))).alias("std"),
        r(F.col("min")).alias("min"), r(F.col("_q")[0]).alias("q25"),
        r(F.col("_q")[1]).alias("median"), r(F.col("_q")[2]).alias("q75"),
        r(F.col("max")).alias("max"),
    ).orderBy("class")


def amount_histogram_by_class(txns: DataFrame, bins: int = 80, shift: float = 0.01) -> DataFrame:
    """Density histogram of ``amount + shift`` per class over the class's own range."""
    return density_histogram(txns, F.col("amount") + F.lit(shift), ["class"], bins)


def amount_box_stats(txns: DataFrame) -> DataFrame:
    """Per class: quartiles, whiskers within 1.5 IQR, outlier counts (unrounded).

    Three passes (quartiles, whiskers, outliers) read one materialised
    ``(class, amount)`` projection.
    """
    txns = materialize(txns.select("class", "amount"), "box_stats")
    quart = txns.groupBy("class").agg(F.percentile("amount", [0.25, 0.5, 0.75]).alias("_q"))
    quart = quart.select("class", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    quart = quart.withColumn("_lo_fence", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
                 .withColumn("_hi_fence", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    a = F.col("amount")
    whisk = txns.join(F.broadcast(quart), "class").groupBy("class", "q1", "median", "q3").agg(
        F.min(F.when(a >= F.col("_lo_fence"), a)).alias("lower_whisker"),
        F.max(F.when(a <= F.col("_hi_fence"), a)).alias("upper_whisker"),
    )
    outl = txns.join(F.broadcast(whisk.select("class", "lower_whisker", "upper_whisker")), "class") \
        .groupBy("class").agg(
            count_if(a < F.col("lower_whisker")).alias("outliers_low"),
            count_if(a > F.col("upper_whisker")).alias("outliers_high"))
    return whisk.join(outl, "class").select(
        "class", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        "outliers_low", "outliers_high").orderBy("class")


def hourly_volume_filled(txns: DataFrame) -> DataFrame:
    """Exactly 24 rows: legit and fraud counts and fraud rate per hour, zero-filled."""
    spark = txns.sparkSession
    counts = txns.groupBy(hour_of_day("time_seconds").alias("hour_of_day")).agg(
        count_if(F.col("class") == 0).alias("legit_count"),
        count_if(F.col("class") == 1).alias("fraud_count"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour_of_day"))
    out = hours.join(counts, "hour_of_day", "left")
    legit = F.coalesce(F.col("legit_count"), F.lit(0)).cast("bigint")
    fraud = F.coalesce(F.col("fraud_count"), F.lit(0)).cast("bigint")
    return out.select(
        "hour_of_day", legit.alias("legit_count"), fraud.alias("fraud_count"),
        F.when(legit + fraud > 0, fraud * 100.0 / (legit + fraud)).otherwise(F.lit(0.0)).alias("fraud_rate"),
    ).orderBy("hour_of_day")


def peak_hours(txns: DataFrame) -> DataFrame:
    """Hour of the highest fraud rate and hour of the most legit rows (lowest hour on ties)."""
    h = hourly_volume_filled(txns)
    return h.agg(
        F.min_by("hour_of_day", F.struct(-F.col("fraud_rate"), F.col("hour_of_day"))).alias("peak_fraud_hour"),
        F.max("fraud_rate").alias("peak_fraud_rate"),
        F.min_by("hour_of_day", F.struct(-F.col("legit_count"), F.col("hour_of_day"))).alias("peak_legit_hour"),
        F.max("legit_count").alias("peak_legit_count"),
    )


def _feature_name(c: str) -> str:
    return c.upper()


def component_separation(txns: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """All components ranked by ``|fraud mean - legit mean|``; NULL separations last."""
    cols = columns or V_COLUMNS
    aggs = []
    for c in cols:
        x = F.nanvl(F.col(c), F.lit(None).cast("double"))
        aggs.append(F.avg(F.when(F.col("class") == 1, x)).alias(f"f_{c}"))
        aggs.append(F.avg(F.when(F.col("class") == 0, x)).alias(f"l_{c}"))
    wide = txns.agg(*aggs)
    stack = ", ".join(f"'{_feature_name(c)}', {i}, `f_{c}`, `l_{c}`" for i, c in enumerate(cols, 1))
    long = wide.selectExpr(f"stack({len(cols)}, {stack}) as (feature, component, fraud_mean, legit_mean)")
    long = long.withColumn("separation", F.abs(F.col("fraud_mean") - F.col("legit_mean")))
    # At most 28 rows: one ordered window is cheap.
    w = Window.orderBy(F.col("separation").desc_nulls_last(), F.col("component"))
    return long.withColumn("rank", F.row_number().over(w)) \
        .select("rank", "feature", "fraud_mean", "legit_mean", "separation")


def class_separation_ranking(txns: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` components whose class means are furthest apart."""
    return component_separation(txns).filter(F.col("rank") <= k).orderBy("rank")


def top_components(txns: DataFrame, k: int) -> list[str]:
    """Names (``V1``..) of the ``k`` most separating components; a 28-row result."""
    rows = component_separation(txns).filter(F.col("rank") <= k).orderBy("rank").collect()
    return [r["feature"] for r in rows]


def top_feature_densities(txns: DataFrame, k: int = 8, bins: int = 80) -> DataFrame:
    """80-bin density histograms per class of the ``k`` most separating components."""
    names = top_components(txns, k)
    if not names:
        return density_histogram(txns.select("class", F.lit("").alias("feature"), F.lit(None).cast("double").alias("x")),
                                 F.col("x"), ["feature", "class"], bins)
    stack = ", ".join(f"'{n}', `{n.lower()}`" for n in names)
    long = txns.select("class", *[n.lower() for n in names]) \
        .selectExpr("class", f"stack({len(names)}, {stack}) as (feature, x)")
    return density_histogram(long, F.col("x"), ["feature", "class"], bins) \
        .select("feature", "class", "bin", "bin_start", "bin_end", "count", "density")


def _pair_moments(columns: list[str]):
    """mapInPandas function: moments of every column pair over a task's rows where both are set.

    Cell (i, j) of each matrix describes column i over the rows that also have
    column j. Batches are merged as they come (Chan et al.'s update), so a task
    holds one batch at a time and emits one row per pair (i > j): n, means,
    central second moments, and the range of either side, which shows constant
    columns without rounding noise.
    """
    k = len(columns)

    def run(batches):
        import numpy as np
        import pandas as pd

        n, mean, m2, cross = (np.zeros((k, k)) for _ in range(4))
        low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=np.float64)
            there = ~np.isnan(x)
            m = there.astype(np.float64)
            centre = np.where(there, x, 0.0).sum(axis=0) / np.maximum(m.sum(axis=0), 1)
            d = np.where(there, x - centre, 0.0)
            new_n, total = m.T @ m, d.T @ m
            some = np.maximum(new_n, 1)
            new_mean = np.where(new_n > 0, centre[:, None] + total / some, 0.0)
            both = np.maximum(n + new_n, 1)
            gap, weight = new_mean - mean, n * new_n / both
            m2 += np.maximum((d * d).T @ m - total * total / some, 0.0) + gap * gap * weight
            cross += d.T @ d - total * total.T / some + gap * gap.T * weight
            mean += gap * new_n / both
            n += new_n
            for j in range(k):
                rows = x[there[:, j]]
                low[:, j] = np.fmin(low[:, j], np.fmin.reduce(rows, axis=0, initial=np.inf))
                high[:, j] = np.fmax(high[:, j], np.fmax.reduce(rows, axis=0, initial=-np.inf))
        i, j = np.nonzero(np.tril(n, -1))
        yield pd.DataFrame({"i": i, "j": j, "n": n[i, j].astype("int64"), "ma": mean[i, j], "mb": mean[j, i],
                            "m2a": m2[i, j], "m2b": m2[j, i], "cab": cross[i, j],
                            "la": low[i, j], "ha": high[i, j], "lb": low[j, i], "hb": high[j, i]})

    return run


def _merge_moments(parts: DataFrame) -> DataFrame:
    """Moments of each pair over all tasks: within-task moments plus those of the task means around the common mean."""
    pair = Window.partitionBy("i", "j")
    def off(mean):
        return F.col(mean) - F.sum(F.col("n") * F.col(mean)).over(pair) / F.sum("n").over(pair)
    return parts.withColumn("da", off("ma")).withColumn("db", off("mb")).groupBy("i", "j").agg(
        F.sum(F.col("m2a") + F.col("n") * F.col("da") * F.col("da")).alias("m2a"),
        F.sum(F.col("m2b") + F.col("n") * F.col("db") * F.col("db")).alias("m2b"),
        F.sum(F.col("cab") + F.col("n") * F.col("da") * F.col("db")).alias("cab"),
        ((F.min("la") < F.max("ha")) & (F.min("lb") < F.max("hb"))).alias("varied"),
        F.sum("n").alias("n"))


def fraud_feature_correlation(txns: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pairwise Pearson correlation among fraud rows over pairwise-complete rows.

    Each task reduces its fraud rows to one row of moments per pair with NumPy;
    built-in sums merge these at most ``tasks x pairs`` rows. A
    zero variance or fewer than two pairs gives NULL instead of raising.
    """
    cols = columns or [*V_COLUMNS, "amount"]
    names = [c.upper() if c.startswith("v") else c.capitalize() for c in cols]
    spark = txns.sparkSession
    fraud = txns.filter(F.col("class") == 1).select(
        *[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in cols])
    moment_schema = "i int, j int, n long, ma double, mb double, m2a double, m2b double, cab double, la double, ha double, lb double, hb double"
    parts = fraud.mapInPandas(_pair_moments(cols), moment_schema)
    merged = _merge_moments(parts)
    pairs = spark.createDataFrame([(i, j, names[i], names[j]) for i in range(len(cols)) for j in range(i)],
                                  "i int, j int, feature_a string, feature_b string")
    out = pairs.join(merged, ["i", "j"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    corr = F.when((n >= 2) & F.col("varied") & (F.col("m2a") > 0) & (F.col("m2b") > 0),
                  F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("cab") / F.sqrt(F.col("m2a") * F.col("m2b")))))
    return out.select("feature_a", "feature_b", corr.alias("corr"), n.alias("n_pairs")).orderBy("i", "j")


def class_aware_sample(txns: DataFrame, n: int = 3000, seed: int = 42) -> DataFrame:
    """Every fraud plus exactly ``min(n, legit rows)`` legit rows chosen by a seeded hash.

    The legit sample is the ``n`` rows with the smallest seeded hash of
    ``txn_id``, so it does not depend on partitioning; ``n`` is the sample
    size this operator exists to produce. A hash cutoff keeps the work a
    map-only filter plus a ranking of slightly more than ``n`` rows.
    """
    names = top_components(txns, 2)
    top1, top2 = (names + [None, None])[:2]
    def comp(name):
        return F.col(name.lower()) if name else F.lit(None).cast("double")
    base = txns.select(
        "txn_id", "class", "amount",
        F.lit(top1).cast("string").alias("top1_feature"), comp(top1).alias("top1"),
        F.lit(top2).cast("string").alias("top2_feature"), comp(top2).alias("top2"))
    fraud = base.filter(F.col("class") == 1)
    legit = smallest_by_hash(base.filter(F.col("class") == 0), n, "txn_id", seed)
    return fraud.unionByName(legit)
