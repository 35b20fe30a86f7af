"""Shift of model inputs between two periods, by population stability index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordering import sequence
from riskloom.session import materialize
from riskloom.sources.transactions import V_COLUMNS

FEATURES = [*V_COLUMNS, "amount"]
LEAST_SHARE = 0.0001  # smaller shares count as this, so that an empty bin has a finite weight


def _long(txns: DataFrame) -> DataFrame:
    return txns.select("txn_id", *FEATURES).unpivot("txn_id", FEATURES, "feature", "value")


def quantile_edges(values: DataFrame, bins: int) -> DataFrame:
    """Per feature the sorted ``edges``: for each k, the smallest value with at least k/bins of all values up to it.

    All features are put in order together, so no feature is sorted in one
    task; what is read from that order is one value per feature and edge.
    """
    placed = sequence(values, ["feature", "value", "txn_id"]).select("feature", "value", "pos")
    wanted = placed.groupBy("feature").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "feature", F.explode(F.expr(f"transform(sequence(1, {bins - 1}), k -> first + (k * n + {bins - 1}) div {bins} - 1)")).alias("pos"))
    # One row per feature and edge, whatever the number of transactions.
    return placed.join(F.broadcast(wanted), ["feature", "pos"]).groupBy("feature").agg(F.sort_array(F.collect_list("value")).alias("edges"))


def input_drift(earlier: DataFrame, later: DataFrame, bins: int = 10) -> DataFrame:
    """One row per input: share of nulls and mean in both periods, and the stability index.

    The bins hold equal parts of the earlier values; a value on an edge
    belongs to the lower bin. Means and index are null where a period has no
    values.
    """
    before, after = materialize(_long(earlier), "drift_earlier"), materialize(_long(later), "drift_later")
    edges = quantile_edges(before.filter(F.col("value").isNotNull()), bins)
    both = before.withColumn("period", F.lit("earlier")).unionByName(after.withColumn("period", F.lit("later")))
    in_bin = F.size(F.filter("edges", lambda e: e < F.col("value")))
    counts = (both.join(F.broadcast(edges), "feature", "left")
              .groupBy("feature", "period", F.col("value").isNotNull().alias("known"), F.when(F.col("edges").isNotNull(), in_bin).alias("bin"))
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("value").alias("total")))

    def summed(period: str, column: str, condition=F.lit(True)):
        return F.coalesce(F.sum(F.when((F.col("period") == period) & condition, F.col(column))), F.lit(0))

    def shares(period: str):
        return F.transform(f"{period}_bins", lambda c: F.greatest(F.try_divide(c, F.col(f"{period}_n")), F.lit(LEAST_SHARE)))

    sums = []
    for p in ("earlier", "later"):
        sums += [summed(p, "rows").alias(f"{p}_rows"), summed(p, "rows", F.col("known")).alias(f"{p}_n"),
                 summed(p, "total").alias(f"{p}_total"),
                 F.array(*[summed(p, "rows", F.col("known") & (F.col("bin") == b)) for b in range(bins)]).alias(f"{p}_bins")]
    terms = F.zip_with(shares("earlier"), shares("later"), lambda p, q: (q - p) * F.log(q / p))
    index = F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)
    return counts.groupBy("feature").agg(*sums).select(
        "feature",
        *[F.try_divide(100.0 * (F.col(f"{p}_rows") - F.col(f"{p}_n")), F.col(f"{p}_rows")).alias(f"{p}_null_pct") for p in ("earlier", "later")],
        *[F.when(F.col(f"{p}_n") > 0, F.try_divide(f"{p}_total", f"{p}_n")).alias(f"{p}_mean") for p in ("earlier", "later")],
        F.when((F.col("earlier_n") > 0) & (F.col("later_n") > 0), index).alias("psi"))
