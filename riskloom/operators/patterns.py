"""Where fraud concentrates: summaries over all valid transactions.

Every operator takes the processed transactions (``valid_transactions``) or
the feature table and returns a small report. Rates are ``100 * mean(class)``;
``(n)`` roundings are half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import amount_tier, count_if, hour_of_day, tier_rank
from riskloom.operators.ordering import sequence, tile_of, value_ranks
from riskloom.session import materialize

NIGHT_LABEL = "Night (00:00-05:59)"
DAY_LABEL = "Day   (06:00-23:59)"


def _fraud_amount():
    return F.when(F.col("class") == 1, F.col("amount"))


def fraud_overview(txns: DataFrame) -> DataFrame:
    """One row: volume, fraud counts, fraud rate and fraud amounts."""
    return txns.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("class").cast("bigint").alias("total_fraud"),
        F.sum(F.when(F.col("class") == 0, F.lit(1))).cast("bigint").alias("total_legit"),
        F.round(F.avg("class") * 100, 4).alias("fraud_rate_pct"),
        F.round(F.avg(_fraud_amount()), 2).alias("avg_fraud_amount"),
        F.round(F.avg(F.when(F.col("class") == 0, F.col("amount"))), 2).alias("avg_legit_amount"),
        F.round(F.sum(_fraud_amount()), 2).alias("total_fraud_dollars"),
    )


def fraud_rate_by_hour(txns: DataFrame) -> DataFrame:
    """Per hour of day: volume, fraud rate and a centred three-hour mean rate.

    The rolling mean runs over the (at most 24) aggregated hours, previous
    and next present hour, without wrapping at midnight.
    """
    by_hour = txns.groupBy(hour_of_day("time_seconds").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.sum("class").cast("bigint").alias("fraud_count"),
        (F.avg("class") * 100).alias("_rate"),
        F.avg("amount").alias("_avg_amount"),
    )
    w = Window.orderBy("hour_of_day").rowsBetween(-1, 1)
    return by_hour.select(
        "hour_of_day", "total_txns", "fraud_count",
        F.round("_rate", 3).alias("fraud_rate_pct"),
        F.round("_avg_amount", 2).alias("avg_amount"),
        F.round(F.avg("_rate").over(w), 3).alias("fraud_rate_3hr_rolling_avg"),
    ).orderBy("hour_of_day")


def fraud_by_amount_tier(txns: DataFrame, closed: str = "right") -> DataFrame:
    """Per amount tier, micro to large: volume, rate, amount range, fraud dollars."""
    by_tier = txns.groupBy(amount_tier("amount", closed).alias("amount_bucket")).agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.sum("class").cast("bigint").alias("fraud_count"),
        F.round(F.avg("class") * 100, 3).alias("fraud_rate_pct"),
        F.round(F.avg("amount"), 2).alias("avg_amount"),
        F.round(F.min("amount"), 2).alias("min_amount"),
        F.round(F.max("amount"), 2).alias("max_amount"),
        F.round(F.coalesce(F.sum(_fraud_amount()), F.lit(0.0)), 2).alias("total_fraud_dollars"),
    )
    return by_tier.orderBy(tier_rank("amount_bucket"))


def night_vs_day_fraud(txns: DataFrame) -> DataFrame:
    """Night (hours 0-5) against the rest of the day."""
    night = hour_of_day("time_seconds").between(0, 5)
    seg = F.when(night, F.lit(NIGHT_LABEL)).otherwise(F.lit(DAY_LABEL))
    out = txns.groupBy(seg.alias("time_segment")).agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.sum("class").cast("bigint").alias("fraud_count"),
        F.round(F.avg("class") * 100, 3).alias("fraud_rate_pct"),
        F.round(F.coalesce(F.sum(_fraud_amount()), F.lit(0.0)), 2).alias("fraud_dollars"),
        F.round(F.avg(_fraud_amount()), 2).alias("avg_fraud_amount"),
    )
    return out.orderBy(F.col("time_segment") != NIGHT_LABEL)


def fraud_by_amount_decile(txns: DataFrame, tiles: int = 10) -> DataFrame:
    """Fraud rate across equal-count amount tiles in ``(amount, txn_id)`` order."""
    seq = sequence(txns.select("txn_id", "amount", "class"), ["amount", "txn_id"])
    # The sequence is checkpointed: counting it reads the frozen rows.
    n = seq.agg(F.count(F.lit(1)).alias("_n"))
    tiled = seq.crossJoin(F.broadcast(n)).withColumn("amount_decile", tile_of(F.col("pos"), F.col("_n"), tiles))
    return tiled.groupBy("amount_decile").agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.sum("class").cast("bigint").alias("fraud_count"),
        F.round(F.avg("class") * 100, 3).alias("fraud_rate_pct"),
        F.round(F.min("amount"), 2).alias("decile_min"),
        F.round(F.max("amount"), 2).alias("decile_max"),
        F.round(F.avg("amount"), 2).alias("avg_amount"),
    ).orderBy("amount_decile")


def hourly_fraud_timeline(txns: DataFrame) -> DataFrame:
    """Absolute-hour bins (nearest hour, halves to even) with a two-bin fraud count."""
    by_bin = txns.groupBy(F.bround(F.col("time_seconds") / 3600, 0).cast("int").alias("hour_number")).agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.sum("class").cast("bigint").alias("fraud_count"),
        F.round(F.avg("class") * 100, 3).alias("fraud_rate_pct"),
    )
    # One row per hour of a bounded window: ordering the bins is cheap.
    w = Window.orderBy("hour_number").rowsBetween(-1, 0)
    return by_bin.withColumn("rolling_2hr_fraud_count", F.sum("fraud_count").over(w).cast("bigint")) \
        .orderBy("hour_number")


def rule_baseline_flags(txns: DataFrame, top_share: float = 0.05) -> DataFrame:
    """The rule 'amount percent rank >= 0.95 and night' as a detector.

    Percent rank, ``rows strictly below / (n - 1)``, grows with the amount, so
    the rule comes down to one value: the lowest amount that reaches the rank.
    """
    txns = materialize(txns.select("amount", "class", "time_seconds"), "rule_baseline")
    ranks = value_ranks(txns.select("amount"), "amount", F.floor(F.col("amount") / 10))
    high = ranks.filter((F.col("n") > 1) & (F.col("n_below") / (F.col("n") - 1) >= 1 - top_share))
    flagged = txns.crossJoin(F.broadcast(high.agg(F.min("amount").alias("_cutoff"))))  # one row
    is_flag = F.coalesce(F.col("amount") >= F.col("_cutoff"), F.lit(False)) & hour_of_day("time_seconds").between(0, 5)
    agg = flagged.agg(
        count_if(is_flag).alias("flagged_transactions"),
        F.sum(F.when(is_flag, F.col("class"))).cast("bigint").alias("fraud_caught"),
        F.sum("class").alias("_all_fraud"),
    )
    return agg.select(
        "flagged_transactions",
        F.when(F.col("flagged_transactions") > 0, F.col("fraud_caught")).cast("bigint").alias("fraud_caught"),
        F.when(F.col("flagged_transactions") > 0,
               F.round(F.col("fraud_caught") * 100.0 / F.col("flagged_transactions"), 2)).alias("precision_pct"),
        F.when(F.col("_all_fraud") > 0,
               F.round(F.col("fraud_caught") * 100.0 / F.col("_all_fraud"), 2)).alias("recall_pct"),
    )


def fraud_burst_bins(txns: DataFrame, min_frauds: int = 2, top: int = 20) -> DataFrame:
    """Ten-minute bins holding at least ``min_frauds`` frauds, highest rate first.

    ``top`` is the report size (a top-k report), ties by earlier bin.
    """
    bins = txns.groupBy(F.floor(F.col("time_seconds") / 600).cast("int").alias("bin_10min")).agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.sum("class").cast("bigint").alias("fraud_count"),
        F.round(F.avg("class") * 100, 2).alias("fraud_rate_pct"),
        F.round(F.avg("amount"), 2).alias("avg_amount"),
    ).filter(F.col("fraud_count") >= min_frauds)
    ranked = bins.orderBy(F.desc("fraud_rate_pct"), F.asc("bin_10min"))
    return ranked.limit(top) if top is not None else ranked


def card_risk_profile(txns: DataFrame) -> DataFrame:
    """Per card: volume, frauds, fraud rate, amounts, active hours of day and time span.

    Distinct active hours come from an OR of one bit per hour, so the whole
    aggregate stays partial-then-final even for a card holding a large share
    of all rows (no distinct-aggregate expansion).
    """
    hour_bit = F.expr("shiftleft(1L, _hour)")
    out = txns.withColumn("_hour", hour_of_day("time_seconds")).groupBy("card_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        count_if(F.col("class") == 1).alias("fraud_count"),
        F.round(F.avg("class") * 100, 3).alias("fraud_rate_pct"),
        F.round(F.sum("amount"), 2).alias("total_amount"),
        F.round(F.avg("amount"), 2).alias("avg_amount"),
        F.round(F.max("amount"), 2).alias("max_amount"),
        F.bit_count(F.bit_or(hour_bit)).cast("int").alias("active_hours"),
        F.min("time_seconds").alias("first_time"),
        F.max("time_seconds").alias("last_time"))
    return out.orderBy(F.desc("txn_count"), "card_id")
