"""Review cases: flagged transactions bundled per card and spell of activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import count_if


def review_cases(scored: DataFrame, threshold: float = 0.46, gap_seconds: float = 3600) -> DataFrame:
    """One row per case of scored rows with ``s >= threshold``.

    Flagged rows of a model and card stay in one case while each comes at most
    ``gap_seconds`` after the one before. They are first summed up per second,
    so that even the busiest card has one row per second to put in order.
    """
    keys = ["model_label", "card_id"]
    seconds = (scored.filter(F.col("s") >= threshold)
               .groupBy(F.col("label").alias("model_label"), "card_id", "time_seconds")
               .agg(F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("amount"), F.max("s").alias("s"),
                    count_if(F.col("class") == 1).alias("frauds")))
    in_order = Window.partitionBy(*keys).orderBy("time_seconds")
    starts = F.coalesce(F.col("time_seconds") - F.lag("time_seconds").over(in_order) > gap_seconds, F.lit(True))
    numbered = seconds.withColumn("starts", starts.cast("int")).withColumn("case_no", F.sum("starts").over(in_order))
    return numbered.groupBy(*keys, "case_no").agg(
        F.min("time_seconds").alias("first_time"), F.max("time_seconds").alias("last_time"),
        F.sum("txns").alias("txn_count"), F.sum("amount").alias("amount_sum"), F.max("s").alias("max_prob"),
        F.sum("frauds").cast("bigint").alias("fraud_count")).drop("case_no")
