"""Fraud alerts from two feeds: transactions meet their scores as either arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.evaluation import DEFAULT_OPERATING_THRESHOLD
from riskloom.sources.transactions import require_columns
from riskloom.streaming.feeds import DEFAULT_LATENESS_SECONDS, FILES_PER_BATCH, changelog_writer, read_feed, run_to_completion, with_event_time

MAX_DELAY_SECONDS = 14400
SCORE_LATENESS_SECONDS = 7260  # accepts events up to two hours late
ALERT_COLUMNS = ["txn_id", "score_time", "model_label", "card_id", "time_seconds", "amount", "fraud_prob", "delay"]


def _payments(feed: DataFrame, lateness_seconds: int) -> DataFrame:
    """Transactions with a usable time and amount, once per txn_id; whether they are labelled doesn't matter."""
    require_columns(feed, ["txn_id", "card_id", "Time", "Amount"], "transaction feed")
    usable = [F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) >= 0) for c in ("Time", "Amount")]
    timed = with_event_time(feed.filter(usable[0] & usable[1]), out="paid_at").withWatermark("paid_at", f"{int(lateness_seconds)} seconds")
    rows = timed.select("txn_id", "paid_at", "card_id", F.col("Time").alias("time_seconds"), F.col("Amount").alias("amount"))
    return rows.dropDuplicates(["txn_id", "paid_at"])


def _high_scores(feed: DataFrame, threshold: float, lateness_seconds: int) -> DataFrame:
    """Scoring events with at least one score that calls for an alert, each once; other scores never enter the state."""
    require_columns(feed, ["txn_id", "score_time", "model_scores"], "scoring feed")
    timed = with_event_time(feed, "score_time", "scored_at").withWatermark("scored_at", f"{int(lateness_seconds)} seconds")
    high = F.filter("model_scores", lambda m: m["fraud_prob"] >= threshold)
    rows = timed.select(F.col("txn_id").alias("scored_txn"), "scored_at", "score_time", high.alias("high"))
    return rows.filter(F.size("high") > 0).dropDuplicates(["scored_txn", "scored_at"])


def stream_fraud_alerts(spark: SparkSession, transactions: str, scores: str, out: str, checkpoint: str,
                        threshold: float = DEFAULT_OPERATING_THRESHOLD, max_delay_seconds: int = MAX_DELAY_SECONDS,
                        lateness_seconds: int = DEFAULT_LATENESS_SECONDS, score_lateness_seconds: int = SCORE_LATENESS_SECONDS,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """One alert for each scoring event and model whose score reaches ``threshold``.

    The transaction may arrive before or after its score; the event must lie at
    most ``max_delay_seconds`` after the payment. What waits for a partner is
    kept as state until the watermarks of both feeds rule one out. A
    transaction that is scored again alerts again; an event sent again doesn't.

    Below ``out/alerts`` each micro-batch has a folder of its own, which a
    replay after a stop writes anew. Returns all alerts so far.
    """
    payments = _payments(read_feed(spark, transactions, files_per_batch), lateness_seconds)
    events = _high_scores(read_feed(spark, scores, files_per_batch), threshold, score_lateness_seconds)
    # The range over event time lets Spark drop old state. It is a second wider than the exact one, which compares the clock's own numbers.
    in_reach = F.expr(f"scored_txn = txn_id AND scored_at >= paid_at AND scored_at <= paid_at + INTERVAL {int(max_delay_seconds) + 1} SECONDS")
    delay = F.col("score_time") - F.col("time_seconds")
    met = payments.join(events, in_reach).withColumn("delay", delay).filter(F.col("delay").between(0, max_delay_seconds))
    alerts = met.withColumn("m", F.explode("high")).withColumns(
        {"model_label": F.col("m.model_label"), "fraud_prob": F.col("m.fraud_prob")}).select(ALERT_COLUMNS)
    run_to_completion(alerts.writeStream.outputMode("append").foreachBatch(changelog_writer(f"{out}/alerts"))
                      .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return spark.read.schema(alerts.schema).parquet(f"{out}/alerts").select(ALERT_COLUMNS)
