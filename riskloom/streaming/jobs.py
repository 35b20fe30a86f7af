"""Streaming jobs: exactly-once ingest, event-time windows and latest scores.

Each job takes a feed folder, an output folder and a checkpoint folder (both
below the shared checkpoint directory by default). Queries use the
available-now trigger, so a run processes what has arrived and stops; run it
again after a stop or on new files and it resumes from its checkpoint. The
returned DataFrame reads the job's current output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import count_if
from riskloom.sources.transactions import (
    REQUIRED_RAW, is_valid_row, quarantine, require_columns, valid_transactions,
)
from riskloom.streaming.feeds import (
    DEFAULT_LATENESS_SECONDS, FILES_PER_BATCH, changelog_writer, clock_seconds, current_table, read_feed,
    run_to_completion, with_event_time,
)


def _valid_deduplicated(raw: DataFrame, lateness_seconds: int) -> DataFrame:
    """Valid rows once per txn_id: copies share txn_id and event time, so the
    de-duplication state of a key is dropped once the watermark passes it and
    a copy arriving even later is discarded as late."""
    require_columns(raw, REQUIRED_RAW + ["txn_id", "card_id"], "transaction feed")
    ev = with_event_time(raw.filter(is_valid_row()))
    return ev.withWatermark("event_time", f"{int(lateness_seconds)} seconds") \
        .dropDuplicates(["txn_id", "event_time"])


def stream_ingest(spark: SparkSession, feed: str, out: str, checkpoint: str,
                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append valid rows, once per txn_id, to the processed table; quarantine the rest.

    Rows count however late they arrive. Copies of a txn_id share its time, so
    a batch is compared only with stored rows from its own time range. Each
    batch has a folder of its own, which a replay after a stop writes anew.
    """
    raw = read_feed(spark, feed, files_per_batch)
    require_columns(raw, REQUIRED_RAW + ["txn_id", "card_id"], "transaction feed")
    processed = f"{out}/processed"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        quarantine(batch).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        rows = valid_transactions(batch)
        if batch_id > 0:
            low, high = rows.agg(F.min("time_seconds"), F.max("time_seconds")).first()
            stored = batch.sparkSession.read.parquet(processed).filter(
                (F.col("batch_id") < batch_id) & F.col("time_seconds").between(F.lit(low), F.lit(high)))
            rows = rows.join(stored.select("txn_id"), "txn_id", "left_anti")
        rows.write.mode("overwrite").parquet(f"{processed}/batch_id={batch_id}")
        batch.unpersist()

    run_to_completion(raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
                      .trigger(availableNow=True).start())
    return spark.read.parquet(processed).drop("batch_id")


def _windowed(spark: SparkSession, feed: str, out: str, checkpoint: str, lateness_seconds: int,
              files_per_batch: int, keys: list, aggs: list, key_names: list[str]) -> DataFrame:
    raw = read_feed(spark, feed, files_per_batch)
    good = _valid_deduplicated(raw, lateness_seconds)
    agg = good.groupBy(*keys).agg(*aggs)
    q = (agg.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{out}/changelog"))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_completion(q)
    return current_table(spark, f"{out}/changelog", f"{out}/snapshots", key_names)


def stream_card_hourly_activity(spark: SparkSession, feed: str, out: str, checkpoint: str,
                                lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per card and event-time hour: counts, sums, frauds and largest amount, updated as rows arrive."""
    w = F.window("event_time", "1 hour")
    aggs = [F.count(F.lit(1)).alias("txn_count"), F.sum("Amount").alias("amount_sum"),
            count_if(F.col("Class") == 1).alias("fraud_count"), F.max("Amount").alias("max_amount")]
    cur = _windowed(spark, feed, out, checkpoint, lateness_seconds, files_per_batch,
                    ["card_id", w.alias("w")], aggs, ["card_id", "w"])
    return cur.select("card_id", clock_seconds(F.col("w.start")).alias("window_start"),
                      "txn_count", "amount_sum", "fraud_count", "max_amount")


def stream_hourly_fraud_counts(spark: SparkSession, feed: str, out: str, checkpoint: str,
                               lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running transaction and fraud counts per event-time hour."""
    w = F.window("event_time", "1 hour")
    aggs = [F.count(F.lit(1)).alias("total_txns"), count_if(F.col("Class") == 1).alias("fraud_count"),
            F.sum("Amount").alias("amount_sum")]
    cur = _windowed(spark, feed, out, checkpoint, lateness_seconds, files_per_batch, [w.alias("w")], aggs, ["w"])
    return cur.select((clock_seconds(F.col("w.start")) / 3600).cast("int").alias("hour_number"),
                      "total_txns", "fraud_count", "amount_sum",
                      (F.col("fraud_count") * 100.0 / F.col("total_txns")).alias("fraud_rate_pct"))


def stream_fraud_bursts(spark: SparkSession, feed: str, out: str, checkpoint: str, min_frauds: int = 2,
                        lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Ten-minute windows holding ``min_frauds`` or more frauds.

    Every batch also appends an alert row for each window that qualifies
    with that batch's data; the returned table holds final values.
    """
    w = F.window("event_time", "10 minutes")
    aggs = [F.count(F.lit(1)).alias("total_txns"), count_if(F.col("Class") == 1).alias("fraud_count"),
            F.sum("Amount").alias("_amount_sum")]
    raw = read_feed(spark, feed, files_per_batch)
    good = _valid_deduplicated(raw, lateness_seconds)
    agg = good.groupBy(w.alias("w")).agg(*aggs)
    log_path, alert_path = f"{out}/changelog", f"{out}/alerts"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")
        batch.filter(F.col("fraud_count") >= min_frauds).write.mode("overwrite") \
            .parquet(f"{alert_path}/batch_id={batch_id}")

    q = (agg.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_completion(q)
    cur = current_table(spark, log_path, f"{out}/snapshots", ["w"])
    return cur.filter(F.col("fraud_count") >= min_frauds).select(
        (clock_seconds(F.col("w.start")) / 600).cast("int").alias("bin_10min"), "total_txns", "fraud_count",
        F.round(F.col("fraud_count") * 100.0 / F.col("total_txns"), 2).alias("fraud_rate_pct"),
        F.round(F.col("_amount_sum") / F.col("total_txns"), 2).alias("avg_amount")).orderBy("bin_10min")


def stream_latest_scores(spark: SparkSession, feed: str, out: str, checkpoint: str,
                         lateness_seconds: int = 7260, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Current score per (txn_id, model_label) from the scoring log, re-sent events ignored.

    Events are de-duplicated on (txn_id, score_time) under a watermark, then
    each pair keeps its latest event and the number of distinct events.
    """
    ev = with_event_time(read_feed(spark, feed, files_per_batch), "score_time")
    ev = ev.withWatermark("event_time", f"{int(lateness_seconds)} seconds").dropDuplicates(["txn_id", "event_time"])
    entries = ev.select("txn_id", "score_time", F.explode("model_scores").alias("m")) \
        .select("txn_id", "score_time", F.col("m.model_label").alias("model_label"),
                F.col("m.fraud_prob").alias("fraud_prob"))
    agg = entries.groupBy("txn_id", "model_label").agg(
        F.max_by("fraud_prob", "score_time").alias("fraud_prob"), F.max("score_time").alias("score_time"),
        F.count(F.lit(1)).alias("n_events"))
    q = (agg.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{out}/changelog"))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_completion(q)
    cur = current_table(spark, f"{out}/changelog", f"{out}/snapshots", ["txn_id", "model_label"])
    return cur.select("txn_id", "model_label", "fraud_prob", "score_time", F.col("n_events").cast("bigint"))
