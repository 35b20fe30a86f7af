"""Streaming jobs: final results equal the batch jobs, across stops and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from riskloom.operators import patterns
from riskloom.sources.transactions import valid_transactions
from riskloom.streaming import alerts
from riskloom.streaming import jobs as sj
from tests.helpers import raw_rows


def _feed_rows():
    # Transactions made up for the test: one every ten minutes over three cards.
    rows = []
    for i in range(60):
        rows.append({"txn_id": i, "card_id": 1 + i % 3, "Time": float(600 * i), "Amount": float(i % 7),
                     "Class": 1 if i % 9 == 0 else 0})
    rows.append({"txn_id": 5, "card_id": 3, "Time": 3000.0, "Amount": 5.0, "Class": 0})  # a repeat of row 5
    rows.append({"txn_id": 1000, "card_id": 2, "Time": None, "Amount": 1.0})  # invalid
    return rows


def _write_chunks(spark, rows, folder, sizes):
    start = 0
    for k, n in enumerate(sizes):
        part = rows[start:start + n]
        start += n
        raw_rows(spark, part).coalesce(1).write.mode("overwrite").parquet(f"{folder}/chunk_{k:03d}")
    return start


def _feed_folder(spark, scratch, rows, sizes):
    folder = os.path.join(scratch, "feed_src")
    _write_chunks(spark, rows, folder, sizes)
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed, exist_ok=True)
    return folder, feed


def _land(folder, feed, k):
    src = os.path.join(folder, f"chunk_{k:03d}")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(feed, f"{k:03d}_{name}"))


def test_stream_ingest_survives_restart(spark, scratch):
    rows = _feed_rows()
    # Late arrivals: the last chunk also holds the first row, and another copy of the second, a day after a later row.
    rows = rows[1:40] + [dict(rows[59], txn_id=2000, Time=90000.0)] + rows[40:] + [rows[0], rows[1]]
    folder, feed = _feed_folder(spark, scratch, rows, [20, 20, len(rows) - 40])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _land(folder, feed, 0)
    sj.stream_ingest(spark, feed, out, ckpt)
    _land(folder, feed, 1)
    _land(folder, feed, 2)
    got = sj.stream_ingest(spark, feed, out, ckpt)
    again = sj.stream_ingest(spark, feed, out, ckpt)  # nothing new: unchanged
    expected = valid_transactions(raw_rows(spark, rows))
    def key(df):
        return sorted(tuple(r) for r in df.orderBy("txn_id").collect())

    assert key(got) == key(expected) == key(again)
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_stream_hourly_counts_equal_batch(spark, scratch):
    rows = _feed_rows()
    folder, feed = _feed_folder(spark, scratch, rows, [30, len(rows) - 30])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _land(folder, feed, 0)
    sj.stream_hourly_fraud_counts(spark, feed, out, ckpt)
    _land(folder, feed, 1)
    got = {r["hour_number"]: (r["total_txns"], r["fraud_count"])
           for r in sj.stream_hourly_fraud_counts(spark, feed, out, ckpt).collect()}
    txns = valid_transactions(raw_rows(spark, rows))
    exp = {r["h"]: (r["n"], r["f"]) for r in txns.groupBy((F.floor(F.col("time_seconds") / 3600)).alias("h"))
           .agg(F.count("*").alias("n"), F.sum("class").alias("f")).collect()}
    assert got == exp


def test_stream_bursts_equal_batch_bins(spark, scratch):
    rows = [{"txn_id": i, "Time": float(100 * i), "Amount": 1.0, "Class": 1 if i % 4 == 0 else 0}
            for i in range(40)]
    folder, feed = _feed_folder(spark, scratch, rows, [25, 15])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _land(folder, feed, 0)
    _land(folder, feed, 1)
    got = sorted(tuple(r) for r in sj.stream_fraud_bursts(spark, feed, out, ckpt).collect())
    batch = patterns.fraud_burst_bins(valid_transactions(raw_rows(spark, rows)), 2, None)
    assert got == sorted(tuple(r) for r in batch.collect())


def test_later_runs_continue_from_the_snapshot(spark, scratch):
    rows = _feed_rows()
    folder, feed = _feed_folder(spark, scratch, rows, [20, 20, len(rows) - 40])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for k in range(3):
        _land(folder, feed, k)
        got = sj.stream_card_hourly_activity(spark, feed, out, ckpt, files_per_batch=2)
    txns = valid_transactions(raw_rows(spark, rows))
    expected = txns.groupBy("card_id", (F.floor(F.col("time_seconds") / 3600) * 3600.0).alias("start")).agg(
        F.count("*"), F.sum("amount"), F.sum("class"), F.max("amount"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())
    assert len(os.listdir(os.path.join(out, "snapshots"))) == 3


def test_latest_scores_across_batches(spark, scratch):
    # Scoring events made up for the test: transaction 1 is scored anew, and an event is sent twice.
    schema = "txn_id long, score_time double, model_scores array<struct<model_label:string,fraud_prob:double>>"
    feed = os.path.join(scratch, "scores")
    for part in ([(1, 10.0, [("m", 0.2)]), (2, 20.0, [("m", 0.4)])], [(1, 30.0, [("m", 0.9)]), (2, 20.0, [("m", 0.4)])]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(feed)
        got = sj.stream_latest_scores(spark, feed, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    assert sorted(tuple(r) for r in got.collect()) == [(1, "m", 0.9, 30.0, 2), (2, "m", 0.4, 20.0, 1)]


def test_alerts_wait_for_either_feed(spark, scratch):
    # Payments and scores made up for the test; they arrive over three runs, in both orders, with repeats and late rows.
    schema = "txn_id long, score_time double, model_scores array<struct<model_label:string,fraud_prob:double>>"
    feeds = [os.path.join(scratch, name) for name in ("payments", "scores")]
    high, low = [("a", 0.9), ("b", 0.46), ("c", 0.1), ("d", None)], [("a", 0.45)]
    start = 100_000.0
    runs = [
        ([(1, start), (2, start + 10), (3, start + 20)], [(1, start + 5, high), (4, start + 60, high), (2, start + 11, low)]),
        # Payment 4 follows its score, the event of payment 1 is sent again, and the clock moves on by six hours.
        ([(4, start), (1, start), (5, start + 21600)], [(1, start + 5, high), (3, start + 20 + 14400, high), (5, start + 21601, low)]),
        # Payment 6 is six hours late and its score two; payment 2 is scored anew, too late; payment 1 has no second score.
        ([(6, start)], [(6, start + 14400, high), (2, start + 10 + 14400.5, high)]),
    ]
    for payments, scores in runs:
        raw_rows(spark, [{"txn_id": i, "card_id": 7, "Time": t, "Amount": 2.5, "Class": None} for i, t in payments]) \
            .coalesce(1).write.mode("append").parquet(feeds[0])
        spark.createDataFrame(scores, schema).coalesce(1).write.mode("append").parquet(feeds[1])
        got = alerts.stream_fraud_alerts(spark, *feeds, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    found = sorted((r.txn_id, r.model_label, r.delay, r.card_id, r.amount) for r in got.collect())
    expected = [(i, m, d, 7, 2.5) for i, d in [(1, 5.0), (3, 14400.0), (4, 60.0), (6, 14400.0)] for m in "ab"]
    assert found == expected
