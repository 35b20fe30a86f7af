"""Laws that hold whatever the data: repartitioning, sweeps, resampling, approximations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import approximate, evaluation, ordering, profiling
from riskloom.plans import jobs


def test_positions_do_not_depend_on_partitioning(spark, sf001):
    txns = jobs.transactions(spark, sf001).select("txn_id", "time_seconds")
    one = ordering.sequence(txns.coalesce(1), ["time_seconds", "txn_id"], n_partitions=1)
    many = ordering.sequence(txns.repartition(7), ["time_seconds", "txn_id"], n_partitions=5)
    a = {r["txn_id"]: r["pos"] for r in one.select("txn_id", "pos").collect()}
    b = {r["txn_id"]: r["pos"] for r in many.select("txn_id", "pos").collect()}
    assert a == b and sorted(a.values()) == list(range(len(a)))


def test_positions_with_a_hot_key(spark):
    # One sort value holds most rows: positions still follow the id order inside it.
    rows = [(i, 5.0 if i % 10 else float(i)) for i in range(2000)]
    df = spark.createDataFrame(rows, "txn_id long, t double")
    seq = ordering.sequence(df, ["t", "txn_id"], n_partitions=6)
    got = [r["txn_id"] for r in seq.orderBy("pos").select("txn_id").collect()]
    assert got == [i for i, _ in sorted(rows, key=lambda r: (r[1], r[0]))]


def test_sweep_laws(spark, sf001):
    sw = jobs.threshold_sweeps_all_models(spark, sf001).toPandas()
    for _, g in sw.groupby("label"):
        g = g.sort_values("threshold")
        assert (g.tp + g.fn).nunique() == 1 and (g.fp + g.tn).nunique() == 1
        assert (np.diff(g.tp.to_numpy()) <= 0).all() and (np.diff(g.fp.to_numpy()) <= 0).all()
        assert np.allclose(g.total_cost, 500 * g.fn + 5 * g.fp)


def test_split_puts_train_before_test(spark, sf001):
    s = jobs.chronological_split_summary(spark, sf001).collect()
    assert [r["split"] for r in s] == ["train", "test"]
    assert s[0]["max_time"] <= s[1]["min_time"]


def test_approx_quantiles_within_rank_error(spark, sf001):
    txns = jobs.transactions(spark, sf001)
    got = approximate.approx_amount_quantiles(txns).collect()
    amounts = {c: np.sort(np.array([r["amount"] for r in txns.filter(F.col("class") == c).collect()]))
               for c in (0, 1)}
    for r in got:
        a = amounts[r["class"]]
        n = len(a)
        lo, hi = np.searchsorted(a, r["value"], "left") + 1, np.searchsorted(a, r["value"], "right")
        best = min(abs(rank - r["probability"] * n) for rank in range(lo, hi + 1))
        assert best <= 0.001 * n + 1


def test_approx_distinct_cards_within_five_percent(spark, sf001):
    txns = jobs.transactions(spark, sf001)
    exact = {r["hour_of_day"]: r["n"] for r in txns.groupBy("hour_of_day")
             .agg(F.countDistinct("card_id").alias("n")).collect()}
    for r in approximate.approx_distinct_cards_by_hour(txns).collect():
        assert abs(r["distinct_cards"] - exact[r["hour_of_day"]]) <= 0.05 * exact[r["hour_of_day"]]


def test_approx_sweep_errs_only_near_the_threshold(spark, sf001):
    scored = jobs.scores(spark, sf001)
    approx = {(r["label"], r["threshold"]): r for r in approximate.approx_score_sweep(scored).collect()}
    exact = evaluation.threshold_sweep(scored).collect()
    local = scored.select("label", "class", "s").toPandas()
    from riskloom.functions.grid import THRESHOLD_GRID
    for r in exact:
        a = approx[(r["label"], r["threshold"])]
        g = min(THRESHOLD_GRID, key=lambda x: abs(round(x, 4) - r["threshold"]))
        near = local[(local.label == r["label"]) & ((local.s - g).abs() < 1e-4)]
        assert abs(a["tp"] - r["tp"]) <= (near["class"] == 1).sum()
        assert abs(a["fp"] - r["fp"]) <= (near["class"] == 0).sum()


def test_class_aware_sample_size_and_stability(spark, sf001):
    txns = jobs.transactions(spark, sf001)
    a = profiling.class_aware_sample(txns, n=500)
    b = profiling.class_aware_sample(txns.repartition(3), n=500)
    assert a.filter("class = 0").count() == 500
    assert a.filter("class = 1").count() == txns.filter("class = 1").count()
    assert sorted(r["txn_id"] for r in a.collect()) == sorted(r["txn_id"] for r in b.collect())
