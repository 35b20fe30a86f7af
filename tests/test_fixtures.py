"""Hand-worked cases: tier edges, ties, gaps, row and time frames, score metrics."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskloom.functions.grid import THRESHOLD_GRID
from riskloom.operators import evaluation, patterns
from riskloom.operators.ordering import range_slices
from riskloom.sources.transactions import valid_transactions
from tests.helpers import raw_rows, scored

# Eight transactions made up for the test: tier edges at 10, 100 and 1000, a tie at time 0,
# an exact half hour for the nearest-hour bin, and a second day.
ROWS = [
    {"txn_id": 0, "Time": 0.0, "Amount": 0.00},
    {"txn_id": 1, "Time": 0.0, "Amount": 10.00},
    {"txn_id": 2, "Time": 1800.0, "Amount": 10.00},
    {"txn_id": 3, "Time": 3600.0, "Amount": 100.00},
    {"txn_id": 4, "Time": 3601.0, "Amount": 1000.00},
    {"txn_id": 5, "Time": 21600.0, "Amount": 1000.01},
    {"txn_id": 6, "Time": 64799.0, "Amount": 5.00},
    {"txn_id": 7, "Time": 86400.0, "Amount": 20.00},
]


@pytest.fixture(scope="module")
def txns(spark):
    return valid_transactions(raw_rows(spark, ROWS))


def by_id(df, col):
    return {r["txn_id"]: r[col] for r in df.select("txn_id", col).collect()}


def test_nearest_hour_is_half_to_even(txns):
    rows = {r["hour_number"]: r["total_txns"] for r in patterns.hourly_fraud_timeline(txns).collect()}
    assert rows[0] == 3  # 0, 0 and 1800 seconds (half an hour rounds to even 0)
    assert rows[1] == 2 and rows[24] == 1


def test_tier_left_closed_option(txns):
    tiers = {r["amount_bucket"]: r["total_txns"]
             for r in patterns.fraud_by_amount_tier(txns, closed="left").collect()}
    assert tiers == {"micro": 2, "small": 3, "medium": 1, "large": 2}


LABELS = [0, 0, 1, 1]
SCORES = [0.1, 0.4, 0.35, 0.8]


def test_average_precision_is_step_wise(spark):
    ap = evaluation.average_precision(scored(spark, LABELS, SCORES)).first()
    assert ap["pr_auc"] == pytest.approx(5 / 6)
    assert ap["n_rows"] == 4 and ap["n_fraud"] == 2


def test_confusion_and_cost(spark):
    s = scored(spark, LABELS, SCORES)
    r = evaluation.confusion_at_threshold(s, 0.5).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (1, 0, 1, 2)
    assert r["f1"] == pytest.approx(2 / 3) and r["total_cost"] == 500.0
    r = evaluation.confusion_at_threshold(s, 0.35).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (2, 1, 0, 1)
    assert r["f1"] == pytest.approx(0.8) and r["total_cost"] == 5.0


def test_grid_optima_take_lowest_tie(spark):
    r = evaluation.optimal_thresholds(scored(spark, LABELS, SCORES)).first()
    assert r["f1_threshold"] == THRESHOLD_GRID[19] and round(r["f1_threshold"], 4) == 0.1036
    assert r["cost_threshold"] == THRESHOLD_GRID[19]


def test_sweep_precision_zero_when_nothing_flagged(spark):
    sw = evaluation.threshold_sweep(scored(spark, LABELS, SCORES))
    top = sw.filter("threshold = 0.99").first()
    assert top["precision"] == 0.0 and top["tp"] == 0 and top["fp"] == 0


def test_grid_matches_even_spacing():
    assert len(THRESHOLD_GRID) == 200 and THRESHOLD_GRID[0] == 0.01 and THRESHOLD_GRID[-1] == 0.99
    assert all(b > a for a, b in zip(THRESHOLD_GRID, THRESHOLD_GRID[1:]))
    assert not math.isclose(THRESHOLD_GRID[100], 0.5)


def test_average_precision_where_scores_crowd_near_zero(spark):
    # Made-up scores: nearly all below 1/2048, some tied, for two models of different size.
    rng = np.random.default_rng(5)
    fraud, s = rng.integers(0, 2, 4000), np.round(np.where(rng.random(4000) < 0.95, rng.random(4000) / 2048, rng.random(4000)), 7)
    rows = scored(spark, fraud.tolist(), s.tolist(), "large").unionByName(scored(spark, fraud[:50].tolist(), s[:50].tolist(), "small"))
    got = {r.label: r.pr_auc for r in evaluation.average_precision(rows).collect()}
    for label, n in (("large", 4000), ("small", 50)):
        y, x = fraud[:n], s[:n]
        want = sum(y[x == v].sum() / y.sum() * y[x >= v].mean() for v in np.unique(x))
        assert got[label] == pytest.approx(want)
    sizes = [r["count"] for r in range_slices(rows, ["label", "s"], 16).groupBy("_slice").count().collect()]
    assert len(sizes) > 12 and max(sizes) < 3 * np.median(sizes)
