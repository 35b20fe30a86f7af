"""Models: a saved bundle scores identically after reload; scores beat prevalence."""

from __future__ import annotations

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from riskloom.operators import evaluation, training
from riskloom.plans import modeling
from riskloom.plans.modeling import fit_run, load_bundle, prepare_inputs, save_bundle, score_test_split


def test_logistic_bundle_round_trip(spark, sf001, scratch):
    inputs = prepare_inputs(spark, sf001)
    model, secs = fit_run(inputs, "LR_class_weight", "class_weight")
    assert secs > 0
    before = {r["txn_id"]: r["s"] for r in score_test_split(model, inputs, "LR").collect()}
    save_bundle(spark, model, f"{scratch}/bundle", "LR_class_weight", 0.5, 0.3, 500.0, 5.0)
    loaded, meta = load_bundle(spark, f"{scratch}/bundle")
    after = {r["txn_id"]: r["s"] for r in score_test_split(loaded, inputs, "LR").collect()}
    assert before == after
    assert meta["optimal_threshold"] == 0.3 and meta["feature_cols"] == training.MODEL_FEATURES


def test_logistic_scores_rank_fraud_first(spark, sf001):
    inputs = prepare_inputs(spark, sf001)
    model, _ = fit_run(inputs, "LR_no_handling", "none")
    s = score_test_split(model, inputs, "LR")
    ap = evaluation.average_precision(s).first()["pr_auc"]
    prevalence = s.agg(F.avg("class")).first()[0]
    assert ap > 5 * prevalence


def test_scaling_uses_population_deviation(spark, sf001):
    inputs = prepare_inputs(spark, sf001)
    stats = {r["feature"]: r for r in training.scaler_statistics(inputs).collect()}
    pdf = inputs.filter("split = 'train'").select("amount_log").toPandas()
    assert abs(stats["amount_log"]["std"] - pdf.amount_log.std(ddof=0)) < 1e-9


def test_runs_are_trained_side_by_side(spark, sf001, scratch, monkeypatch):
    both = Barrier(2, timeout=60)

    def fit(inputs, label, imbalance, stats):
        both.wait()  # only passes while the other run is trained too
        if imbalance == "broken":
            raise ValueError("this run fails")
        return fit_run(inputs, label, imbalance, stats)

    monkeypatch.setattr(modeling, "fit_run", fit)
    log = modeling.run_experiments(spark, sf001, f"{scratch}/both", [("LR_no_handling", "none"), ("LR_class_weight", "class_weight")]).collect()
    assert [(r.label, r.imbalance) for r in log] == [("LR_no_handling", "none"), ("LR_class_weight", "class_weight")]
    best = max(log, key=lambda r: r.pr_auc)
    assert load_bundle(spark, f"{scratch}/both/best_model")[1]["best_model"] == best.label
    with pytest.raises(ValueError, match="this run fails"):
        modeling.run_experiments(spark, sf001, f"{scratch}/one", [("LR_no_handling", "none"), ("LR_class_weight", "broken")])
