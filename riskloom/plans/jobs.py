"""Report jobs over a data folder.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as ``<name>.parquet`` (``card_txns``, ``score_events``,
``txn_csv_lines``, ``whatif_requests``), and returns a DataFrame. Optional
keyword arguments carry the thresholds, costs and sizes of each report.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import (
    approximate, cases, drift, evaluation, features, model_reports, patterns, profiling, training, views,
)
from riskloom.operators.sampling import smote, undersample_majority as under
from riskloom.operators.warehouse import latest_deliveries, number_transactions, typed_transactions, verify_transactions
from riskloom.plans.modeling import (
    _train_stats, ensure_bundle, fit_run, metadata_frame, model_home, prepare_inputs, run_experiments, score_all, score_test_split,
)
from riskloom.plans import retraining
from riskloom.plans.refresh import end_to_end_refresh as run_pipeline
from riskloom.plans.refresh import incremental_feature_refresh as refresh
from riskloom.session import fresh_workspace, workspace
from riskloom.sources import csv_deliveries as cd
from riskloom.sources import sinks
from riskloom.sources.scores import DEFAULT_MODEL, run_order, scored_rows
from riskloom.sources.sinks import publish_table
from riskloom.sources.tables import CARD_TXNS, LATER_TXNS, SCORE_EVENTS, TXN_CSV_LINES, WHATIF_REQUESTS, read_table, table_identity, table_path
from riskloom.sources.transactions import (
    PROCESSED_COLUMNS, REQUIRED_RAW, ingest_summary, null_census, quarantine, read_raw_csv, require_columns, valid_transactions, validation_report,
)
from riskloom.streaming import jobs as sj
from riskloom.streaming import alerts, scoring


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions of a data folder, one row per txn_id."""
    return valid_transactions(read_table(spark, data_dir, CARD_TXNS))


def scores(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Scored rows: valid transactions with a current non-NULL score."""
    return scored_rows(transactions(spark, data_dir), read_table(spark, data_dir, SCORE_EVENTS), model)


# ------------------------------------------------------------ fraud patterns

def fraud_overview(spark, data_dir):
    return patterns.fraud_overview(transactions(spark, data_dir))


def fraud_rate_by_hour(spark, data_dir):
    return patterns.fraud_rate_by_hour(transactions(spark, data_dir))


def fraud_by_amount_tier(spark, data_dir):
    return patterns.fraud_by_amount_tier(transactions(spark, data_dir))


def night_vs_day_fraud(spark, data_dir):
    return patterns.night_vs_day_fraud(transactions(spark, data_dir))


def fraud_by_amount_decile(spark, data_dir, tiles: int = 10):
    return patterns.fraud_by_amount_decile(transactions(spark, data_dir), tiles)


def hourly_fraud_timeline(spark, data_dir):
    return patterns.hourly_fraud_timeline(transactions(spark, data_dir))


def rule_baseline_flags(spark, data_dir, top_share: float = 0.05):
    return patterns.rule_baseline_flags(transactions(spark, data_dir), top_share)


def fraud_burst_bins(spark, data_dir, min_frauds: int = 2, top: int = 20):
    return patterns.fraud_burst_bins(transactions(spark, data_dir), min_frauds, top)


def card_risk_profile(spark, data_dir):
    return patterns.card_risk_profile(transactions(spark, data_dir))


# --------------------------------------------------------------- profiling

def class_balance(spark, data_dir):
    return profiling.class_balance(transactions(spark, data_dir))


def amount_profile_by_class(spark, data_dir):
    return profiling.amount_profile_by_class(transactions(spark, data_dir))


def amount_histogram_by_class(spark, data_dir, bins: int = 80):
    return profiling.amount_histogram_by_class(transactions(spark, data_dir), bins)


def amount_box_stats(spark, data_dir):
    return profiling.amount_box_stats(transactions(spark, data_dir))


def hourly_volume_filled(spark, data_dir):
    return profiling.hourly_volume_filled(transactions(spark, data_dir))


def peak_hours(spark, data_dir):
    return profiling.peak_hours(transactions(spark, data_dir))


def class_separation_ranking(spark, data_dir, k: int = 10):
    return profiling.class_separation_ranking(transactions(spark, data_dir), k)


def top_feature_densities(spark, data_dir, k: int = 8, bins: int = 80):
    return profiling.top_feature_densities(transactions(spark, data_dir), k, bins)


def fraud_feature_correlation(spark, data_dir):
    return profiling.fraud_feature_correlation(transactions(spark, data_dir))


def class_aware_sample(spark, data_dir, n: int = 3000, seed: int = 42):
    return profiling.class_aware_sample(transactions(spark, data_dir), n, seed)


def input_drift_report(spark, data_dir, bins: int = 10):
    """How far each model input has shifted from the training period to the later one."""
    later = valid_transactions(read_table(spark, data_dir, LATER_TXNS))
    return drift.input_drift(transactions(spark, data_dir), later, bins)


# ------------------------------------------------------------ analyst views

def hourly_rate_alerts(spark, data_dir, alert_rate_pct: float = 0.3):
    return views.hourly_rate_alerts(transactions(spark, data_dir), alert_rate_pct)


def tier_rate_all_tiers(spark, data_dir):
    return views.tier_rate_all_tiers(transactions(spark, data_dir))


def log_amount_density(spark, data_dir, bins: int = 60):
    return views.log_amount_density(transactions(spark, data_dir), bins)


def night_day_volume(spark, data_dir):
    return views.night_day_volume(transactions(spark, data_dir))


# -------------------------------------------------- one model's score reports

def confusion_at_default(spark, data_dir, model: str = DEFAULT_MODEL):
    return model_reports.confusion_report(scores(spark, data_dir, model), 0.5, with_fpr=True)


def confusion_at_optimum(spark, data_dir, model: str = DEFAULT_MODEL, t: float = 0.46):
    return model_reports.confusion_report(scores(spark, data_dir, model), t, with_fpr=False)


def false_alarms_by_tier(spark, data_dir, model: str = DEFAULT_MODEL):
    return model_reports.false_alarms_by_tier(scores(spark, data_dir, model))


def missed_fraud_by_tier(spark, data_dir, model: str = DEFAULT_MODEL):
    return model_reports.missed_fraud_by_tier(scores(spark, data_dir, model))


def score_distribution(spark, data_dir, model: str = DEFAULT_MODEL):
    return model_reports.score_distribution(scores(spark, data_dir, model))


def threshold_cost_comparison(spark, data_dir, model: str = DEFAULT_MODEL, t: float = 0.46,
                              fn_cost: float = 500.0, fp_cost: float = 5.0):
    return model_reports.threshold_cost_comparison(scores(spark, data_dir, model), t, fn_cost, fp_cost)


def high_confidence_scores(spark, data_dir, model: str = DEFAULT_MODEL):
    return model_reports.high_confidence_scores(scores(spark, data_dir, model))


def ten_point_threshold_sweep(spark, data_dir, model: str = DEFAULT_MODEL):
    return model_reports.ten_point_threshold_sweep(scores(spark, data_dir, model))


def break_even_thresholds(spark, data_dir, model: str = DEFAULT_MODEL, top: int = 10):
    return model_reports.break_even_thresholds(scores(spark, data_dir, model), top)


def false_alarms_by_hour(spark, data_dir, model: str = DEFAULT_MODEL):
    return model_reports.false_alarms_by_hour(scores(spark, data_dir, model))


def review_queue_mix(spark, data_dir, model: str = DEFAULT_MODEL, t: float = 0.46):
    return model_reports.review_queue_mix(scores(spark, data_dir, model), t)


def score_gains_table(spark, data_dir, model: str = DEFAULT_MODEL):
    return model_reports.score_gains_table(scores(spark, data_dir, model))


def review_cases_by_card(spark, data_dir, t: float = 0.46, gap_seconds: float = 3600):
    """Each model's flagged transactions, bundled per card and spell of activity."""
    return cases.review_cases(scores(spark, data_dir), t, gap_seconds)


def catch_rate_report(spark, data_dir, model: str = DEFAULT_MODEL, t: float = 0.46):
    return model_reports.catch_rate_report(scores(spark, data_dir, model), t)


# ------------------------------------------------------ all-model evaluation

SWEEP_SCHEMA = ("label string, threshold double, precision double, recall double, f1 double, tp bigint, "
                "fp bigint, fn bigint, tn bigint, total_cost double, fraud_caught_pct double")
LOG_SCHEMA = ("label string, pr_auc double, f1_at_05 double, f1_optimal double, optimal_threshold double, "
              "cost_at_05 double, cost_at_optimal_t double, min_cost double, cost_opt_threshold double, "
              "tp_default bigint, fp_default bigint, fn_default bigint, tn_default bigint, tp_optimal bigint, "
              "fp_optimal bigint, fn_optimal bigint, tn_optimal bigint, fn_cost double, fp_cost double, "
              "imbalance string")


def stored_sweeps(spark, data_dir, fn_cost: float = 500.0, fp_cost: float = 5.0, out_dir: str | None = None):
    """Write every model's sweep as CSV (one folder per label) and read the stored sweeps back."""
    out = out_dir or fresh_workspace(spark, "sweeps")
    sinks.write_csv(evaluation.threshold_sweep(scores(spark, data_dir), fn_cost, fp_cost), out, ["label"])
    cols = [c.split()[0] for c in SWEEP_SCHEMA.split(", ")]
    body = ", ".join(c for c in SWEEP_SCHEMA.split(", ") if not c.startswith("label "))
    back = sinks.read_csv(spark, out, f"{body}, label string")
    return back.select(*cols).orderBy("label", "threshold")


def threshold_sweeps_all_models(spark, data_dir, fn_cost: float = 500.0, fp_cost: float = 5.0):
    return stored_sweeps(spark, data_dir, fn_cost, fp_cost)


def average_precision_by_model(spark, data_dir):
    return evaluation.average_precision(scores(spark, data_dir))


def confusion_at_threshold(spark, data_dir, t: float = 0.5, fn_cost: float = 500.0, fp_cost: float = 5.0):
    return evaluation.confusion_at_threshold(scores(spark, data_dir), t, fn_cost, fp_cost)


def optimal_thresholds_by_model(spark, data_dir, fn_cost: float = 500.0, fp_cost: float = 5.0):
    out = evaluation.optimal_thresholds(scores(spark, data_dir), fn_cost, fp_cost)
    return out.select("label", "f1_threshold", "best_f1", "cost_threshold", "min_cost").orderBy("label")


def evaluate_all_models(spark, data_dir, fn_cost: float = 500.0, fp_cost: float = 5.0, out_dir: str | None = None):
    """The experiment log from the scoring log, written as a one-file CSV table and read back."""
    out = out_dir or fresh_workspace(spark, "experiment_log")
    log = evaluation.evaluation_report(scores(spark, data_dir), fn_cost, fp_cost)
    sinks.write_csv(log.coalesce(1), out)
    return sinks.read_csv(spark, out, LOG_SCHEMA).orderBy(run_order("label"), "label")


def _sweep(spark, data_dir):
    """The analyst views read the stored sweeps, as a dashboard would."""
    return stored_sweeps(spark, data_dir)


def repriced_sweep(spark, data_dir, fn_cost: float = 500.0, fp_cost: float = 5.0):
    return views.repriced_sweep(_sweep(spark, data_dir), fn_cost, fp_cost).orderBy("label", "threshold")


def nearest_threshold_kpis(spark, data_dir, t: float = 0.50, fn_cost: float = 500.0, fp_cost: float = 5.0):
    return views.nearest_threshold_kpis(_sweep(spark, data_dir), t, fn_cost, fp_cost)


def cheapest_threshold(spark, data_dir, fn_cost: float = 500.0, fp_cost: float = 5.0):
    return views.cheapest_threshold(_sweep(spark, data_dir), fn_cost, fp_cost)


def business_impact(spark, data_dir, t: float = 0.50, fn_cost: float = 500.0, fp_cost: float = 5.0):
    return views.business_impact(_sweep(spark, data_dir), t, fn_cost, fp_cost)


def _log(spark, data_dir):
    return evaluation.evaluation_report(scores(spark, data_dir))


def model_leaderboard(spark, data_dir, fn_cost: float = 500.0, fp_cost: float = 5.0, sort_by: str = "pr_auc"):
    return views.model_leaderboard(_log(spark, data_dir), fn_cost, fp_cost, sort_by)


def imbalance_comparison(spark, data_dir, fn_cost: float = 500.0, fp_cost: float = 5.0):
    return views.imbalance_comparison(_log(spark, data_dir), fn_cost, fp_cost)


def whatif_batch(spark, data_dir):
    return views.whatif_batch(_sweep(spark, data_dir), read_table(spark, data_dir, WHATIF_REQUESTS))


def best_model_from_scores(spark, data_dir, fn_cost: float = 500.0, fp_cost: float = 5.0, out_dir: str | None = None):
    """The winner by rounded average precision, written as one JSON record and read back."""
    out = out_dir or fresh_workspace(spark, "best_model_metadata")
    log = evaluation.evaluation_report(scores(spark, data_dir), fn_cost, fp_cost)
    best = evaluation.best_model(log, run_order("label")).select(
        F.col("label").alias("best_model"), "pr_auc", "optimal_threshold", "fn_cost", "fp_cost")
    sinks.write_json_record(best, out)
    return spark.read.schema(best.schema).json(out)


# ------------------------------------------------------ approximate reports

def approx_amount_quantiles(spark, data_dir):
    return approximate.approx_amount_quantiles(transactions(spark, data_dir))


def approx_distinct_cards_by_hour(spark, data_dir):
    return approximate.approx_distinct_cards_by_hour(transactions(spark, data_dir))


def approx_score_sweep(spark, data_dir):
    return approximate.approx_score_sweep(scores(spark, data_dir))


def approx_amount_percentile(spark, data_dir):
    return approximate.approx_amount_percentile(transactions(spark, data_dir))


# ----------------------------------------------------------------- features

def feature_table(spark, data_dir):
    """The feature table computed from the valid transactions of a data folder."""
    return features.build_features(transactions(spark, data_dir))


def time_window_velocity(spark, data_dir):
    return features.time_window_velocity(transactions(spark, data_dir))


def card_velocity_features(spark, data_dir):
    return features.card_velocity_features(transactions(spark, data_dir))


def feature_class_means(spark, data_dir):
    return features.feature_class_means(feature_table(spark, data_dir))


def feature_table_preview(spark, data_dir):
    return features.feature_table_preview(feature_table(spark, data_dir))


def build_transaction_features(spark, data_dir, output_dir: str | None = None, table: str = "transaction_features"):
    """Build the feature table, write it as parquet (overwriting) and publish it as a table."""
    out = output_dir or workspace(spark, "tables", table)
    return publish_table(feature_table(spark, data_dir), out, table)


# ------------------------------------------------------- training and models

def chronological_split_summary(spark, data_dir, fraction: float = 0.8):
    feats = features.build_features(transactions(spark, data_dir), with_position=True)
    return training.split_summary(training.chronological_split(feats, fraction))


def _inputs(spark, data_dir):
    return prepare_inputs(spark, data_dir)


def model_feature_vectors(spark, data_dir):
    return training.feature_vectors(_inputs(spark, data_dir))


def scaler_statistics(spark, data_dir):
    return training.scaler_statistics(_inputs(spark, data_dir))


def class_weights(spark, data_dir):
    return training.class_weights(_inputs(spark, data_dir))


def undersample_majority(spark, data_dir, seed: int = 42):
    train = _inputs(spark, data_dir).filter(F.col("split") == "train")
    return under(train, seed).select("txn_id", F.col("class").cast("int").alias("class"))


def smote_oversample(spark, data_dir, k: int = 5, seed: int = 42):
    inputs = _inputs(spark, data_dir)
    arrays = training.fit_scaled_inputs(inputs.filter(F.col("split") == "train"), _train_stats(inputs))
    return smote(arrays, k, seed)


def approx_smote_neighbours(spark, data_dir, k: int = 5, seed: int = 42):
    inputs = _inputs(spark, data_dir)
    arrays = training.fit_scaled_inputs(inputs.filter(F.col("split") == "train"), _train_stats(inputs))
    return smote(arrays, k, seed, approximate=True)


def _train_one(spark, data_dir, label, imbalance):
    inputs = _inputs(spark, data_dir)
    model, _ = fit_run(inputs, label, imbalance)
    return score_test_split(model, inputs, label).select("txn_id", F.col("class").cast("int").alias("class"),
                                                    F.col("s").alias("fraud_prob"))


def train_logistic_regression(spark, data_dir, class_weight: bool = False):
    if class_weight:
        return _train_one(spark, data_dir, "LR_class_weight", "class_weight")
    return _train_one(spark, data_dir, "LR_no_handling", "none")


def train_random_forest(spark, data_dir):
    return _train_one(spark, data_dir, "RF_class_weight", "class_weight")


def train_boosted_trees(spark, data_dir):
    return _train_one(spark, data_dir, "XGB_class_weight", "class_weight")


def run_model_experiments(spark, data_dir):
    return run_experiments(spark, data_dir, fresh_workspace(spark, "experiments"))


def select_and_save_best_model(spark, data_dir):
    return metadata_frame(spark, ensure_bundle(spark, data_dir))


def caught_frauds(predictions):
    """One row: frauds of the test part, and those flagged at 0.5 and at the stored threshold."""
    frauds = predictions.filter((F.col("split") == "test") & (F.col("class") == 1))
    return frauds.agg(F.count(F.lit(1)).alias("frauds"), F.coalesce(F.sum("pred_05"), F.lit(0)).alias("caught_at_05"),
                      F.coalesce(F.sum("pred_optimal"), F.lit(0)).alias("caught_at_optimal"))


def score_transactions_batch(spark, data_dir, table: str = "model_predictions"):
    """Score every transaction with the saved best model, publish the predictions and report the frauds caught.

    The report (test frauds, and how many are caught at 0.5 and at the stored
    threshold) is logged and kept as a JSON record beside the predictions.
    """
    home = model_home(spark, data_dir)
    preds = publish_table(score_all(spark, data_dir, ensure_bundle(spark, data_dir)), f"{home}/predictions", table, ["split"])
    caught = caught_frauds(preds)
    sinks.write_json_record(caught, f"{home}/caught_frauds")
    logging.getLogger("riskloom.scoring").warning("test frauds=%s caught at 0.5=%s caught at the stored threshold=%s", *caught.first())
    return preds \
        .select("txn_id", "time_seconds", "hour_of_day", "amount", "amount_bucket", "is_night", "class",
                "split", "fraud_prob", "pred_05", "pred_optimal")


def retrain_on_later_period(spark, data_dir, out_dir: str | None = None):
    """How the saved best model and a retrained one do on a later labelled period; the better one is saved anew."""
    later = valid_transactions(read_table(spark, data_dir, LATER_TXNS))
    return retraining.retrain(transactions(spark, data_dir), later, ensure_bundle(spark, data_dir), out_dir or fresh_workspace(spark, "retrained"))


def tune_boosted_trees(spark, data_dir, depths: tuple[int, ...] = retraining.DEPTHS, out_dir: str | None = None):
    """Validation precision of the boosted model by tree depth, and the test precision of the best one."""
    return retraining.tune_boosted(_inputs(spark, data_dir), out_dir or fresh_workspace(spark, "tuned_trees"), depths)


# ------------------------------------------------ ingest, deliveries, reload

def validate_raw_transactions(spark, data_dir):
    return validation_report(read_table(spark, data_dir, CARD_TXNS))


SOURCE_PROPERTY = "riskloom.source"


def _stored_source(spark, table: str) -> str | None:
    """The content of captured transactions that a processed table was made from."""
    if not spark.catalog.tableExists(table):
        return None
    return next((r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if r.key == SOURCE_PROPERTY), None)


def _ingest(raw, clean, out: str, table: str, partition_by: list[str] | None = None):
    """Warn of nulls, quarantine invalid rows, publish what ``clean`` makes of the rest, and log its summary."""
    log = logging.getLogger("riskloom.ingest")
    for r in null_census(raw).collect():
        log.warning("column %s holds %d null or NaN values", r["column"], r["nulls"])
    sinks.write_parquet(quarantine(raw), f"{out}_quarantine")
    stored = sinks.publish_table(clean(raw), out, table, partition_by)
    s = ingest_summary(stored).first()
    log.warning("ingested rows=%s frauds=%s fraud_pct=%s legit=%s min_amount=%s max_amount=%s",
                s["rows"], s["frauds"], s["fraud_pct"], s["legit"], s["min_amount"], s["max_amount"])
    return stored


def ingest_raw_transactions(spark, data_dir, output_dir: str | None = None, table: str = "transactions_processed"):
    """Validate raw captured rows, quarantine bad ones, write the processed table by day and publish it."""
    source = table_identity(spark, data_dir, CARD_TXNS)
    raw = read_table(spark, data_dir, CARD_TXNS)
    require_columns(raw, REQUIRED_RAW, "card_txns")
    stored = _ingest(raw, valid_transactions, output_dir or workspace(spark, "tables", table), table, ["day"])
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{SOURCE_PROPERTY}' = '{source}')")
    return stored.select(PROCESSED_COLUMNS)


def ingest_unnumbered_csv(spark, csv_path: str, output_dir: str | None = None, table: str = "transactions_from_csv"):
    """Read headered CSV files of transactions without ids, number the valid ones and publish them in place of the old table."""
    raw = read_raw_csv(spark, csv_path).select(REQUIRED_RAW)
    return _ingest(raw, number_transactions, output_dir or workspace(spark, "tables", table), table)


def reload_transactions_table(spark, data_dir, output_dir: str | None = None, table: str = "transactions"):
    """Replace the typed warehouse table (ids restarting at 1) and verify it."""
    out = output_dir or workspace(spark, "tables", table)
    stored = sinks.publish_table(typed_transactions(transactions(spark, data_dir)), out, table)
    return verify_transactions(stored)


def load_csv_deliveries(spark, data_dir, staging_dir: str | None = None):
    """Parse delivered CSV lines once, keep rejected lines in quarantine, return accepted rows.

    The parsed lines are written once to ``staging_dir`` (one folder per
    outcome); accepted rows and the quarantine are read from there.
    """
    stage = staging_dir or fresh_workspace(spark, "deliveries")
    parsed = cd.parse_lines(read_table(spark, data_dir, TXN_CSV_LINES))
    outcome = F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    sinks.write_parquet(parsed.withColumn("outcome", outcome), f"{stage}/parsed", ["outcome"])
    staged = spark.read.parquet(f"{stage}/parsed")
    sinks.write_parquet(cd.rejected_lines(staged.filter(F.col("outcome") == "rejected")), f"{stage}/quarantine")
    return cd.accepted_lines(staged.filter(F.col("outcome") == "accepted"))


def csv_delivery_report(spark, data_dir):
    return cd.delivery_report(read_table(spark, data_dir, TXN_CSV_LINES))


def merge_delivered_transactions(spark, data_dir, output_dir: str | None = None, table: str = "transactions_processed"):
    """Upsert accepted delivered lines into the processed table by txn_id, rewriting only the days that change.

    The table is ingested first if it doesn't hold the present captured transactions.
    """
    out = output_dir or workspace(spark, "tables", table)
    if _stored_source(spark, table) != table_identity(spark, data_dir, CARD_TXNS):
        ingest_raw_transactions(spark, data_dir, output_dir, table)
    days = sinks.upsert_table(latest_deliveries(load_csv_deliveries(spark, data_dir)), out, table, "txn_id", "day")
    logging.getLogger("riskloom.ingest").warning("deliveries changed days %s of %s", days, table)
    return spark.table(table).select(PROCESSED_COLUMNS)


# ----------------------------------------------------------------- streaming

def _stream_dirs(spark, name):
    base = fresh_workspace(spark, "streams", name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_ingest_transactions(spark, data_dir):
    out, ckpt = _stream_dirs(spark, "ingest")
    return sj.stream_ingest(spark, table_path(data_dir, CARD_TXNS), out, ckpt)


def stream_card_hourly_activity(spark, data_dir, lateness_seconds: int = 25200):
    out, ckpt = _stream_dirs(spark, "card_hourly")
    return sj.stream_card_hourly_activity(spark, table_path(data_dir, CARD_TXNS), out, ckpt, lateness_seconds)


def stream_fraud_bursts(spark, data_dir, min_frauds: int = 2, lateness_seconds: int = 25200):
    out, ckpt = _stream_dirs(spark, "bursts")
    return sj.stream_fraud_bursts(spark, table_path(data_dir, CARD_TXNS), out, ckpt, min_frauds, lateness_seconds)


def stream_hourly_fraud_counts(spark, data_dir, lateness_seconds: int = 25200):
    out, ckpt = _stream_dirs(spark, "hourly")
    return sj.stream_hourly_fraud_counts(spark, table_path(data_dir, CARD_TXNS), out, ckpt, lateness_seconds)


def stream_latest_scores(spark, data_dir, lateness_seconds: int = 7260):
    out, ckpt = _stream_dirs(spark, "latest_scores")
    return sj.stream_latest_scores(spark, table_path(data_dir, SCORE_EVENTS), out, ckpt, lateness_seconds)


def stream_fraud_alerts(spark, data_dir):
    """Alerts for transactions with a high score, raised when both have arrived."""
    out, ckpt = _stream_dirs(spark, "alerts")
    return alerts.stream_fraud_alerts(spark, table_path(data_dir, CARD_TXNS), table_path(data_dir, SCORE_EVENTS), out, ckpt)


def stream_score_transactions(spark, data_dir):
    """Score captured transactions with the saved best model as they arrive."""
    out, ckpt = _stream_dirs(spark, "scoring")
    return scoring.stream_score(spark, table_path(data_dir, CARD_TXNS), ensure_bundle(spark, data_dir), out, ckpt)


# ------------------------------------------------------ refresh and pipeline

def incremental_feature_refresh(spark, data_dir, home: str | None = None):
    """Velocity features maintained day batch by day batch with persisted carry-over."""
    return refresh(spark, read_table(spark, data_dir, CARD_TXNS), home or fresh_workspace(spark, "incremental"))


def end_to_end_refresh(spark, data_dir, run_dir: str | None = None):
    """Ingest, CSV merge, features, training, scoring and reports, resumable by stage."""
    return run_pipeline(spark, data_dir, run_dir or fresh_workspace(spark, "pipeline"))
