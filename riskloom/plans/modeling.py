"""Training, model selection and batch scoring jobs.

``prepare_inputs`` builds the feature table, the chronological split and the
39 filled model inputs once and writes them below the shared checkpoint
folder, so every fit reads a short plan. ``run_experiments`` trains the six
configurations, logs their test metrics, writes a sweep per model and saves
the winner as a bundle (pipeline model with its scaling, plus metadata with
the learned operating threshold). The runs don't depend on each other and are
trained side by side: boosting is a long row of short jobs that leave most of
a cluster idle, which the other runs then use.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import evaluation, training
from riskloom.operators.features import build_features
from riskloom.operators.sampling import smote, undersample_majority
from riskloom.session import workspace
from riskloom.sources import sinks
from riskloom.sources.scores import run_order
from riskloom.sources.tables import CARD_TXNS, path_exists, read_table, table_identity
from riskloom.sources.transactions import valid_transactions

RUNS = [
    ("LR_no_handling", "none"),
    ("LR_class_weight", "class_weight"),
    ("LR_SMOTE", "smote"),
    ("LR_undersample", "undersample"),
    ("RF_class_weight", "class_weight"),
    ("XGB_class_weight", "class_weight"),
]
LOG_COLUMNS = [
    "label", "imbalance", "pr_auc", "f1_at_05", "f1_optimal", "optimal_threshold", "cost_at_05",
    "cost_at_optimal_t", "min_cost", "cost_opt_threshold", "tp_default", "fp_default", "fn_default",
    "tn_default", "tp_optimal", "fp_optimal", "fn_optimal", "tn_optimal", "fn_cost", "fp_cost", "train_time_s",
]
FALLBACK_THRESHOLD = 0.46


def model_home(spark: SparkSession, data_dir: str) -> str:
    """Folder holding the models trained on the transactions as they are now; new data gets a new folder."""
    return workspace(spark, "models", table_identity(spark, data_dir, CARD_TXNS))


def inputs_path(spark: SparkSession, data_dir: str, fraction: float = training.TRAIN_FRACTION) -> str:
    """Where the model inputs made from the present transactions are kept."""
    return workspace(spark, "inputs", table_identity(spark, data_dir, CARD_TXNS), f"frac_{fraction}")


def prepare_inputs(spark: SparkSession, data_dir: str, fraction: float = training.TRAIN_FRACTION,
                   features: DataFrame | None = None) -> DataFrame:
    """Feature table + split + filled inputs, written once and read back.

    ``features`` (a feature table with ``pos``) replaces the one built from
    the data folder's transactions; its inputs are then not cached.
    """
    if features is not None:
        return inputs_of(training.chronological_split(features, fraction))
    path = inputs_path(spark, data_dir, fraction)
    if path_exists(spark, path):
        return spark.read.parquet(path)
    txns = valid_transactions(read_table(spark, data_dir, CARD_TXNS))
    feats = build_features(txns, with_position=True)
    out = inputs_of(training.chronological_split(feats, fraction, n=txns.count()))
    tmp = f"{path}.{uuid.uuid4().hex[:8]}.tmp"
    sinks.write_parquet(out, tmp)
    # Publish by rename so a reader never sees a half-written folder.
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(tmp)
    fs = src.getFileSystem(conf)
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(path)):
        fs.rename(src, jvm.org.apache.hadoop.fs.Path(path))
    return spark.read.parquet(path)


def inputs_of(split: DataFrame) -> DataFrame:
    """The filled model inputs of a feature table with ``split``, beside the columns that reports need."""
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in training.MODEL_FEATURES]
    return split.select("txn_id", "split", "class", "time_seconds", "hour_of_day", "amount", "amount_bucket",
                        F.col("is_night").alias("is_night_flag"), *cols)


def _train_stats(inputs: DataFrame) -> list:
    return [r.asDict() for r in training.scaler_statistics(inputs).collect()]


def fit_run(inputs: DataFrame, label: str, imbalance: str, stats: list | None = None, seed: int = 42,
            forest_trees: int = 200, boost_rounds: int = 300) -> tuple[PipelineModel, float]:
    """Fit one configuration on the training rows; returns (model, seconds incl. resampling)."""
    train = inputs.filter(F.col("split") == "train")
    stats = stats if stats is not None else _train_stats(inputs)
    t0 = time.time()
    if label.startswith("LR"):
        if imbalance == "smote":
            arrays = training.fit_scaled_inputs(train, stats)
            aug = smote(arrays, k=5, seed=seed)
            rows = training.rows_from_arrays(aug).drop("features")
            for c in training.MODEL_FEATURES:
                rows = rows.withColumnRenamed(c, f"z_{c}")
            rows = rows.withColumn("w", F.lit(1.0))
            n = rows.count()
            lr_pipe = training.logistic_pipeline(stats, float(n))
            assembler, lr = lr_pipe.getStages()[1], lr_pipe.getStages()[2]
            lr_model = lr.fit(assembler.transform(rows))
            model = PipelineModel(stages=[training.scaling_stage(stats), assembler, lr_model])
        else:
            if imbalance == "undersample":
                train = undersample_majority(train, seed=seed)
            weighted = training.with_weights(train, "balanced" if imbalance == "class_weight" else None)
            sw = weighted.agg(F.sum("w")).first()[0] or 1.0
            model = training.logistic_pipeline(stats, float(sw)).fit(weighted)
    elif label.startswith("RF"):
        model = training.forest_pipeline(num_trees=forest_trees, seed=seed).fit(training.with_weights(train, "balanced"))
    else:
        model = training.boosted_pipeline(rounds=boost_rounds, seed=seed).fit(training.with_weights(train, "positive"))
    return model, max(time.time() - t0, 1e-6)


def score_test_split(model: PipelineModel, inputs: DataFrame, label: str) -> DataFrame:
    test = inputs.filter(F.col("split") == "test")
    return training.score(model, test).select(F.lit(label).alias("label"), "txn_id", "class",
                                              F.col("fraud_prob").alias("s"))


def run_experiments(spark: SparkSession, data_dir: str, out_dir: str | None = None, runs=RUNS,
                    fn_cost: float = 500.0, fp_cost: float = 5.0, features: DataFrame | None = None) -> DataFrame:
    """Train every run, write the log, sweeps and the best bundle; return the log."""
    out = out_dir or model_home(spark, data_dir)
    inputs = prepare_inputs(spark, data_dir, features=features)
    stats = _train_stats(inputs)

    def run(label: str, imbalance: str) -> tuple[str, str, float]:
        model, secs = fit_run(inputs, label, imbalance, stats)
        model.write().overwrite().save(f"{out}/runs/{label}")
        sinks.write_parquet(score_test_split(PipelineModel.load(f"{out}/runs/{label}"), inputs, label), f"{out}/scores/{label}")
        return label, imbalance, float(secs)

    tag = f"experiments-{uuid.uuid4().hex}"
    spark.addTag(tag)
    try:
        with ThreadPoolExecutor(len(runs)) as pool:
            started = [pool.submit(inheritable_thread_target(spark)(run), *r) for r in runs]
            try:
                for done in as_completed(started):
                    done.result()
            except Exception:
                spark.interruptTag(tag)  # without one of the runs there is no result, so the others can stop
                raise
    finally:
        spark.removeTag(tag)
    rows = [r.result() for r in started]
    scored = spark.read.parquet(*[f"{out}/scores/{label}" for label, _ in runs])
    meta = spark.createDataFrame(rows, "label string, imbalance_run string, train_time_s double")
    report = evaluation.evaluation_report(scored, fn_cost, fp_cost).drop("imbalance")
    log = report.join(F.broadcast(meta), "label").withColumnRenamed("imbalance_run", "imbalance") \
        .orderBy(run_order("label")).select(*LOG_COLUMNS)
    sinks.write_csv(log.coalesce(1), f"{out}/experiment_log")
    sinks.write_csv(evaluation.threshold_sweep(scored, fn_cost, fp_cost), f"{out}/threshold_sweeps", ["label"])
    best = log.orderBy(F.desc_nulls_last("pr_auc"), run_order("label")).first()
    save_bundle(spark, PipelineModel.load(f"{out}/runs/{best['label']}"), f"{out}/best_model", best["label"], best["pr_auc"],
                best["optimal_threshold"], fn_cost, fp_cost, inputs.select("amount"))
    return spark.read.option("header", True).schema(log.schema).csv(f"{out}/experiment_log")


def save_bundle(spark: SparkSession, model: PipelineModel, path: str, label: str, pr_auc, threshold,
                fn_cost: float, fp_cost: float, amounts: DataFrame | None = None) -> None:
    """Save the pipeline model and one JSON metadata record next to it.

    ``amounts``, the transaction amounts behind the model's inputs, are kept
    as counts; live scoring needs them to place amounts that arrive later.
    """
    model.write().overwrite().save(f"{path}/model")
    if amounts is not None:
        sinks.write_parquet(amounts.groupBy("amount").agg(F.count(F.lit(1)).alias("n_at")), f"{path}/amounts")
        sinks.write_json_record(amounts.agg(F.avg("amount").alias("mean"), F.stddev_samp("amount").alias("deviation")), f"{path}/amount_statistics")
    meta = spark.createDataFrame(
        [(label, float(pr_auc) if pr_auc is not None else None, training.MODEL_FEATURES, float(fn_cost),
          float(fp_cost), float(threshold) if threshold is not None else None)],
        "best_model string, pr_auc double, feature_cols array<string>, fn_cost double, fp_cost double, "
        "optimal_threshold double")
    sinks.write_json_record(meta, f"{path}/metadata")


def load_bundle(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    model = PipelineModel.load(f"{path}/model")
    meta = spark.read.json(f"{path}/metadata").first().asDict()
    return model, meta


def load_known_amounts(spark: SparkSession, path: str) -> tuple[DataFrame, float | None, float | None]:
    """The counted amounts of a bundle, their mean and sample deviation."""
    stats = spark.read.schema("mean double, deviation double").json(f"{path}/amount_statistics").first()
    return spark.read.parquet(f"{path}/amounts"), stats.mean, stats.deviation


def ensure_bundle(spark: SparkSession, data_dir: str) -> str:
    """Path of the saved best-model bundle, training the runs first if none is saved."""
    home = model_home(spark, data_dir)
    path = f"{home}/best_model"
    # The metadata is written last, so a bundle that has it is whole; an error in reading it is not hidden.
    if not all(path_exists(spark, f"{path}/{part}/_SUCCESS") for part in ("amounts", "metadata")):
        run_experiments(spark, data_dir, home)
    return path


def score_all(spark: SparkSession, data_dir: str, bundle_path: str, features: DataFrame | None = None) -> DataFrame:
    """Score every valid transaction, train and test, with a saved bundle."""
    model, meta = load_bundle(spark, bundle_path)
    thr = meta.get("optimal_threshold")
    thr = FALLBACK_THRESHOLD if thr is None else float(thr)
    inputs = prepare_inputs(spark, data_dir, features=features)
    scored = training.score(model, inputs)
    return scored.select(
        "txn_id", "time_seconds", "hour_of_day", "amount", "amount_bucket",
        F.col("is_night_flag").cast("int").alias("is_night"), F.col("class").cast("int").alias("class"), "split",
        F.round("fraud_prob", 6).alias("fraud_prob"),
        (F.col("fraud_prob") >= 0.5).cast("int").alias("pred_05"),
        (F.col("fraud_prob") >= F.lit(thr)).cast("int").alias("pred_optimal"))


def metadata_frame(spark: SparkSession, bundle_path: str) -> DataFrame:
    return spark.read.json(f"{bundle_path}/metadata").select(
        "best_model", "pr_auc", "feature_cols", "fn_cost", "fp_cost", "optimal_threshold")

