"""Model inputs, chronological split, imbalance handling and classifiers.

Models are ``pyspark.ml`` pipelines: logistic regression on inputs standardised
by training mean and population deviation (the scaling is a pipeline stage,
so a saved model always scales what it scores), a class-weighted random
forest and class-weighted gradient-boosted trees. Only counts and model
parameters reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import count_if
from riskloom.sources.transactions import V_COLUMNS

MODEL_FEATURES = [
    *V_COLUMNS, "amount_log", "amount_zscore", "amount_percentile", "is_night", "is_business_hours",
    "txn_count_last_1hr", "txn_count_last_24hr", "amount_sum_last_1hr", "avg_amount_last_1hr",
    "amount_vs_1hr_avg", "seconds_since_last_txn",
]
TRAIN_FRACTION = 0.8


def chronological_split(features: DataFrame, fraction: float = TRAIN_FRACTION, n: int | None = None) -> DataFrame:
    """Tag rows ``train`` (the first ``floor(fraction * n)`` in time order) or ``test``.

    ``features`` must carry ``pos`` (see ``build_features(with_position=True)``).
    Pass ``n`` when the row count is already known; otherwise it is a
    one-row aggregate, broadcast to every row.
    """
    if n is not None:
        cut = F.floor(F.lit(int(n)) * F.lit(float(fraction)))
        return features.withColumn("split", F.when(F.col("pos") < cut, F.lit("train")).otherwise(F.lit("test")))
    cnt = features.agg(F.count(F.lit(1)).alias("_n"))
    cut = F.floor(F.col("_n") * F.lit(float(fraction)))
    return features.crossJoin(F.broadcast(cnt)) \
        .withColumn("split", F.when(F.col("pos") < cut, F.lit("train")).otherwise(F.lit("test"))).drop("_n")


def split_summary(split: DataFrame) -> DataFrame:
    """Rows, frauds, fraud % (3 dp) and time range per split, train first."""
    out = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), count_if(F.col("class") == 1).alias("frauds"),
        F.round(F.avg("class") * 100, 3).alias("fraud_pct"),
        F.min("time_seconds").alias("min_time"), F.max("time_seconds").alias("max_time"))
    return out.orderBy(F.col("split") != "train")


def feature_vectors(inputs: DataFrame) -> DataFrame:
    """txn_id, split, label and the 39 inputs as ``array<double>`` in model order."""
    return inputs.select("txn_id", "split", F.col("class").alias("label"),
                         F.array(*[F.col(c) for c in MODEL_FEATURES]).alias("features"))


def scaler_statistics(inputs: DataFrame) -> DataFrame:
    """Per input: training mean and population standard deviation (one aggregate)."""
    train = inputs.filter(F.col("split") == "train")
    aggs = []
    for c in MODEL_FEATURES:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    wide = train.agg(*aggs)
    stack = ", ".join(f"{i}, '{c}', `m_{c}`, `s_{c}`" for i, c in enumerate(MODEL_FEATURES, 1))
    return wide.selectExpr(f"stack({len(MODEL_FEATURES)}, {stack}) as (position, feature, mean, std)") \
        .select(F.col("position").cast("int"), "feature", "mean", "std").orderBy("position")


def class_weights(split: DataFrame) -> DataFrame:
    """Balanced weight ``n / (2 n_class)`` per class and the boosting weight ``n_legit / n_fraud``."""
    train = split.filter(F.col("split") == "train")
    per = train.groupBy("class").agg(F.count(F.lit(1)).alias("train_rows"))
    tot = train.agg(F.count(F.lit(1)).alias("_n"), count_if(F.col("class") == 0).alias("_l"),
                    count_if(F.col("class") == 1).alias("_f"))
    return per.crossJoin(F.broadcast(tot)).select(
        "class", "train_rows", (F.col("_n") / (2.0 * F.col("train_rows"))).alias("balanced_weight"),
        F.when(F.col("_f") > 0, F.col("_l") / F.col("_f")).alias("pos_weight")).orderBy("class")


def scaling_stage(stats_rows: list, out_prefix: str = "z_") -> SQLTransformer:
    """A pipeline stage standardising each input; a zero deviation scales to 0."""
    exprs = []
    for r in stats_rows:
        c, m, s = r["feature"], float(r["mean"] or 0.0), float(r["std"] or 0.0)
        expr = f"CAST(0.0 AS DOUBLE)" if s == 0.0 else f"(`{c}` - ({m!r})) / ({s!r})"
        exprs.append(f"{expr} AS `{out_prefix}{c}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def with_weights(train: DataFrame, kind: str | None) -> DataFrame:
    """Add ``w``: balanced class weights, the positive weight ``n_legit/n_fraud``, or 1."""
    if kind is None:
        return train.withColumn("w", F.lit(1.0))
    tot = train.agg(F.count(F.lit(1)).alias("_n"), count_if(F.col("class") == 0).alias("_l"),
                    count_if(F.col("class") == 1).alias("_f"))
    t = train.crossJoin(F.broadcast(tot))
    if kind == "balanced":
        w = F.when(F.col("class") == 1, F.col("_n") / (2.0 * F.col("_f"))).otherwise(F.col("_n") / (2.0 * F.col("_l")))
    elif kind == "positive":
        w = F.when(F.col("class") == 1, F.col("_l") / F.col("_f")).otherwise(F.lit(1.0))
    else:
        raise ValueError(f"unknown weighting {kind!r}")
    return t.withColumn("w", w.cast("double")).drop("_n", "_l", "_f")


def logistic_pipeline(stats_rows: list, sum_weights: float, max_iter: int = 1000) -> Pipeline:
    """L2 logistic regression with C = 1 on standardised inputs (L-BFGS, tolerance 1e-4).

    A penalty ``C = 1`` on the summed loss equals ``regParam = 1 / sum(w)`` on
    Spark's weighted mean loss.
    """
    scaled = [f"z_{c}" for c in MODEL_FEATURES]
    lr = LogisticRegression(featuresCol="vec", labelCol="class", weightCol="w", maxIter=max_iter,
                            regParam=1.0 / max(sum_weights, 1.0), elasticNetParam=0.0,
                            standardization=False, tol=1e-4)
    return Pipeline(stages=[scaling_stage(stats_rows), VectorAssembler(inputCols=scaled, outputCol="vec"), lr])


def forest_pipeline(num_trees: int = 200, max_depth: int = 30, seed: int = 42) -> Pipeline:
    """Class-weighted random forest on unscaled inputs: Gini, sqrt(features) per split."""
    rf = RandomForestClassifier(featuresCol="vec", labelCol="class", weightCol="w", numTrees=num_trees,
                                maxDepth=max_depth, impurity="gini", featureSubsetStrategy="sqrt",
                                seed=seed, cacheNodeIds=True, checkpointInterval=10)
    return Pipeline(stages=[VectorAssembler(inputCols=MODEL_FEATURES, outputCol="vec"), rf])


def boosted_pipeline(rounds: int = 300, step: float = 0.05, max_depth: int = 6, seed: int = 42, validation_col: str | None = None) -> Pipeline:
    """Gradient-boosted trees with positive-class weighting.

    With ``validation_col``, rows where it is true are not fitted; trees are
    added until the loss on them falls by less than a hundredth.
    """
    # Node-id caching pays off for deep trees; at depth 6 re-walking the
    # tree is cheaper than maintaining the cached ids every round.
    gbt = GBTClassifier(featuresCol="vec", labelCol="class", weightCol="w", maxIter=rounds, stepSize=step,
                        maxDepth=max_depth, seed=seed, cacheNodeIds=False, checkpointInterval=10)
    if validation_col:
        gbt = gbt.setValidationIndicatorCol(validation_col)
    return Pipeline(stages=[VectorAssembler(inputCols=MODEL_FEATURES, outputCol="vec"), gbt])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``fraud_prob``, the model's probability of class 1."""
    out = model.transform(rows)
    return out.withColumn("fraud_prob", vector_to_array(F.col("probability"))[1])


def fit_scaled_inputs(train: DataFrame, stats_rows: list) -> DataFrame:
    """Training rows with the standardised inputs as an ``array<double>`` (for resampling)."""
    stage = scaling_stage(stats_rows)
    t = stage.transform(train)
    return t.select("txn_id", "class", F.array(*[F.col(f"z_{c}") for c in MODEL_FEATURES]).alias("features"))


def rows_from_arrays(arr: DataFrame) -> DataFrame:
    """Back from ``features`` arrays to the 39 named input columns."""
    return arr.select("*", *[F.col("features")[i].alias(c) for i, c in enumerate(MODEL_FEATURES)])
