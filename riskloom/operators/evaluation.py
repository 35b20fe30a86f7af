"""Scoring quality: confusion cells, sweeps, average precision, optima.

Inputs are scored rows with a label column (the model), ``class`` and the
score ``s``; every operator evaluates all models in one job by grouping on
the label. A threshold ``t`` flags a row when ``s >= t``; costs are
``fn * fn_cost + fp * fp_cost``.

The 200-point sweep never compares every row with every threshold: each
score is mapped once to the number of grid points at or below it (a binary
search over the sorted grid), rows are counted per (label, bin, class), and a
reverse running sum over the at most 201 bins gives the cells at every point.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import count_if
from riskloom.functions.grid import THRESHOLD_GRID, grid_frame
from riskloom.operators.ordering import prefix_sums, range_slices
from riskloom.sources.scores import imbalance_of

DEFAULT_FN_COST = 500.0
DEFAULT_FP_COST = 5.0
DEFAULT_OPERATING_THRESHOLD = 0.46


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    den = 2 * tp + fp + fn
    return F.when(den > 0, 2.0 * tp / den).otherwise(F.lit(0.0))


def _cost(fn: Column, fp: Column, fn_cost: float, fp_cost: float) -> Column:
    return fn * F.lit(float(fn_cost)) + fp * F.lit(float(fp_cost))


def confusion_cells(scored: DataFrame, t: float | Column, group_cols: list[str] | None = None) -> DataFrame:
    """tp, fp, fn, tn at threshold ``t`` per group (always all four cells)."""
    groups = list(group_cols or [])
    thr = t if isinstance(t, Column) else F.lit(float(t))
    flag = F.col("s") >= thr
    fraud = F.col("class") == 1
    return scored.groupBy(*groups).agg(
        count_if(flag & fraud).alias("tp"), count_if(flag & ~fraud).alias("fp"),
        count_if(~flag & fraud).alias("fn"), count_if(~flag & ~fraud).alias("tn"))


def confusion_at_threshold(scored: DataFrame, t: float = 0.5, fn_cost: float = DEFAULT_FN_COST,
                           fp_cost: float = DEFAULT_FP_COST) -> DataFrame:
    """Per label: cells, F1 and cost at ``t`` (unrounded)."""
    c = confusion_cells(scored, t, ["label"])
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return c.select("label", "tp", "fp", "fn", "tn", _f1(tp, fp, fn).alias("f1"),
                    _cost(fn, fp, fn_cost, fp_cost).alias("total_cost")).orderBy("label")


def grid_bins(scored: DataFrame, grid: list[float] | None = None) -> DataFrame:
    """Add ``bin`` = number of grid points ``<= s`` (0..len(grid))."""
    pts = THRESHOLD_GRID if grid is None else grid
    splits = [float("-inf"), *pts, float("inf")]
    b = Bucketizer(splits=splits, inputCol="s", outputCol="_bin_d", handleInvalid="keep")
    return b.transform(scored).withColumn("bin", F.col("_bin_d").cast("int")).drop("_bin_d")


def sweep_counts(scored: DataFrame, grid: list[float] | None = None) -> DataFrame:
    """Cells at every grid point per label: label, grid_index, threshold_raw, tp, fp, fn, tn."""
    pts = THRESHOLD_GRID if grid is None else grid
    spark = scored.sparkSession
    binned = grid_bins(scored.select("label", "class", "s"), pts)
    per_bin = binned.groupBy("label", "bin").agg(
        count_if(F.col("class") == 1).alias("_f"), count_if(F.col("class") == 0).alias("_l"))
    totals = per_bin.groupBy("label").agg(F.sum("_f").alias("_P"), F.sum("_l").alias("_N"))
    g = grid_frame(spark, pts)
    # Labels x grid points: a small frame (200 rows per model).
    frame = totals.crossJoin(F.broadcast(g))
    # Grid point i flags rows whose bin is at least i + 1.
    at_point = per_bin.select("label", (F.col("bin") - 1).alias("grid_index"), "_f", "_l")
    j = frame.join(at_point, ["label", "grid_index"], "left").select(
        "label", "grid_index", "threshold_raw", "_P", "_N",
        F.coalesce(F.col("_f"), F.lit(0)).alias("_f"), F.coalesce(F.col("_l"), F.lit(0)).alias("_l"))
    w = Window.partitionBy("label").orderBy(F.desc("grid_index")).rowsBetween(Window.unboundedPreceding, 0)
    out = j.select("label", "grid_index", "threshold_raw",
                   F.sum("_f").over(w).cast("bigint").alias("tp"),
                   F.sum("_l").over(w).cast("bigint").alias("fp"), "_P", "_N")
    return out.select("label", "grid_index", "threshold_raw", "tp", "fp",
                      (F.col("_P") - F.col("tp")).cast("bigint").alias("fn"),
                      (F.col("_N") - F.col("fp")).cast("bigint").alias("tn"))


def threshold_sweep(scored: DataFrame, fn_cost: float = DEFAULT_FN_COST, fp_cost: float = DEFAULT_FP_COST,
                    grid: list[float] | None = None) -> DataFrame:
    """The 200-point sweep per label; undefined ratios are 0."""
    c = sweep_counts(scored, grid)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    prec = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    rec = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0))
    c = c.withColumn("_p", prec).withColumn("_r", rec)
    f1 = F.when(F.col("_p") + F.col("_r") > 0,
                2 * F.col("_p") * F.col("_r") / (F.col("_p") + F.col("_r"))).otherwise(F.lit(0.0))
    return c.select(
        "label", F.round("threshold_raw", 4).alias("threshold"),
        F.round("_p", 4).alias("precision"), F.round("_r", 4).alias("recall"), F.round(f1, 4).alias("f1"),
        "tp", "fp", "fn", "tn",
        F.round(_cost(fn, fp, fn_cost, fp_cost), 2).alias("total_cost"),
        F.round(F.col("_r") * 100, 2).alias("fraud_caught_pct"),
    ).orderBy("label", "threshold")


def optimal_thresholds(scored: DataFrame, fn_cost: float = DEFAULT_FN_COST, fp_cost: float = DEFAULT_FP_COST,
                       grid: list[float] | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Per label: grid point of highest F1 and of least cost, lowest point on ties."""
    c = counts if counts is not None else sweep_counts(scored, grid)
    c = c.withColumn("_f1", _f1(F.col("tp"), F.col("fp"), F.col("fn"))) \
         .withColumn("_cost", _cost(F.col("fn"), F.col("fp"), fn_cost, fp_cost))
    return c.groupBy("label").agg(
        F.min_by(F.struct("threshold_raw", "_f1", "tp", "fp", "fn", "tn"),
                 F.struct(-F.col("_f1"), F.col("threshold_raw"))).alias("_best_f1"),
        F.min_by(F.struct("threshold_raw", "_cost"),
                 F.struct(F.col("_cost"), F.col("threshold_raw"))).alias("_best_cost"),
    ).select(
        "label",
        F.col("_best_f1.threshold_raw").alias("f1_threshold"), F.col("_best_f1._f1").alias("best_f1"),
        F.col("_best_cost.threshold_raw").alias("cost_threshold"), F.col("_best_cost._cost").alias("min_cost"),
        F.col("_best_f1.tp").alias("tp_optimal"), F.col("_best_f1.fp").alias("fp_optimal"),
        F.col("_best_f1.fn").alias("fn_optimal"), F.col("_best_f1.tn").alias("tn_optimal"),
    )


def average_precision(scored: DataFrame) -> DataFrame:
    """Step-wise average precision per label: label, pr_auc, n_rows, n_fraud.

    ``sum over distinct scores v (descending) of (fraud at v / P) * precision(v)``
    where precision counts rows with ``s >= v``. Rows are reduced to one per
    (label, distinct score) first; running totals then go slice by slice over
    ``-s``. Slices hold about equally many scores, since most scores of a
    rare class lie close to 0.
    """
    per_score = scored.groupBy("label", "s").agg(
        count_if(F.col("class") == 1).alias("fr"), F.count(F.lit(1)).alias("nr"))
    per_score = range_slices(per_score.withColumn("_neg", -F.col("s")), ["label", "_neg"])
    cum = prefix_sums(per_score, "_neg", ["fr", "nr"], F.col("_slice"), ["label"], inclusive=True)
    contrib = cum.select("label", "fr", "nr", (F.col("fr") * (F.col("fr_cum") / F.col("nr_cum"))).alias("_c"))
    agg = contrib.groupBy("label").agg(
        F.sum("_c").alias("_num"), F.sum("fr").cast("bigint").alias("n_fraud"),
        F.sum("nr").cast("bigint").alias("n_rows"))
    return agg.select("label", F.when(F.col("n_fraud") > 0, F.col("_num") / F.col("n_fraud")).alias("pr_auc"),
                      "n_rows", "n_fraud").orderBy("label")


def evaluation_report(scored: DataFrame, fn_cost: float = DEFAULT_FN_COST, fp_cost: float = DEFAULT_FP_COST,
                      default_threshold: float = 0.5) -> DataFrame:
    """One experiment-log row per label: AP, F1s, costs and cells at 0.5 and at the optima.

    ``cost_at_optimal_t`` is the cost at the F1-optimal threshold; ``min_cost``
    and ``cost_opt_threshold`` come from the cost search. The three passes
    read one materialised ``(label, class, s)`` projection.
    """
    from riskloom.session import materialize

    scored = materialize(scored.select("label", "class", "s"), "evaluation_input")
    ap = average_precision(scored).select("label", "pr_auc")
    opt = optimal_thresholds(scored, fn_cost, fp_cost)
    d = confusion_cells(scored, default_threshold, ["label"]).select(
        "label", F.col("tp").alias("tp_default"), F.col("fp").alias("fp_default"),
        F.col("fn").alias("fn_default"), F.col("tn").alias("tn_default"))
    j = ap.join(opt, "label").join(d, "label")
    return j.select(
        "label",
        F.round("pr_auc", 4).alias("pr_auc"),
        F.round(_f1(F.col("tp_default"), F.col("fp_default"), F.col("fn_default")), 4).alias("f1_at_05"),
        F.round("best_f1", 4).alias("f1_optimal"),
        F.round("f1_threshold", 4).alias("optimal_threshold"),
        F.round(_cost(F.col("fn_default"), F.col("fp_default"), fn_cost, fp_cost), 2).alias("cost_at_05"),
        F.round(_cost(F.col("fn_optimal"), F.col("fp_optimal"), fn_cost, fp_cost), 2).alias("cost_at_optimal_t"),
        F.round("min_cost", 2).alias("min_cost"),
        F.round("cost_threshold", 4).alias("cost_opt_threshold"),
        "tp_default", "fp_default", "fn_default", "tn_default",
        "tp_optimal", "fp_optimal", "fn_optimal", "tn_optimal",
        F.lit(float(fn_cost)).alias("fn_cost"), F.lit(float(fp_cost)).alias("fp_cost"),
        imbalance_of("label").alias("imbalance"),
    )


def best_model(report: DataFrame, order_col: Column) -> DataFrame:
    """The row of highest rounded ``pr_auc``; the earlier run wins ties."""
    return report.orderBy(F.desc_nulls_last(F.round("pr_auc", 4)), order_col, "label").limit(1)
