"""The scoring-service log: current score per transaction and model.

``score_events`` holds one row per scoring event with an array of
``(model_label, fraud_prob)`` answers. Events may be re-sent identically,
arrive late, or be superseded by a later re-score; the current score of a
``(txn_id, model_label)`` pair is the one from the event with the latest
``score_time`` that carries the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import amount_tier

# Model labels in run order; other labels sort after these, by label.
RUN_ORDER = [
    "LR_no_handling", "LR_class_weight", "LR_SMOTE", "LR_undersample",
    "RF_class_weight", "XGB_class_weight",
]
DEFAULT_MODEL = "RF_class_weight"

IMBALANCE_BY_LABEL = {
    "LR_no_handling": "none",
    "LR_class_weight": "class_weight",
    "LR_SMOTE": "smote",
    "LR_undersample": "undersample",
    "RF_class_weight": "class_weight",
    "XGB_class_weight": "class_weight",
}


def run_order(label_col: str = "label"):
    """Sort key placing known labels in run order, then others."""
    expr = F.lit(len(RUN_ORDER))
    for i, name in reversed(list(enumerate(RUN_ORDER))):
        expr = F.when(F.col(label_col) == name, F.lit(i)).otherwise(expr)
    return expr


def imbalance_of(label_col: str = "label"):
    expr = F.lit(None).cast("string")
    for name, kind in IMBALANCE_BY_LABEL.items():
        expr = F.when(F.col(label_col) == name, F.lit(kind)).otherwise(expr)
    return expr


def score_entries(events: DataFrame, model: str | None = None) -> DataFrame:
    """One row per answer: txn_id, score_time, model_label, fraud_prob."""
    e = events.select("txn_id", "score_time", F.explode("model_scores").alias("m"))
    e = e.select("txn_id", "score_time",
                 F.col("m.model_label").alias("model_label"),
                 F.col("m.fraud_prob").alias("fraud_prob"))
    if model is not None:
        e = e.filter(F.col("model_label") == model)
    return e


def current_scores(events: DataFrame, model: str | None = None, with_events: bool = False) -> DataFrame:
    """Current (txn_id, model_label) scores from the latest carrying event.

    ``fraud_prob`` is that event's value and may be NULL. The aggregate is
    planned partial-then-final, so re-sent copies collapse before the
    shuffle. With ``with_events`` the number of distinct event times that
    carried the pair is added as ``n_events``.
    """
    e = score_entries(events, model)
    # Two plain values, which can be aggregated by hash; a struct would need a sort.
    aggs = [F.max_by("fraud_prob", "score_time").alias("fraud_prob"), F.max("score_time").alias("score_time")]
    if with_events:
        aggs.append(F.count_distinct("score_time").alias("n_events"))
    out = e.groupBy("txn_id", "model_label").agg(*aggs)
    cols = ["txn_id", "model_label", "fraud_prob", "score_time"]
    if with_events:
        cols.append("n_events")
    return out.select(*cols)


def scored_rows(valid: DataFrame, events: DataFrame, model: str | None = None) -> DataFrame:
    """Valid transactions with a non-NULL current score.

    Columns: label, txn_id, class, amount, time_seconds, hour_of_day,
    amount_bucket, is_night, s, card_id. With ``model`` only that label is kept.
    """
    cur = (current_scores(events, model)
           .filter(F.col("fraud_prob").isNotNull())
           .select("txn_id", F.col("model_label").alias("label"), F.col("fraud_prob").alias("s")))
    txns = valid.select("txn_id", "card_id", "class", "amount", "time_seconds", "hour_of_day")
    out = cur.join(txns, "txn_id")
    return out.select(
        "label", "txn_id", "class", "amount", "time_seconds", "hour_of_day",
        amount_tier("amount").alias("amount_bucket"),
        F.col("hour_of_day").between(0, 5).cast("int").alias("is_night"),
        "s", "card_id",
    )
