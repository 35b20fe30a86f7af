"""Builders for small raw tables written by the tests themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [T.StructField("txn_id", T.LongType()), T.StructField("card_id", T.LongType()),
     T.StructField("Time", T.DoubleType())]
    + [T.StructField(f"V{i}", T.DoubleType()) for i in range(1, 29)]
    + [T.StructField("Amount", T.DoubleType()), T.StructField("Class", T.IntegerType())])


def raw_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw card transactions; unspecified V values are 0 and card 1."""
    out = []
    for i, r in enumerate(rows):
        vals = [r.get("txn_id", i), r.get("card_id", 1), r.get("Time")]
        vals += [r.get(f"V{k}", 0.0) for k in range(1, 29)]
        vals += [r.get("Amount"), r.get("Class", 0)]
        out.append(tuple(vals))
    return spark.createDataFrame(out, RAW_SCHEMA)


def scored(spark: SparkSession, labels: list[int], scores: list[float], label: str = "m") -> DataFrame:
    return spark.createDataFrame(
        [(label, i, c, float(s)) for i, (c, s) in enumerate(zip(labels, scores))],
        "label string, txn_id long, class int, s double")
