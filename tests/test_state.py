"""Stored state follows the data: changed inputs, published versions, and edge values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.operators.profiling import fraud_feature_correlation
from riskloom.plans import jobs
from riskloom.sources.sinks import publish_table


def test_model_inputs_follow_a_changed_table(spark, sf0001, scratch):
    rows = spark.read.parquet(f"{sf0001}/card_txns.parquet")
    rows.filter("txn_id % 2 = 0").write.parquet(f"{scratch}/card_txns.parquet")
    first = jobs.model_feature_vectors(spark, scratch).count()
    rows.filter("txn_id % 2 = 1").write.mode("append").parquet(f"{scratch}/card_txns.parquet")
    assert jobs.model_feature_vectors(spark, scratch).count() > first


def test_a_published_table_leaves_earlier_results(spark, scratch):
    old = publish_table(spark.range(3), f"{scratch}/t", "published_twice")
    new = publish_table(spark.range(5), f"{scratch}/t", "published_twice")
    assert (old.count(), new.count(), spark.table("published_twice").count()) == (3, 5, 5)


def test_constant_columns_have_no_correlation(spark):
    rows = spark.createDataFrame([(1, 0.1, 0.7, float(i)) for i in range(11)], "class int, v1 double, v2 double, amount double")
    got = fraud_feature_correlation(rows.repartition(3), ["v1", "v2", "amount"]).collect()
    assert len(got) == 3 and all(r.corr is None and r.n_pairs == 11 for r in got)


def test_correlation_with_gaps_over_many_batches(spark):
    # Made-up fraud rows far from 0, with gaps in different rows of each column.
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 3)) @ rng.normal(size=(3, 3)) + 1e5
    x[rng.random(x.shape) < 0.2] = np.nan
    rows = spark.createDataFrame([(1, *map(float, r)) for r in x], "class int, v1 double, v2 double, amount double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    try:
        got = fraud_feature_correlation(rows.repartition(3), ["v1", "v2", "amount"]).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for r, (i, j) in zip(got, [(1, 0), (2, 0), (2, 1)]):
        both = x[~np.isnan(x[:, i] + x[:, j])]
        assert r.n_pairs == len(both) and r.corr == pytest.approx(np.corrcoef(both[:, i], both[:, j])[0, 1], abs=1e-9)


def test_drift_of_an_input_that_is_new(spark):
    # Made-up periods: v1 has no values in the earlier one and all of them in the later one.
    from riskloom.operators.drift import FEATURES, input_drift

    rows = spark.range(20).select(F.col("id").alias("txn_id"), *[F.col("id").cast("double").alias(c) for c in FEATURES])
    got = {r.feature: r for r in input_drift(rows.withColumn("v1", F.lit(None).cast("double")), rows).collect()}
    assert tuple(got["v1"])[1:] == (100.0, 0.0, None, 9.5, None)
    assert tuple(got["v2"])[1:] == (0.0, 0.0, 9.5, 9.5, 0.0)
