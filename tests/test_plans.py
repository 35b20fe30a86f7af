"""Plan checks: filters reach the scan, columns are pruned, no Python UDFs in the hot path."""

from __future__ import annotations

import re

import pytest
from riskloom.plans import jobs


def plan(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", ["fraud_overview", "fraud_rate_by_hour", "evaluate_all_models",
                                  "threshold_sweeps_all_models", "card_velocity_features", "time_window_velocity",
                                  "csv_delivery_report", "whatif_batch"])
def test_no_python_udfs(spark, sf0001, name):
    p = plan(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_filters_pushed_and_columns_pruned(spark, sf0001):
    p = plan(jobs.fraud_overview(spark, sf0001))
    assert "GreaterThanOrEqual(Time,0.0)" in p and "In(Class, [0,1])" in p
    assert "ReadSchema: struct<txn_id:bigint,Time:double,Amount:double,Class:int>" in p
