"""Steps that are written between the passes of an operator."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from riskloom.llm.frames import FREE_SHUFFLES, Staging


def test_written_steps_leave_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(found.size()) if (name := found.apply(i).getName()).startswith("shuffle_")}

    before, setting = shuffle_files(), spark.conf.get(FREE_SHUFFLES, None)
    counts = Staging(spark, "test").write(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert len(counts.collect()) == 7 and spark.conf.get(FREE_SHUFFLES, None) == setting
    until = time.monotonic() + 5
    while shuffle_files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files() - before
