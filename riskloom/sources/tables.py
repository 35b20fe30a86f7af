"""Locating the input tables of a data folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

CARD_TXNS = "card_txns"
LATER_TXNS = "later_txns"
SCORE_EVENTS = "score_events"
TXN_CSV_LINES = "txn_csv_lines"
WHATIF_REQUESTS = "whatif_requests"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _located(spark: SparkSession, path: str):
    """The file system and Hadoop path of ``path``."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = _located(spark, path)
    return fs.exists(found)


def table_identity(spark: SparkSession, data_dir: str, name: str) -> str:
    """A key for the present content of a table: its files' names, sizes and times of change."""
    fs, found = _located(spark, table_path(data_dir, name))
    files, listed = fs.listFiles(found, True), []
    while files.hasNext():
        f = files.next()
        listed.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(listed)).encode()).hexdigest()[:16]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
