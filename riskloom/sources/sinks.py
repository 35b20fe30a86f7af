"""Sinks: parquet tables, published catalog tables, CSV results, JSON metadata.

A stage's output is written once and read back for the next stage, which
also cuts the lineage of long plans. Tables are published as external
catalog tables over their parquet folder, so SQL users query the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import materialize


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def publish_table(df: DataFrame, path: str, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version below ``path``, switch ``table`` to it, and return the stored table.

    Earlier versions stay as they are: results that were read from them keep
    working, and a write that fails leaves the table untouched.
    """
    spark = df.sparkSession
    path = f"{path}/version_{uuid.uuid4().hex[:12]}"
    write_parquet(df, path, partition_by)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    if partition_by:
        spark.sql(f"CREATE TABLE {table} ({df.schema.toDDL()}) USING parquet PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{path}'")
        spark.sql(f"MSCK REPAIR TABLE {table}")
    else:
        spark.catalog.createTable(table, path=path, source="parquet")
    return spark.table(table)


def upsert_table(rows: DataFrame, path: str, table: str, key: str, partition: str) -> list:
    """Put ``rows`` (one for each ``key``) in place of those of equal key in ``table``; returns the partitions rewritten.

    Only partitions that gain, lose or change a row are written, to a new
    folder below ``path``; then the table's partitions are pointed there. The
    old files stay. Rows that are stored already change nothing, so a run that
    was stopped between two partitions is mended by running it again.
    ``partition`` must be a column with few values, such as a day number.
    """
    spark = rows.sparkSession
    stored = spark.table(table)
    columns = stored.columns
    now = F.struct(*columns)
    changed = rows.select(key, now.alias("_new")).join(stored.select(key, now.alias("_old")), key, "left")
    changed = materialize(changed.filter(~F.col("_new").eqNullSafe(F.col("_old"))), "changed_rows")
    parts = changed.select(F.explode(F.array(f"_new.{partition}", f"_old.{partition}")).alias("part")).dropna().distinct()
    touched = sorted(r.part for r in parts.collect())
    if not touched:
        return []
    merged = stored.filter(F.col(partition).isin(touched)).join(changed.select(key), key, "left_anti").unionByName(changed.select("_new.*"))
    path = f"{path}/version_{uuid.uuid4().hex[:12]}"
    write_parquet(merged, path, [partition])
    filled = {r[0] for r in spark.read.parquet(path).select(partition).distinct().collect()}
    for part in touched:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition}={part})")
        if part in filled:
            spark.sql(f"ALTER TABLE {table} ADD PARTITION ({partition}={part}) LOCATION '{path}/{partition}={part}'")
    spark.catalog.refreshTable(table)
    return touched


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write headered CSV; blanks around text values are part of them and stay."""
    w = df.write.mode("overwrite").options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv(spark, path: str, schema) -> DataFrame:
    return spark.read.option("header", True).schema(schema).csv(path)


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a one-row result as a single JSON record."""
    df.coalesce(1).write.mode("overwrite").json(path)
