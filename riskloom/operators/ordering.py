"""Global order without a single-task sort.

Several features and reports need a row's position in a total order, such as
``(time_seconds, txn_id)`` or ``(amount, txn_id)``. A window with no
partition would send every row to one task, so positions are computed the
way Spark sorts: range-partition on the full (unique) sort key, which spreads
even a key value holding a large share of rows over many partitions, sort
inside each partition, and freeze the result with a reliable checkpoint so
that partition contents cannot change between the passes that read them.
Each row's position is then its partition's offset, from a table with one row
per partition, plus its index inside the partition.

Prefix sums over small aggregated tables (one row per distinct amount, score
or second) use :func:`prefix_sums`: totals per coarse bucket, offsets over the
bucket table, and a running sum inside each bucket. Where the values are too
unevenly spread for a fixed bucket width, :func:`range_slices` cuts them into
slices of about equal numbers of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import ensure_checkpoint_dir

_INDEX_BITS = 33
_INDEX_MASK = (1 << _INDEX_BITS) - 1


def sequence(df: DataFrame, order_cols: list[Column | str], n_partitions: int | None = None,
             partition_aggs: list[Column] | None = None) -> DataFrame:
    """Add ``pos``, the 0-based position of each row in ``order_cols`` order.

    ``order_cols`` must identify a row (end with a unique id). The result
    also carries ``_part`` and ``_idx`` (partition and index inside it) and
    ``_offset``; ``partition_aggs`` are extra aggregates per partition whose
    values are joined back with a ``_before_`` running total for each
    (named ``<alias>_before``).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    frozen = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .checkpoint(eager=True))
    rid = F.monotonically_increasing_id()
    tagged = frozen.select(
        "*",
        F.shiftright(rid, _INDEX_BITS).cast("int").alias("_part"),
        rid.bitwiseAND(F.lit(_INDEX_MASK)).alias("_idx"),
    )
    aggs = [F.count(F.lit(1)).alias("_rows")] + list(partition_aggs or [])
    per_part = tagged.groupBy("_part").agg(*aggs)
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    extra = [c for c in per_part.columns if c not in ("_part", "_rows")]
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_rows").over(w), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{c}_before") for c in extra],
    )
    # One row per partition: the broadcast is bounded by the partition count.
    return tagged.join(F.broadcast(offsets), "_part").withColumn("pos", F.col("_offset") + F.col("_idx"))


def tile_of(pos: Column, n: Column, k: int) -> Column:
    """1-based tile of a 0-based position when ``n`` rows are cut into ``k`` tiles.

    With ``q = n div k`` and ``r = n mod k`` the first ``r`` tiles hold
    ``q + 1`` rows and the rest ``q``; fewer than ``k`` rows give tiles 1..n.
    """
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    return F.when(pos < big, F.floor(pos / (q + 1)) + 1) \
        .otherwise(r + F.floor((pos - big) / q) + 1).cast("int")


def prefix_sums(table: DataFrame, order_col: str, value_cols: list[str], bucket: Column,
                partition_cols: list[str] | None = None, inclusive: bool = True) -> DataFrame:
    """Running sums of ``value_cols`` in ``order_col`` order, per partition key.

    ``bucket`` must be a non-decreasing function of ``order_col``. Adds
    ``<col>_cum`` (including the row when ``inclusive``, else strictly
    before it). Work is spread over buckets; only the bucket table, one row
    per (partition key, bucket), is ordered as a whole.
    """
    parts = list(partition_cols or [])
    t = table.withColumn("_bucket", bucket)
    totals = t.groupBy(*parts, "_bucket").agg(*[F.sum(c).alias(f"_{c}_bt") for c in value_cols])
    wb = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, "_bucket",
                            *[F.coalesce(F.sum(f"_{c}_bt").over(wb), F.lit(0)).alias(f"_{c}_bo")
                              for c in value_cols])
    frame_end = 0 if inclusive else -1
    wr = (Window.partitionBy(*parts, "_bucket").orderBy(order_col)
          .rowsBetween(Window.unboundedPreceding, frame_end))
    joined = t.join(offsets, [*parts, "_bucket"])
    return joined.select(
        *[c for c in table.columns],
        *[(F.col(f"_{c}_bo") + F.coalesce(F.sum(c).over(wr), F.lit(0))).alias(f"{c}_cum")
          for c in value_cols],
    )


def range_slices(table: DataFrame, order_cols: list[str], n_slices: int | None = None) -> DataFrame:
    """Add ``_slice``, which rises with ``order_cols`` and holds about equally many rows each.

    Borders come from a sample of the values, so values that crowd in a small
    interval spread over as many slices as their number asks for. Rows with
    equal ``order_cols`` share a slice. The result is checkpointed, so every
    pass over it sees the same slices.
    """
    spark = table.sparkSession
    ensure_checkpoint_dir(spark)
    # Several slices for each task even out what hashing slices to tasks leaves uneven.
    n = n_slices or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return table.repartitionByRange(n, *order_cols).checkpoint(eager=True).withColumn("_slice", F.spark_partition_id())


def value_ranks(df: DataFrame, value_col: str, bucket: Column, partition_cols: list[str] | None = None) -> DataFrame:
    """Per distinct value: ``n_at`` rows with it, ``n_below`` rows strictly smaller, ``n``.

    The distinct-value table is the only thing ordered, bucket by bucket.
    """
    parts = list(partition_cols or [])
    counts = df.groupBy(*parts, value_col).agg(F.count(F.lit(1)).alias("n_at"))
    cum = prefix_sums(counts, value_col, ["n_at"], bucket, parts, inclusive=False)
    total = counts.groupBy(*parts).agg(F.sum("n_at").alias("n"))
    out = cum.withColumnRenamed("n_at_cum", "n_below")
    return out.join(total, parts) if parts else out.crossJoin(F.broadcast(total))
