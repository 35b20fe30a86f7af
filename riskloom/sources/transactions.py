"""Raw captured transactions: schema checks, validation rules, valid rows.

The raw layout is the CSV layout (``Time``, ``V1``..``V28``, ``Amount``,
``Class``) plus ``txn_id`` and ``card_id``. Every job that reads transactions
goes through :func:`valid_transactions`, which applies the domain rules and
keeps one row per ``txn_id`` (repeated rows of a ``txn_id`` are copies).
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import count_if, day_of_window, hour_of_day

V_COLUMNS_RAW = [f"V{i}" for i in range(1, 29)]
V_COLUMNS = [f"v{i}" for i in range(1, 29)]
REQUIRED_RAW = ["Time", *V_COLUMNS_RAW, "Amount", "Class"]
KEY_COLUMNS = ["txn_id", "card_id"]

# Output layout of the processed transactions table.
PROCESSED_COLUMNS = [
    "txn_id", "card_id", "time_seconds", "hour_of_day", "day", "amount", "class", *V_COLUMNS,
]


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; names every missing one."""

    def __init__(self, missing: list[str], source: str = "input"):
        self.missing = list(missing)
        super().__init__(f"{source} is missing required columns: {', '.join(self.missing)}")


def require_columns(df: DataFrame, required: list[str] = REQUIRED_RAW, source: str = "input") -> None:
    """Fail, naming every missing column; extra columns pass."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(missing, source)


RAW_TYPES = {"Time": "double", **{c: "double" for c in V_COLUMNS_RAW}, "Amount": "double", "Class": "int",
             "txn_id": "bigint", "card_id": "bigint"}


def csv_headers(spark, path: str) -> dict[str, list[str]]:
    """The column names of every CSV file at or below ``path``; only first lines are read, compressed files included."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._jsc.hadoopConfiguration()
    java = spark.sparkContext._jvm.java.io
    codecs = hadoop.io.compress.CompressionCodecFactory(conf)
    root = hadoop.fs.Path(path)
    fs, found = root.getFileSystem(conf), {}
    for top in fs.globStatus(root) or []:
        files = fs.listFiles(top.getPath(), True)
        while files.hasNext():
            file = files.next().getPath()
            if file.getName().startswith(("_", ".")):
                continue
            stream, codec = fs.open(file), codecs.getCodec(file)
            reader = java.BufferedReader(java.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
            line = reader.readLine()
            reader.close()
            if line is not None:
                found[str(file)] = [name.strip() for name in next(csv.reader([line.removeprefix("\ufeff")]), [])]
    return found


def read_raw_csv(spark, path: str, required: list[str] = REQUIRED_RAW) -> DataFrame:
    """Read headered CSV file(s) and cast columns *by name* to the raw types.

    Every file is bound by its own header, so files may order their columns
    differently. A file that lacks a required column stops the read with the
    file and all missing columns named. Extra columns pass through as text,
    null for files without them.
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, names in csv_headers(spark, path).items():
        if missing := [c for c in required if c not in names]:
            raise MissingColumnsError(missing, file)
        layouts.setdefault(tuple(names), []).append(file)
    if not layouts:
        raise FileNotFoundError(f"no CSV file with a header at {path}")

    def scan(names: tuple[str, ...], files: list[str]) -> DataFrame:
        # Of columns with equal names the first counts; it and unnamed ones only need a name to be skipped.
        known = [bool(n) and n.lower() not in {x.lower() for x in names[:i]} for i, n in enumerate(names)]
        schema = T.StructType([T.StructField(n if k else f"{n}__{i}", T.StringType()) for i, (n, k) in enumerate(zip(names, known, strict=True))])
        rows = spark.read.schema(schema).option("header", True).csv(files)
        return rows.select(*[F.col(f"`{n}`").try_cast(RAW_TYPES.get(n, "string")).alias(n) for n, k in zip(names, known, strict=True) if k])

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [scan(*layout) for layout in layouts.items()])


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def rule_columns() -> dict[str, tuple[str, Column]]:
    """Validation rules over raw columns: name -> (severity, failing condition)."""
    t, a, k = F.col("Time"), F.col("Amount"), F.col("Class")
    v_bad = F.lit(False)
    for c in V_COLUMNS_RAW:
        v_bad = v_bad | _missing(F.col(c))
    return {
        "time_missing": ("error", _missing(t)),
        "time_negative": ("error", t < 0),
        "amount_missing": ("error", _missing(a)),
        "amount_negative": ("error", a < 0),
        "class_missing": ("error", k.isNull()),
        "class_invalid": ("error", k.isNotNull() & ~k.isin(0, 1)),
        "v_missing": ("warning", v_bad),
    }


def is_valid_row() -> Column:
    """True when a raw row passes every error rule (null and NaN fail)."""
    t, a, k = F.col("Time"), F.col("Amount"), F.col("Class")
    return (
        t.isNotNull() & ~F.isnan(t) & (t >= 0)
        & a.isNotNull() & ~F.isnan(a) & (a >= 0)
        & k.isNotNull() & k.isin(0, 1)
    )


def broken_rule() -> Column:
    """The first error rule a raw row breaks, or NULL when it passes."""
    expr = F.lit(None).cast("string")
    for name, (severity, cond) in reversed(list(rule_columns().items())):
        if severity == "error":
            expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def canonical(raw: DataFrame) -> DataFrame:
    """Rename to the processed layout, derive hour and day, NaN ``v`` -> NULL."""
    t = F.col("Time").cast("double")
    vs = [F.nanvl(F.col(r).cast("double"), F.lit(None).cast("double")).alias(c)
          for r, c in zip(V_COLUMNS_RAW, V_COLUMNS)]
    return raw.select(
        F.col("txn_id").cast("bigint").alias("txn_id"),
        F.col("card_id").cast("bigint").alias("card_id"),
        t.alias("time_seconds"),
        hour_of_day(t).alias("hour_of_day"),
        day_of_window(t).alias("day"),
        F.col("Amount").cast("double").alias("amount"),
        F.col("Class").cast("int").alias("class"),
        *vs,
    )


def valid_transactions(raw: DataFrame, check_columns: bool = True) -> DataFrame:
    """Valid rows in the processed layout, one per ``txn_id``.

    Rows are filtered before de-duplication so the shuffle on ``txn_id``
    only carries rows that survive; copies of a ``txn_id`` are identical, so
    filtering first and de-duplicating second gives the same rows. Columns a
    caller does not use are pruned below the de-duplication by the optimizer.
    """
    if check_columns:
        require_columns(raw, REQUIRED_RAW + KEY_COLUMNS, "card_txns")
    return canonical(raw.filter(is_valid_row())).dropDuplicates(["txn_id"])


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows failing a domain check, with the first rule they break."""
    return raw.withColumn("broken_rule", broken_rule()).filter(F.col("broken_rule").isNotNull())


def validation_report(raw: DataFrame) -> DataFrame:
    """One row per rule: rule, severity, failing_rows over raw rows as stored.

    All rule counts come from one aggregate over the raw table; repeated
    rows beyond the first of a ``txn_id`` are counted from a per-key count.
    """
    require_columns(raw, REQUIRED_RAW + KEY_COLUMNS, "card_txns")
    rules = rule_columns()
    counts = raw.agg(*[count_if(F.coalesce(cond, F.lit(False))).alias(name)
                       for name, (_, cond) in rules.items()])
    repeats = (raw.groupBy("txn_id").count()
               .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("repeated_row")))
    wide = counts.crossJoin(repeats)
    severities = {name: sev for name, (sev, _) in rules.items()}
    severities["repeated_row"] = "warning"
    stack = ", ".join(f"'{n}', '{s}', `{n}`" for n, s in severities.items())
    return wide.selectExpr(f"stack({len(severities)}, {stack}) as (rule, severity, failing_rows)") \
        .select("rule", "severity", F.col("failing_rows").cast("bigint"))


def null_census(raw: DataFrame) -> DataFrame:
    """(column, nulls): columns holding NULL or NaN values, for a warning."""
    numeric = [f.name for f in raw.schema.fields
               if f.dataType.typeName() in ("double", "float")]
    exprs = []
    for c in raw.columns:
        cond = F.col(c).isNull() | F.isnan(F.col(c)) if c in numeric else F.col(c).isNull()
        exprs.append(count_if(cond).alias(c))
    wide = raw.agg(*exprs)
    stack = ", ".join(f"'{c}', `{c}`" for c in raw.columns)
    return (wide.selectExpr(f"stack({len(raw.columns)}, {stack}) as (column, nulls)")
            .filter(F.col("nulls") > 0))


def ingest_summary(valid: DataFrame) -> DataFrame:
    """Rows, frauds, fraud % (3 dp), legit rows, min and max amount."""
    return valid.agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("class") == 1).alias("frauds"),
        F.round(F.avg("class") * 100, 3).alias("fraud_pct"),
        count_if(F.col("class") == 0).alias("legit"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
