"""Sources and sinks: schema checks, CSV deliveries, upserts, reloads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from riskloom.sources.sinks import publish_table, read_csv, upsert_table, write_csv
from riskloom.sources.transactions import (
    REQUIRED_RAW, MissingColumnsError, read_raw_csv, require_columns, valid_transactions, validation_report,
)
from tests.helpers import raw_rows

HEADER = ",".join(["Time", *[f"V{i}" for i in range(1, 29)], "Amount", "Class", "txn_id", "card_id"])
ZEROS = ",".join(["0.5"] * 28)


def lines(spark, files: dict[str, list[str]]):
    rows = [(f, i + 1, text) for f, ls in files.items() for i, text in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_missing_columns_are_all_named(spark):
    df = raw_rows(spark, [{"Time": 1.0, "Amount": 1.0}]).drop("V17", "Amount")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(df)
    assert err.value.missing == ["V17", "Amount"]


def test_validation_counts_each_rule(spark):
    nan = float("nan")
    df = raw_rows(spark, [
        {"txn_id": 1, "Time": None, "Amount": 1.0}, {"txn_id": 2, "Time": -1.0, "Amount": nan},
        {"txn_id": 3, "Time": 1.0, "Amount": -2.0, "Class": 2}, {"txn_id": 4, "Time": 1.0, "Amount": 1.0, "V3": nan},
        {"txn_id": 4, "Time": 1.0, "Amount": 1.0, "V3": nan}])
    got = {r["rule"]: r["failing_rows"] for r in validation_report(df).collect()}
    assert got == {"time_missing": 1, "time_negative": 1, "amount_missing": 1, "amount_negative": 1,
                   "class_missing": 0, "class_invalid": 1, "v_missing": 2, "repeated_row": 1}
    assert valid_transactions(df).count() == 1


def test_parquet_round_trip(spark, sf0001, scratch):
    from riskloom.sources.sinks import write_parquet
    from riskloom.plans import jobs
    txns = jobs.transactions(spark, sf0001)
    write_parquet(txns, f"{scratch}/p")
    back = spark.read.parquet(f"{scratch}/p")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, txns.collect()))
    assert back.filter(F.col("class").isNull()).count() == 0


def test_csv_file_binds_by_name(spark, scratch):
    # A made-up CSV file with reordered columns and an extra one.
    header = ["Amount", "Class", "Time", *[f"V{i}" for i in range(28, 0, -1)], "txn_id", "card_id", "note"]
    row = ["12.50", "1", "30.0", *[str(i) for i in range(28, 0, -1)], "9", "4", "x"]
    path = f"{scratch}/in.csv"
    with open(path, "w") as fh:
        fh.write(",".join(header) + "\n" + ",".join(row) + "\n")
    from riskloom.sources.transactions import read_raw_csv
    r = read_raw_csv(spark, path).first()
    assert r["Amount"] == 12.5 and r["Class"] == 1 and r["V1"] == 1.0 and r["V28"] == 28.0 and r["note"] == "x"
    with open(f"{scratch}/bad.csv", "w") as fh:
        fh.write("Time,Amount\n1,2\n")
    with pytest.raises(MissingColumnsError):
        read_raw_csv(spark, f"{scratch}/bad.csv")


def raw_line(time, amount, label, v1="0.1"):
    return {"Time": str(time), **{f"V{i}": "0.5" for i in range(1, 29)}, "V1": v1, "Amount": str(amount), "Class": str(label)}


def write_lines(path, names, rows, opener=open):
    with opener(path, "wt") as f:
        f.write("\n".join([",".join(names), *[",".join(r.get(n, "x") for n in names) for r in rows]]) + "\n")


def test_csv_files_with_columns_in_different_order(spark, scratch):
    # Made-up files: one in the usual order, one reversed, compressed and with columns that nobody asked for.
    import gzip

    write_lines(f"{scratch}/a.csv", REQUIRED_RAW, [raw_line(1.0, 20.5, 0), raw_line(3.0, 7.25, 1)])
    write_lines(f"{scratch}/b.csv.gz", ["note", *REQUIRED_RAW[::-1], ""], [raw_line(2.0, 99.0, 0)], gzip.open)
    got = read_raw_csv(spark, scratch)
    assert sorted((r.Time, r.Amount, r.Class, r.V1, r.note) for r in got.collect()) == [
        (1.0, 20.5, 0, 0.1, None), (2.0, 99.0, 0, 0.1, "x"), (3.0, 7.25, 1, 0.1, None)]
    write_lines(f"{scratch}/c.csv", [c for c in REQUIRED_RAW if c not in ("V9", "Class")], [])
    with pytest.raises(MissingColumnsError, match=r"c\.csv.*V9, Class"):
        read_raw_csv(spark, scratch)


def test_unnumbered_lines_get_numbers_by_content(spark, scratch):
    from riskloom.plans.jobs import ingest_unnumbered_csv

    # Made-up lines: equal ones stay apart, invalid ones go, and components that are missing or NaN come first.
    rows = [raw_line(5.0, 1.0, 0), raw_line(5.0, 1.0, 0), raw_line(5.0, 1.0, 0, "NaN"), raw_line(5.0, 0.5, 1, ""), raw_line(0.0, 3.0, 0),
            raw_line("", 3.0, 0), raw_line(90000.0, 3.0, 0), raw_line(1.0, -3.0, 0), raw_line(1.0, "NaN", 0), raw_line(1.0, 1.0, 2)]
    write_lines(f"{scratch}/a.csv", REQUIRED_RAW, rows[:4])
    write_lines(f"{scratch}/b.csv", REQUIRED_RAW[::-1], rows[4:])
    got = ingest_unnumbered_csv(spark, f"{scratch}/*.csv", f"{scratch}/stored/t", "from_csv_test").orderBy("id").collect()
    assert [(r.id, r.time_seconds, r.v1, r.amount, r.day) for r in got] == [
        (1, 0.0, 0.1, 3.0, 0), (2, 5.0, None, 0.5, 0), (3, 5.0, None, 1.0, 0), (4, 5.0, 0.1, 1.0, 0), (5, 5.0, 0.1, 1.0, 0), (6, 90000.0, 0.1, 3.0, 1)]
    broken = spark.read.parquet(f"{scratch}/stored/t_quarantine").groupBy("broken_rule").count().collect()
    assert {r.broken_rule: r["count"] for r in broken} == {"time_missing": 1, "amount_negative": 1, "amount_missing": 1, "class_invalid": 1}


def test_labels_keep_their_blanks_in_csv(spark, scratch):
    write_csv(spark.createDataFrame([(" a ", 1), ("a", 2), ("b\t", 3)], "label string, n int").coalesce(1), f"{scratch}/t")
    assert {r.label for r in read_csv(spark, f"{scratch}/t", "label string, n int").collect()} == {" a ", "a", "b\t"}


def test_upserts_rewrite_only_the_days_that_change(spark, scratch):
    rows = spark.createDataFrame([(i, i // 3, float(i), None) for i in range(12)], "id long, day int, amount double, note string")
    publish_table(rows, f"{scratch}/t", "upserted_by_day", ["day"])

    def files():
        return {r[0] for r in spark.table("upserted_by_day").select(F.input_file_name()).distinct().collect()}

    before = files()
    # Row 4 gets another amount, row 9 moves to day 1, row 20 opens a new day, row 0 comes again as it is.
    new = spark.createDataFrame([(4, 1, 99.0, "new"), (9, 1, 9.0, None), (20, 8, 1.0, None), (0, 0, 0.0, None)], rows.schema)
    assert upsert_table(new, f"{scratch}/t", "upserted_by_day", "id", "day") == [1, 3, 8]
    want = {r.id: tuple(r) for r in rows.collect()} | {r.id: tuple(r) for r in new.collect()}
    assert {r.id: (r.id, r.day, r.amount, r.note) for r in spark.table("upserted_by_day").collect()} == want
    assert {f for f in before if "day=0" in f or "day=2" in f} < files() and not {f for f in before if "day=1" in f} & files()
    stored = files()
    assert upsert_table(new, f"{scratch}/t", "upserted_by_day", "id", "day") == [] and files() == stored
    # A day that loses all its rows goes.
    assert upsert_table(new.filter("id = 20").withColumn("day", F.lit(0)), f"{scratch}/t", "upserted_by_day", "id", "day") == [0, 8]
    assert spark.table("upserted_by_day").filter("day = 8").count() == 0 and spark.table("upserted_by_day").count() == 13


def test_deliveries_reach_the_processed_table(spark, sf0001):
    from riskloom.plans import jobs

    merged = jobs.merge_delivered_transactions(spark, sf0001)
    n, delivered = merged.count(), {r.txn_id: r.amount for r in jobs.latest_deliveries(jobs.load_csv_deliveries(spark, sf0001)).collect()}
    stored = {r.txn_id: r.amount for r in spark.table("transactions_processed").collect()}
    assert len(stored) == n and delivered and all(stored[k] == v for k, v in delivered.items())
    again = jobs.merge_delivered_transactions(spark, sf0001)
    assert again.count() == n and again.exceptAll(merged).count() == 0
