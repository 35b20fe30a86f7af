"""Removal of lines that earlier documents already hold.

The lines seen so far are kept as sorted runs of line hashes with the document
that owns each line, in levels: every batch of documents adds one run, and when
a level is full its runs are merged into one run of the next level. A new batch
is anti-joined with the runs, so it costs in proportion to the batch plus one
pass over the runs, and no line is ever stored twice. All steps are DataFrame
expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.frames import ROW, Staging, packed, unpacked
from riskloom.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 10
RUNS_PER_LEVEL = 3
BATCHES = 4


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The form in which lines are compared: outer blanks stripped, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


class LineRuns:
    """Levelled runs of ``h1, h2, owner``: two 64-bit line hashes and the smallest id that holds the line."""

    def __init__(self, spark: SparkSession, per_level: int = RUNS_PER_LEVEL):
        self.staging, self.per_level = Staging(spark, "line_runs"), per_level
        self.levels: list[dict[str, DataFrame]] = []
        self.added = 0

    def unseen(self, firsts: DataFrame) -> DataFrame:
        """The rows of ``firsts`` (h1, h2, owner) whose line is in no run yet."""
        runs = [run for level in self.levels for run in level.values()]
        return firsts.join(reduce(DataFrame.unionByName, runs).hint("merge"), ["h1", "h2"], "left_anti") if runs else firsts

    def add(self, firsts: DataFrame) -> DataFrame:
        """Store the new lines as a sorted run, merging full levels; returns the new lines."""
        new = self._store(self.unseen(firsts), 0)
        level = 0
        while len(self.levels[level]) > self.per_level:
            full, self.levels[level] = self.levels[level], {}
            self._store(reduce(DataFrame.unionByName, full.values()), level + 1)
            # The batch at hand still reads the newest run, which stays until the runs are closed.
            self.staging.drop(*[name for name, run in full.items() if run is not new])
            level += 1
        return new

    def _store(self, rows: DataFrame, level: int) -> DataFrame:
        self.added += 1
        name = f"run{self.added}_level{level}"
        run = self.staging.write(rows.repartition("h1").sortWithinPartitions("h1", "h2"), name)
        while len(self.levels) <= level:
            self.levels.append({})
        self.levels[level][name] = run
        return run

    def close(self) -> None:
        self.staging.drop(*[name for level in self.levels for name in level], *list(self.staging.paths))


def _occurrences(docs: DataFrame, id_col: str, text_col: str, min_length: int) -> DataFrame:
    lines = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.xxhash64(F.col(text_col)).alias("version"), F.posexplode(text_lines(F.col(text_col))).alias("place", "line"))
    keyed = lines.select("doc", "version", "place", line_key(F.col("line")).alias("key"))
    return keyed.filter(F.char_length("key") >= min_length).select(
        "doc", "version", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(7), F.col("key")).alias("h2"))


def drop_seen_lines(docs: DataFrame, runs: LineRuns, staging: Staging, id_col: str = "doc_id", text_col: str = "text",
                    min_length: int = MIN_LENGTH) -> DataFrame:
    """Places of the lines to drop from one batch: ``doc, version, places``; the batch's own lines join the runs."""
    found = staging.write(_occurrences(docs, id_col, text_col, min_length), "occurrences")
    new = runs.add(found.groupBy("h1", "h2").agg(F.min("doc").alias("owner")))
    seen = found.join(new.withColumnRenamed("owner", "doc"), ["h1", "h2", "doc"], "left_anti")
    return seen.groupBy("doc", "version").agg(F.collect_set("place").alias("places"))


def _cuts(docs: DataFrame, id_col: str, batches: int) -> list:
    found = docs.agg(F.percentile_approx(id_col, [k / batches for k in range(1, batches)], 1000)).first()[0] if batches > 1 else None
    return sorted(set(found or []))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH,
                batches: int = BATCHES) -> DataFrame:
    """Keep each repeated line only in the document of smallest id that holds it.

    Lines are compared by :func:`line_key`; keys of fewer than ``min_length``
    code points always stay, and the owner keeps all its copies of a line.
    Documents are taken in ``batches`` ranges of rising id. Adds ``n_lines``
    (before dropping) and ``n_dropped`` and replaces the text.

    Null or empty texts have one empty line. Rows of null id neither own nor
    lose lines. Repeated rows count as one document and are all returned.
    Input columns named like a result are replaced; an empty table stays empty.
    """
    staging, runs = Staging(docs.sparkSession, "line_dedup"), LineRuns(docs.sparkSession)
    dropped, low = [], None
    for high in [*_cuts(docs, id_col, batches), None]:
        part = docs
        if low is not None:
            part = part.filter(F.col(id_col) > F.lit(low))
        if high is not None:
            part = part.filter(F.col(id_col) <= F.lit(high))
        places = drop_seen_lines(part, runs, staging, id_col, text_col, min_length)
        dropped.append(staging.write(places, f"dropped_{len(dropped)}"))
        low = high
    runs.close()
    staging.drop("occurrences")
    text = F.col(text_col)
    rows = packed(docs, doc=F.col(id_col), version=F.xxhash64(text), lines=text_lines(text))
    rows = rows.join(reduce(DataFrame.unionByName, dropped), ["doc", "version"], "left")
    some = F.coalesce(F.size("places"), F.lit(0)) > 0
    stay = F.when(some, F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("places")))
    rows = rows.select(ROW, "lines", "places", stay.alias("stay"))
    kept = F.when(F.col("stay").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n"))
    count = F.coalesce(F.when(F.col("places").isNotNull(), F.size("places")), F.lit(0))
    return unpacked(rows, docs.columns, **{text_col: kept, "n_lines": F.size("lines").cast("long"), "n_dropped": count.cast("long")})


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, dropped lines and the digest of what is left, for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
