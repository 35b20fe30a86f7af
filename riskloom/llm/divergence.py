"""How far the sources of each language differ in their choice of words.

Only terms that enough documents hold are compared. They are found by growing
byte prefixes: at each level the documents that hold a prefix are counted, and
prefixes held by too few are given up with everything that starts like them,
until only whole terms are left. The long tail of rare terms so never has to be
kept. Relative frequencies are integers (parts of a thousand million), so that
all results are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import Staging
from riskloom.sources.tables import read_table

MIN_DOCS = 30
TOP_TERMS = 50
FIRST_PREFIX = 4  # bytes; each further level looks at four times as many
END = b" "  # stands behind each whole term, and in none
HELD = 600_000  # counts that a task holds before it passes them on
SMOOTHING = 5
PARTS = 1_000_000_000
# Letters stay, A-Z in lower case, and so does every byte of a character beyond ASCII; the rest separates terms.
LETTERS = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """The terms of a text, in order: stretches of A-Z, a-z and characters beyond ASCII."""
    return text.encode().translate(LETTERS).split()


def _counted(frames, keys_of, columns: list[str]) -> Iterator[pd.DataFrame]:
    """Add up, over many texts, the keys that ``keys_of`` finds in each, by language and source."""
    held: dict[tuple, Counter] = {}
    size = 0

    def passed_on() -> pd.DataFrame:
        # Filled column by column: a tuple for each count would take longer than counting.
        groups = np.repeat(np.array(list(held), dtype=object).reshape(len(held), len(columns) - 2), [len(c) for c in held.values()], axis=0)
        return pd.DataFrame({**{c: groups[:, i] for i, c in enumerate(columns[:-2])},
                             columns[-2]: np.fromiter(chain.from_iterable(held.values()), object, size),
                             columns[-1]: np.fromiter(chain.from_iterable(c.values() for c in held.values()), np.int64, size)})

    for frame in frames:
        groups = zip(*[frame[c] for c in columns[:-2]], strict=True)
        for group, text in zip(groups, frame["text"], strict=True):
            counts = held.setdefault(group, Counter())
            size -= len(counts)
            counts.update(keys_of(text))
            size += len(counts)
            if size > HELD:
                yield passed_on()
                held.clear()
                size = 0
    yield passed_on()


def prefix_counts(docs: DataFrame, length: int, done: int) -> DataFrame:
    """Documents of each language by prefix of ``length`` bytes, for terms of at least ``done`` bytes; in parts to be summed."""
    def count(frames):
        def prefixes(text: str) -> set[bytes]:
            return {(t + END)[:length] for t in set(terms_of(text)) if len(t) >= done}

        yield from _counted(frames, prefixes, ["lang", "prefix", "n"])

    return docs.select("lang", "text").mapInPandas(count, "lang string, prefix binary, n long")


def frequent_terms(docs: DataFrame, staging: Staging, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang, term`` (as bytes) for the terms that at least ``min_docs`` documents of a language hold."""
    kept, alive, done, length = [], None, 0, FIRST_PREFIX
    while True:
        counts = prefix_counts(docs, length, done)
        if alive is not None:
            counts = counts.withColumn("known", F.substring("prefix", 1, done)).join(
                alive.select("lang", F.col("prefix").alias("known")).hint("shuffle_hash"), ["lang", "known"], "left_semi")
        level = counts.groupBy("lang", "prefix").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_docs).select("lang", "prefix")
        level = staging.write(level, f"prefixes_{length}")
        whole = F.endswith("prefix", F.lit(END))
        kept.append(level.filter(whole).select("lang", F.expr("substring(prefix, 1, length(prefix) - 1)").alias("term")))
        alive = level.filter(~whole)
        if alive.isEmpty():
            return reduce(DataFrame.unionByName, kept)
        done, length = length, length * 4


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(PARTS * (count + SMOOTHING) / (total + SMOOTHING * terms)), without rounding."""
    top = F.lit(PARTS).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(19,0)")
    return 1 + F.call_function("div", top, (total + SMOOTHING * terms).cast("decimal(19,0)"))


def _distances(frames) -> Iterator[pd.DataFrame]:
    """Sums over terms of the differences between each two sources of a language."""
    names, sums = {}, {}
    for frame in frames:
        for lang, rows in frame.groupby("lang"):
            names[lang], unused = rows["sources"].iloc[0], np.asarray(rows["unused"].iloc[0], np.int64)
            step = max(1, 2_000_000 // len(unused))
            for at in range(0, len(rows), step):
                own = rows.iloc[at:at + step]
                share = np.tile(unused, (len(own), 1))
                share[np.repeat(np.arange(len(own)), own["places"].str.len()), np.concatenate(own["places"].tolist())] = np.concatenate(own["shares"].tolist())
                sums[lang] = sums.get(lang, 0) + np.stack([np.abs(share - share[:, [k]]).sum(axis=0) for k in range(len(unused))])
    for lang, found in sums.items():
        own = np.asarray(names[lang], object)
        yield pd.DataFrame({"lang": lang, "source": np.repeat(own, len(own)), "item": np.tile(own, len(own)), "value": found.ravel()})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the word frequencies of each two sources of a language, and of each source with its language.

    ``docs`` has ``text``, ``lang`` and ``source``, each null taken as empty;
    every row counts as a document, repeated ones too, and other columns are
    not looked at. Returns ``lang, source, part, item, value, rank``. Part
    ``pair`` has the distance to each other source of the language, part
    ``term`` the ``top_terms`` terms that the source uses more often than its
    language. Without frequent terms all distances are 0; an empty table
    gives no rows.
    """
    staging = Staging(docs.sparkSession, "source_divergence")
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = staging.write(frequent_terms(docs, staging, min_docs), "terms")

    def count(frames):
        yield from _counted(frames, terms_of, ["lang", "source", "term", "n"])

    used = docs.mapInPandas(count, "lang string, source string, term binary, n long")
    used = used.join(kept.hint("shuffle_hash"), ["lang", "term"], "left_semi")  # sorting the many counts would cost more than the rest
    used = staging.write(used.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")), "uses")
    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    groups = docs.select("lang", "source").distinct().join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = groups.join(terms, "lang", "left").select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"))
    groups = staging.write(groups, "groups")

    unused = F.when(F.col("terms") > 0, _share(F.lit(0).cast("long"), F.col("total"), F.col("terms")))
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sort_array(F.collect_list(F.struct("source", unused.alias("unused")))).alias("all"))
    langs = staging.write(langs.select("lang", "lang_total", F.col("all.source").alias("sources"), F.col("all.unused").alias("unused")), "languages")
    shares = used.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))

    by_term = shares.join(langs, "lang").groupBy("lang", "term").agg(
        F.first("sources").alias("sources"), F.first("unused").alias("unused"),
        F.collect_list(F.struct((F.array_position("sources", F.col("source")) - 1).alias("place"), "share")).alias("own"))
    sums = by_term.select("lang", "sources", "unused", F.col("own.place").alias("places"), F.col("own.share").alias("shares"))
    sums = sums.mapInPandas(_distances, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.join(langs, "lang").select("lang", "source", F.explode("sources").alias("item")).filter("source <> item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    everywhere = used.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    higher = shares.join(everywhere, ["lang", "term"]).join(langs.select("lang", "lang_total"), "lang")
    higher = higher.withColumn("value", F.col("share") - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).filter("value > 0")
    higher = higher.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        higher.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms))


def source_divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return source_divergence(read_table(spark, data_dir, "documents"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
found AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM found GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
uses AS (SELECT lang, source, term, count(*) AS n FROM found SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
cells AS (
    SELECT g.lang, g.source, k.term, coalesce(u.n, 0) AS n, s.v,
           sum(coalesce(u.n, 0)) OVER (PARTITION BY g.lang, g.source) AS total,
           sum(coalesce(u.n, 0)) OVER (PARTITION BY g.lang, k.term) AS lang_n,
           sum(coalesce(u.n, 0)) OVER (PARTITION BY g.lang) AS lang_total
    FROM groups g JOIN kept k USING (lang) JOIN sizes s USING (lang) LEFT JOIN uses u USING (lang, source, term)),
shares AS (
    SELECT lang, source, term, n, CAST(1 + 1000000000::HUGEINT * (n + 5) // (total + 5 * v) AS BIGINT) AS p,
           CAST(1 + 1000000000::HUGEINT * (lang_n + 5) // (lang_total + 5 * v) AS BIGINT) AS q
    FROM cells),
sums AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term GROUP BY ALL),
results AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, CAST(coalesce(s.value, 0) AS BIGINT) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT *, CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM results QUALIFY part = 'pair' OR rank <= 50
"""
