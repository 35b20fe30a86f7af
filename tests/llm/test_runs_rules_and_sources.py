"""Repeating passages, url rules and source comparison against brute force or SQL, on small made-up rows."""

from __future__ import annotations

import random

import duckdb
import pytest

from riskloom.llm import divergence, periodic, url_rules
from riskloom.llm.frames import Staging
from riskloom.llm.url_rules import ALLOW, BLOCK, UrlRule


def all_runs(words: list, min_words: int, min_periods: int) -> list[tuple]:
    """Every maximal stretch of every period, without those that a smaller period explains."""
    n, found = len(words), []
    for q in range(1, n // min_periods + 1):
        same = [words[i] == words[i + q] for i in range(n - q)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i - start + q
                smaller = any(all(words[k] == words[k + r] for k in range(start, start + length - r)) for r in range(1, q))
                if length >= max(min_words, min_periods * q) and not smaller:
                    found.append((start, length, q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeating_texts() -> list[str | None]:
    rng, texts = random.Random(11), [None, "", " \t\n", "a a a a a", "a a a a a a", "é\xa0é " * 9, "one two " * 4 + "one"]
    for _ in range(400):
        words = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 40))]
        a, p = rng.randrange(len(words)), rng.randint(1, 6)
        texts.append(rng.choice([" ", "\n", " \t "]).join(words[:a] + words[a:a + p] * rng.randint(1, 6)))
    return texts


@pytest.mark.parametrize("periods", [3, 4])
def test_runs_equal_a_search_by_period(spark, periods):
    texts = repeating_texts()
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in periodic.collapse_runs(docs, min_periods=periods).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words, 6, periods)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs and got[i].n_words == len(words)
        assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


def test_long_passages_that_repeat():
    rng = random.Random(3)
    passage = [str(rng.randint(0, 10**6)) for _ in range(30_000)]
    texts = [" ".join(["before", *passage * 4, passage[0], "after"]), " ".join(passage)]
    assert [r.tolist() for r in periodic.find_runs(texts)[1]] == [[[1, 120_001, 30_000]], []]


def test_stretches_without_runs_are_passed_over():
    import numpy as np

    words = np.array([1, 2, 3, 4, 1, 2, 3, 9, 8, 7, 5, 6, 5, 6, 5, 6, 5, 6, 10, 11, 12])
    start, end = periodic.possible_runs(words, np.zeros(len(words), int), np.array([len(words)]))
    assert len(start) == 1 and start[0] == 10 and 18 <= end[0] < len(words) + 1


URLS = ["https://Example.ORG/es/1", "http://www.example.org/en/123?x=/es/", "http://myexample.org/en/1", "ftp://a.com/fr/x#y", "https://com/de/", "https://b.net",
        "https://org", "x://org/", "no scheme/org/", "", None, "a://b.org?u=://c.com/de/", "https://d.net/cart/7", "https://d.com/de/cart/", "https://e.net/carts/", "http://a.org:80/es/", "http://é.org/\n/x"]


def test_url_verdicts_equal_sql(spark, sf0001, scratch):
    pages = spark.createDataFrame(list(enumerate(URLS * 2)), "page_id long, url string").repartition(3)
    pages.write.parquet(f"{scratch}/pages.parquet")
    for folder, files in ((sf0001, "pages.parquet"), (scratch, "pages.parquet/*.parquet")):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{folder}/{files}')")
        want = con.execute(url_rules.URL_VERDICTS_SQL)
        got = url_rules.url_verdicts(spark, folder)
        assert got.columns == [c[0] for c in want.description]
        assert sorted(map(tuple, got.collect())) == sorted(want.fetchall())


def test_rules_equal_trying_each_one(spark):
    rng = random.Random(4)
    hosts, parts = ["a.b", "x.a.b", "b", "c-d.b", "a.c"], ["en", "de", "1", "12", "a-b", "x.y"]
    urls = [f"http://{rng.choice(hosts)}/" + "/".join(rng.choice(parts) for _ in range(rng.randint(0, 3))) for _ in range(300)]
    rules = [UrlRule(rng.choice([ALLOW, BLOCK]), p) for p in {
        f"{rng.choice([*hosts, '*', '*.b'])}/" + rng.choice(["", "*", "*-"]) + "/".join(rng.choice(parts) for _ in range(rng.randint(0, 2))) for _ in range(60)}]
    rules += [UrlRule(BLOCK, "b/"), UrlRule(ALLOW, "b/")]

    def fits(pattern: str, url: str) -> bool:
        def spelled(rule: str, text: str, whole: bool) -> bool:
            if not rule:
                return not text or not whole
            if rule[0] == "*":
                return any(spelled(rule[1:], text[k:], whole) for k in range(len(text) + 1))
            return bool(text) and text[0] == rule[0] and spelled(rule[1:], text[1:], whole)

        host, _, path = url.removeprefix("http://").partition("/")
        own, _, start = pattern.partition("/")
        names = host.split(".")
        return any(spelled(own, ".".join(names[k:]), True) for k in range(len(names))) and spelled(start, path, False)

    pages = spark.createDataFrame([(u, "mine") for u in urls], "url string, verdict string")
    for r in url_rules.judge_urls(pages, rules, default="unknown").collect():
        best = max(((not p.startswith("*"), len(p), p, v) for v, p in rules if fits(p, r.url)), default=(0, 0, None, "unknown"))
        assert (r.rule, r.verdict) == best[2:], r.url
    assert {r.verdict for r in url_rules.judge_urls(pages, []).collect()} == {ALLOW}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_source_comparison_equals_sql(spark, sf001, scratch):
    rng = random.Random(8)
    words = ["Word", "word's", "été", "日本語" * 30, "a", "averyveryverylongterm" * 5, "averyveryverylongterm" * 5 + "x", "rare"]
    rows = [(i, rng.choice(["en", None, ""]), rng.choice(["s1", "s2", None, "é"]), " ".join(rng.choice(words[:7]) for _ in range(rng.randint(0, 9)))) for i in range(300)]
    rows += [(1, "xx", "s1", "few documents"), (1, "xx", "s1", "few documents"), (2, "xx", "s2", None), (3, "en", "no terms", "12 !?"), (4, "en", "s1", "rare")]
    spark.createDataFrame(rows, "doc_id long, lang string, source string, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    for folder, files in ((sf001, "documents.parquet"), (scratch, "documents.parquet/*.parquet")):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/{files}')")
        want = con.execute(divergence.SOURCE_DIVERGENCE_SQL)
        got = divergence.source_divergence_report(spark, folder)
        assert got.columns == [c[0] for c in want.description]
        assert sorted(map(tuple, got.collect())) == sorted(want.fetchall())


def test_source_comparison_without_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(docs).count() == 0


def test_counts_passed_on_in_small_parts_add_up(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(divergence, "HELD", 2)
    texts = ["a b c", "a b", "a", "c c d e"]
    frames = [pd.DataFrame({"lang": "x", "text": texts})]
    got = pd.concat(divergence._counted(frames, divergence.terms_of, ["lang", "term", "n"])).groupby("term")["n"].sum().to_dict()
    assert got == {b"a": 3, b"b": 2, b"c": 3, b"d": 1, b"e": 1}


def test_counts_are_not_sorted_to_find_the_frequent_terms(spark, monkeypatch, capsys):
    docs, plans = spark.createDataFrame([("river mountain", "en", s) for s in "ab" * 3], "text string, lang string, source string"), {}
    write = Staging.write

    def explained(self, rows, name):
        capsys.readouterr()
        rows.explain()
        plans[name] = capsys.readouterr().out
        return write(self, rows, name)

    monkeypatch.setattr(Staging, "write", explained)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if there were too many terms to send to every executor
    try:
        assert divergence.source_divergence(docs, min_docs=2).count() == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for step in ("uses", "prefixes_16"):
        assert "Join" in plans[step] and "SortMergeJoin" not in plans[step]
