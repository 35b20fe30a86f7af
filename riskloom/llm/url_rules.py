"""Allow and block rules for urls, found by their rarest word.

A rule is a host and the start of a path, such as ``example.org/es/``, with
``*`` for any characters. It fits its host, all subdomains of that, and every
path that starts like its own. Each rule is filed under the one of its literal
words that the urls at hold least often; the words of a url then fetch the few
rules that can fit, and only these are tried as regular expressions. All steps
are DataFrame expressions, and no row leaves its task.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.frames import packed, unpacked
from riskloom.llm.lines import LOWER, UPPER
from riskloom.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
WORD_BREAK = "[^A-Za-z0-9]+"
ENTRY = "struct<word:string,regex:string,rule:string,verdict:string,site:boolean,size:int>"


class UrlRule(NamedTuple):
    verdict: str
    pattern: str


SITES = [
    UrlRule(ALLOW, "org/"),
    UrlRule(BLOCK, "example.org/es/"),
    UrlRule(BLOCK, "example.org/en/1"),
    UrlRule(ALLOW, "com/fr/"),
    UrlRule(BLOCK, "com/de/"),
]
# Pages of any site that hold forms and lists instead of text.
PAGES_WITHOUT_TEXT = [UrlRule(BLOCK, f"*/{p}/") for p in ("cart", "checkout", "login", "signup", "wp-admin", "wp-login.php")]


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both are empty if it is null or has no ``://``."""
    text, pattern = F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER), F.regexp_extract(text, pattern, 2)


def rule_regex(pattern: str) -> str:
    """The regular expression of a rule, for a host with the path behind it."""
    def literal(part: str) -> str:
        return re.sub(r"([^A-Za-z0-9/])", r"\\\1", part)

    host, _, path = pattern.partition("/")
    site = "[^/]*" if host == "*" else r"(?:[^/]*\.)?" + "[^/]*".join(map(literal, host.split("*")))
    return f"(?s)^{site}/" + ".*".join(map(literal, path.split("*")))


def rule_words(pattern: str) -> list[str]:
    """Words that every url of a rule holds whole: not those beside a ``*`` or at the rule's end, which can go on."""
    return re.findall(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])", pattern)


def word_counts(pages: DataFrame, words: Iterable[str], url_col: str = "url") -> dict[str, int]:
    """How often the urls hold each of the given words; one number for each word reaches the driver."""
    host, path = address(F.col(url_col))
    found = pages.select(F.explode(F.split(F.concat(host, path), WORD_BREAK)).alias("word")).filter(F.col("word").isin(sorted(set(words))))
    return {r.word: r.n for r in found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}


def _index(rules: list[UrlRule], counts: dict[str, int]) -> tuple[Column, int]:
    """A hash table of the rules by their rarest word, as one constant; rules without a whole word stand under the empty one."""
    slots: list[list[dict]] = [[] for _ in range(max(1, 2 * len(rules)))]
    for verdict, pattern in rules:
        word = min(rule_words(pattern), key=lambda w: (counts.get(w, 0), w), default="")
        slots[zlib.crc32(word.encode()) % len(slots)].append({
            "word": word, "regex": rule_regex(pattern), "rule": pattern, "verdict": verdict, "site": not pattern.startswith("*"), "size": len(pattern)})
    return F.from_json(F.lit(json.dumps(slots)), f"array<array<{ENTRY}>>"), len(slots)


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` that decides and its ``verdict`` to every row.

    The longest fitting rule wins, and a rule for a site beats any for all
    sites; of one pattern given with both verdicts, ``block`` holds. Without a
    fitting rule, ``rule`` is null and the verdict is ``default``, as for a
    url that is null or has no ``://``. Each task holds all rules. Repeated
    rows are judged alike, input columns named like a result are replaced, and
    an empty table stays empty.
    """
    rules = list(rules)
    counts = word_counts(pages, [w for r in rules for w in rule_words(r.pattern)], url_col) if rules else {}
    index, slots = _index(rules, counts)
    host, path = address(F.col(f"`{url_col}`"))
    rows = packed(pages, host=host, path=path)
    rows = rows.withColumn("words", F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.concat("host", "path"), WORD_BREAK))))
    fetched = F.flatten(F.transform("words", lambda w: F.filter(
        F.get(index, (F.crc32(w) % slots).cast("int")), lambda rule: rule["word"] == w)))
    fits = F.filter(fetched, lambda rule: F.regexp_like(F.concat("host", "path"), rule["regex"]))
    best = F.array_max(F.transform(fits, lambda r: F.struct(r["site"].alias("site"), r["size"].alias("size"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    rows = rows.withColumn("best", best)
    return unpacked(rows, pages.columns, host=F.col("host"), path=F.col("path"), rule=F.col("best.rule"),
                    verdict=F.coalesce(F.col("best.verdict"), F.lit(default)))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for sites and else by those for pages without text."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rule = F.when(~F.startswith("rule", F.lit("*")), F.col("rule"))
    return judge_urls(pages, SITES + PAGES_WITHOUT_TEXT).select("page_id", "host", "path", rule.alias("rule"), "verdict")


URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '(?s)^.*?://([^/?#]*)([^?#]*)', 1),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '(?s)^.*?://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages),
rules(verdict, site, start) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
fits AS (
    SELECT p.page_id, p.host, p.path, r.site || r.start AS rule, r.verdict,
           row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.site || r.start) DESC NULLS LAST) AS place
    FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.site) AND starts_with(p.path, r.start))
SELECT page_id, host, path, rule,
       coalesce(verdict, CASE WHEN host <> '' AND regexp_matches(path, '^/(cart|checkout|login|signup|wp-admin|wp-login\.php)/')
                              THEN 'block' ELSE 'allow' END) AS verdict
FROM fits WHERE place = 1
"""
