"""Finding and removing personal data, and the words that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern. The rest follows from the corpus: for each word and found value, the
different texts that hold both are counted, and those that hold either.
A word that nearly always comes with one and the same value reveals it even
when the value itself is gone, so it is removed too where its disclosure
(the share of its texts that hold the value) passes a threshold. That share
must be more than chance: a value that all texts hold is revealed by none of
their words. And the word must belong to the value, not just to some of the
many texts that hold it, so a site's common address leaves its texts alone.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.frames import ROW, Staging, packed, unpacked
from riskloom.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone", "term"]
MARK, SPARE = "\x01", "\x02"
# Loops are possessive: they give the same matches as plain ones, but need no stack for long texts. An address is only
# tried from the start of a run of its characters, or from the end of the match before.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SMALL_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
MIN_WORD = 4
MIN_TEXTS = 2  # a word of a single text leads to no other
DISCLOSURE = 0.8
BELONGING = 0.5  # share of a value's texts that must hold a word which reveals it
IN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.length(digits)
    return {
        "email": F.lit(True),
        "ip": match.rlike(rf"^{SMALL_PART}(?:\.{SMALL_PART}){{3}}$"),
        "card": n.between(12, 19) & F.call_function("luhn_check", digits),
        "phone": n.between(9, 15),
        "term": F.lit(True),
    }[kind]


def _parts(text: Column, pattern: str) -> Column:
    """Text before the first match, the match, text up to the next one, and so on."""
    return F.split(F.regexp_replace(text, pattern, f"{MARK}$0{MARK}"), MARK, -1)


SPAN = "struct<start:int,end:int,kind:int,value:string>"


def _spans(parts: Column, kind: str) -> Column:
    """Matches as structs of start, end, kind number and value; what fails its check is left out."""
    none = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.char_length(part)
        span = F.struct(state["at"].alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind"), part.alias("value"))
        found = F.when(state["match"] & _valid(kind, part), F.concat(state["out"], F.array(span))).otherwise(state["out"])
        return F.struct(end.alias("at"), (~state["match"]).alias("match"), found.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("match"), none.alias("out"))
    return F.when(F.size(parts) > 1, F.aggregate(parts, start, step, lambda s: s["out"])).otherwise(none)


def _found(rows: DataFrame) -> DataFrame:
    """Add ``base``, the spans found by pattern in ``body``, by start and then kind."""
    kept = rows.columns
    safe = F.translate(F.col("body"), MARK, SPARE)
    rows = rows.withColumns({f"parts_{k}": _parts(safe, p) for k, p in PATTERNS.items()})
    spans = [_spans(F.col(f"parts_{k}"), k) for k in PATTERNS]
    return rows.select(*kept, F.array_sort(F.concat(*spans), _by_start).alias("base"))


def _by_start(a: Column, b: Column) -> Column:
    def order(x: Column) -> Column:
        return x["start"].cast("long") * len(KINDS) + x["kind"]

    return F.signum(order(a) - order(b)).cast("int")


def _words(text: Column) -> Column:
    """Lower-case words of at least four characters."""
    return F.filter(F.split(F.lower(text), WORD_BREAK, -1), lambda w: F.char_length(w) >= MIN_WORD)


def _texts_with_values(rows: DataFrame) -> DataFrame:
    """Each different text with found values: ``b1, b2, values, terms``, the words being those outside the values."""
    found = _found(rows).filter(F.size("base") > 0).withColumnRenamed("base", "spans")
    values = F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))
    terms = F.array_distinct(_words(_redacted(lambda span: F.lit(" "))))
    return found.select(*_same_text(), values.alias("values"), terms.alias("terms")).dropDuplicates(["b1", "b2"])


def _same_text() -> list[Column]:
    return [F.xxhash64("body").alias("b1"), F.xxhash64(F.lit(7), "body").alias("b2")]


def revealing_terms(docs: DataFrame, staging: Staging, text_col: str = "text", min_texts: int = MIN_TEXTS,
                    disclosure: float = DISCLOSURE, belonging: float = BELONGING) -> DataFrame:
    """The words to remove from each text: ``b1, b2`` (hashes of the text) and ``terms``.

    A word counts as revealing if at least ``min_texts`` different texts hold
    it together with one value, wherever they stand, and those make up at least
    the share ``disclosure`` of all texts that hold the word and ``belonging``
    of those that hold the value. The first share must also be larger than the
    value's share of all texts.
    """
    rows = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("body"))
    private = staging.write(_texts_with_values(rows), "private_texts")
    values = private.select("b1", "b2", F.explode("values").alias("value"))
    often = values.groupBy("value").agg(F.count(F.lit(1)).alias("of_value")).filter(F.col("of_value") >= min_texts)
    values = staging.write(values.join(often, "value"), "repeated_values")
    pairs = values.join(private, ["b1", "b2"]).select("value", "of_value", F.explode("terms").alias("term"))
    pairs = pairs.groupBy("term", "value", "of_value").agg(F.count(F.lit(1)).alias("together")).filter(
        (F.col("together") >= min_texts) & (F.col("together") >= F.lit(belonging) * F.col("of_value")))
    held = private.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("held"))
    # Texts without any value can only lower the share, so what fails among the others is out.
    close = pairs.select("term", "together", "of_value").distinct().join(held, "term").filter(F.col("together") >= F.lit(disclosure) * F.col("held"))
    close = staging.write(close, "close_terms")
    # Stored once more by themselves, so that Spark knows how small they are when it plans the join with the words of all documents.
    close_words = staging.write(close.select("term").distinct(), "close_words")
    words = rows.select(*_same_text(), F.explode(_words(F.col("body"))).alias("term")).join(close_words, "term", "left_semi")
    seen = staging.write(words.distinct(), "seen_terms")
    others = seen.join(private.select("b1", "b2"), ["b1", "b2"], "left_anti").groupBy("term").agg(F.count(F.lit(1)).alias("others"))
    texts = rows.select(*_same_text()).distinct().count()
    total = F.col("held") + F.coalesce("others", F.lit(0))
    telling = close.join(others, "term", "left").filter(
        (F.col("together") >= F.lit(disclosure) * total) & (F.col("together") / total > F.col("of_value") / F.lit(texts)))
    telling = staging.write(telling.select("term").distinct(), "telling_terms")
    out = seen.join(telling, "term", "left_semi").groupBy("b1", "b2").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    return staging.write(out, "terms_by_text")


def sanitise(docs: DataFrame, text_col: str = "text", min_texts: int = MIN_TEXTS, disclosure: float = DISCLOSURE) -> DataFrame:
    """Replace personal data in whole texts by the name of its kind and drop the words that reveal it.

    Adds ``spans``, an array of (start, end, kind) over the old text in code
    points, end exclusive, by start and then in the order of ``KINDS``. Where
    spans overlap, the first one's label stands for all. A null text counts as
    empty; every row is returned, whatever its id, and repeated rows are
    treated alike. Input columns named like a result are replaced.
    """
    staging = Staging(docs.sparkSession, "personal_data")
    terms = revealing_terms(docs, staging, text_col, min_texts, disclosure)
    rows = packed(docs, body=F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    rows = rows.select(ROW, "body", *_same_text()).join(terms, ["b1", "b2"], "left")
    rows = _found(rows.select(ROW, "body", "terms"))
    listed = F.array_join(F.transform("terms", lambda t: F.concat(F.lit("\\Q"), t, F.lit("\\E"))), "|")
    pattern = F.concat(F.lit(rf"(?iu)(?<!{IN_WORD})(?:"), listed, F.lit(rf")(?!{IN_WORD})"))
    marked = F.regexp_replace(F.translate(F.col("body"), MARK, SPARE), pattern, F.lit(f"{MARK}$0{MARK}"))
    rows = rows.withColumn("term_parts", F.when(F.size("terms") > 0, F.split(marked, MARK, -1)))
    none = F.array().cast(f"array<{SPAN}>")
    added = F.coalesce(_spans(F.col("term_parts"), "term"), none)
    rows = rows.select(ROW, "body", F.array_sort(F.concat("base", added), _by_start).alias("found"))
    names = F.array(*[F.lit(k) for k in KINDS])
    spans = F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["kind"]).alias("kind")))
    return unpacked(rows.select(ROW, "body", spans.alias("spans")), docs.columns, **{text_col: _redacted(), "spans": F.col("spans")})


def _label(span: Column) -> Column:
    return F.when(span["kind"] == "term", F.lit("")).otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))


def _redacted(label: Callable[[Column], Column] = _label) -> Column:
    """``body`` with a label in place of each span."""
    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("body"), state["at"] + 1, span["start"] - state["at"])
        new = F.when(span["start"] >= state["at"], F.concat(state["out"], F.array(gap, label(span)))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), new.alias("out"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["out"], ""), F.substring(F.col("body"), state["at"] + 1, F.char_length("body")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.when(F.size("spans") > 0, F.aggregate("spans", start, step, finish)).otherwise(F.col("body"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data by kind, and where it stands, for every document."""
    found = sanitise(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] != "term")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in PATTERNS], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
