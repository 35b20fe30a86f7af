"""Language identification that allows for several languages in one text.

Each language is a distribution of letter trigrams. The trigrams of a text are
taken as drawn from a mixture of these; expectation-maximisation finds the
share of each language. Fewer languages explain a text less well, but more of
them must earn their place: of the sets that hold the one, two, three ...
largest shares, the one of best penalised likelihood is chosen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.frames import text_batches
from riskloom.llm.pieces import LETTER, char_classes
from riskloom.sources.tables import read_table

BUCKETS = 1 << 16
SAMPLE = 3000  # labelled texts of each language that a model is fitted on, about
ROUNDS = 8
PENALTY = 4.0  # by which the log-likelihood must rise per language and unit of log text length
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Names, and the probability of each trigram bucket in each language."""

    names: list[str]
    chances: np.ndarray


def trigrams(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, bucket and count of the different trigrams, and which texts have letters.

    Only trigrams with a letter in the middle count; everything that isn't a
    letter looks alike.
    """
    joined = np.frombuffer(("\n".join(texts.str.lower()) + "\n\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    length = texts.str.lower().str.len().to_numpy(np.int64) + 1
    text = np.repeat(np.arange(len(texts)), length)
    letter = char_classes(joined) == LETTER
    seen = np.where(letter, joined, 0).astype(np.uint64)
    middle = np.flatnonzero(letter[:-1])
    middle = middle[middle < len(text)]
    code = (seen[middle - 1] * np.uint64(0x9E3779B97F4A7C15) + seen[middle]) * np.uint64(0xC2B2AE3D27D4EB4F) + seen[middle + 1]
    code = (code * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)
    found, count = np.unique(text[middle] * BUCKETS + code.astype(np.int64), return_counts=True)
    return found // BUCKETS, found % BUCKETS, count, np.bincount(text[middle], minlength=len(texts)) > 0


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Count trigrams by language over about ``sample`` texts of each, chosen by a hash of the text.

    Rows without text or language are left out. What reaches the driver is one
    number for each language and bucket.
    """
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) * F.col("n") < F.lit(sample << 30)

    def count(frames):
        for frame in text_batches(frames):
            text, bucket, n, _ = trigrams(frame["text"])
            yield pd.DataFrame({"lang": frame["lang"].to_numpy()[text], "bucket": bucket, "n": n}).groupby(["lang", "bucket"], as_index=False).sum()

    found = rows.join(F.broadcast(sizes), "lang").filter(draw).select("text", "lang").mapInPandas(count, "lang string, bucket long, n long")
    table = found.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(table["lang"].unique())
    counts = np.full((BUCKETS, len(names)), 0.3)
    counts[table["bucket"].astype(int), [names.index(x) for x in table["lang"]]] += table["n"].astype(float)
    return LanguageModel(names, (counts / counts.sum(axis=0)).astype(np.float64))


def mixtures(model: LanguageModel, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The share of every language in each text, and which texts have letters."""
    text, bucket, count, letters = trigrams(texts)
    n, k = len(texts), len(model.names)
    if not k or not len(text):
        return np.zeros((n, k)), letters
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    rows, entry = text[first], np.repeat(np.arange(len(first)), np.diff(np.append(first, len(text))))
    chance, total = model.chances[bucket], np.add.reduceat(count, first)

    def fitted(share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(ROUNDS):
            part = share[entry] * chance
            whole = part.sum(axis=1)
            share = np.add.reduceat(part * (count / whole)[:, None], first, axis=0) / total[:, None]
        return share, np.add.reduceat(count * np.log((share[entry] * chance).sum(axis=1)), first)

    full, fit = fitted(np.full((len(first), k), 1 / k))
    order = np.argsort(-full, axis=1, kind="stable")
    rank = np.argsort(order, axis=1, kind="stable")
    best, value = full, fit - PENALTY * k * np.log(total + 1)
    for size in range(1, k):
        start = np.where(rank < size, np.maximum(full, 1e-6), 0)
        share, fit = fitted(start / start.sum(axis=1, keepdims=True))
        better = (new := fit - PENALTY * size * np.log(total + 1)) >= value
        best, value = np.where(better[:, None], share, best), np.where(better, new, value)
    out = np.zeros((n, k))
    out[rows] = best
    return out, letters


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, the language of largest share, ``score``, that share, and ``languages``, all chosen ones.

    A text that is null or has no letters is ``und`` with score 0, and so is
    every text if the model knows no language. Columns of these names are
    replaced; every row is returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few numbers for each language and bucket

    @F.pandas_udf("lang_pred string, score double, languages array<string>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        own, parts = shared.value, []
        for frame in text_batches([pd.DataFrame({"text": texts.fillna("")})]):
            share, letters = mixtures(own, frame["text"])
            known = letters & (share.sum(axis=1) > 0)
            top = share.argmax(axis=1) if own.names else np.zeros(len(frame), int)
            parts.append(pd.DataFrame({
                "lang_pred": [own.names[t] if ok else UNKNOWN for t, ok in zip(top, known, strict=True)],
                "score": [min(1.0, float(s[t])) if ok else 0.0 for s, t, ok in zip(share, top, known, strict=True)],
                "languages": [[own.names[i] for i in np.flatnonzero(s > 0.01)] for s in share]}))
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang_pred": [], "score": [], "languages": []})

    found = docs.withColumn("__found", predict(F.col(text_col).cast("string")))
    return found.withColumns({c: F.col(f"__found.{c}") for c in ("lang_pred", "score", "languages")}).drop("__found")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the rest is marked as held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.filter(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", "score")
