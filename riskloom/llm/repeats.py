"""Removal of long byte strings that documents of smaller id already hold.

This is the bucket-pointer refinement of suffix sorting, carried out only
where it can matter. The bucket of a text position is named by the bytes that
follow: positions start in buckets of short strings, and each refinement joins
a position's bucket with that of a later offset, reusing the names of the step
before, until ``SPAN`` bytes are told apart. A bucket with positions of one
document only is done.

Names are hashes, so tasks find them on their own. What is shuffled is thinned
first: of all the ``SEED``-byte buckets inside any ``SPAN`` bytes, the one of
smallest name is the anchor. Equal strings have equal anchors, so a string can
only recur where its anchor does, and only there are positions refined.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.frames import Staging, ragged, text_batches
from riskloom.sources.tables import read_table

SPAN = 50
SEED = 24
BATCH_CHARS = 300_000  # few enough for arrays over all positions to stay in the processor's cache
ROOM = SPAN - SEED  # an anchor stands at one of ROOM + 1 places in a string
_BYTES = np.random.default_rng(50).integers(1, 1 << 63, size=256, dtype=np.uint64)
_WEIGHTS = {1: np.uint64(0xD6E8FEB86659FD93), 2: np.uint64(0xA0761D6478BD642F), 4: np.uint64(0xE7037ED1A0B428DB)}
A, B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _refined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of the buckets that two buckets of neighbouring strings make together."""
    mixed = left * A
    mixed ^= right + B
    mixed ^= mixed >> np.uint64(32)
    mixed *= B
    mixed ^= mixed >> np.uint64(29)
    return mixed


def bucket_names(data: np.ndarray, length: int) -> np.ndarray:
    """The bucket of every position, by the ``length`` bytes from there on; refined by doubling."""
    names, size = _BYTES[data], 1
    while size < length:
        step = min(size, length - size)
        if len(names) <= step:
            return names[:0]
        if size < 8:  # names of up to eight bytes need no mixing: a sum with random weights tells them apart
            longer = names[:-step] * _WEIGHTS[size]
            longer += names[step:]
            names = longer
        else:
            names = _refined(names[:-step], names[step:])
        size += step
    return names


def longer_names(names: np.ndarray, size: int, places: np.ndarray, length: int) -> np.ndarray:
    """Buckets by ``length`` bytes at some places only, refined by the ``size``-byte buckets of later offsets."""
    found = names[places]
    for offset in [*range(size, length - size, size), length - size]:
        found = _refined(found, names[places + offset])
    return found


def anchors(seeds: np.ndarray) -> np.ndarray:
    """For each string of ``SPAN`` bytes, where its seed of smallest name stands (the leftmost, if equal)."""
    if len(seeds) <= ROOM:
        return np.zeros(0, np.int64)
    # The place takes the low bits, so that one minimum over a window finds name and place. Windows grow by doubling.
    low = np.uint64((1 << 28) - 1)
    at = np.arange(len(seeds), dtype=np.uint64)
    best, width = (seeds & ~low) | (at & low), 1
    while width <= ROOM:
        step = min(width, ROOM + 1 - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    at = at[:len(best)]
    return (at + ((best - at) & low)).astype(np.int64)


class Laid:
    """The texts of a frame as bytes, end to end between gaps of ``SPAN`` zero bytes, and the runs of strings with one anchor."""

    def __init__(self, texts: pd.Series):
        raw = [t.encode("utf-8", "surrogatepass") for t in texts.fillna("")]
        self.length = np.array([len(r) for r in raw], dtype=np.int64)
        self.start = np.cumsum(self.length + SPAN) - self.length
        self.data = np.frombuffer(bytes(SPAN).join([b"", *raw, b""]), dtype=np.uint8)

    def runs(self) -> dict[str, np.ndarray]:
        """For each run: text number, place of its first string in the text, number of strings, seed and surroundings."""
        strings = np.maximum(self.length - SPAN + 1, 0)
        text = np.repeat(np.arange(len(strings)), strings)
        place = ragged(np.zeros(len(strings), np.int64), strings)
        seeds = bucket_names(self.data, SEED)
        at = anchors(seeds)[self.start[text] + place] if len(text) else place
        first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1]))) if len(at) else place
        count = np.diff(np.append(first, len(at)))
        anchor, text, place = at[first], text[first], place[first]
        around = longer_names(seeds, SEED, anchor - ROOM, SPAN + ROOM)
        before = (anchor - self.start[text] - place).astype(np.uint64)
        around = _refined(around, before * np.uint64(64) + count.astype(np.uint64))
        return {"text": text, "place": place, "count": count, "seed": seeds[anchor].view(np.int64), "around": around.view(np.int64)}


def _runs(docs: DataFrame, *columns: str) -> DataFrame:
    """The named ones of ``doc, version, run, seed, around`` for every anchor; ``run`` packs place and count."""
    def find(frames):
        for frame in text_batches(frames, limit=BATCH_CHARS):
            r = Laid(frame["text"]).runs()
            found = {"run": r["place"] * 64 + r["count"], "seed": r["seed"], "around": r["around"]}
            yield pd.DataFrame({c: found[c] if c in found else frame[c].to_numpy()[r["text"]] for c in columns})

    return docs.mapInPandas(find, ", ".join(f"{c} long" for c in columns))


def _unpacked_runs(runs) -> np.ndarray:
    runs = np.asarray(runs if runs is not None else [], dtype=np.int64)
    return ragged(runs >> 6, runs & 63)


def _strings(docs: DataFrame) -> DataFrame:
    """``doc, version, place, name`` of every string in the runs listed in ``open``."""
    def find(frames):
        for frame in text_batches(frames, limit=BATCH_CHARS):
            laid = Laid(frame["text"])
            seeds = bucket_names(laid.data, SEED)
            places = [_unpacked_runs(r) for r in frame["open"]]
            size = np.array([len(x) for x in places])
            place = np.concatenate(places)
            yield pd.DataFrame({"doc": np.repeat(frame["doc"].to_numpy(), size), "version": np.repeat(frame["version"].to_numpy(), size),
                                "place": place, "name": longer_names(seeds, SEED, np.repeat(laid.start, size) + place, SPAN).view(np.int64)})

    return docs.mapInPandas(find, "doc long, version long, place long, name long")


def repeated_places(texts: DataFrame, staging: Staging) -> DataFrame:
    """``doc, version, whole, single``: runs, and places of single strings, that a smaller doc holds too."""
    key = ["doc", "version"]
    seeds = _runs(texts, "doc", "seed", "around").groupBy("seed").agg(F.min("doc").alias("first"), F.max("doc").alias("last"),
                                             F.min("around").alias("low"), F.max("around").alias("high"))
    # Positions of one document only are done. So are those whose surroundings are all equal: they recur as a whole.
    seeds = staging.write(seeds.filter("first < last").select("seed", "first", (F.col("low") < F.col("high")).alias("mixed")), "seeds")
    met = staging.write(_runs(texts, "doc", "version", "run", "seed", "around").join(seeds, "seed").filter("mixed or first < doc").drop("seed"), "met")
    staging.drop("seeds")
    # Next, runs are told apart by all their bytes. Only the first document of each kind stays open; the rest recur as a whole.
    # (Stored, the small side leaves Spark free to split a passage that very many documents share over several tasks.)
    kinds = staging.write(met.filter("mixed").groupBy("around").agg(F.min("doc").alias("earliest")), "kinds")
    met = met.join(kinds, "around", "left").withColumn("open", F.col("mixed") & (F.col("earliest") == F.col("doc")))
    lists = met.groupBy(key).agg(F.collect_list(F.when(~F.col("open"), F.col("run"))).alias("whole"),
                                 F.collect_list(F.when(F.col("open"), F.col("run"))).alias("open"))
    lists = staging.write(lists, "runs")
    staging.drop("met", "kinds")
    strings = staging.write(_strings(texts.join(lists.filter(F.size("open") > 0).drop("whole"), key)), "strings")
    firsts = staging.write(strings.groupBy("name").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last"), "firsts")
    single = strings.join(firsts, "name").filter("first < doc").groupBy(key).agg(F.collect_list("place").alias("single"))
    single = staging.write(single, "single")
    staging.drop("strings", "firsts")
    return lists.drop("open").join(single, key, "left")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut out every byte covered by a string of ``SPAN`` bytes that also starts in a document of smaller id.

    Returns the id column, ``kept`` (the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (removed runs). Strings are judged on the
    whole input and never cross documents. A null text counts as empty. Rows
    of null id neither lose bytes nor take them from others; repeated rows
    count as one document. Other columns are left out.
    """
    def cut(frames):
        for frame in text_batches(frames, limit=BATCH_CHARS):
            rows = []
            for doc, text, whole, single in zip(frame["id"], frame["text"].fillna(""), frame["whole"], frame["single"], strict=True):
                raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
                places = np.concatenate([_unpacked_runs(whole), np.asarray(single if single is not None else [], dtype=np.int64)])
                edge = np.bincount(places, minlength=len(raw) + 1) - np.bincount(places + SPAN, minlength=len(raw) + 1) if len(places) \
                    else np.zeros(len(raw) + 1, np.int64)
                gone = np.cumsum(edge)[:len(raw)] > 0
                spans = int((np.diff(np.append(False, gone).astype(np.int8)) == 1).sum())
                rows.append((doc, raw[~gone].tobytes(), len(raw), int(gone.sum()), spans))
            yield pd.DataFrame(rows, columns=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    staging = Staging(docs.sparkSession, "repeats")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"),
                        F.xxhash64(F.col(text_col)).alias("version"))
    # The version tells texts of one id apart. Where ids are unique it is constant, so that the rows of all anchors shuffle without it.
    versions = texts.filter("doc is not null").groupBy("doc").agg(F.min("version").alias("low"), F.max("version").alias("high"))
    if versions.filter("low < high").isEmpty():
        texts = texts.withColumn("version", F.lit(0).cast("long"))
    places = staging.write(repeated_places(texts.filter("doc is not null"), staging), "places")
    staging.drop("runs", "single")
    rows = texts.join(places, ["doc", "version"], "left").select(F.col("doc").alias("id"), "text", "whole", "single")
    return rows.mapInPandas(cut, "id long, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("id", id_col)


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated from earlier ones, and the digest of the rest."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
