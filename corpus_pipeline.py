"""The training-corpus pipeline: from raw documents to packed sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and
works on everything that the one before has kept; all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import languages, lines, near_duplicates, packing, pii
from riskloom.llm.frames import Staging
from riskloom.sources.tables import read_table

SIMILARITY = 80  # per cent of shared five-word shingles from which documents count as near duplicates


def _like(new: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the text's length brought up to date."""
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return new.select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language; if no document is labelled with one, only those without any letters."""
    model = languages.fit_languages(docs)
    if not model.names:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return languages.identify(docs, model).filter(F.col("lang_pred") != languages.UNKNOWN).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that a document of smaller id holds."""
    return _like(lines.dedup_lines(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs, similarity=SIMILARITY).select(docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put labels in place of personal data."""
    return _like(pii.sanitise(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document piece, and its place in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data removal", remove_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again by the next stage."""
    staging = Staging(spark, "pipeline")
    docs, last = read_table(spark, sf_dir, "documents"), None
    for number, (_, stage) in enumerate(STAGES):
        docs = staging.write(stage(spark, docs, sf_dir), f"stage_{number}")
        if last is not None:
            staging.drop(last)
        last = f"stage_{number}"
    return docs
