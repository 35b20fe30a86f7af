"""Packing tokenised documents into training sequences of fixed length.

Texts are tokenised and cut into pieces of at most one sequence. The pieces
then pass, longest first, through bounded-space best-fit packers: each holds a
fixed number of open sequences, listed by free space, with one bit for each
free space that occurs. A piece goes to the fullest sequence that has room for
it; where too many are open, the fullest one closes.
"""

from __future__ import annotations

import os
import zlib
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.frames import ragged, text_batches
from riskloom.llm.pieces import split_pieces
from riskloom.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
OPEN_SEQUENCES = 1 << 17
PACKER_ROWS = 20_000
BATCH_CHARS = 1_000_000
BATCH_CHARS_WITH_IDS = 300_000  # kept ids take memory too
KNOWN_PIECES = 500_000

_tokenizers: dict[str, Tokenizer] = {}
_known: dict[str, KnownPieces] = {}  # by tokenizer file


def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, read once in each Python process."""
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process for each core
        _tokenizers[path] = Tokenizer.from_file(path)
    return _tokenizers[path]


class KnownPieces:
    """Token ids of the pieces met so far, end to end in one array.

    Pieces are known by their keys, sorted in another array: a dictionary of
    as many strings takes ten times the memory.
    """

    def __init__(self, path: str):
        self.tokenizer = tokenizer(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, number in vocabulary.items():
            self.token_bytes[number] = len(token)  # byte-level vocabularies write each byte as one character
        self.keys, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each piece, or -1 if it is new."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.numbers[at], -1)

    def learn(self, words: list[str], keys: np.ndarray) -> None:
        """Tokenise new pieces.

        Pieces of one blank and what follows it stay separate when they are
        joined, so they go through the tokenizer as one text, and the tokens'
        lengths tell them apart again.
        """
        separate = np.array([w[0] == " " and not w[-1].isspace() for w in words], dtype=bool)
        joined, alone = list(compress(words, separate)), [w for w, s in zip(words, separate, strict=True) if not s]
        parts, sizes = [self.ids], [self.sizes]
        if joined:
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(joined)], add_special_tokens=False)[0].ids, dtype=np.uint32)
            word_ends = np.cumsum([len(w.encode()) for w in joined])
            last = np.searchsorted(np.cumsum(self.token_bytes[ids]), word_ends) + 1
            parts.append(ids)
            sizes.append(np.diff(last, prepend=0))
        if alone:
            coded = [c.ids for c in self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)]
            parts.append(np.array([i for c in coded for i in c], dtype=np.uint32))
            sizes.append(np.array([len(c) for c in coded], dtype=np.int64))
        keys = np.concatenate([keys[separate], keys[~separate]])
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys, self.numbers = np.insert(self.keys, at, keys[order]), np.insert(self.numbers, at, len(self.numbers) + order)
        self.ids, self.sizes = np.concatenate(parts), np.concatenate(sizes)


def token_ids(texts: list[str], path: str) -> list[np.ndarray]:
    """Token ids of each text; pieces that recur are tokenised once and then remembered."""
    split = split_pieces(texts)
    if path in _known and len(_known[path].numbers) > KNOWN_PIECES:
        del _known[path]  # before the new one is built, so that only one takes memory
    if path not in _known:
        _known[path] = KnownPieces(path)
    known = _known[path]
    new = known.find(split.keys) < 0
    known.learn(list(compress(split.words, new)), split.keys[new])
    order = known.find(split.keys)[split.order]
    sizes = known.sizes[order]
    ids = known.ids[ragged((np.cumsum(known.sizes) - known.sizes)[order], sizes)]
    ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(split.per_text)]
    return np.split(ids, ends[:-1]) if texts else []


def cut_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_OF_TEXT,
               keep_ids: bool = True, special: tuple[str, ...] = ("<|endoftext|>",)) -> DataFrame:
    """Tokenise whole texts, add ``end_id``, and cut what is longer than ``size``.

    Of a cut document the first piece may be shorter, the others are full.
    Returns doc_id, piece, start, length, ids_crc32 and, if wanted, the ids
    themselves. A null or empty text is one piece holding ``end_id`` alone;
    repeated rows are packed as often as they occur. Texts that hold a special
    token's string go through the tokenizer whole, since it may stand for one id.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def run(frames):
        for frame in text_batches(frames, limit=BATCH_CHARS_WITH_IDS if keep_ids else BATCH_CHARS):
            texts = frame["text"].fillna("").tolist()
            coded = token_ids(texts, tokenizer_path)
            rows = []
            for doc, text, ids in zip(frame["doc_id"].tolist(), texts, coded, strict=True):
                if any(s in text for s in special):
                    ids = tokenizer(tokenizer_path).encode(text, add_special_tokens=False).ids
                ids = np.append(np.asarray(ids, dtype="<u4"), np.uint32(end_id)).astype("<u4")
                first = len(ids) % size or size
                for k, start in enumerate([0, *range(first, len(ids), size)]):
                    own = ids[start:start + (size if k else first)]
                    rows.append((doc, k, start, len(own), zlib.crc32(own.tobytes()), *([own.astype(np.int32)] if keep_ids else [])))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])])
            out["doc_id"] = pd.array(out["doc_id"].where(out["doc_id"].notna(), None), dtype="Int64")
            yield out

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInPandas(run, schema)


class BestFit:
    """Online best-fit with at most ``most`` open sequences."""

    def __init__(self, size: int, most: int, first: int):
        self.size, self.most, self.next = size, most, first
        self.open: list[list[int]] = [[] for _ in range(size + 1)]
        self.bits = self.count = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of this length, and the offset there."""
        if fits := self.bits >> length:
            free = (fits & -fits).bit_length() - 1 + length
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.next
            self.next += 1
        if left := free - length:
            self.open[left].append(sequence)
            self.bits |= 1 << left
            self.count += 1
            if self.count > self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
        return sequence, self.size - free

    def _take(self, free: int) -> int:
        sequence = self.open[free].pop()
        self.count -= 1
        if not self.open[free]:
            self.bits &= ~(1 << free)
        return sequence


def pack_pieces(pieces: DataFrame, packers: int, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``size``.

    Pieces are dealt evenly to ``packers`` tasks, and each packs its share
    from the longest to the shortest. Sequence numbers are distinct between
    tasks; inside a sequence the offsets leave no gap. A task that is run
    again packs the same rows in the same order.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"

    def run(batches):
        packer = None
        for batch in batches:  # Arrow's own, so that token ids pass through as they are
            if packer is None and batch.num_rows:
                packer = BestFit(size, most_open, batch.column("__packer")[0].as_py() << 33)
            placed = [packer.place(n) for n in batch.column("length").to_pylist()]
            columns = {n: batch.column(n) for n in batch.schema.names if n != "__packer"}
            yield pa.RecordBatch.from_pydict({**columns, "sequence_id": pa.array([p[0] for p in placed], pa.int64()),
                                              "offset": pa.array([p[1] for p in placed], pa.int64())})

    # Dealt by hash: a range would be sampled first, and the pieces tokenised twice.
    dealt = pieces.repartition(packers, "doc_id", "piece", "length")
    dealt = dealt.withColumn("__packer", F.spark_partition_id())
    return dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, keep_ids: bool = True) -> DataFrame:
    """Tokenise, cut and pack documents; one packer works on about ``PACKER_ROWS`` documents."""
    packers = max(1, -(-docs.count() // PACKER_ROWS))
    return pack_pieces(cut_pieces(docs, tokenizer_path, size, keep_ids=keep_ids), packers, size)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, data_dir, "documents"), path, keep_ids=False)
