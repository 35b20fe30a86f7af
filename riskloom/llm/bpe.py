"""Byte-level BPE encoding and decoding by a table of ranks.

Every different piece of a batch is encoded once. Its bytes are the leaves of
a segment tree whose nodes hold the smallest pair rank below them and the
leftmost place where it stands; a merge reads the root, then updates the two
live neighbours of the merged pair with one path to the root each. The trees
of pieces of similar length are kept as rows of one array and worked on
together.
"""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.frames import ragged, text_batches
from riskloom.llm.pieces import split_pieces
from riskloom.sources.tables import read_table

NO_PAIR = np.uint64(0xFFFFFFFFFFFFFFFF)
LONG_PIECE = 256  # bytes; trees above it are worked on one at a time
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


class RankCoder:
    """Encoder and decoder for one rank file (base64 token and rank per line)."""

    def __init__(self, lines: list[bytes]):
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        size = max(ranks.values()) + 1
        self.tokens = np.full(size, b"", dtype=object)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        # Each way to put a token together from two tokens has that token's rank.
        pairs = [((left << 32) | right, rank) for token, rank in ranks.items() for cut in range(1, len(token))
                 if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None]
        table = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2)
        self.pair_keys, self.pair_ranks = np.ascontiguousarray(table[:, 0]), np.ascontiguousarray(table[:, 1])
        self.pairs: dict[int, int] | None = None

    def _leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rank and place of pairs as one number, so the smallest is the leftmost of least rank."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        value = (self.pair_ranks[at].astype(np.uint64) << np.uint64(32)) | place.astype(np.uint64)
        return np.where((self.pair_keys[at] == key) & (left >= 0) & (right >= 0), value, NO_PAIR)

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
        length = np.array([len(w) for w in words], dtype=np.int64)
        width = np.maximum(2, 1 << np.ceil(np.log2(np.maximum(length, 1))).astype(np.int64))
        for w in np.unique(width[length > 0]).tolist():
            rows = np.flatnonzero((width == w) & (length > 0))
            if w > LONG_PIECE:
                for i in rows.tolist():
                    out[i] = self._merge_long(words[i], w)
                continue
            step = max(1, (1 << 20) // w)
            for a in range(0, len(rows), step):
                part = rows[a:a + step]
                for i, ids in zip(part.tolist(), self._merge([words[i] for i in part], length[part], w), strict=True):
                    out[i] = ids
        return out

    def _merge(self, words: list[bytes], length: np.ndarray, w: int) -> list[np.ndarray]:
        n = len(words)
        ids = np.full((n, w + 1), -1, dtype=np.int64)
        inside = np.arange(w + 1) < length[:, None]
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        places = np.broadcast_to(np.arange(w), (n, w))
        after, before = np.tile(np.arange(1, w + 2), (n, 1)), np.tile(np.arange(-1, w), (n, 1))
        tree = np.full((n, 2 * w), NO_PAIR)
        tree[:, w:] = self._leaf(ids[:, :-1], ids[:, 1:], places)
        level = w
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        live = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(live):
            root = tree[live, 1]
            at = (root & np.uint64(0xFFFFFFFF)).astype(np.int64)
            gone = after[live, at]
            ids[live, at] = (root >> np.uint64(32)).astype(np.int64)
            ids[live, gone] = -1
            nxt = after[live, gone]
            after[live, at] = nxt
            before[live, np.minimum(nxt, w)] = np.where(nxt <= w, at, before[live, np.minimum(nxt, w)])
            self._update(tree, live, gone, np.full(len(live), NO_PAIR), w)
            right = np.where(nxt <= w, ids[live, np.minimum(nxt, w)], -1)
            self._update(tree, live, at, self._leaf(ids[live, at], right, at), w)
            prev = before[live, at]
            has = prev >= 0
            rows, p = live[has], prev[has]
            self._update(tree, rows, p, self._leaf(ids[rows, p], ids[rows, at[has]], p), w)
            live = live[tree[live, 1] != NO_PAIR]
        kept = ids >= 0
        return np.split(ids[kept], np.cumsum(kept.sum(axis=1))[:-1])

    def _merge_long(self, word: bytes, w: int) -> np.ndarray:
        """The same tree for one long piece, in plain integers."""
        if self.pairs is None:
            self.pairs = dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist(), strict=True))
        pairs, none, n = self.pairs, 1 << 64, len(word)
        ids = self.byte_ids[np.frombuffer(word, dtype=np.uint8)].tolist()
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]

        def leaf(i: int, j: int) -> int:
            rank = pairs.get(ids[i] << 32 | ids[j])
            return none if rank is None else rank << 32 | i

        tree = [none] * (2 * w)
        tree[w:w + n - 1] = [leaf(i, i + 1) for i in range(n - 1)]
        for node in range(w - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(i: int, value: int) -> None:
            node = i + w
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                node >>= 1
                value = min(value, other)
                if tree[node] == value:
                    break
                tree[node] = value

        while (root := tree[1]) != none:
            at = root & 0xFFFFFFFF
            gone = after[at]
            ids[at], ids[gone] = root >> 32, -1
            after[at] = nxt = after[gone]
            update(gone, none)
            if nxt < n:
                before[nxt] = at
            update(at, leaf(at, nxt) if nxt < n else none)
            if (prev := before[at]) >= 0:
                update(prev, leaf(prev, at))
        return np.array([i for i in ids if i >= 0], dtype=np.int64)

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, place: np.ndarray, value: np.ndarray, w: int) -> None:
        node = np.minimum(place, w - 1) + w
        inside = place < w
        rows, node, value = rows[inside], node[inside], value[inside]
        tree[rows, node] = value
        size = w
        while size > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            size >>= 1

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = split_pieces(texts)
        coded = self.encode_words([w.encode("utf-8", "surrogatepass") for w in split.words])
        sizes = np.array([len(c) for c in coded], dtype=np.int64)
        flat = np.concatenate(coded) if coded else np.zeros(0, np.int64)
        starts = np.cumsum(sizes) - sizes
        ids = flat[ragged(starts[split.order], sizes[split.order])]
        text_no = np.repeat(np.arange(len(texts)), split.per_text)
        per_text = np.bincount(text_no, weights=sizes[split.order], minlength=len(texts)).astype(np.int64)
        return np.split(ids, np.cumsum(per_text)[:-1]) if len(texts) else []

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids].tolist())


_coders: dict[str, RankCoder] = {}


def coder(path: str) -> RankCoder:
    """The coder of a rank file, read once in each Python process."""
    if path not in _coders:
        with open(path, "rb") as f:
            _coders[path] = RankCoder(f.readlines())
    return _coders[path]


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts: the id column and ``tokens`` (array of ids).

    A null text counts as an empty one, which has no tokens. Rows are worked
    on one by one, so repeated rows and null ids give a row each; other
    columns are left out.
    """
    def run(frames):
        for frame in text_batches(frames):
            yield pd.DataFrame({"id": frame["id"], "tokens": coder(ranks_path).encode(frame["text"].fillna("").tolist())})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInPandas(run, f"id {docs.schema[id_col].dataType.simpleString()}, tokens array<int>") \
        .withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, ranks_path: str, tokens_col: str = "tokens") -> DataFrame:
    """Add ``decoded`` (binary), the bytes that the ids of ``tokens`` stand for; null ids stay null."""
    @F.pandas_udf("binary")
    def decoded(tokens: pd.Series) -> pd.Series:
        return tokens.map(lambda ids: None if ids is None else coder(ranks_path).decode(np.asarray(ids, dtype=np.int64)))

    return encoded.withColumn("decoded", decoded(tokens_col))


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text in one pass and keep counts and SHA-256 digests instead of the ids."""
    def run(frames):
        own = coder(ranks_path)
        names = np.array([str(i) for i in range(len(own.tokens))], dtype=object)
        for frame in text_batches(frames):
            coded = own.encode(frame["text"].fillna("").tolist())
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "n_tokens": [len(c) for c in coded],
                "ids_sha256": [hashlib.sha256(",".join(names[c].tolist()).encode()).hexdigest() for c in coded],
                "decoded_sha256": [hashlib.sha256(own.decode(c)).hexdigest() for c in coded]})

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document, with the multilingual ranks."""
    return round_trip_digests(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
