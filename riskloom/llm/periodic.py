"""Passages that repeat themselves over and over: finding every run of words, and collapsing it to one period.

A run is a stretch of consecutive words that repeats with a smallest period and
cannot be extended. Every run holds a Lyndon word of its period's length that is
the longest one from its place on, for the usual or the reversed order of words
(the runs theorem), so the longest Lyndon words of both orders are all candidates
there are. Each is extended to both sides by longest common extensions: the depth
of the lowest common ancestor of two leaves in the suffix tree of the words, and
of the reversed words, read off an Euler tour in constant time.

Trees are only built where a run can be. Inside a run each three words come again
at most one period later, and for long enough; stretches without that are passed
over, which loses nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import ragged, text_batches

MIN_WORDS = 6
MIN_PERIODS = 4  # how often a passage must come in a row
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
BATCH_CHARS = 2_000_000


def suffix_tree(words: list[int], base: int) -> tuple[list[int], list[int], dict[int, int]]:
    """Ukkonen's suffix tree of numbers below ``base``, the last of which occurs once.

    Returns where the label of the edge into each node starts and ends, and the
    child of node ``n`` by the first number ``c`` of its edge at ``n * base + c``.
    """
    n = len(words)
    start, stop, link, child = [0], [0], [0], {}
    node = edge = length = waiting = 0
    for i, word in enumerate(words):
        waiting += 1
        inner = 0
        while waiting:
            if not length:
                edge = i
            key = node * base + words[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                start.append(i)
                stop.append(n)
                link.append(0)
                if inner:
                    link[inner] = node
                    inner = 0
            else:
                first = start[below]
                span = min(stop[below], i + 1) - first
                if length >= span:
                    edge += span
                    length -= span
                    node = below
                    continue
                if words[first + length] == word:
                    length += 1
                    if inner:
                        link[inner] = node
                    break
                fork = len(start)
                start += [first, i]
                stop += [first + length, n]
                link += [0, 0]
                child[key] = fork
                child[fork * base + word] = fork + 1
                child[fork * base + words[first + length]] = below
                start[below] = first + length
                if inner:
                    link[inner] = fork
                inner = fork
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return start, stop, child


class Extensions:
    """Longest common prefixes of any two suffixes of ``words`` (numbers from 1), in constant time each."""

    def __init__(self, words: np.ndarray):
        n, base = len(words) + 1, int(words.max()) + 1
        start, stop, child = suffix_tree([*words.tolist(), 0], base)
        keys = np.fromiter(child, np.int64, len(child))
        order = np.argsort(-keys)  # by parent, largest first number first: a stack gives them back in rising order
        nodes = np.fromiter(child.values(), np.int64, len(child))[order]
        parents = keys[order] // base
        begin = np.searchsorted(-parents, -np.arange(len(start))).tolist()
        end = np.searchsorted(-parents, -np.arange(len(start)), side="right").tolist()
        nodes = nodes.tolist()
        # The tour keeps, between each two leaves, the depth of the highest node that it passes: their lowest common ancestor.
        leaves, turns, low = [], [], 0
        stack, above = [0], [0]
        while stack:
            node, depth = stack.pop(), above.pop()
            low = min(low, depth)
            depth += stop[node] - start[node]
            if begin[node] == end[node]:
                leaves.append(n - depth)
                turns.append(low)
                low = n
            else:
                own = nodes[begin[node]:end[node]]
                stack += own
                above += [depth] * len(own)
        self.rank = np.empty(n, np.int64)
        self.rank[leaves] = np.arange(n)
        self.lowest = [np.array(turns, np.int32)]
        while (step := 1 << (len(self.lowest) - 1)) * 2 <= n:
            last = self.lowest[-1]
            self.lowest.append(np.minimum(last[:-step], last[step:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of suffixes ``a`` and ``b``, which differ in each pair."""
        first, last = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp((last - first).astype(float))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.lowest[k][first[own] + 1], self.lowest[k][last[own] + 1 - (1 << int(k))])
        return out


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For each place the next one of smaller rank, or the end."""
    out, stack = [len(rank)] * len(rank), []
    for i, r in enumerate(rank):
        while stack and rank[stack[-1]] > r:
            out[stack.pop()] = i
        stack.append(i)
    return np.array(out, np.int64)


def runs_of(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """All runs of a sequence of numbers from 1 on: rows of start, length and smallest period, in this order."""
    n = len(words)
    if n < max(min_words, min_periods):
        return np.zeros((0, 3), np.int64)
    ahead, back = Extensions(words), Extensions(words[::-1])
    rank, places, found = ahead.rank[:n], np.arange(n), []
    for order in (rank, -rank):
        period = _next_smaller(order.tolist()) - places
        right = ahead.common(places, places + period)
        # Leaf n - i of the reversed tree is what stands before place i, read backwards.
        left = back.common(n - places, n - places - period)
        found.append(np.stack([places - left, left + period + right, period], axis=1))
    found = np.concatenate(found)
    found = found[found[:, 1] >= np.maximum(min_words, min_periods * found[:, 2])]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # The same stretch also comes with multiples of its period.
    return found[np.append(True, (np.diff(found[:, :2], axis=0) != 0).any(axis=1))] if len(found) else found


def possible_runs(words: np.ndarray, text: np.ndarray, text_end: np.ndarray, min_periods: int = MIN_PERIODS) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (excluded) of the stretches outside which no run of at least ``min_periods`` (3 or more) periods and six words can be.

    ``words`` are word numbers of several texts, ``text`` the text of each word,
    and ``text_end`` the end of each text. In a run of period q and length L,
    the first L - q - 2 groups of three words come again within q words, and
    these are at least (min_periods - 1) * q - 2, and three for q = 1.
    """
    n = len(words)
    if n < MIN_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    mix = words.astype(np.uint64) + np.uint64(1)
    key = ((mix[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ mix[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ mix[2:]) * np.uint64(0xD6E8FEB86659FD93)
    key = key ^ text[:-2].astype(np.uint64)  # equal keys of different groups only make a stretch longer
    order = np.argsort(key, kind="stable")
    again = np.full(n, n, np.int64)
    same = key[order[1:]] == key[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    again[:-2][text[:-2] != text[2:]] = n
    alive = again < n
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], alive, [False]]).astype(np.int8)))
        # A text's last two words never start a group, so no stretch reaches into the next text.
        start, end = edges[::2], edges[1::2]
        longest = (end - start + 2) // (min_periods - 1)  # period that a run in this stretch can have
        place = ragged(start, end - start)
        stays = again[place] <= np.repeat(longest, end - start)
        if stays.all():
            break
        alive[place[~stays]] = False
    end = np.minimum(end + longest + 2, text_end[text[start]]) if len(start) else end
    # Stretches that overlap hold parts of the same run and are joined.
    if len(start):
        first = np.append(True, start[1:] >= np.maximum.accumulate(end)[:-1])
        start, end = start[first], np.maximum.reduceat(end, np.flatnonzero(first))
    return start, end


def find_runs(texts: list[str], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> tuple[list[list[bytes]], list[np.ndarray]]:
    """The words of each text, and its runs as rows of start, length and period."""
    words = [t.encode().split() for t in texts]  # bytes are split at the six ASCII blanks only
    counts = np.array([len(w) for w in words], np.int64)
    text, text_end = np.repeat(np.arange(len(words)), counts), np.cumsum(counts)
    numbers: dict[bytes, int] = {}
    code = np.fromiter((numbers.setdefault(w, len(numbers)) for own in words for w in own), np.int64, int(counts.sum()))
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for start, end in np.stack(possible_runs(code, text, text_end, min_periods), axis=1).tolist():
        runs = runs_of(np.unique(code[start:end], return_inverse=True)[1] + 1, min_words, min_periods)
        if len(runs):
            own = text[start]
            found[own].append(runs + [start - (text_end[own] - counts[own]), 0, 0])
    none = np.zeros((0, 3), np.int64)
    return words, [np.concatenate(f) if f else none for f in found]


def collapse_runs(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Find the runs of words in whole texts and keep only their first period.

    Words are what stands between ASCII blanks. A run has at least
    ``min_periods`` (3 or more) periods and ``min_words`` (6 or more) words. Adds
    ``n_words`` and ``runs``, an array of (start, length, period) in words by start and then
    period, and replaces the text by the kept words, joined by one space: a
    word goes if any run holds it after that run's first period.

    A null or empty text has no words and becomes empty. Every row is returned,
    repeated ones too; input columns named like a result are replaced, and an
    empty table stays empty. Texts are worked on one by one, so nothing is
    shuffled, and memory depends on the longest repeating stretch of one text.
    """
    if min_periods < 3 or min_words < MIN_WORDS:
        raise ValueError("runs need at least 3 periods and 6 words")

    @F.pandas_udf(f"n_words long, runs {RUNS}, text string")
    def collapse(column: pd.Series) -> pd.DataFrame:
        out = []
        for frame in text_batches([pd.DataFrame({"text": column.fillna("")})], limit=BATCH_CHARS):
            for words, runs in zip(*find_runs(frame["text"].tolist(), min_words, min_periods), strict=True):
                n = len(words)
                if len(runs):
                    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
                    change = np.zeros(n + 1, np.int64)
                    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:n]) == 0)]
                spans = [{"start": a, "length": b, "period": c} for a, b, c in runs.tolist()]
                out.append((n, spans, b" ".join(words).decode()))
        return pd.DataFrame(out, columns=["n_words", "runs", "text"])

    found = {"n_words": "n_words", "runs": "runs", text_col: "text"}
    kept = [c for c in docs.columns if c.lower() not in {f.lower() for f in found}]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept], F.lit(0).alias("__")).alias("row"),
                       collapse(F.col(f"`{text_col}`").cast("string")).alias("found"))
    return rows.select(*[F.col("row").getField(c).alias(c) for c in kept], *[F.col("found").getField(f).alias(c) for c, f in found.items()])
