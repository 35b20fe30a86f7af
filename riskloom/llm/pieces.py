"""Vectorised splitting of texts into the pieces that byte-level BPE encodes separately.

The split follows the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Texts of a batch are laid end to end as code points; runs of one character
class are found with array operations, and equal pieces get one number, so a
tokenizer sees every different piece of a batch only once.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd

SPACE, LETTER, NUMBER, OTHER, BREAK, UNKNOWN = 0, 1, 2, 3, 4, 255
# Code points with the Unicode property White_Space.
WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")

_classes = np.full(0x110001, UNKNOWN, dtype=np.uint8)
_classes[WHITE] = SPACE
_classes[0x110000] = BREAK


def char_classes(points: np.ndarray) -> np.ndarray:
    """The class of every code point; those not met before are looked up once."""
    found = _classes[points]
    if (found == UNKNOWN).any():
        for p in np.unique(points[found == UNKNOWN]).tolist():
            _classes[p] = {"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(p))[0], OTHER)
        found = _classes[points]
    return found


@dataclass
class Pieces:
    """``words`` are the different pieces, and ``keys`` their hashes; ``order`` has the piece numbers of all texts in turn.

    A piece has the same key in every batch.
    """

    words: list[str]
    keys: np.ndarray
    order: np.ndarray
    per_text: np.ndarray


def split_pieces(texts: list[str]) -> Pieces:
    """Split every text; an empty text has no pieces."""
    whole = "".join(t + "\0" for t in texts)  # one code point after each text, which the array marks as a break
    joined = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).copy()
    joined[np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1] = 0x110000
    n = len(joined)
    if n == 0:
        return Pieces([], np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    kind = char_classes(joined)
    start = np.ones(n, dtype=bool)
    start[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == BREAK)
    # The last white-space character before other text starts a piece of its own; a plain blank takes that text along.
    ahead = np.append(kind[1:], BREAK)
    last_white = np.flatnonzero((kind == SPACE) & (ahead != SPACE) & (ahead != BREAK))
    start[last_white] = True
    start[last_white[joined[last_white] == 0x20] + 1] = False
    _contractions(joined, kind, start)
    begins = np.flatnonzero(start)
    ends = np.append(begins[1:], n)
    real = kind[begins] != BREAK
    text_no = np.cumsum(kind == BREAK)[begins]
    begins, ends, text_no = begins[real], ends[real], text_no[real]
    order, first, keys = _numbered(joined, begins, ends)
    words = [whole[a:b] for a, b in zip(begins[first].tolist(), ends[first].tolist(), strict=True)]
    return Pieces(words, keys, order, np.bincount(text_no, minlength=len(texts)))


def _contractions(joined: np.ndarray, kind: np.ndarray, start: np.ndarray) -> None:
    """An apostrophe that starts a piece takes one of the suffixes along; what follows it starts anew."""
    n = len(joined)
    marks = np.flatnonzero((joined == 0x27) & start)
    for suffix in sorted(SUFFIXES, key=len):
        at = marks[marks + len(suffix) < n]
        for k, letter in enumerate(suffix, 1):
            at = at[joined[at + k] == ord(letter)]
        start[at + 1] = False
        after = at + len(suffix) + 1
        after = after[after < n]
        # An apostrophe or another class already starts a piece there; letters must be told to.
        start[after[kind[after] == LETTER]] = True


def _numbered(joined: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number equal slices alike: the number of each slice, and the first slice and the key of each number.

    Slices are told apart by length and two polynomial hashes of mixed code
    points, taken from running sums.
    """
    if not len(begins):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        mixed = (joined.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
        key = (ends - begins).astype(np.uint64)
        for base in (0xD1342543DE82EF95, 0xAF251AF3B0F025B5):
            inverse = pow(base, -1, 1 << 64)
            up, down = _powers(base, len(joined)), _powers(inverse, len(joined))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * up, dtype=np.uint64)])
            part = (sums[ends] - sums[begins]) * down[begins]
            key = (key ^ (part >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + part
            mixed = (mixed ^ (mixed >> np.uint64(17))) * np.uint64(0x94D049BB133111EB)
    order, different = pd.factorize(key)
    first = np.zeros(len(different), np.int64)
    first[order[::-1]] = np.arange(len(order))[::-1]
    return order, first, different


_power_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    table = _power_tables.get(base)
    if table is None or len(table) < n:
        with np.errstate(over="ignore"):
            size = 1 << max(16, (n - 1).bit_length())
            table = np.ones(size, np.uint64)
            done = 1
            while done < size:
                table[done:2 * done] = table[:done] * np.uint64(pow(base, done, 1 << 64))
                done *= 2
        _power_tables[base] = table
    return table[:n]
