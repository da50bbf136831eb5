"""Finds stretches of text that repeat themselves, as broken crawls and generators leave them.

The words of all texts of a batch lie in one array of numbers, with a number of its own between texts.
For periods from B to 2B - 1 (B = 1, 2, 4, ...) the array is cut into blocks of B words. A stretch of at
least four periods holds two neighbouring blocks that stand again one period later. Where a block stands
again follows from the sums of squared differences between it and the words behind it: a number-theoretic
transform gives them for all distances at once, as exact integers modulo a prime. Distances with sum zero
are compared word by word and extended to both sides as far as the words repeat.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.texts import bound_batches, text_or_empty

#: A repeated stretch has at least so many words, and so many times its period.
MIN_WORDS, MIN_PERIODS = 6, 4
#: A prime of the form k * 2**27 + 1 with its primitive root, so transforms can have up to 2**27 values.
PRIME, ROOT = 2013265921, 31
#: Values that are transformed at a time.
AT_ONCE = 1 << 19


@lru_cache(maxsize=64)
def powers(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
    base = pow(root, PRIME - 2, PRIME) if inverse else root
    found = np.ones(1, np.uint64)
    while len(found) < half:
        found = np.r_[found, found * np.uint64(pow(base, len(found), PRIME)) % PRIME]
    return found


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        left, right = np.moveaxis(rows.reshape(len(rows), -1, 2, half), 2, 0)
        rows = np.stack([(left + right) % PRIME, (left + (PRIME - right)) % PRIME * powers(half, False) % PRIME], axis=2)
        half //= 2
    return rows.reshape(len(rows), -1)


def restore(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``transform``."""
    size, half = rows.shape[1], 1
    while half < size:
        left, right = np.moveaxis(rows.reshape(-1, size // (2 * half), 2, half), 2, 0)
        right = right * powers(half, True) % PRIME
        rows = np.stack([(left + right) % PRIME, (left + (PRIME - right)) % PRIME], axis=2)
        half *= 2
    return rows.reshape(-1, size) * np.uint64(pow(size, PRIME - 2, PRIME)) % PRIME


def standing_again(codes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which blocks of ``size`` codes seem to stand again at which distance from ``size`` to ``2 * size - 1``."""
    found = []
    step = max(1, AT_ONCE // (2 * size))
    for low in range(0, len(starts), step):
        first = starts[low:low + step, None]
        block = codes[first + np.arange(size)].astype(np.uint64)
        window = codes[first + np.arange(size, 3 * size)].astype(np.uint64)
        mirrored = np.zeros_like(window)
        mirrored[:, -np.arange(size)] = block
        products = restore(transform(mirrored) * transform(window) % PRIME)[:, :size]
        squares = np.cumsum(np.pad(window * window % PRIME, ((0, 0), (1, 0))), axis=1)
        both = (block * block % PRIME).sum(axis=1)[:, None] + squares[:, size:2 * size] - squares[:, :size]
        which, shift = np.nonzero(both % PRIME == 2 * products % PRIME)
        found.append((which + low, shift + size))
    which, distance = (np.concatenate(column) for column in zip(*found, strict=True))
    return which, distance


class Stretches:
    """Repeated stretches as (start, end, period), and whether one of them holds a given range."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
        self.reach = np.r_[0, np.maximum.accumulate(self.rows[:, 1])]

    def hold(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.reach[np.searchsorted(self.rows[:, 0], start, "right")] >= end


def repeated_stretches(words: np.ndarray) -> np.ndarray:
    """All maximal stretches that repeat with their smallest period, as rows (start, end, period) by start, then period.

    ``words`` are small numbers from 0; the first and the last must stand nowhere else.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(n, n)
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    codes = np.r_[words, np.full(n, words.max() + 1)]
    found = Stretches(np.empty((0, 3), np.int64))
    size, farthest = 1, again
    while MIN_PERIODS * size <= n:
        # A block can only stand again within reach if each of its words does, and so must a neighbour of it.
        near = np.r_[False, farthest < 2 * size, False]
        blocks = np.flatnonzero(near[1:-1] & (near[:-2] | near[2:]))
        blocks = blocks[~found.hold(blocks * size, (blocks + 3) * size)]
        if len(blocks):
            which, distance = standing_again(codes, blocks * size, size)
            rows = _extend(codes, blocks[which], distance, size, found)
            if len(rows):
                found = Stretches(np.concatenate([found.rows, rows]))
        farthest = np.r_[farthest, [n] * (len(farthest) % 2)].reshape(-1, 2).max(axis=1)
        size *= 2
    return found.rows


def _neighbours(block: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Numbers the rows of (block, distance), sorted by distance, then block, by series of neighbouring blocks."""
    return np.cumsum(np.r_[False, (np.diff(distance) != 0) | (np.diff(block) != 1)])


def _extend(codes: np.ndarray, block: np.ndarray, distance: np.ndarray, size: int, found: Stretches) -> np.ndarray:
    """The stretches that grow from blocks which stand again at a distance.

    What lies in a stretch of smaller period repeats that one, and is left out.
    """
    def equal(at: np.ndarray, steps: np.ndarray, distance: np.ndarray) -> np.ndarray:
        places = np.maximum(at[:, None] + steps, 0)
        return codes[places] == codes[np.minimum(places + distance[:, None], len(codes) - 1)]

    order = np.lexsort((block, distance))
    block, distance = block[order], distance[order]
    for check in ("twice", "words"):
        if check == "twice":
            kept = ~found.hold(block * size, (block + 1) * size + distance)
        else:
            kept = equal(block * size, np.arange(size), distance).all(axis=1)
        block, distance = block[kept], distance[kept]
        series = _neighbours(block, distance) if len(block) else np.empty(0, np.int64)
        kept = np.bincount(series)[series] > 1
        block, distance, series = block[kept], distance[kept], series[kept]
    if not len(block):
        return np.empty((0, 3), np.int64)
    first = np.flatnonzero(np.r_[True, series[1:] != series[:-1]])
    last = np.r_[first[1:], len(block)] - 1
    start, end, period = block[first] * size, (block[last] + 1) * size, distance[first]
    steps = np.arange(size + 1)
    start = start - np.argmin(equal(start, -1 - steps, period), axis=1)
    end = end + np.argmin(equal(end, steps, period), axis=1) + period
    kept = (end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)) & ~found.hold(start, end)
    return np.stack([start, end, period], axis=1)[kept]


def collapse_batch(texts: list[str]) -> pd.DataFrame:
    """Start, length and period of each text's stretches, and the text with each stretch cut to one period."""
    words = [text.encode().split() for text in texts]
    numbers: dict[bytes, int] = {}
    fresh = count()
    parts = [np.array([next(fresh)])]
    for text in words:
        parts.append(np.fromiter((numbers[w] if w in numbers else numbers.setdefault(w, next(fresh)) for w in text),
                                 np.int64, len(text)))
        parts.append(np.array([next(fresh)]))
    rows = repeated_stretches(np.concatenate(parts))
    begins = np.cumsum([1, *(len(text) + 1 for text in words)])
    cuts = np.searchsorted(rows[:, 0], begins)
    found = []
    for text, begin, low, high in zip(words, begins.tolist(), cuts[:-1], cuts[1:], strict=False):
        start, end, period = (rows[low:high] - [begin, begin, 0]).T
        if high > low:
            repeats = np.zeros(len(text) + 1, np.int64)
            np.add.at(repeats, start + period, 1)
            np.add.at(repeats, end, -1)
            text = [text[i] for i in np.flatnonzero(np.cumsum(repeats[:-1]) == 0).tolist()]
        found.append((start, end - start, period, b" ".join(text).decode()))
    return pd.DataFrame(found, columns=["start", "length", "period", "collapsed"])


def collapse_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``repeats``, the text's repeated stretches, and ``collapsed``, the text without the repetitions.

    Words are what white space (space, tab to carriage return) separates. A stretch has at least ``MIN_WORDS``
    words and ``MIN_PERIODS`` times its smallest period, and no neighbouring word continues it. ``repeats`` holds
    (start, length, period) in words from 0, by start, then period. ``collapsed`` joins by one space all words but
    those that stand in a stretch after its first period. A missing text counts as empty and has no stretches. Both
    columns replace others of these names; rows are neither dropped nor merged.
    """
    bound_batches(docs.sparkSession)

    @F.pandas_udf("start array<bigint>, length array<bigint>, period array<bigint>, collapsed string")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        return collapse_batch(texts.tolist())

    names = [name for name in docs.columns if name.lower() not in ("repeats", "collapsed")]
    found = docs.select(F.struct(*(f"`{name}`" for name in names)).alias("row"),
                        collapse(text_or_empty(text_col)).alias("found"))
    repeats = F.arrays_zip("found.start", "found.length", "found.period")
    return found.select("row.*", repeats.alias("repeats"), "found.collapsed")
