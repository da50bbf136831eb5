"""Byte-level BPE encoding and decoding with a public rank file.

Encoding replays the merges over all distinct words of a batch at once. An inverted index leads
from each merge to the places in those words where its pair stands. Merges are applied in rank
order, each to all its places together, and only the pairs next to a merged place are looked up
anew. The texts are then put together from their words' ids.
"""

from __future__ import annotations

import base64
import heapq
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.texts import PLAIN, bound_batches, text_or_empty

#: The split pattern of the rank files, and its equal for plain Latin text in the faster ``re``.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Bytes of words whose pairs are looked up at once; looking up takes many times the memory of the words.
LOOKUP = 1 << 17
PLAIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")


class Vocabulary(NamedTuple):
    """``tokens`` by id; ``pairs`` (left id, right id as one number, sorted) with the id each merges into."""

    ids: dict[bytes, int]
    tokens: dict[int, bytes]
    pairs: np.ndarray
    merged: np.ndarray

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges into, or -1."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], -1)


@lru_cache(maxsize=2)
def load_vocabulary(rank_file: bytes) -> Vocabulary:
    ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    found = sorted((ids[token[:i]] << 32 | ids[token[i:]], rank) for token, rank in ids.items()
                   for i in range(1, len(token)) if token[:i] in ids and token[i:] in ids)
    pairs = np.array(found or [(-1, -1)], dtype=np.int64)
    return Vocabulary(ids, {i: t for t, i in ids.items()}, pairs[:, 0].copy(), pairs[:, 1].copy())


def _by_merge(places: np.ndarray, merges: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The places of each merge; -1 stands for none."""
    places, merges = places[merges >= 0], merges[merges >= 0]
    order = np.argsort(merges, kind="stable")
    found, starts = np.unique(merges[order], return_index=True)
    return list(zip(found.tolist(), np.split(places[order], starts[1:]), strict=True)) if len(found) else []


def _distinct(places: np.ndarray) -> np.ndarray:
    places = np.sort(places)
    return places[np.r_[True, places[1:] != places[:-1]][:len(places)]]


def replay_merges(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in a row, and how many each word has."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    single = np.array([vocabulary.ids[bytes([b])] for b in range(256)], dtype=np.int32)
    symbol = single[np.frombuffer(b"".join(words), np.uint8)]
    after, before = np.arange(1, len(symbol) + 1, dtype=np.int32), np.arange(-1, len(symbol) - 1, dtype=np.int32)
    last = np.cumsum(sizes)[sizes > 0] - 1
    after[last] = -1
    before[np.r_[0, last[:-1] + 1][:len(last)]] = -1
    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def add(places: np.ndarray) -> None:
        places = places[after[places] >= 0]
        for merge, where in _by_merge(places, vocabulary.merge_of(symbol[places], symbol[after[places]])):
            if merge not in index:
                index[merge] = []
                heapq.heappush(queue, merge)
            index[merge].append(where)

    for start in range(0, len(symbol), LOOKUP):
        add(np.arange(start, min(start + LOOKUP, len(symbol)), dtype=np.int32))
    while queue:
        merge = heapq.heappop(queue)
        places = _distinct(np.concatenate(index.pop(merge)))
        places = places[(symbol[places] >= 0) & (after[places] >= 0)]
        places = places[vocabulary.merge_of(symbol[places], symbol[after[places]]) == merge]
        if not len(places):
            continue
        # Where pairs overlap, as in a run of one letter, every other one merges, from the left.
        chained = np.r_[False, after[places[:-1]] == places[1:]]
        if chained.any():
            nth = np.arange(len(places))
            places = places[(nth - np.maximum.accumulate(np.where(chained, 0, nth))) % 2 == 0]
        right = after[places]
        symbol[places], symbol[right] = merge, -1
        after[places] = after[right]
        following = after[places] >= 0
        before[after[places[following]]] = places[following]
        left = before[places]
        add(_distinct(np.concatenate([left[left >= 0], places])))
    kept = np.r_[0, np.cumsum(symbol >= 0)]
    ends = np.cumsum(sizes)
    return symbol[symbol >= 0], kept[ends] - kept[ends - sizes]


class _Numbers(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def encode_batch(texts: list[str], vocabulary: Vocabulary) -> list[np.ndarray]:
    """The token ids of each text."""
    numbers = _Numbers()
    numbered = [np.fromiter(map(numbers.__getitem__, (PLAIN_WORDS if PLAIN.fullmatch(t) else WORDS).findall(t)),
                            np.int64) for t in texts]
    words = [w.encode("utf-8", "replace") for w in numbers]
    whole = np.array([vocabulary.ids.get(w, -1) for w in words], dtype=np.int64)  # such a word is one token
    ids, counts = replay_merges([w if i < 0 else b"" for w, i in zip(words, whole, strict=True)], vocabulary)
    starts = np.cumsum(counts) - counts
    starts[whole >= 0] = len(ids) + np.arange(np.count_nonzero(whole >= 0))
    counts[whole >= 0] = 1
    ids = np.concatenate([ids, whole[whole >= 0]]).astype(np.int32)
    found = []
    for text in numbered:
        n = counts[text]
        first = np.cumsum(n) - n
        found.append(ids[np.repeat(starts[text] - first, n) + np.arange(n.sum())])
    return found


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text", name: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text in the array column ``name`` (replaced if present).

    ``rank_file`` is the path of a file of base64 tokens and ranks. Ids equal those of ordinary
    encoding, without special tokens. A missing or empty text has an empty array. Rows are neither
    dropped nor merged.
    """
    bound_batches(docs.sparkSession)
    with open(rank_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(encode_batch(texts.tolist(), load_vocabulary(shared.value)), dtype=object)

    return docs.withColumn(name, encode(text_or_empty(text_col)))


def decode_ids(docs: DataFrame, rank_file: str, ids_col: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids in ``ids_col`` stand for in ``name``. A missing array gives no bytes."""
    bound_batches(docs.sparkSession)
    with open(rank_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        tokens = load_vocabulary(shared.value).tokens
        return pd.Series([b"".join(map(tokens.__getitem__, x.tolist())) for x in ids], dtype=object)

    return docs.withColumn(name, decode(F.coalesce(F.col(f"`{ids_col}`"), F.array().cast("array<int>"))))
