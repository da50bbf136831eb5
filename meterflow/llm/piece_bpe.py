"""SentencePiece encoding and decoding with a public BPE model.

The words of a batch that were not met before lie one after the other in one array of symbols. In each
round every word takes its best-ranked pair and merges that pair's places from the left, all words at
once; merged symbols are then removed, and words without another pair leave. Ids equal those of the
sentencepiece library. The library itself is used only to read the model file.
"""

from __future__ import annotations

import codecs
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.texts import bound_batches, text_or_empty

SPACE = "▁"
NO_PAIR = np.iinfo(np.int64).max
#: Characters of text that a worker encodes at a time, and of words whose ids it remembers.
AT_ONCE, REMEMBERED = 1 << 20, 3 << 20
SLOT_BITS = 20


def hash_slot(pairs: np.ndarray) -> np.ndarray:
    """The slot of each pair of symbols in a hash table."""
    return (pairs * 0x1E3779B97F4A7C15 >> (63 - SLOT_BITS)) & ((1 << SLOT_BITS) - 1)


class PieceModel:
    """The pieces of a BPE model, its merges by rank, and the ids of the words met so far.

    Models that rewrite text before encoding it aren't supported: the text is taken as it is.
    """

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        self.begin, self.end, self.unknown = library.bos_id(), library.eos_id(), library.unk_id()
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): i for i in every if library.is_byte(i)}
        apart = {*self.bytes.values(), self.unknown, *(i for i in every if library.is_control(i))}
        pieces = {library.id_to_piece(i): i for i in every if i not in apart}
        # A character without a piece can still be part of one; it gets a number above all ids.
        symbols = dict(pieces)
        for char in sorted({c for piece in pieces for c in piece} - pieces.keys()):
            symbols[char] = len(every) + len(symbols)
        self.n_pieces = len(every)
        self.symbol_of = np.full(0x110000, -1, np.int64)
        for piece, number in symbols.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = number
        scores = {piece: library.get_score(i) for piece, i in pieces.items()}
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        merges = sorted((symbols[p[:i]] << 32 | symbols[p[i:]], ranks[scores[p]], number)
                        for p, number in pieces.items() for i in range(1, len(p)) if p[:i] in symbols and p[i:] in symbols)
        table = np.array(merges or [(-1, 0, 0)], dtype=np.int64)
        self.pairs, self.ranks, self.merged = (np.ascontiguousarray(column) for column in table.T)
        # Where the first pair of each slot of a hash table stands; pairs that share a slot are searched for.
        slots = hash_slot(self.pairs)
        self.first = np.zeros(1 << SLOT_BITS, np.int32)
        self.first[slots[::-1]] = np.arange(len(slots))[::-1]
        self.crowded = np.bincount(slots, minlength=1 << SLOT_BITS) > 1
        # Symbols that form a pair which ranks no later than the merge that made them.
        made = np.full(self.n_pieces + len(symbols), -1)
        made[self.merged] = self.ranks
        self.hasty = np.zeros(len(made), bool)
        for side in (self.pairs >> 32, self.pairs & 0xFFFFFFFF):
            self.hasty[side[self.ranks <= made[side]]] = True
        self.words = self._word_pattern(scores)
        self.tokens = [b""] * len(every)
        for piece, i in pieces.items():
            self.tokens[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.tokens[i] = bytes([byte])
        self.tokens[self.unknown] = " ⁇ ".encode()
        self.controls = np.array([library.is_control(i) for i in every])
        self.opens_with_space = {i for piece, i in pieces.items() if piece.startswith(SPACE)}
        self.known: dict[str, bytes] = {}
        self.known_size = 0

    def _word_pattern(self, scores: dict[str, float]) -> re.Pattern:
        """Parts of a text between which no piece can reach: spaces with the word behind them, and line ends.

        If pieces of spaces alone share the last rank, the leftmost pair of a run always merges first. A long run
        then fills up from the left with the longest of these pieces, so each of them can stand apart.
        """
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in scores):
            return re.compile(r".+", re.DOTALL)
        alone = "" if any("\n" in piece and len(piece) > 1 for piece in scores) else "\n"
        parts = [f"{SPACE}*[^{SPACE}{alone}]+", f"{SPACE}+"] + [alone] * bool(alone)
        runs = sorted(piece for piece in scores if len(piece) > 1 and not piece.strip(SPACE))
        if {scores[run] for run in runs} == {min(scores.values())} and len(merge_rounds(runs[-1:], self)[0]) == 1:
            parts.insert(0, f"{runs[-1]}(?={SPACE})")
        return re.compile("|".join(parts))

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NO_PAIR`` if there is none) and merged symbol of each pair."""
        wanted = left << 32 | right
        slots = hash_slot(wanted)
        at = self.first[slots]
        shared = np.flatnonzero(self.crowded[slots])
        at[shared] = np.minimum(np.searchsorted(self.pairs, wanted[shared]), len(self.pairs) - 1)
        found = (self.pairs[at] == wanted) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], NO_PAIR), self.merged[at]

    def learn(self, words: list[str]) -> None:
        """Encode words and remember their ids."""
        symbols, ends = merge_rounds(words, self)
        starts = np.r_[0, ends[:-1]]
        ids = symbols.astype("<u4").tobytes()
        self.known.update((word, ids[start:end]) for word, start, end in
                          zip(words, (4 * starts).tolist(), (4 * ends).tolist(), strict=True))
        without = np.flatnonzero((symbols < 0) | (symbols >= self.n_pieces))
        for i in np.unique(np.searchsorted(ends, without, "right")).tolist():
            self.known[words[i]] = self._spelled(words[i], symbols[starts[i]:ends[i]]).astype("<u4").tobytes()
        self.known_size += sum(map(len, words))

    def _spelled(self, word: str, symbols: np.ndarray) -> np.ndarray:
        """The ids of a word in which characters without a piece are spelled as bytes."""
        ids, at = [], 0
        for symbol in symbols.tolist():
            if 0 <= symbol < self.n_pieces:
                ids.append(symbol)
                at += len(self.library.id_to_piece(symbol))
            else:
                if self.bytes:
                    ids += map(self.bytes.__getitem__, word[at].encode())
                elif not ids or ids[-1] != self.unknown:
                    ids.append(self.unknown)
                at += 1
        return np.array(ids)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without begin and end."""
        ends = np.cumsum([len(text) for text in texts]) // AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
        return [ids for start, end in pairwise(cuts) for ids in self._encode(texts[start:end])]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        parts = [self.words.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if self.known_size > REMEMBERED:
            self.known.clear()
            self.known_size = 0
        new = list(set().union(*parts).difference(self.known))
        if new:
            self.learn(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4") for words in parts]

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The text that ids stand for; each byte that is no part of a character gives a replacement character."""
        ids = np.asarray(ids, np.int64)
        cuts = [-1, *np.flatnonzero(self.controls[ids]).tolist(), len(ids)]
        parts = [ids[start + 1:end].tolist() for start, end in pairwise(cuts) if end > start + 1]
        text = "".join(b"".join(map(self.tokens.__getitem__, part)).decode("utf-8", "replace-each-byte") for part in parts)
        return text[1:] if parts and parts[0][0] in self.opens_with_space else text


codecs.register_error("replace-each-byte", lambda error: ("�" * (error.end - error.start), error.end))


def merge_rounds(words: list[str], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all words in a row, and where each word ends in it."""
    symbol = model.symbol_of[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    rank = np.full(len(symbol), NO_PAIR)
    finished = []

    def renew(places: np.ndarray) -> None:
        """Look up the pairs that begin at ``places`` anew."""
        places = places[(places >= 0) & (places < len(symbol) - 1)]
        places = places[owner[places] == owner[places + 1]]
        rank[places] = model.look_up(symbol[places], symbol[places + 1])[0]

    renew(np.arange(len(symbol)))
    while len(symbol):
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        sizes = np.diff(np.r_[starts, len(symbol)])
        best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
        done = best == NO_PAIR
        if done.any():
            finished.append((owner[done], symbol[done]))
            symbol, owner, rank, best = symbol[~done], owner[~done], rank[~done], best[~done]
            if not len(symbol):
                break
        places = np.flatnonzero(rank == best)
        # Where pairs overlap, as in a run of one letter, every other one merges, from the left.
        nth = np.arange(len(places))
        chained = np.r_[False, places[1:] == places[:-1] + 1]
        places = places[(nth - np.maximum.accumulate(np.where(chained, 0, nth))) % 2 == 0]
        merged = model.look_up(symbol[places], symbol[places + 1])[1]
        # A merge may form a pair that ranks no later than its own: that one comes before the word's other places.
        hasty = np.flatnonzero(model.hasty[merged])
        if len(hasty):
            at, made = places[hasty], merged[hasty]
            before = np.where((hasty > 0) & (places[hasty - 1] == at - 2), merged[hasty - 1], symbol[at - 1])
            behind = np.minimum(at + 2, len(symbol) - 1)
            sooner = (at > 0) & (owner[at - 1] == owner[at]) & (model.look_up(before, made)[0] <= best[at])
            sooner |= ((behind == at + 2) & (owner[behind] == owner[at])
                       & (model.look_up(made, symbol[behind])[0] <= best[at]))
            last = np.full(len(words), len(symbol))
            np.minimum.at(last, owner[at[sooner]], at[sooner])
            kept = places <= last[owner[places]]
            places, merged = places[kept], merged[kept]
        symbol[places] = merged
        stays = np.ones(len(symbol), bool)
        stays[places + 1] = False
        places = places - np.arange(len(places))
        symbol, owner, rank = symbol[stays], owner[stays], rank[stays]
        rank[places] = NO_PAIR
        renew(np.r_[places - 1, places])
    owners, symbols = (np.concatenate(column) for column in zip(*finished, strict=True))
    return symbols[np.argsort(owners, kind="stable")], np.cumsum(np.bincount(owners, minlength=len(words)))


@lru_cache(maxsize=2)
def load_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def _share(spark: SparkSession, model_file: str):
    """The model file for the workers; its size doesn't depend on the documents."""
    bound_batches(spark)
    with open(model_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text", name: str = "piece_ids") -> DataFrame:
    """``docs`` with the ids of each text, begin and end included, in the array column ``name`` (replaced if present).

    ``model_file`` is the path of a sentencepiece BPE model. A missing or empty text has only the begin and
    end ids. Rows are neither dropped nor merged, and an empty table stays empty.
    """
    shared = _share(docs.sparkSession, model_file)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        model = load_model(shared.value)
        return pd.Series([np.r_[model.begin, ids, model.end].astype(np.int32) for ids in model.encode(texts.tolist())],
                         dtype=object)

    return docs.withColumn(name, encode(text_or_empty(text_col)))


def decode_pieces(docs: DataFrame, model_file: str, ids_col: str = "piece_ids", name: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids in ``ids_col`` stand for in ``name``. A missing array gives an empty text."""
    shared = _share(docs.sparkSession, model_file)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        model = load_model(shared.value)
        return pd.Series([model.decode(x) for x in ids], dtype=object)

    return docs.withColumn(name, decode(F.coalesce(F.col(f"`{ids_col}`"), F.array().cast("array<int>"))))
