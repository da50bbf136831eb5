"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes belongs to its anchor: the short gram in it with the smallest
hash. Equal strings have equal anchors, so each anchor can be settled by itself, and the corpus is
never gathered:

* an anchor that occurs once has no repeats around it;
* where an anchor has the same surroundings as elsewhere, everything there is repeated, and one of
  these places stands for all of them from then on;
* an anchor's different surroundings are gathered in small groups of anchors. Each group gets a
  suffix order, from it a run-length Burrows-Wheeler transform with match lengths sampled at the run
  ends, and the match length at every other place follows by streaming backwards over the text;
* an anchor with too many surroundings for one group is first split: strings that reach further to
  its left and those that reach further to its right get anchors of their own, as often as needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.texts import bound_batches, stage, text_or_empty

LENGTH, GRAM = 200, 32
#: Bytes hashed at once; a longer text is hashed alone.
CHUNK = 1 << 21
#: Low bits that hold a place beside its hash; Spark's strings are shorter than 2**31 bytes.
PLACE_BITS = 31
#: Different surroundings of one anchor that one index may hold, and bytes of text of an index, about.
MAX_VARIANTS, INDEX_BYTES = 1000, 250_000
BASE = 0x9E3779B97F4A7C15 | 1
SPANS = "array<struct<start:bigint,end:bigint>>"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, b, np.uint64)])
                 for b in (np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))))


class RollingHash:
    """Hashes of any substrings of ``data``, from sums over its prefixes."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(len(data), CHUNK).bit_length()
        powers, self.inverse = _powers(size)
        values = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        self.sums = np.r_[np.uint64(0), np.cumsum(values[data] * powers[:len(data)])]

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def anchor_runs(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """Runs of strings of ``length`` bytes that share an anchor place.

    ``text`` (index), ``at`` (first string's start), ``n`` (strings), ``back`` (from the first start to
    the anchor), ``anchor`` (hash of the gram) and ``around`` (hash of all bytes of the run's strings).
    """
    ends = np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return {k: np.empty(0, np.int64) for k in ("text", "at", "n", "back", "anchor", "around")}
    hashed = RollingHash(data)
    places = np.arange(len(data) - GRAM + 1)
    grams = hashed(places, places + GRAM)
    packed = grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | places.astype(np.uint64)
    # The least of every ``width`` grams in a row, from the running minima of blocks of that width.
    width = length - GRAM + 1
    blocks = np.pad(packed, (0, -len(packed) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    to_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = places[:len(packed) - width + 1]
    least = np.minimum(to_right[starts], to_left[starts + width - 1])
    anchor = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    text = np.searchsorted(ends, starts, side="right")
    inside = starts + length <= ends[text]
    starts, anchor, text = starts[inside], anchor[inside], text[inside]
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])][:len(starts)])
    n = np.diff(np.r_[first, len(starts)])
    at, place = starts[first], anchor[first]
    around = _mix(hashed(at, at + n - 1 + length) + (place - at).astype(np.uint64))
    begins = np.r_[0, ends[:-1]][text[first]]
    return {"text": text[first], "at": at - begins, "n": n, "back": place - at,
            "anchor": grams[place].view(np.int64), "around": around.view(np.int64)}


def _chunks(texts: list[bytes]) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        if size + len(text) > CHUNK and i > start:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    yield slice(start, len(texts))


def repeated_places(texts: list[bytes], length: int) -> np.ndarray:
    """Whether the ``length`` bytes at each place of the joined texts also stand at another place.

    Places from which fewer bytes are left in their text are never marked. Each text is closed by a
    one; letters count from two, and a zero stands for the end of all.
    """
    joined = np.concatenate([np.r_[np.frombuffer(t, np.uint8).astype(np.int64) + 2, 1] for t in texts])
    n, step = len(joined), 7
    padded = np.r_[joined, np.zeros(step, np.int64)]
    key = np.zeros(n, np.int64)
    for i in range(step):
        key = key << 9 | padded[i:n + i]
    ranks, steps = [], []
    while True:  # ranks by the first ``step`` letters, doubled until no two places tie
        order = np.argsort(key)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.r_[0, key[order[1:]] != key[order[:-1]]])
        ranks.append(rank.astype(np.int32))
        steps.append(step)
        if rank.max() == n - 1 or step > n:
            break
        later = np.r_[rank[step:], np.full(min(step, n), -1)][:n] + 1
        key, step = rank << 32 | later, 2 * step

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many letters the suffixes at ``a`` and ``b`` share, up to six fewer."""
        shared = np.zeros(len(a), np.int64)
        for rank, size in zip(reversed(ranks), reversed(steps), strict=True):
            x, y = a + shared, b + shared
            fits = np.maximum(x, y) < n
            same = fits & (rank[np.where(fits, x, 0)] == rank[np.where(fits, y, 0)])
            shared += same * size
        for _ in range(6):
            x, y = a + shared, b + shared
            fits = np.maximum(x, y) < n
            shared += fits & (joined[np.where(fits, x, 0)] == joined[np.where(fits, y, 0)])
        return shared

    letters = np.where(order > 0, joined[order - 1], -1)  # the transform; nothing stands before the first place
    differs = letters[1:] != letters[:-1]
    place = np.arange(n)
    longest = np.zeros(n, np.int64)
    for run_end, neighbour in ((np.r_[True, differs], -1), (np.r_[differs, True], 1)):
        # One place further left, a match is one letter longer, unless the place was at a run's end.
        sampled = np.zeros(n, bool)
        sampled[order[run_end] - 1] = True
        sampled[n - 1] = True
        samples = np.flatnonzero(sampled)
        beside = rank[samples] + neighbour
        exists = (beside >= 0) & (beside < n)
        length_at = np.where(exists, common(samples, order[np.where(exists, beside, 0)]), 0)
        next_sample = np.searchsorted(samples, place)
        longest = np.maximum(longest, length_at[next_sample] + samples[next_sample] - place)
    ends = np.flatnonzero(joined == 1)
    room = ends[np.searchsorted(ends, place)] - place
    return ((longest >= length) & (room >= length))[joined > 1]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs that overlapping or touching spans cover."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def find_anchors(docs: DataFrame, length: int) -> DataFrame:
    """The runs of each document of at least ``length`` bytes, by anchor."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t.encode("utf-8", "surrogatepass") for t in batch["text"]]
            for part in _chunks(texts):
                runs = pd.DataFrame(anchor_runs(texts[part], length))
                rows = batch[["id", "digest"]].iloc[part].iloc[runs.pop("text")].reset_index(drop=True)
                yield pd.concat([rows, runs], axis=1)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.filter(F.octet_length("text") >= length).mapInPandas(
        find, f"id {kind}, digest bigint, at bigint, n int, back int, anchor bigint, around bigint")


def _surroundings(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes of each run; ``low`` and ``high`` bound how far before its anchor a string may start."""
    per_text = runs.groupBy("id", "digest").agg(F.collect_list(F.struct("key", "variants", "at", "n", "back")).alias("runs"))
    rows = _beside(docs, per_text).select("id", "digest", F.encode("text", "UTF-8").alias("text"), F.explode("runs").alias("r"))
    return rows.select(
        "id", "digest", "r.key", "r.variants", "r.at", "r.back", F.lit(0).alias("low"),
        F.lit(length - GRAM).alias("high"),
        F.expr(f"substring(text, CAST(r.at AS INT) + 1, r.n + {length - 1})").alias("body"))


def _beside(docs: DataFrame, per_text: DataFrame, how: str = "inner") -> DataFrame:
    """Joins by id and digest, a missing id included."""
    right = per_text.withColumnRenamed("id", "_id").withColumnRenamed("digest", "_digest")
    return docs.join(right, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), how).drop(
        "_id", "_digest")


def _split(rows: DataFrame, length: int) -> DataFrame:
    """Deals the strings of each run to two new anchors by their offset; each takes in the bytes its strings share."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                middle = (row.low + row.high) // 2
                for low, high in ((row.low, middle), (middle + 1, row.high)):
                    first, last = max(row.back - high, 0), min(row.back - low, len(row.body) - length)
                    if first <= last:
                        core = row.body[row.back - low:row.back - high + length]
                        name = b"%d %d %d " % (row.key, low, high) + core
                        key = int.from_bytes(hashlib.blake2b(name, digest_size=8).digest(), "big", signed=True)
                        found.append((row.id, row.digest, key, row.at + first, row.back - first, low, high,
                                      row.body[first:last + length]))
            yield pd.DataFrame(found, columns=batch.columns)

    rows = rows.select("id", "digest", "key", "at", "back", "low", "high", "body")
    return rows.mapInPandas(split, rows.schema)


def _index_groups(rows: DataFrame, length: int) -> DataFrame:
    """Spans of the strings that repeat within each group of anchors."""
    size = rows.agg(F.coalesce(F.sum(F.octet_length("body")), F.lit(0))).first()[0]

    def index(group: pd.DataFrame) -> pd.DataFrame:
        marked = repeated_places(list(group["body"]), length)
        ends = np.cumsum(group["body"].map(len).to_numpy())
        found = np.flatnonzero(marked)
        first = found[np.r_[True, found[1:] != found[:-1] + 1][:len(found)]]
        last = found[np.r_[found[1:] != found[:-1] + 1, True][:len(found)]]
        owner = np.searchsorted(ends, first, side="right")
        shift = group["at"].to_numpy()[owner] - np.r_[0, ends[:-1]][owner]
        spans = group[["id", "digest"]].iloc[owner].reset_index(drop=True)
        return spans.assign(start=first + shift, end=last + shift + length)

    kind = rows.schema["id"].dataType.simpleString()
    group = F.pmod(F.xxhash64("key"), F.lit(size // INDEX_BYTES + 1))
    return rows.groupBy(group).applyInPandas(index, f"id {kind}, digest bigint, start bigint, end bigint")


def _settle(rows: DataFrame, end: Column) -> tuple[DataFrame, DataFrame]:
    """Spans of all rows whose surroundings repeat; and the rows left to compare, with their anchor's ``variants``.

    Those are one row for each of the different surroundings of an anchor that has several.
    """
    variants = stage(rows.groupBy("key", "around").agg(
        F.count(F.lit(1)).alias("size"), F.min(F.struct("id", "digest", "at")).alias("stands")), "surroundings-sizes")
    counts = stage(variants.groupBy("key").agg(F.count(F.lit(1)).alias("variants")).filter("variants > 1"),
                   "anchor-sizes")
    known = rows.join(variants.join(counts, "key", "left").filter("size > 1 OR variants > 1"), ["key", "around"])
    spans = known.filter("size > 1").select("id", "digest", F.col("at").alias("start"), end.alias("end"))
    stands = F.struct("id", "digest", "at").eqNullSafe(F.col("stands"))
    return spans, known.filter((F.col("variants") > 1) & stands).drop("size", "stands", "around")


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(id, digest, start, end) of spans that together cover every repeated string; ``texts`` has id, digest, text."""
    anchors = find_anchors(texts, length).withColumnRenamed("anchor", "key")
    # Both sides of the join are plain scans, so Spark can split an anchor that very many texts have.
    several = stage(anchors.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1").drop("size"),
                    "repeated-keys")
    found, rest = _settle(stage(anchors.join(several, "key"), "repeated-anchors"), F.col("at") + F.col("n") + length - 1)
    rest = stage(_surroundings(texts, rest, length), "surroundings")
    while not rest.isEmpty():
        small, large = (rest.filter(f"variants {sign} {MAX_VARIANTS}").drop("variants") for sign in ("<=", ">"))
        found = found.union(stage(_index_groups(small, length), "indexed-spans"))
        halves = stage(_split(large, length).withColumn("around", F.xxhash64("body", "back")), "split-surroundings")
        spans, rest = _settle(halves, F.col("at") + F.octet_length("body"))
        found, rest = found.union(spans), stage(rest, "surroundings")
    return found


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs``: the id column, n_bytes, removed (spans) and kept (the remaining bytes).

    A byte is removed if it lies in a string of ``length`` bytes that also starts anywhere else in the
    corpus, the same text included. Strings are judged on the input and never cross texts. Spans are
    maximal, in bytes, end exclusive. A missing text counts as empty; texts shorter than ``length``
    stay whole. Repeated rows are copies of each other and lose what they share. ``kept`` is binary
    because a cut may fall inside a character. Other columns are ignored.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    bound_batches(docs.sparkSession)
    text = text_or_empty(text_col)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("digest"), text.alias("text"))
    per_text = repeated_spans(texts, length).groupBy("id", "digest").agg(
        F.collect_set(F.struct("start", "end")).alias("found"))

    @F.pandas_udf(f"removed {SPANS}, kept binary")
    def cut(bodies: pd.Series, spans: pd.Series) -> pd.DataFrame:
        removed, kept = [], []
        for body, found in zip(bodies, spans, strict=True):
            merged = merge_spans([(s["start"], s["end"]) for s in found] if found is not None else [])
            edges = [0, *(x for span in merged for x in span), len(body)]
            removed.append([{"start": a, "end": b} for a, b in merged])
            kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        return pd.DataFrame({"removed": removed, "kept": kept})

    return _beside(texts, per_text, "left").select(
        F.col("id").alias(id_col), F.octet_length("text").cast("bigint").alias("n_bytes"),
        cut(F.encode("text", "UTF-8"), "found").alias("cut")).select(id_col, "n_bytes", "cut.removed", "cut.kept")
