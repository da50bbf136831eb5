"""SimHash near-duplicates, compared at the anchors of a covering code.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit of one
32-bit half. In each half the anchors are the words of the binary Hamming code of length 31
(one bit of the half is left out). The code covers every word within one bit, so a
fingerprint that is copied to every anchor within ``1 + 1`` bits meets each partner at the
anchor nearest to that partner, its home. That takes at most 16 anchors a half.

Equal fingerprints are folded first. At an anchor, home fingerprints are compared with all
others there in blocks of bounded size, and only the links of a spanning forest leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.llm.texts import stage, text_or_empty

#: Largest bit distance that the two-halves rule covers.
MAX_BITS = 3
#: Fingerprints of one side of a comparison block.
BLOCK = 2048
#: Rows that one call of the comparison gets, about.
BIN_ROWS = 100_000
CODE_BITS = 31
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash over word shingles (XXH64, seed 42) as a signed 64-bit number.

    Words are split at ASCII white space after lower-casing A-Z. A bit is set if more than half of
    the shingle hashes have it. A text with fewer words is one shingle; one without words gives 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start:start + HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, text_col: str, shingle_words: int) -> DataFrame:
    """``docs`` with its fingerprint in the column ``fp``."""
    @F.pandas_udf("bigint")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fp", compute(text_or_empty(text_col)))


def _flips() -> np.ndarray:
    """Row s: the masks that turn a word with syndrome s into the code words within two bits; the nearest first."""
    flips = np.zeros((CODE_BITS + 1, 16), dtype=np.int64)
    for s in range(1, CODE_BITS + 1):
        pairs = [(1 << (i - 1)) | (1 << ((i ^ s) - 1)) for i in range(1, CODE_BITS + 1) if i < (i ^ s)]
        flips[s] = [1 << (s - 1), *pairs]
    return flips


def anchors(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index into ``fps``, anchor and home flag for every anchor of every fingerprint.

    The anchor number holds the half in its top bit. A code word has itself as its only anchor.
    """
    flips, found = _flips(), []
    for half in (0, 1):
        word = (fps >> (32 * half)) & ((1 << CODE_BITS) - 1)
        syndrome = np.zeros(len(fps), dtype=np.int64)
        for bit in range(CODE_BITS):
            syndrome ^= ((word >> bit) & 1) * (bit + 1)
        near = (word[:, None] ^ flips[syndrome]) | (half << CODE_BITS)
        use = np.ones(near.shape, dtype=bool)
        use[syndrome == 0, 1:] = False
        row, nth = np.nonzero(use)
        found.append((row, near[row, nth], nth == 0))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        fps = batch["fp"].to_numpy(dtype=np.int64)
        row, anchor, home = anchors(fps)
        yield pd.DataFrame({"anchor": anchor, "fp": fps[row], "home": home})


def forest(homes: np.ndarray, others: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what the pairs (home, other) within ``max_bits`` join, fewer than there are fingerprints."""
    left, right = np.nonzero(np.bitwise_count((homes[:, None] ^ others[None, :]).view(np.uint64)) <= max_bits)
    nodes, ids = np.unique(np.concatenate([homes[left], others[right]]), return_inverse=True)
    a, b = ids[:len(left)], ids[len(left):]
    root = np.arange(len(nodes))
    while True:
        least, before = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]
        if np.array_equal(root, before):
            moved = root != np.arange(len(nodes))
            return nodes[moved], nodes[root[moved]]


def link_fingerprints(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of ``fps`` within ``max_bits`` of each other."""
    near = fps.select("fp").mapInPandas(_replicate, "anchor bigint, fp bigint, home boolean")
    sizes = stage(
        near.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.count_if("home").alias("n_home"))
        .filter("n > 1 AND n_home > 0"), "anchors")
    bins = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // BIN_ROWS + 1
    blocks, home_blocks = (F.ceil(F.col(c) / BLOCK) for c in ("n", "n_home"))
    placed = near.join(sizes, "anchor").withColumns({"blocks": blocks, "home_blocks": home_blocks})
    # Each fingerprint goes to one block of the others and meets all blocks of homes there, and the other way round.
    others = placed.select("anchor", "fp", F.lit(False).alias("home"), F.pmod(F.xxhash64("fp"), "blocks").alias("block"),
                           F.explode(F.expr("sequence(0L, home_blocks - 1)")).alias("home_block"))
    homes = placed.filter("home").select(
        "anchor", "fp", "home", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"),
        F.pmod(F.xxhash64("fp"), "home_blocks").alias("home_block"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["anchor", "block", "home_block", "home"], kind="stable")
        keys = rows[["anchor", "block", "home_block"]].to_numpy()
        fp, home = rows["fp"].to_numpy(), rows["home"].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        found = [(np.empty(0, np.int64),) * 2]
        for start, end in zip(starts, np.r_[starts[1:], len(rows)], strict=True):
            middle = start + np.count_nonzero(~home[start:end])
            if start < middle < end:
                found.append(forest(fp[middle:end], fp[start:middle], max_bits))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        return pd.DataFrame({"a": a, "b": b})

    key = F.pmod(F.xxhash64("anchor", "block", "home_block"), F.lit(bins)).alias("bin")
    return others.union(homes).groupBy(key).applyInPandas(compare, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: the id column, fingerprint (16 hex digits) and component_id.

    Fingerprints link when at most ``max_bits`` of their 64 bits differ; component_id is the
    smallest id that links reach, the document's own included. A missing text counts as empty,
    and all texts without words share the fingerprint zero. Missing ids are never a component's
    id unless it has no other. Repeated rows give repeated rows, an empty table an empty result.
    Other columns are ignored.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    marked = stage(with_fingerprints(docs, text_col, shingle_words).select(F.col(f"`{id_col}`").alias("id"), "fp"),
                   "fingerprints")
    fps = stage(marked.groupBy("fp").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    component = connected_components(link_fingerprints(fps, max_bits)).withColumnRenamed("node", "fp")
    classes = fps.join(component, "fp", "left").select(
        "fp", "least_id", F.coalesce("component", "fp").alias("component"))
    least = classes.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = classes.join(least, "component").select("fp", "component_id")
    return marked.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
