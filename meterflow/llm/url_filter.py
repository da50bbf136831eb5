"""Url filtering with Bloom filter cascades.

A cascade answers exactly whether a key is listed, for every key of a known universe. Its first
Bloom filter holds the listed keys; the second holds the keys of the universe that the first takes
for listed though they aren't; the third holds the listed keys that the second takes for those;
and so on, until no key is misjudged. The filters grow with the list, not with the corpus, and are
checked against a size bound before they are sent to the workers. No url is ever joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.texts import stage

BITS_PER_KEY, HASHES = 10, 7
#: Largest filter in bits (32 MB), for 26 million listed keys; a longer list is refused.
MAX_FILTER_BITS = 1 << 28

#: Rules as (host, path prefix, verdict): each holds for the host and its subdomains.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Sites with one of these words in their name, apart or between hyphens, are blocked where no rule speaks.
BLOCKED_WORDS = ("ads", "adult", "bet", "bets", "betting", "casino", "casinos", "escort", "escorts", "gambling", "jackpot",
                 "lottery", "pills", "poker", "porn", "slots", "spam", "viagra", "xxx")
#: Bits that ``bitmap_construct_agg`` puts in one block.
BLOCK_BITS = 1 << 15


class Level(NamedTuple):
    """One Bloom filter. Each level hashes with its own seeds."""

    seed: int
    n_bits: int
    bits: bytes

    def positions(self, key: str) -> list[int]:
        data = key.encode("utf-8", "surrogatepass")
        return [xxhash.xxh64_intdigest(data, self.seed + i) % self.n_bits for i in range(HASHES)]

    def may_hold(self, key: str) -> bool:
        return all(self.bits[p >> 3] >> (p & 7) & 1 for p in self.positions(key))


def is_listed(levels: list[Level], key: str) -> bool:
    """Whether ``key`` is listed: the first level that lacks it decides by turns, else the last one does."""
    return next((i for i, level in enumerate(levels) if not level.may_hold(key)), len(levels)) % 2 == 1


def _fill(keys: DataFrame, depth: int) -> Level:
    """A Bloom filter of ``keys``; the tasks' bits are merged in blocks of 4 KB."""
    n_bits = -(-max(64, BITS_PER_KEY * keys.count()) // 64) * 64
    if n_bits > MAX_FILTER_BITS:
        raise ValueError(f"a filter of {n_bits} bits exceeds {MAX_FILTER_BITS}")
    empty = Level(depth * HASHES, n_bits, b"")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"bit": [p for k in batch["key"] for p in empty.positions(k)]}, dtype="int64")

    blocks = (keys.mapInPandas(place, "bit bigint").groupBy(F.floor(F.col("bit") / BLOCK_BITS).alias("block"))
              .agg(F.bitmap_construct_agg(F.col("bit") % BLOCK_BITS).alias("bits")).collect())
    filled = np.zeros((-(-n_bits // BLOCK_BITS), BLOCK_BITS // 8), dtype="u1")
    for row in blocks:
        filled[row.block] = np.frombuffer(row.bits, dtype="u1")
    return empty._replace(bits=filled.tobytes())


def _held_by(level: Level) -> Column:
    """Whether the filter holds the column ``key``."""
    @F.pandas_udf("boolean")
    def held(keys: pd.Series) -> pd.Series:
        return pd.Series([level.may_hold(k) for k in keys], dtype=bool)

    return held("key")


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """A cascade that is exact for all keys of ``universe`` and ``listed`` (one string column ``key`` each)."""
    levels: list[Level] = []
    inside = stage(listed.dropna().distinct(), "listed-keys")
    outside = universe.dropna()
    while not inside.isEmpty():
        levels.append(_fill(inside, len(levels)))
        # Filter first: of the whole universe, only what the filter holds is deduplicated.
        held = outside.filter(_held_by(levels[-1])).distinct()
        if len(levels) == 1:
            held = held.join(inside, "key", "left_anti")
        inside, outside = stage(held, "misjudged-keys"), inside
    return levels


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: str, path: str, lengths: tuple[int, ...]) -> list[str]:
    """Host suffixes by whole labels, each with the path prefixes that rules can have; longest first."""
    labels = host.split(".") if host else []
    keys = [".".join(labels[i:]) + path[:n] for i in range(len(labels)) for n in lengths if n <= len(path)]
    return sorted(keys, key=len, reverse=True)


def blocked_sites(keys: DataFrame, words: tuple[str, ...]) -> DataFrame:
    """The sites among the candidate keys of all urls whose first label has one of ``words``."""
    label = F.split(F.substring_index("key", ".", 1), "-")
    return keys.filter(~F.contains("key", F.lit("/")) & F.arrays_overlap(label, F.lit(list(words))))


def judge_urls(pages: DataFrame, url_col: str = "url", rules: tuple[tuple[str, str, str], ...] = RULES,
               blocked_words: tuple[str, ...] = BLOCKED_WORDS) -> DataFrame:
    """``pages`` with host, path, rule and verdict (columns of these names are replaced).

    A rule fits its host and all subdomains if the path starts with the rule's; the longest rule
    wins and gives the verdict. Urls without a rule are blocked if the name of their site has one of
    ``blocked_words``, else allowed. The list of such sites is drawn from all urls. A missing url or one without ``://`` has an empty host and path and is allowed. Rows
    are neither dropped nor merged.
    """
    spark = pages.sparkSession
    parts = pages.withColumn("host", host_of(F.col(f"`{url_col}`"))).withColumn("path", path_of(F.col(f"`{url_col}`")))
    lengths = tuple(sorted({0, *(len(path) for _, path, _ in rules)}))

    @F.pandas_udf("array<string>")
    def keys_of(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([candidate_keys(h, p, lengths) for h, p in zip(hosts, paths, strict=True)], dtype=object)

    universe = stage(parts.select(F.explode(keys_of("host", "path")).alias("key")).distinct(), "url-keys")
    lists = {verdict: spark.createDataFrame([(h + p,) for h, p, v in rules if v == verdict], "key string")
             for verdict in ("allow", "block")}
    lists["site"] = blocked_sites(universe, blocked_words)
    cascades = {name: build_cascade(keys, universe) for name, keys in lists.items()}
    shared = spark.sparkContext.broadcast(cascades)

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        levels, out = shared.value, []
        for host, path in zip(hosts, paths, strict=True):
            keys = candidate_keys(host, path, lengths)
            found = next(((k, v) for k in keys for v in ("allow", "block") if is_listed(levels[v], k)), None)
            out.append(found or (None, "block" if any(is_listed(levels["site"], k) for k in keys) else "allow"))
        return pd.DataFrame(out, columns=["rule", "verdict"])

    verdict = judge("host", "path")
    return (parts.withColumn("judged", verdict).withColumn("rule", F.col("judged.rule"))
            .withColumn("verdict", F.col("judged.verdict")).drop("judged"))
