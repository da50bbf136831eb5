"""Exact deduplication through an extendible-hash index on shared files.

The index maps a 64-bit key of the normalised text to the texts that share it. Its directory
starts with one bucket and doubles until no bucket holds more than ``bucket_rows`` distinct
texts; only overfull buckets split. Every step is a DataFrame operation:

1. The directory is built from the number of distinct keys per key prefix (at most ``2**MAX_DEPTH`` rows).
2. Owner tasks take the texts of their key range, fold those that are equal byte for byte, and chain the
   different texts that share a key. Copies are folded inside each scan task first, so a text that makes
   up a third of the corpus leaves each task as one row.
3. The buckets are written, one row for each key with its chain.
4. Each document looks its key up in its bucket and follows the chain to its own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.texts import lower_ascii, stage, text_or_empty

#: Longest key prefix of the directory; bounds it to 65,536 entries.
MAX_DEPTH = 16


def key_prefix(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a key counted from the smallest key, so prefixes follow key order."""
    return F.shiftright(key, 64 - depth).cast("int") + (1 << (depth - 1))


def grow_directory(counts: dict[int, int], bucket_rows: int) -> list[tuple[int, int]]:
    """For each longest prefix its bucket, as (prefix, bucket) pairs.

    The directory doubles while a bucket is overfull; a bucket is named by the first prefix it owns.
    """
    buckets = {0: MAX_DEPTH}  # first prefix -> bits below the bucket's own depth
    overfull = [0]
    while overfull:
        first = overfull.pop()
        free = buckets[first]
        if free == 0 or sum(counts.get(p, 0) for p in range(first, first + (1 << free))) <= bucket_rows:
            continue
        for half in (first, first + (1 << (free - 1))):
            buckets[half] = free - 1
            overfull.append(half)
    return [(p, first) for first, free in buckets.items() for p in range(first, first + (1 << free))]


def build_index(texts: DataFrame, bucket_rows: int) -> tuple[DataFrame, DataFrame]:
    """The index over ``texts`` (id, key, body), written to the shared folder, and its directory (prefix, bucket).

    Columns of the index: key, chain (text_sha256, keep_id and group_size of each different text with this key;
    keep_id is the largest id that has it), bucket (the folder that holds the row).
    """
    prefix = key_prefix(F.col("key"), MAX_DEPTH).alias("prefix")
    counts = {r.prefix: r["n"] for r in texts.select("key").distinct().groupBy(prefix).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    directory = texts.sparkSession.createDataFrame(grow_directory(counts, bucket_rows), "prefix int, bucket int")
    folded = texts.groupBy("key", "body").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    link = F.struct(F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    chains = folded.select("key", link.alias("link")).groupBy("key").agg(F.collect_list("link").alias("chain"))
    placed = chains.repartitionByRange("key").select("*", prefix).join(F.broadcast(directory), "prefix").drop("prefix")
    return stage(placed, "text-index", "bucket"), directory


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_rows: int = 1_000_000) -> DataFrame:
    """One row per row of ``docs`` with the document that stands for its text.

    Texts are equal when they are identical after lower-casing A-Z. The row with the largest id
    stays. A missing text counts as empty; a missing id is smaller than any other. Of rows that
    repeat both id and text, all are marked as kept. An empty table gives an empty result.
    Other columns of ``docs`` are ignored.

    Columns: the id column, keep_id, group_size, kept, text_sha256 (of the normalised text).
    """
    return look_up(docs.select(F.col(f"`{id_col}`").alias("id"), lower_ascii(text_or_empty(text_col)).alias("body"))
                   .withColumn("key", F.xxhash64("body")), bucket_rows).withColumnRenamed("id", id_col)


def look_up(texts: DataFrame, bucket_rows: int) -> DataFrame:
    """Index ``texts`` (id, key, body) and find each of them in it. Different texts may share a key."""
    index, directory = build_index(texts, bucket_rows)
    probes = texts.select("id", "key", F.sha2("body", 256).alias("text_sha256"),
                          key_prefix(F.col("key"), MAX_DEPTH).alias("prefix")).join(F.broadcast(directory), "prefix")
    own = F.filter("chain", lambda link: link.text_sha256 == F.col("text_sha256"))[0]
    # Every probe finds its text; a left join spares Spark a null test that would normalise each text twice.
    found = probes.join(index, ["bucket", "key"], "left").select("id", "text_sha256", own.alias("own"))
    return found.select("id", "own.keep_id", "own.group_size", F.col("id").eqNullSafe(F.col("own.keep_id")).alias("kept"),
                        "text_sha256")
