"""Prepares a training corpus: drops toxic, repeated and leaked documents and encodes the rest.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/encoded")

The folder holds ``documents``, ``labels`` and ``benchmark``. Every stage gets what the one before
it kept, written to the shared folder and read again, so a lost executor never repeats a finished
stage. All but the last return documents with their columns as they came. A missing text counts as
empty; each row is judged by its own text, also if its id is missing or shared; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.bpe import encode_texts
from meterflow.llm.decontamination import find_leaks
from meterflow.llm.exact_dedup import exact_duplicates
from meterflow.llm.jobs import TOXIC, held_out, tokenizer_file
from meterflow.llm.simhash import near_duplicates
from meterflow.llm.texts import read_table, stage
from meterflow.llm.toxicity import score_toxicity


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row in ``_row``, written so that every later read gives the same numbers."""
    return stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def _with_rows(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """The rows of numbered ``docs`` whose number is (``left_semi``) or isn't (``left_anti``) in ``rows``."""
    return docs.join(rows.select("_row").distinct(), "_row", how).drop("_row")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the limit."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out(F.col("doc_id")))
    return score_toxicity(docs, labels, name="_toxicity").filter(F.col("_toxicity") < TOXIC).select(
        *(f"`{c}`" for c in docs.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text: the one with the largest id."""
    docs = _numbered(docs)
    groups = exact_duplicates(docs.select(F.struct("doc_id", "_row").alias("key"), "text"), id_col="key")
    return _with_rows(docs, groups.filter("kept").select("key._row"), "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, a missing id last."""
    docs = _numbered(docs)
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row").alias("key")
    groups = near_duplicates(docs.select(key, "text"), id_col="key", shingle_words=3, max_bits=3)
    return _with_rows(docs, groups.filter(F.col("key._row") == F.col("component_id._row")).select("key._row"), "left_semi")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    docs = _numbered(docs)
    return _with_rows(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"), id_col="_row"), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids in place of its text."""
    return encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_leaks),
    ("byte_bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
