"""The text operators applied to the tables of a folder, each with its production parameters.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame. Digest columns stand for long
values (texts, token ids) so that results stay small; the operators return the values themselves.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.bpe import decode_ids, encode_texts
from meterflow.llm.decontamination import find_leaks
from meterflow.llm.exact_dedup import exact_duplicates
from meterflow.llm.license_scan import find_licenses
from meterflow.llm.piece_bpe import decode_pieces, encode_pieces
from meterflow.llm.repeated_text import remove_repeats
from meterflow.llm.secret_scan import find_secrets
from meterflow.llm.simhash import near_duplicates
from meterflow.llm.texts import read_table, text_or_empty
from meterflow.llm.token_counts import count_tokens
from meterflow.llm.toxicity import score_toxicity
from meterflow.llm.url_filter import judge_urls

#: Longest context, in tokens, that training uses.
MAX_TOKENS = 2048
#: Documents with at least this toxicity score count as toxic.
TOXIC = 0.7


def tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the document that stands for its text."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the training context."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", F.octet_length(text_or_empty("text")).cast("bigint").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of each document; the score is the best containment of a notice."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    starts = F.col("phrases.start")
    return find_licenses(docs).select("doc_id", "licenses.*").select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrases.label", "notices.label")), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when long strings that stand elsewhere too are removed."""
    return remove_repeats(read_table(spark, tables_dir, "documents"), length=200).select(
        "doc_id", "n_bytes",
        F.expr("aggregate(removed, 0L, (total, s) -> total + s.end - s.start)").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def byte_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document and digests of its ids and of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decode_ids(encode_texts(docs, ranks), ranks).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece count of each document, begin and end included, and digests of its ids and of the text decoded from them."""
    @F.pandas_udf("string")
    def digest(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: hashlib.sha256(x.astype("<u4").tobytes()).hexdigest())

    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decode_pieces(encode_pieces(docs, model), model).select(
        "doc_id", F.size("piece_ids").cast("bigint").alias("n_tokens"), digest("piece_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url may be used, with the rule that says so."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document as ``kind:start:end``, with counts and a digest of the basic kinds."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    basic = ("assign", "access", "hex")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        *(F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
          for kind in basic),
        F.sha2(joined(F.filter("secrets", lambda s: s.kind.isin(*basic))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure the model on."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    return score_toxicity(docs, labels, name="score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its fingerprint and its group of near-duplicates."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
