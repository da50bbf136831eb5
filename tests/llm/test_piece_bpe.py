"""Piece encoding against the sentencepiece library."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from meterflow.llm.piece_bpe import NO_PAIR, PieceModel, decode_pieces, encode_pieces, hash_slot


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def test_ids_and_text_equal_the_library(model_file, library):
    with open(model_file, "rb") as file:
        model = PieceModel(file.read())
    draw = random.Random(3)
    parts = [*"ab eathinr  \n\t\r▁.-=_0123éß日本한 \x00😀", "▁▁", " " * 17, "the", "ing", "----", "aaaa", "<s>", "<0x0A>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(3000)]
    texts += ["a" * 5000, "ab" * 3000, " " * 50_000 + "x", "\n" * 300, "日本" * 2000]
    wanted = library.encode(texts)
    assert [ids.tolist() for ids in model.encode(texts)] == wanted
    assert [model.decode(ids) for ids in wanted] == [library.decode(ids) for ids in wanted]
    # Ids in an order that no text gives, with bytes that form no character.
    odd = [[draw.randrange(draw.choice([260, 32_000])) for _ in range(12)] for _ in range(2000)]
    assert [model.decode(ids) for ids in odd] == [library.decode(ids) for ids in odd]


def test_columns_of_a_table(spark, model_file, library):
    texts = ["Good morning,  Zoë!", "", None, "Good morning,  Zoë!"]
    docs = spark.createDataFrame([(n, t, "kept") for n, t in enumerate(texts)], "doc_id int, text string, `piece.ids` string")
    rows = decode_pieces(encode_pieces(docs, model_file), model_file).orderBy("doc_id").collect()
    assert [r.piece_ids for r in rows] == [library.encode(t or "", add_bos=True, add_eos=True) for t in texts]
    assert [r.decoded for r in rows] == [t or "" for t in texts]
    assert {r["piece.ids"] for r in rows} == {"kept"}
    assert encode_pieces(docs.filter(F.lit(False)), model_file).count() == 0


def test_most_pairs_are_found_without_a_search(model_file):
    with open(model_file, "rb") as file:
        model = PieceModel(file.read())
    known = dict(zip(model.pairs.tolist(), zip(model.ranks.tolist(), model.merged.tolist(), strict=True), strict=True))
    assert model.crowded[hash_slot(model.pairs)].mean() < 0.1
    ranks, merged = model.look_up(model.pairs >> 32, model.pairs & 0xFFFFFFFF)
    assert list(zip(ranks.tolist(), merged.tolist(), strict=True)) == list(known.values())
    left = np.arange(-1, 5000)
    ranks, _ = model.look_up(left, left[::-1])
    assert ranks.tolist() == [known.get(a << 32 | b, (NO_PAIR,))[0] if min(a, b) >= 0 else NO_PAIR
                              for a, b in zip(left.tolist(), left[::-1].tolist(), strict=True)]
