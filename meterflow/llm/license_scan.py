"""License notices in texts: exact phrases, and notices found by set containment.

A template (the words of a known notice) matches a text where a block of twice its length, begun at
any word, has at least ``threshold`` of the template's distinct words. Template words are ordered by
how many documents of the corpus have them, rarest first. Then a matching block must hold one of the
template's first ``size - needed + 1`` words (prefix filter), with enough words of the template near it
(length filter), and enough of those no rarer than itself (position filter). Templates are a short
fixed list, so the join runs inside the scan tasks against a small inverted index.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.texts import text_or_empty

#: Phrases that name a license by themselves, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Opening words of common notices and whole ones, with their labels.
TEMPLATES = {
    "apache": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "gpl-notice": "this work is licensed under the gnu general public license version 3",
    "mit": "released under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                "documentation files the software to deal in the software without restriction including without limitation "
                "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
                "permit persons to whom the software is furnished to do so subject to the following conditions the above "
                "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
                "software",
    "apache-notice": "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
                     "with the license you may obtain a copy of the license at http www apache org licenses license 2 0 "
                     "unless required by applicable law or agreed to in writing software distributed under the license is "
                     "distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
}
SCHEMA = "n_words bigint, phrases array<struct<label:string,start:bigint>>, " \
         "notices array<struct<label:string,start:bigint,containment:double>>"
#: Maps A-Z to a-z, ASCII letters, digits and all bytes of other characters to themselves, the rest to a space.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def find_phrase(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Every index at which the words of ``phrase`` stand in a row."""
    found, at = [], -1
    for _ in range(words.count(phrase[0])):
        at = words.index(phrase[0], at + 1)
        if words[at:at + len(phrase)] == phrase:
            found.append(at)
    return found


class Template(NamedTuple):
    """Distinct words of a notice by their place in the order from rare to frequent, and what a match needs."""

    label: str
    places: dict[bytes, int]
    needed: int
    block: int


def order_templates(templates: dict[str, str], document_counts: dict[bytes, int], threshold: float) -> list[Template]:
    ordered = []
    for label, text in templates.items():
        words = text.encode().split()
        by_rarity = sorted(set(words), key=lambda w: (document_counts.get(w, 0), w))
        ordered.append(Template(label, {w: i for i, w in enumerate(by_rarity)},
                                math.ceil(threshold * len(by_rarity) - 1e-9), 2 * len(words)))
    return ordered


def find_notice(found: list[tuple[int, int]], template: Template) -> list[tuple[int, float]]:
    """First word and containment of every place that matches; blocks that overlap are one place.

    ``found`` holds each word of the text that the template has too: its number and its place in the order.
    """
    at, prefix = [n for n, _ in found], len(template.places) - template.needed
    near: list[list[int]] = []
    for n, place in found:
        if place > prefix:
            continue
        low, high = bisect_left(at, n - template.block + 1), bisect_left(at, n + template.block)
        if high - low < template.needed or len({p for _, p in found[low:high] if p >= place}) < template.needed:
            continue
        if near and low <= near[-1][1]:
            near[-1][1] = high
        else:
            near.append([low, high])
    notices: list[tuple[int, int, int]] = []  # first word, last word, shared words
    for low, high in near:
        inside: Counter = Counter()
        first = low
        for last in range(low, high):
            inside[found[last][1]] += 1
            while at[last] - at[first] >= template.block:
                inside[found[first][1]] -= 1
                if not inside[found[first][1]]:
                    del inside[found[first][1]]
                first += 1
            if len(inside) >= template.needed:
                if notices and at[first] <= notices[-1][1]:
                    notices[-1] = (notices[-1][0], at[last], max(notices[-1][2], len(inside)))
                else:
                    notices.append((at[first], at[last], len(inside)))
    return [(start, shared / len(template.places)) for start, _, shared in notices]


def scan_text(text: str, phrases: dict[str, str], templates: list[Template]) -> tuple[int, list, list]:
    """Word count, (label, start) of each phrase and (label, start, containment) of each notice."""
    words = words_of(text)
    joined = b" ".join(words)
    exact = [(label, at) for phrase, label in phrases.items() if phrase.encode() in joined
             for at in find_phrase(words, phrase.encode().split())]
    notices, distinct = [], set(words)
    for template in templates:
        if len(distinct.intersection(template.places)) >= template.needed:
            found = [(n, template.places[w]) for n, w in enumerate(words) if w in template.places]
            notices += [(template.label, start, share) for start, share in find_notice(found, template)]
    return len(words), sorted(exact, key=lambda x: x[1]), notices


def document_counts(docs: DataFrame, text_col: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How many documents of the corpus have each word of ``vocabulary``; one summary leaves each task."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(vocabulary.intersection(words_of(text)))
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())}, columns=["word", "n"])

    found = docs.select(text_or_empty(text_col).alias("text")).mapInPandas(count, "word binary, n bigint")
    return {bytes(r.word): r.n for r in found.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def find_licenses(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """``docs`` with a struct column ``licenses``: n_words, phrases and notices.

    Words are runs of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased.
    ``phrases`` holds every place where a phrase stands; ``notices`` every place where a block twice as
    long as a template has at least ``threshold`` of its distinct words. A missing text counts as empty and has
    neither. Rows are neither dropped nor merged; a column named ``licenses`` is replaced.
    """
    counts = document_counts(docs, text_col, {w for t in templates.values() for w in t.encode().split()})
    ordered = order_templates(templates, counts, threshold)

    @F.pandas_udf(SCHEMA)
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = [scan_text(t, phrases, ordered) for t in texts]
        return pd.DataFrame({
            "n_words": [n for n, _, _ in found],
            "phrases": [[{"label": a, "start": b} for a, b in x] for _, x, _ in found],
            "notices": [[{"label": a, "start": b, "containment": c} for a, b, c in x] for _, _, x in found]})

    return docs.withColumn("licenses", scan(text_or_empty(text_col)))
