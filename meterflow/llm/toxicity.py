"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Terms and word stems that mark toxic texts are learned from labelled documents and stored in a
trie. A Levenshtein automaton runs along the trie, so a word within one edit of a term is found in
one pass over its letters. Around each find a window of words is searched for quotation: quoted
terms and abuse are summed apart, and a logistic regression weighs both.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.texts import stage, text_or_empty

#: Labelled documents that the model is learned from, at most.
TRAINING_ROWS = 20_000
#: Automaton states that a worker remembers; beyond that it starts afresh.
MAX_STATES = 20_000
#: A term must occur in at least so many toxic training texts and be this many times as frequent in them as in others.
MIN_TEXTS, MIN_RATIO = 5, 8.0
#: Least log-likelihood ratio of a term's texts; one in a thousand terms without any bearing reaches it by chance.
MIN_EVIDENCE = 10.83
STEM_LETTERS = range(3, 9)
#: Terms with fewer letters must match exactly.
FUZZY_LETTERS = 5
WINDOW = 8
TOKENS = re.compile(r"[^\W\d_]+|[\"“”„«»]")
#: Words that introduce someone else's words.
REPORTING = frozenset("said says wrote quote quoted called sagte schrieb zitat dit écrit cité dijo escribió cita".split())


class Term(NamedTuple):
    letters: str
    stem: bool
    weight: float


class Lexicon:
    """Terms in a trie, matched by a Levenshtein automaton whose states are built as words need them.

    A state is a set of (trie node, edits so far) pairs. A whole-word term matches within one edit;
    a stem matches any word that begins with it exactly. The same letters can be both.
    """

    def __init__(self, terms: list[Term]):
        self.children: list[dict[str, int]] = [{}]
        self.words, self.stems, self.depth = [0.0], [0.0], [0]
        for letters, stem, weight in terms:
            node = 0
            for letter in letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.words.append(0.0)
                    self.stems.append(0.0)
                    self.depth.append(self.depth[node] + 1)
                node = self.children[node][letter]
            (self.stems if stem else self.words)[node] = weight
        self.steps: dict[frozenset, dict[str, frozenset]] = {}
        self.start = self._with_deletions({(0, 0)})
        self.weight = lru_cache(maxsize=1 << 18)(self._weight)

    def _with_deletions(self, states: set[tuple[int, int]]) -> frozenset:
        return frozenset(states | {(to, 1) for node, edits in states if edits == 0
                                   for to in self.children[node].values()})

    def _step(self, state: frozenset, letter: str) -> frozenset:
        reached = set()
        for node, edits in state:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if edits == 0:
                reached.add((node, 1))
                reached.update((to, 1) for to in self.children[node].values())
        return self._with_deletions(reached)

    def _weight(self, word: str) -> float:
        """The largest weight among the terms that the word matches; 0 if there is none."""
        state, best = self.start, 0.0
        for letter in word:
            if state not in self.steps and len(self.steps) >= MAX_STATES:
                self.steps.clear()
            steps = self.steps.setdefault(state, {})
            if letter not in steps:
                steps[letter] = self._step(state, letter)
            state = steps[letter]
            if not state:
                return best
            best = max([best, *(self.stems[n] for n, edits in state if edits == 0)])
        return max([best, *(self.words[n] for n, edits in state if edits == 0 or self.depth[n] >= FUZZY_LETTERS)])


def measure(text: str, lexicon: Lexicon) -> tuple[float, float, float, float]:
    """Summed weights of abusive and of quoted terms, weight per hundred words, and the largest weight."""
    tokens = TOKENS.findall(text.lower())
    found = [(i, w) for i, w in enumerate(map(lexicon.weight, tokens)) if w]
    sums = [0.0, 0.0]
    for i, weight in found:
        before, after = tokens[max(0, i - WINDOW):i], tokens[i + 1:i + 1 + WINDOW]
        marked = any(not t.isalpha() for t in before) and any(not t.isalpha() for t in after)
        sums[marked or not REPORTING.isdisjoint(before)] += weight
    per_hundred = 100 * sum(sums) / max(len(tokens), 20)
    return (*(min(x, 50.0) ** 0.5 for x in (*sums, per_hundred)), max((w for _, w in found), default=0.0))


def training_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, limit: int) -> DataFrame:
    """Texts with their toxic label: all labelled documents, or ``limit`` of them chosen by the hash of their id."""
    chosen = (labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic")).dropna()
              .groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(limit))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), text_or_empty(text_col).alias("text"))
    return stage(texts.join(F.broadcast(chosen), "id"), "labelled-texts")


def learn_terms(sample: DataFrame) -> list[Term]:
    """Words and word stems that are much commoner in toxic texts.

    The most telling ones come first; a term is left out if it overlaps with an earlier one. Whole words
    long enough to match misspelled ones always stay, since the stem that covers them doesn't. The number of
    terms is bounded by the labelled texts alone.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, texts = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                terms: Counter = Counter()
                for word in filter(str.isalpha, TOKENS.findall(text.lower())):
                    terms[word, False, toxic] += 1
                    terms.update((word[:n], True, toxic) for n in STEM_LETTERS if len(word) > n)
                seen.update(terms)
                texts.update(terms.keys())
        yield pd.DataFrame([(*k, n, texts[k]) for k, n in seen.items()],
                           columns=["letters", "stem", "toxic", "n", "texts"]).astype({"letters": object})

    totals = sample.agg(F.count_if(F.col("toxic") == 1).alias("toxic"),
                        F.count_if(F.col("toxic") == 0).alias("clean")).first()
    ratio = (F.col("t") / max(totals.toxic, 1)) / ((F.col("c") + 0.5) / max(totals.clean, 1))
    share = totals.toxic / max(totals.toxic + totals.clean, 1)
    both = F.col("texts") + F.col("clean_texts")
    evidence = 2 * (F.col("texts") * F.log(F.col("texts") / (both * share)) + F.when(
        F.col("clean_texts") > 0, F.col("clean_texts") * F.log(F.col("clean_texts") / (both * (1 - share)))).otherwise(0.0))
    rows = (sample.select("text", "toxic").mapInPandas(count, "letters string, stem boolean, toxic int, n bigint, texts bigint")
            .groupBy("letters", "stem").agg(F.sum(F.expr("IF(toxic = 1, n, 0)")).alias("t"),
                                            F.sum(F.expr("IF(toxic = 1, texts, 0)")).alias("texts"),
                                            F.sum(F.expr("IF(toxic = 0, n, 0)")).alias("c"),
                                            F.sum(F.expr("IF(toxic = 0, texts, 0)")).alias("clean_texts"))
            .withColumn("ratio", ratio)
            .filter((F.col("texts") >= MIN_TEXTS) & (F.col("ratio") >= MIN_RATIO) & (evidence >= MIN_EVIDENCE))
            .orderBy(F.desc(F.col("t") * F.log("ratio")), "stem", "letters").collect())
    terms: list[Term] = []
    beginnings, stems = set(), set()
    for row in rows:
        starts = {row.letters[:n] for n in range(1, len(row.letters) + 1)}
        fuzzy = not row.stem and len(row.letters) >= FUZZY_LETTERS
        if fuzzy or (row.letters not in beginnings and stems.isdisjoint(starts)):
            terms.append(Term(row.letters, row.stem, min(1.0, math.log(row.ratio) / math.log(50))))
            beginnings |= starts
            if row.stem:
                stems.add(row.letters)
    return terms


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   training_rows: int = TRAINING_ROWS, name: str = "toxicity") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 in the column ``name`` (replaced if present).

    ``labels`` (doc_id, toxic 0/1) names the documents to learn from; at most ``training_rows`` are
    used. Half of them give the lexicon and the other half the weights, so that the weights are
    fitted to terms as they occur in unseen texts. Scores depend on the text alone. A missing text
    counts as empty and scores like any text without toxic terms. Without labels of both kinds every
    score is 0. Rows are neither dropped nor merged.
    """
    spark = docs.sparkSession
    sample = training_sample(docs, labels, id_col, text_col, training_rows)
    half = F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2))
    terms = learn_terms(sample.filter(half == 0))
    shared = spark.sparkContext.broadcast(terms)

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(shared.value)
        for texts in batches:
            yield pd.Series([measure(t, lexicon) for t in texts], dtype=object)

    measured = stage(sample.filter(half == 1).select("toxic", features("text").alias("x")), "training-features")
    if measured.select("toxic").distinct().count() < 2:
        return docs.withColumn(name, F.lit(0.0))
    model = LogisticRegression(featuresCol="v", labelCol="toxic", regParam=0.001, maxIter=50).fit(
        measured.select("toxic", array_to_vector("x").alias("v")))
    return docs.withColumn(name, _probability(features(text_or_empty(text_col)), model.coefficients, model.intercept))


def _probability(x: Column, weights, intercept: float) -> Column:
    terms = F.zip_with(x, F.array(*(F.lit(float(w)) for w in weights)), lambda a, b: a * b)
    return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(float(intercept)), lambda total, value: total + value)))
