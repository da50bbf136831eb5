"""Repeated stretches against a search of all periods."""

import random

from meterflow.llm.periodic import collapse_batch, collapse_repeats


def stretches(words):
    """All (start, length, period), found by trying every period at every place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            stretch = words[start:end + period]
            smallest = all(stretch[p:] != stretch[:-p] for p in range(1, period))
            if end > start and len(stretch) >= max(6, 4 * period) and smallest:
                found.append((start, len(stretch), period))
            start = end + 1
    return sorted(found, key=lambda s: (s[0], s[2]))


def collapsed(words, found):
    repeated = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in repeated)


def test_all_stretches_are_found():
    draw = random.Random(7)
    texts = []
    for _ in range(1500):
        words = []
        for _ in range(draw.randint(0, 6)):
            unit = draw.choices("abcd"[:draw.randint(1, 4)], k=draw.randint(1, draw.choice([3, 8, 20])))
            unit *= draw.choice([1, 1, 1, 5])
            words += (unit * 9)[:len(unit) * draw.choice([1, 3, 4, 5, 8]) + draw.randint(0, len(unit))]
        texts.append(words[:260])
    found = collapse_batch([" ".join(words) for words in texts])
    for words, (start, length, period, text) in zip(texts, found.itertuples(index=False), strict=True):
        wanted = stretches(words)
        assert list(zip(start.tolist(), length.tolist(), period.tolist(), strict=True)) == wanted
        assert text == collapsed(words, wanted)


def test_very_long_stretches():
    words = [str(n % 30_011) for n in range(150_000)]
    found = collapse_batch([" ".join(words), "x " * 100_000, ""])
    assert [(s.tolist(), n.tolist(), p.tolist()) for s, n, p in found[["start", "length", "period"]].itertuples(index=False)] == [
        ([0], [150_000], [30_011]), ([0], [100_000], [1]), ([], [], [])]
    assert found["collapsed"].tolist() == [" ".join(words[:30_011]), "x", ""]


def test_columns_of_a_table(spark):
    docs = spark.createDataFrame([(1, "so  so so\tso so so on", "x"), (2, None, "y"), (2, None, "y"), (3, "a b", None)],
                                 "doc_id int, text string, Repeats string")
    rows = collapse_repeats(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, [tuple(s) for s in r.repeats], r.collapsed) for r in rows] == [
        (1, [(0, 6, 1)], "so on"), (2, [], ""), (2, [], ""), (3, [], "a b")]
    assert collapse_repeats(docs.limit(0)).collect() == []
