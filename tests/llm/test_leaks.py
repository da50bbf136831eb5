"""Benchmark leaks against a comparison of every item with every place, and on very long rows of numbers."""

import random

from meterflow.llm.decontamination import MIN_WORDS, UNITS, WINDOW, find_leaks

PLACEHOLDERS = {"#", "@", "~"}


def parse(text):
    """(template word, word) for each word of a text with single spaces and no punctuation but commas in numbers."""
    found = []
    for word in text.split():
        last = found[-1] if found else ("", "")
        if word[0].isdigit():
            found.append(("#", word))
        elif last[0] == "#" and word.lower() in UNITS:
            found.append(("~", word))
        elif word[0].isupper() and last[1] and last[1][-1].islower():
            found.append(("@", word))
        else:
            found.append((word.lower(), word))
    return found


def leaks(document, item):
    """Whether the item stands in the document, by trying every shift."""
    document, item = parse(document), parse(item)
    window = min(WINDOW, len(item))
    for shift in range(1 - len(item), len(document)):
        pairs = [(document[at + shift], item[at]) for at in range(max(0, -shift), min(len(item), len(document) - shift))]
        seeds = (pairs[at:at + window] for at in range(len(pairs) - window + 1))
        if not any(all(d[0] == i[0] for d, i in seed)
                   and (any(i[0] not in PLACEHOLDERS for _, i in seed) or all(d[1] == i[1] for d, i in seed))
                   for seed in seeds):
            continue
        equal = [(d, i) for d, i in pairs if d[0] == i[0]]
        slots = [(i[1], d[1]) for d, i in equal if d[0] in PLACEHOLDERS]
        consistent = len(set(slots)) == len({i for i, _ in slots})
        if len(equal) - (0 if consistent else len(slots)) >= min(MIN_WORDS, len(item)):
            return True
    return False


def test_same_leaks_as_a_comparison_of_all_places(spark):
    draw = random.Random(11)
    words = ["old", "river", "flows", "past", "town", "Anna", "Bob", "3", "7", "12,5", "km", "hours", "and", "so"]
    items = [(n, " ".join(draw.choices(words, k=draw.choice([3, 6, 9, 20, 30])))) for n in range(40)]
    items += [(40, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"), (41, "5 6")]
    docs = []
    for n in range(250):
        text = draw.choice(items)[1].split()
        for _ in range(draw.randint(0, 3)):
            text[draw.randrange(len(text))] = draw.choice(words)
        if draw.random() < .4:
            text = text[draw.randint(0, 6):]
        docs.append((n, " ".join(draw.choices(words, k=draw.randint(0, 9)) + text + draw.choices(words, k=5))))
    found = find_leaks(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    wanted = {(d, i) for d, text in docs for i, item in items if leaks(text, item)}
    assert len(wanted) > 100
    assert {(r.doc_id, r.item_id) for r in found.collect()} == wanted


def test_long_rows_of_numbers(spark):
    item = "the row " + " ".join(map(str, range(100, 120))) + " goes on"
    equal = "what comes next 5 5 5 5 5 5 5 5 5 5 5 5 5 5 5"
    numbers = [str(n * 7919 % 100_003) for n in range(100_000)]
    docs = [(1, ",".join(numbers)), (2, " ".join(numbers)), (3, "5 " * 100_000), (4, ", ".join(numbers) + " " + item), (5, "5," * 100_000)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id int, text string"),
                       spark.createDataFrame([(1, item), (2, equal)], "item_id int, text string"))
    assert sorted((r.doc_id, r.item_id, r.n_changed) for r in found.collect()) == [(3, 2, 0), (4, 1, 0)]
