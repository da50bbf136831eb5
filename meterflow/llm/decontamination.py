"""Benchmark decontamination that also finds questions with changed numbers, names or units.

Texts are turned into templates: every number, name and unit becomes a typed placeholder. Windows
of template words are hash-joined with the benchmark's. Both give a window at every word, so a shared
window is found wherever it stands; those of documents are dropped before the shuffle if their short
hash isn't in the benchmark. A found place is then compared word by word, and placeholders count only
if they were refilled consistently: one value of the item stands for one value in the document
throughout. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.texts import stage, text_or_empty

WINDOW = 7
#: A document is contaminated by an item if so many of the item's words stand in it in place (or all, if fewer).
MIN_WORDS = 2 * WINDOW - 1
#: Number of short hashes, which bounds what is broadcast for a benchmark of any size.
SHORT_HASHES = 1 << 20

#: Possessive, since Java would otherwise recurse once for each group of digits.
NUMBER = r"[0-9]++(?:[.,][0-9]++)*+"
#: A capitalised word after a word in lower case.
NAME = r"(?<=\p{Ll}[,;:]? )\p{Lu}[\p{L}\p{M}]*"
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "miles", "mg", "g", "kg", "pounds", "ml", "l", "litres",
         "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars", "euros", "cents", "percent")
#: Placeholders for a number, a name and a unit.
SLOTS = "#@~"


def plain_words(text: Column) -> Column:
    """The words and numbers of a text, in order."""
    return F.regexp_extract_all(text, F.lit(NUMBER + r"|[\p{L}\p{M}]+"), F.lit(0))


def template(text: Column) -> Column:
    """The text's template: a word or placeholder for each of its ``plain_words``, each with a space behind."""
    text = F.regexp_replace(F.translate(text, SLOTS, "   "), NUMBER, " # ")
    text = F.lower(F.regexp_replace(text, NAME, "@"))
    text = F.regexp_replace(text, r"(?<=# {1,2})(?:" + "|".join(UNITS) + r")(?![\p{L}\p{M}])", "~")
    return F.concat(F.trim(F.regexp_replace(text, r"[^\p{L}\p{M}#@~]+", " ")), F.lit(" "))


def window_hash(window: Column, words: Column) -> Column:
    """The hash of a window of template words; one of placeholders alone says nothing without its own ``words``."""
    return F.when(F.ltrim(window, F.lit(SLOTS + " ")) != "", F.xxhash64(window)).otherwise(
        F.xxhash64(F.array_join(words, " ")))


def document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """(id, at, hash) of the windows of each length that start at any word."""
    windows = (F.struct(F.lit(n).alias("n"), F.regexp_extract_all(
        "template", F.lit(f"(?=((?:[^ ]+ ){{{n}}}))[^ ]+ "), F.lit(1)).alias("all")) for n in lengths)
    return (docs.select("id", template(F.col("text")).alias("template"), plain_words(F.col("text")).alias("words"))
            .select("id", "words", F.inline(F.array(*windows)))
            .select("id", "words", "n", F.posexplode("all").alias("at", "window"))
            .select("id", "at", window_hash(F.col("window"), F.slice("words", F.col("at") + 1, F.col("n"))).alias("hash")))


def item_windows(items: DataFrame) -> DataFrame:
    """(item_key, item_size, item_at, hash) of the windows that start at any word; a shorter item is one window."""
    length = F.least(F.size("item_template"), F.lit(WINDOW))
    window, words = (F.slice(name, F.col("item_at") + 1, length) for name in ("item_template", "item_words"))
    return items.select("item_key", "item_template", "item_words", F.explode(
        F.sequence(F.lit(0), F.size("item_template") - length)).alias("item_at")).select(
        "item_key", F.size("item_template").alias("item_size"), "item_at",
        window_hash(F.concat(F.array_join(window, " "), F.lit(" ")), words).alias("hash"))


def short_hash(column: str) -> Column:
    return F.pmod(F.col(column), F.lit(SHORT_HASHES))


def compare(found: DataFrame) -> DataFrame:
    """Adds n_words, the item words that stand in place, and n_changed, the values that differ.

    ``shift`` is the word of the document at which the item's first word would stand; ``t`` and ``v`` are the
    document's template and words from there on.
    """
    skipped, length = F.greatest(-F.col("shift"), F.lit(0)) + 1, F.size("item_template")
    aligned = found.withColumns({"item_t": F.slice("item_template", skipped, length),
                                 "item_v": F.slice("item_words", skipped, length)})
    return (aligned
            .withColumn("equal", F.expr("filter(arrays_zip(t, v, item_t, item_v), x -> x.t = x.item_t)"))
            .withColumn("slots", F.expr("filter(equal, x -> x.t IN ('#', '@', '~'))"))
            .withColumn("values", F.expr("array_distinct(transform(slots, x -> struct(x.item_v, x.v)))"))
            .withColumn("consistent", F.expr("size(values) = size(array_distinct(slots.item_v))"))
            .withColumn("n_words", F.expr("size(equal) - IF(consistent, 0, size(slots))"))
            .withColumn("n_changed", F.expr("size(filter(slots, x -> x.v <> x.item_v))")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and benchmark item of which the document holds a passage.

    A passage is ``MIN_WORDS`` words of the item in place, ``WINDOW`` of them in a row, or the whole item
    if it is shorter. If the words in a row are all numbers, names or units, they must stand there with their own
    values. Missing texts count as empty and leak nothing. Documents that share an id are reported once; a missing
    id is kept as an id. Repeated items count once. Empty tables give an empty result. Other columns are ignored.

    Columns: the two id columns, first_word (of the document, where the item begins; negative if its
    beginning is cut off), n_words and n_changed (numbers, names and units with another value).
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), text_or_empty(text_col).alias("text"))
    items = (benchmark.select(F.col(f"`{item_id_col}`").alias("item_id"), text_or_empty(item_text_col).alias("body"))
             .distinct().select("item_id", F.xxhash64("item_id", "body").alias("item_key"),
                                plain_words(F.col("body")).alias("item_words"),
                                F.split(F.trim(template(F.col("body"))), " ").alias("item_template")))
    items = stage(items.filter(F.size("item_words") > 0), "benchmark-items")
    lengths = [r.n for r in items.select(F.least(F.size("item_template"), F.lit(WINDOW)).alias("n")).distinct().collect()]
    wanted = item_windows(items)
    windows = document_windows(texts, lengths or [WINDOW]).join(
        F.broadcast(wanted.select(short_hash("hash").alias("short")).distinct()), short_hash("hash") == F.col("short"),
        "left_semi")
    places = stage(windows.join(wanted, "hash").groupBy("id").agg(
        F.collect_set(F.struct("item_key", "item_size", (F.col("at") - F.col("item_at")).alias("shift"))).alias("places")),
        "leak-places")
    # Of the document, each place keeps only the words that the item would cover.
    t, v = (F.slice(name, F.greatest("shift", F.lit(0)) + 1, F.col("item_size")) for name in ("template", "words"))
    found = (texts.join(places.withColumnRenamed("id", "found_id"), F.col("id").eqNullSafe(F.col("found_id")))
             .select("id", "places", plain_words(F.col("text")).alias("words"),
                     F.split(F.trim(template(F.col("text"))), " ").alias("template"))
             .select("id", "words", "template", F.inline("places"))
             .select("id", "item_key", "shift", t.alias("t"), v.alias("v")))
    telling = (F.size("item_template") >= WINDOW) | (F.col("n_changed") == 0) | F.exists(
        "item_template", lambda word: ~word.isin(*SLOTS))
    enough = (F.col("n_words") >= F.least(F.lit(MIN_WORDS), F.size("item_template"))) & telling
    best = F.max(F.struct("n_words", (-F.col("n_changed")).alias("same"), (-F.col("shift")).alias("back")))
    return (compare(found.join(items, "item_key")).filter(enough).groupBy("id", "item_id").agg(best.alias("best"))
            .select(F.col("id").alias(id_col), F.col("item_id").alias(item_id_col),
                    (-F.col("best.back")).alias("first_word"), "best.n_words", (-F.col("best.same")).alias("n_changed")))
