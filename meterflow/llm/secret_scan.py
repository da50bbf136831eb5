"""Secrets in texts, found by one combined automaton for all rules.

Rules are regular expressions built from the small functions below. They are compiled by subset
construction and minimised into transition arrays. One pass over a text's bytes, from its end to
its start, marks every place where a match of some rule begins; a second automaton, run only from
those places, finds where the match ends. This gives the leftmost, longest, non-overlapping
matches of each rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.texts import text_or_empty

LOWER, UPPER, DIGIT = b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"


def one_of(symbols: bytes) -> tuple:
    return "set", frozenset(symbols)


def seq(*parts: tuple) -> tuple:
    return "seq", parts


def either(*parts: tuple) -> tuple:
    return "or", parts


def maybe(part: tuple) -> tuple:
    return either(part, seq())


def repeat(part: tuple, least: int = 0) -> tuple:
    return seq(*[part] * least, ("star", part))


def word(text: str, any_case: bool = False) -> tuple:
    return seq(*(one_of(c.lower().encode() + c.upper().encode() if any_case else c.encode()) for c in text))


class Rule(NamedTuple):
    """``find`` is what a match consumes; the match counts only if ``keep`` accepts all of it too."""

    kind: str
    find: tuple
    keep: tuple


def assignment(least: int) -> tuple:
    quote, space = maybe(one_of(b"\"'")), repeat(one_of(b" "))
    names = [word(n, any_case=True) for n in ("password", "passwd", "secret", "token", "apikey", "api_key")]
    return seq(either(*names), quote, space, one_of(b":="), space, quote,
               repeat(one_of(LOWER + UPPER + DIGIT + b"+/_.=-"), least))


URL_SAFE = one_of(LOWER + UPPER + DIGIT + b"_-")
HEX = repeat(one_of(DIGIT + b"abcdef"), 32)
WEB_TOKEN = seq(word("eyJ"), repeat(URL_SAFE, 1), word("."), repeat(URL_SAFE, 1), word("."), repeat(URL_SAFE, 1))
PRIVATE_KEY = seq(word("-----BEGIN "), repeat(one_of(UPPER + b" ")), word("PRIVATE KEY-----"))
#: Kinds in the order in which matches with one start are listed.
RULES = (
    Rule("assign", assignment(1), assignment(8)),
    Rule("access", seq(word("AKIA"), repeat(one_of(UPPER + DIGIT), 1)),
         seq(word("AKIA"), repeat(one_of(UPPER + DIGIT), 12))),
    Rule("hex", HEX, HEX),
    Rule("webtoken", WEB_TOKEN, WEB_TOKEN),
    Rule("privatekey", PRIVATE_KEY, PRIVATE_KEY),
)


class Automaton(NamedTuple):
    """``step[state, symbol]`` is the next state, ``accepts[state]`` a bit set of patterns; 0 is the start."""

    symbols: bytes
    step: np.ndarray
    accepts: np.ndarray


def compile_patterns(patterns: list[tuple], backwards: bool) -> Automaton:
    """The minimal automaton for all patterns. Backwards, it reads reversed text and matches may begin anywhere."""
    moves: list[tuple[frozenset, int]] = []  # bytes and target of a state that reads
    jumps: list[list[int] | None] = []       # targets of a state that doesn't

    def state(reads: frozenset = frozenset(), to: int = -1, free: list[int] | None = None) -> int:
        moves.append((reads, to))
        jumps.append(free)
        return len(moves) - 1

    def build(node: tuple, then: int) -> int:
        kind, value = node
        if kind == "set":
            return state(value, then)
        if kind == "seq":
            for part in value if backwards else reversed(value):
                then = build(part, then)
            return then
        if kind == "or":
            return state(free=[build(part, then) for part in value])
        loop = state(free=[then])
        jumps[loop].append(build(value, loop))
        return loop

    finals = [state() for _ in patterns]
    first = state(free=[build(p, f) for p, f in zip(patterns, finals, strict=True)])

    def closure(states: set[int]) -> frozenset:
        todo, seen = list(states), set(states)
        while todo:
            for to in jumps[todo.pop()] or ():
                if to not in seen:
                    seen.add(to)
                    todo.append(to)
        return frozenset(s for s in seen if jumps[s] is None)

    # Bytes that no pattern tells apart share a symbol.
    reads = sorted({m[0] for m in moves if m[0]}, key=sorted)
    signatures = [tuple(b in r for r in reads) for b in range(256)]
    kinds = {s: i for i, s in enumerate(dict.fromkeys(signatures))}
    symbols = bytes(kinds[s] for s in signatures)
    samples = [symbols.index(k) for k in range(len(kinds))]

    start = closure({first})
    numbers, order, step = {start: 0}, [start], []
    for current in order:
        row = []
        for sample in samples:
            to = closure({moves[s][1] for s in current if sample in moves[s][0]}) | (start if backwards else frozenset())
            if to not in numbers:
                numbers[to] = len(order)
                order.append(to)
            row.append(numbers[to])
        step.append(row)
    table = np.array(step)
    accepts = np.array([sum(1 << i for i, f in enumerate(finals) if f in s) for s in order])

    # Split groups of states until all members of a group step into the same groups.
    group = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    found, members = np.unique(group, return_index=True)
    by_age = np.argsort(members)  # the start state's group comes first
    rename = np.empty(len(found), dtype=np.int64)
    rename[by_age] = np.arange(len(found))
    members = members[by_age]
    return Automaton(symbols, rename[group[table[members]]], accepts[members])


class Scanner:
    """The compiled rules as linked rows: a row holds the next row for each symbol, then its accept bits."""

    def __init__(self, starts: Automaton, ends: Automaton, n_rules: int):
        end_rows = self._link(ends)
        self.starts, self.ends, self.n_rules = self._link(starts)[0], end_rows[0], n_rules
        # No match can follow from the state that only leads to itself and accepts nothing.
        self.dead = next(r for r in end_rows if r[-1] == 0 and all(x is r for x in r[:-1]))
        self.start_symbols, self.end_symbols = starts.symbols, ends.symbols

    @staticmethod
    def _link(automaton: Automaton) -> list:
        rows = [[] for _ in automaton.step]
        for row, steps, accept in zip(rows, automaton.step.tolist(), automaton.accepts.tolist(), strict=True):
            row.extend(rows[s] for s in steps)
            row.append(accept)
        return rows

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) of all kept matches, in bytes, sorted."""
        row, marks = self.starts, []
        for i, symbol in enumerate(data[::-1].translate(self.start_symbols), 1):
            row = row[symbol]
            if row[-1]:
                marks.append((len(data) - i, row[-1]))
        found, free = [], [0] * self.n_rules
        for start, rules in reversed(marks):
            wanted = [r for r in range(self.n_rules) if rules >> r & 1 and free[r] <= start]
            if wanted:
                ends = self._ends(data, start)
                for rule in wanted:
                    free[rule] = ends[rule]
                    if ends[rule + self.n_rules] == ends[rule]:
                        found.append((start, rule, ends[rule]))
        return found

    def _ends(self, data: bytes, start: int) -> list[int]:
        """The longest match of each pattern from ``start``."""
        row, ends = self.ends, [0] * (2 * self.n_rules)
        for at in range(start, len(data)):
            row = row[self.end_symbols[data[at]]]
            if row is self.dead:
                break
            for pattern in range(len(ends)) if row[-1] else ():
                if row[-1] >> pattern & 1:
                    ends[pattern] = at + 1
        return ends


@lru_cache(maxsize=4)
def compile_rules(rules: tuple[Rule, ...]) -> tuple[Automaton, Automaton]:
    return (compile_patterns([r.find for r in rules], backwards=True),
            compile_patterns([r.find for r in rules] + [r.keep for r in rules], backwards=False))


def find_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end) in characters, end exclusive.

    Matches are sorted by start, then by the order of the rules; matches of one rule never overlap.
    A missing or empty text has none. Rows are neither dropped nor merged; a column named
    ``secrets`` is replaced.
    """
    automata = docs.sparkSession.sparkContext.broadcast(compile_rules(rules))
    kinds = [r.kind for r in rules]

    def spans(text: str, scanner: Scanner) -> list[dict]:
        data = text.encode("utf-8", "surrogatepass")
        found = scanner.scan(data)
        if found and len(data) != len(text):
            characters = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            found = [(int(np.searchsorted(characters, a)), r, int(np.searchsorted(characters, b))) for a, r, b in found]
        return [{"kind": kinds[r], "start": a, "end": b} for a, r, b in found]

    @F.pandas_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(*automata.value, len(kinds))
        for texts in batches:
            yield pd.Series([spans(t, scanner) for t in texts], dtype=object)

    return docs.withColumn("secrets", scan(text_or_empty(text_col)))
