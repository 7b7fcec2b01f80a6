"""Credentials in texts: known patterns, and formats learned from what they match.

Three patterns find assignments, access keys and hexadecimal keys. Their matches serve as labelled
credentials: each kind's are put into a prefix tree with counts, and states of the tree whose
continuations do not differ by more than chance are merged (ALERGIA), which leaves a small
probabilistic automaton of the format. A further automaton is learned from ordinary long words.
Every other long token with a digit is then a candidate, and is reported if it is as likely under a
credential format as labelled credentials are, and far less likely as an ordinary word.
"""

from __future__ import annotations

import math
import os
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
DIGIT = re.compile(r"[0-9]")
#: Kinds of spans, in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "format")
SHORTEST_VALUE = 12
#: An ordinary word's likelihood must be this many bits below the format's.
LEAST_BITS = 20.0
#: What a character that an automaton has never seen at this point costs.
UNSEEN_BITS = 10.0


def known_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Matches of the three patterns: start, kind, end (exclusive) and the credential itself."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def symbols(token: str) -> str:
    """A token's format: digits, hexadecimal letters, other small and capital letters; signs stay."""
    return "".join("0" if c.isdigit() else "a" if c in "abcdef" else "z" if c.islower() else "A" if c.isupper() else c for c in token)


class Automaton:
    """A probabilistic automaton learned from examples of one format.

    ``ends`` counts the examples that end in each state; ``moves`` holds for each state and symbol
    the next state and how many examples went there.
    """

    def __init__(self, examples: list[str], confidence: float = 0.05) -> None:
        self.prefix = os.path.commonprefix(examples) if len(set(examples)) > 1 else ""
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        self.ends: list[int] = [0]
        self.moves: list[dict[str, list[int]]] = [{}]
        for example in examples:
            state = 0
            for c in symbols(example[len(self.prefix) :]):
                if c not in self.moves[state]:
                    self.moves[state][c] = [len(self.moves), 0]
                    self.moves.append({})
                    self.ends.append(0)
                self.moves[state][c][1] += 1
                state = self.moves[state][c][0]
            self.ends[state] += 1
        self._merge()
        costs = sorted(self.bits(x) / len(x) for x in examples)
        #: Bits a character that nearly all examples stay under.
        self.usual = costs[int(0.99 * (len(costs) - 1))] if costs else 0.0

    def _visits(self, state: int) -> int:
        return self.ends[state] + sum(n for _, n in self.moves[state].values())

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states, and all that follows them, differ by no more than chance."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._visits(a), self._visits(b)
            most = self.bound * (n**-0.5 + m**-0.5)
            if abs(self.ends[a] / n - self.ends[b] / m) > most:
                return False
            for c in self.moves[a].keys() | self.moves[b].keys():
                (x, went_x), (y, went_y) = self.moves[a].get(c, (0, 0)), self.moves[b].get(c, (0, 0))
                if abs(went_x / n - went_y / m) > most:
                    return False
                if went_x and went_y:
                    pairs.append((x, y))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to state ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.ends[a] += self.ends[b]
            for c, (y, went) in self.moves[b].items():
                if c in self.moves[a]:
                    self.moves[a][c][1] += went
                    pairs.append((self.moves[a][c][0], y))
                else:
                    self.moves[a][c] = [y, went]

    def _merge(self) -> None:
        """Take the most visited state next to the finished ones; merge it into one like it, or finish it."""
        done = [0]
        while edges := [(-went, x, c) for x in done for c, (y, went) in self.moves[x].items() if y not in done]:
            _, x, c = min(edges)
            state = self.moves[x][c][0]
            like = next((s for s in done if self._alike(s, state)), None)
            if like is None:
                done.append(state)
            else:
                self.moves[x][c][0] = like
                self._fold(like, state)

    def bits(self, token: str) -> float:
        """Minus the log2 of the token's likelihood."""
        if not token.startswith(self.prefix):
            return UNSEEN_BITS * len(token)
        total, state, rest = 0.0, 0, symbols(token[len(self.prefix) :])
        for k, c in enumerate(rest):
            if c not in self.moves[state]:
                return total + UNSEEN_BITS * (len(rest) - k)
            after, went = self.moves[state][c]
            total -= math.log2(went / self._visits(state))
            state = after
        return total - math.log2(max(self.ends[state], 0.5) / self._visits(state))


def learn_formats(docs: DataFrame, texts: int = 50_000, examples: int = 1000) -> tuple[list[Automaton], Automaton | None]:
    """Learn one automaton per kind of credential, and one of ordinary long words.

    Credentials come from all texts, so that rare formats are learned too, and ordinary words from about
    ``texts`` of them. At most ``examples`` different ones of each kind are used; a hash picks texts
    and examples, so the result repeats.
    """
    share = min(1.0, texts / max(1, docs.count()))
    chosen = F.pmod(F.xxhash64(F.lit("formats"), "text"), F.lit(1_000_000)) < share * 1_000_000

    def collect(batches):
        for batch in batches:
            rows = set()
            for text, ordinary in zip(batch["text"], batch["ordinary"]):
                rows.update((kind, value) for _, kind, _, value in known_spans(text))
                rows.update((len(KINDS), m[0]) for m in (TOKEN.finditer(text) if ordinary else ()) if not DIGIT.search(m[0]))
            yield pd.DataFrame(sorted(rows), columns=["kind", "value"])

    found = docs.where("text is not null").select("text", chosen.alias("ordinary")).mapInPandas(collect, "kind int, value string").distinct()
    order = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    values: dict[int, list[str]] = {}
    for kind, value in found.withColumn("k", order).where(F.col("k") <= examples).select("kind", "value").collect():
        values.setdefault(kind, []).append(value)
    words = values.pop(len(KINDS), None)
    return [Automaton(sorted(v)) for _, v in sorted(values.items())], Automaton(sorted(words)) if words else None


def find_secrets(text: str | None, formats: list[Automaton], words: Automaton | None) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) in code points, by start and kind; learned ones never overlap known ones."""
    text = text or ""
    spans = [(start, kind, end) for start, kind, end, _ in known_spans(text)]
    known = list(spans)
    for m in TOKEN.finditer(text) if formats else ():
        token = m[0]
        if not DIGIT.search(token) or any(start < m.end() and m.start() < end for start, _, end in known):
            continue
        cost = min((f.bits(token) for f in formats if f.bits(token) <= f.usual * len(token)), default=None)
        if cost is not None and (words is None or words.bits(token) - cost >= LEAST_BITS):
            spans.append((m.start(), 3, m.end()))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def secrets_column(model: tuple[list[Automaton], Automaton | None], text: str = "text") -> Column:
    """An array of ``kind, start, end``: every credential in a text. Missing texts have none."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), x)) for x in find_secrets(t, *model)] for t in texts], dtype=object)

    return find(text)
