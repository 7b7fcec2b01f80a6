"""Personal data in texts: fixed patterns, and further spans found by weak supervision.

Four patterns find mail addresses, IP addresses, payment cards and international phone numbers. Other
digit groups and capitalised names are candidates. Weak labelers vote on all of these spans: layouts
and checksums, gazetteers, and words of the context; each may abstain. Expectation-maximisation
estimates from the votes alone how reliable every labeler is. A linear classifier is trained on the
resulting probabilities, from a span's form and context, and decides on the candidates.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagekit.llm.storage import materialize

#: Kinds of spans, in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone", "number", "name")
FIXED = 4

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")

#: Candidates: seven digits or more with signs between them; two or three capitalised words.
NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+(?!\w)")
NAME = re.compile(r"(?<!\w)[A-ZÀ-Þ][a-zß-ÿ]+(?:\x20[A-ZÀ-Þ][a-zß-ÿ]+){1,2}+(?!\w)")
WORD = re.compile(r"\w+")

#: Layouts of national phone numbers and of social security numbers.
LAYOUT = re.compile(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|0[0-9]{2,4}[ -][0-9]{3,4}[ -]?[0-9]{2,5}|[0-9]{3}-[0-9]{2}-[0-9]{4}")
#: Common given names of English, German, French and Spanish.
GIVEN_NAMES = set("""
    alice anna antonio ben carlos carmen charles claire david elena emma eric felix fernando francisco george hans
    helen isabel jack james jean john jorge jose juan julia karl laura lea lena louis lucas lucia luis manuel maria marie mark
    martin mary max michael miguel nina olivia pablo paul pedro peter pierre robert sarah sofia sophie susan thomas william
""".split())
#: Words of names that belong to no person.
IMPERSONAL = set("""
    act agreement apache april association august avenue bank city college commons company corporation december department
    east february foundation friday general institute january july june labs lake license march may monday mount new north november
    october office order project public river saturday school september society south states street sunday thursday tuesday
    university united version wednesday west
""".split())
CONTACT_WORDS = set("call cell contact email fax mail mobile phone tel telephone telefon anruf kontakt appelez contacto correo llame ssn".split())
INTRODUCTIONS = set("am called dear dr frau herr madame miss monsieur mr mrs ms name prof senor señor señora signed sincerely".split())
REFERENCES = set("article chapter code figure id invoice isbn issue item no number order page part ref section serial table version volume".split())


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, found from their at signs so that long runs of letters cost no time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            end = domain.end()
            yield start, end
        else:
            end = at + 1
        at = text.find("@", end)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Matches of the four patterns: kind, start and end (exclusive), by kind and start."""
    found = [(0, start, end) for start, end in _emails(text)]
    if not DIGITS.search(text):
        return found
    found += [(1, m.start(), m.end()) for m in IP.finditer(text) if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m.groups())]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, m.start(), m.end()))
    found += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(DIGITS.findall(m[0])) <= 15]
    return found


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Numbers and names that overlap no known span: kind, start and end, by kind and start."""
    spans = sorted((start, end) for _, start, end in known)
    starts, reach = [s for s, _ in spans], list(accumulate((e for _, e in spans), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before == 0 or reach[before - 1] <= start

    found = [(4, m) for m in NUMBER.finditer(text) if len(DIGITS.findall(m[0])) <= 19] + [(5, m) for m in NAME.finditer(text)]
    return [(kind, m.start(), m.end()) for kind, m in found if free(m.start(), m.end())]


class Context:
    """What labelers and classifier may know about the spans of one text."""

    def __init__(self, text: str) -> None:
        self.text = text
        self._small: set[str] | None = None

    def is_ordinary(self, word: str) -> bool:
        """Whether a capitalised word also occurs in small letters."""
        if self._small is None:
            self._small = {w for w in WORD.findall(self.text) if w.islower()}
        return word in self._small

    def around(self, start: int, end: int) -> tuple[list[str], list[str]]:
        """The last three words of the 40 characters before a span, and the first of those behind it."""
        return WORD.findall(self.text[max(0, start - 40) : start].lower())[-3:], WORD.findall(self.text[end : end + 40].lower())[:1]

    def votes(self, kind: int, start: int, end: int) -> str:
        """One character per labeler: 1 for personal data, 0 against it, ``-`` for an abstention."""
        span, before = self.text[start:end], self.around(start, end)[0]
        words = WORD.findall(span.lower()) if kind == 5 else []
        digits = "".join(DIGITS.findall(span)) if kind in (2, 4) else ""
        layout = kind < FIXED or LAYOUT.fullmatch(span) is not None
        return "".join((
            "-" if kind == 5 else "01"[layout],
            "01"[_luhn(digits)] if 13 <= len(digits) <= 19 else "-",
            "1" if words and words[0] in GIVEN_NAMES else "-",
            "0" if IMPERSONAL.intersection(words) else "-",
            "1" if CONTACT_WORDS.intersection(before) else "-",
            "1" if words and (INTRODUCTIONS.intersection(before[-1:]) or before[-2:] == ["name", "is"]) else "-",
            "0" if REFERENCES.intersection(before[-2:]) else "-",
            "0" if words and (any(map(self.is_ordinary, words)) or len({*words}) < len(words)) else "-",
        ))

    def features(self, kind: int, start: int, end: int) -> list[str]:
        """A span's kind, form and neighbouring words as terms for the classifier."""
        span, (before, after) = self.text[start:end], self.around(start, end)
        terms = [KINDS[kind], *(f"<{w}" for w in before), *(f">{w}" for w in after)]
        if kind != 5:
            return terms + [re.sub("[0-9]", "0", re.sub("[^0-9]+", lambda m: m[0] if kind == 4 else ".", span))[:24], f"digits {len(DIGITS.findall(span))}"]
        words = WORD.findall(span.lower())
        facts = {
            "given": words[0] in GIVEN_NAMES, "impersonal": bool(IMPERSONAL.intersection(words)),
            "ordinary": any(map(self.is_ordinary, words)), "repeated": len({*words}) < len(words),
        }
        return terms + [f"{fact} name" for fact, holds in facts.items() if holds]


def estimate_reliability(votes: list[str], spans: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """How often each labeler is right when it votes, and the probability that spans with each pattern of votes are personal.

    ``spans`` counts the spans with each pattern of ``votes``. Both classes are equally likely beforehand, and
    labelers start out as right in four of five cases; one that never meets another one stays there.
    """
    cast = np.array([[v != "-" for v in row] for row in votes], float)
    yes = np.array([[v == "1" for v in row] for row in votes], float)
    right = np.full(cast.shape[1], 0.8)
    for _ in range(rounds):
        evidence = (2 * yes - cast) @ np.log(right / (1 - right))
        personal = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
        agreed = (spans * personal) @ yes + (spans * (1 - personal)) @ (cast - yes)
        right = (agreed + 8) / (spans @ cast + 10)
    return right, personal


def fit_classifier(examples: list[tuple[list[str], float]], least: int = 2, steps: int = 400, shrink: float = 1e-4) -> dict[str, float]:
    """Logistic regression on terms; an example is its terms and its probability.

    Personal and other spans weigh the same in all. Returns weights by term, the intercept under an empty term.
    """
    terms, seen = np.unique([t for row, _ in examples for t in {*row}], return_counts=True)
    number = {"": 0} | {t: k for k, t in enumerate(terms[seen >= least].tolist(), 1)}
    cells = [(i, number[t]) for i, (row, _) in enumerate(examples) for t in {"", *row} if t in number]
    row, column = np.array(cells).T
    target = np.array([probability for _, probability in examples])
    if min(target.sum(), (1 - target).sum()) < 1e-6:
        return {}
    personal, other = target / target.sum(), (1 - target) / (1 - target).sum()
    weights, speed, scale = np.zeros(len(number)), np.zeros(len(number)), np.zeros(len(number))
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[column], len(examples)), -30, 30)))
        slope = np.bincount(column, (other * p - personal * (1 - p))[row], len(number)) + shrink * weights
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        weights = weights - 0.1 * speed / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return {t: float(weights[k]) for t, k in number.items()}


def learn_spans(docs: DataFrame, examples: int = 200) -> dict[str, float]:
    """Train the classifier from the texts of ``docs``, which needs the column ``text``.

    Votes are counted over every span of every text. For each pattern of votes, at most ``examples`` different
    spans, picked by a hash of their surroundings, train the classifier. Without votes for and against, nothing is learned.
    """

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, int] = {}
        picked: dict[str, dict[int, list[str]]] = {}
        for batch in batches:
            for text in batch["text"].dropna():
                context, known = Context(text), known_spans(text)
                for span in known + candidates(text, known):
                    votes = context.votes(*span)
                    counts[votes] = counts.get(votes, 0) + 1
                    some = picked.setdefault(votes, {})
                    some[zlib.crc32(text[max(0, span[1] - 40) : span[2] + 40].encode())] = context.features(*span)
                    if len(some) > 2 * examples:
                        picked[votes] = dict(sorted(some.items())[:examples])
        rows = [(votes, n, None, None) for votes, n in counts.items()]
        rows += [(votes, 0, pick, terms) for votes, some in picked.items() for pick, terms in sorted(some.items())[:examples]]
        yield pd.DataFrame(rows, columns=["votes", "spans", "pick", "terms"]).astype({"pick": "Int64"})

    found = docs.select("text").mapInPandas(collect, "votes string, spans bigint, pick bigint, terms array<string>")
    found = materialize(found.where("votes like '%0%' or votes like '%1%'"), "votes")
    # There are at most a few hundred patterns of votes.
    counts = found.groupBy("votes").agg(F.sum("spans").alias("spans")).orderBy("votes").collect()
    if not counts:
        return {}
    _, personal = estimate_reliability([r["votes"] for r in counts], np.array([r["spans"] for r in counts], float))
    chosen = found.where("pick is not null").dropDuplicates(["votes", "pick"])
    # A frequent pattern has examples from every task, so they are thinned out in parts first.
    for keys in (["votes", F.col("pick") % 64], ["votes"]):
        order = F.row_number().over(Window.partitionBy(*keys).orderBy("pick"))
        chosen = chosen.withColumn("k", order).where(F.col("k") <= examples)
    rows = chosen.orderBy("votes", "pick").select("votes", "terms").collect()
    probability = {r["votes"]: float(p) for r, p in zip(counts, personal)}
    return fit_classifier([(r["terms"], probability[r["votes"]]) for r in rows])


def find_personal_data(text: str | None, weights: dict[str, float], least: float = 0.9) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) in code points, by kind and start: fixed ones, and candidates of probability ``least``."""
    text = text or ""
    known = known_spans(text)
    found, bar = list(known), math.log(least / (1 - least))
    if weights:
        context = Context(text)
        found += [s for s in candidates(text, known) if sum(weights.get(t, 0.0) for t in {"", *context.features(*s)}) >= bar]
    return [(KINDS[kind], start, end) for kind, start, end in found]


def personal_data_column(weights: dict[str, float], text: str = "text") -> Column:
    """An array of ``kind, start, end``: all personal data in a text. Missing texts have none."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), x)) for x in find_personal_data(t, weights)] for t in texts], dtype=object)

    return find(text)
