"""Benchmark items found in training texts with a BM25 index of the items.

The test items are indexed and every passage of every training text is a query. Scores are shares:
an item's score is the part of its own BM25 weight that the passage's words carry, so one threshold
fits items of any length. The index keeps, for every word, its greatest weight in each small block
of items (block-max WAND). Where the maxima of a passage's words add up to less than the threshold,
no item of the block can reach it and the whole block is skipped; only the others are scored item
by item. Items above the threshold are then verified by the overlap of question and answer.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K1, B = 1.2, 0.75
ITEMS_PER_BLOCK = 4
#: Items indexed together; larger benchmarks are searched in several passes.
ITEMS_PER_INDEX = 20_000
SHINGLE_WORDS = 5
#: Passages of the shortest items are this many words apart and twice as long.
SHORTEST_STEP = 64

_SPACED = bytes(32 if i < 33 or chr(i) in string.punctuation else i for i in range(256))
#: Characters of Thai, Lao, Burmese, Khmer, Chinese and Japanese, which put no blanks between words.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")
_WIDE_MARKS = re.compile("[\u3000-\u303f\uff01-\uff0f\uff1a-\uff20]")


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation; each character of a script without blanks is a word."""
    text = (text or "").lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", _WIDE_MARKS.sub(" ", text))
    return text.encode("utf-8", "replace").translate(_SPACED).split()


def question_and_answer(text: Column) -> tuple[Column, Column]:
    """Split an item given as one text: its last sentence is the answer, what stands before it the question."""
    last = r"(?s)\A(.*[.!?])\s+(\S.*)\z"
    trimmed = F.regexp_replace(text, r"\s+\z", "")
    question = F.when(trimmed.rlike(last), F.regexp_extract(trimmed, last, 1)).otherwise(text)
    return question.alias("question"), F.regexp_extract(trimmed, last, 2).alias("answer")


def _shingles(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[k:] for k in range(size))))


class ItemIndex:
    """Inverted index of test items that are searched with passages of one length."""

    def __init__(self, items: list[tuple[int, list[bytes], list[bytes]]], step: int) -> None:
        """``items``: id, question words, answer words; none has more than ``step`` words."""
        self.items, self.step = items, step
        texts = [Counter(q + a) for _, q, a in items]
        spread = Counter(w for t in texts for w in t)
        mean = sum(map(Counter.total, texts)) / len(texts)
        rarity = {w: math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) for w, n in spread.items()}
        self.words = {w: k for k, w in enumerate(spread)}
        self.weights: list[dict[int, float]] = []
        for text in texts:
            length = K1 * (1 - B + B * text.total() / mean)
            weight = {self.words[w]: rarity[w] * n * (K1 + 1) / (n + length) for w, n in text.items()}
            total = sum(weight.values())
            self.weights.append({w: x / total for w, x in weight.items()})
        self.blocks = math.ceil(len(items) / ITEMS_PER_BLOCK)
        maxima: dict[tuple[int, int], float] = {}
        for k, weight in enumerate(self.weights):
            for w, x in weight.items():
                at = (w, k // ITEMS_PER_BLOCK)
                maxima[at] = max(x, maxima.get(at, 0))
        order = sorted(maxima)
        self.block_of = np.array([b for _, b in order])
        self.maximum = np.array([maxima[x] for x in order])
        self.first = np.searchsorted([w for w, _ in order], np.arange(len(self.words) + 1))

    def open_blocks(self, terms: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
        """Passages and blocks whose maxima reach the threshold.

        Passage ``p`` holds the steps ``p`` and ``p + 1`` of the text. Each word counts once a step.
        """
        steps = -(-len(terms) // self.step)
        known = np.flatnonzero(terms >= 0)
        seen = np.unique(known // self.step * len(self.words) + terms[known])
        step, term = np.divmod(seen, len(self.words))
        sizes = self.first[term + 1] - self.first[term]
        entry = np.arange(sizes.sum()) + np.repeat(self.first[term] - np.cumsum(sizes) + sizes, sizes)
        sums = np.bincount(np.repeat(step, sizes) * self.blocks + self.block_of[entry], self.maximum[entry], steps * self.blocks)
        sums = sums.reshape(steps, self.blocks)
        if steps > 1:
            sums = sums[:-1] + sums[1:]
        return zip(*(x.tolist() for x in np.nonzero(sums >= threshold)))

    def search(self, words: list[bytes], threshold: float, overlap: float) -> dict[int, tuple[float, float, float, int]]:
        """Items found in a text: id to score, question overlap, answer overlap and the passage's first word."""
        terms = np.fromiter(map(self.words.get, words, [-1] * len(words)), np.int64, len(words))
        found: dict[int, tuple[float, float, float, int]] = {}
        passage, at, shingles = frozenset(), -1, {}
        for p, block in self.open_blocks(terms, threshold) if len(words) else ():
            start = p * self.step
            if p != at:
                passage, at, shingles = frozenset(terms[start : start + 2 * self.step].tolist()), p, {}
            for k in range(block * ITEMS_PER_BLOCK, min(len(self.items), (block + 1) * ITEMS_PER_BLOCK)):
                score = sum(x for w, x in self.weights[k].items() if w in passage)
                if score < threshold:
                    continue
                item, question, answer = self.items[k]
                size = min(SHINGLE_WORDS, len(question + answer))
                if size not in shingles:
                    shingles[size] = _shingles(words[start : start + 2 * self.step], size)
                whole = _shingles(question + answer, size)
                asked = len(whole & shingles[size]) / len(whole)
                answered = sum(self.words[w] in passage for w in answer) / len(answer) if answer else 1.0
                if asked >= overlap and answered >= overlap and (score, asked) > found.get(item, (0, 0))[:2]:
                    found[item] = (score, asked, answered, start)
        return found


def build_indexes(items: list[tuple[int, str | None, str | None]]) -> list[ItemIndex]:
    """One index for each class of item length; items without a word are left out."""
    by_step: dict[int, list] = {}
    for item, question, answer in items:
        q, a = words_of(question), words_of(answer)
        if q + a:
            by_step.setdefault(max(SHORTEST_STEP, 1 << (len(q + a) - 1).bit_length()), []).append((item, q, a))
    return [ItemIndex(found, step) for step, found in sorted(by_step.items())]


def _leaks_in(indexes: Broadcast, threshold: float, overlap: float) -> Column:
    """The items that the column ``text`` contains."""

    @F.pandas_udf("array<struct<item_id: bigint, score: double, overlap: double, answer_overlap: double, first_word: int>>")
    def leaks(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            words = words_of(text)
            found = [(item, *x) for index in indexes.value for item, x in index.search(words, threshold, overlap).items()]
            out.append([dict(zip(("item_id", "score", "overlap", "answer_overlap", "first_word"), x)) for x in sorted(found)])
        return pd.Series(out, dtype=object)

    return leaks("text")


def _leak_columns(docs: DataFrame, items: DataFrame, threshold: float, overlap: float) -> Iterator[Column]:
    """One column of found items for each part of the benchmark."""
    items = items.where(F.col("item_id").isNotNull()).select("item_id", "question", "answer")
    parts = max(1, math.ceil(items.count() / ITEMS_PER_INDEX))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        shared = docs.sparkSession.sparkContext.broadcast(build_indexes([tuple(r) for r in rows]))

        yield _leaks_in(shared, threshold, overlap)


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """Test items contained in documents, one row per document and item.

    ``docs`` needs ``doc_id`` and ``text``; ``items`` needs ``item_id``, ``question`` and ``answer``
    (either may be missing). ``threshold`` is the share of an item's BM25 weight that a passage must
    hold to be looked at; ``overlap`` is the share of the item's five-word shingles, and of the
    answer's words, that it must hold to count. An item of fewer words must occur as a whole. Returns ``doc_id``, ``item_id``, ``score``,
    ``overlap``, ``answer_overlap`` and ``first_word``, where the passage starts. Repeated documents
    repeat their rows; missing and empty texts contain nothing. Items without an id are ignored,
    and of items that share one the best match counts.
    """
    found = None
    for column in _leak_columns(docs, items, threshold, overlap):
        rows = docs.select("doc_id", F.explode(column).alias("leak")).select("doc_id", "leak.*")
        found = rows if found is None else found.union(rows)
    return found


def without_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """The documents, with all their columns, that contain no test item; see :func:`find_leaks`."""
    for column in _leak_columns(docs, items, threshold, overlap):
        docs = docs.where(F.size(column) == 0)
    return docs
