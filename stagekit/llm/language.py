"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound into one vector by
multiplying their letter vectors, each shifted by its place; a text's vector is the sum of these
over the whole text. The vectors of labelled texts add up to one prototype per language, and a
text gets the language whose prototype has the greatest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSION = 2048
#: Distinct letter triples whose vectors are held at once.
TRIPLES_AT_ONCE = 4096
#: Texts whose triples are counted together.
TEXTS_AT_ONCE = 512


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@lru_cache(maxsize=20_000)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng([17, code]).integers(0, 2, DIMENSION, dtype=np.int8) * 2 - 1


def _triples(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter triples of a text and their counts; other characters count as one space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letter = _is_letter()[codes]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.where(letter, codes, 32)
    codes = np.concatenate([[32], codes[letter | np.r_[True, letter[:-1]]], [32]])
    return np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """One row per text: the sum of its triples' vectors; zeros if it has no letter."""
    found = [_triples(t) for t in texts]
    row = np.repeat(np.arange(len(texts)), [len(t) for t, _ in found])
    triples, column = np.unique(np.concatenate([t for t, _ in found]), return_inverse=True)
    counts = np.concatenate([n for _, n in found])
    vectors = np.zeros((len(texts), DIMENSION), np.float32)
    for start in range(0, len(triples), TRIPLES_AT_ONCE):
        part = triples[start : start + TRIPLES_AT_ONCE]
        bound = np.ones((len(part), DIMENSION), np.int8)
        for place, shift in enumerate((42, 21, 0)):
            codes, which = np.unique(part >> shift & 0x1FFFFF, return_inverse=True)
            bound *= np.stack([np.roll(_letter_vector(int(c)), place) for c in codes])[which]
        here = (column >= start) & (column < start + len(part))
        table = np.zeros((len(texts), len(part)), np.float32)
        table[row[here], column[here] - start] = counts[here]
        vectors += table @ bound.astype(np.float32)
    return vectors


def language_prototypes(labelled: DataFrame, texts_per_language: int = 2000) -> tuple[list[str], np.ndarray]:
    """Fit one unit vector per language from ``text`` and ``lang``.

    At most about ``texts_per_language`` different texts of each language are used, picked by a hash of the
    text. Rows without a language are ignored. Every text counts equally, however long and however often it occurs.
    """
    spoken = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    sizes = spoken.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")))
    share = F.create_map(*(x for lang, n in sizes.collect() for x in (F.lit(lang), F.lit(min(1.0, texts_per_language / n))))) if sizes.take(1) else None
    if share is None:
        return [], np.zeros((0, DIMENSION), np.float32)
    chosen = spoken.where(F.pmod(F.xxhash64(F.lit("prototype"), "text"), F.lit(1_000_000)) < F.try_element_at(share, F.col("lang")) * 1_000_000).distinct()

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[start : start + TEXTS_AT_ONCE]
                vectors = text_vectors(part["text"].tolist())
                vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
                for lang, rows in part.reset_index(drop=True).groupby("lang").indices.items():
                    sums[lang] = sums.get(lang, 0) + vectors[rows].sum(axis=0, dtype=np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": list(sums.values())})

    total: dict[str, np.ndarray] = {}
    # Sixteen tasks, so at most sixteen partial sums per language reach the driver.
    for lang, vector in chosen.repartition(16).mapInPandas(bundle, "lang string, vector array<double>").toLocalIterator():
        total[lang] = total.get(lang, 0) + np.array(vector)
    languages = sorted(k for k, v in total.items() if v.any())
    prototypes = np.array([total[k] / np.linalg.norm(total[k]) for k in languages], np.float32).reshape(-1, DIMENSION)
    return languages, prototypes


def language_column(prototypes: tuple[list[str], np.ndarray], text: str = "text"):
    """A struct column ``lang, score``: the closest language and its cosine, from 0 to 1.

    A text that is missing or has no letter gets ``und`` and 0, as does every text if no language
    was learned.
    """
    languages, matrix = prototypes

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        lang, score = [], []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            vectors = text_vectors(texts.iloc[start : start + TEXTS_AT_ONCE].tolist())
            cosine = vectors @ matrix.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
            spoken = vectors.any(axis=1) & bool(languages)
            best = cosine.argmax(axis=1) if languages else spoken
            lang += [languages[k] if known else UNKNOWN for k, known in zip(best, spoken)]
            score += np.clip(np.where(spoken, cosine.max(axis=1, initial=0), 0), 0, 1).tolist()
        return pd.DataFrame({"lang": lang, "score": score})

    return identify(text)
