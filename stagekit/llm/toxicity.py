"""Toxicity scores from weak supervision.

Many weak voters look at a text: lexicons of terms that are typical of toxic texts, and patterns
such as shouting. A generative label model estimates from their votes alone how often each voter
fires on toxic and on clean texts, and how far voters repeat each other, and gives every text a
posterior probability. A linear classifier is trained on these posteriors and scores all texts.
"""

from __future__ import annotations

import math
import re
import zlib
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagekit.llm.storage import materialize

WORD = re.compile(r"\w+")
#: Word starts of these lengths are terms too, so that inflected forms of a term are recognised.
STARTS = (4, 5)
REGULARIZATION = 0.001
#: Terms of one kind are dealt to this many lexicons, each with a vote of its own.
LEXICONS = 6
PATTERNS = (
    re.compile(r"\b[A-Z]{4,}\b[^a-z]*\b[A-Z]{4,}\b"),
    re.compile(r"[!?]{2,}"),
    re.compile(r"(\w)\1{3,}"),
    re.compile(r"[*#$%&@]{3,}"),
)


def terms_of(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, and word starts marked with ``*``."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in STARTS))


def _observe(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({"terms": [sorted(terms_of(t)) for t in texts], "patterns": [[int(bool(p.search(t or ""))) for p in PATTERNS] for t in texts]})


def label_sample(docs: DataFrame, labels: DataFrame, texts_per_class: int) -> DataFrame:
    """``toxic``, ``terms`` and ``patterns`` of about ``texts_per_class`` labelled texts of each class.

    Rows are picked by a hash of their id, and only their ids are sent to the texts.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    counts = dict(known.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic") == 1, min(1.0, texts_per_class / counts.get(1, 1))).otherwise(min(1.0, texts_per_class / counts.get(0, 1)))
    chosen = known.where(F.pmod(F.xxhash64(F.lit("labelled"), "doc_id"), F.lit(1_000_000)) < share * 1_000_000).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # a sample of bounded size
    observe = F.pandas_udf(_observe, "terms array<string>, patterns array<int>")
    # Terms take far more memory than texts, so each task gets only a few of them.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.dropDuplicates(["text"]).repartition(tasks, "text")
    return materialize(texts.select("toxic", observe("text").alias("o")).select("toxic", "o.*"), "labelled")


def mine_lexicons(sample: DataFrame, least_texts: int = 3, least_odds: float = 20.0, most_terms: int = 5000) -> dict[str, int]:
    """Terms far more frequent in toxic than in clean texts, each with the number of its lexicon."""
    sizes = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    seen = sample.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("toxic").alias("n"), F.sum(1 - F.col("toxic")).alias("m"))
    odds = (F.col("n") + 0.5) / (toxic + 1) / ((F.col("m") + 0.5) / (clean + 1))
    top = seen.where((F.col("n") >= least_texts) & (odds >= least_odds)).orderBy(F.desc("n"), "term").limit(most_terms)
    return {t: zlib.crc32(t.encode()) % LEXICONS + LEXICONS * t.endswith("*") for t, *_ in top.collect()}


def label_model(votes: np.ndarray, texts: np.ndarray, lexicons: int, rounds: int = 50) -> np.ndarray:
    """The probability that texts with these votes are toxic.

    ``votes`` has a row of 0s and 1s for every combination that occurs, ``texts`` its number of texts;
    the first ``lexicons`` voters start the estimate. Each round estimates how often every voter
    fires on each class, then the correlations left between voters once the class is known. A
    voter's evidence is divided among those that repeat it.
    """
    toxic = np.where(votes[:, :lexicons].sum(axis=1) >= 2, 0.9, 0.1)
    for _ in range(rounds):
        rates = [(votes.T @ (texts * p) + 0.5) / ((texts * p).sum() + 1) for p in (toxic, 1 - toxic)]
        rest = votes - toxic[:, None] * rates[0] - (1 - toxic)[:, None] * rates[1]
        shared = (rest * texts[:, None]).T @ rest
        spread = np.sqrt(np.maximum(np.diag(shared), 1e-9))
        correlation = np.clip(shared / spread[:, None] / spread, 0, 1)
        np.fill_diagonal(correlation, 1)
        own = 1 / correlation.sum(axis=1)
        fired, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        share = np.clip(np.average(toxic, weights=texts), 1e-3, 0.999)
        odds = math.log(share / (1 - share)) + votes @ (own * fired) + (1 - votes) @ (own * silent)
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def _with_posteriors(sample: DataFrame, lexicon: dict[str, int]) -> DataFrame:
    @F.pandas_udf("string")
    def vote(terms: pd.Series, patterns: pd.Series) -> pd.Series:
        def votes(found, fired) -> str:
            hit = {lexicon[t] for t in found if t in lexicon}
            return "".join("01"[k in hit] for k in range(2 * LEXICONS)) + "".join(map(str, fired))

        return pd.Series([votes(*x) for x in zip(terms, patterns)], dtype=object)

    voted = materialize(sample.select("terms", vote("terms", "patterns").alias("votes")), "votes")
    counts = voted.groupBy("votes").count().orderBy("votes").toPandas()
    votes = np.array([[int(v) for v in row] for row in counts["votes"]], float)
    posterior = label_model(votes, counts["count"].to_numpy(float), 2 * LEXICONS)
    known = sample.sparkSession.createDataFrame(list(zip(counts["votes"].tolist(), posterior.tolist())), "votes string, toxic double")
    return voted.join(F.broadcast(known), "votes").select("terms", "toxic")


def train_classifier(docs: DataFrame, labels: DataFrame, texts_per_class: int = 4000) -> tuple[float, dict[str, float]]:
    """Fit intercept and term weights.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic`` (1, 0 or missing).
    Labels only choose the lexicons' terms. Without texts of both classes every weight is zero and
    no text counts as toxic.
    """
    sample = label_sample(docs, labels, texts_per_class)
    lexicon = mine_lexicons(sample)
    if not lexicon:
        return -10.0, {}
    rows = _with_posteriors(sample, lexicon)
    either = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("toxic").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("toxic")).alias("weight"))))
    rows = rows.select("terms", either.alias("x")).select("terms", "x.*").where("weight > 0.01")
    sizes = dict(rows.groupBy("label").agg(F.sum("weight")).collect())
    if len(sizes) < 2:
        return -10.0, {}
    # Both classes weigh the same, however rare toxic texts are.
    rows = rows.withColumn("weight", F.col("weight") / F.when(F.col("label") == 1, sizes[1.0]).otherwise(sizes[0.0]))
    vectors = CountVectorizer(inputCol="terms", outputCol="features", binary=True, minDF=3, vocabSize=1 << 16).fit(rows)
    fitted = LogisticRegression(weightCol="weight", regParam=REGULARIZATION, elasticNetParam=0.5, standardization=False, maxIter=60).fit(vectors.transform(rows))
    weights = fitted.coefficients.toArray()
    return fitted.intercept, {t: float(w) for t, w in zip(vectors.vocabulary, weights) if w}


def toxicity_column(model: tuple[float, dict[str, float]], text: str = "text") -> Column:
    """The probability, from 0 to 1, that a text is toxic; missing and empty texts get the one of a text without known terms."""
    intercept, weights = model
    # Words and word starts are looked up apart, so starts need no mark added to every word.
    whole = {t: w for t, w in weights.items() if not t.endswith("*")}
    starts = [(n, {t[:-1]: w for t, w in weights.items() if t.endswith("*") and len(t) == n + 1}) for n in STARTS]

    def odds(text: str | None) -> float:
        words = set(WORD.findall((text or "").lower()))
        total = intercept + sum(map(whole.get, words, repeat(0.0)))
        for n, known in starts:
            total += sum(known[s] for s in known.keys() & {w[:n] for w in words})
        return total

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return 1 / (1 + np.exp(-np.clip(pd.Series([odds(t) for t in texts], dtype=float), -30, 30)))

    return score(text)
