"""URL allow and block lists held in Bloom filter cascades.

A rule is a host followed by a path prefix, such as ``example.com/en/``; it fits that host and
its subdomains. Every URL has a few candidate keys that a fitting rule could have: its host and
parent domains, each with the starts of its path. All candidates of the corpus are the key
universe. The first filter holds the listed keys; the second holds the universe's keys that the
first passes wrongly, the third the listed keys that the second passes wrongly, and so on until a
filter passes none wrongly. The level at which a key is first refused then tells exactly whether
it is listed, for every key of the universe, and URLs are judged without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagekit.llm.storage import materialize

#: Most keys whose filters are sent to the executors at once (at 20 to 40 bits a key, under 100 MB);
#: longer lists are judged in several parts.
KEYS_AT_ONCE = 20_000_000


def host_of(url: str) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    """The text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_rules(host: str, path: str, path_lengths: Iterable[int]) -> Column:
    """The rules that would fit this host and path, longest first.

    ``path_lengths`` are the lengths of path prefixes that occur in the rules.
    """
    labels = F.split(host, r"\.", -1)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(path_lengths)))
    rules = F.flatten(F.transform(domains, lambda d: F.transform(F.array_compact(starts), lambda p: F.struct((F.length(d) + F.length(p)).alias("size"), F.length(d).alias("host_size"), F.concat(d, p).alias("rule")))))
    return F.transform(F.sort_array(rules, asc=False), lambda r: r["rule"])


def _with_digest(keys: DataFrame, key: str = "rule") -> DataFrame:
    """128 bits of each key, ``a`` and ``b``; the filters use nothing else of it."""
    return keys.select(F.xxhash64(key).alias("a"), F.xxhash64(F.lit("#"), key).alias("b"))


def _places(a: np.ndarray, b: np.ndarray, level: int, probes: int, bits: int) -> np.ndarray:
    """The positions of keys' bits in the filter of one level, one row per probe."""
    salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (a.astype(np.uint64) + salt) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    return (mixed + np.arange(probes, dtype=np.uint64)[:, None] * (b.astype(np.uint64) | np.uint64(1))) % np.uint64(bits)


class Cascade:
    """Filters ``(probes, words)`` that alternately hold listed keys and keys passed wrongly."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, np.ndarray]] = []

    def passes(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        probes, words = self.levels[level]
        at = _places(a, b, level, probes, 64 * len(words))
        return (words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=0)

    def has(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether keys of the universe are listed: they are if the first filter to refuse them is an even one."""
        listed, left = np.zeros(len(a), bool), np.arange(len(a))
        for level in range(len(self.levels)):
            left = left[self.passes(level, a[left], b[left])]
            listed[left] = level % 2 == 0
        return listed

    def add_level(self, keys: DataFrame, count: int, wrong: float) -> None:
        """Append a filter over ``keys`` that passes about the share ``wrong`` of other keys."""
        probes = max(1, round(-math.log2(wrong)))
        level, bits = len(self.levels), 64 * math.ceil(max(1, count) * probes * 1.45 / 64)

        def places(batches):
            for batch in batches:
                at = np.unique(_places(batch["a"].to_numpy(), batch["b"].to_numpy(), level, probes, bits))
                yield pd.DataFrame({"word": (at >> np.uint64(6)).astype(np.int64), "bit": (at & np.uint64(63)).astype(np.int32)})

        filled = keys.mapInPandas(places, "word bigint, bit int").groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
        words = np.zeros(bits // 64, np.uint64)
        for word, value in filled.toLocalIterator():
            words[word] = np.uint64(value % 2**64)
        self.levels.append((probes, words))

    def passed(self, keys: DataFrame) -> DataFrame:
        """The distinct keys that the last filter passes."""
        level, shared = len(self.levels) - 1, keys.sparkSession.sparkContext.broadcast(self)

        def keep(batches):
            for batch in batches:
                yield batch[shared.value.passes(level, batch["a"].to_numpy(), batch["b"].to_numpy())]

        return keys.mapInPandas(keep, "a bigint, b bigint").distinct()


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that tells the ``listed`` keys from all others of the ``universe``.

    Both hold digests ``a, b``; keys may repeat. The universe is read twice, once to count it;
    everything after that works on about as many keys as are listed.
    """
    cascade, listed = Cascade(), materialize(listed.distinct(), "listed")
    count = listed.count()
    # With this share of wrong passes the second filter is smaller than the first.
    cascade.add_level(listed, count, min(0.5, 0.7 * max(1, count) / max(1, universe.count())))
    inside, outside = listed, materialize(cascade.passed(universe).join(listed, ["a", "b"], "left_anti"), "passed")
    while (wrong := outside.count()) > 0:
        cascade.add_level(outside, wrong, 0.5)
        inside, outside = outside, materialize(cascade.passed(inside), "passed")
    return cascade


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Allow or block every page by the longest rule that fits its URL.

    ``pages`` needs ``page_id`` and ``url``. ``rules`` holds ``host``, ``path`` (empty or starting
    with a slash) and ``action`` (``allow`` or ``block``); of a rule with both actions ``block``
    counts. Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``. A URL that no listed
    rule fits has a NULL rule and the verdict ``otherwise``; a URL that is missing or has no
    ``://`` has an empty host and path. Rows are neither dropped nor merged.
    """
    spark = pages.sparkSession
    rules = rules.select(F.concat(F.lower("host"), "path").alias("rule"), F.length("path").alias("size"), "action").where("rule is not null")
    lengths = [n for (n,) in rules.select("size").distinct().collect()]
    urls = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    urls = urls.withColumns({"rule": F.lit(None).cast("string"), "blocked": F.lit(False)})

    def judged(urls: DataFrame, part: DataFrame) -> DataFrame:
        keys = candidate_rules("host", "path", lengths)
        listed = build_cascade(_with_digest(part), _with_digest(urls.select(F.explode(keys).alias("rule"))))
        blocked = build_cascade(_with_digest(part.where("action = 'block'")), _with_digest(part))
        shared = spark.sparkContext.broadcast((listed, blocked))

        @F.pandas_udf("at int, blocked boolean")
        def longest(a: pd.Series, b: pd.Series) -> pd.DataFrame:
            listed, blocked = shared.value
            sizes = np.array([len(x) for x in a])
            row, start = np.repeat(np.arange(len(a)), sizes), np.cumsum(sizes) - sizes
            a, b = (np.concatenate([np.empty(0, np.int64), *x]).astype(np.int64) for x in (a, b))
            hits = np.flatnonzero(listed.has(a, b))
            rows, first = np.unique(row[hits], return_index=True)
            at, stop = np.zeros(len(sizes), np.int32), np.zeros(len(sizes), bool)
            at[rows] = hits[first] - start[rows] + 1
            stop[rows] = blocked.has(a[hits[first]], b[hits[first]])
            return pd.DataFrame({"at": at, "blocked": stop})

        found = urls.withColumn("keys", keys)
        found = found.withColumn("hit", longest(F.transform("keys", lambda k: F.xxhash64(k)), F.transform("keys", lambda k: F.xxhash64(F.lit("#"), k))))
        rule = F.when(F.col("hit.at") > 0, F.element_at("keys", F.greatest(F.col("hit.at"), F.lit(1))))
        longer = rule.isNotNull() & (F.col("rule").isNull() | (F.length(rule) > F.length("rule")))
        return found.select("page_id", "host", "path", F.when(longer, rule).otherwise(F.col("rule")).alias("rule"), F.when(longer, F.col("hit.blocked")).otherwise(F.col("blocked")).alias("blocked"))

    parts = max(1, math.ceil(rules.count() / KEYS_AT_ONCE))
    for part in range(parts):
        urls = judged(urls, rules.where(F.pmod(F.xxhash64("rule"), F.lit(parts)) == part) if parts > 1 else rules)
        urls = materialize(urls, "judged") if parts > 1 else urls
    verdict = F.when(F.col("rule").isNull(), F.lit(otherwise)).when(F.col("blocked"), F.lit("block")).otherwise(F.lit("allow"))
    return urls.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
