"""How a corpus's filters interact: what each removes, in every order in which they could run.

Documents are only counted, by the set of filters that they fail. The rest is a min-plus product: with
the filters that a document fails as zeros (others as infinity) and each order's positions of the
filters, the smallest sum is the step that removes the document.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Quality filters on one text, by letter; each is true for a text that fails.

    A: under 200 words. B: under half of the words distinct. C: over 3% capital letters A-Z. D: holds any
    of ``#$%&*|``. A missing text fails as an empty one does.
    """
    text = F.coalesce(text, F.lit(""))
    # As the variable of a function, the words are split once and not again for every use.
    words = F.transform(F.array(F.split(text, BLANKS)), lambda parts: F.filter(parts, lambda w: w != ""))
    few, repeated = F.transform(words, lambda w: F.size(w) < 200)[0], F.transform(words, lambda w: 100 * F.size(F.array_distinct(w)) < 50 * F.size(w))[0]
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": few, "B": repeated, "C": 100 * capitals > 3 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def with_copy_flag(docs: DataFrame, flag: str) -> DataFrame:
    """Add the column ``flag``: whether a smaller ``doc_id`` has the same text.

    ``docs`` needs ``doc_id`` and ``text_key``, equal for equal texts only. Rows of one id and text are no
    copies of each other, and a row without an id is a copy of none. The join on id and text
    spreads a text that many documents share over all tasks.
    """
    first = docs.where("doc_id is not null").groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marked = docs.join(first, ["text_key", "doc_id"], "left")
    return marked.select(*docs.columns, (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias(flag))


def removal_steps(fails: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The min-plus product: the step at which each order removes each kind of document.

    ``fails`` has a row per kind and a column per filter; ``positions`` has a row per order with each filter's
    step, from 1. Kinds that fail no filter get a step after the last one.
    """
    steps = np.full((len(fails), len(positions)), fails.shape[1] + 1)
    for k in range(fails.shape[1]):
        steps = np.minimum(steps, np.where(fails[:, k, None], positions[None, :, k], fails.shape[1] + 1))
    return steps


def count_interactions(fails: np.ndarray, weights: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row per order and step; ``weights`` holds the documents of each kind, in all (``removed``) and by label."""
    filters = fails.shape[1]
    orders = np.array(list(permutations(range(filters))))
    positions = np.argsort(orders, axis=1) + 1
    steps = removal_steps(fails, positions)
    gone = steps <= filters
    cell = (np.arange(len(orders))[None, :] * filters + steps - 1)[gone]

    def scatter(number: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(orders) * filters, np.int64)
        np.add.at(sums, cell, np.broadcast_to(number[:, None], steps.shape)[gone])
        return sums.reshape(len(orders), filters)

    number = weights["removed"]
    sums = {name: scatter(w) for name, w in weights.items()}
    failing, alone = number @ fails, number @ (fails & (fails.sum(axis=1) == 1)[:, None])
    shapley = np.zeros(filters, np.int64)
    np.add.at(shapley, orders, sums["removed"])
    columns = {
        "kept": number.sum() - sums["removed"].cumsum(axis=1), "redundant": failing[orders] - sums["removed"],
        "unique_fails": alone[orders], "shapley": shapley[orders], **sums,
    }
    grid = {"order": np.repeat(np.arange(len(orders)), filters), "step": np.tile(np.arange(filters) + 1, len(orders))}
    return pd.DataFrame(grid | {name: values.ravel() for name, values in columns.items()})


def audit_filters(docs: DataFrame, filters: Sequence[str], labels: Sequence[str] = ()) -> DataFrame:
    """Count per part of a corpus what every filter removes at every step of every order.

    ``docs`` needs ``part``, a boolean column per filter (true: fails) and per label, without NULLs. The number of
    orders is the factorial of the number of filters, so there should be few. The result has a row per
    ``part``, ``filter_order`` (the filters' names joined) and ``step``, and these counts of documents:
    ``kept`` after the step and ``removed`` in it; ``redundant``, which fail the step's filter but were
    removed earlier; ``unique_fails``, which fail that filter only; ``shapley``, which the filter
    removes over all orders together; and ``<label>_lost``, removed documents with that label. An empty table has no parts.
    """
    kinds = docs.groupBy("part", *filters).agg(F.count("*").alias("removed"), *(F.count_if(c).alias(f"{c}_lost") for c in labels))
    sums = ["removed", *(f"{c}_lost" for c in labels)]
    names = np.array(["".join(filters[k] for k in order) for order in permutations(range(len(filters)))], object)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        found = count_interactions(rows[list(filters)].to_numpy(bool), {c: rows[c].to_numpy(np.int64) for c in sums})
        return found.assign(part=rows["part"].iloc[0], filter_order=names[found["order"]])

    counts = ["kept", "removed", "redundant", "unique_fails", *sums[1:], "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in counts)
    # A part has at most one row per set of failed filters.
    return kinds.groupBy("part").applyInPandas(lambda rows: count(rows)[["part", "filter_order", "step", *counts]], schema)
