"""Filter interactions against filters applied one after the other in plain Python."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from stagekit.llm import queries


def failed_filters(text: str, copied: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": copied,
    }
    return "".join(name for name, fail in fails.items() if fail)


def applied_in_turn(rows: list[tuple[str, bool, bool]]) -> dict[tuple[str, int], list[int]]:
    """Per order and step the counts of documents, given as failed filters, good and toxic."""
    found, taken = {}, Counter()
    for order in itertools.permutations("ABCDE"):
        alive, gone = rows, []
        for step, name in enumerate(order, 1):
            removed, alive = [r for r in alive if name in r[0]], [r for r in alive if name not in r[0]]
            found["".join(order), step] = [
                len(alive), len(removed), sum(name in r[0] for r in gone), sum(name == r[0] for r in rows), sum(r[1] for r in removed), sum(r[2] for r in removed)
            ]
            gone, taken = gone + removed, taken + Counter({name: len(removed)})
    return {(order, step): counts + [taken[order[step - 1]]] for (order, step), counts in found.items()}


def made_up_documents() -> list[tuple[int | None, str | None, str | None]]:
    pick = random.Random(5)
    texts = [None, "", "short", "\v\f ", "x " * 300, "SHOUT " * 250, " ".join(f"w{k}" for k in range(260)), " ".join(f"é{k}$" for k in range(90_000))]
    texts += [" ".join(f"{pick.choice('abcdefgh')}{pick.choice(['', '#', 'Q'])}{k % pick.randint(80, 300)}" for k in range(pick.randint(150, 400))) for _ in range(12)]
    return [(i, pick.choice(texts), pick.choice(["en", "de", "", None])) for i in range(120)] + [(7, "short", "en"), (7, "short", "en"), (None, "short", "en")]


def test_query_equals_filters_applied_in_turn(spark, tmp_path):
    docs = made_up_documents()
    labels = [(i, i % 3 % 2, i % 5 // 4) for i in range(0, 120, 2)] + [(4, None, None), (None, 1, 1)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string").selectExpr("*", "1 AS part", "2 AS good", "3 AS A", "4 AS first").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    first: dict[str, int] = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    marks = {i: (q == 1, t == 1) for i, q, t in labels[:-2]}
    expected = {}
    for part in {lang or "" for *_, lang in docs}:
        rows = [(failed_filters(text or "", i is not None and first[text or ""] < i), *marks.get(i, (False, False))) for i, text, lang in docs if (lang or "") == part]
        expected |= {(part, *key): counts for key, counts in applied_in_turn(rows).items()}
    found = queries.filter_interactions(spark, str(tmp_path)).collect()
    assert {(r["part"], r["filter_order"], r["step"]): [r[c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")] for r in found} == expected
    assert len(found) == len(expected)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.filter_interactions(spark, str(tmp_path)).count() == 0
