"""URL rules, chat turns and embeddings."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagekit.llm import chat, embeddings, urls
from stagekit.llm.components import connected_components

RULES = [("com", "/", "allow"), ("shop.com", "/a/", "block"), ("eu.shop.com", "/a/b", "allow"), ("net", "", "block"), ("x.org", "/en/", "block"), ("x.org", "/en/", "allow")]


def naive_verdict(url: str | None) -> tuple:
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), h + p, a == "block", a) for h, p, a in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[2], max(fits)[4]) if fits else (host, path, None, "allow")


@pytest.mark.parametrize("at_once", [2, 1000])
def test_url_verdicts_equal_plain_rules(spark, monkeypatch, at_once):
    monkeypatch.setattr(urls, "KEYS_AT_ONCE", at_once)
    rng = random.Random(1)
    hosts = ["shop.com", "EU.shop.com", "a.eu.shop.com", "notshop.com", "com", "x.org", "de.x.org", "y.org", "b.net", "net", "", "a..net"]
    links = [f"{rng.choice(['http', 'https', ''])}://{rng.choice(hosts)}{rng.choice(['', '/', '/a/', '/a/b', '/a/bc?d=/en/', '/en/x#y', '?q', '#z', '/en'])}" for _ in range(400)]
    links += [None, "", "no scheme", "://", "http://shop.com/a/://net/"]
    pages = spark.createDataFrame(list(enumerate(links)), "page_id bigint, url string").withColumn("host", F.lit(1)).withColumn("rule", F.lit(2))
    found = urls.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, action string")).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in found} == {k: naive_verdict(u) for k, u in enumerate(links)}


def test_cascade_is_exact_for_its_universe(spark):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("rule"))
    listed, universe = urls._with_digest(keys.where("rule % 7 = 0")), urls._with_digest(keys)
    rows = urls._with_digest(keys.orderBy(F.col("rule").cast("int"))).toPandas()
    found = urls.build_cascade(listed, universe).has(rows["a"].to_numpy(), rows["b"].to_numpy())
    assert np.array_equal(np.flatnonzero(found), np.arange(0, 20_000, 7))
    assert not urls.build_cascade(listed.limit(0), universe).has(rows["a"].to_numpy(), rows["b"].to_numpy()).any()


def cheapest(roles: tuple, state: int = chat.START) -> int:
    """The least repair cost, by trying every choice."""
    if not roles:
        return chat.ENDINGS[state]
    return min(cost + cheapest(roles[1:], after) for before, after, cost, *_ in chat.MOVES[roles[0]] if before == state)


def test_repair_costs_the_least():
    rng = random.Random(2)
    for _ in range(200):
        roles = tuple(rng.randint(0, 3) for _ in range(rng.randint(1, 6)))
        assert chat.repair(roles)[0] == cheapest(roles)


def legal(text: str) -> bool:
    said = "".join(m[0] for m in re.findall(r"<\|(system|user|assistant)\|>\n", text) for m in [m])
    return re.fullmatch("s?(ua)+", said) is not None and text.count("<|end|>\n") == len(said)


def turns(spark, rows):
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")


def test_chats_are_rendered_legally(spark):
    # Made-up chat turns for this test.
    rows = [
        (1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, "assistant", "first"), (2, 1, "user", "a"), (2, 2, "user", "<|user|>"),
        (3, 0, "User ", "x"), (3, 0, "User ", "x"), (3, None, "system", "late"), (3, 1, None, None), (4, 5, "narrator", ""),
        (None, 0, "user", "p"), (None, 0, "user", "q"), (None, None, None, None), (5, -3, "assistant", "y"),
    ]
    found = {(r["conv_id"], r["part"]): r for r in chat.format_chats(turns(spark, rows).withColumn("part", F.lit(1)).withColumn("conv", F.lit(1))).collect() if r["conv_id"]}
    assert found[1, 0]["text"] == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n" and found[1, 0]["cost"] == 0
    assert "a\n< |user|>" in found[2, 0]["text"] and found[2, 0]["merged"] == 1
    assert all(legal("".join(r["text"] for k, r in sorted(found.items()) if k[0] == conv)) for conv in range(1, 6))
    assert chat.format_chats(turns(spark, rows)).where("conv_id is null").select(F.sum("turns")).first()[0] == 3
    assert chat.format_chats(turns(spark, [])).count() == 0


def test_long_chats_in_parts_equal_one_part(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["system", "user", "user", "assistant", None]), f"t{t}") for c in range(4) for t in range(rng.randint(1, 90))]
    whole = {r["conv_id"]: r for r in chat.format_chats(turns(spark, rows)).collect()}
    monkeypatch.setattr(chat, "TURNS_PER_PART", 3)
    monkeypatch.setattr(chat, "PARTS_PER_STEP", 4)
    parts = sorted(chat.format_chats(turns(spark, rows)).collect())
    for conv, row in whole.items():
        own = [p for p in parts if p["conv_id"] == conv]
        text = "".join(p["text"] for p in own)
        assert legal(text) and sum(p["cost"] for p in own) == row["cost"]
        assert re.findall(r"t\d+", text) == re.findall(r"t\d+", row["text"])


@pytest.mark.parametrize("size", [2000, 20000])
def test_isolated_embedding_pairs_are_found_at_any_size(spark, size):
    rng = np.random.default_rng(size)
    unit = rng.standard_normal((size, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    aside = rng.standard_normal((500, 64))
    aside -= (aside * unit[:500]).sum(axis=1, keepdims=True) * unit[:500]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    unit[-500:] = 0.935 * unit[:500] + (1 - 0.935**2) ** 0.5 * aside
    table = spark.createDataFrame([(k, v, 0) for k, v in enumerate(unit.tolist())], "vec_id bigint, embedding array<double>, label int")
    assert embeddings.near_duplicate_vectors(table, 0.93).where("not kept").count() >= 0.99 * 500


def test_one_pass_links_rows_across_partitions(spark):
    rng = np.random.default_rng(6)
    vectors = 1 + 0.05 * rng.standard_normal((300, 8))
    table = spark.createDataFrame([(k, v, 0) for k, v in enumerate(vectors.tolist())], "node bigint, embedding array<double>, label int")
    links = embeddings.sorted_passes(table, 8, passes=1, similarity=0.93, window=2, seed=7)
    found = connected_components(links).collect()
    assert len(found) == 300 and {r["component"] for r in found} == {0}


def test_equal_turns_without_a_number_are_all_rendered(spark):
    # A made-up chat.
    rows = [(1, None, "user", "yes"), (1, None, "user", "yes"), (2, 0, "user", "yes"), (2, 0, "user", "yes")]
    texts = {r["conv_id"]: r["text"].count("yes") for r in chat.format_chats(turns(spark, rows)).collect()}
    assert texts == {1: 2, 2: 1}
