"""Personal data: fixed patterns against plain regular expressions, learned spans on held-out texts.

All names, addresses and numbers in this file are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagekit.llm import personal, queries

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    def digits(match) -> list[int]:
        return [int(c) for c in match[0] if c in "0123456789"]

    def passes_luhn(numbers: list[int]) -> bool:
        return sum(n if k % 2 == 0 else n * 2 - 9 * (n > 4) for k, n in enumerate(reversed(numbers))) % 10 == 0

    found = [(0, m) for m in EMAIL.finditer(text)]
    found += [(1, m) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(2, m) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    found += [(3, m) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return [(kind, m.start(), m.end()) for kind, m in found]


PIECES = st.sampled_from(["a", "b.c", "@", "_", "%", "x-", ".", "..", "@d.e", "+", "+1 ", "(017) ", "555-", "0123", "4111111111111111", "10.0.0.", "256", "7", " ", "-", "é", "\n"])


@settings(max_examples=500, deadline=None)
@given(st.lists(PIECES, max_size=14).map("".join))
def test_fixed_patterns_equal_plain_expressions(text):
    assert personal.known_spans(text) == plain_spans(text)


@pytest.mark.parametrize("text", ["a" * 300_000 + "@" + "b" * 300_000, "1" * 300_000, "1.2" * 100_000 + "@", "12 34 " * 50_000, "Anna Ann " * 40_000, "+1 (2" * 60_000])
def test_very_long_texts_take_linear_time(text):
    personal.find_personal_data(text, {"": 0.0})


def made_up_texts(seed: int, count: int, given_names: list[str]) -> list[tuple[str, list[str]]]:
    """Texts with the personal spans they hold besides the fixed patterns."""
    pick = random.Random(seed)
    surnames = ["Norwick", "Belloti", "Hartung", "Quesne", "Oldgrove", "Tamblyn"]
    texts = []
    for _ in range(count):
        name, phone = f"{pick.choice(given_names)} {pick.choice(surnames)}", f"({pick.randint(200, 999)}) 555-{pick.randint(1000, 9999)}"
        texts += [
            (f"hello, my name is {name} and i live by the sea", [name]), (f"please call {phone} in the evening", [phone]),
            (f"the terms of the {pick.choice(['Apache', 'Public'])} License apply to all of it", []),
            (f"see invoice no {pick.randint(10**7, 10**8)} for the details", []),
            (f"write to box{pick.randint(1, 99)}@mail.example.com about it", []), ("nothing of note happened at the harbour", []),
        ]
    return texts


def test_classifier_finds_held_out_names_and_numbers(spark):
    learned = personal.learn_spans(spark.createDataFrame([(t,) for t, _ in made_up_texts(1, 60, ["Anna", "Peter", "Maria", "Ilkay"])], "text string"))
    for text, expected in made_up_texts(2, 60, ["Zoltan", "Wilma", "Bodo"]):  # names in no gazetteer
        found = [text[start:end] for kind, start, end in personal.find_personal_data(text, learned) if kind in ("number", "name")]
        assert found == expected, text


def test_reliable_labelers_are_told_from_guessing_ones():
    pick, votes = random.Random(3), {}
    for _ in range(20_000):
        truth = pick.random() < 0.4
        cast = [truth if pick.random() < right else not truth for right in (0.95, 0.9, 0.85, 0.5)]
        row = "".join("-" if pick.random() < 0.2 else "01"[v] for v in cast)
        votes[row] = votes.get(row, 0) + 1
    right, _ = personal.estimate_reliability(list(votes), np.array(list(votes.values()), float))
    assert np.allclose(right, [0.95, 0.9, 0.85, 0.5], atol=0.03)


def test_odd_tables(spark, tmp_path):
    rows = [(1, None), (1, None), (2, ""), (None, "mail a@b.example"), (3, "x" * 100_000 + " 10.0.0.1")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS spans", "2 AS votes", "3 AS kind")
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    found = {tuple(r) for r in queries.document_personal_data(spark, f"{tmp_path}/some").select("doc_id", "n_email", "n_ip", "spans").collect()}
    assert found == {(1, 0, 0, ""), (2, 0, 0, ""), (None, 1, 0, "email:5:16"), (3, 0, 1, "ip:100001:100009")}
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert queries.document_personal_data(spark, f"{tmp_path}/none").count() == 0
