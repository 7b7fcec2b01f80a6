"""Demand forecasts against past demand, frequent product sets and the sales table against plain results."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagekit.plans import demand, mart
from stagekit.plans.extracts import Extracts
from tests.conftest import assert_same_bag, duck, extract_root

LINE = "product_number bigint, ship_date date, quantity int"


def test_forecast_is_the_weighted_median_of_all_months(spark):
    sold = {1: {0: 5, 1: 7, 2: 9, 3: 1}, 2: {3: 4}, 3: {0: 8, 2: 8}}
    rows = [(p, dt.date(2024, 1 + m, 15), q) for p, months in sold.items() for m, q in months.items()]
    rows += [(1, dt.date(2024, 4, 2), 2), (1, dt.date(2024, 6, 1), 0), (4, dt.date(2024, 7, 1), -3), (5, None, 3), (6, dt.date(2024, 1, 1), None), (None, dt.date(2024, 1, 1), 5)]
    sold[1][3] += 2
    got = {(r["product_number"], r["month"]): r["forecast"] for r in demand.forecast_demand(spark.createDataFrame(rows, LINE), half_life=2).collect()}
    weights = [round(demand.LATEST_WEIGHT * 0.5 ** ((3 - m) / 2)) for m in range(4)]
    for p, months in sold.items():
        median = float(np.median(np.repeat([months.get(m, 0) for m in range(4)], weights)))
        assert [got.pop((p, dt.date(2024, m, 1))) for m in (5, 6, 7)] == [median] * 3
    assert not got
    assert demand.forecast_demand(spark.createDataFrame([], LINE)).count() == 0


def test_forecasts_err_less_than_the_median_of_the_last_year(spark):
    lines = Extracts(spark, extract_root("sf0.01"))["order_details"].select("product_number", "ship_date", "quantity").persist()
    past = {(r["product_number"], r["month"]): r["demand"] for r in demand.monthly_demand(lines).collect()}
    months = [dt.date(2021 + m // 12, 1 + m % 12, 1) for m in range(49)]
    error = plain = 0
    for cut in range(24, 47):
        found = demand.forecast_demand(lines.where(F.col("ship_date") < months[cut])).collect()
        assert {r["month"] for r in found} == set(months[cut : cut + 3])
        for r in found:
            actual = past.get((r["product_number"], r["month"]), 0)
            error += abs(r["forecast"] - actual)
            plain += abs(np.median([past.get((r["product_number"], m), 0) for m in months[cut - 12 : cut]]) - actual)
    lines.unpersist()
    assert error <= plain


def test_frequent_sets_match_counting_every_subset(spark):
    orders = {n: {p for p in range(1, 8) if (n * p * 7 + n // p) % 5 < 3} for n in range(60)}
    rows = [(n, p) for n, products in orders.items() for p in products for _ in range(1 + n % 2)] + [(None, 1), (100, None)]
    found = demand.frequent_sets(spark.createDataFrame(rows, "order_number bigint, product_number bigint"), 15).collect()
    counts = Counter(s for products in orders.values() for k in range(1, 8) for s in combinations(sorted(products), k))
    orders_read = len({n for n, _ in rows} - {None})
    expected = {s: n for s, n in counts.items() if len(s) > 1 and n >= 15}
    assert {tuple(r["products"]): r["orders"] for r in found} == expected
    assert len(found) == len(expected) and max(map(len, expected)) > 2
    for r in found:
        chance = orders_read * np.prod([counts[(p,)] / orders_read for p in r["products"]])
        assert r["lift"] == pytest.approx(r["orders"] / chance)
    assert demand.frequent_sets(spark.createDataFrame([], "order_number bigint, product_number bigint"), 15).count() == 0


@pytest.mark.parametrize("extracts", ["odd", "sf0.001"])
def test_product_pairs_match_sql(spark, extracts):
    root = extract_root(extracts)
    assert_same_bag(demand.products_ordered_together(spark, root).where(F.size("products") == 2), duck(root), demand.PRODUCT_PAIRS_SQL)


@pytest.mark.parametrize("extracts", ["odd", "sf0.001"])
def test_sales_mart_matches_sql(spark, extracts):
    root = extract_root(extracts)
    assert_same_bag(mart.sales_mart(spark, root), duck(root), mart.SALES_MART_SQL)


def test_frequent_sets_are_combined_in_tasks_of_bounded_size(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(demand, "LINES_PER_TASK", 50)
    monkeypatch.setattr(demand, "new_work_folder", lambda spark, purpose: str(tmp_path / purpose))
    rows = [(n, p) for n in range(100) for p in range(3 + n % 2)]
    found = demand.frequent_sets(spark.createDataFrame(rows, "order_number bigint, product_number bigint"), 60).collect()
    assert {(tuple(r["products"]), r["orders"]) for r in found} == {((0, 1), 100), ((0, 2), 100), ((1, 2), 100), ((0, 1, 2), 100)}
    assert len(list((tmp_path / "frequent-sets" / "orders").glob("part-*"))) == 1 + len(rows) // 50
