"""Each report and job compared with its SQL statement, run by DuckDB over the same extracts."""

from __future__ import annotations

import pytest

from stagekit.plans import details, estimates, headers, inventory, lookups, products, published, references, reports, returns, sales, summaries
from stagekit.streaming import details as streams
from tests.conftest import assert_same_bag, duck, extract_root

CASES = [
    (details.detail_null_codes, details.DETAIL_NULL_CODES_SQL),
    (details.detail_null_order_numbers, details.DETAIL_NULL_ORDER_NUMBERS_SQL),
    (details.detail_measure_pass, details.DETAIL_MEASURE_PASS_SQL),
    (details.detail_measure_rejects, details.DETAIL_MEASURE_REJECTS_SQL),
    (details.details_without_header, details.DETAILS_WITHOUT_HEADER_SQL),
    (details.detail_passing_orphans, details.DETAIL_PASSING_ORPHANS_SQL),
    (details.details_orphan_flags, details.DETAILS_ORPHAN_FLAGS_SQL),
    (details.details_without_product, details.DETAILS_WITHOUT_PRODUCT_SQL),
    (details.detail_price_inconsistency, details.DETAIL_PRICE_INCONSISTENCY_SQL),
    (details.header_detail_date_order, details.HEADER_DETAIL_DATE_ORDER_SQL),
    (details.detail_reconciliation, details.DETAIL_RECONCILIATION_SQL),
    (details.detail_rejects_with_reasons, details.DETAIL_REJECTS_WITH_REASONS_SQL),
    (details.published_details_semi, details.PUBLISHED_DETAILS_SEMI_SQL),
    (details.quality_by_month, details.QUALITY_BY_MONTH_SQL),
    (details.hot_key_report, details.HOT_KEY_REPORT_SQL),
    (summaries.sales_by_country_month, summaries.SALES_BY_COUNTRY_MONTH_SQL),
    (references.reference_discovery, references.REFERENCE_DISCOVERY_SQL),
    (headers.header_null_numbers, headers.HEADER_NULL_NUMBERS_SQL),
    (headers.header_all_null_rows, headers.HEADER_ALL_NULL_ROWS_SQL),
    (headers.header_duplicate_numbers, headers.HEADER_DUPLICATE_NUMBERS_SQL),
    (headers.key_counts, headers.KEY_COUNTS_SQL),
    (headers.header_duplicate_conflicts, headers.HEADER_DUPLICATE_CONFLICTS_SQL),
    (headers.header_unknown_method, headers.HEADER_UNKNOWN_METHOD_SQL),
    (headers.header_unknown_retailer, headers.HEADER_UNKNOWN_RETAILER_SQL),
    (headers.orders_without_lines, headers.ORDERS_WITHOUT_LINES_SQL),
    (returns.return_null_codes, returns.RETURN_NULL_CODES_SQL),
    (returns.returns_without_detail, returns.RETURNS_WITHOUT_DETAIL_SQL),
    (returns.returns_with_detail, returns.RETURNS_WITH_DETAIL_SQL),
    (returns.returns_on_dropped_details, returns.RETURNS_ON_DROPPED_DETAILS_SQL),
    (returns.referential_closure, returns.REFERENTIAL_CLOSURE_SQL),
    (returns.return_quantity_exceeds_line, returns.RETURN_QUANTITY_EXCEEDS_LINE_SQL),
    (returns.returns_before_ship, returns.RETURNS_BEFORE_SHIP_SQL),
    (returns.returns_unknown_reason, returns.RETURNS_UNKNOWN_REASON_SQL),
    (inventory.inventory_null_year, inventory.INVENTORY_NULL_YEAR_SQL),
    (inventory.inventory_orphan_products, inventory.INVENTORY_ORPHAN_PRODUCTS_SQL),
    (inventory.inventory_duplicate_grain, inventory.INVENTORY_DUPLICATE_GRAIN_SQL),
    (inventory.inventory_balance_check, inventory.INVENTORY_BALANCE_CHECK_SQL),
    (inventory.inventory_unknown_warehouse, inventory.INVENTORY_UNKNOWN_WAREHOUSE_SQL),
    (lookups.product_null_numbers, lookups.PRODUCT_NULL_NUMBERS_SQL),
    (lookups.product_conflicting_repeats, lookups.PRODUCT_CONFLICTING_REPEATS_SQL),
    (lookups.products_without_name, lookups.PRODUCTS_WITHOUT_NAME_SQL),
    (lookups.lookup_code_conflicts, lookups.LOOKUP_CODE_CONFLICTS_SQL),
    (lookups.retailer_unknown_country, lookups.RETAILER_UNKNOWN_COUNTRY_SQL),
    (lookups.warehouse_unknown_country, lookups.WAREHOUSE_UNKNOWN_COUNTRY_SQL),
    (lookups.country_rejects, lookups.COUNTRY_REJECTS_SQL),
    (lookups.retailer_shared_names, lookups.RETAILER_SHARED_NAMES_SQL),
    (details.detail_duplicate_codes, details.DETAIL_DUPLICATE_CODES_SQL),
    (details.late_modified_details, details.LATE_MODIFIED_DETAILS_SQL),
    (inventory.inventory_negative_stock, inventory.INVENTORY_NEGATIVE_STOCK_SQL),
    (inventory.inventory_shipments_vs_lines, inventory.INVENTORY_SHIPMENTS_VS_LINES_SQL),
    (reports.text_whitespace_profile, reports.TEXT_WHITESPACE_PROFILE_SQL),
    (reports.key_profile, reports.KEY_PROFILE_SQL),
    (reports.table_null_profile, reports.TABLE_NULL_PROFILE_SQL),
    (reports.exact_duplicate_rows, reports.EXACT_DUPLICATE_ROWS_SQL),
    (reports.check_summary, reports.CHECK_SUMMARY_SQL),
    (reports.rejects_write, reports.REJECTS_WRITE_SQL),
    (products.product_base_roots, products.PRODUCT_BASE_ROOTS_SQL),
    (products.product_family_rollup, products.PRODUCT_FAMILY_ROLLUP_SQL),
    (products.lines_outside_product_life, products.LINES_OUTSIDE_PRODUCT_LIFE_SQL),
    (sales.stage_country, published.STAGE_COUNTRY_SQL),
    (sales.stage_inventory_levels, published.STAGE_INVENTORY_LEVELS_SQL),
    (sales.stage_order_details, published.STAGE_ORDER_DETAILS_SQL),
    (sales.stage_order_header, published.STAGE_ORDER_HEADER_SQL),
    (sales.stage_order_method, published.STAGE_ORDER_METHOD_SQL),
    (sales.stage_product, published.STAGE_PRODUCT_SQL),
    (sales.stage_product_name, published.STAGE_PRODUCT_NAME_SQL),
    (sales.stage_retailer, published.STAGE_RETAILER_SQL),
    (sales.stage_return_item, published.STAGE_RETURN_ITEM_SQL),
    (sales.stage_return_reason, published.STAGE_RETURN_REASON_SQL),
    (sales.stage_warehouse, published.STAGE_WAREHOUSE_SQL),
    (sales.stage_all, published.STAGE_ALL_SQL),
]


@pytest.mark.parametrize("extracts", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, extracts, query, sql):
    root = extract_root(extracts)
    assert_same_bag(query(spark, root), duck(root), sql)


STREAM_CASES = [
    (streams.stream_stage_order_details, published.STAGE_ORDER_DETAILS_SQL),
    (streams.stream_check_counts, streams.STREAM_CHECK_COUNTS_SQL),
    (streams.stream_late_details, streams.STREAM_LATE_DETAILS_SQL),
    (streams.stream_product_returns, streams.STREAM_PRODUCT_RETURNS_SQL),
]


@pytest.mark.parametrize("query,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_matches_sql(spark, query, sql):
    root = extract_root("odd")
    assert_same_bag(query(spark, root), duck(root), sql)


def test_estimates_are_close_to_exact_results(spark):
    root = extract_root("sf0.01")
    con = duck(root)
    exact = {(t, k): n for t, k, n in con.execute(estimates.APPROX_DISTINCT_KEYS_SQL).fetchall()}
    found = {(r["table_name"], r["key_column"]): r["estimated_distinct"] for r in estimates.approx_distinct_keys(spark, root).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - exact[k]) <= max(1, 0.04 * exact[k]) for k in exact)
    heavy = dict(con.execute("SELECT product_number, count(*) / (SELECT count(*) FROM order_details) AS s FROM order_details GROUP BY 1 HAVING s >= 0.05").fetchall())
    shares = {r["product_number"]: r["estimated_share"] for r in estimates.approx_heavy_keys(spark, root).collect()}
    assert shares.keys() == heavy.keys() and all(abs(shares[k] - heavy[k]) < 0.001 for k in heavy)


def test_preview_rows_are_the_first_lines(spark):
    root = extract_root("sf0.001")
    rows = details.preview_rows(spark, root).select("order_detail_code", "modifydate").collect()
    expected = duck(root).execute(
        f"SELECT order_detail_code, modifydate FROM order_details ORDER BY order_detail_code NULLS LAST, modifydate LIMIT {len(rows)}"
    ).fetchall()
    assert len(rows) > 0 and [tuple(r) for r in rows] == expected


def test_rejected_lines_are_found_once(spark):
    root = extract_root("sf0.001")
    # The returned rows come from the kept ones, not from the extracts again.
    assert not any(root in file for file in details.detail_rejects_with_reasons(spark, root).inputFiles())


def test_compared_values_carry_a_number_for_their_column(spark):
    tables = {"a": spark.createDataFrame([(1, "x"), (2, None)], "k int, s string"), "b": spark.createDataFrame([(1.5, "1")], "d double, t string")}
    found = references.column_values(tables)
    assert [f.dataType.simpleString() for f in found.schema] == ["int", "bigint", "bigint"]
    assert sorted(references.key_columns(tables)[r["column"]] for r in found.collect()) == [("a", "k"), ("a", "k"), ("a", "s"), ("b", "t")]
    assert len({r["h1"] for r in found.collect()}) == 3
