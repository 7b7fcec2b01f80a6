"""Physical plans: work stays in the JVM, parents are read by key only, nothing funnels into one task."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from stagekit.plans import details, headers, inventory, reports, returns, sales
from stagekit.plans.extracts import Extracts
from stagekit.plans.staging import published_rows
from tests.conftest import extract_root


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


REPORTS = [
    details.details_without_header,
    details.details_orphan_flags,
    details.detail_reconciliation,
    details.quality_by_month,
    details.details_without_product,
    headers.header_unknown_retailer,
    headers.header_duplicate_numbers,
    returns.returns_without_detail,
    returns.referential_closure,
    inventory.inventory_orphan_products,
    reports.check_summary,
    reports.staging_quarantine,
]


def single_partition_inputs(plan: str) -> list[str]:
    """The operator under each exchange into a single partition."""
    tree, _, details_text = plan.partition("\n\n")
    ids = []
    for block in details_text.split("\n\n"):
        head = re.match(r"\((\d+)\) Exchange", block.strip())
        if head and "Arguments: SinglePartition" in block:
            ids.append(head.group(1))
    lines = tree.splitlines()
    below = []
    for node in ids:
        for i, line in enumerate(lines):
            if line.strip().endswith(f"Exchange ({node})"):
                below.append(lines[i + 1].strip().lstrip(":+- ").strip())
    return below


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_python_and_no_single_task_exchange(spark, report):
    plan = plan_of(report(spark, extract_root("sf0.001")))
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    # Only partial aggregates (one row per task) may be gathered into a single partition.
    assert all(op.startswith("HashAggregate") for op in single_partition_inputs(plan)), single_partition_inputs(plan)


def test_parent_scans_read_only_their_key(spark):
    plan = plan_of(details.details_without_header(spark, extract_root("sf0.001")))
    assert "ReadSchema: struct<order_number:bigint>" in plan
    plan = plan_of(returns.returns_without_detail(spark, extract_root("sf0.001")))
    assert "ReadSchema: struct<order_detail_code:bigint>" in plan


def test_filters_reach_the_scan(spark):
    plan = plan_of(details.detail_null_codes(spark, extract_root("sf0.001")))
    assert "PushedFilters: [IsNull(order_detail_code)]" in plan


def test_published_order_lines_never_read_the_comment(spark):
    x = Extracts(spark, extract_root("sf0.001"))
    plan = plan_of(published_rows(sales.JOBS_BY_TARGET["ORDER_DETAILS"], x, sales.CATALOG_RUN_TS))
    assert "line_comment" not in plan


def test_valid_zone_may_not_overlap_the_landing_zone(spark):
    root = extract_root("sf0.001")
    with pytest.raises(ValueError):
        sales.stage_all(spark, root, sales.CATALOG_RUN_TS, root + "/valid")
