"""Physical plans of the batch jobs: no Python UDF, no cartesian product, no window
over a whole unpartitioned table, and scans read only the columns they need."""

from __future__ import annotations

import re

import pytest

from shopwave.plans import approx, changes, dims, facts, keywords, logs, metrics, reports

JOBS = {
    "page_log": logs.page_log,
    "log_split": logs.log_split,
    "late_log_rows": logs.late_log_rows,
    "session_summary": logs.session_summary,
    "normalize_changes": changes.normalize_changes,
    "dim_sync": dims.dim_sync,
    "product_dim_flat": dims.product_dim_flat,
    "dim_head": dims.dim_head,
    "order_detail_facts": facts.order_detail_facts,
    "payment_success_facts": facts.payment_success_facts,
    "routed_facts": facts.routed_facts,
    "traffic_window": metrics.traffic_window,
    "user_login_window": metrics.user_login_window,
    "keyword_window": metrics.keyword_window,
    "sku_order_window": metrics.sku_order_window,
    "province_order_window": metrics.province_order_window,
    "keyword_tokens": keywords.keyword_tokens,
    "province_daily_sales": reports.province_daily_sales,
    "approx_keyword_topk": approx.approx_keyword_topk,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf0001, name):
    plan = plan_text(JOBS[name](spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        found = re.search(r"Window \[.*\], \[(.*?)\], \[", line)
        if found and not found.group(1).strip():
            # An unpartitioned window only numbers the rows of a top-n report.
            assert "TakeOrderedAndProject" in plan or "Limit" in plan, line


def test_word_list_scan_reads_one_column(spark, sf0001):
    plan = plan_text(keywords.word_list(spark, sf0001))
    assert re.search(r"ReadSchema: struct<word:string>", plan)


def test_topic_filters_reach_the_scan(spark, sf0001):
    plan = plan_text(logs.log_dead_letters(spark, sf0001))
    assert "PushedFilters: [IsNotNull(value)]" in plan
