"""Each query that has reference SQL beside its code must return exactly what the SQL
returns over the same raw tables."""

from __future__ import annotations

import glob
import os

import pytest

import helpers
from shopwave.plans import approx, archive_jobs, changes, dims, facts, logs, metrics, reports

PLANS_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "shopwave", "plans")

JOBS = {
    "log_dead_letters": logs.log_dead_letters,
    "repair_is_new": logs.repair_is_new,
    "page_log": logs.page_log,
    "late_log_rows": logs.late_log_rows,
    "traffic_window": metrics.traffic_window,
    "home_detail_uv_window": metrics.home_detail_uv_window,
    "user_login_window": metrics.user_login_window,
    "order_status_transitions": facts.order_status_transitions,
    "cart_add_facts": facts.cart_add_facts,
    "order_detail_facts": facts.order_detail_facts,
    "order_cancel_facts": facts.order_cancel_facts,
    "convention_routing": facts.convention_routing,
    "redelivered_messages": changes.redelivered_messages,
    "change_dead_letters": changes.change_dead_letters,
    "dim_sync": dims.dim_sync,
    "dim_row_counts": dims.dim_row_counts,
    "product_dim_flat": dims.product_dim_flat,
    "comment_facts": facts.comment_facts,
    "order_refund_facts": facts.order_refund_facts,
    "refund_payment_facts": facts.refund_payment_facts,
    "payment_success_facts": facts.payment_success_facts,
    "order_user_window": metrics.order_user_window,
    "payment_user_window": metrics.payment_user_window,
    "cart_add_uu_window": metrics.cart_add_uu_window,
    "province_order_window": metrics.province_order_window,
    "sku_order_window": metrics.sku_order_window,
    "brand_category_refund_window": metrics.brand_category_refund_window,
    "routed_facts": facts.routed_facts,
    "user_register_window": metrics.user_register_window,
    "start_log": logs.start_log,
    "err_log": logs.err_log,
    "display_log": logs.display_log,
    "action_log": logs.action_log,
    "log_split": logs.log_split,
    "page_transitions": logs.page_transitions,
    "hash_shard_layout": logs.hash_shard_layout,
    "session_summary": logs.session_summary,
    "approx_daily_uv": approx.approx_daily_uv,
    "province_daily_sales": reports.province_daily_sales,
    "sku_daily_sales": reports.sku_daily_sales,
    "order_lifecycle": reports.order_lifecycle,
    "cart_to_order_conversion": reports.cart_to_order_conversion,
    "promotion_daily_usage": reports.promotion_daily_usage,
    "payment_delay_summary": reports.payment_delay_summary,
    "brand_refund_rate": reports.brand_refund_rate,
    "table_state_latest": dims.table_state_latest,
    "rule_versions": dims.rule_versions,
    "dim_table_actions": dims.dim_table_actions,
    "dim_head": dims.dim_head,
    "outlet_cart_add_facts": facts.outlet_cart_add_facts,
    "outlet_comment_facts": facts.outlet_comment_facts,
    "outlet_change_mirror": facts.outlet_change_mirror,
    "day_partitioned_archive": archive_jobs.day_partitioned_archive,
    "daily_traffic_rollup": reports.daily_traffic_rollup,
    "daily_trade_summary": reports.daily_trade_summary,
    "normalize_changes": changes.normalize_changes,
}

SQL_FILES = {os.path.basename(p)[:-4]: p for p in glob.glob(os.path.join(PLANS_DIR, "*.sql"))}


def test_every_sql_file_has_a_job():
    assert set(SQL_FILES) <= set(JOBS), set(SQL_FILES) - set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_matches_reference_sql(spark, sf001, name):
    sql = open(SQL_FILES[name]).read()
    got = helpers.spark_rows(JOBS[name](spark, sf001))
    want = helpers.duck_rows(helpers.duck(sf001), sql)
    assert got == want, helpers.diff(got, want)


ODD_CHECKS = ("dim_sync", "normalize_changes", "page_log", "traffic_window", "order_detail_facts",
              "payment_success_facts", "session_summary")
