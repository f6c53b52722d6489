"""Days added one by one against all at once, and a backfill that sees one day only."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from shopwave.plans import backfill, day_inputs, day_state, metrics
from shopwave.plans.warehouse import SUMMARY_TABLES

DAYS = [dt.date(2026, 3, d) for d in (1, 2, 8, 9, 16)]


def land_logins(spark, root, logins, days=DAYS):
    """Landed inputs that hold nothing but logins: ``{day: users}``."""
    pages = [(u, f"s{u}", None, d) for d, users in logins.items() for u in users] or [(None, None, None, DAYS[0])]
    tables = {day_inputs.PAGES: spark.createDataFrame(pages, "uid string, sid string, last_page_id string, day date"),
              day_inputs.NEW_DEVICES: spark.createDataFrame([(None, days[0])], "mid string, day date"),
              day_inputs.LINES: spark.createDataFrame([(None, days[0])], "user_id string, day date"),
              day_inputs.PAYMENTS: spark.createDataFrame([("7", days[0])], "user_id string, day date")}
    for name, rows in tables.items():
        day_inputs.write_by_day(rows, f"{root}/{name}")


def rows_of(spark, root):
    return sorted(map(str, day_state.read_state(spark, root).select("activity", "key", "day", "first_day", "prev_day").collect()))


def test_states_of_a_user(spark, tmp_path):
    root = str(tmp_path)
    land_logins(spark, root, {d: ["5"] for d in (DAYS[0], DAYS[2], DAYS[4])})
    day_state.build(spark, root)
    got = day_state.read_state(spark, root).where("activity = 'login'").orderBy("day").collect()
    assert [(r.day, r.first_day, r.prev_day) for r in got] == [(DAYS[0], DAYS[0], None), (DAYS[2], DAYS[0], DAYS[0]), (DAYS[4], DAYS[0], DAYS[2])]


def test_days_in_any_order_and_again(spark, tmp_path):
    rng, root, whole = random.Random(3), str(tmp_path / "days"), str(tmp_path / "whole")
    logins = {d: rng.sample("123456", 3) for d in DAYS}
    land_logins(spark, root, logins)
    for day in (DAYS[2], DAYS[0], DAYS[4], DAYS[1], DAYS[3]):
        day_state.add_day(spark, root, day)
    land_logins(spark, whole, logins)
    day_state.build(spark, whole)
    assert rows_of(spark, root) == rows_of(spark, whole)

    logins |= {DAYS[1]: ["6", "9"], DAYS[3]: []}  # a corrected day, and one that turns out empty
    land_logins(spark, root, logins)
    for day in (DAYS[1], DAYS[3], DAYS[3]):
        day_state.add_day(spark, root, day)
    land_logins(spark, whole, logins)
    day_state.build(spark, whole)
    assert rows_of(spark, root) == rows_of(spark, whole)


@pytest.fixture(scope="module")
def landed(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landed"))
    day_inputs.land(spark, sf0001, root)
    day_state.build(spark, root)
    return root


def test_one_day_from_its_own_folders(spark, sf0001, landed, tmp_path):
    """The backfill gets the folders of one day and nothing else."""
    day, root = dt.date(2026, 3, 12), str(tmp_path)
    for name in os.listdir(landed):
        if os.path.isdir(f"{landed}/{name}/day={day}"):
            shutil.copytree(f"{landed}/{name}/day={day}", f"{root}/{name}/day={day}")
        else:  # an input without rows on the day
            spark.read.parquet(f"{landed}/{name}").limit(0).drop("day").write.parquet(f"{root}/{name}/day={day}")
    summaries = backfill.summarize(spark, root, backfill.Lookups(spark, sf0001), day, day)
    counted = 0
    for (name, windows), metric in zip(summaries.items(), SUMMARY_TABLES.values()):
        got = sorted(map(str, windows.collect()))
        counted += len(got)
        assert got == sorted(map(str, metric(spark, sf0001).select(*windows.columns).where(F.col("cur_date") == day).collect())), name
    assert counted


def test_landed_days_open_only_their_files(spark, landed):
    day = dt.date(2026, 3, 12)
    rows = day_inputs.read_days(spark, landed, day_inputs.PAGES, day, day)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "day" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_report_of_a_backfill(spark, sf0001):
    day = dt.date(2026, 3, 12)
    got = {(r.metric, r.cur_date): r.windows for r in backfill.metric_backfill(spark, sf0001, day, day).collect()}
    assert got["dws_user_user_login_window", day] == metrics.user_login_window(spark, sf0001).where(F.col("cur_date") == day).count()
    assert {d for _, d in got} == {day}
