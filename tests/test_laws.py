"""Laws the reports must satisfy on real tables, independent of any reference SQL."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rankwise.plans import sales, staff
from rankwise.sources.tables import load_employees, read_raw


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return load_employees(spark, odd_dir), read_raw(spark, odd_dir, "sale_records")


def test_last_running_total_is_the_sellers_total(inputs):
    rows = sales.sales_running_totals_of(*inputs).collect()
    last = {}
    for r in rows:
        key = (r.sale_date is not None, r.sale_date, r.sale_id)
        if r.employee_id not in last or key > last[r.employee_id][0]:
            last[r.employee_id] = (key, r)
    for _, r in last.values():
        assert r.running_total == r.total_employee_sales


def test_shares_of_a_non_zero_total_sum_to_100(inputs):
    shares = defaultdict(float)
    totals = {}
    for r in sales.sales_running_totals_of(*inputs).collect():
        if r.percent_of_total is not None:
            shares[r.employee_id] += r.percent_of_total
        totals[r.employee_id] = r.total_employee_sales
    for seller, total in shares.items():
        if totals[seller]:
            assert total == pytest.approx(100.0, abs=1e-6)
    regions = [r.percent_of_total for r in sales.region_share_of_total_of(inputs[1]).collect()]
    assert sum(p for p in regions if p is not None) == pytest.approx(100.0, abs=1e-6)


def test_rollup_levels_add_up(inputs):
    rows = sales.region_category_rollup_of(inputs[1]).collect()
    total = [r for r in rows if r.level == "total"]
    assert len(total) == 1
    regions = [r for r in rows if r.level == "region"]
    assert sum(r.sale_count for r in regions) == total[0].sale_count
    for region in regions:
        detail = [r for r in rows if r.level == "detail" and r.region == region.region]
        assert sum(r.sale_count for r in detail) == region.sale_count
        assert sum(r.total_amount or 0 for r in detail) == pytest.approx(region.total_amount or 0, abs=1e-6)


def test_trend_counts_add_up(inputs):
    joined = {r.employee_id: r.n for r in sales.employee_sales_of(*inputs)
              .groupBy("employee_id").agg(F.count("*").alias("n")).collect()}
    for r in sales.sales_trend_summary_of(*inputs).collect():
        assert r.first_sales >= 1
        assert r.first_sales + r.growth_sales + r.decline_sales + r.stable_sales == joined[r.employee_id]


def test_rank_laws(inputs):
    for r in staff.salary_rankings_of(inputs[0]).collect():
        assert r.dense_rank <= r.salary_rank <= r.row_number


def test_results_survive_repartitioning(inputs):
    employees, raw = inputs
    base = sales.sales_running_totals_of(employees, raw)
    moved = sales.sales_running_totals_of(employees.repartition(3), raw.repartition(17, "region"))
    assert base.exceptAll(moved).count() == 0 and moved.exceptAll(base).count() == 0
