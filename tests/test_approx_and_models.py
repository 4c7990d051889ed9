"""Approximate statistics within their stated bounds; models against brute force."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rankwise.plans import approx, sales
from rankwise.sources.tables import read_raw


def _within_rank(values, v, q, slack):
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    lo, hi = max(1, math.floor(target - slack)), min(n, math.ceil(target + slack))
    return v in ordered[lo - 1:hi]


def test_salary_quartiles_are_actual_values_near_their_rank(spark, odd_dir):
    emp = sales._emp(spark, odd_dir).where(F.col("salary").isNotNull()).toPandas()
    got = approx.approx_salary_quartiles_by_department(spark, odd_dir).toPandas()
    for _, row in got.iterrows():
        key = emp["department"].isna() if row.department is None else emp["department"] == row.department
        pay = emp.loc[key, "salary"].tolist()
        assert row.employee_count == len(pay)
        for q, col in ((0.25, "salary_p25"), (0.5, "salary_p50"), (0.75, "salary_p75")):
            assert _within_rank(pay, row[col], q, 0.01 * len(pay)), (row.department, col)


def test_median_sale_by_category(spark, odd_dir):
    cur = sales.sale_records_dedup_of(read_raw(spark, odd_dir, "sale_records"))
    amounts = cur.where(F.col("amount").isNotNull()).toPandas()
    got = approx.approx_median_sale_by_category(spark, odd_dir).toPandas()
    for _, row in got.iterrows():
        key = (amounts["product_category"].isna() if row.product_category is None
               else amounts["product_category"] == row.product_category)
        vals = amounts.loc[key, "amount"].tolist()
        assert row.sale_count == len(vals)
        assert _within_rank(vals, row.amount_p50, 0.5, 0.01 * len(vals))
        assert _within_rank(vals, row.amount_p90, 0.9, 0.01 * len(vals))


def test_distinct_sellers_estimate(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "sale_records")
    exact = {r.region: r.n for r in raw.groupBy("region").agg(
        F.count_distinct("employee_id").alias("n")).collect()}
    got = {r.region: r.approx_sellers for r in approx.approx_distinct_sellers_by_region(spark, odd_dir).collect()}
    assert set(got) == set(exact)

    def close(k):
        if exact[k] <= 100:
            return got[k] == exact[k]
        return abs(got[k] - exact[k]) <= 0.05 * exact[k]

    ok = sum(1 for k in exact if close(k))
    assert ok >= 0.95 * len(exact)
    assert all(got[k] == exact[k] for k in exact if exact[k] <= 100)


def test_top_sellers_meet_share_bounds(spark, odd_dir):
    cur = sales.sale_records_dedup_of(read_raw(spark, odd_dir, "sale_records")).where(
        F.col("employee_id").isNotNull())
    n = cur.count()
    counts = {r.employee_id: r.c for r in cur.groupBy("employee_id").agg(F.count("*").alias("c")).collect()}
    got = {r.employee_id: r.approx_sales for r in approx.approx_top_sellers(spark, odd_dir).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(got[k] - counts[k]) <= 0.005 * n for k in got)


def test_stratified_sample_is_repeatable_and_in_bounds(spark, odd_dir):
    first = approx.stratified_sales_sample(spark, odd_dir, fraction=0.05, seed=7)
    again = approx.stratified_sales_sample(spark, odd_dir, fraction=0.05, seed=7)
    assert sorted(r.sale_id for r in first.collect()) == sorted(r.sale_id for r in again.collect())
    cur = sales.sale_records_dedup_of(read_raw(spark, odd_dir, "sale_records"))
    sizes = {r.region: r.c for r in cur.groupBy("region").agg(F.count("*").alias("c")).collect()}
    kept = {r.region: r.c for r in first.groupBy("region").agg(F.count("*").alias("c")).collect()}
    for region, m in sizes.items():
        k = kept.get(region, 0)
        assert abs(k - m * 0.05) <= 4 * math.sqrt(m * 0.05 * 0.95) + 1, region
    exact = cur.join(first.select("sale_id"), "sale_id").select(*first.columns)
    assert exact.exceptAll(first).count() == 0


def _history_rows():
    # made-up monthly sales of three sellers, with gaps and a single-month seller
    rows, sale_id = [], 1
    for emp, months in {1: {0: 100.0, 1: 120.0, 2: 140.0, 4: 180.0}, 2: {3: 50.0},
                        3: {0: 300.0, 1: 200.0, 2: 100.0}}.items():
        for m, amount in months.items():
            day = pd.Timestamp(2024, 1 + m, 10).strftime("%Y-%m-%d")
            rows.append((sale_id, emp, day, amount, "E", "x", pd.Timestamp(2024, 12, 31).to_pydatetime()))
            sale_id += 1
    return rows
