"""Reports on small hand-built tables with hand-derived expected values.

The staff and sales below were written for these tests. Two sellers share the region Harbour, so
that a seller's mean in a region differs from the region's mean. Edge cases follow: ties,
namesakes, NULLs, zero divisors, orphans and out-of-order corrections.
"""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from rankwise.plans import changes, sales, staff
from rankwise.sources.tables import (EMPLOYEE_CHANGES_SCHEMA, EMPLOYEES_SCHEMA,
                                     SALE_RECORDS_SCHEMA, type_employees)

# Invented for the test: (employee_id, name, department, salary, hire_date).
STAFF = [
    (11, "Ines Okafor", "Repairs", 41000, "2015-05-04"),
    (12, "Bram Tulloch", "Repairs", 38500, "2018-02-19"),
    (13, "Noor Valente", "Repairs", 44600, "2012-10-30"),
    (14, "Petra Lindqvist", "Freight", 61200, "2020-07-07"),
    (15, "Oskar Ndiaye", "Freight", 57000, "2023-01-02"),
    (16, "Yuki Baptiste", "Design", 83000, "2011-03-15"),
    (17, "Cleo Marchetti", "Repairs", 36300, "2021-12-24"),
    (18, "Ravi Sundberg", "Repairs", 39600, "2019-09-09"),
]

# Invented for the test: (sale_id, employee_id, date, amount, region, category).
SALES = [
    (501, 11, "2023-04-03", 320.0, "Harbour", "Pumps"),
    (502, 14, "2023-04-05", 900.0, "Harbour", "Cranes"),
    (503, 11, "2023-04-11", 480.0, "Harbour", "Pumps"),
    (504, 16, "2023-05-02", 1250.0, "Hills", "Plans"),
    (505, 11, "2023-05-09", 240.0, "Hills", "Valves"),
    (506, 14, "2023-05-20", 700.0, "Hills", "Pumps"),
    (507, 11, "2023-06-01", 960.0, "Harbour", "Valves"),
    (508, 17, "2023-06-14", 150.0, "Hills", "Pumps"),
]
RECEIVED = dt.datetime(2023, 7, 1)


def employees_df(spark, rows=STAFF):
    return type_employees(spark.createDataFrame(rows, EMPLOYEES_SCHEMA))


def sales_df(spark, rows=SALES, received=RECEIVED):
    full = [r if len(r) == 7 else tuple(r) + (received,) for r in rows]
    return spark.createDataFrame(full, SALE_RECORDS_SCHEMA)


def by(rows, key):
    return {getattr(r, key): r for r in rows}


def test_roster_and_high_earners(spark):
    emp = employees_df(spark)
    assert [r.employee_id for r in staff.department_roster_of(emp, "Repairs").collect()] == [13, 11, 18, 12, 17]
    assert sorted(r.employee_id for r in staff.high_earners_of(emp, 57000).collect()) == [14, 16]


def test_compensation_years_are_calendar_differences(spark):
    emp = employees_df(spark, STAFF + [(19, "New Hire", "Design", 40000, "2024-12-31")])
    got = by(staff.compensation_summary_of(emp, as_of=dt.date(2025, 1, 1)).collect(), "employee_id")
    assert (got[11].annual_bonus, got[11].total_compensation, got[11].years_of_service) == (4100.0, 45100.0, 10)
    assert (got[16].annual_bonus, got[16].total_compensation, got[16].years_of_service) == (8300.0, 91300.0, 14)
    assert got[19].years_of_service == 1


def test_department_stats(spark):
    got = staff.department_stats_of(employees_df(spark)).collect()
    assert [r.department for r in got] == ["Design", "Freight", "Repairs"]
    assert tuple(got[2])[1:] == (5, 40000.0, 44600, 36300, 200000)


def test_rankings_quartiles_and_bonuses(spark):
    emp = employees_df(spark)
    ranks = by(staff.salary_rankings_of(emp).collect(), "employee_id")
    quart = by(staff.salary_quartiles_of(emp).collect(), "employee_id")
    peer = by(staff.salary_peer_comparison_of(emp).collect(), "employee_id")
    bonus = by(staff.bonus_tiers_of(emp).collect(), "employee_id")
    # id: rank, quartile, gap to the department's mean, ratio to it, tier, bonus
    expected = {13: (1, 1, 4600, 1.115, "Gold", 8920), 11: (2, 1, 1000, 1.025, "Silver", 6150),
                18: (3, 2, -400, 0.99, "Bronze", 3960), 12: (4, 3, -1500, 0.9625, "Standard", 1925),
                17: (5, 4, -3700, 0.9075, "Standard", 1815), 14: (1, 1, 2100, 1.0355, "Gold", 12240),
                15: (2, 2, -2100, 0.9645, "Silver", 8550), 16: (1, 1, 0, 1.0, "Gold", 16600)}
    for eid, (rank, q, diff, ratio, tier, amount) in expected.items():
        assert ranks[eid].row_number == ranks[eid].salary_rank == ranks[eid].dense_rank == rank
        assert quart[eid].salary_quartile == q
        assert peer[eid].dept_rank == rank and peer[eid].diff_from_avg == pytest.approx(diff)
        assert round(peer[eid].salary_ratio, 4) == pytest.approx(ratio)
        assert bonus[eid].bonus_tier.split()[0] == tier and bonus[eid].bonus_amount == pytest.approx(amount)


def test_bonus_tiers_and_plans_are_parameters(spark):
    emp = employees_df(spark)
    own = by(staff.bonus_tiers_of(emp, ((1, "Top", 0.5),), ("Rest", 0.0)).collect(), "employee_id")
    assert (own[13].bonus_tier, own[13].bonus_amount, own[11].bonus_tier) == ("Top", 22300.0, "Rest")
    plans = {(r.plan, r.department): r for r in staff.bonus_plan_comparison_of(emp).collect()}
    assert plans["ranked", "Repairs"].bonus_total == pytest.approx(22770)
    assert plans["ranked", "Repairs"].percent_of_pay == pytest.approx(11.385)
    assert (plans["flat", "Freight"].employee_count, plans["flat", "Freight"].bonus_total) == (2, 11820.0)


def test_pay_bands(spark):
    emp = employees_df(spark, STAFF + [(19, "No Pay", None, None, None), (20, "Edge", "Freight", 60000, None)])
    got = {(r.department, r.band_start): tuple(r)[2:] for r in staff.department_pay_bands_of(emp).collect()}
    assert got == {("Repairs", 40000): (2, 40.0, 20.0), ("Repairs", 30000): (3, 60.0, 30.0), ("Design", 80000): (1, 100.0, 10.0),
                   ("Freight", 60000): (2, pytest.approx(200 / 3), 20.0), ("Freight", 50000): (1, pytest.approx(100 / 3), 10.0),
                   (None, None): (1, 100.0, 10.0)}


def test_neighbors_and_extremes(spark):
    emp = employees_df(spark)
    nb = by(staff.salary_neighbors_of(emp).collect(), "employee_id")
    ex = by(staff.salary_extremes_of(emp).collect(), "employee_id")
    assert (nb[17].previous_salary, nb[17].next_salary, nb[17].salary_growth, nb[17].salary_decline) == (None, 38500, 0, 2200)
    assert (nb[18].previous_salary, nb[18].next_salary, nb[18].salary_growth, nb[18].salary_decline) == (38500, 41000, 1100, 1400)
    assert (ex[11].diff_from_min, round(ex[11].percent_of_max, 2)) == (4700, 91.93)
    assert (ex[17].diff_from_min, round(ex[17].percent_of_max, 2)) == (0, 81.39)


def test_sales_windows(spark):
    emp, raw = employees_df(spark), sales_df(spark)
    run = by(sales.sales_running_totals_of(emp, raw).collect(), "sale_id")
    perf = by(sales.sales_performance_of(emp, raw).collect(), "sale_id")
    trend = by(sales.sales_trend_of(emp, raw).collect(), "sale_id")
    assert (run[507].running_total, run[507].moving_avg_3, run[507].percent_of_total) == (2000.0, 560.0, 48.0)
    assert (run[505].running_total, round(run[505].moving_avg_3, 2), run[505].percent_of_total) == (1040.0, 346.67, 12.0)
    assert (run[504].running_total, run[504].percent_of_total) == (1250.0, 100.0)
    # Harbour: 320, 900, 480 and 960, mean 665; seller 11 has three of them, mean 586.67
    assert (perf[507].regional_rank, perf[507].category_rank, perf[507].performance_vs_region) == (1, 1, 295.0)
    assert (round(perf[503].employee_region_avg, 2), perf[503].regional_avg, perf[503].regional_rank) == (586.67, 665.0, 3)
    assert (perf[506].category_rank, perf[506].performance_vs_region) == (1, 115.0)
    assert (trend[503].sales_trend, trend[503].growth_percentage) == ("Growth", 50.0)
    assert (trend[505].sales_trend, trend[505].growth_percentage) == ("Decline", -50.0)
    assert (trend[501].sales_trend, trend[501].growth_percentage) == ("First Sale", 0.0)
    assert len(run) == len(perf) == len(trend) == 8


def test_region_pivot(spark):
    rows = sales_df(spark, SALES + [(509, None, None, None, None, None), (510, 11, None, 5.0, "Hills", "pumps")])
    got = {(r.is_total, r.region): tuple(r)[2:] for r in sales.region_category_pivot_of(rows, ("Pumps", "Plans")).collect()}
    assert got == {(False, "Harbour"): (800.0, None, 1860.0, 2660.0), (False, "Hills"): (850.0, 1250.0, 245.0, 2345.0),
                   (False, None): (None, None, None, None), (True, None): (1650.0, 1250.0, 2105.0, 5005.0)}


def test_ties_get_shared_ranks_and_tiers(spark):
    emp = employees_df(spark, [(1, "a", "D", 100, None), (2, "b", "D", 100, None),
                               (3, "c", "D", 90, None), (4, "d", "D", 80, None),
                               (5, "e", "D", None, None)])
    ranks = by(staff.salary_rankings_of(emp).collect(), "employee_id")
    assert [(ranks[i].row_number, ranks[i].salary_rank, ranks[i].dense_rank) for i in range(1, 6)] == [
        (1, 1, 1), (2, 1, 1), (3, 3, 2), (4, 4, 3), (5, 5, 4)]
    tiers = by(staff.bonus_tiers_of(emp).collect(), "employee_id")
    assert [tiers[i].bonus_tier.split()[0] for i in range(1, 6)] == ["Gold", "Gold", "Bronze", "Standard", "Standard"]
    assert tiers[5].bonus_amount is None
    ex = by(staff.salary_extremes_of(emp).collect(), "employee_id")
    assert ex[1].department_min is None and ex[1].department_max == 100
    peer = by(staff.salary_peer_comparison_of(emp).collect(), "employee_id")
    assert peer[1].dept_min_salary == 80


def test_sequences_with_nulls_same_day_and_zero(spark):
    emp = employees_df(spark, [(1, "a", "D", 1, None), (2, "a", "D", 1, None), (3, "z", "D", 1, None)])
    raw = sales_df(spark, [
        (1, 1, "2024-01-01", 10.0, "E", "x"), (2, 1, "2024-01-01", 20.0, "E", "x"),   # same day
        (3, 2, "2024-01-01", 10.0, "E", "x"), (4, 2, "2024-01-02", None, "E", "x"),
        (5, 2, "2024-01-03", 20.0, "W", "x"),                                          # NULL amount
        (6, 3, "2024-01-01", 0.0, "E", "x"), (7, 3, "2024-01-02", 10.0, "E", "x"),    # zero divisor
        (8, 99, "2024-01-02", 10.0, "E", "x"), (9, None, "2024-01-02", 1.0, "E", "x"),  # orphans
    ])
    run = by(sales.sales_running_totals_of(emp, raw).collect(), "sale_id")
    assert [run[i].running_total for i in (1, 2)] == [10.0, 30.0]
    assert [run[i].running_total for i in (3, 4, 5)] == [10.0, 10.0, 30.0]
    assert [run[i].moving_avg_3 for i in (3, 4, 5)] == [10.0, 10.0, 15.0]
    assert 8 not in run and 9 not in run
    trend = by(sales.sales_trend_of(emp, raw).collect(), "sale_id")
    assert [trend[i].sales_trend for i in (3, 4, 5)] == ["First Sale", "Stable", "First Sale"]
    assert [trend[i].growth_percentage for i in (3, 4, 5)] == [0.0, None, 0.0]
    assert (trend[7].sales_trend, trend[7].growth_percentage) == ("Growth", None)
    perf = by(sales.sales_performance_of(emp, raw).collect(), "sale_id")
    assert perf[3].employee_region_avg == 10.0 and perf[3].regional_avg == pytest.approx(10.0)


def test_corrections_and_repeats_keep_latest(spark):
    emp = employees_df(spark)
    t0 = dt.datetime(2024, 1, 1)
    raw = sales_df(spark, [
        (1, 1, "2024-01-01", 10.0, "E", "x", t0), (1, 1, "2024-01-01", 10.0, "E", "x", t0),
        (1, 1, "2024-01-01", 15.0, "E", "x", t0 + dt.timedelta(days=3)),
        (2, 1, "2024-01-02", 5.0, "E", "x", t0 + dt.timedelta(days=5)),
        (2, 1, "2024-01-02", 7.0, "E", "x", t0 + dt.timedelta(days=1)),
    ])
    cur = by(sales.sale_records_dedup_of(raw).collect(), "sale_id")
    assert (cur[1].amount, cur[2].amount) == (15.0, 5.0)
    again = sales.sale_records_dedup_of(sales.sale_records_dedup_of(raw).withColumn(
        "sale_date", F.date_format("sale_date", "yyyy-MM-dd")))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in cur.values())


def test_master_upsert_latest_wins_and_deletes(spark):
    emp = employees_df(spark, [(1, "a", "D", 10, "2020-01-01"), (2, "b", "D", 20, "2020-01-01")])
    t = dt.datetime(2024, 1, 1)
    ch = spark.createDataFrame([
        (100, 1, "upsert", "a2", "E", 11, "2020-01-01", t),
        (101, 1, "upsert", "a3", "F", 12, "bad", t),          # same time, larger id wins
        (102, 2, "delete", None, None, None, None, t),
        (103, 3, "upsert", "c", "D", 30, "2021-02-02", t),     # new hire
        (103, 3, "upsert", "c", "D", 30, "2021-02-02", t),     # repeated message
    ], EMPLOYEE_CHANGES_SCHEMA)
    from rankwise.sources.tables import type_employee_changes
    got = by(changes.employee_master_upsert_of(emp, type_employee_changes(ch)).collect(), "employee_id")
    assert set(got) == {1, 3}
    assert (got[1].employee_name, got[1].salary, got[1].hire_date, got[1].last_change_id) == ("a3", 12, None, 101)
    hist = changes.employee_salary_history_of(emp, type_employee_changes(ch)).collect()
    one = sorted([r for r in hist if r.employee_id == 1], key=lambda r: (r.change_id or 0))
    assert [(r.change_id, r.is_current) for r in one] == [(None, False), (100, False), (101, True)]
    assert [r for r in hist if r.employee_id == 2][0].valid_to == t


def test_empty_inputs_give_empty_results_with_schema(spark):
    emp = employees_df(spark).limit(0)
    raw = sales_df(spark).limit(0)
    for df in (staff.salary_rankings_of(emp), sales.sales_running_totals_of(emp, raw),
               sales.sales_trend_of(emp, raw)):
        assert df.count() == 0 and len(df.columns) > 3


def test_row_shape(spark):
    assert isinstance(staff.department_stats_of(employees_df(spark)).first(), Row)


def test_growth_streaks_around_declines_and_nulls(spark):
    emp = employees_df(spark, [(1, "a", "D", 1, None), (2, "b", "D", 1, None)])
    amounts = [10.0, 20.0, 30.0, 5.0, 6.0, None, 7.0, 8.0, 9.0, 10.0]
    rows = [(i + 1, 1, f"2024-01-{i + 1:02d}", a, "E", "x") for i, a in enumerate(amounts)]
    rows.append((99, 2, "2024-01-01", 3.0, "E", "x"))
    got = by(sales.seller_growth_streaks_of(emp, sales_df(spark, rows)).collect(), "employee_id")
    # runs: 20, 30 | 6 | 8, 9, 10 (the row after NULL is a first sale again)
    assert (got[1].longest_growth_streak, got[1].growth_streaks) == (3, 3)
    assert (got[2].longest_growth_streak, got[2].growth_streaks) == (0, 0)
