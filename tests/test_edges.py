"""Edge cases on small hand-built rows: boundaries, reason order, NULL groups, deletes."""

import datetime as dt

from rankwise.plans import changes, sales
from rankwise.sources.tables import (EMPLOYEE_CHANGES_SCHEMA, EMPLOYEES_SCHEMA,
                                     SALE_RECORDS_SCHEMA, type_employee_changes, type_employees)

T0 = dt.datetime(2024, 1, 1)


def _staff(spark, rows):
    return type_employees(spark.createDataFrame(rows, EMPLOYEES_SCHEMA))


def _feed(spark, rows):
    return spark.createDataFrame(rows, SALE_RECORDS_SCHEMA)


def test_lateness_boundary_is_48_hours_after_midnight(spark):
    feed = _feed(spark, [
        (1, 1, "2024-01-01", 1.0, "E", "x", T0 + dt.timedelta(hours=48)),                # on time
        (2, 1, "2024-01-01", 1.0, "E", "x", T0 + dt.timedelta(hours=48, microseconds=1)),  # late
        (3, 1, "2024-01-01", 1.0, "E", "x", T0 + dt.timedelta(days=5)),                  # late
        (3, 1, "2024-01-01", 1.0, "E", "x", T0 + dt.timedelta(days=5)),                  # its copy
        (4, 1, "2024-1-01", 1.0, "E", "x", T0 + dt.timedelta(days=9)),                   # bad date
    ])
    got = {(r.sale_id, r.days_late) for r in sales.late_sales_report_of(feed).collect()}
    assert got == {(2, 2), (3, 5)}


def test_quarantine_takes_the_first_failing_reason(spark):
    staff = _staff(spark, [(1, "a", "D", 1, "2020-01-01")])
    feed = _feed(spark, [
        (1, None, "bad", None, "E", "x", T0),     # no seller wins over everything else
        (2, 99, "bad", None, "E", "x", T0),       # unknown seller before bad date
        (3, 1, "2024-02-30", None, "E", "x", T0),  # bad date before missing amount
        (4, 1, "2024-02-01", None, "E", "x", T0),  # missing amount
        (5, 1, "2024-02-01", 3.0, "E", "x", T0),   # valid
    ])
    got = {r.sale_id: (r.reason, r.sale_date) for r in sales.sale_records_quarantine_of(staff, feed).collect()}
    assert got == {1: ("no_seller", "bad"), 2: ("unknown_seller", "bad"),
                   3: ("bad_date", "2024-02-30"), 4: ("no_amount", "2024-02-01")}


def test_gaps_and_first_sales(spark):
    staff = _staff(spark, [(1, "a", "D", 1, "2024-01-10"), (2, "b", "D", 1, None)])
    feed = _feed(spark, [
        (1, 1, "2024-01-05", 1.0, "E", "x", T0), (2, 1, "2024-01-05", 2.0, "E", "x", T0),
        (3, 1, "2024-01-15", 3.0, "E", "x", T0), (4, 2, "2024-01-01", 4.0, "E", "x", T0),
    ])
    gaps = {r.employee_id: r for r in sales.seller_days_between_sales_of(feed).collect()}
    assert (gaps[1].sale_count, gaps[1].avg_gap_days, gaps[1].max_gap_days) == (3, 5.0, 10)
    assert (gaps[2].sale_count, gaps[2].avg_gap_days, gaps[2].max_gap_days) == (1, None, None)
    first = {r.employee_id: r for r in sales.days_to_first_sale_of(staff, feed).collect()}
    assert set(first) == {1} and first[1].days_to_first_sale == -5
    before = {r.sale_id for r in sales.sales_before_hire_of(staff, feed).collect()}
    assert before == {1, 2}
    fl = {r.employee_id: r for r in sales.seller_first_last_sale_of(feed).collect()}
    assert (fl[1].first_amount, fl[1].last_amount) == (1.0, 3.0)


def test_rollup_tells_null_keys_from_subtotals(spark):
    feed = _feed(spark, [(1, 1, "2024-01-01", 1.0, None, None, T0), (2, 1, "2024-01-01", 2.0, "E", None, T0),
                         (3, 1, "2024-01-01", 4.0, "E", "x", T0)])
    got = {(r.level, r.region, r.product_category): (r.sale_count, r.total_amount)
           for r in sales.region_category_rollup_of(feed).collect()}
    assert got[("detail", None, None)] == (1, 1.0)
    assert got[("region", None, None)] == (1, 1.0)
    assert got[("detail", "E", None)] == (1, 2.0)
    assert got[("region", "E", None)] == (2, 6.0)
    assert got[("total", None, None)] == (3, 7.0)


def test_month_end_headcount_follows_deletes_and_rehires(spark):
    staff = _staff(spark, [(1, "a", "Ops", 10, None), (2, "b", "Ops", 20, None)])
    feed = spark.createDataFrame([
        (10, 1, "delete", None, None, None, None, dt.datetime(2023, 2, 28, 23, 59, 59, 999999)),
        (11, 1, "upsert", "a", "Lab", 15, None, dt.datetime(2023, 4, 1)),
        (12, 2, "upsert", "b", "Lab", 25, None, dt.datetime(2023, 3, 31, 23, 59, 59, 999999)),
        (13, 2, "upsert", "b", "Ops", 30, None, dt.datetime(2023, 3, 31, 23, 59, 59, 999999)),
    ], EMPLOYEE_CHANGES_SCHEMA)
    got = {(r.month_end, r.department): (r.headcount, r.salary_total)
           for r in changes.department_monthly_headcount_of(staff, type_employee_changes(feed)).collect()}
    assert got[(dt.date(2023, 1, 31), "Ops")] == (2, 30)
    assert got[(dt.date(2023, 2, 28), "Ops")] == (1, 20)          # delete at the last instant counts
    assert got[(dt.date(2023, 3, 31), "Ops")] == (1, 30)          # tie on changed_at: larger id wins
    assert (dt.date(2023, 3, 31), "Lab") not in got
    assert got[(dt.date(2023, 4, 30), "Lab")] == (1, 15)
    assert got[(dt.date(2025, 12, 31), "Ops")] == (1, 30)
    assert len({m for m, _ in got}) == 36
