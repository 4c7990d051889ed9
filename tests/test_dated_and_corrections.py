"""Dated lookups, momentum, labels and restatements worked by hand."""

import datetime as dt

import pytest

from rankwise.plans import closing, corrections, dated, pay, sales

SALES = "sale_id long, employee_id long, sale_date string, amount double, region string, product_category string, received_at timestamp_ntz"
STAFF = "employee_id long, employee_name string, department string, salary int, hire_date date"
CHANGES = "change_id long, employee_id long, op string, employee_name string, department string, salary int, hire_date date, changed_at timestamp_ntz"


def sale(sale_id, employee=1, day="2024-01-10", amount=10.0, region="North", category="Toys", received=1):
    return (sale_id, employee, day, amount, region, category, dt.datetime(2024, 6, received))


def test_momentum_over_short_frames(spark):
    rows = [sale(i, day=f"2024-01-{day:02}", amount=amount, category=f"c{i}") for i, day, amount in
            [(5, 1, None), (3, 2, 4.0), (4, 2, 8.0), (1, 9, None), (2, 9, 1.0)]]
    rows += [sale(6, day=None), sale(7, employee=None), sale(8, employee=2, amount=None)]
    got = {r.sale_id: tuple(r)[4:] for r in sales.seller_momentum_of(spark.createDataFrame(rows, SALES), 2, 4).collect()}
    ends = (None, "c5", 1.0, "c2")
    assert got == {5: (None, None, None, None, *ends), 3: (4.0, 4.0, 4.0, 4.0, *ends), 4: (6.0, 6.0, 4.0, 8.0, *ends),
                   1: (8.0, 6.0, 4.0, 8.0, *ends), 2: (1.0, pytest.approx(13 / 3), 1.0, 8.0, *ends), 8: (None, None, None, None, None, "Toys", None, "Toys")}


def test_record_at_sale(spark):
    """Changes count until the end of the day of sale; a tie goes to the larger change."""
    staff = spark.createDataFrame([(1, "A", "old", 10, None), (3, "C", None, None, None)], STAFF)
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    changes = [(7, 1, "upsert", "A", "new", 20, None, at(10, 23)), (6, 1, "upsert", "A", "tie", 15, None, at(10, 23)),
               (8, 1, "delete", None, None, None, None, at(12)), (9, 1, "upsert", "A", "back", 30, None, at(14)),
               (5, 2, "upsert", "B", "hired", 5, None, at(11))]
    rows = [sale(i, employee, f"2024-01-{day:02}") for i, (employee, day) in
            enumerate([(1, 9), (1, 10), (1, 11), (1, 12), (1, 13), (1, 14), (2, 10), (2, 11), (3, 1), (4, 1)])]
    got = dated.seller_record_at_sale_of(spark.createDataFrame(rows, SALES), staff, spark.createDataFrame(changes, CHANGES))
    assert {r.sale_id: (r.department, r.salary, r.change_id) for r in got.collect()} == {
        0: ("old", 10, None), 1: ("new", 20, 7), 2: ("new", 20, 7), 5: ("back", 30, 9), 7: ("hired", 5, 5), 8: (None, None, None)}


def test_quota_attainment(spark):
    quotas = [(1, 1, "2022-05-03", 100.0), (2, 1, "2023-02-02", 200.0), (3, 1, "2023-02-20", 50.0), (4, 1, "2023-04-01", None),
              (5, 1, "2023-05-01", 0.0), (6, 2, "2023-13-01", 9.0), (7, 3, "2023-06-01", 1.0), (8, 3, "2023-06-01", 2.0)]
    rows = [sale(1, day="2023-01-31", amount=25.0), sale(2, day="2023-01-01", amount=None), sale(3, day="2023-05-09", amount=5.0)]
    got = dated.quota_attainment_of(spark.createDataFrame(quotas, "quota_id long, employee_id long, valid_from string, monthly_quota double"),
                                    spark.createDataFrame(rows, SALES), last_month=dt.date(2023, 6, 1)).collect()
    assert {(r.employee_id, r.sale_month.month): tuple(r)[2:] for r in got} == {
        (1, 1): (100.0, 2, 25.0, 25.0), (1, 2): (100.0, 0, 0.0, 0.0), (1, 3): (50.0, 0, 0.0, 0.0), (1, 5): (0.0, 1, 5.0, None),
        (1, 6): (0.0, 0, 0.0, None), (3, 6): (2.0, 0, 0.0, 0.0)}


def test_hire_cohorts(spark):
    """1 leaves in 2024 and is back in 2025; 2 is hired by a change; 3 never has a valid hire date."""
    day = dt.date
    staff = spark.createDataFrame([(1, "A", "d", 1, day(2022, 5, 1)), (3, "C", "d", 1, None)], STAFF)
    changes = [(1, 1, "delete", None, None, None, None, dt.datetime(2024, 12, 31, 23)), (2, 1, "upsert", "A", "d", 1, day(2025, 1, 1), dt.datetime(2025, 1, 1)),
               (3, 2, "upsert", "B", "d", 1, day(2024, 3, 1), dt.datetime(2024, 2, 1))]
    got = dated.hire_cohort_retention_of(staff, spark.createDataFrame(changes, CHANGES)).collect()
    assert {(r.hire_year, r.year_end.year): tuple(r)[2:] for r in got} == {
        (2022, 2023): (1, 1, 100.0), (2022, 2024): (1, 0, 0.0), (2022, 2025): (1, 1, 100.0), (2024, 2024): (1, 1, 100.0), (2024, 2025): (1, 1, 100.0)}


def test_label_spellings(spark):
    regions = ["Mid-lands", "Midlands ", "MIDLANDS", "midlands", "MIDLANDS", " - ", None, "Súr", "Sur", "b a", "a", "B-A"]
    rows = [sale(i, region=region, category=None) for i, region in enumerate(regions)]
    got = {r.sale_id: r.region for r in corrections.sales_label_cleanup_of(spark.createDataFrame(rows, SALES)).collect()}
    want = ["MIDLANDS"] * 5 + [None, None, "Súr", "Sur", "B-A", "a", "B-A"]
    assert [got[i] for i in range(len(rows))] == want
    again = spark.createDataFrame([sale(i, region=region, category=None) for i, region in enumerate(want)], SALES)
    assert {r.sale_id: r.region for r in corrections.sales_label_cleanup_of(again).collect()} == got


def test_restatement(spark):
    """Sale 1 is corrected twice, the last time into February; sale 2 loses its amount; sale 4 only repeats."""
    rows = [sale(1, amount=10.0, received=1), sale(1, amount=30.0, received=2), sale(1, day="2024-02-01", amount=20.1, received=3),
            sale(2, amount=5.0, received=1), sale(2, amount=None, received=2), sale(3, day="2024-1-1"),
            sale(4, day="2024-03-01", amount=None), sale(4, day="2024-03-01", amount=None)]
    got = corrections.monthly_sales_restatement_of(spark.createDataFrame(rows, SALES)).collect()
    assert {r.sale_month.month: tuple(r)[1:] for r in got} == {
        2: (1, 1, 10.0, 20.1, 10.1, pytest.approx(101)), 1: (1, 1, 5.0, 0.0, -5.0, -100.0), 3: (1, 0, 0.0, 0.0, 0.0, None)}


def test_double_entries(spark):
    """1, 2 and 3 follow each other day by day; 5 is two days later, 6 differs in region, 7 is a resend of 1."""
    rows = [sale(i, day=f"2024-01-{day:02}", region=region) for i, day, region in
            [(3, 12, None), (1, 10, None), (2, 11, None), (5, 14, None), (6, 10, "N"), (8, 20, "N"), (9, 20, "N")]]
    rows += [sale(1, day="2024-01-10", region=None, received=2), sale(6, day="2024-01-10", region="N", received=3), sale(4, day=None, region=None)]
    table = spark.createDataFrame(rows, SALES)
    short = lambda found: {r.first_sale_id: (r.region, r.first_date.day, r.last_date.day, r.sale_count, r.excess_amount) for r in found.collect()}
    assert short(corrections.double_entered_sales_of(table)) == {1: (None, 10, 12, 3, 20.0), 8: ("N", 20, 20, 2, 10.0)}
    assert short(corrections.double_entered_sales_of(table, days=2))[1] == (None, 10, 14, 4, 30.0)


@pytest.mark.parametrize("years, reports", [(range(2000, 2010), True), ([2005] * 10, True), (range(2000, 2010), False)])
def test_expected_pay_is_exact_where_the_rule_is(spark, years, reports):
    """Salaries follow the rule exactly, also where a factor doesn't vary; one employee is alone in a department."""
    lines = [(100 + j, i) for i in range(10) for j in range(i * i % 7 if reports else 0)] + [(3, 3), (4, None)]
    count = [sum(m == i and e != i for e, m in lines) for i in range(10)]
    rows = [(i, f"E{i}", "ab"[i % 2], 1000 * (i % 2 + 1) + 50 * (year - 2000) + 7 * count[i], dt.date(year, 5, 1)) for i, year in enumerate(years)]
    rows += [(20, "X", None, 5, dt.date(1990, 1, 1)), (21, "Y", "a", None, dt.date(2001, 1, 1)), (22, "Z", "a", 9, None)]
    found = pay.expected_pay_of(spark.createDataFrame(rows, STAFF), spark.createDataFrame(lines, "employee_id long, manager_id long")).collect()
    assert len(found) == 11 and all(r.difference == 0 and r.expected_salary == pytest.approx(r.salary) for r in found)
    assert {r.employee_id: r.direct_reports for r in found if r.employee_id < 10} == dict(enumerate(count))


def test_anonymous_extract(spark):
    """2 of a and 2001 share both; two more of a share the department; one each of b and c share nothing but that."""
    year = lambda y: dt.date(y, 1, 1) if y else None
    people = [("a", 2001, 1), ("a", 2001, 2), ("a", 2002, 3), ("a", None, 4), ("b", 2001, 5), (None, 2003, None)]
    staff = lambda people: spark.createDataFrame([(i, "N", d, s, year(y)) for i, (d, y, s) in enumerate(people)], STAFF)
    got = [tuple(r) for r in pay.anonymous_staff_extract_of(staff(people), 2).collect()]
    assert sorted(got, key=str) == sorted([("a", 2001, 1), ("a", 2001, 2), ("a", None, 3), ("a", None, 4), (None, None, 5), (None, None, None)], key=str)
    assert pay.anonymous_staff_extract_of(staff(people[:5]), 2).count() == 4   # b is alone now
    assert pay.anonymous_staff_extract_of(staff(people), 7).count() == 0


def test_closed_months_never_change(spark, tmp_path):
    """January closes 48 hours after its end; what comes later is booked in February."""
    version = lambda sale_id, amount, *moment, day="2024-01-30": (sale_id, 1, day, amount, "N", "c", dt.datetime(2024, *moment))
    rows = [version(1, 10.0, 1, 30), version(2, 5.0, 2, 3, 0), version(3, 7.0, 2, 3, 0, 1), version(4, None, 1, 31), version(5, 1.0, 2, 4, day="2024-02-04")]
    run = lambda rows: {(r.booking_month.month, r.sale_month.month): (r.booking_count, r.booked_amount) for r in
                        closing.close_months(spark.createDataFrame(rows, SALES), str(tmp_path)).collect()}
    assert run(rows[:2]) == {(1, 1): (2, 15.0)}  # still open
    assert run(rows) == {(1, 1): (2, 15.0), (2, 1): (1, 7.0), (2, 2): (1, 1.0)}
    rows += [version(1, 12.0, 2, 20), version(2, None, 4, 1), version(6, 100.0, 1, 31)]  # the last one is read too late for January
    assert run(rows) == {(1, 1): (2, 15.0), (2, 1): (3, 9.0), (2, 2): (1, 1.0), (3, 1): (1, -5.0)}
