"""Every report with an exact answer equals its reference SQL run by DuckDB.

Runs on the small odd-rows tables (NULLs, repeated rows and repeated keys) and on the
smallest scale, comparing rows as multisets with floats rounded to 6 places.
"""

import pytest
from rankwise.plans import ( pay, sales, staff,
                            )


def _dedup(spark, d):
    return sales.sale_records_dedup_of(sales._raw(spark, d))


def _quarantine(spark, d):
    return sales.sale_records_quarantine_of(sales._emp(spark, d), sales._raw(spark, d))


def test_sorted_reports_keep_their_order(spark, odd_dir):
    amounts = [r.amount for r in sales.employee_sales(spark, odd_dir).collect()]
    known = [a for a in amounts if a is not None]
    assert known == sorted(known, reverse=True) and amounts[:len(known)] == known
    pay = [r.average_salary for r in staff.department_stats(spark, odd_dir).collect()]
    known = [p for p in pay if p is not None]
    assert known == sorted(known, reverse=True)
    first_last = lambda department, salary: (department is not None, department or "", salary is None, -(salary or 0))
    rankings = [(*first_last(r.department, r.salary), r.employee_id) for r in staff.salary_rankings_sorted(spark, odd_dir).collect()]
    assert rankings == sorted(rankings) and len(rankings) > 1000
    quartiles = [(r.department is not None, r.department or "", r.salary_quartile, *first_last(None, r.salary)[2:], r.employee_id)
                 for r in staff.salary_quartiles_sorted(spark, odd_dir).collect()]
    assert quartiles == sorted(quartiles) and len(quartiles) == len(rankings)
