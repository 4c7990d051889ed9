"""Physical plans: filters and column pruning reach the scan, no Python on batch reports."""

from rankwise.plans import changes, sales, staff


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_reaches_parquet_scan(spark, small_dir):
    plan = _plan(staff.high_earners(spark, small_dir))
    assert "PushedFilters: [IsNotNull(salary), GreaterThan(salary,50000)]" in plan


def test_dedup_reads_only_needed_columns_and_limits_before_shuffle(spark, small_dir):
    plan = _plan(sales.sales_with_known_amount(spark, small_dir))
    assert "ReadSchema: struct<sale_id:bigint,employee_id:bigint,amount:double,received_at:timestamp_ntz>" in plan
    assert "WindowGroupLimit" in plan


def test_batch_reports_stay_in_the_jvm(spark, small_dir):
    for df in (sales.sales_running_totals(spark, small_dir), staff.salary_rankings(spark, small_dir),
               sales.sales_performance(spark, small_dir), changes.department_monthly_headcount(spark, small_dir)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "FlatMapGroupsInPandas" not in plan


def test_carry_table_is_broadcast_not_shuffled_with_the_data(spark, small_dir):
    plan = _plan(staff.salary_rankings(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
