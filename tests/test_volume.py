"""What the reports shuffle, sort and store stays in proportion to their input."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rankwise.operators import current
from rankwise.operators.ordered import asc, ordered_columns, plain_ordered_columns
from rankwise.plans import  sales, staff, star
from rankwise.session import checkpoint_root, ensure_checkpoint_dir
from rankwise.sources.tables import EMPLOYEES_SCHEMA, SALE_RECORDS_SCHEMA, load_employee_changes, load_employees, read_raw


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def stored_bytes(spark) -> int:
    ensure_checkpoint_dir(spark)
    root = checkpoint_root(spark).removeprefix("file:")
    return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files)


def test_ordered_blocks_are_stored_compressed(spark):
    rows = spark.range(50_000).select("id", (F.col("id") % 7).alias("seller"), F.lit("a region with a long name").alias("region"))
    before = stored_bytes(spark)
    out = ordered_columns(rows, ["seller"], [asc("id")], running_sum={"total": "id"}, lag={"previous": ("id", 1)})
    assert out.count() == 50_000
    assert stored_bytes(spark) - before < 50_000 * 40


def test_moving_frames_read_the_stored_blocks_once(spark):
    """Rows around block edges come from a small table of their own; NULL sellers and values count as in plain windows."""
    seller = F.when(F.col("id") % 50 == 0, F.lit(None)).when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 7)
    rows = spark.range(2_000).select("id", seller.alias("seller"), F.when(F.col("id") % 5 > 0, F.col("id") % 11).alias("amount"))
    frames = {"moving": {"total": ("amount", "sum", 30), "least": ("amount", "min", 4)}, "lag": {"previous": ("amount", 1)}}
    out = ordered_columns(rows, ["seller"], [asc("id")], blocks=9, **frames)
    leaves = out._jdf.queryExecution().optimizedPlan().collectLeaves()
    tables = [leaf.relation().location().rootPaths().toString() for leaf in map(leaves.apply, range(leaves.size())) if leaf.toString().startswith("Relation")]
    assert sum("/ordered/" in table for table in tables) == 1
    assert sorted(map(str, out.collect())) == sorted(map(str, plain_ordered_columns(rows, ["seller"], [asc("id")], **frames).collect()))


def test_sale_messages_are_sorted_only_after_they_are_dealt_out(spark, odd_dir):
    steps = sales.sale_records_dedup_of(read_raw(spark, odd_dir, "sale_records"))._jdf.queryExecution().executedPlan().toString().splitlines()
    dealt = max(i for i, step in enumerate(steps) if "Exchange" in step)
    assert any("Sort [" in step for step in steps[:dealt]) and not any("Sort [" in step for step in steps[dealt:])


def test_sales_performance_stores_its_join_as_a_table(spark, odd_dir):
    assert "LogicalRDD" not in plan(sales.sales_performance(spark, odd_dir))


def test_sales_performance_joins_the_sales_once_for_all_ranks(spark, odd_dir):
    steps = plan(sales.sales_performance(spark, odd_dir)).splitlines()
    above_sales = steps[:next(i for i, step in enumerate(steps) if "Relation [sale_id" in step)]
    assert sum("Join" in step for step in above_sales) == 2


def test_sales_performance_shuffles_sales_without_names(spark, odd_dir):
    stored = [step for step in plan(sales.sales_performance(spark, odd_dir)).splitlines() if "Relation [sale_id" in step]
    assert stored and not any("employee_name" in step for step in stored)


def test_mean_of_a_seller_where_the_region_is_unknown(spark):
    raw = spark.createDataFrame([(1, 7, 2.0, None), (2, 7, 4.0, None), (3, 7, 9.0, "north"), (4, 8, None, None), (5, 9, 1.0, None)],
                                "sale_id long, employee_id long, amount double, region string").withColumns({
        "sale_date": F.lit("2024-01-01"), "product_category": F.lit("c"), "received_at": F.lit("2024-01-02").cast("timestamp_ntz")})
    staff = spark.createDataFrame([(7, "Ada", "d"), (7, "Ada B.", "d"), (8, "Bo", "d")], "employee_id long, employee_name string, department string")
    found = {(r.sale_id, r.employee_name): r.employee_region_avg for r in sales.sales_performance_of(staff, raw).collect()}
    assert found == {(1, "Ada"): 3.0, (1, "Ada B."): 3.0, (2, "Ada"): 3.0, (2, "Ada B."): 3.0,
                     (3, "Ada"): 9.0, (3, "Ada B."): 9.0, (4, "Bo"): None}


def test_sales_of_one_amount_are_sorted_by_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        unknown = spark.range(20_000).select(F.col("id").alias("sale_id"), F.lit(None).cast("double").alias("amount"))
        parts = sales.largest_first(unknown).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(parts) > 1 and max(r["count"] for r in parts) < 10_000


def test_quality_report_orders_only_ids_and_arrival_times(spark, odd_dir):
    report = plan(sales.sale_records_quality_report(spark, odd_dir)).splitlines()
    assert not any("Aggregate [sale_id" in line for line in report)
    ordered = next(i for i, line in enumerate(report) if "Window [" in line)
    assert not any("amount" in line for line in report[ordered:ordered + 2])


def test_quality_report_counts_versions(spark):
    messages = [(1, "01"), (1, "01"), (1, "02"), (1, "03"), (2, "01"), (2, None), (3, None), (3, None), (None, "05"), (None, "06")]
    raw = spark.createDataFrame([(i, day and f"2024-01-{day}") for i, day in messages], "sale_id long, day string").select(
        "sale_id", F.lit(7).cast("long").alias("employee_id"), F.lit("2024-01-01").alias("sale_date"), F.lit(1.0).alias("amount"),
        F.lit("r").alias("region"), F.lit("c").alias("product_category"), F.col("day").cast("timestamp_ntz").alias("received_at"))
    staff = spark.createDataFrame([(1,)], "employee_id long")
    found = {r.metric: r.value for r in sales.sale_records_quality_report_of(staff, raw).collect()}
    assert (found["rows"], found["distinct_sale_ids"], found["repeated_rows"], found["corrected_sale_ids"]) == (10, 4, 4, 2)
    assert found["unknown_employee_id"] == 10


def test_star_schema_finds_the_current_sales_once(spark, odd_dir):
    tables = star.star_tables(read_raw(spark, odd_dir, "sale_records"), load_employees(spark, odd_dir), load_employee_changes(spark, odd_dir))
    assert not any("Window" in plan(tables[name]) for name in ("regions", "categories", "days"))


def test_large_sales_tables_are_sorted_by_more_tasks(spark, monkeypatch):
    start = dt.datetime(2024, 1, 1)
    staff = spark.createDataFrame([(i, f"Name {i}", "Sales", 1000, "2020-01-01") for i in range(20)], EMPLOYEES_SCHEMA)
    messages = [(i, None if i % 50 == 0 else i % 3 * (i % 23), "2024-01-01", None if i % 11 == 0 else float(i % 40 + version), "North", "Toys",
                 start + dt.timedelta(days=version)) for i in range(1000) for version in range(1 + i % 2)]
    raw = spark.createDataFrame(messages + messages[:100], SALE_RECORDS_SCHEMA)
    usual = sales.employee_sales_of(staff, raw).collect()
    monkeypatch.setattr(current, "ROWS_PER_TASK", 50)
    spread = sales.employee_sales_of(staff, raw)
    assert spread.collect() == usual and len(usual) > 500
    most = max(spread.groupBy(F.spark_partition_id()).count().collect(), key=lambda r: r["count"])["count"]
    assert spread.rdd.getNumPartitions() == 32 and most < 100
