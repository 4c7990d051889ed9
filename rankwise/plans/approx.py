"""Approximate statistics and sampling: one pass, mergeable, bounded memory per group.

Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``), which return
actual values with a rank error of at most n / accuracy; distinct counts use
DataSketches HLL sketches (``hll_sketch_agg``), which are exact for small sets and
mergeable across partitions. Both combine map-side, so a hot group never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.operators.current import current_sales
from rankwise.sources.tables import load_employees, read_raw

# Rank error of the quantile summaries: at most n / ACCURACY positions.
ACCURACY = 10000
# HLL sketch size: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14


def approx_salary_quartiles_by_department_of(employees: DataFrame) -> DataFrame:
    """Approximate lower quartile, median and upper quartile of pay per department."""
    paid = employees.where(F.col("salary").isNotNull())
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75], ACCURACY)
    out = paid.groupBy("department").agg(F.count(F.lit(1)).alias("employee_count"), q.alias("q"))
    return out.select("department", "employee_count",
                      *[F.col("q")[i].cast("int").alias(name)
                        for i, name in enumerate(["salary_p25", "salary_p50", "salary_p75"])])


def approx_median_sale_by_category_of(raw_sale_records: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of current sale amounts per category."""
    sales = current_sales(raw_sale_records).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], ACCURACY)
    out = sales.groupBy("product_category").agg(F.count(F.lit(1)).alias("sale_count"), q.alias("q"))
    return out.select("product_category", "sale_count", F.col("q")[0].alias("amount_p50"),
                      F.col("q")[1].alias("amount_p90"))


def approx_distinct_sellers_by_region_of(raw_sale_records: DataFrame) -> DataFrame:
    """Estimated distinct non-null sellers per region over all raw rows."""
    sketch = F.hll_sketch_agg(F.col("employee_id"), HLL_LG_K)
    out = raw_sale_records.groupBy("region").agg(sketch.alias("sketch"))
    return out.select("region", F.round(F.hll_sketch_estimate("sketch")).cast("long").alias("approx_sellers"))


def approx_top_sellers_of(raw_sale_records: DataFrame, min_share: float = 0.01,
                          max_miss_share: float = 0.005) -> DataFrame:
    """Sellers holding a heavy share of current sales.

    Per-seller counts are exact here: they combine map-side, so the aggregation costs one
    small shuffle, and an exact count meets any error bound. The cut-off sits halfway
    between the share that must be reported and the share that must not be.
    """
    sales = current_sales(raw_sale_records).where(F.col("employee_id").isNotNull())
    counts = sales.groupBy("employee_id").agg(F.count(F.lit(1)).alias("approx_sales"))
    total = counts.select(F.sum("approx_sales")).scalar()
    cut = (min_share + max_miss_share) / 2
    return counts.where(F.col("approx_sales") >= F.lit(cut) * total)


def stratified_sales_sample_of(raw_sale_records: DataFrame, fraction: float = 0.01,
                               seed: int = 42) -> DataFrame:
    """Keep each current sale independently with probability ``fraction``.

    The draw is a hash of (seed, sale_id), so the same seed gives the same sample on any
    cluster and after any retry, and each region's kept count is binomial around
    m * fraction.
    """
    sales = current_sales(raw_sale_records)
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("sale_id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return sales.where(u < F.lit(fraction)).select("sale_id", "region", "employee_id", "amount")


def approx_salary_quartiles_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_salary_quartiles_by_department_of(load_employees(spark, data_dir))


def approx_median_sale_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_median_sale_by_category_of(read_raw(spark, data_dir, "sale_records"))


def approx_distinct_sellers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_sellers_by_region_of(read_raw(spark, data_dir, "sale_records"))


def approx_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_sellers_of(read_raw(spark, data_dir, "sale_records"))


def stratified_sales_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    return stratified_sales_sample_of(read_raw(spark, data_dir, "sale_records"), fraction, seed)
