"""Reports on what corrections and variant spellings do to the sales figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.functions.dates import month_start, parse_date
from rankwise.functions.numeric import as_money, percent
from rankwise.operators.current import current_sales
from rankwise.session import ensure_checkpoint_dir
from rankwise.sources.tables import read_raw


def label_key(text: str | Column) -> Column:
    """What spellings of one label share: the text without case, spaces and hyphens, NULL if nothing is left."""
    return F.nullif(F.lower(F.translate(text, " -", "")), F.lit(""))


def united_labels(counts: DataFrame, column: str) -> DataFrame:
    """(raw, label) for every spelling in ``column`` of a table with the number of rows in ``n``.

    A label is written as its most frequent spelling, without outer spaces; of equally frequent
    ones the first in code point order counts.
    """
    spellings = counts.where(F.col(column).isNotNull()).groupBy(F.trim(column).alias("spelling")).agg(F.sum("n").alias("n"))
    labels = spellings.groupBy(label_key("spelling").alias("key")).agg(
        F.min_by("spelling", F.struct(-F.col("n"), F.col("spelling"))).alias("label")).where("key is not null")
    raw = counts.select(F.col(column).alias("raw")).distinct()
    return raw.withColumn("key", label_key("raw")).join(labels, "key").select("raw", "label")


def sales_label_cleanup_of(raw_sale_records: DataFrame) -> DataFrame:
    """Each sale's region and product category with one spelling for each label, next to the text as stored.

    Both are settled from one small table that counts the sales of each pair of spellings.
    Running it again on the labels changes nothing.
    """
    ensure_checkpoint_dir(raw_sale_records.sparkSession)
    sales = current_sales(raw_sale_records).select("sale_id", F.col("region").alias("raw_region"), F.col("product_category").alias("raw_category"))
    counts = sales.groupBy("raw_region", "raw_category").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    regions = united_labels(counts, "raw_region").select(F.col("raw").alias("raw_region"), F.col("label").alias("region"))
    categories = united_labels(counts, "raw_category").select(F.col("raw").alias("raw_category"), F.col("label").alias("product_category"))
    return sales.join(regions, "raw_region", "left").join(categories, "raw_category", "left").select(
        "sale_id", "raw_region", "region", "raw_category", "product_category")


def monthly_sales_restatement_of(raw_sale_records: DataFrame) -> DataFrame:
    """Monthly sales as first received against the figures after all corrections.

    One aggregation per sale puts its first and its current version side by side. A sale counts in
    the month of its current version; sales without a valid date there are left out.
    """
    versions = raw_sale_records.groupBy("sale_id").agg(
        F.min_by("amount", "received_at").alias("first"), F.max_by(F.struct("sale_date", "amount"), "received_at").alias("current"),
        (F.min("received_at") < F.max("received_at")).alias("corrected"))
    known = lambda amount: F.coalesce(F.sum(as_money(amount)), F.lit(0).cast("decimal(38,2)"))
    months = (versions.withColumn("sale_month", month_start(parse_date("current.sale_date"))).where("sale_month is not null")
              .groupBy("sale_month").agg(F.count(F.lit(1)).alias("sale_count"), F.count_if("corrected").alias("corrected_count"),
                                         known("first").alias("first"), known("current.amount").alias("current")))
    change = F.col("current") - F.col("first")
    return months.select("sale_month", "sale_count", "corrected_count", F.col("first").cast("double").alias("first_amount"),
                         F.col("current").cast("double").alias("current_amount"), change.cast("double").alias("change_amount"),
                         percent(change, "first").alias("change_percent"))


def double_entered_sales_of(raw_sale_records: DataFrame, days: int = 1) -> DataFrame:
    """Groups of sales that agree in seller, amount, region and category, each within ``days`` of the next.

    Sales of one day are counted before they are put in order, so a group of equal sales has no more
    rows in the window than the calendar has days.
    """
    same = ["employee_id", "region", "product_category", "amount"]
    sales = current_sales(raw_sale_records).withColumn("sale_date", parse_date("sale_date"))
    by_day = (sales.where("employee_id is not null and sale_date is not null and amount is not null").groupBy(*same, "sale_date")
              .agg(F.count(F.lit(1)).alias("n"), F.min("sale_id").alias("least")))
    order = Window.partitionBy(*same).orderBy("sale_date")
    starts = F.coalesce(F.datediff("sale_date", F.lag("sale_date").over(order)) > days, F.lit(True)).cast("int")
    groups = by_day.withColumn("starts", starts).withColumn("number", F.sum("starts").over(order)).groupBy(*same, "number").agg(
        F.min("least").alias("first_sale_id"), F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"), F.sum("n").alias("sale_count"))
    return groups.where("sale_count > 1").select(
        "first_sale_id", *same, "first_date", "last_date", "sale_count",
        (as_money("amount") * (F.col("sale_count") - 1)).cast("double").alias("excess_amount"))


# ---------------------------------------------------------------- jobs of (spark, data_dir)

def double_entered_sales(spark: SparkSession, data_dir: str, days: int = 1) -> DataFrame:
    return double_entered_sales_of(read_raw(spark, data_dir, "sale_records"), days)


def sales_label_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_label_cleanup_of(read_raw(spark, data_dir, "sale_records"))


def monthly_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales_restatement_of(read_raw(spark, data_dir, "sale_records"))
