"""Monthly sales figures that never change once they are published.

Every version of a sale is booked under its month of sale, and taken back when the next version
arrives. What arrives after a month has closed is booked in the earliest month still open. So a month's
figures are final when it closes, and all bookings of a sale month still add up to the current sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.functions.dates import month_start, parse_date
from rankwise.functions.numeric import as_money
from rankwise.session import job_dir
from rankwise.sources.tables import read_if_exists, read_raw

#: How long after its end a month stays open, that moment included.
GRACE = dt.timedelta(hours=48)
COLUMNS = ["booking_month", "sale_month", "booking_count", "booked_amount"]


def bookings_of(raw_sale_records: DataFrame, grace: dt.timedelta = GRACE) -> DataFrame:
    """Number and sum of the bookings of each booking month and sale month."""
    versions = raw_sale_records.select("sale_id", "received_at", month_start(parse_date("sale_date")).alias("sale_month"),
                                       as_money("amount").alias("amount")).dropDuplicates(["sale_id", "received_at"])
    replaced = F.lead("received_at").over(Window.partitionBy("sale_id").orderBy("received_at"))
    booking = lambda at, amount: F.struct(F.col(at).alias("at"), amount.alias("amount"))
    booked = (versions.withColumn("replaced_at", replaced).where("sale_month is not null and amount is not null")
              .select("sale_month", F.inline(F.array(booking("received_at", F.col("amount")), booking("replaced_at", -F.col("amount"))))).where("at is not null"))
    # a month is open up to its end plus the grace: a moment before that is the last one within the month
    still_open = F.trunc((F.col("at") - F.lit(grace + dt.timedelta(microseconds=1))).cast("date"), "month")
    return booked.groupBy(F.greatest("sale_month", still_open).alias("booking_month"), "sale_month").agg(
        F.count(F.lit(1)).alias("booking_count"), F.sum("amount").cast("double").alias("booked_amount"))


def close_months(raw_sale_records: DataFrame, folder: str, grace: dt.timedelta = GRACE) -> DataFrame:
    """Write the bookings of every month that has closed since the last run, and return those of all months.

    ``folder``/closed has a partition for each closed month. One that is there is read and never written again.
    The latest arrival in the feed tells which months have closed; the others are returned as they stand.
    """
    spark = raw_sale_records.sparkSession
    now = raw_sale_records.agg(F.max("received_at")).first()[0]
    closed = lambda: read_if_exists(spark, f"{folder}/closed")
    bookings, before = bookings_of(raw_sale_records, grace), closed()
    if before is not None:
        bookings = bookings.join(before.select("booking_month").distinct(), "booking_month", "left_anti")
    if now is None:
        return bookings.select(COLUMNS)
    over = F.add_months("booking_month", 1).cast("timestamp_ntz") < F.lit(now - grace).cast("timestamp_ntz")
    (bookings.where(over).hint("rebalance", "booking_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("booking_month").parquet(f"{folder}/closed"))
    final = closed()
    still = bookings.where(~over).select(COLUMNS)
    return still if final is None else final.select(COLUMNS).union(still)


def month_end_closing(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Close the months that are over and return the bookings of all months."""
    return close_months(read_raw(spark, data_dir, "sale_records"), folder or job_dir(spark, "month_end_closing", data_dir))
