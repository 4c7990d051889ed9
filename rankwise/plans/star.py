"""The star schema of sales that reporting tools query.

``sales_facts`` has a row per sale with a key into each of four tables: ``sellers`` (a row per version of
an employee's record), ``regions``, ``categories`` and ``days``. Each of these has a row for unknown
values, so no key is null and inner joins lose no sale. Keys follow from the values alone: a rerun gives
the same ones, and building the facts takes no join with the tables that have just been made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.operators.asof import with_latest_before
from rankwise.plans.changes import employee_events
from rankwise.plans.publish import publish
from rankwise.plans.sales import current_sales_of
from rankwise.session import stored_at, work_dir
from rankwise.sources.tables import load_employee_changes, load_employees, read_raw

UNKNOWN = -1
#: Key column of the facts and the table it leads to.
DIMENSIONS = {"seller_key": "sellers", "region_key": "regions", "category_key": "categories", "day_key": "days"}


def text_key(text: str) -> Column:
    return F.when(F.col(text).isNull(), F.lit(UNKNOWN).cast("long")).otherwise(F.xxhash64(text))


def day_key(day: str) -> Column:
    """The day as a number such as 20240131."""
    return F.coalesce(F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day), F.lit(UNKNOWN))


def version_key(change_id: str, employee_id: str) -> Column:
    """Even for the staff export, odd for changes; ids are not negative."""
    return F.coalesce(F.col(change_id) * 2 + 1, F.col(employee_id) * 2, F.lit(UNKNOWN).cast("long"))


def star_tables(raw_sale_records: DataFrame, employees: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """The five tables by name. A sale's seller is the record in force at the end of its day."""
    spark = employees.sparkSession
    records = employee_events(employees, changes)
    sales = stored_at(current_sales_of(raw_sale_records).select(
        "sale_id", "employee_id", "sale_date", "amount", "region", "product_category"), work_dir(spark, "current_sales"))  # every table but sellers reads it
    dated = sales.select("sale_id", "employee_id", "amount", text_key("region").alias("region_key"), text_key("product_category").alias("category_key"),
                         day_key("sale_date").alias("day_key"), F.date_add("sale_date", 1).cast("timestamp_ntz").alias("changed_at"))  # without a date, before all records
    known = with_latest_before(dated, records.select("employee_id", "changed_at", "change_id", "op"), "employee_id", "changed_at", "sale_id", "change_id", "record")
    seller = F.when(F.col("record.op") != "delete", version_key("record.change_id", "record.employee_id")).otherwise(F.lit(UNKNOWN).cast("long"))
    facts = known.select("sale_id", "amount", seller.alias("seller_key"), "region_key", "category_key", "day_key")
    values = lambda key, column, name: (sales.select(column).where(F.col(column).isNotNull()).distinct()
                                        .unionByName(spark.range(1).select(F.lit(None).cast(sales.schema[column].dataType).alias(column)))
                                        .select(key(column).alias(name), column))
    sellers = records.where("op != 'delete'").select(
        version_key("change_id", "employee_id").alias("seller_key"), "employee_id", "employee_name", "department", "salary", "hire_date",
        F.col("changed_at").alias("valid_from"))
    unknown = spark.range(1).select(F.lit(UNKNOWN).cast("long").alias("seller_key"))
    return {"sales_facts": facts, "sellers": sellers.unionByName(unknown, allowMissingColumns=True),
            "regions": values(text_key, "region", "region_key"), "categories": values(text_key, "product_category", "category_key"),
            "days": values(day_key, "sale_date", "day_key")}


def check_keys(tables: dict[str, DataFrame]) -> None:
    """Raise unless every key of the facts has exactly one match."""
    for key, name in DIMENSIONS.items():
        again = tables[name].groupBy(key).count().where("count > 1")
        lost = tables["sales_facts"].select(key).distinct().join(tables[name], key, "left_anti")
        if not again.isEmpty() or not lost.isEmpty():
            raise ValueError(f"{key} of sales_facts has no or several matches in {name}")


def sales_star_schema_of(raw_sale_records: DataFrame, employees: DataFrame, changes: DataFrame, database: str) -> DataFrame:
    """Write the star schema to ``database``, replacing earlier tables, check its keys and return it joined."""
    spark = employees.sparkSession
    names = list(tables := star_tables(raw_sale_records, employees, changes))
    publish(spark, tables, database)
    saved = {name: spark.table(f"`{database}`.`{name}`") for name in names}
    check_keys(saved)
    joined = saved["sales_facts"]
    for key, name in DIMENSIONS.items():
        joined = joined.join(saved[name], key)
    return joined.select("sale_id", "sale_date", "amount", "region", "product_category", "employee_id", "employee_name", "department", "salary")


def sales_star_schema(spark: SparkSession, data_dir: str, database: str = "rankwise_star") -> DataFrame:
    return sales_star_schema_of(read_raw(spark, data_dir, "sale_records"), load_employees(spark, data_dir),
                                load_employee_changes(spark, data_dir), database)
