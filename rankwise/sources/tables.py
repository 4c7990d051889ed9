"""Raw tables under declared schemas, and their typed forms.

Raw inputs are read with an explicit schema, never inferred, so a drifting file fails
loudly instead of silently changing types. Typed loads keep every row and parse date
text in place with ``parse_date`` (bad text becomes NULL instead of failing the job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType, DoubleType)

from rankwise.functions.dates import parse_date

EMPLOYEES_SCHEMA = StructType([
    StructField("employee_id", LongType(), True),
    StructField("employee_name", StringType(), True),
    StructField("department", StringType(), True),
    StructField("salary", IntegerType(), True),
    StructField("hire_date", StringType(), True),
])

SALE_RECORDS_SCHEMA = StructType([
    StructField("sale_id", LongType(), True),
    StructField("employee_id", LongType(), True),
    StructField("sale_date", StringType(), True),
    StructField("amount", DoubleType(), True),
    StructField("region", StringType(), True),
    StructField("product_category", StringType(), True),
    StructField("received_at", TimestampNTZType(), True),
])

EMPLOYEE_CHANGES_SCHEMA = StructType([
    StructField("change_id", LongType(), True),
    StructField("employee_id", LongType(), True),
    StructField("op", StringType(), True),
    StructField("employee_name", StringType(), True),
    StructField("department", StringType(), True),
    StructField("salary", IntegerType(), True),
    StructField("hire_date", StringType(), True),
    StructField("changed_at", TimestampNTZType(), True),
])

REPORTING_LINES_SCHEMA = StructType([
    StructField("employee_id", LongType(), True),
    StructField("manager_id", LongType(), True),
])

SALES_QUOTAS_SCHEMA = StructType([
    StructField("quota_id", LongType(), True),
    StructField("employee_id", LongType(), True),
    StructField("valid_from", StringType(), True),
    StructField("monthly_quota", DoubleType(), True),
])

SCHEMAS = {
    "employees": EMPLOYEES_SCHEMA,
    "sale_records": SALE_RECORDS_SCHEMA,
    "employee_changes": EMPLOYEE_CHANGES_SCHEMA,
    "reporting_lines": REPORTING_LINES_SCHEMA,
    "sales_quotas": SALES_QUOTAS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching exactly ``<data_dir>/<name>.parquet``.

    The file stream source needs a folder or a glob; this lets a stream read a table
    stored as a single Parquet file as well as one stored as a folder of files.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of ``data_dir`` (``<data_dir>/<name>.parquet``) under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder written by an earlier run, or None when nothing is there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def type_employees(raw: DataFrame) -> DataFrame:
    """Every staff row, hire_date parsed; names and departments untouched."""
    return raw.withColumn("hire_date", parse_date("hire_date"))


def type_sale_records(raw: DataFrame) -> DataFrame:
    """Every sale message including repeats, sale_date parsed."""
    return raw.withColumn("sale_date", parse_date("sale_date"))


def type_employee_changes(raw: DataFrame) -> DataFrame:
    """One row per change_id (repeated messages are identical copies), hire_date parsed."""
    return raw.dropDuplicates(["change_id"]).withColumn("hire_date", parse_date("hire_date"))


def load_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_employees(read_raw(spark, data_dir, "employees"))


def load_sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_sale_records(read_raw(spark, data_dir, "sale_records"))


def load_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_employee_changes(read_raw(spark, data_dir, "employee_changes"))


def employee_keys(employees: DataFrame) -> DataFrame:
    """Distinct non-null employee ids, for membership tests (semi and anti joins)."""
    return employees.select("employee_id").where(F.col("employee_id").isNotNull())
