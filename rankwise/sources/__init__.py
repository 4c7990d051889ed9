"""Typed access to the raw staff export, sale feed and staff change feed."""

from rankwise.sources.tables import (EMPLOYEE_CHANGES_SCHEMA, EMPLOYEES_SCHEMA,
                                     SALE_RECORDS_SCHEMA, SCHEMAS, employee_keys,
                                     load_employee_changes, load_employees,
                                     load_sale_records, read_raw, table_path,
                                     type_employee_changes, type_employees,
                                     type_sale_records)

__all__ = [
    "EMPLOYEE_CHANGES_SCHEMA", "EMPLOYEES_SCHEMA", "SALE_RECORDS_SCHEMA", "SCHEMAS",
    "employee_keys", "load_employee_changes", "load_employees", "load_sale_records",
    "read_raw", "table_path", "type_employee_changes", "type_employees",
    "type_sale_records",
]
