"""Saved tables read back from every format, with texts that formats tend to change (made up for the test)."""

import datetime as dt

import pytest

from rankwise.plans import  star

TEXTS = [None, "", " ", " a ", "Ünï", 'say "hi"', "a,b", "line\nbreak", "cr\r\nlf", "\r", "tab\t", "\\N", "\\", 'end\\"', "null", "#x", "'", "\\NN"]


def test_star_schema_is_replaced_and_checked(spark, odd_dir):
    first = star.sales_star_schema(spark, odd_dir, "star_tests").count()
    assert star.sales_star_schema(spark, odd_dir, "star_tests").count() == first == spark.table("star_tests.sales_facts").count()
    tables = {name: spark.table(f"star_tests.{name}") for name in ("sales_facts", *star.DIMENSIONS.values())}
    assert all(tables["sales_facts"].where(f"{key} is null").isEmpty() for key in star.DIMENSIONS)
    for broken in (tables["regions"].where("region is not null"), tables["regions"].union(tables["regions"])):
        with pytest.raises(ValueError, match="region_key"):
            star.check_keys(tables | {"regions": broken})
