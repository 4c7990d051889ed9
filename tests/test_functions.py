"""Scalar expressions: strict dates, exact percent change, tiers and trend labels."""

import datetime as dt

from rankwise.functions import ( is_bad_date,
                                parse_date, percent)


def test_parse_date_is_strict(spark):
    texts = ["2024-02-29", "2024-02-30", "2024-6-5", "14-07-2023", " 2024-01-05",
             "2024-01-05 ", "2024-01-05\n", "", None, "2023-13-01", "abcd-ef-gh"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.d, r.bad) for r in df.select(
        "t", parse_date("t").alias("d"), is_bad_date("t").alias("bad")).collect()}
    assert got["2024-02-29"] == (dt.date(2024, 2, 29), False)
    for bad in ["2024-02-30", "2024-6-5", "14-07-2023", " 2024-01-05", "2024-01-05 ",
                "2024-01-05\n", "", "2023-13-01", "abcd-ef-gh"]:
        assert got[bad] == (None, True), bad
    assert got[None] == (None, False)


def test_percent_is_null_on_zero_or_null(spark):
    df = spark.createDataFrame([(5, 10), (5, 0), (5, None)], "a int, b int")
    got = [r.p for r in df.select(percent("a", "b").alias("p")).collect()]
    assert got == [50.0, None, None]


def test_money_sum_is_exact(spark):
    from rankwise.functions import money_sum
    df = spark.createDataFrame([(0.1,), (0.2,), (0.3,)] * 100, "a double").repartition(7)
    assert df.agg(money_sum("a")).first()[0] == 60.0
