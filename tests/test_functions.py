"""Scalar functions on hand-picked edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starlayer.functions import (
    email_domain,
    full_name,
    parse_iso_timestamp,
    register_discount_function,
    register_upper_function,
    whole_days_between,
)


def test_email_domain(spark):
    df = spark.createDataFrame(
        [("a@x.org",), ("a@b@c",), ("a@",), ("x",), (None,), (" a@X.example ",)], "email string"
    )
    got = [r[0] for r in df.select(email_domain("email")).collect()]
    assert got == ["x.org", "b", "", None, None, "X.example "]


def test_full_name(spark):
    df = spark.createDataFrame([("Kim", "Lee"), ("Kim", None), (None, "Lee")], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Kim Lee", None, None]


def test_parse_iso_timestamp(spark):
    cases = {
        "2023-12-31 23:59:59": dt.datetime(2023, 12, 31, 23, 59, 59),
        "2024-01-01": dt.datetime(2024, 1, 1),
        "2020-02-29T10:00:00Z": dt.datetime(2020, 2, 29, 10, 0),
        "  2021-01-01 01:02:03 ": dt.datetime(2021, 1, 1, 1, 2, 3),
        "2021-01-01 01:02:03.25": dt.datetime(2021, 1, 1, 1, 2, 3, 250000),
        "2021-01-01T01:02:03.1234567Z": dt.datetime(2021, 1, 1, 1, 2, 3, 123456),
        "2021-01-01 23:59:60": None,
        "2021-01-01Z": dt.datetime(2021, 1, 1),
        "2021-01-01T": None,
        "2021-01-01 01:02": None,
        "2021-01-01+01:00": None,
        "bad": None,
        "": None,
        "n/a": None,
        "0000-00-00": None,
        "2020-02-30": None,
        "2021-13-01": None,
        "2021-01-01 24:00:00": None,
        "01/02/2020": None,
        "2021-1-1": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r["s"]: r["ts"] for r in df.select("s", parse_iso_timestamp("s").alias("ts")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_year_of_parsed_date_is_utc(spark):
    df = spark.createDataFrame([("2023-12-31 23:59:59",), ("2024-01-01",)], "s string")
    years = [r[0] for r in df.select(F.year(parse_iso_timestamp("s"))).collect()]
    assert years == [2023, 2024]


def test_whole_days_round_down(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2, 23, 59)), (dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 1, 12))],
        "a timestamp, b timestamp",
    )
    assert [r[0] for r in df.select(whole_days_between("a", "b")).collect()] == [1, -1]


def test_discount_function_from_sql_and_dataframe(spark):
    name = register_discount_function(spark, "fn_tests.discount_func")
    df = spark.createDataFrame([(100.0,), (0.0,), (None,)], "price double")
    df.createOrReplaceTempView("prices_for_discount")
    from_sql = [r[0] for r in spark.sql(f"SELECT {name}(price) FROM prices_for_discount").collect()]
    from_df = [r[0] for r in df.select(F.call_function(name, F.col("price"))).collect()]
    assert from_sql == from_df == [95.0, 0.0, None]
    # Re-creating the function replaces it.
    register_discount_function(spark, name, rate=0.5)
    assert spark.sql(f"SELECT {name}(10.0)").first()[0] == 5.0


def test_upper_function_full_unicode(spark):
    name = register_upper_function(spark, "upper_for_tests")
    df = spark.createDataFrame([("acme",), ("straße",), (None,), ("Åström",)], "brand string")
    df.createOrReplaceTempView("brands_for_upper")
    got = [r[0] for r in spark.sql(f"SELECT {name}(brand) FROM brands_for_upper").collect()]
    assert got == ["ACME", "STRASSE", None, "ÅSTRÖM"]
