import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparktab.functions import dates as D
from sparktab.functions import features as X
from sparktab.operators import cleaning as C
from sparktab.plans import cleaning


def test_match_date_edge_cases(spark):
    rows = [("04/08/17",), ("15/02/98",), ("15/02/1998",), ("01/01/25",), ("01/01/26",),
            ("01/01/2026",), ("31/02/17",), ("2017-08-04",), (None,), ("4/8/17",), (" 04/08/17",)]
    df = spark.createDataFrame(rows, "Date string")
    got = [r[0] for r in df.select(D.parse_match_date("Date")).collect()]
    d = dt.date
    assert got == [d(2017, 8, 4), d(1998, 2, 15), d(1998, 2, 15), d(2025, 1, 1), d(1926, 1, 1),
                   d(2026, 1, 1), None, None, None, d(2017, 8, 4), None]


def test_lenient_date_forms(spark):
    rows = [(" 2017-08-04 ",), ("4-8-17",), ("4.8.1998",), ("31/02/17",), ("TBC",), ("",)]
    df = spark.createDataFrame(rows, "Date string")
    got = [r[0] for r in df.select(D.parse_day_first_lenient("Date")).collect()]
    d = dt.date
    assert got == [d(2017, 8, 4), d(2017, 8, 4), d(1998, 8, 4), None, None, None]


def test_time_bucket_and_flags(spark):
    df = spark.createDataFrame([(None,), ("11:59",), ("12:00",), ("18:00",), ("9:30",), ("",)], "t string")
    assert [r[0] for r in df.select(X.time_of_day("t")).collect()] == [
        "Unknown", "Morning", "Afternoon", "Evening", "Evening", "Morning"]
    pairs = spark.createDataFrame([("H", "H"), ("H", "D"), ("H", None), (None, None)], "a string, b string")
    assert [r[0] for r in pairs.select(X.changed_flag("a", "b")).collect()] == [0, 1, 1, 1]
    shares = spark.createDataFrame([(0, 0), (3, 1), (3, None)], "h int, a int")
    assert [r[0] for r in shares.select(X.pair_share("h", "a")).collect()] == [0.0, 0.75, None]
    seasons = spark.createDataFrame([("93-94",), ("25-26",), ("26-27",), ("1993-94",), ("x-1",), (None,)], "s string")
    assert [r[0] for r in seasons.select(X.season_start_year("s")).collect()] == [1993, 2025, 1926, 1993, None, None]


def test_group_median_even_count_and_null_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("a", 4), ("a", None), (None, None), ("b", None)],
                               "g string, v int")
    out = {(r.g, r.v) for r in C.impute_group_median(df, ["v"], ["g"]).collect()}
    assert ("a", 2.5) in out and (None, None) in out and ("b", None) in out


def test_assert_complete_raises(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    with pytest.raises(C.IncompleteTableError, match="b"):
        C.assert_complete(df)
    C.assert_complete(df.fillna("y"))


def test_rename_ignores_absent(spark):
    df = spark.createDataFrame([(1, "x")], "row_id long, Div string")
    assert C.rename_columns(df).columns == ["row_id", "League_Division"]


def test_incomplete_table_fails_the_job(spark, sf_small):
    with pytest.raises(C.IncompleteTableError, match="Date"):
        cleaning.require_complete(spark, sf_small)
