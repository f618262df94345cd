import datetime as dt

from pyspark.sql import functions as F

from fraudlens.functions import parsing as P


def _col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_int_dates(spark):
    got = _col(spark, ["20240229", "20240230", "20230431", "9999999", "x", None, " 20240101 "], P.int_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, dt.date(2024, 1, 1)]
    got = _col(spark, [20240229, 9999999, None], P.int_date, "bigint")
    assert got == [dt.date(2024, 2, 29), None, None]


def test_hours(spark):
    got = _col(spark, ["9", "09", "9.0", " 7 ", "9.5", "xx", "NA", "", None, "99"], P.integer)
    assert got == [9, 9, 9, 7, None, None, None, None, None, 99]


def test_amounts(spark):
    got = _col(spark, ["12.3400", " 5 ", "N/A", "", "1,5", "NaN", "inf", None, "-3.5"], P.number)
    assert got == [12.34, 5.0, None, None, None, None, None, None, -3.5]


def test_flag_label(spark):
    got = _col(spark, [" 1 ", "TRUE", "tRue", "Y", None, "1.0", "\t1", "0.0", "N", "true", "True"], P.flag_label)
    assert got == [1, 1, 0, 0, 0, 1, 1, 0, 0, 1, 1]


def test_outcome_label(spark):
    got = _col(spark, ["fraudulent", "NOT_FRAUD", "LEGIT", None, " FRAUD ", "genuine"], P.outcome_label)
    assert got == [1, 1, 0, 0, 1, 0]


def test_text_timestamps(spark):
    got = _col(spark, ["2024-01-05 10:00:00", " 2024/02/29 13:45 ", "0000-00-00 00:00:00", "2023-02-31 00:00:00",
                       "2024-01-05", None, "05/01/2024 10:00"], P.text_timestamp)
    assert got == [dt.datetime(2024, 1, 5, 10), dt.datetime(2024, 2, 29, 13, 45), None, None, None, None, None]
