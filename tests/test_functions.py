"""Column expressions: parsing, rounding, keys and dates, on small rows built here."""

import datetime

from episcope.functions import calendar_date, clean_text, normalise_key, parse_number, rnd


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_rnd_half_to_even_on_scaled_value(spark):
    got = [r[0] for r in one_col(spark, [0.125, 1.015, 0.545, -0.001], "double").select(rnd("v", 2)).collect()]
    assert got == [0.12, 1.01, 0.55, 0.0]
    assert str(got[3]) == "0.0"


def test_parse_number_accepts_only_plain_decimals(spark):
    values = [" 12 ", "1e3", "12d", "1,200", "NaN", "", None, "-3.5", ".5", "Infinity", "１２", "+7"]
    got = [r[0] for r in one_col(spark, values).select(parse_number("v")).collect()]
    assert got == [12.0, 1000.0, None, None, None, None, None, -3.5, 0.5, None, None, 7.0]


def test_clean_text_nulls_missing_tokens_only(spark):
    values = ["NA", " n/a ", "None", "null", "  ", "Tamil Nadu ", "unknown", None]
    got = [r[0] for r in one_col(spark, values).select(clean_text("v")).collect()]
    assert got == [None, None, None, None, None, "Tamil Nadu ", "unknown", None]


def test_normalise_key_strips_tabs_and_lowers(spark):
    got = [r[0] for r in one_col(spark, ["\tAlpha", " ALPHA \n", "North  Rura"]).select(normalise_key("v")).collect()]
    assert got == ["alpha", "alpha", "north  rura"]


def test_calendar_date_rejects_impossible_dates(spark):
    rows = [(2020, 2, 30), (2020, 2, 29), (2021, 6, 31), (2021, 13, 1), (2021, 0, 1), (None, 1, 1), (2021, 1, 31)]
    df = spark.createDataFrame(rows, "y int, m int, d int")
    got = [r[0] for r in df.select(calendar_date("y", "m", "d")).collect()]
    assert got == [None, datetime.date(2020, 2, 29), None, None, None, None, datetime.date(2021, 1, 31)]


def test_next_month_clamps_day(spark):
    from episcope.operators.labels import next_month_key

    df = spark.createDataFrame([(datetime.date(2021, 1, 31),), (datetime.date(2021, 2, 28),)], "date date")
    got = [r["future_date"] for r in next_month_key(df).orderBy("date").collect()]
    assert got == [datetime.date(2021, 2, 28), datetime.date(2021, 3, 28)]
