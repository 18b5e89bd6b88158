"""Column expressions on small hand-made rows, including NULLs and awkward values."""

import datetime

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import decade_label, normalize_date_text, parse_ymd, utc_day
from starmart.functions.keys import encode_fields, surrogate_id
from starmart.functions.text import (
    clean_company,
    full_name,
    match_key,
    move_article,
    standardize_title,
    strip_suffix,
)


def apply(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_strip_suffix(spark):
    got = apply(spark, strip_suffix, ["Harbor (II)", "Harbor (1999) (TV)", "Harbor (Part Two)",
                                      "(Harbor)", "Harbor", "Harbor (II) ", None, "Harbor  (V)",
                                      "Hä (TV)"])
    assert got == ["Harbor", "Harbor (1999)", "Harbor (Part", "", "Harbor", "Harbor (II) ", None,
                   "Harbor", "Hä"]


def test_move_article(spark):
    got = apply(spark, move_article, ["Harbor, The", "Harbor,", "Harbor, A", "Harbor, The ",
                                      None, "Harbor, THE", ",", "Harbor"])
    assert got == ["The Harbor", "The Harbor", "Harbor, A", "Harbor, The ", None, "The Harbor",
                   "The ", "Harbor"]


def test_standardize_title(spark):
    got = apply(spark, standardize_title, ["Harbor, The (I)", "Harbor, The", "Harbor,",
                                           "Harbor (1999) (TV)", "(Harbor)", "Harbor, A", None,
                                           "Ночь, The"])
    assert got == ["The Harbor", "The Harbor", "The Harbor", "Harbor (1999)", "", "Harbor, A",
                   None, "The Ночь"]


def test_clean_company(spark):
    got = apply(spark, clean_company, ["Acme [us]", "Acme - (presents)", "Acme - (presents) [us]",
                                       "Acme (UK)", "Acme[us]", "Acme ", None, "Acmé [fr]"])
    assert got == ["Acme", "Acme", "Acme", "Acme (UK)", "Acme[us]", "Acme", None, "Acmé"]


@pytest.mark.parametrize("raw,norm", [
    ("7-3-1999", "1999-3-7"), ("1999-12-25", "1999-12-01"), ("1999", "1999-01-01"),
    ("1893", "01-01-1893"), ("05/2019", "01-2019-05"), ("25/12/1999", "1999-12-25"),
    ("12/25/1999", "1999-25-12"), (" 1999-12-25 ", " 1999-12-01"), ("1999-12", "1999-12-01"),
    ("unknown", None), ("", None), (None, None), ("00001999", "00001999-01-01"),
])
def test_normalize_date_text(spark, raw, norm):
    assert apply(spark, normalize_date_text, [raw]) == [norm]


def test_parse_ymd(spark):
    got = apply(spark, parse_ymd, ["1999-3-7", " 1999-12-01", "1999-25-12", "1999-2-30",
                                   "01-2019-05", None, "2000-2-29", "abc"])
    assert got == [datetime.date(1999, 3, 7), datetime.date(1999, 12, 1), None, None, None, None,
                   datetime.date(2000, 2, 29), None]


def test_decade_label(spark):
    assert apply(spark, decade_label, [1999, 2000, None, 1894], "int") == ["1990s", "2000s", None,
                                                                            "1890s"]


def test_full_name(spark):
    df = spark.createDataFrame([("Doe", "Jane"), ("Doe", None), (None, "Jo")], "l string, f string")
    assert [r[0] for r in df.select(full_name("l", "f")).collect()] == ["Doe, Jane", None, None]


def test_match_key(spark):
    got = apply(spark, match_key, ["Amélie: Part 1", "  The   HARBOR!! ", None, "Café-Society"])
    assert got == ["amelie part 1", "the harbor", None, "cafe society"]


def test_surrogate_ids_are_stable_and_distinct(spark):
    keys = [("a",), ("b",), ("",), (None,), ("a",)]
    df = spark.createDataFrame(keys, "k string")
    ids = [r[0] for r in df.select(surrogate_id("k", kind="genre")).collect()]
    assert ids[0] == ids[4] and ids[0] != ids[1] != ids[2]
    assert ids[3] is None
    assert all(0 <= i < 2 ** 60 for i in ids if i is not None)
    again = [r[0] for r in df.repartition(3).orderBy("k").select(surrogate_id("k", kind="genre")).collect()]
    assert sorted(i for i in again if i is not None) == sorted(i for i in ids if i is not None)
    other_kind = df.select(surrogate_id("k", kind="country")).first()[0]
    assert other_kind != ids[0]


def test_encode_fields_is_unambiguous(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "x"), ("", "x")], "a string, b string")
    enc = [r[0] for r in df.select(encode_fields("a", "b")).collect()]
    assert len(set(enc)) == 4


def test_utc_day(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(datetime.datetime(2024, 3, 1, 23, 30, tzinfo=datetime.timezone.utc),)],
                                   "t timestamp")
        assert df.select(utc_day("t")).first()[0] == datetime.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
