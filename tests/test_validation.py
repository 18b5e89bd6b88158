"""Checksums, schema listings, residue checks and the CSV round trip."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.operators import validation
from starmart.plans import io
from starmart.schemas import TITLE_DETAILS
from starmart.sources.tables import csv_scan, csv_sink, load_sources
from starmart.sources.workspace import fresh_dir


def checksum(df):
    return validation.table_checksum(df).first()["checksum"]


def test_checksum_ignores_order_and_partitioning(spark, tiny):
    actors = load_sources(spark, tiny).actors
    assert checksum(actors) == checksum(actors.repartition(7).orderBy(F.rand(3)))


def test_checksum_detects_edits(spark):
    base = spark.createDataFrame([("ab", "c", 1), ("x", None, 2)], "a string, b string, n int")
    variants = [
        base.union(base.limit(1)),                                       # a repeated row
        base.where("n = 1"),                                             # a lost row
        spark.createDataFrame([("ab", "c", 1), ("x", "", 2)], base.schema),     # NULL became ""
        spark.createDataFrame([("a", "bc", 1), ("x", None, 2)], base.schema),   # text moved across
        spark.createDataFrame([("ab", "c", 1), ("x", None, 3)], base.schema),   # value changed
        spark.createDataFrame([("ab", "c", 1), (None, "x", 2)], base.schema),   # value swapped with NULL
    ]
    sums = {checksum(v) for v in variants}
    assert checksum(base) not in sums and len(sums) == len(variants)


def test_checksum_of_empty_table(spark):
    r = validation.table_checksum(spark.createDataFrame([], "a string")).first()
    assert r["row_count"] == 0 and r["checksum"] == Decimal(0)


def test_checks_fail_on_dirty_input_and_pass_when_clean(spark):
    dirty_movies = spark.createDataFrame(
        [("Harbor,", "Acme - (presents)"), ("Harbor, The", "Acme [us]"), ("Ok", None)],
        "name string, production_company string")
    dirty_genres = spark.createDataFrame([("Drama, Horror",), ("Drama [x]",)], "genre string")
    assert validation.check_title_comma(dirty_movies).first()[0] == 1
    assert validation.check_title_article(dirty_movies).first()[0] == 1
    assert validation.check_genre_atomic(dirty_genres).first()[0] == 1
    assert validation.check_company_parens(dirty_movies).first()[0] == 1
    brackets = dict(validation.check_company_brackets(dirty_movies, dirty_genres).collect())
    assert brackets == {"genre": 1, "production_company": 1}
    clean = spark.createDataFrame([("Harbor", "Acme")], "name string, production_company string")
    assert validation.check_title_comma(clean).first()[0] == 0
    empty = spark.createDataFrame([], "name string")
    assert validation.check_title_comma(empty).first()[0] == 0


def test_load_checks_are_zero_on_the_star(spark, odd):
    from starmart.plans import reports
    checks = dict(reports.load_validation(spark, odd).collect())
    assert set(checks) == {"check_title_comma", "check_title_article", "check_genre_atomic",
                           "check_company_brackets", "check_company_parens"}
    assert checks["check_company_parens"] == 0 and checks["check_genre_atomic"] == 0


def test_schema_metadata_lists_source_columns(spark, tiny):
    meta = io.schema_metadata(spark, tiny)
    movies = [tuple(r) for r in meta.where("table_name = 'movies'").orderBy("ordinal_position")
              .select("column_name", "column_type", "collation_name").collect()]
    assert movies == [("movie_id", "bigint", None), ("name", "string", "UTF8_BINARY"),
                      ("year", "int", None), ("rank", "decimal(3,1)", None)]
    assert meta.select("table_name").distinct().count() == 9


def test_csv_round_trip_is_lossless(spark, odd):
    source = load_sources(spark, odd).title_details
    back = io.csv_roundtrip(spark, odd)
    assert back.schema == TITLE_DETAILS
    assert validation.table_checksum(back).first() == validation.table_checksum(source).first()


def test_csv_round_trip_of_awkward_text(spark):
    # Made-up rows with quotes, commas, spaces, empty text, NULL and microseconds.
    rows = [("tt1", ' lead, "quoted" ', "", None, dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
            ("tt2", "ünïcödé 日本語 한국어", "a\\b", "x", dt.datetime(2024, 12, 31, 23, 59, 59, 1))]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, t timestamp")
    out = fresh_dir(spark, "test_csv")
    csv_sink(df, out)
    back = csv_scan(spark, out, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_import_keeps_every_table(spark, tiny):
    for r in io.import_validation(spark, tiny).collect():
        assert r["columns_match"] and r["checksum_match"] and r["source_rows"] == r["stored_rows"]


def test_quarantine_splits_every_row_once(spark, odd):
    from starmart.operators.cleaning import quarantine_details
    details = load_sources(spark, odd).title_details
    good, bad = quarantine_details(details)
    assert good.count() + bad.count() == details.count()
    assert set(r[0] for r in bad.select("reason").distinct().collect()) <= {"bad_title_id", "bad_date"}
    assert good.schema == details.schema
