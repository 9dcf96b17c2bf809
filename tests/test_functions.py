"""Cleaning rules, date reading and the change hash, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.functions.clean import TypedFields, VariantFields, clean_field, fill_text, lenient_date, upper_text
from larder.functions.hashing import hash_diff, number_text
from larder.sources.bronze import variant_pack

D = dt.date(1996, 7, 4)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1996-07-04", D),
        ("1996-7-4", D),
        ("1996-07-04 10:11:12", D),
        ("1996-07-04T23:00:00-03:00", D),
        ("07/04/1996", D),
        ("7/4/1996", D),
        ("04-JUL-1996", D),
        ("04-jul-1996", D),
        ("04-Jul-1996", D),
        ("1996", None),
        ("1996-07", None),
        ("1996-02-30", None),
        ("0000-00-00", None),
        ("1996-07-04 junk", None),
        (" 1996-07-04", None),
        ("1996-07-04 ", None),
        ("19960704", None),
        ("836438400", None),
        ("", None),
        ("n/a", None),
        ("TBD", None),
        (None, None),
    ],
)
def test_lenient_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(lenient_date(F.col("t"))).first()[0] == expected


def test_upper_and_fill_keep_blanks_and_map_unicode(spark):
    df = spark.createDataFrame([("Straße é",), (" a ",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(fill_text(upper_text(F.col("t")))).collect()]
    assert got == ["STRASSE É", " A ", "", "N/A"]


def test_hash_treats_null_as_empty_and_does_not_escape_pipes(spark):
    df = spark.createDataFrame([("A", None, "B"), ("A", "", "B"), ("A|B", "C", None), ("A", "B|C", None)], "a string, b string, c string")
    rows = df.select(
        hash_diff([F.col("a"), F.col("b"), F.col("c")]).alias("h3"), hash_diff([F.col("a"), F.col("b")]).alias("h2")
    ).collect()
    assert rows[0].h3 == rows[1].h3 == "8f638c7967e84fffc3bc168c193ac5d5"
    assert rows[2].h2 == rows[3].h2


def test_number_text_is_shortest_round_trip(spark):
    df = spark.createDataFrame([(18.0,), (12.85,), (1.0e7,), (0.0001,), (0.001,)], "x double")
    assert [r[0] for r in df.select(number_text(F.col("x"))).collect()] == ["18.0", "12.85", "1.0E7", "1.0E-4", "0.001"]


def _both_readers(spark, rows, schema):
    typed = spark.createDataFrame(rows, schema)
    packed = typed.select(variant_pack(typed.columns).alias("raw"))
    return (typed, TypedFields(typed)), (packed, VariantFields("raw"))


def test_integer_rule_rounds_half_away_from_zero(spark):
    for rows, schema in (([(2.5,), (-2.5,), (None,)], "v double"), ([("2.5",), ("-2.5",), (None,)], "v string")):
        for df, fields in _both_readers(spark, rows, schema):
            got = [r[0] for r in df.select(clean_field(fields, "v", "integer")).collect()]
            assert got == [3, -3, 0]


def test_double_rule_is_strict_and_widens_floats_exactly(spark):
    for df, fields in _both_readers(spark, [(0.15,), (None,)], "v float"):
        got = [r[0] for r in df.select(clean_field(fields, "v", "double")).collect()]
        assert got == [0.15000000596046448, 0.0]
    for df, fields in _both_readers(spark, [("43",), ("12.85",), ("-1e3",)], "v string"):
        got = [r[0] for r in df.select(clean_field(fields, "v", "double")).collect()]
        assert got == [43.0, 12.85, -1000.0]
    for bad in ("x", "", " 43", "1,5"):
        for df, fields in _both_readers(spark, [(bad,)], "v string"):
            with pytest.raises(Exception):
                df.select(clean_field(fields, "v", "double")).collect()


def test_text_rule_renders_numbers_and_booleans(spark):
    for df, fields in _both_readers(spark, [(7, True, "x")], "a bigint, b boolean, c string"):
        got = df.select(
            clean_field(fields, "a", "text"), clean_field(fields, "b", "upper"), clean_field(fields, "missing", "text")
        ).first()
        assert tuple(got) == ("7", "TRUE", "N/A")


def test_field_names_match_case_sensitively(spark):
    df = spark.createDataFrame([("Lyon",)], "City string")
    packed = df.select(variant_pack(df.columns).alias("raw"))
    assert packed.select(clean_field(VariantFields("raw"), "city", "upper")).first()[0] == "N/A"
