"""Column expressions on hand-made edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from larder.functions import (
    contains_any,
    mask_tax_id,
    normalize_code,
    parse_timestamp,
    parse_whole_number,
    title_words,
    week_start,
    whole_minutes_between,
)


def test_parse_timestamp_accepts_only_the_declared_layout(spark):
    rows = [
        ("2024-02-29 23:59:59",),
        ("2024-01-01 10:00:00.123456",),
        ("2024-01-01 10:00:00.5",),
        ("2024-02-30 25:61:00",),
        ("not recorded",),
        ("",),
        (None,),
        ("2024-01-01T10:00:00",),
        ("2024-01-01 10:00:00.1234567",),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_timestamp("s")).collect()]
    assert got == [
        dt.datetime(2024, 2, 29, 23, 59, 59),
        dt.datetime(2024, 1, 1, 10, 0, 0, 123456),
        dt.datetime(2024, 1, 1, 10, 0, 0, 500000),
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_parse_whole_number_truncates_toward_zero(spark):
    rows = [("45.0",), ("45.9",), ("-3.9",), ("x",), (None,), ("NaN",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_whole_number("s")).collect()]
    assert got == [45, 45, -3, None, None, None]


def test_whole_minutes_drop_fractions_first(spark):
    rows = [
        ("2024-01-01 12:00:00", "2024-01-01 12:45:59"),
        ("2024-01-01 12:01:59", "2024-01-01 12:00:00"),
        ("2024-01-01 12:00:00.9", "2024-01-01 12:01:00.1"),
        ("2024-01-01 12:00:00", None),
    ]
    df = spark.createDataFrame(rows, "a string, b string").select(
        whole_minutes_between(parse_timestamp("a"), parse_timestamp("b"))
    )
    assert [r[0] for r in df.collect()] == [45, -1, 1, None]


def test_masking_and_text_normalisation(spark):
    # Made-up tax ids for the test.
    rows = [("000.111.222-33", " delivered ", " SÃO luiz "), ("7", "Card  ", "paraíso do tocantins"), (None, None, None)]
    df = spark.createDataFrame(rows, "t string, c string, p string").select(
        mask_tax_id("t"), normalize_code("c"), title_words("p")
    )
    assert [tuple(r) for r in df.collect()] == [
        ("***.***.***-33", "DELIVERED", "São Luiz"),
        ("***.***.***-7", "CARD", "Paraíso Do Tocantins"),
        (None, None, None),
    ]


def test_contains_any_respects_accents(spark):
    rows = [("Lombo de Suíno",), ("Frango",), ("FIGADO acebolado",), ("Açaí",)]
    df = spark.createDataFrame(rows, "n string").select(contains_any("n", ["suíno", "figado", "acai"]))
    assert [r[0] for r in df.collect()] == [True, False, True, False]


def test_week_starts_on_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 10),), (dt.date(2024, 3, 11),), (dt.date(2024, 3, 17),)], "d date")
    got = [r[0] for r in df.select(week_start("d")).collect()]
    assert got == [dt.date(2024, 3, 4), dt.date(2024, 3, 11), dt.date(2024, 3, 11)]


def test_numbers_with_a_type_suffix_are_not_numbers(spark):
    rows = spark.createDataFrame([("45.0",), ("45d",), ("45f",), (" 7 ",), ("1e2",), ("",), (None,)], "v string")
    assert [r[0] for r in rows.select(parse_whole_number("v")).collect()] == [45, None, None, 7, 100, None, None]


def test_words_are_capitalised_after_any_white_space(spark):
    rows = spark.createDataFrame([("são\tluiz",), (" VILA  nova\nalta ",), ("",), (None,)], "v string")
    assert [r[0] for r in rows.select(title_words("v")).collect()] == ["São\tLuiz", "Vila  Nova\nAlta", "", None]
