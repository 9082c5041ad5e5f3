"""String rules on hand-made rows, including blank look-alikes and NULLs."""

from __future__ import annotations

from pyspark.sql import functions as F

from premises.functions import text


def _one(spark, expr, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_strip_removes_unicode_white_space(spark):
    rows = [("\t a b  ",), ("  ",), (None,), ("x ",)]
    assert _one(spark, text.strip("s"), rows, "s string") == ["a b", "", None, "x"]


def test_strip_looks_at_the_ends_only(spark):
    df = spark.createDataFrame([(c + "a" + c + "b" + c * 2,) for c in text.WHITE_SPACE + "_\u200b"], "s string")
    stripped = df.select("s", text.strip("s").alias("v"))
    assert stripped.where(F.col("v") != F.regexp_replace("s", r"(?U)^\s+|\s+$", "")).count() == 0
    assert stripped.where(F.length("v") == 3).count() == len(text.WHITE_SPACE)
    assert "regexp" not in stripped._jdf.queryExecution().executedPlan().toString()


def test_unit_label_blank_forms_and_double_spaces(spark):
    rows = [("STE", "4"), (None, "None"), (" ", ""), ("APT", None), ("UNIT", "  5"), ("BLDG", "A     B")]
    got = _one(spark, text.unit_label("t", "i"), rows, "t string, i string")
    # Two passes of halving: 3 spaces become 1, 5 spaces become 2.
    assert got == ["STE 4", "", "", "APT", "UNIT 5", "BLDG A  B"]


def test_street_label_rules(spark):
    rows = [
        ("123 N STEWART ST STE 4", "STE"),  # unit type cut as a substring, first occurrence
        ("12 MAIN ST #5", None),
        ("7 O'BRIEN AVE", "None"),
        ("NOSPACE", None),
        (None, None),
        ("9  ELM ST  APT 2", "APT"),
    ]
    got = _one(spark, text.street_label("a", "t"), rows, "a string, t string")
    assert got == ["N", "MAIN ST", "OBRIEN AVE", None, None, "ELM ST"]


def test_street_label_whole_word(spark):
    rows = [("123 N STEWART ST STE 4", "STE")]
    got = _one(spark, text.street_label("a", "t", whole_word=True), rows, "a string, t string")
    assert got == ["N STEWART ST"]


def test_strip_parenthetical_cuts_at_last_paren(spark):
    rows = [("A (B) (C)",), ("SALT LAKE CITY (SLC)",), ("PLAIN ",), (None,)]
    assert _one(spark, text.strip_parenthetical("s"), rows, "s string") == ["A (B)", "SALT LAKE CITY", "PLAIN", None]


def test_address_id(spark):
    rows = [("c", "12", "STE 4"), ("c", "12", ""), ("c", None, ""), ("c", "12", "A B")]
    got = _one(spark, text.address_id("c", "n", "u"), rows, "c string, n string, u string")
    assert got == ["c_12_STE_4", "c_12", "c", "c_12_A_B"]


def test_keys_trim_edge_characters(spark):
    rows = [("\"123 MAIN ST, (REAR)\"",), ("'O'NEIL RD',",), (None,)]
    got = _one(spark, text.license_address_key("s"), rows, "s string")
    assert got == ["123 MAIN ST, (REAR", "ONEIL RD", None]


def test_address_city_key_skips_null_parts(spark):
    rows = [("1 A ST", "TOWN"), ("1 A ST", None), (None, None), ("(1  A ST", "TOWN,")]
    got = _one(spark, text.address_city_key(F.col("a"), F.col("c")), rows, "a string, c string")
    assert got == ["1 A ST TOWN", "1 A ST", None, "1 A ST TOWN"]


def test_blank_sets(spark):
    rows = [(None,), ("",), (" ",), ("None",), ("no",), ("x",)]
    assert _one(spark, text.to_yes_no("s"), rows, "s string") == ["no", "no", "no", "yes", "yes", "yes"]
    assert _one(spark, text.is_blank("s", text.BLANK_LICENSE_FLAG), rows, "s string") == [True] * 5 + [False]


def test_code_prefix(spark):
    rows = [(" br12345",), ("X",), (None,)]
    assert _one(spark, text.code_prefix("s"), rows, "s string") == ["BR", "X", None]


def test_normalize_strings_keeps_other_types(spark):
    df = spark.createDataFrame([(" a\t", 1, None)], "s string, n int, t string")
    assert text.normalize_strings(df, upper=True).collect()[0] == (("A", 1, None))
