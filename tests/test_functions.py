from pyspark.sql import functions as F

from keyflow.functions import contains_literal, trimmed_utf16_length, upper_full, wrap_int32


def test_upper_full_case_mapping(spark):
    df = spark.createDataFrame([("straße1",), ("ﬁx ﬂy",), ("ı",), (None,)], "v string")
    got = [r.u for r in df.select(upper_full("v").alias("u")).collect()]
    assert got == ["STRASSE1", "FIX FLY", "I", None]


def test_contains_literal_has_no_pattern_meaning(spark):
    df = spark.createDataFrame([("a.1",), ("a%1",), ("x",), (None,)], "v string")
    got = [r.c for r in df.select(contains_literal("v", "%1").alias("c")).collect()]
    assert got == [False, True, False, None]
    empty = [r.c for r in df.select(contains_literal("v", "").alias("c")).collect()]
    assert empty == [True, True, True, None]


def test_trimmed_utf16_length(spark):
    # Control characters at the ends are trimmed; U+00A0, U+0085 and U+2028 stay;
    # an astral character counts two code units.
    cases = [
        (" ab ", 2),
        ("\t c\r\n", 1),
        ("\U0001F600", 2),
        ("\u00a0a\u00a0", 3),
        ("", 0),
        (None, 0),
        ("\x00\x1fz\x0b", 1),
        ("a\u0085", 2),
        (" b", 2),
        ("\u200b", 1),
    ]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v string")
    got = [r.n for r in df.select(trimmed_utf16_length("v").alias("n")).collect()]
    assert got == [n for _, n in cases]


def test_wrap_int32(spark):
    df = spark.createDataFrame([(2147483647,), (2147483648,), (4294967296 + 5,), (0,)], "s long")
    got = [r.w for r in df.select(wrap_int32("s").alias("w")).collect()]
    assert got == [2147483647, -2147483648, 5, 0]
    assert df.select(wrap_int32(F.col("s")).alias("w")).schema["w"].dataType.simpleString() == "int"


def test_upper_full_ignores_the_jvm_locale(spark):
    # Dotted and dotless i must map as in the root locale on any machine.
    df = spark.createDataFrame([("istanbul ı",)], "v string")
    assert df.select(upper_full("v").alias("u")).collect()[0].u == "ISTANBUL I"
    assert df.select(upper_full("v").alias("u")).schema["u"].dataType.simpleString() == "string"
