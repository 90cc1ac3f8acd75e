"""Cell cleaning, name normalisation, sort codes and the amount readings."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderloom.functions.amounts import copy_amount, parse_amount
from orderloom.functions.text import clean, clean_name, sort_code


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["o"] for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_clean_strips_unicode_space_and_blanks_missing(spark):
    values = ["  a b  ", "　홍길동 ", "\tx\n", None, "", "nan", " nan ", "nano", "  "]
    assert _one_col(spark, values, clean) == ["a b", "홍길동", "x", "", "", "", "", "nano", ""]


def test_clean_name_ascii_examples(spark):
    values = ["  Red  & Blue! ", "사과 Box", None, "Tea　　Set [특가] 2kg", "ÀBC", "🍎"]
    assert _one_col(spark, values, clean_name) == ["red  blue", "box", "", "tea set  2kg", "bc", ""]


def test_clean_name_keeps_hangul(spark):
    values = ["사과 Box!", "  [특가] 국산 들기름 20개입 ", "ㄱㄴ 자모", None]
    got = _one_col(spark, values, lambda c: clean_name(c, keep_hangul=True))
    assert got == ["사과 box", "특가 국산 들기름 20개입", "자모", ""]


def test_sort_code_first_character_per_item(spark):
    values = ["사과 1kg\n[특가] 배\nApple", "\n\n!!\n감", None, ""]
    assert _one_col(spark, values, sort_code) == ["사특A", "감", "", ""]


def test_parse_amount_rule(spark):
    values = ["1,234", "-5", "12.0", "12.5", "abc", "", "+7", "-", "합계", "1,000.00", "99999999999999999999"]
    assert _one_col(spark, values, parse_amount) == [1234, -5, 12, None, None, 0, 7, None, None, 1000, None]


def test_copy_amount_keeps_decimals(spark):
    values = ["1539.12", "1,504.1399", "", "-", "12", "x1"]
    got = [None if v is None else float(v) for v in _one_col(spark, values, copy_amount)]
    assert got == [1539.12, 1504.1399, None, None, 12.0, None]
