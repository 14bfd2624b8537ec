"""Free-text rules on small literal inputs: numbers, prices, areas, tokens and queries."""

import pytest
from pyspark.sql import functions as F

from kvartal.functions.numbers import parse_separated_number, plain_float_text, python_float_text
from kvartal.functions.places import city_of, geocode_query, place_tokens
from kvartal.operators import cleaning

def _areas(spark, *cases):
    """(land, living) area of each (text, property type)."""
    kind = cleaning.property_kind(F.col("kind"))
    rows = spark.createDataFrame([(i, *c) for i, c in enumerate(cases)], "i int, text string, kind string")
    found = rows.select("i", cleaning.land_area(F.col("text"), kind), cleaning.living_area(F.col("text"), kind)).orderBy("i").collect()
    return [tuple(r)[1:] for r in found]


def _prices(spark, *cases):
    """(amount, currency) of each (price text, currency text)."""
    rows = spark.createDataFrame([(i, *c) for i, c in enumerate(cases)], "i int, price string, money string")
    found = cleaning.with_normalized_price(rows, F.col("price"), F.col("money")).orderBy("i").collect()
    return [(r.amount, r.currency) for r in found]


def test_bounds_of_areas_without_a_unit(spark):
    texts = ["9,99 | 10", "500 | 501", "9 | 501", "", "77 | 78,5 | 12"]
    assert [living for _, living in _areas(spark, *[(t, "apartment") for t in texts])] == [10, 500, None, None, 78.5]
    assert _areas(spark, ("77", "house"), ("77", None)) == [(None, None)] * 2


def test_units_of_areas(spark):
    words = ["sotix", "SOTKA", "sot", "сотка", "Соток", "сотки"]
    assert _areas(spark, *[(f"yer: 7{w}", " Land ") for w in words]) == [(7, None)] * 6
    assert _areas(spark, *[(f"yer: 7{w}", "apartment") for w in words]) == [(None, None)] * 6
    metres = ["kv m", "KV.M", "кв.м", "кв м", "m2", "М2"]
    assert _areas(spark, *[(f"11 {w}, 33 {w}", "office") for w in metres]) == [(None, 11)] * 6
    # A unit after an unreadable number still counts as a unit, so no other number steps in.
    assert _areas(spark, ("40, 1.2.3 m2", "apartment")) == [(None, None)]


def test_currencies(spark):
    signs = {"USD": ["$", "у.е.", "уе", "usd", "ye", "5 usd sum"], "UZS": ["sum", "so'm", "som", "so’m", "сум", "uzs"], None: ["", "rub", "usdt"]}
    for currency, texts in signs.items():
        assert _prices(spark, *[("8", t) for t in texts]) == [(8, currency)] * len(texts)


def test_thousands_and_missing_amounts(spark):
    assert _prices(spark, ("31", "ming so'm"), ("31 ТЫС", "uzs"), ("31ming", ""), ("ming", "usd"), ("", "31 usd")) == [
        (31000, "UZS"), (31000, "UZS"), (31, None), (None, "USD"), (None, "USD")]


@pytest.mark.parametrize("thousands,decimal", [(".", ","), (",", ".")])
def test_separated_numbers(spark, thousands, decimal):
    """A mark stands for thousands or decimals by the digits after it and by the marks beside it."""
    t, d = thousands, decimal
    cases = {f"7{t}000{t}111{d}5": 7000111.5, f"9{d}000": 9000, f"9{d}00": 9, f"9{d}0000": 9, f"{d}8": 0.8, f"8{d}": 8,
             f"6{d}1{t}2{d}3": None, f"3{t}3{t}3": None, f"{t}{d}": None, "no digits": None, "~ 4 4 ~": 44}
    rows = spark.createDataFrame([(c,) for c in cases], "c string").select("c", parse_separated_number(F.col("c"))).collect()
    assert {c: n for c, n in rows} == cases


def test_float_text(spark):
    values = [625000000.0, 12.345, 1e-05, 0.001, 1e16, 1.5, 0.0, -2.0, 123456789.123, 1e22, 2.5e-7]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", python_float_text(F.col("x")).alias("py"), plain_float_text(F.col("x")).alias("plain")).collect()
    for r in rows:
        assert r.py == repr(r.x), (r.x, r.py)
        assert float(r.plain) == r.x and "e" not in r.plain.lower(), (r.x, r.plain)


def test_tokens_and_queries(spark):
    df = spark.createDataFrame([
        ("Chilonzor 5", "3 xonali kvartira"),
        (None, "Uy Andijon shahrida"),
        ("  ", "Samarqand, O'zbekiston"),
    ], "address string, title string")
    rows = df.select(geocode_query(F.col("address"), F.col("title")).alias("q"),
                     city_of(F.col("address"), F.col("title")).alias("city")).collect()
    assert rows[0].q == "Chilonzor 5, Tashkent, Uzbekistan"
    assert rows[1].city == "Andijan" and rows[1].q == "Uy Andijon shahrida, Andijan, Uzbekistan"
    assert rows[2].q is None
    toks = spark.createDataFrame([("Chilonzor 5, Chilonzor tumani, Tashkent, O'zbekiston",)], "t string") \
        .select(place_tokens(F.col("t"))).first()[0]
    assert toks == ["chilonzor", "tumani", "zbekiston"]
