"""Place names: the city gazetteer, geocoder stopwords, place tokens, and geocoder queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kvartal.functions.text import TOKEN, casefold, let, strip_ws

# City gazetteer: (spelling, canonical city) in match-priority order; Uzbek, Russian and English
# spellings as plain lower-case substrings.
CITY_SPELLINGS: list[tuple[str, str]] = [
    ("tashkent", "Tashkent"),
    ("toshkent", "Tashkent"),
    ("ташкент", "Tashkent"),
    ("samarkand", "Samarkand"),
    ("samarqand", "Samarkand"),
    ("самарканд", "Samarkand"),
    ("bukhara", "Bukhara"),
    ("buxoro", "Bukhara"),
    ("бухара", "Bukhara"),
    ("andijan", "Andijan"),
    ("andijon", "Andijan"),
    ("андижан", "Andijan"),
    ("namangan", "Namangan"),
    ("fergana", "Fergana"),
    ("fargona", "Fergana"),
    ("farg'ona", "Fergana"),
    ("фаргана", "Fergana"),
    ("qarshi", "Qarshi"),
    ("karshi", "Qarshi"),
    ("қарши", "Qarshi"),
    ("jizzakh", "Jizzakh"),
    ("jizzax", "Jizzakh"),
    ("gulistan", "Gulistan"),
    ("guliston", "Gulistan"),
    ("термез", "Termez"),
    ("termez", "Termez"),
    ("nukus", "Nukus"),
    ("ургенч", "Urgench"),
    ("urgench", "Urgench"),
    ("urganch", "Urgench"),
    ("navoi", "Navoi"),
    ("navoiy", "Navoi"),
    ("xiva", "Khiva"),
    ("khiva", "Khiva"),
]
DEFAULT_CITY = "Tashkent"

# Words too generic to tell two places apart: country, big-city and listing words.
PLACE_STOPWORDS: list[str] = [
    "uzbekistan", "o", "ozbekiston", "o'zbekiston", "tashkent", "toshkent", "samarkand",
    "samarqand", "bukhara", "buxoro", "apartment", "kvartira", "квартира", "uy", "дом",
    "house", "sale", "rent", "xonali", "комнат", "комната", "room",
]
MIN_TOKEN_LENGTH = 3

# Characters that separate token parts: hyphen, apostrophe, backtick, modifier-letter apostrophe.
TOKEN_SEPARATORS = "-'`ʼ"

COUNTRY = "Uzbekistan"
COUNTRY_SPELLINGS = ["uzbekistan", "o'zbekiston"]


def _gazetteer() -> Column:
    return F.array(*[F.struct(F.lit(s).alias("spelling"), F.lit(c).alias("city")) for s, c in CITY_SPELLINGS])


def _city_in(text: Column) -> Column:
    def first(folded: Column) -> Column:
        hits = F.filter(_gazetteer(), lambda g: F.contains(folded, g["spelling"]))
        return F.get(hits, F.lit(0))["city"]

    return F.when(text != "", let(casefold(text), first))


def city_of(address: Column, title: Column) -> Column:
    """City named in the address, else in the title (gazetteer order wins), else the default."""
    return F.coalesce(_city_in(address), _city_in(title), F.lit(DEFAULT_CITY))


def geocode_query(address: Column, title: Column) -> Column:
    """Geocoder search text: base text, then city and country unless the base already names them."""
    base_src = F.when(address.isNotNull() & (address != ""), address).otherwise(title)
    return let(F.struct(strip_ws(base_src).alias("base"), city_of(address, title).alias("city")), lambda q: (
        let(casefold(q["base"]), lambda folded: _query(q["base"], folded, q["city"]))))


def _query(base: Column, folded: Column, city: Column) -> Column:
    with_city = F.when(F.contains(folded, casefold(city)), base).otherwise(F.concat(base, F.lit(", "), city))
    has_country = F.lit(False)
    for s in COUNTRY_SPELLINGS:
        has_country = has_country | F.contains(folded, F.lit(s))
    query = F.when(has_country, with_city).otherwise(F.concat(with_city, F.lit(", " + COUNTRY)))
    return F.when(base.isNotNull() & (base != ""), query)


def place_tokens(text: Column) -> Column:
    """Distinct significant tokens of a text, sorted; stopwords and short tokens dropped."""
    folded = F.translate(casefold(text), TOKEN_SEPARATORS, " " * len(TOKEN_SEPARATORS))
    long_enough = F.regexp_extract_all(folded, F.lit(f"{TOKEN[:-1]}{{{MIN_TOKEN_LENGTH},}}"), 0)
    stop = F.array(*[F.lit(w) for w in PLACE_STOPWORDS])
    return F.when(text.isNotNull(), F.sort_array(F.array_except(long_enough, stop)))
