"""Free-text cleaning of ingested offers: prices, currencies, areas and addresses.

All rules are native column expressions (regexes with Unicode flags, higher-order functions
over the parameter array), so cleaning is one narrow projection with no shuffle and no Python
in the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvartal.functions.numbers import parse_separated_number, plain_float_text
from kvartal.functions.text import M2, NUMBER_U, SOTIX, THOUSAND, USD, UZS, first_match, let, strip_ws

SOURCE = "olx"
# Crawl settings used when a crawl has no settings row.
DEFAULT_PROPERTY_TYPE = "apartment"
DEFAULT_STATUS = "active"
# Parameter-name fragments that mark an address parameter (Russian, Uzbek, English).
ADDRESS_NAME_MARKERS = ["располож", "местополож", "адрес", "manzil", "address", "location"]
# Plausible living-area bounds, in square metres, for the apartment fallback.
MIN_FALLBACK_M2 = 10.0
MAX_FALLBACK_M2 = 500.0
LAND_TYPES = ["house", "land"]


def with_normalized_price(df: DataFrame, price_text: Column, currency_text: Column,
                          amount: str = "amount", currency: str = "currency") -> DataFrame:
    """Add (amount, currency) from free-text price and currency, staging the shared inputs as
    columns so each rule reads a column instead of re-evaluating the text expression."""
    staged = (df.withColumn("_pt", price_text).withColumn("_ct", currency_text)
                .withColumn("_full", F.lower(F.concat(F.col("_pt"), F.lit(" "), F.col("_ct"))))
                .withColumn("_num", first_match(F.col("_pt"), NUMBER_U, 0)))
    number = parse_separated_number(F.col("_num"))
    full = F.col("_full")
    return (staged
            .withColumn(currency, F.when(full.rlike(USD), F.lit("USD")).when(full.rlike(UZS), F.lit("UZS")))
            .withColumn(amount, F.when((F.col("_pt") != "") & F.col("_pt").isNotNull(),
                                       F.when(full.rlike(THOUSAND), number * 1000).otherwise(number)))
            .drop("_pt", "_ct", "_full", "_num"))


def price_in_uzs(amount: Column, currency: Column, usd_rate: Column) -> Column:
    """UZS amounts as they are; USD times the configured rate when one is set; else NULL."""
    return (F.when(currency == "UZS", amount)
            .when((currency == "USD") & usd_rate.isNotNull(), amount * usd_rate))


def area_text(title: Column, params: Column) -> Column:
    """Title and every non-NULL parameter value, space-joined and stripped."""
    return strip_ws(F.concat_ws(" ", title, F.filter(params["value"], lambda v: v.isNotNull())))


def property_kind(property_type: Column) -> Column:
    return F.lower(strip_ws(property_type))


def land_area(text: Column, kind: Column) -> Column:
    """Sotix from the first land-area unit match, for houses and land only."""
    return F.when(kind.isin(*LAND_TYPES), parse_separated_number(first_match(text, SOTIX, 1)))


def unit_area(text: Column) -> tuple[Column, Column]:
    """(m² from the first square-metre unit match, whether any unit matched)."""
    m2 = first_match(text, M2, 1)
    return parse_separated_number(m2), m2.isNotNull()


def fallback_area(text: Column) -> Column:
    """Largest number in the text within the plausible living-area bounds."""
    numbers = F.transform(F.regexp_extract_all(text, F.lit(NUMBER_U), 0), parse_separated_number)
    return F.array_max(F.filter(numbers, lambda n: (n >= MIN_FALLBACK_M2) & (n <= MAX_FALLBACK_M2)))


def living_area(text: Column, kind: Column) -> Column:
    """Unit-marked m², else (apartments only, and only when no unit matched) the fallback."""
    return let(first_match(text, M2, 1), lambda m2: (
        F.when(m2.isNotNull(), parse_separated_number(m2)).when(kind == "apartment", fallback_area(text))))


def address_from_params(params: Column) -> Column:
    """Stripped value of the first address-like parameter with a non-empty value."""
    def is_address(p: Column) -> Column:
        return p["value"].isNotNull() & (p["value"] != "") & F.coalesce(F.lower(p["name"]).rlike("|".join(ADDRESS_NAME_MARKERS)), F.lit(False))
    return strip_ws(F.get(F.filter(params, is_address), F.lit(0))["value"])


def with_settings(offers: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Attach each crawl's settings (defaults when the crawl has no settings row)."""
    runs = crawl_runs.select("crawl_id", "started_at",
                             F.col("property_type").alias("_type"),
                             F.col("default_status").alias("_status"),
                             F.col("usd_to_uzs_rate").alias("_rate"))
    return (offers.join(runs, "crawl_id", "left")
            .withColumn("_type", F.coalesce("_type", F.lit(DEFAULT_PROPERTY_TYPE)))
            .withColumn("_status", F.coalesce("_status", F.lit(DEFAULT_STATUS))))


def clean_offers(offers: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """The clean listing columns for every ingested offer, keeping crawl position columns.

    The numeric price goes back through the free-text rules, as text in shortest round-trip
    form, so amounts like 12.345 read as 12345, exactly like a price typed by a seller.
    """
    df = with_settings(offers, crawl_runs)
    price_text = F.coalesce(plain_float_text(F.col("price_value")), F.lit(""))
    currency_text = F.coalesce(F.col("price_currency"), F.lit(""))
    df = with_normalized_price(df, price_text, currency_text, "price_original", "currency_original")
    df = (df.withColumn("_text", area_text(F.col("title"), F.col("params")))
            .withColumn("_kind", property_kind(F.col("_type"))))
    return df.select(
        "crawl_id", "page", "pos", "fetched_at", "started_at", "id",
        F.lit(SOURCE).alias("source"),
        F.col("id").cast("string").alias("source_id"),
        F.col("_type").alias("property_type"),
        "title", "price_original", "currency_original",
        price_in_uzs(F.col("price_original"), F.col("currency_original"), F.col("_rate")).alias("price_uzs_normalized"),
        land_area(F.col("_text"), F.col("_kind")).alias("land_area_sotix"),
        living_area(F.col("_text"), F.col("_kind")).alias("living_area_m2"),
        address_from_params(F.col("params")).alias("address_raw"),
        F.col("_status").alias("status"),
    )


CLEAN_COLUMNS = ["source", "source_id", "property_type", "title", "price_original", "currency_original",
                 "price_uzs_normalized", "land_area_sotix", "living_area_m2", "address_raw", "status"]


def to_decimal(x: Column, precision: int, scale: int) -> Column:
    """Double to decimal, rounded half away from zero; NaN, infinities and overflow give NULL."""
    return F.when(~F.isnan(x), x.try_cast(f"decimal({precision},{scale})"))


def store_listings(clean: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean rows in the table's insert order and types (plus any ``extra`` pass-through columns)."""
    return clean.select(
        "crawl_id", "source", "source_id", "property_type", "title",
        to_decimal(F.col("price_original"), 18, 2).alias("price_original"),
        "currency_original",
        to_decimal(F.col("price_uzs_normalized"), 18, 2).alias("price_uzs_normalized"),
        to_decimal(F.col("land_area_sotix"), 12, 2).alias("land_area_sotix"),
        to_decimal(F.col("living_area_m2"), 12, 2).alias("living_area_m2"),
        "address_raw", "status", *extra,
    )
