"""Daily currency rates: one rate per currency and day, gap filling, and as-of conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvartal.functions.text import strip_ws
from kvartal.operators.common import utc


def dedupe_rates(rates: DataFrame) -> DataFrame:
    """One row per (normalised currency, day): latest publication, ties to the greatest id."""
    code = F.upper(strip_ws(F.col("currency_code")))
    pick = F.max(F.struct("created_at", "id", "rate_to_uzs")).alias("r")
    return (rates.withColumn("currency_code", code)
            .groupBy("currency_code", "rate_date").agg(pick)
            .select("currency_code", "rate_date", F.col("r.rate_to_uzs").alias("rate_to_uzs"), F.col("r.id").alias("id")))


def fill_daily(deduped: DataFrame) -> DataFrame:
    """Every calendar day between a currency's first and last rate, last rate carried forward.

    Each published day expands to itself and the unpublished days up to the next published day,
    so no day is ever looked up. The window runs over one row per currency and day, which is
    bounded by the calendar, not by the data volume. ``published_date`` names the day whose
    rate is carried.
    """
    w = Window.partitionBy("currency_code").orderBy("rate_date")
    nxt = F.lead("rate_date").over(w)
    spans = deduped.select("currency_code", "rate_date", "rate_to_uzs",
                           F.coalesce(F.date_sub(nxt, 1), F.col("rate_date")).alias("_until"))
    days = spans.select("currency_code", F.col("rate_date").alias("published_date"), "rate_to_uzs",
                        F.explode(F.sequence("rate_date", "_until")).alias("rate_date"))
    return days.select("currency_code", "rate_date", "rate_to_uzs",
                       (F.col("rate_date") != F.col("published_date")).alias("filled"), "published_date")


def convert_asof(clean: DataFrame, rates: DataFrame) -> DataFrame:
    """USD prices in UZS at the rate in force on the day the offer was seen.

    Days after the last published USD rate use that last rate (the filled calendar is clamped to
    its end); days before the first rate have none. The calendar has one row per day, so the
    equi-join on the day is broadcast by size.
    """
    usd = fill_daily(dedupe_rates(rates).where(F.col("currency_code") == "USD"))
    last_day = usd.select(F.max("rate_date")).scalar()
    cal = usd.select(F.col("rate_date").alias("_day"), F.col("published_date").alias("_pub"),
                     F.col("rate_to_uzs").cast("double").alias("_rate"))
    seen = clean.withColumn("seen_date", F.to_date(utc("fetched_at")))
    key = F.when(F.col("currency_original") == "USD", F.least(F.col("seen_date"), last_day))
    j = seen.withColumn("_day", key).join(cal, "_day", "left")
    usd_row = F.col("currency_original") == "USD"
    uzs_row = F.col("currency_original") == "UZS"
    return j.select(
        "crawl_id", "source_id", "seen_date",
        F.when(usd_row, F.col("_pub")).alias("rate_date"),
        F.when(usd_row, F.col("_rate")).alias("rate"),
        F.when(usd_row, F.col("price_original") * F.col("_rate"))
         .when(uzs_row, F.col("price_original")).alias("price_uzs"),
    )


# Reference statement of the one-rate-per-currency-and-day rule.
DEDUPED_RATES_SQL = """
SELECT currency_code, rate_date, arg_max(rate_to_uzs, (created_at, id)) AS rate_to_uzs,
       arg_max(id, (created_at, id)) AS id
FROM (SELECT upper(trim(currency_code, ' \t\n\r')) AS currency_code, rate_date, rate_to_uzs, id, created_at
      FROM exchange_rates)
GROUP BY currency_code, rate_date
"""
