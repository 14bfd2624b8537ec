"""Locating listings by others whose address has nearly the same words.

Rare words tell more than common ones: a word weighs ln(N / n) if n of N listings have it. Two addresses
are as similar as the weight of the words they share is to the weight of the words either has. Listings with
the same words in the same city are compared once, as one address.

Pairs are found by their rarest words. With an address's words from rare to common, the first word that two
addresses share comes before the last 80 % of the weight in both, if their similarity reaches 0.8. So only
those first words are joined, and no pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvartal.functions.places import city_of
from kvartal.functions.text import full_casefold
from kvartal.operators.geocode import is_candidate
from kvartal.sources.sinks import new_path, write_table

LEAST_SIMILARITY = 0.8
#: Differences in similarity up to this are none.
TOLERANCE = 1e-9
APOSTROPHES = "'`ʻʼ‘’"
#: The most common words, whose weights go to every task; the others are joined.
COMMON_WORDS = 100_000
ADDRESS = ["city", "address"]


def address_words(text: Column) -> Column:
    """Distinct words of an address, sorted."""
    plain = F.translate(full_casefold(text), APOSTROPHES, "")
    return F.array_sort(F.array_distinct(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+"), 0)))


def _weighted(words: DataFrame, listings: DataFrame) -> DataFrame:
    """``words`` with the weight of each ``word`` among all listings."""
    every = listings.select(address_words(F.col("address_raw")).alias("words")).where(F.size("words") > 0)
    total = every.select(F.count("*")).scalar()
    weights = write_table(every.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
                          .withColumn("weight", F.log(total / F.col("n"))), new_path(listings.sparkSession, "word_weights"))
    common = F.broadcast(write_table(weights.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).select("word", "weight"), new_path(listings.sparkSession, "common_words")))
    rare = words.join(common, "word", "left_anti").join(weights.select("word", "weight"), "word")
    return words.join(common, "word").unionByName(rare)


def addresses(listings: DataFrame) -> DataFrame:
    """One row per city and set of words: whether a listing there lacks its place, and the located one with the smallest id."""
    located = F.col("location.lon").isNotNull() & F.col("location.lat").isNotNull()
    rows = (listings.withColumn("asked", is_candidate(listings)).withColumn("known", F.when(located, F.struct("id", "location", "district")))
            .where("asked or known is not null").select(*keyed(listings), "asked", "known").where("address != ''"))
    return rows.groupBy(*ADDRESS).agg(F.max("asked").alias("asked"), F.min_by("known", F.col("known.id")).alias("known"))


def keyed(listings: DataFrame) -> list[Column]:
    """The city and the words, as text, that listings of the same address share."""
    return [city_of(F.col("address_raw"), F.col("title")).alias("city"), F.array_join(address_words(F.col("address_raw")), " ").alias("address")]


def matches(listings: DataFrame) -> DataFrame:
    """The most similar known address of each that is asked for, where one is similar enough."""
    spark = listings.sparkSession
    places = write_table(addresses(listings), new_path(spark, "addresses"))
    words = _weighted(places.select(*ADDRESS, F.explode(F.split("address", " ")).alias("word")), listings)
    own = Window.partitionBy(*ADDRESS)  # the words of one address
    before = F.sum("weight").over(own.orderBy(F.desc("weight"), "word").rowsBetween(Window.unboundedPreceding, -1))
    ranked = words.withColumns({"before": F.coalesce(before, F.lit(0.0)), "total": F.sum("weight").over(own)}).where("total > 0")
    telling = F.col("before") <= (1 - LEAST_SIMILARITY) * F.col("total") + TOLERANCE * (1 + F.col("total"))
    sets = ranked.groupBy(*ADDRESS, "total").agg(F.collect_list(F.struct("word", "weight")).alias("words"), F.collect_list(F.when(telling, F.col("word"))).alias("first"))
    sets = write_table(sets.join(places, ADDRESS), new_path(spark, "address_words"))

    asked = sets.where("asked").select(*ADDRESS, "total", "words", "first", F.explode("first").alias("word"))
    known = sets.where("known is not null").select(
        "city", F.col("known.id").alias("match_id"), F.col("total").alias("k_total"), F.col("words").alias("k_words"), F.col("first").alias("k_first"), F.explode("first").alias("word"))
    light, slack = F.least("total", "k_total"), LEAST_SIMILARITY - TOLERANCE
    pairs = (asked.join(known, ["city", "word"]).where(light >= slack * F.greatest("total", "k_total"))
             .where(F.array_min(F.array_intersect("first", "k_first")) == F.col("word")))  # once, however many first words they share
    shared = F.aggregate(F.array_intersect("words", "k_words"), F.lit(0.0), lambda s, w: s + w["weight"])
    similar = write_table(pairs.withColumn("shared", shared).select(*ADDRESS, "match_id", (F.col("shared") / (F.col("total") + F.col("k_total") - F.col("shared"))).alias("similarity"))
                          .where(F.col("similarity") >= slack), new_path(spark, "similar_addresses"))
    best = similar.groupBy(*ADDRESS).agg(F.max("similarity").alias("best"))
    chosen = (similar.join(best, ADDRESS).where(F.col("similarity") >= F.col("best") - TOLERANCE)
              .groupBy(*ADDRESS).agg(F.min(F.struct("match_id", "similarity")).alias("m")).select(*ADDRESS, "m.*"))
    places_of = places.where("known is not null").select(F.col("known.id").alias("match_id"), F.col("known.location").alias("_location"), F.col("known.district").alias("_district"))
    return chosen.join(places_of.dropDuplicates(["match_id"]), "match_id")


def located(listings: DataFrame, run_ts: Column) -> DataFrame:
    """All listings, those that a known address locates updated; ``match_id`` and ``similarity`` tell by which (else NULL).

    ``matched_district`` is the district of the matched listing.
    """
    columns, asks = listings.columns, is_candidate(listings)
    found = write_table(matches(listings), new_path(listings.sparkSession, "located_addresses"))
    pending = listings.where(asks).select("*", *[c.alias(f"_{n}") for n, c in zip(ADDRESS, keyed(listings), strict=True)])
    joined = pending.join(found.withColumnsRenamed({c: f"_{c}" for c in ADDRESS}), [f"_{c}" for c in ADDRESS], "left")
    hit = F.col("match_id").isNotNull()
    new = {"location": F.col("_location"), "district": F.coalesce("_district", "district"), "geocode_status": F.lit("geocoded"),
           "nearest_metro_meters": F.lit(None).cast("int"), "updated_at": run_ts}
    updated = joined.withColumns({c: F.when(hit, value).otherwise(F.col(c)) for c, value in new.items()})
    return listings.where(~asks).unionByName(updated.select(*columns, "match_id", "similarity", F.col("_district").alias("matched_district")), allowMissingColumns=True)
