"""Geocoding pending listings from landed geocoder answers.

Each pending listing gets a search text (address or title, city, country). Its answer is the
latest landed geocoder response for exactly that text. Only the first hit of an answer counts,
and it is accepted only behind a confidence gate (country, importance and a shared place
token); misses are recorded so they are not retried, and failed or missing answers leave the
listing pending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvartal.functions import json as J
from kvartal.functions.numbers import read_float_text
from kvartal.functions.places import city_of, geocode_query, place_tokens
from kvartal.functions.text import strip_ws
from kvartal.operators.common import is_2xx, latest_per_key

MIN_IMPORTANCE = 0.05
COUNTRY_CODE = "uz"
# Address parts that name a district, most specific first.
DISTRICT_PARTS = ["city_district", "suburb", "borough", "county", "town", "city"]
#: What is read of a hit.
HIT_FIELDS = ["lon", "lat", "importance", "display_name", "address"]


def read_number(v: Column) -> Column:
    """A JSON number, or text readable as a decimal number, as a double."""
    return J.by_kind(v, lambda v, kind: (
        F.when(kind.isin("integer", "number"), F.try_variant_get(v, "$", "double"))
        .when(kind == "string", read_float_text(F.try_variant_get(v, "$", "string")))))


def geocoder_answers(responses: DataFrame) -> DataFrame:
    """One answer per query text: outcome failed / miss / hit, the first hit's point and what else is read of it.

    The answer is the latest response; differing responses tied on that time, a status outside
    2xx or a body that is not JSON make it 'failed'. A body that is not a non-empty list, a first
    element that is not an object, or a point that does not read as numbers is a 'miss'.
    """
    latest = latest_per_key(responses, ["query_text"], "requested_at", ["http_status", "body"])
    usable = ~F.col("tied") & is_2xx(F.col("http_status"))
    parsed = latest.select("query_text", F.when(usable, J.parse(F.col("body"))).alias("_v"))
    first = parsed.select("query_text", F.col("_v").isNull().alias("_failed"), J.fields(F.try_variant_get("_v", "$[0]", "variant"), HIT_FIELDS).alias("_f"))
    read = first.select("*", read_number(F.col("_f.lon")).alias("_lon"), read_number(F.col("_f.lat")).alias("_lat"))
    miss = F.col("_lon").isNull() | F.col("_lat").isNull()
    outcome = F.when(F.col("_failed"), F.lit("failed")).when(miss, F.lit("miss")).otherwise(F.lit("hit"))
    hit = F.struct("_f.importance", J.as_string(F.col("_f.display_name")).alias("display_name"),
                   J.fields(F.col("_f.address"), [*DISTRICT_PARTS, "country_code"]).alias("address"))
    return read.select("query_text", outcome.alias("outcome"), F.when(~miss, F.col("_lon")).alias("lon"),
                       F.when(~miss, F.col("_lat")).alias("lat"), F.when(~miss, hit).alias("hit"))


def hit_district(hit: Column) -> Column:
    """First non-blank string among the address parts, trimmed."""
    return F.coalesce(*[F.nullif(strip_ws(J.as_string(hit["address"][k])), F.lit("")) for k in DISTRICT_PARTS])


def hit_accepted(query_text: Column, hit: Column) -> Column:
    """Confidence gate on the first hit: address object, country, importance, token overlap."""
    cc = J.as_string(hit["address"]["country_code"])
    imp_v = hit["importance"]
    importance = (F.when(J.is_boolean(imp_v), F.when(F.try_variant_get(imp_v, "$", "boolean"), 1.0).otherwise(0.0))
                  .otherwise(read_number(imp_v)))
    ok = (hit["address"].isNotNull()
          & F.coalesce(F.lower(cc) == COUNTRY_CODE, cc.isNull())
          & F.coalesce(~(importance < MIN_IMPORTANCE), F.lit(True))
          & F.coalesce(F.arrays_overlap(place_tokens(query_text), place_tokens(hit["display_name"])), F.lit(False)))
    return F.coalesce(ok, F.lit(False))


def is_candidate(listings: DataFrame) -> Column:
    """Active marketplace listings without a point that were not already given up on."""
    return F.coalesce(
        (F.col("source") == "olx") & (F.col("status") == "active") & F.col("location").isNull()
        & ~F.col("geocode_status").eqNullSafe("not_found"),
        F.lit(False))


def candidate_outcomes(candidates: DataFrame, answers: DataFrame) -> DataFrame:
    """Candidates with their query, answer and decision: accepted, missed or pending."""
    q = candidates.withColumn("query_text", geocode_query(F.col("address_raw"), F.col("title")))
    a = answers.select("query_text", F.col("outcome").alias("_outcome"), F.col("lon").alias("_lon"),
                       F.col("lat").alias("_lat"), F.col("hit").alias("_hit"))
    j = q.join(a, "query_text", "left")
    j = j.withColumn("_accepted", (F.col("_outcome") == "hit") & hit_accepted(F.col("query_text"), F.col("_hit")))
    decision = (F.when(F.col("query_text").isNull(), F.lit("missed"))
                .when(F.col("_outcome").isNull() | (F.col("_outcome") == "failed"), F.lit("pending"))
                .when(F.col("_accepted"), F.lit("accepted"))
                .otherwise(F.lit("missed")))
    return (j.withColumn("_decision", decision).drop("_accepted")
             .withColumn("_district", F.when(F.col("_decision") == "accepted", hit_district(F.col("_hit")))))


def apply_outcomes(decided: DataFrame, run_ts: Column, apply_hits: bool = True, apply_misses: bool = True) -> DataFrame:
    """Write decisions onto candidate rows (other columns unchanged)."""
    acc = F.lit(apply_hits) & (F.col("_decision") == "accepted")
    mis = F.lit(apply_misses) & (F.col("_decision") == "missed") & F.col("location").isNull()
    return (decided
            .withColumn("location", F.when(acc, F.struct(F.col("_lon").alias("lon"), F.col("_lat").alias("lat")))
                        .otherwise(F.col("location")))
            .withColumn("district", F.when(acc, F.coalesce(F.col("_district"), F.col("district"))).otherwise(F.col("district")))
            .withColumn("geocode_status", F.when(acc, F.lit("geocoded")).when(mis, F.lit("not_found"))
                        .otherwise(F.col("geocode_status")))
            .withColumn("nearest_metro_meters", F.when(acc, F.lit(None).cast("int")).otherwise(F.col("nearest_metro_meters")))
            .withColumn("updated_at", F.when(acc | mis, run_ts).otherwise(F.col("updated_at"))))


def geocode(listings: DataFrame, responses: DataFrame, run_ts: Column,
            apply_hits: bool = True, apply_misses: bool = True) -> DataFrame:
    """Every listing, with candidates geocoded or marked not found.

    Non-candidates bypass the join (and are unioned back), so the many listings without a query
    never pile up on one NULL join key.
    """
    cols = listings.columns
    cand = is_candidate(listings)
    others = listings.where(~cand)
    decided = candidate_outcomes(listings.where(cand), geocoder_answers(responses))
    updated = apply_outcomes(decided, run_ts, apply_hits, apply_misses)
    return others.select(*cols).unionByName(updated.select(*cols, "_decision"), allowMissingColumns=True)


def city_tags(listings: DataFrame) -> DataFrame:
    return listings.select("id", city_of(F.col("address_raw"), F.col("title")).alias("city"))


def queries_of(listings: DataFrame) -> DataFrame:
    return listings.select("id", geocode_query(F.col("address_raw"), F.col("title")).alias("query_text"))


def outcome_by_city(listings: DataFrame, responses: DataFrame) -> DataFrame:
    decided = candidate_outcomes(listings.where(is_candidate(listings)), geocoder_answers(responses))
    d = F.col("_decision")
    return (decided.withColumn("city", city_of(F.col("address_raw"), F.col("title")))
            .groupBy("city").agg(
                F.count(F.lit(1)).alias("candidates"),
                F.count_if(d == "accepted").alias("accepted"),
                F.count_if(d == "missed").alias("missed"),
                F.count_if(d == "pending").alias("pending"))
            .withColumn("accept_rate", F.col("accepted") / F.col("candidates")))
