"""Named jobs: each takes a Spark session and the folder holding the landed tables, and returns
the job's result as a DataFrame.

These are the entry points a scheduler calls. Jobs that must persist results (quarantine,
stations, snapshots) write them to fresh folders under the session's shared workspace
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.functions.places import place_tokens
from kvartal.operators import (analytics, cleaning, comparables, completion, deletions, geocode, graph, history, known_addresses, learn,
                               merge, offers, quality, rates, reposts, spatial, stations)
from kvartal.functions.numbers import parse_separated_number
from kvartal.plans import refresh as refresh_plan
from kvartal.plans.refresh import RefreshRun, stored_batch
from kvartal.sources import sinks
from kvartal.sources.tables import Tables
from kvartal.streaming import jobs as streams

# Run time stamped on every row a job touches, unless the caller passes one.
DEFAULT_RUN_TS = datetime(2027, 1, 1, tzinfo=timezone.utc)
DEFAULT_KEYWORD = "balkon"


def _ts(run_ts: datetime | None) -> Column:
    return F.lit(run_ts or DEFAULT_RUN_TS).cast("timestamp")


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# ------------------------------------------------------------------ ingest

def _landed_offers(spark: SparkSession, tables_dir: str, *columns: str, fields=offers.offer_fields) -> DataFrame:
    return offers.landed_offers(_t(spark, tables_dir).offer_pages, fields, *columns)


def explode_offer_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landed_offers(spark, tables_dir, "offer", fields=lambda rows: rows).select("crawl_id", "page", "pos", "fetched_at", "offer")


def resolve_offer_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landed_offers(spark, tables_dir, "id", "url").drop("fetched_at")


def resolve_offer_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landed_offers(spark, tables_dir, "price_value", "price_currency").drop("fetched_at")


def backfill_price_from_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landed_offers(spark, tables_dir, "fb_value", "fb_currency", "price_source").select(
        "crawl_id", "page", "pos", F.col("fb_value").alias("price_value"), F.col("fb_currency").alias("price_currency"), "price_source")


def flatten_offer_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    params = offers.with_nested_values(_landed_offers(spark, tables_dir, "params", "nested"))
    return params.select("crawl_id", "page", "pos", F.posexplode("params").alias("param_pos", "p")).select(
        "crawl_id", "page", "pos", "param_pos", "p.name", "p.value")


def validate_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = offers.validate_offers(_landed_offers(spark, tables_dir, "reason", "offer"))
    rejects = checked.where("not valid").select("crawl_id", "page", "pos", "reason", F.to_json("offer").alias("offer_json"))
    sinks.write_table(rejects, sinks.new_path(spark, "quarantine"))
    return checked.select("crawl_id", "page", "pos", "valid", "page_valid", "reason")


def dedupe_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.dedupe_offers(_landed_offers(spark, tables_dir, "id", fields=offers.with_identity))


def _ingest_plan(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = _t(spark, tables_dir)
    return offers.ingest(t.offer_pages, t.crawl_runs)


def truncate_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_plan(spark, tables_dir)["kept"].select("crawl_id", "page", F.col("n_offers").alias("offers"))


def ingest_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = _ingest_plan(spark, tables_dir)
    sinks.write_table(plan["rejects"], sinks.new_path(spark, "quarantine"))
    out = plan["offers"].select("crawl_id", "page", "pos", "id", "url", "title", "price_value", "price_currency", "params")
    return sinks.write_table(out, sinks.new_path(spark, "offers"))


# ------------------------------------------------------------------ cleaning

def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cleaning.clean_offers(_ingest_plan(spark, tables_dir)["offers"], t.crawl_runs)


def normalize_number_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_offer_params(spark, tables_dir).where(F.col("value").isNotNull()).select(
        "crawl_id", "page", "pos", "param_pos", "value", parse_separated_number(F.col("value")).alias("number"))


def _offers_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    off = cleaning.with_settings(_ingest_plan(spark, tables_dir)["offers"], t.crawl_runs)
    price_text = F.coalesce(cleaning.plain_float_text(F.col("price_value")), F.lit(""))
    currency_text = F.coalesce(F.col("price_currency"), F.lit(""))
    return (cleaning.with_normalized_price(off, price_text, currency_text)
            .withColumn("area_text", cleaning.area_text(F.col("title"), F.col("params")))
            .withColumn("kind", cleaning.property_kind(F.col("_type"))))


def normalize_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _offers_text(spark, tables_dir).select("crawl_id", "id", "amount", "currency")


def convert_prices_to_uzs(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _offers_text(spark, tables_dir)
    return d.select("crawl_id", "id", "amount", "currency",
                    cleaning.price_in_uzs(F.col("amount"), F.col("currency"), F.col("_rate")).alias("price_uzs"))


def build_area_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _offers_text(spark, tables_dir).select("crawl_id", "id", "area_text")


def extract_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _offers_text(spark, tables_dir)
    m2, found = cleaning.unit_area(F.col("area_text"))
    return d.select("crawl_id", "id", cleaning.land_area(F.col("area_text"), F.col("kind")).alias("sotix"),
                    m2.alias("m2_unit"), found.alias("m2_found"))


def infer_apartment_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _offers_text(spark, tables_dir)
    return d.select("crawl_id", "id", cleaning.living_area(F.col("area_text"), F.col("kind")).alias("living_area_m2"))


def extract_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_plan(spark, tables_dir)["offers"].select(
        "crawl_id", "id", cleaning.address_from_params(F.col("params")).alias("address_raw"))


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir).select("crawl_id", *cleaning.CLEAN_COLUMNS)


def store_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = cleaning.store_listings(_clean(spark, tables_dir))
    if stored.isEmpty():
        return stored
    return sinks.write_table(stored, sinks.new_path(spark, "batches"))


# ------------------------------------------------------------------ merge

def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_batch(_t(spark, tables_dir))[1]


def upsert_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = merge.upsert(_t(spark, tables_dir).listings, merge.collapse_batch(_stored(spark, tables_dir)))
    return merged.select("source", "source_id", "change", "property_type", "title", "price_original",
                         "currency_original", "price_uzs_normalized", "address_raw", "status")


def stamp_rows(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    merged = merge.upsert(_t(spark, tables_dir).listings, merge.collapse_batch(_stored(spark, tables_dir)))
    return merge.stamp(merged, _ts(run_ts)).select("source", "source_id", "id", "created_at", "updated_at", "status")


def load_listings(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    nxt = merge.load(_t(spark, tables_dir).listings, _stored(spark, tables_dir), _ts(run_ts))
    return sinks.write_table(nxt, sinks.new_path(spark, "snapshots"))


def rebuild_listings_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = _stored(spark, tables_dir).where(F.col("started_at").isNotNull())
    return sinks.write_table(history.rebuild(stored), sinks.new_path(spark, "rebuilt"))


def complete_listings(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """The next snapshot with room counts and USD prices filled in where they can be told."""
    t = _t(spark, tables_dir)
    nxt = completion.completed(t.listings, _ingest_plan(spark, tables_dir)["offers"], t.crawl_runs, t.exchange_rates, _ts(run_ts))
    return sinks.write_table(nxt, sinks.new_path(spark, "snapshots")).select("id", "room_count", "price_usd_normalized", "updated_at")


# ------------------------------------------------------------------ deletions

def select_active_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deletions.select_active(_t(spark, tables_dir).listings)


def detect_deleted_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deletions.detect_deleted(_t(spark, tables_dir).liveness_probes)


def deactivate_listings(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    return deletions.deactivated_rows(t.listings, t.liveness_probes, _ts(run_ts))


def reconcile_deletions(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    nxt = merge.conform(deletions.reconcile(t.listings, t.liveness_probes, _ts(run_ts)))
    return sinks.write_table(nxt, sinks.new_path(spark, "snapshots"))


def probe_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deletions.probe_run_summary(_t(spark, tables_dir).liveness_probes)


# ------------------------------------------------------------------ geocoding

def extract_geocoder_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode.geocoder_answers(_t(spark, tables_dir).geocoder_responses).select("query_text", "outcome", "lon", "lat")


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode.geocoder_answers(_t(spark, tables_dir).geocoder_responses).where(F.col("outcome") == "hit")


def resolve_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hits(spark, tables_dir).select("query_text", geocode.hit_district(F.col("hit")).alias("district"))


def gate_geocode_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hits(spark, tables_dir).select(
        "query_text", geocode.hit_accepted(F.col("query_text"), F.col("hit")).alias("accepted"))


def select_geocode_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    ls = _t(spark, tables_dir).listings
    return ls.where(geocode.is_candidate(ls)).select("id", "title", "address_raw")


def tag_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode.city_tags(_t(spark, tables_dir).listings)


def build_geocode_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode.queries_of(_t(spark, tables_dir).listings)


def tokenize_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = _t(spark, tables_dir).geocoder_responses.select("query_text").distinct()
    return q.select("query_text", F.coalesce(place_tokens(F.col("query_text")), F.array().cast("array<string>")).alias("tokens"))


def _geocoded(spark: SparkSession, tables_dir: str, run_ts, hits: bool, misses: bool) -> DataFrame:
    t = _t(spark, tables_dir)
    return geocode.geocode(t.listings, t.geocoder_responses, _ts(run_ts), hits, misses)


def apply_geocodes(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    return _geocoded(spark, tables_dir, run_ts, True, False).select(
        "id", "location", "district", "geocode_status", "nearest_metro_meters", "updated_at")


def mark_geocode_misses(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    return _geocoded(spark, tables_dir, run_ts, False, True).select("id", "geocode_status", "updated_at")


def geocode_listings(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    nxt = merge.conform(_geocoded(spark, tables_dir, run_ts, True, True))
    out = sinks.write_table(nxt, sinks.new_path(spark, "snapshots"))
    return out.select("id", "location", "district", "geocode_status", "nearest_metro_meters", "updated_at")


def geocode_outcome_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return geocode.outcome_by_city(t.listings, t.geocoder_responses)


def locate_by_known_addresses(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Pending listings that a located one with nearly the same address places. The next snapshot is written with them."""
    found = sinks.write_table(known_addresses.located(_t(spark, tables_dir).listings, _ts(run_ts)), sinks.new_path(spark, "located"))
    sinks.write_table(merge.conform(found), sinks.new_path(spark, "snapshots"))
    return found.where("match_id is not null").select("id", "match_id", "similarity", "location", F.col("matched_district").alias("district"))


# ------------------------------------------------------------------ stations and spatial

def extract_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.extract_stations(_t(spark, tables_dir).station_responses)


def dedupe_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.dedupe_stations(extract_stations(spark, tables_dir)).orderBy("fetch_seq", "station_id")


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.ingest_stations(extract_stations(spark, tables_dir))


def ingest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = sinks.write_table(_stations(spark, tables_dir), sinks.new_path(spark, "stations"), partitions=1)
    return out.orderBy("station_id")


def upsert_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.upsert_latest_export(_t(spark, tables_dir).station_responses)


def _nearest(spark: SparkSession, tables_dir: str, spherical: bool = False) -> DataFrame:
    pts = spatial.located_points(_t(spark, tables_dir).listings)
    return spatial.nearest_station(pts, _stations(spark, tables_dir), spherical)


def nearest_station_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _nearest(spark, tables_dir).select("id", "station_id", "station_lon", "station_lat")


def backfill_station_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    ls = _t(spark, tables_dir).listings
    pts = spatial.located_points(ls.where(F.col("nearest_metro_meters").isNull()))
    near = spatial.nearest_station(pts, _stations(spark, tables_dir))
    return near.select("id", "station_id", spatial.rounded_meters(F.col("meters")).alias("meters"))


def nearest_station_spherical(spark: SparkSession, tables_dir: str) -> DataFrame:
    sph = _nearest(spark, tables_dir, spherical=True)
    planar = _nearest(spark, tables_dir).select("id", F.col("station_id").alias("_planar"))
    return sph.join(planar, "id", "left").select(
        "id", "station_id", "meters", (~F.col("station_id").eqNullSafe(F.col("_planar"))).alias("planar_differs"))


def recompute_metro_distances(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    filled = spatial.fill_metro_distance(_t(spark, tables_dir).listings, _stations(spark, tables_dir),
                                         _ts(run_ts), recompute=True)
    return filled.select("id", "nearest_metro_meters", "updated_at")


def update_nearest_metro(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    filled = spatial.fill_metro_distance(_t(spark, tables_dir).listings, _stations(spark, tables_dir), _ts(run_ts))
    out = sinks.write_table(merge.conform(filled), sinks.new_path(spark, "snapshots"))
    return out.select("id", "nearest_metro_meters", "updated_at")


def listings_near_stations(spark: SparkSession, tables_dir: str, meters: float = 1000.0) -> DataFrame:
    pts = spatial.located_points(_t(spark, tables_dir).listings)
    return spatial.pairs_within(pts, _stations(spark, tables_dir), meters)


def station_catchment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    ls = _t(spark, tables_dir).listings
    st = _stations(spark, tables_dir)
    near = spatial.nearest_station(spatial.located_points(ls), st).select("id", "station_id")
    x = F.col("price_uzs_normalized").cast("double") / F.col("living_area_m2").cast("double")
    active = F.col("status") == "active"
    priced = active & F.col("price_uzs_normalized").isNotNull() & (F.col("living_area_m2") > 0)
    per = (near.join(ls.select("id", "status", "price_uzs_normalized", "living_area_m2"), "id")
           .groupBy("station_id").agg(F.count(F.lit(1)).alias("listings"), F.count_if(active).alias("active_listings"),
                                      F.avg(F.when(priced, x)).alias("avg_price_uzs_per_m2")))
    zero = F.lit(0).cast("bigint")
    return st.join(per, "station_id", "left").select(
        "station_id", "name", F.coalesce("listings", zero).alias("listings"),
        F.coalesce("active_listings", zero).alias("active_listings"), "avg_price_uzs_per_m2")


def metro_distance_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    ls = _t(spark, tables_dir).listings.where((F.col("status") == "active") & F.col("nearest_metro_meters").isNotNull())
    m = F.col("nearest_metro_meters")
    band = (F.when(m < 500, "0-499").when(m < 1000, "500-999").when(m < 2000, "1000-1999")
            .when(m < 5000, "2000-4999").otherwise("5000+"))
    x = F.col("price_uzs_normalized").cast("double") / F.col("living_area_m2").cast("double")
    priced = F.col("price_uzs_normalized").isNotNull() & (F.col("living_area_m2") > 0)
    return ls.groupBy("property_type", band.alias("band")).agg(
        F.count(F.lit(1)).alias("listings"), F.avg(F.when(priced, x)).alias("avg_price_uzs_per_m2"))


def listing_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    ls = _t(spark, tables_dir).listings.where(F.col("location").isNotNull())
    return ls.groupBy(F.floor(F.col("location.lon") * 100).alias("cell_x"),
                      F.floor(F.col("location.lat") * 100).alias("cell_y")).agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(F.col("status") == "active").alias("active_listings"))


def comparable_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest priced listings of the same type for every located active listing."""
    return comparables.comparables(_t(spark, tables_dir).listings)


def spatial_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learn.spatial_clusters(_t(spark, tables_dir).listings)


# ------------------------------------------------------------------ rates

def dedupe_exchange_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.dedupe_rates(_t(spark, tables_dir).exchange_rates)


def fill_daily_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.fill_daily(dedupe_exchange_rates(spark, tables_dir)).drop("published_date")


def convert_prices_asof_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.convert_asof(_clean(spark, tables_dir), _t(spark, tables_dir).exchange_rates)


# ------------------------------------------------------------------ history

def offer_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.price_history(_clean(spark, tables_dir))


def price_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.price_changes(offer_price_history(spark, tables_dir))


def listing_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.validity_intervals(offer_price_history(spark, tables_dir))


def listing_sightings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.sightings_summary(_ingest_plan(spark, tables_dir)["sightings"], _t(spark, tables_dir).listings)


def stale_active_listings(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    as_of_col = F.lit(as_of).cast("timestamp") if as_of else t.offer_pages.select(F.max("fetched_at")).scalar()
    return history.stale_active(t.listings, listing_sightings_summary(spark, tables_dir), as_of_col)


def time_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many offers are still online after so many days, per property type."""
    return history.survival(history.lifetimes(_clean(spark, tables_dir), _t(spark, tables_dir).liveness_probes))


def market_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many offers of each property type are online each month, how many appeared and how many left."""
    return history.supply(history.lifetimes(_clean(spark, tables_dir), _t(spark, tables_dir).liveness_probes))


def repost_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers that continue an earlier one of the same property, with their true beginning and the change in price."""
    return reposts.chains(_clean(spark, tables_dir))


# ------------------------------------------------------------------ analytics

def listing_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly median price per m² of each district, as an index."""
    t, clean = _t(spark, tables_dir), sinks.write_table(_clean(spark, tables_dir), sinks.new_path(spark, "clean"))
    priced = rates.convert_asof(clean, t.exchange_rates).select("crawl_id", "source_id", "price_uzs")
    return analytics.price_index(clean.join(priced, ["crawl_id", "source_id"]), t.listings)


def price_per_m2_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.price_per_m2(_t(spark, tables_dir).listings)


def district_price_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.price_rollup(_t(spark, tables_dir).listings)


def top_cheapest_per_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cheapest_per_district(_t(spark, tables_dir).listings)


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.outliers(_t(spark, tables_dir).listings)


def approx_price_quantiles_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_quantiles(_t(spark, tables_dir).listings)


def _typed_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cleaning.with_settings(_ingest_plan(spark, tables_dir)["offers"], t.crawl_runs).withColumnRenamed(
        "_type", "property_type")


def offer_param_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.param_catalog(_typed_offers(spark, tables_dir))


def offer_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.field_profile(explode_offer_pages(spark, tables_dir))


def title_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.title_tokens(_t(spark, tables_dir).listings)


def keyword_search(spark: SparkSession, tables_dir: str, term: str = DEFAULT_KEYWORD) -> DataFrame:
    return analytics.keyword_matches(_ingest_plan(spark, tables_dir)["offers"], term)


def _typed_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    seen = _landed_offers(spark, tables_dir, "id", fields=offers.with_identity)
    return cleaning.with_settings(seen, t.crawl_runs).withColumnRenamed("_type", "property_type")


def daily_distinct_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_distinct(_typed_sightings(spark, tables_dir))


def approx_daily_distinct_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_distinct(_typed_sightings(spark, tables_dir), approx=True)


def cross_posted_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cross_posted(_t(spark, tables_dir).listings)


def duplicate_listing_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.components(_t(spark, tables_dir).listings)


def price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learn.price_model(_t(spark, tables_dir).listings)


def property_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learn.property_type_classifier(_t(spark, tables_dir).listings)


# ------------------------------------------------------------------ quality

def audit_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.audit(t.listings, t.exchange_rates, _stations(spark, tables_dir))


def crawl_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.crawl_health(t.offer_pages, offers.ingest(t.offer_pages, t.crawl_runs))


# ------------------------------------------------------------------ whole runs

def _run(spark: SparkSession, tables_dir: str, run_ts: datetime | None) -> RefreshRun:
    return RefreshRun(spark, tables_dir, run_ts or DEFAULT_RUN_TS)


def refresh_listings(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None, published: str = "") -> DataFrame:
    """The next snapshot. Runs that name the same ``published`` folder each continue from the last one there."""
    return RefreshRun(spark, tables_dir, run_ts or DEFAULT_RUN_TS, published=published).run()


def successive_refreshes(spark: SparkSession, tables_dir: str, run_times: list[datetime] | None = None, published: str = "") -> DataFrame:
    """The snapshot after several refreshes, each of which goes on from the one before with what arrived since.

    Every run publishes its snapshot and writes its summary. Called again, finished runs change nothing.
    """
    times = run_times or [datetime(2026, 1, 1, tzinfo=timezone.utc), datetime(2026, 7, 1, tzinfo=timezone.utc), datetime(2027, 1, 1, tzinfo=timezone.utc)]
    published = published or _state(spark, "successive", tables_dir, refresh_plan.INPUTS, times[-1]) + f"-{len(times)}-{times[0]:%Y%m%d%H%M%S}"
    for since, now in zip([None, *times], times, strict=False):
        until = None if now == times[-1] else now
        run = RefreshRun(spark, tables_dir, now, published=published, since=since, until=until)
        snapshot = run.run()
    return snapshot


def plan_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to request next: the page that each unfinished crawl lacks, listings to probe, and addresses to look up."""
    t = _t(spark, tables_dir)
    plan = offers.ingest(t.offer_pages, t.crawl_runs)
    cut = plan["cutoff"].where("stop_page <= max_pages").join(
        plan["pages"].select("crawl_id", F.col("page").alias("stop_page"), "state"), ["crawl_id", "stop_page"], "left")
    lacking = cut.where("state is null or state = 'failed'").select("crawl_id", F.col("stop_page").alias("page"))
    unseen = t.crawl_runs.where("coalesce(max_pages, 1) >= 1").select("crawl_id").distinct().join(plan["pages"], "crawl_id", "left_anti").withColumn("page", F.lit(1))
    candidates = t.listings.where(geocode.is_candidate(t.listings))
    answered = geocode.geocoder_answers(t.geocoder_responses).where("outcome != 'failed'").select("query_text")
    texts = geocode.queries_of(candidates).where("query_text is not null").select("query_text").distinct().join(answered, "query_text", "left_anti")
    kinds = {"page": lacking.unionByName(unseen).select(F.col("crawl_id").alias("target"), F.col("page").cast("int").alias("page")),
             "probe": deletions.select_active(t.listings).distinct().select(F.col("source_id").alias("target"), F.lit(None).cast("int").alias("page")),
             "geocode": texts.select(F.col("query_text").alias("target"), F.lit(None).cast("int").alias("page"))}
    requests = [rows.select(F.lit(kind).alias("kind"), "target", "page") for kind, rows in kinds.items()]
    return sinks.write_table(requests[0].unionByName(requests[1]).unionByName(requests[2]), sinks.new_path(spark, "requests"))


def resume_refresh(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    run = _run(spark, tables_dir, run_ts)
    run.run()
    return run.snapshot().select("id", "source", "source_id", "status", "updated_at")


def run_summary(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    run = _run(spark, tables_dir, run_ts)
    run.run()
    return run.summary()


def snapshot_diff(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    return refresh_plan.snapshot_diff(_t(spark, tables_dir).listings, refresh_listings(spark, tables_dir, run_ts))


# ------------------------------------------------------------------ streams

def _state(spark: SparkSession, name: str, tables_dir: str, tables: list[str], run_ts: datetime | None = None) -> str:
    """Where a stream keeps its progress unless the caller says: the same folder for the same files and run time."""
    files = sinks.fingerprint(spark, [f"{tables_dir.rstrip('/')}/{table}.parquet" for table in tables])
    key = hashlib.sha256(f"{tables_dir}|{run_ts or DEFAULT_RUN_TS}|{files}".encode()).hexdigest()[:16]
    return f"{sinks.workspace(spark)}/streams/{name}/{key}"


def incremental_stream_offer_ingest(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None, state_dir: str | None = None) -> DataFrame:
    """The listings snapshot, kept current from the page stream; each batch works on the crawls that its pages belong to."""
    t = _t(spark, tables_dir)
    state = state_dir or _state(spark, "offer_ingest", tables_dir, ["listings", "crawl_runs", "offer_pages"], run_ts)
    return streams.offer_ingest(spark, t.path("offer_pages"), t.listings, t.crawl_runs, run_ts or DEFAULT_RUN_TS, state)


def stream_offer_ingest(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None, state_dir: str | None = None) -> DataFrame:
    return incremental_stream_offer_ingest(spark, tables_dir, run_ts, state_dir).select(
        "id", "source", "source_id", "price_original", "price_uzs_normalized", "address_raw", "status", "updated_at")


def stream_hourly_offer_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return streams.hourly_offer_counts(spark, _t(spark, tables_dir).path("offer_pages"), state_dir or _state(spark, "hourly", tables_dir, ["offer_pages"]))


def stream_probe_deactivation(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None, state_dir: str | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    state = state_dir or _state(spark, "probes", tables_dir, ["listings", "liveness_probes"], run_ts)
    return streams.probe_deactivation(spark, t.path("liveness_probes"), t.listings, run_ts or DEFAULT_RUN_TS, state).select(
        "id", "source_id", "status", "updated_at")


def stream_geocoder_apply(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None, state_dir: str | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    state = state_dir or _state(spark, "geocoder", tables_dir, ["listings", "geocoder_responses"], run_ts)
    return streams.geocoder_apply(spark, t.path("geocoder_responses"), t.listings, run_ts or DEFAULT_RUN_TS, state).select(
        "id", "location", "district", "geocode_status", "updated_at")
