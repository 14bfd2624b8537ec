"""Table-level jobs on small DataFrames built here, plus brute-force checks on the test tables."""

import json
import math
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from kvartal.functions.geo import EARTH_RADIUS_M
from kvartal.operators import cleaning, deletions, geocode, merge, offers, spatial, stations
from kvartal.sources.tables import CRAWL_RUNS, GEOCODER_RESPONSES, OFFER_PAGES, Tables

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
RUN_TS = datetime(2027, 1, 1, tzinfo=timezone.utc)


def _pages(spark, crawl, bodies, status=200):
    rows = [(crawl, i + 1, T0, T0, status, json.dumps({"data": b, "metadata": {}})) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, OFFER_PAGES)


def _runs(spark, crawl, max_pages=10, ptype="house", rate=12500.0):
    return spark.createDataFrame([(crawl, T0, "u", None, max_pages, ptype, "active", rate)], CRAWL_RUNS)


def _offer(i, **kw):
    o = {"id": i, "url": f"https://x/{i}", "title": f"offer {i}"}
    o.update(kw)
    return o


def _fields(spark, offers_of_page, *columns):
    rows = offers.landed_offers(_pages(spark, "c", [offers_of_page]), offers.offer_fields, *columns).orderBy("pos").collect()
    return [tuple(r)[4:] for r in rows]


def test_price_shapes(spark):
    shapes = [(8, 8, None), ("8,5", 8.5, None), ("1 0", 10, None), ("ten", None, None), (True, 1, None), ({"arrange": True, "amount": 8}, None, None),
              ({"arrange": "true", "amount": 8, "currency": "A"}, 8, "A"), ({"price": 8, "amount": None}, None, None),
              ({"value": {"label": "8"}, "currency": "A"}, 8, "A"), ({"amount": {"value": 8, "label": 9, "currency": "B"}, "currency": "A"}, 8, "B"), ({}, None, None)]
    assert _fields(spark, [_offer(1, price=p) for p, *_ in shapes], "price_value", "price_currency") == [tuple(r) for _, *r in shapes]


def test_price_parameter(spark):
    named = lambda value: [{"name": "цена", "value": 1}, {"name": "Цена", "value": value}, {"name": "Цена", "value": 2}]
    cases = [(_offer(1, price=None, params=named({"label": "6", "currency": "A"})), (6, "A", "param")), (_offer(1, params=named("?")), (None, None, "param")),
             (_offer(1, price=0, params=named(6)), (0, None, "price")), (_offer(1, params=named(6)[:1]), (None, None, "none"))]
    assert _fields(spark, [o for o, _ in cases], "fb_value", "fb_currency", "price_source") == [r for _, r in cases]


def test_reasons_to_reject(spark):
    bad = {"not_an_object": 5, "bad_id": _offer(1.5), "bad_url": _offer(1, url=[1]), "bad_title": _offer(1, title=None), "price_is_list": _offer(1, price=[]),
           "bad_currency": _offer(1, price={"value": 1, "currency": 1}), "bad_params": _offer(1, params=[{"value": 1}])}
    good = [{"sku": "+4", "full_url": "f", "title": ""}, _offer(4.0, params=[], price={"currency": None}), _offer("4", params=[{"key": "k"}])]
    assert _fields(spark, [*bad.values(), *good], "reason") == [(r,) for r in bad] + [(None,)] * 3


def test_invalid_offers_and_cutoff(spark):
    pages = [[_offer(1)], [_offer(2)], []]
    plan = offers.ingest(_pages(spark, "a", pages), _runs(spark, "a"))
    assert sorted(r.id for r in plan["offers"].collect()) == [1, 2]
    pages = [[_offer(99)], [_offer(99)], [_offer(100)]]
    plan = offers.ingest(_pages(spark, "b", pages), _runs(spark, "b"))
    assert [r.id for r in plan["offers"].collect()] == [99]
    # An invalid offer (list price) stops the crawl at its page.
    pages = [[_offer(1)], [_offer(2, price=[1]), _offer(3)], [_offer(4)]]
    plan = offers.ingest(_pages(spark, "c", pages), _runs(spark, "c"))
    assert sorted(r.id for r in plan["offers"].collect()) == [1]
    # The page limit applies, and a crawl without settings reads one page.
    pages = [[_offer(1)], [_offer(2)]]
    plan = offers.ingest(_pages(spark, "d", pages), _runs(spark, "other"))
    assert [r.id for r in plan["offers"].collect()] == [1]


def test_cleaned_columns(spark):
    """Settings of the crawl, the price in UZS and the first address with a value."""
    shop = _offer(6, title="Do'kon", price={"value": 250.5, "currency": "у.е."}, params=[
        {"name": "Manzil", "value": ""}, {"name": "Yer", "value": "3 sotix"}, {"name": "E-mail ADDRESS", "value": " Bozor yoni "}, {"name": "Location", "value": "x"}])
    plain = _offer(7, title="30 m2", price=9)
    runs = spark.createDataFrame([("k", T0, "u", None, 1, "Land", "sold", 1000.0)], CRAWL_RUNS)
    plan = offers.ingest(_pages(spark, "k", [[shop, plain]]), runs)
    got = cleaning.clean_offers(plan["offers"], runs).orderBy("id").select(cleaning.CLEAN_COLUMNS).collect()
    assert tuple(got[0]) == ("olx", "6", "Land", "Do'kon", 250.5, "USD", 250500.0, 3.0, None, "Bozor yoni", "sold")
    assert tuple(got[1]) == ("olx", "7", "Land", "30 m2", 9.0, None, None, None, 30.0, None, "sold")


def test_upsert_rules(spark, tables_root):
    listings = Tables(spark, os.path.join(tables_root, "sf0.001")).listings
    old = listings.where(F.col("source") == "olx").limit(1).collect()[0]
    batch = spark.createDataFrame(
        [("olx", old.source_id, "land", "new title", 1.0, "UZS", 2.0, None, None, None, "active", 1),
         ("olx", old.source_id, "land", "newer", 3.0, "USD", None, None, None, "Addr", "active", 2),
         ("olx", "new-key", "house", "first", 5.0, "UZS", 5.0, 1.0, 2.0, None, None, 1),
         ("olx", "new-key", "land", "second", 6.0, "USD", None, 3.0, 4.0, None, None, 2)],
        "source string, source_id string, property_type string, title string, price_original double, "
        "currency_original string, price_uzs_normalized double, land_area_sotix double, living_area_m2 double, "
        "address_raw string, status string, o int")
    stored = cleaning.store_listings(batch.withColumn("crawl_id", F.lit("x")), ("o",)).withColumn("_order", F.col("o"))
    ts = F.lit(RUN_TS).cast("timestamp")
    nxt = merge.load(listings, stored, ts)
    assert nxt.count() == listings.count() + 1
    u = nxt.where(F.col("source_id") == old.source_id).first()
    assert u.title == old.title and u.currency_original == old.currency_original and u.property_type == old.property_type
    assert float(u.price_original) == 3.0 and u.price_uzs_normalized is None and u.address_raw == "Addr"
    assert u.id == old.id and u.created_at == old.created_at and u.updated_at == RUN_TS.replace(tzinfo=None)
    n = nxt.where(F.col("source_id") == "new-key").first()
    assert n.title == "first" and n.currency_original == "UZS" and float(n.price_original) == 6.0
    assert n.id[14] == "7" and n.id[19] in "89ab" and n.created_at == n.updated_at
    again = merge.load(listings, stored, ts).where(F.col("source_id") == "new-key").first()
    assert again.id == n.id
    assert nxt.groupBy("id").count().where("count > 1").count() == 0


def test_probe_verdicts(spark):
    rows = [("r", f"id{i}", 1, T0, 200) for i in range(25)]
    rows += [("r", "gone", 1, T0, 429), ("r", "gone", 2, T0, 404), ("r", "gone", 2, T0, 404),
             ("r", "forbid", 1, T0, 403), ("r", "tries", 1, T0, 500), ("r", "tries", 2, T0, None),
             ("r", "tries", 3, T0, 503), ("r", "late", 4, T0, 404), ("r", "mixed", 1, T0, 404), ("r", "mixed", 1, T0, 200)]
    probes = spark.createDataFrame(rows, "run_id string, source_id string, attempt int, probed_at timestamp, http_status int")
    v = {r.source_id: (r.verdict, r.decided_attempt) for r in deletions.detect_deleted(probes).collect()}
    assert v["gone"] == ("deleted", 2) and v["forbid"] == ("alive", 1) and v["id3"] == ("alive", 1)
    assert v["tries"] == ("inconclusive", None) and v["late"] == ("inconclusive", None) and v["mixed"][0] == "alive"


def test_stations_and_nearest(spark):
    # A station export made up for this test: two valid nodes, one without a name, and a way.
    body = json.dumps({"elements": [
        {"type": "node", "id": 31, "lat": 41.35, "lon": 69.21, "tags": {"name": " Shimol "}},
        {"type": "node", "id": "47", "lat": "41.22", "lon": 69.33, "tags": {"name": "Janub"}},
        {"type": "node", "id": 58, "lat": 41.1, "lon": 69.1, "tags": {}},
        {"type": "way", "id": 60, "lat": 41.1, "lon": 69.1, "tags": {"name": "Yo'lak"}}]})
    resp = spark.createDataFrame([(1, T0, body)], "fetch_seq bigint, fetched_at timestamp, body string")
    st = stations.ingest_stations(stations.extract_stations(resp))
    assert {r.station_id: r.name for r in st.collect()} == {31: "Shimol", 47: "Janub"}
    near = spatial.nearest_station(spark.createDataFrame([("p", 69.2, 41.3)], "id string, lon double, lat double"), st).first()
    assert near.station_id == 31 and abs(near.meters - _haversine(69.2, 41.3, 69.21, 41.35)) < 1


def test_geocode_gate(spark):
    """One answer that passes, and others that each differ from it in one point. Made up for this test."""
    base = {"lat": 10, "lon": "20.5", "display_name": "Quyosh bekati", "importance": 0.05, "address": {"country_code": "UZ", "county": " ", "town": " Guliston "}}
    changes = {"same": {}, "no country": {"address": {}}, "abroad": {"address": {"country_code": "tj"}}, "unknown weight": {"importance": "high"},
               "slight": {"importance": "0.049"}, "elsewhere": {"display_name": "Oydin bekat"}, "no name": {"display_name": None}, "no address": {"address": "UZ"}}
    answers = {f"{k}: Quyosh": [base | change, base] for k, change in changes.items()}
    rows = [(q, T0, 200, json.dumps(a)) for q, a in answers.items()] + [("down", T0, 503, "[]"), ("none", T0, 200, "[]"), ("off the map", T0, 200, '[{"lat": "x", "lon": 1}]')]
    found = geocode.geocoder_answers(spark.createDataFrame(rows, GEOCODER_RESPONSES)).select(
        "query_text", "outcome", "lon", "lat", geocode.hit_accepted(F.col("query_text"), F.col("hit")).alias("ok"), geocode.hit_district(F.col("hit")).alias("district"))
    by_query = {r.query_text.split(":")[0]: r for r in found.collect()}
    assert {k for k in changes if by_query[k].ok} == {"same", "no country", "unknown weight"}
    assert tuple(by_query["same"])[1:] == ("hit", 20.5, 10.0, True, "Guliston")
    assert [by_query[k].outcome for k in ("down", "none", "off the map")] == ["failed", "miss", "miss"]


def _haversine(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(a)))


def test_nearest_station_brute_force(spark, tables_root):
    t = Tables(spark, os.path.join(tables_root, "sf0.01"))
    st = stations.ingest_stations(stations.extract_stations(t.station_responses))
    pts = spatial.located_points(t.listings)
    st_rows = st.collect()
    got = {r.id: r for r in spatial.nearest_station(pts, st).collect()}
    sph = {r.id: r for r in spatial.nearest_station(pts, st, spherical=True).collect()}
    pts_rows = pts.collect()
    assert len(got) == len(pts_rows) == len(sph)
    for p in pts_rows:
        best = min(st_rows, key=lambda s: ((p.lon - s.lon) ** 2 + (p.lat - s.lat) ** 2, s.station_id))
        assert got[p.id].station_id == best.station_id
        d = min(_haversine(p.lon, p.lat, s.lon, s.lat) for s in st_rows)
        assert abs(sph[p.id].meters - d) < 1e-6
    pairs = {(r.id, r.station_id) for r in spatial.pairs_within(pts, st, 1000.0).collect()}
    brute = {(p.id, s.station_id) for p in pts_rows for s in st_rows
             if _haversine(p.lon, p.lat, s.lon, s.lat) <= 1000.0 - 1e-6}
    assert brute <= pairs
