"""Batches, stations, constraints and runs that follow each other, on rows made up for these tests."""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from kvartal import jobs
from kvartal.operators import cleaning
from kvartal.sources import sinks
from kvartal.sources.tables import LISTING_COLUMNS, SCHEMAS

SPRING, SUMMER, AUTUMN = (datetime(2026, m, 1, tzinfo=timezone.utc) for m in (3, 6, 9))


def land(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def listing(source_id, **values):
    row = {"id": f"id-{source_id}", "source": "olx", "source_id": source_id, "title": f"Bog {source_id}", "status": "active", "created_at": SPRING, "updated_at": SPRING} | values
    return tuple(row.get(c) for c in LISTING_COLUMNS)


def page(crawl, number, landed, prices, status=200):
    body = json.dumps({"data": [{"id": i, "url": "u", "title": f"Bog {i}", "price": p} for i, p in prices.items()]})
    return (crawl, number, landed, landed, status, body)


def crawl(name, start, pages=3):
    return (name, start, "u", None, pages, "house", "active", None)


def test_runs_take_what_arrived_since(spark, tmp_path):
    day = timedelta(days=1)
    folder = land(
        spark, tmp_path, listings=[listing("1", location=(1.0, 1.0), nearest_metro_meters=5), listing("2")],
        crawl_runs=[crawl("early", SPRING), crawl("slow", SPRING), crawl("late", AUTUMN)],
        offer_pages=[page("early", 1, SPRING, {1: 10, 3: 30}), page("slow", 1, SPRING, {3: 31}), page("slow", 2, SPRING + 50 * day, {4: 40}), page("late", 1, AUTUMN + 90 * day, {3: 33})],
        liveness_probes=[("r", "1", 1, SPRING + 40 * day, 404), ("r", "2", 1, SPRING, None), ("r", "2", 2, AUTUMN, 404)])
    times = [SPRING + day, SUMMER, AUTUMN]
    published = sinks.new_path(spark, "published")
    rows = {r.source_id: r for r in jobs.successive_refreshes(spark, folder, times, published).collect()}
    stamps = {k: (times.index(r.created_at.replace(tzinfo=timezone.utc)) if r.created_at.replace(tzinfo=timezone.utc) in times else None,
                  times.index(r.updated_at.replace(tzinfo=timezone.utc))) for k, r in rows.items()}
    assert stamps == {"1": (None, 1), "2": (None, 2), "3": (0, 2), "4": (1, 1)}
    assert {k: r.status for k, r in rows.items()} == {"1": "inactive", "2": "inactive", "3": "active", "4": "active"}
    assert rows["3"].price_original is None or rows["3"].price_original == 33
    last = sinks.current(spark, f"{published}/CURRENT")
    jobs.successive_refreshes(spark, folder, times, published)
    assert sinks.current(spark, f"{published}/CURRENT") == last


def test_requests_of_the_fetchers(spark, tmp_path):
    folder = land(
        spark, tmp_path, crawl_runs=[crawl(c, SPRING) for c in ("done", "broken", "open", "new", "over")],
        offer_pages=[*[page("done", i, SPRING, {i: 1}) for i in (1, 2, 3)], page("broken", 1, SPRING, {1: 1}), page("broken", 2, SPRING, {}, 503), page("open", 1, SPRING, {1: 1}),
                     page("over", 1, SPRING, {1: 1}), page("over", 2, SPRING, {}), page("unknown", 2, SPRING, {1: 1})],
        listings=[listing("1", address_raw="Bog 1"), listing("2", address_raw="Bog 2"), listing("3", address_raw="Bog 1"), listing("4", status="sold"), listing("5", location=(1.0, 1.0))],
        geocoder_responses=[("Bog 1, Tashkent, Uzbekistan", SPRING, 200, "[]"), ("Bog 2, Tashkent, Uzbekistan", SPRING, 500, "")])
    assert {tuple(r) for r in jobs.plan_fetches(spark, folder).collect()} == {
        ("page", "broken", 2), ("page", "open", 2), ("page", "new", 1), ("page", "unknown", 1), *(("probe", i, None) for i in "1235"), ("geocode", "Bog 2, Tashkent, Uzbekistan", None)}
    assert {r.id for r in jobs.select_geocode_candidates(spark, folder).collect()} == {"id-1", "id-2", "id-3"}


def test_stations_of_later_exports(spark, tmp_path):
    node = lambda i, name, lon: {"type": "node", "id": i, "lat": 4, "lon": lon, "tags": {"name": name}}
    exports = [[node(1, "Bir", 1), node(2, "Ikki", 1), node(1, "Bir", 2)], [node(2, "Ikki yangi", 3), node(3, "", 1)]]
    folder = land(spark, tmp_path, station_responses=[(i, SPRING, json.dumps({"elements": e})) for i, e in enumerate(exports)])
    assert [tuple(r)[:4] for r in jobs.dedupe_stations(spark, folder).select("fetch_seq", "station_id", "name", "lon").collect()] == [(0, 1, "Bir", 2.0), (0, 2, "Ikki", 1.0), (1, 2, "Ikki yangi", 3.0)]
    assert {(r.station_id, r.name, r.lon) for r in jobs.upsert_stations(spark, folder).collect()} == {(1, "Bir", 2.0), (2, "Ikki yangi", 3.0)}


def test_constraints(spark, tmp_path):
    folder = land(spark, tmp_path, listings=[listing("1"), listing("1", id="other"), listing("2", id="other"), listing("3", source="x" * 300)],
                  exchange_rates=[("a", "USD", Decimal(1), SPRING.date(), SPRING), ("b", "USD", Decimal(2), SPRING.date(), SPRING)])
    broken = {tuple(r) for r in jobs.audit_constraints(spark, folder).collect() if r[2]}
    assert {t for t, *_ in broken} == {"listings", "exchange_rates"} and len(broken) == 4


def test_stored_types(spark):
    row = ("c", "olx", "1", "house", "t", 2.345, "USD", 1e17, float("nan"), 0.125, None, "active")
    names = "crawl_id source source_id property_type title price_original currency_original price_uzs_normalized land_area_sotix living_area_m2 address_raw status".split()
    kinds = {c: "double" for c in (names[5], *names[7:10])}
    clean = spark.createDataFrame([row], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in names))
    stored = cleaning.store_listings(clean).first()
    assert (stored.price_original, stored.price_uzs_normalized, stored.land_area_sotix, stored.living_area_m2) == (Decimal("2.35"), None, None, Decimal("0.13"))


def test_empty_batch_writes_nothing(spark, tmp_path, monkeypatch):
    folder = land(spark, tmp_path, crawl_runs=[crawl("none", SPRING)], offer_pages=[page("none", 1, SPRING, {})])
    written = []
    monkeypatch.setattr(sinks, "write_table", lambda rows, path, *_: written.append(path))
    assert jobs.store_listings(spark, folder).isEmpty() and not written
