"""Searches, medians and lifetimes against direct calculations, on rows made up for these tests."""

import math
import random
import statistics
import tracemalloc
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal

import numpy as np
import pyarrow as pa

from kvartal.functions.geo import EARTH_RADIUS_M
from kvartal.operators import comparables, spatial
from kvartal.operators.ranks import exact_median
from kvartal.sources.tables import LISTING_COLUMNS, LISTINGS

DAY = datetime(2026, 4, 1, tzinfo=timezone.utc)


def metres(a, b):
    (x, y), (x2, y2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((y2 - y) / 2) ** 2 + math.cos(y) * math.cos(y2) * math.sin((x2 - x) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h)))


def test_comparables_equal_brute_force(spark):
    draw, rows = random.Random(3), []
    centres = [(69.2, 41.3, 0.001), (69.2, 41.3, 1.0), (179.99, 0, 0.05), (-179.99, 0, 0.05), (20, 89.99, 0.02)]  # a town in its country, the date line, a pole
    for i in range(260):
        lon, lat, width = centres[i % 5]
        point = (69.2, 41.3) if i % 3 == 0 else (lon + draw.uniform(-width, width), min(90.0, lat + draw.uniform(-width, width)))
        priced = i % 7 > 0
        rows.append({"id": f"{i * 7919 % 1000:03}", "property_type": "land" if i % 50 == 0 else "house", "status": "active" if i % 20 else "sold", "location": None if i == 1 else point,
                     "price_uzs_normalized": Decimal(i + 1) if priced else None, "living_area_m2": Decimal(2)})
    rows.append({"id": "alone", "property_type": "office", "status": "active", "location": (0.0, 0.0), "price_uzs_normalized": Decimal(1), "living_area_m2": Decimal(2)})
    fixed = {"source": "olx", "source_id": "1", "created_at": DAY, "updated_at": DAY}
    listings = spark.createDataFrame([tuple((fixed | r).get(c) for c in LISTING_COLUMNS) for r in rows], LISTINGS)
    able = [r for r in rows if r["status"] == "active" and r["location"]]
    wanted = {}
    for r in able:
        near = sorted((round(metres(r["location"], o["location"])), o["id"], float(o["price_uzs_normalized"]) / 2)
                      for o in able if o is not r and o["property_type"] == r["property_type"] and o["price_uzs_normalized"])
        wanted |= {(r["id"], rank): n for rank, n in enumerate(near[:5], 1)}
    found = comparables.comparables(listings, cell_points=6).collect()
    assert {(r.id, r["rank"]): (r.meters, r.comparable_id, r.price_per_m2) for r in found} == wanted
    assert comparables.comparables(listings.where("false")).isEmpty()


def test_nearest_station_both_ways(spark):
    draw = random.Random(4)
    points = [(str(i), draw.uniform(60, 70), draw.uniform(38, 43)) for i in range(300)] + [("middle", 65.0, 40.0)]
    stations = [(i, draw.uniform(60, 70), draw.uniform(38, 43)) for i in range(40)] + [(91, 64.99, 40.0), (90, 65.01, 40.0)]
    located = spark.createDataFrame(points, "id string, lon double, lat double")
    dimension = spark.createDataFrame([(i, "x", x, y) for i, x, y in stations], "station_id bigint, name string, lon double, lat double")
    planar = {p: min(stations, key=lambda s: (round((x - s[1]) ** 2 + (y - s[2]) ** 2, 12), s[0]))[0] for p, x, y in points}
    round_ = {p: min(stations, key=lambda s: (round(metres((x, y), s[1:]), 5), s[0]))[0] for p, x, y in points}
    for spherical, wanted in ((False, planar), (True, round_)):
        for most_sent in (100, 10):
            found = spatial.nearest_station(located, dimension, spherical, most_sent).collect()
            assert {r.id: r.station_id for r in found} == wanted
    assert spatial.nearest_station(located, dimension.where("false")).isEmpty()


def test_exact_median(spark):
    draw, groups = random.Random(5), defaultdict(list)
    for _ in range(900):
        groups[draw.choice(["hot", "hot", "hot", None, "cold"])].append(draw.choice([1.0, 1.0, 1.0, draw.random()]))
    groups["one"] = [7.0]
    rows = spark.createDataFrame([(k, v, f"{k}{i}") for k, own in groups.items() for i, v in enumerate(own)], "k string, v double, id string")
    assert {r.k: (r.median, r.n) for r in exact_median(rows, ["k"], "v").collect()} == {k: (statistics.median(v), len(v)) for k, v in groups.items()}


def test_searches_hold_few_distances_at_a_time():
    lon = np.linspace(60, 70, 40_000)
    offers = pa.table({"id": [f"{i:05}" for i in range(len(lon))], "lon": lon, "lat": np.full(len(lon), 41.0), "price_per_m2": np.ones(len(lon))})
    points = pa.table({"property_type": ["house"] * 64, "lon": lon[:64], "lat": np.full(64, 41.0)})
    tracemalloc.start()
    found = comparables._nearest(3)(points, offers)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows == 3 * 64 and found["comparable_id"][0].as_py() == "00000"
    assert peak < 30e6
