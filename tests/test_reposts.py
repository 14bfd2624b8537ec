"""Reposted offers, monthly supply, known addresses and filled columns against direct calculations, on rows made up for these tests."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kvartal.functions.places import CITY_SPELLINGS
from kvartal.operators import completion, known_addresses, reposts
from kvartal.sources.tables import CRAWL_RUNS, EXCHANGE_RATES, LISTING_COLUMNS, LISTINGS

START, RUN = datetime(2026, 1, 30, tzinfo=timezone.utc), datetime(2027, 1, 1, tzinfo=timezone.utc)


def listings_of(spark, rows):
    fixed = {"source": "olx", "status": "active", "created_at": START, "updated_at": START}
    return spark.createDataFrame([tuple((fixed | r).get(c) for c in LISTING_COLUMNS) for r in rows], LISTINGS)


def test_reposts_equal_brute_force(spark):
    draw, rows = random.Random(6), []
    for i in range(150):
        title, address = draw.choice(["Uy", " UY  ", "Bog", "", None]), draw.choice(["Olma 1", "olma 1", "Nok 2"])
        begin = draw.randrange(0, 900)
        for n in range(draw.choice([1, 2, 3])):
            rows.append((str(i), f"c{n}", START + timedelta(hours=begin + 5 * n), "house", title, address, draw.choice([None, 0.0, 10.0, 12.0, 15.0]), draw.choice(["USD", None])))
    clean = spark.createDataFrame(rows, "source_id string, crawl_id string, fetched_at timestamp, property_type string, title string, address_raw string, price_original double, currency_original string")
    offers = defaultdict(list)
    for r in rows:
        offers[r[0]].append(r)

    def place(i):
        words = [" ".join((t or "").lower().split()) for t in offers[i][0][4:6]]
        return words if all(words) else None

    previous = {}
    for i, own in offers.items():
        earlier = [(-(o[-1][2] - START), j) for j, o in offers.items() if place(i) and place(j) == place(i) and o[-1][2] < own[0][2]]
        if earlier:
            previous[i] = min(earlier)[1]
    wanted = {}
    for i, j in previous.items():
        first, steps = j, 1
        while first in previous:
            first, steps = previous[first], steps + 1
        (*_, new, currency), (*_, old, old_currency) = offers[i][0], offers[j][-1]
        ratio = (new - old) / old if new is not None and old and currency == old_currency else None
        wanted[i] = (j, first, steps, (offers[i][0][2] - offers[j][-1][2]).days, ratio)
    assert max(steps for _, _, steps, _, _ in wanted.values()) > 4
    assert {r.source_id: tuple(r)[1:] for r in reposts.chains(clean).collect()} == wanted
    assert reposts.chains(clean.where("false")).isEmpty()


def test_known_addresses_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(known_addresses, "COMMON_WORDS", 5)  # so that both ways of weighing words are taken
    draw, rows = random.Random(8), []
    streets = [f"ko'cha{i}" for i in range(12)]
    for i in range(220):
        words = [draw.choice(streets), str(draw.randrange(4)), *draw.sample(["uy", "kvartal", "mavze", "yonida", "bozor"], draw.randrange(3, 6))]
        draw.shuffle(words)
        place = None if i % 2 else (60 + i / 100, 40.0)
        rows.append({"id": f"{i * 7919 % 1000:03}", "source_id": str(i), "address_raw": ", ".join(words).replace("'", draw.choice("'ʻ’")), "title": draw.choice(["Samarqand", "Uy"]),
                     "location": place, "district": draw.choice([None, "new"]) if place else "old"})
    rows += [{"id": "x1", "address_raw": None}, {"id": "x2", "address_raw": " - "}, {"id": "x3", "address_raw": "Yagona"}, {"id": "x4", "address_raw": "ko'cha1 1 uy", "status": "sold"}]

    def words_of(r):
        return frozenset(re.findall(r"[^\W_]+", re.sub("['ʻ’]", "", (r["address_raw"] or "").lower())))

    counts, total = Counter(w for r in rows for w in words_of(r)), sum(bool(words_of(r)) for r in rows)
    weigh = lambda words: sum(math.log(total / counts[w]) for w in words)
    city = lambda r: next((c for s, c in CITY_SPELLINGS if s in (r.get("title") or "").lower()), "Tashkent")
    wanted = {}
    for r in rows:
        if r.get("location") or r.get("status"):
            continue
        near = [(weigh(words_of(r) & words_of(o)) / weigh(words_of(r) | words_of(o)), o) for o in rows if o.get("location") and city(o) == city(r) and words_of(r)]
        best = max((s for s, _ in near), default=0)
        if best >= 0.8 - 1e-9:
            wanted[r["id"]] = min(o["id"] for s, o in near if s >= best - 1e-9), round(best, 9)
    found = known_addresses.located(listings_of(spark, rows), F.lit(RUN)).collect()
    by_id = {r["id"]: r for r in rows}
    assert {r.id: (r.match_id, round(r.similarity, 9)) for r in found if r.match_id} == wanted
    assert len(found) == len(rows) and len({s for _, s in wanted.values()}) > 5
    for r in found:
        if r.match_id:
            match = by_id[r.match_id]
            assert (tuple(r.location), r.district, r.geocode_status) == (match["location"], match["district"] or "old", "geocoded") and r.matched_district == match["district"]
        else:
            assert r.geocode_status is None and r.district == by_id[r.id].get("district")


def test_rooms_and_usd_prices(spark):
    runs = spark.createDataFrame([("early", START, *[None] * 6), ("late", RUN, *[None] * 6)], CRAWL_RUNS)
    stated = [("late", 1, [("Narx", "9"), (" XONALAR soni ", " 04 ")]), ("early", 1, [("Xonalar soni", "2")]), ("late", 2, [("Xonalar soni", "ko'p")]),
              ("early", 2, [("Количество комнат", "0"), ("Количество комнат", "5")]), ("late", 3, [("Xonalar soni", "40000")]), ("late", 4, [])]
    offers = spark.createDataFrame([(c, 1, n, i, p) for n, (c, i, p) in enumerate(stated)], "crawl_id string, page int, pos int, id bigint, params array<struct<name:string,value:string>>")
    rates = [("a", "usd ", Decimal(10000), date(2026, 1, 1), START), ("b", "USD", Decimal(12000), date(2026, 1, 20), START), ("c", "USD", Decimal(0), date(2026, 3, 1), START), ("d", "EUR", Decimal(5), date(2026, 1, 30), START)]
    price = {"price_original": Decimal("60030.00"), "currency_original": "UZS"}
    cases = {
        "1": ({"title": "7 xonali"}, 4, None), "2": ({"title": "7 xonali"}, 5, None), "3": ({"title": "Uy 12, 3 -КОМНАТНАЯ"}, 3, None), "4": ({"title": "99999-xonali 2 xonali"}, None, None),
        "5": (price, None, Decimal("5.00")), "6": (price | {"price_original": Decimal("60060.00")}, None, Decimal("5.01")), "7": (price | {"updated_at": START - timedelta(days=20)}, None, Decimal("6.00")),
        "8": (price | {"updated_at": START - timedelta(days=90)}, None, None), "9": (price | {"updated_at": RUN}, None, None), "10": (price | {"currency_original": "USD"}, None, Decimal("60030.00")),
        "11": (price | {"currency_original": "EUR"}, None, None), "12": (price | {"price_usd_normalized": Decimal(1), "room_count": 8, "title": "2 xonali"}, 8, Decimal(1)),
    }
    listings = listings_of(spark, [{"id": i, "source_id": i} | values for i, (values, _, _) in cases.items()])
    found = {r.id: r for r in completion.completed(listings, offers, runs, spark.createDataFrame(rates, EXCHANGE_RATES), F.lit(RUN)).collect()}
    assert {i: (r.room_count, r.price_usd_normalized) for i, r in found.items()} == {i: tuple(wanted) for i, (_, *wanted) in cases.items()}
    assert {i for i, r in found.items() if r.updated_at.replace(tzinfo=timezone.utc) == RUN} == {"1", "2", "3", "5", "6", "7", "9", "10"}


@pytest.mark.parametrize("text, rooms", [("3", 3), ("32767", 32767), ("32768", None), ("0", None), ("007", 7), ("٣", None), ("3 ", None), ("", None), (None, None), ("9" * 60, None)])
def test_room_numbers(spark, text, rooms):
    assert spark.createDataFrame([(text,)], "t string").select(completion.room_number(F.col("t"))).first()[0] == rooms
