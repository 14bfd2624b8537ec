"""The nearest priced listings of each listing, exactly, whatever their density.

Listings at one point share one search, and of all that stand there only the first few can matter. The
points are cut into strips and these into cells of equal numbers of points, so a city has many small cells and
the country around it few large ones. From the boxes around the cells follows which cells can hold a near
neighbour of another's points; their offers are copied there and compared at once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.functions.geo import EARTH_RADIUS_M
from kvartal.operators.analytics import top_k_per_group
from kvartal.operators.ranks import with_rank
from kvartal.sources.sinks import new_path, write_table

#: Points of a cell at least, and cells at most (but for one more a strip): their boxes go to the driver.
CELL_POINTS, MOST_CELLS = 500, 20_000
#: Distances that a task holds at a time.
DISTANCES = 250_000
POINT = ["property_type", "lon", "lat"]


def _box(side: str, present=None) -> list:
    """Bounds of points on a sphere of radius 1: distances through it need no care at poles and date line."""
    lon, lat = F.radians("lon"), F.radians("lat")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return [f(v if present is None else F.when(present, v)).alias(f"{side}{bound}{a}") for bound, f in (("0", F.min), ("1", F.max)) for a, v in axes.items()]


def _cells(points: DataFrame, cell_points: int) -> DataFrame:
    """Points with their ``cell``: strips of equal numbers from west to east, each cut from south to north."""
    n = points.count()
    size = max(cell_points, math.ceil(n / MOST_CELLS))
    strip = size * max(1, math.isqrt(n // size))
    striped = with_rank(points, [F.col(c) for c in POINT]).withColumn("strip", F.floor(F.col("rank") / strip)).drop("rank")
    ranked = with_rank(striped, [F.col(c) for c in ("property_type", "strip", "lat", "lon")])
    return ranked.withColumn("cell", F.concat_ws(":", "strip", F.floor(F.col("rank") / size), "property_type")).drop("strip", "rank")


def _neighbours(cells: pa.Table, k: int) -> list[tuple[str, str]]:
    """(cell, cell with offers that may be among the ``k`` nearest of a point in it)."""
    kind, name, offers = (np.array(cells[c].to_pylist(), object) for c in ("property_type", "cell", "offers"))
    own, theirs = (np.array([cells[f"{side}{b}{a}"].to_pylist() for b in "01" for a in "xyz"], float).T for side in ("p", "o"))
    pairs, slack = [], 2 / EARTH_RADIUS_M  # distances are compared in whole metres
    for t in sorted(set(kind)):
        able = np.flatnonzero((kind == t) & (offers > 0))
        low, high, counts = theirs[able, :3], theirs[able, 3:], offers[able].astype(int)
        for c in np.flatnonzero(kind == t):
            least = np.linalg.norm(np.maximum(0, np.maximum(low - own[c, 3:], own[c, :3] - high)), axis=1)
            most = np.linalg.norm(np.maximum(high - own[c, :3], own[c, 3:] - low), axis=1)
            nearest = np.argsort(most)
            enough = np.flatnonzero(np.cumsum(counts[nearest]) >= k)
            reach = most[nearest[enough[0]]] if len(enough) else math.inf
            pairs += [(name[c], name[d]) for d in able[least <= reach + slack]]
    return pairs


def _nearest(k: int):
    def search(points: pa.Table, offers: pa.Table) -> pa.Table:
        offers = offers.sort_by("id")
        lon, lat = (np.radians(offers[c].to_numpy()) for c in ("lon", "lat"))
        chosen, at_once = [], max(1, DISTANCES // max(1, len(lon)))
        for start in range(0, points.num_rows, at_once):
            part = points.slice(start, at_once)
            own_lon, own_lat = (np.radians(part[c].to_numpy())[:, None] for c in ("lon", "lat"))
            h = np.sin((lat - own_lat) / 2) ** 2 + np.cos(own_lat) * np.cos(lat) * np.sin((lon - own_lon) / 2) ** 2
            metres = np.rint(2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1, np.sqrt(h)))).astype(np.int64)
            by_id = (metres << 32) + np.arange(len(lon))  # equal distances go by the order of ids
            chosen.append(np.sort(np.partition(by_id, min(k, len(lon)) - 1, axis=1)[:, :k], axis=1) if len(lon) else by_id)
        found = np.concatenate(chosen) if chosen else np.empty((0, 0), np.int64)
        order = np.repeat(np.arange(len(found)), found.shape[1])
        flat = found.ravel()
        result = points.select(POINT).take(pa.array(order))
        picked = offers.select(["id", "price_per_m2"]).take(pa.array(flat & 0xFFFFFFFF))
        return pa.table({**{c: result[c] for c in POINT}, "comparable_id": picked["id"], "price_per_m2": picked["price_per_m2"], "meters": pa.array((flat >> 32).astype(np.int32))})

    return search


def comparables(listings: DataFrame, k: int = 5, cell_points: int = CELL_POINTS) -> DataFrame:
    """For each located active listing the ``k`` nearest other ones of its type that have a price and an area."""
    price = F.when(F.col("living_area_m2") > 0, F.col("price_uzs_normalized").cast("double") / F.col("living_area_m2").cast("double"))
    active = listings.where("status = 'active' and property_type is not null and location.lon is not null and location.lat is not null").select(
        "id", "property_type", "location.lon", "location.lat", price.alias("price_per_m2"))
    # One more than asked for, as a listing may find itself.
    first = top_k_per_group(active.where("price_per_m2 is not null"), POINT, [F.col("id").asc()], k + 1, "id")
    offers = first.groupBy(*POINT).agg(F.collect_list(F.struct("id", "price_per_m2")).alias("offers"))
    points = _cells(active.select(*POINT).distinct().join(offers, POINT, "left"), cell_points)
    points = write_table(points, new_path(listings.sparkSession, "cells"))
    has = F.col("offers").isNotNull()
    boxes = points.groupBy("property_type", "cell").agg(*_box("p"), *_box("o", has), F.coalesce(F.sum(F.size("offers")), F.lit(0)).alias("offers")).toArrow()
    pairs = listings.sparkSession.createDataFrame(_neighbours(boxes, k + 1), "cell string, source string")
    near = (points.where(has).withColumnRenamed("cell", "source").join(F.broadcast(pairs), "source")
            .select("cell", F.col("lon").alias("lon"), F.col("lat").alias("lat"), F.explode("offers").alias("o")).select("cell", "lon", "lat", "o.*"))
    found = (points.select("cell", *POINT).groupBy("cell").cogroup(near.groupBy("cell"))
             .applyInArrow(_nearest(k + 1), "property_type string, lon double, lat double, comparable_id string, price_per_m2 double, meters int"))
    lists = found.groupBy(*POINT).agg(F.array_sort(F.collect_list(F.struct("meters", "comparable_id", "price_per_m2"))).alias("near"))
    others = F.slice(F.filter("near", lambda c: c["comparable_id"] != F.col("id")), 1, k)
    return (active.select("id", *POINT).join(lists, POINT).select("id", F.posexplode(others).alias("at", "c"))
            .select("id", (F.col("at") + 1).alias("rank"), "c.comparable_id", "c.meters", "c.price_per_m2"))
