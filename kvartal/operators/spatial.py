"""Listings against metro stations: nearest station, distances and proximity pairs.

There are few stations. Sorted by latitude they go to every task, where the search for a listing's nearest starts
at its own latitude and ends once the latitude alone is too far off: listings are neither copied nor shuffled.

Tables of stations too large for that take an exact multi-resolution grid join. Stations are keyed by grid
cell; every located listing looks only at the 3x3 block of cells around its own. A station
outside that block is farther than one cell width, so a best candidate within one cell width
is provably the nearest (ties included). Listings without such a candidate move to the next,
coarser grid; the coarsest grid spans the globe, so every listing is resolved.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kvartal.functions.geo import EARTH_RADIUS_M, haversine_m, planar_d2, rounded_meters

# Grid cell widths in degrees, finest first; the last one puts the whole globe in 3x3 cells.
GRID_LEVELS = [0.05, 1.0, 400.0]
_NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _cells(lon: Column, lat: Column, width: float) -> tuple[Column, Column]:
    return F.floor(lon / width), F.floor(lat / width)


def _neighbour_block(located: DataFrame, width: float) -> DataFrame:
    cx, cy = _cells(F.col("lon"), F.col("lat"), width)
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _NEIGHBOURS])
    return (located.withColumn("_cx", cx).withColumn("_cy", cy)
            .withColumn("_o", F.explode(offsets))
            .select("*", (F.col("_cx") + F.col("_o.dx")).alias("gx"), (F.col("_cy") + F.col("_o.dy")).alias("gy"))
            .drop("_o", "_cx", "_cy"))


def _station_cells(stations: DataFrame, width: float) -> DataFrame:
    gx, gy = _cells(F.col("s_lon"), F.col("s_lat"), width)
    return stations.select(F.col("station_id"), F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat")) \
        .withColumn("gx", gx).withColumn("gy", gy)


def _spherical_bound(lat: Column, width: float) -> Column:
    """Lower bound, in metres, on the distance from a point at ``lat`` to any point outside the
    3x3 block: one cell of latitude, or one cell of longitude at the most poleward latitude
    the block reaches (with a safety margin)."""
    poleward = F.least(F.abs(lat) + F.lit(2 * width), F.lit(90.0))
    lon_bound = F.lit(EARTH_RADIUS_M * math.radians(min(width, 180.0))) * F.cos(F.radians(poleward))
    lat_bound = F.lit(EARTH_RADIUS_M * math.radians(min(width, 180.0)))
    return F.least(lat_bound, lon_bound) * 0.999


#: Stations that may go to every task: 24 bytes each.
MOST_SENT = 100_000


def nearest_station(located: DataFrame, stations: DataFrame, spherical: bool = False, most_sent: int = MOST_SENT) -> DataFrame:
    """For each located listing (columns ``id, lon, lat``): the nearest station.

    Planar: minimises squared degree distance, ties to the lowest station id. Spherical:
    minimises great-circle metres, ties (within 1e-6 m) to the lowest station id.
    Returns ``id, station_id, station_lon, station_lat, d2, meters``.
    """
    sent = stations.select("station_id", "lon", "lat").orderBy("lat", "station_id").limit(most_sent + 1).toArrow()
    if len(sent) > most_sent:
        return _nearest_by_grid(located, stations, spherical)
    if not len(sent):
        located = located.where("false")
    found = located.where("lon is not null and lat is not null").select("id", "lon", "lat", _nearest_of(sent, spherical)("lon", "lat").alias("s"))
    ends = [F.col(c) for c in ("lon", "lat", "s.lon", "s.lat")]
    return found.select("id", "s.station_id", F.col("s.lon").alias("station_lon"), F.col("s.lat").alias("station_lat"),
                        planar_d2(*ends).alias("d2"), haversine_m(*ends).alias("meters"))


def _nearest_of(stations: pa.Table, spherical: bool):
    """A function of (lon, lat) that gives the nearest of the stations, which are sorted by latitude."""
    ids, lons, lats = (stations[c].to_numpy() for c in ("station_id", "lon", "lat"))

    def distance(lon, lat, lon2, lat2):
        if not spherical:
            return (lon - lon2) ** 2 + (lat - lat2) ** 2
        a, b = np.radians(lat), np.radians(lat2)
        h = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin(np.radians(lon2 - lon) / 2) ** 2
        return np.round(2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1, np.sqrt(h))), 6)

    @arrow_udf("struct<station_id:bigint,lon:double,lat:double>")
    def nearest(lon: pa.Array, lat: pa.Array) -> pa.Array:
        x, y = lon.to_numpy(zero_copy_only=False), lat.to_numpy(zero_copy_only=False)
        start = np.searchsorted(lats, y)
        best, chosen = np.full(len(x), np.inf), np.zeros(len(x), np.int64)
        for side in (0, -1):  # from the listing's latitude to the north, then to the south
            open_, step = np.arange(len(x)), 0
            while len(open_):
                at = start[open_] + (step if side == 0 else -1 - step)
                inside = (at >= 0) & (at < len(ids))
                open_, at = open_[inside], at[inside]
                apart = distance(x[open_], y[open_], lons[at], lats[at])
                nearer = (apart < best[open_]) | (apart == best[open_]) & (ids[at] < ids[chosen[open_]])
                best[open_[nearer]], chosen[open_[nearer]] = apart[nearer], at[nearer]
                # No later station of this side is nearer than this latitude is.
                bound = EARTH_RADIUS_M * np.radians(np.abs(lats[at] - y[open_])) - 1e-5 if spherical else (lats[at] - y[open_]) ** 2
                open_, step = open_[bound <= best[open_]], step + 1
        return pa.StructArray.from_arrays([pa.array(v[chosen]) for v in (ids, lons, lats)], ["station_id", "lon", "lat"])

    return nearest


def _nearest_by_grid(located: DataFrame, stations: DataFrame, spherical: bool) -> DataFrame:
    remaining = located.select("id", "lon", "lat")
    results = []
    for i, width in enumerate(GRID_LEVELS):
        last = i == len(GRID_LEVELS) - 1
        pairs = _neighbour_block(remaining, width).join(_station_cells(stations, width), ["gx", "gy"])
        d2 = planar_d2(F.col("lon"), F.col("lat"), F.col("s_lon"), F.col("s_lat"))
        meters = haversine_m(F.col("lon"), F.col("lat"), F.col("s_lon"), F.col("s_lat"))
        if spherical:
            rank = F.struct(F.round(meters, 6).alias("k"), F.col("station_id"), d2.alias("d2"), meters.alias("m"),
                            F.col("s_lon"), F.col("s_lat"))
        else:
            rank = F.struct(d2.alias("k"), F.col("station_id"), d2.alias("d2"), meters.alias("m"),
                            F.col("s_lon"), F.col("s_lat"))
        best = pairs.groupBy("id", "lon", "lat").agg(F.min(rank).alias("b"))
        if spherical:
            exact = F.col("b.m") <= _spherical_bound(F.col("lat"), width)
        else:
            exact = F.col("b.d2") <= F.lit(width * width)
        if not last:
            best = best.withColumn("_exact", exact)
            results.append(best.where("_exact"))
            # Listings with no station in their block, or only a far one, go one level up.
            resolved = best.where("_exact").select("id")
            remaining = remaining.join(resolved, "id", "left_anti")
        else:
            results.append(best)
    out = results[0].select("id", "b")
    for r in results[1:]:
        out = out.unionByName(r.select("id", "b"))
    return out.select("id", F.col("b.station_id").alias("station_id"), F.col("b.s_lon").alias("station_lon"),
                      F.col("b.s_lat").alias("station_lat"), F.col("b.d2").alias("d2"), F.col("b.m").alias("meters"))


def located_points(listings: DataFrame) -> DataFrame:
    return listings.where(F.col("location").isNotNull()).select(
        "id", F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"))


def fill_metro_distance(listings: DataFrame, stations: DataFrame, run_ts: Column, recompute: bool = False) -> DataFrame:
    """Every listing; located ones without a distance (or all located ones when ``recompute``)
    get the rounded great-circle metres to their planar-nearest station."""
    need = F.col("location").isNotNull()
    if not recompute:
        need = need & F.col("nearest_metro_meters").isNull()
    todo = listings.where(need)
    nearest = nearest_station(located_points(todo), stations).select(
        "id", rounded_meters(F.col("meters")).alias("_m"))
    j = todo.join(nearest, "id", "left")
    has = F.col("_m").isNotNull()
    changed = has & ~F.col("_m").eqNullSafe(F.col("nearest_metro_meters"))
    touched = changed if recompute else has
    filled = (j.withColumn("updated_at", F.when(touched, run_ts).otherwise(F.col("updated_at")))
               .withColumn("_filled", touched)
               .withColumn("nearest_metro_meters", F.when(has, F.col("_m")).otherwise(F.col("nearest_metro_meters")))
               .drop("_m"))
    rest = listings.where(~F.coalesce(need, F.lit(False)))
    return rest.unionByName(filled.select(*listings.columns, "_filled"), allowMissingColumns=True)


def pairs_within(located: DataFrame, stations: DataFrame, max_meters: float) -> DataFrame:
    """Every (listing, station) pair within ``max_meters`` on the sphere, via a grid join whose
    cells are wider than ``max_meters`` in both directions at the stations' latitudes."""
    max_abs_lat = stations.select(F.max(F.abs("lat"))).scalar()
    lat_w = math.degrees(max_meters / EARTH_RADIUS_M) * 1.01
    # Longitude cells widen toward the poles so a cell spans max_meters at every station latitude.
    lon_w = F.lit(lat_w) / F.cos(F.radians(F.least(max_abs_lat + F.lit(2 * lat_w), F.lit(89.999))))
    st = (stations.select("station_id", F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat"))
          .withColumn("gx", F.floor(F.col("s_lon") / lon_w)).withColumn("gy", F.floor(F.col("s_lat") / lat_w)))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _NEIGHBOURS])
    pts = (located.withColumn("_o", F.explode(offsets))
           .withColumn("gx", F.floor(F.col("lon") / lon_w) + F.col("_o.dx"))
           .withColumn("gy", F.floor(F.col("lat") / lat_w) + F.col("_o.dy")))
    pairs = pts.join(st, ["gx", "gy"])
    meters = haversine_m(F.col("lon"), F.col("lat"), F.col("s_lon"), F.col("s_lat"))
    return pairs.select("id", "station_id", meters.alias("meters")).where(F.col("meters") <= max_meters)
