"""Exact nearest neighbours on a sphere by tiles that hold about equally many candidates.

Quantiles of latitude cut each kind's candidates into strips, and quantiles of longitude cut the strips
into tiles, so a dense town has many small tiles and open country a few wide ones. A place first
meets the tile it lies in. Its nearest there tell how far it has to look, and only if another tile reaches
into that distance does it meet that one too.

Places are compared, not rows: all rows at one place share their neighbours, and a place holds no
more candidates than can be named. So a tower with a thousand flats costs as much as a house.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstar.llm.tables import save

EARTH_KM = 6371.0
TILE = 20_000  # candidates, or places, that a task compares at a time
_CUTS = 256  # strips at most, and tiles in a strip
_LEAF = 256

Boxes = dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two places in degrees."""
    across, along = (F.sin(F.radians(b - a) / 2) for a, b in ((lat_a, lat_b), (lon_a, lon_b)))
    half = across * across + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * along * along
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


# ---------------------------------------------------------------- within a task

def _in_space(places: pa.Table) -> np.ndarray:
    """Points on the unit sphere, where neither the date line nor the poles are special."""
    lat, lon = (np.radians(places[c].to_numpy()) for c in ("lat", "lon"))
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def _leaves(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    if len(rows) <= _LEAF:
        return [rows]
    half, axis = len(rows) // 2, np.argmax(np.ptp(points[rows], axis=0))
    rows = rows[np.argpartition(points[rows, axis], half)]
    return _leaves(points, rows[:half]) + _leaves(points, rows[half:])


def _gaps(low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """The least distance from each box, or point, to each other box."""
    return np.sqrt(sum(np.maximum(0, np.maximum(lows[:, i] - high[:, i, None], low[:, i, None] - highs[:, i])) ** 2 for i in range(3)))


def _reach(gaps: np.ndarray, n: int) -> np.ndarray:
    """Distance of the ``n``-th nearest, with some slack for rounding; infinite where there are fewer."""
    if gaps.shape[1] < n:
        return np.full(len(gaps), np.inf)
    return np.partition(gaps, n - 1, axis=1)[:, n - 1] * (1 + 1e-9) + 1e-14


def _nearest(points: np.ndarray, held: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Some points at a time: their rows, how many of ``held`` are within reach of each, which, and the reach."""
    leaves = _leaves(held, np.arange(len(held)))
    lows, highs = (np.stack([end(held[rows], axis=0) for rows in leaves]) for end in (np.min, np.max))
    home = np.concatenate([np.argmin(_gaps(p, p, lows, highs), axis=1) for p in np.array_split(points, len(points) // 4096 + 1)])
    order = np.argsort(home, kind="stable")
    for together in np.split(order, np.flatnonzero(np.diff(home[order])) + 1):
        for rows in np.array_split(together, len(together) // _LEAF + 1):
            p, own = points[rows], held[leaves[home[together[0]]]]
            met = (_gaps(p, p, lows, highs) <= _reach(_gaps(p, p, own, own), n)[:, None]).any(axis=0)
            others = np.concatenate([leaves[i] for i in np.flatnonzero(met)])
            gaps = _gaps(p, p, held[others], held[others])
            reach = _reach(gaps, n)
            near = gaps <= reach[:, None]
            yield rows, near.sum(axis=1), others[np.nonzero(near)[1]], reach


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


def _meeting(n: int, boxes: Boxes) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Joins the places of a tile with its candidates. ``others`` are the tiles of ``boxes`` that a place has to meet too."""
    def meet(key: tuple, places: pa.Table, held: pa.Table) -> pa.Table:
        kind, tile = key[0].as_py(), key[1].as_py()
        names = [c for c in held.column_names if c not in ("kind", "tile", "part")]
        tiles, lows, highs = boxes.get(kind, (np.zeros(0, np.int32), np.zeros((0, 3)), np.zeros((0, 3))))
        points, parts = _in_space(places), []
        for rows, sizes, found, reach in _nearest(points, _in_space(held), n) if len(places) and len(held) else ():
            p = points[rows]
            around = np.flatnonzero((_gaps(p.min(axis=0)[None], p.max(axis=0)[None], lows, highs)[0] <= reach.max()) & (tiles != tile))
            more = _gaps(p, p, lows[around], highs[around]) <= reach[:, None]
            parts.append((rows, sizes, found, more.sum(axis=1), tiles[around[np.nonzero(more)[1]]]))
        rows, sizes, found, more, others = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else [np.zeros(0, np.int32)] * 5
        named = held.select(names).take(pa.array(found)).combine_chunks()
        structs = pa.StructArray.from_arrays([named[c].combine_chunks() for c in names], names)
        at = places.select(["kind", "lat", "lon"]).take(pa.array(rows))
        return at.append_column("nearest", _lists(structs, sizes)).append_column("others", _lists(pa.array(others, pa.int32()), more))

    return meet


# ---------------------------------------------------------------- over the cluster

def _cuts(rows: DataFrame, keys: list[str], column: str, pieces: Column) -> DataFrame:
    """Per group the values of ``column`` that cut it into about ``pieces`` equal parts, none of them empty."""
    ends = rows.groupBy(*keys).agg(F.percentile_approx(column, [i / _CUTS for i in range(_CUTS)], 10_000).alias("q"), F.min(column).alias("least"),
                                   F.least(F.ceil(pieces), F.lit(_CUTS)).cast("int").alias("pieces"))
    chosen = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda i: F.get("q", F.floor(i * _CUTS / F.col("pieces")).cast("int")))
    return ends.select(*keys, F.array_distinct(F.filter(chosen, lambda v: v > F.col("least"))).alias(f"{column}_cuts"))


def _tiled(rows: DataFrame, strips: DataFrame, tiles: DataFrame) -> DataFrame:
    def place(column: str) -> Column:
        return F.size(F.filter(f"{column}_cuts", lambda v: v <= F.col(column)))

    return (rows.join(strips, "kind").withColumn("strip", place("lat")).join(tiles, ["kind", "strip"])
            .withColumn("tile", F.col("strip") * _CUTS + place("lon")).drop("strip", "lat_cuts", "lon_cuts"))


def _met(places: DataFrame, held: DataFrame, n: int, boxes: Boxes, tile_rows: int) -> DataFrame:
    """Places with the nearest candidates of their tile. Where many places share a tile, they meet it in parts."""
    parts = places.groupBy("kind", "tile").agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("parts"))
    asked = places.join(parts, ["kind", "tile"]).withColumn("part", F.pmod(F.hash("lat", "lon"), "parts")).drop("parts")
    offered = held.join(parts, ["kind", "tile"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    named = T.StructType([f for f in held.schema if f.name not in ("kind", "tile")])
    schema = T.StructType([*places.select("kind", "lat", "lon").schema, T.StructField("nearest", T.ArrayType(named)),
                           T.StructField("others", T.ArrayType(T.IntegerType()))])
    keys = ["kind", "tile", "part"]
    return asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(_meeting(n, boxes), schema)


def _boxes(held: DataFrame) -> Boxes:
    """The space that each tile's candidates take up."""
    lat, lon = F.radians("lat"), F.radians("lon")
    space = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    ends = [end(c).alias(f"{end.__name__}_{name}") for end in (F.min, F.max) for name, c in space.items()]
    by_kind: dict[str, list] = {}
    for kind, *box in held.groupBy("kind", "tile").agg(*ends).collect():  # a row for thousands of candidates
        by_kind.setdefault(kind, []).append(box)
    return {kind: (np.array([b[0] for b in found], np.int32), np.array([b[1:4] for b in found]) - 1e-14, np.array([b[4:] for b in found]) + 1e-14)
            for kind, found in by_kind.items()}


def nearest_on_sphere(places: DataFrame, candidates: DataFrame, n: int, tile_rows: int = TILE) -> DataFrame:
    """``places(kind, lat, lon)`` and ``candidates(kind, lat, lon, id, …)`` → each distinct place with
    ``nearest``, an array of ``(km, id, …)``: its ``n`` nearest candidates of the same kind in order of distance,
    then id. Fewer candidates give a shorter array, none gives no row. Kind, place and id may not be null."""
    # Of candidates at one place only the first n ids can ever be among n neighbours.
    at_place = F.row_number().over(Window.partitionBy("kind", "lat", "lon").orderBy("id"))
    named = save(candidates.withColumn("_n", at_place).where(F.col("_n") <= n).drop("_n"), "nearest-candidates")
    strips = save(_cuts(named, ["kind"], "lat", F.sqrt(F.count(F.lit(1)) / tile_rows)), "nearest-strips")
    in_strips = named.join(strips, "kind").withColumn("strip", F.size(F.filter("lat_cuts", lambda v: v <= F.col("lat"))))
    tiles = save(_cuts(in_strips, ["kind", "strip"], "lon", F.count(F.lit(1)) / tile_rows), "nearest-tiles")
    held = _tiled(named, strips, tiles)
    asked = _tiled(places.select("kind", "lat", "lon").distinct(), strips, tiles)

    first = save(_met(asked, held, n, _boxes(held), tile_rows), "nearest-first")
    beyond = first.where(F.size("others") > 0)
    second = _met(beyond.select("kind", "lat", "lon", F.explode("others").alias("tile")), held, n, {}, tile_rows)
    merged = beyond.unionByName(second).groupBy("kind", "lat", "lon").agg(F.flatten(F.collect_list("nearest")).alias("nearest"))
    more = [c for c in candidates.columns if c not in ("kind", "lat", "lon", "id")]
    by_distance = F.transform("nearest", lambda c: F.struct(
        distance_km(F.col("lat"), F.col("lon"), c["lat"], c["lon"]).alias("km"), c["id"].alias("id"), *[c[m].alias(m) for m in more]))
    return (first.where(F.size("others") == 0).select("kind", "lat", "lon", "nearest").unionByName(merged)
            .select("kind", "lat", "lon", F.slice(F.sort_array(by_distance), 1, n).alias("nearest")))
