"""Nearest places on the globe, found through a grid instead of comparing all with all."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.session import checkpointed

EARTH_RADIUS = 6371.0
#: Side of the smallest grid cubes in km, its growth, and how often it grows until one cube holds the Earth.
_SIDE = 16.0
_GROWTH = 4.0
_TOP = 5
# More than the number of smallest cubes along the Earth's diameter.
_CUBES = 2048


def _axes(latitude: Column, longitude: Column) -> dict[str, Column]:
    """The point in km from a corner of the cube around the Earth, for degrees."""
    phi, turn = F.radians(latitude), F.radians(longitude)
    unit = {"_x": F.cos(phi) * F.cos(turn), "_y": F.cos(phi) * F.sin(turn), "_z": F.sin(phi)}
    return {k: F.greatest(v * EARTH_RADIUS + EARTH_RADIUS, F.lit(0.0)) for k, v in unit.items()}


def _side(level: Column) -> Column:
    return F.lit(_SIDE) * F.pow(F.lit(_GROWTH), level)


def _cube(at: Column, level: Column) -> Column:
    return F.floor(at / _side(level))


def _reach(level: Column) -> Column:
    """How far the nearest place can be if the cube of ``level`` holds one, with room for ties in whole kilometres."""
    return _side(level) * math.sqrt(3) + 2


def _key(level: Column, x: Column, y: Column, z: Column) -> Column:
    return ((level.cast("long") * _CUBES + x) * _CUBES + y) * _CUBES + z


def _dealt(located: DataFrame, group: str, smallest: DataFrame, own_cube: Column) -> DataFrame:
    """``located`` places in their cubes at each level that a seeker of their group compares."""
    compared = smallest.select(group, "_level").distinct()
    return located.join(compared, group).select(group, own_cube, "_place", "_x", "_y", "_z")


def _searched(smallest: DataFrame) -> DataFrame:
    """Each seeker once for every cube of its level that its reach touches."""
    level, reach = F.col("_level"), F.col("_reach")
    for axis in ("_x", "_y", "_z"):
        first = _cube(F.greatest(F.col(axis) - reach, F.lit(0.0)), level)
        last = _cube(F.least(F.col(axis) + reach, F.lit(2 * EARTH_RADIUS)), level)
        smallest = smallest.select("*", F.explode(F.sequence(first, last)).alias(f"{axis}_cube"))
    return smallest.withColumn("_cube", _key(level, F.col("_x_cube"), F.col("_y_cube"), F.col("_z_cube")))


def nearest_places(seekers: DataFrame, places: DataFrame, group: str, name: str, value: str) -> DataFrame:
    """For each seeker the nearest place of its group: ``group, name, source, distance_km, value``.

    Both tables have ``group``, ``name``, ``latitude`` and ``longitude`` (degrees), places also ``value``.
    Distances are great circles, rounded to whole kilometres; ties go to the smallest name.
    Seekers whose group has no place are left out.

    Space is cut into cubes of sides that grow fourfold from level to level.  The smallest cube around
    a seeker that holds any place limits how far the nearest can be, and only places within that
    reach are compared.  They lie in at most eight cubes of the next side.  Places are dealt to
    the cubes of those levels alone that seekers of their group compare.
    """
    # of places at one point only the smallest name can be an answer
    points = places.groupBy(group, "latitude", "longitude").agg(F.min(F.struct(F.col(name).alias("source"), F.col(value).alias("value"))).alias("_place"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(_TOP))).alias("_level")
    level = F.col("_level")
    own_cube = _key(level, *(_cube(F.col(axis), level) for axis in ("_x", "_y", "_z"))).alias("_cube")
    axes = [c.alias(k) for k, c in _axes(F.col("latitude"), F.col("longitude")).items()]
    located = points.select(group, "_place", *axes)

    looking = seekers.select(group, name, *axes)
    held = places.select(group, *axes, levels).select(group, own_cube).distinct()
    smallest = looking.select("*", levels).select("*", own_cube).join(held, [group, "_cube"]).groupBy(
        group, name, "_x", "_y", "_z").agg(F.least(F.min("_level") + 1, F.lit(_TOP)).alias("_level"), _reach(F.min("_level")).alias("_reach"))
    # read for the levels and for the comparison
    smallest = checkpointed(smallest)
    cubes = _dealt(located, group, smallest, own_cube)

    near = _searched(smallest).select(group, name, "_cube", "_reach", *(F.col(a).alias(f"_at{a}") for a in ("_x", "_y", "_z")))
    chord = F.sqrt(sum(((F.col(a) - F.col(f"_at{a}")) * (F.col(a) - F.col(f"_at{a}")) for a in ("_x", "_y", "_z")), F.lit(0.0)))
    distance = F.round(2 * EARTH_RADIUS * F.asin(F.least(chord / (2 * EARTH_RADIUS), F.lit(1.0)))).cast("int")
    best = near.join(cubes, [group, "_cube"]).where(chord <= F.col("_reach")).groupBy(group, name).agg(F.min(F.struct(distance.alias("distance_km"), "_place")).alias("_best"))
    return best.select(group, name, F.col("_best._place.source").alias("source"), F.col("_best.distance_km").alias("distance_km"), F.col("_best._place.value").alias("value"))
