"""Active devices that stand far from their outlet, and the outlet they stand next to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxlens.plans.locations import active_devices, read_registries
from taxlens.sources.tables import read_table

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
#: Each level divides the cells of the one before by this along every axis; the last ones measure some 100 m.
_SPLIT, _LEVELS = 8, 6
#: Far above rounding, and less than a hundredth of a millimetre on the ground.
_SLACK = 1e-12


def _degrees(text: Column, limit: int) -> Column:
    """A coordinate as a number, or NULL if it is no plain decimal number, 0, or out of range."""
    plain = F.regexp_replace(text, r"^\s+|\s+$", "")
    value = F.when(plain.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), plain.try_cast("double"))
    return F.when((value != 0) & value.between(-limit, limit), value)


def with_position(rows: DataFrame) -> DataFrame:
    """Rows whose text latitude and longitude are usable, with `lat` and `lon` as numbers."""
    return rows.withColumns({"lat": _degrees(F.col("latitude"), 90), "lon": _degrees(F.col("longitude"), 180)}).where(
        "lat IS NOT NULL AND lon IS NOT NULL"
    )


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    half = lambda a, b: F.sin(F.radians(b - a) / 2) ** 2
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _in_space(rows: DataFrame) -> DataFrame:
    """Rows with their point on a sphere of radius 1, where cells have no seam or poles."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return rows.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(level: int) -> Column:
    """The cell of a point on a level; the first level has one cell, which is twice as wide as the sphere."""
    return F.struct(*(F.floor((F.col(a) + 1) / 4 * _SPLIT**level).alias(a) for a in AXES))


def nearest_positions(points: DataFrame, positions: DataFrame) -> DataFrame:
    """For each `lat`, `lon` of `points`, the nearest row of `positions` (nopd, lat, lon): its `nearest_nopd` and `nearest_km`.

    Cells are opened level by level, and only those that can hold the nearest position: no cell is kept that
    begins farther away than a position already known. A point thus meets a few cells of each level, wherever it
    lies and however crowded they are. Of outlets at the same position, the smallest id counts.
    """
    places = _in_space(positions.groupBy("lat", "lon").agg(F.min("nopd").alias("nopd")))
    point = Window.partitionBy("lat", "lon")
    around = _in_space(points.select("lat", "lon").distinct()).withColumn("cell", _cell(0))
    for level in range(1, _LEVELS + 1):
        cells = places.groupBy(_cell(level - 1).alias("cell"), _cell(level).alias("inner")).agg(
            *(f(a).alias(f"{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))),
            F.min(F.struct(*AXES)).alias("member"),
        )
        gap = lambda a: F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)) ** 2
        away = lambda a: (F.col(a) - F.col(f"member.{a}")) ** 2
        total = lambda part: F.sqrt(part("x") + part("y") + part("z"))
        around = (
            around.join(cells, "cell").select("lat", "lon", *AXES, F.col("inner").alias("cell"), total(gap).alias("from"), total(away).alias("known"))
            .withColumn("known", F.min("known").over(point)).where(F.col("from") <= F.col("known") + _SLACK).drop("from", "known")
        )
    there = places.select(_cell(_LEVELS).alias("cell"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "nopd")
    km = distance_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))
    nearest = around.join(there, "cell").groupBy("lat", "lon").agg(F.min(F.struct(km.alias("km"), "nopd")).alias("nearest"))
    return nearest.select("lat", "lon", F.col("nearest.nopd").alias("nearest_nopd"), F.col("nearest.km").alias("nearest_km"))


def misplaced_devices(agents: DataFrame, registries: Sequence[DataFrame], max_km: float = 1.0) -> DataFrame:
    """Active devices more than `max_km` from every position of their own outlet, with the outlet nearest to them.

    An outlet stands wherever its agents report it. Devices and agents without a usable position, and devices whose
    outlet has none, are left out.
    """
    positions = with_position(agents.where("nopd IS NOT NULL")).select("nopd", "lat", "lon").distinct()
    devices = with_position(active_devices(registries))
    own = positions.select("nopd", F.col("lat").alias("own_lat"), F.col("lon").alias("own_lon"))
    columns = ["nopd", "iphost", "latitude", "longitude", "lat", "lon"]
    km = distance_km(F.col("lat"), F.col("lon"), F.col("own_lat"), F.col("own_lon"))
    away = devices.join(own, "nopd").groupBy(*columns).agg(F.min(km).alias("own_km")).where(F.col("own_km") > max_km)
    return away.join(nearest_positions(away, positions), ["lat", "lon"]).select(*columns[:4], "own_km", "nearest_nopd", "nearest_km")


def misplaced_devices_job(spark: SparkSession, data_dir: str, max_km: float = 1.0) -> DataFrame:
    return misplaced_devices(read_table(spark, data_dir, "agents"), read_registries(spark, data_dir), max_km)
