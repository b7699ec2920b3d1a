"""Nearest neighbours on the globe, found through nested grids.

Points are placed in space, so that the date line and the poles need no care, and in
grids whose cells halve in size from one level to the next.  A point looks for its
neighbours at the finest level where its own cell holds enough points.  The farthest
of those is less than two cell sizes away, so the cells around the point one level
up are sure to hold all neighbours.  A cell has few points that search at its level,
because their own smaller cells are nearly empty: the work grows with the number of
points, however crowded some places are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Cell sizes in earth radii: level 0 is one cell around the globe, the last is 24 m wide.
LEVELS = 21
WHOLE = 4.0


def _cell(level: Column, axis: str) -> Column:
    return F.floor((F.col(axis) + 1) * F.pow(F.lit(2.0), level) / WHOLE)


def _in_space(points: DataFrame) -> DataFrame:
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    return points.select(
        "id", "latitude", "longitude",
        (F.cos(latitude) * F.cos(longitude)).alias("x"), (F.cos(latitude) * F.sin(longitude)).alias("y"),
        F.sin(latitude).alias("z"))


def great_circle_order(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Grows with the great-circle distance of two points; equal for distances that differ by rounding only."""
    half = [F.sin(F.radians(a - b) / 2) for a, b in ((latitude, other_latitude), (longitude, other_longitude))]
    return F.round(half[0] * half[0] + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half[1] * half[1], 15)


def nearest_points(points: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``(id, neighbour)``: the ``k`` candidates nearest to each point, itself excluded.

    Both tables have ``id``, ``latitude`` and ``longitude``; equal distances go to the
    smaller id.  Rows without a coordinate are left out.  Fewer than ``k`` rows come
    back for a point only if there are fewer candidates.
    """
    placed = "id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
    # Of candidates at one place, only the k + 1 smallest ids can be anybody's neighbours.
    at_place = Window.partitionBy("latitude", "longitude").orderBy("id")
    distinct = candidates.where(placed).select("id", "latitude", "longitude").distinct()
    known = _in_space(distinct.withColumn("rank", F.row_number().over(at_place)).where(F.col("rank") <= k + 1))
    levels = F.sequence(F.lit(0), F.lit(LEVELS - 1))
    level = F.col("level")
    gridded = known.select("*", F.explode(levels).alias("level")).select(
        "*", *[_cell(level, axis).alias(f"cell_{axis}") for axis in "xyz"])
    cell = ["level", "cell_x", "cell_y", "cell_z"]
    full = gridded.groupBy(*cell).agg(F.count("*").alias("held")).where(F.col("held") > k).select(*cell)

    asking = _in_space(points.where(placed).select("id", "latitude", "longitude"))
    own = asking.select("id", *"xyz", F.explode(levels).alias("level")).select(
        "id", "level", *[_cell(level, axis).alias(f"cell_{axis}") for axis in "xyz"])
    finest = own.join(full, cell).groupBy("id").agg(F.max("level").alias("finest"))
    asking = asking.join(finest, "id", "left").withColumn(
        "level", F.greatest(F.coalesce("finest", F.lit(0)) - 1, F.lit(0)))
    for axis in "xyz":
        around = F.sequence(_cell(level, axis) - 1, _cell(level, axis) + 1)
        asking = asking.withColumn(f"cell_{axis}", F.explode(around))
    asking = asking.select(*cell, F.col("id").alias("asking"), F.col("latitude").alias("own_latitude"),
                           F.col("longitude").alias("own_longitude"))
    met = asking.join(gridded.select(*cell, "id", "latitude", "longitude"), cell).where("id <> asking")
    distance = great_circle_order(F.col("own_latitude"), F.col("own_longitude"), F.col("latitude"), F.col("longitude"))
    # Each task keeps its k nearest of a point before anything is shuffled.
    order = Window.partitionBy("asking").orderBy("distance", "id")
    ranked = met.select("asking", "id", distance.alias("distance")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(F.col("asking").alias("id"), F.col("id").alias("neighbour"))
