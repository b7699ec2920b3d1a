"""Station temperatures year by year: gaps, breaks and the globe as a whole.

A station's value for a year is the mean of its readings in that year, its normal the
mean of its yearly values.  There is one row for each station and calendar year, so
whatever is ordered by year within a station stays small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climaframe.operators.facts import SERIES_SQL
from climaframe.operators.nearest import nearest_points


def station_years(values: DataFrame) -> DataFrame:
    """``(location_id, year, value)`` for every year with readings; ``value`` is null if none holds one.

    ``values`` are series rows of station temperatures; only float readings count.
    """
    return values.groupBy("location_id", "year").agg(F.avg("float_reading").alias("value"))


def station_anomalies(years: DataFrame) -> DataFrame:
    """Years with a value, with the station's ``normal`` and the ``anomaly`` against it."""
    filled = years.where(F.col("value").isNotNull())
    normals = filled.groupBy("location_id").agg(F.avg("value").alias("normal"))
    return filled.join(normals, "location_id").withColumn("anomaly", F.col("value") - F.col("normal"))


def fill_station_gaps(values: DataFrame, locations: DataFrame, k: int = 5) -> DataFrame:
    """An estimate for every station and year that has readings but no value.

    The estimate is the station's normal plus the mean anomaly of its donors in that
    year: the ``k`` nearest other stations that have coordinates and any value at
    all.  ``donors`` counts those with a value in that year.  The estimate is null
    without donors or normal.  Only measured values are used, never estimates.
    """
    years = station_years(values)
    anomalies = station_anomalies(years)
    gaps = years.where(F.col("value").isNull()).select("location_id", "year")
    places = locations.select(F.col("location_id").alias("id"), "latitude", "longitude")
    lacking = places.join(gaps.select(F.col("location_id").alias("id")).distinct(), "id", "left_semi")
    able = places.join(anomalies.select(F.col("location_id").alias("id")).distinct(), "id", "left_semi")
    donors = nearest_points(lacking, able, k).toDF("location_id", "donor")
    given = gaps.join(donors, "location_id").join(
        anomalies.select(F.col("location_id").alias("donor"), "year", "anomaly"), ["donor", "year"])
    means = given.groupBy("location_id", "year").agg(F.avg("anomaly").alias("mean"), F.count("*").alias("donors"))
    normals = anomalies.select("location_id", "normal").groupBy("location_id").agg(F.first("normal").alias("normal"))
    return gaps.join(means, ["location_id", "year"], "left").join(normals, "location_id", "left").select(
        "location_id", "year", (F.col("normal") + F.col("mean")).alias("estimate"),
        F.coalesce("donors", F.lit(0)).alias("donors"))


def station_breaks(values: DataFrame, threshold: float = 9.17) -> DataFrame:
    """Every station value, corrected for the year in which the station jumped.

    A station is compared with the mean anomaly of its country's other stations.  The
    standard normal homogeneity test splits the standardised differences where the
    means of both sides are farthest from zero; a statistic above ``threshold`` marks a
    break, whose first year is ``break_year``.  Values before it are shifted by the
    change of the mean difference.  Statistics within 1e-9 of each other count as
    equal and the earliest of them wins; differences that all agree within 1e-9 hold
    no break.  A year without other stations has no difference.
    """
    years = station_years(values)
    countries = values.groupBy("location_id").agg(F.first("country").alias("country"))
    anomalies = station_anomalies(years).join(countries, "location_id")
    totals = anomalies.groupBy("country", "year").agg(F.sum("anomaly").alias("total"), F.count("*").alias("stations"))
    others = (F.col("total") - F.col("anomaly")) / (F.col("stations") - 1)
    compared = anomalies.join(totals, ["country", "year"]).where("stations > 1").select(
        "location_id", "year", (F.col("anomaly") - others).alias("d"))
    station = Window.partitionBy("location_id")
    so_far = station.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    z = F.try_divide(F.col("d") - F.avg("d").over(station), F.stddev_samp("d").over(station))
    steps = compared.withColumns({
        "z": z, "n": F.count("*").over(station), "spread": F.max("d").over(station) - F.min("d").over(station),
        "k": F.row_number().over(station.orderBy("year")), "next_year": F.lead("year").over(station.orderBy("year")),
        "d_before": F.avg("d").over(so_far), "d_total": F.sum("d").over(station)})
    steps = steps.withColumns({"z_before": F.sum("z").over(so_far), "z_total": F.sum("z").over(station)})
    rest = F.col("n") - F.col("k")
    z_behind = F.col("z_total") - F.col("z_before")
    statistic = F.pow("z_before", F.lit(2)) / F.col("k") + F.pow(z_behind, F.lit(2)) / rest
    shift = (F.col("d_total") - F.col("k") * F.col("d_before")) / rest - F.col("d_before")
    tested = steps.where((F.col("k") < F.col("n")) & (F.col("spread") > 1e-9)).select(
        "location_id", F.col("next_year").alias("break_year"), "k", statistic.alias("t"), shift.alias("shift"))
    tested = tested.withColumn("largest", F.max("t").over(station))
    breaks = tested.where((F.col("largest") > threshold) & (F.col("t") >= F.col("largest") - 1e-9)).groupBy("location_id").agg(
        F.min_by(F.struct("break_year", "shift"), "k").alias("b"))
    moved = F.when(F.col("year") < F.col("b.break_year"), F.col("b.shift")).otherwise(0.0)
    return anomalies.join(breaks, "location_id", "left").select(
        "location_id", "year", "value", (F.col("value") + moved).alias("adjusted"),
        F.col("b.break_year").alias("break_year"))


def global_temperature(values: DataFrame, locations: DataFrame, first_year: int = 1951, last_year: int = 1980) -> DataFrame:
    """One anomaly for the globe and each year, in which crowded regions count no more than others.

    A station's anomaly is its value minus its mean in the base period; stations
    without a value in that period drop out, as do those off the map.  Stations are
    averaged in cells of 5 by 5 degrees, and cells by the cosine of their middle
    latitude.  A cell holds its southern and western edge.
    """
    years = station_years(values).where(F.col("value").isNotNull())
    bases = years.where(F.col("year").between(first_year, last_year)).groupBy("location_id").agg(
        F.avg("value").alias("base"))
    row = F.least(F.floor((F.col("latitude") + 90) / 5), F.lit(35))
    column = F.floor((F.col("longitude") + 180) / 5) % 72
    cells = locations.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").select(
        "location_id", row.alias("row"), column.alias("column"))
    of_cells = years.join(bases, "location_id").join(cells, "location_id").groupBy("year", "row", "column").agg(
        F.avg(F.col("value") - F.col("base")).alias("anomaly"), F.count("*").alias("stations"))
    weight = F.cos(F.radians(F.col("row") * 5 - 87.5))
    return of_cells.groupBy("year").agg(
        (F.sum(F.col("anomaly") * weight) / F.sum(weight)).alias("anomaly"), F.count("*").alias("cells"),
        F.sum("stations").alias("stations"))


def _nearest_centres(stations: DataFrame, centres: list[dict[int, float]]) -> DataFrame:
    """Stations with the ``nearest`` centre: its ``distance`` and number, ``cluster``.

    ``stations`` hold their anomalies as ``years``, ``centres`` one anomaly for each year;
    the calendar bounds the size of both.
    """
    known = sorted({year for centre in centres for year in centre})
    tables = [np.array([centre.get(year, np.nan) for year in known] + [np.nan]) for centre in centres]

    @F.pandas_udf("distance double, cluster int")
    def nearest(years: pd.Series, anomalies: pd.Series) -> pd.DataFrame:
        lengths = years.map(len).to_numpy()
        first, flat, values = lengths.cumsum() - lengths, np.concatenate(years.tolist()), np.concatenate(anomalies.tolist())
        # Years that no centre has are looked up behind the last known one.
        place = np.where(np.isin(flat, known), np.searchsorted(known, flat), len(known))
        distance, cluster = np.full(len(years), np.inf), np.zeros(len(years), int)
        for number, centre in enumerate(tables, 1):
            squares = np.square(values - centre[place])
            shared = np.add.reduceat(~np.isnan(squares), first, dtype=int)
            mean = np.where(shared > 0, np.add.reduceat(np.nan_to_num(squares), first) / np.maximum(shared, 1), np.inf)
            cluster[mean < distance] = number
            distance = np.minimum(distance, mean)
        found = pd.DataFrame({"distance": distance, "cluster": pd.Series(cluster, dtype="Int32")})
        return found.where(found["cluster"] > 0)

    return stations.withColumn("nearest", nearest("years.year", "years.anomaly"))


def similar_climates(values: DataFrame, k: int = 8, rounds: int = 20) -> DataFrame:
    """Stations grouped by how their temperatures rise and fall, despite gaps in their records.

    A station's distance from a centre is the mean squared difference of their
    anomalies over the years both have.  The first centres are the ``k`` stations with
    most years.  In each round every station joins its nearest centre, then each
    centre becomes the mean of its members, year by year; one without members stays.
    Ties go to the smaller id and number.  A station that shares no year with any
    centre has no cluster.  The years of a station are one row, so that a round
    shuffles only the means.
    """
    stations = station_anomalies(station_years(values)).groupBy("location_id").agg(
        F.collect_list(F.struct("year", "anomaly")).alias("years")).checkpoint()
    longest = stations.orderBy(F.desc(F.size("years")), "location_id").limit(k).collect()
    centres: list[dict[int, float]] = [dict(row["years"]) for row in longest]
    for _ in range(rounds - 1):
        members = _nearest_centres(stations, centres).where("nearest.cluster IS NOT NULL")
        means = members.select("nearest.cluster", F.inline("years")).groupBy("cluster", "year").agg(
            F.avg("anomaly").alias("mean")).collect()
        moved: list[dict[int, float]] = [{} for _ in centres]
        for row in means:
            moved[row["cluster"] - 1][row["year"]] = row["mean"]
        moved = [new or old for new, old in zip(moved, centres)]
        # Centres stay in place, but for rounding, once no station changes its own.
        if all(new.keys() == old.keys() and all(abs(new[year] - old[year]) < 1e-12 for year in new)
               for new, old in zip(moved, centres)):
            break
        centres = moved
    return _nearest_centres(stations, centres).select("location_id", "nearest.cluster", "nearest.distance")


# DuckDB statements of the same results, used as tests of the plans above.
_YEARS_SQL = f"""
years AS (SELECT location_id, any_value(country) AS country, year, avg(float_reading) AS value FROM ({SERIES_SQL})
          WHERE level = 'station' AND sensor_type = 'temperature' GROUP BY location_id, year),
normals AS (SELECT location_id, avg(value) AS normal FROM years GROUP BY location_id HAVING avg(value) IS NOT NULL),
anomalies AS (SELECT y.*, normal, value - normal AS anomaly FROM years y JOIN normals USING (location_id)
              WHERE value IS NOT NULL)
"""

FILL_STATION_GAPS_SQL = f"""
WITH {_YEARS_SQL},
gaps AS (SELECT location_id, year FROM years WHERE value IS NULL),
pairs AS (SELECT a.location_id, b.location_id AS donor,
            round(pow(sin(radians(a.latitude - b.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude))
                  * pow(sin(radians(a.longitude - b.longitude) / 2), 2), 15) AS distance
          FROM locations a JOIN locations b ON a.location_id <> b.location_id
          WHERE a.location_id IN (SELECT location_id FROM gaps) AND b.location_id IN (SELECT location_id FROM normals)),
donors AS (SELECT * FROM pairs WHERE distance IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY distance, donor) <= 5)
SELECT g.location_id, g.year, any_value(n.normal) + avg(a.anomaly) AS estimate, count(a.anomaly) AS donors
FROM gaps g LEFT JOIN normals n ON g.location_id = n.location_id LEFT JOIN donors d ON g.location_id = d.location_id
LEFT JOIN anomalies a ON a.location_id = d.donor AND a.year = g.year
GROUP BY g.location_id, g.year
"""

GLOBAL_TEMPERATURE_SQL = f"""
WITH {_YEARS_SQL},
bases AS (SELECT location_id, avg(value) AS base FROM years WHERE year BETWEEN 1951 AND 1980 GROUP BY location_id),
cells AS (SELECT year, least(floor((latitude + 90) / 5), 35) AS r, floor((longitude + 180) / 5) % 72 AS c,
            avg(value - base) AS anomaly, count(*) AS stations
          FROM years JOIN bases USING (location_id) JOIN locations USING (location_id)
          WHERE value IS NOT NULL AND base IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
          GROUP BY ALL)
SELECT year, sum(anomaly * cos(radians(r * 5 - 87.5))) / sum(cos(radians(r * 5 - 87.5))) AS anomaly, count(*) AS cells,
       CAST(sum(stations) AS BIGINT) AS stations
FROM cells GROUP BY year
"""
