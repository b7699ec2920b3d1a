"""How series change over the years, and how complete they are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climaframe.operators.facts import SERIES_SQL

SAME = 1e-12  # yearly means that differ by less, relative to their size, are equal


def yearly_values(values: DataFrame) -> DataFrame:
    """``(sensor_id, year, value)``: mean of the non-null values of every calendar year with one."""
    return values.where(F.col("value").isNotNull()).groupBy("sensor_id", "year").agg(F.avg("value").alias("value"))


def _described(values: DataFrame) -> DataFrame:
    """Every series with a reading, with what it measures and where."""
    names = ["sensor_type", "country", "region"]
    return values.groupBy("sensor_id").agg(*[F.first(c).alias(c) for c in names])


def climate_trends(values: DataFrame) -> DataFrame:
    """Least-squares line through the yearly values of every series, per decade.

    Each year weighs the same.  The slope is null below two years and its standard
    error below three.  Central moments are merged, so large values lose no accuracy;
    years that differ by rounding only make a constant series, with slope and error 0.
    """
    fitted = yearly_values(values).groupBy("sensor_id").agg(
        F.count("*").alias("n_years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.regr_sxx("value", "year").alias("sxx"), F.regr_sxy("value", "year").alias("sxy"),
        F.regr_syy("value", "year").alias("syy"), (F.max("value") - F.min("value")).alias("spread"),
        F.max(F.abs("value")).alias("size"))
    constant = F.col("spread") <= SAME * F.col("size")
    slope = F.when(constant, 0.0).otherwise(F.col("sxy") / F.col("sxx"))
    unexplained = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    error = F.when(constant, 0.0).otherwise(F.sqrt(unexplained / (F.col("n_years") - 2) / F.col("sxx")))
    return _described(values).join(fitted, "sensor_id", "left").select(
        "sensor_id", "sensor_type", "country", "region", F.coalesce("n_years", F.lit(0)).alias("n_years"),
        "first_year", "last_year", F.when(F.col("n_years") >= 2, 10 * slope).alias("slope_per_decade"),
        F.when(F.col("n_years") >= 3, 10 * error).alias("std_error"))


def rank_trend(years: np.ndarray, values: np.ndarray) -> tuple[int, float, float]:
    """Kendall's s, the median slope per decade and the z score of one series of two years or more."""
    order = np.argsort(years)
    years, values = years[order], values[order]
    first, later = np.triu_indices(len(years), 1)
    rises = values[later] - values[first]
    s = int(np.sign(rises).sum())
    n, ties = len(years), np.unique(values, return_counts=True)[1]
    variance = (n * (n - 1) * (2 * n + 5) - (ties * (ties - 1) * (2 * ties + 5)).sum()) / 18
    return s, 10 * float(np.median(rises / (years[later] - years[first]))), (s - np.sign(s)) / np.sqrt(variance) if s else 0.0


def robust_trend(values: DataFrame) -> DataFrame:
    """Rank test of a rise or fall of every series, and its median slope per decade.

    Mann-Kendall's test and the Theil-Sen slope over all pairs of years, whose values
    are rounded to 9 decimals first.  A series has one value a year, so its pairs fit
    into a task; they are never rows.  Below two years there is no result.
    """
    yearly = yearly_values(values).groupBy("sensor_id").agg(
        F.collect_list("year").alias("years"), F.collect_list(F.round("value", 9)).alias("values"))

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (sensor, len(years), *(rank_trend(years, yearly) if len(years) > 1 else (None,) * 3))
                for sensor, years, yearly in batch.itertuples(index=False, name=None)
            ]
            yield pd.DataFrame(rows, columns=["sensor_id", "n_years", "s", "slope_per_decade", "z"]).astype({"s": "Int64"})

    tested = yearly.mapInPandas(test, "sensor_id long, n_years long, s long, slope_per_decade double, z double")
    return _described(values).join(tested, "sensor_id", "left").select(
        "sensor_id", "sensor_type", "country", "region", F.coalesce("n_years", F.lit(0)).alias("n_years"), "s",
        "slope_per_decade", "z")


def _first_day(step: Column, monthly: Column) -> Column:
    return F.when(monthly, F.make_date(F.floor(step / 12).cast("int"), (step % 12 + 1).cast("int"), F.lit(1))).otherwise(
        F.make_date(step.cast("int"), F.lit(1), F.lit(1)))


def longest_gaps(values: DataFrame) -> DataFrame:
    """How complete every series with a value is, and its longest stretch without one.

    Time runs in calendar months for the temperatures of countries and in years for all
    other series.  A step without a value is missing, with or without readings.  Of
    equally long gaps the earliest is given.  A series is reduced to its distinct
    steps before they are ordered, so only the calendar bounds what a task sorts.
    """
    monthly = (F.col("level") == "country") & (F.col("sensor_type") == "temperature")
    step = F.when(monthly, 12 * F.col("year") + F.month("date") - 1).otherwise(F.col("year"))
    filled = values.where(F.col("value").isNotNull()).select("sensor_id", monthly.alias("monthly"), step.alias("step")).distinct()
    before = F.lag("step").over(Window.partitionBy("sensor_id").orderBy("step"))
    gaps = filled.withColumn("empty", F.col("step") - before - 1)
    longest = F.when(F.col("empty") > 0, F.struct("empty", (-F.col("step")).alias("end")))
    found = gaps.groupBy("sensor_id", "monthly").agg(
        (F.max("step") - F.min("step") + 1).alias("steps"), F.count("*").alias("filled"),
        F.count_if(F.col("empty") > 0).alias("gaps"), F.max(longest).alias("gap"))
    end = -F.col("gap.end")
    return found.select(
        "sensor_id", F.col("steps").cast("long").alias("steps"), (F.col("steps") - F.col("filled")).alias("missing"), "gaps",
        F.coalesce("gap.empty", F.lit(0)).cast("long").alias("longest"),
        _first_day(end - F.col("gap.empty"), F.col("monthly")).alias("gap_start"),
        _first_day(end - 1, F.col("monthly")).alias("gap_end"))


# DuckDB statements of the same results, used as tests of the plans above.
_YEARLY_SQL = f"""
series AS ({SERIES_SQL}),
names AS (SELECT sensor_id, any_value(sensor_type) AS sensor_type, any_value(country) AS country,
            any_value(region) AS region FROM series GROUP BY sensor_id),
yearly AS (SELECT sensor_id, year, avg(value) AS value FROM series WHERE value IS NOT NULL GROUP BY sensor_id, year)
"""

CLIMATE_TRENDS_SQL = f"""
WITH {_YEARLY_SQL},
fit AS (SELECT sensor_id, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
          regr_slope(value, year) AS slope, regr_sxx(value, year) AS sxx, regr_syy(value, year) AS syy,
          regr_sxy(value, year) AS sxy FROM yearly GROUP BY sensor_id)
SELECT sensor_id, sensor_type, country, region, coalesce(n_years, 0) AS n_years, first_year, last_year,
       CASE WHEN n_years > 1 THEN 10 * slope END AS slope_per_decade,
       CASE WHEN n_years > 2 THEN 10 * sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n_years - 2) / sxx) END AS std_error
FROM names LEFT JOIN fit USING (sensor_id)
"""

ROBUST_TREND_SQL = f"""
WITH {_YEARLY_SQL},
r AS (SELECT sensor_id, year, round(value, 9) AS value FROM yearly),
p AS (SELECT a.sensor_id, sum(sign(b.value - a.value)) AS s,
        10 * median((b.value - a.value) / (b.year - a.year)) AS slope_per_decade
      FROM r a JOIN r b ON a.sensor_id = b.sensor_id AND a.year < b.year GROUP BY a.sensor_id),
t AS (SELECT sensor_id, sum(n) AS n, sum(n * (n - 1) * (2 * n + 5)) AS ties
      FROM (SELECT sensor_id, value, count(*) AS n FROM r GROUP BY ALL) GROUP BY sensor_id)
SELECT sensor_id, sensor_type, country, region, CAST(coalesce(n, 0) AS BIGINT) AS n_years, CAST(s AS BIGINT) AS s,
       slope_per_decade,
       CASE WHEN s = 0 THEN 0 ELSE (s - sign(s)) / sqrt((n * (n - 1) * (2 * n + 5) - ties) / 18) END AS z
FROM names LEFT JOIN t USING (sensor_id) LEFT JOIN p USING (sensor_id)
"""

LONGEST_GAPS_SQL = f"""
WITH s AS (SELECT DISTINCT sensor_id, level = 'country' AND sensor_type = 'temperature' AS monthly,
             CASE WHEN level = 'country' AND sensor_type = 'temperature' THEN date_trunc('month', date)
                  ELSE date_trunc('year', date) END AS day
           FROM ({SERIES_SQL}) WHERE value IS NOT NULL),
g AS (SELECT *, lag(day) OVER (PARTITION BY sensor_id ORDER BY day) AS before FROM s),
e AS (SELECT *, CASE WHEN monthly THEN date_diff('month', before, day) ELSE date_diff('year', before, day) END - 1 AS empty,
        CASE WHEN monthly THEN INTERVAL 1 MONTH ELSE INTERVAL 1 YEAR END AS one FROM g),
l AS (SELECT sensor_id, empty, CAST(before + one AS DATE) AS gap_start, CAST(day - one AS DATE) AS gap_end FROM e
      WHERE empty > 0 QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY empty DESC, day) = 1)
SELECT e.sensor_id, CAST(count(*) + coalesce(sum(e.empty), 0) AS BIGINT) AS steps,
       CAST(coalesce(sum(e.empty), 0) AS BIGINT) AS missing, count(*) FILTER (e.empty > 0) AS gaps,
       coalesce(any_value(l.empty), 0) AS longest, any_value(gap_start) AS gap_start, any_value(gap_end) AS gap_end
FROM e LEFT JOIN l USING (sensor_id) GROUP BY e.sensor_id
"""
