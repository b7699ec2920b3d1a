"""Country-level analyses: rankings, shares and temperature/CO2 correlation.

Inputs are ``series_values`` rows (one per distinct reading with
``value``, ``date``, ``year`` and the location columns).  Country-level
rows are those whose location has no region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climaframe.operators.facts import SERIES_SQL
from climaframe.operators.stats import pearson


def _country_rows(values: DataFrame, sensor_type: str) -> DataFrame:
    return values.filter(F.col("region").isNull() & (F.col("sensor_type") == sensor_type))


def minmax_weights(rows: DataFrame, value: str = "total", over: list[str] | None = None) -> DataFrame:
    """Add min-max ``color`` and share-of-total ``share`` of ``value``.

    Both are computed over the groups named by ``over`` (all rows when
    empty); nulls are ignored; ``color`` is null when max equals min and
    ``share`` when the sum is 0.
    """
    w = Window.partitionBy(*over) if over else Window.partitionBy()
    lo = F.min(value).over(w)
    hi = F.max(value).over(w)
    total = F.sum(value).over(w)
    return rows.withColumn("color", F.when(hi != lo, (F.col(value) - lo) / (hi - lo))).withColumn(
        "share", F.when(total != 0, F.col(value) / total))


def top_k_plus_focus(ranked: DataFrame, focus_total: DataFrame, label: str, k: int = 10) -> DataFrame:
    """The ``k`` largest totals (ties by country) plus the focus row as rank ``k + 1``.

    The focus row is appended even when the focus is already among the top
    ``k``, relabelled ``label``.  Colour and share weights are computed over
    the ``k + 1`` rows.  The top-k step is a ``TakeOrderedAndProject``: each
    task keeps ``k`` rows and one task merges them.
    """
    top = ranked.orderBy(F.desc_nulls_last("total"), F.asc("country")).limit(k)
    w = Window.orderBy(F.desc_nulls_last("total"), F.asc("country"))
    top = top.withColumn("rank", F.row_number().over(w).cast("int"))
    focus = focus_total.select(
        F.lit(k + 1).cast("int").alias("rank"), F.lit(label).alias("country"), "total")
    rows = top.select("rank", "country", "total").unionByName(focus)
    return minmax_weights(rows).select("rank", "country", "total", "color", "share")


def co2_totals(values: DataFrame, sensor_dim: DataFrame) -> DataFrame:
    """All-time CO2 per country with a country-level CO2 sensor.

    ``total`` is the sum of non-null values (0 when none) and ``years`` the
    number of distinct years with a value.  A sensor without readings still
    gives its country a row.
    """
    co2 = _country_rows(values, "co2")
    per_country = co2.groupBy("country").agg(
        F.sum("value").alias("total"),
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("year"))).alias("years"))
    countries = sensor_dim.filter(F.col("region").isNull() & (F.col("sensor_type") == "co2")).select(
        "country").distinct()
    return countries.join(per_country, "country", "left").select(
        "country", F.coalesce("total", F.lit(0.0)).alias("total"),
        F.coalesce("years", F.lit(0)).cast("long").alias("years"))


def top_emitters(values: DataFrame, sensor_dim: DataFrame, focus: str = "Valdoria",
                 label: str = "VDR", k: int = 10) -> DataFrame:
    """Countries ranked by all-time CO2, the focus appended, with weights."""
    totals = co2_totals(values, sensor_dim).select("country", "total")
    focus_total = totals.filter(F.col("country") == focus).select("total")
    focus_total = focus_total.unionByName(
        values.sparkSession.range(1).select(F.lit(None).cast("double").alias("total"))
    ).agg(F.max("total").alias("total"))
    return top_k_plus_focus(totals, focus_total, label, k)


def top_anomalies(values: DataFrame, focus: str = "Valdoria", label: str = "VDR", k: int = 10) -> DataFrame:
    """Countries ranked by their peak anomaly in the latest year, focus appended.

    The latest year is the largest year of any country-level temperature
    value; it is found with a global ``max`` and joined back as one row.
    """
    temps = _country_rows(values, "temperature").filter(F.col("value").isNotNull())
    latest = temps.agg(F.max("year").alias("latest_year"))
    in_year = temps.join(F.broadcast(latest), F.col("year") == F.col("latest_year"))
    peaks = in_year.groupBy("country").agg(F.max("value").alias("total"))
    focus_total = peaks.filter(F.col("country") == focus).select("total").unionByName(
        values.sparkSession.range(1).select(F.lit(None).cast("double").alias("total"))
    ).agg(F.max("total").alias("total"))
    return top_k_plus_focus(peaks, focus_total, label, k)


def peak_anomaly_by_country(values: DataFrame, locations: DataFrame) -> DataFrame:
    """Largest monthly anomaly of each country, its earliest date, and the
    country's largest ``location_id`` over all its locations."""
    temps = _country_rows(values, "temperature").filter(F.col("value").isNotNull())
    peaks = temps.groupBy("country").agg(
        F.max("value").alias("peak"),
        F.min_by("date", F.struct(-F.col("value"), F.col("date"))).alias("peak_date"))
    newest = locations.groupBy("country").agg(F.max("location_id").alias("max_location_id"))
    return peaks.join(newest, "country", "left").select("country", "peak", "peak_date", "max_location_id")


def monthly_climatology(values: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Mean anomaly of each country and calendar month over a reference period,
    both years included; every reading weighs the same."""
    inside = _country_rows(values, "temperature").filter(F.col("year").between(first_year, last_year))
    return inside.groupBy("country", F.month("date").alias("month")).agg(
        F.avg("value").alias("mean_anomaly"), F.count("value").alias("n"))


def co2_minmax_share(values: DataFrame) -> DataFrame:
    """Per country and year the CO2 total, scaled min-max and as a share,
    across the countries of that year."""
    co2 = _country_rows(values, "co2")
    totals = co2.groupBy("country", "year").agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"))
    weighted = minmax_weights(totals, "total", ["year"])
    return weighted.select("country", "year", "total", F.col("color").alias("scaled"), "share")


def co2_year_total(values: DataFrame) -> DataFrame:
    """Yearly CO2 over all countries; years without a value inside the span give 0."""
    from climaframe.operators.series import resample_year_sum
    return resample_year_sum(_country_rows(values, "co2").select("year", "value"))


def yearly_country_pair(values: DataFrame, co2_stat: str = "mean") -> DataFrame:
    """Per country and year: mean anomaly and mean (or median) CO2.

    Years where the country has any temperature or CO2 reading get a row;
    a statistic is null when that year has no value of its kind.
    """
    rows = values.filter(F.col("region").isNull() & F.col("sensor_type").isin("temperature", "co2"))
    temp = F.when(F.col("sensor_type") == "temperature", F.col("value"))
    co2 = F.when(F.col("sensor_type") == "co2", F.col("value"))
    co2_agg = F.avg(co2) if co2_stat == "mean" else F.median(co2)
    return rows.groupBy("country", "year").agg(
        F.avg(temp).alias("temperature"), co2_agg.alias("co2"))


def align_series(values: DataFrame) -> DataFrame:
    """Each country's yearly mean anomaly beside its yearly mean CO2."""
    return yearly_country_pair(values, "mean").select(
        "country", F.col("year").cast("int").alias("year"), "temperature", "co2")


def _correlate(windowed: DataFrame, form: str) -> DataFrame:
    yearly = windowed.groupBy("country", "year").agg(
        F.avg(F.when(F.col("sensor_type") == "temperature", F.col("value"))).alias("temperature"),
        F.median(F.when(F.col("sensor_type") == "co2", F.col("value"))).alias("co2"))
    both = F.col("temperature").isNotNull() & F.col("co2").isNotNull()
    return yearly.groupBy("country").agg(
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.count(F.when(both, F.lit(1))).alias("n_years"),
        pearson("temperature", "co2").alias("correlation"),
    ).select("country", F.lit(form).alias("form"), "first_year", "last_year", "n_years", "correlation")


def temp_co2_correlation(values: DataFrame, early_start: str = "1960-01-01", co2_end: str = "2013-01-01",
                         late_start: str = "1995-01-01") -> DataFrame:
    """Correlate each country's yearly mean anomaly with its yearly CO2.

    Form ``'1960'``: anomalies dated strictly after ``early_start`` and CO2
    dated up to ``co2_end``.  Form ``'1995'``: anomalies dated strictly
    after ``late_start`` and CO2 within the years those anomalies span.
    Yearly CO2 is the median of the year's values; years align on the
    calendar year.
    """
    rows = values.filter(F.col("region").isNull() & F.col("sensor_type").isin("temperature", "co2"))
    is_temp = F.col("sensor_type") == "temperature"
    early = rows.filter(
        (is_temp & (F.col("date") > F.lit(early_start).cast("date")))
        | (~is_temp & (F.col("date") <= F.lit(co2_end).cast("date"))))
    late_temp = rows.filter(is_temp & (F.col("date") > F.lit(late_start).cast("date")))
    span = late_temp.groupBy("country").agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    late_co2 = rows.filter(~is_temp).join(span, "country").filter(
        F.col("year").between(F.col("lo"), F.col("hi"))).drop("lo", "hi")
    late = late_temp.unionByName(late_co2)
    return _correlate(early, "1960").unionByName(_correlate(late, "1995"))


# DuckDB statements of the same results over the three warehouse tables,
# used as tests of the plans above.
_COUNTRY_ROWS = f"(SELECT * FROM ({SERIES_SQL}) s WHERE region IS NULL)"
_FLOAT_ROWS = f"(SELECT * REPLACE (float_reading AS value) FROM ({SERIES_SQL}) s WHERE region IS NULL)"

_WEIGHTS = """
SELECT rank, country, total,
       CASE WHEN max(total) OVER () <> min(total) OVER ()
            THEN (total - min(total) OVER ()) / (max(total) OVER () - min(total) OVER ()) END AS color,
       CASE WHEN sum(total) OVER () <> 0 THEN total / sum(total) OVER () END AS share
FROM ranked
"""

CO2_TOTAL_BY_COUNTRY_SQL = f"""
WITH c AS (SELECT DISTINCT l.country FROM sensors s JOIN locations l USING (location_id)
           WHERE l.region IS NULL AND s.sensor_type = 'co2'),
t AS (SELECT country, sum(value) AS total, count(DISTINCT CASE WHEN value IS NOT NULL THEN year END) AS years
      FROM {_COUNTRY_ROWS} v WHERE sensor_type = 'co2' GROUP BY country)
SELECT c.country, coalesce(t.total, 0.0) AS total, coalesce(t.years, 0) AS years
FROM c LEFT JOIN t USING (country)
"""

TOP_EMITTERS_SQL = f"""
WITH totals AS ({CO2_TOTAL_BY_COUNTRY_SQL.replace(_COUNTRY_ROWS, _FLOAT_ROWS)}),
top AS (SELECT CAST(row_number() OVER (ORDER BY total DESC, country) AS INTEGER) AS rank, country, total
        FROM totals ORDER BY total DESC, country LIMIT 10),
ranked AS (SELECT * FROM top
           UNION ALL SELECT 11, 'VDR', (SELECT max(total) FROM totals WHERE country = 'Valdoria'))
{_WEIGHTS}
"""

TOP_ANOMALIES_SQL = f"""
WITH t AS (SELECT * FROM {_FLOAT_ROWS} v WHERE sensor_type = 'temperature' AND value IS NOT NULL),
peaks AS (SELECT country, max(value) AS total FROM t WHERE year = (SELECT max(year) FROM t) GROUP BY country),
top AS (SELECT CAST(row_number() OVER (ORDER BY total DESC, country) AS INTEGER) AS rank, country, total
        FROM peaks ORDER BY total DESC, country LIMIT 10),
ranked AS (SELECT * FROM top
           UNION ALL SELECT 11, 'VDR', (SELECT max(total) FROM peaks WHERE country = 'Valdoria'))
{_WEIGHTS}
"""

PEAK_ANOMALY_BY_COUNTRY_SQL = f"""
WITH t AS (SELECT * FROM {_COUNTRY_ROWS} v WHERE sensor_type = 'temperature' AND value IS NOT NULL),
p AS (SELECT country, max(value) AS peak FROM t GROUP BY country),
d AS (SELECT t.country, min(t.date) AS peak_date FROM t JOIN p ON t.country = p.country AND t.value = p.peak
      GROUP BY t.country),
m AS (SELECT country, max(location_id) AS max_location_id FROM locations GROUP BY country)
SELECT p.country, p.peak, d.peak_date, m.max_location_id
FROM p JOIN d USING (country) LEFT JOIN m USING (country)
"""

MONTHLY_CLIMATOLOGY_SQL = f"""
SELECT country, month(date) AS month, avg(float_reading) AS mean_anomaly, count(float_reading) AS n
FROM {_COUNTRY_ROWS} v WHERE sensor_type = 'temperature' AND year BETWEEN 1951 AND 1980 GROUP BY ALL
"""

MINMAX_SHARE_SQL = f"""
WITH t AS (SELECT country, year, coalesce(sum(value), 0.0) AS total FROM {_COUNTRY_ROWS} v
           WHERE sensor_type = 'co2' GROUP BY country, year)
SELECT country, year, total,
       CASE WHEN max(total) OVER w <> min(total) OVER w
            THEN (total - min(total) OVER w) / (max(total) OVER w - min(total) OVER w) END AS scaled,
       CASE WHEN sum(total) OVER w <> 0 THEN total / sum(total) OVER w END AS share
FROM t WINDOW w AS (PARTITION BY year)
"""

ALIGN_SERIES_SQL = f"""
SELECT country, year,
       avg(CASE WHEN sensor_type = 'temperature' THEN value END) AS temperature,
       avg(CASE WHEN sensor_type = 'co2' THEN value END) AS co2
FROM {_FLOAT_ROWS} v WHERE sensor_type IN ('temperature', 'co2') GROUP BY country, year
"""

_CORRELATE = """
SELECT country, '{form}' AS form, CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
       count(CASE WHEN temperature IS NOT NULL AND co2 IS NOT NULL THEN 1 END) AS n_years,
       CASE WHEN regr_count(co2, temperature) >= 2 AND regr_sxx(co2, temperature) > 0
             AND regr_syy(co2, temperature) > 0
            THEN regr_sxy(co2, temperature) / sqrt(regr_sxx(co2, temperature) * regr_syy(co2, temperature))
       END AS correlation
FROM (SELECT country, year,
             avg(CASE WHEN sensor_type = 'temperature' THEN value END) AS temperature,
             median(CASE WHEN sensor_type = 'co2' THEN value END) AS co2
      FROM {source} GROUP BY country, year) y
GROUP BY country
"""

TEMP_CO2_CORRELATION_SQL = f"""
WITH r AS (SELECT * FROM {_FLOAT_ROWS} v WHERE sensor_type IN ('temperature', 'co2')),
early AS (SELECT * FROM r WHERE (sensor_type = 'temperature' AND date > DATE '1960-01-01')
                             OR (sensor_type = 'co2' AND date <= DATE '2013-01-01')),
lt AS (SELECT * FROM r WHERE sensor_type = 'temperature' AND date > DATE '1995-01-01'),
span AS (SELECT country, min(year) AS lo, max(year) AS hi FROM lt GROUP BY country),
late AS (SELECT * FROM lt UNION ALL
         SELECT r.* FROM r JOIN span USING (country) WHERE r.sensor_type = 'co2' AND r.year BETWEEN lo AND hi)
{_CORRELATE.format(form='1960', source='early')}
UNION ALL
{_CORRELATE.format(form='1995', source='late')}
"""
