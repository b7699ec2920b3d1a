"""Operators over many time series at once.

Every function takes ``series_values`` rows (``sensor_id``, ``date``,
``year``, ``value`` and the series attributes) and works on all series in
one plan.  Series order is always an explicit ``(date, sensor_reading_id)``
ordering; there is no reliance on row order.  Aggregates combine map-side
before they shuffle; per-series statistics that need a whole series are
attached with windows over already collapsed rows rather than joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climaframe.operators.facts import SERIES_SQL

SERIES_ORDER = ["date", "sensor_reading_id"]


def _by_series(*order) -> Window:
    return Window.partitionBy("sensor_id").orderBy(*(order or SERIES_ORDER))


# Consecutive rows of a series sorted together in one task when an ordered
# window is split into blocks.
BLOCK_ROWS = 1 << 20


def series_positions(rows: DataFrame, order: list[str] = SERIES_ORDER) -> DataFrame:
    """``rows`` with ``pos``, the 0-based place of each row in its series.

    Rows are range partitioned on ``(sensor_id, *order)`` and sorted within
    each task, so one very long series is spread over many tasks.  A row's
    place in its task plus the rows of its series in earlier tasks gives
    its position.  The numbered rows are checkpointed to the shared
    checkpoint folder before the per-task counts are taken, so that a
    recomputed task cannot renumber them.  ``order`` must be unique within
    a series.
    """
    ranged = rows.repartitionByRange("sensor_id", *order).sortWithinPartitions("sensor_id", *order)
    numbered = ranged.select("*", F.spark_partition_id().alias("_task"),
                             F.monotonically_increasing_id().alias("_seq")).checkpoint(eager=True)
    per_task = numbered.groupBy("sensor_id", "_task").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("sensor_id").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("sensor_id", "_task", "_first",
                              F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    return numbered.join(offsets, ["sensor_id", "_task"]).select(
        *rows.columns, (F.col("_offset") + F.col("_seq") - F.col("_first")).alias("pos"))


def in_blocks(positioned: DataFrame, before: int, after: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Positioned rows placed in blocks of ``block_rows`` consecutive rows.

    Each block also holds, as ``halo`` rows, the ``before`` rows ahead of
    it and the ``after`` rows behind it.  A window over ``(sensor_id,
    block)`` ordered by ``pos`` whose frame reaches at most ``before`` rows
    back and ``after`` rows forward is then exact on the block's own rows,
    and a series of any length is sorted in pieces of bounded size.
    """
    if not 0 <= before < block_rows or not 0 <= after < block_rows:
        raise ValueError("the halo must be shorter than a block")
    block = F.floor(F.col("pos") / block_rows)
    place = F.col("pos") - block * block_rows
    homes = [F.struct(block.alias("block"), F.lit(False).alias("halo"))]
    if before:
        homes.append(F.when(place >= block_rows - before,
                            F.struct((block + 1).alias("block"), F.lit(True).alias("halo"))))
    if after:
        homes.append(F.when((place < after) & (block > 0),
                            F.struct((block - 1).alias("block"), F.lit(True).alias("halo"))))
    placed = positioned.select("*", F.explode(F.filter(F.array(*homes), lambda h: h.isNotNull())).alias("_home"))
    return placed.select(*positioned.columns, F.col("_home.block").alias("block"), F.col("_home.halo").alias("halo"))


def ordered_rows(rows: DataFrame, before: int, after: int, block_rows: int | None) -> tuple[DataFrame, Window]:
    """Rows and the window that orders each series for frames reaching at
    most ``before`` rows back and ``after`` rows forward.

    With ``block_rows`` the series are cut into blocks (``in_blocks``); the
    rows returned include halo rows, flagged by ``halo``, that the caller
    drops after the window.  With ``block_rows`` None each series is
    ordered whole in one window, which suits series whose length is
    bounded, such as one row per year.
    """
    if block_rows is None:
        return (rows.withColumn("halo", F.lit(False)),
                Window.partitionBy("sensor_id").orderBy(*SERIES_ORDER))
    placed = in_blocks(series_positions(rows), before=before, after=after, block_rows=block_rows)
    return placed, Window.partitionBy("sensor_id", "block").orderBy("pos")


def fill_missing_steps(rows: DataFrame, keys: list[str], step: str, last, measures: dict) -> DataFrame:
    """Add the absent integer steps of every key group, up to ``last``.

    ``rows`` holds at most one row per key and ``step``; every step from
    the first present one up to ``last`` is returned, present steps with
    their measures and absent steps with the defaults in ``measures``
    (column name to default).  Each row is spread over the steps up to the
    next present one, so no spine of all steps is joined back.
    """
    ordered = Window.partitionBy(*keys).orderBy(step)
    carried = [c for c in rows.columns if c not in (step, *measures)]
    with_next = rows.select("*", F.coalesce(F.lead(step).over(ordered) - 1, last).alias("_through"))
    spread = with_next.select(
        *carried, F.col(step).alias("_present"), *[F.col(m).alias(f"_{m}") for m in measures],
        F.explode(F.sequence(F.col(step), F.col("_through"))).alias(step))
    return spread.select(
        *carried, step,
        *[F.when(F.col(step) == F.col("_present"), F.col(f"_{m}")).otherwise(default).alias(m)
          for m, default in measures.items()])


def resample_year(values: DataFrame, how: str = "mean") -> DataFrame:
    """Calendar-year mean or exact median of every series.

    Every year from a series' first to last reading year gets a row; a year
    with no value has a null statistic.  ``how='mean'`` also returns ``n``,
    the number of non-null values.  Absent years are filled forward from
    each present year, so nothing is joined back.
    """
    if how == "mean":
        stats = [F.avg("value").alias("mean"), F.count("value").alias("n")]
    elif how == "median":
        stats = [F.median("value").alias("median")]
    else:
        raise ValueError(f"how must be 'mean' or 'median', not {how!r}")
    yearly = values.groupBy("sensor_id", "year").agg(*stats)
    if how == "mean":
        full = fill_missing_steps(yearly, ["sensor_id"], "year", F.col("year"),
                                  {"mean": F.lit(None).cast("double"), "n": F.lit(0)})
        return full.select("sensor_id", "year", "mean", F.col("n").cast("long").alias("n"))
    full = fill_missing_steps(yearly, ["sensor_id"], "year", F.col("year"),
                              {"median": F.lit(None).cast("double")})
    return full.select("sensor_id", "year", "median")


def resample_year_sum(values: DataFrame) -> DataFrame:
    """Calendar-year total over all given rows; years without a value give 0.

    The total is over every series passed in (for example all country CO2
    series), from the first to the last year of any row.
    """
    yearly = values.groupBy("year").agg(F.sum("value").alias("total"))
    spans = yearly.agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    spine = spans.select(F.explode(F.sequence("first_year", "last_year")).alias("year"))
    return spine.join(yearly, "year", "left").select(
        "year", F.coalesce("total", F.lit(0.0)).alias("total"))


def series_span(values: DataFrame) -> DataFrame:
    """First and last year, reading count and count with a value, per series.

    Series rows hold each reading once, so the reading count is a row
    count and combines map-side.
    """
    return values.groupBy("sensor_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("readings"),
        F.count("value").alias("with_value"),
    )


def missing_profile(values: DataFrame, bins: int = 50) -> DataFrame:
    """Missing readings per series and year, and a histogram of their years.

    ``kind='year'`` rows count the missing readings of each series and
    year.  ``kind='bin'`` rows split the range of a series' missing years
    into ``bins`` equal-width bins (the last one closed), empty bins
    included; when all missing years are equal everything is in bin 1.
    Bin numbers come from integer arithmetic, so edges are exact; the
    earliest missing year is always in bin 1, so empty bins are filled
    forward from the occupied ones.
    """
    missing = values.filter(F.col("value").isNull())
    per_year = missing.groupBy("sensor_id", "year").agg(F.count(F.lit(1)).alias("count"))
    year_rows = per_year.select(
        F.lit("year").alias("kind"), "sensor_id", "year",
        F.lit(None).cast("int").alias("bin"), "count")

    whole = Window.partitionBy("sensor_id")
    located = per_year.select("sensor_id", "year", "count",
                              F.min("year").over(whole).alias("lo"), F.max("year").over(whole).alias("hi"))
    span = F.col("hi") - F.col("lo")
    raw_bin = F.floor((F.col("year") - F.col("lo")) * F.lit(bins) / span) + 1
    bin_no = F.when(span == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    counted = located.groupBy("sensor_id", bin_no.alias("bin")).agg(F.sum("count").alias("count"))
    filled = fill_missing_steps(counted, ["sensor_id"], "bin", F.lit(bins), {"count": F.lit(0)})
    bin_rows = filled.select(
        F.lit("bin").alias("kind"), "sensor_id", F.lit(None).cast("int").alias("year"), "bin",
        F.col("count").cast("long").alias("count"))
    return year_rows.unionByName(bin_rows)


def sampling_interval(values: DataFrame) -> DataFrame:
    """Days between consecutive distinct reading dates, and the mean gap."""
    dates = values.select("sensor_id", "date").distinct()
    w = Window.partitionBy("sensor_id").orderBy("date")
    gaps = dates.withColumn("gap_days", F.datediff("date", F.lag("date").over(w)))
    return gaps.withColumn(
        "mean_gap_days", F.avg("gap_days").over(Window.partitionBy("sensor_id")))


def rolling_mean(values: DataFrame, windows: tuple[int, ...] = (72, 6), start: str = "1960-01-01",
                 block_rows: int | None = BLOCK_ROWS) -> DataFrame:
    """Trailing means over ``n`` rows of every series, shown after ``start``.

    A mean is null until its window holds ``n`` non-null values.  Means are
    computed over the whole series, then rows dated strictly after
    ``start`` are returned.  Series are cut into blocks of ``block_rows``
    rows, each carrying the rows just before it, so no series is sorted in
    one task.
    """
    rows = values.select("sensor_id", "sensor_reading_id", "date", "value")
    placed, ordered = ordered_rows(rows, before=max(windows) - 1, after=0, block_rows=block_rows)
    cols = []
    for n in windows:
        frame = ordered.rowsBetween(1 - n, Window.currentRow)
        cols.append(
            F.when(F.count("value").over(frame) == n, F.avg("value").over(frame)).alias(f"mean_{n}"))
    rolled = placed.select("sensor_id", "sensor_reading_id", "date", "value", "halo", *cols)
    return rolled.filter(~F.col("halo") & (F.col("date") > F.lit(start).cast("date"))).drop("halo")


def baseline_delta(values: DataFrame) -> DataFrame:
    """Each value minus its series' first value, in long form.

    The first row in ``(date, sensor_reading_id)`` order is the baseline;
    when its value is null the whole series' deltas are null.  The baseline
    is a ``min_by`` aggregate, combined map-side, and joined back on
    ``sensor_id``: no series is sorted whole, and adaptive execution can
    split the rows of a very long series across tasks for the join.
    """
    baselines = values.groupBy("sensor_id").agg(
        F.min_by("value", F.struct(*SERIES_ORDER)).alias("baseline"))
    return values.join(baselines, "sensor_id").select(
        "sensor_id", "region", "year", "value", (F.col("value") - F.col("baseline")).alias("delta"))


def autocorrelation(values: DataFrame, max_lag: int = 10, block_rows: int | None = BLOCK_ROWS) -> DataFrame:
    """Autocorrelation for lags ``-max_lag..max_lag``, mean not removed.

    ``r(k) = sum x[t] * x[t+|k|] / sum x[t]^2`` over the series with nulls
    removed, in ``(date, sensor_reading_id)`` order.  A lag at or beyond
    the series length gives 0; a zero denominator gives null.  All lags come
    from one ordered window pass and one aggregate; series are cut into
    blocks of ``block_rows`` rows, each carrying the ``max_lag`` rows after
    it, so no series is sorted in one task (``block_rows`` None orders
    each series whole, for series of bounded length).
    """
    points = values.filter(F.col("value").isNotNull()).select(
        "sensor_id", "sensor_reading_id", "date", "value")
    placed, w = ordered_rows(points, before=0, after=max_lag, block_rows=block_rows)
    lagged = placed.select(
        "sensor_id", "halo",
        (F.col("value") * F.col("value")).alias("p0"),
        *[(F.col("value") * F.lead("value", k).over(w)).alias(f"p{k}") for k in range(1, max_lag + 1)])
    sums = lagged.filter(~F.col("halo")).groupBy("sensor_id").agg(
        *[F.sum(f"p{k}").alias(f"s{k}") for k in range(max_lag + 1)])
    lag_values = F.array(*[
        F.struct(F.lit(k).alias("lag"), F.col(f"s{abs(k)}").alias("s"))
        for k in range(-max_lag, max_lag + 1)])
    exploded = sums.select("sensor_id", F.col("s0").alias("denominator"),
                           F.explode(lag_values).alias("l"))
    r = F.when(F.col("denominator") == 0, F.lit(None).cast("double")).otherwise(
        F.coalesce(F.col("l.s"), F.lit(0.0)) / F.col("denominator"))
    return exploded.select("sensor_id", F.col("l.lag").alias("lag"), r.alias("r"))


def yearly_means(values: DataFrame) -> DataFrame:
    """Yearly means of non-null values as a new series (years without values dropped).

    The result has the series columns that order-based operators need:
    ``date`` is 1 January and ``sensor_reading_id`` is the year, so the
    order is the year order.
    """
    points = values.filter(F.col("value").isNotNull())
    return points.groupBy("sensor_id", "year").agg(F.avg("value").alias("value")).select(
        "sensor_id", "year", F.make_date("year", F.lit(1), F.lit(1)).alias("date"),
        F.col("year").cast("long").alias("sensor_reading_id"), "value")


def latest_readings(values: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` readings of every series, ``pos = 1`` for the latest.

    The per-series limit is planned as a window group limit, so each task
    keeps at most ``n`` rows per series before the window runs.
    """
    w = Window.partitionBy("sensor_id").orderBy(F.desc("date"), F.desc("sensor_reading_id"))
    ranked = values.withColumn("pos", F.row_number().over(w))
    return ranked.filter(F.col("pos") <= n).select(
        "sensor_id", "pos", "sensor_reading_id", "date", "value")


# DuckDB statements of the same results over the three warehouse tables,
# used as tests of the plans above.  Each starts from the series rows.

RESAMPLE_YEAR_MEAN_SQL = f"""
WITH v AS ({SERIES_SQL}),
y AS (SELECT sensor_id, year, avg(value) AS mean, count(value) AS n FROM v GROUP BY sensor_id, year),
s AS (SELECT sensor_id, min(year) AS lo, max(year) AS hi FROM y GROUP BY sensor_id),
sp AS (SELECT sensor_id, CAST(unnest(generate_series(lo, hi)) AS INTEGER) AS year FROM s)
SELECT sp.sensor_id, sp.year, y.mean, coalesce(y.n, 0) AS n
FROM sp LEFT JOIN y USING (sensor_id, year)
"""

RESAMPLE_YEAR_MEDIAN_SQL = f"""
WITH v AS ({SERIES_SQL}),
y AS (SELECT sensor_id, year, median(value) AS median FROM v GROUP BY sensor_id, year),
s AS (SELECT sensor_id, min(year) AS lo, max(year) AS hi FROM y GROUP BY sensor_id),
sp AS (SELECT sensor_id, CAST(unnest(generate_series(lo, hi)) AS INTEGER) AS year FROM s)
SELECT sp.sensor_id, sp.year, y.median FROM sp LEFT JOIN y USING (sensor_id, year)
"""

RESAMPLE_YEAR_SUM_SQL = f"""
WITH v AS (SELECT * FROM ({SERIES_SQL}) WHERE region IS NULL AND sensor_type = 'co2'),
y AS (SELECT year, sum(float_reading) AS total FROM v GROUP BY year),
sp AS (SELECT CAST(unnest(generate_series(min(year), max(year))) AS INTEGER) AS year FROM y)
SELECT sp.year, coalesce(y.total, 0.0) AS total FROM sp LEFT JOIN y USING (year)
"""

SERIES_SPAN_SQL = f"""
SELECT sensor_id, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT sensor_reading_id) AS readings, count(value) AS with_value
FROM ({SERIES_SQL}) v GROUP BY sensor_id
"""

MISSING_PROFILE_SQL = f"""
WITH m AS (SELECT sensor_id, year, count(*) AS count FROM ({SERIES_SQL}) v
           WHERE value IS NULL GROUP BY sensor_id, year),
b AS (SELECT sensor_id, min(year) AS lo, max(year) AS hi FROM m GROUP BY sensor_id),
binned AS (
  SELECT m.sensor_id,
         CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((year - lo) * 50 / (hi - lo)) AS INTEGER) + 1, 50) END AS bin,
         sum(count) AS count
  FROM m JOIN b USING (sensor_id) GROUP BY ALL),
sp AS (SELECT sensor_id, CAST(unnest(generate_series(1, 50)) AS INTEGER) AS bin FROM b)
SELECT 'year' AS kind, sensor_id, year, CAST(NULL AS INTEGER) AS bin, count FROM m
UNION ALL
SELECT 'bin', sp.sensor_id, CAST(NULL AS INTEGER), sp.bin, CAST(coalesce(binned.count, 0) AS BIGINT)
FROM sp LEFT JOIN binned USING (sensor_id, bin)
"""

SAMPLING_INTERVAL_SQL = f"""
WITH d AS (SELECT DISTINCT sensor_id, date FROM ({SERIES_SQL}) v),
g AS (SELECT sensor_id, date,
             CAST(date - lag(date) OVER (PARTITION BY sensor_id ORDER BY date) AS INTEGER) AS gap_days
      FROM d)
SELECT sensor_id, date, gap_days, avg(gap_days) OVER (PARTITION BY sensor_id) AS mean_gap_days FROM g
"""

ROLLING_MEAN_SQL = f"""
WITH v AS (SELECT * FROM ({SERIES_SQL}) WHERE region IS NULL AND sensor_type = 'temperature'),
r AS (
  SELECT sensor_id, sensor_reading_id, date, value,
    CASE WHEN count(value) OVER w72 = 72 THEN avg(value) OVER w72 END AS mean_72,
    CASE WHEN count(value) OVER w6 = 6 THEN avg(value) OVER w6 END AS mean_6
  FROM v
  WINDOW w72 AS (PARTITION BY sensor_id ORDER BY date, sensor_reading_id ROWS BETWEEN 71 PRECEDING AND CURRENT ROW),
         w6 AS (PARTITION BY sensor_id ORDER BY date, sensor_reading_id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW))
SELECT * FROM r WHERE date > DATE '1960-01-01'
"""

BASELINE_DELTA_SQL = f"""
WITH v AS (SELECT * FROM ({SERIES_SQL}) WHERE region IS NOT NULL AND sensor_type = 'temperature')
SELECT sensor_id, region, year, value,
       value - first(value) OVER (PARTITION BY sensor_id ORDER BY date, sensor_reading_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS delta
FROM v
"""

_AUTOCORRELATION_TEMPLATE = """
x AS (SELECT sensor_id, value, row_number() OVER (PARTITION BY sensor_id ORDER BY {order}) AS t FROM {source}),
lags AS (SELECT CAST(unnest(generate_series(-10, 10)) AS INTEGER) AS lag),
den AS (SELECT sensor_id, sum(value * value) AS d FROM x GROUP BY sensor_id),
num AS (SELECT a.sensor_id, l.lag, sum(a.value * b.value) AS s
        FROM x a JOIN lags l ON TRUE JOIN x b ON a.sensor_id = b.sensor_id AND b.t = a.t + abs(l.lag)
        GROUP BY a.sensor_id, l.lag)
SELECT den.sensor_id, '{form}' AS form, l.lag,
       CASE WHEN den.d = 0 THEN NULL ELSE coalesce(num.s, 0.0) / den.d END AS r
FROM den JOIN lags l ON TRUE LEFT JOIN num ON num.sensor_id = den.sensor_id AND num.lag = l.lag
"""

AUTOCORRELATION_SQL = f"""
WITH v AS (SELECT * FROM ({SERIES_SQL}) WHERE region IS NULL AND sensor_type = 'temperature' AND value IS NOT NULL),
yv AS (SELECT sensor_id, year, avg(value) AS value FROM v GROUP BY sensor_id, year),
monthly AS (WITH {_AUTOCORRELATION_TEMPLATE.format(order='date, sensor_reading_id', source='v', form='monthly')}),
yearly AS (WITH {_AUTOCORRELATION_TEMPLATE.format(order='year', source='yv', form='yearly')})
SELECT * FROM monthly UNION ALL SELECT * FROM yearly
"""

LATEST_READINGS_SQL = f"""
WITH r AS (SELECT sensor_id, sensor_reading_id, date, value,
                  CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY date DESC, sensor_reading_id DESC) AS INTEGER) AS pos
           FROM ({SERIES_SQL}) v)
SELECT sensor_id, pos, sensor_reading_id, date, value FROM r WHERE pos <= 5
"""
