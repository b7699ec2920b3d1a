"""Runnable jobs: each takes a session and the folder holding the tables.

A job opens the tables it needs from ``root`` (``<root>/<name>.parquet``),
applies the package's operators and returns the result plan without
running it, except that readings are counted to size their partitions.  Jobs that must also write (staged tables, exports, warehouse
loads, quarantine) write below the output folder of ``output_root``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe.operators import facts as facts_ops
from climaframe.operators import quality, series, stats, trends
from climaframe.operators import cells as cells_ops
from climaframe.plans import analyses, repair, revisions, serve, stations, wrangle
from climaframe.session import scratch_dir
from climaframe.sources.connectors import read_csv
from climaframe.tables import TableSet

OUTPUT_CONF = "spark.climaframe.output.dir"


def output_root(spark: SparkSession, purpose: str) -> str:
    """Folder for a job's written output.

    ``spark.climaframe.output.dir`` names it when set; otherwise a fresh
    folder below the shared checkpoint folder is used.
    """
    base = spark.conf.get(OUTPUT_CONF, None)
    if base:
        return f"{base.rstrip('/')}/{purpose}"
    return scratch_dir(spark, purpose)


def _facts(t: TableSet, sensors=None) -> DataFrame:
    """Reading facts; ``sensors`` (a condition on the sensor dimension) keeps
    only the chosen sensors, whose readings are selected before any
    shuffle."""
    if sensors is None:
        return facts_ops.reading_facts(t.readings, t.sensor_dim())
    return facts_ops.reading_facts(t.readings, t.sensor_dim().filter(sensors), prefilter=True)


def _of_country(country: str):
    return F.col("country") == country


def _values(t: TableSet, sensors=None) -> DataFrame:
    """Series rows; ``sensors`` (a condition on the sensor dimension) keeps
    only the chosen series, and their readings are selected before any
    shuffle."""
    if sensors is None:
        return facts_ops.series_values(t.readings, t.sensor_dim())
    return facts_ops.series_values(t.readings, t.sensor_dim().filter(sensors), prefilter=True)


def _of_countries(*types: str) -> Column:
    """Country-level sensors of the given types."""
    return F.col("region").isNull() & F.col("sensor_type").isin(*types)


def _float_values(t: TableSet, sensors: Column) -> DataFrame:
    """Series rows of the chosen sensors that count float readings only."""
    return _values(t, sensors=sensors).withColumn("value", F.col("float_reading"))


# Served series -----------------------------------------------------------

def reading_facts(spark: SparkSession, root: str) -> DataFrame:
    return _facts(TableSet(spark, root)).drop("level")


def station_series(spark: SparkSession, root: str) -> DataFrame:
    return serve.station_series(_facts(TableSet(spark, root), F.col("region").isNotNull()))


def country_series(spark: SparkSession, root: str) -> DataFrame:
    return serve.country_series(_facts(TableSet(spark, root), _of_countries("temperature", "co2")))


def country_readings(spark: SparkSession, root: str, country: str = "Valdoria",
                     level: str = "country") -> DataFrame:
    return serve.country_readings(_facts(TableSet(spark, root), _of_country(country)), country, level)


def station_snow_history(spark: SparkSession, root: str, country: str = "Valdoria") -> DataFrame:
    return serve.station_snow_history(_facts(TableSet(spark, root), _of_country(country)), country)


def clean_series(spark: SparkSession, root: str, country: str = "Valdoria") -> DataFrame:
    """The cleaned series; the dropped-readings report is kept as the
    temporary view ``clean_series_dropped``."""
    cleaned, dropped = serve.clean_series(_facts(TableSet(spark, root), _of_country(country)), country)
    dropped.createOrReplaceTempView("clean_series_dropped")
    return cleaned


def station_year_panel(spark: SparkSession, root: str) -> DataFrame:
    return serve.station_year_panel(_values(TableSet(spark, root), sensors=F.col("region").isNotNull()))


def export_datasets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = TableSet(spark, root)
    target = out_dir or output_root(spark, "export_datasets")
    serve.export_datasets(_facts(t), target)
    columns = "date DATE, country STRING, region STRING, alpha_3 STRING, value DOUBLE, dataset STRING"
    return read_csv(spark, target, columns).select("dataset", "date", "country", "region", "alpha_3", "value")


# Series statistics --------------------------------------------------------

def resample_year_mean(spark: SparkSession, root: str) -> DataFrame:
    return series.resample_year(_values(TableSet(spark, root)), "mean")


def resample_year_median(spark: SparkSession, root: str) -> DataFrame:
    return series.resample_year(_values(TableSet(spark, root)), "median")


def resample_year_sum(spark: SparkSession, root: str) -> DataFrame:
    return analyses.co2_year_total(_float_values(TableSet(spark, root), _of_countries("co2")))


def series_span(spark: SparkSession, root: str) -> DataFrame:
    return series.series_span(_values(TableSet(spark, root)))


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    return series.missing_profile(_values(TableSet(spark, root)))


def sampling_interval(spark: SparkSession, root: str) -> DataFrame:
    return series.sampling_interval(_values(TableSet(spark, root)))


def _country_temperature(t: TableSet) -> DataFrame:
    return _values(t, F.col("region").isNull() & (F.col("sensor_type") == "temperature"))


def _station_temperature(t: TableSet) -> DataFrame:
    return _values(t, sensors=F.col("region").isNotNull() & (F.col("sensor_type") == "temperature"))


def rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    return series.rolling_mean(_country_temperature(TableSet(spark, root)))


def baseline_delta(spark: SparkSession, root: str) -> DataFrame:
    return series.baseline_delta(_station_temperature(TableSet(spark, root)))


def autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    temps = _country_temperature(TableSet(spark, root))
    monthly = series.autocorrelation(temps).withColumn("form", F.lit("monthly"))
    # One row per series and year: the yearly form is short enough to order whole.
    yearly = series.autocorrelation(series.yearly_means(temps), block_rows=None).withColumn(
        "form", F.lit("yearly"))
    return monthly.unionByName(yearly).select("sensor_id", "form", F.col("lag").cast("int").alias("lag"), "r")


def latest_readings(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return series.latest_readings(_values(TableSet(spark, root)), n)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.box_stats(_values(TableSet(spark, root)))


def approx_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_box_stats(_values(TableSet(spark, root)))


def approx_year_median(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_year_median(_values(TableSet(spark, root)))


def histogram(spark: SparkSession, root: str) -> DataFrame:
    return stats.histogram(_values(TableSet(spark, root)))


def kde(spark: SparkSession, root: str) -> DataFrame:
    return stats.kde(_values(TableSet(spark, root)))


def pearson_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.pearson_matrix(_values(TableSet(spark, root), sensors=F.col("region").isNotNull()))


def climate_trends(spark: SparkSession, root: str) -> DataFrame:
    """Rise or fall of every series per decade, with its standard error."""
    return trends.climate_trends(_values(TableSet(spark, root)))


def robust_trend(spark: SparkSession, root: str) -> DataFrame:
    """Whether every series rises or falls, by a test that a few extreme years can't decide."""
    return trends.robust_trend(_values(TableSet(spark, root)))


def longest_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing steps of every series and its longest stretch without a value."""
    return trends.longest_gaps(_values(TableSet(spark, root)))


# Station temperatures ---------------------------------------------------------

def fill_station_gaps(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Missing yearly temperatures, estimated from each station's ``k`` nearest neighbours."""
    t = TableSet(spark, root)
    return stations.fill_station_gaps(_station_temperature(t), t.locations, k)


def station_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Yearly temperatures corrected for the year in which a station jumped."""
    return stations.station_breaks(_station_temperature(TableSet(spark, root)))


def global_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Yearly temperature anomaly of the globe, with every region weighing by its area."""
    t = TableSet(spark, root)
    return stations.global_temperature(_station_temperature(t), t.locations)


def similar_climates(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Stations in ``k`` groups whose temperatures rise and fall together."""
    return stations.similar_climates(_station_temperature(TableSet(spark, root)), k)


# Country analyses -----------------------------------------------------------

def temp_co2_correlation(spark: SparkSession, root: str) -> DataFrame:
    return analyses.temp_co2_correlation(_float_values(TableSet(spark, root), _of_countries("temperature", "co2")))


def align_series(spark: SparkSession, root: str) -> DataFrame:
    return analyses.align_series(_float_values(TableSet(spark, root), _of_countries("temperature", "co2")))


def top_emitters(spark: SparkSession, root: str, focus: str = "Valdoria", label: str = "VDR") -> DataFrame:
    t = TableSet(spark, root)
    return analyses.top_emitters(_float_values(t, _of_countries("co2")), t.sensor_dim(), focus, label)


def top_anomalies(spark: SparkSession, root: str, focus: str = "Valdoria", label: str = "VDR") -> DataFrame:
    return analyses.top_anomalies(_float_values(TableSet(spark, root), _of_countries("temperature")), focus, label)


def peak_anomaly_by_country(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return analyses.peak_anomaly_by_country(_values(t, sensors=_of_countries("temperature")), t.locations)


def monthly_climatology(spark: SparkSession, root: str, first_year: int = 1951, last_year: int = 1980) -> DataFrame:
    """The baseline that anomaly files are relative to, for each country and calendar month."""
    temps = _float_values(TableSet(spark, root), _of_countries("temperature"))
    return analyses.monthly_climatology(temps, first_year, last_year)


def latest_known_value(spark: SparkSession, root: str) -> DataFrame:
    """Every monthly anomaly with the last CO2 value that was on record by then."""
    return revisions.latest_known_value(_values(TableSet(spark, root), _of_countries("temperature", "co2")))


def co2_total_by_country(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return analyses.co2_totals(_values(t, sensors=_of_countries("co2")), t.sensor_dim())


def minmax_share(spark: SparkSession, root: str) -> DataFrame:
    return analyses.co2_minmax_share(_values(TableSet(spark, root), sensors=_of_countries("co2")))


# Integrity ------------------------------------------------------------------

def _warehouse(t: TableSet) -> dict[str, DataFrame]:
    return {"locations": t.locations, "sensors": t.sensors, "sensor_readings": t.readings}


def check_one_reading(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_one_reading(TableSet(spark, root).readings)


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_primary_key(_warehouse(TableSet(spark, root)))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return quality.check_foreign_key(t.locations, t.sensors, t.readings)


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_domains(_warehouse(TableSet(spark, root)))


def duplicate_natural_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_natural_keys(TableSet(spark, root).readings)


def table_count(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_count(_warehouse(TableSet(spark, root)))


def validate_warehouse(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """All violations; they are also written to a quarantine table."""
    t = TableSet(spark, root)
    violations = quality.validate_warehouse(t.locations, t.sensors, t.readings)
    target = quarantine_dir or output_root(spark, "quarantine")
    violations.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def repair_warehouse(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write a copy of the warehouse that keeps every integrity rule; what became of each row."""
    t = TableSet(spark, root)
    return repair.repair_warehouse(t.locations, t.sensors, t.readings, target or output_root(spark, "repaired"))


# Landed files -----------------------------------------------------------------

def scan_trend_text(spark: SparkSession, root: str) -> DataFrame:
    from climaframe.sources.lines import scan_trend_text as scan
    return scan(TableSet(spark, root)["trend_lines"])


def ingest_manifest(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return wrangle.ingest_manifest(t["trend_lines"], t["country_catalog"])


def wrangle_country_temp(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stage the monthly anomalies; the per-entry report and the quarantined
    lines are written beside them."""
    t = TableSet(spark, root)
    target = out_dir or output_root(spark, "staged_temperature")
    staged = wrangle.wrangle_country_temp(t["trend_lines"], t["country_catalog"])
    staged.write.mode("overwrite").parquet(f"{target}/temperature")
    wrangle.ingest_manifest(t["trend_lines"], t["country_catalog"]).filter(
        "name IS NOT NULL").write.mode("overwrite").parquet(f"{target}/report")
    wrangle.trend_quarantine(t["trend_lines"]).write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/temperature")


def _landed_country_rows(t: TableSet) -> DataFrame:
    temperature = wrangle.wrangle_country_temp(t["trend_lines"], t["country_catalog"])
    co2 = wrangle.wrangle_country_co2(t["co2_lines"], t["country_aliases"], t["country_catalog"])
    return revisions.source_rows(temperature, co2)


def source_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Country values that the landed files add to the warehouse, change or no longer hold."""
    t = TableSet(spark, root)
    return revisions.source_revisions(_landed_country_rows(t), _values(t, _of_countries("temperature", "co2")))


def scan_framed_csv(spark: SparkSession, root: str) -> DataFrame:
    from climaframe.sources.lines import framed_csv_cells
    return framed_csv_cells(TableSet(spark, root)["co2_lines"])


def unlisted_export_names(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return wrangle.unlisted_export_names(t["co2_lines"], t["country_aliases"], t["country_catalog"])


def wrangle_country_co2(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stage the yearly emissions; export names not in the catalog are written beside them."""
    t = TableSet(spark, root)
    target = out_dir or output_root(spark, "staged_co2")
    staged = wrangle.wrangle_country_co2(t["co2_lines"], t["country_aliases"], t["country_catalog"])
    staged.write.mode("overwrite").parquet(f"{target}/co2")
    wrangle.unlisted_export_names(t["co2_lines"], t["country_aliases"], t["country_catalog"]).write.mode(
        "overwrite").parquet(f"{target}/unlisted_names")
    return spark.read.parquet(f"{target}/co2")


def promote_header(spark: SparkSession, root: str) -> DataFrame:
    return cells_ops.promote_header(TableSet(spark, root)["workbook_cells"])


def slice_between_markers(spark: SparkSession, root: str) -> DataFrame:
    return cells_ops.slice_between_markers(TableSet(spark, root)["workbook_cells"])


def fixed_header_table(spark: SparkSession, root: str) -> DataFrame:
    return cells_ops.fixed_header_table(TableSet(spark, root)["workbook_cells"])


def wrangle_station_sheets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stage the station values, one folder per metric; sheets lacking a header
    or a marker and labels without a lookup entry are written beside them."""
    t = TableSet(spark, root)
    cells = t["workbook_cells"]
    target = out_dir or output_root(spark, "staged_stations")
    staged = wrangle.wrangle_station_sheets(cells, t["station_lookup"], t["country_catalog"])
    staged.write.mode("overwrite").partitionBy("metric").parquet(f"{target}/stations")
    wrangle.sheet_report(cells).write.mode("overwrite").parquet(f"{target}/sheet_report")
    wrangle.unmatched_labels(cells, t["station_lookup"]).write.mode("overwrite").parquet(
        f"{target}/unmatched_labels")
    return spark.read.parquet(f"{target}/stations").select(
        "year", "country", "alpha_3", "region", "latitude", "longitude", "metric", "value")


def match_station_labels(spark: SparkSession, root: str, max_distance: int = 3) -> DataFrame:
    """Lookup entries proposed for workbook stations that the lookup lacks."""
    t = TableSet(spark, root)
    return wrangle.match_station_labels(
        t["workbook_cells"], t["station_lookup"], t["country_catalog"], t.locations, max_distance)


def strip_footnotes(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return wrangle.footnote_labels(t["station_lookup"], t["workbook_cells"])


def staged_sources(t: TableSet) -> DataFrame:
    """The union of the three staged datasets, computed from the landed tables."""
    temp = wrangle.wrangle_country_temp(t["trend_lines"], t["country_catalog"])
    co2 = wrangle.wrangle_country_co2(t["co2_lines"], t["country_aliases"], t["country_catalog"])
    stations = wrangle.wrangle_station_sheets(t["workbook_cells"], t["station_lookup"], t["country_catalog"])
    return wrangle.staged_rows(temp, co2, stations)


def stage_datasets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the six staged datasets as headed CSV folders and return their rows."""
    t = TableSet(spark, root)
    target = out_dir or output_root(spark, "staged")
    wrangle.write_staged(staged_sources(t), target)
    return read_csv(spark, target, "date DATE, country STRING, region STRING, value DOUBLE, dataset STRING").select(
        "dataset", "date", "country", "region", "value")


# Warehouse loads --------------------------------------------------------------

def _fresh_database(prefix: str) -> str:
    import uuid
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def initial_load(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Stage every landed source and load it into a new warehouse database."""
    from climaframe.plans import warehouse
    t = TableSet(spark, root)
    temp = wrangle.wrangle_country_temp(t["trend_lines"], t["country_catalog"])
    co2 = wrangle.wrangle_country_co2(t["co2_lines"], t["country_aliases"], t["country_catalog"])
    stations = wrangle.wrangle_station_sheets(t["workbook_cells"], t["station_lookup"], t["country_catalog"])
    staged = warehouse.staged_for_load(temp, co2, stations)
    db = database or _fresh_database("climaframe_load")
    return warehouse.initial_load(spark, staged, t["country_catalog"], db, output_root(spark, f"{db}_scratch"),
                                  output_root(spark, db))


def update_from_station_csv(spark: SparkSession, root: str, database: str,
                            sheets: list[str] | None = None) -> DataFrame:
    """Stage the workbook values of the chosen sheets as headed CSV files and
    add from those files every reading that ``database`` lacks."""
    from climaframe.plans import warehouse
    t = TableSet(spark, root)
    chosen = sheets or list(warehouse.METRIC_TYPES)
    target = output_root(spark, "station_csv")
    cells = t["workbook_cells"].filter(F.col("sheet").isin(chosen))
    staged = wrangle.wrangle_station_sheets(cells, t["station_lookup"], t["country_catalog"])
    staged.write.parquet(f"{target}/parsed")
    wrangle.write_station_csv(spark.read.parquet(f"{target}/parsed"), target, chosen)
    updates = [wrangle.read_station_csv(spark, f"{target}/{sheet}", sheet) for sheet in chosen]
    rows = reduce(DataFrame.unionByName, updates).filter("country IS NOT NULL AND year IS NOT NULL")
    return warehouse.apply_station_updates(spark, rows, database)


def refresh_country_series(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Bring the country series of ``database`` up to date with the landed files."""
    t = TableSet(spark, root)
    return revisions.refresh_country_series(_landed_country_rows(t), t["country_catalog"], database)


def sql_query(spark: SparkSession, root: str, query: str | None = None, args: dict | None = None) -> DataFrame:
    """Caller SQL over the three warehouse tables; by default the number of
    readings and readings with a value per country and sensor type."""
    from climaframe.plans import warehouse
    t = TableSet(spark, root)
    text = query or DEFAULT_SQL_QUERY.format(tasks=facts_ops.tasks_for(t.readings))
    return warehouse.sql_query(spark, _warehouse(t), text, args)


# Readings meet by id in ``tasks`` partitions, so that no task holds the ids of many more than a million.
DEFAULT_SQL_QUERY = """
SELECT country, sensor_type, count(sensor_reading_id) AS readings,
       count(CASE WHEN has_value THEN sensor_reading_id END) AS with_value
FROM (SELECT country, sensor_type, sensor_reading_id, bool_or(has_value) AS has_value
      FROM (SELECT /*+ REPARTITION({tasks}, sensor_reading_id) */ l.country, s.sensor_type, r.sensor_reading_id,
                   coalesce(r.float_reading, r.int_reading) IS NOT NULL AS has_value
            FROM sensor_readings r JOIN sensors s ON r.sensor_id = s.sensor_id
            JOIN locations l ON s.location_id = l.location_id)
      GROUP BY country, sensor_type, sensor_reading_id)
GROUP BY country, sensor_type
"""
