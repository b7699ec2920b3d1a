"""Access to a folder of Parquet tables by name."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from climaframe.operators.facts import sensor_dimension


class TableSet:
    """Lazily opened Parquet tables stored as ``<root>/<name>.parquet``.

    Nothing is read until a plan runs; every table is a plain scan, so
    filters and column pruning reach the Parquet reader.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    __getitem__ = table

    # Warehouse tables ---------------------------------------------------
    @property
    def locations(self) -> DataFrame:
        return self.table("locations")

    @property
    def sensors(self) -> DataFrame:
        return self.table("sensors")

    @property
    def readings(self) -> DataFrame:
        return self.table("sensor_readings")

    def sensor_dim(self) -> DataFrame:
        """Sensors joined to their locations (both dimensions)."""
        return sensor_dimension(self.sensors, self.locations)

    # Landing tables -----------------------------------------------------
    @cached_property
    def names(self) -> list[str]:
        return [
            "country_catalog", "country_aliases", "station_lookup", "trend_lines",
            "co2_lines", "workbook_cells", "station_updates",
            "locations", "sensors", "sensor_readings",
        ]
