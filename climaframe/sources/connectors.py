"""Relational-database and CSV connectors for the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climaframe.schemas import WAREHOUSE


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Read a table or a query result over JDBC.

    With a numeric ``partition_column`` and its bounds, the read is split
    into ``num_partitions`` range queries that run in parallel; filters and
    column selections on the result are pushed into those queries.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table and query")
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if query is not None:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def append_jdbc(rows: DataFrame, url: str, table: str, batch_size: int = 10000,
                properties: dict | None = None) -> None:
    """Append rows to a database table in batches, columns matched by the
    stored schema's names and order."""
    schema = WAREHOUSE.get(table)
    out = rows.select(*[f.name for f in schema.fields]) if schema else rows
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option(
        "batchsize", batch_size).mode("append")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


# Texts come back as they were: with outer spaces, quotes and line ends, and empty
# ones apart from nulls, which are blank fields.
_CSV_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_NEVER = "\x00"  # what the reader takes for null besides blank fields


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A headed CSV folder with an explicit schema (no inference pass)."""
    return spark.read.options(**_CSV_TEXT, multiLine=True, nullValue=_NEVER).schema(schema).csv(path)


def write_csv(rows: DataFrame, path: str, partition_by: str | None = None, rows_per_file: int = 5_000_000) -> None:
    """Headed CSV without an index column, replacing earlier output.

    A text may hold line ends, so a file is read by one task; large results are cut
    into files of ``rows_per_file`` rows.
    """
    writer = rows.write.mode("overwrite").options(**_CSV_TEXT, maxRecordsPerFile=rows_per_file)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)
