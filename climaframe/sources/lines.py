"""Landed text files stored one line per row.

A line table has ``file_name``, ``line_no`` (1-based) and ``line`` (raw
bytes).  The functions here parse such tables with column expressions
only, so every file is parsed on the executors, many files at once, and a
long file is split across tasks like any other rows.  Per-file facts (where
the header is, where the body ends) are small aggregates joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe.functions.scalars import decode_latin1, parse_double

# The header line of a monthly trend file starts with this text.
TREND_HEADER_PREFIX = "% Year"
# Names of the ten value columns of a trend data line, in file order.
TREND_VALUE_COLUMNS = [
    "monthly_anomaly", "monthly_unc", "annual_anomaly", "annual_unc",
    "five_year_anomaly", "five_year_unc", "ten_year_anomaly", "ten_year_unc",
    "twenty_year_anomaly", "twenty_year_unc",
]
INTEGER_TOKEN = r"^[+-]?[0-9]+$"


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Lines decoded from Latin-1 as ``text``; every byte is a character."""
    return lines.select("file_name", "line_no", decode_latin1(F.col("line")).alias("text"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each ``(file_name, line_no)`` once, decoded from Latin-1 as ``text``.

    Rows that share a file and line number are copies (a file loaded twice),
    so a plain ``distinct`` over the whole row removes them; it is a hash
    aggregate with no buffers, combined map-side.
    """
    return decoded_lines(lines).distinct()


def lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Read landed text files into a line table.

    Files are read as bytes, so that Latin-1 text stays exact.  Only a line
    feed ends a line; nothing follows the last one.
    """
    files = spark.read.format("binaryFile").load(path)
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    parts = F.split(decode_latin1(F.col("content")), "\n", -1)
    parts = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    exploded = files.select(name.alias("file_name"), F.posexplode(parts).alias("pos", "text"))
    return exploded.select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.encode(F.col("text"), "ISO-8859-1").alias("line"))


def read_landed_text(spark: SparkSession, trend_path: str, export_path: str) -> DataFrame:
    """Every line of the landed temperature (``trend``) and emission (``co2``) files as text."""
    trend, export = [
        decoded_lines(lines_from_files(spark, path)).select(F.lit(source).alias("source"), "*")
        for source, path in (("trend", trend_path), ("co2", export_path))]
    return trend.unionByName(export)


# A data line: twelve whitespace-separated tokens, the first two integers.
# The month (group 1) is range-checked separately.
DATA_LINE = r"^\s*[+-]?[0-9]+\s+([+-]?[0-9]+)(\s+\S+){10}\s*$"
BLANK_LINE = r"^\s*$"


def trend_headers(lines: DataFrame) -> DataFrame:
    """Per file, the line number of the first line starting ``% Year``.

    A minimum needs no deduplication, so this reads the raw lines.
    """
    text = decoded_lines(lines)
    return text.filter(F.col("text").startswith(TREND_HEADER_PREFIX)).groupBy("file_name").agg(
        F.min("line_no").alias("header_no"))


def trend_lines_classified(lines: DataFrame) -> DataFrame:
    """Every line with its file's header position and its kind.

    ``kind`` is ``'preamble'`` up to and including the header line (the
    first line starting ``% Year``), then ``'data'``, ``'blank'`` or
    ``'junk'``.  A data line has exactly 12 whitespace-separated tokens, the
    first two integers and the month 1 to 12; one anchored regular
    expression decides the shape.  Files without a header have
    ``header_no`` null and only preamble lines.  Repeated lines are kept.
    """
    text = decoded_lines(lines)
    joined = text.join(trend_headers(lines), "file_name", "left")
    month = F.regexp_extract(F.col("text"), DATA_LINE, 1).try_cast("int")
    is_data = F.col("text").rlike(DATA_LINE) & month.between(1, 12)
    after = F.col("header_no").isNotNull() & (F.col("line_no") > F.col("header_no"))
    kind = (F.when(~after, "preamble")
            .when(is_data, "data")
            .when(F.col("text").rlike(BLANK_LINE), "blank")
            .otherwise("junk"))
    return joined.withColumn("kind", kind)


def scan_trend_text(lines: DataFrame) -> DataFrame:
    """Typed rows of every data line of every trend file, each line once.

    ``NaN`` or a token that is not a number gives null.  Preamble, error
    pages and cut lines give no rows.  Lines are split into tokens once,
    after the data lines are chosen and deduplicated.
    """
    data = trend_lines_classified(lines).filter(F.col("kind") == "data").select(
        "file_name", "line_no", "text").distinct()
    tokens = data.select("file_name", "line_no", F.split(F.regexp_replace("text", r"^\s+|\s+$", ""), r"\s+").alias("t"))
    t = F.col("t")
    return tokens.select(
        "file_name", "line_no",
        F.get(t, 0).try_cast("int").alias("year"),
        F.get(t, 1).try_cast("int").alias("month"),
        *[parse_double(F.get(t, i + 2)).alias(name) for i, name in enumerate(TREND_VALUE_COLUMNS)],
    )


def trend_file_report(lines: DataFrame) -> DataFrame:
    """Per landed trend file: whether it has a header, its data and junk line counts."""
    classified = trend_lines_classified(lines)
    return classified.groupBy("file_name").agg(
        F.max(F.col("header_no").isNotNull()).alias("has_header"),
        F.count_distinct(F.when(F.col("kind") == "data", F.col("line_no"))).alias("data_lines"),
        F.count(F.when(F.col("kind") == "junk", F.lit(1))).alias("junk_lines"),
    )


def framed_csv_cells(lines: DataFrame) -> DataFrame:
    """Long cells of framed, ``;``-separated wide exports.

    In each file the header is the first line starting with ``;``; its
    cell ``i >= 1`` names column ``i``.  Year lines are the later lines
    before the first empty line whose first cell is a four-digit year.  One
    row per file, year line and header column, empty cells kept as null.
    The per-file header is a one-row-per-file table joined to the year
    lines, which are then exploded against it, so no file needs one task.
    """
    text = distinct_lines(lines)
    header_lines = text.filter(F.col("text").startswith(";"))
    first_header = header_lines.groupBy("file_name").agg(
        F.min_by(F.struct("line_no", "text"), "line_no").alias("h"))
    headers = first_header.select(
        "file_name", F.col("h.line_no").alias("header_no"),
        F.split(F.col("h.text"), ";", -1).alias("names"))
    blank = text.filter(F.trim(F.col("text")) == "").join(headers.select("file_name", "header_no"), "file_name")
    ends = blank.filter(F.col("line_no") > F.col("header_no")).groupBy("file_name").agg(
        F.min("line_no").alias("end_no"))
    framed = headers.join(ends, "file_name", "left")
    body = text.join(framed, "file_name").filter(
        (F.col("line_no") > F.col("header_no"))
        & (F.col("end_no").isNull() | (F.col("line_no") < F.col("end_no"))))
    cells = body.withColumn("cells", F.split(F.col("text"), ";", -1))
    years = cells.filter(F.trim(F.get(F.col("cells"), 0)).rlike(r"^[0-9]{4}$"))
    positions = F.sequence(F.lit(1), F.greatest(F.size("names") - 1, F.lit(1)))
    exploded = years.select(
        "file_name", "line_no", "names", "cells",
        F.trim(F.get(F.col("cells"), 0)).cast("int").alias("year"),
        F.explode(positions).alias("col_pos"),
    ).filter(F.col("col_pos") < F.size("names"))
    return exploded.select(
        "file_name", F.col("col_pos").cast("int").alias("col_pos"),
        F.get(F.col("names"), F.col("col_pos")).alias("name"),
        "year",
        parse_double(F.get(F.col("cells"), F.col("col_pos"))).alias("value"),
    )


def framed_csv_header_names(lines: DataFrame) -> DataFrame:
    """The header names (``col_pos >= 1``) of every framed export."""
    text = distinct_lines(lines)
    first_header = text.filter(F.col("text").startswith(";")).groupBy("file_name").agg(
        F.min_by("text", "line_no").alias("header"))
    return first_header.select(
        "file_name", F.posexplode(F.split(F.col("header"), ";", -1)).alias("col_pos", "name")
    ).filter(F.col("col_pos") >= 1)


# DuckDB statements of the same results over the line tables, used as tests
# of the plans above.  DuckDB decodes only UTF-8, so Latin-1 bytes are
# turned into characters through their hex codes.
def latin1_sql(column: str) -> str:
    """A DuckDB expression decoding a Latin-1 blob column."""
    return (f"array_to_string(list_transform(range(0, octet_length({column})), "
            f"lambda i: chr(('0x' || substr(hex({column}), 2 * i + 1, 2))::INTEGER)), '')")


def number_sql(text: str) -> str:
    """A DuckDB expression parsing text as a number; NaN and junk give null."""
    v = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END"


_TREND_LINES = f"""
l AS (SELECT DISTINCT file_name, line_no, {latin1_sql('line')} AS text FROM trend_lines),
h AS (SELECT file_name, min(line_no) AS header_no FROM l WHERE starts_with(text, '% Year') GROUP BY file_name),
k AS (SELECT l.*, h.header_no,
             string_split_regex(regexp_replace(text, '^\\s+|\\s+$', '', 'g'), '\\s+') AS t
      FROM l LEFT JOIN h USING (file_name)),
c AS (SELECT *,
        CASE WHEN header_no IS NULL OR line_no <= header_no THEN 'preamble'
             WHEN len(t) = 12 AND regexp_matches(t[1], '^[+-]?[0-9]+$') AND regexp_matches(t[2], '^[+-]?[0-9]+$')
                  AND TRY_CAST(t[2] AS INTEGER) BETWEEN 1 AND 12 THEN 'data'
             WHEN regexp_matches(text, '^\\s*$') THEN 'blank'
             ELSE 'junk' END AS kind
      FROM k)
"""

SCAN_TREND_TEXT_SQL = f"""
WITH {_TREND_LINES}
SELECT file_name, line_no, CAST(t[1] AS INTEGER) AS year, CAST(t[2] AS INTEGER) AS month,
       {number_sql('t[3]')} AS monthly_anomaly, {number_sql('t[4]')} AS monthly_unc,
       {number_sql('t[5]')} AS annual_anomaly, {number_sql('t[6]')} AS annual_unc,
       {number_sql('t[7]')} AS five_year_anomaly, {number_sql('t[8]')} AS five_year_unc,
       {number_sql('t[9]')} AS ten_year_anomaly, {number_sql('t[10]')} AS ten_year_unc,
       {number_sql('t[11]')} AS twenty_year_anomaly, {number_sql('t[12]')} AS twenty_year_unc
FROM c WHERE kind = 'data'
"""

TREND_FILE_REPORT_SQL = f"""
WITH {_TREND_LINES}
SELECT file_name, bool_or(header_no IS NOT NULL) AS has_header,
       count(DISTINCT CASE WHEN kind = 'data' THEN line_no END) AS data_lines,
       count(CASE WHEN kind = 'junk' THEN 1 END) AS junk_lines
FROM c GROUP BY file_name
"""

_FRAMED_LINES = f"""
l AS (SELECT DISTINCT file_name, line_no, {latin1_sql('line')} AS text FROM co2_lines),
h AS (SELECT file_name, min(line_no) AS header_no FROM l WHERE starts_with(text, ';') GROUP BY file_name),
hn AS (SELECT h.file_name, h.header_no, string_split(l.text, ';') AS names
       FROM h JOIN l ON l.file_name = h.file_name AND l.line_no = h.header_no)
"""

FRAMED_CSV_CELLS_SQL = f"""
WITH {_FRAMED_LINES},
e AS (SELECT hn.file_name, min(l.line_no) AS end_no FROM hn JOIN l ON l.file_name = hn.file_name
      AND l.line_no > hn.header_no AND trim(l.text) = '' GROUP BY hn.file_name),
y AS (SELECT l.file_name, l.line_no, string_split(l.text, ';') AS cells, hn.names
      FROM l JOIN hn USING (file_name) LEFT JOIN e USING (file_name)
      WHERE l.line_no > hn.header_no AND (e.end_no IS NULL OR l.line_no < e.end_no)
        AND regexp_matches(trim(string_split(l.text, ';')[1]), '^[0-9]{{4}}$')),
x AS (SELECT file_name, cells, names, CAST(unnest(generate_series(2, len(names))) AS INTEGER) AS i FROM y)
SELECT file_name, i - 1 AS col_pos, names[i] AS name, CAST(trim(cells[1]) AS INTEGER) AS year,
       {number_sql('cells[i]')} AS value
FROM x
"""

FRAMED_CSV_HEADER_NAMES_SQL = f"""
WITH {_FRAMED_LINES},
x AS (SELECT file_name, names, CAST(unnest(generate_series(2, len(names))) AS INTEGER) AS i FROM hn)
SELECT file_name, i - 1 AS col_pos, names[i] AS name FROM x
"""
