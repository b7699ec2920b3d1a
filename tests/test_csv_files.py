"""CSV folders give back the texts that were written."""

from __future__ import annotations

import os

from climaframe import jobs
from climaframe.plans import serve
from climaframe.sources.connectors import read_csv, write_csv
from tests.compare import assert_matches_sql
from tests.conftest import data_root


def test_odd_texts_come_back(spark, out_dir):
    texts = ["a\nb", "", None, ' x "q", y ', "\\N", 'a\\"b\r\nc', "null"]
    rows = spark.createDataFrame([(at, text, 0.5 if text else None) for at, text in enumerate(texts)], "i int, s string, v double")
    write_csv(rows, f"{out_dir}/t", rows_per_file=3)
    assert sorted(map(tuple, read_csv(spark, f"{out_dir}/t", "i int, s string, v double").collect())) == sorted(
        map(tuple, rows.collect()))


def test_exported_datasets_match_sql(spark, out_dir):
    root = os.path.join(data_root(), "odd")
    assert_matches_sql(jobs.export_datasets(spark, root, f"{out_dir}/export"), root, serve.EXPORT_DATASETS_SQL)
