"""Valuation CSV files in a storage folder. All files are made up for the tests."""

import datetime as dt

import pytest

from compare import data_root
from eodlens.plans import catalog

HEADER = ["code", "name", "EPS", "EPS_growth", "ROE", "P/E", "P/B"]


def scan(spark, tmp_path, files):
    folder = tmp_path / "files"
    folder.mkdir()
    for name, body in files.items():
        (folder / name).write_bytes(body.encode())
    rows = catalog.csv_scan(spark, str(folder), str(tmp_path / "out")).collect()
    bad = spark.read.parquet(str(tmp_path / "out" / "fundamentals_quarantine")).collect()
    return sorted(tuple(r) for r in rows), {r.file_name: r.reason for r in bad}


def test_each_file_has_its_own_column_order(spark, tmp_path):
    turned = [HEADER[i] for i in (1, 0, 6, 5, 4, 3, 2)]
    rows, bad = scan(spark, tmp_path, {
        "2024-05-01_7.csv": ",".join(HEADER) + "\n0001,Alpha,1,2,3,4,5\n\n0002,\"Be, ta\",1.5,N/A,,-4,nan",
        "2024-05-01_8.csv": "﻿" + ",".join(turned) + "\r\n Gamma　,0003,5,4,3,2,1\r\n"})
    day = dt.date(2024, 5, 1)
    assert bad == {}
    assert rows == [(7, day, "0001", "Alpha", 1.0, 2.0, 3.0, 4.0, 5.0),
                    (7, day, "0002", "Be, ta", 1.5, None, None, -4.0, None),
                    (8, day, "0003", "Gamma", 1.0, 2.0, 3.0, 4.0, 5.0)]


def test_unusable_files_are_named(spark, tmp_path):
    rows, bad = scan(spark, tmp_path, {
        "2024-05-01_1.csv": ",".join(HEADER[:-1]) + "\n0001,Alpha,1,2,3,4\n",
        "2024-05-02_2.csv": "\n", "2024-13-01_3.csv": ",".join(HEADER) + "\n0001,Alpha,1,2,3,4,5\n",
        "notes.csv": "read me", "2024-05-03_4.csv": ",".join(HEADER) + "\n"})
    assert rows == []
    assert bad == {"2024-05-01_1.csv": "missing_header:P/B", "2024-05-02_2.csv": "missing_header:code",
                   "2024-13-01_3.csv": "bad_file_name",
                   "notes.csv": "bad_file_name"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_files_give_the_rows_of_the_table(spark, tmp_path, scale):
    files = spark.read.parquet(f"{data_root(scale)}/fundamentals_files.parquet").where("body IS NOT NULL")
    found = {f"{r.published_on}_{r.file_id}.csv": r.body for r in files.collect()}
    rows, _ = scan(spark, tmp_path, found)
    expected = catalog.ingest_fundamentals_files(spark, data_root(scale))
    assert rows and rows == sorted(tuple(r) for r in expected.collect())
