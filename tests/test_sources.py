"""Landed-file scans on files written by the test, including awkward ones."""

import io
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emporia.sources.files import csv_cells, csv_records, read_csv_extract, read_json_extract, read_json_runs, read_large_csv
from emporia.sources.lake import Lake
from emporia.specs import SELLERS


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_with_bom_padded_headers_quotes_and_newlines(spark):
    folder = scratch()
    path = os.path.join(folder, "sellers.csv")
    body = io.StringIO()
    body.write('﻿" seller_id ","seller_zip_code ", "seller_city","seller_state","load_batch","arrival_no","extra"\n')
    body.write('"s1","01234","São ""Paulo""","SP","1","1","x"\n')
    body.write('"s2","","two\nlines","","2","2",""\n')
    with open(path, "w", encoding="utf-8") as f:
        f.write(body.getvalue())
    got = sorted(tuple(r) for r in read_csv_extract(spark, path, SELLERS).collect())
    assert got == [
        ("s1", "01234", 'São "Paulo"', "SP", 1, 1),
        ("s2", None, "two\nlines", None, 2, 2),
    ]


def test_header_only_csv_gives_no_rows(spark):
    folder = scratch()
    path = os.path.join(folder, "sellers.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("seller_id,seller_zip_code,seller_city,seller_state,load_batch,arrival_no\n")
    df = read_csv_extract(spark, path, SELLERS)
    assert df.columns == SELLERS.raw_schema().fieldNames()
    assert df.count() == 0


def test_json_arrays_by_run_and_empty_array(spark):
    folder = scratch()
    os.makedirs(os.path.join(folder, "run=1"))
    os.makedirs(os.path.join(folder, "run=2"))
    records = [
        {"seller_id": "s1", "seller_zip_code": "01234", "seller_city": None, "seller_state": "SP", "load_batch": 1, "arrival_no": 1},
        {"seller_id": " s2", "seller_city": "Rio", "load_batch": 1, "arrival_no": 2},
    ]
    with open(os.path.join(folder, "run=1", "part.json"), "w", encoding="utf-8") as f:
        json.dump(records, f, ensure_ascii=False)
    with open(os.path.join(folder, "run=2", "part.json"), "w", encoding="utf-8") as f:
        f.write("[]")
    df = read_json_runs(spark, folder, SELLERS)
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted([("s1", "01234", None, "SP", 1, 1, 1), (" s2", None, "Rio", None, 1, 2, 1)])
    assert read_json_extract(spark, os.path.join(folder, "run=2"), SELLERS).count() == 0
    assert df.where(F.col("run") == 2).count() == 0


@pytest.mark.parametrize("indent", [None, 1])
def test_a_large_json_array_is_read_by_several_tasks(spark, tmp_path, indent):
    """Splits may start anywhere: within a text that holds braces, or after an escaped quote."""
    cities = ["plain", 'a "b}", {"c"', "\\", "},{" * 300, '\\"}', "two\nlines", None, ""]
    rows = [(f"s{i}", None, cities[i % 8], "é", run, i) for run in (1, 2) for i in range(run * 1000, run * 1000 + 150)]
    names = SELLERS.raw_schema().fieldNames()
    for run in (1, 2, 3):
        (tmp_path / f"run={run}").mkdir()
        records = [dict(zip(names, r)) for r in rows if r[4] == run]
        (tmp_path / f"run={run}" / "part.json").write_text(json.dumps(records, ensure_ascii=run == 1, indent=indent), encoding="utf-8")
    for split_bytes in (900, 4_001):
        found = read_json_runs(spark, str(tmp_path), SELLERS, split_bytes=split_bytes)
        assert [tuple(r) for r in found.orderBy("arrival_no").collect()] == [(*r, r[4]) for r in rows]
        assert found.where("run = 2").select(F.spark_partition_id()).distinct().count() > 5
    assert found.where("seller_id is not null and not startswith(seller_id, 's1')").count() == 150
    extract = read_json_extract(spark, str(tmp_path / "run=2"), SELLERS, split_bytes=900)
    assert [tuple(r) for r in extract.orderBy("arrival_no").collect()] == rows[150:]


def test_tables_are_packed_with_zstd(spark):
    lake = Lake.fresh(spark, "packed")
    rows = spark.createDataFrame([("a", 1)], "k string, load_run int").coalesce(1)
    for table, runs in (("by_run", ("load_run",)), ("plain", ())):
        lake.ensure(table, rows.schema, runs)
        lake.append(rows, table)
    lake.replace(rows, "replaced")
    for table in ("by_run", "plain", "replaced"):
        for file in lake.table(table).inputFiles():
            assert pq.ParquetFile(file.removeprefix("file://")).metadata.row_group(0).column(0).compression == "ZSTD"


def test_clone_and_add_columns(spark):
    from pyspark.sql import types as T

    lake = Lake.fresh(spark, "lake_test")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("load_run", T.IntegerType())])
    lake.ensure("final", schema, ("load_run",))
    lake.overwrite_runs(spark.createDataFrame([("a", 1)], schema), "final")
    lake.clone_schema("final", "archive")
    assert lake.columns("archive") == ["k", "load_run"] and lake.table("archive").count() == 0
    lake.overwrite_runs(spark.createDataFrame([("x", 1)], schema), "archive")
    lake.overwrite_runs(spark.createDataFrame([("y", 2)], schema), "archive")
    assert sorted(tuple(r) for r in lake.table("archive").collect()) == [("x", 1), ("y", 2)]
    lake.add_columns("final", T.StructType([T.StructField("md5_hash", T.StringType())]))
    lake.overwrite_runs(spark.createDataFrame([("b", 2, "h")], "k string, load_run int, md5_hash string"), "final")
    rows = sorted(tuple(r) for r in lake.table("final").select("k", "md5_hash", "load_run").collect())
    assert rows == [("a", None, 1), ("b", "h", 2)]


def test_each_csv_file_is_read_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('seller_id,seller_zip_code,seller_city,load_batch,arrival_no\ns1,"","a, ""b""\nc",1,1\n')
    (tmp_path / "b.csv").write_text('"arrival_no","seller_zip_code","more","load_batch","seller_state","seller_id"\n2,123,x,1,SP,s2\n')
    rows = read_csv_extract(spark, str(tmp_path), SELLERS, empty="").orderBy("arrival_no").collect()
    assert [tuple(r) for r in rows] == [("s1", "", 'a, "b"\nc', None, 1, 1), ("s2", "123", None, "SP", 1, 2)]


def test_csv_records_with_fewer_cells_than_allowed_are_not_malformed(spark, tmp_path):
    """Spark handles malformed records one by one, which takes many times as long."""
    (tmp_path / "a.csv").write_text('seller_id,seller_city\ns1,"a ""b""\n, c"\ns2\n')
    rows = csv_cells(spark.read.option("mode", "FAILFAST"), str(tmp_path), 5).drop("_file").collect()
    assert [tuple(r)[:3] for r in rows] == [("seller_id", "seller_city", None), ("s1", 'a "b"\n, c', None), ("s2", None, None)]


def test_csv_with_too_many_columns_is_an_error(spark, tmp_path):
    """A wide file loses no column silently: it loads with a higher limit or not at all."""
    names = [f"c{i}" for i in range(100)] + SELLERS.raw_schema().fieldNames()
    path = str(tmp_path / "wide.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(names) + "\n" + ",".join(["0"] * 100 + ["s1", "1", "x", "SP", "1", "7"]) + "\n")
    with pytest.raises(Exception, match="more than 100 columns"):
        read_csv_extract(spark, path, SELLERS).collect()
    assert [tuple(r) for r in read_csv_extract(spark, path, SELLERS, max_columns=106).collect()] == [("s1", "1", "x", "SP", 1, 7)]


def test_a_large_csv_file_is_read_by_several_tasks(spark, tmp_path):
    """Splits may start anywhere: within a quoted field, between doubled quotes, or in a field longer than a split."""
    cities = ["plain", "two\nlines", 'a ""b""\n""', ",\n,\n", "x" * 3_000 + "\n" + "y\n" * 900, "\r\nlast", ""]
    expected = []
    with open(tmp_path / "large.csv", "w", encoding="utf-8", newline="") as f:
        f.write('seller_id,"seller_city",load_batch,arrival_no\r\n')
        for i in range(210):
            city = cities[i % 7] if i % 7 != 4 or i % 5 == 0 else f"é{i}"
            f.write(f's{i},"{city}",1,{i}\r\n' + "\r\n" * (i % 50 == 0))
            expected.append((f"s{i}", city.replace('""', '"') or None, i))
    (tmp_path / "small.csv").write_text("arrival_no,seller_id\n900,t\n")
    expected.append(("t", None, 900))
    for split_bytes in (900, 4_001, 64 << 20):
        rows = read_large_csv(spark, str(tmp_path), SELLERS, split_bytes=split_bytes)
        got = rows.select("seller_id", "seller_city", "arrival_no").orderBy("arrival_no").collect()
        assert [tuple(r) for r in got] == expected
    records, _ = csv_records(spark, str(tmp_path / "large.csv"), 5_000)
    assert records.select(F.spark_partition_id()).distinct().count() > 5
