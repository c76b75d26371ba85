"""CSV histories: text cells survive exactly, bad lines fail, the byte-order mark is dropped."""

import pytest

from spark_validity.sources.csv import csv_scan, csv_sink


def write(path, data: bytes) -> str:
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_cells_are_text_exactly_as_written(spark, tmp_dir):
    data = b'id,label,from\r\n01," a, b ",2024-1-5\r\n1,"say ""hi""",\r\n'
    rows = csv_scan(spark, write(f"{tmp_dir}/h.csv", data)).collect()
    assert [tuple(r) for r in rows] == [("01", " a, b ", "2024-1-5"), ("1", 'say "hi"', None)]


def test_byte_order_mark_and_missing_final_newline(spark, tmp_dir):
    data = "﻿id,label\n1,Þórvik\n2,日本".encode("utf-8")
    df = csv_scan(spark, write(f"{tmp_dir}/u.csv", data))
    assert df.columns == ["id", "label"]
    assert [tuple(r) for r in df.collect()] == [("1", "Þórvik"), ("2", "日本")]


def test_malformed_line_fails_the_scan(spark, tmp_dir):
    data = b"a,b\n1,2\n3,4,5\n6,7\n"
    with pytest.raises(Exception):
        csv_scan(spark, write(f"{tmp_dir}/bad.csv", data)).collect()


def test_write_then_read_is_the_identity(spark, tmp_dir):
    rows = [("01", "  padded  ", None), ("2", 'quote " and, comma', "x"), ("", None, ""), (None, "", " ")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    csv_sink(df, f"{tmp_dir}/out")
    back = csv_scan(spark, f"{tmp_dir}/out")
    assert back.columns == ["a", "b", "c"]
    assert {tuple(r) for r in back.collect()} == set(rows)


def test_no_file_grows_with_the_history(spark, tmp_dir):
    csv_sink(spark.range(0, 500_001, 1, 1), tmp_dir + "/long")
    back = csv_scan(spark, tmp_dir + "/long")
    assert back.count() == 500_001
    assert len(back.inputFiles()) == 2
