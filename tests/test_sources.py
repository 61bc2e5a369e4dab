"""File inventory and CSV readers on small files the tests write."""

from __future__ import annotations

import os

from cellar.sources.files import all_text_schema, list_files, read_csv


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_list_files_skips_dirs_empty_and_hidden(spark, tmp_path):
    root = tmp_path / "landing"
    _write(str(root / "day1" / "a.csv"), "x\n1\n")
    _write(str(root / "day2" / "b.csv"), "x\n22\n")
    _write(str(root / "day2" / "empty.csv"), "")
    _write(str(root / "day2" / ".hidden.csv"), "x\n3\n")
    _write(str(root / "_SUCCESS"), "done")
    _write(str(root / "notes.txt"), "not data")
    rows = {os.path.basename(r["path"]): r for r in list_files(spark, str(root), glob="*.csv").collect()}
    assert set(rows) == {"a.csv", "b.csv"}
    assert rows["b.csv"]["length"] == os.path.getsize(root / "day2" / "b.csv")
    assert rows["a.csv"]["path"].startswith("file:")
    flat = list_files(spark, str(root / "day1"), recursive=False).collect()
    assert [os.path.basename(r["path"]) for r in flat] == ["a.csv"]


def test_csv_header_headerless_and_schema(spark, tmp_path):
    # Made-up invoice lines for the test, one with padded text and one with empty fields.
    text = "InvoiceNo,Quantity,Description\n1, 4,  PADDED TEXT \n2,,\n3,abc,\"a, quoted\"\n"
    path = str(tmp_path / "f" / "lines.csv")
    _write(path, text)
    with_header = read_csv(spark, str(tmp_path / "f"), header=True)
    assert with_header.columns == ["InvoiceNo", "Quantity", "Description"]
    rows = sorted(tuple(r) for r in with_header.collect())
    assert rows == [("1", " 4", "  PADDED TEXT "), ("2", None, None), ("3", "abc", "a, quoted")]
    headerless = read_csv(spark, str(tmp_path / "f"), header=False)
    assert headerless.columns == ["_c0", "_c1", "_c2"] and headerless.count() == 4
    typed = read_csv(spark, str(tmp_path / "f"), header=True, schema=all_text_schema(["a", "b", "c"]))
    assert typed.columns == ["a", "b", "c"] and typed.count() == 3


def test_semicolon_inference(spark, tmp_path):
    _write(str(tmp_path / "s" / "lab.csv"), "sample_id;alcohol;quality\n900000000001;9.5;5\n900000000002;NaN;\n")
    df = read_csv(spark, str(tmp_path / "s"), header=True, sep=";", infer=True)
    types = dict(df.dtypes)
    assert types == {"sample_id": "bigint", "alcohol": "double", "quality": "int"}
    rows = sorted(df.collect())
    assert rows[1]["quality"] is None and rows[1]["alcohol"] != rows[1]["alcohol"]
