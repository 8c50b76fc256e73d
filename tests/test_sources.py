"""CSV drops, forecast CSV round trip and published clean lines."""

import csv
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from salescast.plans import publish as pb
from salescast.sources import csv_drops as cd
from salescast.sources.csv_files import read_csv, write_csv
from salescast.sources.tables import csv_drops, forecast_points


def _python_records(spark, folder):
    """Parse every delivered file with plain Python, one file at a time."""
    out = []
    for r in csv_drops(spark, folder).select("drop_id", "content").collect():
        rows = list(csv.reader(io.StringIO(bytes(r.content).decode("latin-1"), newline="")))
        names = [re.sub("[^0-9a-z]+", "_", h.strip().lower()) for h in rows[0]]
        for i, rec in enumerate([x for x in rows[1:] if x], start=1):
            d = dict(zip(names, rec))
            out.append((r.drop_id, i, d.get("row_id"), d.get("product_name"), d.get("sales")))
    return sorted(out)


def test_drop_records_match_python(spark, sf001):
    got = cd.drop_records(csv_drops(spark, sf001)).select("drop_id", "line_no", "row_id", "product_name", "sales")
    assert sorted(map(tuple, got.collect())) == _python_records(spark, sf001)


def test_repeated_delivery_adds_nothing(spark, sf001):
    drops = csv_drops(spark, sf001)
    once = pb.clean_drop_records(cd.drop_records(drops))
    again = drops.unionByName(drops.withColumn("drop_id", F.col("drop_id") + 1_000_000))
    twice = pb.clean_drop_records(cd.drop_records(again))
    assert once.count() == twice.count() > 0
    assert once.where("order_id IS NOT NULL").count() == 0


def _records(spark, *files: bytes, columns=("row_id", "region", "product_name")):
    """Records of made-up deliveries, numbered in the order given."""
    drops = spark.createDataFrame([(i, "latin-1", bytearray(f)) for i, f in enumerate(files)], "drop_id long, encoding string, content binary")
    return [tuple(r) for r in cd.drop_records(drops).orderBy("drop_id", "line_no").select(*columns).collect()]


def test_quotes_line_breaks_and_crlf(spark):
    crlf = b'Row ID, Region ,Product Name\r\n1,East,"Desk, ""oak""\r\nlarge"\r\n\r\nx,West,5" pipe\r\n'
    assert _records(spark, crlf) == [("1", "East", 'Desk, "oak"\r\nlarge'), ("x", "West", '5" pipe')]
    assert _records(spark, b'Row ID,Product Name\n1,"never closed\n2,b') == [("1", None, "never closed\n2,b")]


def test_columns_are_found_by_name(spark):
    other_order = "Product Name,Sales, Row ID\ncaf\u00e9,3,7\n,,8\nshort\n".encode("latin-1")
    assert _records(spark, other_order, columns=("row_id", "product_name", "sales", "region")) == [
        ("7", "caf\u00e9", "3", None), ("8", None, None, None), (None, "short", None, None)]
    with pytest.raises(Exception, match="column names collide"):
        _records(spark, b"Row ID,Region, Region \n1,a,b\n")


def test_files_without_records(spark):
    assert _records(spark, b"Row ID,Region\n", b"", b"Row ID,Region") == []


def test_long_fields_and_files(spark):
    long = b'Row ID,Product Name\n1,"' + b'a ""quoted"" word, ' * 50_000 + b'"\n' + b"2,b\n" * 50_000
    got = _records(spark, long, columns=("row_id", "product_name"))
    assert len(got) == 50_001 and got[0][1] == 'a "quoted" word, ' * 50_000 and got[-1] == ("2", "b")


def test_forecast_csv_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "forecast")
    first = pb.forecast_csv_sink(spark, sf001, out).collect()
    again = pb.forecast_csv_sink(spark, sf001, out).collect()
    src = forecast_points(spark, sf001)
    key = lambda r: (r[0], r[1], r[2])
    expected = sorted(map(tuple, src.collect()), key=key)
    for rows in (first, again):
        got = sorted(map(tuple, rows), key=key)
        assert len(got) == len(expected)
        for a, b in zip(got, expected):
            assert a[:3] == b[:3]
            assert (a[3] is None and b[3] is None) or a[3] == b[3]
    header = open([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv")][0]).readline()
    assert header.strip() == "run_id,series,date,forecasted_sales"


def test_write_csv_single_file(spark, tmp_path):
    df = spark.createDataFrame([(1, None), (2, 1.5)], "a int, b double")
    write_csv(df, str(tmp_path / "x"), single_file=True)
    assert len([f for f in os.listdir(tmp_path / "x") if f.endswith(".csv")]) == 1
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "x"), "a INT, b DOUBLE").collect())) == [(1, None), (2, 1.5)]


def test_clean_lines_job_replaces_table(spark, sf0001, tmp_path):
    out = str(tmp_path / "clean")
    a = pb.publish_clean_lines(spark, sf0001, out)
    n = a.lines.count()
    b = pb.publish_clean_lines(spark, sf0001, out)
    assert b.lines.count() == n
    assert b.shape.first()["rows"] == n and b.shape.first()["columns"] == 18


def test_texts_read_back_unchanged(spark, tmp_path):
    texts = ["East ", " a", "", None, 'say "hi", he said', "two\nlines", "NA", "\ttab"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, name string")
    write_csv(rows, str(tmp_path / "texts"))
    assert [r.name for r in read_csv(spark, str(tmp_path / "texts"), "id int, name string").orderBy("id").collect()] == texts


def test_missing_texts_are_null_in_delivered_files(spark):
    assert _records(spark, b'Row ID,Region,Product Name\r\n1,,"NA"\r\n2,East,"a\r\nb"\r\n') == [("1", None, None), ("2", "East", "a\r\nb")]
