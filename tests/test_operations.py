"""Jobs around sales data and published forecasts: against SQL, and against figures worked out by hand."""

import csv
import datetime as dt
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescast.config import CLEAN_COLUMNS
from salescast.operators import cleaning, insights, metrics, monitoring, repairs
from salescast.plans import operations as op
from salescast.plans import operations_sql as q
from salescast.plans import sales
from salescast.sources.csv_files import MISSING_TEXTS

from .sqlcheck import duck, same_rows

PAIRS = [
    (op.quarantine_lines_job, q.REJECTED_VALUES),
    (op.repaired_labels_job, q.REPAIRED_LINES),
    (op.sales_insights, q.INSIGHTS),
    (op.sales_arrival, q.ARRIVAL),
    (op.forecast_monitoring_job, q.FORECAST_SCORES),
    (op.reconciled_forecasts, q.RECONCILED),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    df = job(spark, folder)
    cols, expected = duck(folder, sql)
    assert df.columns == cols
    problem = same_rows([tuple(r) for r in df.collect()], expected, rel=1e-9)
    assert problem is None, problem


CELLS = "category string, region string, date date, total_sales decimal(28,4)"


def day(text):
    return dt.date.fromisoformat(text)


def test_insights_of_a_few_days(spark):
    rows = [
        ("A", "x", day("2016-11-05"), 30), ("A", "y", day("2016-11-05"), 10),  # a Saturday in the holiday season
        ("A", "x", day("2017-07-03"), 20),  # a Monday in summer
        (None, "x", day("2017-07-03"), 5), ("B", None, day("2017-12-04"), -4), ("C", "x", day("2015-01-05"), 0),
    ]
    cells = spark.createDataFrame([(*r[:3], Decimal(r[3])) for r in rows], CELLS)
    got = {r.category: tuple(r)[1:] for r in insights.sales_insights(cells).collect()}
    mean = (40 + 25 - 4 + 0) / 4
    assert got["A"] == (60, pytest.approx(100 * (40 / 30 - 1)), pytest.approx(100 * (20 / 30 - 1)), 100.0, pytest.approx(-50.0))
    assert got["B"] == (-4, None, None, None, None)
    assert got["C"] == (0, None, None, None, None)
    assert got[None] == (61, pytest.approx(100 * (18 / mean - 1)), pytest.approx(100 * (25 / mean - 1)),
                         pytest.approx(100 * (40 / 7 - 1)), pytest.approx(100 * (21 / 40 - 1)))
    assert insights.sales_insights(cells.limit(0)).count() == 0


def test_rejected_values_name_each_fault(spark):
    schema = "row_id bigint, order_id string, ingested_at timestamp, order_date string, ship_date string, sales string, quantity string, discount string, profit string"
    at = dt.datetime(2017, 1, 1)
    lines = spark.createDataFrame([
        (1, "a", at, "1/2/2017", "soon", "1.5", "2", "0", "1"), (2, "b", at, "2017-02-30", None, " na ", None, "0", "$1"),
        (2, "b", at, "2017-02-30", None, " na ", None, "0", "$1"),
    ], schema)
    got = sorted((r.row_id, r.column_name, r.raw_value, r.fault) for r in repairs.rejected_values(repairs.with_faults(lines)).collect())
    want = [(2, "order_date", "2017-02-30", "unreadable"), (2, "profit", "$1", "unreadable"), (2, "quantity", None, "missing"), (2, "sales", " na ", "missing")]
    assert got == sorted(want * 2, key=lambda r: r[:2])


def test_quarantine_leaves_what_cleaning_keeps(spark, odd):
    run = op.quarantine(spark, odd)
    lines = op.order_lines(spark, odd)
    kept, rejected = run.counts.first()
    assert kept == sales.drop_missing(spark, odd).count() and kept + rejected == lines.count()
    faultless = repairs.with_faults(lines).where(F.size("faults") == 0)
    assert cleaning.drop_missing(faultless).exceptAll(sales.drop_missing(spark, odd)).count() == 0


def test_labels_are_unified_filled_and_stable(spark):
    rows = [
        ("o1", "p1", " West", "Technology"), ("o1", "p1", "West", "technology "), ("o1", "p2", "west", "Technology"),
        ("o1", "p2", "n/a", None), ("o2", "p2", None, "Furniture"), ("o2", "p3", " ", "NaN"), ("o3", "p2", "East", ""), ("o3", "p2", "EAST", "Technology"),
    ]
    clean = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "row_id int, order_id string, product_id string, region string, category string")
    fixed = repairs.repaired_labels(clean)
    got = [(r.region, r.category) for r in fixed.orderBy("row_id").collect()]
    assert got == [("West", "Technology")] * 4 + [(None, "Furniture"), (None, None), ("EAST", "Technology"), ("EAST", "Technology")]
    assert repairs.repaired_labels(fixed).exceptAll(fixed).count() == 0


def test_lines_arrive_with_their_first_copy(spark):
    typed = ("ship_date", "ship_mode", "customer_id", "segment", "city", "state", "region", "product_id", "category", "sub_category", "product_name")
    rows = [
        (1, "a", "1/1/2017", "10", "2017-01-08"), (1, "a", "2017-01-01", "10.0", "2017-03-30"), (2, "a", "1/1/2017", "5", "2017-01-31"),
        (3, "a", "1/31/2017", "-1", "2016-12-30"), (4, "b", "2/1/2017", "7", "2018-01-01"),
    ]
    lines = spark.createDataFrame(rows, "row_id bigint, order_id string, order_date string, sales string, at string").withColumns(
        {c: F.lit(None).cast("string") for c in typed} | {c: F.lit("1") for c in ("quantity", "discount", "profit")} | {"ingested_at": F.to_timestamp("at")})
    got = [tuple(r) for r in insights.sales_arrival(lines).orderBy("month").collect()]
    assert got == [("2017-01", 14, 9, 14, 14), ("2017-02", 7, 0, 0, 0)]


def test_forecasts_are_scored_on_days_with_sales(spark):
    cells = spark.createDataFrame([
        ("A", "x", day("2017-01-01"), Decimal(10)), (None, "x", day("2017-01-01"), Decimal(2)), ("A", "x", day("2017-01-02"), Decimal(0)),
    ], CELLS)
    points = spark.createDataFrame([
        (1, "ALL", day("2017-01-01"), 9.0), (1, "ALL", day("2017-01-02"), 4.0), (1, "ALL", day("2017-01-03"), 50.0),
        (1, "A|x", day("2017-01-01"), 10.0), (1, "A|x", day("2017-01-02"), float("nan")), (1, "B|x", day("2017-01-01"), 1.0),
    ], "run_id bigint, series string, date date, forecasted_sales double")
    got = {r.series: tuple(r)[2:] for r in monitoring.forecast_scores(points, monitoring.series_actuals(cells)).collect()}
    assert got["ALL"] == (3, 2, 13.0, 12, 3.5, pytest.approx(12.5**0.5), pytest.approx(25.0))
    assert got["A|x"] == (2, 1, 10.0, 10, 0.0, 0.0, 0.0)
    assert got["B|x"] == (1, 0, None, None, None, None, None)
    parts = {r.series: r.reconciled_sales for r in monitoring.reconciled(points).where("date = '2017-01-01'").collect()}
    assert parts == {"A|x": pytest.approx(90 / 11), "B|x": pytest.approx(9 / 11)}


@pytest.mark.parametrize("errors,rmse", [((1e-6, 1e-6), 1e-6), ((2e-6, 2e-6), 2e-6), ((1e-20, 0.0), 1e-20 / 2**0.5), ((3e5, 4e5), 12.5e10**0.5)])
def test_errors_of_any_size_count(spark, errors, rmse):
    rows = [(1, "s", "m", 0.0, e) for e in errors]
    got = metrics.metric_table(spark.createDataFrame(rows, "run_id int, series string, model string, actual double, prediction double"), ("rmse", "r2")).first()
    assert got.rmse == pytest.approx(rmse) and got.r2 == 0.0


def test_csv_records_are_read_as_written(spark, sf0001):
    got = sorted((tuple(r) for r in op.csv_scan(spark, sf0001).collect()), key=repr)
    want = []
    for drop in op.csv_drops(spark, sf0001).collect():
        header, *records = [r for r in csv.reader(io.StringIO(bytes(drop.content).decode("latin-1"), newline="")) if r]
        names = [h.strip().lower().replace(" ", "_").replace("-", "_") for h in header]
        for r in records:
            fields = {n: None if v in MISSING_TEXTS else v for n, v in zip(names, r)}
            want.append((drop.drop_id, *[fields.get(c) for c in CLEAN_COLUMNS if c != "order_id"]))
    assert got == sorted(want, key=repr)


def test_lines_stay_where_they_are_when_labels_are_spelled_alike(spark, capsys, monkeypatch):
    """Nearly all lines share a few labels: shuffled by label, they would meet in a few tasks."""
    rows = [(i, "o", "p", "east" if i % 3 == 0 else "East", "Technology") for i in range(9)]
    clean = spark.createDataFrame(rows, "row_id bigint, order_id string, product_id string, region string, category string")
    fixed = repairs.repaired_labels(clean)
    capsys.readouterr()
    fixed.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "_spelling_of" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
    monkeypatch.setattr(repairs, "MOST_LABELS", 0)
    assert sorted(repairs.repaired_labels(clean).collect()) == sorted(fixed.collect())
    assert {r.region for r in fixed.collect()} == {"East"}
