"""Cleaning of a small dirty CSV export, and parsing rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescast.operators import breakdowns as bd
from salescast.operators import cleaning as cl
from salescast.plans import sales
from salescast.sources.csv_files import csv_scan, trim_headers

# A made-up export with padded header names, a Latin-1 accent, quoted commas
# and doubled quotes, repeats written in two date layouts, and junk values.
DIRTY = (
    "Row ID, Order Date ,Ship Date,Category,Region, Sales,Quantity,Discount,Profit,Product Name\n"
    '1,1/3/2017,1/7/2017,Technology,West,100.50,2,0,20.10,"Café phone, 5"" screen"\n'
    '1,01/03/2017,1/7/2017,Technology,West,100.50,2,0,20.10,"Café phone, 5"" screen"\n'
    "2,1/3/2017,1/8/2017,Furniture,East,49.50,1,0.2,-5.00,Stool\n"
    "3,,1/9/2017,Furniture,East,10.00,1,0,1.00,No order date\n"
    "4,1/4/2017,1/9/2017,Furniture,East,NA,1,0,1.00,Missing sales\n"
    "5,1/4/2017,1/9/2017,Furniture,East,12.00,two,0,1.00,Junk quantity\n"
    "6,1/4/2017,1/9/2017,Furniture,East,12.00,1,0,,No profit\n"
    "7,1/6/2017,,Office Supplies,West,30.00,3,0,9.00,No ship date\n"
    "8,1/7/2017,1/9/2017,,South,20.00,1,0,2.00,No category\n"
)

RENAME = {"Row ID": "row_id", "Order Date": "order_date", "Ship Date": "ship_date", "Category": "category",
          "Region": "region", "Sales": "sales", "Quantity": "quantity", "Discount": "discount",
          "Profit": "profit", "Product Name": "product_name"}


def _as_lines(raw):
    df = trim_headers(raw)
    df = df.select(*[F.col(k).alias(v) for k, v in RENAME.items()])
    for c in ("order_id", "ship_mode", "customer_id", "segment", "city", "state", "product_id", "sub_category"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    return df.withColumn("row_id", F.col("row_id").cast("bigint"))


@pytest.fixture(scope="module")
def dirty(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("dirty") / "export.csv"
    path.write_bytes(DIRTY.encode("latin-1"))
    return _as_lines(csv_scan(spark, str(path)))


def test_csv_scan_reads_latin1_quotes(dirty):
    names = [r["product_name"] for r in dirty.where("row_id = 1").collect()]
    assert names == ['Café phone, 5" screen'] * 2


def test_clean_keeps_expected_lines(dirty):
    clean = cl.clean_sales(dirty)
    assert sorted(r["row_id"] for r in clean.collect()) == [1, 2, 7, 8]


def test_daily_and_breakdowns(dirty):
    clean = cl.clean_sales(dirty)
    daily = {r["date"]: r["total_sales"] for r in bd.daily_sales(clean).collect()}
    assert daily == {dt.date(2017, 1, 3): Decimal("150.0000"), dt.date(2017, 1, 6): Decimal("30.0000"),
                     dt.date(2017, 1, 7): Decimal("20.0000")}
    cats = {r["category"]: r["total_sales"] for r in bd.category_sales(clean).collect()}
    assert cats == {"Technology": Decimal("100.5000"), "Furniture": Decimal("49.5000"),
                    "Office Supplies": Decimal("30.0000")}
    regions = {r["region"]: r["total_sales"] for r in bd.region_sales(clean).collect()}
    assert regions == {"West": Decimal("130.5000"), "East": Decimal("49.5000"), "South": Decimal("20.0000")}
    spine = {r["day_name"]: r["avg_sales"] for r in bd.weekday_spine(bd.daily_sales(clean)).collect()}
    assert spine == {"Monday": None, "Tuesday": 150.0, "Wednesday": None, "Thursday": None,
                     "Friday": 30.0, "Saturday": 20.0, "Sunday": None}


def test_strict_dates_fail_on_junk(spark, dirty):
    junk = dirty.limit(1).withColumn("order_date", F.lit("soon"))
    with pytest.raises(Exception, match="soon"):
        cl.parse_dates(junk, strict=True).collect()
    assert cl.parse_dates(junk).first()["order_date"] is None
    missing = dirty.limit(1).withColumn("order_date", F.lit(" N/A "))
    assert cl.parse_dates(missing, strict=True).first()["order_date"] is None


def test_parsing_rules(spark):
    from salescast.functions.parsing import parse_date, parse_number

    texts = ["1/3/2017", "01/03/2017", " 2017-01-03 ", "2017-02-30", "31/31/2017", "soon", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date("t")).collect()]
    day = dt.date(2017, 1, 3)
    assert got == [day, day, day, None, None, None, None, None]
    nums = ["12.5", "12.50", "12.5000", "-3", "+4", "1e3", "12.34567", "$12.00", "1,204.50", "20%",
            "NaN", "NA", "two", " ", None]
    df = spark.createDataFrame([(t,) for t in nums], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got[:6] == [Decimal("12.5000")] * 3 + [Decimal("-3.0000"), Decimal("4.0000"), Decimal("1000.0000")]
    assert got[6:] == [None] * 9


def test_cleaning_is_idempotent(spark, sf0001):
    from salescast.sources.tables import order_lines

    once = cl.clean_sales(order_lines(spark, sf0001))
    as_text = once.select(*[F.col(c).cast("string").alias(c) if c != "row_id" else F.col(c) for c in once.columns])
    twice = cl.clean_sales(as_text)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_dedupe_keeps_first_arrival(spark):
    rows = [(1, "a", "2017-01-01 10:00:00"), (1, "a", "2017-01-01 09:00:00"), (1, "A", "2017-01-02 00:00:00")]
    df = spark.createDataFrame(rows, "row_id bigint, x string, ingested_at string").withColumn(
        "ingested_at", F.to_timestamp("ingested_at"))
    out = {r["x"]: r["first_ingested_at"] for r in cl.dedupe_rows(df).collect()}
    assert out == {"a": dt.datetime(2017, 1, 1, 9), "A": dt.datetime(2017, 1, 2)}


@pytest.mark.parametrize("collapse", [cl.clean_sales, cl.dedupe_rows])
def test_lines_are_dealt_out_before_equal_ones_are_collapsed(spark, capsys, collapse):
    """A task must not hold the distinct lines of a whole file split."""
    typed = ("order_id", "ship_date", "ship_mode", "customer_id", "segment", "city", "state", "region", "product_id", "category", "sub_category", "product_name")
    one = {c: F.lit("a") for c in typed} | {c: F.lit("1.0") for c in ("sales", "quantity", "discount", "profit")}
    lines = spark.range(4).select((F.col("id") % 2).alias("row_id")).withColumns(
        one | {"order_date": F.lit("1/3/2017"), "ingested_at": F.current_timestamp()})
    out = collapse(lines)
    assert out.count() == 2
    capsys.readouterr()
    out.explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Exchange hashpartitioning") > plan.rindex("HashAggregate")


@pytest.mark.parametrize("collapse", [cl.clean_sales, cl.dedupe_rows])
def test_more_lines_are_dealt_out_to_more_tasks(spark, monkeypatch, collapse):
    """The lines that a task holds must not grow with the table, whatever number of partitions the session has."""
    monkeypatch.setattr(cl, "TASK_LINES", 10)
    typed = ("order_id", "ship_date", "ship_mode", "customer_id", "segment", "city", "state", "region", "product_id", "category", "sub_category", "product_name")
    one = {c: F.lit("a") for c in typed} | {c: F.lit("1.0") for c in ("sales", "quantity", "discount", "profit")}
    lines = spark.range(400).select((F.col("id") % 200).alias("row_id")).withColumns(
        one | {"order_date": F.lit("1/3/2017"), "ingested_at": F.current_timestamp()})
    lines = spark.createDataFrame(lines.collect(), lines.schema)
    held = [r["count"] for r in collapse(lines).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 200 and len(held) > 30 and max(held) <= 20


@pytest.mark.parametrize("collapse", [cl.clean_sales, cl.dedupe_rows])
def test_partitions_are_not_joined_again(spark, monkeypatch, collapse):
    """A task holds the lines that it is meant to, also while the session has partitions enough for all."""
    monkeypatch.setattr(cl, "TASK_LINES", 50)
    one = {c: F.lit("a") for c in cl.CLEAN_COLUMNS if c != "row_id"} | {c: F.lit("1.0") for c in cl.NUMBER_COLUMNS}
    lines = spark.range(200).select(F.col("id").alias("row_id")).withColumns(
        one | {c: F.lit("1/3/2017") for c in cl.DATE_COLUMNS} | {"ingested_at": F.current_timestamp()})
    lines = spark.createDataFrame(lines.collect(), lines.schema)
    held = [r["count"] for r in collapse(lines).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 200 and len(held) == 4


def test_chosen_columns_of_distinct_lines(spark):
    """Lines that differ only in other columns, or in the place of a NULL, all stay; equal ones count once."""
    names = [("ab", "c"), ("a", "bc"), ("ab", "c"), (None, "c"), ("c", None), ("", "c"), (None, "c"), (None, None), ("c", "")]
    same = {c: F.lit(None).cast("string") for c in cl.CLEAN_COLUMNS if c not in ("row_id", "city", "state")}
    same |= {c: F.lit("1.0") for c in cl.NUMBER_COLUMNS} | {"order_date": F.lit("1/3/2017"), "row_id": F.lit(1).cast("bigint")}
    lines = spark.createDataFrame(names, "city string, state string").withColumns(same)
    lines = lines.union(lines.withColumn("sales", F.lit("1"))).union(lines.withColumn("profit", F.lit("n/a")))
    out = cl.clean_sales(lines, columns=("order_date", "sales"))
    assert out.columns == ["order_date", "sales"]
    assert [tuple(r) for r in out.collect()] == [(dt.date(2017, 1, 3), Decimal("1.0000"))] * len(set(names))
    assert cl.clean_sales(lines.limit(0), columns=("sales",)).collect() == []


@pytest.mark.parametrize("job", [sales.daily_sales, sales.weekday_profile, sales.weekday_spine])
def test_other_columns_are_not_shuffled(spark, sf0001, job):
    """Only the date and the sales of a line count here, so its wide columns stay where they were read."""
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    exchanges = [x for x in plan.splitlines() if "Exchange" in x]
    assert exchanges and not any("product_name" in x for x in exchanges)
