"""Value labels round the exact decimal half to even."""

from decimal import ROUND_HALF_EVEN, Decimal

from salescast.operators import breakdowns as bd
from salescast.plans import sales


def _fmt(v: Decimal, places: int) -> str:
    q = v.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN)
    return f"{q:,.{places}f}"


def test_labels_match_python_decimal(spark, sf001):
    totals = sales.category_sales(spark, sf001)
    rows = {r.category: r.total_sales for r in totals.collect()}
    grand = sum(rows.values())
    for r in bd.value_labels(totals).collect():
        v = rows[r.category]
        assert r.dollars == "$" + _fmt(v, 2)
        assert r.whole == "$" + _fmt(v, 0)
        assert r.millions == "$" + _fmt(v / Decimal(1000000), 2) + "M"
        assert r.share == _fmt(v * 100 / grand, 1) + "%"


def test_half_even_and_negative(spark):
    df = spark.createDataFrame([("a", Decimal("2.5")), ("b", Decimal("-5")), ("c", Decimal("1234.565"))],
                               "category string, total_sales decimal(28,4)")
    got = {r.category: (r.dollars, r.whole) for r in bd.value_labels(df).collect()}
    assert got == {"a": ("$2.50", "$2"), "b": ("$-5.00", "$-5"), "c": ("$1,234.56", "$1,235")}


def test_share_is_rounded_once_and_null_for_a_zero_total(spark):
    from decimal import Decimal

    from salescast.operators.breakdowns import value_labels

    def shares(*totals):
        rows = [(str(i), Decimal(t)) for i, t in enumerate(totals)]
        frame = spark.createDataFrame(rows, "category string, total_sales decimal(28,4)")
        return [r.share for r in value_labels(frame).orderBy("category").collect()]

    assert shares("12349999.99", "87650000.01") == ["12.3%", "87.7%"]
    assert shares("5", "-5") == [None, None]
    assert shares("-1", "3") == ["-50.0%", "150.0%"]
