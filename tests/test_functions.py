"""Edge cases of the shared expressions and the upload typing rules."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesstar.functions import month_close_time, percent_of, title_case, value_tier
from salesstar.sources import schemas, uploads


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_title_case_words_split_on_any_non_alphanumeric(spark):
    raw = ["north-east", "MIDDLE EAST", "o'neil", "a_b", "3RD zone", "éCOLE-été", "", None, " lead",
           "Côte Verte", "côte verte"]
    got = [r[0] for r in one_column(spark, raw, "r string").select(title_case("r")).collect()]
    assert got == ["North-East", "Middle East", "O'Neil", "A_B", "3rd Zone", "École-Été", "", None, " Lead",
                   "Côte Verte", "Côte Verte"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="aZé- _'3ßXy", max_size=12), min_size=1, max_size=8))
def test_title_case_is_idempotent_and_case_blind(spark, texts):
    df = one_column(spark, texts, "r string")
    got = df.select(title_case("r").alias("once"), title_case(title_case("r")).alias("twice"),
                    title_case(F.lower("r")).alias("lower")).collect()
    for row in got:
        assert row.once == row.twice
        assert row.once == row.lower


@pytest.mark.parametrize("part,whole,expected", [
    ("1.00", "800.00", "0.13"), ("1.00", "3.00", "33.33"), ("2.00", "3.00", "66.67"),
    ("-1.00", "800.00", "-0.13"), ("1.00", "-800.00", "-0.13"), ("0.00", "5.00", "0.00"),
    ("1.00", "0.00", None), (None, "5.00", None), ("5.00", None, None),
    ("1.00", "400.00", "0.25"), ("1.00", "200000.00", "0.00"), ("1.00", "160000.00", "0.00"),
    ("1.00", "16000.00", "0.01"), ("-1.00", "16000.00", "-0.01"),
])
def test_percent_rounds_half_away_from_zero(spark, part, whole, expected):
    df = spark.createDataFrame([(D(part) if part else None, D(whole) if whole else None)],
                               "a decimal(38,2), b decimal(38,2)")
    got = df.select(percent_of("a", "b")).collect()[0][0]
    assert got == (D(expected) if expected is not None else None)


def test_tier_bound_is_compared_exactly(spark):
    # 29,999 lines of 500.00 and one of 499.99: the decimal mean rounds to 500.000000
    # but the exact mean is below 500.
    df = spark.createDataFrame([(D("500.00") * 29999 + D("499.99"), 30000)], "s decimal(20,2), n bigint")
    assert df.select(value_tier(F.col("s"), F.col("n"))).collect()[0][0] == "Medium-Value"


def test_tier_null_mean_is_low(spark):
    df = spark.createDataFrame([(None, 0)], "s decimal(20,2), n bigint")
    assert df.select(value_tier(F.col("s"), F.col("n"))).collect()[0][0] == "Low-Value"


def test_month_close_time(spark):
    df = spark.createDataFrame([(date(2023, 1, 1),), (date(2023, 12, 1),)], "m date")
    got = [r[0] for r in df.select(month_close_time("m")).collect()]
    assert got == [datetime(2023, 3, 3), datetime(2024, 1, 31)]


@pytest.mark.parametrize("text,expected", [
    ("1.005", "1.01"), ("-1.005", "-1.01"), ("  12.5 ", "12.50"), ("99999999.99", "99999999.99"),
    ("99999999.994", "99999999.99"), ("99999999.995", None), ("100000000", None), ("NaN", None),
    ("1,234.50", None), ("$45.00", None), ("", None), ("5.", None), (".5", None), ("+5", None),
    ("-0", "0.00"), ("12345678901234567890123456789", None),
])
def test_amount_typing(spark, text, expected):
    df = one_column(spark, [text], "s string")
    got = df.select(uploads.typed_amount(F.trim("s"))).collect()[0][0]
    assert got == (D(expected) if expected is not None else None)


@pytest.mark.parametrize("text,expected", [
    ("2023-02-28", date(2023, 2, 28)), ("2024-02-29", date(2024, 2, 29)), ("2023-02-30", None),
    ("2023", None), ("05/01/2023", None), ("", None), ("2023-5-01", None), ("2023-13-01", None),
])
def test_date_typing(spark, text, expected):
    got = one_column(spark, [text], "d string").select(uploads.typed_date(F.col("d"))).collect()[0][0]
    assert got == expected


def test_upload_rules_first_failing_field(spark):
    rows = [  # made-up upload lines for the rule order
        ("f", 1, "SO-1", "2023-01-01", "C-1", "P-1", "10.00"),
        ("f", 2, "", "2023-02-30", "C-1", "P-1", "10.00"),
        ("f", 3, "SO-3", "2023-02-30", "C" * 31, "P-1", "x"),
        ("f", 4, "SO-4", "2023-01-01", "C" * 31, "", "x"),
        ("f", 5, "SO-5", "2023-01-01", "  ", "P-5", "1,0"),
        ("f", 6, " so-6 ", " 2023-01-01 ", None, " p-6 ", " -1.005 "),
        ("f", 7, "SO-7", "2023-01-01", "c-7", "P" * 31, "1"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, order_id string, order_date string, "
                                     "customer_id string, product_id string, sales string")
    got = {r.line_no: r for r in uploads.type_upload_lines(df).collect()}
    assert [got[i].reason for i in range(1, 8)] == [None, "order_id", "order_date", "customer_id", "sales",
                                                    None, "product_id"]
    assert (got[6].order_id, got[6].customer_id, got[6].product_id, got[6].sales) == \
        ("so-6", None, "p-6", D("-1.01"))
    assert got[2].status == "quarantined" and got[2].order_id is None


def test_type_violations_counts_each_field(spark):
    rows = [  # made-up raw values, one bad value per field
        ("f", 1, "S" * 31, "2023-02-30", "C" * 31, "P" * 31, "100000000"),
        ("f", 2, "SO-2", "2023", "C-2", "P-2", "NaN"),
        ("f", 3, None, None, None, None, None),
        ("f", 4, "SO-4", "", "C-4", "P-4", ""),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, order_id string, order_date string, "
                                     "customer_id string, product_id string, sales string")
    got = dict((r[0], r[1]) for r in uploads.type_violations(df).collect())
    assert got == {"order_id": 1, "order_date": 3, "customer_id": 1, "product_id": 1, "sales": 3}


def test_sales_fact_types_raw_text(spark):
    rows = [  # made-up raw lines
        ("SO-1", "2023-01-05", " C-1 ", "P-1", "1.005", "2023-01-05 10:00:00"),
        ("SO-2", "2023-02-30", "", "P-2", "-1.005", "2023-02-01T08:30:00.250"),
        ("SO-3", "2023", None, "P-3", "$4", "not a time"),
    ]
    raw = spark.createDataFrame(rows, "order_id string, order_date string, customer_id string, "
                                      "product_id string, sales string, loaded_at string")
    got = uploads.sales_fact(raw).collect()
    assert [r.sales for r in got] == [D("1.01"), D("-1.01"), None]
    assert [r.order_date for r in got] == [date(2023, 1, 5), None, None]
    assert [r.customer_id for r in got] == ["C-1", None, None]
    assert got[0].loaded_at == datetime(2023, 1, 5, 10) and got[2].loaded_at is None
    assert got[1].loaded_at == datetime(2023, 2, 1, 8, 30, 0, 250000)
    assert uploads.sales_fact(raw).schema == schemas.ORDER_LINES


def test_uploaded_values_are_typed_exactly(spark):
    from pyspark.sql import functions as F

    from salesstar.sources.uploads import typed_amount, typed_date

    texts = {"1.0049999999999999999999": "1.00", "1.005": "1.01", "-1.005": "-1.01", "12.50\r": None, "12.50\n": None, "7": "7.00"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", typed_amount(F.col("t")).cast("string").alias("v")).collect()
    assert {r.t: r.v for r in rows} == texts
    dates = spark.createDataFrame([("2023-01-05",), ("2023-01-05\n",), ("2023-02-30",)], "t string")
    assert [r[0] is not None for r in dates.select(typed_date(F.col("t"))).collect()] == [True, False, False]
