"""The report suite, value clusters and the sales forecast."""

import datetime
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from reference import diff

from salesstar.operators import trends
from salesstar.plans import jobs, suite
from salesstar.sources import tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_suite_reports_equal_direct_reports(spark, data_root, scratch):
    base = f"{data_root}/odd"
    listing = {r.report_name: r for r in suite.report_suite(spark, base, f"{scratch}/suite").collect()}
    for name in ("top_products", "regional_sales", "executive_dashboard", "region_monthly_share", "mom_growth",
                 "trend_report", "customer_tier_counts", "customer_segmentation_report", "product_concentration"):
        direct = getattr(jobs, name)(spark, base)
        written = spark.read.parquet(f"{scratch}/suite/{name}")
        assert written.columns == direct.columns
        assert listing[name].row_count == written.count()
        problem = diff(rows(written), rows(direct))
        assert not problem, f"{name}: {problem}"


def test_forecast_trend_matches_least_squares(spark, data_root):
    fact = tables.order_lines(spark, f"{data_root}/sf0.01")
    latest = fact.agg(F.max("order_date")).first()[0]
    nxt = (latest.replace(day=28) + datetime.timedelta(days=4)).replace(day=1)
    cutoff = latest.replace(day=1) if nxt - latest == datetime.timedelta(days=1) else \
        (latest.replace(day=1) - datetime.timedelta(days=1)).replace(day=1)
    months = [m for m in trends.monthly_totals(fact).where("sales_month is not null and monthly_sales is not null")
              .collect() if m.sales_month <= cutoff]
    t = np.array([m.sales_month.year * 12 + m.sales_month.month for m in months], dtype=float)
    y = np.array([float(m.monthly_sales) for m in months])
    slope, intercept = np.polyfit(t, y, 1)
    fc = trends.monthly_sales_forecast(fact).collect()
    last = max(m.sales_month for m in months)
    assert len(fc) == 12
    assert fc[0].sales_month == (last.replace(day=28) + datetime.timedelta(days=4)).replace(day=1)
    for r in fc:
        ti = r.sales_month.year * 12 + r.sales_month.month
        assert r.trend_sales == pytest.approx(intercept + slope * ti, rel=1e-6)
    factors = {r.sales_month.month: r.seasonal_factor for r in fc}
    assert statistics.mean(factors.values()) == pytest.approx(1.0, rel=1e-9)


def test_forecast_beats_a_flat_forecast_on_a_held_out_year(spark, data_root):
    fact = tables.order_lines(spark, f"{data_root}/sf0.01")
    train = fact.where(F.col("order_date") < "2024-01-01")
    fc = {r.sales_month: r.forecast_sales for r in trends.monthly_sales_forecast(train).collect()}
    totals = {r.sales_month: float(r.monthly_sales)
              for r in trends.monthly_totals(fact).where("sales_month is not null").collect()}
    actual = {m: v for m, v in totals.items() if m.year == 2024}
    flat = statistics.mean(v for m, v in totals.items() if m.year == 2023)
    ours = statistics.mean(abs(fc[m] - v) / abs(v) for m, v in actual.items())
    baseline = statistics.mean(abs(flat - v) / abs(v) for v in actual.values())
    assert ours < baseline
