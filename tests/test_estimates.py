"""Estimators against brute-force exact answers, within their stated error bounds."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesstar.operators import approx, products, quality
from salesstar.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def star(request, spark, data_root):
    return tables.read_star(spark, f"{data_root}/{request.param}")


def close(est, exact, rel=0.05, absolute=5):
    return abs(est - exact) <= (rel * exact if exact >= 100 else absolute)


def test_distinct_customers_by_month(star):
    est = {r[0]: r[1] for r in approx.distinct_customers_by_month(star.sales).collect()}
    exact = {r[0]: r[1] for r in star.sales.where(F.col("order_date").isNotNull())
             .groupBy(F.trunc("order_date", "month")).agg(F.count_distinct("customer_id")).collect()}
    assert est.keys() == exact.keys()
    assert all(close(est[m], exact[m]) for m in exact)


def test_distinct_products_by_region(star):
    cust = quality.standardize_region_case(star.customers)
    est = {r[0]: r[1] for r in approx.distinct_products_by_region(star.sales, cust).collect()}
    exact = {r[0]: r[1] for r in star.sales.join(cust.select("customer_id", "region"), "customer_id")
             .groupBy("region").agg(F.count_distinct("product_id")).collect()}
    assert est.keys() == exact.keys()
    assert all(close(est[k], exact[k]) for k in exact)


def test_line_amount_quantiles_rank_error(star):
    got = {r.category: r for r in products.line_amount_quantiles(star.sales, star.products).collect()}
    lines = (star.sales.where(F.col("sales").isNotNull())
             .join(star.products.select("product_id", "category"), "product_id"))
    amounts = {}
    for r in lines.select("category", "sales").collect():
        amounts.setdefault(r.category, []).append(float(r.sales))
    assert got.keys() == amounts.keys()
    for cat, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[cat].line_count == n
        for q, v in ((0.25, got[cat].p25), (0.5, got[cat].p50), (0.75, got[cat].p75), (0.99, got[cat].p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_heavy_hitters(star):
    got = {r.product_id: r.line_count_est for r in approx.heavy_hitter_products(star.sales).collect()}
    counts = star.sales.where(F.col("product_id").isNotNull()).groupBy("product_id").count()
    n = counts.agg(F.sum("count")).first()[0]
    exact = {r.product_id: r["count"] for r in counts.collect()}
    assert all(p in got for p, c in exact.items() if c >= 0.01 * n)
    assert all(exact[p] >= 0.009 * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_heavy_hitters_with_tiny_summaries(star):
    # With few counters the summary must still keep every frequent product.
    got = {r.product_id for r in approx.heavy_hitter_products(star.sales.repartition(7), counters=150).collect()}
    counts = star.sales.where(F.col("product_id").isNotNull()).groupBy("product_id").count()
    total = F.sum("count").over(Window.partitionBy())
    frequent = {r.product_id for r in counts.withColumn("n", total).where("count >= 0.01 * n").collect()}
    assert frequent <= got
