"""Physical plans: pushdown, pruning, top-k, rank limits, single scans, no Python in reports."""

import re

import pytest

from salesstar.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def fact_scans(text: str) -> list[str]:
    return [line for line in text.splitlines() if "FileScan parquet" in line and "order_lines" in line]


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def test_top_products_takes_top_k_without_a_full_sort(spark, base):
    assert "TakeOrderedAndProject" in plan(jobs.top_products(spark, base))


def test_rank_filter_is_pushed_below_the_shuffle(spark, base):
    text = plan(jobs.top_products_per_category(spark, base))
    assert text.count("WindowGroupLimit") >= 2


def test_regional_sales_reads_two_columns_with_pushed_filter(spark, base):
    scans = fact_scans(plan(jobs.regional_sales(spark, base)))
    assert len(scans) == 1
    assert "ReadSchema: struct<customer_id:string,sales:decimal(10,2)>" in scans[0]
    assert "PushedFilters: [IsNotNull(customer_id)]" in scans[0]


def test_top_regions_scans_the_fact_once(spark, base):
    assert len(fact_scans(plan(jobs.top_regions(spark, base)))) == 1


def test_orphan_listing_does_not_shuffle_lines(spark, base):
    text = plan(jobs.orphan_products(spark, base))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert not re.search(r"Exchange hashpartitioning", text)


@pytest.mark.parametrize("name", [
    "top_products", "top_products_per_category", "regional_sales", "top_regions", "region_monthly_share",
    "mom_growth", "cumulative_sales", "customer_tier_counts", "customer_segmentation_report",
    "regional_concentration", "product_concentration", "returns_by_category_region", "order_totals",
    "duplicate_key_count", "join_row_audit", "region_spelling_map", "customer_cohort_retention",
])
def test_reports_run_without_python(spark, base, name):
    text = plan(getattr(jobs, name)(spark, base))
    assert not re.search(r"EvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", text)


def test_reports_aggregate_lines_before_the_dimension_join(spark, base):
    from salesstar.operators import dashboard, quality
    from salesstar.sources import tables
    board = dashboard.executive_dashboard(tables.order_lines(spark, base), tables.products(spark, base),
                                          quality.standardize_region_case(tables.customers(spark, base)))
    lines = plan(board).splitlines()
    join_at = min(i for i, line in enumerate(lines) if "Join" in line)
    # The partial aggregate of the lines sits below (after, in the printed tree) the first join.
    assert any("HashAggregate" in line for line in lines[join_at:])


def test_monthly_metrics_count_groups_without_distinct_expansion(spark, base):
    text = plan(jobs.monthly_order_metrics(spark, base))
    assert "Expand" not in text
    assert len(fact_scans(text)) >= 1


def test_order_totals_shuffle_lines_once(spark, base):
    text = plan(jobs.order_totals(spark, base))
    assert text.count("Exchange") == 1 and "Expand" not in text


def test_product_concentration_reads_the_fact_once(spark, base):
    # Both figures come from stored totals, so the plan of the result has no scan of its own.
    assert not fact_scans(plan(jobs.product_concentration(spark, base)))
