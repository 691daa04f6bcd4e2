"""Cleaning the fact: repeated deliveries reduced, lines that break a rule set aside with their reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.operators import changes, dashboard, quality
from salesstar.plans import storage
from salesstar.session import checkpointed
from salesstar.sources.schemas import FACT_COLUMNS
from salesstar.sources.uploads import distinct_lines, file_date, type_upload_lines


def write_judged(tagged: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write lines with a ``reason`` once, passing and failing ones in folders of their own; both read back.

    Passing lines are under ``passed=true`` and come back without ``reason``.
    """
    judged = tagged.withColumn("passed", F.col("reason").isNull())
    storage.write_parquet(judged, path, ["passed"])
    stored = storage.read_back(tagged.sparkSession, path, judged.schema)
    return stored.where("passed").drop("passed", "reason"), stored.where("not passed").drop("passed")


def clean_lines(sales: DataFrame, products: DataFrame, customers: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The latest version of each order line that breaks no rule, and those that do, both written under ``out_dir``."""
    latest = checkpointed(quality.deduplicate_order_lines(sales))
    return write_judged(quality.quarantine_order_lines(latest, products, customers), f"{out_dir}/judged_lines")


def refresh_from_deliveries(sales: DataFrame, uploads: DataFrame, products: DataFrame, customers: DataFrame,
                            updates: DataFrame, out_dir: str) -> DataFrame:
    """Bring the star up to date from all deliveries, clean it and write the dashboard with line counts.

    Uploaded lines count as loaded at the start of their file's day.  Everything
    is derived from the deliveries, so a second run over the same ones writes
    the same tables.
    """
    current = storage.write_version(changes.apply_customer_updates(customers, updates), "customers", f"{out_dir}/customers")
    typed = type_upload_lines(distinct_lines(uploads), keep_raw=True)
    loaded, _ = write_judged(typed, f"{out_dir}/uploaded_lines")
    arrived = loaded.withColumn("loaded_at", file_date("file_name").cast("timestamp_ntz")).select(*FACT_COLUMNS)
    clean, _ = clean_lines(sales.select(*FACT_COLUMNS).unionByName(arrived), products, current, out_dir)
    board = dashboard.sales_and_lines(clean, products, quality.standardize_region_case(current))
    return storage.write_version(board, "dashboard", f"{out_dir}/dashboard")
