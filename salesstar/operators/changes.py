"""The customer change feed: upserts into the master and dated version history.

A change carries the full new record of a customer.  Redelivered changes are
identical rows with the same ``update_id`` and count once.  The latest change of
a customer is the one with the greatest ``changed_at``, ties broken by the
greatest ``update_id``, whatever order the changes arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.operators.ordering import next_in_group

from salesstar.sources.schemas import CUSTOMER_COLUMNS

# The customer record a change carries: every customer column but the key.
RECORD_COLUMNS = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]


def distinct_changes(updates: DataFrame) -> DataFrame:
    """One row per ``update_id`` (redelivered copies are identical)."""
    return updates.dropDuplicates(["update_id"])


def latest_changes(updates: DataFrame) -> DataFrame:
    """The latest change per customer id, as ``customer_id``, record columns, ``changed_at``, ``update_id``.

    A max over a (changed_at, update_id, record...) struct picks the latest
    change in one aggregation with map-side partial maxima, so a customer
    with many changes never gathers them in one place.  Redelivered copies
    cannot change a max, so no separate de-duplication pass is needed.
    """
    latest = F.max(F.struct("changed_at", "update_id", *RECORD_COLUMNS)).alias("_latest")
    return (updates.groupBy("customer_id").agg(latest)
            .select("customer_id", *[F.col(f"_latest.{c}").alias(c) for c in RECORD_COLUMNS],
                    "_latest.changed_at", "_latest.update_id"))


def apply_customer_updates(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """The master with each changed customer replaced by its latest change; new ids inserted.

    Customers without a change keep their row and a NULL ``last_update_id``.
    A change wins over the master row even where its values are NULL.
    """
    changes = latest_changes(updates).select(
        "customer_id", *[F.col(c).alias(f"_new_{c}") for c in RECORD_COLUMNS],
        F.col("update_id").alias("last_update_id"))
    merged = customers.join(changes, "customer_id", "full_outer")
    changed = F.col("last_update_id").isNotNull()
    return merged.select(
        "customer_id",
        *[F.when(changed, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in RECORD_COLUMNS],
        "last_update_id")


def customer_version_history(updates: DataFrame) -> DataFrame:
    """Dated versions per customer: ``valid_from``, ``valid_to`` (next version's start), ``is_current``.

    Versions are ordered by (changed_at, update_id); two versions sharing a
    ``changed_at`` give the earlier one an empty interval.  Each version's
    successor comes from :func:`~salesstar.operators.ordering.next_in_group`,
    so a customer with a great many changes is still split across tasks.
    Runs an eager checkpoint.
    """
    versions = next_in_group(distinct_changes(updates), "customer_id", ["changed_at", "update_id"],
                             ["changed_at", "update_id"])
    return versions.select(
        "update_id", "customer_id", F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"), F.col("next_update_id").isNull().alias("is_current"),
        "segment", "region")
