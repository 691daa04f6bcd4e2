"""Join helpers: unmatched keys, stored so that Spark knows their size.

No side carries a broadcast hint.  A stored key set has a file size that Spark
checks against its broadcast limit; beyond it the join shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.plans.storage import write_version


def stored_keys(df: DataFrame) -> DataFrame:
    """``df`` written once and read back, its size known to the optimizer."""
    return write_version(df, "keys")


def unmatched_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL ``key`` values of ``child`` that equal no ``parent`` key.

    Only distinct keys cross the shuffle: the child's keys are reduced map-side
    first, so a hot key costs one row per input partition.
    """
    keys = child.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.join(parent.select(key).where(F.col(key).isNotNull()), key, "left_anti")
