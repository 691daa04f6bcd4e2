"""Connected components of links between documents, as DataFrame joins.

Labels spread along links and every label is then replaced by its own label
(pointer jumping), so long chains shrink by half or more in each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.plans.storage import write_version


def component_labels(links: DataFrame) -> DataFrame:
    """``(id, label)`` for every id in ``links(a, b)``: the smallest id reachable from it.

    An empty link table gives an empty result.  Links may repeat and point
    either way; a link of an id to itself has no effect beyond naming the id.
    """
    both = write_version(
        links.select(F.col("a").alias("id"), F.col("b").alias("other"))
        .union(links.select(F.col("b"), F.col("a"))).distinct(), "links")
    labels = write_version(both.groupBy("id").agg(F.least("id", F.min("other")).alias("label")), "link_labels")
    while True:
        near = (both.join(labels.select(F.col("id").alias("other"), "label"), "other")
                .groupBy("id").agg(F.min("label").alias("near")))
        spread = labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        jumped = spread.join(labels.select(F.col("id").alias("via"), F.col("label").alias("root")), "via")
        after = write_version(jumped.select("id", "old", F.least("via", "root").alias("label")), "link_labels")
        labels = after.select("id", "label")
        if after.where("label != old").isEmpty():
            return labels
