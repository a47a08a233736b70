"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.llm.shared import stored


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every end of a link (``a``, ``b``).

    Each round takes the smallest label among the neighbours and then the label
    of that label, so long chains shrink quickly.  Self-links and repeats are allowed.
    """
    both = stored(links.select("a", "b").unionAll(links.select(F.col("b"), F.col("a"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                    .select("node", F.least("node", "m").alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        step = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                F.least("component", "near").alias("mid"))
        jump = labels.select(F.col("node").alias("mid"), F.col("component").alias("far"))
        new = stored(step.join(jump, "mid").select("node", "old", F.least("mid", "far").alias("component")), "labels")
        labels = new.drop("old")
        if new.where(F.col("old") != F.col("component")).isEmpty():
            return labels
