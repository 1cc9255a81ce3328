"""Connected components of a table of links.

Every node starts with the smallest id among itself and its neighbours and
then repeatedly takes the smallest label its neighbours hold and the label
of its own label, so a chain of n links settles in about log n steps. Only
grouped minima and equi-joins are used: a node with very many links is
reduced within each task before the shuffle, and no component is gathered.
Each step's labels are checkpointed, which keeps the plan short and lets a
lost executor's part be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import materialize


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; component is its smallest id.

    Links with a null end and links of a node with itself add nothing. An
    empty table gives an empty result.
    """
    one = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    one = one.where("node is not null and other is not null and node <> other")
    both = materialize(one.unionByName(one.select(F.col("other").alias("node"),
                                                  F.col("node").alias("other"))).distinct())
    labels = materialize(both.groupBy("node").agg(
        F.least("node", F.min("other")).alias("component")))
    while True:
        named = labels.select(F.col("node").alias("other"), F.col("component").alias("offer"))
        offers = both.join(named, "other").select("node", "offer")
        # The label of one's label: the shortcut that halves the remaining distance.
        jumps = labels.join(named, F.col("component") == F.col("other")).select("node", "offer")
        before = labels.select("node", F.col("component").alias("offer"), F.lit(1).alias("own"))
        best = (offers.unionByName(jumps).withColumn("own", F.lit(0)).unionByName(before)
                .groupBy("node").agg(F.min("offer").alias("component"),
                                     F.min(F.when(F.col("own") == 1, F.col("offer"))).alias("was")))
        best = materialize(best)
        labels = best.select("node", "component")
        if best.where("component <> was").isEmpty():
            return labels
