"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrecon.operators.sizing import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for each node of ``edges(a, b)`` that is not its own root.

    Alternates two contractions until only stars are left: every node first
    hands its larger neighbours, then its smaller ones, to its smallest
    neighbour. Each pass is written to the shared checkpoint folder, so
    neither lineage nor lost executors lengthen later passes. Loops and
    repeated edges do no harm; no edges give no rows.
    """
    stars = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root").distinct()
    while True:
        stars = materialize(stars, "components")
        ends = stars.selectExpr("node as x", "1 as below", "0 as above").union(stars.selectExpr("root", "0", "1"))
        if ends.groupBy("x").agg(F.sum("below").alias("below"), F.max("above").alias("above")).where("below > 1 or below > 0 and above > 0").isEmpty():
            return stars  # every node hangs on one root, and no root on another
        both = stars.union(stars.select("root", "node"))
        smallest = both.groupBy("node").agg(F.min("root").alias("m"))
        larger = both.join(smallest, "node").where("root > node").select(F.col("root").alias("node"), F.least("node", "m").alias("root")).distinct()
        smallest = larger.groupBy("node").agg(F.min("root").alias("m"))
        smaller = larger.join(smallest, "node").where("root > m").select(F.col("root").alias("node"), F.col("m").alias("root"))
        stars = smallest.select("node", F.col("m").alias("root")).union(smaller).distinct()
