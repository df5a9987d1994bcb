"""Connected components of a large graph, as a few joins and groupings per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: rows (node, root), for nodes other than roots.

    ``links`` has two columns of node ids. Every round first points each node's
    larger neighbours at its smallest one, then does the same with its smaller
    neighbours. Both steps keep the components and shorten long chains, until
    each component is a star around its smallest node. Each round is written to
    the shared work folder, so a lost executor costs one round at most.
    Nulls, self-links and repeated links have no effect.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    a, b = links.columns
    edges = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v").distinct()
    seen, turn = None, 0
    while True:
        path = f"{folder}/{turn}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen, turn = state, turn + 1
        edges = _point_at_least(_point_at_least(edges, larger=True), larger=False)


def _point_at_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node, and the node, to the least of them."""
    high, low = F.greatest("u", "v"), F.least("u", "v")
    down = edges.select(high.alias("u"), low.alias("v"))
    around = down.union(edges.select(low, high)) if larger else down
    least = around.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = around.join(least, "u")
    if larger:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()
