"""Sum values over every subtree of a large forest by parallel tree contraction.

Each round rakes all leaves into their parents and, along unary chains, splices out nodes that
have a higher random priority than both neighbours: about a third of a chain. A forest of n
nodes so vanishes in O(log n) rounds, whatever its shape. Spliced nodes keep a link
to the node below them, and following those links afterwards gives their totals too.
Rounds only group rows by node, which Spark combines before the shuffle, so a parent of very many children is no hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.session import run_dir

#: Far more than any forest needs; reached only if the links form a cycle.
MAX_ROUNDS = 200


def _no_long(name: str) -> Column:
    return F.lit(None).cast("long").alias(name)


def contract_once(live: DataFrame, values: list[str], turn: int) -> DataFrame:
    """One round: rake the leaves and splice out part of each chain.

    ``live`` has node, parent, the values gathered so far and, as ``above_*``, those of nodes spliced out between a
    node and its parent. The result has the rows that remain (``live``) and the raked leaves; a row under a
    spliced node also names that node in ``spliced`` and, as ``add_*``, what it has beyond the row's own total.
    """
    above = [f"above_{v}" for v in values]
    own = live.select(F.col("node").alias("id"), "parent", *values, *above, _no_long("child"))
    children = live.where("parent IS NOT NULL").select(
        F.col("parent").alias("id"), _no_long("parent"), *map(_no_long, values + above), F.col("node").alias("child"))
    around = own.unionAll(children).groupBy("id").agg(
        *[F.max(c).alias(c) for c in ("parent", *values, *above)], F.count("child").alias("n"), F.min("child").alias("child"),
    ).where(f"{values[0]} IS NOT NULL")

    priority = lambda c: F.xxhash64(F.lit(turn), F.col(c))
    spliced = (F.col("n") == 1) & F.col("parent").isNotNull() & (priority("id") > priority("parent")) & (priority("id") > priority("child"))
    rows = around.withColumns({"leaf": F.col("n") == 0, "spliced": F.coalesce(spliced, F.lit(False))})
    # Every row sends itself, a leaf what its parent gains, and a spliced node its place to its child.
    kept = F.struct(F.col("id"), "parent", *values, *above, "leaf", "spliced", *[_no_long(f"gain_{v}") for v in values],
                    _no_long("from"), _no_long("from_parent"), *[_no_long(f"from_{c}") for c in values + above])
    nothing = F.lit(None).cast("boolean")
    blank = [_no_long("parent"), *map(_no_long, values + above), nothing.alias("leaf"), nothing.alias("spliced")]
    gain = F.struct(F.col("parent").alias("id"), *blank, *[(F.col(v) + F.col(f"above_{v}")).alias(f"gain_{v}") for v in values],
                    _no_long("from"), _no_long("from_parent"), *[_no_long(f"from_{c}") for c in values + above])
    place = F.struct(F.col("child").alias("id"), *blank, *[_no_long(f"gain_{v}") for v in values], F.col("id").alias("from"),
                     F.col("parent").alias("from_parent"), *[F.col(c).alias(f"from_{c}") for c in values + above])
    sent = F.when(F.col("leaf") & F.col("parent").isNotNull(), F.array(kept, gain)).when(
        F.col("spliced"), F.array(kept, place)).otherwise(F.array(kept))
    met = rows.select(F.inline(sent)).groupBy("id").agg(
        *[F.max(c).alias(c) for c in ("parent", *values, *above, "leaf", "spliced", "from", "from_parent", *[f"from_{c}" for c in values + above])],
        *[F.sum(f"gain_{v}").alias(f"gain_{v}") for v in values]).where("leaf IS NOT NULL")
    # A node whose only child was raked is a leaf by now and stays for the next round; its child ignores the splice.
    met = met.where(f"NOT spliced OR gain_{values[0]} IS NOT NULL")
    moved = ~F.col("leaf") & F.col("from").isNotNull()
    zero = F.lit(0).cast("long")
    return met.select(
        F.col("id").alias("node"), F.when(moved, F.col("from_parent")).otherwise(F.col("parent")).alias("parent"),
        *[(F.col(v) + F.coalesce(f"gain_{v}", zero)).alias(v) for v in values],
        *[(F.col(f"above_{v}") + F.when(moved, F.col(f"from_{v}") + F.col(f"from_above_{v}")).otherwise(zero)).alias(f"above_{v}") for v in values],
        (~F.col("leaf")).alias("live"), F.when(moved, F.col("from")).alias("spliced"),
        *[(F.col(f"from_{v}") + F.col(f"above_{v}")).alias(f"add_{v}") for v in values])


def subtree_totals(forest: DataFrame, values: list[str]) -> DataFrame:
    """The sums of ``values`` over each node's subtree, the node included: rows (node, values).

    ``forest`` has distinct long ``node`` ids, their ``parent`` (NULL for a root; one that is no node counts as
    NULL) and long values without NULLs. Each round is written to the shared work folder, so a lost executor costs one round
    at most. An empty forest gives an empty result; links that form a cycle are an error.
    """
    spark, folder = forest.sparkSession, run_dir(forest.sparkSession, "subtree-totals")
    columns = ["node", "parent", *values]
    live = forest.select(*columns, *[F.lit(0).cast("long").alias(f"above_{v}") for v in values])
    paths: list[str] = []
    while not paths or not live.isEmpty():
        if len(paths) == MAX_ROUNDS:
            raise ValueError("the links between nodes form a cycle")
        paths.append(f"{folder}/{len(paths)}")
        contract_once(live, values, len(paths)).write.parquet(paths[-1])
        live = spark.read.parquet(paths[-1]).where("live").select(*columns, *[f"above_{v}" for v in values])
    rows = spark.read.parquet(*paths)
    raked = rows.where("NOT live").select("node", *values)
    # A spliced node's link leads to a node of a later round; doubling the links reaches a raked one.
    links = rows.where("spliced IS NOT NULL").select(F.col("spliced").alias("node"), F.col("node").alias("via"), *[f"add_{v}" for v in values])
    for step in range(len(paths).bit_length()):
        further = links.select(F.col("node").alias("via"), F.col("via").alias("next"), *[F.col(f"add_{v}").alias(f"more_{v}") for v in values])
        links.join(further, "via", "left").select(
            "node", F.coalesce("next", "via").alias("via"),
            *[(F.col(f"add_{v}") + F.coalesce(f"more_{v}", F.lit(0))).alias(f"add_{v}") for v in values]).write.parquet(f"{folder}/links-{step}")
        links = spark.read.parquet(f"{folder}/links-{step}")
    ends = raked.withColumnRenamed("node", "via")
    return raked.unionAll(links.join(ends, "via").select("node", *[(F.col(f"add_{v}") + F.col(v)).alias(v) for v in values]))
