"""Connected components of an edge table, and joins to the groups they form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.sources.tables import keep


def components(edges: DataFrame) -> DataFrame:
    """Labels each node of the edges (a, b) with the smallest node it can reach: columns node, component.

    Each turn merges every node into the neighbour that comes first in a random order, which shrinks long
    chains and stars alike, and joins the edges to that choice. Edges stay distributed; the number of turns
    grows with the logarithm of the longest path. Edges with a null end are ignored.
    """
    edges = keep(edges.select("a", "b").where("a <> b").distinct(), "edges")
    roots = None
    turn = 0
    while roots is None or not edges.isEmpty():
        pairs = edges.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("other")),
            F.struct(F.col("a").alias("node"), F.col("a").alias("other")),
            F.struct(F.col("b").alias("node"), F.col("b").alias("other")))).alias("p")).select("p.*")
        into = keep(pairs.groupBy("node").agg(
            F.min(F.struct(F.xxhash64("other", F.lit(turn)).alias("order"), "other"))["other"].alias("root")), "roots")
        edges = keep(edges.join(into.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
                     .join(into.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
                     .where("ra <> rb").select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
                     .distinct(), "edges")
        step = into.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = into if roots is None else roots.join(step, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"))
        turn += 1
    roots = keep(roots, "roots")
    return roots.join(roots.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component")


def look_up(rows: DataFrame, table: DataFrame, key: str, size: str) -> DataFrame:
    """Joins each row to the row of a stored `table` that has its key. Column `size` counts the rows that have the key.

    Keys that hold over a thousandth of all rows number at most a thousand. They are broadcast, so no task gets all
    rows of such a key; the other keys are joined as Spark sees fit.
    """
    total = table.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) * 1000 > total
    few, rest = F.broadcast(table.where(hot).drop(size)), table.where(~hot).drop(size)
    return rows.join(few, key).unionByName(rows.join(few.select(key), key, "left_anti").join(rest, key))
