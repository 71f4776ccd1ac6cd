"""Exact percentiles of large groups, found without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.sources.tables import keep

BUCKETS = 200


def exact_percentiles(df: DataFrame, group_col: str, value_col: str, quantiles: Sequence[float]) -> DataFrame:
    """Rows (group, q, n, value) with exact interpolated percentiles of non-NULL values.

    Equal values are counted first, so ties are one row. The distinct values of a group
    are cut into about 200 ranges, whose exact counts tell which range holds the ranks
    ``q*(n-1)`` lies between; only that range is then ordered. Rough range limits make
    ranges uneven, never the result wrong.
    """
    counts = keep(df.filter(F.col(value_col).isNotNull()).groupBy(F.col(group_col).alias("g"), F.col(value_col).alias("v"))
                  .agg(F.count("*").alias("times")), "counts")
    limits = counts.groupBy("g").agg(F.percentile_approx(
        "v", [i / BUCKETS for i in range(1, BUCKETS)], 10 * BUCKETS).alias("limits"), F.sum("times").alias("n"))
    limits = keep(limits, "limits")
    ranged = counts.join(limits, counts.g.eqNullSafe(limits.g)).select(
        counts.g, "v", "times", "n", F.size(F.filter("limits", lambda x: x < F.col("v"))).alias("range"))
    ranges = ranged.groupBy("g", "range", "n").agg(F.sum("times").alias("inside"))
    before = F.sum("inside").over(Window.partitionBy("g").orderBy("range")) - F.col("inside")
    targets = F.explode(F.array(*[F.struct(F.lit(q).alias("q"), (F.lit(q) * (F.col("n") - 1)).alias("rank"))
                                  for q in quantiles]))
    hits = (ranges.withColumn("before", before).withColumn("t", targets)
            .filter((F.ceil("t.rank") >= F.col("before")) & (F.floor("t.rank") < F.col("before") + F.col("inside")))
            .select(F.col("g").alias("hit_g"), F.col("range").alias("hit_range"), "before", "t.*"))
    line = Window.partitionBy("g", "range", "q").orderBy("v")
    near = (ranged.join(hits, ranged.g.eqNullSafe(hits.hit_g) & (F.col("range") == F.col("hit_range")))
            .withColumn("last", F.col("before") + F.sum("times").over(line) - 1)
            .withColumn("first", F.col("last") - F.col("times") + 1))

    def at(rank):
        return F.max(F.when(rank.between(F.col("first"), F.col("last")), F.col("v")))

    low, high = at(F.floor("rank")), at(F.ceil("rank"))
    share = F.col("rank") - F.floor("rank")
    return near.groupBy("g", "q", "n", "rank").agg(low.alias("low"), high.alias("high")).select(
        F.col("g").alias(group_col), "q", "n",
        (F.col("low") + share * (F.col("high") - F.col("low"))).cast("double").alias("value"))
