"""Mixes sources to target weights within a token budget.

Sources form a tree, from domain over language to source. A budget is divided down the tree by the weights of the
nodes. A node can't take more than its documents give in the allowed number of epochs; what it leaves goes to its
siblings by their weights, and only what the whole family can't take goes to the families next to it. Each leaf then
repeats all its documents for the full epochs that fit, and takes a prefix of the next one in seeded order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.sources.tables import keep


#: Rows whose order within an epoch one task looks at.
PREFIX_ROWS = 5_000


def place_in_epoch(id_column: str, seed: int, epoch: Column) -> Column:
    """The place of a document in the seeded order of an epoch, from 0 to 2**63."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("int"), F.col(id_column)), 1)


def divide(nodes: DataFrame, parent: list[str], node: str, weight: Column) -> DataFrame:
    """Divides the column budget of each family over its nodes by weight, none above its column capacity.

    In the order of capacity per weight, a node is full exactly if the level at which it fills up leaves the nodes
    after it no more than the rest of the budget. Full nodes take their capacity, the others share the rest.
    """
    family = Window.partitionBy(*parent)
    line = family.orderBy((F.col("capacity") / F.col("_weight")).asc_nulls_last(), node)
    nodes = nodes.withColumn("_weight", weight.cast("double"))
    nodes = nodes.withColumns({
        "_taken": F.coalesce(F.sum("capacity").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_left": F.sum("_weight").over(line.rowsBetween(0, Window.unboundedFollowing))})
    nodes = nodes.withColumn("_full", F.col("_taken") + F.col("capacity") / F.col("_weight") * F.col("_left")
                             <= F.col("budget"))
    spent = F.coalesce(F.sum(F.when(F.col("_full"), F.col("capacity"))).over(family), F.lit(0))
    weights = F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(family)
    return nodes.withColumn("_spent", spent).withColumn("_weights", weights).withColumn(
        "budget", F.when(F.col("_full"), F.col("capacity").cast("double"))
        .otherwise((F.col("budget") - F.col("_spent")) * F.col("_weight") / F.col("_weights"))).drop(
        "_weight", "_taken", "_left", "_full", "_spent", "_weights")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict], budget: Column) -> DataFrame:
    """Adds to each leaf, given with its capacity, the tokens it may use."""
    tree = leaves.withColumn("_root", F.lit(0))
    nodes = tree.groupBy("_root").agg(F.sum("capacity").alias("capacity"))
    nodes = nodes.select("_root", F.least(budget, F.col("capacity")).cast("double").alias("budget"))
    path = ["_root"]
    for level in levels:
        given = reduce(lambda rest, item: F.when(F.col(level).eqNullSafe(F.lit(item[0])), float(item[1])).otherwise(rest),
                       weights.get(level, {}).items(), F.lit(1.0))
        children = tree.groupBy(*path, level).agg(F.sum("capacity").alias("capacity"))
        same = reduce(lambda a, b: a & b, [children[c].eqNullSafe(nodes[c]) for c in path])
        children = children.join(nodes, same).select(*[children[c] for c in [*path, level]], "capacity", "budget")
        nodes = divide(children, path, level, given).drop("capacity")
        path.append(level)
    return nodes.drop("_root")


def mix_sources(docs: DataFrame, levels: list[str], weights: dict[str, dict] | None = None, budget: int | None = None,
                budget_share: float = 1.0, epochs: int = 4, seed: int = 0, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """The documents to train on, once for each epoch they are part of, with the column epoch (from 1).

    `levels` names the columns of the tree from the top. `weights` gives some values of some levels a positive
    weight; all others weigh 1. The budget is `budget` tokens, or `budget_share` of all tokens. Tokens are words
    between white space. A leaf exceeds its budget by less than one document. Null is a value like any other in the
    level columns. Null and blank texts have no tokens and go with whatever is before them in the order, as do
    repeated ids. Ids may be null. A column of `docs` named epoch is replaced; all others stay.
    """
    docs = docs.drop("epoch")
    leaf = [F.col(c) for c in levels]
    rows = keep(docs.select(*leaf, F.col(id_column).alias("_id"), F.coalesce(
        F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("_tokens")), "tokens")
    leaves = keep(rows.groupBy(*levels).agg(F.sum("_tokens").alias("tokens"), F.count("*").alias("rows"))
                  .withColumn("capacity", F.col("tokens") * epochs), "leaves")
    limit = F.lit(budget) if budget is not None else F.ceil(F.lit(budget_share) * F.sum("tokens"))
    limit = leaves.agg(limit.alias("budget")).first()[0] or 0
    budgets = leaf_budgets(leaves.select(*levels, "capacity"), levels, weights or {}, F.lit(limit))

    def joined(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
        named = right.select(*[F.col(c).alias(f"_{c}_key") if c in keys else F.col(c) for c in right.columns])
        same = reduce(lambda a, b: a & b, [left[c].eqNullSafe(named[f"_{c}_key"]) for c in keys])
        return left.join(named, same, how).drop(*[f"_{c}_key" for c in keys])

    chosen = joined(leaves, budgets, levels)
    whole = F.when(F.col("tokens") == 0, 1).otherwise(F.floor(F.col("budget") / F.col("tokens") + 1e-9))
    chosen = keep(chosen.withColumn("_whole", whole.cast("int")).select(
        *levels, "_whole", (F.col("budget") - F.col("_whole") * F.col("tokens")).alias("_rest"),
        F.ceil(F.col("rows") / PREFIX_ROWS).alias("_parts")), "budgets")
    place = place_in_epoch("_id", seed, F.col("_whole") + 1)
    ordered = (joined(rows, chosen.where("_rest >= 1"), levels).withColumn("_place", place)
               .withColumn("_part", F.floor(F.col("_place") / 2.0**63 * F.col("_parts"))))
    parts = ordered.groupBy(*levels, "_part").agg(F.sum("_tokens").alias("_sum"), F.first("_rest").alias("_rest"))
    before = F.sum("_sum").over(Window.partitionBy(*levels).orderBy("_part")) - F.col("_sum")
    edge = keep(parts.withColumn("_before", before).where("_before < _rest AND _before + _sum >= _rest")
                .select(*levels, "_part", "_before"), "edges")
    inside = joined(ordered, edge, [*levels, "_part"])
    earlier = F.sum("_tokens").over(Window.partitionBy(*levels).orderBy("_place")) - F.col("_tokens") + F.col("_before")
    last = inside.withColumn("_earlier", earlier).where("_earlier < _rest").groupBy(*levels).agg(
        F.max("_place").alias("_last"))
    chosen = keep(joined(chosen, last, levels, "left").select(*levels, "_whole", "_last"), "choice")
    final = place_in_epoch(id_column, seed, F.col("_whole") + 1) <= F.coalesce("_last", F.lit(-1))
    times = F.col("_whole") + final.cast("int")
    return (joined(docs, chosen, levels).withColumn("_times", times).where("_times > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("_times")))).drop("_times", "_whole", "_last"))


#: Long texts are rare but teach a model to use its whole context, so they weigh more than their number.
TARGET_WEIGHTS = {"domain": {"notes": 1, "articles": 2, "long reads": 2}, "lang": {"en": 3}}


def with_domain(docs: DataFrame) -> DataFrame:
    """Adds the domain of each document, by its number of characters: notes, articles or long reads."""
    size = F.coalesce(F.length("text"), F.lit(0))
    return docs.withColumn("domain", F.when(size < 1_000, "notes").when(size < 20_000, "articles").otherwise("long reads"))


def balanced_mixture(spark, root: str) -> DataFrame:
    """Stored documents mixed to the target weights of domains and languages, as far as four epochs of each allow."""
    docs = with_domain(spark.read.parquet(f"{root}/documents.parquet"))
    return mix_sources(docs, ["domain", "lang", "source"], TARGET_WEIGHTS).select("doc_id", "domain", "lang", "source",
                                                                                  "epoch")
