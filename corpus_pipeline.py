"""Turns raw documents into training shards, one stage after the other.

Each stage is a function of (spark, docs, root) whose result is written as Parquet and read again by the next one.
`root` holds the other tables. All stages but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.contamination import find_overlap
from callscope.llm.mixing import TARGET_WEIGHTS, mix_sources, with_domain
from callscope.llm.near_duplicates import near_duplicates
from callscope.llm.quality import base_failed, judge_quality
from callscope.llm.sharding import shard_documents
from callscope.sources.tables import keep

SHARDS = 40
#: Words of the mixture, as a share of those that reach it.
MIXTURE = 0.9
#: Columns that the stages work on.
USED = ("doc_id", "text", "lang", "source")


def set_aside(docs: DataFrame) -> DataFrame:
    """The used columns, and all others within one, so that none can clash with the columns that a stage adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in USED]
    return docs.select(*USED, F.struct(*others).alias("others")) if others else docs


def put_back(found: DataFrame, docs: DataFrame, *added: str) -> DataFrame:
    """The columns of `docs` as they were, followed by those that a stage added; these replace any of the same name."""
    return found.select(*[F.col(c) if c in USED else F.col("others").getField(c).alias(c) for c in docs.columns
                          if c not in added], *added)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that are too short, too repetitive, or more likely bad than good."""
    return put_back(judge_quality(set_aside(docs)).where(~base_failed() & (F.col("p_good") >= 0.5)), docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one row of each group of near copies: of those with the smallest id, the first; null ids come last.

    Rows that repeat an id and have no text are copies too.
    """
    rows = keep(set_aside(docs).withColumn("_row", F.monotonically_increasing_id()), "numbered")
    found = near_duplicates(rows, "_row").join(rows.select("_row", "doc_id"), "_row")
    blank = F.expr("n_shingles = 0 AND doc_id IS NOT NULL")
    group = F.struct(blank.alias("blank"), F.when(blank, F.col("doc_id")).otherwise(F.col("component_id")).alias("id"))
    groups = keep(found.select("_row", "doc_id", group.alias("group")), "groups")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    kept = groups.groupBy("group").agg(F.min(order)["_row"].alias("kept"), F.count("*").alias("n")).where("n > 1")
    copies = groups.join(kept, "group").where("_row <> kept").select("_row")
    return put_back(rows.join(copies, "_row", "left_anti"), docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that share a passage of ten words with the benchmark."""
    found = find_overlap(set_aside(docs), spark.read.parquet(f"{root}/benchmark.parquet"))
    return put_back(found.where("overlap.n_hit = 0"), docs)


def keep_mixture(spark: SparkSession, docs: DataFrame, root: str, share: float = MIXTURE,
                 weights: dict[str, dict] = TARGET_WEIGHTS) -> DataFrame:
    """Trims what exceeds the target weights of domains, languages and sources. No document repeats."""
    mixed = mix_sources(with_domain(set_aside(docs)), ["domain", "lang", "source"], weights, budget_share=share, epochs=1)
    return put_back(mixed, docs)


def deal_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Adds the shard and the slot in it to each document."""
    return put_back(shard_documents(set_aside(docs), SHARDS), docs, "shard", "slot")


STAGES = [("quality rules", keep_good), ("near duplicates", keep_distinct),
          ("benchmark decontamination", keep_uncontaminated), ("source mixture", keep_mixture),
          ("sharding", deal_shards)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Runs all stages on the stored documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
