"""Deletes recordings past their retention date from every table and log.

Parquet tables have no row deletes, so the job reads its tables from ``root`` and writes what is left to ``out_root``,
another folder. Delete the old one once readers have moved on.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.plans.pipeline import refresh_gold
from callscope.plans.recovery import new_version
from callscope.sources.tables import keep, read_table, table_path, write_table

#: When a recording was last seen, by table.
STAMPS = {"audio_files": "arrived_at", "transcripts": "_ingested_at", "nlp_task": "_ingested_at",
          "nlp_prompt": "_ingested_at"}
JUDGED = {"judge_summary": "summary", "judge_sentiment": "sentiment", "judge_topic": "topic"}
#: Tables that other jobs read by ingest date.
DATED = ("transcripts", "nlp_task", "nlp_prompt")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def expired_paths(tables: dict[str, DataFrame], keep_from: Column) -> DataFrame:
    """Paths that no table has seen since ``keep_from``."""
    seen = _union([tables[name].select("path", F.col(stamp).alias("seen")) for name, stamp in STAMPS.items()])
    return seen.groupBy("path").agg(F.max("seen").alias("seen")).filter(F.col("seen") < keep_from).select("path")


def request_hashes(tables: dict[str, DataFrame]) -> DataFrame:
    """What the requests about each row are logged under: columns kind, request_sha256 and path.

    The kind is transcribe for audio, text for texts, or the judge's task.
    """
    def hashed(name: str, kind: str, subject: Column) -> DataFrame:
        return tables[name].select(F.lit(kind).alias("kind"), F.sha2(subject, 256).alias("request_sha256"), "path")

    text = F.col("transcription_text")
    parts = [hashed("audio_files", "transcribe", F.col("content"))]
    parts += [hashed(name, "text", text) for name in DATED]
    parts += [hashed(name, task, F.concat(text, F.lit("\n\n"), F.coalesce(F.col(judged), F.lit(""))))
              for name in ("nlp_task", "nlp_prompt") for task, judged in JUDGED.items()]
    return _union(parts).filter("request_sha256 IS NOT NULL")


def deletable(hashes: DataFrame) -> DataFrame:
    """Hashes of something deleted and of nothing kept, from columns kind, request_sha256 and kept."""
    return hashes.groupBy("kind", "request_sha256").agg(F.max("kept").alias("kept")).filter("NOT kept").drop("kept")


def remaining_replies(reply_log: DataFrame, hashes: DataFrame) -> DataFrame:
    """Logged replies without those that are about deleted recordings only.

    The answer to a speech request is itself a text that later requests may be about.
    """
    task = F.col("task")
    kind = F.when((task == "transcribe") | task.isin(list(JUDGED)), task).otherwise("text")
    log = reply_log.withColumn("kind", kind)
    on = ["kind", "request_sha256"]
    gone = keep(deletable(hashes), "expired-hashes")
    speech = log.filter("kind = 'transcribe' AND reply IS NOT NULL").join(
        gone.withColumn("gone", F.lit(True)), on, "left").select(
        F.lit("text").alias("kind"), F.sha2("reply", 256).alias("request_sha256"), F.col("gone").isNull().alias("kept"))
    texts = deletable(hashes.filter("kind = 'text'").unionByName(speech))
    return log.join(gone.filter("kind <> 'text'").unionByName(texts), on, "left_anti").select(*reply_log.columns)


def expire_recordings(spark: SparkSession, root: str, keep_from: dt.date | str = "2026-04-01",
                      out_root: str | None = None) -> DataFrame:
    """Delete every recording last seen before ``keep_from`` (00:00 UTC) and rebuild the gold tables.

    Replies that are logged by hash go too, unless something that stays has the same hash. Returns the deleted and the
    kept rows of each table. A second run on the new tables deletes nothing.
    """
    out_root = new_version(spark, root, out_root)
    names = (*STAMPS, "model_calls", "reply_log")
    tables = {name: read_table(spark, root, name) for name in names}
    expired = keep(expired_paths(tables, F.to_timestamp(F.lit(f"{keep_from} 00:00:00Z"))), "expired")
    hashes = keep(request_hashes(tables).join(expired.withColumn("gone", F.lit(True)), "path", "left").select(
        "kind", "request_sha256", F.col("gone").isNull().alias("kept")), "hashes")
    for name in names:
        left = (remaining_replies(tables[name], hashes) if name == "reply_log"
                else tables[name].join(expired, "path", "left_anti").select(*tables[name].columns))
        write_table(left, out_root, name, partition_by="_ingested_date" if name in DATED else None)
    refresh_gold(spark, out_root, out_root)
    counts = [(name, tables[name].count(), spark.read.parquet(table_path(out_root, name)).count()) for name in names]
    return spark.createDataFrame([(name, before - after, after) for name, before, after in counts],
                                 "table_name string, deleted_rows long, kept_rows long")
