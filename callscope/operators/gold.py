"""Gold layer: the 22-column detail table and its two aggregates.

The detail table is a left equi-join of an enrichment table to the file
metadata of transcripts on ``path``.  Nothing is deduplicated: n copies of a
path on the left and m on the right give n*m rows.  Both sides grow together,
so no side is broadcast by hint; adaptive execution may still choose a
broadcast from runtime sizes, and its skew handling splits a hot path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions import text as tx
from callscope.functions.entities import flat_entity_columns
from callscope.schemas import SENTIMENTS

DAILY_KEYS = ("_ingested_date", "topic", "sentiment")


def gold_detail(enriched: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Detail rows: text length, word count, lower-cased labels, flat entities and file metadata.

    Texts are measured before the join, so reports that need no text don't shuffle any.
    """
    meta = transcripts.select("path", "file_size_bytes", "modificationTime")
    measured = enriched.withColumns({"transcription_length": tx.text_length("transcription_text"),
                                     "transcription_word_count": tx.word_count("transcription_text")})
    joined = measured.join(meta, "path", "left")
    return joined.select(
        "path", "file_name", "file_extension", "file_size_bytes", "modificationTime",
        "transcription_text", "transcription_length", "transcription_word_count",
        F.lower("sentiment").alias("sentiment"),
        "summary",
        F.lower("topic").alias("topic"),
        "translation_it",
        *flat_entity_columns(F.col("entities")),
        "_ingested_date", "_ingested_at", "_transcribed_at", "_analyzed_at", "_nlp_model")


def daily_stats(detail: DataFrame) -> DataFrame:
    """Per date, topic and sentiment: count, distinct names, rounded means, total length."""
    return (detail.groupBy(*DAILY_KEYS).agg(
        F.count("*").alias("transcription_count"),
        F.count_distinct("file_name").alias("unique_files"),
        F.round(F.avg("transcription_length")).cast("long").alias("avg_transcription_length"),
        F.round(F.avg("transcription_word_count")).cast("long").alias("avg_word_count"),
        F.sum("transcription_length").cast("long").alias("total_transcription_length"))
        .orderBy(*[F.col(k).asc_nulls_first() for k in DAILY_KEYS]))


def sentiment_by_topic(detail: DataFrame, sentiments: Sequence[str] = SENTIMENTS) -> DataFrame:
    """Topic rows with one count column per sentiment; only exact labels are counted."""
    return (detail.groupBy("topic").agg(
        *[F.count_if(F.col("sentiment") == F.lit(s)).alias(s) for s in sentiments])
        .orderBy(F.col("topic").asc_nulls_first()))


def pivot_from_daily(daily: DataFrame, sentiments: Sequence[str] = SENTIMENTS) -> DataFrame:
    """The same rows as ``sentiment_by_topic``, from the much smaller daily statistics."""
    return (daily.groupBy("topic").agg(
        *[F.sum(F.when(F.col("sentiment") == F.lit(s), F.col("transcription_count")).otherwise(0)).alias(s)
          for s in sentiments])
        .orderBy(F.col("topic").asc_nulls_first()))


GOLD_DETAIL_SQL = r"""
SELECT e.path, e.file_name, e.file_extension, t.file_size_bytes, t.modificationTime,
       e.transcription_text,
       length(e.transcription_text)::INTEGER AS transcription_length,
       (1 + length(regexp_extract_all(trim(e.transcription_text, ' '), '[ \t\n\v\f\r]+')))::INTEGER
         AS transcription_word_count,
       lower(e.sentiment) AS sentiment, e.summary, lower(e.topic) AS topic, e.translation_it,
       e.entities.person AS entities_person, e.entities.organization AS entities_organization,
       e.entities.location AS entities_location, e.entities.date AS entities_date,
       e.entities.amount AS entities_amount,
       e._ingested_date, e._ingested_at, e._transcribed_at, e._analyzed_at, e._nlp_model
FROM nlp_prompt e LEFT JOIN transcripts t ON e.path = t.path
"""

WITH_DETAIL = "WITH detail AS (" + GOLD_DETAIL_SQL + ")\n"

DAILY_STATS_SQL = WITH_DETAIL + r"""
SELECT _ingested_date, topic, sentiment, count(*) AS transcription_count,
       count(DISTINCT file_name) AS unique_files,
       round(avg(transcription_length))::BIGINT AS avg_transcription_length,
       round(avg(transcription_word_count))::BIGINT AS avg_word_count,
       sum(transcription_length)::BIGINT AS total_transcription_length
FROM detail GROUP BY _ingested_date, topic, sentiment
ORDER BY _ingested_date NULLS FIRST, topic NULLS FIRST, sentiment NULLS FIRST
"""

SENTIMENT_BY_TOPIC_SQL = WITH_DETAIL + r"""
SELECT topic,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'mixed') AS mixed
FROM detail GROUP BY topic ORDER BY topic NULLS FIRST
"""
