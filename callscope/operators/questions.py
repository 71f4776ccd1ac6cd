"""Answers to the analysts' standing questions, over the detail and pivot tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import text as tx
from callscope.functions.time import utc_today
from callscope.operators.gold import SENTIMENT_BY_TOPIC_SQL, WITH_DETAIL
from callscope.schemas import ENTITY_LABELS


def total_transcriptions(detail: DataFrame) -> DataFrame:
    """Number of detail rows, repeats included."""
    return detail.agg(F.count("*").alias("total"))


def sentiment_distribution(detail: DataFrame) -> DataFrame:
    """Rows per stored sentiment and their share of all rows.

    The total is summed from the grouped rows in a scalar subquery, which reuses
    the grouping's shuffle instead of scanning the detail rows again.
    """
    grouped = detail.groupBy("sentiment").agg(F.count("*").alias("transcriptions"))
    total = grouped.agg(F.sum("transcriptions")).scalar()
    return (grouped
            .select("sentiment", "transcriptions",
                    (F.col("transcriptions") / total).cast("double").alias("share"))
            .orderBy(F.desc("transcriptions"), F.col("sentiment").asc_nulls_first()))


def topic_frequency(detail: DataFrame) -> DataFrame:
    """Rows per topic, most frequent first."""
    return (detail.groupBy("topic").agg(F.count("*").alias("transcriptions"))
            .orderBy(F.desc("transcriptions"), F.col("topic").asc_nulls_first()))


def negative_recordings(detail: DataFrame) -> DataFrame:
    """Detail rows whose stored sentiment is exactly 'negative'."""
    return (detail.filter(F.col("sentiment") == "negative")
            .select("path", "file_name", "_ingested_date", "topic", "summary", "_transcribed_at"))


def avg_length_by_topic(detail: DataFrame) -> DataFrame:
    """Mean transcript length per topic, from the detail rows (never from rounded daily means)."""
    return (detail.groupBy("topic").agg(
        F.count("*").alias("transcriptions"),
        F.avg("transcription_length").alias("avg_transcription_length"))
        .orderBy(F.col("topic").asc_nulls_first()))


def previous_week(as_of: Column) -> tuple[Column, Column]:
    """Monday and Sunday of the week before the one holding ``as_of``."""
    start = F.date_sub(as_of, F.weekday(as_of) + 7)
    return start, F.date_add(start, 6)


def last_week_count(detail: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Rows ingested in the previous Monday-to-Sunday week before ``as_of`` (default: today, UTC)."""
    day = utc_today() if as_of is None else F.lit(as_of).cast("date")
    start, end = previous_week(day)
    counted = (detail.filter(F.col("_ingested_date").between(start, end))
               .agg(F.count("*").alias("transcriptions")))
    return counted.select(start.alias("week_start"), end.alias("week_end"), "transcriptions")


def neutral_share_by_topic(detail: DataFrame) -> DataFrame:
    """Share of exactly-'neutral' rows among all rows of each topic, highest first."""
    return (detail.groupBy("topic").agg(
        F.count("*").alias("transcriptions"),
        F.count_if(F.col("sentiment") == "neutral").alias("neutral"))
        .withColumn("neutral_share", (F.col("neutral") / F.col("transcriptions")).cast("double"))
        .orderBy(F.desc("neutral_share"), F.col("topic").asc_nulls_first()))


def most_recent_calls(detail: DataFrame, k: int = 10) -> DataFrame:
    """The k latest transcribed rows (ties by path, then latest analysis), ranked from 1."""
    order = [F.col("_transcribed_at").desc_nulls_last(), F.col("path").asc_nulls_first(),
             F.col("_analyzed_at").desc_nulls_last()]
    top = detail.select("path", "file_name", "_transcribed_at", "sentiment", "topic",
                        "_analyzed_at").orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "path", "file_name", "_transcribed_at", "sentiment", "topic"))


def unique_file_counts(detail: DataFrame) -> DataFrame:
    """Rows, distinct file names and distinct paths side by side."""
    return detail.agg(F.count("*").alias("rows"),
                      F.count_distinct("file_name").alias("distinct_file_names"),
                      F.count_distinct("path").alias("distinct_paths"))


def positive_vs_negative(pivot: DataFrame) -> DataFrame:
    """Positive and negative counts per topic, and their difference."""
    return (pivot.select("topic", "positive", "negative",
                         (F.col("positive") - F.col("negative")).alias("difference"))
            .orderBy(F.col("topic").asc_nulls_first()))


TOTAL_TRANSCRIPTIONS_SQL = WITH_DETAIL + "SELECT count(*) AS total FROM detail"

SENTIMENT_DISTRIBUTION_SQL = WITH_DETAIL + r"""
SELECT sentiment, count(*) AS transcriptions,
       count(*) / (SELECT count(*) FROM detail)::DOUBLE AS share
FROM detail GROUP BY sentiment ORDER BY transcriptions DESC, sentiment NULLS FIRST
"""

TOPIC_FREQUENCY_SQL = WITH_DETAIL + r"""
SELECT topic, count(*) AS transcriptions FROM detail GROUP BY topic
ORDER BY transcriptions DESC, topic NULLS FIRST
"""

NEGATIVE_RECORDINGS_SQL = WITH_DETAIL + r"""
SELECT path, file_name, _ingested_date, topic, summary, _transcribed_at
FROM detail WHERE sentiment = 'negative'
"""

AVG_LENGTH_BY_TOPIC_SQL = WITH_DETAIL + r"""
SELECT topic, count(*) AS transcriptions, avg(transcription_length) AS avg_transcription_length
FROM detail GROUP BY topic ORDER BY topic NULLS FIRST
"""


def last_week_count_sql(as_of: str) -> str:
    """Oracle SQL of the previous-week count for a fixed ``as_of`` date (YYYY-MM-DD)."""
    return WITH_DETAIL + f"""
SELECT (DATE '{as_of}' - CAST(isodow(DATE '{as_of}') + 6 AS INTEGER)) AS week_start,
       (DATE '{as_of}' - CAST(isodow(DATE '{as_of}') AS INTEGER)) AS week_end,
       count(*) FILTER (WHERE _ingested_date BETWEEN
                        DATE '{as_of}' - CAST(isodow(DATE '{as_of}') + 6 AS INTEGER)
                        AND DATE '{as_of}' - CAST(isodow(DATE '{as_of}') AS INTEGER)) AS transcriptions
FROM detail
"""


LAST_WEEK_COUNT_TODAY_SQL = WITH_DETAIL + r"""
SELECT current_date - CAST(isodow(current_date) + 6 AS INTEGER) AS week_start,
       current_date - CAST(isodow(current_date) AS INTEGER) AS week_end,
       count(*) FILTER (WHERE _ingested_date BETWEEN current_date - CAST(isodow(current_date) + 6 AS INTEGER)
                        AND current_date - CAST(isodow(current_date) AS INTEGER)) AS transcriptions
FROM detail
"""

NEUTRAL_SHARE_BY_TOPIC_SQL = WITH_DETAIL + r"""
SELECT topic, count(*) AS transcriptions, count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       (count(*) FILTER (WHERE sentiment = 'neutral')) / count(*)::DOUBLE AS neutral_share
FROM detail GROUP BY topic ORDER BY neutral_share DESC, topic NULLS FIRST
"""

MOST_RECENT_CALLS_SQL = WITH_DETAIL + r"""
SELECT row_number() OVER (ORDER BY _transcribed_at DESC NULLS LAST, path NULLS FIRST,
                                   _analyzed_at DESC NULLS LAST)::INTEGER AS rank,
       path, file_name, _transcribed_at, sentiment, topic
FROM detail
ORDER BY _transcribed_at DESC NULLS LAST, path NULLS FIRST, _analyzed_at DESC NULLS LAST
LIMIT 10
"""

UNIQUE_FILE_COUNTS_SQL = WITH_DETAIL + r"""
SELECT count(*) AS rows, count(DISTINCT file_name) AS distinct_file_names,
       count(DISTINCT path) AS distinct_paths
FROM detail
"""

POSITIVE_VS_NEGATIVE_SQL = "WITH topic_mix AS (" + SENTIMENT_BY_TOPIC_SQL + r""")
SELECT topic, positive, negative, positive - negative AS difference
FROM topic_mix ORDER BY topic NULLS FIRST
"""


def entity_mentions(enriched: DataFrame) -> DataFrame:
    """Who and what comes up in calls: mentions, recordings and negative recordings per label and entity."""
    lists = F.inline(F.array(*[F.struct(F.lit(label).alias("label"), F.col(f"entities.{label}").alias("found"))
                               for label in ENTITY_LABELS]))
    negative = F.coalesce(F.lower(tx.py_strip("sentiment")) == "negative", F.lit(False)).alias("negative")
    mentions = enriched.select("path", negative, lists).select("path", "negative", "label", F.explode("found").alias("raw"))
    per_path = (mentions.withColumn("entity", F.lower(tx.py_strip("raw"))).filter(F.col("entity") != "")
                .groupBy("label", "entity", "path").agg(F.count("*").alias("times"), F.max("negative").alias("negative")))
    return per_path.groupBy("label", "entity").agg(
        F.sum("times").alias("mentions"), F.count("*").alias("recordings"),
        F.count_if("negative").alias("negative_recordings"))
