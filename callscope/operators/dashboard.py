"""Datasets, headline figures, charts and filters of the reporting dashboard.

``dash_detail`` and ``dash_daily`` are the two datasets; every widget query
reads one of them, and the filters apply to the detail dataset by default.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.gold import DAILY_STATS_SQL, WITH_DETAIL

DASH_DETAIL_COLUMNS = ("path", "file_name", "file_extension", "file_size_kb", "transcription_length",
                       "transcription_word_count", "sentiment", "topic", "summary", "_ingested_date",
                       "_analyzed_at", "_nlp_model")


def dash_detail(detail: DataFrame) -> DataFrame:
    """Detail rows with the size in kilobytes, rounded half away from zero to one decimal."""
    kb = F.round(F.col("file_size_bytes") / F.lit(1024.0), 1).cast("double").alias("file_size_kb")
    return detail.select(*[kb if c == "file_size_kb" else F.col(c) for c in DASH_DETAIL_COLUMNS])


def dash_daily(daily: DataFrame) -> DataFrame:
    """Daily keys with count and both rounded means."""
    return daily.select("_ingested_date", "topic", "sentiment", "transcription_count",
                        "avg_transcription_length", "avg_word_count")


def filtered_detail(dash: DataFrame, start_date: dt.date | str | None = None,
                    end_date: dt.date | str | None = None, topics: Sequence[str] | None = None,
                    sentiments: Sequence[str] | None = None) -> DataFrame:
    """Apply the date range (both bounds inclusive) and the exact-match label selections.

    An absent bound or an empty selection keeps everything; a NULL date fails any
    bound and a NULL label fails any non-empty selection.
    """
    cond = F.lit(True)
    if start_date is not None:
        cond = cond & (F.col("_ingested_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        cond = cond & (F.col("_ingested_date") <= F.lit(end_date).cast("date"))
    if topics:
        cond = cond & F.col("topic").isin(list(topics))
    if sentiments:
        cond = cond & F.col("sentiment").isin(list(sentiments))
    return dash.filter(F.coalesce(cond, F.lit(False)))


def kpi_total(dash: DataFrame) -> DataFrame:
    """Rows with a file name, repeats included."""
    return dash.agg(F.count("file_name").alias("total_transcriptions"))


def kpi_avg_length(dash: DataFrame) -> DataFrame:
    """Unrounded mean transcript length over the rows."""
    return dash.agg(F.avg("transcription_length").alias("avg_transcription_length"))


def kpi_avg_words(dash: DataFrame) -> DataFrame:
    """Unrounded mean word count over the rows."""
    return dash.agg(F.avg("transcription_word_count").alias("avg_word_count"))


def chart_topic_sentiment(daily: DataFrame) -> DataFrame:
    """Transcript counts per topic and sentiment, summed from the daily rows."""
    return (daily.groupBy("topic", "sentiment")
            .agg(F.sum("transcription_count").cast("long").alias("transcriptions"))
            .orderBy(F.col("topic").asc_nulls_first(), F.col("sentiment").asc_nulls_first()))


def chart_daily_volume(daily: DataFrame) -> DataFrame:
    """Transcript count per ingest date, in date order, without gap filling."""
    return (daily.groupBy("_ingested_date")
            .agg(F.sum("transcription_count").cast("long").alias("transcriptions"))
            .orderBy(F.col("_ingested_date").asc_nulls_first()))


def detail_table(dash: DataFrame) -> DataFrame:
    """The row-level table widget."""
    return dash.select("file_name", "_ingested_date", "topic", "sentiment", "summary",
                       "transcription_length", "transcription_word_count", "file_size_kb")


def filter_options(dash: DataFrame) -> DataFrame:
    """Choices of the filters: distinct topics and sentiments with row counts, and the date range.

    One pre-aggregation by (topic, sentiment, date) is unpivoted to (filter, option,
    rows) and summed; the label options and the two date bounds both come from that
    single result, so the detail rows are read and joined once.
    """
    combos = dash.groupBy("topic", "sentiment", "_ingested_date").agg(F.count("*").alias("n"))
    options = combos.select(F.inline(F.array(
        F.struct(F.lit("topic").alias("filter_name"), F.col("topic").alias("option"), F.col("n")),
        F.struct(F.lit("sentiment").alias("filter_name"), F.col("sentiment").alias("option"), F.col("n")),
        F.struct(F.lit("date").alias("filter_name"),
                 F.date_format(F.col("_ingested_date"), "yyyy-MM-dd").alias("option"), F.col("n")))))
    tallied = (options.filter(F.col("option").isNotNull()).groupBy("filter_name", "option")
               .agg(F.sum("n").cast("long").alias("rows")))
    labels = tallied.filter(F.col("filter_name") != "date")
    bounds = tallied.filter(F.col("filter_name") == "date").agg(
        F.min_by(F.struct("option", "rows"), "option").alias("lo"),
        F.max_by(F.struct("option", "rows"), "option").alias("hi"))
    dates = bounds.select(F.inline(F.array(
        F.struct(F.lit("date_min").alias("filter_name"), F.col("lo.option").alias("option"),
                 F.col("lo.rows").alias("rows")),
        F.struct(F.lit("date_max").alias("filter_name"), F.col("hi.option").alias("option"),
                 F.col("hi.rows").alias("rows"))))).filter(F.col("option").isNotNull())
    return labels.unionByName(dates)


DASH_DETAIL_SQL = WITH_DETAIL + r"""
SELECT path, file_name, file_extension, round(file_size_bytes / 1024, 1)::DOUBLE AS file_size_kb,
       transcription_length, transcription_word_count, sentiment, topic, summary,
       _ingested_date, _analyzed_at, _nlp_model
FROM detail
"""

DASH_DAILY_SQL = "WITH daily AS (" + DAILY_STATS_SQL + r""")
SELECT _ingested_date, topic, sentiment, transcription_count, avg_transcription_length, avg_word_count
FROM daily
"""

KPI_TOTAL_SQL = WITH_DETAIL + "SELECT count(file_name) AS total_transcriptions FROM detail"
KPI_AVG_LENGTH_SQL = WITH_DETAIL + "SELECT avg(transcription_length) AS avg_transcription_length FROM detail"
KPI_AVG_WORDS_SQL = WITH_DETAIL + "SELECT avg(transcription_word_count) AS avg_word_count FROM detail"

CHART_TOPIC_SENTIMENT_SQL = "WITH daily AS (" + DAILY_STATS_SQL + r""")
SELECT topic, sentiment, sum(transcription_count)::BIGINT AS transcriptions
FROM daily GROUP BY topic, sentiment ORDER BY topic NULLS FIRST, sentiment NULLS FIRST
"""

CHART_DAILY_VOLUME_SQL = "WITH daily AS (" + DAILY_STATS_SQL + r""")
SELECT _ingested_date, sum(transcription_count)::BIGINT AS transcriptions
FROM daily GROUP BY _ingested_date ORDER BY _ingested_date NULLS FIRST
"""

DETAIL_TABLE_SQL = "WITH dash AS (" + DASH_DETAIL_SQL + r""")
SELECT file_name, _ingested_date, topic, sentiment, summary, transcription_length,
       transcription_word_count, file_size_kb
FROM dash
"""

FILTERED_DETAIL_SQL = DASH_DETAIL_SQL

FILTER_OPTIONS_SQL = "WITH dash AS (" + DASH_DETAIL_SQL + r"""),
per_date AS (SELECT _ingested_date, count(*) AS rows FROM dash
             WHERE _ingested_date IS NOT NULL GROUP BY _ingested_date)
SELECT 'topic' AS filter_name, topic AS option, count(*) AS rows FROM dash
WHERE topic IS NOT NULL GROUP BY topic
UNION ALL
SELECT 'sentiment', sentiment, count(*) FROM dash WHERE sentiment IS NOT NULL GROUP BY sentiment
UNION ALL
SELECT 'date_min', strftime(_ingested_date, '%Y-%m-%d'), rows FROM per_date
WHERE _ingested_date = (SELECT min(_ingested_date) FROM per_date)
UNION ALL
SELECT 'date_max', strftime(_ingested_date, '%Y-%m-%d'), rows FROM per_date
WHERE _ingested_date = (SELECT max(_ingested_date) FROM per_date)
"""
