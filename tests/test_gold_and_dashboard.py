"""Gold-layer laws and dashboard filters on whole tables and hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callscope.operators import dashboard, gold, questions
from callscope.plans import pipeline, reports
from callscope.schemas import ENRICHED, GOLD_DETAIL, SENTIMENTS, TRANSCRIPTS
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_counts_sum_to_detail(spark, folder):
    root = f"{data_root()}/{folder}"
    detail = reports.detail(spark, root)
    total = detail.count()
    assert gold.daily_stats(detail).agg(F.sum("transcription_count")).first()[0] == total
    valid = detail.filter(F.col("sentiment").isin(list(SENTIMENTS))).count()
    cells = gold.sentiment_by_topic(detail).agg(*[F.sum(s) for s in SENTIMENTS]).first()
    assert sum(cells) == valid


# Enrichment and transcript rows below are made up for the tests.
def _row(path, text="a b", sentiment="Neutral", topic="Legal", day=dt.date(2026, 1, 5)):
    ts = dt.datetime(2026, 1, 5, 12, 0)
    return (path, path.rsplit("/", 1)[-1], "wav", text, day, ts, ts, sentiment, "s", None, topic, "t", ts,
            "m")


def _transcript(path, size=10):
    ts = dt.datetime(2026, 1, 5, 12, 0)
    return (path, path.rsplit("/", 1)[-1], "wav", size, ts, "a b", ts, ts, dt.date(2026, 1, 5))


def test_join_multiplies_and_keeps_unmatched(spark):
    enriched = spark.createDataFrame([_row("/q/a.wav"), _row("/q/a.wav"), _row("/q/missing.wav")], ENRICHED)
    transcripts = spark.createDataFrame([_transcript("/q/a.wav"), _transcript("/q/a.wav", 20)], TRANSCRIPTS)
    detail = gold.gold_detail(enriched, transcripts)
    assert detail.filter(F.col("path") == "/q/a.wav").count() == 4
    missing = detail.filter(F.col("path") == "/q/missing.wav").collect()
    assert len(missing) == 1 and missing[0].file_size_bytes is None and missing[0].modificationTime is None
    assert detail.first().sentiment == "neutral" and detail.first().topic == "legal"
    assert detail.columns == GOLD_DETAIL.fieldNames()


def test_rounding_and_unrecognised_labels(spark):
    rows = [_row("/q/a.wav", text="ab"), _row("/q/b.wav", text="abc"),
            _row("/q/c.wav", sentiment="Neutral\n", topic="Odd"), _row("/q/d.wav", sentiment=None)]
    enriched = spark.createDataFrame(rows, ENRICHED)
    transcripts = spark.createDataFrame([], TRANSCRIPTS)
    detail = gold.gold_detail(enriched, transcripts)
    daily = {(r.topic, r.sentiment): r for r in gold.daily_stats(detail).collect()}
    assert daily[("legal", "neutral")].avg_transcription_length == 3
    pivot = {r.topic: tuple(r)[1:] for r in gold.sentiment_by_topic(detail).collect()}
    assert pivot["odd"] == (0, 0, 0, 0)
    assert pivot["legal"] == (0, 0, 2, 0)


def test_empty_detail(spark):
    detail = gold.gold_detail(spark.createDataFrame([], ENRICHED), spark.createDataFrame([], TRANSCRIPTS))
    assert gold.daily_stats(detail).count() == 0
    assert questions.total_transcriptions(detail).first().total == 0
    dash = dashboard.dash_detail(detail)
    assert dashboard.kpi_total(dash).first()[0] == 0
    assert dashboard.kpi_avg_length(dash).first()[0] is None
    assert dashboard.filter_options(dash).count() == 0


def test_filters(spark):
    rows = [_row("/q/a.wav", day=dt.date(2026, 1, 1)), _row("/q/b.wav", day=dt.date(2026, 1, 3), topic="legal"),
            _row("/q/c.wav", day=None), _row("/q/d.wav", topic=None)]
    dash = dashboard.dash_detail(gold.gold_detail(spark.createDataFrame(rows, ENRICHED),
                                                  spark.createDataFrame([], TRANSCRIPTS)))

    def paths(df):
        return sorted(r.path for r in df.collect())

    assert paths(dashboard.filtered_detail(dash)) == ["/q/a.wav", "/q/b.wav", "/q/c.wav", "/q/d.wav"]
    assert paths(dashboard.filtered_detail(dash, start_date="2026-01-02")) == ["/q/b.wav", "/q/d.wav"]
    assert paths(dashboard.filtered_detail(dash, end_date="2026-01-01")) == ["/q/a.wav"]
    assert paths(dashboard.filtered_detail(dash, topics=["legal"])) == ["/q/a.wav", "/q/b.wav", "/q/c.wav"]
    assert paths(dashboard.filtered_detail(dash, topics=["Legal"])) == []
    assert paths(dashboard.filtered_detail(dash, topics=[])) == paths(dash)


def test_unknown_source_is_rejected(spark, sf0001):
    with pytest.raises(ValueError):
        reports.detail(spark, sf0001, "gold")


def test_flagship_slice(spark, sf0001):
    pivot = pipeline.build_sentiment_by_topic(spark, sf0001)
    assert pivot.columns == ["topic", "positive", "negative", "neutral", "mixed"]
    topics = [r.topic for r in pivot.collect()]
    assert topics == sorted(topics, key=lambda t: (t is not None, t or ""))


def test_reports_over_stored_gold_match_recomputed(spark, sf001):
    import tempfile

    from tests.oracle import assert_same_rows, spark_rows
    out = tempfile.mkdtemp(prefix="gold-")
    pipeline.refresh_gold_layer(spark, sf001, out_root=out).collect()
    jobs = [reports.dash_detail, reports.dash_daily, reports.chart_topic_sentiment, reports.chart_daily_volume,
            reports.filter_options, reports.kpi_avg_words, reports.detail_table, reports.total_transcriptions,
            reports.sentiment_distribution, reports.topic_frequency, reports.negative_recordings,
            reports.avg_length_by_topic, reports.neutral_share_by_topic, reports.most_recent_calls,
            reports.unique_file_counts, reports.positive_vs_negative, reports.quality_violations]
    for job in jobs:
        stored = spark_rows(job(spark, out, stored_gold=True))
        assert_same_rows(stored, spark_rows(job(spark, sf001)))
    week = reports.last_week_count(spark, out, "2026-02-04", stored_gold=True).first()
    assert week == reports.last_week_count(spark, sf001, "2026-02-04").first()
