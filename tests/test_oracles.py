"""Each report job against its DuckDB SQL over the same Parquet tables."""

import pytest

from callscope.operators import dashboard, evaluation, gold, ingest, monitoring, questions, search
from callscope.operators.enrich import NONBLANK_TRANSCRIPTS_SQL
from callscope.plans import pipeline, reports
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows

CASES = {
    "dash_detail": (reports.dash_detail, dashboard.DASH_DETAIL_SQL),
    "dash_daily": (reports.dash_daily, dashboard.DASH_DAILY_SQL),
    "kpi_total": (reports.kpi_total, dashboard.KPI_TOTAL_SQL),
    "kpi_avg_length": (reports.kpi_avg_length, dashboard.KPI_AVG_LENGTH_SQL),
    "kpi_avg_words": (reports.kpi_avg_words, dashboard.KPI_AVG_WORDS_SQL),
    "chart_topic_sentiment": (reports.chart_topic_sentiment, dashboard.CHART_TOPIC_SENTIMENT_SQL),
    "chart_daily_volume": (reports.chart_daily_volume, dashboard.CHART_DAILY_VOLUME_SQL),
    "detail_table": (reports.detail_table, dashboard.DETAIL_TABLE_SQL),
    "filter_options": (reports.filter_options, dashboard.FILTER_OPTIONS_SQL),
    "gold_detail": (reports.detail, gold.GOLD_DETAIL_SQL),
    "daily_stats": (pipeline.build_daily_stats, gold.DAILY_STATS_SQL),
    "sentiment_by_topic": (pipeline.build_sentiment_by_topic, gold.SENTIMENT_BY_TOPIC_SQL),
    "total_transcriptions": (reports.total_transcriptions, questions.TOTAL_TRANSCRIPTIONS_SQL),
    "sentiment_distribution": (reports.sentiment_distribution, questions.SENTIMENT_DISTRIBUTION_SQL),
    "topic_frequency": (reports.topic_frequency, questions.TOPIC_FREQUENCY_SQL),
    "negative_recordings": (reports.negative_recordings, questions.NEGATIVE_RECORDINGS_SQL),
    "avg_length_by_topic": (reports.avg_length_by_topic, questions.AVG_LENGTH_BY_TOPIC_SQL),
    "last_week_count": (lambda s, r: reports.last_week_count(s, r, "2026-02-04"),
                        questions.last_week_count_sql("2026-02-04")),
    "last_week_count_monday": (lambda s, r: reports.last_week_count(s, r, "2026-03-02"),
                               questions.last_week_count_sql("2026-03-02")),
    "neutral_share_by_topic": (reports.neutral_share_by_topic, questions.NEUTRAL_SHARE_BY_TOPIC_SQL),
    "most_recent_calls": (reports.most_recent_calls, questions.MOST_RECENT_CALLS_SQL),
    "unique_file_counts": (reports.unique_file_counts, questions.UNIQUE_FILE_COUNTS_SQL),
    "positive_vs_negative": (reports.positive_vs_negative, questions.POSITIVE_VS_NEGATIVE_SQL),
    "backfill_bronze": (lambda s, r: pipeline.backfill_bronze(s, r), ingest.BACKFILL_BRONZE_SQL),
    "parse_audio_paths": (reports.parse_audio_paths, ingest.PARSE_AUDIO_PATHS_SQL),
    "rejected_audio_files": (reports.rejected_audio_files, ingest.REJECTED_AUDIO_FILES_SQL),
    "overwritten_recordings": (reports.overwritten_recordings, ingest.OVERWRITTEN_RECORDINGS_SQL),
    "late_arriving_files": (reports.late_arriving_files, ingest.LATE_ARRIVING_FILES_SQL),
    "ingest_rate": (reports.ingest_rate, ingest.INGEST_RATE_SQL),
    "nonblank_transcripts": (reports.nonblank_transcripts, NONBLANK_TRANSCRIPTS_SQL),
    "transcript_text_metrics": (reports.transcript_text_metrics, monitoring.TRANSCRIPT_TEXT_METRICS_SQL),
    "pending_transcriptions": (reports.pending_transcriptions, monitoring.PENDING_TRANSCRIPTIONS_SQL),
    "format_distribution": (reports.format_distribution, monitoring.FORMAT_DISTRIBUTION_SQL),
    "duplicate_paths": (reports.duplicate_paths, monitoring.DUPLICATE_PATHS_SQL),
    "enrichment_backlog": (reports.enrichment_backlog, monitoring.ENRICHMENT_BACKLOG_SQL),
    "inference_usage": (reports.inference_usage, monitoring.INFERENCE_USAGE_SQL),
    "transcription_errors": (reports.transcription_errors, monitoring.TRANSCRIPTION_ERRORS_SQL),
    "processing_latency": (reports.processing_latency, monitoring.PROCESSING_LATENCY_SQL),
    "duration_by_language": (reports.duration_by_language, monitoring.DURATION_BY_LANGUAGE_SQL),
    "retry_hotspots": (reports.retry_hotspots, monitoring.RETRY_HOTSPOTS_SQL),
    "quality_violations": (reports.quality_violations, monitoring.QUALITY_VIOLATIONS_SQL),
    "search_transcripts": (reports.search_transcripts, search.SEARCH_TRANSCRIPTS_SQL),
    "eval_sample": (reports.eval_sample, evaluation.EVAL_SAMPLE_SQL),
    "eval_records": (reports.eval_records, evaluation.EVAL_RECORDS_SQL),
    "score_entities_complete": (reports.score_entities_complete, evaluation.SCORE_ENTITIES_COMPLETE_SQL),
    "score_non_empty": (reports.score_non_empty, evaluation.SCORE_NON_EMPTY_SQL),
    "rule_quality_metrics": (reports.rule_quality_metrics, evaluation.RULE_QUALITY_METRICS_SQL),
    "path_agreement": (reports.path_agreement, evaluation.PATH_AGREEMENT_SQL),
    "label_reply_formats": (reports.label_reply_formats, evaluation.LABEL_REPLY_FORMATS_SQL),
    "labels_by_model": (reports.labels_by_model, evaluation.LABELS_BY_MODEL_SQL),
    "metric_trend": (reports.metric_trend, evaluation.METRIC_TREND_SQL),
    "eval_compare": (reports.eval_compare, evaluation.EVAL_COMPARE_LATEST_SQL),
}

ORDERED = {"daily_stats", "sentiment_by_topic", "chart_daily_volume", "topic_frequency",
           "most_recent_calls", "retry_hotspots", "positive_vs_negative", "avg_length_by_topic",
           "eval_compare", "search_transcripts"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder):
    root = f"{data_root()}/{folder}"
    job, sql = CASES[name]
    actual = spark_rows(job(spark, root))
    expected = duck_rows(duck(root), sql)
    assert_same_rows(actual, expected, ordered=name in ORDERED)
