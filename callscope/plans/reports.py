"""Read-only reporting jobs over stored silver tables.

Gold-based reports build the detail table on the fly from the chosen enrichment
and the transcripts, so Catalyst prunes every column a report does not use and
pushes its filters into the Parquet scans.  Against stored gold tables, call the
operators in ``callscope.operators`` on ``read_table(..., 'gold_...')`` instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import dashboard as dash
from callscope.operators import enrich
from callscope.operators import evaluation as ev
from callscope.operators import gold
from callscope.operators import ingest
from callscope.operators import monitoring as mon
from callscope.operators import questions as qs
from callscope.operators import redaction, search, speech_check, subjects, term_index, terms, translation
from callscope.schemas import check_source
from callscope.sources.tables import keep, read_table, table_path


def detail(spark: SparkSession, root: str, source: str = "nlp_prompt",
           stored_gold: bool = False) -> DataFrame:
    """The 22-column detail rows of ``source`` (nlp_prompt or nlp_task).

    With ``stored_gold`` the rows come from the detail table that a gold refresh
    stored under ``root``, so dashboards at scale do not recompute the join.
    """
    if stored_gold:
        return read_table(spark, root, "gold_audio_sentiment_analysis")
    check_source(source)
    return gold.gold_detail(read_table(spark, root, source), read_table(spark, root, "transcripts"))


def _daily(spark: SparkSession, root: str, source: str = "nlp_prompt",
           stored_gold: bool = False) -> DataFrame:
    if stored_gold:
        return read_table(spark, root, "gold_audio_daily_stats")
    return gold.daily_stats(detail(spark, root, source))


def _dash(spark: SparkSession, root: str, source: str = "nlp_prompt",
          stored_gold: bool = False) -> DataFrame:
    return dash.dash_detail(detail(spark, root, source, stored_gold))


def _audio(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "audio_files")


def _bronze(spark: SparkSession, root: str) -> DataFrame:
    return ingest.backfill_bronze(_audio(spark, root))


# Dashboard.

def dash_detail(spark: SparkSession, root: str, source: str = "nlp_prompt",
                stored_gold: bool = False) -> DataFrame:
    """The dashboard's detail dataset."""
    return _dash(spark, root, source, stored_gold)


def dash_daily(spark: SparkSession, root: str, source: str = "nlp_prompt",
               stored_gold: bool = False) -> DataFrame:
    """The dashboard's daily dataset."""
    return dash.dash_daily(_daily(spark, root, source, stored_gold))


def filtered_detail(spark: SparkSession, root: str, start_date: dt.date | str | None = None,
                    end_date: dt.date | str | None = None, topics: Sequence[str] | None = None,
                    sentiments: Sequence[str] | None = None, source: str = "nlp_prompt",
                    stored_gold: bool = False) -> DataFrame:
    """The detail dataset after the dashboard's date, topic and sentiment filters."""
    return dash.filtered_detail(_dash(spark, root, source, stored_gold), start_date, end_date, topics,
                                sentiments)


def kpi_total(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Headline count of processed recordings, after the optional filters."""
    return dash.kpi_total(filtered_detail(spark, root, **filters))


def kpi_avg_length(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Headline mean transcript length, after the optional filters."""
    return dash.kpi_avg_length(filtered_detail(spark, root, **filters))


def kpi_avg_words(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Headline mean word count, after the optional filters."""
    return dash.kpi_avg_words(filtered_detail(spark, root, **filters))


def chart_topic_sentiment(spark: SparkSession, root: str, source: str = "nlp_prompt",
                          stored_gold: bool = False) -> DataFrame:
    """Bar-chart data: counts per topic and sentiment from the daily dataset."""
    return dash.chart_topic_sentiment(dash.dash_daily(_daily(spark, root, source, stored_gold)))


def chart_daily_volume(spark: SparkSession, root: str, source: str = "nlp_prompt",
                       stored_gold: bool = False) -> DataFrame:
    """Daily volume in date order from the daily dataset."""
    return dash.chart_daily_volume(dash.dash_daily(_daily(spark, root, source, stored_gold)))


def detail_table(spark: SparkSession, root: str, **filters) -> DataFrame:
    """The row-level table widget, after the optional filters."""
    return dash.detail_table(filtered_detail(spark, root, **filters))


def filter_options(spark: SparkSession, root: str, source: str = "nlp_prompt",
                   stored_gold: bool = False) -> DataFrame:
    """Choices offered by the dashboard filters."""
    return dash.filter_options(_dash(spark, root, source, stored_gold))


# Analyst questions.

def total_transcriptions(spark: SparkSession, root: str, stored_gold: bool = False) -> DataFrame:
    """How many transcriptions have been processed in total?"""
    return qs.total_transcriptions(detail(spark, root, stored_gold=stored_gold))


def sentiment_distribution(spark: SparkSession, root: str, stored_gold: bool = False) -> DataFrame:
    """Counts and shares per sentiment."""
    return qs.sentiment_distribution(detail(spark, root, stored_gold=stored_gold))


def topic_frequency(spark: SparkSession, root: str, stored_gold: bool = False) -> DataFrame:
    """Topics by how often they are discussed."""
    return qs.topic_frequency(detail(spark, root, stored_gold=stored_gold))


def negative_recordings(spark: SparkSession, root: str, stored_gold: bool = False) -> DataFrame:
    """All recordings labelled negative."""
    return qs.negative_recordings(detail(spark, root, stored_gold=stored_gold))


def avg_length_by_topic(spark: SparkSession, root: str, stored_gold: bool = False) -> DataFrame:
    """Mean transcription length per topic."""
    return qs.avg_length_by_topic(detail(spark, root, stored_gold=stored_gold))


def last_week_count(spark: SparkSession, root: str, as_of: dt.date | str | None = None,
                    stored_gold: bool = False) -> DataFrame:
    """Recordings ingested in the previous Monday-to-Sunday week before ``as_of`` (default today, UTC)."""
    return qs.last_week_count(detail(spark, root, stored_gold=stored_gold), as_of)


def neutral_share_by_topic(spark: SparkSession, root: str, stored_gold: bool = False) -> DataFrame:
    """Topics by their share of neutral sentiment."""
    return qs.neutral_share_by_topic(detail(spark, root, stored_gold=stored_gold))


def most_recent_calls(spark: SparkSession, root: str, k: int = 10, stored_gold: bool = False) -> DataFrame:
    """The k most recently transcribed recordings."""
    return qs.most_recent_calls(detail(spark, root, stored_gold=stored_gold), k)


def unique_file_counts(spark: SparkSession, root: str, stored_gold: bool = False) -> DataFrame:
    """Distinct files by name and by path."""
    return qs.unique_file_counts(detail(spark, root, stored_gold=stored_gold))


def positive_vs_negative(spark: SparkSession, root: str, stored_gold: bool = False) -> DataFrame:
    """Positive against negative counts per topic."""
    if stored_gold:
        return qs.positive_vs_negative(read_table(spark, root, "gold_audio_sentiment_by_topic"))
    return qs.positive_vs_negative(gold.sentiment_by_topic(detail(spark, root)))


# Transcripts and the task path.

def nonblank_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Transcripts worth sending to a language model."""
    return enrich.nonblank_transcripts(read_table(spark, root, "transcripts")).select(
        "path", "_transcribed_at", "transcription_text")


def transcript_text_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Length and word count of every transcript."""
    return mon.transcript_text_metrics(read_table(spark, root, "transcripts"))


def _task(spark: SparkSession, root: str, name: str, **kwargs) -> DataFrame:
    return enrich.task_column(read_table(spark, root, "transcripts"), name, **kwargs)


def task_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Built-in sentiment label of each non-blank transcript."""
    return _task(spark, root, "sentiment")


def task_summary(spark: SparkSession, root: str) -> DataFrame:
    """Built-in summary of each non-blank transcript."""
    return _task(spark, root, "summary")


def task_entities(spark: SparkSession, root: str, labels: Sequence[str] | None = None) -> DataFrame:
    """Built-in entity arrays of each non-blank transcript."""
    return _task(spark, root, "entities", **({"labels": labels} if labels else {}))


def task_topic(spark: SparkSession, root: str, labels: Sequence[str] | None = None) -> DataFrame:
    """Built-in topic of each non-blank transcript, from a configurable label list."""
    return _task(spark, root, "topic", **({"labels": labels} if labels else {}))


def task_translate(spark: SparkSession, root: str, max_chars: int | None = None, target: str = "it") -> DataFrame:
    """Built-in translation of each non-blank transcript, as far as the target's glossary goes."""
    return _task(spark, root, "translation_it", max_chars=max_chars, target=target)


# Landing area.

def parse_audio_paths(spark: SparkSession, root: str) -> DataFrame:
    """File name, extension and supported flag of every landed file."""
    return ingest.parse_audio_paths(_audio(spark, root))


def rejected_audio_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files that never become a transcription request, with the first reason."""
    return ingest.rejected_audio_files(_audio(spark, root))


def overwritten_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Landed paths rewritten with new content after first landing."""
    return ingest.overwritten_recordings(_audio(spark, root))


def late_arriving_files(spark: SparkSession, root: str, max_age_days: int = 7) -> DataFrame:
    """Files that landed more than ``max_age_days`` after their modification time."""
    return ingest.late_arriving_files(_audio(spark, root), max_age_days)


def ingest_rate(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    """Files and bytes ingested per UTC hour or day."""
    return ingest.ingest_rate(_bronze(spark, root), grain)


def pending_transcriptions(spark: SparkSession, root: str) -> DataFrame:
    """Ingested valid files without a transcript, with failed attempts and last error."""
    return mon.pending_transcriptions(_bronze(spark, root), read_table(spark, root, "transcripts"),
                                      read_table(spark, root, "model_calls"))


def format_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Files, rows and bytes per audio format among transcribed recordings."""
    return mon.format_distribution(read_table(spark, root, "transcripts"))


def duplicate_paths(spark: SparkSession, root: str) -> DataFrame:
    """Paths stored more than once in the silver tables."""
    return mon.duplicate_paths({name: read_table(spark, root, name)
                                for name in ("transcripts", "nlp_task", "nlp_prompt")})


def enrichment_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank transcripts not yet written by each enrichment table."""
    return mon.enrichment_backlog(read_table(spark, root, "transcripts"),
                                  {name: read_table(spark, root, name) for name in ("nlp_task", "nlp_prompt")})


# Inference log.

def _calls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_calls")


def inference_usage(spark: SparkSession, root: str) -> DataFrame:
    """Requests, failures, tokens and audio per endpoint and day."""
    return mon.inference_usage(_calls(spark, root))


def transcription_errors(spark: SparkSession, root: str) -> DataFrame:
    """Success rate and failures by status per model task."""
    return mon.transcription_errors(_calls(spark, root))


def latency_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency percentiles per endpoint and task."""
    return mon.latency_percentiles_approx(_calls(spark, root))


def duration_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Audio duration and transcription speed per detected language."""
    return mon.duration_by_language(_calls(spark, root))


def retry_hotspots(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k recordings with most failed model requests."""
    return mon.retry_hotspots(_calls(spark, root), k)


def parse_entity_replies(spark: SparkSession, root: str) -> DataFrame:
    """Entity structs parsed from logged entity replies."""
    return mon.parse_entity_replies(_calls(spark, root))


def parse_judge_replies(spark: SparkSession, root: str) -> DataFrame:
    """Verdict rows from logged judge replies."""
    return ev.parse_judge_replies(_calls(spark, root))


def judge_metrics_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Pass rate of each judge metric over all logged judge verdicts."""
    return ev.judge_metrics(ev.parse_judge_replies(_calls(spark, root)))


# Latency, quality and search.

def processing_latency(spark: SparkSession, root: str, source: str = "nlp_prompt") -> DataFrame:
    """Time between stage stamps: count, mean, exact median and 95th percentile, extremes."""
    return mon.processing_latency(read_table(spark, root, check_source(source)))


def quality_violations(spark: SparkSession, root: str, stored_gold: bool = False) -> DataFrame:
    """Detail rows breaking each data-quality rule."""
    return mon.quality_violations(detail(spark, root, stored_gold=stored_gold))


def search_by_subject(spark: SparkSession, root: str, k: int = 10, questions: DataFrame | None = None) -> DataFrame:
    """The k recordings closest in meaning to each question, by the vectors in ``embeddings``.

    Without ``questions`` every recording's own vector is one.
    """
    return subjects.search_by_subject(spark.read.parquet(table_path(root, "embeddings")), questions, k)


def search_term_index(spark: SparkSession, index_root: str, query: str = search.DEFAULT_QUERY, k: int = 10) -> DataFrame:
    """``search_transcripts`` from the index that ``update_term_index`` keeps under ``index_root``, without reading texts."""
    return term_index.search_index(read_table(spark, index_root, "term_index"), query, k)


def search_transcripts(spark: SparkSession, root: str, query: str = search.DEFAULT_QUERY,
                       k: int = 10) -> DataFrame:
    """The k recordings best matching the query words."""
    return search.search_transcripts(read_table(spark, root, "transcripts"), query, k)


# Evaluation views.

def emerging_terms(spark: SparkSession, root: str, min_score: float = terms.MIN_SCORE) -> DataFrame:
    """Words that come up in far more calls in a week than in the four weeks before."""
    return terms.emerging_terms(read_table(spark, root, "transcripts"), min_score)


def speech_word_errors(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each transcript the speech endpoint's newest logged answer to the same file changes.

    ``speech_check.overall_error_rate`` sums the result up.
    """
    return speech_check.speech_word_errors(*(read_table(spark, root, name) for name in (
        "transcripts", "audio_files", "reply_log")))


def redact_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Every transcript with all names, places, dates and amounts hidden that the prompt path found in any call."""
    return redaction.redact_transcripts(read_table(spark, root, "transcripts"), read_table(spark, root, "nlp_prompt"))


def translate_with_learned_words(spark: SparkSession, root: str, learned_root: str) -> DataFrame:
    """Every non-blank transcript translated by the word table that ``learn_translations`` stored under ``learned_root``."""
    return translation.translate_by_words(read_table(spark, root, "transcripts"),
                                          read_table(spark, learned_root, "word_translations"))


def _enriched(spark: SparkSession, root: str, source: str) -> DataFrame:
    return read_table(spark, root, check_source(source))


def eval_sample(spark: SparkSession, root: str, source: str = "nlp_prompt", n: int = 50) -> DataFrame:
    """A reproducible evaluation sample of n rows keyed by path."""
    return ev.eval_sample(_enriched(spark, root, source), n)


def eval_records(spark: SparkSession, root: str, source: str = "nlp_prompt") -> DataFrame:
    """Evaluation records of an enrichment table."""
    return ev.eval_records(_enriched(spark, root, source))


def score_sentiment_format(spark: SparkSession, root: str, source: str = "nlp_prompt") -> DataFrame:
    """Rule check: the cleaned sentiment is a valid label."""
    return ev.score_sentiment_format(ev.eval_records(_enriched(spark, root, source)))


def score_topic_format(spark: SparkSession, root: str, source: str = "nlp_prompt") -> DataFrame:
    """Rule check: the cleaned topic is a valid label."""
    return ev.score_topic_format(ev.eval_records(_enriched(spark, root, source)))


def score_entities_complete(spark: SparkSession, root: str, source: str = "nlp_prompt") -> DataFrame:
    """Rule check: the entity record carries all five keys."""
    return ev.score_entities_complete(ev.eval_records(_enriched(spark, root, source)))


def score_non_empty(spark: SparkSession, root: str, source: str = "nlp_prompt") -> DataFrame:
    """Rule checks: summary, translation, sentiment and topic hold visible text."""
    return ev.score_non_empty(ev.eval_records(_enriched(spark, root, source)))


def rule_quality_metrics(spark: SparkSession, root: str, source: str = "nlp_prompt",
                         n: int | None = None) -> DataFrame:
    """Pass rates of all rule checks over a whole enrichment table (or its sample of n)."""
    return ev.rule_quality_metrics(_enriched(spark, root, source), n)


def path_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of the two enrichment paths on clean sentiment and topic."""
    return ev.path_agreement(read_table(spark, root, "nlp_task"), read_table(spark, root, "nlp_prompt"))


def label_reply_formats(spark: SparkSession, root: str) -> DataFrame:
    """Raw label values of both enrichments with their clean labels."""
    return ev.label_reply_formats({name: read_table(spark, root, name) for name in ("nlp_task", "nlp_prompt")})


def labels_by_model(spark: SparkSession, root: str, source: str = "nlp_prompt") -> DataFrame:
    """Clean label mix per model endpoint."""
    return ev.labels_by_model(_enriched(spark, root, source))


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "eval_history")


def eval_compare(spark: SparkSession, root: str, run_a: int | None = None,
                 run_b: int | None = None) -> DataFrame:
    """Two logged runs side by side; a run id left out is the latest of the others."""
    history = _history(spark, root)
    if run_a is None or run_b is None:
        given = run_a if run_a is not None else run_b
        latest = [r[0] for r in history.select("run_id").distinct().filter(~F.col("run_id").eqNullSafe(F.lit(given)))
                  .orderBy(F.desc("run_id")).limit(2).collect()] or [given or 0]
        run_b = latest.pop(0) if run_b is None else run_b
        run_a = (latest or [run_b])[0] if run_a is None else run_a
    return ev.eval_compare(history, run_a, run_b)


def metric_trend(spark: SparkSession, root: str) -> DataFrame:
    """Every metric across logged runs with the change from the previous run."""
    return ev.metric_trend(_history(spark, root))



# Tracing.

def recording_status(spark: SparkSession, root: str) -> DataFrame:
    """How far every recording came through landing, transcription and both enrichments."""
    return mon.recording_status(_audio(spark, root), *[read_table(spark, root, name)
                                                       for name in ("transcripts", "nlp_task", "nlp_prompt")])


def endpoint_downtime(spark: SparkSession, root: str, min_recordings: int = 2) -> DataFrame:
    """Periods in which a model endpoint answered nothing, for alerts."""
    return mon.endpoint_downtime(_calls(spark, root), min_recordings)


def entity_mentions(spark: SparkSession, root: str, source: str = "nlp_prompt") -> DataFrame:
    """People, organizations, locations, dates and amounts by how many calls mention them."""
    return qs.entity_mentions(_enriched(spark, root, source))


def eval_judge_sample_compare(spark: SparkSession, root: str) -> DataFrame:
    """Judge verdicts of both enrichments per recording, with each metric's overall pass rates printed."""
    compared = keep(ev.compare_judged_paths(*[read_table(spark, root, name)
                                              for name in ("nlp_task", "nlp_prompt", "reply_log")]), "judged")
    ev.judged_pass_rates(compared).show(truncate=False)
    return compared
