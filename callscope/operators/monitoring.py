"""Operational views: backlog, retries, model usage, latency and data quality.

All of these are aggregations with partial (map-side) results, so a hot key --
one recording that fails again and again, or one endpoint holding most calls --
is combined within each input partition before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import text as tx
from callscope.functions.entities import entities_parsed, parse_entities
from callscope.functions.time import seconds_between, utc_date
from callscope.operators.ingest import BACKFILL_BRONZE_SQL, backfill_bronze
from callscope.operators.gold import WITH_DETAIL
from callscope.operators.stats import exact_percentiles
from callscope.schemas import ENTITY_LABELS, SENTIMENTS, TOPICS


def failed(status: Column | None = None) -> Column:
    """A request failed when its status is not 200 or is NULL."""
    status = F.col("status_code") if status is None else status
    return F.coalesce(status != 200, F.lit(True))


def transcript_text_metrics(transcripts: DataFrame) -> DataFrame:
    """Length and word count of every transcript, by the exact white-space rules."""
    return transcripts.select("path", "_transcribed_at",
                              tx.text_length("transcription_text").alias("transcription_length"),
                              tx.word_count("transcription_text").alias("transcription_word_count"))


def pending_transcriptions(bronze: DataFrame, transcripts: DataFrame, model_calls: DataFrame) -> DataFrame:
    """Ingested non-empty files with no transcript text yet, with failed attempts and last error."""
    candidates = bronze.filter(F.col("file_size_bytes") > 0).select(
        "path", "file_size_bytes", "_ingested_at")
    done = transcripts.filter(F.col("transcription_text").isNotNull()).select("path")
    attempts = (model_calls.filter((F.col("task") == "transcribe") & failed())
                .groupBy("path").agg(
                    F.count("*").alias("failed_attempts"),
                    F.max_by("error", F.struct("requested_at", "call_id")).alias("last_error")))
    return (candidates.join(done, "path", "left_anti").join(attempts, "path", "left")
            .select("path", "file_size_bytes", "_ingested_at",
                    F.coalesce("failed_attempts", F.lit(0)).cast("long").alias("failed_attempts"),
                    "last_error"))


def recording_status(files: DataFrame, transcripts: DataFrame, tasks: DataFrame, prompts: DataFrame) -> DataFrame:
    """How far every recording came: its first time at each stage, and whether its transcript is pending.

    The tables are stacked and grouped once by path, so repeated rows combine before the shuffle.
    """
    nothing = F.lit(None).cast("timestamp")
    stages = ["landed_at", "transcribed_at", "task_analyzed_at", "prompt_analyzed_at"]

    def stage(df: DataFrame, name: str, time: Column, valid: Column | None = None) -> DataFrame:
        return df.select("path", *[(time if s == name else nothing).alias(s) for s in stages],
                         (F.lit(False) if valid is None else valid).alias("valid"))

    transcribed = F.when(F.col("transcription_text").isNotNull(), F.col("_transcribed_at"))
    rows = [stage(files, "landed_at", F.col("arrived_at")),
            stage(backfill_bronze(files), "", nothing, F.col("file_size_bytes") > 0),
            stage(transcripts, "transcribed_at", transcribed),
            stage(tasks, "task_analyzed_at", F.col("_analyzed_at")),
            stage(prompts, "prompt_analyzed_at", F.col("_analyzed_at"))]
    seen = reduce(DataFrame.unionByName, rows).groupBy("path").agg(
        *[F.min(s).alias(s) for s in stages], F.max("valid").alias("valid"))
    return seen.select("path", *stages, F.when(F.col("transcribed_at").isNotNull(), "completed")
                       .when(F.col("valid"), "pending").alias("transcription_status"))


def endpoint_downtime(model_calls: DataFrame, min_recordings: int = 2) -> DataFrame:
    """Runs of failures of an endpoint without a success between them, over several recordings.

    Each call is grouped by the last success before it, which is looked up within its
    minute and else carried over from earlier minutes, so no task orders a whole log.
    """
    minute = F.floor(F.unix_micros("requested_at") / 60_000_000)
    calls = model_calls.select("endpoint", "path", "requested_at", "call_id", minute.alias("minute"), failed().alias("bad"),
                               F.struct("requested_at", "call_id").alias("at"))
    success = F.when(~F.col("bad"), F.col("at"))
    so_far = Window.partitionBy("endpoint", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("endpoint").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = calls.groupBy("endpoint", "minute").agg(F.max(success).alias("last")).select(
        "endpoint", "minute", F.max("last").over(earlier).alias("carried"))
    runs = (calls.withColumn("inside", F.max(success).over(so_far)).join(carried, ["endpoint", "minute"])
            .groupBy("endpoint", F.coalesce("inside", "carried").alias("after")).agg(
                F.min(F.when(F.col("bad"), F.col("at"))).alias("first"), F.max(F.when(F.col("bad"), F.col("requested_at")))
                .alias("last_failure_at"), F.max(F.when(~F.col("bad"), F.col("requested_at"))).alias("recovered_at"),
                F.count_if("bad").alias("failures"), F.count_distinct(F.when(F.col("bad"), F.col("path"))).alias("recordings")))
    return runs.filter((F.col("failures") > 0) & (F.col("recordings") >= min_recordings)).select(
        "endpoint", F.col("first.call_id").alias("first_call_id"), F.col("first.requested_at").alias("started_at"),
        "last_failure_at", "recovered_at", "failures", "recordings")


def format_distribution(transcripts: DataFrame) -> DataFrame:
    """Rows, distinct files and bytes per extension, with the share of all distinct files."""
    per_pair = transcripts.groupBy("file_extension", "path", "file_size_bytes").agg(
        F.count("*").alias("rows"))
    per_path = per_pair.groupBy("file_extension", "path").agg(
        F.sum("rows").alias("rows"), F.sum("file_size_bytes").alias("bytes"))
    all_files = transcripts.agg(F.count_distinct("path")).scalar()
    return (per_path.groupBy("file_extension").agg(
        F.sum("rows").cast("long").alias("transcript_rows"),
        F.count("path").alias("files"),
        F.sum("bytes").cast("long").alias("total_bytes"))
        .withColumn("share", (F.col("files") / all_files).cast("double"))
        .orderBy(F.desc("files"), F.col("file_extension").asc_nulls_first()))


def duplicate_paths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Paths stored more than once per table, and whether all their copies are identical."""
    out = None
    for name, df in tables.items():
        # A digest of the whole row stands for it: 256 bits keep different rows apart.
        row = F.sha2(F.to_json(F.struct(*df.columns), {
            "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}), 256)
        dups = (df.select("path", row.alias("_row")).groupBy("path")
                .agg(F.count("*").alias("copies"), F.min("_row").alias("_lo"), F.max("_row").alias("_hi"))
                .filter(F.col("copies") > 1)
                .select(F.lit(name).alias("table_name"), "path", "copies",
                        (F.col("_lo") == F.col("_hi")).alias("identical")))
        out = dups if out is None else out.unionByName(dups)
    return out


def enrichment_backlog(transcripts: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-blank transcript paths not yet written by each enrichment table."""
    candidates = (transcripts.filter(tx.is_nonblank("transcription_text")).groupBy("path")
                  .agg(F.max("_transcribed_at").alias("_transcribed_at")))
    out = None
    for name, df in tables.items():
        missing = candidates.join(df.select("path"), "path", "left_anti").select(
            F.lit(name).alias("source_table"), "path", "_transcribed_at")
        out = missing if out is None else out.unionByName(missing)
    return out


def inference_usage(model_calls: DataFrame) -> DataFrame:
    """Requests, failures, tokens and audio seconds per endpoint and UTC day."""
    return model_calls.groupBy("endpoint", utc_date(F.col("requested_at")).alias("request_date")).agg(
        F.count("*").alias("requests"),
        F.count_if(failed()).alias("failures"),
        F.sum("input_tokens").cast("long").alias("input_tokens"),
        F.sum("output_tokens").cast("long").alias("output_tokens"),
        F.sum("audio_seconds").cast("double").alias("audio_seconds"))


def transcription_errors(model_calls: DataFrame) -> DataFrame:
    """Calls per task and status, their share of the task, and the task's success rate."""
    per_status = model_calls.groupBy("task", "status_code").agg(F.count("*").alias("calls"))
    task = Window.partitionBy("task")
    task_calls = F.sum("calls").over(task)
    ok_calls = F.sum(F.when(F.col("status_code") == 200, F.col("calls")).otherwise(0)).over(task)
    return (per_status.select("task", "status_code", "calls",
                              (F.col("calls") / task_calls).cast("double").alias("share"),
                              (ok_calls / task_calls).cast("double").alias("task_success_rate"))
            .orderBy(F.col("task").asc_nulls_first(), F.col("status_code").asc_nulls_first()))


LATENCY_STAGES = {
    "transcription": ("_ingested_at", "_transcribed_at"),
    "enrichment": ("_transcribed_at", "_analyzed_at"),
    "end_to_end": ("_ingested_at", "_analyzed_at"),
}


def processing_latency(enriched: DataFrame) -> DataFrame:
    """Per stage: count, mean, exact median and 95th percentile, extremes of stage durations."""
    durations = enriched.select(F.inline(F.array(*[
        F.struct(F.lit(stage).alias("stage"), seconds_between(F.col(a), F.col(b)).alias("seconds"))
        for stage, (a, b) in LATENCY_STAGES.items()])))
    moments = durations.groupBy("stage").agg(
        F.count("seconds").alias("rows"), F.avg("seconds").alias("mean_seconds"),
        F.min("seconds").alias("min_seconds"), F.max("seconds").alias("max_seconds"))
    pct = (exact_percentiles(durations, "stage", "seconds", [0.5, 0.95])
           .groupBy("stage").agg(F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("p50_seconds"),
                                 F.max(F.when(F.col("q") == 0.95, F.col("value"))).alias("p95_seconds")))
    return moments.join(pct, "stage", "left").select(
        "stage", "rows", "mean_seconds", "p50_seconds", "p95_seconds", "min_seconds", "max_seconds")


def latency_percentiles_approx(model_calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile latency per endpoint and task (rank error <= 1/accuracy)."""
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return (model_calls.filter(F.col("latency_ms").isNotNull()).groupBy("endpoint", "task")
            .agg(F.count("*").alias("requests"), q.alias("_q"), F.max("latency_ms").alias("max_ms"))
            .select("endpoint", "task", "requests",
                    *[F.col("_q")[i].cast("long").alias(name)
                      for i, name in enumerate(("p50_ms", "p90_ms", "p99_ms"))],
                    F.col("max_ms").cast("long").alias("max_ms")))


def duration_by_language(model_calls: DataFrame) -> DataFrame:
    """Mean audio duration, mean latency and real-time factor per detected language."""
    both = F.col("latency_ms").isNotNull() & F.col("audio_seconds").isNotNull()
    return (model_calls.filter((F.col("task") == "transcribe") & (F.col("status_code") == 200))
            .groupBy("detected_language").agg(
                F.count("*").alias("calls"),
                F.avg("audio_seconds").alias("mean_audio_seconds"),
                F.avg("latency_ms").cast("double").alias("mean_latency_ms"),
                F.sum(F.when(both, F.col("latency_ms") / 1000.0)).alias("_busy"),
                F.sum(F.when(both, F.col("audio_seconds"))).alias("_audio"))
            .select("detected_language", "calls", "mean_audio_seconds", "mean_latency_ms",
                    F.when(F.col("_audio") != 0, F.col("_busy") / F.col("_audio"))
                    .cast("double").alias("realtime_factor")))


def retry_hotspots(model_calls: DataFrame, k: int = 20) -> DataFrame:
    """The k recordings with most failed requests, ranked from 1."""
    per_path = (model_calls.groupBy("path").agg(
        F.count("*").alias("calls"), F.count_if(failed()).alias("failures"),
        F.count_distinct("task").alias("tasks"),
        F.min("requested_at").alias("first_request"), F.max("requested_at").alias("last_request"))
        .filter(F.col("failures") > 0))
    order = [F.desc("failures"), F.col("path").asc_nulls_first()]
    top = per_path.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "path", "calls",
                      "failures", "tasks", "first_request", "last_request")


def parse_entity_replies(model_calls: DataFrame) -> DataFrame:
    """Entity structs parsed from logged successful entity replies."""
    parsed = parse_entities(F.col("reply"))
    return (model_calls.filter((F.col("task") == "entities") & (F.col("status_code") == 200))
            .select("call_id", "path", parsed.alias("entities"))
            .withColumn("parsed", entities_parsed(F.col("entities"))))


QUALITY_RULES = ("null_text", "invalid_sentiment", "invalid_topic", "no_entities",
                 "missing_file_metadata", "duplicate_path", "clock_skew")


def quality_violations(detail: DataFrame) -> DataFrame:
    """Detail rows breaking each data-quality rule, and their share of all rows.

    One pass: a per-path aggregation (partial, so a hot path is combined before
    the shuffle) counts copies and rule hits, then one global sum gives every rule.
    """
    all_null = F.lit(True)
    for label in ENTITY_LABELS:
        all_null = all_null & F.col(f"entities_{label}").isNull()
    row_rules = {
        "null_text": F.col("transcription_length").isNull(),
        "invalid_sentiment": ~F.coalesce(F.col("sentiment").isin(list(SENTIMENTS)), F.lit(False)),
        "invalid_topic": ~F.coalesce(F.col("topic").isin(list(TOPICS)), F.lit(False)),
        "no_entities": all_null,
        "missing_file_metadata": F.col("file_size_bytes").isNull(),
        "clock_skew": (F.col("_transcribed_at") < F.col("_ingested_at"))
                      | (F.col("_analyzed_at") < F.col("_transcribed_at")),
    }
    per_path = detail.groupBy("path").agg(
        F.count("*").alias("copies"), *[F.count_if(rule).alias(name) for name, rule in row_rules.items()])
    totals = per_path.agg(
        F.sum("copies").alias("_total"),
        F.sum(F.when(F.col("copies") > 1, F.col("copies"))).alias("duplicate_path"),
        *[F.sum(name).alias(name) for name in row_rules])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"),
                 F.coalesce(F.col(rule), F.lit(0)).cast("long").alias("violations"),
                 F.try_divide(F.coalesce(F.col(rule), F.lit(0)), F.col("_total")).cast("double").alias("share"))
        for rule in QUALITY_RULES])))


def _sql_failed(status: str = "status_code") -> str:
    return f"coalesce({status} <> 200, true)"


TRANSCRIPT_TEXT_METRICS_SQL = r"""
SELECT path, _transcribed_at, length(transcription_text)::INTEGER AS transcription_length,
       (1 + length(regexp_extract_all(trim(transcription_text, ' '), '[ \t\n\v\f\r]+')))::INTEGER
         AS transcription_word_count
FROM transcripts
"""

PENDING_TRANSCRIPTIONS_SQL = "WITH bronze AS (" + BACKFILL_BRONZE_SQL + r"""),
f0 AS (SELECT path, error, row_number() OVER (PARTITION BY path ORDER BY requested_at DESC, call_id DESC) AS rn,
              count(*) OVER (PARTITION BY path) AS failed_attempts
       FROM model_calls WHERE task = 'transcribe' AND """ + _sql_failed() + r"""),
fails AS (SELECT path, failed_attempts, error AS last_error FROM f0 WHERE rn = 1)
SELECT b.path, b.file_size_bytes, b._ingested_at, coalesce(f.failed_attempts, 0)::BIGINT AS failed_attempts,
       f.last_error
FROM bronze b LEFT JOIN fails f USING (path)
WHERE b.file_size_bytes > 0
  AND NOT EXISTS (SELECT 1 FROM transcripts t WHERE t.path = b.path AND t.transcription_text IS NOT NULL)
"""

FORMAT_DISTRIBUTION_SQL = r"""
WITH pairs AS (SELECT DISTINCT file_extension, path, file_size_bytes FROM transcripts),
bytes AS (SELECT file_extension, sum(file_size_bytes) AS total_bytes FROM pairs GROUP BY file_extension)
SELECT t.file_extension, count(*) AS transcript_rows, count(DISTINCT t.path) AS files,
       any_value(b.total_bytes)::BIGINT AS total_bytes,
       count(DISTINCT t.path) / (SELECT count(DISTINCT path) FROM transcripts)::DOUBLE AS share
FROM transcripts t JOIN bytes b ON t.file_extension IS NOT DISTINCT FROM b.file_extension
GROUP BY t.file_extension ORDER BY files DESC, t.file_extension NULLS FIRST
"""


def _duplicate_sql(table: str, columns: str) -> str:
    return (f"SELECT '{table}' AS table_name, path, count(*) AS copies, "
            f"count(DISTINCT row({columns})) = 1 AS identical FROM {table} GROUP BY path HAVING count(*) > 1")


_TRANSCRIPT_COLUMNS_SQL = ("path, file_name, file_extension, file_size_bytes, modificationTime, "
                           "transcription_text, _transcribed_at, _ingested_at, _ingested_date")
_ENRICHED_COLUMNS_SQL = ("path, file_name, file_extension, transcription_text, _ingested_date, _ingested_at, "
                         "_transcribed_at, sentiment, summary, entities, topic, translation_it, "
                         "_analyzed_at, _nlp_model")

DUPLICATE_PATHS_SQL = "\nUNION ALL\n".join([
    _duplicate_sql("transcripts", _TRANSCRIPT_COLUMNS_SQL),
    _duplicate_sql("nlp_task", _ENRICHED_COLUMNS_SQL),
    _duplicate_sql("nlp_prompt", _ENRICHED_COLUMNS_SQL)])

ENRICHMENT_BACKLOG_SQL = r"""
WITH cand AS (SELECT path, max(_transcribed_at) AS _transcribed_at FROM transcripts
              WHERE trim(transcription_text, ' ') <> '' GROUP BY path)
SELECT 'nlp_task' AS source_table, path, _transcribed_at FROM cand
WHERE path NOT IN (SELECT path FROM nlp_task)
UNION ALL
SELECT 'nlp_prompt', path, _transcribed_at FROM cand WHERE path NOT IN (SELECT path FROM nlp_prompt)
"""

INFERENCE_USAGE_SQL = r"""
SELECT endpoint, CAST(requested_at AS DATE) AS request_date, count(*) AS requests,
       count(*) FILTER (WHERE """ + _sql_failed() + r""") AS failures,
       sum(input_tokens)::BIGINT AS input_tokens, sum(output_tokens)::BIGINT AS output_tokens,
       sum(audio_seconds)::DOUBLE AS audio_seconds
FROM model_calls GROUP BY endpoint, CAST(requested_at AS DATE)
"""

TRANSCRIPTION_ERRORS_SQL = r"""
WITH per AS (SELECT task, status_code, count(*) AS calls FROM model_calls GROUP BY task, status_code)
SELECT task, status_code, calls, calls / sum(calls) OVER (PARTITION BY task)::DOUBLE AS share,
       sum(CASE WHEN status_code = 200 THEN calls ELSE 0 END) OVER (PARTITION BY task)
         / sum(calls) OVER (PARTITION BY task)::DOUBLE AS task_success_rate
FROM per ORDER BY task NULLS FIRST, status_code NULLS FIRST
"""

PROCESSING_LATENCY_SQL = r"""
WITH d AS (
  SELECT 'transcription' AS stage, (epoch_us(_transcribed_at) - epoch_us(_ingested_at)) / 1e6 AS s FROM nlp_prompt
  UNION ALL SELECT 'enrichment', (epoch_us(_analyzed_at) - epoch_us(_transcribed_at)) / 1e6 FROM nlp_prompt
  UNION ALL SELECT 'end_to_end', (epoch_us(_analyzed_at) - epoch_us(_ingested_at)) / 1e6 FROM nlp_prompt)
SELECT stage, count(s) AS rows, avg(s) AS mean_seconds, quantile_cont(s, 0.5) AS p50_seconds,
       quantile_cont(s, 0.95) AS p95_seconds, min(s) AS min_seconds, max(s) AS max_seconds
FROM d GROUP BY stage
"""

DURATION_BY_LANGUAGE_SQL = r"""
SELECT detected_language, count(*) AS calls, avg(audio_seconds) AS mean_audio_seconds,
       avg(latency_ms)::DOUBLE AS mean_latency_ms,
       CASE WHEN sum(audio_seconds) FILTER (WHERE latency_ms IS NOT NULL AND audio_seconds IS NOT NULL) <> 0
            THEN sum(latency_ms / 1000.0) FILTER (WHERE latency_ms IS NOT NULL AND audio_seconds IS NOT NULL)
                 / sum(audio_seconds) FILTER (WHERE latency_ms IS NOT NULL AND audio_seconds IS NOT NULL)
       END::DOUBLE AS realtime_factor
FROM model_calls WHERE task = 'transcribe' AND status_code = 200 GROUP BY detected_language
"""

RETRY_HOTSPOTS_SQL = r"""
SELECT row_number() OVER (ORDER BY failures DESC, path NULLS FIRST)::INTEGER AS rank, *
FROM (SELECT path, count(*) AS calls, count(*) FILTER (WHERE """ + _sql_failed() + r""") AS failures,
             count(DISTINCT task) AS tasks, min(requested_at) AS first_request, max(requested_at) AS last_request
      FROM model_calls GROUP BY path)
WHERE failures > 0 ORDER BY failures DESC, path NULLS FIRST LIMIT 20
"""

QUALITY_VIOLATIONS_SQL = WITH_DETAIL + r""",
dup AS (SELECT coalesce(sum(c), 0)::BIGINT AS v FROM (SELECT count(*) AS c FROM detail GROUP BY path HAVING count(*) > 1)),
n AS (SELECT count(*) AS total FROM detail),
r AS (
  SELECT 'null_text' AS rule, count(*) FILTER (WHERE transcription_text IS NULL) AS violations FROM detail
  UNION ALL SELECT 'invalid_sentiment', count(*) FILTER (WHERE coalesce(sentiment NOT IN ('positive', 'negative', 'neutral', 'mixed'), true)) FROM detail
  UNION ALL SELECT 'invalid_topic', count(*) FILTER (WHERE coalesce(topic NOT IN ('financial', 'legal', 'medical', 'operational', 'general'), true)) FROM detail
  UNION ALL SELECT 'no_entities', count(*) FILTER (WHERE entities_person IS NULL AND entities_organization IS NULL AND entities_location IS NULL AND entities_date IS NULL AND entities_amount IS NULL) FROM detail
  UNION ALL SELECT 'missing_file_metadata', count(*) FILTER (WHERE file_size_bytes IS NULL) FROM detail
  UNION ALL SELECT 'duplicate_path', (SELECT v FROM dup)
  UNION ALL SELECT 'clock_skew', count(*) FILTER (WHERE _transcribed_at < _ingested_at OR _analyzed_at < _transcribed_at) FROM detail)
SELECT rule, violations, CASE WHEN (SELECT total FROM n) > 0 THEN violations / (SELECT total FROM n)::DOUBLE END AS share
FROM r
"""

