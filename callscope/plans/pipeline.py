"""Jobs that write tables: backfill, the incremental stages, gold refresh and evaluation runs.

Inputs are read from ``root``; outputs go to ``out_root``, which defaults to a
fresh folder under the session's checkpoint folder (``spark.checkpoint.dir``),
so a job never writes into its input.  Writing a table and reading it back also
cuts the lineage between stages.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.operators import enrich, evaluation as ev, gold, ingest, labelling, term_index, translation
from callscope.operators.inference import Backend, CallPolicy
from callscope.schemas import EVAL_HISTORY, SENTIMENTS, TABLES, TOPICS, check_source
from callscope.sources.landing import landing_listing, landing_stream, many_files_a_task, open_landed
from callscope.sources.tables import (keep, path_exists, read_files, read_table, stream_table, table_path,
                                      with_row_keys, work_root, write_table)
from callscope.streaming import stages

# Files that a stream takes in at a time, which bounds the work a failure repeats.
FILES_PER_BATCH = 1000
# Files of a landing folder that are read at a time. Each holds a single recording, so there are many more of them.
LANDED_FILES_PER_BATCH = 50_000
GOLD_TABLES = ("gold_audio_sentiment_analysis", "gold_audio_daily_stats", "gold_audio_sentiment_by_topic")


def _out(spark: SparkSession, out_root: str | None, purpose: str) -> str:
    return out_root or work_root(spark, purpose)


def _settings(out_root: str) -> stages.StreamSettings:
    return stages.StreamSettings(checkpoint_root=f"{out_root.rstrip('/')}/_checkpoints")


# Batch loads and the gold layer.

def backfill_bronze(spark: SparkSession, root: str, case_insensitive: bool = False,
                    out_root: str | None = None, cluster_by_date: bool = False) -> DataFrame:
    """Load the whole landing listing into bronze in one batch, replacing the table.

    Which rows to leave out is decided on the listing without the audio bytes, which then
    go from the scan to the table; each task writes one file per ingest date it holds.
    ``cluster_by_date`` shuffles them by date for fewer, larger files, which suits a
    one-off backfill of a long period.
    """
    out_root = _out(spark, out_root, "bronze")
    files = ingest.keep_audio_names(with_row_keys(read_table(spark, root, "audio_files")),
                                    case_insensitive=case_insensitive)
    skip = keep(ingest.rows_to_skip(files.drop("content")), "skip")
    rows = ingest.bronze_records(files.join(skip, ["source_file", "source_row"], "left_anti"))
    write_table(rows, out_root, "bronze_audio_files_raw", partition_by="_ingested_date",
                rebalance=cluster_by_date)
    return read_table(spark, out_root, "bronze_audio_files_raw")


def refresh_gold(spark: SparkSession, silver_root: str, out_root: str,
                 source: str = "nlp_prompt") -> DataFrame:
    """Rebuild the three gold tables from the silver tables and return their row counts.

    The detail table is written first and the aggregates read it back, so the join
    runs once.  Each write replaces the previous version of its table.
    """
    check_source(source)
    write_gold(spark, read_table(spark, silver_root, source), read_table(spark, silver_root, "transcripts"), out_root)
    counts = [read_table(spark, out_root, name).agg(F.count("*").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in GOLD_TABLES]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def write_gold(spark: SparkSession, enriched: DataFrame, transcripts: DataFrame, out_root: str) -> None:
    """Write all three gold tables from these rows; the aggregates read the stored detail back."""
    detail = gold.gold_detail(enriched, transcripts)
    write_table(detail, out_root, GOLD_TABLES[0], partition_by="_ingested_date",
                sort_by=["topic", "sentiment"])
    stored = read_table(spark, out_root, GOLD_TABLES[0])
    write_table(gold.daily_stats(stored), out_root, GOLD_TABLES[1], partition_by="_ingested_date")
    write_table(gold.sentiment_by_topic(stored).coalesce(1), out_root, GOLD_TABLES[2])


def touched_dates(new_rows: DataFrame, enriched: DataFrame, new_transcripts: DataFrame) -> list:
    """Ingest dates whose detail rows change: those of new enrichment rows, and of rows that a new transcript joins."""
    late = enriched.join(new_transcripts.select("path").distinct(), "path", "left_semi")
    dates = new_rows.select("_ingested_date").unionByName(late.select("_ingested_date")).distinct()
    return [row[0] for row in dates.collect()]


def on_dates(dates: list) -> Column:
    """Rows of the given ingest dates, None included, as a filter that prunes date partitions."""
    known = F.col("_ingested_date").isin([d for d in dates if d is not None])
    return (F.coalesce(known, F.lit(False)) | F.col("_ingested_date").isNull()) if None in dates else known


def update_gold(spark: SparkSession, silver_root: str, out_root: str, source: str, new_rows: Column,
                new_transcripts: Column) -> list:
    """Brings the stored gold tables up to date and returns the ingest dates that it rewrote.

    The two conditions tell which rows of ``source`` and of the transcripts the stored tables
    don't know yet. Files of all other dates stay as they are. The pivot is small and comes
    from the daily statistics.
    """
    enriched, transcripts = read_table(spark, silver_root, source), read_table(spark, silver_root, "transcripts")
    dates = touched_dates(enriched.filter(new_rows), enriched, transcripts.filter(new_transcripts))
    if not dates:
        return []
    detail = gold.gold_detail(enriched.filter(on_dates(dates)), transcripts)
    write_table(detail, out_root, GOLD_TABLES[0], partition_by="_ingested_date", sort_by=["topic", "sentiment"],
                replace_partitions=True)
    stored = read_table(spark, out_root, GOLD_TABLES[0]).filter(on_dates(dates))
    write_table(gold.daily_stats(stored), out_root, GOLD_TABLES[1], partition_by="_ingested_date",
                replace_partitions=True)
    pivot = gold.pivot_from_daily(read_table(spark, out_root, GOLD_TABLES[1]))
    write_table(pivot.coalesce(1), out_root, GOLD_TABLES[2])
    return dates


def update_gold_layer(spark: SparkSession, root: str, since: dt.datetime | str = "2026-06-15 12:00:00",
                      source: str = "nlp_prompt", out_root: str | None = None) -> DataFrame:
    """Add the rows analysed or transcribed from ``since`` (UTC) on to the stored gold tables.

    Gold tables that don't exist yet are first built from the earlier rows. Returns the daily
    statistics after the update, with ``rewritten`` true for the ingest dates that changed.
    """
    check_source(source)
    out_root = _out(spark, out_root, "gold")
    moment = F.to_timestamp(F.lit(f"{since}Z" if isinstance(since, str) else since))
    new_rows = F.coalesce(F.col("_analyzed_at") >= moment, F.lit(True))
    new_transcripts = F.coalesce(F.col("_transcribed_at") >= moment, F.lit(True))
    if not path_exists(spark, table_path(out_root, GOLD_TABLES[0])):
        write_gold(spark, read_table(spark, root, source).filter(~new_rows),
                   read_table(spark, root, "transcripts").filter(~new_transcripts), out_root)
    dates = update_gold(spark, root, out_root, source, new_rows, new_transcripts)
    return read_table(spark, out_root, GOLD_TABLES[1]).withColumn("rewritten", on_dates(dates) if dates else F.lit(False))


def refresh_gold_layer(spark: SparkSession, root: str, source: str = "nlp_prompt",
                       out_root: str | None = None) -> DataFrame:
    """Rebuild detail, daily stats and pivot from the silver tables under ``root``."""
    check_source(source)
    return refresh_gold(spark, root, _out(spark, out_root, "gold"), source)


def build_gold_detail(spark: SparkSession, root: str, source: str = "nlp_prompt",
                      out_root: str | None = None) -> DataFrame:
    """Write the 22-column detail table, partitioned by ingest date, and return it."""
    check_source(source)
    out_root = _out(spark, out_root, "gold")
    detail = gold.gold_detail(read_table(spark, root, source), read_table(spark, root, "transcripts"))
    write_table(detail, out_root, GOLD_TABLES[0], partition_by="_ingested_date",
                sort_by=["topic", "sentiment"])
    return read_table(spark, out_root, GOLD_TABLES[0])


def build_daily_stats(spark: SparkSession, root: str, source: str = "nlp_prompt",
                      out_root: str | None = None) -> DataFrame:
    """Write the daily statistics per ingest date, topic and sentiment, and return them in that order."""
    check_source(source)
    out_root = _out(spark, out_root, "gold")
    detail = gold.gold_detail(read_table(spark, root, source), read_table(spark, root, "transcripts"))
    write_table(gold.daily_stats(detail), out_root, GOLD_TABLES[1], partition_by="_ingested_date")
    return read_table(spark, out_root, GOLD_TABLES[1]).orderBy(
        *[F.col(key).asc_nulls_first() for key in gold.DAILY_KEYS])


def build_sentiment_by_topic(spark: SparkSession, root: str, source: str = "nlp_prompt",
                             out_root: str | None = None) -> DataFrame:
    """Write the sentiment mix of each topic, and return it by topic."""
    check_source(source)
    out_root = _out(spark, out_root, "gold")
    detail = gold.gold_detail(read_table(spark, root, source), read_table(spark, root, "transcripts"))
    write_table(gold.sentiment_by_topic(detail), out_root, GOLD_TABLES[2])
    return read_table(spark, out_root, GOLD_TABLES[2]).orderBy(F.col("topic").asc_nulls_first())


# Learned from logged replies and labels.

def learn_translations(spark: SparkSession, root: str, rounds: int = 5, out_root: str | None = None) -> DataFrame:
    """Learn which words each transcript word becomes in logged translations, and store them as ``word_translations``."""
    out_root = _out(spark, out_root, "translations")
    texts = translation.translated_texts(read_table(spark, root, "transcripts"), read_table(spark, root, "reply_log"))
    write_table(translation.learn_words(texts, rounds), out_root, "word_translations")
    return read_table(spark, out_root, "word_translations")


def learn_labels(spark: SparkSession, root: str, topics: Sequence[str] = TOPICS,
                 sentiments: Sequence[str] = SENTIMENTS, out_root: str | None = None) -> DataFrame:
    """Learn topic and sentiment from the labels of the prompt path and label every non-blank transcript.

    Stores the classifiers as ``label_models/topic`` and ``label_models/sentiment`` (Spark ML pipelines) and, as
    ``label_agreement``, how often they agree with the given labels of texts that they never saw.
    """
    out_root = _out(spark, out_root, "labels")
    enriched = read_table(spark, root, "nlp_prompt")
    rows = enrich.nonblank_transcripts(read_table(spark, root, "transcripts")).select(
        "path", "_transcribed_at", "transcription_text")
    measured = None
    for kind, labels in (("topic", topics), ("sentiment", sentiments)):
        known = keep(labelling.examples(enriched, kind, labels), "examples")
        model = labelling.learn_labels(known)
        if model is not None:
            model.write().overwrite().save(f"{out_root.rstrip('/')}/label_models/{kind}")
        rows = labelling.label_texts(rows, model, kind)
        agreement = labelling.agreement(known, model, kind)
        measured = agreement if measured is None else measured.unionByName(agreement)
    write_table(measured.coalesce(1), out_root, "label_agreement")
    return rows.select("path", "_transcribed_at", "topic", "sentiment", labelling.is_held_out().alias("held_out"))


def update_term_index(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Take the transcripts under ``root`` that were stored since the last update into the inverted index.

    Files of the table that an update has read are noted as ``term_index_files``. After a failure in between, the index
    is built anew.
    """
    out_root = _out(spark, out_root, "index")
    rows = with_row_keys(read_table(spark, root, "transcripts"))
    files, index = table_path(out_root, "term_index_files"), table_path(out_root, "term_index")
    present = keep(rows.select("source_file").distinct(), "files")
    known = spark.read.parquet(files) if path_exists(spark, files) else None
    fresh = present if known is None else keep(present.join(known.filter("done"), "source_file", "left_anti"), "files")
    if known is not None and known.filter("NOT done").join(known.filter("done"), "source_file", "left_anti").count():
        known, fresh = None, present
    if fresh.isEmpty():
        return read_table(spark, out_root, "term_index")
    new = rows.join(fresh, "source_file", "left_semi").drop("source_file", "source_row")
    earlier = None if known is None else rows.join(fresh, "source_file", "left_anti").drop("source_file", "source_row")
    mode = "overwrite" if known is None else "append"
    fresh.withColumn("done", F.lit(False)).write.mode(mode).parquet(files)
    write_table(term_index.new_entries(new, earlier), out_root, "term_index", "bucket", ["term"], mode=mode)
    fresh.withColumn("done", F.lit(True)).write.mode("append").parquet(files)
    return read_table(spark, out_root, "term_index")


# Evaluation runs.

def append_eval_run(spark: SparkSession, metrics: DataFrame, history_root: str, run_name: str,
                    source: str, prior_history: DataFrame | None = None,
                    clock: Column | None = None) -> DataFrame:
    """Append one run's metric rows to ``eval_history`` under ``history_root``; return those rows."""
    target = table_path(history_root, "eval_history")
    history = prior_history
    if path_exists(spark, target):
        stored = read_table(spark, history_root, "eval_history")
        history = stored if history is None else history.unionByName(stored)
    if history is None:
        history = spark.createDataFrame([], EVAL_HISTORY)
    run_id = ev.next_run_id(history)
    # The metrics (and any judge calls behind them) are evaluated once, by this write.
    ev.new_run_rows(metrics, run_id, run_name, source, clock).write.mode("append").parquet(target)
    return read_table(spark, history_root, "eval_history").filter(F.col("run_id") == F.lit(run_id))


def eval_history_append(spark: SparkSession, root: str, run_name: str = "manual",
                        source: str = "nlp_prompt", out_root: str | None = None) -> DataFrame:
    """Score ``source`` with the rule checks and log the run.

    Earlier runs are read from ``root``'s history; the new rows are appended to the
    history under ``out_root`` (which may be ``root`` itself when it is writable).
    """
    check_source(source)
    out_root = _out(spark, out_root, "eval")
    prior = (read_table(spark, root, "eval_history")
             if out_root != root and path_exists(spark, table_path(root, "eval_history")) else None)
    metrics = ev.rule_quality_metrics(read_table(spark, root, source))
    return append_eval_run(spark, metrics, out_root, run_name, source, prior)


def evaluate(spark: SparkSession, silver_root: str, history_root: str, judge_backend: Backend | None,
             run_name: str = "evaluation", n: int | None = None,
             policy: CallPolicy = CallPolicy(capture_errors=True),
             prior_history: DataFrame | None = None,
             after: dict[str, dt.datetime | None] | None = None) -> DataFrame:
    """Score both enrichments with rule checks and judges, log a run for each, compare them.

    With ``after``, only rows analysed later than the time given for their table are scored.

    Without ``n`` every non-blank row is scored; with ``n`` the keyed sample of n
    rows of each table, which covers the same recordings in both.
    """
    run_ids = {}
    history = prior_history
    for source in ("nlp_task", "nlp_prompt"):
        table = read_table(spark, silver_root, source)
        if after and after.get(source):
            table = table.filter(F.col("_analyzed_at") > F.lit(after[source]))
        rows = table if n is None else ev.eval_sample(table, n)
        records = ev.eval_records(rows)
        metrics = ev.pass_rates(ev.rule_verdicts(records), ev.RULE_METRICS)
        if judge_backend is not None:
            verdicts = None
            for metric in ev.JUDGES:
                v = ev.judge(records, metric, judge_backend, policy)
                verdicts = v if verdicts is None else verdicts.unionByName(v)
            metrics = metrics.unionByName(ev.judge_metrics(verdicts).select("metric", "value", "n_scored"))
        logged = append_eval_run(spark, metrics, history_root, f"{run_name}:{source}", source, history)
        run_ids[source] = logged.select("run_id").first()[0]
    stored = read_table(spark, history_root, "eval_history")
    return ev.eval_compare(stored, run_ids["nlp_task"], run_ids["nlp_prompt"]).withColumnsRenamed(
        {"value_a": "nlp_task", "value_b": "nlp_prompt"})


def evaluate_enrichments(spark: SparkSession, root: str, judge_backend: Backend | None = None,
                         n: int | None = None, out_root: str | None = None) -> DataFrame:
    """Evaluate both enrichment tables under ``root`` and return the side-by-side comparison."""
    out_root = _out(spark, out_root, "eval")
    prior = read_table(spark, root, "eval_history") if path_exists(
        spark, table_path(root, "eval_history")) and out_root != root else None
    return evaluate(spark, root, out_root, judge_backend, n=n, prior_history=prior)


# Incremental stages.

def ingest_audio_bronze(spark: SparkSession, root: str, out_root: str | None = None,
                        case_insensitive: bool = False, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream new landed files (the ``audio_files`` table under ``root``) into bronze."""
    out_root = _out(spark, out_root, "bronze")
    listing = with_row_keys(stream_table(spark, root, "audio_files").drop("content"))
    stages.run(stages.start_bronze_ingest(
        listing, out_root, _settings(out_root), lambda files: read_files(spark, root, "audio_files", files),
        case_insensitive, files_per_batch))
    return read_table(spark, out_root, "bronze_audio_files_raw")


def ingest_landing_folder(spark: SparkSession, folder: str, out_root: str, case_insensitive: bool = False,
                          files_per_batch: int = LANDED_FILES_PER_BATCH) -> DataFrame:
    """Stream new audio files from a landing folder into bronze."""
    files = landing_stream(spark, folder, case_insensitive=case_insensitive)
    with many_files_a_task(spark):
        stages.run(stages.start_bronze_ingest(landing_listing(files), out_root, _settings(out_root),
                                              lambda names: open_landed(spark, names), case_insensitive,
                                              files_per_batch))
    return read_table(spark, out_root, "bronze_audio_files_raw")


def transcribe_stage(spark: SparkSession, out_root: str, backend: Backend,
                     policy: CallPolicy = CallPolicy(), base64_payload: bool = False,
                     files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Transcribe new bronze rows under ``out_root``: store the call results, then the transcripts."""
    settings = _settings(out_root)
    bronze = with_row_keys(stream_table(spark, out_root, "bronze_audio_files_raw",
                                        max_files_per_trigger=files_per_batch).drop("content"))
    stages.run(stages.start_transcription(bronze, out_root, settings, backend, policy, base64_payload))
    if not path_exists(spark, table_path(out_root, stages.TRANSCRIPTION_RESULTS)):
        return spark.createDataFrame([], TABLES["transcripts"])
    results = stream_table(spark, out_root, stages.TRANSCRIPTION_RESULTS, schema=stages.RESULTS_SCHEMA,
                           max_files_per_trigger=files_per_batch)
    stages.run(stages.start_transcripts(results, out_root, settings))
    return read_table(spark, out_root, "transcripts")


def speech_log(spark: SparkSession, out_root: str) -> DataFrame:
    """Every speech request attempt with its status and error, from the stored call results."""
    return stages.log_from_results(
        read_table(spark, out_root, stages.TRANSCRIPTION_RESULTS, stages.RESULTS_SCHEMA))


def transcribe_audio(spark: SparkSession, root: str, backend: Backend, out_root: str | None = None,
                     policy: CallPolicy = CallPolicy(), base64_payload: bool = False,
                     files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Ingest new files into bronze, then stream bronze through the speech backend into transcripts.

    ``base64_payload`` sends the audio as base64 text (without line breaks) instead of bytes.
    """
    out_root = _out(spark, out_root, "transcribe")
    ingest_audio_bronze(spark, root, out_root, files_per_batch=files_per_batch)
    return transcribe_stage(spark, out_root, backend, policy, base64_payload, files_per_batch)


def enrich_task_path(spark: SparkSession, root: str, out_root: str | None = None,
                     files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the transcripts under ``root`` through the built-in task path."""
    out_root = _out(spark, out_root, "enrich")
    stream = stream_table(spark, root, "transcripts", max_files_per_trigger=files_per_batch)
    stages.run(stages.start_task_enrichment(stream, out_root, _settings(out_root)))
    return read_table(spark, out_root, "nlp_task")


def enrich_prompt_path(spark: SparkSession, root: str, backend: Backend, out_root: str | None = None,
                       policy: CallPolicy = CallPolicy(), files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the transcripts under ``root`` through the five prompts of the prompt path."""
    out_root = _out(spark, out_root, "enrich")
    stream = stream_table(spark, root, "transcripts", max_files_per_trigger=files_per_batch)
    stages.run(stages.start_prompt_enrichment(stream, out_root, _settings(out_root), backend, policy))
    return read_table(spark, out_root, "nlp_prompt")


def incremental_run(spark: SparkSession, root: str, speech_backend: Backend, chat_backend: Backend,
                    judge_backend: Backend | None = None, out_root: str | None = None,
                    gold_source: str = "nlp_prompt", eval_sample_size: int | None = None,
                    policy: CallPolicy = CallPolicy(), landing_folder: str | None = None,
                    case_insensitive: bool = False, files_per_batch: int = FILES_PER_BATCH,
                    landed_files_per_batch: int = LANDED_FILES_PER_BATCH) -> DataFrame:
    """One ordered run: new files to bronze, transcripts, both enrichments, gold and evaluation.

    New files come from the ``audio_files`` listing under ``root``, or from
    ``landing_folder`` when given.  Returns one row per table with its row count
    after the run and the rows this run added (for gold tables the change in size).
    Running again with no new files adds no rows.  Stored marks tell up to when rows
    went into gold and into an evaluation.  So each row is evaluated once, only the
    ingest dates of new rows are rewritten in gold, and a run that stopped half-way is
    made up for by the next.
    """
    check_source(gold_source)
    out_root = _out(spark, out_root, "incremental")
    settings = _settings(out_root)
    before = _stored_counts(spark, out_root)
    if landing_folder is None:
        ingest_audio_bronze(spark, root, out_root, case_insensitive, files_per_batch)
    else:
        ingest_landing_folder(spark, landing_folder, out_root, case_insensitive, landed_files_per_batch)
    transcribe_stage(spark, out_root, speech_backend, policy, files_per_batch=files_per_batch)

    def new_transcripts() -> DataFrame:
        return stream_table(spark, out_root, "transcripts", max_files_per_trigger=files_per_batch)

    stages.run(stages.start_task_enrichment(new_transcripts(), out_root, settings))
    stages.run(stages.start_prompt_enrichment(new_transcripts(), out_root, settings, chat_backend, policy))
    newest = {name: read_table(spark, out_root, name).agg(F.max(stamp)).first()[0] for name, stamp in (
        ("transcripts", "_transcribed_at"), ("nlp_task", "_analyzed_at"), ("nlp_prompt", "_analyzed_at"))}
    gold_marks = read_marks(spark, out_root, "gold")
    if gold_source in gold_marks:
        update_gold(spark, out_root, out_root, gold_source, F.col("_analyzed_at") > F.lit(gold_marks[gold_source]),
                    F.col("_transcribed_at") > F.lit(gold_marks["transcripts"]))
    else:
        refresh_gold(spark, out_root, out_root, gold_source)
    write_marks(spark, out_root, "gold", {name: newest[name] for name in (gold_source, "transcripts")})
    enriched = {name: newest[name] for name in ("nlp_task", "nlp_prompt")}
    evaluated = read_marks(spark, out_root, "evaluation")
    if any(stamp is not None and stamp != evaluated.get(name) for name, stamp in enriched.items()):
        evaluate(spark, out_root, out_root, judge_backend, n=eval_sample_size, after=evaluated)
        write_marks(spark, out_root, "evaluation", enriched)
    after = _stored_counts(spark, out_root)
    rows = [(name, count, count - before.get(name, 0)) for name, count in after.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, added_rows bigint")


def read_marks(spark: SparkSession, out_root: str, step: str) -> dict[str, dt.datetime]:
    """Up to when the rows of each table had gone through ``step`` when it last finished."""
    if not path_exists(spark, table_path(out_root, "run_marks")):
        return {}
    marks = read_table(spark, out_root, "run_marks").filter(F.col("step") == step)
    return {row.table_name: row.until for row in marks.groupBy("table_name").agg(
        F.max_by("covered_until", "marked_at").alias("until"), F.max("marked_at").alias("marked_at"))
        .withColumn("latest", F.max("marked_at").over(Window.partitionBy())).filter("marked_at = latest").collect()}


def write_marks(spark: SparkSession, out_root: str, step: str, covered: dict[str, dt.datetime | None]) -> None:
    """Note that ``step`` has finished for all rows up to the times in ``covered``."""
    rows = [(step, name, until) for name, until in covered.items() if until is not None]
    if rows:
        marks = spark.createDataFrame(rows, "step string, table_name string, covered_until timestamp")
        marks.withColumn("marked_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
            table_path(out_root, "run_marks"))


RUN_TABLES = ("bronze_audio_files_raw", stages.TRANSCRIPTION_RESULTS, "transcripts", "nlp_task", "nlp_prompt",
              *GOLD_TABLES, "eval_history")


def _stored_counts(spark: SparkSession, out_root: str) -> dict[str, int]:
    """Row counts of the run's tables that exist under ``out_root`` (Parquet footers only)."""
    schemas = {stages.TRANSCRIPTION_RESULTS: stages.RESULTS_SCHEMA}
    return {name: read_table(spark, out_root, name, schemas.get(name)).count() for name in RUN_TABLES
            if path_exists(spark, table_path(out_root, name))}


# Model-backed single outputs.

def prompt_query(spark: SparkSession, root: str, backend: Backend,
                 instruction: str = enrich.SENTIMENT_INSTRUCTION,
                 policy: CallPolicy = CallPolicy(capture_errors=True)) -> DataFrame:
    """Raw reply of ``instruction`` plus each non-blank transcript under ``root``."""
    return enrich.prompt_query(read_table(spark, root, "transcripts"), instruction, backend, policy)


def prompt_column(spark: SparkSession, root: str, name: str, backend: Backend,
                  policy: CallPolicy = CallPolicy(capture_errors=True)) -> DataFrame:
    """One prompt-path output for each non-blank transcript under ``root``."""
    return enrich.prompt_column(read_table(spark, root, "transcripts"), name, backend, policy)


def judge_records(spark: SparkSession, root: str, metric: str, backend: Backend,
                  source: str = "nlp_prompt", n: int | None = None,
                  policy: CallPolicy = CallPolicy(capture_errors=True)) -> DataFrame:
    """Judge verdicts for ``metric`` on the records of ``source`` (or its sample of n)."""
    table = read_table(spark, root, check_source(source))
    rows = table if n is None else ev.eval_sample(table, n)
    return ev.judge(ev.eval_records(rows), metric, backend, policy)
