"""Incremental stages: reruns add nothing, new input adds rows, streams equal batches."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from callscope.operators import enrich, ingest, monitoring
from callscope.operators.inference import FunctionBackend
from callscope.plans import pipeline
from callscope.schemas import MODEL_CALLS
from callscope.sources.tables import read_table, table_path
from tests.oracle import assert_same_rows, spark_rows


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def _echo_speech():
    return lambda blob: f"{len(blob)} bytes"


SPEECH = FunctionBackend("echo-speech", _echo_speech)


def test_bronze_stream_equals_batch_and_is_idempotent(spark, sf001):
    files = read_table(spark, sf001, "audio_files")
    cut = files.agg(F.percentile_approx(F.unix_micros("arrived_at"), 0.5)).first()[0]
    landing = _fresh("landing-")
    out = _fresh("bronze-")
    target = table_path(landing, "audio_files")
    files.filter(F.unix_micros("arrived_at") <= cut).write.parquet(target)
    first = pipeline.ingest_audio_bronze(spark, landing, out).count()
    files.filter(F.unix_micros("arrived_at") > cut).write.mode("append").parquet(target)
    pipeline.ingest_audio_bronze(spark, landing, out)
    again = pipeline.ingest_audio_bronze(spark, landing, out)
    expected = ingest.backfill_bronze(files)
    assert first < again.count()
    assert_same_rows(spark_rows(again), spark_rows(expected))
    paths = again.groupBy("path").count().filter("count > 1").count()
    assert paths == 0
    assert again.filter(F.col("path").endswith(".WAV")).count() == 0


def test_landing_folder_rules(spark):
    landing = _fresh("landing-")
    out = _fresh("bronze-")

    def put(name, data=b"RIFF0000", age_days=0):
        path = os.path.join(landing, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        tmp = path + ".tmp-part"
        with open(tmp, "wb") as fh:
            fh.write(data)
        os.rename(tmp, path)
        stamp = time.time() - age_days * 86400
        os.utime(path, (stamp, stamp))

    for name in ("a.wav", "c d.mp3", "sub/a.wav", "B.WAV", "n.txt", "_h.wav", ".dot.wav"):
        put(name)
    put("empty.wav", b"")
    rows = pipeline.ingest_landing_folder(spark, landing, out)
    names = sorted(p.rsplit("/", 1)[-1] for p in [r.path for r in rows.collect()])
    assert names == ["a.wav", "a.wav", "c d.mp3"]
    put("old.flac", age_days=30)
    put("a.wav", b"RIFF1111")
    rows = pipeline.ingest_landing_folder(spark, landing, out)
    names = sorted(p.rsplit("/", 1)[-1] for p in [r.path for r in rows.collect()])
    assert names == ["a.wav", "a.wav", "c d.mp3", "old.flac"]
    insensitive = pipeline.ingest_landing_folder(spark, landing, _fresh("bronze-"), case_insensitive=True)
    assert "B.WAV" in {r.path.rsplit("/", 1)[-1] for r in insensitive.collect()}


def test_transcription_stage(spark, sf0001):
    out = _fresh("run-")
    transcripts = pipeline.transcribe_audio(spark, sf0001, SPEECH, out_root=out)
    bronze = read_table(spark, out, "bronze_audio_files_raw")
    kept = bronze.filter(F.col("file_size_bytes") > 0).filter(
        F.lower(F.substring_index("path", ".", -1)).isin("wav", "mp3", "flac", "m4a", "ogg", "mp4"))
    assert transcripts.count() == kept.count()
    assert transcripts.filter(F.col("transcription_text") != F.concat(
        F.col("file_size_bytes").cast("string"), F.lit(" bytes"))).count() == 0
    assert "content" not in transcripts.columns
    again = pipeline.transcribe_audio(spark, sf0001, SPEECH, out_root=out)
    assert again.count() == transcripts.count()
    log = pipeline.speech_log(spark, out)
    assert log.columns == MODEL_CALLS.fieldNames()
    assert log.count() == transcripts.count()
    assert log.filter(F.col("status_code") != 200).count() == 0
    usage = monitoring.inference_usage(log).agg(F.sum("requests"), F.sum("failures")).first()
    assert tuple(usage) == (transcripts.count(), 0)


def test_task_stream_equals_batch(spark, sf001):
    out = _fresh("enrich-")
    streamed = pipeline.enrich_task_path(spark, sf001, out).drop("_analyzed_at")
    batch = enrich.enrich_tasks(read_table(spark, sf001, "transcripts")).drop("_analyzed_at")
    assert_same_rows(spark_rows(streamed), spark_rows(batch))
    again = pipeline.enrich_task_path(spark, sf001, out)
    assert again.count() == batch.count()


def test_backfill_replaces(spark, sf0001):
    out = _fresh("bronze-")
    first = pipeline.backfill_bronze(spark, sf0001, out_root=out).count()
    assert pipeline.backfill_bronze(spark, sf0001, out_root=out).count() == first
    upper = pipeline.backfill_bronze(spark, sf0001, case_insensitive=True, out_root=_fresh("bronze-"))
    assert upper.count() >= first


def test_refresh_gold_counts(spark, sf0001):
    out = _fresh("gold-")
    counts = {r.table_name: r.row_count for r in pipeline.refresh_gold_layer(spark, sf0001, out_root=out).collect()}
    again = {r.table_name: r.row_count for r in pipeline.refresh_gold_layer(spark, sf0001, out_root=out).collect()}
    assert counts == again
    from callscope.plans import reports
    assert counts["gold_audio_sentiment_analysis"] == reports.detail(spark, sf0001).count()
    assert counts["gold_audio_daily_stats"] == pipeline.build_daily_stats(spark, sf0001).count()
    assert counts["gold_audio_sentiment_by_topic"] == pipeline.build_sentiment_by_topic(spark, sf0001).count()
    stored = read_table(spark, out, "gold_audio_sentiment_analysis")
    assert stored.columns == reports.detail(spark, sf0001).columns


def test_failed_speech_calls_are_logged_and_kept(spark, sf0001):
    from callscope.operators.inference import CallPolicy

    def flaky():
        def transcribe(blob):
            if len(blob) % 3 == 0:
                raise TimeoutError("speech endpoint timed out")
            return "ok"
        return transcribe

    out = _fresh("run-")
    policy = CallPolicy(max_retries=1, backoff_seconds=0.0, capture_errors=True)
    transcripts = pipeline.transcribe_audio(spark, sf0001, FunctionBackend("flaky", flaky), out, policy)
    failed = transcripts.filter(F.col("transcription_text").isNull()).count()
    assert failed == transcripts.filter(F.col("file_size_bytes") % 3 == 0).count() > 0
    log = pipeline.speech_log(spark, out)
    assert log.filter(F.col("status_code").isNull()).count() == 2 * failed
    assert log.filter(F.col("retry_of").isNotNull()).count() == failed
    assert log.select("call_id").distinct().count() == log.count()
    errors = {r.status_code: r.calls for r in monitoring.transcription_errors(log).collect()}
    assert errors[None] == 2 * failed


def test_failed_run_resumes_without_duplicates(spark, sf0001):
    import pytest

    from callscope.operators.inference import CallPolicy

    def broken():
        def transcribe(blob):
            if len(blob) % 5 == 0:
                raise ConnectionError("speech endpoint unreachable")
            return "ok"
        return transcribe

    out = _fresh("run-")
    policy = CallPolicy(max_retries=0, backoff_seconds=0.0)
    with pytest.raises(Exception):
        pipeline.transcribe_audio(spark, sf0001, FunctionBackend("broken", broken), out, policy)
    resumed = pipeline.transcribe_audio(spark, sf0001, SPEECH, out, policy)
    bronze = read_table(spark, out, "bronze_audio_files_raw")
    kept = bronze.filter(F.col("file_size_bytes") > 0).filter(
        F.lower(F.substring_index("path", ".", -1)).isin("wav", "mp3", "flac", "m4a", "ogg", "mp4"))
    assert resumed.count() == kept.count()
    assert resumed.groupBy("path").count().filter("count > 1").count() == 0
    assert resumed.filter(F.col("transcription_text") == "ok").count() == 0


def _upper_chat():
    return lambda prompt: prompt.partition("\n\n")[2][:40].upper()


def test_prompt_stream_equals_batch_and_schemas_agree(spark, sf0001):
    chat = FunctionBackend("upper-chat", _upper_chat)
    out = _fresh("enrich-")
    streamed = pipeline.enrich_prompt_path(spark, sf0001, chat, out)
    batch = enrich.enrich_prompts(read_table(spark, sf0001, "transcripts"), chat)
    assert_same_rows(spark_rows(streamed.drop("_analyzed_at")), spark_rows(batch.drop("_analyzed_at")))
    task = enrich.enrich_tasks(read_table(spark, sf0001, "transcripts"))
    assert streamed.schema.simpleString() == task.schema.simpleString()
    assert pipeline.enrich_prompt_path(spark, sf0001, chat, out).count() == batch.count()


def test_rebuilt_bronze_is_not_transcribed_again(spark, sf0001):
    out = _fresh("run-")
    first = pipeline.transcribe_audio(spark, sf0001, SPEECH, out_root=out)
    before = sorted(first.select("path", "_transcribed_at").collect())
    pipeline.backfill_bronze(spark, sf0001, out_root=out)
    again = pipeline.transcribe_stage(spark, out, SPEECH)
    assert sorted(again.select("path", "_transcribed_at").collect()) == before


def test_rows_to_skip_are_later_landings_and_stored_paths(spark):
    import datetime as dt
    day = [dt.datetime(2026, 1, d) for d in range(1, 5)]
    rows = [("/a", day[1], day[1], "f", 0), ("/a", day[0], day[0], "f", 1), ("/a", day[0], day[0], "f", 2),
            ("/b", day[0], day[0], "g", 0), ("/c", day[0], day[0], "g", 1)]
    listing = spark.createDataFrame(rows, "path string, arrived_at timestamp, modificationTime timestamp, "
                                          "source_file string, source_row long")
    stored = spark.createDataFrame([("/b",), ("/x",)], "path string")
    assert sorted(map(tuple, ingest.rows_to_skip(listing).collect())) == [("f", 0), ("f", 2)]
    assert sorted(map(tuple, ingest.rows_to_skip(listing, stored).collect())) == [("f", 0), ("f", 2), ("g", 0)]


def test_backfill_clustered_by_date_has_fewer_files(spark, sf001):
    plain, clustered = _fresh("bronze-"), _fresh("bronze-")
    a = pipeline.backfill_bronze(spark, sf001, out_root=plain)
    b = pipeline.backfill_bronze(spark, sf001, out_root=clustered, cluster_by_date=True)
    assert_same_rows(spark_rows(a), spark_rows(b))

    def files(root):
        return sum(len([f for f in fs if f.endswith(".parquet")]) for _, _, fs in os.walk(root))
    assert files(clustered) <= files(plain)
