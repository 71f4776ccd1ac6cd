"""Gold tables that take in new rows only, and runs that make up for one that stopped."""

import os

import pytest
from pyspark.sql import functions as F

from callscope.operators.inference import CallPolicy, FunctionBackend
from callscope.plans import pipeline
from callscope.sources.tables import read_table, table_path, work_root
from tests.oracle import assert_same_rows, spark_rows


def stored_files(root, name):
    base = table_path(root, name).removeprefix("file:")
    return {os.path.relpath(os.path.join(at, f), base) for at, _, names in os.walk(base) for f in names
            if f.endswith(".parquet")}


@pytest.mark.parametrize("since", ["2026-06-15 12:00:00", "2026-06-29 00:00:00", "2020-01-01 00:00:00", "2030-01-01 00:00:00"])
def test_update_equals_a_full_refresh(spark, odd, since):
    updated, full = work_root(spark, "updated"), work_root(spark, "full")
    got = pipeline.update_gold_layer(spark, odd, since, out_root=updated).collect()
    pipeline.refresh_gold_layer(spark, odd, out_root=full)
    for name in pipeline.GOLD_TABLES:
        assert_same_rows(spark_rows(read_table(spark, updated, name)), spark_rows(read_table(spark, full, name)))
    enriched, transcripts = read_table(spark, odd, "nlp_prompt"), read_table(spark, odd, "transcripts")
    moment = F.lit(since).cast("timestamp")
    late = {r.path for r in transcripts.filter(F.col("_transcribed_at") >= moment).collect()}
    want = {r._ingested_date for r in enriched.withColumn("new", F.col("_analyzed_at") >= moment).collect()
            if r.new or r.path in late}
    assert {r._ingested_date for r in got if r.rewritten} == want
    assert not {r._ingested_date for r in got if not r.rewritten} & want
    before = {name: stored_files(updated, name) for name in pipeline.GOLD_TABLES}
    again = pipeline.update_gold_layer(spark, odd, "2030-01-01 00:00:00", out_root=updated)
    assert again.filter("rewritten").count() == 0
    assert before == {name: stored_files(updated, name) for name in pipeline.GOLD_TABLES}


def test_untouched_dates_keep_their_files(spark, sf0001):
    out = work_root(spark, "gold")
    since = "2026-06-15 12:00:00"
    pipeline.update_gold_layer(spark, sf0001, "2030-01-01 00:00:00", out_root=out)
    before = stored_files(out, pipeline.GOLD_TABLES[0])
    dates = {str(r._ingested_date) for r in pipeline.update_gold_layer(spark, sf0001, since, out_root=out)
             .filter("rewritten").collect()}
    kept = before & stored_files(out, pipeline.GOLD_TABLES[0])
    assert dates and kept == {f for f in before if f.split("/")[0].partition("=")[2] not in dates}


SPEECH = FunctionBackend("bytes", lambda: lambda blob: f"Thanks, {len(blob)} bytes.")
CHAT = FunctionBackend("chat", lambda: lambda prompt: "neutral")


def test_a_stopped_run_is_made_up_for(spark, sf0001, monkeypatch):
    out = work_root(spark, "run")
    root = work_root(spark, "landing")
    files = read_table(spark, sf0001, "audio_files")
    cut = files.agg(F.percentile_approx(F.unix_micros("arrived_at"), 0.5)).first()[0]
    files.filter(F.unix_micros("arrived_at") <= cut).write.parquet(table_path(root, "audio_files"))

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(pipeline, "evaluate", stop)
        with pytest.raises(KeyboardInterrupt):
            pipeline.incremental_run(spark, root, SPEECH, CHAT, out_root=out)

    def scored():
        history = read_table(spark, out, "eval_history").filter("metric = 'topic_non_empty'")
        return {r.source_table: r.n for r in history.groupBy("source_table").agg(F.sum("n_scored").alias("n")).collect()}

    def run():
        return {r.table_name: r.added_rows for r in pipeline.incremental_run(spark, root, SPEECH, CHAT, out_root=out)
                .collect()}

    assert run()["eval_history"] > 0
    rows = read_table(spark, out, "nlp_prompt").count()
    assert scored() == {"nlp_task": rows, "nlp_prompt": rows}
    assert set(run().values()) == {0}
    files.filter(F.unix_micros("arrived_at") > cut).write.mode("append").parquet(table_path(root, "audio_files"))
    assert run()["nlp_prompt"] > 0
    rows = read_table(spark, out, "nlp_prompt").count()
    assert scored() == {"nlp_task": rows, "nlp_prompt": rows}
    full = work_root(spark, "full")
    pipeline.refresh_gold(spark, out, full)
    for name in pipeline.GOLD_TABLES:
        assert_same_rows(spark_rows(read_table(spark, out, name)), spark_rows(read_table(spark, full, name)))


def test_the_first_landing_is_taken_whatever_file_lists_it(spark):
    root = work_root(spark, "landing")
    rows = [("/calls/a.wav", "2026-01-02", b"late", "2026-01-02"), ("/calls/a.wav", "2026-01-01", b"early", "2026-01-01"),
            ("/calls/b.wav", "2026-01-03", b"other", "2026-01-03")]
    for path, modified, content, arrived in rows:
        one = spark.createDataFrame([(path, modified, len(content), content, arrived)],
                                    "path string, modificationTime string, length long, content binary, arrived_at string")
        one.selectExpr(
            "path", "cast(modificationTime AS timestamp) AS modificationTime", "length", "content",
            "cast(arrived_at AS timestamp) AS arrived_at").coalesce(1).write.mode("append").parquet(
            table_path(root, "audio_files"))
    bronze = pipeline.ingest_audio_bronze(spark, root, files_per_batch=1)
    assert sorted((r.path, bytes(r.content)) for r in bronze.collect()) == [
        ("/calls/a.wav", b"early"), ("/calls/b.wav", b"other")]


def test_failed_calls_are_not_repeated_after_a_bronze_rebuild(spark, sf0001):
    def broken():
        def transcribe(blob):
            raise TimeoutError("speech endpoint timed out")
        return transcribe

    out = work_root(spark, "run")
    policy = CallPolicy(max_retries=0, backoff_seconds=0.0, capture_errors=True)
    first = pipeline.transcribe_audio(spark, sf0001, FunctionBackend("broken", broken), out, policy).count()
    pipeline.backfill_bronze(spark, sf0001, out_root=out)
    again = pipeline.transcribe_stage(spark, out, SPEECH)
    assert again.count() == again.select("path").distinct().count() == first
