"""Tracing, downtime, entity and judged-pair reports on small hand-made inputs."""

import datetime as dt
import hashlib
import random

from callscope.operators import evaluation as ev
from callscope.operators import monitoring as mon
from callscope.operators import questions as qs
from callscope.plans import reports


def at(minutes: float) -> dt.datetime:
    return dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minutes)


def test_recording_status(spark):
    files = spark.createDataFrame(
        [("/a.wav", 3, at(5)), ("/a.wav", 3, at(4)), ("/b.wav", 3, at(1)), ("/c.wav", 0, at(1)), ("/d.txt", 9, at(1))],
        "path string, length long, arrived_at timestamp").selectExpr("*", "arrived_at AS modificationTime", "binary('') AS content")
    transcripts = spark.createDataFrame([("/a.wav", "", at(9)), ("/a.wav", "x", at(8)), ("/b.wav", None, at(2)), ("/old", "x", at(0))],
                                        "path string, transcription_text string, _transcribed_at timestamp")
    tasks = spark.createDataFrame([("/a.wav", at(12)), ("/a.wav", at(11))], "path string, _analyzed_at timestamp")
    got = {r.path: tuple(r)[1:] for r in mon.recording_status(files, transcripts, tasks, tasks.limit(0)).collect()}
    assert got == {"/a.wav": (at(4), at(8), at(11), None, "completed"), "/b.wav": (at(1), None, None, None, "pending"),
                   "/c.wav": (at(1), None, None, None, None), "/d.txt": (at(1), None, None, None, None),
                   "/old": (None, at(0), None, None, "completed")}


def test_pending_recordings_are_those_listed_as_pending(spark, odd):
    status = reports.recording_status(spark, odd).filter("transcription_status = 'pending'")
    listed = reports.pending_transcriptions(spark, odd)
    assert sorted(r.path for r in status.collect()) == sorted({r.path for r in listed.select("path").collect()})


def test_downtime_matches_a_walk_over_the_log(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice("xy"), f"/{rng.randrange(4)}", at(rng.randrange(60) / 4), rng.choice([200, 500, 500, None]))
            for i in range(400)]
    df = spark.createDataFrame(rows, "call_id long, endpoint string, path string, requested_at timestamp, status_code int")
    want = set()
    for endpoint in "xy":
        run = []
        for call in sorted((r for r in rows if r[1] == endpoint), key=lambda r: (r[3], r[0])) + [None]:
            if call and call[4] != 200:
                run.append(call)
                continue
            if len({c[2] for c in run}) >= 2:
                want.add((endpoint, run[0][0], run[0][3], run[-1][3], call and call[3], len(run), len({c[2] for c in run})))
            run = []
    assert {tuple(r) for r in mon.endpoint_downtime(df.repartition(5)).collect()} == want


def test_entity_mentions(spark):
    # Made-up enrichment rows.
    fields = "person array<string>, organization array<string>, location array<string>, date array<string>, amount array<string>"
    rows = [("/a", " Negative\n", (["Ann Lee", " ann lee ", None, " "], None, ["Ann Lee"], [], None)),
            ("/a", "positive", (["ANN LEE"], None, None, None, None)), ("/b", None, (["ann lee"], None, None, None, None)),
            ("/c", "negative", None)]
    df = spark.createDataFrame(rows, f"path string, sentiment string, entities struct<{fields.replace(' ', ':').replace(',:', ',')}>")
    assert {tuple(r) for r in qs.entity_mentions(df).collect()} == {("person", "ann lee", 4, 2, 1), ("location", "ann lee", 1, 1, 1)}


def test_judged_pairs_come_from_the_reply_log(spark):
    # Made-up transcripts and judge replies.
    schema = "path string, transcription_text string, summary string, sentiment string, topic string"
    task = spark.createDataFrame([("/a", "hello", "hi", None, "general"), ("/a", "hello", "hey", None, "general"),
                                  ("/b", "alone", "x", "x", "x")], schema)
    prompt = spark.createDataFrame([("/a", "hello", "hi", "neutral", "legal"), ("/b", " ", "x", "x", "x")], schema)

    def key(value: str) -> str:
        return hashlib.sha256(f"hello\n\n{value}".encode()).hexdigest()

    good, bad = '{"verdict": "pass"}', '{"verdict": "FAIL"}'
    log = [(1, "judge_summary", key("hi"), at(1), 200, bad), (2, "judge_summary", key("hi"), at(2), 200, good),
           (3, "judge_summary", key("hi"), at(3), 500, None), (4, "judge_summary", key("hey"), at(1), 200, bad),
           (5, "judge_sentiment", key(""), at(1), 200, good), (6, "judge_sentiment", key("neutral"), at(1), 200, "no idea"),
           (7, "judge_summary", key("legal"), at(1), 200, good)]
    replies = spark.createDataFrame(log, "reply_id long, task string, request_sha256 string, replied_at timestamp, "
                                         "status_code int, reply string")
    compared = ev.compare_judged_paths(task, prompt, replies)
    assert {tuple(r) for r in compared.collect()} == {
        ("/a", "summary_quality", 2, 0.5, 1, 1.0), ("/a", "sentiment_consistency", 2, 1.0, 0, None),
        ("/a", "topic_accuracy", 0, None, 0, None)}
    rates = {r.metric: (r.task_rate, r.prompt_rate) for r in ev.judged_pass_rates(compared).collect()}
    assert rates["summary_quality"] == (0.5, 1.0)
