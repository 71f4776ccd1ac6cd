"""The model-call operator: NULL pass-through, retries, capture, batch size rule, call counts."""

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from callscope.operators import enrich
from callscope.operators.inference import CallPolicy, FunctionBackend, model_call
from callscope.schemas import ENRICHED, TRANSCRIPTS


class CountingBackend:
    """Records every request in a file per call, and fails the first ``failures`` attempts of 'flaky'."""

    def __init__(self, folder, failures=0, wrong_count=False):
        self.name = "counting"
        self.folder = folder
        self.failures = failures
        self.wrong_count = wrong_count

    def open(self):
        def call(inputs):
            out = []
            for x in inputs:
                with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as fh:
                    fh.write(str(x))
                seen = sum(1 for name in os.listdir(self.folder)
                           if open(os.path.join(self.folder, name)).read() == str(x))
                if str(x).startswith("flaky") and seen <= self.failures:
                    out.append((None, "503 upstream busy"))
                else:
                    out.append((str(x).upper(), None))
            return out[:-1] if self.wrong_count else out
        return call


def _requests(folder):
    return [open(os.path.join(folder, n)).read() for n in os.listdir(folder)]


def test_null_passthrough_and_one_call_per_row(spark):
    folder = tempfile.mkdtemp(prefix="calls-")
    df = spark.createDataFrame([("a",), (None,), ("b",), ("c",)], "x string").repartition(3)
    out = df.select("x", model_call(F.col("x"), CountingBackend(folder)).alias("r"))
    out = out.filter(F.col("r.reply").isNotNull() | F.col("x").isNull())
    rows = {r.x: r.r for r in out.collect()}
    assert rows[None].reply is None and rows[None].attempts == 0
    assert rows["a"].reply == "A" and rows["a"].attempts == 1 and rows["a"].error is None
    assert sorted(_requests(folder)) == ["a", "b", "c"]


def test_retries_then_succeeds(spark):
    folder = tempfile.mkdtemp(prefix="calls-")
    df = spark.createDataFrame([("flaky-1",)], "x string")
    policy = CallPolicy(max_retries=2, backoff_seconds=0.0)
    r = df.select(model_call(F.col("x"), CountingBackend(folder, failures=2), policy).alias("r")).first().r
    assert r.reply == "FLAKY-1" and r.attempts == 3 and [t.error for t in r.tries] == ["503 upstream busy"] * 2 + [None]


def test_failure_fails_the_task_unless_captured(spark):
    folder = tempfile.mkdtemp(prefix="calls-")
    df = spark.createDataFrame([("flaky-2",), ("ok",)], "x string")
    policy = CallPolicy(max_retries=1, backoff_seconds=0.0)
    with pytest.raises(Exception, match="failed after 2 attempts"):
        df.select(model_call(F.col("x"), CountingBackend(folder, failures=5), policy)).collect()
    captured = CallPolicy(max_retries=1, backoff_seconds=0.0, capture_errors=True)
    rows = {r.x: r.r for r in df.select("x", model_call(
        F.col("x"), CountingBackend(tempfile.mkdtemp(), failures=5), captured).alias("r")).collect()}
    assert rows["flaky-2"].reply is None and rows["flaky-2"].error == "503 upstream busy"
    assert rows["ok"].reply == "OK"


def test_wrong_result_count_fails(spark):
    df = spark.createDataFrame([("a",), ("b",)], "x string").coalesce(1)
    policy = CallPolicy(max_retries=0, backoff_seconds=0.0, batch_size=2)
    with pytest.raises(Exception, match="returned 1 results for 2 inputs"):
        df.select(model_call(F.col("x"), CountingBackend(tempfile.mkdtemp(), wrong_count=True),
                             policy)).collect()


def test_prompt_path_five_requests_per_nonblank_row(spark):
    folder = tempfile.mkdtemp(prefix="calls-")
    import datetime as dt
    ts = dt.datetime(2026, 1, 1)
    # Transcripts made up for the test, including blank ones.
    rows = [(f"/q/{i}.wav", f"{i}.wav", "wav", 1, ts, text, ts, ts, dt.date(2026, 1, 1))
            for i, text in enumerate(["hello there", "   ", None, "\n", "bye"])]
    transcripts = spark.createDataFrame(rows, TRANSCRIPTS)
    out = enrich.enrich_prompts(transcripts, CountingBackend(folder))
    result = out.collect()
    assert len(result) == 3
    assert out.schema.simpleString() == ENRICHED.simpleString()
    prompts = _requests(folder)
    assert len(prompts) == 15
    assert sum(p.startswith(enrich.SENTIMENT_INSTRUCTION + "\n\n") for p in prompts) == 3
    assert {r._nlp_model for r in result} == {"counting"}


def test_function_backend_errors_are_per_input(spark):
    def factory():
        def fn(x):
            if x == "bad":
                raise ValueError("cannot")
            return x * 2
        return fn
    backend = FunctionBackend("fn", factory)
    df = spark.createDataFrame([("bad",), ("ok",)], "x string")
    rows = {r.x: r.r for r in df.select("x", model_call(
        F.col("x"), backend, CallPolicy(max_retries=0, capture_errors=True)).alias("r")).collect()}
    assert rows["ok"].reply == "okok" and rows["bad"].error == "ValueError: cannot"


def test_prompt_calls_with_concurrency(spark):
    from callscope.operators.inference import prompt_calls
    folder = tempfile.mkdtemp(prefix="calls-")
    df = spark.createDataFrame([(f"t{i}",) for i in range(30)] + [(None,)], "t string").coalesce(1)
    policy = CallPolicy(batch_size=4, concurrency=4)
    out = df.select("t", prompt_calls(F.col("t"), ["A", "B"], CountingBackend(folder), policy).alias("r"))
    rows = {r.t: [x.reply for x in r.r] for r in out.collect()}
    assert rows["t7"] == ["A\n\nT7", "B\n\nT7"]
    assert rows[None] == [None, None]
    assert len(_requests(folder)) == 60
