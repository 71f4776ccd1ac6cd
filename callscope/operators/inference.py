"""Model calls as a Spark operator, with a pluggable backend.

A *backend* is a picklable object with a ``name`` and an ``open()`` method.
``open()`` runs once per Spark task and returns a function that maps a list of
inputs (prompt strings or audio bytes) to the same number of ``(reply, error)``
pairs, in order; ``error`` is None on success.  A third element may give the HTTP
status.  The operator handles batching, NULL pass-through, bounded retries with
back-off and error capture, and notes the time, status and error of every attempt.

The call runs in an iterator pandas UDF (Arrow batches, one backend per task)
that is marked nondeterministic, so Catalyst never evaluates it twice for one
row and never moves a filter below it: filter rows *before* calling.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import os
import time
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CALL_RESULT = T.StructType([
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("tries", T.ArrayType(T.StructType([
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("latency_ms", T.LongType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("error", T.StringType())]))),
])

Answer = tuple[str | None, str | None] | tuple[str | None, str | None, int | None]
BatchFn = Callable[[list[Any]], Sequence[Answer]]


class Backend(Protocol):
    name: str

    def open(self) -> BatchFn: ...


class BackendError(RuntimeError):
    """Raised in a task when a request still fails after its retries and capture is off."""


@dataclass(frozen=True)
class CallPolicy:
    """How the operator calls a backend.

    ``max_retries`` extra attempts follow a failed one, waiting ``backoff_seconds``
    doubled each time.  With ``capture_errors`` a request that keeps failing gives a
    NULL reply and its error text; without it the task fails.  ``batch_size`` inputs
    go to the backend at once and share one time in the log, which suits models that
    work on batches.  ``concurrency`` batches run in parallel per task.
    """

    max_retries: int = 2
    backoff_seconds: float = 0.5
    capture_errors: bool = False
    batch_size: int = 1
    concurrency: int = 1


def failure(exc: Exception) -> Answer:
    """A failed request: no reply, the error text, and the HTTP status if there was one."""
    return None, f"{type(exc).__name__}: {exc}", getattr(exc, "code", None)


def _call_batch(fn: BatchFn, inputs: list[Any], policy: CallPolicy) -> list[dict[str, Any]]:
    out: list[dict[str, Any]] = [{"reply": None, "error": None, "attempts": 0, "tries": []} for _ in inputs]
    pending = [i for i, x in enumerate(inputs) if x is not None]
    for attempt in range(policy.max_retries + 1):
        if not pending:
            break
        if attempt:
            time.sleep(policy.backoff_seconds * (2 ** (attempt - 1)))
        still = []
        for begin in range(0, len(pending), policy.batch_size):
            sent = pending[begin:begin + policy.batch_size]
            requested_at, t0 = dt.datetime.now(dt.timezone.utc), time.monotonic()
            try:
                results = list(fn([inputs[i] for i in sent]))
                if len(results) != len(sent):
                    raise BackendError(f"backend returned {len(results)} results for {len(sent)} inputs")
            except Exception as exc:
                results = [failure(exc)] * len(sent)
            latency = int((time.monotonic() - t0) * 1000)
            for i, (reply, error, *status) in zip(sent, results):
                ok = error is None
                out[i]["attempts"] = attempt + 1
                out[i]["reply"] = reply if ok else None
                out[i]["error"] = None if ok else str(error)
                out[i]["tries"].append({
                    "requested_at": requested_at, "latency_ms": latency,
                    "status_code": status[0] if status else 200 if ok else None, "error": out[i]["error"]})
                if not ok:
                    still.append(i)
        pending = still
    if pending and not policy.capture_errors:
        raise BackendError(f"{len(pending)} request(s) failed after {policy.max_retries + 1} attempts: "
                           f"{out[pending[0]]['error']}")
    return out


def ship_by_value(module_name: str) -> None:
    """Pickle code of ``module_name`` (and its submodules) into the plan.

    Python workers then need not import the package, so it runs on executors
    where it is not installed.
    """
    import sys

    from pyspark import cloudpickle

    top = module_name.split(".")[0]
    if top in ("__main__", "builtins") or top not in sys.modules:
        return
    cloudpickle.register_pickle_by_value(sys.modules[top])


def model_call(column: Column, backend: Backend, policy: CallPolicy = CallPolicy()) -> Column:
    """Struct of reply, error, number of attempts, and time, latency, status and error of each.

    NULL inputs give a NULL reply without a request.  The operator's code and the
    backend's are shipped with the plan (see ``ship_by_value``).
    """
    ship_by_value(__name__)
    for module in _backend_modules(backend):
        ship_by_value(module)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fn = backend.open()
        pool = ThreadPoolExecutor(policy.concurrency) if policy.concurrency > 1 else None
        try:
            for series in batches:
                values = [None if v is None or (isinstance(v, float) and pd.isna(v)) else v
                          for v in series.tolist()]
                chunks = [values[i:i + policy.batch_size]
                          for i in range(0, len(values), policy.batch_size)]
                if pool is None:
                    parts = [_call_batch(fn, c, policy) for c in chunks]
                else:
                    parts = list(pool.map(lambda c: _call_batch(fn, c, policy), chunks))
                rows = [r for part in parts for r in part]
                frame = pd.DataFrame(rows, columns=CALL_RESULT.fieldNames())
                frame["attempts"] = frame["attempts"].astype("int32")
                yield frame
        finally:
            if pool is not None:
                pool.shutdown()

    udf = F.pandas_udf(run, CALL_RESULT).asNondeterministic()
    return udf(column)


def prompt_calls(text: Column, instructions: Sequence[str], backend: Backend,
                 policy: CallPolicy = CallPolicy()) -> Column:
    """One request per instruction for each text, as an array of call results in instruction order.

    The text crosses to Python once; the prompts (instruction, blank line, text) are
    built in the worker, a few rows at a time, and sent to the backend together.
    A NULL text gives results with NULL replies and no request.
    """
    ship_by_value(__name__)
    for module in _backend_modules(backend):
        ship_by_value(module)
    heads = [instruction + "\n\n" for instruction in instructions]
    width = len(heads)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fn = backend.open()
        rows_per_call = max(1, policy.batch_size // width)
        pool = ThreadPoolExecutor(policy.concurrency) if policy.concurrency > 1 else None

        def call_rows(chunk: list[str | None]) -> list[list[dict[str, Any]]]:
            prompts = [None if t is None else head + t for t in chunk for head in heads]
            results = _call_batch(fn, prompts, policy)
            return [results[i * width:(i + 1) * width] for i in range(len(chunk))]

        try:
            for series in batches:
                texts = series.tolist()
                chunks = [texts[i:i + rows_per_call] for i in range(0, len(texts), rows_per_call)]
                parts = map(call_rows, chunks) if pool is None else pool.map(call_rows, chunks)
                yield pd.Series([row for part in parts for row in part])
        finally:
            if pool is not None:
                pool.shutdown()

    udf = F.pandas_udf(run, T.ArrayType(CALL_RESULT)).asNondeterministic()
    return udf(text)


def request_log(calls: DataFrame) -> DataFrame:
    """One row per attempt of each call, in the columns of the model-call log.

    ``calls`` has path, endpoint, task, request_sha256, request_bytes and call.
    ``call_id`` is a 64-bit hash of the request and its first time, and ``retry_of``
    is the id of the attempt before.
    """
    first = F.get("call.tries", F.lit(0)).getField("requested_at")
    tries = calls.select("*", first.alias("first_at"), F.posexplode("call.tries").alias("place", "try"))

    def call_id(place: Column) -> Column:
        return F.xxhash64("path", "task", "request_sha256", "first_at", place)

    nothing = F.lit(None)
    return tries.select(
        call_id(F.col("place")).alias("call_id"), F.when(F.col("place") > 0, call_id(F.col("place") - 1)).alias("retry_of"),
        "path", "endpoint", "task", (F.col("place") + 1).alias("attempt"), "try.requested_at", "try.latency_ms",
        "try.status_code", "try.error", "request_bytes", "request_sha256",
        F.when(F.col("try.error").isNull(), F.col("call.reply")).alias("reply"),
        nothing.cast("long").alias("input_tokens"), nothing.cast("long").alias("output_tokens"),
        nothing.cast("double").alias("audio_seconds"), nothing.cast("string").alias("detected_language"))


def _backend_modules(backend: Backend) -> set[str]:
    modules = {type(backend).__module__}
    fields = vars(backend) if hasattr(backend, "__dict__") else {}
    modules |= {getattr(v, "__module__", None) for v in fields.values() if callable(v)}
    return modules - {None}


def prompt_text(instruction: str, text: Column) -> Column:
    """A single-turn prompt: the instruction, a blank line, then the text unchanged."""
    return F.concat(F.lit(instruction + "\n\n"), text)


@dataclass(frozen=True)
class FunctionBackend:
    """Backend from a per-input Python function, e.g. a model loaded inside the worker.

    ``factory`` is called once per task and returns the per-input function; an
    exception from it marks that input as failed.
    """

    name: str
    factory: Callable[[], Callable[[Any], str | None]]

    def open(self) -> BatchFn:
        fn = self.factory()

        def call(inputs: list[Any]) -> list[Answer]:
            out = []
            for x in inputs:
                try:
                    out.append((fn(x), None))
                except Exception as exc:
                    out.append(failure(exc))
            return out
        return call


def _post_json(url: str, body: dict[str, Any], headers: dict[str, str], timeout: float) -> Any:
    data = json.dumps(body).encode("utf-8")
    request = urllib.request.Request(url, data=data, method="POST",
                                     headers={"Content-Type": "application/json", **headers})
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return json.loads(response.read().decode("utf-8"))


def _auth_headers(api_key_env: str | None) -> dict[str, str]:
    if api_key_env and os.environ.get(api_key_env):
        return {"Authorization": f"Bearer {os.environ[api_key_env]}"}
    return {}


@dataclass(frozen=True)
class ChatEndpoint:
    """A chat-completions HTTP endpoint (OpenAI-style request and reply bodies).

    The API key, if any, is read on the executor from the environment variable
    named by ``api_key_env``, so it never travels inside the plan.
    """

    name: str
    url: str
    model: str | None = None
    api_key_env: str | None = None
    timeout: float = 120.0
    temperature: float = 0.0
    max_tokens: int | None = None
    extra: dict[str, Any] = field(default_factory=dict)

    def open(self) -> BatchFn:
        headers = _auth_headers(self.api_key_env)

        def call(prompts: list[str]) -> list[Answer]:
            out = []
            for prompt in prompts:
                body: dict[str, Any] = {"model": self.model or self.name,
                                        "messages": [{"role": "user", "content": prompt}],
                                        "temperature": self.temperature, **self.extra}
                if self.max_tokens:
                    body["max_tokens"] = self.max_tokens
                try:
                    reply = _post_json(self.url, body, headers, self.timeout)
                    out.append((reply["choices"][0]["message"]["content"], None))
                except Exception as exc:
                    out.append(failure(exc))
            return out
        return call


@dataclass(frozen=True)
class SpeechEndpoint:
    """A speech-to-text HTTP endpoint taking audio bytes and replying with JSON text.

    ``payload='base64'`` sends ``{"audio": <base64 without line breaks>}``;
    ``payload='raw'`` posts the bytes as ``application/octet-stream``.
    """

    name: str
    url: str
    payload: str = "base64"
    reply_field: str = "text"
    api_key_env: str | None = None
    timeout: float = 300.0

    def open(self) -> BatchFn:
        headers = _auth_headers(self.api_key_env)

        def call(blobs: list[bytes]) -> list[Answer]:
            out = []
            for blob in blobs:
                try:
                    if self.payload == "base64":
                        reply = _post_json(self.url, {"audio": base64.b64encode(blob).decode("ascii")},
                                           headers, self.timeout)
                    else:
                        request = urllib.request.Request(
                            self.url, data=bytes(blob), method="POST",
                            headers={"Content-Type": "application/octet-stream", **headers})
                        with urllib.request.urlopen(request, timeout=self.timeout) as response:
                            reply = json.loads(response.read().decode("utf-8"))
                    out.append((reply[self.reply_field], None))
                except Exception as exc:
                    out.append(failure(exc))
            return out
        return call
