"""Run a job from the command line, e.g. under spark-submit.

    spark-submit --py-files callscope.zip -m callscope build_daily_stats --root s3a://b/tables \\
        --out s3a://b/reports/daily --param source=nlp_task

Report jobs (``callscope.plans.reports``), writing jobs (``callscope.plans.pipeline``) and
repairs (``callscope.plans.recovery``) are found by name.  Jobs that call models take ``--speech-url`` and ``--chat-url``
(chat-completions endpoints); ``--judge-url`` defaults to the chat endpoint.
The result is written as Parquet to ``--out``, or shown when it is omitted.
"""

from __future__ import annotations

import argparse
import inspect
import json

from pyspark.sql import SparkSession

from callscope.operators.inference import CallPolicy, ChatEndpoint, SpeechEndpoint
from callscope.plans import pipeline, recovery, reports

SPEECH_JOBS = {"transcribe_audio", "retry_transcriptions", "refresh_overwritten_recordings"}
MODEL_PARAMETERS = {"backend", "speech_backend", "chat_backend", "judge_backend"}


def _value(text: str):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="callscope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("--root", required=True, help="folder holding one Parquet table per name")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--speech-url")
    parser.add_argument("--chat-url")
    parser.add_argument("--judge-url")
    parser.add_argument("--model", help="model name sent to the chat endpoint")
    parser.add_argument("--api-key-env", help="environment variable holding the API key")
    parser.add_argument("--keep-failures", action="store_true",
                        help="store requests that keep failing without a reply instead of ending the job")
    args = parser.parse_args(argv)

    job = next((getattr(m, args.job) for m in (reports, pipeline, recovery) if hasattr(m, args.job)), None)
    if job is None or not callable(job) or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    params = dict(p.split("=", 1) for p in args.param)
    params = {k: _value(v) for k, v in params.items()}
    accepted = inspect.signature(job).parameters
    chat = ChatEndpoint(args.model or "chat", args.chat_url, args.model, args.api_key_env) if args.chat_url else None
    judge = (ChatEndpoint(args.model or "judge", args.judge_url, args.model, args.api_key_env)
             if args.judge_url else chat)
    speech = SpeechEndpoint("speech", args.speech_url, api_key_env=args.api_key_env) if args.speech_url else None
    backends = {"speech_backend": speech, "chat_backend": chat, "judge_backend": judge,
                "backend": speech if args.job in SPEECH_JOBS else chat}
    for name in MODEL_PARAMETERS & set(accepted):
        if backends[name] is None and accepted[name].default is inspect.Parameter.empty:
            parser.error(f"job {args.job} needs an endpoint for {name}")
        if backends[name] is not None:
            params[name] = backends[name]

    if args.keep_failures and "policy" in accepted:
        params["policy"] = CallPolicy(capture_errors=True)

    spark = SparkSession.builder.appName(f"callscope-{args.job}").getOrCreate()
    result = job(spark, args.root, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
