"""The command-line runner."""

import tempfile

import pytest

from callscope.__main__ import main


def test_runs_a_report_job_and_writes_parquet(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-") + "/pivot"
    main(["build_sentiment_by_topic", "--root", sf0001, "--out", out, "--param", "source=nlp_task"])
    written = spark.read.parquet(out)
    assert written.columns == ["topic", "positive", "negative", "neutral", "mixed"]
    assert written.count() > 0


def test_rejects_unknown_jobs_and_missing_endpoints(sf0001):
    with pytest.raises(SystemExit):
        main(["no_such_job", "--root", sf0001])
    with pytest.raises(SystemExit):
        main(["enrich_prompt_path", "--root", sf0001])
