"""Evaluation runs: history appends, comparisons, trends and whole-table judges."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from callscope.operators import evaluation as ev
from callscope.operators.inference import FunctionBackend
from callscope.plans import pipeline, reports
from callscope.schemas import EVAL_HISTORY
from callscope.sources.tables import read_table


def _history(spark, rows):
    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(run, f"r{run}", src, m, v, 10, t + dt.timedelta(days=day)) for run, src, m, v, day in rows],
        EVAL_HISTORY)


def test_compare_keeps_one_sided_metrics_and_rounds(spark):
    h = _history(spark, [(1, "nlp_task", "a", 0.12345, 0), (1, "nlp_task", "a", 0.12345, 0),
                         (1, "nlp_task", "b", 0.5, 0), (2, "nlp_task", "a", 0.9996, 1),
                         (2, "nlp_task", "c", None, 1)])
    got = [tuple(r) for r in ev.eval_compare(h, 1, 2).collect()]
    assert got == [("a", 0.123, 1.0), ("b", 0.5, None), ("c", None, None)]


def test_trend_skips_runs_without_the_metric(spark):
    h = _history(spark, [(1, "nlp_task", "a", 0.5, 0), (2, "nlp_task", "b", 0.1, 1),
                         (3, "nlp_task", "a", 0.75, 2), (3, "nlp_task", "a", 0.75, 2),
                         (4, "nlp_prompt", "a", 0.2, 3)])
    got = {(r.source_table, r.metric, r.run_id): (r.previous_value, r.change)
           for r in ev.metric_trend(h).collect()}
    assert got[("nlp_task", "a", 3)] == (0.5, 0.25)
    assert got[("nlp_task", "a", 1)] == (None, None)
    assert got[("nlp_prompt", "a", 4)] == (None, None)
    assert len(got) == 4


def test_history_append_adds_one_new_run(spark, sf001):
    out = tempfile.mkdtemp(prefix="eval-")
    before = read_table(spark, sf001, "eval_history")
    added = pipeline.eval_history_append(spark, sf001, "nightly", "nlp_task", out_root=out)
    rows = added.collect()
    assert {r.metric for r in rows} == set(ev.RULE_METRICS)
    assert len({r.run_id for r in rows}) == 1 and len({r.logged_at for r in rows}) == 1
    assert rows[0].run_id > before.agg(F.max("run_id")).first()[0]
    second = pipeline.eval_history_append(spark, sf001, "nightly", "nlp_task", out_root=out).collect()
    assert second[0].run_id > rows[0].run_id
    stored = read_table(spark, out, "eval_history")
    assert stored.filter(F.col("run_id") == rows[0].run_id).count() == len(rows)


def test_rule_metrics_count_every_record(spark, sf001):
    metrics = {r.metric: r for r in reports.rule_quality_metrics(spark, sf001, "nlp_prompt").collect()}
    records = reports.eval_records(spark, sf001, "nlp_prompt").count()
    assert all(m.n_scored == records for m in metrics.values())
    assert metrics["entities_completeness"].value == 1.0
    sample = {r.metric: r for r in reports.rule_quality_metrics(spark, sf001, "nlp_prompt", n=50)
              .collect()}
    assert all(m.n_scored == 50 for m in sample.values())


def _strict_judge():
    def grade(prompt):
        output = prompt.rsplit(":\n", 1)[-1]
        if output == "":
            return "not json"
        return json.dumps({"verdict": "pass" if output.strip().lower() == output else "fail",
                           "rationale": output})
    return grade


def test_judge_scores_every_record(spark, sf001):
    records = ev.eval_records(read_table(spark, sf001, "nlp_prompt"))
    verdicts = ev.judge(records, "sentiment_consistency", FunctionBackend("judge", _strict_judge))
    rows = verdicts.collect()
    assert len(rows) == records.count()
    judged = sorted(r.rationale for r in rows if r.passed is not None)
    assert judged == sorted(r.sentiment for r in records.collect() if r.sentiment != "")
    for r in rows:
        if r.passed is not None:
            assert r.passed == (r.rationale.strip().lower() == r.rationale)
    metrics = ev.judge_metrics(verdicts).first()
    assert metrics.n_scored + metrics.unreadable == len(rows)


class _FileCountingJudge:
    """Judge that records every request as a file, to count calls."""

    def __init__(self, folder):
        self.name = "counting-judge"
        self.folder = folder

    def open(self):
        import os
        import uuid

        def call(prompts):
            for _ in prompts:
                open(os.path.join(self.folder, uuid.uuid4().hex), "w").close()
            return [('{"verdict": "pass", "rationale": "ok"}', None) for _ in prompts]
        return call


def test_evaluation_calls_each_judge_once_per_record(spark, sf0001):
    import os
    calls = tempfile.mkdtemp(prefix="judge-calls-")
    out = tempfile.mkdtemp(prefix="eval-")
    compared = pipeline.evaluate_enrichments(spark, sf0001, _FileCountingJudge(calls), out_root=out)
    records = sum(ev.eval_records(read_table(spark, sf0001, s)).count() for s in ("nlp_task", "nlp_prompt"))
    assert len(os.listdir(calls)) == 3 * records
    metrics = {r.metric: r for r in compared.collect()}
    assert set(metrics) == set(ev.RULE_METRICS) | set(ev.JUDGES)
    assert metrics["summary_quality"].nlp_task == 1.0


def test_only_text_is_a_rationale(spark):
    # Made-up judge replies.
    replies = ['{"verdict": "pass", "rationale": "short"}', '{"verdict": "fail", "rationale": 5}',
               '{"verdict": "fail", "rationale": {"a": 1}}', '{"verdict": "pass"}', "not json"]
    df = spark.createDataFrame([(r,) for r in replies], "r string").select(ev.parse_verdict(F.col("r")).alias("v"))
    assert [tuple(r.v) for r in df.collect()] == [(True, "short"), (False, None), (False, None), (True, None),
                                                  (None, None)]


def test_one_given_run_is_compared_with_the_latest_other(spark, sf001):
    from callscope.plans import reports
    ids = sorted({r.run_id for r in reports.metric_trend(spark, sf001).select("run_id").collect()})
    for given in (ids[0], ids[-1]):
        other = max(i for i in ids if i != given)
        got = reports.eval_compare(spark, sf001, run_a=given).collect()
        assert got == reports.eval_compare(spark, sf001, given, other).collect()


def test_runs_that_start_together_get_different_ids(spark, sf001):
    history = read_table(spark, sf001, "eval_history")
    last = history.agg(F.max("run_id")).first()[0]
    ids = {ev.next_run_id(history), ev.next_run_id(history), ev.next_run_id(history.limit(0))}
    assert len(ids) == 3 and min(ev.next_run_id(history) for _ in range(2)) > last
