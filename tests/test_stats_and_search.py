"""Exact percentiles and keyword search against brute-force Python versions."""

import random

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from callscope.operators.search import query_terms, search_transcripts
from callscope.operators.stats import exact_percentiles


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(7)
    rows = [("big", float(rng.randint(0, 500))) for _ in range(5000)]
    rows += [("small", float(v)) for v in (3, 1, 2, 2)] + [("one", 5.0), ("big", None)]
    rows += [("hot", 1.0)] * 3000 + [("hot", 2.0)]
    rows += [("wide", rng.gauss(0, 1e6)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    qs = [0.0, 0.05, 0.5, 0.9, 0.95, 1.0]
    got = {(r.g, r.q): r.value for r in exact_percentiles(df, "g", "v", qs).collect()}
    for g in ("big", "small", "one", "hot", "wide"):
        values = np.array([v for k, v in rows if k == g and v is not None])
        for q in qs:
            assert got[(g, q)] == pytest.approx(float(np.quantile(values, q)), rel=1e-12, abs=1e-9), (g, q)


def test_query_terms():
    assert query_terms("Invoice, invoice BILLING café 42") == ["invoice", "billing", "café", "42"]


def test_search_matches_brute_force(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    # Transcript snippets made up for the test.
    rows = [("/a", "Invoice invoice billing", t0), ("/a", "nothing here", t1),
            ("/b", "The invoice, the BILLING; invoices", t0), ("/c", "café cafe", t0),
            ("/d", None, t1), ("/d", "billing", t0), ("/e", "zzz", t0),
            ("/f", "b", t0), ("/f", "a", t0)]
    df = spark.createDataFrame(rows, "path string, transcription_text string, _transcribed_at timestamp")
    query = "invoice billing cafe a"
    got = [tuple(r) for r in search_transcripts(df, query, k=10).collect()]
    terms = set(query_terms(query))
    latest = {}
    for path, text, ts in rows:
        if text is None:
            continue
        key = (-ts.timestamp(), text)
        if path not in latest or key < latest[path][0]:
            latest[path] = (key, text)
    scores = {p: sum(w in terms for w in regex.findall(r"[\p{L}\p{Nd}]+", t.lower()))
              for p, (_, t) in latest.items()}
    ranked = sorted(((s, p) for p, s in scores.items() if s > 0), key=lambda x: (-x[0], x[1]))
    assert got == [(i + 1, p, s) for i, (s, p) in enumerate(ranked)]
    assert ("/a", 0) not in [(p, s) for _, p, s in got]


def test_approximate_latency_ranks_within_one_percent(spark, sf001):
    from callscope.plans import reports
    from callscope.sources.tables import read_table
    approx = reports.latency_percentiles_approx(spark, sf001).collect()
    calls = read_table(spark, sf001, "model_calls").filter(F.col("latency_ms").isNotNull())
    groups = {}
    for r in calls.select("endpoint", "task", "latency_ms").collect():
        groups.setdefault((r.endpoint, r.task), []).append(r.latency_ms)
    assert len(approx) == len(groups)
    for row in approx:
        values = sorted(groups[(row.endpoint, row.task)])
        n = len(values)
        assert row.requests == n and row.max_ms == values[-1]
        for q, got in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks, (row, q)
            assert min(abs(r - q * n) for r in ranks) <= max(1.0, 0.01 * n)


def test_copies_that_differ_in_microseconds_are_not_identical(spark):
    from callscope.operators.monitoring import duplicate_paths

    rows = spark.sql("""SELECT * FROM VALUES ('a', TIMESTAMP '2026-01-01 00:00:00.000001'),
        ('a', TIMESTAMP '2026-01-01 00:00:00.000002'), ('b', TIMESTAMP '2026-01-01 00:00:00.000001'),
        ('b', TIMESTAMP '2026-01-01 00:00:00.000001') AS t(path, at)""")
    for kind in ("timestamp", "timestamp_ntz"):
        got = duplicate_paths({"calls": rows.withColumn("at", rows["at"].cast(kind))}).collect()
        assert {r.path: r.identical for r in got} == {"a": False, "b": True}
