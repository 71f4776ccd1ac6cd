"""Periodic runs against a version that tries every start and period."""

import hashlib
import random

import numpy as np

from callscope.llm.periodic_runs import collapse_runs, find_runs, invert, run_report, transform
from callscope.llm.words import mix
from tests.llm.odd_rows import documents, nothing


def brute_runs(words, shortest=12):
    """Longest stretches for each period, shortest periods first; a stretch found before has a smaller period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(shortest, 2 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def made_up(rng):
    """Word sequences with loops within loops, powers of one word, and few different words."""
    kind = rng.randrange(5)
    if kind == 0:
        return [rng.choice("ab") for _ in range(rng.randrange(200))]
    if kind == 1:
        unit = [rng.choice("abc") for _ in range(rng.randrange(1, 40))]
        return (unit * 9)[rng.randrange(20):rng.randrange(20, 300)] + [rng.choice("abc") for _ in range(30)]
    if kind == 2:
        return (["a"] * rng.randrange(1, 70) + ["b"]) * rng.randrange(1, 6)
    if kind == 3:
        a, b = ["a"], ["a", "b"]
        for _ in range(rng.randrange(11)):
            a, b = b, b + a
        return b
    return [f"w{rng.randrange(500)}" for _ in range(100)] * rng.choice([1, 2, 3]) + ["end"]


def test_transform_multiplies_polynomials():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(0, 1000, (3, 16)).astype(np.uint64) for _ in range(2))
    a[:, 8:] = b[:, 8:] = 0
    assert (invert(transform(a)) == a).all()
    want = [np.convolve(x, y)[:16] for x, y in zip(a[:, :9], b[:, :8])]
    assert (invert(transform(a) * transform(b) % np.uint64(2013265921)) == want).all()


def test_runs_match_brute_force():
    rng = random.Random(7)
    for _ in range(400):
        words = made_up(rng)
        numbers = {w: i for i, w in enumerate(sorted(set(words)))}
        hashes = mix(np.array([numbers[w] for w in words], dtype=np.uint64))
        got = [(s, e - s, p) for s, e, p in find_runs(hashes, len(words)).tolist()]
        assert got == brute_runs(words), words


def test_collapsed_texts(spark):
    rng = random.Random(9)
    docs, rows = documents(spark)
    texts = [" ".join(made_up(rng)) for _ in range(80)]
    texts += ["x \n" * 12, "x " * 11, "Loop loop " * 20, " A  b\tc ", "é ü " * 10]
    rows = [(i, t) for i, t, *_ in rows if i < 67] + [(1000 + i, t) for i, t in enumerate(texts)] + [(None, None)]
    table = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in collapse_runs(table.repartition(3)).collect()}
    report = {r.doc_id: r for r in run_report(table).collect()}
    assert len(got) == len(rows) == len(report)
    for i, text in rows:
        words = (text or "").split()
        runs = brute_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].text == (None if text is None else left)
        line = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert tuple(report[i])[1:] == (len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                                        hashlib.sha256(line.encode()).hexdigest(),
                                        hashlib.sha256(left.encode()).hexdigest())
    assert collapse_runs(nothing(spark)).count() == 0


def test_very_long_loops_stay_cheap():
    words = mix(np.zeros(2_000_000, dtype=np.uint64))
    assert find_runs(words, len(words)).tolist() == [[0, len(words), 1]]
    unit = mix(np.arange(300_000, dtype=np.uint64))
    assert find_runs(np.concatenate([unit, unit]), 600_000).tolist() == [[0, 600_000, 300_000]]
