"""Sharding, mixing, archives, url lists and the pipeline."""

import datetime as dt
import os
import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from callscope.llm.mixing import leaf_budgets, mix_sources
from callscope.llm.sharding import cut_cells, shard_documents
from callscope.llm.url_lists import check_urls
from callscope.llm.web_archive import read_archives, salvage, write_archives
from tests.conftest import data_root
from tests.llm.odd_rows import documents, nothing


def test_shards_are_gapless_and_keep_equal_texts_together(spark):
    docs, rows = documents(spark)
    got = shard_documents(docs.withColumn("slot", F.lit("clash")), 5).collect()
    assert len(got) == len(rows)
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and 0 <= shard < 5
    for text in {r.text for r in got}:
        assert len({r.shard for r in got if r.text == text}) == 1
    assert shard_documents(nothing(spark), 5).count() == 0


def test_capacity_is_the_smallest_that_works(spark):
    import random
    rng = random.Random(1)
    cells = [(i, rng.randrange(1, 100)) for i in range(300)] + [(300, 5000), (301, 900)]
    got = {r.cell: r.shard for r in cut_cells(spark.createDataFrame(cells, "cell long, size long"), 10, 400).collect()}
    fill = {}
    for cell, size in cells:
        fill[got[cell]] = fill.get(got[cell], 0) + size
    assert sorted(fill) == list(range(10)) and fill[got[300]] == 5000
    rest = [v for k, v in fill.items() if k != got[300]]
    assert max(rest) <= sum(rest) / 9 + 100


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = [("a", "x", "1", 10), ("a", "x", "2", 1000), ("a", "y", "3", 1000), ("b", "z", "4", 20), ("b", None, "5", 5)]
    table = spark.createDataFrame(leaves, "domain string, lang string, source string, capacity long")
    got = {r.source: r.budget for r in leaf_budgets(table, ["domain", "lang", "source"], {"domain": {"a": 3}},
                                                    F.lit(400)).collect()}
    # b can take 25 of its 100, so a gets 375; x and y halve it, and what source 1 lacks goes to its sibling 2.
    assert got == pytest.approx({"1": 10, "2": 177.5, "3": 187.5, "4": 20, "5": 5})


def test_budgets_match_plain_division(spark):
    rng = random.Random(6)
    weights = {"domain": {"a": 3, "b": 0.5}, "lang": {"x": 2}, "source": {"1": 4}}
    leaves = [(d, lang, s, rng.choice([0, 5, 40, 1000])) for d in "abc" for lang in ["x", "y", None] for s in "123"]

    def plain(family, level, budget):
        """Fills up every child that can't take its share, and divides again among the others."""
        if level == 3:
            return {family[0][:3]: budget}
        children = {}
        for leaf in family:
            children.setdefault(leaf[level], []).append(leaf)
        room = {c: sum(x[3] for x in rows) for c, rows in children.items()}
        weight = {c: weights[["domain", "lang", "source"][level]].get(c, 1) for c in children}
        given, left, open_ones = {}, min(budget, sum(room.values())), set(children)
        while open_ones:
            unit = left / sum(weight[c] for c in open_ones)
            full = {c for c in open_ones if room[c] <= unit * weight[c] + 1e-9}
            given.update({c: room[c] if c in full else unit * weight[c] for c in full or open_ones})
            left -= sum(room[c] for c in full)
            open_ones = open_ones - full if full else set()
        return {k: v for c, rows in children.items() for k, v in plain(rows, level + 1, given[c]).items()}

    table = spark.createDataFrame(leaves, "domain string, lang string, source string, capacity long")
    for budget in (0, 100, 2500, 10**6):
        got = leaf_budgets(table, ["domain", "lang", "source"], weights, F.lit(budget)).collect()
        assert {(r.domain, r.lang, r.source): r.budget for r in got} == pytest.approx(plain(leaves, 0, budget), abs=1e-6)


def test_mixture_meets_its_budget(spark):
    docs, rows = documents(spark)
    tokens = {r[0]: len((r[1] or "").split()) for r in rows}
    everything = mix_sources(docs, ["lang", "source"], epochs=1).collect()
    assert sorted(r.doc_id for r in everything if tokens[r.doc_id]) == sorted(i for i, n in tokens.items() if n)
    longest = max(tokens.values())
    for budget in (500, 5000):
        got = mix_sources(docs, ["lang", "source"], budget=budget, epochs=3).collect()
        total = sum(tokens[r.doc_id] for r in got)
        assert budget <= total + 1 and total < budget + 12 * longest and max(r.epoch for r in got) <= 3
        assert got and sorted(got) == sorted(mix_sources(docs, ["lang", "source"], budget=budget, epochs=3).collect()) \
            if all(r.lang and r.source and r.text for r in got) else True
    assert mix_sources(nothing(spark), ["lang", "source"]).count() == 0


def test_archives_come_back_whole(spark):
    path = tempfile.mkdtemp(prefix="archives-") + "/warc"
    long = "Straße <p>" * 50
    pages = [(1, "http://a.example/x y", long), (2, "http://b.example/", long), (3, None, None), (4, "http://c.example/", ""),
             (5, "http://d.example/", "short"), (6, "http://e.example/", "short"), (7, "http://f.example/", "WARC/1.1\r\n\r\n" * 20)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.record_id: r for r in read_archives(spark, path).collect()}
    assert len(got) == 7 and all(r.problem is None for r in got.values())
    for i, url, html in pages:
        record = got[f"<urn:page:{i}>"]
        assert record.payload_bytes == len((html or "").encode())
        assert record.record_type == ("revisit" if i == 2 else "response")
        assert record.payload.decode() == ("" if i == 2 else html or "")
    assert got["<urn:page:2>"].refers_to == "<urn:page:1>"


@pytest.mark.parametrize("packed", [True, False])
def test_damaged_archives_lose_only_the_damage(packed):
    import zlib

    from callscope.llm.web_archive import build_record
    records = [build_record({"id": i, "url": None, "payload": b"text %d " % i * 30, "refers_to": None}, "2026-01-01T00:00:00Z")
               for i in range(6)]
    parts = [zlib.compress(r, wbits=31) for r in records] if packed else records
    # Deliberately corrupted: one byte in the second record, junk before the fourth, the last one cut short.
    parts[1] = parts[1][:-40] + bytes([parts[1][-40] ^ 255]) + parts[1][-39:]
    parts[3] = b"junk \x1f\x8b\x08 junk" + parts[3]
    parts[5] = parts[5][:60]
    data = b"".join(parts)
    rows = list(salvage(data))
    assert [r["record_id"] for r in rows if "record_id" in r] == [f"<urn:page:{i}>" for i in (0, 2, 3, 4)]
    gaps = [(r["offset"], r["length"]) for r in rows if r.get("problem")]
    assert gaps == [(len(parts[0]), len(parts[1])), (sum(map(len, parts[:3])), 13), (len(data) - 60, 60)]
    assert sum(r["length"] for r in rows) == len(data)


@pytest.mark.parametrize("level", [0, 6])
def test_sound_records_of_a_damaged_member_come_back(level):
    import random
    import zlib

    from callscope.llm.web_archive import build_record
    rng = random.Random(2)
    records = [build_record({"id": i, "url": None, "payload": rng.randbytes(30_000), "refers_to": None}, "2026-01-01T00:00:00Z")
               for i in range(6)]
    # Deliberately corrupted: one byte in the payload of the third record, before packing.
    spoilt = [*records[:2], records[2][:-90] + bytes([records[2][-90] ^ 255]) + records[2][-89:], *records[3:]]

    def read(data):
        rows = list(salvage(data))
        return [int(r["record_id"][10:-1]) for r in rows if "record_id" in r], [r["problem"] for r in rows if r.get("problem")]

    whole, bad = (zlib.compress(b"".join(x), level, wbits=31) for x in (records, spoilt))
    assert read(whole) == ([0, 1, 2, 3, 4, 5], [])
    assert read(bad) == ([0, 1, 3, 4, 5], ["payload does not match its digest"])
    assert read(whole[:-20_000]) == ([0, 1, 2, 3, 4], ["member is cut short"])
    assert read(whole[:-20_000] + zlib.compress(records[0], wbits=31))[0][-1] == 0


def test_urls_are_checked_as_of_their_fetch(spark):
    def day(n):
        return dt.datetime(2026, 1, n)

    changes = [("ads", "bad.example", True, day(5)), ("ads", "bad.example", False, day(10)), ("ads", "bad.example", True, day(20)),
               ("ads", "bad.example", True, day(20)), ("paths", "ok.example/private", True, day(1)), ("ads", None, True, day(1))]
    captures = [(1, "http://www.bad.example/a", 4), (2, "https://u:p@WWW.bad.example:80/a?q#f", 5), (3, "http://bad.example", 10),
                (4, "http://bad.example", 25), (5, "http://notbad.example/", 6), (6, "http://ok.example/private/x", 2),
                (7, "http://ok.example/privately", 2), (8, None, 2), (9, "", 2)]
    table = spark.createDataFrame([(i, u, day(n)) for i, u, n in captures], "page_id long, url string, fetched_at timestamp")
    got = check_urls(table, spark.createDataFrame(changes, "list string, pattern string, listed boolean, changed_at timestamp"),
                     "page_id").collect()
    assert {r.page_id for r in got if r.blocked} == {2, 4, 6} and len(got) == 9


def test_url_checks_match_brute_force(spark):
    rng = random.Random(4)
    hosts, steps = ["a.example", "b.a.example", "c.b.a.example", "xa.example"], ["x", "y", "xy"]

    def day(n):
        return dt.datetime(2026, 1, n)

    def address():
        return "/".join([rng.choice(hosts), *rng.choices(steps, k=rng.randrange(4))])

    changes = [("list", address(), rng.random() < 0.7, day(rng.randrange(1, 28))) for _ in range(60)]
    captures = [(i, "http://" + address() + rng.choice(["", "/", "?q=/x", "#x"]), day(rng.randrange(1, 28)), "clash")
                for i in range(300)]
    captures += [(300, "http://a.example/" + "x/" * 100_000, day(20), None), (301, None, None, None)]

    def covers(pattern, url):
        host, _, path = re.sub("^http://|[?#].*", "", url).rstrip("/").partition("/")
        top, slash, below = pattern.partition("/")
        return (host == top and (path + "/").startswith(below + "/")) if slash else ("." + host).endswith("." + top)

    def blocked(url, time):
        for pattern in {c[1] for c in changes}:
            past = [(when, not listed) for _, p, listed, when in changes if p == pattern and when <= time]
            if past and not max(past)[1] and covers(pattern, url):
                yield len(pattern), pattern

    table = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, pattern string")
    entries = spark.createDataFrame(changes, "list string, pattern string, listed boolean, changed_at timestamp")
    got = {r.page_id: r.pattern for r in check_urls(table, entries, "page_id").collect()}
    assert got == {i: max(blocked(url, time), default=(0, None))[1] if url else None for i, url, time, _ in captures}
    assert len({*got.values()}) > 5
    assert {r.blocked for r in check_urls(table, entries.limit(0), "page_id").collect()} == {False}
    assert check_urls(table.limit(0), entries, "page_id").count() == 0


def test_one_row_of_each_group_of_copies_stays(spark):
    text, other, third = ("one two three four five six seven", "a text that nobody else has written so far",
                          "only rows without any id have these words")
    rows = [(3, text), (3, text), (None, text), (2, text), (2, text), (5, other), (5, other), (None, third), (None, third),
            (6, None), (6, None), (7, None), (None, "rows without an id that are not copies all stay here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.keep_distinct(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(2, text), (5, other), (None, third), (6, None), (7, None), rows[-1]], key=str)


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark):
    root = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, root)
        assert out.columns[:len(docs.columns)] == docs.columns
        assert name == "sharding" or out.columns == docs.columns
        rows = out.count()
        assert 0 < rows <= docs.count()
    assert corpus_pipeline.run(spark, root).count() > 0


def test_stages_leave_other_columns_alone(spark):
    """Columns named like those that the stages use within keep their values."""
    docs, rows = documents(spark)
    names = ["votes", "counts", "p_good", "_row", "overlap", "domain", "_last", "_part", "_cell", "_size", "others", "id",
             "cell", "size", "budget", "a.b"]
    docs = docs.select("*", *[F.concat_ws("-", F.lit(name), "doc_id").alias(name) for name in names])
    root = os.path.join(data_root(), "sf0.001")
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, root)
        last = name == "sharding"
        assert found.columns == docs.columns + ["shard", "slot"] * last
        got = found.collect()
        assert got, name
        for r in got:
            assert [r[column] for column in names] == [f"{column}-{r.doc_id}" for column in names], name
