"""Near duplicates, benchmark overlap and repeated spans against brute-force versions."""

import random
import re

from callscope.llm.contamination import find_overlap
from callscope.llm.graph import components
from callscope.llm.near_duplicates import near_duplicates
from callscope.llm.repeated_spans import remove_repeated_spans
from tests.llm.odd_rows import documents, nothing

LOWER = {i: i + 32 for i in range(65, 91)}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (5, None)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 130)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    docs, rows = documents(spark)
    for size in (2, 5):
        sets = {}
        for i, text, *_ in rows:
            words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
            sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
        group = {i: i for i in sets}
        for _ in range(4):
            for a in sets:
                for b in sets:
                    shared = len(sets[a] & sets[b])
                    if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                        group[a] = group[b] = min(group[a], group[b])
        got = near_duplicates(docs, size=size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates(nothing(spark)).count() == 0


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    text = "one two three four five six seven"
    rows = [(3, text), (3, text), (None, text), (None, "other words"), (4, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, (r.component_id for r in got))) == ["3", "3", "3", "4", "None"]


def brute_overlap(text, items, window):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    hit, found = set(), set()
    for item_id, item in items:
        other = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (item or "").translate(LOWER))
        n = min(window, len(other))
        for k in range(len(other) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at:at + n] == other[k:k + n]:
                    hit |= set(range(at, at + n))
                    found.add(item_id)
    return len(words), len(hit), found


def test_overlap_finds_every_shared_passage(spark):
    docs, rows = documents(spark, 20)
    cut = [r[1].split() for r in rows[:6]]
    items = [(1, " ".join(cut[0][2:20])), (2, "new " + " ".join(cut[1][:11]) + " words"), (3, " ".join(cut[2][1:4])),
             (4, None), (5, ""), (1, " ".join(cut[3][:12])), (6, "never seen anywhere")]
    table = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (10_000, 150):
        got = find_overlap(docs, table, window=10, block_bytes=block_bytes)
        assert got.columns == [*docs.columns, "overlap"]
        for r in got.collect():
            want = brute_overlap(r.text, items, 10)
            assert (r.overlap.n_words, r.overlap.n_hit, {m.item_id for m in r.overlap.matches}) == want
    longest = [m for r in got.collect() if r.doc_id == 0 for m in r.overlap.matches if m.item_id == 1]
    assert (longest[0].item_start, longest[0].doc_start, longest[0].n_words) == (0, 2, 18)
    assert find_overlap(nothing(spark), table).count() == 0
    assert find_overlap(docs, table.limit(0)).where("overlap.n_hit > 0").count() == 0


def test_repeated_passages_stay_once(spark):
    passage = "The first part is here now. It goes on for a while. Then comes the end of it."
    rows = [(1, f"Alpha opens. {passage} Alpha closes."), (2, f"Beta opens.\n{passage}\nBeta closes."),
            (3, passage), (4, "Nothing shared at all. Not one line. Just this text, which is new."), (5, None), (6, ""),
            (7, f"{passage} Between them. {passage}"), (None, passage), (8, "word " * 60), (9, "WORD\n" * 60)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in remove_repeated_spans(docs).collect()}
    assert got[1].text == rows[0][1] and got[4].text == rows[3][1] and got[None].text == passage
    assert got[2].text == "Beta opens.\nBeta closes." and got[2].n_removed == 3
    assert got[3].text == "" and got[7].text == "Between them. " and got[5].text is None and got[6].text == ""
    assert got[8].n_removed == 0 and got[9].n_removed > 0
    assert remove_repeated_spans(nothing(spark)).count() == 0


def test_passages_are_found_wherever_they_start(spark):
    """Passages of 51 words without full stops, each after openings of different lengths and before different ends."""
    rng = random.Random(5)

    def words(n, most=10**6):
        return [f"w{rng.randrange(most)}" for _ in range(n)]

    passages = [words(51) for _ in range(150)] + [words(51, 3) for _ in range(20)] + [["again"] * 51]
    rows = [(1000 * copy + i, " ".join(words(rng.randrange(40)) + passage + words(rng.randrange(40))))
            for i, passage in enumerate(passages) for copy in (0, 1)]
    got = {r.doc_id: r for r in remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        left = got[i].text.split()
        if i < 150:
            assert got[i].text == text
        elif i >= 1000:
            assert len(left) <= len(text.split()) - 18
            outside = set(text.split()) - set(passages[i - 1000])
            assert outside <= set(left)


def test_short_repeats_within_sentences_stay(spark):
    phrase = " ".join(f"common{i}" for i in range(17))
    rows = [(i, f"Opening {i} has {phrase} and end {i}.") for i in range(5)]
    got = remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == dict(rows)
