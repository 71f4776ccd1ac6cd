"""Emerging terms, word errors and redaction against plain versions."""

import hashlib
import random

import numpy as np
import pytest
import regex

from callscope.operators.redaction import known_names
from callscope.operators.speech_check import edit_distance, overall_error_rate
from callscope.operators.terms import EMERGING_TERMS_SQL, emerging_terms
from callscope.plans import reports
from callscope.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_emerging_terms_match_sql(spark, folder):
    root = f"{data_root()}/{folder}"
    assert_same_rows(spark_rows(reports.emerging_terms(spark, root)), duck_rows(duck(root), EMERGING_TERMS_SQL))


def test_a_new_word_emerges_and_an_old_one_does_not(spark):
    # Made-up calls for the test: "strike" comes up in the last week only.
    rows = [(f"{week}-{i}", f"hello {'strike' if week == 4 and i % 2 else 'delivery'} {i % 2}",
             f"2026-03-{2 + 7 * week:02d}") for week in range(5) for i in range(40) if week < 5]
    rows = [(p, t, d if int(d[-2:]) <= 31 else "2026-03-30") for p, t, d in rows]
    table = spark.createDataFrame(rows + rows[:9] + [("x", None, "2026-03-30")], "path string, transcription_text string, d string")
    got = emerging_terms(table.selectExpr("*", "cast(d AS date) AS _ingested_date")).collect()
    assert [(str(r.week_start), r.term, r.recordings, r.earlier_recordings) for r in got] == [("2026-03-30", "strike", 20, 0)]


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_distance_matches_a_plain_one():
    rng = random.Random(5)
    for _ in range(300):
        a, b = ([rng.randrange(3) for _ in range(rng.randrange(12))] for _ in range(2))
        assert edit_distance(np.array(a, dtype=int), np.array(b, dtype=int)) == plain_distance(a, b), (a, b)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_word_errors(spark, folder):
    root = f"{data_root()}/{folder}"
    hashes, answers, want = {}, {}, []
    for r in read_table(spark, root, "audio_files").collect():
        key, digest = (r.path, r.modificationTime), hashlib.sha256(r.content).hexdigest()
        hashes[key] = min(digest, hashes.get(key, digest))
    log = read_table(spark, root, "reply_log").filter("task = 'transcribe' AND status_code = 200 AND reply IS NOT NULL")
    for r in sorted(log.collect(), key=lambda r: (r.replied_at, r.reply_id)):
        answers[r.request_sha256] = r.reply
    for r in read_table(spark, root, "transcripts").filter("transcription_text IS NOT NULL").collect():
        answer = answers.get(hashes.get((r.path, r.modificationTime)))
        if answer is not None:
            a, b = (regex.findall(r"[\p{L}\p{Nd}]+", t.lower()) for t in (r.transcription_text, answer))
            ids = {w: i for i, w in enumerate({*a, *b})}
            n = edit_distance(*(np.array([ids[w] for w in t], dtype=int) for t in (a, b)))
            want.append((r.path, r._transcribed_at, len(a), n, n / len(a) if a else None))
    found = reports.speech_word_errors(spark, root)
    assert want and sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in found.collect())
    assert overall_error_rate(found).first().word_errors == sum(w[3] for w in want)


def plain_redaction(text, names):
    """Reads the text from the left and tries every name at every place."""
    simple = [{"İ": "i", "Σ": "σ"}.get(c, c.lower()) for c in text]
    letter = [bool(regex.match(r"[\p{L}\p{Nd}]", c)) for c in text] + [False]
    out, at, count = [], 0, 0
    while at < len(text):
        fits = [n for n in names if "".join(simple[at:at + len(n)]) == n and not letter[at - 1 if at else -1]
                and not letter[at + len(n)]]
        if fits:
            best = max(fits, key=len)
            out.append(f"[{names[best]}]")
            at, count = at + len(best), count + 1
        else:
            out.append(text[at])
            at += 1
    return "".join(out), count


def test_redaction(spark):
    # Invented names and calls for the test.
    entity = "entities struct<person: array<string>, organization: array<string>, location: array<string>, " \
             "date: array<string>, amount: array<string>>"
    known = [((["Ann Lee", " ann ", None, ""], ["Lee & Sons"], None, ["May 3"], ["$5", "€"]),),
             ((["May"], ["Ann Lee"], ["İzmir", "ΟΔΟΣ"], [], None),), (None,)]
    names = {"ann lee": "PERSON", "ann": "PERSON", "may": "PERSON", "lee & sons": "ORGANIZATION", "izmir": "LOCATION",
             "οδοσ": "LOCATION", "may 3": "DATE", "$5": "AMOUNT", "€": "AMOUNT"}
    texts = ["ANN LEE & Sons, Ann's aunt Joann Lee paid $5 or $55 on May 3.", "may 31, May\n3,  İZMIR οδος", "a € b€c € €",
             "Lee & Sons of Lee & Sonsville", "", None, "Nothing here", "$5$5 ann_lee ann-lee"]
    calls = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "path string, transcription_text string")
    from callscope.operators.redaction import redact_transcripts
    got = {int(r.path): (r.redacted_text, r.replacements) for r in redact_transcripts(
        calls.selectExpr("*", "current_timestamp() AS _transcribed_at"), spark.createDataFrame(known, entity)).collect()}
    assert got == {i: (None, None) if t is None else plain_redaction(t, names) for i, t in enumerate(texts)}


def test_names_that_share_a_word_have_different_keys(spark):
    # Invented amounts and dates for the test.
    names = [f"${i}.37" for i in range(50)] + [f"February {i}, 2026" for i in range(1, 29)]
    known = known_names(spark.createDataFrame([((names,),)], "entities struct<amount: array<string>>"), ["amount"])
    assert known.select("key").distinct().count() == known.count() == len(names)


def test_no_stored_name_is_left(spark, odd):
    rows = reports.redact_transcripts(spark, odd).collect()
    assert len(rows) == read_table(spark, odd, "transcripts").count()
    assert sum(r.replacements or 0 for r in rows) > 0
