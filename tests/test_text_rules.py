"""Exact white-space, path and label rules on small hand-made rows."""

from pyspark.sql import functions as F

from callscope.functions import text as tx
from callscope.functions.entities import entities_parsed, parse_entities
from callscope.operators import evaluation as ev
from callscope.schemas import SENTIMENTS


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_blank_rule_and_word_count(spark):
    values = [None, "", "   ", "\n", "a b\n", "a b", "  a  b  ", "\ta"]
    assert _one(spark, values, tx.is_nonblank) == [False, False, False, True, True, True, True, True]
    assert _one(spark, values, tx.word_count) == [None, 1, 1, 2, 3, 1, 2, 2]
    assert _one(spark, values, tx.text_length) == [None, 0, 3, 1, 4, 3, 8, 2]


def test_paths(spark):
    paths = ["/a/b/call 7 (copy).mp3", "/a/x.wav.part", "/a/CALL_1.WAV", "/a/noext", "name.ogg",
             "/a.b/c"]
    assert _one(spark, paths, tx.file_name) == ["call 7 (copy).mp3", "x.wav.part", "CALL_1.WAV",
                                                 "noext", "name.ogg", "c"]
    assert _one(spark, paths, tx.file_extension) == ["mp3", "part", "wav", "", "ogg", "b/c"]
    hidden = ["/a/_h.wav", "/a/.dot.wav", "/a/ok.wav", "/_dir/ok.wav"]
    assert _one(spark, hidden, tx.is_hidden_name) == [True, True, False, False]


def test_python_strip_set(spark):
    # Every character Python's str.strip removes, around a label.
    spaces = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
    values = [spaces + "Neutral" + spaces, "Neutral.", "**NEUTRAL**", " LEGAL\n", None, "​neutral"]
    got = _one(spark, values, lambda c: tx.clean_label(c, SENTIMENTS))
    assert got == ["neutral", None, None, None, None, None]
    assert _one(spark, ["", "\n  ", ".", "\u001c\u001d", "x"], tx.has_visible_text) == \
        [False, False, True, False, True]


def test_entity_replies(spark):
    # Model replies made up for the test, well-formed and malformed.
    replies = ['{"person":["x"]}', '{"person":["x"]} and some prose', '  {"person":["x"]}',
               '{"person":"x","location":["y"]}', '{"amount":[120, 2.5]}', '```json\n{"person":["x"]}\n```',
               'Here: {"person":["x"]}', '{"Person":["x"]}', '[{"person":["x"]}]', "null", "", None]
    df = spark.createDataFrame([(r,) for r in replies], "r string").select(
        parse_entities(F.col("r")).alias("e")).select("e", entities_parsed(F.col("e")).alias("p"))
    rows = df.collect()
    as_tuples = [None if r.e is None else tuple(r.e) for r in rows]
    nulls = (None,) * 5
    assert as_tuples == [(["x"], None, None, None, None)] * 3 + [
        (None, None, ["y"], None, None), (None, None, None, None, ["120", "2.5"])] + [nulls] * 5 + [None, None]
    assert [r.p for r in rows] == [True] * 5 + [False] * 7


def test_judge_replies(spark):
    # Judge replies made up for the test.
    replies = ['{"verdict": "pass", "rationale": "ok"}', '{"verdict": "FAIL", "rationale": "no"} tail',
               '```json\n{"verdict": "pass"}\n```', '{"Verdict": "pass"}', '{"rationale": "none"}',
               "It passes.", '{"verdict": "maybe"}', None]
    df = spark.createDataFrame([(r,) for r in replies], "r string")
    got = [tuple(r[0]) for r in df.select(ev.parse_verdict(F.col("r"))).collect()]
    assert got == [(True, "ok"), (False, "no"), (None, None), (None, None), (None, "none"),
                   (None, None), (None, None), (None, None)]


def test_label_checks_follow_strip_then_lower(spark):
    labels = ["Neutral\n", "Neutral.", "", " LEGAL\n", "Topic: legal", "legal."]
    assert _one(spark, labels, lambda c: ev.label_format(c, SENTIMENTS)) == [True, False, False, False,
                                                                              False, False]
    from callscope.schemas import TOPICS
    assert _one(spark, labels, lambda c: ev.label_format(c, TOPICS)) == [False, False, False, True,
                                                                          False, False]
