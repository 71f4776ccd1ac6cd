"""Learned translations and labels, and search by subject."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callscope.functions import baselines as bl
from callscope.operators import subjects, translation
from callscope.operators.subjects import search_by_subject
from callscope.plans import pipeline, reports
from callscope.sources.tables import read_table, work_root

LETTERS = re.compile(r"[^\W\d_]+")


def brute_table(pairs, rounds):
    """Word weights by the same rounds, one occurrence after the other."""
    spelled = [(LETTERS.findall((a or "").lower()), LETTERS.findall((b or "").lower())) for a, b in pairs]
    spelled = [p for p in spelled if p[0] and p[1]]
    weight = {(e, f): 1.0 for a, b in spelled for e in a for f in b}
    count = {key: sum(key[0] in a and key[1] in b for a, b in spelled) for key in weight}
    for _ in range(rounds):
        received = dict.fromkeys(weight, 0.0)
        for a, b in spelled:
            for f in b:
                total = sum(weight[e, f] for e in a)
                for e in a:
                    received[e, f] += weight[e, f] / total
        totals = {}
        for (e, _), value in received.items():
            totals[e] = totals.get(e, 0) + value
        weight = {(e, f): value / totals[e] for (e, f), value in received.items()}
    return {key: (count[key], weight[key]) for key in weight}


def made_up_pairs(n, seed=4):
    """Invented English calls with an invented word-by-word translation in another order."""
    rng = random.Random(seed)
    known = {w: w[::-1] + "o" for w in "invoice parcel doctor lawyer window garden river bridge market letter".split()}
    pairs = []
    for _ in range(n):
        words = rng.choices(list(known), k=rng.randrange(3, 9))
        other = [known[w] for w in words]
        rng.shuffle(other)
        pairs.append((" ".join(words).capitalize() + ".", " ".join(other) + "!"))
    return pairs, known


def test_word_table_matches_brute_force(spark):
    pairs, _ = made_up_pairs(30)
    pairs += [("One two", "uno DUE"), ("One two", "uno DUE"), ("Été 12 x", "ESTATE"), (None, "solo"), ("...", "niente"),
              ("nothing", None), ("word " * 300, "parola " * 200)]
    table = spark.createDataFrame(pairs, "text string, translation string").repartition(3)
    for part_pairs in (10**6, 7):
        got = translation.learn_words(table, rounds=4, part_pairs=part_pairs).collect()
        want = brute_table(pairs, 4)
        assert {(r.word, r.translated_word): r.pairs for r in got} == {k: v[0] for k, v in want.items()}
        assert all(math.isclose(r.probability, want[r.word, r.translated_word][1], rel_tol=1e-9, abs_tol=1e-12)
                   for r in got)
    assert translation.learn_words(table.limit(0)).count() == 0


def test_a_weight_is_looked_up_once_for_many_texts(monkeypatch):
    asked = []

    def probability(word, other):
        asked.append(len(word))
        return (word % 7 + other % 5 + 1) / 12

    texts = pa.array([[*range(i % 3, 30), 4, 4] for i in range(200)], pa.list_(pa.int64()))
    translations = pa.array([[*range(100, 120 - i % 2), 101] for i in range(200)], pa.list_(pa.int64()))
    source, other = translation.count_words(texts), translation.count_words(translations)

    def received():
        sums = {}
        for batch in translation.split_texts(source, other, probability):
            for word, translated, pairs, share in zip(*(c.to_pylist() for c in batch.columns)):
                n, total = sums.get((word, translated), (0, 0.0))
                sums[word, translated] = n + pairs, total + share
        return sums

    together = received()
    assert asked == [30 * 20]
    monkeypatch.setattr(translation, "CELLS", 100)
    apart = received()
    assert together.keys() == apart.keys()
    assert all(together[k][0] == apart[k][0] and math.isclose(together[k][1], apart[k][1]) for k in apart)


def test_learned_words_translate_unseen_texts(spark):
    pairs, known = made_up_pairs(400)
    table = translation.learn_words(spark.createDataFrame(pairs[:300], "text string, translation string"))
    calls = spark.createDataFrame([(str(i), text) for i, (text, _) in enumerate(pairs[300:])] + [("x", "Unseen, THE river")],
                                  "path string, transcription_text string").withColumn("_transcribed_at", F.lit(None))
    learned = {r.path: r.translation_it for r in translation.translate_by_words(calls, table).collect()}
    glossary = {r.path: r[1] for r in calls.select("path", bl.task_translate(F.col("transcription_text"))).collect()}

    def shared(found):
        return sum(len(set(LETTERS.findall(found[str(i)].lower())) & set(LETTERS.findall(other)))
                   for i, (_, other) in enumerate(pairs[300:]))

    everything = sum(len(set(LETTERS.findall(other))) for _, other in pairs[300:])
    assert shared(learned) > 0.95 * everything > shared(glossary)
    assert learned["x"] == f"Unseen, THE {known['river']}"


def test_translations_from_logged_replies(spark, sf0001):
    out = work_root(spark, "words")
    table = pipeline.learn_translations(spark, sf0001, rounds=2, out_root=out)
    texts = translation.translated_texts(read_table(spark, sf0001, "transcripts"), read_table(spark, sf0001, "reply_log"))
    assert texts.count() > 0
    off = table.groupBy("word").agg(F.sum("probability").alias("p")).filter("abs(p - 1) > 1e-6")
    assert off.count() == 0
    assert reports.translate_with_learned_words(spark, sf0001, out).count() == reports.nonblank_transcripts(
        spark, sf0001).count()


def test_labels_are_learned_from_examples(spark, sf001):
    """Invented calls whose wording decides the label, with a label that no word list knows."""
    rng = random.Random(6)
    cues = {"gardening": "tulip spade compost".split(), "sailing": "mast harbour anchor".split(), "general": [""]}
    moods = {"positive": "splendid", "negative": "dreadful", "neutral": ""}
    filler = [f"filler{i}" for i in range(80)]
    rows = []
    for i in range(1500):
        topic, mood = rng.choice(list(cues)), rng.choice(list(moods))
        words = rng.choices(filler, k=25) + [rng.choice(cues[topic]), moods[mood]]
        rng.shuffle(words)
        rows.append((str(i), " ".join(words), f" {topic.upper()}\n", mood))
    root = work_root(spark, "labels")
    table = spark.createDataFrame(rows, "path string, transcription_text string, topic string, sentiment string")
    for name in ("transcripts", "nlp_prompt"):
        stored = read_table(spark, sf001, name).limit(0)
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in stored.schema if f.name not in table.columns]
        table.select("*", *missing).select(*stored.columns).write.parquet(f"{root}/{name}.parquet")
    got = {r.path: r for r in pipeline.learn_labels(spark, root, list(cues), [*moods, "mixed"], root).collect()}
    held = [r for r in rows if got[r[0]].held_out]
    assert len(got) == 1500 and 150 < len(held) < 450
    for kind, place in (("topic", 2), ("sentiment", 3)):
        right = sum(getattr(got[r[0]], kind) == r[place].strip().lower() for r in held)
        stored = {r.kind: r for r in spark.read.parquet(f"{root}/label_agreement.parquet").collect()}[kind]
        assert right / len(held) == stored.agreement > 0.9 and stored.n_held_out == len(held)
    none = pipeline.learn_labels(spark, root, ["unused"], ["positive"]).select("topic", "sentiment").distinct().collect()
    assert [tuple(r) for r in none] == [(None, "positive")]


def brute_nearest(vectors, question, k, own=None):
    usable = {i: np.array(v, float) for i, v in vectors.items() if i != own and v and len(v) == len(question)
              and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    q = np.array(question, float)
    return sorted(((float(v @ q / np.linalg.norm(v) / np.linalg.norm(q)), i) for i, v in usable.items()),
                  key=lambda x: (-x[0], x[1]))[:k]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 16))
    rows = {i: (centres[i % 12] + 0.6 * rng.normal(size=16)).astype(np.float32).tolist() for i in range(3000)}
    rows |= {5000 + i: rows[3] for i in range(40)} | {5100 + i: [1.0, float(i)] for i in range(3)}
    odd = {6000: None, 6001: [], 6002: [0.0] * 16, 6003: [None] + [1.0] * 15, 6004: [math.nan] * 16, 6005: [math.inf] * 16}
    rows = {i: v for i, v in rows.items()} | odd
    table = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<float>").repartition(4)
    got = {}
    for r in search_by_subject(table, k=5).collect():
        got.setdefault(r.vec_id, {})[r.rank] = (r.found_id, r.similarity)
    assert set(got) == set(rows) - set(odd)
    asked, found = 0, 0
    for i in [*range(0, 3000, 20), *range(5000, 5040), 5100, 5101]:
        want = brute_nearest(rows, rows[i], 5, i)
        assert sorted(got[i]) == list(range(1, len(want) + 1))
        for other, similarity in got[i].values():
            exact = brute_nearest({other: rows[other]}, rows[i], 1)[0][0]
            assert math.isclose(similarity, exact, abs_tol=1e-9) and other != i
        asked += len(want)
        found += sum(s >= want[-1][0] - 1e-9 for _, s in got[i].values())
    assert found >= 0.95 * asked
    question = spark.createDataFrame([(3, rows[3])], "vec_id long, embedding array<float>")
    near = search_by_subject(table, question, k=3).orderBy("rank").collect()
    assert [r.found_id for r in near] == [3, 5000, 5001]
    assert search_by_subject(table.limit(0)).count() == 0


def test_a_question_travels_to_few_tasks(spark, monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(10_000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    keep = subjects.keep

    def count_questions(*_):
        def run(members, questions):
            name = questions["id"][0].as_py() * 1000 + members["id"][0].as_py() % 1000 if len(members) and len(questions) else 0
            return pa.table({"question": [name], "found": [len(questions)], "similarity": [0.0]})
        return run

    class Counted(Exception):
        pass

    def counted(df, purpose):
        if purpose == "near":
            raise Counted(df.agg(F.sum("found")).first()[0])
        return keep(df, purpose)

    monkeypatch.setattr(subjects, "nearest_in_block", count_questions)
    monkeypatch.setattr(subjects, "keep", counted)
    with pytest.raises(Counted) as sent:
        search_by_subject(table)
    assert len(vectors) <= sent.value.args[0] <= 8 * len(vectors)


def test_stored_vectors_are_found(spark, sf001):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    got = {}
    for r in reports.search_by_subject(spark, sf001).collect():
        got.setdefault(r.vec_id, []).append(r.similarity)
    asked = [i for i in vectors if i % 20 == 0 and i in got]
    want = {i: brute_nearest(vectors, vectors[i], 10, i) for i in asked}
    hits = sum(sum(s >= want[i][-1][0] - 1e-9 for s in got[i]) for i in asked)
    assert asked and hits >= 0.9 * sum(len(w) for w in want.values())
