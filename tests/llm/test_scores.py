"""Quality votes, resemblance scores and the secret filter: exact counts and held-out accuracy."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from callscope.llm import language_model
from callscope.llm.language_model import cross_entropy_difference, resemblance_to_good_documents
from callscope.llm.quality import base_failed, judge_quality
from callscope.llm.secrets import covered_by_words, find_candidates, find_secrets
from tests.conftest import data_root
from tests.llm.odd_rows import documents, nothing


def test_text_counts_match_brute_force(spark):
    docs, rows = documents(spark)
    extra = [(900, "a b c d e f\n\n \na b c d e f\n<b>&| #*$%", None, None, ""), (901, "x x x x x x", None, None, "")]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    for i, text, *_ in rows + extra:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        hit = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        c = got[i].counts
        assert (c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words) == (
            len(words), sum(map(len, words)), sum((text or "").count(s) for s in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(hit))
    assert judge_quality(nothing(spark)).count() == 0


def test_votes_agree_with_people(spark):
    """Labels are not used by the votes, so all of them are held out."""
    root = os.path.join(data_root(), "sf0.1")
    judged = judge_quality(spark.read.parquet(f"{root}/documents.parquet"))
    labels = spark.read.parquet(f"{root}/labels.parquet").where("quality IS NOT NULL")
    kept = (~base_failed() & (F.col("p_good") >= 0.5)).alias("kept")
    counts = {(r.quality, r.kept): r["count"] for r in judged.where("counts.n_words >= 10").join(labels, "doc_id")
              .groupBy("quality", kept).count().collect()}
    assert counts[1, True] >= 0.98 * (counts[1, True] + counts.get((1, False), 0))
    assert counts[0, False] >= 0.97 * (counts[0, False] + counts.get((0, True), 0))


def test_texts_like_the_target_score_lower(spark):
    root = os.path.join(data_root(), "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    target = (F.col("lang") == "de") & (F.col("doc_id") % 2 == 0)
    scored = cross_entropy_difference(docs.withColumn("target", target), "target").where("doc_id % 2 = 1")
    means = {r.lang: r.mean for r in scored.groupBy("lang").agg(F.avg("loss_difference").alias("mean")).collect()}
    assert means["de"] < min(v for k, v in means.items() if k != "de") - 1


def test_scrambled_words_resemble_good_documents_less(spark, tmp_path):
    good = "the quick brown fox jumps over a lazy dog while seven small birds sing"
    scrambled = "dog a birds the over sing brown while lazy jumps seven fox small quick"
    docs = [(i, good) for i in range(30)] + [(i, scrambled) for i in range(30, 60)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r.loss_difference for r in resemblance_to_good_documents(spark, str(tmp_path)).collect()}
    assert got[25] < got[35] - 0.5


@pytest.mark.parametrize("order", [1, 2])
def test_losses_match_brute_force(spark, order):
    """However few words and pairs are sent to the tasks, all of them count."""
    rows = [(1, "the cat sat on the mat", True), (2, "The cat sat", False), (2, "The cat sat", False),
            (3, "a dog and the cat", True), (4, "mat", None), (5, " ", True), (6, None, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    texts = [((text or "").lower().split(), bool(target)) for _, text, target in rows]
    expected = {}

    def grams(words):
        return [(a if order == 2 else None, b) for a, b in zip([None, *words], words)]

    for kind in (True, False):
        chosen = [words for words, target in texts if target or not kind]
        pairs = Counter(p for words in chosen for p in grams(words))
        single, before = Counter(w for words in chosen for w in words), Counter()
        for (a, _), n in pairs.items():
            before[a] += n
        size = sum(single.values()) + len({w for words, _ in texts for w in words})
        for (i, *_), (words, _) in zip(rows, texts):
            losses = [-math.log((pairs[a, w] + 20 * (single[w] + 1) / size) / (before[a] + 20))
                      for a, w in grams(words)]
            expected[i, kind] = sum(losses) / len(losses) if losses else None
    for words, pairs in ((0, 0), (4, 1000), (1000, 4), (1000, 1000)):
        got = cross_entropy_difference(docs, "target", order=order, sent_words=words, sent_pairs=pairs).collect()
        assert len(got) == len(rows)
        for r in got:
            for value, kind in ((r.target_loss, True), (r.background_loss, False)):
                assert value == (expected[r.doc_id, kind] and pytest.approx(expected[r.doc_id, kind], rel=1e-5))


def test_counting_gives_one_answer_for_each_block_and_bucket():
    """Not one for each text and bucket: those would grow faster than the corpus."""
    rng = np.random.default_rng(3)
    word, row = rng.integers(1, 500, 6000), np.sort(rng.integers(0, 1000, 6000))
    target = np.arange(1000) % 3 == 0
    block = language_model.Block(np.zeros_like(word), word, row, np.arange(1000), target)
    sent = pa.Table.from_batches([language_model.send(block, name, language_model.CONTEXTS, word > 0, word, 8)
                                  for name in (1, 2)])
    count, sums = language_model.count_rest(None, (1.0, 1.0)), np.zeros((2, 1000))
    for bucket in range(8):
        answers = count(sent.filter(pc.equal(sent["bucket"], bucket)))
        assert answers["block"].to_pylist() == [1, 2]
        for answer in answers.to_pylist():
            np.add.at(sums[0], answer["rows"], answer["target_sum"])
            np.add.at(sums[1], answer["rows"], answer["background_sum"])
    for got, own in zip(sums, (target[row], np.ones(6000))):
        n = 2 * np.bincount(word, weights=own)
        assert got == pytest.approx(2 * np.bincount(row, weights=np.log(n[word] + 20), minlength=1000))


def test_scores_of_odd_rows(spark):
    docs, rows = documents(spark)
    got = {r.doc_id: r for r in cross_entropy_difference(docs.withColumn("t", F.lit(None)), "t").collect()}
    for i, text, *_ in rows:
        assert got[i].n_tokens == len((text or "").split())
        assert (got[i].loss_difference is None) == (not (text or "").strip())
        assert got[i].n_words == "clash"
    assert cross_entropy_difference(nothing(spark).withColumn("t", F.lit(True)), "t").count() == 0


def test_forest_tells_secrets_from_long_words(spark):
    import random
    rng = random.Random(5)

    def text(secret: bool) -> str:
        # Made-up credentials and identifiers.
        if secret:
            return f'the api_key = "{"".join(rng.choice("0123456789abcdef") for _ in range(40))}" is set'
        return f"see the {''.join(rng.choice(['ever', 'green', 'under', 'stand', 'ing']) for _ in range(6))} in here"

    rows = [(i, text(i % 3 == 0), "src/app.py") for i in range(600)] + [(900, None, None), (901, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labelled = find_candidates(docs.where("doc_id < 300")).withColumn("is_secret", (F.col("doc_id") % 3 == 0).cast("int"))
    words = spark.createDataFrame([("ever",), ("green",), ("under",), ("stand",), ("ing",)], "word string")
    found = find_secrets(docs.where("doc_id >= 300"), labelled, words).collect()
    assert len(found) == 300
    assert sum(r.is_secret == (r.doc_id % 3 == 0) for r in found) >= 297


def made_up_key(rng, form):
    """A made-up credential of the given form."""
    import string
    letters = {"hex": "0123456789abcdef", "cloud": string.ascii_uppercase + string.digits,
               "base64": string.ascii_letters + string.digits + "+/"}[form]
    body = "".join(rng.choice(letters) for _ in range({"hex": 40, "cloud": 16, "base64": 43}[form]))
    return {"hex": body, "cloud": "AKIA" + body, "base64": body + "="}[form]


def test_every_form_of_secret_is_found_in_held_out_texts(spark):
    import random
    rng = random.Random(8)
    forms = ["hex", "cloud", "base64"]
    parts = ["customer", "settings", "window", "number", "update", "report"]

    def row(i):
        # Made-up credentials, and names and paths that are as long.
        if i % 2:
            name = rng.choice(["production_api_key=", 'token = "', "secret: "])
            return i, f"set {name}{made_up_key(rng, forms[i // 2 % 3])} first", "conf/app.env"
        return i, f"see {rng.choice('_/.-').join(rng.sample(parts, 4))} or {'='.join(rng.sample(parts, 2))} first", "conf/app.env"

    docs = spark.createDataFrame([row(i) for i in range(900)], "doc_id long, text string, source string")
    key = F.col("candidate").rlike("[0-9]")
    labelled = find_candidates(docs.where("doc_id < 450")).withColumn("is_secret", key.cast("int"))
    words = spark.createDataFrame([(p,) for p in parts], "word string")
    found = find_secrets(docs.where("doc_id >= 450"), labelled, words).collect()
    for form in range(3):
        wanted = {i for i in range(450, 900) if i % 2 and i // 2 % 3 == form}
        assert len(wanted & {r.doc_id for r in found if r.is_secret}) >= 0.95 * len(wanted)
    flagged = [r for r in found if r.is_secret]
    assert sum(any(ch.isdigit() for ch in r.candidate) for r in flagged) >= 0.95 * len(flagged)


def test_candidates_with_their_surroundings(spark):
    key = "0123456789abcdef"    # made up for the test
    texts = [(1, f"a {key} b={key}é {key}", "p"), (2, None, "p"), (3, "", None), (4, f"long_setting_name={key}==", None),
             (5, "x" * 3_000_000, "p")]
    docs = spark.createDataFrame([(*t, "clash") for t in texts], "doc_id long, text string, source string, candidate string")
    got = sorted((r.doc_id, r.candidate[:20], r.before[-6:], r.after[:4]) for r in find_candidates(docs).collect())
    assert got == sorted([
        (1, key, "a ", " b="), (1, key, "def b=", "é "), (1, key, "cdefé ", ""), (4, "long_setting_name", "", "="),
        (4, key + "==", "_name=", ""), (5, "x" * 20, "", "")])
    none = find_candidates(docs).withColumn("is_secret", F.lit(1))
    words = spark.createDataFrame([("long",), (None,)], "word string")
    judged = find_secrets(docs.unionAll(docs), none, words).collect()
    assert {(r.doc_id, r.occurrences) for r in judged} == {(1, 6), (4, 2), (5, 2)}
    assert all(r.p_secret is None and r.is_secret is None for r in judged)
    assert find_secrets(nothing(spark), none, words).count() == 0


def test_dictionary_words_cover_candidates(spark):
    words = ["ever", "green", "reen", "vergr", "seven", "event"]
    strings = ["evergreen_seventeen", "0123456789abcdef", "xxsevergreenxxxxxx", "EVENTEVENTevent1"]
    got = {r.candidate: r.covered for r in covered_by_words(
        spark.createDataFrame([(s,) for s in strings], "candidate string"),
        spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    for s in strings:
        inside = {i for w in words for at in range(len(s)) if s.lower().startswith(w, at) for i in range(at, at + len(w))}
        assert got.get(s, 0) == len(inside)
