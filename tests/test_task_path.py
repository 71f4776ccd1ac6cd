"""Built-in task-path functions: label sets, found strings, extendable topics."""

import pytest
from pyspark.sql import functions as F

from callscope.functions import baselines as bl
from callscope.operators import enrich
from callscope.schemas import ENTITY_LABELS, SENTIMENTS, TOPICS
from callscope.sources.tables import read_table


def test_outputs_keep_their_shape(spark, sf001):
    rows = enrich.enrich_tasks(read_table(spark, sf001, "transcripts")).collect()
    assert rows
    for r in rows:
        assert r.sentiment in SENTIMENTS and r.topic in TOPICS and r._nlp_model == "ai_functions"
        assert r.summary and len(r.summary) <= len(r.transcription_text.strip()) + 4
        for label in ENTITY_LABELS:
            found = r.entities[label]
            assert found is not None
            assert all(x in r.transcription_text for x in found)
    assert {r.sentiment for r in rows} > {"neutral"}
    assert len({r.topic for r in rows}) >= 3


def test_cues_decide_labels(spark):
    # Made-up call lines for the test.
    texts = ["Thanks, that was excellent.", "This is terrible and I am angry.",
             "Thanks, but the outage was terrible.", "Just checking my opening hours.",
             "My lawyer has the contract and the invoice.", "The doctor sent a prescription."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(bl.task_sentiment(F.col("t")).alias("s"), bl.task_topic(F.col("t")).alias("k")).collect()
    assert [r.s for r in got] == ["positive", "negative", "mixed", "neutral", "neutral", "neutral"]
    assert [r.k for r in got] == ["general", "general", "operational", "general", "legal", "medical"]


def test_topic_list_can_be_extended(spark):
    df = spark.createDataFrame([("My insurance policy claim",), ("an invoice",)], "t string")
    labels = list(TOPICS) + ["insurance"]
    keywords = {**bl.TOPIC_KEYWORDS, "insurance": ("insurance", "policy", "claim")}
    got = [r[0] for r in df.select(bl.task_topic(F.col("t"), labels, keywords)).collect()]
    assert got == ["insurance", "financial"]


def test_translation_is_not_truncated(spark):
    text = " ".join(["thanks for the invoice"] * 3000)
    df = spark.createDataFrame([(text,)], "t string")
    out = df.select(bl.task_translate(F.col("t"))).first()[0]
    assert out.count("grazie") == 3000 and out.count("fattura") == 3000


def test_new_labels_and_targets_work(spark):
    # Made-up call lines for the test.
    df = spark.createDataFrame([("Invoice, please: my INSURANCE claim.",)], "t string")
    topic, entities, italian, german = df.select(
        bl.task_topic(F.col("t"), ["general", "insurance"]), bl.task_entities(F.col("t"), ["person", "product"]),
        bl.task_translate(F.col("t")), bl.task_translate(F.col("t"), "de", {"please": "bitte"})).first()
    assert topic == "insurance"
    assert entities.asDict() == {"person": [], "product": []}
    assert italian.startswith("Fattura, ") and italian.endswith(": mio INSURANCE claim.")
    assert german == "Invoice, bitte: my INSURANCE claim."
    with pytest.raises(ValueError):
        bl.task_translate(F.col("t"), "de")


def test_summary_is_one_telling_passage(spark):
    # Made-up call lines for the test.
    call = "Hello, thank you for calling, my name is Ann. Well. The invoice for the parcel is wrong. Have a nice day."
    spoken = " ".join(f"word{i}" for i in range(900))
    texts = [call, spoken, "Only this", "\n", "  Two\nlines.  ", "a " * 40 + "the invoice was terrible " + "b " * 40, None]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.s for r in table.select("i", bl.task_summary(F.col("t")).alias("s")).collect()}
    assert got[0] == "The invoice for the parcel is wrong."
    assert got[1] in spoken and len(got[1].split()) == 30
    assert (got[2], got[3], got[4], got[6]) == ("Only this", "", "Two lines.", None)
    assert "invoice" in got[5] and len(got[5].split()) <= 30
