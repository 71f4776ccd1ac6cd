"""White-space rules against brute-force Python versions on generated strings."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callscope.functions import text as tx
from callscope.schemas import SENTIMENTS

SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace()] + ["​", "­"]
PIECES = st.sampled_from(SPACES + list("aZé.N") + ["neutral", "Mixed"])
TEXTS = st.lists(st.lists(PIECES, max_size=8).map("".join), min_size=1, max_size=40)


def _word_count(t):
    body = t.strip(" ")
    return 1 + len(re.findall(r"[ \t\n\x0b\f\r]+", body))


def _clean(t):
    v = t.strip().lower()
    return v if v in SENTIMENTS else None


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_rules_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", tx.word_count("t").alias("w"), tx.is_nonblank("t").alias("nb"),
                     tx.py_strip("t").alias("s"), tx.has_visible_text("t").alias("v"),
                     tx.clean_label(F.col("t"), SENTIMENTS).alias("c")).collect()
    for r in rows:
        assert r.w == _word_count(r.t)
        assert r.nb == (r.t.strip(" ") != "")
        assert r.s == r.t.strip()
        assert r.v == (r.t.strip() != "")
        assert r.c == _clean(r.t)
