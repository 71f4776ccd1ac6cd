"""Keyword search over transcripts: whole-word hit counts, top k recordings."""

from __future__ import annotations

import regex

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.sources.tables import keep

# A word is a maximal run of Unicode letters and decimal digits.
WORD_CLASS = "[\\p{L}\\p{Nd}]"
_WORD = regex.compile(WORD_CLASS + "+")
# Query of the standing search for billing calls.
DEFAULT_QUERY = "invoice billing refund"


def query_terms(query: str) -> list[str]:
    """Distinct lower-cased words of the query, in first-seen order."""
    seen: dict[str, None] = {}
    for word in _WORD.findall(query.lower()):
        seen.setdefault(word, None)
    return list(seen)


def latest_texts(transcripts: DataFrame, score: Column) -> DataFrame:
    """The score of one text per path: that of its latest transcription, ties by the smallest text.

    Texts are scored where they are read. Only the few that share a path and time with
    another are compared, so no other text is shuffled.
    """
    rows = transcripts.filter(F.col("transcription_text").isNotNull())
    latest = keep(rows.groupBy("path", "_transcribed_at").agg(F.count("*").alias("copies"))
                  .groupBy("path").agg(F.max_by("copies", F.coalesce(F.unix_micros("_transcribed_at"), F.lit(-2**63)))
                                       .alias("copies"), F.max("_transcribed_at").alias("latest")), "latest")
    tied = latest.filter("copies > 1").select(F.col("path").alias("tied_path"), "latest")
    smallest = (rows.join(tied, F.col("path").eqNullSafe(F.col("tied_path"))
                          & F.col("_transcribed_at").eqNullSafe(F.col("latest")))
                .groupBy("path").agg(F.min("transcription_text").alias("transcription_text"))
                .select("path", score.alias("score")))
    single = latest.filter("copies = 1").select(F.col("path").alias("single_path"), "latest")
    scored = rows.select("path", "_transcribed_at", score.alias("score"))
    return scored.join(single, F.col("path").eqNullSafe(F.col("single_path"))
                       & F.col("_transcribed_at").eqNullSafe(F.col("latest"))).select("path", "score").union(smallest)


def search_transcripts(transcripts: DataFrame, query: str, k: int = 10) -> DataFrame:
    """The k paths whose latest text has most whole-word hits of the query words, ranked from 1."""
    terms = query_terms(query)
    if not terms:
        return transcripts.sparkSession.createDataFrame([], "rank int, path string, score bigint")
    pattern = (f"(?<!{WORD_CLASS})(?:" + "|".join(regex.escape(t) for t in terms)
               + f")(?!{WORD_CLASS})")
    hits = F.regexp_count(F.lower("transcription_text"), F.lit(pattern)).cast("long")
    scored = latest_texts(transcripts, hits).filter(F.col("score") > 0)
    order = [F.desc("score"), F.col("path").asc_nulls_first()]
    return (scored.orderBy(*order).limit(k)
            .select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "path", "score"))


def search_transcripts_sql(query: str, k: int = 10) -> str:
    """Oracle SQL of the search for a fixed query."""
    terms = query_terms(query)
    alternation = "|".join(terms)
    return f"""
WITH latest AS (
  SELECT path, transcription_text AS text FROM (
    SELECT path, transcription_text,
           row_number() OVER (PARTITION BY path ORDER BY _transcribed_at DESC, transcription_text) AS rn
    FROM transcripts WHERE transcription_text IS NOT NULL) WHERE rn = 1),
scored AS (
  SELECT path, length(list_filter(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{Nd}}]+'),
                                  lambda w: regexp_full_match(w, '{alternation}')))::BIGINT AS score
  FROM latest)
SELECT row_number() OVER (ORDER BY score DESC, path)::INTEGER AS rank, path, score
FROM scored WHERE score > 0 ORDER BY score DESC, path LIMIT {k}
"""


SEARCH_TRANSCRIPTS_SQL = search_transcripts_sql(DEFAULT_QUERY)
