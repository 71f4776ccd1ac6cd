"""An inverted index of transcripts, so that a search reads the entries of its own words and no text.

Each entry says how often a recording's latest text has a word. The index is only ever added to: when a recording gets
a newer text, entries with negative counts take back those of the one before. The sum over a recording's entries is
always that of its latest text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.operators.search import WORD_CLASS, latest_texts, query_terms

#: Folders that the words are dealt to; a search opens those of its words only.
BUCKETS = 64


def bucket_of(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(BUCKETS)).cast("int")


def term_counts(transcripts: DataFrame) -> DataFrame:
    """How often each word occurs in the latest text of each path: columns term, path and hits."""
    words = F.regexp_extract_all(F.lower("transcription_text"), F.lit(f"{WORD_CLASS}+"), F.lit(0))
    return latest_texts(transcripts, words).select("path", F.explode("score").alias("term")).groupBy("term", "path").agg(
        F.count("*").alias("hits"))


def new_entries(transcripts: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The entries to add for new ``transcripts``, given those that the index knows already."""
    if earlier is None:
        entries = term_counts(transcripts)
    else:
        known = earlier.join(transcripts.select("path").distinct(), "path", "left_semi")
        entries = (term_counts(known).withColumn("hits", -F.col("hits"))
                   .unionByName(term_counts(known.unionByName(transcripts))).groupBy("term", "path")
                   .agg(F.sum("hits").alias("hits")).filter("hits <> 0"))
    return entries.withColumn("bucket", bucket_of(F.col("term")))


def search_index(index: DataFrame, query: str, k: int = 10) -> DataFrame:
    """The same ranks as ``search.search_transcripts``, from the index."""
    terms = query_terms(query)
    if not terms:
        return index.sparkSession.createDataFrame([], "rank int, path string, score bigint")
    buckets = [row[0] for row in index.sparkSession.createDataFrame([(t,) for t in terms], "term string").select(
        bucket_of(F.col("term"))).distinct().collect()]
    found = (index.filter(F.col("bucket").isin(buckets) & F.col("term").isin(terms)).groupBy("path")
             .agg(F.sum("hits").alias("score")).filter("score > 0"))
    order = [F.desc("score"), F.col("path").asc_nulls_first()]
    return found.orderBy(*order).limit(k).select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "path", "score")
