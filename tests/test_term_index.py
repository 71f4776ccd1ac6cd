"""The inverted index gives the ranks of a search through all texts, however it was built."""

from pyspark.sql import functions as F

from callscope.operators.search import search_transcripts
from callscope.plans import pipeline, reports
from callscope.sources.tables import read_table, work_root, write_table

QUERIES = ["invoice billing refund", "the", "Thanks, EXCELLENT!", "café 5", "unheardof", "...", "doctor lawyer parcel the a"]


def test_index_gives_the_ranks_of_a_full_search(spark, odd, sf001):
    for folder in (odd, sf001):
        out = work_root(spark, "index")
        pipeline.update_term_index(spark, folder, out)
        transcripts = read_table(spark, folder, "transcripts")
        for query in QUERIES:
            assert (reports.search_term_index(spark, out, query, 20).collect()
                    == search_transcripts(transcripts, query, 20).collect())


def test_index_takes_in_new_and_rewritten_texts(spark, odd):
    out, part = work_root(spark, "index"), work_root(spark, "parts")
    rows = read_table(spark, odd, "transcripts")
    # Rewritten texts for the test: later and earlier ones, and two at the same time.
    again = rows.filter("length(path) % 3 = 0").withColumns({
        "transcription_text": F.concat(F.lit("invoice "), F.reverse("transcription_text")),
        "_transcribed_at": F.col("_transcribed_at") + F.expr("make_dt_interval(length(path) % 2 * 2 - 1)")})
    tied = rows.filter("length(path) % 5 = 0").withColumn("transcription_text", F.lit("a refund"))
    for i, new in enumerate((rows, again, tied)):
        write_table(new, part, "transcripts", mode="append")
        pipeline.update_term_index(spark, part, out)
        stored = read_table(spark, part, "transcripts")
        for query in QUERIES[:2]:
            assert (reports.search_term_index(spark, out, query, 50).collect()
                    == search_transcripts(stored, query, 50).collect()), (i, query)
    size = read_table(spark, out, "term_index").count()
    pipeline.update_term_index(spark, part, out)
    assert read_table(spark, out, "term_index").count() == size
    plan = reports.search_term_index(spark, out, "refund")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [bucket" in plan
