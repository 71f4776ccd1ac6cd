"""Words that suddenly come up in far more calls than before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.operators.search import WORD_CLASS

#: Score above which a difference is unlikely (1 in 1000) to be chance.
MIN_SCORE = 10.83
EARLIER_WEEKS = 4


def likelihood_ratio(a: Column, n: Column, b: Column, m: Column) -> Column:
    """How much better two separate rates, a of n and b of m, explain the counts than a common one."""
    p = (a + b) / (n + m)

    def term(count: Column, expected: Column) -> Column:
        return F.when(count == 0, F.lit(0.0)).otherwise(count * F.log(count / expected))

    return 2 * (term(a, n * p) + term(n - a, n * (1 - p)) + term(b, m * p) + term(m - b, m * (1 - p)))


def _recordings_by_week(seen: DataFrame, *keys: str) -> DataFrame:
    """Distinct recordings per key, in each week and in the weeks before it, from rows of path, week and keys.

    Each recording is counted once for all weeks it belongs to, so no count has to tell recordings apart.
    """
    weeks = seen.groupBy("path", *keys).agg(F.collect_set("week").alias("weeks"))
    later = F.array_distinct(F.flatten(F.transform("weeks", lambda week: F.transform(
        F.array(*[F.lit(i) for i in range(1, EARLIER_WEEKS + 1)]), lambda i: F.date_add(week, i * 7)))))
    both = F.concat(F.transform("weeks", lambda week: F.struct(week.alias("week_start"), F.lit(1).alias("now"),
                                                               F.lit(0).alias("before"))),
                    F.transform(later, lambda week: F.struct(week.alias("week_start"), F.lit(0).alias("now"),
                                                             F.lit(1).alias("before"))))
    return weeks.select(*keys, F.inline(both)).groupBy("week_start", *keys).agg(
        F.sum("now").alias("recordings"), F.sum("before").alias("earlier_recordings"))


def emerging_terms(transcripts: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Words that a larger share of a week's recordings has than of those of the four weeks before.

    Weeks start on Monday. Words are runs of letters and digits, lower-cased. A recording is a path with a text, and has
    a word if one of its texts does. Weeks without earlier recordings give no rows.
    """
    texts = transcripts.filter("transcription_text IS NOT NULL AND _ingested_date IS NOT NULL").select(
        "path", F.date_sub("_ingested_date", F.weekday("_ingested_date")).alias("week"), "transcription_text")
    words = F.array_distinct(F.regexp_extract_all(F.lower("transcription_text"), F.lit(f"{WORD_CLASS}+"), F.lit(0)))
    terms = _recordings_by_week(texts.select("path", "week", F.explode(words).alias("term")), "term")
    totals = _recordings_by_week(texts.select("path", "week")).select(
        "week_start", F.col("recordings").alias("n"), F.col("earlier_recordings").alias("m"))
    a, b, n, m = (F.col(c) for c in ("recordings", "earlier_recordings", "n", "m"))
    rising = terms.join(totals, "week_start").filter((m > 0) & (a * m > b * n))
    return rising.select("week_start", "term", "recordings", "earlier_recordings",
                         likelihood_ratio(a, n, b, m).alias("score")).filter(F.col("score") >= min_score)


EMERGING_TERMS_SQL = r"""
WITH texts AS (
  SELECT path, date_trunc('week', _ingested_date)::DATE AS week, lower(transcription_text) AS text
  FROM transcripts WHERE transcription_text IS NOT NULL),
seen AS (SELECT DISTINCT path, week, unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+')) AS term FROM texts),
weeks AS (SELECT DISTINCT week FROM texts),
totals AS (
  SELECT w.week, count(DISTINCT path) FILTER (WHERE t.week = w.week) AS n,
         count(DISTINCT path) FILTER (WHERE t.week < w.week) AS m
  FROM weeks w JOIN texts t ON t.week BETWEEN w.week - 28 AND w.week GROUP BY w.week),
counts AS (
  SELECT w.week, term, count(DISTINCT path) FILTER (WHERE s.week = w.week) AS a,
         count(DISTINCT path) FILTER (WHERE s.week < w.week) AS b
  FROM weeks w JOIN seen s ON s.week BETWEEN w.week - 28 AND w.week GROUP BY w.week, term),
rates AS (SELECT *, (a + b) / (n + m) AS p FROM counts JOIN totals USING (week) WHERE m > 0 AND a / n > b / m),
scored AS (
  SELECT week AS week_start, term, a AS recordings, b AS earlier_recordings,
         2 * (a * ln(a / (n * p)) + CASE WHEN n = a THEN 0 ELSE (n - a) * ln((n - a) / (n * (1 - p))) END
              + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (m * p)) END
              + CASE WHEN m = b THEN 0 ELSE (m - b) * ln((m - b) / (m * (1 - p))) END) AS score
  FROM rates)
SELECT * FROM scored WHERE score >= 10.83
"""
