"""Landing-area operators: bronze records and checks on the listing of landed files.

The input is the ``audio_files`` shape: path, modificationTime, length, content,
arrived_at.  Only bronze carries ``content``; every check here works on a narrow
projection without the bytes, so no shuffle moves audio.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import text as tx
from callscope.functions.time import MICROS_PER_DAY, truncate_utc, utc_date
from callscope.schemas import AUDIO_EXTENSIONS

BRONZE_COLUMNS = ("path", "content", "modificationTime", "file_size_bytes", "_ingested_at",
                  "_ingested_date")


def keep_audio_names(files: DataFrame, extensions: Iterable[str] = AUDIO_EXTENSIONS,
                     case_insensitive: bool = False) -> DataFrame:
    """Files whose name is not hidden and ends in a supported extension (the audio glob)."""
    pattern = tx.audio_name_pattern(extensions, case_insensitive)
    return files.filter(tx.file_name("path").rlike(pattern))


def bronze_records(files: DataFrame) -> DataFrame:
    """Bronze columns: ``length`` becomes file_size_bytes, arrival is the ingest stamp and date."""
    return files.select(
        "path", "content", "modificationTime",
        F.col("length").alias("file_size_bytes"),
        F.col("arrived_at").alias("_ingested_at"),
        utc_date(F.col("arrived_at")).alias("_ingested_date"))


def first_landing(files: DataFrame) -> DataFrame:
    """One row per path: the earliest arrived, then earliest modified.

    Spark limits each window group before the shuffle (rank limit), so a path that
    landed many times moves at most one row per input partition.
    """
    order = Window.partitionBy("path").orderBy("arrived_at", "modificationTime")
    return (files.withColumn("_landing", F.row_number().over(order))
            .filter(F.col("_landing") == 1).drop("_landing"))


def rows_to_skip(listing: DataFrame, stored_paths: DataFrame | None = None) -> DataFrame:
    """Row keys of listed files that bronze must not take: later landings of a path, and stored paths.

    The listing has no audio bytes. The result is small unless most files are repeats, so
    an anti-join with it usually leaves the bytes where they are.
    """
    order = Window.partitionBy("path").orderBy("arrived_at", "modificationTime", "source_file", "source_row")
    later = listing.withColumn("_landing", F.row_number().over(order)).filter(F.col("_landing") > 1)
    skip = later.select("source_file", "source_row")
    if stored_paths is not None:
        stored = listing.join(stored_paths.select("path"), "path", "left_semi")
        skip = skip.union(stored.select("source_file", "source_row")).distinct()
    return skip


def backfill_bronze(files: DataFrame, case_insensitive: bool = False,
                    extensions: Iterable[str] = AUDIO_EXTENSIONS) -> DataFrame:
    """Bronze rows of a whole landing listing, in one batch; each path taken once."""
    return bronze_records(first_landing(keep_audio_names(files, extensions, case_insensitive)))


BACKFILL_BRONZE_SQL = r"""
SELECT path, content, modificationTime, length AS file_size_bytes,
       arrived_at AS _ingested_at, CAST(arrived_at AS DATE) AS _ingested_date
FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at, modificationTime) AS rn
      FROM audio_files
      WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1),
                           '^[^_.][^/]*\.(wav|mp3|flac|m4a|ogg|mp4)\z'))
WHERE rn = 1
"""


def parse_audio_paths(files: DataFrame, extensions: Iterable[str] = AUDIO_EXTENSIONS) -> DataFrame:
    """File name, lower-cased extension and the transcription stage's supported flag per row."""
    ext = tx.file_extension("path")
    return files.select(
        "path", tx.file_name("path").alias("file_name"), ext.alias("file_extension"), "length",
        (ext.isin(list(extensions)) & (F.col("length") > 0)).alias("supported"))


PARSE_AUDIO_PATHS_SQL = r"""
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name,
       CASE WHEN contains(path, '.') THEN lower(regexp_extract(path, '\.([^.]*)$', 1)) ELSE '' END
         AS file_extension,
       length,
       (CASE WHEN contains(path, '.') THEN lower(regexp_extract(path, '\.([^.]*)$', 1)) ELSE '' END
          IN ('wav', 'mp3', 'flac', 'm4a', 'ogg', 'mp4')) AND length > 0 AS supported
FROM audio_files
"""


def rejected_audio_files(files: DataFrame, extensions: Iterable[str] = AUDIO_EXTENSIONS) -> DataFrame:
    """Distinct (path, modificationTime) pairs that never reach transcription, with the first reason.

    Reasons in order: hidden_name, unsupported_extension, extension_case, empty_file,
    rewrite (the path's first landing has another modification time).
    """
    narrow = files.select("path", "modificationTime", "length", "arrived_at")
    pairs = narrow.groupBy("path", "modificationTime").agg(
        F.min_by("length", "arrived_at").alias("length"))
    firsts = narrow.groupBy("path").agg(
        F.min(F.struct("arrived_at", "modificationTime")).getField("modificationTime")
        .alias("_first_modified"))
    exts = list(extensions)
    raw = tx.raw_extension("path")
    reason = (F.when(tx.is_hidden_name("path"), "hidden_name")
              .when(~F.lower(raw).isin(exts), "unsupported_extension")
              .when(~raw.isin(exts), "extension_case")
              .when(F.col("length") == 0, "empty_file")
              .when(F.col("_first_modified") != F.col("modificationTime"), "rewrite"))
    return (pairs.join(firsts, "path")
            .select("path", "modificationTime", "length", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


REJECTED_AUDIO_FILES_SQL = r"""
WITH pairs AS (
  SELECT path, modificationTime, arg_min(length, arrived_at) AS length
  FROM audio_files GROUP BY path, modificationTime),
firsts AS (
  SELECT path, modificationTime AS first_modified
  FROM (SELECT path, modificationTime,
               row_number() OVER (PARTITION BY path ORDER BY arrived_at, modificationTime) AS rn
        FROM audio_files) WHERE rn = 1),
labelled AS (
  SELECT p.path, p.modificationTime, p.length,
    CASE WHEN regexp_matches(regexp_extract(p.path, '([^/]*)$', 1), '^[_.]') THEN 'hidden_name'
         WHEN lower(CASE WHEN contains(p.path, '.') THEN regexp_extract(p.path, '\.([^.]*)$', 1) ELSE '' END)
              NOT IN ('wav', 'mp3', 'flac', 'm4a', 'ogg', 'mp4') THEN 'unsupported_extension'
         WHEN (CASE WHEN contains(p.path, '.') THEN regexp_extract(p.path, '\.([^.]*)$', 1) ELSE '' END)
              NOT IN ('wav', 'mp3', 'flac', 'm4a', 'ogg', 'mp4') THEN 'extension_case'
         WHEN p.length = 0 THEN 'empty_file'
         WHEN f.first_modified <> p.modificationTime THEN 'rewrite' END AS reason
  FROM pairs p JOIN firsts f USING (path))
SELECT * FROM labelled WHERE reason IS NOT NULL
"""


def overwritten_recordings(files: DataFrame) -> DataFrame:
    """Paths landed with more than one modification time: rewrites that incremental ingest ignores."""
    return (files.groupBy("path").agg(
        F.count_distinct("modificationTime").alias("versions"),
        F.min("modificationTime").alias("first_modified"),
        F.max("modificationTime").alias("last_modified"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"))
        .filter(F.col("versions") > 1))


OVERWRITTEN_RECORDINGS_SQL = r"""
SELECT path, count(DISTINCT modificationTime) AS versions,
       min(modificationTime) AS first_modified, max(modificationTime) AS last_modified,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM audio_files GROUP BY path HAVING count(DISTINCT modificationTime) > 1
"""


def late_arriving_files(files: DataFrame, max_age_days: int = 7) -> DataFrame:
    """(path, modificationTime) pairs first seen more than ``max_age_days`` after modification."""
    lag_micros = F.unix_micros("arrived_at") - F.unix_micros("modificationTime")
    return (files.groupBy("path", "modificationTime").agg(F.min("arrived_at").alias("arrived_at"))
            .filter(lag_micros > F.lit(max_age_days * MICROS_PER_DAY))
            .select("path", "modificationTime", "arrived_at",
                    F.floor(lag_micros / F.lit(1_000_000)).cast("long").alias("lag_seconds")))


LATE_ARRIVING_FILES_SQL = r"""
SELECT path, modificationTime, arrived_at,
       floor((epoch_us(arrived_at) - epoch_us(modificationTime)) / 1000000)::BIGINT AS lag_seconds
FROM (SELECT path, modificationTime, min(arrived_at) AS arrived_at
      FROM audio_files GROUP BY path, modificationTime)
WHERE epoch_us(arrived_at) - epoch_us(modificationTime) > 7 * 86400000000
"""


def ingest_rate(bronze: DataFrame, grain: str = "day") -> DataFrame:
    """Files and bytes ingested per UTC hour or day; empty periods are absent."""
    period = truncate_utc(F.col("_ingested_at"), grain)
    return (bronze.groupBy(period.alias("period_start"))
            .agg(F.count("*").alias("files"), F.sum("file_size_bytes").alias("bytes"))
            .orderBy("period_start"))


INGEST_RATE_SQL = r"""
WITH bronze AS (""" + BACKFILL_BRONZE_SQL + r""")
SELECT date_trunc('day', _ingested_at) AS period_start, count(*) AS files,
       sum(file_size_bytes)::BIGINT AS bytes
FROM bronze GROUP BY 1 ORDER BY 1
"""
