"""Compares stored transcripts with a speech endpoint's newer answers to the same files, word by word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.operators.replay import logged_answers, logged_reply
from callscope.operators.search import WORD_CLASS


def word_hashes(text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(f"{WORD_CLASS}+"), F.lit(0))
    return F.transform(words, lambda word: F.xxhash64(word))


def edit_distance(a: np.ndarray, b: np.ndarray) -> int:
    """The least number of inserted, deleted or replaced items that turns one sequence into the other."""
    if len(a) > len(b):
        a, b = b, a
    same = np.append(a != b[:len(a)], True).argmax()
    a, b = a[same:], b[same:]
    same = np.append(a[::-1] != b[::-1][:len(a)], True).argmax()
    a, b = a[:len(a) - same], b[:len(b) - same]
    place = np.arange(len(b) + 1)
    row = place
    for i, word in enumerate(a):
        best = np.minimum(row[1:] + 1, row[:-1] + (b != word))
        # An insertion costs one for each step to the right, so its best start is a running minimum.
        row = np.minimum.accumulate(np.append(i + 1, best) - place) + place
    return int(row[-1])


def count_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stored, newest = ([words.values.to_numpy(zero_copy_only=False) for words in batch.column(c)]
                          for c in ("stored", "newest"))
        errors = [edit_distance(a, b) for a, b in zip(stored, newest)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("path"), batch.column("_transcribed_at"), pa.array([len(a) for a in stored], pa.int64()),
             pa.array(errors, pa.int64())], names=["path", "_transcribed_at", "words", "word_errors"])


def speech_word_errors(transcripts: DataFrame, audio_files: DataFrame, reply_log: DataFrame) -> DataFrame:
    """Words of each stored transcript, and how many the endpoint's newest answer to the same file changes.

    A transcript belongs to the file with its path and modification time. Transcripts without text, file or answer are
    left out; repeated ones stay. error_rate is null for a text without words. Whole texts are compared, as runs of
    letters and digits in lower case. The audio is hashed where it is read and never shuffled.
    """
    files = audio_files.select("path", "modificationTime", F.sha2("content", 256).alias("request_sha256")).groupBy(
        "path", "modificationTime").agg(F.min("request_sha256").alias("request_sha256"))
    answers = logged_answers(reply_log, ["transcribe"]).select(
        "request_sha256", logged_reply(F.col("transcribe")).alias("answer")).filter("answer IS NOT NULL")
    pairs = (transcripts.filter("transcription_text IS NOT NULL").join(files, ["path", "modificationTime"])
             .join(answers, "request_sha256").select("path", "_transcribed_at",
                                                     word_hashes(F.col("transcription_text")).alias("stored"),
                                                     word_hashes(F.col("answer")).alias("newest")))
    found = pairs.mapInArrow(count_errors, "path string, _transcribed_at timestamp, words long, word_errors long")
    return found.withColumn("error_rate", F.try_divide("word_errors", "words"))


def overall_error_rate(errors: DataFrame) -> DataFrame:
    """All word errors over all words."""
    return errors.agg(F.sum("words").alias("words"), F.sum("word_errors").alias("word_errors")).withColumn(
        "error_rate", F.try_divide("word_errors", "words"))
