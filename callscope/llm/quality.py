"""Scores text quality by weak supervision.

Simple rules vote for or against a document, or abstain. Nobody labels documents: expectation-maximisation compares
how often the rules agree and estimates from that how reliable each vote is. A document is then judged by its
probability of being good, given all votes, so one doubtful sign does not reject it and several do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from callscope.llm.words import SPACES, byte_class, mix, slices, split_words

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS, LETTERS = byte_class((65, 90)), byte_class((48, 57), (65, 90), (97, 122), (0xC0, 0xFF))
NEWLINE = byte_class((10, 10))
REPEAT_WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals",
          "n_exclamations", "n_bare_words", "n_stutters"]
GOOD, BAD, ABSTAIN = 1, 0, 2


def repeats(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags values found more than once under the same owner, and all but one of each such group."""
    values = mix(values ^ mix(owner))
    order = np.argsort(values)
    same = values[order][1:] == values[order][:-1]
    again, extra = np.zeros(len(values), dtype=bool), np.zeros(len(values), dtype=bool)
    extra[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, extra


def count_text(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts, SPACES)
    lines = split_words(texts, NEWLINE)
    data, begin = words.data, words.begin

    def per_text(flags: np.ndarray, bounds: np.ndarray = begin) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[bounds])

    visible = np.append(0, np.cumsum(~SPACES[data]))
    full = visible[lines.end] > visible[lines.start]
    lettered = np.append(0, np.cumsum(LETTERS[data]))
    same_line = repeats(lines.text_of(), lines.hashes())[1] & full
    hashes, owner = words.hashes(), words.text_of()
    stutter = np.zeros(len(hashes), dtype=bool)
    stutter[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    last = len(hashes) - REPEAT_WINDOW + 1
    hit = np.zeros(len(hashes), dtype=bool)
    if last > 0:
        window = np.zeros(last, dtype=np.uint64)
        for k in range(REPEAT_WINDOW):
            window = mix(window + hashes[k:k + last])
        inside = np.flatnonzero(owner[:last] == owner[REPEAT_WINDOW - 1:])
        found = inside[repeats(owner[inside], window[inside])[0]]
        for k in range(REPEAT_WINDOW):
            hit[found + k] = True
    return dict(zip(COUNTS, [
        words.counts(), per_text(~SPACES[data] & (data & 0xC0 != 0x80)), per_text(SYMBOLS[data]),
        per_text(same_line, lines.first), per_text(hit, words.first), per_text(full, lines.first),
        per_text(LETTERS[data]), per_text(CAPITALS[data]), per_text(data == ord("!")),
        per_text(lettered[words.start] == lettered[words.end], words.first), per_text(stutter, words.first)]))


def add_counts(text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                counts = count_text(part.column(text_column))
                columns = dict(zip(part.schema.names, part.columns))
                columns["counts"] = pa.StructArray.from_arrays([pa.array(counts[c]) for c in COUNTS], names=COUNTS)
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
    return run


def vote(bad: Column, good: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def rules() -> dict[str, Column]:
    """The votes of each rule, over the column counts."""
    c = {name: F.col(f"counts.{name}") for name in COUNTS}
    return {
        "few_symbols": vote(10 * c["n_symbols"] > c["n_words"], 50 * c["n_symbols"] < c["n_words"]),
        "mostly_letters": vote(10 * c["n_letters"] < 9 * c["word_chars"], 100 * c["n_letters"] > 93 * c["word_chars"]),
        "few_capitals": vote(10 * c["n_capitals"] > 3 * c["n_letters"], 10 * c["n_capitals"] < c["n_letters"]),
        "few_exclamations": vote(10 * c["n_exclamations"] > c["n_words"], 50 * c["n_exclamations"] < c["n_words"]),
        "word_length": vote((c["word_chars"] < 2 * c["n_words"]) | (c["word_chars"] > 7 * c["n_words"]),
                            c["word_chars"].between(3 * c["n_words"], 6 * c["n_words"])),
        "whole_words": vote(10 * c["n_bare_words"] > c["n_words"], 50 * c["n_bare_words"] < c["n_words"]),
        "little_repetition": vote((10 * c["n_dup_lines"] > 3 * c["n_lines"])
                                  | (10 * c["n_stutters"] > 3 * c["n_words"])
                                  | (100 * c["n_repeat_words"] > 15 * c["n_words"]), F.lit(False)),
    }


def fit(votes: np.ndarray, counts: np.ndarray, turns: int = 200) -> np.ndarray:
    """Probability that a document with each row of votes is good, by expectation-maximisation.

    Votes are assumed independent given the class. Every turn estimates how often each rule casts each vote over
    good and over bad documents, then the probability of each row. The start trusts documents without a bad vote,
    and a rule's bad vote never counts in favour of a document, which settles which class is the good one.
    """
    cast = votes[:, :, None] == np.array([BAD, GOOD, ABSTAIN])
    good = 0.99 * 0.3 ** (votes == BAD).sum(axis=1)
    for _ in range(turns):
        weight = np.stack([1 - good, good]) * counts
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        share = np.einsum("cn,nrv->crv", weight, cast) + 0.5
        share /= share.sum(axis=2, keepdims=True)
        gain = np.log(share[1]) - np.log(share[0])
        gain[:, 0] = np.minimum(gain[:, 0], 0)
        score = np.log(prior[1] / prior[0]) + np.einsum("nrv,rv->n", cast, gain)
        good = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
    return good


def judge_quality(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds to each document the columns counts (what the rules look at) and p_good (its probability of being good).

    The votes of all documents are counted by combination. There are at most 3 ** 7 = 2187 combinations, however
    many documents there are; only these counts reach the driver, and only their probabilities return. Null and
    empty texts have no words, and their votes are like any other's. Repeated rows count as often as they occur.
    Columns of `docs` named counts, votes or p_good are replaced; all others stay.
    """
    docs = docs.drop("counts", "votes", "p_good")
    schema = StructType(docs.schema.fields + [StructField("counts", StructType(
        [StructField(name, LongType()) for name in COUNTS]))])

    def voted(frame: DataFrame) -> DataFrame:
        counted = frame.mapInArrow(add_counts(text_column), StructType(
            frame.schema.fields + schema.fields[-1:]))
        return counted.withColumn("votes", F.concat(*[v.cast("string") for v in rules().values()]))

    found = voted(docs.select(text_column)).groupBy("votes").count().collect()
    if not found:
        return voted(docs).withColumn("p_good", F.lit(None).cast("double")).drop("votes")
    good = fit(np.array([[int(v) for v in row.votes] for row in found]), np.array([row["count"] for row in found]))
    known = docs.sparkSession.createDataFrame(
        [(row.votes, float(p)) for row, p in zip(found, good)], "votes string, p_good double")
    return voted(docs).join(F.broadcast(known), "votes").drop("votes")


def base_failed() -> Column:
    """Texts too short or too repetitive to be judged by their votes."""
    return (F.col("counts.n_words") < 10) | (100 * F.col("counts.n_repeat_words") > 20 * F.col("counts.n_words"))


def document_quality(spark, root: str) -> DataFrame:
    """Quality counts and verdict of each stored document."""
    judged = judge_quality(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return judged.select("doc_id", *[f"counts.{c}" for c in COUNTS[:5]], base_failed().alias("base_failed"),
                         (~base_failed() & (F.col("p_good") >= 0.5)).alias("kept"), "p_good")
