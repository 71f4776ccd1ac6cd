"""Learns which words of another language each transcript word becomes, and translates with them.

Pairs of a text and its translation are aligned by expectation-maximisation: every translated word is split among the
words of its text in proportion to the current weights, and what a word received becomes its new weights. The pairs stay
in place as word hashes. Only the weights travel, in parts of bounded size that each task looks up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions import text as tx
from callscope.operators.replay import logged_answers, logged_reply
from callscope.sources.tables import keep

#: Word pairs whose weights a task holds at a time: 24 bytes each.
PART_PAIRS = 2**20
#: Cells of the tables of each text's words and its translation's words that are worked on at a time.
CELLS = 2**20
RECEIVED = "word long, translated long, pairs long, received double"


def words(text: Column | str) -> Column:
    """Runs of letters in the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit("\\p{L}+"), F.lit(0))


def translated_texts(transcripts: DataFrame, reply_log: DataFrame) -> DataFrame:
    """Each distinct non-blank text with its latest logged translation: columns text and translation."""
    texts = (transcripts.filter(tx.is_nonblank("transcription_text")).select(F.col("transcription_text").alias("text"))
             .distinct().withColumn("request_sha256", F.sha2("text", 256)))
    replies = logged_answers(reply_log, ["translate"]).select("request_sha256", logged_reply(F.col("translate"))
                                                              .alias("translation"))
    return texts.join(replies.filter("translation IS NOT NULL"), "request_sha256").select("text", "translation")


def pair_keys(word: np.ndarray, translated: np.ndarray) -> np.ndarray:
    """One number for each pair of word hashes."""
    return word * np.int64(-7046029254386353131) + translated


def split_among_words(weights: pa.Table | None, part: int, parts: int):
    """Splits the translated words of one part among the words of their texts; equally without weights."""
    known = None
    if weights is not None:
        keys = pair_keys(weights["word"].to_numpy(), weights["translated"].to_numpy())
        order = np.argsort(keys)
        known = keys[order], weights["probability"].to_numpy()[order]

    def probability(word: np.ndarray, other: np.ndarray) -> np.ndarray:
        if known is None:
            return np.ones(len(word))
        return known[1][np.searchsorted(known[0], pair_keys(word, other))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [batch.column(side).value_lengths().to_numpy().astype(np.int64) for side in ("words", "translated")]
            cells = np.cumsum(lengths[0] * lengths[1])
            edges = np.flatnonzero(np.diff(cells // CELLS, prepend=-1, append=-1))
            for first, end in zip(edges, edges[1:]):
                some = batch.slice(first, end - first)
                yield from split_texts(count_words(some.column("words")),
                                       count_words(some.column("translated"), part, parts), probability)
    return run


@dataclass
class Counted:
    """How often each text has each of its words, by text."""

    words: np.ndarray    # hashes of the distinct words of all texts
    text: np.ndarray
    word: np.ndarray     # place in words
    n: np.ndarray


def count_words(texts: pa.ListArray, part: int = 0, parts: int = 1) -> Counted:
    """Counts the words of each text that belong to a part."""
    hashes = texts.flatten().to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts)), texts.value_lengths().to_numpy())
    chosen = hashes % parts == part
    words, word = np.unique(hashes[chosen], return_inverse=True)
    keys, n = np.unique(text[chosen] * len(words) + word, return_counts=True)
    return Counted(words, *np.divmod(keys, max(1, len(words))), n)


def split_texts(source: Counted, other: Counted, probability: Callable) -> Iterator[pa.RecordBatch]:
    """What each word receives of each translated word in some texts, for a bounded number of cells at a time.

    A cell is a word and a translated word of the same text. The weight of a pair is looked up once for all its cells.
    """
    first = np.searchsorted(source.text, other.text)
    sizes = np.searchsorted(source.text, other.text, side="right") - first
    ends, a = np.cumsum(sizes), 0
    while a < len(sizes):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] - sizes[a] + CELLS, side="right")))
        size = sizes[a:b]
        column = np.repeat(np.arange(b - a), size)
        row = np.arange(len(column)) + np.repeat(first[a:b] - np.cumsum(size) + size, size)
        pair = source.word[row] * len(other.words) + other.word[a:b][column]
        if len(source.words) * len(other.words) <= 4 * CELLS:
            # Few different words: a table of all their pairs is faster than sorting the cells.
            pairs = np.bincount(pair)
            found = place = np.flatnonzero(pairs)
        else:
            found, pair, pairs = np.unique(pair, return_inverse=True, return_counts=True)
            place = np.arange(len(found))
        word, translated = source.words[found // len(other.words)], other.words[found % len(other.words)]
        weight = np.zeros(len(pairs))
        weight[place] = probability(word, translated)
        share = source.n[row] * weight[pair]
        # A weight may become too small for a number; then its word gets nothing.
        total = np.bincount(column, share, minlength=b - a)
        share *= np.divide(other.n[a:b], total, out=np.zeros(b - a), where=total > 0)[column]
        yield pa.RecordBatch.from_arrays(
            [pa.array(word), pa.array(translated), pa.array(pairs[place]), pa.array(np.bincount(pair, share)[place])],
            names=["word", "translated", "pairs", "received"])
        a = b


def learn_words(texts: DataFrame, rounds: int = 5, part_pairs: int = PART_PAIRS) -> DataFrame:
    """The word table of pairs (text, translation): word, translated_word, pairs and probability.

    Probabilities of a word add up to 1. pairs counts the pairs that hold both words. Pairs with a side that is null or
    has no words add nothing. Repeated pairs count as often as they occur. `part_pairs` bounds what each task holds and
    has no effect on the result.
    """
    spelled = texts.select(words("text").alias("words"), words("translation").alias("translated")).filter(
        "size(words) > 0 AND size(translated) > 0")
    spelled = keep(spelled, "word-pairs")
    # The rounds take much time for little data, so even a small table is dealt to all cores.
    spark = texts.sparkSession
    files = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    hashed = keep(spelled.select(*[F.transform(side, lambda w: F.xxhash64(w)).alias(side)
                                   for side in ("words", "translated")]).repartition(files), "word-hashes")

    def received(weights: DataFrame | None, part: int, parts: int) -> DataFrame:
        table = None if weights is None else weights.filter(
            F.pmod("translated", F.lit(parts)) == part).select("word", "translated", "probability").toArrow()
        return hashed.mapInArrow(split_among_words(table, part, parts), RECEIVED)

    weights, parts = None, 1
    for turn in range(rounds):
        if turn == 1:
            parts = max(1, -(-weights.count() // part_pairs))
        split = received(weights, 0, parts)
        for part in range(1, parts):
            split = split.unionByName(received(weights, part, parts))
        split = keep(split.groupBy("word", "translated").agg(F.sum("pairs").alias("pairs"),
                                                             F.sum("received").alias("received")), "received")
        totals = split.groupBy("word").agg(F.sum("received").alias("total"))
        weights = keep(split.join(totals, "word").select("word", "translated", "pairs",
                                                         (F.col("received") / F.col("total")).alias("probability")),
                       "weights")

    def spelling(side: str, key: str, name: str) -> DataFrame:
        return spelled.select(F.explode(side).alias(name)).distinct().withColumn(key, F.xxhash64(name))

    return (weights.join(spelling("words", "word", "source"), "word")
            .join(spelling("translated", "translated", "translated_word"), "translated")
            .select(F.col("source").alias("word"), "translated_word", "pairs", "probability"))


def translate_by_words(transcripts: DataFrame, word_table: DataFrame) -> DataFrame:
    """Each non-blank transcript with every known word replaced by its most probable translation.

    Columns path, _transcribed_at and translation_it. Other words, punctuation and white space stay, and a capital at
    the beginning of a word is kept. Only the distinct words of a text are looked up in the table.
    """
    best = word_table.groupBy("word").agg(F.max_by("translated_word", F.struct(
        "probability", "pairs", "translated_word")).alias("best"))
    rows = keep(transcripts.filter(tx.is_nonblank("transcription_text")).select(
        "path", "_transcribed_at", "transcription_text", F.monotonically_increasing_id().alias("row")), "texts")
    found = (rows.select("row", F.explode(F.array_distinct(words("transcription_text"))).alias("word"))
             .join(best, "word").groupBy("row")
             .agg(F.map_from_entries(F.collect_list(F.struct("word", "best"))).alias("known")))

    def translated(word: Column) -> Column:
        other = F.try_element_at("known", F.lower(word))
        capital = F.concat(F.upper(F.substring(other, 1, 1)), other.substr(F.lit(2), F.length(other)))
        return F.coalesce(F.when(word.rlike("^\\p{Lu}"), capital).otherwise(other), word)

    pieces = F.split("transcription_text", "(?<=\\p{L})(?=\\P{L})|(?<=\\P{L})(?=\\p{L})")
    return rows.join(found, "row", "left").select(
        "path", "_transcribed_at", F.array_join(F.transform(pieces, translated), "").alias("translation_it"))
