"""Scores documents by how much more they resemble chosen texts than the corpus as a whole.

Two n-gram models are fitted, one on the target documents and one on all documents. Both share the vocabulary and the
smoothing, so only the texts behind them differ. The score is the difference of the two cross-entropies, the mean over
a document's words of how much better the background model foresees each.

A model of order 1 foresees each word by its frequency, one of order 2 by the word before it too. The models hold
every word (or pair) of the corpus, so they grow with it and stay distributed. Every task knows the most frequent words
and pairs, a bounded number, and works out their losses by itself. Most other pairs occur once in the whole corpus, which
is what a task takes for granted. It sends each of them, as one number, to the task that counts all its occurrences
and corrects the losses of those that repeat. So each pair is shuffled once, and only corrections come back. They are
added up by blocks of texts, so that every step grows in proportion to the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.words import SPACES, slices, split_words
from callscope.sources.tables import keep

#: Words and pairs that every task knows, at most: 40 and 24 bytes each.
SENT_WORDS = 2**20
SENT_PAIRS = 2**19
#: Weight of the single-word model, in words.
SMOOTHING = 20.0
#: Words and texts that a task looks at together, about.
BLOCK_WORDS = 2**19
BLOCK_TEXTS = 2**14
#: Groups of pairs that are counted apart. Every block sends a message to each, so their number stays the same until a
#: group would hold more than BUCKET_PAIRS, of 10 bytes each. The few unknown words need fewer groups.
BUCKETS = 512
BUCKET_PAIRS = 8_000_000
BUCKETS_PER_WORD_BUCKET = 8
#: What is sent for counting: pairs with a known second word, pairs with another one, and other words before a word.
PAIRS, WORDS, CONTEXTS, SUMS = range(4)
#: Sums of some texts of a block. Without rows they are those of all its texts, in order.
SUMMED = "texts array<long>, n_tokens array<long>, target_sum array<double>, background_sum array<double>"
#: A row is a text's number in its block, or -1 minus that number if the text belongs to the target.
SENT = f"kind int, bucket int, block long, rows array<short>, keys array<long>, others array<long>, {SUMMED}"
LISTS = {"rows": pa.int16(), "keys": pa.int64(), "others": pa.int64(), "texts": pa.int64(), "n_tokens": pa.int64(),
         "target_sum": pa.float64(), "background_sum": pa.float64()}


@dataclass
class Block:
    """Words of some texts, each with the word before it (0 at the start of a text, or in a model of order 1)."""

    before: np.ndarray
    word: np.ndarray
    row: np.ndarray       # the text of each word, counted from 0
    texts: np.ndarray     # hash of each text
    target: np.ndarray    # whether each text belongs to the target


def blocks(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[Block]:
    """Joins the texts of a task to blocks of about equal size."""
    parts, n_words, n_texts = [], 0, 0
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_TEXTS):
            for part in slices(batch.slice(at, BLOCK_TEXTS), "text"):
                words = split_words(part.column("text"), SPACES, lower=True)
                word = words.hashes().view(np.int64)
                before = np.zeros_like(word)
                if order == 2:
                    before[1:] = word[:-1]
                    before[words.first[words.first < len(word)]] = 0
                parts.append((before, word, words.text_of() + n_texts, part.column("text_key").to_numpy(),
                              part.column("target").to_numpy(zero_copy_only=False).astype(bool)))
                n_words, n_texts = n_words + len(word), n_texts + part.num_rows
                if n_words >= BLOCK_WORDS or n_texts >= BLOCK_TEXTS:
                    yield Block(*(np.concatenate(column) for column in zip(*parts)))
                    parts, n_words, n_texts = [], 0, 0
    if parts:
        yield Block(*(np.concatenate(column) for column in zip(*parts)))


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for each pair: the first hash, rotated by one bit, xor the second."""
    first = before.view(np.uint64)
    return (first << np.uint64(1) | first >> np.uint64(63)).view(np.int64) ^ word


class Known:
    """The keys of a small table in ascending order, with its other columns in the same order."""

    def __init__(self, table: pa.Table):
        line = np.argsort(table["key"].to_numpy())
        self.columns = {name: table[name].to_numpy()[line] for name in table.column_names}

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        if not len(self["key"]):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self["key"], keys), len(self["key"]) - 1)
        return np.where(self["key"][at] == keys, at, -1)


def count_words(order: int):
    """Counts the words of each block, and its frequent pairs.

    A pair that is frequent in the corpus is at least as frequent in one of the blocks, so none of those is overlooked.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, order):
            target = block.target[block.row]
            keys, at = np.unique(np.concatenate([block.word, block.before]), return_inverse=True)
            at, before_at = at[:len(block.word)], at[len(block.word):]
            pairs, n = np.unique(pair_keys(block.before, block.word), return_counts=True)
            often = n >= max(2, len(block.word) * 2 // BLOCK_WORDS)
            none = np.zeros(often.sum(), dtype=np.int64)
            counts = [np.bincount(x, minlength=len(keys)) for x in (at, at[target], before_at, before_at[target])]
            columns = [np.append(a, b) for a, b in zip([keys, *counts], [pairs[often], n[often], none, none, none])]
            is_pair = np.arange(len(columns[0])) >= len(keys)
            yield pa.RecordBatch.from_arrays([pa.array(is_pair), *map(pa.array, columns)], names=[
                "is_pair", "key", "n", "n_target", "before_n", "before_n_target"])
    return run


def count_known_pairs(pairs: Known, order: int):
    """Counts the given pairs over all texts of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(pairs["key"])
        n, n_target = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        for block in blocks(batches, order):
            at = pairs.find(pair_keys(block.before, block.word))
            n += np.bincount(at[at >= 0], minlength=size)
            n_target += np.bincount(at[(at >= 0) & block.target[block.row]], minlength=size)
        found = n > 0
        yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (pairs["key"], n, n_target)],
                                         names=["key", "n", "n_target"])
    return run


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The most frequent keys, at most `most` of them; keys of about equal frequency stay or go together."""
    level = F.floor(F.log2(F.greatest("n", "before_n")) * 8)
    left, lowest = most, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        left -= row["count"]
        if left < 0:
            lowest = row["level"] + 1
            break
    return counts.where(level >= lowest)


def keep_only_result(df: DataFrame, purpose: str) -> DataFrame:
    """Stores a table like keep, in less space, and deletes the shuffle files behind it at once instead of some time later."""
    conf = df.sparkSession.conf
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                "spark.sql.parquet.compression.codec": "zstd"}
    before = {name: conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        return keep(df, purpose)
    finally:
        for name, value in before.items():
            conf.set(name, value)


def messages(numbers: dict[str, np.ndarray], first: np.ndarray, names: list[str], **lists: np.ndarray) -> pa.RecordBatch:
    """One row for each stretch of the given lists, from first[i] to first[i + 1]; the other named lists are null."""
    n, first = len(first) - 1, pa.array(first, pa.int32())
    columns = [pa.array(column) for column in numbers.values()]
    columns += [pa.ListArray.from_arrays(first, pa.array(lists[name], LISTS[name])) if name in lists
                else pa.nulls(n, pa.list_(LISTS[name])) for name in names]
    return pa.RecordBatch.from_arrays(columns, names=[*numbers, *names])


def block_id(number: int, block: Block) -> int:
    """The same whenever a task is repeated on the same texts, and different for any other block."""
    place = np.array([TaskContext.get().partitionId(), number])
    data = b"".join(x.tobytes() for x in (place, block.texts, block.target))
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def add_known(words: Known, pairs: Known, sizes: tuple[float, float], buckets: int, order: int):
    """Sums what a task knows of the losses of each text, and sends the rest to be counted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = words.find(np.zeros(1, dtype=np.int64))[0]
        for number, block in enumerate(blocks(batches, order)):
            word, n_texts = words.find(block.word), len(block.texts)
            context = np.where(block.before == 0, start, np.roll(word, 1))
            pair = np.where(word >= 0, pairs.find(pair_keys(block.before, block.word)), -1)
            seen, often, once = context >= 0, pair >= 0, (word >= 0) & (pair < 0)
            sums = []
            for end, size, own in (("_target", sizes[1], block.target[block.row]), ("", sizes[0], np.ones(len(word)))):
                loss = np.zeros(len(word))
                loss[seen] = np.log(words["before_n" + end][context[seen]] + SMOOTHING)
                single = SMOOTHING * (words["n" + end][word] + 1) / size if len(words["key"]) else loss
                loss[often] -= np.log(pairs["n" + end][pair[often]] + single[often])
                loss[once] -= np.log(own[once] + single[once])
                sums.append(np.bincount(block.row, weights=loss, minlength=n_texts))
            name = block_id(number, block)
            yield messages({"kind": np.array([SUMS], np.int32), "bucket": np.array([name % buckets], np.int32),
                            "block": np.array([name])}, np.array([0, n_texts]), list(LISTS), texts=block.texts,
                           n_tokens=np.bincount(block.row, minlength=n_texts), target_sum=sums[0], background_sum=sums[1])
            packed = (word.astype(np.uint64) << np.uint64(44) | block.before.view(np.uint64) >> np.uint64(20))
            word_buckets = buckets // BUCKETS_PER_WORD_BUCKET
            yield send(block, name, PAIRS, once, packed.view(np.int64), buckets)
            yield send(block, name, WORDS, word < 0, block.word, word_buckets)
            yield send(block, name, CONTEXTS, ~seen, block.before, word_buckets)
    return run


def send(block: Block, name: int, kind: int, chosen: np.ndarray, keys: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One message for each bucket of keys, with the texts that they come from in ascending order."""
    keys, rows = keys[chosen], block.row[chosen]
    scattered = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    bucket = (scattered % np.uint64(buckets)).astype(np.uint16 if buckets <= 2**16 else np.uint32)
    line = np.argsort(bucket, kind="stable")
    bucket = bucket[line].astype(np.int32)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    numbers = {"kind": np.full(len(first), kind, np.int32), "bucket": bucket[first], "block": np.full(len(first), name)}
    lists = {"others": block.before[chosen][line]} if kind == WORDS else {}
    return messages(numbers, np.append(first, len(line)), list(LISTS), keys=keys[line],
                    rows=np.where(block.target[rows], ~rows, rows)[line].astype(np.int16), **lists)


def flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def count_rest(words: Known, sizes: tuple[float, float]):
    """Counts all that was sent to one bucket, and answers each message with what that adds to the losses of its texts."""
    answer = ["rows", "texts", "n_tokens", "target_sum", "background_sum"]

    def run(group: pa.Table) -> pa.Table:
        kind = group["kind"][0].as_py()
        if kind == SUMS:
            return group.select(["block", *answer])
        keys, rows = flat(group["keys"]), flat(group["rows"])
        target = rows < 0
        _, key = np.unique(keys, return_inverse=True)
        pair = np.unique(pair_keys(flat(group["others"]), keys), return_inverse=True)[1] if kind == WORDS else key
        losses = []
        for end, size, own in (("_target", sizes[1], target), ("", sizes[0], np.ones(len(keys)))):
            n = np.bincount(key, weights=own)[key]
            n_pair = np.bincount(pair, weights=own)[pair] if kind == WORDS else n
            if kind == CONTEXTS:
                loss = np.log(n + SMOOTHING)
            elif kind == WORDS:
                loss = -np.log(n_pair + SMOOTHING * (n + 1) / size)
            else:
                single = SMOOTHING * (words["n" + end][keys.view(np.uint64) >> np.uint64(44)] + 1) / size
                loss = np.log(own + single) - np.log(n_pair + single)
            losses.append(loss)
        some = np.flatnonzero((losses[0] != 0) | (losses[1] != 0))
        message = np.repeat(np.arange(group.num_rows), group["rows"].combine_chunks().value_lengths().to_numpy())
        text = (message << 16 | np.where(target, ~rows, rows))[some]
        first = np.flatnonzero(np.diff(text, prepend=-1))
        sums = [np.add.reduceat(loss[some], first) if len(first) else loss[some] for loss in losses]
        text = text[first]
        return pa.Table.from_batches([messages(
            {"block": group["block"].to_numpy()}, np.searchsorted(text >> 16, np.arange(group.num_rows + 1)), answer,
            rows=(text & 0xFFFF).astype(np.int16), target_sum=sums[0], background_sum=sums[1])])
    return run


def add_up(group: pa.Table) -> pa.Table:
    """Adds all answers for a block to the sums that its task knew."""
    is_own = pc.is_null(group["rows"])
    own, added = group.filter(is_own), group.filter(pc.invert(is_own))
    if own.num_rows != 1:
        raise ValueError("the texts or their order changed between two readings: store them first")
    texts, rows = flat(own["texts"]), flat(added["rows"])
    sums = {name: flat(own[name]) + np.bincount(rows, weights=flat(added[name]), minlength=len(texts))
            for name in ("target_sum", "background_sum")}
    return pa.table({"text_key": texts, "n_tokens": flat(own["n_tokens"]), **sums})


def cross_entropy_difference(docs: DataFrame, target_column: str, text_column: str = "text", order: int = 2,
                             sent_words: int = SENT_WORDS, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Adds n_tokens, target_loss, background_loss and loss_difference, which is lower the closer a text is.

    Rows whose `target_column` is true are the target; all rows are the background. Words are runs of anything but
    ASCII white space, with A-Z lower-cased. A text without words, null included, has null losses. Repeated rows
    count as often as they occur. Without any target row the target model is the same for all words. `order` is 1 or 2.
    `sent_words` (2**20 at most) and `sent_pairs` bound what each task holds and have no effect on the scores. Columns
    of `docs` that have the names of added ones, or _text_key, are dropped; all others stay. `docs` is read four times,
    so store it first if it is costly to compute or may come in another order.
    """
    added = ["n_tokens", "target_loss", "background_loss", "loss_difference"]
    docs = docs.drop(*added, "_text_key")
    text_key = F.xxhash64(text_column)
    source = docs.select(text_key.alias("text_key"), F.col(text_column).alias("text"),
                         F.coalesce(F.col(target_column).cast("boolean"), F.lit(False)).alias("target"))
    numbers = ["n", "n_target", "before_n", "before_n_target"]
    counted = "is_pair boolean, key long, n long, n_target long, before_n long, before_n_target long"
    counts = keep_only_result(source.mapInArrow(count_words(order), counted).groupBy("is_pair", "key").agg(
        *[F.sum(c).alias(c) for c in numbers]), "counts")
    words = counts.where("NOT is_pair")
    total = words.where("n > 0").agg(F.count("*").alias("words"), F.sum("n").alias("n"),
                                     F.sum("n_target").alias("n_target")).first()
    sizes = tuple(float((total[c] or 0) + max(total["words"], 1)) for c in ("n", "n_target"))
    known = Known(most_frequent(words, min(sent_words, 2**20)).select("key", *numbers).toArrow())
    frequent = Known(most_frequent(counts.where("is_pair"), sent_pairs).select("key").toArrow())
    pairs = Known(keep_only_result(
        source.mapInArrow(count_known_pairs(frequent, order), "key long, n long, n_target long")
        .groupBy("key").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")), "pairs").toArrow())
    buckets = max(BUCKETS, (total["n"] or 0) // BUCKET_PAIRS)
    sums = (source.mapInArrow(add_known(known, pairs, sizes, buckets, order), SENT)
            .groupBy("kind", "bucket").applyInArrow(count_rest(known, sizes), f"block long, rows array<short>, {SUMMED}")
            .groupBy("block").applyInArrow(add_up, "text_key long, n_tokens long, target_sum double, background_sum double"))
    # Equal texts have equal losses, so the sums over all copies give the means of each.
    scores = sums.groupBy("text_key").agg(
        F.expr("sum(n_tokens) div count(*)").alias("n_tokens"),
        F.try_divide(F.sum("target_sum"), F.sum("n_tokens")).alias("target_loss"),
        F.try_divide(F.sum("background_sum"), F.sum("n_tokens")).alias("background_loss"))
    scores = keep_only_result(scores.withColumnRenamed("text_key", "_text_key"), "scores")
    return docs.withColumn("_text_key", text_key).join(scores, "_text_key").drop("_text_key").withColumn(
        "loss_difference", F.col("target_loss") - F.col("background_loss"))


def resemblance_to_good_documents(spark, root: str) -> DataFrame:
    """How much closer each stored document is to those labelled as good than to the whole corpus, by word pairs."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    good = labels.where("quality = 1").select("doc_id").distinct().withColumn("target", F.lit(True))
    # Stored, so that its size is known: where it is small, the join leaves the texts in place.
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").join(
        keep_only_result(good, "good"), "doc_id", "left")
    return cross_entropy_difference(docs, "target", order=2).drop("text", "target")
