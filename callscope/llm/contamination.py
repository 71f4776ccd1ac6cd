"""Finds passages that texts share word for word with benchmark items.

Each task builds suffix arrays over shards of the training texts and binary-searches every suffix of the items in
them. Shards are cut by size, so memory is bounded, and no training text leaves its task. Suffixes are ordered by
their first `window` words, the shortest match that counts; neighbouring matches then join into the longest ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from callscope.llm.words import NOT_ALPHANUMERIC, slices, split_words
from callscope.sources.tables import keep

SHARD_BYTES = 4_000_000
#: Items are searched in blocks of about this much text, so what each task holds of them is bounded.
ITEM_BLOCK_BYTES = 4_000_000
LOWEST, HIGHEST = np.uint64(0), np.uint64(2**64 - 1)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with a separator after each text, and where each text begins."""
    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    out = np.full(len(words.start) + len(texts), LOWEST, dtype=np.uint64)
    out[np.arange(len(words.start)) + words.text_of()] = np.clip(words.hashes(), 1, HIGHEST - np.uint64(1))
    return out, words.first + np.arange(len(texts) + 1)


def rank_suffixes(values: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes by their first `depth` values, and the rank of each; equal prefixes share a rank."""
    order = np.argsort(values)
    ranks, width = dense_ranks(values, order), 1
    while width < depth:
        step = min(width, depth - width)
        key = ranks << 32
        key[:-step] |= ranks[step:]
        order = np.argsort(key)
        ranks, width = dense_ranks(key, order), width + step
    return order, ranks


def dense_ranks(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    ordered = values[order]
    ranks = np.zeros(len(values), dtype=np.int64)
    ranks[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return ranks


class ItemWindows:
    """All windows of the items: `window` consecutive words, or the whole item if it has fewer."""

    def __init__(self, texts: pa.Array, window: int):
        words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
        hashes, counts = np.clip(words.hashes(), 1, HIGHEST - np.uint64(1)), words.counts()
        number = np.where(counts, np.maximum(counts - window + 1, 1), 0)
        self.item = np.repeat(np.arange(len(counts)), number)
        self.start = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        self.size = np.minimum(counts, window)[self.item]
        pad = np.full(window, LOWEST)
        parts = [np.concatenate([hashes[a:b], pad]) for a, b in zip(words.first[:-1], words.first[1:])]
        begin = np.cumsum([0] + [len(p) for p in parts])
        short = [np.concatenate([hashes[a:b], pad | HIGHEST])
                 for a, b in zip(words.first[:-1], words.first[1:]) if 0 < b - a < window]
        self.values = np.concatenate(parts + short + [pad])
        self.low = begin[self.item] + self.start
        self.high = self.low.copy()
        self.high[self.size < window] = begin[-1] + np.cumsum([0] + [len(p) for p in short])[:-1]


def find_windows(text: np.ndarray, items: ItemWindows, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Every place in the text where a window of an item occurs: window number and position."""
    order, ranks = rank_suffixes(np.concatenate([text, items.values]), window)
    suffixes = order[order < len(text)]
    ordered = ranks[suffixes]
    low = np.searchsorted(ordered, ranks[len(text) + items.low], side="left")
    found = np.searchsorted(ordered, ranks[len(text) + items.high], side="right") - low
    number = np.repeat(np.arange(len(low)), found)
    at = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + low[number]
    return number, suffixes[at]


def search(item_ids: pa.Array, item_texts: pa.Array, window: int, text_column: str, kind: pa.DataType, merge: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = ItemWindows(item_texts, window)
        for batch in batches:
            for part in slices(batch, text_column, SHARD_BYTES):
                text, begin = tokens(part.column(text_column))
                number, place = find_windows(text, items, window)
                owner = np.searchsorted(begin, place, side="right") - 1
                item, diagonal = items.item[number], place - begin[owner] - items.start[number]
                by = np.lexsort((place, diagonal, item, owner))
                owner, item, diagonal, place, number = (x[by] for x in (owner, item, diagonal, place, number))
                new = np.ones(len(by), dtype=bool)
                new[1:] = ((owner[1:] != owner[:-1]) | (item[1:] != item[:-1]) | (diagonal[1:] != diagonal[:-1])
                           | (place[1:] != place[:-1] + 1))
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(by))[:len(first)] - 1
                length = place[last] - place[first] + items.size[number[first]]
                change = np.zeros(len(text) + 1, dtype=np.int64)
                np.add.at(change, place[first], 1)
                np.add.at(change, place[first] + length, -1)
                hit = np.append(0, np.cumsum(np.cumsum(change)[:-1] > 0))
                matches = pa.StructArray.from_arrays(
                    [item_ids.take(pa.array(item[first])), pa.array(items.start[number[first]].astype(np.int32)),
                     pa.array((place - begin[owner])[first].astype(np.int32)), pa.array(length.astype(np.int32))],
                    fields=list(kind.field("matches").type.value_type))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner[first], np.arange(part.num_rows + 1)).astype(np.int32)), matches,
                    type=kind.field("matches").type)
                n_words, n_hit = np.diff(begin) - 1, np.diff(hit[begin])
                names = part.schema.names
                columns = dict(zip(names, part.columns))
                if merge:
                    lists, n_hit = join_matches(columns["overlap"], lists, n_words, kind)
                columns["overlap"] = pa.StructArray.from_arrays(
                    [pa.array(n_words), pa.array(n_hit), lists], fields=list(kind))
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
    return run


def join_matches(earlier: pa.Array, lists: pa.Array, n_words: np.ndarray, kind: pa.DataType):
    """Adds the matches of one more block of items to those of earlier blocks, and counts the words hit by any."""
    rows = [a + b for a, b in zip(earlier.field("matches").to_pylist(), lists.to_pylist())]
    n_hit = np.zeros(len(rows), dtype=np.int64)
    for i, row in enumerate(rows):
        hit = np.zeros(n_words[i], dtype=bool)
        for match in row:
            hit[match["doc_start"]:match["doc_start"] + match["n_words"]] = True
        n_hit[i] = hit.sum()
    return pa.array(rows, kind.field("matches").type), n_hit


def find_overlap(docs: DataFrame, items: DataFrame, text_column: str = "text", item_id: str = "item_id",
                 item_text: str = "text", window: int = 10, block_bytes: int = ITEM_BLOCK_BYTES) -> DataFrame:
    """Adds to each document the column overlap: n_words, n_hit and matches.

    Words are runs of ASCII letters, digits and any other than ASCII characters, with A-Z lower-cased. matches
    lists the longest verbatim matches of at least `window` words (or of a whole shorter item) as item_id,
    item_start, doc_start and n_words, counted in words from 0. n_hit counts the words inside any match. Null and
    empty texts have no words and match nothing; repeated documents and items are each matched. A column of `docs`
    named overlap is replaced; all others stay. If the items exceed one block of text, documents are searched once
    for each block.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    items = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    match = StructType([StructField("item_id", items.schema["id"].dataType), StructField("item_start", IntegerType()),
                        StructField("doc_start", IntegerType()), StructField("n_words", IntegerType())])
    overlap = StructType([StructField("n_words", LongType()), StructField("n_hit", LongType()),
                          StructField("matches", ArrayType(match))])
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    docs = docs.drop("overlap")
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids, texts = ((chosen.column(c).combine_chunks() if len(chosen) else pa.array([], chosen.schema.field(c).type))
                      for c in ("id", "text"))
        source = keep(docs, "overlap") if block else docs
        schema = docs.schema if block else StructType(docs.schema.fields + [StructField("overlap", overlap)])
        docs = source.mapInArrow(search(ids, texts, window, text_column, to_arrow_type(overlap), bool(block)), schema)
    return docs


def benchmark_overlap(spark, root: str) -> DataFrame:
    """How much of each stored document is copied from the benchmark, and from which items."""
    found = find_overlap(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"),
                         spark.read.parquet(f"{root}/benchmark.parquet"))
    items = F.array_distinct(F.transform("overlap.matches", lambda m: m["item_id"].cast("string")))
    items = F.array_sort(F.filter(items, lambda i: i.isNotNull()))
    return found.select("doc_id", "overlap.n_words", "overlap.n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        (F.col("overlap.n_hit") > 0).alias("contaminated"))
