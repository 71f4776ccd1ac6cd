"""Groups texts that share most of their word shingles.

A text's set holds its distinct runs of `size` consecutive words. Two texts are linked if the Jaccard similarity of
their sets reaches `percent`; groups are the connected components of the links. The steps:

1. Texts with equal sets collapse to one set, so exact copies cost nothing later.
2. Each set gets a fast similarity sketch: in each round all its shingles are thrown into bins, a bin keeps the
   smallest value of the first round that reached it, and rounds go on until no bin is empty. The late rounds aim at
   one bin each, so every coordinate is filled, and the share of equal coordinates estimates the similarity with the
   concentration of independent samples.
3. Sets that agree in a band of coordinates meet in a bucket. There, sketches are compared in full, and pairs whose
   estimate is far below the threshold go.
4. What is left forms small clusters of candidates, whose links are confirmed on the full sets.

Two sets with a similarity of exactly 0.8 share no band with a probability of 3 in a million, less if they are closer.
Buckets and clusters with many members are split into blocks, and each pair of blocks is compared in its own task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.graph import components
from callscope.llm.words import SPACES, mix, slices, split_words
from callscope.sources.tables import keep

BANDS = 32
ROWS = 5
COORDINATES = BANDS * ROWS
#: Estimates have a standard error of 0.032 at a similarity of 0.8; candidates lie at most five of them below it.
SLACK = 0.16
BLOCK_MEMBERS = 4000
BLOCK_SHINGLES = 4_000_000


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, one text after the other, and where each text begins."""
    words = split_words(texts, SPACES, lower=True)
    hashes, counts = words.hashes(), words.counts()
    number = np.maximum(counts - size + 1, (counts > 0).astype(np.int64))
    text = np.repeat(np.arange(len(counts)), number)
    at = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number) + words.first[:-1][text]
    length = np.minimum(counts, size)[text]
    shingles = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        inside = k < length
        shingles[inside] = mix(shingles[inside] + hashes[at[inside] + k])
    order = np.argsort(shingles)
    order = order[np.argsort(text[order], kind="stable")]
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def sketches(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Fast similarity sketch of each set, one row per set. Rows of empty sets hold the largest value throughout."""
    sets = len(begin) - 1
    empty = np.uint64(2**64 - 1)
    filled = np.full(sets * COORDINATES, empty, dtype=np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(begin))
    for turn in range(2 * COORDINATES):
        if not len(owner):
            break
        thrown = mix(shingles ^ mix(np.array([turn]))[0])
        place = (thrown % np.uint64(COORDINATES)).astype(np.int64) if turn < COORDINATES else turn - COORDINATES
        np.minimum.at(filled, owner * COORDINATES + place,
                      np.uint64(turn << 54) | (thrown >> np.uint64(10)))
        unfinished = (filled.reshape(sets, COORDINATES) == empty).any(axis=1)[owner]
        owner, shingles = owner[unfinished], shingles[unfinished]
    return filled.reshape(sets, COORDINATES)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None, :], len(sketch), axis=0)
    for k in range(ROWS):
        keys = mix(keys + sketch[:, k::ROWS])
    return keys.view(np.int64)


def describe(size: int):
    """A function that turns batches of (id, text) into set sizes, set hashes, band keys and short sketches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shingle_sets(part.column("text"), size) for part in slices(batch, "text")]
            if not parts:
                continue
            shingles = np.concatenate([p[0] for p in parts])
            counts = np.concatenate([np.diff(p[1]) for p in parts])
            begin = np.concatenate([[0], np.cumsum(counts)])
            sketch = sketches(shingles, begin)
            digests = [hashlib.blake2b(shingles[a:b].tobytes(), digest_size=16).digest() if b > a else None
                       for a, b in zip(begin[:-1], begin[1:])]
            keys = band_keys(sketch)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(counts), pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * BANDS, pa.int32()),
                                         pa.array(keys.reshape(-1))),
                pa.array([row.tobytes() for row in mix(sketch).astype(np.uint8)], pa.binary())],
                names=["id", "n_shingles", "digest", "bands", "sketch"])
    return run


def spanning_edges(n: int, linked) -> Iterator[tuple[int, int]]:
    """Edges that connect all linked members of a group. linked(i, rest) says which of `rest` member i is linked to.

    Members that are already connected are never compared with each other again.
    """
    rest = np.arange(n)
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = linked(i, rest)
            for j in rest[hit]:
                yield i, j
            queue += list(rest[hit])
            rest = rest[~hit]


def edge_table(ids: pa.Array, edges: list[tuple[int, int]]) -> pa.Table:
    ends = np.array(edges, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": ids.take(pa.array(ends[:, 0])), "b": ids.take(pa.array(ends[:, 1]))})


def compare_sketches(least: float):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        sketch = np.stack([np.frombuffer(x, dtype=np.uint8) for x in group.column("sketch").to_pylist()])
        return edge_table(group.column("id").combine_chunks(), list(spanning_edges(
            len(sketch), lambda i, rest: (sketch[rest] == sketch[i]).mean(axis=1) >= least)))
    return run


def compare_sets(size: int, percent: int):
    """Confirms links on full sets: 100 * shared >= percent * union."""
    def run(group: pa.Table) -> pa.Table:
        batch = group.combine_chunks().to_batches()[0]
        parts = [shingle_sets(part.column("text"), size) for part in slices(batch, "text")]
        counts = np.concatenate([np.diff(p[1]) for p in parts])
        begin = np.cumsum(counts) - counts
        values, codes = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        mark = np.zeros(len(values), dtype=bool)

        def linked(i: int, rest: np.ndarray) -> np.ndarray:
            near = (100 * np.minimum(counts[rest], counts[i]) >= percent * np.maximum(counts[rest], counts[i]))
            out = np.zeros(len(rest), dtype=bool)
            some = rest[near]
            if not len(some):
                return out
            own = codes[begin[i]:begin[i] + counts[i]]
            mark[own] = True
            offset = np.cumsum(counts[some]) - counts[some]
            at = np.arange(counts[some].sum()) - np.repeat(offset - begin[some], counts[some])
            shared = np.add.reduceat(mark[codes[at]].astype(np.int64), offset)
            mark[own] = False
            out[near] = 100 * shared >= percent * (counts[i] + counts[some] - shared)
            return out

        return edge_table(batch.column("id"), list(spanning_edges(len(counts), linked)))
    return run


def by_blocks(rows: DataFrame, blocks: str) -> DataFrame:
    """Deals the members of a group over so many blocks, and sends each pair of blocks to a group of its own."""
    own = F.pmod(F.xxhash64("id"), F.col(blocks))
    return (rows.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("own", "other", blocks))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: id, n_shingles and component_id, the smallest id of its group.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of fewer than `size` words has one
    shingle, all of its words. Null, empty and blank texts have none, belong to no group and are their own component.
    Rows that repeat an id get the same component. A row without an id gets the component of its text's group, or
    null if no row with an id has such a text. Other columns of `docs` are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sets = keep(rows.mapInArrow(describe(size), "id long, n_shingles long, digest binary, bands array<long>, "
                                                "sketch binary"), "sets")
    firsts = keep(sets.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("first")), "firsts")
    distinct = sets.select("id", "bands", "sketch").join(firsts.select(F.col("first").alias("id")).distinct(), "id",
                                                         "left_semi")
    keys = distinct.select("id", F.explode("bands").alias("band"))
    shared = keep(keys.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
                  .select("band", F.ceil(F.col("members") / BLOCK_MEMBERS).alias("blocks")), "buckets")
    met = keys.join(shared, "band").join(distinct.select("id", "sketch"), "id")
    likely = (by_blocks(met, "blocks").groupBy("band", "low", "high")
              .applyInArrow(compare_sketches(percent / 100 - SLACK), "a long, b long"))
    clusters = keep(components(likely), "clusters")
    sizes = (clusters.join(sets.select(F.col("id").alias("node"), "n_shingles"), "node").groupBy("component")
             .agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks")))
    members = clusters.join(sizes, "component").select(F.col("node").alias("id"), "component", "blocks")
    links = (by_blocks(rows.join(members, "id"), "blocks").groupBy("component", "low", "high")
             .applyInArrow(compare_sets(size, percent), "a long, b long"))
    groups = components(links)
    named = keep(firsts.join(groups.withColumnRenamed("node", "first"), "first", "left")
                 .select("digest", F.coalesce("component", "first").alias("component")), "groups")
    return sets.select("id", "n_shingles", "digest").join(named, "digest", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def near_duplicate_groups(spark, root: str) -> DataFrame:
    """Groups the stored documents by shared word pairs; `kept` marks the one document of each group to keep."""
    groups = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), size=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
