"""Groups texts whose 64-bit fingerprints differ in a few bits.

Each bit of a text's fingerprint is what most of its shingle hashes have there, so similar texts get similar ones.
Close pairs among all distinct fingerprints are found in three steps:

1. Fingerprints are cut into blocks of bits. Two that differ in at most `bits` bits agree in all blocks but that many,
   so they meet under a key made of the others. All members of a key differ in the left-out blocks only, which
   bounds their number whatever the data holds.
2. The Hamming distances of each member to many reference fingerprints form a table. By the triangle inequality, a pair
   whose distances to any reference lie more than `bits` apart is not close. Sorted by one column, most pairs are never
   looked at; the largest difference over all columns discards nearly all the rest.
3. What survives is compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.graph import components, look_up
from callscope.llm.words import SPACES, Words, mix, slices, split_words
from callscope.sources.tables import keep

BLOCKS = 8
BLOCK_BITS = 64 // BLOCKS
#: Reference fingerprints that distances are measured to.
PIVOTS = mix(np.arange(1, 17))
#: Bits set in each byte value, the highest bit first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
SEED = 42


def normal_texts(words: Words) -> Iterator[tuple[bytes, list[int], list[int]]]:
    """Each text with single spaces between its words, and where its words begin and end."""
    length = words.end - words.start
    data = words.data.tobytes()
    for a, b in zip(words.first[:-1], words.first[1:]):
        start = np.cumsum(length[a:b] + 1) - length[a:b] - 1
        text = b" ".join([data[i:j] for i, j in zip(words.start[a:b].tolist(), words.end[a:b].tolist())])
        yield text, start.tolist(), (start + length[a:b]).tolist()


def fingerprint(text: bytes, start: list[int], end: list[int], size: int) -> int:
    """The majority of the shingle hashes in each bit, as a signed integer; 0 without words."""
    if not start:
        return 0
    size = min(size, len(start))
    hashes = np.array([xxhash.xxh64_intdigest(text[a:b], SEED) for a, b in zip(start, end[size - 1:])], dtype=">u8")
    lanes = hashes.view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
    counts = np.bincount(lanes.reshape(-1), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int(np.packbits(2 * counts.reshape(-1) > len(hashes)).view(">i8")[0])


def fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), SPACES, lower=True)
                found = [fingerprint(*text, size) for text in normal_texts(words)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.int64())],
                                                 names=["id", "fingerprint"])
    return run


def block_keys(bits: int) -> Column:
    """One key for each choice of blocks that may differ: which blocks they are, and the bits of all others."""
    keys = []
    for choice, left_out in enumerate(combinations(range(BLOCKS), bits)):
        mask = 2**64 - 1
        for block in left_out:
            mask ^= (2**BLOCK_BITS - 1) << (block * BLOCK_BITS)
        signed = mask - 2**64 if mask >= 2**63 else mask
        keys.append(F.struct(F.lit(choice).cast("short").alias("choice"),
                             F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("rest")))
    return F.explode(F.array(*keys))


def close_pairs(members: np.ndarray, group: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints in the same group that differ in at most `bits` bits."""
    table = np.bitwise_count(members[:, None] ^ PIVOTS).astype(np.int16)
    order = np.lexsort((table[:, 0], group))
    members, group, table = members[order], group[order], table[order]
    pairs = [(members[:0], members[:0])]
    at, step = np.arange(len(members)), 1
    while len(at):
        # Rows are sorted by the first distance: once it is too far apart for one row, it stays so for all later ones.
        at = at[at + step < len(members)]
        at = at[(group[at] == group[at + step]) & (table[at + step, 0] - table[at, 0] <= bits)]
        near = at[np.abs(table[at] - table[at + step]).max(axis=1, initial=0) <= bits]
        near = near[np.bitwise_count(members[near] ^ members[near + step]) <= bits]
        pairs.append((members[near], members[near + step]))
        step += 1
    return tuple(np.concatenate(side) for side in zip(*pairs))


def compare(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            members = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            sizes = pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False)
            a, b = close_pairs(members, np.repeat(np.arange(len(sizes)), sizes), bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])
    return run


def close_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 3,
                       bits: int = 2) -> DataFrame:
    """One row per document: id, fingerprint (a signed 64-bit integer) and component_id, the smallest id of its group.

    Shingles are runs of `size` consecutive words, repeats included, hashed with XXH64; a shorter text is one shingle.
    Words are runs of anything but ASCII white space, with A-Z lower-cased. Fingerprints that differ in at most `bits`
    bits are linked, and groups are the connected components of the links. Texts without words, null included, have the
    fingerprint 0 and are linked like any other. Rows that repeat an id get the same component if their texts do. Rows
    without an id belong to groups but never name them; a group of such rows alone has a null component. Other columns
    of `docs` are ignored.
    """
    rows = keep(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
                .mapInArrow(fingerprints(size), "id long, fingerprint long"), "fingerprints")
    distinct = keep(rows.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct")
    groups = (distinct.select("fingerprint", block_keys(bits).alias("key")).groupBy("key")
              .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1).select("members"))
    found = components(groups.mapInArrow(compare(bits), "a long, b long"))
    linked = keep(distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                  .withColumn("component", F.coalesce("component", "fingerprint")), "linked")
    names = keep(linked.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("members")),
                 "names")
    named = keep(look_up(linked, names, "component", "members").select("fingerprint", "copies", "component_id"), "named")
    return look_up(rows, named, "fingerprint", "copies").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def fingerprint_groups(spark, root: str) -> DataFrame:
    """Groups the stored documents by fingerprint, which is written as 16 hexadecimal digits."""
    groups = close_fingerprints(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
