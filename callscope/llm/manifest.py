"""A dataset manifest: a hash tree over all rows, with a proof for each that it belongs to the dataset.

The rows of a group stand in the order of their ids. Every eight neighbours are hashed into one node, level by level, up
to the group's root, and the groups' roots likewise up to the root of the dataset. Whoever knows that root can check a
single row with its proof, the digests next to its path.

Digests travel through the tree in time-forward order: each goes, as a message labelled with the node it is for, into a
priority queue, so nodes are met in the order of their labels, children before parents. A second sweep runs in the
reversed order and hands each node's rest of the proof to its children. Blocks of 4096 neighbours go through the queue
of one task; between blocks, Spark's sorted shuffle is the queue. No task sees more than a block, however large a group.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from callscope.sources.tables import keep

FANOUT = 8
BLOCK_LEVELS = 4
PROOF = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row, as lower-case hexadecimal text: each value behind its length in bytes, a null as a dash."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def fold_proof(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a row's digest and its proof lead to; the dataset's root if neither was changed."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds each row's position in its group, from 0, and the group's total, without bringing a group together."""
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    placed = keep(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("place", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("place", 33).alias("part")
    parts = placed.groupBy(group, part).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "part", F.sum("n").over(Window.partitionBy(group)).alias("total"),
                         (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (placed.withColumn("part", part).join(parts, [group, "part"])
            .withColumn("position", F.col("place") + F.col("shift")).drop("place", "part", "shift"))


def join_digests(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def sweep_up(digests: list[str], total: int, most: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The top digest of a block, and the digests that each of its nodes received, by the node's level and position.

    `total` is the size of the whole level that the block belongs to: a group ends where one node is left, or after
    `most` levels in a later round.
    """
    levels = 0
    while levels < most and total > FANOUT ** levels:
        levels += 1
    queue = [((1, i // FANOUT), i, digest) for i, digest in enumerate(digests)]
    received = {}
    top = digests[0]
    while levels and queue:
        node = queue[0][0]
        received[node] = []
        while queue and queue[0][0] == node:
            received[node].append(heappop(queue)[2])
        level, position = node
        top = join_digests(received[node])
        if level < levels:
            heappush(queue, ((level + 1, position // FANOUT), position, top))
    return top, received


def sweep_down(received: dict[tuple[int, int], list[str]], count: int, rest: list[tuple[str, str]]):
    """The proof of each of `count` nodes: its siblings' digests at each level, and then `rest`."""
    proofs = {}
    for (level, position), digests in reversed(received.items()):
        above = proofs.pop((level, position), rest)
        for i in range(len(digests)):
            siblings = ("".join(digests[:i]), "".join(digests[i + 1:]))
            proofs[level - 1, position * FANOUT + i] = [siblings, *above]
    return [proofs.get((0, i), rest) for i in range(count)]


def block_top(levels: int):
    def run(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("position")
        total, block = nodes["total"][0].as_py(), FANOUT ** levels
        top, _ = sweep_up(nodes["digest"].to_pylist(), total, levels)
        return pa.table({"group": nodes["group"][:1], "position": pa.array([nodes["position"][0].as_py() // block]),
                         "total": pa.array([-(-total // block)]), "digest": pa.array([top])})
    return run


def hand_down(levels: int):
    """Gives each node of a block its proof, and the roots that the block's top was given."""
    return lambda nodes, above: prove_block(nodes, above, levels)


def prove_block(nodes: pa.Table, above: pa.Table, most: int) -> pa.Table:
    nodes = nodes.sort_by("position")
    _, received = sweep_up(nodes["digest"].to_pylist(), nodes["total"][0].as_py(), most)
    rest = [(level["before"], level["after"]) for level in above["proof"][0].as_py()]
    proofs = sweep_down(received, len(nodes), rest)
    offsets = [0]
    for proof in proofs:
        offsets.append(offsets[-1] + len(proof))
    sides = [pa.array([level[side] for proof in proofs for level in proof], pa.string()) for side in (0, 1)]
    levels = pa.StructArray.from_arrays(sides, names=["before", "after"])
    roots = {name: pa.array(above[name].to_pylist() * len(nodes), pa.string()) for name in ("subroot", "root")}
    return pa.table({"row": nodes["row"].combine_chunks(), "digest": nodes["digest"], **roots,
                     "proof": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), levels)})


def grow(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of the blocks of those, until each group has one node left."""
    rounds = [nodes]
    largest = nodes.agg(F.max("total")).first()[0] or 0
    while largest > 1:
        blocks = rounds[-1].select("group", "position", "total", "digest").groupBy("group", block_number(levels))
        rounds.append(keep(blocks.applyInArrow(
            block_top(levels), "group string, position long, total long, digest string"), "nodes"))
        largest = -(-largest // FANOUT ** levels)
    return rounds


def block_number(levels: int) -> Column:
    return F.floor(F.col("position") / FANOUT ** levels).alias("block")


def prove(rounds: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """Hands the proofs of the last round's nodes down to the first round's: columns row, digest, subroot, root, proof."""
    for level in reversed(rounds[:-1] if len(rounds) > 1 else rounds):
        first = level is rounds[0]
        row = F.col("row") if first else F.struct("group", "position").alias("row")
        nodes = level.select("group", "position", "total", "digest", row)
        kind = StructType([nodes.schema["row"], StructField("digest", StringType()), StructField("subroot", StringType()),
                           StructField("root", StringType()), StructField("proof", PROOF)])
        found = nodes.groupBy("group", block_number(levels)).cogroup(tops.groupBy("group", "position")).applyInArrow(
            hand_down(levels), kind)
        tops = found if first else found.select("row.group", "row.position", "subroot", "root", "proof")
    return tops


def build_manifest(rows: DataFrame, id_column: str = "doc_id", group_column: str = "lang",
                   leaf_column: str = "leaf", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Adds subroot, root and proof to rows that hold their digest in `leaf_column`; see `row_digest`.

    proof lists, from the row's level up, the digests before and after the one that is carried up: see `fold_proof`.
    Groups stand in the order of their names as text, the group of null names first. In a group, null ids come first,
    and rows that repeat an id stand in the order of their digests. A row without a digest counts as an empty text. An
    empty table gives an empty result. Columns named subroot, root or proof are replaced; all others stay, so select
    narrow ones. `block_levels` bounds what one task holds and has no effect on the result.
    """
    rows = rows.drop("subroot", "root", "proof")
    name = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit("-"))
    leaves = keep(rows.select(name.alias("group"), F.col(id_column).alias("id"), F.struct("*").alias("row"),
                              F.coalesce(leaf_column, F.lit("")).alias("digest"),
                              F.monotonically_increasing_id().alias("line")), "leaves")
    groups = grow(keep(number_rows(leaves, "group", ["id", "digest", "line"]), "leaves"), block_levels)
    subroots = groups[-1].select(F.lit("").alias("group"), F.col("group").alias("row"), "digest")
    top = grow(keep(number_rows(subroots, "group", ["row"]), "subroots"), block_levels)
    root = top[-1].select("group", F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"),
                          F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    tops = prove(top, root, block_levels).select(F.col("row").alias("group"), F.lit(0).cast("long").alias("position"),
                                   F.col("digest").alias("subroot"), "root", "proof")
    return prove(groups, keep(tops, "tops"), block_levels).select("row.*", "subroot", "root", "proof")


def check_received(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Builds the manifest of `docs` and checks each row as it was received, with another text, against it.

    proof_sha256 is the digest of a row's whole proof. folded_root is what the received row and its proof lead to;
    verified says whether that is the root.
    """
    rest = ["doc_id", "source", "lang", "n_chars"]
    proved = build_manifest(docs.select("doc_id", "lang", row_digest(*rest, "text").alias("leaf"),
                                        row_digest(*rest, received).alias("received")))
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         fold_proof("received", "proof").alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
