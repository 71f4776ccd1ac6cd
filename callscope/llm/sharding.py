"""Deals documents into shards of nearly equal bytes, keeping equal texts together.

Equal texts hash to the same cell, and cells are the atomic groups. There are a few hundred cells per shard however
large the corpus is, so their sizes fit in one row, where the cuts are found: the smallest shard capacity that works
is binary-searched, checking each capacity by filling shards greedily in order, and the order is cut there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.sources.tables import keep


CELLS_PER_SHARD = 400
#: Rows that one task numbers at a time.
SLOT_ROWS = 20_000
RECORD_BYTES = 16

#: Steps over one row that holds all cells as structs (size, cell), largest first. Cells above a fair share get a shard
#: of their own (fair: what is left for the others). The largest of the others are spread out so that each can begin a
#: shard (leads), as a large group in mid-shard would leave a gap before it.
CUTS = [
    """aggregate(slice(cells, 1, {shards} - 1), named_struct('bytes', bytes, 'shards', {shards}L),
        (a, c) -> if(c.size * a.shards > a.bytes, named_struct('bytes', a.bytes - c.size, 'shards', a.shards - 1), a)
       ) AS fair""",
    "filter(cells, c -> c.size * fair.shards > fair.bytes) AS own",
    "filter(cells, c -> c.size * fair.shards <= fair.bytes) AS shared",
    """aggregate(slice(shared, 1, int(fair.shards)),
        named_struct('next', 0D, 'places', CAST(array() AS array<struct<place: double, size: bigint, cell: bigint>>)),
        (a, c) -> named_struct('next', a.next + fair.bytes / fair.shards - c.size,
                               'places', concat(a.places, array(named_struct('place', a.next, 'size', c.size,
                                                                             'cell', c.cell))))) AS leads""",
    """array_sort(concat(leads.places, transform(slice(shared, int(fair.shards) + 1, size(cells)),
        c -> named_struct('place', leads.next * (c.cell + 0.5D) / {cells}, 'size', c.size, 'cell', c.cell)))) AS line""",
    """aggregate(sequence(1, 63), named_struct(
        'low', greatest(fair.bytes div fair.shards, coalesce(get(shared, 0).size, 0L)),
        'high', fair.bytes div fair.shards + coalesce(get(shared, 0).size, 0L) + 1),
        (s, i) -> if(s.low >= s.high, s, if(
            aggregate(line, named_struct('n', 1L, 'fill', 0L), (a, c) ->
                if(a.fill + c.size > (s.low + s.high) div 2, named_struct('n', a.n + 1, 'fill', c.size),
                   named_struct('n', a.n, 'fill', a.fill + c.size))).n <= fair.shards,
            named_struct('low', s.low, 'high', (s.low + s.high) div 2),
            named_struct('low', (s.low + s.high) div 2 + 1, 'high', s.high)))).high AS capacity""",
    """aggregate(line, named_struct('at', 0, 'fill', 0L, 'cuts', CAST(array() AS array<int>)), (a, c) ->
        if(a.fill + c.size > capacity,
           named_struct('at', a.at + 1, 'fill', c.size, 'cuts', concat(a.cuts, array(a.at))),
           named_struct('at', a.at + 1, 'fill', a.fill + c.size, 'cuts', a.cuts))).cuts AS cuts""",
]


def cut_cells(sizes: DataFrame, shards: int, cells: int) -> DataFrame:
    """Shard of each cell, from a table of at most `cells` rows (cell, size).

    Each step is stored before the next: Spark would otherwise work it out again for each cell that the next looks at.
    """
    row = sizes.agg(F.sort_array(F.collect_list(F.struct("size", "cell")), asc=False).alias("cells"),
                    F.sum("size").alias("bytes"))
    for step in CUTS:
        row = keep(row, "cuts").selectExpr("*", step.format(shards=shards, cells=cells))
    row = keep(row.select("own", "line", "cuts"), "cuts")
    alone = row.select(F.posexplode("own").alias("shard", "c")).select("c.cell", "shard")
    together = row.select(F.size("own").alias("first"), "cuts", F.posexplode("line").alias("at", "c")).select(
        "c.cell", F.expr("first + size(filter(cuts, x -> x <= at))").alias("shard"))
    return alone.union(together)


def shard_documents(docs: DataFrame, shards: int = 40, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Adds shard (0 to shards - 1) and slot, the place in the shard, gapless from 0.

    A document counts its UTF-8 bytes plus 16; a null text has no bytes. Equal texts share a shard, and a group of
    equal texts larger than a fair share has a shard to itself. Slots follow no meaningful order. Null ids, repeated
    ids and repeated rows each take a slot. Columns of `docs` named shard or slot are replaced; all others stay.
    """
    cells = shards * CELLS_PER_SHARD
    docs = docs.drop("shard", "slot").withColumns({
        "_cell": F.pmod(F.xxhash64(text_column), F.lit(cells).cast("long")),
        "_size": F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + RECORD_BYTES})
    sizes = keep(docs.groupBy("_cell").agg(F.sum("_size").alias("size"), F.count("*").alias("n")), "cells")
    plan = cut_cells(sizes.select(F.col("_cell").alias("cell"), "size"), shards, cells)
    parts = F.ceil(F.sum("n").over(Window.partitionBy("shard")) / SLOT_ROWS)
    plan = keep(sizes.join(plan, F.col("_cell") == F.col("cell")).select("_cell", "shard", parts.alias("_parts")), "plan")
    dealt = (docs.join(F.broadcast(plan), "_cell")
             .withColumn("_part", F.pmod(F.xxhash64(id_column, "_size"), F.col("_parts"))).drop("_cell", "_parts"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", "_part").agg(F.count("*").alias("n"))
               .select("shard", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(id_column, "_size"))
    return (dealt.withColumn("_place", place).join(offsets, ["shard", "_part"])
            .withColumn("slot", F.col("_before") + F.col("_place") - 1).drop("_size", "_part", "_place", "_before")
            .select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("_cell", "_size")], "shard", "slot"))


def document_shards(spark, root: str) -> DataFrame:
    """Shard and slot of each stored document, with its size and checksum."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", "text", (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32"))
    return shard_documents(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))
