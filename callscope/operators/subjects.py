"""Search by meaning: the nearest vectors by cosine similarity.

The vectors belong to clusters, and a question is compared with those of its nearest clusters only. Cluster centres are
fitted on a sample of bounded size, and so is the number of clusters that a question visits: enough for nearly all near
neighbours within the sample, which lie farther apart than those in the whole table. Equal vectors are compared once.

Vectors and questions are dealt to blocks at random, and each block of questions meets each block of vectors in one task.
So a question travels once for each block, however many clusters it visits, and no task gets a large cluster whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.sources.tables import keep

#: Vectors that the cluster centres are fitted on, at most.
SAMPLE = 20_000
#: Vectors for each cluster that is wanted, until the sample is too small for more clusters.
CLUSTER_SIZE = 500
SAMPLE_PER_CLUSTER = 20
#: Share of near neighbours within the sample that the visited clusters must hold.
COVERAGE = 0.98
#: Vectors of a block. Smaller tables have up to SPREAD blocks too, of at least SMALL_BLOCK, to keep all cores busy.
BLOCK = 2**17
SMALL_BLOCK = 1000
SPREAD = 8
#: Questions and vectors that a task compares at a time.
QUESTIONS, VECTORS = 256, 2**14


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    # Dividing by the largest element first keeps squares of very large or small ones within range.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def fit_centres(rows: np.ndarray, clusters: int, turns: int = 10) -> np.ndarray:
    """Centres of clusters by direction (spherical k-means), starting from evenly spaced rows."""
    centres = rows[np.linspace(0, len(rows) - 1, clusters).astype(int)]
    for _ in range(turns):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        length = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


def clusters_to_visit(rows: np.ndarray, centres: np.ndarray, k: int, questions: int = 500) -> int:
    """How many of its nearest clusters a question must visit to find its near neighbours in the sample."""
    asked = np.linspace(0, len(rows) - 1, min(questions, len(rows))).astype(int)
    near = rows[asked] @ rows.T
    near[np.arange(len(asked)), asked] = -2
    found = np.argsort(-near, axis=1)[:, :min(k, len(rows) - 1)]
    place = np.argsort(np.argsort(-(rows[asked] @ centres.T), axis=1), axis=1)
    home = (rows @ centres.T).argmax(axis=1)
    needed = np.sort(np.take_along_axis(place, home[found], axis=1).reshape(-1))
    return int(needed[min(len(needed) - 1, int(COVERAGE * len(needed)))]) + 1 if len(needed) else 1


def fit_clusters(vectors: DataFrame, k: int = 10) -> dict[int, tuple[np.ndarray, int]]:
    """For each number of elements, cluster centres and how many clusters to visit."""
    sizes = {r.elements: r["count"] for r in vectors.groupBy(F.size("vector").alias("elements")).count()
             .orderBy(F.desc("count")).limit(100).collect()}
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    lengths = pc.list_value_length(sample)
    fitted = {}
    for elements, count in sizes.items():
        rows = sample.filter(pc.equal(lengths, elements))
        clusters = min(count // CLUSTER_SIZE, len(rows) // SAMPLE_PER_CLUSTER)
        if clusters > 1:
            unit = unit_rows(rows)
            centres = fit_centres(unit, clusters)
            fitted[elements] = centres, clusters_to_visit(unit, centres, k)
    return fitted


def find_clusters(fitted: dict[int, tuple[np.ndarray, int]]):
    """Adds the cluster of each vector, and how near a cluster's centre must be for the vector to visit it as a question."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths()
            for elements in lengths.unique().to_pylist():
                part = batch.filter(pc.equal(lengths, elements))
                home, reach = np.zeros(part.num_rows, dtype=np.int64), np.full(part.num_rows, -2.0)
                if elements in fitted:
                    centres, visits = fitted[elements]
                    near = unit_rows(part.column("vector")) @ centres.T
                    home = near.argmax(axis=1)
                    # A little less, as the last digit may differ when it is worked out again.
                    reach = np.partition(near, len(centres) - visits, axis=1)[:, len(centres) - visits] - 1e-12
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(home), pa.array(reach)],
                                                 names=[*part.schema.names, "home", "reach"])
    return run


def nearest_in_block(k: int, fitted: dict[int, tuple[np.ndarray, int]]):
    """The k nearest vectors of a block for each question, among the clusters that it visits.

    Questions of the same cluster are answered together, each from all clusters that any of them visits.
    """
    def run(members: pa.Table, questions: pa.Table) -> pa.Table:
        out = [[], [], []]
        if len(members) and len(questions):
            members, questions = members.sort_by("home"), questions.sort_by("home")
            ids, home, asked = (c.to_numpy() for c in (members["id"], members["home"], questions["id"]))
            rows, reach = unit_rows(members["vector"].combine_chunks()), questions["reach"].to_numpy()
            for a in range(0, len(asked), QUESTIONS):
                some = unit_rows(questions["vector"][a:a + QUESTIONS].combine_chunks())
                chosen = np.arange(len(ids))
                if rows.shape[1] in fitted:
                    near = some @ fitted[rows.shape[1]][0].T
                    chosen = np.flatnonzero((near >= reach[a:a + QUESTIONS, None]).any(axis=0)[home])
                best, found = np.zeros((len(some), 0)), np.zeros((len(some), 0), dtype=np.int64)
                for b in range(0, len(chosen), VECTORS):
                    piece = chosen[b:b + VECTORS]
                    near = np.hstack([best, some @ rows[piece].T])
                    top = np.argpartition(-near, min(k, near.shape[1]) - 1, axis=1)[:, :k]
                    before = best.shape[1]
                    at = np.where(top < before, 0, piece[np.maximum(top - before, 0)])
                    if before:
                        at = np.where(top < before, np.take_along_axis(found, np.minimum(top, before - 1), axis=1), at)
                    best, found = np.take_along_axis(near, top, axis=1), at
                out[0].append(np.repeat(asked[a:a + QUESTIONS], best.shape[1]))
                out[1].append(ids[found].reshape(-1))
                out[2].append(best.reshape(-1))
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(np.concatenate(c) if c else [], kind) for c, kind in zip(out, kinds)],
                        names=["question", "found", "similarity"])
    return run


def comparable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows whose vector has a direction: elements that are all finite numbers, and not all zero."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.select(F.col(id_column).alias("id"), vector.alias("vector")).filter(
        finite & F.exists(vector, lambda x: x != 0))


def search_by_subject(vectors: DataFrame, questions: DataFrame | None = None, k: int = 10, id_column: str = "vec_id",
                      vector_column: str = "embedding") -> DataFrame:
    """The k vectors nearest to each question: id, found_id, rank from 1 and similarity, the cosine.

    Without `questions` every vector is one, and doesn't find itself. Questions of another table have the same columns;
    their ids have nothing to do with those of `vectors`. Ids must be unique in each table. Vectors without a direction
    (null, empty, all zero, or with an element that is no finite number) take no part, and only vectors with equally
    many elements are compared. Ties go to the smaller id. A few near neighbours in clusters that a question doesn't
    visit may be missed; every similarity is exact.
    """
    rows = keep(comparable(vectors, id_column, vector_column), "vectors")
    asked = rows if questions is None else keep(comparable(questions, id_column, vector_column), "questions")

    def distinct(table: DataFrame) -> DataFrame:
        return keep(table.groupBy("vector").agg(F.min("id").alias("id")), "distinct")

    members = distinct(rows)
    askers = members if questions is None else distinct(asked)
    fitted = fit_clusters(members, k)

    def dealt(table: DataFrame) -> DataFrame:
        return table.select("id", "vector").mapInArrow(
            find_clusters(fitted), "id long, vector array<double>, home long, reach double").withColumn(
                "elements", F.size("vector"))

    def blocks(table: DataFrame, name: str) -> DataFrame:
        few = F.least(F.ceil(F.count("*") / SMALL_BLOCK), F.lit(SPREAD))
        return table.groupBy(F.size("vector").alias("elements")).agg(
            F.greatest(few, F.ceil(F.count("*") / BLOCK)).alias(name))

    counts = keep(blocks(members, "blocks").join(blocks(askers, "parts"), "elements"), "blocks")
    place = ["elements", "block", "part"]

    def one_of(number: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(number))

    def each_of(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(number) - 1))

    left = dealt(members).join(F.broadcast(counts), "elements").select(
        "id", "vector", "home", "elements", one_of("blocks").alias("block"), each_of("parts").alias("part"))
    right = dealt(askers).join(F.broadcast(counts), "elements").select(
        "id", "vector", "home", "reach", "elements", one_of("parts").alias("part"), each_of("blocks").alias("block"))
    near = left.groupBy(*place).cogroup(right.groupBy(*place)).applyInArrow(
        nearest_in_block(k + 1, fitted), "question long, found long, similarity double")
    best = Window.partitionBy("question").orderBy(F.desc("similarity"), "found")
    near = keep(near.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1).drop("n"), "near")

    # Each distinct vector stands for its smallest ids, of which no question needs more than k and its own.
    def with_vector_id(table: DataFrame, names: DataFrame, name: str) -> DataFrame:
        return table.join(names.withColumnRenamed("id", name), "vector").drop("vector")

    copies = with_vector_id(rows, members, "found").withColumn(
        "n", F.row_number().over(Window.partitionBy("found").orderBy("id"))).filter(F.col("n") <= k + 1)
    ids = near.join(copies.select("found", F.col("id").alias("found_id")), "found")
    ids = ids.withColumn("n", F.row_number().over(
        Window.partitionBy("question").orderBy(F.desc("similarity"), "found_id"))).filter(F.col("n") <= k + 1)
    lists = ids.groupBy("question").agg(F.sort_array(F.collect_list(F.struct("n", "found_id", "similarity"))).alias("near"))
    answers = with_vector_id(asked, askers, "question").join(lists, "question")
    own = F.col("near") if questions is not None else F.filter("near", lambda x: x["found_id"] != F.col("id"))
    return answers.select("id", F.posexplode(F.slice(own, 1, k)).alias("place", "hit")).select(
        F.col("id").alias(id_column), "hit.found_id", (F.col("place") + 1).alias("rank"), "hit.similarity")
