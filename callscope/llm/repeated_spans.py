"""Removes passages that occur in more than one place, keeping the first.

Texts are cut into sentences, and long sentences into pieces. Every run of several consecutive pieces is hashed. Runs
with equal hashes are found by one join over all documents, and the pieces under any but the first occurrence go.

Where a long sentence is cut depends only on the words around the cut, never on how far its start is. So a passage is
cut the same way whatever stands before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from callscope.llm.words import FACTOR, INVERSE, SPACES, mix, powers, slices, split_words
from callscope.sources.tables import keep

RUN_PIECES = 3
RUN_WORDS = 12
#: Any so many neighbouring places between words hold a cut, so any passage of over 50 words holds a whole run.
CUT_WITHIN = 12
#: Least words of a repeated stretch with fewer than three whole sentences. Any passage of over 50 words has them.
STRETCH_WORDS = 18
#: A word or phrase said over and over is one place if its runs start within so many words. Of a longer one, what
#: follows the first CHANT_KEPT words repeats them.
CHANT_WORDS = 50
CHANT_KEPT = 20
STOPS = np.isin(np.arange(256), list(b".!?"))


def over_windows(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """Minimum or maximum of each `size` neighbouring values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def choose_cuts(hashes: np.ndarray, sentence: np.ndarray) -> np.ndarray:
    """Flags the words that start a piece: those that start a sentence, and in each CUT_WITHIN places without one
    those where the two words around the place have the smallest hash."""
    rank = np.zeros(len(hashes) + 2 * CUT_WITHIN - 2, dtype=np.uint64)
    inner = rank[CUT_WITHIN - 1:len(rank) - CUT_WITHIN + 1]
    inner[1:] = mix(hashes[:-1] * np.uint64(FACTOR) + hashes[1:]) | np.uint64(1)
    inner[sentence] = 0
    return over_windows(np.maximum, over_windows(np.minimum, rank, CUT_WITHIN), CUT_WITHIN) == inner


class Pieces:
    """Pieces of consecutive texts. Piece i has the words start[i] to start[i + 1]; whole[i] if it starts a sentence."""

    def __init__(self, texts: pa.Array):
        self.words = words = split_words(texts, SPACES, lower=True)
        self.hashes = words.hashes()
        n = len(words.start)
        new = sentence = np.zeros(n, dtype=bool)
        if n:
            lines = np.append(0, np.cumsum(words.data == 10))
            sentence[1:] = STOPS[words.data[words.end[:-1] - 1]] | (lines[words.start[1:]] > lines[words.end[:-1]])
            sentence[words.first[words.first < n]] = True
            new = choose_cuts(self.hashes, sentence)
        self.start = np.append(np.flatnonzero(new), n)
        self.whole = np.append(sentence[self.start[:-1]], True)
        self.first = np.searchsorted(self.start[:-1], words.first)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First piece, piece after the last, and hash of the shortest full run from each piece on.

        A piece that starts a sentence also has the shortest full run of whole sentences.
        """
        total = np.append(np.uint64(0), np.cumsum(self.hashes * powers(FACTOR, len(self.hashes))))

        def listed(cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            start = self.start[cuts]
            last = np.maximum(np.arange(len(cuts) - 1) + RUN_PIECES, np.searchsorted(start, start[:-1] + RUN_WORDS))
            begin, end = cuts[:-1], cuts[np.minimum(last, len(cuts) - 1)]
            full = (last < len(cuts)) & (end <= self.first[self.owner[begin] + 1])
            begin, end = begin[full], end[full]
            a, b = self.start[begin], self.start[end]
            return begin, end, mix((total[b] - total[a]) * powers(INVERSE, len(self.hashes) + 1)[a]
                                   + (b - a).astype(np.uint64)).view(np.int64)

        begin, end, hashes = listed(np.arange(len(self.start)))
        if not len(begin):
            return begin, end, hashes
        pieces_end = np.full(len(self.start), -1)
        pieces_end[begin] = end
        # Equal runs from one piece after the other are a chant, listed as one or two long runs.
        new = np.ones(len(begin), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (begin[1:] != begin[:-1] + 1) | self.whole[begin[1:]]
        chant, first = np.cumsum(new) - 1, np.flatnonzero(new)
        since = self.start[begin] - self.start[begin[first]][chant]
        rest = (since >= CHANT_KEPT) & (since[np.append(first[1:], len(begin)) - 1] >= CHANT_WORDS)[chant]
        new[1:] |= rest[1:] & ~rest[:-1]
        ends = end[np.append(np.flatnonzero(new)[1:], len(begin)) - 1]
        whole = listed(np.flatnonzero(self.whole))
        other = pieces_end[whole[0]] != whole[1]
        return tuple(np.append(x, y[other]) for x, y in zip((begin[new], ends, hashes[new]), whole))

    def drop_short(self, gone: np.ndarray) -> np.ndarray:
        """Leaves out stretches with fewer than three whole sentences and fewer than STRETCH_WORDS words."""
        edge = np.ones(len(gone) + 1, dtype=bool)
        edge[1:-1] = gone[1:] != gone[:-1]
        edge[self.first] = True
        edges = np.flatnonzero(edge)
        starts = np.append(0, np.cumsum(self.whole))
        sentences = starts[edges[1:] + 1] - starts[edges[:-1]] - 1
        enough = (np.diff(self.start[edges]) >= STRETCH_WORDS) | (sentences >= RUN_PIECES)
        return gone & np.repeat(enough, np.diff(edges))


def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            pieces = Pieces(part.column("text"))
            begin, end, hashes = pieces.runs()
            owner = pieces.owner[begin]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), part.column("id").take(pa.array(owner)),
                 pa.array((begin - pieces.first[owner]).astype(np.int32)),
                 pa.array((end - begin).astype(np.int32))], names=["run", "id", "at", "size"])


def cut_runs(text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                pieces = Pieces(part.column(text_column))
                words, n = pieces.words, len(pieces.owner)
                spans = part.column("spans")
                change = np.zeros(n + 1, dtype=np.int64)
                owner = np.repeat(np.arange(len(spans)), pc.fill_null(pc.list_value_length(spans), 0))
                flat = spans.flatten()
                at = flat.field("at").to_numpy(zero_copy_only=False) + pieces.first[owner]
                np.add.at(change, at, 1)
                np.add.at(change, at + flat.field("size").to_numpy(zero_copy_only=False), -1)
                gone = pieces.drop_short(np.cumsum(change)[:-1] > 0)
                begin = words.start[pieces.start[:-1]]
                end = np.minimum(np.append(begin[1:], len(words.data)), words.begin[pieces.owner + 1])
                cut = np.zeros(len(words.data) + 1, dtype=np.int64)
                np.add.at(cut, begin[gone], 1)
                np.add.at(cut, end[gone], -1)
                stay = np.cumsum(cut)[:-1] == 0
                columns = dict(zip(part.schema.names, part.columns))
                texts = columns[text_column]
                touched = np.flatnonzero(np.diff(np.append(0, np.cumsum(gone))[pieces.first]))
                new = texts.to_pylist()
                for i in touched:
                    body = np.frombuffer(new[i].encode(), dtype=np.uint8)
                    new[i] = body[stay[words.begin[i]:words.begin[i + 1]]].tobytes().decode()
                columns[text_column] = pa.array(new, texts.type)
                columns["n_sentences"] = pa.array(np.diff(pieces.first))
                columns["n_removed"] = pa.array(np.diff(np.append(0, np.cumsum(gone))[pieces.first]))
                del columns["spans"]
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
    return run


def remove_repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cuts repeated passages out of the text, and adds n_sentences and n_removed (both before the cut).

    A sentence ends with a full stop, question or exclamation mark, or at a line break. One of over 12 words counts as
    several, cut at places that its words decide. What goes has at least 3 whole sentences and 12 words, or 18 words.
    Of any repeated passage of over 50 words at least the middle goes, wherever it starts and ends. Case and the kind
    of white space within a sentence don't matter. The first occurrence is the one in the document with the smallest
    id, then the earliest in its text. A text repeated as a whole is left empty.
    Null texts stay null and have no sentences. Rows without an id stay as they are, and so do rows that repeat
    the id of the first occurrence. Columns named n_sentences, n_removed or spans are replaced; all others stay.
    """
    docs = docs.drop("n_sentences", "n_removed", "spans")
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    kind = source.schema["id"].dataType.simpleString()
    runs = source.mapInArrow(list_runs, f"run long, id {kind}, at int, size int")
    repeated = keep(runs.groupBy("run").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("run", "first"), "repeated")
    later = runs.join(repeated, "run").where(F.struct("id", "at") > F.col("first"))
    spans = later.groupBy("id").agg(F.collect_set(F.struct("at", "size")).alias("spans"))
    schema = StructType(docs.schema.fields + [StructField("n_sentences", LongType()),
                                              StructField("n_removed", LongType())])
    return (docs.join(spans.withColumnRenamed("id", "_run_id"), F.col(id_column) == F.col("_run_id"), "left")
            .drop("_run_id").mapInArrow(cut_runs(text_column), schema))


def documents_without_repeats(spark, root: str) -> DataFrame:
    """The stored documents without the passages that an earlier place already has."""
    return remove_repeated_spans(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
