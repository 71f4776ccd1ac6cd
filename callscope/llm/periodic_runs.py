"""Finds stretches of text that keep repeating themselves, such as a looping transcript or a line pasted fifty times.

A run is a stretch of words with a smallest period, in which words one period apart are equal, that no neighbouring
word extends. Each task looks for them in many texts at once, scale by scale:

1. The words are cut into blocks of 2, 4, 8, ... words. A run whose period fits a scale holds at least one block of it
   that occurs again one period later.
2. A block's sum of squared differences to every place in the window that follows is a convolution. It is computed
   exactly, by a number-theoretic transform, and is zero where the block occurs again.
3. Each such distance is a possible period. It is extended to both sides, and kept if it holds for two periods.

Blocks with a word that doesn't return within the window can't occur again and are left out before the convolution, and
so are blocks whose window lies within a known run. That leaves little of ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from callscope.llm.words import FACTOR, SPACES, Words, mix, powers, slices, split_words

#: Shortest run, in words.
SHORTEST = 12
#: 15 * 2**27 + 1, a prime with transforms of up to 2**27 values, and one of its primitive roots.
PRIME = np.uint64(2013265921)
PRIMITIVE_ROOT = 31
#: Values transformed at a time.
TRANSFORM_VALUES = 2**19
RUNS = ArrayType(StructType([StructField(name, LongType(), False) for name in ("start", "length", "period")]), False)


def root_powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n / 2 powers of an n-th root of unity modulo PRIME, or of its inverse."""
    root = pow(PRIMITIVE_ROOT, (int(PRIME) - 1) // n * (-1 if inverse else 1), int(PRIME))
    out = np.ones(1, dtype=np.uint64)
    while len(out) < n // 2:
        out = np.concatenate([out, out * np.uint64(pow(root, len(out), int(PRIME))) % PRIME])
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row. The results stand in bit-reversed order."""
    count, n = rows.shape
    roots, half = root_powers(n), n // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % PRIME, (a + (PRIME - b)) % PRIME * roots[::n // (2 * half)] % PRIME], axis=2)
        half //= 2
    return rows.reshape(count, n)


def invert(rows: np.ndarray) -> np.ndarray:
    """Undoes `transform`."""
    count, n = rows.shape
    roots, half = root_powers(n, inverse=True), 1
    while half < n:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * roots[::n // (2 * half)] % PRIME
        rows = np.stack([(a + b) % PRIME, (a + (PRIME - b)) % PRIME], axis=2)
        half *= 2
    return rows.reshape(count, n) * np.uint64(pow(n, -1, int(PRIME))) % PRIME


def occurrences(values: np.ndarray, at: np.ndarray, width: int, nearest: int, farthest: int):
    """Where the blocks of `width` values beginning at `at` occur again `nearest` to `farthest` places later.

    Returns the beginnings and distances. `values` lie below PRIME. Equal blocks are always found; others hardly ever.
    """
    size, window = 4 * width, farthest - nearest + width
    padded = np.concatenate([values, np.zeros(farthest + width, dtype=np.uint64)])
    places, distances = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    step = max(1, TRANSFORM_VALUES // size)
    for chunk in (at[i:i + step] for i in range(0, len(at), step)):
        block = np.zeros((len(chunk), size), dtype=np.uint64)
        block[:, -np.arange(width)] = padded[chunk[:, None] + np.arange(width)]
        after = np.zeros((len(chunk), size), dtype=np.uint64)
        after[:, :window] = padded[chunk[:, None] + nearest + np.arange(window)]
        products = invert(transform(block) * transform(after) % PRIME)[:, :farthest - nearest + 1]
        squares = np.cumsum(after * after % PRIME, axis=1)
        later = squares[:, width - 1:window].copy()
        later[:, 1:] -= squares[:, :window - width]
        own = (block * block % PRIME).sum(axis=1)
        row, lag = np.nonzero((own[:, None] + later + np.uint64(2) * (PRIME - products)) % PRIME == 0)
        places.append(chunk[row])
        distances.append(lag + nearest)
    return np.concatenate(places), np.concatenate(distances)


def reach(sums: np.ndarray, at: np.ndarray, distance: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from `at` on (or before it) equal those `distance` later, by binary search on hashes of runs."""
    factor = powers(FACTOR, len(sums))
    length = np.zeros(len(at), dtype=np.int64)
    for step in (1 << k for k in reversed(range(int(most.max(initial=0)).bit_length()))):
        longer = length + step
        fits = np.flatnonzero(longer <= most)
        low = at[fits] if forward else at[fits] - longer[fits]
        high, d = low + longer[fits], distance[fits]
        same = (sums[high] - sums[low]) * factor[d] == sums[high + d] - sums[low + d]
        length[fits[same]] += step
    return length


def find_runs(words: np.ndarray, longest: int, shortest: int = SHORTEST) -> np.ndarray:
    """All runs in a sequence of word hashes: rows of start, end and period, by start.

    Texts are told apart by separators that occur once. `longest` is the length of the longest text.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = order[1:][words[order[1:]] == words[order[:-1]]]
    returns = np.full(n, n, dtype=np.int64)
    returns[order[:-1][words[order[1:]] == words[order[:-1]]]] = again
    returns -= np.arange(n)
    values = words % PRIME
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words * powers(FACTOR, n), out=sums[1:])
    found = np.zeros((0, 3), dtype=np.int64)
    width = 2
    while 2 * (2 * width - 1) <= longest or width == 2:
        nearest, farthest = (1 if width == 2 else 2 * width - 1), 4 * width - 2
        blocks = n // width
        lost = (returns[:blocks * width] > farthest).reshape(blocks, width).any(axis=1)
        # In a run whose period fits into a block, the block returns at multiples of that period only.
        known = found[found[:, 2] <= width]
        covered = np.zeros(blocks + 1, dtype=np.int64)
        np.maximum.at(covered, np.minimum(-(-known[:, 0] // width), blocks), known[:, 1])
        covered = np.maximum.accumulate(covered)[:-1]
        at = np.arange(blocks) * width
        at = at[~lost & (covered < at + farthest + width)]
        place, distance = occurrences(values, at, width, nearest, farthest)
        new = (place + distance + width <= n) & (place + distance + width > covered[place // width])
        place, distance = chain_heads(place[new], distance[new], width)
        start = place - reach(sums, place, distance, place, forward=False)
        end = place + distance + reach(sums, place, distance, n - place - distance, forward=True)
        enough = end - start >= np.maximum(shortest, 2 * distance)
        found = smallest_periods(np.concatenate(
            [found, exact(words, np.stack([start, end, distance], axis=1)[enough], place[enough], shortest)]))
        width *= 2
    return found


def chain_heads(place: np.ndarray, distance: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Of neighbouring blocks that return at the same distance the first, since all extend to the same stretch."""
    order = np.lexsort((place, distance))
    place, distance = place[order], distance[order]
    head = np.ones(len(order), dtype=bool)
    head[1:] = (distance[1:] != distance[:-1]) | (place[1:] != place[:-1] + width)
    return place[head], distance[head]


def smallest_periods(found: np.ndarray) -> np.ndarray:
    """One row for each stretch: multiples of a period are periods too."""
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    return found[new]


def exact(words: np.ndarray, found: np.ndarray, place: np.ndarray, shortest: int) -> np.ndarray:
    """Compares each stretch word by word, and cuts it where the hashes of two different runs of words were equal."""
    first = np.unique(found, axis=0, return_index=True)[1]
    out = []
    for (start, end, period), seed in zip(found[first].tolist(), place[first].tolist()):
        differ = np.flatnonzero(words[start:end - period] != words[start + period:end]) + start
        if len(differ):
            end = min([end, *(differ[differ >= seed] + period)])
            start = max([start, *(differ[differ < seed] + 1)])
        if end - start >= max(shortest, 2 * period):
            out.append((start, end, period))
    return np.array(out, dtype=np.int64).reshape(-1, 3)


def join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, with single spaces between them."""
    chosen = np.flatnonzero(kept)
    owner = words.text_of()[chosen]
    spaced = np.zeros(len(chosen), dtype=np.int64)
    spaced[:-1] = owner[1:] == owner[:-1]
    data = np.append(words.data, np.uint8(0))
    data[words.end[chosen[spaced == 1]]] = 0x20
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[words.start[chosen]] += 1
    np.subtract.at(edges, words.end[chosen] + spaced, 1)
    inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
    offsets = np.append(0, np.cumsum(inside))[words.begin]
    return pa.Array.from_buffers(pa.large_string(), len(words.begin) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside])])


def collapse(text_column: str, shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                texts = part.column(text_column)
                words = split_words(texts, SPACES)
                # A separator follows each text, so word i of the batch stands at i plus the number of its text.
                shift = words.text_of()
                line = np.zeros(len(words.start) + len(texts), dtype=np.uint64)
                line[words.first[1:] + np.arange(len(texts))] = mix(np.arange(len(texts)) + 2**62)
                line[np.arange(len(words.start)) + shift] = words.hashes()
                found = find_runs(line, int(words.counts().max(initial=0)), shortest)
                begin = words.first + np.arange(len(texts) + 1)
                owner = np.searchsorted(begin, found[:, 0], side="right") - 1
                dropped = np.zeros(len(line) + 1, dtype=np.int64)
                np.add.at(dropped, found[:, 0] + found[:, 2], 1)
                np.add.at(dropped, found[:, 1], -1)
                kept = np.cumsum(dropped)[np.arange(len(words.start)) + shift] == 0
                runs = pa.StructArray.from_arrays(
                    [pa.array(found[:, 0] - begin[owner]), pa.array(found[:, 1] - found[:, 0]), pa.array(found[:, 2])],
                    fields=[pa.field(name, pa.int64(), False) for name in ("start", "length", "period")])
                columns = dict(zip(part.schema.names, part.columns))
                text = join_words(words, kept).cast(pa.string())
                columns[text_column] = pa.compute.if_else(texts.is_valid(), text, pa.scalar(None, pa.string()))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)), runs)
                columns["runs"] = lists
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
    return run


def collapse_runs(docs: DataFrame, text_column: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """Keeps one period of every run in the texts, and lists the runs in the column runs.

    A run is a longest stretch of at least `shortest` words and two periods in which words one period apart are equal.
    runs holds start, length and (smallest) period in words from 0, by start and period. Of each run the words after
    its first period go, and the rest is joined by single spaces. Words are runs of anything but ASCII white space;
    case counts. A null text stays null and has no runs; an empty or blank one becomes empty. Repeated rows are treated
    alike. A column of `docs` named runs is replaced; all others stay.
    """
    docs = docs.drop("runs")
    return docs.mapInArrow(collapse(text_column, shortest), StructType(docs.schema.fields + [StructField("runs", RUNS)]))


def run_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its number of runs, the longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts. The length of the longest in periods, times 1000, is exponent_milli.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("by_length"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in (
        "start", "length", "period"))), F.lit("\n")))
    found = collapse_runs(docs.select(F.col(id_column), F.col(text_column).alias("text"))).withColumn("longest", longest)
    return found.select(
        id_column, F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))
