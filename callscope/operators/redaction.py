"""Hides known names, places, dates and amounts in transcripts.

Names come from all recordings, so there may be too many for one task to know. Each text meets only the names that share
two neighbouring words with it (or their only word), through a join on these. Its task then reads the text once against them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions import text as tx
from callscope.operators.search import WORD_CLASS
from callscope.schemas import ENTITY_LABELS
from callscope.sources.tables import keep

#: Texts that a task reads at a time, with their names.
TEXTS = 500


def fold(text: Column) -> Column:
    """The text with each character in lower case, one for one; only these two depend on more than the character."""
    return F.lower(F.translate(text, "İΣ", "iσ"))


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{WORD_CLASS}+"), F.lit(0))


def neighbours(words: Column) -> Column:
    """Every two words that follow each other, joined by a space."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
                      lambda a, b: F.concat(a, F.lit(" "), b))


def known_names(enriched: DataFrame, labels: Sequence[str] = ENTITY_LABELS) -> DataFrame:
    """Every distinct name found in any recording, its label (the first in the list if it has several) and key.

    The key is the name's longest two neighbouring words, or its only word; names without letters and digits have an empty
    one. A single word would be the key of too many names, such as all amounts with the same cents.
    """
    def named(order: int, label: str) -> Column:
        found = F.coalesce(F.col("entities").getField(label), F.array().cast("array<string>"))
        return F.transform(found, lambda name: F.struct(fold(tx.py_strip(name)).alias("name"), F.lit(order).alias("label")))

    found = F.flatten(F.array(*[named(order, label) for order, label in enumerate(labels)]))
    names = enriched.select(F.inline(found)).filter("name <> ''").groupBy("name").agg(F.min("label").alias("label"))
    names = names.withColumn("words", words_of(F.col("name")))
    keys = F.when(F.size("words") > 1, neighbours(F.col("words"))).otherwise(F.col("words"))
    longest = F.array_max(F.transform(keys, lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))
    return names.select("name", "label", F.coalesce(longest["word"], F.lit("")).alias("key"))


def hide_names(labels: Sequence[str]):
    marks = [f"[{label.upper()}]" for label in labels]

    def hide(text: str, folded: str, names: list[dict]) -> tuple[str, int]:
        by_name = {n["name"]: marks[n["label"]] for n in names if n["name"] in folded}
        if not by_name:
            return text, 0
        longest_first = "|".join(map(regex.escape, sorted(by_name, key=len, reverse=True)))
        parts, end, count = [], 0, 0
        for hit in regex.finditer(f"(?<!{WORD_CLASS})(?:{longest_first})(?!{WORD_CLASS})", folded):
            parts += [text[end:hit.start()], by_name[hit.group()]]
            end, count = hit.end(), count + 1
        return "".join([*parts, text[end:]]), count

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, TEXTS) for whole in batches for at in range(0, whole.num_rows, TEXTS)):
            found = [(None, None) if text is None else hide(text, folded, names or []) for text, folded, names in zip(
                *(batch.column(c).to_pylist() for c in ("transcription_text", "folded", "names")))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), batch.column("_transcribed_at"), pa.array([t for t, _ in found], pa.string()),
                 pa.array([n for _, n in found], pa.int32())],
                names=["path", "_transcribed_at", "redacted_text", "replacements"])
    return run


def redact_transcripts(transcripts: DataFrame, enriched: DataFrame, labels: Sequence[str] = ENTITY_LABELS) -> DataFrame:
    """Each transcript with every known name replaced by its label, such as [PERSON], and the number of replacements.

    A name counts wherever its characters stand, in any case, with no letter or digit next to them. The text is read
    from the left, and of several names that start at a place the longest is hidden. A null text gives nulls.
    """
    rows = keep(transcripts.select("path", "_transcribed_at", "transcription_text",
                                   fold(F.col("transcription_text")).alias("folded"),
                                   F.monotonically_increasing_id().alias("row")), "texts")
    words = rows.filter("folded IS NOT NULL").select("row", words_of(F.col("folded")).alias("words"))
    keys = F.array_distinct(F.concat("words", neighbours(F.col("words")), F.array(F.lit(""))))
    names = (words.select("row", F.explode(keys).alias("key")).join(known_names(enriched, labels), "key")
             .groupBy("row").agg(F.collect_list(F.struct("name", "label")).alias("names")))
    return rows.join(names, "row", "left").drop("row").mapInArrow(
        hide_names(labels), "path string, _transcribed_at timestamp, redacted_text string, replacements int")
