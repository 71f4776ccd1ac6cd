"""Finds credentials in texts, with a random forest that removes false positives.

Candidates are long unbroken strings. The forest judges every occurrence by the length of the string, how unusual its
character transitions are, how much of it dictionary words cover, the path of its text and the words next to it. It
learns from findings that people labelled.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.sources.tables import keep

#: At least 16 characters, with the padding of base64. An equals sign before a value is not part of it.
CANDIDATE = "[A-Za-z0-9_+/.-]{16,}+(?:={1,2}+(?![A-Za-z0-9_+/.-]))?"
NEIGHBOUR_CHARS = 32
NEIGHBOUR_WORDS = 2
#: Buckets for the words around a candidate and in the path of its text.
WORD_BUCKETS = 256
#: Letters of the shortest and the longest dictionary word that is looked for inside a candidate.
SHORTEST, LONGEST = 3, 12
#: Labelled findings that the forest learns from, at most.
TRAINING_ROWS = 20_000
FEATURES = ["length", "digits", "capitals", "transitions", "surprise", "dictionary", "assigned"]


def find_candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    path_column: str = "source") -> DataFrame:
    """Every candidate of each text with the characters around it: id, path, candidate, before, after."""
    parts = docs.select(F.col(id_column).alias("id"), F.col(path_column).alias("path"),
                        F.regexp_extract_all(text_column, F.lit(CANDIDATE), F.lit(0)).alias("candidate"),
                        F.split(text_column, CANDIDATE, -1).alias("gap"))
    lists = parts.select("id", "path", "candidate", "gap", F.concat(F.array(F.lit("")), "candidate").alias("previous"),
                         F.slice("gap", F.lit(2), F.size("gap")).alias("next"))
    found = lists.select("id", "path", F.explode(F.arrays_zip("candidate", "gap", "previous", "next")).alias("f"))
    return found.where("f.candidate IS NOT NULL").select(
        F.col("id").alias(id_column), "path", "f.candidate",
        F.right(F.concat("f.previous", "f.gap"), F.lit(NEIGHBOUR_CHARS)).alias("before"),
        F.left("f.next", F.lit(NEIGHBOUR_CHARS)).alias("after"))


def transition_bits(vocabulary: DataFrame) -> list[float]:
    """Bits of surprise at each letter after each other one (26 rows of 26), by the words of the vocabulary."""
    pairs = F.explode(F.regexp_extract_all("word", F.lit("(?=([a-z]{2}))"), F.lit(1))).alias("pair")
    counts = {r.pair: r["count"] for r in vocabulary.select(pairs).groupBy("pair").count().collect()}
    letters = "abcdefghijklmnopqrstuvwxyz"
    totals = {a: sum(counts.get(a + b, 0) + 1 for b in letters) for a in letters}
    return [math.log2(totals[a] / (counts.get(a + b, 0) + 1)) for a in letters for b in letters]


def mean_surprise(candidate: Column, bits: list[float]) -> Column:
    """Mean bits over all transitions; those with anything but letters count as much as the rarest pair."""
    table = F.split(F.lit(",".join(f"{b:.4f}" for b in bits)), ",").cast("array<double>")
    pairs = F.regexp_extract_all(F.lower(candidate), F.lit("(?=([a-z]{2}))"), F.lit(1))
    total = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + F.get(
        table, (F.ascii(p) - 97) * 26 + F.ascii(F.right(p, F.lit(1))) - 97))
    steps = F.length(candidate) - 1
    return (total + (steps - F.size(pairs)) * max(bits)) / steps


def covered_by_words(findings: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """How many characters of each distinct candidate lie in a word of the vocabulary: candidate, covered."""
    ahead = F.regexp_extract_all(F.lower("candidate"), F.lit(f"(?=([a-z]{{0,{LONGEST}}}))"), F.lit(1))
    starts = findings.select("candidate").distinct().select("candidate", F.posexplode(ahead).alias("start", "ahead"))
    sizes = F.explode(F.sequence(F.lit(SHORTEST), F.length("ahead"))).alias("size")
    spans = starts.where(F.length("ahead") >= SHORTEST).select("candidate", "start", "ahead", sizes).select(
        "candidate", "start", (F.col("start") + F.col("size")).alias("end"), F.left("ahead", F.col("size")).alias("word"))
    longest = spans.join(vocabulary, "word").groupBy("candidate").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    union = F.aggregate("spans", F.struct(F.lit(0).alias("covered"), F.lit(0).alias("reach")), lambda done, s: F.struct(
        (done["covered"] + F.greatest(s["end"] - F.greatest(s["start"], done["reach"]), F.lit(0))).alias("covered"),
        F.greatest(done["reach"], s["end"]).alias("reach")))
    return longest.select("candidate", union["covered"].alias("covered"))


def add_features(findings: DataFrame, vocabulary: DataFrame, bits: list[float]) -> DataFrame:
    c, size = F.col("candidate"), F.length("candidate")

    def words(text: str, mark: str, cut=lambda found: found) -> Column:
        found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
        return F.transform(cut(found), lambda w: F.concat(F.lit(mark), w))

    features = {
        "length": size,
        "digits": F.regexp_count(c, F.lit("[0-9]")) / size,
        "capitals": F.regexp_count(c, F.lit("[A-Z]")) / size,
        "transitions": F.regexp_count(c, F.lit("(?<=[0-9])[^0-9]|(?<=[^0-9])[0-9]|(?<=[a-z])[A-Z]")) / size,
        "surprise": mean_surprise(c, bits),
        "dictionary": F.coalesce("covered", F.lit(0)) / size,
        "assigned": F.coalesce("before", F.lit("")).rlike("[=:]\\s*[\"']?$"),
    }
    around = F.concat(words("before", "<", lambda w: F.slice(F.reverse(w), 1, NEIGHBOUR_WORDS)),
                      words("after", ">", lambda w: F.slice(w, 1, NEIGHBOUR_WORDS)), words("path", "/"))
    return (findings.join(covered_by_words(findings, vocabulary), "candidate", "left")
            .withColumns({f"f_{name}": features[name].cast("double") for name in FEATURES})
            .withColumn("f_words", around).drop("covered"))


def train_filter(labelled: DataFrame, vocabulary: DataFrame, bits: list[float], rows: int = TRAINING_ROWS,
                 seed: int = 7) -> PipelineModel | None:
    """Fits the forest to findings with a column is_secret (0 or 1), `rows` of them at most, chosen by hash.

    Returns None if the findings don't hold both answers.
    """
    chosen = keep(labelled.where("candidate IS NOT NULL AND is_secret IS NOT NULL").select(
        "path", "candidate", "before", "after", F.col("is_secret").cast("double").alias("is_secret")).orderBy(
        F.xxhash64("candidate", "before", "after")).limit(rows), "labelled")
    if chosen.select("is_secret").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="f_words", outputCol="words", numFeatures=WORD_BUCKETS, binary=True),
        VectorAssembler(inputCols=[*(f"f_{name}" for name in FEATURES), "words"], outputCol="features"),
        RandomForestClassifier(labelCol="is_secret", featuresCol="features", numTrees=30, maxDepth=6,
                               featureSubsetStrategy="onethird", seed=seed),
    ]).fit(keep(add_features(chosen, vocabulary, bits), "features"))


def judge_findings(findings: DataFrame, labelled: DataFrame, words: DataFrame, id_column: str = "doc_id",
                   least: float = 0.5) -> DataFrame:
    """One row per text and string: p_secret, is_secret, occurrences, and the surroundings that look most like a secret.

    `findings` are those of find_candidates, stored, since they are read several times. `labelled` has the same
    columns and is_secret. `words` has the dictionary in its column word, of any size and in any case. Unless both
    answers occur among the labels, nothing can be learned, and p_secret and is_secret are null.
    """
    vocabulary = keep(words.select(F.lower("word").alias("word")).where(
        F.col("word").rlike(f"^[a-z]{{{SHORTEST},{LONGEST}}}$")).distinct(), "vocabulary")
    bits = transition_bits(vocabulary)
    model = train_filter(labelled, vocabulary, bits)
    if model:
        p = vector_to_array("probability")[1]
        judged = model.transform(add_features(findings, vocabulary, bits)).withColumn("p", p)
    else:
        judged = findings.withColumn("p", F.lit(None).cast("double"))
    worst = F.max(F.struct("p", "before", "after"))
    return judged.groupBy(id_column, "path", "candidate").agg(worst.alias("worst"), F.count("*").alias("occurrences")).select(
        id_column, "path", "candidate", "worst.before", "worst.after", F.col("worst.p").alias("p_secret"),
        (F.col("worst.p") >= least).alias("is_secret"), "occurrences")


def find_secrets(docs: DataFrame, labelled: DataFrame, words: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text", path_column: str = "source", least: float = 0.5) -> DataFrame:
    """Searches texts for credentials and judges them; see judge_findings for the columns.

    Null and empty texts have no candidates. Rows that repeat an id and path count as one text. Other columns of
    `docs` are ignored.
    """
    findings = keep(find_candidates(docs, id_column, text_column, path_column), "findings")
    return judge_findings(findings, labelled, words, id_column, least)
