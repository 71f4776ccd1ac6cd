"""Quality evaluation of enrichment tables, scored whole on Spark.

Records (one per non-blank enrichment row) are scored by rule checks written as
Column expressions and, optionally, by model judges.  A verdict is
``passed boolean`` with an optional rationale; metrics are pass rates over the
non-NULL verdicts.  Runs are appended to an evaluation history and compared.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import text as tx
from callscope.functions.entities import entities_parsed, filled_entities
from callscope.operators.inference import Backend, CallPolicy, model_call
from callscope.schemas import ENTITY_LABELS, SENTIMENTS, TOPICS

RECORD_TEXT_COLUMNS = ("transcription_text", "sentiment", "summary", "topic", "translation_it",
                       "_nlp_model")
SAMPLE_COLUMNS = ("path", "transcription_text", "sentiment", "summary", "entities", "topic",
                  "translation_it", "_nlp_model")
RULE_METRICS = ("sentiment_format", "topic_format", "entities_completeness", "summary_non_empty",
                "translation_non_empty", "sentiment_non_empty", "topic_non_empty", "entities_parsed")
NON_EMPTY_FIELDS = (("summary_non_empty", "summary"), ("translation_non_empty", "translation_it"),
                    ("sentiment_non_empty", "sentiment"), ("topic_non_empty", "topic"))


def scorable(enriched: DataFrame) -> DataFrame:
    """Rows whose transcription text is not blank by the U+0020 rule."""
    return enriched.filter(tx.is_nonblank("transcription_text"))


def eval_sample(enriched: DataFrame, n: int = 50) -> DataFrame:
    """A reproducible sample: the first n rows by MD5 of path, then path, then analysis time.

    Keyed by path, so samples of two enrichment tables cover the same recordings.
    """
    order = [F.md5(F.col("path")), F.col("path"), F.col("_analyzed_at")]
    return scorable(enriched).orderBy(*order).limit(n).select(*SAMPLE_COLUMNS)


def eval_records(enriched: DataFrame) -> DataFrame:
    """Evaluation records: NULL strings become '', NULL entity lists become empty arrays.

    ``entities_parsed`` is decided before filling, so it tells a reply that parsed
    from one that did not.
    """
    analyzed = (F.col("_analyzed_at") if "_analyzed_at" in enriched.columns
                else F.lit(None).cast("timestamp"))
    return scorable(enriched).select(
        "path", analyzed.alias("_analyzed_at"),
        F.coalesce("transcription_text", F.lit("")).alias("transcription_text"),
        F.coalesce("sentiment", F.lit("")).alias("sentiment"),
        F.coalesce("summary", F.lit("")).alias("summary"),
        filled_entities(F.col("entities")).alias("entities"),
        F.coalesce("topic", F.lit("")).alias("topic"),
        F.coalesce("translation_it", F.lit("")).alias("translation_it"),
        F.coalesce("_nlp_model", F.lit("")).alias("_nlp_model"),
        entities_parsed(F.col("entities")).alias("entities_parsed"))


def label_format(value: Column, labels: Sequence[str]) -> Column:
    """The stripped, lower-cased value is one of ``labels``."""
    return F.coalesce(F.lower(tx.py_strip(value)).isin(list(labels)), F.lit(False))


def missing_entity_keys(entities: Column) -> Column:
    """Sorted labels whose field is NULL."""
    return F.sort_array(F.array_compact(F.array(
        *[F.when(entities.getField(label).isNull(), F.lit(label)) for label in ENTITY_LABELS])))


def _format_check(records: DataFrame, column: str, labels: Sequence[str], kind: str) -> DataFrame:
    passed = label_format(F.col(column), labels)
    rationale = F.when(passed, F.format_string(f"'%s' is a valid {kind}", F.col(column))).otherwise(
        F.format_string(f"'%s' is not one of: {', '.join(labels)}", F.col(column)))
    return records.select("path", column, passed.alias("passed"), rationale.alias("rationale"))


def score_sentiment_format(records: DataFrame, labels: Sequence[str] = SENTIMENTS) -> DataFrame:
    """Per record: the cleaned sentiment is a valid label."""
    return _format_check(records, "sentiment", labels, "sentiment")


def score_topic_format(records: DataFrame, labels: Sequence[str] = TOPICS) -> DataFrame:
    """Per record: the cleaned topic is a valid label."""
    return _format_check(records, "topic", labels, "topic")


def score_entities_complete(records: DataFrame) -> DataFrame:
    """Per record: the filled entity struct has all five keys (it always has, by construction)."""
    missing = missing_entity_keys(F.col("entities"))
    return records.select("path", (F.size(missing) == 0).alias("passed"), missing.alias("missing"))


def score_non_empty(records: DataFrame) -> DataFrame:
    """Four verdicts per record: summary, translation, sentiment and topic hold visible text."""
    checks = F.array(*[F.struct(F.lit(metric).alias("metric"),
                                F.coalesce(tx.has_visible_text(F.col(c)), F.lit(False)).alias("passed"))
                       for metric, c in NON_EMPTY_FIELDS])
    return records.select("path", F.inline(checks))


def rule_verdicts(records: DataFrame) -> DataFrame:
    """All rule verdicts of each record as boolean columns named by metric."""
    verdicts = {
        "sentiment_format": label_format(F.col("sentiment"), SENTIMENTS),
        "topic_format": label_format(F.col("topic"), TOPICS),
        "entities_completeness": F.size(missing_entity_keys(F.col("entities"))) == 0,
        **{m: F.coalesce(tx.has_visible_text(F.col(c)), F.lit(False)) for m, c in NON_EMPTY_FIELDS},
        "entities_parsed": F.col("entities_parsed"),
    }
    return records.select("path", *[verdicts[m].alias(m) for m in RULE_METRICS])


def pass_rates(verdicts: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """One row per metric: share of true among non-NULL verdicts, and their count.

    A single global aggregation with partial results per partition; the metric
    rows are made from its one output row.
    """
    aggregated = verdicts.agg(*[
        F.struct(F.avg(F.col(m).cast("int")).cast("double").alias("value"),
                 F.count(m).alias("n_scored")).alias(m) for m in metrics])
    return aggregated.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}.value").alias("value"),
                 F.col(f"{m}.n_scored").alias("n_scored")) for m in metrics])))


def rule_quality_metrics(enriched: DataFrame, n: int | None = None) -> DataFrame:
    """Pass rates of the rule checks over a whole enrichment table, or over its sample of n."""
    rows = enriched if n is None else eval_sample(enriched, n)
    return pass_rates(rule_verdicts(eval_records(rows)), RULE_METRICS)


# Judge guidelines: metric name, the output column judged, and the criteria.
JUDGES = {
    "summary_quality": ("summary", "The summary must be a single concise sentence, reflect the main "
                        "content of the transcript, and not be a placeholder or refusal."),
    "sentiment_consistency": ("sentiment", "The sentiment must be exactly one of positive, negative, "
                              "neutral or mixed, and match the tone of the transcript."),
    "topic_accuracy": ("topic", "The topic must be exactly one of financial, legal, medical, "
                       "operational or general, and match the subject of the transcript."),
}
JUDGE_TASKS = {"judge_summary": "summary_quality", "judge_sentiment": "sentiment_consistency",
               "judge_topic": "topic_accuracy"}
VERDICT_SCHEMA = "struct<verdict:string,rationale:string>"


def judge_prompt(metric: str) -> Column:
    """Prompt asking a judge model for a JSON verdict on one output of a record."""
    column, guideline = JUDGES[metric]
    return F.concat(
        F.lit(f"You are grading the output of a call-transcript analysis.\nGuideline: {guideline}\n"
              "Reply with JSON only: {\"verdict\": \"pass\" or \"fail\", \"rationale\": \"...\"}.\n\n"
              "Transcript:\n"), F.col("transcription_text"),
        F.lit(f"\n\nOutput ({column}):\n"), F.col(column))


def parse_verdict(reply: Column) -> Column:
    """Struct of passed (NULL when no readable pass/fail verdict) and rationale."""
    parsed = F.from_json(reply, VERDICT_SCHEMA)
    # from_json turns numbers and objects into text; only a JSON string is a rationale.
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(reply), "$.rationale", "variant"))
    verdict = F.lower(parsed.getField("verdict"))
    return F.struct(F.when(verdict == "pass", True).when(verdict == "fail", False).alias("passed"),
                    F.when(kind == "STRING", parsed.getField("rationale")).alias("rationale"))


def judge(records: DataFrame, metric: str, backend: Backend,
          policy: CallPolicy = CallPolicy(capture_errors=True)) -> DataFrame:
    """One model verdict per record for ``metric``; an unreadable reply gives NULL passed."""
    call = model_call(judge_prompt(metric), backend, policy)
    verdict = parse_verdict(call.getField("reply"))
    return (records.select("path", verdict.alias("_v"))
            .select("path", F.lit(metric).alias("metric"), F.col("_v.passed").alias("passed"),
                    F.col("_v.rationale").alias("rationale")))


def parse_judge_replies(model_calls: DataFrame) -> DataFrame:
    """Verdict rows from logged successful judge requests."""
    metric = F.create_map(*[F.lit(x) for kv in JUDGE_TASKS.items() for x in kv])[F.col("task")]
    verdict = parse_verdict(F.col("reply"))
    return (model_calls.filter((F.col("status_code") == 200) & F.col("task").isin(list(JUDGE_TASKS)))
            .select("call_id", "path", metric.alias("metric"), verdict.alias("_v"))
            .select("call_id", "path", "metric", F.col("_v.passed").alias("passed"),
                    F.col("_v.rationale").alias("rationale")))


def judge_metrics(verdicts: DataFrame) -> DataFrame:
    """Pass rate per judge metric over readable verdicts, with the count of unreadable ones."""
    return verdicts.groupBy("metric").agg(
        F.avg(F.col("passed").cast("int")).cast("double").alias("value"),
        F.count("passed").alias("n_scored"),
        F.count_if(F.col("passed").isNull()).alias("unreadable"))


def next_run_id(history: DataFrame) -> int:
    """A run id above every logged one (a small action over the history's run ids).

    It lies a random distance above them, so runs that start at the same time get different ids.
    """
    return int(history.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0]) + 1 + random.SystemRandom().getrandbits(40)


def new_run_rows(metrics: DataFrame, run_id: int, run_name: str, source: str,
                 clock: Column | None = None) -> DataFrame:
    """History rows of a new run: one run id and one clock value for all its metrics."""
    clock = F.current_timestamp() if clock is None else clock
    return metrics.select(F.lit(run_id).cast("long").alias("run_id"), F.lit(run_name).alias("run_name"),
                          F.lit(source).alias("source_table"), "metric",
                          F.col("value").cast("double").alias("value"),
                          F.col("n_scored").cast("long").alias("n_scored"),
                          clock.alias("logged_at"))


def eval_compare(history: DataFrame, run_a: int, run_b: int) -> DataFrame:
    """Two runs side by side per metric, to three decimals; a side missing the metric is NULL."""
    runs = history.filter(F.col("run_id").isin(run_a, run_b)).select("run_id", "metric", "value").distinct()
    return (runs.groupBy("metric").agg(
        F.round(F.max(F.when(F.col("run_id") == run_a, F.col("value"))), 3).alias("value_a"),
        F.round(F.max(F.when(F.col("run_id") == run_b, F.col("value"))), 3).alias("value_b"))
        .orderBy("metric"))


def metric_trend(history: DataFrame) -> DataFrame:
    """Each metric per run and source table, with the value of the previous run that logged it."""
    rows = history.select("source_table", "metric", "run_id", "logged_at", "value").distinct()
    previous = Window.partitionBy("source_table", "metric").orderBy("logged_at", "run_id")
    return (rows.withColumn("previous_value", F.lag("value").over(previous))
            .withColumn("change", F.col("value") - F.col("previous_value")))


def latest_per_path(enriched: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per path: the given columns of its latest analysed row.

    ``max_by`` aggregates partially before the shuffle, so a path repeated many
    times sends one row per input partition.
    """
    return enriched.groupBy("path").agg(
        F.max_by(F.struct(*columns), "_analyzed_at").alias("_latest")).select("path", "_latest.*")


def compare_judged_paths(task: DataFrame, prompt: DataFrame, replies: DataFrame) -> DataFrame:
    """Judge verdicts of both enrichments, side by side for each recording that both enriched.

    Verdicts come from the log of judge replies, found by the hash of what was judged.
    Texts are hashed where they are read and never shuffled.
    """
    tasks = {metric: name for name, metric in JUDGE_TASKS.items()}

    def judged(df: DataFrame, side: str) -> DataFrame:
        requests = F.inline(F.array(*[F.struct(
            F.lit(metric).alias("metric"), F.lit(tasks[metric]).alias("task"),
            F.sha2(F.concat("transcription_text", F.lit("\n\n"), F.coalesce(column, F.lit(""))), 256).alias("request_sha256"))
            for metric, (column, _) in JUDGES.items()]))
        return df.filter(tx.is_nonblank("transcription_text")).select("path", F.lit(side).alias("side"), requests)

    answers = (replies.filter((F.col("status_code") == 200) & F.col("reply").isNotNull() & F.col("task").isin(list(JUDGE_TASKS)))
               .groupBy("task", "request_sha256").agg(F.max_by("reply", F.struct("replied_at", "reply_id")).alias("reply")))
    verdicts = (judged(task, "task").union(judged(prompt, "prompt")).join(answers, ["task", "request_sha256"], "left")
                .select("path", "metric", "side", parse_verdict(F.col("reply"))["passed"].alias("passed")))

    def of(side: str, value: Column) -> Column:
        return F.when(F.col("side") == side, value)

    rates = [column for side in ("task", "prompt") for column in (
        F.count(of(side, F.col("passed"))).alias(f"{side}_scored"),
        F.avg(of(side, F.col("passed").cast("double"))).alias(f"{side}_value"))]
    return verdicts.groupBy("path", "metric").agg(*rates, F.count_distinct("side").alias("sides")).filter(
        "sides = 2").drop("sides")


def judged_pass_rates(compared: DataFrame) -> DataFrame:
    """Each metric's pass rate per enrichment over the recordings compared."""
    return compared.groupBy("metric").agg(*[
        F.try_divide(F.sum(F.col(f"{side}_value") * F.col(f"{side}_scored")), F.sum(f"{side}_scored")).alias(f"{side}_rate")
        for side in ("task", "prompt")])


def path_agreement(task: DataFrame, prompt: DataFrame) -> DataFrame:
    """Agreement of the clean sentiment and topic of both paths on recordings both enriched."""
    kinds = {"sentiment": SENTIMENTS, "topic": TOPICS}
    a = latest_per_path(task, list(kinds)).select(
        "path", *[tx.clean_label(F.col(k), v).alias(f"a_{k}") for k, v in kinds.items()])
    b = latest_per_path(prompt, list(kinds)).select(
        "path", *[tx.clean_label(F.col(k), v).alias(f"b_{k}") for k, v in kinds.items()])
    joined = a.join(b, "path")
    stats = joined.agg(F.count("*").alias("common"), *[
        x for k in kinds for x in (
            F.count_if(F.col(f"a_{k}").isNotNull() & F.col(f"b_{k}").isNotNull()).alias(f"{k}_valid"),
            F.count_if(F.col(f"a_{k}") == F.col(f"b_{k}")).alias(f"{k}_agree"))])
    rows = stats.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col("common").alias("common_paths"),
                 F.col(f"{k}_valid").alias("both_valid"), F.col(f"{k}_agree").alias("agree"))
        for k in kinds])))
    return rows.withColumn("agreement", F.try_divide(F.col("agree"), F.col("both_valid")).cast("double"))


def _label_kinds(df: DataFrame) -> DataFrame:
    return df.select("*", F.inline(F.array(
        F.struct(F.lit("sentiment").alias("kind"), F.col("sentiment").alias("raw_value")),
        F.struct(F.lit("topic").alias("kind"), F.col("topic").alias("raw_value")))))


def _clean_by_kind(value: Column) -> Column:
    return (F.when(F.col("kind") == "sentiment", tx.clean_label(value, SENTIMENTS))
            .otherwise(tx.clean_label(value, TOPICS)))


def label_reply_formats(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct raw sentiment and topic values per enrichment table, with row counts and clean labels."""
    out = None
    for name, df in tables.items():
        tallied = (_label_kinds(df.select("sentiment", "topic")).groupBy("kind", "raw_value")
                   .agg(F.count("*").alias("rows"))
                   .select(F.lit(name).alias("source_table"), "kind", "raw_value", "rows",
                           _clean_by_kind(F.col("raw_value")).alias("clean_label")))
        out = tallied if out is None else out.unionByName(tallied)
    return out


def labels_by_model(enriched: DataFrame) -> DataFrame:
    """Clean label mix per model endpoint and kind, with the share of the endpoint's rows."""
    tallied = (_label_kinds(enriched.select("_nlp_model", "sentiment", "topic"))
               .groupBy("_nlp_model", "kind", _clean_by_kind(F.col("raw_value")).alias("clean_label"))
               .agg(F.count("*").alias("rows")))
    model_rows = F.sum("rows").over(Window.partitionBy("_nlp_model", "kind"))
    return tallied.withColumn("share", (F.col("rows") / model_rows).cast("double"))


_PY_SPACE_RE2 = ("[\\t\\n\\v\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
                 "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_PY_SPACE_RE2}+|{_PY_SPACE_RE2}+$', '', 'g')"


def _clean_sql(x: str, labels: Sequence[str]) -> str:
    values = ", ".join(f"'{v}'" for v in labels)
    return f"CASE WHEN lower({_strip_sql(x)}) IN ({values}) THEN lower({_strip_sql(x)}) END"


def _visible_sql(x: str) -> str:
    return f"coalesce(regexp_matches({x}, '[^{_PY_SPACE_RE2[1:-1]}]'), false)"


EVAL_SAMPLE_SQL = r"""
SELECT path, transcription_text, sentiment, summary, entities, topic, translation_it, _nlp_model
FROM nlp_prompt WHERE trim(transcription_text, ' ') <> ''
ORDER BY md5(path), path, _analyzed_at LIMIT 50
"""

EVAL_RECORDS_SQL = r"""
SELECT path, _analyzed_at, coalesce(transcription_text, '') AS transcription_text,
       coalesce(sentiment, '') AS sentiment, coalesce(summary, '') AS summary,
       struct_pack(person := coalesce(entities.person, []::VARCHAR[]),
                   organization := coalesce(entities.organization, []::VARCHAR[]),
                   location := coalesce(entities.location, []::VARCHAR[]),
                   date := coalesce(entities.date, []::VARCHAR[]),
                   amount := coalesce(entities.amount, []::VARCHAR[])) AS entities,
       coalesce(topic, '') AS topic, coalesce(translation_it, '') AS translation_it,
       coalesce(_nlp_model, '') AS _nlp_model,
       coalesce(entities IS NOT NULL AND (entities.person IS NOT NULL OR entities.organization IS NOT NULL
                OR entities.location IS NOT NULL OR entities.date IS NOT NULL
                OR entities.amount IS NOT NULL), false) AS entities_parsed
FROM nlp_prompt WHERE trim(transcription_text, ' ') <> ''
"""

_RECORDS = "WITH records AS (" + EVAL_RECORDS_SQL + ")\n"

SCORE_ENTITIES_COMPLETE_SQL = _RECORDS + r"""
SELECT path, len(missing) = 0 AS passed, missing
FROM (SELECT path, list_sort(list_filter([
        CASE WHEN entities.person IS NULL THEN 'person' END,
        CASE WHEN entities.organization IS NULL THEN 'organization' END,
        CASE WHEN entities.location IS NULL THEN 'location' END,
        CASE WHEN entities.date IS NULL THEN 'date' END,
        CASE WHEN entities.amount IS NULL THEN 'amount' END], lambda x: x IS NOT NULL)) AS missing
      FROM records)
"""

SCORE_NON_EMPTY_SQL = _RECORDS + "\nUNION ALL\n".join(
    f"SELECT path, '{metric}' AS metric, {_visible_sql(column)} AS passed FROM records"
    for metric, column in NON_EMPTY_FIELDS)

_VERDICTS_SQL = _RECORDS + ", verdicts AS (SELECT " + ", ".join([
    f"lower({_strip_sql('sentiment')}) IN ('positive', 'negative', 'neutral', 'mixed') AS sentiment_format",
    f"lower({_strip_sql('topic')}) IN ('financial', 'legal', 'medical', 'operational', 'general') AS topic_format",
    "true AS entities_completeness",
    *[f"{_visible_sql(c)} AS {m}" for m, c in NON_EMPTY_FIELDS],
    "entities_parsed"]) + " FROM records)\n"

RULE_QUALITY_METRICS_SQL = _VERDICTS_SQL + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS metric, avg({m}::INTEGER)::DOUBLE AS value, count({m}) AS n_scored FROM verdicts"
    for m in RULE_METRICS)

PATH_AGREEMENT_SQL = r"""
WITH a AS (SELECT path, sentiment, topic FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY _analyzed_at DESC) rn FROM nlp_task) WHERE rn = 1),
b AS (SELECT path, sentiment, topic FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY _analyzed_at DESC) rn FROM nlp_prompt) WHERE rn = 1),
j AS (SELECT """ + ", ".join([
    _clean_sql("a.sentiment", SENTIMENTS) + " AS a_s", _clean_sql("b.sentiment", SENTIMENTS) + " AS b_s",
    _clean_sql("a.topic", TOPICS) + " AS a_t", _clean_sql("b.topic", TOPICS) + " AS b_t"]) + r"""
      FROM a JOIN b USING (path))
SELECT 'sentiment' AS kind, count(*) AS common_paths,
       count(*) FILTER (WHERE a_s IS NOT NULL AND b_s IS NOT NULL) AS both_valid,
       count(*) FILTER (WHERE a_s = b_s) AS agree,
       (count(*) FILTER (WHERE a_s = b_s)) / nullif(count(*) FILTER (WHERE a_s IS NOT NULL AND b_s IS NOT NULL), 0)::DOUBLE AS agreement
FROM j
UNION ALL
SELECT 'topic', count(*), count(*) FILTER (WHERE a_t IS NOT NULL AND b_t IS NOT NULL),
       count(*) FILTER (WHERE a_t = b_t),
       (count(*) FILTER (WHERE a_t = b_t)) / nullif(count(*) FILTER (WHERE a_t IS NOT NULL AND b_t IS NOT NULL), 0)::DOUBLE
FROM j
"""


def _reply_formats_sql(table: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS source_table, '{kind}' AS kind, {kind} AS raw_value, count(*) AS rows, "
        f"{_clean_sql(kind, labels)} AS clean_label FROM {table} GROUP BY {kind}"
        for kind, labels in (("sentiment", SENTIMENTS), ("topic", TOPICS)))


LABEL_REPLY_FORMATS_SQL = _reply_formats_sql("nlp_task") + "\nUNION ALL\n" + _reply_formats_sql("nlp_prompt")

LABELS_BY_MODEL_SQL = r"""
WITH l AS (
  SELECT _nlp_model, 'sentiment' AS kind, """ + _clean_sql("sentiment", SENTIMENTS) + r""" AS clean_label FROM nlp_prompt
  UNION ALL
  SELECT _nlp_model, 'topic', """ + _clean_sql("topic", TOPICS) + r""" FROM nlp_prompt)
SELECT _nlp_model, kind, clean_label, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY _nlp_model, kind)::DOUBLE AS share
FROM l GROUP BY _nlp_model, kind, clean_label
"""

METRIC_TREND_SQL = r"""
WITH h AS (SELECT DISTINCT source_table, metric, run_id, logged_at, value FROM eval_history)
SELECT source_table, metric, run_id, logged_at, value,
       lag(value) OVER (PARTITION BY source_table, metric ORDER BY logged_at, run_id) AS previous_value,
       value - lag(value) OVER (PARTITION BY source_table, metric ORDER BY logged_at, run_id) AS change
FROM h
"""

EVAL_COMPARE_LATEST_SQL = r"""
WITH runs AS (SELECT DISTINCT run_id FROM eval_history ORDER BY run_id DESC LIMIT 2),
ab AS (SELECT min(run_id) AS a, max(run_id) AS b FROM runs),
h AS (SELECT DISTINCT run_id, metric, value FROM eval_history)
SELECT metric, round(max(value) FILTER (WHERE run_id = (SELECT a FROM ab)), 3) AS value_a,
       round(max(value) FILTER (WHERE run_id = (SELECT b FROM ab)), 3) AS value_b
FROM h WHERE run_id IN (SELECT run_id FROM runs) GROUP BY metric ORDER BY metric
"""
