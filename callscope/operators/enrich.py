"""The two enrichments of transcripts, and the stage filter in front of them.

* Task path: built-in Column functions (``callscope.functions.baselines``).
* Prompt path: five single-turn prompts per transcript to a chat backend; the
  raw replies are stored unvalidated, and the entity reply is parsed to a struct.

Both keep the rows whose text is not blank by the U+0020 rule, and both give the
same 14 columns, so either can feed the gold layer.  The functions work on batch
and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions import baselines as bl
from callscope.functions import text as tx
from callscope.functions.entities import parse_entities
from callscope.operators.inference import Backend, CallPolicy, model_call, prompt_calls, prompt_text
from callscope.operators.replay import LOG_NAME, logged_reply
from callscope.schemas import ENTITY_LABELS, TASK_MODEL_NAME, TOPICS

TRANSCRIPT_COLUMNS = ("path", "file_name", "file_extension", "transcription_text", "_ingested_date",
                      "_ingested_at", "_transcribed_at")
OUTPUT_COLUMNS = ("sentiment", "summary", "entities", "topic", "translation_it")

# Instructions of the prompt path, one per output column.
SENTIMENT_INSTRUCTION = ("Classify the sentiment of the following text as one of: positive, "
                         "negative, neutral, mixed. Reply with one word only.")
SUMMARY_INSTRUCTION = "Summarize the following text in one concise sentence."
ENTITIES_INSTRUCTION = ("Extract the named entities from the following text. Return only valid JSON "
                        "with the keys person, organization, location, date and amount, each mapping "
                        "to an array of strings; use an empty array when nothing is found. "
                        "Add no other text.")
TOPIC_INSTRUCTION = ("Classify the following text into exactly one of these topics: financial, legal, "
                     "medical, operational, general. Reply with one word only.")
TRANSLATE_INSTRUCTION = ("Translate the following text to Italian. Return only the translation, "
                         "no explanations.")

PROMPTS = {
    "sentiment": SENTIMENT_INSTRUCTION,
    "summary": SUMMARY_INSTRUCTION,
    "entities": ENTITIES_INSTRUCTION,
    "topic": TOPIC_INSTRUCTION,
    "translation_it": TRANSLATE_INSTRUCTION,
}
# The task under which each output's requests are logged.
TASKS = {"sentiment": "sentiment", "summary": "summary", "entities": "entities", "topic": "topic",
         "translation_it": "translate"}


def nonblank_transcripts(transcripts: DataFrame) -> DataFrame:
    """Rows whose text is not NULL and not empty after trimming U+0020 spaces."""
    return transcripts.filter(tx.is_nonblank("transcription_text"))


def task_outputs(text: Column, topics: Sequence[str] = TOPICS,
                 entity_labels: Sequence[str] = ENTITY_LABELS) -> dict[str, Column]:
    """The five task-path output columns for a text column."""
    return {
        "sentiment": bl.task_sentiment(text),
        "summary": bl.task_summary(text),
        "entities": bl.task_entities(text, entity_labels),
        "topic": bl.task_topic(text, topics),
        "translation_it": bl.task_translate(text),
    }


def enrich_tasks(transcripts: DataFrame, clock: Column | None = None,
                 topics: Sequence[str] = TOPICS) -> DataFrame:
    """The task-path table: non-blank transcripts with built-in enrichments."""
    clock = F.current_timestamp() if clock is None else clock
    outputs = task_outputs(F.col("transcription_text"), topics)
    return nonblank_transcripts(transcripts).select(
        *TRANSCRIPT_COLUMNS, *[outputs[c].alias(c) for c in OUTPUT_COLUMNS],
        clock.alias("_analyzed_at"), F.lit(TASK_MODEL_NAME).alias("_nlp_model"))


def task_column(transcripts: DataFrame, name: str, **kwargs) -> DataFrame:
    """One task-path output for every non-blank transcript, with path and _transcribed_at."""
    text = F.col("transcription_text")
    builders = {
        "sentiment": lambda: bl.task_sentiment(text),
        "summary": lambda: bl.task_summary(text, **kwargs),
        "entities": lambda: bl.task_entities(text, **kwargs),
        "topic": lambda: bl.task_topic(text, **kwargs),
        "translation_it": lambda: bl.task_translate(text, **kwargs),
    }
    return nonblank_transcripts(transcripts).select(
        "path", "_transcribed_at", builders[name]().alias(name))


def prompt_query(transcripts: DataFrame, instruction: str, backend: Backend,
                 policy: CallPolicy = CallPolicy()) -> DataFrame:
    """Raw reply and error of one prompt per non-blank transcript."""
    call = model_call(prompt_text(instruction, F.col("transcription_text")), backend, policy)
    return (nonblank_transcripts(transcripts).select("path", "_transcribed_at", call.alias("_call"))
            .select("path", "_transcribed_at", F.col("_call.reply").alias("reply"),
                    F.col("_call.error").alias("error")))


def prompt_column(transcripts: DataFrame, name: str, backend: Backend,
                  policy: CallPolicy = CallPolicy()) -> DataFrame:
    """One prompt-path output (raw reply; parsed struct for entities) per non-blank transcript."""
    replies = prompt_query(transcripts, PROMPTS[name], backend, policy)
    value = parse_entities(F.col("reply")) if name == "entities" else F.col("reply")
    return replies.select("path", "_transcribed_at", value.alias(name))


def enrich_prompts(transcripts: DataFrame, backend: Backend, policy: CallPolicy = CallPolicy(),
                   clock: Column | None = None, model_name: str | None = None) -> DataFrame:
    """The prompt-path table: five requests per non-blank transcript, replies stored unvalidated.

    The text is shipped to Python once per row and the five prompts are sent to
    the backend together (``prompt_calls``).
    """
    clock = F.current_timestamp() if clock is None else clock
    calls = prompt_calls(F.col("transcription_text"), [PROMPTS[c] for c in OUTPUT_COLUMNS], backend, policy)
    called = nonblank_transcripts(transcripts).select(*TRANSCRIPT_COLUMNS, calls.alias("_calls"))
    outputs = {c: F.col("_calls")[i].getField("reply") for i, c in enumerate(OUTPUT_COLUMNS)}
    outputs["entities"] = parse_entities(outputs["entities"])
    return called.select(*TRANSCRIPT_COLUMNS, *[outputs[c].alias(c) for c in OUTPUT_COLUMNS],
                         clock.alias("_analyzed_at"),
                         F.lit(model_name or backend.name).alias("_nlp_model"))


def enrich_from_log(transcripts: DataFrame, answers: DataFrame) -> DataFrame:
    """The prompt-path table with replies from a log (``replay.logged_answers``) instead of a model.

    A request without a logged reply gives NULL.
    """
    asked = nonblank_transcripts(transcripts).withColumn("request_sha256", F.sha2("transcription_text", 256))
    replies = {c: logged_reply(F.col(TASKS[c])) for c in OUTPUT_COLUMNS}
    replies["entities"] = parse_entities(replies["entities"])
    return asked.join(answers, "request_sha256", "left").select(
        *TRANSCRIPT_COLUMNS, *[replies[c].alias(c) for c in OUTPUT_COLUMNS],
        F.current_timestamp().alias("_analyzed_at"), F.lit(LOG_NAME).alias("_nlp_model"))


NONBLANK_TRANSCRIPTS_SQL = r"""
SELECT path, _transcribed_at, transcription_text FROM transcripts
WHERE trim(transcription_text, ' ') <> ''
"""
