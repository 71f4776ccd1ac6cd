"""Table schemas and the configured label vocabularies."""

from __future__ import annotations

from pyspark.sql import types as T

# Supported audio extensions, lower case.
AUDIO_EXTENSIONS = ("wav", "mp3", "flac", "m4a", "ogg", "mp4")
# The four sentiment labels.
SENTIMENTS = ("positive", "negative", "neutral", "mixed")
# The topic labels; the list is meant to be extended by callers.
TOPICS = ("financial", "legal", "medical", "operational", "general")
# The entity labels, in struct field order.
ENTITY_LABELS = ("person", "organization", "location", "date", "amount")
# Target language of the translation stage.
TRANSLATION_TARGET = "Italian"
# Value of _nlp_model on rows written by the built-in task path.
TASK_MODEL_NAME = "ai_functions"

STRINGS = T.ArrayType(T.StringType())
ENTITIES = T.StructType([T.StructField(label, STRINGS) for label in ENTITY_LABELS])
ENTITIES_DDL = "struct<" + ",".join(f"{label}:array<string>" for label in ENTITY_LABELS) + ">"


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


S, L, I, D, TS, DT, B, BOOL = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                               T.TimestampType(), T.DateType(), T.BinaryType(), T.BooleanType())

AUDIO_FILES = _schema(("path", S), ("modificationTime", TS), ("length", L), ("content", B),
                      ("arrived_at", TS))

BRONZE = _schema(("path", S), ("content", B), ("modificationTime", TS), ("file_size_bytes", L),
                 ("_ingested_at", TS), ("_ingested_date", DT))

TRANSCRIPTS = _schema(("path", S), ("file_name", S), ("file_extension", S), ("file_size_bytes", L),
                      ("modificationTime", TS), ("transcription_text", S), ("_transcribed_at", TS),
                      ("_ingested_at", TS), ("_ingested_date", DT))

ENRICHED = _schema(("path", S), ("file_name", S), ("file_extension", S), ("transcription_text", S),
                   ("_ingested_date", DT), ("_ingested_at", TS), ("_transcribed_at", TS),
                   ("sentiment", S), ("summary", S), ("entities", ENTITIES), ("topic", S),
                   ("translation_it", S), ("_analyzed_at", TS), ("_nlp_model", S))

GOLD_DETAIL = _schema(("path", S), ("file_name", S), ("file_extension", S), ("file_size_bytes", L),
                      ("modificationTime", TS), ("transcription_text", S), ("transcription_length", I),
                      ("transcription_word_count", I), ("sentiment", S), ("summary", S), ("topic", S),
                      ("translation_it", S),
                      *[(f"entities_{label}", STRINGS) for label in ENTITY_LABELS],
                      ("_ingested_date", DT), ("_ingested_at", TS), ("_transcribed_at", TS),
                      ("_analyzed_at", TS), ("_nlp_model", S))

DAILY_STATS = _schema(("_ingested_date", DT), ("topic", S), ("sentiment", S),
                      ("transcription_count", L), ("unique_files", L),
                      ("avg_transcription_length", L), ("avg_word_count", L),
                      ("total_transcription_length", L))

SENTIMENT_BY_TOPIC = _schema(("topic", S), *[(s, L) for s in SENTIMENTS])

MODEL_CALLS = _schema(("call_id", L), ("retry_of", L), ("path", S), ("endpoint", S), ("task", S),
                      ("attempt", I), ("requested_at", TS), ("latency_ms", L), ("status_code", I),
                      ("error", S), ("request_bytes", L), ("request_sha256", S), ("reply", S),
                      ("input_tokens", L), ("output_tokens", L), ("audio_seconds", D),
                      ("detected_language", S))

EVAL_HISTORY = _schema(("run_id", L), ("run_name", S), ("source_table", S), ("metric", S),
                       ("value", D), ("n_scored", L), ("logged_at", TS))

LABEL_VOCAB = _schema(("label", S), ("kind", S), ("ordinal", I))

REPLY_LOG = _schema(("reply_id", L), ("task", S), ("request_sha256", S), ("replied_at", TS), ("status_code", I),
                    ("reply", S))

# Up to when the rows of a table have gone through a step of the incremental run.
RUN_MARKS = _schema(("step", S), ("table_name", S), ("covered_until", TS), ("marked_at", TS))

# Learned from logged translations; probabilities of a word add up to 1.
WORD_TRANSLATIONS = _schema(("word", S), ("translated_word", S), ("pairs", L), ("probability", D))

# How often the latest text of a recording has a word; later entries correct earlier ones.
TERM_INDEX = _schema(("term", S), ("path", S), ("hits", L), ("bucket", I))

# Declared schema of every stored table, by table name.
TABLES: dict[str, T.StructType] = {
    "audio_files": AUDIO_FILES,
    "bronze_audio_files_raw": BRONZE,
    "transcripts": TRANSCRIPTS,
    "nlp_task": ENRICHED,
    "nlp_prompt": ENRICHED,
    "gold_audio_sentiment_analysis": GOLD_DETAIL,
    "gold_audio_daily_stats": DAILY_STATS,
    "gold_audio_sentiment_by_topic": SENTIMENT_BY_TOPIC,
    "model_calls": MODEL_CALLS,
    "eval_history": EVAL_HISTORY,
    "label_vocab": LABEL_VOCAB,
    "reply_log": REPLY_LOG,
    "run_marks": RUN_MARKS,
    "term_index": TERM_INDEX,
    "word_translations": WORD_TRANSLATIONS,
}

# The two enrichment tables a gold refresh or an evaluation may read.
ENRICHMENT_SOURCES = ("nlp_prompt", "nlp_task")


def check_source(source: str) -> str:
    """Return ``source`` if it names an enrichment table, else raise ValueError."""
    if source not in ENRICHMENT_SOURCES:
        raise ValueError(f"unknown enrichment source {source!r}; expected one of {ENRICHMENT_SOURCES}")
    return source
