"""Built-in task-path functions, written as Column expressions.

These keep the output shape of the task path (label sets, struct fields,
one string per row) and run entirely in the JVM.  They are rule baselines,
not language models: lexicon counts for sentiment and topic, the most telling passage
as the summary, patterns for entities and a word glossary for translation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from callscope.schemas import ENTITY_LABELS, TOPICS

# Cue words of the sentiment lexicon.
POSITIVE_WORDS = ("excellent", "thanks", "thank you", "great", "happy", "appreciate",
                  "wonderful", "perfect", "helpful", "pleased", "resolved", "glad")
NEGATIVE_WORDS = ("terrible", "angry", "awful", "frustrated", "unacceptable", "disappointed",
                  "worst", "furious", "complaint", "upset", "horrible", "annoyed")

# Cue words per topic; a label without cues (general) is the fallback.
TOPIC_KEYWORDS: dict[str, tuple[str, ...]] = {
    "financial": ("invoice", "billing", "bill", "charge", "fee", "payment", "refund", "statement",
                  "credit", "debit", "account balance"),
    "legal": ("lawyer", "contract", "attorney", "legal", "court", "lawsuit", "clause", "liability"),
    "medical": ("doctor", "prescription", "clinic", "hospital", "medication", "nurse", "symptom",
                "pharmacy"),
    "operational": ("shipment", "outage", "delivery", "parcel", "tracking", "dispatch", "warehouse",
                    "service down", "network"),
}

# English to Italian glossary of the translation baseline.
ITALIAN_GLOSSARY = {
    "hello": "ciao", "hi": "ciao", "good": "buono", "morning": "mattina", "afternoon": "pomeriggio",
    "evening": "sera", "thanks": "grazie", "thank": "grazie", "you": "tu", "please": "per favore",
    "yes": "sì", "no": "no", "the": "il", "a": "un", "and": "e", "or": "o", "of": "di", "to": "a",
    "from": "da", "in": "in", "on": "su", "with": "con", "for": "per", "is": "è", "are": "sono",
    "i": "io", "we": "noi", "my": "mio", "your": "tuo", "this": "questo", "that": "quello",
    "call": "chiamata", "calling": "chiamando", "help": "aiuto", "invoice": "fattura",
    "bill": "bolletta", "billing": "fatturazione", "payment": "pagamento", "refund": "rimborso",
    "contract": "contratto", "lawyer": "avvocato", "doctor": "medico", "prescription": "ricetta",
    "shipment": "spedizione", "outage": "interruzione", "delivery": "consegna", "order": "ordine",
    "account": "conto", "bank": "banca", "money": "denaro", "day": "giorno", "today": "oggi",
    "tomorrow": "domani", "week": "settimana", "problem": "problema", "issue": "problema",
    "service": "servizio", "customer": "cliente", "need": "bisogno", "want": "voglio",
    "excellent": "eccellente", "terrible": "terribile", "angry": "arrabbiato", "great": "ottimo",
}


def _word_alternation(words: Sequence[str]) -> str:
    return "(?i)\\b(?:" + "|".join(w.replace(" ", "\\s+") for w in words) + ")\\b"


def _hits(text: Column, words: Sequence[str]) -> Column:
    return F.regexp_count(text, F.lit(_word_alternation(words)))


def task_sentiment(text: Column, positive: Sequence[str] = POSITIVE_WORDS,
                   negative: Sequence[str] = NEGATIVE_WORDS) -> Column:
    """positive, negative, mixed (both polarities) or neutral (neither)."""
    pos, neg = _hits(text, positive) > 0, _hits(text, negative) > 0
    return (F.when(text.isNull(), F.lit(None).cast("string"))
            .when(pos & neg, "mixed").when(pos, "positive").when(neg, "negative")
            .otherwise("neutral"))


def task_topic(text: Column, labels: Sequence[str] = TOPICS,
               keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS,
               fallback: str | None = None) -> Column:
    """Exactly one of ``labels``: the one with most cue hits, earlier labels winning ties.

    A label without cue words is found by its own words. The fallback has no cues and
    defaults to ``general`` when listed, otherwise to the last label.
    """
    labels = list(labels)
    if not labels:
        raise ValueError("topic labels must not be empty")
    if fallback is None:
        fallback = "general" if "general" in labels else labels[-1]
    cues = {label: keywords.get(label) or (re.escape(label),) for label in labels
            if keywords.get(label) or label != fallback}
    scored = [F.struct(_hits(text, cues[label]).alias("hits"), F.lit(-i).alias("order"),
                       F.lit(label).alias("label"))
              for i, label in enumerate(labels) if label in cues]
    if not scored:
        return F.when(text.isNotNull(), F.lit(fallback))
    best = F.array_max(F.array(*scored))
    return F.when(text.isNull(), F.lit(None).cast("string")).when(
        best.getField("hits") > 0, best.getField("label")).otherwise(F.lit(fallback))


# Courtesies of a call, which say nothing about its subject.
COURTESIES = ("hello", "good morning", "good afternoon", "good evening", "thank you for calling", "speaking", "my name is",
              "you are through to", "goodbye", "have a nice day")


def task_summary(text: Column, max_words: int = 30) -> Column:
    """The passage that says most about the text: a sentence, or up to ``max_words`` words of a longer one.

    Passages are ranked by the share of their words that other passages use too, and by cues of topic and sentiment,
    names of amounts included. Courtesies count against a passage. The first of equal ones wins.
    """
    body = F.trim(F.regexp_replace(text, "\\s+", " "))
    passage = (f"\\S++(?: \\S++){{0,{max_words - 1}}}?(?<=[.!?])(?= |$)|\\S++(?: \\S++){{0,{max_words - 1}}}+")
    cues = [*POSITIVE_WORDS, *NEGATIVE_WORDS, *(word for words in TOPIC_KEYWORDS.values() for word in words)]

    def content_words(part: Column) -> Column:
        return F.array_distinct(F.regexp_extract_all(F.lower(part), F.lit("\\p{L}{4,}"), F.lit(0)))

    passages = F.transform(F.regexp_extract_all(body, F.lit(passage), F.lit(0)),
                           lambda part: F.struct(part.alias("text"), content_words(part).alias("words")))

    def repeated(found: Column) -> Column:
        every = F.sort_array(F.flatten(F.transform(found, lambda p: p["words"])))
        return _once(every, lambda used: F.array_distinct(F.filter(used, lambda word, i: word == F.get(used, i - 1))))

    def best(found: Column, shared: Column) -> Column:
        def score(p: Column, i: Column) -> Column:
            central = F.size(F.array_intersect(p["words"], shared)) / (F.size(p["words"]) + 4)
            points = central + _hits(p["text"], cues) + F.regexp_count(p["text"], F.lit("\\$\\d")) - 3 * _hits(
                p["text"], COURTESIES)
            return F.struct(points.alias("points"), (-i).alias("place"), p["text"].alias("text"))
        return F.array_max(F.transform(found, score))["text"]

    chosen = _once(passages, lambda found: _once(repeated(found), lambda shared: best(found, shared)))
    return F.coalesce(chosen, body)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


# Patterns of the entity baseline, one per label; group 1 is the entity text.
_NAME = "\\p{Lu}[\\p{L}'-]+"
ENTITY_PATTERNS: dict[str, str] = {
    "person": f"\\b({_NAME} {_NAME}) of \\p{{Lu}}",
    "organization": (f"\\b((?:{_NAME} (?:& )?)*{_NAME} (?:Ltd|LLP|LLC|Inc|Bank|Insurance|Credit Union|"
                     f"Logistics|Group|Partners|Health|Clinic|Legal|Telecom|Energy|Co))\\b"),
    "location": f"\\b(?:called|calling|ringing|based|located|living) (?:from|in) ({_NAME}(?: {_NAME})*)",
    "date": ("\\b((?:January|February|March|April|May|June|July|August|September|October|"
             "November|December) \\d{1,2}, \\d{4}|\\d{4}-\\d{2}-\\d{2})\\b"),
    "amount": "(\\$\\d[\\d,]*(?:\\.\\d+)?|\\b\\d[\\d,]*(?:\\.\\d+)? (?:dollars|euros|USD|EUR)\\b)",
}


def task_entities(text: Column, labels: Sequence[str] = ENTITY_LABELS,
                  patterns: Mapping[str, str] = ENTITY_PATTERNS) -> Column:
    """Struct with one distinct string array per label, empty when nothing is found.

    A label without a pattern finds nothing; pass ``patterns`` to add one.
    """
    fields = []
    for label in labels:
        found = (F.array_distinct(F.regexp_extract_all(text, F.lit(patterns[label]), 1)) if label in patterns
                 else F.array().cast("array<string>"))
        fields.append(F.when(text.isNotNull(), found).alias(label))
    return F.struct(*fields)


GLOSSARIES = {"it": ITALIAN_GLOSSARY}


def task_translate(text: Column, target: str = "it", glossary: Mapping[str, str] | None = None,
                   max_chars: int | None = None) -> Column:
    """Replaces each word that the target's glossary has, keeping punctuation and a leading capital.

    This is a partial translation: other words stay as they are. Another target needs a
    ``glossary``; whole translations come from the prompt path.
    """
    if glossary is None:
        if target not in GLOSSARIES:
            raise ValueError(f"no glossary for {target!r}; pass one, or use the prompt path")
        glossary = GLOSSARIES[target]
    source = text if max_chars is None else F.substring(text, 1, max_chars)
    lookup = F.create_map(*[F.lit(x) for kv in glossary.items() for x in kv])

    def translated(word: Column) -> Column:
        found = F.try_element_at(lookup, F.lower(word))
        capital = F.concat(F.upper(F.substring(found, 1, 1)), F.substring(found, 2, 100))
        return F.coalesce(F.when(word.rlike("^\\p{Lu}"), capital).otherwise(found), word)

    words = F.split(source, "(?<=\\p{L})(?=\\P{L})|(?<=\\P{L})(?=\\p{L})")
    return F.array_join(F.transform(words, translated), "")
