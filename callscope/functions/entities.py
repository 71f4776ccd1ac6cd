"""The entity struct: parsing model replies, flattening and filling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callscope.schemas import ENTITIES, ENTITY_LABELS


def parse_entities(reply: Column) -> Column:
    """Parse a JSON reply into ``struct<person, organization, location, date, amount>``.

    Keys match case-sensitively; a field whose key is absent or whose value is not an
    array is NULL; array elements become their JSON text.  Leading white space is
    allowed and text after the first complete object is ignored.  A reply that does
    not start with an object gives a struct of NULL fields; an empty or NULL reply
    gives a NULL struct.  These are the permissive rules of ``from_json``.
    """
    return F.from_json(reply, ENTITIES)


def entities_parsed(entities: Column) -> Column:
    """True when the struct is not NULL and at least one field is not NULL."""
    any_field = F.lit(False)
    for label in ENTITY_LABELS:
        any_field = any_field | entities.getField(label).isNotNull()
    return F.coalesce(entities.isNotNull() & any_field, F.lit(False))


def filled_entities(entities: Column) -> Column:
    """The struct with every NULL field, or a NULL struct, replaced by empty arrays."""
    empty = F.array().cast("array<string>")
    return F.struct(*[F.coalesce(entities.getField(label), empty).alias(label)
                      for label in ENTITY_LABELS])


def flat_entity_columns(entities: Column) -> list[Column]:
    """``entities_<label>`` columns, NULL when the struct or field is NULL."""
    return [entities.getField(label).alias(f"entities_{label}") for label in ENTITY_LABELS]
