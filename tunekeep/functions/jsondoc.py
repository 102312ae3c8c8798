"""Reading and editing JSON documents held in string columns.

Documents are validated as a whole before any field is read, so a truncated
document never yields a value that happens to precede the damage.  Edits use
the document as ``map<string, variant>``: top-level keys are added, replaced
or removed while every other key (and its nested value) survives untouched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parsed(doc: Column) -> Column:
    """The document as a variant; NULL when NULL or not valid JSON."""
    return F.try_parse_json(doc)


def as_object(doc: Column) -> Column:
    """Top-level members as ``map<string, variant>``; NULL unless a JSON object."""
    return F.try_variant_get(parsed(doc), "$", "map<string,variant>")


def is_object(doc: Column) -> Column:
    """True for a JSON object, false for other or malformed text, NULL for NULL."""
    return F.when(doc.isNotNull(), as_object(doc).isNotNull())


def text_at(doc: Column, path: str) -> Column:
    """Unquoted text at a JSON path; JSON text for non-string values.

    NULL when the document is NULL, malformed or not an object, when the path
    is missing, or when its value is JSON null.
    """
    obj_ok = as_object(doc).isNotNull()
    return F.when(obj_ok, F.try_variant_get(parsed(doc), path, "string"))


def string_at(doc: Column, key: str) -> Column:
    """The string at a top-level key; NULL where the object lacks it or has another type there."""
    value = F.try_element_at(as_object(doc), F.lit(key))
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def whole_number_at(doc: Column, path: str) -> Column:
    """A non-negative whole number at a path, given as a JSON number or digit string."""
    text = text_at(doc, path)
    return F.when(text.rlike("^[0-9]+\\z"), text.try_cast("bigint"))


def variant_text(value: Column) -> Column:
    """A string (or NULL) as a JSON variant value."""
    return value.cast("variant")


def to_text(obj: Column) -> Column:
    """Serialise a ``map<string, variant>`` back to JSON text."""
    return F.to_json(obj)


def without_keys(obj: Column, *keys: str) -> Column:
    """The object minus the given top-level keys."""
    names = F.array(*[F.lit(k) for k in keys])
    return F.map_filter(obj, lambda k, v: ~F.array_contains(names, k))


def with_entries(obj: Column, entries: dict[str, Column]) -> Column:
    """Set (add or overwrite) top-level keys."""
    new = F.create_map(*[c for k, v in entries.items() for c in (F.lit(k), v)])
    return F.map_concat(without_keys(obj, *entries.keys()), new)


def insert_if_absent(doc: Column, key: str, value: Column) -> Column:
    """Add ``key`` only where the object lacks it; other documents are unchanged."""
    obj = as_object(doc)
    added = to_text(F.map_concat(obj, F.create_map(F.lit(key), value)))
    return F.when(obj.isNull() | F.map_contains_key(obj, key), doc).otherwise(added)


def object_text(fields: dict[str, Column]) -> Column:
    """A JSON object from named values, JSON null kept for NULL values."""
    return F.to_json(F.struct(*[v.alias(k) for k, v in fields.items()]),
                     {"ignoreNullFields": "false"})
