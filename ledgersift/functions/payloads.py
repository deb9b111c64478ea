"""Serialization and parsing of JSON lookup payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def records_json(records: Column) -> Column:
    """Serialize an array of structs to JSON, preserving record order and null fields."""
    return F.to_json(records, {"ignoreNullFields": "false"})


def status_json(status: Column, message: Column) -> Column:
    """Build the payload for a lookup with no records: a JSON array with a single status object."""
    return records_json(
        F.array(F.struct(status.alias("status"), message.alias("message")))
    )


def valid_json_or_null(text: Column) -> Column:
    """Return the text if it is exactly one valid JSON value, otherwise null. Duplicate keys are allowed."""
    # Spark stops parsing after the first value, so append a sentinel to detect trailing content.
    # The sentinel is the input's own hash, so the input cannot forge it.
    sentinel = F.sha2(text, 256)
    items = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(F.get(items, 1) == sentinel, text)


def first_object(document: Column) -> Column:
    """Return the text of a valid JSON array from its first element on, if that is an object, for use with `get_field`."""
    return F.when(
        document.rlike(r"\A\s*\[\s*\{"), F.substr(document, F.instr(document, "{"))
    )


def get_field(document: Column, name: str) -> Column:
    """Extract a field from a valid JSON object as a variant. For duplicate keys, the last value is used."""
    return F.when(
        document.rlike(r"\A\s*\{"),
        F.from_json(document, f"{name} variant", _STRICT_JSON_OPTIONS)[name],
    )


def as_text(value: Column) -> Column:
    """Cast a variant of any type to a string."""
    return F.try_variant_get(value, "$", "string")


def string_or_null(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", as_text(value))


def number_or_null(value: Column) -> Column:
    """Return the variant's value as a double if it is a JSON number, otherwise null."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        F.try_variant_get(value, "$", "double"),
    )


def object_count(document: Column) -> Column:
    """Return the length of a valid JSON array containing only objects, or null for any other value."""
    objects = F.when(
        document.rlike(r"\A\s*\["),
        F.from_json(document, "array<struct<unread: string>>", _STRICT_JSON_OPTIONS),
    )
    return F.aggregate(
        objects, F.lit(0), lambda count, item: F.when(item.isNotNull(), count + 1)
    )
