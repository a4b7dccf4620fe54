"""Parsing JSON documents that may have been truncated or replaced by an error page."""

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, from_json, lit, transform, when


def parse_json_object(
    text: Column, schema: str, fallback: Column | None = None
) -> Column:
    """Parse one complete JSON object as a struct or map. Return null for any other input.

    `from_json` alone stops at the end of the first value and keeps partial results. The text
    is therefore wrapped in an envelope with a trailing sentinel field, which is parsed only
    when the object spans the entire input.

    A value of the wrong type parses as null, as do the maps and arrays directly enclosing it.
    To avoid that data loss, pass `fallback`, which is evaluated instead only for objects with
    a schema mismatch.
    """
    envelope = from_json(
        concat(lit('{"content":'), text, lit(',"complete":true}')),
        f"content {schema}, complete boolean, misshapen string",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "misshapen"},
    )

    def extract_content(parsed: Column) -> Column:
        content = parsed.content
        if fallback is not None:
            has_schema_mismatch = parsed.misshapen.isNotNull() & content.isNotNull()
            content = when(has_schema_mismatch, fallback).otherwise(content)
        return when(parsed.complete, content)

    # Bind the envelope to a lambda argument so it is parsed once rather than per reference.
    return transform(array(envelope), extract_content)[0]


def is_json_object(text: Column) -> Column:
    """Check whether a string is one complete JSON object. Return false for null."""
    return parse_json_object(text, "struct<cik: string>").isNotNull()


def parse_json_members(text: Column) -> Column:
    """Parse a JSON object into a map of keys to unparsed values. Return null for non-objects."""
    return from_json(text, "map<string, string>")
