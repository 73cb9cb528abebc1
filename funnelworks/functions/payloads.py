"""JSON parsing and serialisation."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    replace,
    struct,
    to_json,
    transform,
    when,
)

from funnelworks.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Captures the text from the previous match up to the next unquoted number, then that number unless it is a key.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?!\s*+:)'
)


def _parse_json_strict(
    text: ColumnOrName, schema: str, sentinel_template: str, digest_key: str | int
) -> Column:
    """Parse exactly one JSON value, returning null for malformed input or trailing content.

    On its own, from_json returns partial results for malformed input and ignores trailing content. To detect both,
    the text is wrapped in an array, followed by a sentinel containing its digest. The text cannot contain its own
    digest, so the second element holds the digest only if the entire text was one valid value.

    ``sentinel_template`` is a JSON value matching ``schema``, with a %s placeholder at ``digest_key``.
    """
    digest = md5(text)
    wrapped_json = concat(
        lit("["),
        text,
        lit(","),
        replace(lit(sentinel_template), lit("%s"), digest),
        lit("]"),
    )
    parsed = from_json(wrapped_json, f"array<{schema}>", _STRICT_JSON_OPTIONS)

    def get_validated_value(values: Column) -> Column:
        sentinel = get(values, 1)
        parsed_digest = (
            get(sentinel, digest_key)
            if isinstance(digest_key, int)
            else sentinel[digest_key]
        )
        return when(parsed_digest == digest, values[0])

    return _evaluate_once(parsed, get_validated_value)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]


def parse_json_object(text: ColumnOrName, fields: Sequence[str]) -> Column:
    """Extract ``fields`` as strings, keeping numbers verbatim. Return null unless the text is one valid JSON object."""
    schema = f"struct<{', '.join(f'`{name}` string' for name in fields)}>"
    numbers_quoted = regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')
    return _evaluate_once(
        numbers_quoted,
        lambda json_text: _parse_json_strict(
            json_text, schema, json.dumps({fields[0]: "%s"}), fields[0]
        ),
    )


def parse_json_objects(text: ColumnOrName, fields: str) -> Column:
    """Parse the objects in a JSON array as structs of ``fields``. Return null unless the text is one valid array.

    Non-object elements are dropped, and a numeric field is null unless its JSON value is a number. Spark cannot
    parse a mixed-type array with a struct schema, so the array is split first and its objects are parsed afterwards.
    """
    # Splitting unquotes string elements. Insert a space after the quote so they are not mistaken for objects.
    disambiguated = regexp_replace(text, r'"(?=\{|\\u007[bB])', '" ')
    elements = _evaluate_once(
        disambiguated,
        lambda json_text: _parse_json_strict(json_text, "array<string>", '["%s"]', 0),
    )
    objects = array_join(
        F.filter(elements, lambda element: element.startswith("{")), ","
    )
    return from_json(
        concat(lit("["), objects, lit("]")),
        f"array<struct<{fields}>>",
        _STRICT_JSON_OPTIONS,
    )


def to_json_payload(**fields: ColumnOrName) -> Column:
    """Serialise the fields as a JSON object, including null values."""
    columns = [as_column(value).alias(name) for name, value in fields.items()]
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
