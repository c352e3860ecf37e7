"""Validate JSON values against a JSON Schema in a single Spark SQL expression."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from functools import reduce
from operator import and_, ge, gt, le, lt, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possible first characters of each type's canonical JSON.
_FIRST_CHARS_BY_TYPE = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}
# Maps each min/max keyword to the type it applies to and its comparison operator.
_BOUND_KEYWORDS = {
    "minimum": ("number", ge),
    "maximum": ("number", le),
    "exclusiveMinimum": ("number", gt),
    "exclusiveMaximum": ("number", lt),
    "minLength": ("string", ge),
    "maxLength": ("string", le),
    "minItems": ("array", ge),
    "maxItems": ("array", le),
}
_OVERSIZED_NUMBER_PATTERN = (
    r"\d(?:[\d.]{38}|[\d.]{15}[eE]|[eE][+-]?0*(?:[3-9]\d\d|\d{4}))"
)
_SUPPORTED_KEYWORDS = {
    *_BOUND_KEYWORDS,
    *"type enum const pattern anyOf items properties required additionalProperties".split(),
    *"$schema title description default examples format".split(),
}


def canonicalize_json(text: Column) -> Column:
    """Return JSON with sorted keys, no whitespace and normalized escapes, or null if malformed."""
    return F.to_json(F.try_parse_json(text))


def has_oversized_number(text: Column) -> Column:
    """Check whether JSON text has a number over 38 digits or an exponent out of double range."""
    without_strings = F.regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"', "")
    return text.rlike(_OVERSIZED_NUMBER_PATTERN) & without_strings.rlike(
        _OVERSIZED_NUMBER_PATTERN
    )


def conforms_to_schema(value: Column, schema: Mapping | bool) -> Column:
    """Check whether the canonical JSON text ``value`` is valid against ``schema``.

    Raises ValueError for unsupported keywords, such as ``$ref``.
    """
    if isinstance(schema, bool):
        return F.lit(schema)
    if unsupported := schema.keys() - _SUPPORTED_KEYWORDS:
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    return F.coalesce(
        reduce(and_, _build_schema_conditions(value, schema), value.isNotNull()),
        F.lit(False),
    )


def _build_schema_conditions(value: Column, schema: Mapping) -> Iterator[Column]:
    parsed = F.try_parse_json(value)
    properties = parsed.try_cast("map<string, variant>")
    items = parsed.try_cast("array<variant>")
    operands_by_type = {
        "number": value.try_cast("double"),
        "string": F.length(parsed.try_cast("string")),
        "array": F.size(items),
    }

    def is_valid_property(entry: Column) -> Column:
        property_json = F.to_json(entry["value"])
        is_valid = conforms_to_schema(
            property_json, schema.get("additionalProperties", True)
        )
        for name, subschema in schema.get("properties", {}).items():
            is_valid = F.when(
                entry["key"] == name, conforms_to_schema(property_json, subschema)
            ).otherwise(is_valid)
        return is_valid

    for keyword, constraint in schema.items():
        if keyword == "type":
            type_names = [constraint] if isinstance(constraint, str) else constraint
            yield reduce(or_, (_has_type(value, name) for name in type_names))
        elif keyword in ("enum", "const"):
            options = constraint if keyword == "enum" else [constraint]
            yield value.isin(
                [canonicalize_json(F.lit(json.dumps(option))) for option in options]
            )
        elif keyword == "anyOf":
            yield reduce(
                or_, (conforms_to_schema(value, subschema) for subschema in constraint)
            )
        elif keyword in _BOUND_KEYWORDS:
            type_name, compare = _BOUND_KEYWORDS[keyword]
            yield ~_has_type(value, type_name) | compare(
                operands_by_type[type_name], constraint
            )
        elif keyword == "pattern":
            yield ~_has_type(value, "string") | parsed.try_cast("string").rlike(
                constraint
            )
        elif keyword == "items":
            all_items_valid = F.forall(
                items, lambda item: conforms_to_schema(F.to_json(item), schema["items"])
            )
            yield ~_has_type(value, "array") | all_items_valid
        elif keyword == "required":
            for name in constraint:
                yield ~_has_type(value, "object") | F.map_contains_key(properties, name)
    if schema.keys() & {"properties", "additionalProperties"}:
        yield ~_has_type(value, "object") | F.forall(
            F.map_entries(properties), is_valid_property
        )


def _has_type(value: Column, type_name: str) -> Column:
    if type_name == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return F.substring(value, 1, 1).isin(*_FIRST_CHARS_BY_TYPE[type_name])
