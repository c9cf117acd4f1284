"""Strict parsing, schema validation and canonical serialization of tool-call JSON."""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Iterator, Mapping
from functools import cache
from typing import Any

Schema = Mapping[str, Any] | bool

# The subset of JSON Schema used by tool definitions: types, limits and other keywords.
TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
KEYWORDS = "type enum const pattern anyOf items properties required additionalProperties".split()
ANNOTATION_KEYWORDS = "$schema title description default examples format".split()
MAX_DEPTH = 100
ENCODER = json.JSONEncoder(
    ensure_ascii=False, allow_nan=False, separators=",:", sort_keys=True
)


def to_canonical_json(value: Any) -> str:
    """Serialize to JSON with sorted keys and no optional whitespace or escapes."""
    return ENCODER.encode(value)


def parse_strict_json(text: str) -> Any:
    """Parse a JSON string, converting whole numbers to integers.

    Raises ValueError for input with no canonical form: duplicate keys, non-finite numbers, lone
    surrogates, and nesting beyond `MAX_DEPTH`.
    """
    try:
        value = _create_decoder().decode(text)
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    level = [value]
    for _ in range(MAX_DEPTH):
        containers = (
            node.values() if type(node) is dict else node
            for node in level
            if _is_container(node)
        )
        if not (level := [child for container in containers for child in container]):
            to_canonical_json(value).encode()
            return value
    raise ValueError("nested too deeply")


def check_schema(schema: Schema) -> None:
    """Raise ValueError if the schema uses a keyword that `iter_violations` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := sorted(set(schema) - {*KEYWORDS, *LIMITS, *ANNOTATION_KEYWORDS}):
        raise ValueError(f"unsupported schema keywords: {', '.join(unsupported)}")
    direct_subschemas = (
        schema.get(name, True) for name in ("items", "additionalProperties")
    )
    for subschema in (
        *direct_subschemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ):
        check_schema(subschema)


def iter_violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield the path and keyword of each schema violation in a value from `parse_strict_json`."""
    if isinstance(schema, bool):
        yield from [] if schema else [f"{path} unexpected"]
        return
    yield from (
        f"{path} {keyword}"
        for keyword in schema
        if not _satisfies_keyword(value, keyword, schema)
    )
    if type(value) is list:
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif type(value) is dict:
        missing_keys = (key for key in schema.get("required", ()) if key not in value)
        yield from (f"{path}.{key} required" for key in missing_keys)
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for key in sorted(value):
            yield from iter_violations(
                value[key], properties.get(key, additional_schema), f"{path}.{key}"
            )


def _satisfies_keyword(value: Any, keyword: str, schema: Mapping[str, Any]) -> bool:
    rule = schema[keyword]
    if keyword == "type":
        return any(
            type(value) in TYPES[name]
            for name in ([rule] if type(rule) is str else rule)
        )
    if keyword in ("enum", "const"):
        allowed_values = parse_strict_json(
            to_canonical_json(rule if keyword == "enum" else [rule])
        )
        return to_canonical_json(value) in map(to_canonical_json, allowed_values)
    if keyword == "pattern":
        return type(value) is not str or re.search(rule, value) is not None
    if keyword == "anyOf":
        return any(not any(iter_violations(value, subschema)) for subschema in rule)
    if keyword in LIMITS:
        json_type, compare = LIMITS[keyword]
        if type(value) in TYPES[json_type]:
            return compare(value if json_type == "number" else len(value), rule)
    return True


def _is_container(value: Any) -> bool:
    return type(value) in (list, dict)


@cache
def _create_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(
        object_pairs_hook=_reject_duplicate_keys, parse_float=_parse_number
    )


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("a key is repeated")
    return members


def _parse_number(text: str) -> int | float:
    number = float(text)
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number
