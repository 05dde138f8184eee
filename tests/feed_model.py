"""Plain-Python statement of how raw feed lines are read, for the tests.

It follows the reading rules line by line with the standard ``json`` module
and serves as a brute-force check of the Spark jobs on small inputs.
"""

from __future__ import annotations

import json

REVIEW_TYPES = {
    "rating": "double", "title": "string", "text": "string", "asin": "string",
    "parent_asin": "string", "user_id": "string", "timestamp": "bigint",
    "verified_purchase": "boolean", "helpful_vote": "bigint",
}
PRODUCT_TYPES = {
    "average_rating": "double", "description": "array", "features": "array",
    "main_category": "string", "parent_asin": "string", "price": "double",
    "rating_number": "bigint", "store": "string", "title": "string",
}
FEED_TYPES = {"review": REVIEW_TYPES, "meta": PRODUCT_TYPES}


def _reject_constant(name):
    raise ValueError(name)


def stripped(value: str) -> str:
    if value.endswith("\r"):
        value = value[:-1]
    return value.strip(" \t\r\n")


def is_blank(value: str) -> bool:
    return value.strip(" \t\r") == ""


def load_object(value: str):
    """The parsed object, or None when the line is not one JSON object."""
    try:
        obj = json.loads(stripped(value), parse_constant=_reject_constant)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def typed(kind: str, v):
    """(value, ok): the field value and whether the member had the right kind."""
    if v is None:
        return None, True
    if kind == "string":
        return _text(v), True
    if kind == "double":
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return float(v), True
        return None, False
    if kind == "bigint":
        if isinstance(v, int) and not isinstance(v, bool):
            return v, True
        return None, False
    if kind == "boolean":
        return (v, True) if isinstance(v, bool) else (None, False)
    if kind == "array":
        if isinstance(v, list):
            return [None if x is None else _text(x) for x in v], True
        return None, False
    raise ValueError(kind)


def parse_row(value: str, types: dict):
    obj = load_object(value)
    if obj is None:
        return tuple(None for _ in types)
    return tuple(typed(kind, obj.get(name))[0] for name, kind in types.items())


def reason(value: str, types: dict):
    obj = load_object(value)
    if obj is None:
        return "malformed"
    for name, kind in types.items():
        if name in obj and not typed(kind, obj[name])[1]:
            return "mismatch"
    return None
