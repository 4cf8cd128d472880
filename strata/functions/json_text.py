"""Leaves and value texts of JSON documents of any shape, each document parsed once.

Built-in functions need a schema or stop at one level, so these are user
functions; Spark hands them their rows in Arrow batches.
"""

from __future__ import annotations

import json
import re
from json.decoder import scanstring

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType


def _pairs(first: str, second: str) -> ArrayType:
    return ArrayType(StructType().add(first, StringType()).add(second, StringType()))


class _Number(str):
    """A number as it is written."""


class _Fields(list):
    """Name and value of every field of an object, repeated names included."""


def _no_json(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


_TOKEN = re.compile(r'[ \t\n\r]*(?:([\[\]{},:"])|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)|(true|false|null))')
_NAMED = {"true": True, "false": False, "null": None}


def _parse_deep(text: str):
    """The same as ``json.loads`` without recursion: slower, but at any depth.

    ``due`` holds what may come next: a value (v), the name of a field (k), a
    colon, a comma, or the end of what is open (e).
    """
    top: list = []
    stack, names, at, due = [top], [], 0, "v"
    while len(stack) > 1 or not top:
        found = _TOKEN.match(text, at)
        if not found:
            raise ValueError("no JSON")
        sign, at = found[1], found.end()
        if sign in (",", ":"):
            if sign not in due:
                raise ValueError("no JSON")
            due = "v" if sign == ":" or not isinstance(stack[-1], _Fields) else "k"
            continue
        if sign in ("]", "}"):
            if "e" not in due or isinstance(stack[-1], _Fields) != (sign == "}"):
                raise ValueError("no JSON")
            value = stack.pop()
        elif sign == '"' and "k" in due:
            name, at = scanstring(text, at, True)
            names.append(name)
            due = ":"
            continue
        elif "v" not in due:
            raise ValueError("no JSON")
        elif sign in ("[", "{"):
            stack.append(_Fields() if sign == "{" else [])
            due = "ke" if sign == "{" else "ve"
            continue
        elif sign:
            value, at = scanstring(text, at, True)
        else:
            value = _Number(found[2]) if found[2] else _NAMED[found[3]]
        stack[-1].append((names.pop(), value) if isinstance(stack[-1], _Fields) else value)
        due = ",e"
    if text[at:].strip(" \t\n\r"):
        raise ValueError("no JSON")
    return top[0]


def _parse(text: str | None):
    """The document, or None where the text is missing or no JSON."""
    try:
        return json.loads(text or "", parse_int=_Number, parse_float=_Number, parse_constant=_no_json, object_pairs_hook=_Fields)
    except RecursionError:
        try:
            return _parse_deep(text)
        except ValueError:
            return None
    except ValueError:
        return None


def parse_object(value: bytes | None) -> dict | None:
    """Fields of a message that is one JSON object in UTF-8, else None; of a repeated name the last value counts."""
    try:
        document = _parse((value or b"").decode("utf-8"))
    except UnicodeDecodeError:
        return None
    return dict(document) if isinstance(document, _Fields) else None


def whole_number(value) -> int | None:
    """A parsed value as a 64-bit integer; None if it is of another kind."""
    if isinstance(value, _Number) and value.lstrip("-").isdigit() and -(1 << 63) <= int(value) < 1 << 63:
        return int(value)
    return None


def object_list(value) -> list[dict] | None:
    """A parsed list of objects; None if it is anything else."""
    if type(value) is list and all(isinstance(x, _Fields) for x in value):
        return [dict(x) for x in value]
    return None


def _valid(text: str) -> str:
    """Halves of surrogate pairs, which escapes can spell but UTF-8 can't, become question marks."""
    return text.encode("utf-8", "replace").decode("utf-8")


def _type(value) -> str:
    if value is None:
        return "null"
    for kind, name in ((bool, "boolean"), (_Number, "number"), (str, "string")):
        if isinstance(value, kind):
            return name
    return "array"


def _text(value) -> str:
    """JSON text of a value, without spaces between its parts and with numbers as they were written."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, _Fields):
        return "{" + ",".join(f"{_text(k)}:{_text(v)}" for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_text, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


@F.udf(returnType=_pairs("path", "type"), useArrow=True)
def json_leaves(text):
    """Distinct paths and types of the values of an object that are not objects, at any depth; keys are joined with '.'."""
    document = _parse(text)
    found, open_objects = {}, [("", document)] if isinstance(document, _Fields) else []
    while open_objects:
        prefix, fields = open_objects.pop()
        for name, value in fields:
            if isinstance(value, _Fields):
                open_objects.append((f"{prefix}{name}.", value))
            else:
                found[_valid(prefix + name), _type(value)] = None
    return list(found)


@F.udf(returnType=_pairs("key", "value"), useArrow=True)
def json_object_texts(text, field):
    """Keys and value texts of the object in a field of a document, else null; of a repeated name the last value counts."""
    document = _parse(text)
    inner = dict(document).get(field) if isinstance(document, _Fields) else None
    if not isinstance(inner, _Fields):
        return None
    return list({_valid(k): _valid(v if _type(v) == "string" else _text(v)) for k, v in inner}.items())
