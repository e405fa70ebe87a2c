"""Strict parsing of optionally gzipped JSON documents, for use as a custom decoder.

Spark's JSON functions cannot decompress gzip, and they accept trailing text after the object.
"""

from __future__ import annotations

import gzip
import io
import json
import re
from decimal import Decimal
from typing import NoReturn

from quayside.functions.custom import storable_text

GZIP_MAGIC = b"\x1f\x8b"
MAX_INTEGER_DIGITS = 4_000

MAX_DECOMPRESSED_BYTES = 256 << 20
CHUNK_BYTES = 1 << 16

STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.?)*+"?|[][{}])', re.DOTALL)

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    Decimal: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def _reject_constant(name: str) -> NoReturn:
    raise ValueError(f"{name} is not JSON")


def _parse_integer(digits: str) -> int | Decimal:
    """Parse a JSON integer, using Decimal for values too long for Python's int conversion."""
    return int(digits) if len(digits) <= MAX_INTEGER_DIGITS else Decimal(digits)


def _decompress(body: bytes, max_bytes: int) -> bytearray:
    content = bytearray()
    with gzip.open(io.BytesIO(body)) as gzip_file:
        while chunk := gzip_file.read(CHUNK_BYTES):
            content += chunk
            if len(content) > max_bytes:
                raise MemoryError(
                    f"a document unpacks to more than max_bytes={max_bytes}"
                )
    return content


def _parse(text: str, **hooks) -> object:
    # These hooks halve parsing speed, so enable them only when the text might need them.
    if len(text) > MAX_INTEGER_DIGITS or "NaN" in text or "Infinity" in text:
        hooks |= {"parse_constant": _reject_constant, "parse_int": _parse_integer}
    return json.loads(text, **hooks)


def _parse_iteratively(text: str) -> object:
    """Parse JSON of any depth one container at a time, with [] as a placeholder for nested ones."""
    stack = [(["["], [])]
    for token in [*STRING_OR_BRACKET.split(text), "]"]:
        if not stack:
            raise ValueError("a bracket too many")
        if token in ("[", "{"):
            stack[-1][0].append("[]")
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}"):
            tokens, children = stack.pop()
            parsed, children = _parse("".join(tokens), object_pairs_hook=tuple), iter(
                children
            )
            pairs = parsed if token == "}" else enumerate(parsed)
            values = {
                key: next(children) if value == [] else value for key, value in pairs
            }
            if stack:
                stack[-1][1].append(values if token == "}" else list(values.values()))
    if stack or len(values) != 1:
        raise ValueError("not exactly one JSON value")
    return values[0]


def read_document(body: bytes, max_bytes: int = MAX_DECOMPRESSED_BYTES) -> dict:
    """Parse an optionally gzipped body as a single RFC 8259 object. Raises on anything else.

    A body that decompresses to more than `max_bytes` raises MemoryError rather than a parse error,
    since it may still be valid.
    """
    text = (
        _decompress(body, max_bytes) if body.startswith(GZIP_MAGIC) else body
    ).decode()
    try:
        document = _parse(text)
    except RecursionError:
        document = _parse_iteratively(text)
    if not isinstance(document, dict):
        raise ValueError("not a JSON object")
    return document


def read_field_types(body: bytes) -> dict[str, str]:
    """Map each top-level key of the document in `body` to the JSON type of its value."""
    return {
        storable_text(key): JSON_TYPES[type(v)]
        for key, v in read_document(body).items()
    }
