"""Exact source text of the elements of a JSON request's ``locations`` list.

Spark's JSON functions re-serialize values, which changes spacing and
number spelling; these helpers return each element's text exactly as it
appears in the payload. They run inside an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WS = " \t\n\r"
_DECODER = json.JSONDecoder(parse_constant=lambda name: (_ for _ in ()).throw(ValueError(name)))


def _skip(s: str, i: int) -> int:
    while i < len(s) and s[i] in _WS:
        i += 1
    return i


def locations_elements(payload: str | None) -> list[str] | None:
    """Texts of the elements of the top-level object's ``locations`` list, or None.

    None when the payload is not a JSON object or its (last) ``locations``
    value is not a list. Elements keep their inner whitespace.
    """
    if payload is None:
        return None
    s = payload
    try:
        i = _skip(s, 0)
        if i >= len(s) or s[i] != "{":
            return None
        i = _skip(s, i + 1)
        found = None
        if i < len(s) and s[i] == "}":
            return None
        while True:
            key, i = _DECODER.raw_decode(s, i)
            i = _skip(s, i)
            if s[i] != ":":
                return None
            i = _skip(s, i + 1)
            if key == "locations" and s[i] == "[":
                items, i = _array_items(s, i)
                found = items
            else:
                _, i = _DECODER.raw_decode(s, i)
                if key == "locations":
                    found = None
            i = _skip(s, i)
            if s[i] == ",":
                i = _skip(s, i + 1)
                continue
            if s[i] == "}":
                break
            return None
        if _skip(s, i + 1) != len(s):
            return None
        return found
    except (ValueError, IndexError):
        return None


def _array_items(s: str, i: int) -> tuple[list[str], int]:
    items: list[str] = []
    i = _skip(s, i + 1)
    if s[i] == "]":
        return items, i + 1
    while True:
        start = i
        _, end = _DECODER.raw_decode(s, i)
        items.append(s[start:end])
        i = _skip(s, end)
        if s[i] == ",":
            i = _skip(s, i + 1)
            continue
        if s[i] == "]":
            return items, i + 1
        raise ValueError("malformed list")


@F.pandas_udf(T.ArrayType(T.StringType()))
def locations_elements_udf(payloads: pd.Series) -> pd.Series:
    return payloads.map(locations_elements)
