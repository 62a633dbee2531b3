"""JSON texts whose numbers stay as they were written."""

from __future__ import annotations

import json

from pyspark.sql import Column, functions as F


def numbers_as_text(document: Column) -> Column:
    """The JSON text with every number in quotes, so that parsing it keeps ``1.10`` and long decimals.

    Strings are matched first and stay. Control characters, which JSON texts can't hold, mark what
    becomes a quote.
    """
    token = r'("(?:[^"\\]++|\\.)*+")|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)'
    marked = F.regexp_replace(document, token, "$1\u0001$2\u0002")
    return F.translate(F.replace(marked, F.lit("\u0001\u0002"), F.lit("")), "\u0001\u0002", '""')


class Number(str):
    """A number of a JSON text, as written."""


#: Arguments for ``json.loads`` and ``json.JSONDecoder`` that keep numbers as written.
AS_WRITTEN = {"parse_float": Number, "parse_int": Number}


def compact(value: object) -> str:
    """A parsed value as JSON without white space between tokens."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)
