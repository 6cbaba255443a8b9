"""Parsing logged reverse-geocoder replies into postcodes and departments.

A reply is usable when its HTTP status is 200, its body is valid JSON and
the first element of ``results`` has ``components.postcode`` holding a JSON
string.  The department is the first two characters of that postcode, so
Corsican postcodes give ``20`` and overseas ones ``97``; every other reply
gives the empty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lessonscope.functions.predicates import ColumnOrName, _col

REPLY_SCHEMA = "results array<struct<components: struct<postcode: variant>>>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_whole_json(text: ColumnOrName) -> Column:
    """True when ``text`` is exactly one JSON value (white space around allowed).

    Spark's JSON readers stop after the first complete value and ignore what
    follows, so the text is read both as the first element of ``[text,0]`` and
    as the last one of ``[0,text]``: both arrays have two elements only when
    the text is one complete value with nothing after it.
    """
    first = F.concat(F.lit("["), _col(text), F.lit(",0]"))
    last = F.concat(F.lit("[0,"), _col(text), F.lit("]"))
    return F.coalesce((F.json_array_length(first) == 2) & (F.json_array_length(last) == 2),
                      F.lit(False))


def postcode_from_reply(status: ColumnOrName, body: ColumnOrName) -> Column:
    """Postcode string of the first result of a successful reply, else NULL."""
    body = _col(body)
    parsed = F.from_json(F.when(is_whole_json(body), body), REPLY_SCHEMA, STRICT_JSON)
    value = F.get(parsed["results"], 0)["components"]["postcode"]
    is_string = F.schema_of_variant(value) == F.lit("STRING")
    return F.when((_col(status) == 200) & is_string,
                  F.try_variant_get(value, "$", "string"))


def department_from_postcode(postcode: ColumnOrName) -> Column:
    """First two characters of a postcode (the whole text when shorter), or ''."""
    return F.coalesce(F.substring(_col(postcode), 1, 2), F.lit(""))


def department_from_reply(status: ColumnOrName, body: ColumnOrName) -> Column:
    """Department of a reply: its postcode's first two characters, else ''."""
    return department_from_postcode(postcode_from_reply(status, body))
