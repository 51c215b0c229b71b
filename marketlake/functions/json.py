"""Strict reading of JSON texts: one complete value, double quotes only, nothing after it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def in_brackets(text: Column) -> Column:
    """The text as the element of an array, which makes anything that follows its value an error."""
    return F.concat(F.lit("["), text, F.lit("]"))


def json_value(text: Column) -> Column:
    """The text of the one JSON value that ``text`` holds; null if it is not valid JSON.  A JSON null gives 'null'."""
    values = F.from_json(in_brackets(text), "array<string>", STRICT)
    return F.when(F.size(values) == 1, F.coalesce(F.get(values, 0), F.lit("null")))


def json_elements(text: Column) -> Column:
    """The texts of the elements of a JSON array, whatever their kinds; null for any other value."""
    return F.from_json(text, "array<string>", STRICT)
