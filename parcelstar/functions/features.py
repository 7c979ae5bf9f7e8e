"""Canonical text of the amenities JSON object, so equal objects compare equal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a record without amenities.
NO_FEATURES = "None"

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# What lies before the next number outside of strings, then the number.
_NUMBER = rf'\G([^"0-9\-]*+(?:{_STRING}[^"0-9\-]*+)*+)(-?[0-9][0-9.eE+\-]*+)'
# Parsed numbers are printed in a form of their own if they have a fraction, an exponent or many digits.
_REPRINTED = r"[0-9][.eE]|-0|[0-9]{19}"


def mark_numbers(json: Column) -> Column:
    """JSON text with its numbers as strings that begin with the character U+0001, so that parsing and
    printing leaves their digits as sent."""
    return F.regexp_replace(json, _NUMBER, r'$1"\\u0001$2"')


def unmark_numbers(json: Column) -> Column:
    """Printed JSON text with its marked numbers as numbers again."""
    return F.regexp_replace(json, r'"\\u0001([^"]*)"', "$1")


def sorted_json(json: Column) -> Column:
    """JSON text with the keys of all objects in ascending code-point order and no whitespace between
    tokens. Null if it isn't JSON. The variant encoding keeps keys in that order."""
    return F.to_json(F.try_parse_json(json))


def canonical_features(text: Column | str) -> Column:
    """Rewrite an amenities JSON text in the form of ``sorted_json``, strings and numbers as sent; null
    becomes ``'None'``. Text that is not JSON is kept."""
    t = F.col(text) if isinstance(text, str) else text
    plain = sorted_json(t)
    return (F.when(t.isNull(), F.lit(NO_FEATURES)).when(plain.isNull(), t)
            .when(t.rlike(_REPRINTED), unmark_numbers(sorted_json(mark_numbers(t)))).otherwise(plain))
