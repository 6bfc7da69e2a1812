"""Parsing delimited numeric text lines into typed values, with a reason for every reject.

A line is valid when, after trimming white space and removing trailing separators, it splits
into exactly ``width`` tokens and each token, trimmed of its own white space, is a decimal
number (optional sign, digits, optional fraction).  Rejects get the first reason that applies:

* ``blank``     - nothing but white space
* ``width``     - not exactly ``width`` tokens (one value, three values, an empty middle token,
  another separator ...)
* ``bad_token`` - the right number of tokens, but one is not a number

Everything is a column expression, so parsing runs inside whole-stage code generation and a
bad line never fails the load.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
WHITE_EDGES = r"^\s+|\s+$"


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, WHITE_EDGES, "")


def line_tokens(line: Column, sep: str = ",") -> Column:
    """Tokens of a line after trimming and removing trailing separators; tokens trimmed."""
    body = F.regexp_replace(_strip(line), re.escape(sep) + "+$", "")
    return F.transform(F.split(body, re.escape(sep), -1), _strip)


def reject_reason(line: Column, width: int = 2, sep: str = ",") -> Column:
    """Null for a valid line, else 'blank', 'width' or 'bad_token'."""
    tokens = line_tokens(line, sep)
    return (
        F.when(_strip(line) == F.lit(""), F.lit("blank"))
        .when(F.size(tokens) != F.lit(width), F.lit("width"))
        .when(~F.forall(tokens, lambda t: t.rlike(DECIMAL_PATTERN)), F.lit("bad_token"))
    )


def line_values(line: Column, sep: str = ",") -> Column:
    """The line's tokens as doubles (meaningful only where ``reject_reason`` is null)."""
    return F.transform(line_tokens(line, sep), lambda t: t.try_cast("double"))
