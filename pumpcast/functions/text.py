"""Whitespace trimming and token replacement for string columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, replace

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace; Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def replace_tokens(text: Column, mapping: Mapping[str, str]) -> Column:
    """Replace every occurrence of each token, case-sensitively and in mapping order."""
    for token, replacement in mapping.items():
        text = replace(text, lit(token), lit(replacement))
    return text
