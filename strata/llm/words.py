"""Native word expressions shared by the text operators.

A word is a maximal run of characters other than space and the ASCII controls
from tab to carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_CLASS = r"[\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def words_of(text: Column) -> Column:
    """Array of the words of ``text``, in order; empty for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_CLASS + "+"), lambda w: w != "")


def without_space(text: Column) -> Column:
    """``text`` without its white space; empty for NULL."""
    return F.translate(F.coalesce(text, F.lit("")), SPACE_CHARS, "")


def word_count(text: Column) -> Column:
    """Number of words as ``long``; 0 for NULL.  Each word starts where a non-space
    character follows white space or the start of the text."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACE_CLASS + "+")
    blank_ends = (F.get(parts, F.lit(0)) == "").cast("int") + (
        (F.size(parts) > 1) & (F.element_at(parts, -1) == "")
    ).cast("int")
    return (F.size(parts) - blank_ends).cast("long")
