"""Text column expressions used by the cleansing rules and the lookup joins.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: ColumnOrName, case_sensitive: bool = False) -> Column:
    """Form of a text key used for comparing only: trailing spaces dropped, and upper-cased
    unless ``case_sensitive``.  The source systems compare text this way; stored values
    keep their original form."""
    k = F.rtrim(_col(c))
    return k if case_sensitive else F.upper(k)


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove the space character from both ends; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix`` matched in any letter case, else keep the value."""
    c = _col(c)
    return F.when(F.upper(c).startswith(prefix.upper()), F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def remove_all(c: ColumnOrName, sep: str) -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def key_prefix(c: ColumnOrName, width: int = 5, sep: str = "-", joiner: str = "_") -> Column:
    """The first ``width`` characters of a composite key with ``sep`` changed to ``joiner``."""
    return F.replace(F.left(_col(c), F.lit(width)), F.lit(sep), F.lit(joiner))


def key_rest(c: ColumnOrName, start: int = 7) -> Column:
    """Characters of a composite key from position ``start`` on; empty when shorter."""
    return F.substr(_col(c), F.lit(start))


def is_blank(c: ColumnOrName) -> Column:
    """True for NULL, empty or spaces-only text."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))
