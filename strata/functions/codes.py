"""Code standardisation: decode short source codes to business values.

The maps below are the business vocabulary of the warehouse.  Codes are matched
after trimming spaces and upper-casing; anything unmatched, NULL included,
becomes ``UNKNOWN``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnOrName, _col

UNKNOWN = "Unknown"

# CRM marital status codes.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
# CRM gender codes.
GENDER = {"M": "Male", "F": "Female"}
# CRM product line codes.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# ERP gender text, matched by its first letter.
GENDER_PREFIXES = (("F", "Female"), ("M", "Male"))
# ERP country codes that stand for a country name; other values pass through trimmed.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def code_of(c: ColumnOrName) -> Column:
    """The comparable form of a code: spaces trimmed, upper-cased."""
    return F.upper(F.trim(_col(c)))


def decode(c: ColumnOrName, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Exact-match decode of a code after trimming and upper-casing."""
    key = code_of(c)
    out = None
    for code, value in mapping.items():
        out = (F.when if out is None else out.when)(key == F.lit(code), F.lit(value))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def decode_by_prefix(c: ColumnOrName, prefixes: Iterable[tuple[str, str]], default: str = UNKNOWN) -> Column:
    """Decode by the leading characters of the trimmed, upper-cased value; first match wins."""
    key = code_of(c)
    out = None
    for prefix, value in prefixes:
        out = (F.when if out is None else out.when)(key.startswith(prefix), F.lit(value))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def canonicalize(c: ColumnOrName, aliases: Mapping[str, str], blank: str = UNKNOWN) -> Column:
    """Replace known aliases (any case) by their name, blanks and NULL by ``blank``,
    and keep every other value trimmed, in its original case."""
    t = F.trim(_col(c))
    key = F.upper(t)
    out = None
    for alias, value in aliases.items():
        out = (F.when if out is None else out.when)(key == F.lit(alias), F.lit(value))
    blank_test = t.isNull() | (t == F.lit(""))
    out = F.when(blank_test, F.lit(blank)) if out is None else out.when(blank_test, F.lit(blank))
    return out.otherwise(t)


def prefer_source(primary: ColumnOrName, fallback: ColumnOrName, sentinel: str = UNKNOWN) -> Column:
    """The primary source's value unless it is the sentinel or NULL, then the fallback,
    then the sentinel."""
    return F.coalesce(F.nullif(_col(primary), F.lit(sentinel)), _col(fallback), F.lit(sentinel))
