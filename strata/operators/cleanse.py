"""DataFrame-level cleansing operators: each rewrites named columns of a table with a
built-in column expression.  Chained operators collapse into one projection in the
optimised plan, so a chain costs the same as one ``select``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import codes, dates, money, text
from strata.functions.codes import UNKNOWN


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick, order and rename columns: ``{source: target}`` in output order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows where any key column is NULL."""
    for k in keys:
        df = df.filter(F.col(k).isNotNull())
    return df


def trim_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove spaces from both ends of text columns (tabs and no-break spaces stay)."""
    return df.withColumns({c: text.trim_spaces(c) for c in cols})


def decode_codes(df: DataFrame, col: str, mapping: Mapping[str, str], default: str = UNKNOWN) -> DataFrame:
    """Replace a code column by its decoded value (exact match after trim and upper)."""
    return df.withColumn(col, codes.decode(col, mapping, default))


def decode_by_prefix(df: DataFrame, col: str, prefixes: Iterable[tuple[str, str]], default: str = UNKNOWN) -> DataFrame:
    """Replace a text column by the value of its first matching prefix."""
    return df.withColumn(col, codes.decode_by_prefix(col, prefixes, default))


def canonicalize_aliases(df: DataFrame, col: str, aliases: Mapping[str, str], blank: str = UNKNOWN) -> DataFrame:
    """Replace aliases by their name and blanks by ``blank``; other values are trimmed."""
    return df.withColumn(col, codes.canonicalize(col, aliases, blank))


def prefer_source(df: DataFrame, out: str, primary: str, fallback: str, sentinel: str = UNKNOWN) -> DataFrame:
    """``out`` = primary unless it is the sentinel or NULL, then fallback, then sentinel."""
    return df.withColumn(out, codes.prefer_source(primary, fallback, sentinel))


def repair_amount_and_price(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Repair amount and price together, each from the other's raw value."""
    return df.withColumns(
        {
            amount: money.repaired_amount(amount, quantity, price).cast("int"),
            price: money.repaired_price(amount, quantity, price).cast("int"),
        }
    )


def null_future_dates(df: DataFrame, col: str, as_of_day) -> DataFrame:
    """NULL the dates later than ``as_of_day``; that day itself is kept."""
    return df.withColumn(col, dates.null_after(col, as_of_day))


def split_composite_key(df: DataFrame, col: str, prefix_col: str, width: int = 5, rest_from: int = 7) -> DataFrame:
    """``prefix_col`` = first ``width`` characters of ``col`` with '-' as '_'; ``col``
    keeps the characters from ``rest_from`` on."""
    return df.withColumns({prefix_col: text.key_prefix(col, width), col: text.key_rest(col, rest_from)})


def strip_key_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix`` (any case)."""
    return df.withColumn(col, text.strip_prefix(col, prefix))


def strip_key_separators(df: DataFrame, col: str, sep: str = "-") -> DataFrame:
    """Remove every ``sep``."""
    return df.withColumn(col, text.remove_all(col, sep))


def parse_int_dates(df: DataFrame, cols: Iterable[str], strict: bool = False) -> DataFrame:
    """``yyyyMMdd`` integers to dates; impossible dates are NULL, or raise if ``strict``."""
    parse = dates.int_to_date_strict if strict else dates.int_to_date
    return df.withColumns({c: parse(c) for c in cols})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a default per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def stamp_load_time(df: DataFrame, loaded_at, col: str = "dwh_create_date") -> DataFrame:
    """Add the run's load timestamp to every row."""
    return df.withColumn(col, F.lit(loaded_at).cast("timestamp"))
