"""Repair of order-line amount and price from each other's raw values.

Both expressions read the raw amount, quantity and price, so apply them in one
``select``; chaining one into the other changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnOrName, _col


def line_worth(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """quantity x |price| as ``long``, which holds the product of any two integers."""
    return _col(quantity).cast("long") * F.abs(_col(price).cast("long"))


def repaired_amount(amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Amount replaced by quantity x |price| when it is NULL, not positive, or differs
    from that product.  A comparison with NULL is not true, so a NULL price or
    quantity keeps a positive amount.  A product beyond the range of an integer column
    cannot be stored and becomes NULL."""
    a = _col(amount)
    expected = line_worth(quantity, price)
    return F.when(a.isNull() | (a <= 0) | (a != expected), expected.try_cast("int")).otherwise(a)


def truncated_quotient(a: ColumnOrName, q: ColumnOrName) -> Column:
    """Integer quotient truncated toward zero; NULL when dividing by zero."""
    # Casting the exact double quotient of two ints to an integer truncates toward zero.
    return (_col(a) / F.nullif(_col(q), F.lit(0))).cast("int")


def repaired_price(amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """A NULL price becomes amount / quantity truncated toward zero (NULL at quantity 0);
    a negative price loses its sign; zero stays."""
    a, q, p = _col(amount), _col(quantity), _col(price)
    return F.when(p.isNull() & a.isNotNull(), truncated_quotient(a, q)).when(p < 0, F.abs(p)).otherwise(p)
