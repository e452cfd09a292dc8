"""Amount and price repair of order lines.

Both repairs read the *raw* row, so they must be applied together in one
projection: the price repair uses the raw amount, not the repaired one.
Products are computed in 64 bits (amount times price can exceed 32 bits).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _long(c: str) -> Column:
    return F.col(c).cast("bigint")


def repaired_amount(amount: str = "sls_sales", qty: str = "sls_quantity",
                    price: str = "sls_price", rule: str = "as_written") -> Column:
    """Line amount, replaced by ``qty * |price|`` when it is NULL, not
    positive, or fails the consistency test.

    ``rule="as_written"`` tests ``amount != amount * |price|`` (the loader's
    rule: a price of 1 keeps a wrong amount, and a NULL quantity with another
    price gives NULL).  ``rule="documented"`` tests ``amount != qty * |price|``.
    A comparison with NULL does not trigger the replacement.
    """
    a, q, p = _long(amount), _long(qty), F.abs(_long(price))
    other = a if rule == "as_written" else q
    cond = a.isNull() | (a <= 0) | (a != other * p)
    return F.when(cond, q * p).otherwise(a).try_cast("int")


def repaired_price(amount: str = "sls_sales", qty: str = "sls_quantity",
                   price: str = "sls_price") -> Column:
    """Unit price; when NULL or not positive it becomes the raw amount divided
    by the quantity, truncated toward zero (NULL for a zero or NULL quantity)."""
    p = F.col(price)
    derived = F.expr(f"CAST({amount} AS BIGINT) div nullif(CAST({qty} AS BIGINT), 0)")
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p.cast("bigint")).try_cast("int")
