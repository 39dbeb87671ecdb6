"""Business measures as Spark column expressions.

Similar names hide different definitions, so each lives here once:

* gross   = price + freight_value (null when either is null)
* GMV     = price only, over delivered orders
* revenue = gross over the four revenue statuses
* delivery time = seconds from purchase to delivery to the customer, fraction
  kept, negative values kept (delivery can precede purchase in dirty data)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses counted as revenue by the monthly revenue report.
REVENUE_STATUSES = ("delivered", "shipped", "invoiced", "approved")
# Order statuses of the basket (items vs payment) datasets.
BASKET_STATUSES = ("invoiced", "shipped", "delivered", "processing", "approved")
# Order statuses listed by the recent-orders view.
RECENT_STATUSES = ("delivered", "shipped")
DELIVERED = "delivered"

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

MONEY = "decimal(18,2)"
DAYS = "decimal(10,2)"
PCT = "decimal(5,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross(price: str | Column = "price", freight: str | Column = "freight_value") -> Column:
    """Line gross: price plus freight, null when either is null."""
    return col(price) + col(freight)


def month_of(ts: str | Column = "order_purchase_timestamp") -> Column:
    """First day of the month of a zone-less timestamp, as a DATE.

    ``to_date`` on a TIMESTAMP_NTZ takes the stored wall-clock date, so the
    result does not depend on the session time zone.
    """
    return F.trunc(F.to_date(col(ts)), "month")


def duration_micros(start: str | Column, end: str | Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` as decimal(20,0).

    Subtracting two TIMESTAMP_NTZ values gives a day-time interval, which is
    independent of the session time zone (unlike ``timestampdiff``), and an
    interval casts exactly to decimal seconds.
    """
    seconds = (col(end) - col(start)).cast("decimal(20,6)")
    return (seconds * F.lit(MICROS_PER_SECOND)).cast("decimal(20,0)")


def duration_days(start: str | Column, end: str | Column) -> Column:
    """Duration in fractional days as a double, unrounded."""
    return duration_micros(start, end).cast("double") / F.lit(float(MICROS_PER_DAY))


def delivery_micros() -> Column:
    """Purchase to delivery to the customer, in microseconds."""
    return duration_micros("order_purchase_timestamp", "order_delivered_customer_date")


def ratio_half_up(num: Column, den: Column, scale: int, precision: int = 18) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num`` and ``den`` must hold whole numbers (integral or decimal(_, 0)).
    The quotient is found with integer arithmetic, so there is no
    intermediate rounding: ``q = floor((2|n|·10^scale + |d|) / 2|d|)``,
    signed by ``n / d``.
    Null when either side is null or ``den`` is zero.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    a = F.abs(n) * F.lit(2 * 10**scale) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    q = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = (signed / F.lit(10**scale)).cast(f"decimal({precision},{scale})")
    return F.when(d != 0, value)


def mean_half_up(total: Column, count: Column, unit: int, scale: int = 2, precision: int = 10) -> Column:
    """Mean of whole-number measurements, converted by ``unit`` and rounded.

    ``total`` is the sum of whole numbers (for example microseconds) and
    ``unit`` is how many of them make one output unit (for example a day).
    """
    return ratio_half_up(total, count.cast("decimal(38,0)") * F.lit(unit), scale, precision)


def cents(amount: Column) -> Column:
    """A two-place decimal amount as whole cents."""
    return (amount * F.lit(100)).cast("decimal(38,0)")
