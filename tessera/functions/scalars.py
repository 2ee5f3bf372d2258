"""Column functions used by the cleaning and loading jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and never fail a job on malformed input under ANSI mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

# Accepted order-date texts: a date, or a date and a 24-hour time.
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
DATE_TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_domain(email) -> Column:
    """Text between the first and second '@'; NULL without an '@'."""
    return F.get(F.split(_col(email), "@"), 1)


def full_name(first, last) -> Column:
    """First name, a space and last name; NULL when either is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def upper_name(name) -> Column:
    """Upper case with full Unicode mapping: 'ß' becomes 'SS'."""
    return F.upper(_col(name))


def parse_timestamp(text) -> Column:
    """Timestamp from ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text.

    Anything else, including padded text and impossible dates, gives NULL.
    The session time zone must be UTC for the result to be UTC wall time.
    """
    t = _col(text)
    return (
        F.when(t.rlike(DATE_TEXT), F.try_to_timestamp(t, F.lit("yyyy-MM-dd")))
        .when(t.rlike(DATE_TIME_TEXT), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))
    )


def parse_date(text) -> Column:
    """Calendar date of text accepted by :func:`parse_timestamp`."""
    return F.to_date(parse_timestamp(text))


def order_year(ts) -> Column:
    """Calendar year of a timestamp, as int."""
    return F.year(_col(ts)).cast("int")


def discounted(price, factor: float = 0.90, exact: bool = False) -> Column:
    """Price times ``factor`` rounded half away from zero to cents.

    With ``exact`` the product is taken in decimals, so a price of 0.25 gives
    exactly 0.23; otherwise the double product is rounded.
    """
    p = _col(price)
    if exact:
        d = p.cast("decimal(20,6)") * F.lit(factor).cast("decimal(6,4)")
        return F.round(d, 2).cast("double")
    return F.round(p * F.lit(factor), 2)


def to_cents(amount, precision: int = 12) -> Column:
    """A double rounded half away from zero to cents as decimal; NULL if it does not fit."""
    return F.round(_col(amount), 2).try_cast(f"decimal({precision},2)")


def stamp(df: DataFrame, name: str, at: dt.datetime | None = None) -> DataFrame:
    """Add a load-time column: a fixed instant, or the query's current time."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(name, value)
