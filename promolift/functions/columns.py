"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / _MICROS_PER_DAY).cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c, "month")


def age_band(age: Column | str) -> Column:
    """Shopper age band used for targeting; 19 falls in '<19', null stays null."""
    a = F.col(age) if isinstance(age, str) else age
    return (
        F.when(a <= 19, "<19")
        .when(a <= 29, "20 - 29")
        .when(a <= 39, "30 - 39")
        .when(a <= 59, "40 - 59")
        .when(a >= 60, "60+")
    )


def split_part(s: Column | str, sep: str, index: int) -> Column:
    """Zero-based element of ``s`` split on a literal separator; null when too short."""
    c = F.col(s) if isinstance(s, str) else s
    return F.get(F.split(c, sep, -1), index)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, null when the divisor is zero or null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n.cast("double") / d)


def product_id_from_uri(uri: Column | str) -> Column:
    """Numeric product id of a clean product page address ``/product/<digits>``, else null."""
    c = F.col(uri) if isinstance(uri, str) else uri
    return F.regexp_extract(c, r"\A/product/([0-9]+)\z", 1).try_cast("long")

