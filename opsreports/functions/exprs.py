"""Column expressions shared by the reports.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE = "decimal(18,4)"


def as_date(value) -> dt.date:
    """Accept a ``date``, ``datetime`` or ISO string and return a ``date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ts_lit(value) -> Column:
    """A zone-less timestamp literal, so comparisons with NTZ columns fold to constants."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    else:
        text = f"{as_date(value).isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def on_dates(ts: str | Column, start, end) -> Column:
    """The calendar date of ``ts`` lies in [start, end].

    Written as a half-open range on the raw column, not ``to_date(ts)``, so the
    predicate reaches the Parquet reader as a pushed filter.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    after = as_date(end) + dt.timedelta(days=1)
    return (col >= ts_lit(start)) & (col < ts_lit(after))


def from_midnight_to_midnight(ts: str | Column, start, end) -> Column:
    """``ts`` from ``start`` 00:00:00 to ``end`` 00:00:00, both inclusive.

    A later time on the last day falls out, as when a datetime is compared
    with a date bound.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= ts_lit(start)) & (col <= ts_lit(end))


def in_years(ts: str | Column, years: Iterable[int]) -> Column:
    """The calendar year of ``ts`` is one of ``years``, as pushable ranges."""
    col = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(False)
    for year in sorted(set(int(y) for y in years)):
        cond = cond | ((col >= ts_lit(dt.date(year, 1, 1))) & (col < ts_lit(dt.date(year + 1, 1, 1))))
    return cond


def in_months_of_year(ts: str | Column, year: int, months: Iterable[int]) -> Column:
    """``ts`` falls in one of ``months`` of ``year``; one pushable range per month."""
    col = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(False)
    for month in sorted(set(int(m) for m in months)):
        first = dt.date(year, month, 1)
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        cond = cond | ((col >= ts_lit(first)) & (col < ts_lit(nxt)))
    return cond


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(col), "month")


def sum_if(cond: Column, value: Column | str) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; 0 when none do.

    The integer zero widens to the measure's decimal type, so the sum keeps
    the measure's scale.
    """
    val = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(cond, val).otherwise(F.lit(0)))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def _ten_thousandths(num: Column, den: Column, kind: str) -> Column:
    """10000 × num / den as a whole number, rounded half away from zero; NULL when ``den`` is 0 or NULL.

    Integer division of (20000 |num| + |den|) by 2 |den| rounds exactly, however
    large the operands are.
    """
    n, d = F.abs(num.cast(kind)), F.abs(den.cast(kind))
    rounded = F.call_function("div", n * F.lit(20000) + d, d * F.lit(2))
    return F.when(den != 0, F.when((num < 0) != (den < 0), -rounded).otherwise(rounded)).cast("decimal(18,0)")


def ratio4(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to 4 decimals; NULL when ``den`` is 0 or NULL.

    Takes money sums and counts of up to 26 digits before the point.
    """
    return (_ten_thousandths(num, den, "decimal(28,2)") * F.lit(Decimal("0.0001"))).cast(RATE)


def percent_text(num: Column, den: Column) -> Column:
    """100 × num / den rounded half away from zero to 2 decimals, as text with ``%``.

    Rounding the ratio to 4 places and scaling by 100 equals rounding the
    percentage to 2.  Takes values of up to 27 digits before the point.
    """
    pct = (_ten_thousandths(num, den, "decimal(31,4)") * F.lit(Decimal("0.01"))).cast("decimal(38,2)")
    return F.concat(pct.cast("string"), F.lit("%"))


def greatest_strict(*cols: Column | str) -> Column:
    """The greatest of the columns, NULL as soon as any of them is NULL."""
    cs = [F.col(c) if isinstance(c, str) else c for c in cols]
    all_present = cs[0].isNotNull()
    for c in cs[1:]:
        all_present = all_present & c.isNotNull()
    return F.when(all_present, F.greatest(*cs))


def sundays_between(start: Column, end: Column) -> Column:
    """Signed count of Saturday-to-Sunday boundaries from ``start`` to ``end``.

    Equals the number of Sundays in (start, end] when start <= end, and minus
    the number of Sundays in (end, start] otherwise.  The numerator is always
    a multiple of seven, so the division is exact for either sign.
    """
    return ((F.datediff(end, start) + F.dayofweek(start) - F.dayofweek(end)) / 7).cast("int")


def working_days_remaining(day: Column, deadline, days_off: int = 3) -> Column:
    """Working days from ``day`` up to ``deadline`` as the campaign board counts them.

    (days to the deadline + 1) - 2 per week boundary crossed - 1 when ``day``
    falls on a weekend - ``days_off``.  It can be zero or negative.
    """
    dl = date_lit(deadline)
    weekend = F.dayofweek(day).isin(1, 7).cast("int")
    return ((F.datediff(dl, day) + 1) - 2 * sundays_between(day, dl) - weekend
            - F.lit(int(days_off))).cast("int")


def truncating_div(num: Column, den: Column) -> Column:
    """Integer quotient truncated toward zero; NULL when ``den`` is 0 or NULL.

    Divides as ``decimal(20, 0)`` so the quotient is exact for any long
    operands, then casts to long, which truncates toward zero.
    """
    n = num.cast("decimal(20,0)")
    d = den.cast("decimal(20,0)")
    return F.when(d != 0, (n / d).cast("long"))


def local_time(ts_utc: Column | str, zone: str = "America/Chicago") -> Column:
    """Wall-clock time in ``zone`` of a zone-less UTC timestamp, daylight saving included."""
    col = F.col(ts_utc) if isinstance(ts_utc, str) else ts_utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), col)


def ten_minute_bucket(ts: Column | str) -> Column:
    """``ts`` rounded down to a whole multiple of ten minutes from midnight, zone-less; NULL stays NULL."""
    col = F.col(ts) if isinstance(ts, str) else ts
    minute = F.minute(col) - F.minute(col) % 10
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.day(col), F.hour(col), minute, F.lit(0))


def tenant_of_company(company_id: Column | str) -> Column:
    """Tenant of a subscriber account's company: 1 is ASSIST, 6 is ENTOUCH, others NULL."""
    col = F.col(company_id) if isinstance(company_id, str) else company_id
    return F.when(col == 1, F.lit("ASSIST")).when(col == 6, F.lit("ENTOUCH"))


def tenant_of_code(company_code: Column | str) -> Column:
    """Tenant of an order's company code: AST is ASSIST, HHV is ENTOUCH, others NULL."""
    col = F.col(company_code) if isinstance(company_code, str) else company_code
    return F.when(col == "AST", F.lit("ASSIST")).when(col == "HHV", F.lit("ENTOUCH"))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one blank, last name; NULL if either part is NULL."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)
