"""Reading sale days from typed text, and calendar columns of a date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet day serials count days after this date.
SPREADSHEET_EPOCH = dt.date(1899, 12, 30)

ISO_DAY = r"^\d{4}-\d{2}-\d{2}([ T].*)?$"
US_DAY = r"^\d{1,2}/\d{1,2}/\d{4}$"
SERIAL_DAY = r"^\d{1,6}$"


def sale_day(text: Column | str) -> Column:
    """The day of a sale as uploaders type it, or null when unreadable.

    Accepted forms of the trimmed text: ``yyyy-MM-dd`` optionally followed by
    a space or ``T`` and anything (a time); ``M/d/yyyy``; a spreadsheet serial
    of one to six digits. Impossible dates and anything else give null.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return (
        F.when(t.rlike(ISO_DAY), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
        .when(t.rlike(US_DAY), F.try_to_date(t, "M/d/yyyy"))
        .when(t.rlike(SERIAL_DAY), F.date_add(F.lit(SPREADSHEET_EPOCH), t.cast("int")))
    )


def iso_day(text: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` reading; anything else is null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(t, "yyyy-MM-dd")


def day_of_week(d: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(d)


def is_weekend(d: Column) -> Column:
    return (F.weekday(d) >= 5).cast("int")


def day_type(d: Column) -> Column:
    return F.when(F.weekday(d) >= 5, F.lit("Weekend")).otherwise(F.lit("Weekday"))


def season_name(month: Column) -> Column:
    """Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer, Sep-Nov Fall."""
    return (
        F.when(month.isin(12, 1, 2), F.lit("Winter"))
        .when(month.isin(3, 4, 5), F.lit("Spring"))
        .when(month.isin(6, 7, 8), F.lit("Summer"))
        .when(month.isin(9, 10, 11), F.lit("Fall"))
    )


def season_code(month: Column) -> Column:
    """Winter 1, Spring 2, Summer 3, Fall 4."""
    return (
        F.when(month.isin(12, 1, 2), F.lit(1))
        .when(month.isin(3, 4, 5), F.lit(2))
        .when(month.isin(6, 7, 8), F.lit(3))
        .when(month.isin(9, 10, 11), F.lit(4))
    )


def season_code_of_name(name: Column) -> Column:
    return (
        F.when(name == "Winter", F.lit(1))
        .when(name == "Spring", F.lit(2))
        .when(name == "Summer", F.lit(3))
        .when(name == "Fall", F.lit(4))
    )


def _month_day(d: Column) -> Column:
    return F.month(d) * 100 + F.dayofmonth(d)


def in_yearly_range(d: Column, start: tuple[int, int], end: tuple[int, int]) -> Column:
    """1 when the date's (month, day) lies in the inclusive yearly range, else 0."""
    md = _month_day(d)
    return md.between(start[0] * 100 + start[1], end[0] * 100 + end[1]).cast("int")


# Fixed yearly festival and fiscal ranges, inclusive (month, day) pairs.
DIWALI = ((10, 20), (10, 30))
HOLI = ((3, 10), (3, 20))
NAVRATRI = ((9, 25), (10, 15))
FINANCIAL_YEAR_END = ((3, 25), (3, 31))


def calendar_columns(d: Column) -> dict[str, Column]:
    """Calendar parts, month edges, season code and yearly flags of a date."""
    return {
        "Year": F.year(d),
        "Month": F.month(d),
        "Day": F.dayofmonth(d),
        "DayOfWeek": day_of_week(d),
        "Quarter": F.quarter(d),
        "DayOfYear": F.dayofyear(d),
        "WeekOfYear": F.weekofyear(d),
        "IsWeekend": is_weekend(d),
        "IsMonthStart": (F.dayofmonth(d) == 1).cast("int"),
        "IsMonthEnd": (d == F.last_day(d)).cast("int"),
        "Season_Code": season_code(F.month(d)),
        "IsDiwali": in_yearly_range(d, *DIWALI),
        "IsHoli": in_yearly_range(d, *HOLI),
        "IsNavratri": in_yearly_range(d, *NAVRATRI),
        "IsFinancialYearEnd": in_yearly_range(d, *FINANCIAL_YEAR_END),
    }
