"""Date and calendar expressions. Each accepts a column or a column name."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    date_add,
    dayofmonth,
    extract,
    lit,
    make_date,
    month,
    regexp_like,
    shiftright,
    struct,
    trunc,
    try_to_date,
    unix_date,
    weekday,
    weekofyear,
    when,
    year,
)

REFERENCE_MONDAY = datetime.date(2001, 1, 1)

# Source day-of-week values range from 1 (Monday) to 7; the retail weekend starts on Friday.
FIRST_WEEKEND_DAY = 5

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null for other formats and invalid dates."""
    return when(regexp_like(text, lit(_ISO_DATE_PATTERN)), try_to_date(text))


def date_parts(date: Column | str) -> dict[str, Column]:
    """Return calendar year, month, day and ISO week columns for ``DataFrame.withColumns``."""
    return {
        "sale_year": year(date),
        "sale_month": month(date),
        "sale_day": dayofmonth(date),
        "week_of_year": weekofyear(date),
    }


def iso_week(date: Column | str) -> Column:
    """Return the ISO year and week as a struct that sorts chronologically."""
    iso_year = extract(lit("YEAROFWEEK"), date)
    return struct(iso_year.alias("year"), weekofyear(date).alias("week"))


def weekend_flag(
    day_of_week: Column | str, first_day: int = FIRST_WEEKEND_DAY
) -> Column:
    """Return 1 if ``day_of_week`` is ``first_day`` or later, and 0 otherwise or if it is null."""
    day = col(day_of_week) if isinstance(day_of_week, str) else day_of_week
    return when(day >= first_day, 1).otherwise(0)


def month_period(date: Column | str) -> Column:
    """Return ``beginning`` for days 1 to 10, ``middle`` for days 11 to 20, otherwise ``end``."""
    day = dayofmonth(date)
    return when(day <= 10, "beginning").when(day <= 20, "middle").otherwise("end")


def season(date: Column | str) -> Column:
    """Return the northern hemisphere meteorological season; winter is December to February."""
    seasons = array(*map(lit, ("Winter", "Spring", "Summer", "Fall")))
    return seasons[(month(date) % 12 / 3).cast("int")]


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return trunc(date, "month")


def year_month_key(date: Column | str) -> Column:
    """Return the year and month as an integer partition key, such as 202607."""
    return year(date) * 100 + month(date)


def week_end(date: Column | str) -> Column:
    """Return the Sunday that ends the date's Monday-to-Sunday week."""
    return date_add(date, 6 - weekday(date))


def year_end(date: Column | str) -> Column:
    """Return 31 December of the date's year."""
    return make_date(year(date), lit(12), lit(31))


def date_block(date: Column | str) -> Column:
    """Return the index of the date's 64-day block. A block's dates fit in one bigint bitmap."""
    return shiftright(unix_date(date), 6)


def date_bit(date: Column | str) -> Column:
    """Return the date's bitmask within its ``date_block``; the first day is the lowest bit."""
    bit_position = unix_date(date).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)
