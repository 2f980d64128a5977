"""Date helpers: strict parsing of the shop's month/day/year text and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable date is month, '/', day, '/', four-digit year, with one- or
# two-digit month and day and nothing else; the parse then rejects days that do
# not exist, such as 2/30/2020.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
US_DATE_FORMAT = "M/d/yyyy"

# English three-letter month names, January first: how coupon offers name their month.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# English weekday names, Monday first, as reports list them.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Seasons of the northern calendar; years are pooled.
SEASON_MONTHS = {
    "Winter": [12, 1, 2],
    "Spring": [3, 4, 5],
    "Summer": [6, 7, 8],
    "Autumn": [9, 10, 11],
}


def parse_us_date(text: Column | str) -> Column:
    """Parse month/day/year text to a date; NULL for anything that is not a real day."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(US_DATE_PATTERN), F.try_to_date(text, US_DATE_FORMAT))


def month_start(date: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(F.col(date) if isinstance(date, str) else date, "month")


def month_number_of_abbrev(text: Column | str) -> Column:
    """1 to 12 for an exact month abbreviation (``Jan``..``Dec``), NULL for any other text."""
    text = F.col(text) if isinstance(text, str) else text
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), text)
    return F.when(pos > 0, pos.cast("int"))


def weekday_name(date: Column | str) -> Column:
    """English weekday name in full, Monday to Sunday."""
    return F.date_format(F.col(date) if isinstance(date, str) else date, "EEEE")


def weekday_number(date: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    date = F.col(date) if isinstance(date, str) else date
    return (F.dayofweek(date) + 5) % 7 + 1


def season(date: Column | str) -> Column:
    """Season label of the date's calendar month, years pooled."""
    month = F.month(F.col(date) if isinstance(date, str) else date)
    expr = None
    for label, months in SEASON_MONTHS.items():
        cond = month.isin(months)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
