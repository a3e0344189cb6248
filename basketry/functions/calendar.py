"""Calendar columns and the Spanish labels the dashboard shows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish weekday labels, Monday first (index 0 = Monday).
WEEKDAYS_ES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]
# English weekday names as stored in the day and ticket tables, Monday first.
WEEKDAYS_EN = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Spanish month abbreviations, January first.
MONTHS_ES = ["Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic"]


def weekday_name(date: Column) -> Column:
    """English weekday name, capitalised ('Monday' .. 'Sunday')."""
    return F.date_format(date, "EEEE")


def weekday_order(date: Column) -> Column:
    """1 for Monday .. 7 for Sunday."""
    return (F.weekday(date) + 1).cast("int")


def weekday_label_es(order: Column) -> Column:
    """Spanish weekday label from the 1..7 order."""
    return F.element_at(F.array(*[F.lit(x) for x in WEEKDAYS_ES]), order)


def month_label_es(month: Column) -> Column:
    """Spanish month abbreviation from the month number 1..12."""
    return F.element_at(F.array(*[F.lit(x) for x in MONTHS_ES]), month)


def iso_week_label(date: Column) -> Column:
    """ISO 8601 week label 'YYYY-Www' (ISO week-year and two-digit week)."""
    return F.format_string(
        "%d-W%02d", F.extract(F.lit("YEAROFWEEK"), date), F.weekofyear(date)
    )
