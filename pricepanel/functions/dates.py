"""Calendar arithmetic and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricepanel.functions.numeric import as_column

DEFAULT_LOCALE = "pt"

# Labels by locale. Weekdays start with Sunday and months with January.
DAY_NAMES = {
    "pt": "Domingo Segunda Terça Quarta Quinta Sexta Sábado".split(),
    "en": "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split(),
}
MONTH_NAMES = {
    "pt": (
        "Janeiro Fevereiro Março Abril Maio Junho Julho Agosto Setembro Outubro Novembro Dezembro"
    ).split(),
    "en": (
        "January February March April May June July August September October November December"
    ).split(),
}


def weekday_label(day_of_week: Column | str, locale: str = DEFAULT_LOCALE) -> Column:
    """Return the localized name of a weekday numbered from Sunday (1) to Saturday (7)."""
    return F.element_at(F.lit(DAY_NAMES[locale]), as_column(day_of_week))


def month_label(month: Column | str, locale: str = DEFAULT_LOCALE) -> Column:
    """Return the localized name of a month numbered from 1 to 12."""
    return F.element_at(F.lit(MONTH_NAMES[locale]), as_column(month))


def month_number(date: Column | str) -> Column:
    """Return months since year 0, so that adjacent months differ by one even across years."""
    return F.year(date) * 12 + F.month(date) - 1


def week_start(date: Column | str) -> Column:
    """Return the Sunday on or before a date."""
    return F.date_sub(date, F.dayofweek(date) - 1)
