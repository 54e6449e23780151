"""Calendar attributes of a timestamp column. Holidays are rule-based and need no lookup table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, expr, weekofyear, when

MONDAY, THURSDAY, FRIDAY, SATURDAY = 0, 3, 4, 5
WINTER_MONTHS = (12, 1, 2)

# US federal holidays on a fixed date, as (month, day).
FIXED_HOLIDAYS = {
    "new_years_day": (1, 1),
    "juneteenth": (6, 19),
    "independence_day": (7, 4),
    "veterans_day": (11, 11),
    "christmas_day": (12, 25),
}

# US federal holidays on a fixed weekday, as (month, weekday, earliest day of the month).
FLOATING_HOLIDAYS = {
    "martin_luther_king_day": (1, MONDAY, 15),
    "washingtons_birthday": (2, MONDAY, 15),
    "memorial_day": (5, MONDAY, 25),
    "labor_day": (9, MONDAY, 1),
    "columbus_day": (10, MONDAY, 8),
    "thanksgiving": (11, THURSDAY, 22),
}


def holiday_rules(ts: str) -> dict[str, str]:
    """Return a SQL predicate per US federal holiday, matching its actual and observed dates."""
    date = f"CAST({ts} AS DATE)"
    weekend_offset = (
        f"CASE weekday({date}) WHEN {FRIDAY} THEN 1 WHEN {MONDAY} THEN -1 ELSE 0 END"
    )
    shifted_date = f"{date} + {weekend_offset}"
    month_day_keys = ", ".join(
        f"month({day}) * 100 + day({day})" for day in (date, shifted_date)
    )
    fixed_rules = {
        name: f"{100 * month + day} IN ({month_day_keys})"
        for name, (month, day) in FIXED_HOLIDAYS.items()
    }
    return fixed_rules | {
        name: f"weekday({date}) = {weekday} AND month({date}) = {month}"
        f" AND day({date}) >= {earliest_day} AND day({date}) < {earliest_day + 7}"
        for name, (month, weekday, earliest_day) in FLOATING_HOLIDAYS.items()
    }


def is_holiday(ts: str) -> Column:
    """True on a US federal holiday, including the observed Friday or Monday for weekend dates."""
    return expr(" OR ".join(f"({rule})" for rule in holiday_rules(ts).values()))


def is_weekend(ts: str) -> Column:
    """True on Saturdays and Sundays."""
    return F.weekday(ts) >= SATURDAY


def is_winter(ts: str) -> Column:
    """True from December through February."""
    return F.month(ts).isin(*WINTER_MONTHS)


def season(ts: str) -> Column:
    """Return the meteorological season: three months each, with winter starting in December."""
    return expr(
        f"array('winter', 'spring', 'summer', 'autumn')[month({ts}) % 12 DIV 3]"
    )


def shift(ts: str) -> Column:
    """Return the work shift: day from 07:00, evening from 15:00 and night from 23:00."""
    hour = F.hour(ts)
    return (
        when(hour.between(7, 14), "day")
        .when(hour.between(15, 22), "evening")
        .otherwise("night")
    )


_FIELDS = {
    "hour_of_day": F.hour,
    "day_of_month": dayofmonth,
    "day_of_week": F.weekday,
    "iso_week": weekofyear,
    "month_number": F.month,
    "season": season,
    "is_weekend": is_weekend,
    "is_winter": is_winter,
    "is_holiday": is_holiday,
}


def calendar_fields(ts: str, *names: str) -> list[Column]:
    """Return the named calendar columns for a timestamp. Weeks start with Monday as day 0."""
    return [_FIELDS[name](ts).alias(name) for name in names]
