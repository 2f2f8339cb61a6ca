"""Business labels derived from cleaned values: periods, price classes, priorities, age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealerlake.functions._columns import as_col

# Price classes in rupiah, bounds inclusive; prices below the lowest bound get no class.
PRICE_CLASSES = (
    ("LOW", 100_000_000, 250_000_000),
    ("MEDIUM", 250_000_001, 400_000_000),
)
HIGH_PRICE_ABOVE = 400_000_000

# Service priority from the number of tickets: above 10 is HIGH, 5 to 10 is MED, else LOW.
PRIORITY_HIGH_ABOVE = 10
PRIORITY_MED_FROM = 5

# Age bands at purchase: (label, lowest age in the band); the last band is open-ended.
AGE_BANDS = (
    ("under_25", 0),
    ("25_34", 25),
    ("35_44", 35),
    ("45_54", 45),
    ("55_64", 55),
    ("65_plus", 65),
)


def month_label(col) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(as_col(col), "yyyy-MM")


def year_label(col) -> Column:
    """'yyyy' of a date."""
    return F.date_format(as_col(col), "yyyy")


def price_class(col) -> Column:
    """'LOW', 'MEDIUM' or 'HIGH' from a clean price; null when cheaper or unknown."""
    c = as_col(col)
    expr = None
    for label, low, high in PRICE_CLASSES:
        cond = c.between(F.lit(low), F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(c > F.lit(HIGH_PRICE_ABOVE), F.lit("HIGH"))


def service_priority(col) -> Column:
    """'HIGH' above 10 tickets, 'MED' from 5 to 10, otherwise 'LOW'."""
    c = as_col(col)
    return (
        F.when(c > F.lit(PRIORITY_HIGH_ABOVE), F.lit("HIGH"))
        .when(c >= F.lit(PRIORITY_MED_FROM), F.lit("MED"))
        .otherwise(F.lit("LOW"))
    )


def completed_years(born, on) -> Column:
    """Whole years from a birth date to a later date (the birthday must have been reached)."""
    b, o = as_col(born), as_col(on)
    before_birthday = (F.month(o) * 100 + F.dayofmonth(o)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(o) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_band(age) -> Column:
    """Age band label for an age in completed years; 'unknown' when the age is null."""
    a = as_col(age)
    expr = F.when(a.isNull(), F.lit("unknown"))
    for label, low in reversed(AGE_BANDS):
        expr = expr.when(a >= F.lit(low), F.lit(label))
    return expr.otherwise(F.lit(AGE_BANDS[0][0]))
