"""Classification labels used by the residents and price jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import col_of

# Age classes: child under 20, adult 20 to 69, elderly 70 and over.
CHILD, ADULT, ELDER = "子供", "成人", "老人"
# Body-mass classes: underweight below 18.5, normal below 25, overweight.
THIN, NORMAL, HEAVY = "やせ", "標準", "肥満"
# Trend symbols for up, flat and down.
UP, FLAT, DOWN = "↑", "→", "↓"


def age_class(age: str | Column) -> Column:
    a = col_of(age)
    return (F.when(a < 20, F.lit(CHILD))
             .when(a <= 69, F.lit(ADULT))
             .when(a >= 70, F.lit(ELDER)))


def bmi(height_cm: str | Column, weight_kg: str | Column) -> Column:
    h, w = col_of(height_cm), col_of(weight_kg)
    return F.when(h > 0, w / F.pow(h / 100.0, 2))


def bmi_class(height_cm: str | Column, weight_kg: str | Column) -> Column:
    b = bmi(height_cm, weight_kg)
    return (F.when(b < 18.5, F.lit(THIN))
             .when(b < 25, F.lit(NORMAL))
             .when(b >= 25, F.lit(HEAVY)))


def trend(current: Column, previous: Column,
          symbols: tuple[str, str, str] = (UP, FLAT, DOWN)) -> Column:
    """Up, flat or down of ``current`` against ``previous``; null if either is."""
    up, flat, down = symbols
    return (F.when(current > previous, F.lit(up))
             .when(current == previous, F.lit(flat))
             .when(current < previous, F.lit(down)))
