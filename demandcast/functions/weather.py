"""Weather condition labels: simple classes, rain and snow flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Simple weather classes and the lower-case substrings that select them;
# the first class with a matching substring wins.
SIMPLE_CONDITION_RULES = [
    ("Sunny", ["sun", "clear"]),
    ("Rainy", ["rain", "drizzle", "shower"]),
    ("Cloudy", ["cloud", "overcast"]),
    ("Snowy", ["snow", "flurries", "blizzard"]),
    ("Stormy", ["storm", "thunder", "lightning"]),
    ("Foggy", ["fog", "mist", "haze"]),
]
OTHER_CONDITION = "Other"

# Case-sensitive substrings that flag a condition as rainy or snowy.
RAINY_WORDS = ["Rain", "Drizzle", "Thunderstorm", "Rainy", "Stormy"]
SNOWY_WORDS = ["Snow", "Blizzard", "Snowy"]


def _contains_any(text: Column, words: list[str]) -> Column:
    out = None
    for w in words:
        hit = F.contains(text, F.lit(w))
        out = hit if out is None else (out | hit)
    return out


def simple_condition(cond: Column) -> Column:
    """Seven simple classes by case-insensitive substring; null stays null."""
    low = F.lower(cond)
    expr = None
    for label, words in SIMPLE_CONDITION_RULES:
        expr = (F.when if expr is None else expr.when)(_contains_any(low, words), F.lit(label))
    return F.when(cond.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(F.lit(OTHER_CONDITION))
    )


def is_rainy(cond: Column) -> Column:
    return F.coalesce(_contains_any(cond, RAINY_WORDS), F.lit(False)).cast("int")


def is_snowy(cond: Column) -> Column:
    return F.coalesce(_contains_any(cond, SNOWY_WORDS), F.lit(False)).cast("int")


def condition_from_precipitation(mm: Column) -> Column:
    """Exactly 0 Sunny; below 5 Cloudy; 5 to below 15 Rainy; 15 or more Stormy."""
    return (
        F.when(mm.isNull(), F.lit(None).cast("string"))
        .when(mm == 0, F.lit("Sunny"))
        .when(mm < 5, F.lit("Cloudy"))
        .when(mm < 15, F.lit("Rainy"))
        .otherwise(F.lit("Stormy"))
    )
