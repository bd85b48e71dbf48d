"""Right-closed interval labels: (a, b] per label, null outside or for null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band edges and labels used by the reports and the feature table.
TEMPERATURE_BANDS = ([-20, 0, 10, 20, 30, 50], ["Very Cold", "Cold", "Cool", "Warm", "Hot"])
RAIN_BANDS = ([-0.1, 0, 5, 10, 20, 100], ["No Rain", "Light Rain", "Moderate", "Heavy", "Stormy"])
SENTIMENT_BANDS = ([-1.1, -0.5, 0, 0.5, 1.1], ["Very Unhappy", "Unhappy", "Happy", "Very Happy"])
TEMP_BIN = ([-100, 0, 15, 25, 35, 100], ["Freezing", "Cold", "Mild", "Warm", "Hot"])
SENTIMENT_BIN = (
    [-1, -0.5, -0.1, 0.1, 0.5, 1],
    ["Very Negative", "Negative", "Neutral", "Positive", "Very Positive"],
)


def right_closed_bin(value: Column, edges: list[float], labels: list[str]) -> Column:
    """Label of the interval (edges[i], edges[i+1]] holding ``value``."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (value > F.lit(lo)) & (value <= F.lit(hi))
        expr = (F.when if expr is None else expr.when)(cond, F.lit(label))
    return expr


def right_closed_index(value: Column, edges: list[float]) -> Column:
    """Index from 0 of the interval holding ``value``; the lowest edge is in bin 0."""
    expr = F.when(value == F.lit(edges[0]), F.lit(0))
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        expr = expr.when((value > F.lit(lo)) & (value <= F.lit(hi)), F.lit(i))
    return expr
