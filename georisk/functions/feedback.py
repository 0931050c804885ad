"""Hints pulled from free-text feedback: time period, police station and crime type.

All tests are substring tests on the lower-cased text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day periods, in the order they are tested.
PERIODS = ["night", "evening", "morning"]

# Crime types recognized in feedback text, in the order they are tested
# (the first one contained in the text wins, whatever its position).
HINT_TYPES = [
    "sexual harassment", "kidnapping", "murder", "assault", "chain snatching", "robbery",
    "domestic violence", "theft", "burglary", "vandalism", "drug abuse", "illegal gambling",
]

# Whitespace as Python's str.split() sees it (Unicode spaces and separators).
_SPLIT = r"(?U)[\s\x1c-\x1f\x85]+"


def _text(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _has_text(s: Column) -> Column:
    return s.isNotNull() & (s != "")


def time_period_hint(suggestion="suggestion") -> Column:
    s = _text(suggestion)
    low = F.lower(s)
    hint = F.coalesce(*[F.when(low.contains(p), F.lit(p)) for p in PERIODS])
    return F.when(_has_text(s), hint)


def station_hint(suggestion="suggestion") -> Column:
    """Token before the first token containing 'ps' or 'police', when the text mentions a station."""
    s = _text(suggestion)
    low = F.lower(s)
    tokens = F.filter(F.split(s, _SPLIT), lambda t: t != "")
    marks = F.transform(tokens, lambda t: F.lower(t).contains("ps") | F.lower(t).contains("police"))
    pos = F.array_position(marks, True)
    mentioned = low.contains("ps") | low.contains("police station")
    return F.when(_has_text(s) & mentioned & (pos > 1), F.element_at(tokens, (pos - 1).cast("int")))


def crime_type_hint(suggestion="suggestion") -> Column:
    s = _text(suggestion)
    low = F.lower(s)
    hint = F.coalesce(*[F.when(low.contains(t), F.lit(t)) for t in HINT_TYPES])
    return F.when(_has_text(s), hint)
