"""Fixed-point cell arithmetic and plain-degree distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS_PER_DEGREE = 10_000_000  # coordinates are binned in units of 1e-7 degree
KM_PER_DEGREE = 111.0
DEFAULT_CELL_DEGREES = 0.01


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(c) -> Column:
    """Non-null and not NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def to_units(c) -> Column:
    """round(x * 1e7) as a long; null for null, NaN, infinite or out-of-range input."""
    x = _col(c)
    return F.when(usable(x), F.round(x * F.lit(float(UNITS_PER_DEGREE)))).try_cast("long")


def floor_div(a: Column, b: int) -> Column:
    """Exact floor division of a long column by a positive integer."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def cell_index(c, origin_units: int, cell_units: int) -> Column:
    """Right-closed bin index: 0 when on the origin, else ceil(d / size) - 1.

    ceil(d/g) - 1 equals floor((d - 1)/g) for every integer d, which keeps the
    arithmetic in exact longs; points below the origin get negative indexes.
    """
    d = to_units(c) - F.lit(origin_units)
    return F.when(d == 0, F.lit(0).cast("long")).otherwise(floor_div(d - 1, cell_units))


def degree_distance(lat1, lon1, lat2, lon2) -> Column:
    """sqrt(dlat^2 + dlon^2) in plain degrees, with no cosine correction."""
    dlat = _col(lat1) - _col(lat2)
    dlon = _col(lon1) - _col(lon2)
    return F.sqrt(dlat * dlat + dlon * dlon)
