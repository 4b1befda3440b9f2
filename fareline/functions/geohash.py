"""Geohash cells as column expressions (Spark has no geohash function).

A precision-p geohash interleaves ``5p`` bits, longitude first.  Longitude gets
``ceil(5p / 2)`` bits and latitude ``floor(5p / 2)``.  Each coordinate's cell index is the
number of bisection steps that went to the upper half, which equals ``floor`` of its
position on the grid; two comparisons against the exact cell edges make the index agree
with bisection even where floating-point division rounds across an edge.  Values on an
edge go to the upper cell and the top edge (latitude 90, longitude 180) stays in the last
cell.

``with_geohash`` computes the cell indices and the interleaved code in their own
projections; Catalyst keeps them apart because each is used many times, which keeps the
generated code small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Geohash base-32 alphabet, in digit order.
BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"


def _cell_index(value: Column, low: float, span: float, bits: int) -> Column:
    cells = 1 << bits
    width = span / cells
    guess = F.floor((value - F.lit(low)) / F.lit(width))
    # Move the guess by one where rounding put it on the wrong side of an edge.
    step_up = F.when(F.lit(low) + (guess + 1) * F.lit(width) <= value, 1).otherwise(0)
    step_down = F.when(F.lit(low) + guess * F.lit(width) > value, 1).otherwise(0)
    return F.least(F.greatest(guess + step_up - step_down, F.lit(0)), F.lit(cells - 1)).cast("long")


def valid_point(lat: Column, lon: Column) -> Column:
    """True when both coordinates are present and inside [-90, 90] x [-180, 180]."""
    return lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def _interleave(x: Column, y: Column, lon_bits: int, lat_bits: int) -> Column:
    total = lon_bits + lat_bits
    code = None
    for p in range(total):  # bit position from the most significant end
        if p % 2 == 0:
            bit = F.shiftright(x, lon_bits - 1 - p // 2).bitwiseAND(1)
        else:
            bit = F.shiftright(y, lat_bits - 1 - p // 2).bitwiseAND(1)
        term = F.shiftleft(bit, total - 1 - p)
        code = term if code is None else code.bitwiseOR(term)
    return code


def _spell(code: Column, precision: int) -> Column:
    chars = []
    for c in range(precision):
        digit = F.shiftright(code, 5 * (precision - 1 - c)).bitwiseAND(31)
        chars.append(F.substring(F.lit(BASE32), (digit + 1).cast("int"), 1))
    return F.concat(*chars)


def with_geohash(df: DataFrame, lat: str, lon: str, out: str = "geohash", precision: int = 7) -> DataFrame:
    """Adds ``out``: the geohash of (``lat``, ``lon``), NULL when the point is missing or out of range."""
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    ok = valid_point(F.col(lat), F.col(lon))
    d = df.withColumn("__gx", F.when(ok, _cell_index(F.col(lon), -180.0, 360.0, lon_bits))).withColumn(
        "__gy", F.when(ok, _cell_index(F.col(lat), -90.0, 180.0, lat_bits))
    )
    d = d.withColumn("__gcode", _interleave(F.col("__gx"), F.col("__gy"), lon_bits, lat_bits))
    return d.withColumn(out, _spell(F.col("__gcode"), precision)).drop("__gx", "__gy", "__gcode")
