"""Standard base-32 geohash cells computed with integer arithmetic inside Spark.

A geohash of ``p`` characters has ``5p`` bits: longitude takes the bits at the
even positions counted from the top, latitude the odd ones. Longitude and
latitude are first quantised to integers, then each character gathers five of
the interleaved bits. No Python runs per row; the 40 bit operations of an
8-character cell are written as one SQL expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The geohash alphabet: digits and lower-case letters without a, i, l and o.
BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"


def _bits(precision: int) -> tuple[int, int]:
    if not 1 <= precision <= 12:
        raise ValueError("geohash precision must be between 1 and 12")
    total = 5 * precision
    return (total + 1) // 2, total // 2


def quantise_sql(lon: str, lat: str, precision: int = 8) -> tuple[str, str]:
    """SQL for the integer cell coordinates (x for longitude, y for latitude), capped at the top edge."""
    lon_bits, lat_bits = _bits(precision)

    def q(v: str, lo: float, span: float, bits: int) -> str:
        n = 1 << bits
        return f"CAST(least(floor(({v} - ({lo}D)) / {span}D * {n}), {n - 1}) AS BIGINT)"

    return q(lon, -180.0, 360.0, lon_bits), q(lat, -90.0, 180.0, lat_bits)


def encode_cells_sql(x: str, y: str, precision: int = 8) -> str:
    """SQL for the geohash text of quantised coordinates ``x`` and ``y`` (column names)."""
    lon_bits, lat_bits = _bits(precision)
    chars = []
    for k in range(precision):
        terms = []
        for j in range(5):
            i = 5 * k + j  # position in the interleaved bit string, 0 = top
            src, shift = (x, lon_bits - 1 - i // 2) if i % 2 == 0 else (y, lat_bits - 1 - i // 2)
            terms.append(f"shiftleft(shiftright({src}, {shift}) & 1, {4 - j})")
        chars.append(f"substr('{BASE32}', CAST({' + '.join(terms)} AS INT) + 1, 1)")
    return f"concat({', '.join(chars)})"


def with_geohash(df: DataFrame, lon: str, lat: str, precision: int = 8, out: str = "geohash",
                 in_range: bool = False) -> DataFrame:
    """Add the geohash of ``(lon, lat)``.

    By default a row outside [-180, 180] x [-90, 90], or with a NULL
    coordinate, gets NULL. With ``in_range=True`` the caller has already kept
    only valid coordinates; the cell is then computed unconditionally, so it is
    never NULL for non-NULL inputs and a join on it needs no NULL filter that
    would repeat the whole computation.

    The quantised coordinates are projected first, so the 40 bit operations
    read two plain columns.
    """
    x, y = quantise_sql(f"`{lon}`", f"`{lat}`", precision)
    tmp_x, tmp_y = f"__{out}_x", f"__{out}_y"
    code = encode_cells_sql(tmp_x, tmp_y, precision)
    if not in_range:
        inside = f"`{lon}` BETWEEN -180.0D AND 180.0D AND `{lat}` BETWEEN -90.0D AND 90.0D"
        x, y = f"CASE WHEN {inside} THEN {x} END", f"CASE WHEN {inside} THEN {y} END"
        code = f"CASE WHEN {tmp_x} IS NOT NULL AND {tmp_y} IS NOT NULL THEN {code} END"
    staged = df.withColumns({tmp_x: F.expr(x), tmp_y: F.expr(y)})
    return staged.withColumn(out, F.expr(code)).drop(tmp_x, tmp_y)
