"""Row filters and per-event derived columns: identified events, user IDs, geo bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import has_any_id, id_count, linking_ids, primary_user_id
from adlens.functions.text import parse_double

# Mainland bounding box: (min lon, max lon, min lat, max lat), bounds inclusive.
MAINLAND_BOX = (73.0, 135.0, 3.0, 54.0)


def filter_identified(log: DataFrame) -> DataFrame:
    """Events carrying at least one non-blank ID among the 15 ID columns."""
    return log.where(has_any_id())


def with_id_count(log: DataFrame) -> DataFrame:
    """Add ``n_ids``, the number of non-blank ID columns."""
    return log.withColumn("n_ids", id_count())


def with_primary_user_id(log: DataFrame, out: str = "user_id") -> DataFrame:
    """Add the prefixed primary user ID (NULL for events without any ID)."""
    return log.withColumn(out, primary_user_id())


def with_linking_ids(log: DataFrame, out: str = "ids") -> DataFrame:
    """Add the list of every prefixed non-blank ID, in identity-linking order."""
    return log.withColumn(out, linking_ids())


def with_coordinates(log: DataFrame) -> DataFrame:
    """Add ``lon_deg`` and ``lat_deg`` parsed from the text coordinates; unparsable text is 0."""
    return log.withColumns({"lon_deg": parse_double("longing"), "lat_deg": parse_double("lat")})


def filter_geo_bounds(log: DataFrame, box: tuple[float, float, float, float] = MAINLAND_BOX) -> DataFrame:
    """Events whose coordinates fall inside ``box``; NaN and unparsable text never pass."""
    lon_min, lon_max, lat_min, lat_max = box
    located = with_coordinates(log)
    return located.where(F.col("lon_deg").between(lon_min, lon_max) & F.col("lat_deg").between(lat_min, lat_max))
