"""Column expressions used across the package; all run inside Spark's codegen."""

from geozones.functions.dates import date_from_parts, month_start
from geozones.functions.display import MARKER_COLORS, ZONE_HEX_COLORS, palette_color, popup, silhouette_band
from geozones.functions.geo import (
    EARTH_RADIUS_KM,
    haversine_km,
    lat_lon_from_vector,
    mercator_cell,
    micro_degree_cell,
    unit_vector,
    valid_coordinates,
)
from geozones.functions.missing import NA_TOKENS, null_tokens, null_tokens_all
from geozones.functions.numbers import finite, nan_to_null, parse_decimal, parse_int

__all__ = [
    "EARTH_RADIUS_KM",
    "MARKER_COLORS",
    "NA_TOKENS",
    "ZONE_HEX_COLORS",
    "date_from_parts",
    "finite",
    "haversine_km",
    "lat_lon_from_vector",
    "mercator_cell",
    "micro_degree_cell",
    "month_start",
    "nan_to_null",
    "null_tokens",
    "null_tokens_all",
    "palette_color",
    "parse_decimal",
    "parse_int",
    "popup",
    "silhouette_band",
    "unit_vector",
    "valid_coordinates",
]
