"""Map styling: palettes, colours by label, popups and quality bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named marker colours of the k-means zone map, in palette order.
MARKER_COLORS = (
    "red", "blue", "green", "purple", "orange", "darkred", "lightred", "beige", "darkblue", "darkgreen",
    "cadetblue", "darkpurple", "pink", "lightblue", "lightgreen", "gray", "black", "lightgray", "white", "brown",
)

# Hex colours of the hierarchical zone map, in palette order.
ZONE_HEX_COLORS = (
    "#1f77b4", "#ff7f0e", "#2ca02c", "#d62728", "#9467bd",
    "#8c564b", "#e377c2", "#7f7f7f", "#bcbd22", "#17becf",
)

# Default map view: centre (lat, long) of the city and zoom levels.
MAP_CENTER = (45.75, 4.85)


def palette_color(label: Column | str, palette: tuple[str, ...]) -> Column:
    """Palette entry at ``label mod len(palette)``, counting from 0."""
    col = F.col(label) if isinstance(label, str) else label
    arr = F.array(*[F.lit(c) for c in palette])
    return F.element_at(arr, (F.pmod(col, F.lit(len(palette))) + 1).cast("int"))


def popup(prefix: str, value: Column | str) -> Column:
    """``prefix`` followed by the value's text (null value gives the bare prefix)."""
    col = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit(prefix), F.coalesce(col.cast("string"), F.lit("")))


def silhouette_band(score: Column | str) -> Column:
    """excellent above 0.7, good 0.5 to 0.7, fair 0.25 to below 0.5, weak below 0.25."""
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s > 0.7, "excellent")
        .when(s >= 0.5, "good")
        .when(s >= 0.25, "fair")
        .otherwise("weak")
    )
