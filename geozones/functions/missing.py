"""Missing-value tokens of photo exports and the expression that nulls them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Text values a photo export uses for "no value". A field equal to one of these,
# exactly and case-sensitively, is read as null.
NA_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_tokens(c: Column | str) -> Column:
    """The text, or null when the whole value is a missing-value token."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(col)


def null_tokens_all(df: DataFrame) -> DataFrame:
    """Applies :func:`null_tokens` to every string column, keeping names and order."""
    cols = [
        null_tokens(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)
