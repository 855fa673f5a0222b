"""First-copy deduplication that stays balanced when one key holds a large share of rows.

A window partitioned by the key would send every copy of a hot key (or all
null keys) to one task. Instead the lowest order value per key is found by a
hash aggregate, which combines map-side so a hot key costs one row per input
partition, and the survivors are then picked by a join on the order column,
which is unique and therefore evenly spread.

That join is pinned to a sort-merge join: the first-copy table holds about one
row per distinct key, which grows with the export, so it must not be
broadcast. The shuffle on the order column also spreads the rows of a file
with few row groups over all tasks, so the parsing that follows runs in
parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_FLAG = "_is_first"


def first_order_values(df: DataFrame, key: str, order: str = "row_seq") -> DataFrame:
    """One row per key value (nulls together): the lowest ``order`` value."""
    return df.groupBy(key).agg(F.min(order).alias(order))


def flag_first_rows(df: DataFrame, key: str, order: str = "row_seq") -> DataFrame:
    """Every row of ``df`` with a boolean ``_is_first``: true for the first row of its key.

    ``order`` must be unique per row.
    """
    firsts = first_order_values(df, key, order).select(order, F.lit(True).alias(FIRST_FLAG))
    flagged = df.join(firsts.hint("merge"), on=order, how="left")
    return flagged.withColumn(FIRST_FLAG, F.coalesce(F.col(FIRST_FLAG), F.lit(False)))


def first_rows(df: DataFrame, key: str, order: str = "row_seq") -> DataFrame:
    """Keeps the row with the lowest ``order`` for each key; all null keys form one key."""
    firsts = first_order_values(df, key, order).select(order)
    return df.join(firsts.hint("merge"), on=order, how="left_semi")


def first_of_equal_rows(df: DataFrame, data_cols: list[str], order: str = "row_seq",
                        carry: list[str] | None = None, count_col: str = "n_copies") -> DataFrame:
    """One row per distinct combination of ``data_cols`` (nulls equal): the lowest
    ``order``, the ``carry`` columns of that row and the number of rows in the set.

    ``min_by`` keeps fixed-width buffers, so this is a single hash aggregate with
    a map-side combine and no join back.
    """
    carry = carry or []
    aggs = [F.min(order).alias(order)]
    aggs += [F.min_by(c, order).alias(c) for c in carry]
    aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*data_cols).agg(*aggs)
