"""A join that deals the rows of a hot key to several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = 16


def lookup_join(rows: DataFrame, lookup: DataFrame, keys: list[str], spread: str, how: str = "inner",
                copies: int = COPIES, growing: bool = False) -> DataFrame:
    """Joins ``rows`` to ``lookup``, which has one row a key, when any key may hold a large share of ``rows``.

    ``lookup`` is copied ``copies`` times, and ``spread``, a column of ``rows``,
    decides which copy a row meets, so no key is bound to one task. With
    ``growing``, the lookup grows with the rows, and the join is pinned to
    sort-merge, as a broadcast would gather all copies on the driver.
    """
    copied = lookup.withColumn("_copy", F.explode(F.array(*[F.lit(i) for i in range(copies)])))
    copied = copied.hint("merge") if growing else copied
    return rows.withColumn("_copy", F.pmod(F.xxhash64(spread), F.lit(copies)).cast("int")) \
        .join(copied, [*keys, "_copy"], how).drop("_copy")
