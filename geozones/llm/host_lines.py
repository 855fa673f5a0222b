"""Counts on how many documents of its host each line stands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geozones.llm.tables import columns_of, free_name, written
from geozones.operators.lookups import lookup_join

#: What separates words: space and the ASCII controls from tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
# Up to so many frequent lines are sent to every task; more are joined by host.
BROADCAST_LINES = 500_000


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def has_words(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS)) != ""


def line_hash(line: Column) -> Column:
    """Lines that differ only in case or outer blanks are one line."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(BLANKS))))


def with_frequent_lines(docs: DataFrame, host_col: str, text_col: str, max_share: float, min_documents: int,
                        result_col: str) -> DataFrame:
    """Adds an array of hashes: the lines found on more than ``max_share`` of the host's different documents.

    A line must also stand on ``min_documents`` of them. Documents with equal
    texts count once. The array is null for hosts without such lines. As each
    document has few lines, a host can have only few lines this frequent, so
    the array stays short however large the host is. Rows without a host are
    compared with each other. ``result_col`` must be a new name.
    """
    host = F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    lines = F.transform(F.filter(lines_of(F.col(text_col)), has_words), line_hash)
    rows = docs.where(F.col(text_col).isNotNull()).select(
        host.alias("_host"), F.xxhash64(text_col).alias("document"), F.array_distinct(lines).alias("lines"))
    # A null line stands for the document itself, so totals come from the same pass.
    counts = rows.select("_host", "document", F.explode(F.array_append("lines", F.lit(None).cast("long"))).alias("line")) \
        .groupBy("_host", "line", "document").agg(F.lit(1).alias("one")) \
        .groupBy("_host", "line").agg(F.count("*").alias("documents"))
    counts = written(counts.where((F.col("documents") >= min_documents) | F.col("line").isNull()), "line-counts")
    totals = counts.where(F.col("line").isNull()).select("_host", F.col("documents").alias("total"))
    frequent = written(counts.where(F.col("line").isNotNull()).join(totals, "_host")
                       .where(F.col("documents") > max_share * F.col("total"))
                       .groupBy("_host").agg(F.collect_list("line").alias(result_col)), "frequent-lines")
    own_host = free_name(docs, "_host")
    keyed, frequent = docs.withColumn(own_host, host), frequent.withColumnRenamed("_host", own_host)
    if (frequent.agg(F.sum(F.size(result_col))).first()[0] or 0) <= BROADCAST_LINES:
        joined = keyed.join(F.broadcast(frequent), own_host, "left")
    else:
        joined = lookup_join(keyed, frequent, [own_host], text_col, "left")
    return joined.select(*columns_of(docs), result_col)
