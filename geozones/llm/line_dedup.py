"""Drops boilerplate lines: those found on a large share of their host's pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geozones.llm.host_lines import has_words, line_hash, lines_of, with_frequent_lines
from geozones.llm.tables import free_name
from geozones.sources.tables import read_table

MAX_RATIO = 0.1
# Two pages may share lines as edited copies of each other; from three on the share decides, on small hosts too.
MIN_PAGES = 3


def drop_boilerplate_lines(pages: DataFrame, host_col: str = "source", text_col: str = "text",
                           max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES,
                           count_col: str | None = "lines_dropped") -> DataFrame:
    """``pages`` with boilerplate lines cut out of the text; ``count_col`` tells how many there were.

    A line is boilerplate if more than ``max_ratio`` of the host's pages, and at
    least ``min_pages``, hold it; case and outer blanks don't matter, and pages
    with equal texts count once. Every page stays, if only with an empty text.
    Null texts stay null, and blank lines stay where they are. Pages without a
    host are compared with each other. All other columns pass through; one
    named ``count_col`` is replaced.
    """
    boilerplate = free_name(pages, "_boilerplate")
    found = with_frequent_lines(pages, host_col, text_col, max_ratio, min_pages, boilerplate)
    left = free_name(found, "_left")
    found = found.withColumn(left, F.when(F.col(boilerplate).isNotNull(), F.filter(
        lines_of(F.col(text_col)), lambda line: ~(has_words(line) & F.array_contains(boilerplate, line_hash(line))))))
    dropped = F.when(F.col(left).isNull(), 0).otherwise(F.size(lines_of(F.col(text_col))) - F.size(left))
    changed = {text_col: F.when(dropped == 0, F.col(text_col)).otherwise(F.array_join(left, "\n"))}
    if count_col:
        changed[count_col] = dropped
    return found.withColumns(changed).drop(boilerplate, left)


def documents_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines that a tenth of their source's documents share."""
    return drop_boilerplate_lines(read_table(spark, base_dir, "documents")) \
        .select("doc_id", "source", "text", "lines_dropped")
